"""Approximate summaries and model jobs over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import approx, cleaning, forecast, models
from loanbook.operators.aging import single_record_loans
from loanbook.plans.detail import loan_detail_of_load
from loanbook.plans.inputs import all_payments, load_inputs
from loanbook.plans.schedule import LATEST_LOAD
from loanbook.schemas import LOAN_FIELDS
from loanbook.sources import tables
from loanbook.sources.store import new_table_root


def approx_distinct_borrowers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_borrowers_by_state(loan_detail_of_load(spark, data_dir, LATEST_LOAD))


def approx_late_days_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_late_days_percentiles(loan_detail_of_load(spark, data_dir, LATEST_LOAD))


def approx_payment_amount_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_payment_amount_deciles(cleaning.distinct_payments(all_payments(spark, data_dir)))


def approx_heavy_hitter_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_loans(tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS))


def default_risk_scoring(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Out-of-fold default scores for every loan with exactly one record in the load.

    The label is whether the load records the loan as Defaulted; the model sees
    only the loan's terms and its payments landed before the load.
    """
    inputs = load_inputs(spark, data_dir, load_date)
    records = inputs.loans.select(*LOAN_FIELDS).distinct().where(F.col("LoanID").isNotNull())
    single = records.groupBy("LoanID").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    loans = records.join(single, "LoanID")
    labels = loans.select("LoanID", F.coalesce(F.col("LoanStatus") == "Defaulted", F.lit(False)).cast("int").alias("label"))
    features = models.loan_features(loans.drop("LoanStatus"), cleaning.distinct_payments(inputs.payments), tables.as_date(load_date))
    data = features.join(labels, "LoanID").withColumn("fold", models.fold_of("LoanID"))
    path = new_table_root(spark, "risk_features")
    data.write.parquet(path)
    return models.out_of_fold_scores(spark.read.parquet(path))


def borrower_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers of the latest load in behaviour segments (k-means over standardized features)."""
    path = new_table_root(spark, "borrower_features")
    models.borrower_features(loan_detail_of_load(spark, data_dir, LATEST_LOAD)).write.parquet(path)
    return models.borrower_segments(spark.read.parquet(path))


def next_month_collections(spark: SparkSession, data_dir: str, month: str = "2024-05-01") -> DataFrame:
    """What each loan was expected to pay in ``month``, by what was known when it began, and what it did pay."""
    loans = single_record_loans(load_inputs(spark, data_dir, LATEST_LOAD).loans)
    start = tables.as_date(month)
    path = new_table_root(spark, "monthly_behaviour")
    forecast.months_of_loans(loans, tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS), start).write.parquet(path)
    return forecast.next_month_collections(spark.read.parquet(path), start)


def borrowers_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying borrowers of each month, quarter and year, from one stored summary per payment day."""
    loans = load_inputs(spark, data_dir, LATEST_LOAD).loans
    path = new_table_root(spark, "daily_borrowers")
    approx.daily_borrower_sketches(loans, tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS)).write.parquet(path)
    return approx.borrowers_per_period(spark.read.parquet(path))
