"""Report jobs over the delivered tables: portfolio, collections, delinquency,
data quality, cross-load changes and landed-file ingest.

Each job takes a SparkSession and the input folder and returns a lazy DataFrame,
except where a job's purpose is to store something (a quarantine, a clean table,
an alerting report); those write under the session's checkpoint folder first and
return a read of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators import cleaning, matching, quality, reports, snapshots
from loanbook.operators.aging import single_record_loans
from loanbook.plans.detail import loan_detail_of_load
from loanbook.plans.inputs import all_payments, load_inputs
from loanbook.plans.schedule import DAILY_LOADS, LATEST_LOAD
from loanbook.schemas import LOAN_FIELDS
from loanbook.sources import envelope, tables
from loanbook.sources.store import new_table_root


def _latest_detail(spark, data_dir):
    return loan_detail_of_load(spark, data_dir, LATEST_LOAD)


def _latest_loans_and_payments(spark, data_dir, load_date=LATEST_LOAD):
    inputs = load_inputs(spark, data_dir, load_date)
    return cleaning.distinct_loans(inputs.loans), cleaning.distinct_payments(inputs.payments)


def _all_distinct_payments(spark, data_dir):
    return cleaning.distinct_payments(all_payments(spark, data_dir))


def _loan_snapshots(spark, data_dir):
    return tables.read_table(spark, data_dir, tables.LOAN_SNAPSHOTS)


def _borrower_snapshots(spark, data_dir):
    return tables.read_table(spark, data_dir, tables.BORROWER_SNAPSHOTS)


# --- over the latest loan detail ---------------------------------------------------


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borrower_exposure(_latest_detail(spark, data_dir))


def delinquency_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delinquency_by_loan_type(_latest_detail(spark, data_dir))


def portfolio_by_state_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.portfolio_by_state_type(_latest_detail(spark, data_dir))


def top_late_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_late_loans(_latest_detail(spark, data_dir))


def maturity_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.maturity_schedule(_latest_detail(spark, data_dir))


# --- over the latest loan records ---------------------------------------------------


def origination_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    loans, _ = _latest_loans_and_payments(spark, data_dir)
    return reports.origination_volume(loans)


def unpaid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = load_inputs(spark, data_dir, LATEST_LOAD)
    return reports.unpaid_loans(cleaning.distinct_loans(inputs.loans), inputs.payments, tables.as_date(LATEST_LOAD))


def emi_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    loans, _ = _latest_loans_and_payments(spark, data_dir)
    return reports.emi_coverage_check(loans)


def orphan_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = load_inputs(spark, data_dir, LATEST_LOAD)
    return reports.orphan_loans(cleaning.distinct_loans(inputs.loans), inputs.customers)


# --- over payments ------------------------------------------------------------------


def days_past_due_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.days_past_due_distribution(*_latest_loans_and_payments(spark, data_dir))


def monthly_late_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_late_penalty(*_latest_loans_and_payments(spark, data_dir))


def borrower_payment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    loans, payments = _latest_loans_and_payments(spark, data_dir)
    return reports.borrower_payment_behavior(loans, payments, tables.as_date(LATEST_LOAD))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_balance(*_latest_loans_and_payments(spark, data_dir))


def interest_income_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.interest_income_by_type_year(_loan_snapshots(spark, data_dir), _all_distinct_payments(spark, data_dir))


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_collections(_all_distinct_payments(spark, data_dir))


def first_and_last_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_and_last_payment(_all_distinct_payments(spark, data_dir))


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_gaps(_all_distinct_payments(spark, data_dir))


def payments_after_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    loans, _ = _latest_loans_and_payments(spark, data_dir)
    return reports.payments_after_maturity(loans, _all_distinct_payments(spark, data_dir))


def payment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_split_check(_all_distinct_payments(spark, data_dir))


def duplicate_payment_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_payment_references(_all_distinct_payments(spark, data_dir))


def orphan_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_repayments(all_payments(spark, data_dir), _loan_snapshots(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrivals(tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS), DAILY_LOADS)


def reference_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reference_quality_by_file(tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resent_files(tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS))


def quarantine_bad_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits distinct repayment records into a clean table and a quarantine table.

    Both are written in one pass, partitioned by ``status``; the result lists
    every record with the first rule it broke (NULL when valid).
    """
    staged = reports.quarantine_rules(_all_distinct_payments(spark, data_dir))
    root = new_table_root(spark, "repayments_checked")
    status = F.when(F.col("rule").isNull(), "clean").otherwise("quarantine")
    staged.withColumn("status", status).write.partitionBy("status").parquet(root)
    return spark.read.parquet(root).drop("status")


# --- across loads and inside one delivery ------------------------------------------


def _dates(loads):
    return [tables.as_date(d) for d in loads]


def customer_moves(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    snaps = _borrower_snapshots(spark, data_dir).where(F.col("load_date").isin(_dates(loads)))
    cleaned = snaps.select(
        "load_date",
        "CustomerID",
        cleaning.capitalize_words("CustomerName").alias("CustomerName"),
        *[F.col(f"CustomerLocation.{f}").alias(f) for f in ("City", "State", "Country")],
    ).distinct()
    return snapshots.customer_moves(cleaned, _dates(loads))


def delivery_drift(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    """How far each field's values moved since the load before, to catch faulty deliveries before they close loans."""
    customers = _borrower_snapshots(spark, data_dir).select("load_date", "CustomerID", "CustomerName", "CustomerLocation")
    both = {"customers": cleaning.split_location(customers), "loans": _loan_snapshots(spark, data_dir).select("load_date", *LOAN_FIELDS)}
    drifts = [snapshots.delivery_drift(df.where(F.col("load_date").isin(_dates(loads))), name, _dates(loads)) for name, df in both.items()]
    return drifts[0].unionByName(drifts[1])


def unapplied_payment_matches(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """A proposed loan for each payment that names no known loan.

    The payments without a loan are stored first: the matching needs them several times,
    and Spark then plans its joins by their true size.
    """
    loans = single_record_loans(tables.loans_of_load(_loan_snapshots(spark, data_dir), load_date))
    orphans = orphan_repayments(spark, data_dir)
    root = new_table_root(spark, "unapplied_payments")
    orphans.write.parquet(root)
    return matching.unapplied_payment_matches(spark.read.schema(orphans.schema).parquet(root), loans, all_payments(spark, data_dir))


def loan_status_transitions(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    snaps = _loan_snapshots(spark, data_dir).where(F.col("load_date").isin(_dates(loads)))
    return snapshots.loan_status_transitions(snaps, _dates(loads))


def conflicting_loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.conflicting_loan_records(_loan_snapshots(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.customer_name_variants(_borrower_snapshots(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Rule violations in one load's raw inputs; stored, then a warning is logged per breach."""
    inputs = load_inputs(spark, data_dir, load_date)
    report = quality.data_quality_report(inputs.customers, inputs.loans, inputs.payments)
    root = new_table_root(spark, "data_quality")
    report.coalesce(1).write.parquet(root)
    stored = spark.read.parquet(root)
    quality.raise_alerts(stored)
    return stored


# --- landed JSON files -----------------------------------------------------------


def _landed(spark, data_dir, dataset):
    files = tables.read_table(spark, data_dir, tables.LANDED_FILES)
    return files.where(F.col("dataset") == dataset) if dataset else files


def _ingest(spark: SparkSession, data_dir: str, dataset: str, name: str) -> DataFrame:
    """Writes the valid files' rows and the invalid files' names and reasons in one pass."""
    flat = envelope.flat_records(_landed(spark, data_dir, dataset), dataset)
    root = new_table_root(spark, name)
    part = F.when(F.col("reason").isNull(), "rows").otherwise("quarantine")
    flat.withColumn("part", part).write.partitionBy("part").parquet(root)
    stored = spark.read.schema(T.StructType([*flat.schema.fields, T.StructField("part", T.StringType())])).parquet(root)
    return stored.where("part = 'rows'").drop("part", "reason")


def ingest_repayment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat repayment rows of every valid landed repayment file; invalid files are quarantined."""
    return _ingest(spark, data_dir, "repayments", "landed_repayments")


def ingest_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat loan rows of every valid landed loan file; invalid files are quarantined."""
    return _ingest(spark, data_dir, "loans", "landed_loans")


def ingest_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat customer rows with the location split out; invalid files are quarantined."""
    rows = _ingest(spark, data_dir, "customers", "landed_customers")
    return cleaning.split_location(rows)


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and readability of every landed file."""
    return envelope.audit_landed(_landed(spark, data_dir, None))


def missed_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment months since origination that received no payment, per loan of the latest load."""
    loans, payments = _latest_loans_and_payments(spark, data_dir)
    return reports.missed_instalments(loans, payments, tables.as_date(LATEST_LOAD))
