"""Behaviour features per loan and borrower, default-risk scoring and borrower segments.

Features are built with DataFrame aggregations over payment days; models are
Spark MLlib estimators, trained and applied on the cluster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import days_past_due_day, money, strict_date, to_double
from loanbook.operators.metrics import payment_days

FOLDS = 5
NUMERIC_FEATURES = [
    "LoanAmount",
    "InterestRate",
    "LoanTerm",
    "EMIAmount",
    "MonthlyPaymentDay",
    "age_months",
    "payments",
    "pay_months",
    "coverage",
    "days_since_last",
    "late_share",
    "mean_late",
    "partial_days",
    "paid_share",
]

SEGMENT_FEATURES = ["loans", "exposure", "principal_left", "late_days", "partial_days"]


def loan_features(loans: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """One row per loan record: its terms plus repayment behaviour up to ``as_of``.

    Never reads LoanStatus. Missing behaviour (no payments) is filled with neutral
    values so every loan gets a score.
    """
    days = payment_days(payments).where(F.col("pay_date").isNotNull() & (F.col("pay_date") < F.lit(as_of)))
    joined = days.join(loans.select("LoanID", "MonthlyPaymentDay", "EMIAmount"), "LoanID")
    late = days_past_due_day("pay_date", "MonthlyPaymentDay")
    partial = (F.col("amount") > 0) & (F.col("amount") < money("EMIAmount"))
    behaviour = joined.groupBy("LoanID").agg(
        F.sum("payments").alias("payments"),
        F.countDistinct(F.trunc("pay_date", "month")).alias("pay_months"),
        F.max("pay_date").alias("last_paid"),
        F.sum(F.when(late > 0, F.col("payments")).otherwise(0)).alias("late_payments"),
        F.sum(F.when(late > 0, late * F.col("payments")).otherwise(0)).alias("late_days"),
        F.count(F.when(partial, 1)).alias("partial_days"),
        to_double(F.sum("principal")).alias("principal_paid"),
    )
    origin = strict_date("OriginationDate")
    age = F.greatest(F.months_between(F.lit(as_of), origin), F.lit(1.0))
    out = loans.join(behaviour, "LoanID", "left").select(
        "LoanID",
        "LoanType",
        *[F.col(c).cast("double").alias(c) for c in ["LoanAmount", "InterestRate", "LoanTerm", "EMIAmount", "MonthlyPaymentDay"]],
        age.alias("age_months"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("double").alias("payments"),
        F.coalesce(F.col("pay_months"), F.lit(0)).cast("double").alias("pay_months"),
        (F.coalesce(F.col("pay_months"), F.lit(0)) / age).alias("coverage"),
        F.coalesce(F.datediff(F.lit(as_of), F.col("last_paid")).cast("double"), age * 30.0).alias("days_since_last"),
        F.coalesce(F.col("late_payments") / F.col("payments"), F.lit(0.0)).alias("late_share"),
        F.coalesce(F.col("late_days") / F.col("payments"), F.lit(0.0)).alias("mean_late"),
        F.coalesce(F.col("partial_days"), F.lit(0)).cast("double").alias("partial_days"),
        F.coalesce(F.try_divide(F.col("principal_paid").cast("double"), F.col("LoanAmount")), F.lit(0.0)).alias("paid_share"),
    )
    return out.fillna(0.0, subset=NUMERIC_FEATURES).fillna("unknown", subset=["LoanType"])


def fold_of(key: str, folds: int = FOLDS):
    """A stable fold number in [0, folds) from a hash of the key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(folds)).cast("int")


def _classifier() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="LoanType", outputCol="type_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES + ["type_vec"], outputCol="assembled", handleInvalid="keep"),
            StandardScaler(inputCol="assembled", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    )


def out_of_fold_scores(features: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Scores each row with a model trained on the other folds (``label`` and ``fold`` columns given)."""
    parts = []
    for f in range(folds):
        model = _classifier().fit(features.where(F.col("fold") != f))
        scored = model.transform(features.where(F.col("fold") == f))
        parts.append(scored.select("LoanID", "label", "fold", vector_to_array("probability")[1].alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def area_under_roc(scores: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scores.withColumn("label", F.col("label").cast("double"))
    )


def borrower_features(detail: DataFrame) -> DataFrame:
    """Loans, exposure, principal left, late days and partial-payment days of each borrower."""
    per_borrower = detail.where(F.col("BorrowerID").isNotNull()).groupBy("BorrowerID").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("LoanAmount").cast("double").alias("exposure"),
        F.coalesce(F.sum("PrincipalBalPymntLeft"), F.lit(0.0)).alias("principal_left"),
        F.coalesce(F.sum("LateEMIPaymntDaysCnt"), F.lit(0)).cast("double").alias("late_days"),
        F.coalesce(F.sum("PartitialPymntDaysCnt"), F.lit(0)).cast("double").alias("partial_days"),
    )
    return per_borrower.fillna(0.0, subset=SEGMENT_FEATURES)


def borrower_segments(per_borrower: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Borrowers clustered by lateness, partial payments and exposure (standardized k-means).

    The rows of ``borrower_features`` are read several times: pass them stored.
    """
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(per_borrower)
    return model.transform(per_borrower).select("BorrowerID", F.col("segment").cast("int"), *SEGMENT_FEATURES)
