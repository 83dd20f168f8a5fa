"""Approximate aggregates with stated error bounds, on Spark's built-in sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import strict_date

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most n / ACCURACY.
PERCENTILE_ACCURACY = 100_000
# A distinct-count sketch has 2 to this power cells: an error of about 0.8 %, 16 KB at most.
SKETCH_BITS = 14


def approx_distinct_borrowers_by_state(detail: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL borrowers per customer state (HyperLogLog++, 1 % RSD)."""
    return detail.groupBy("CustomerState").agg(
        F.approx_count_distinct("BorrowerID", rsd=DISTINCT_RSD).alias("borrowers")
    )


def approx_late_days_percentiles(detail: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-loan late days, per loan type."""
    q = F.percentile_approx("LateEMIPaymntDaysCnt", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    per_type = detail.where(F.col("LateEMIPaymntDaysCnt").isNotNull()).groupBy("LoanType").agg(q.alias("q"))
    return per_type.select(
        "LoanType", *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def approx_payment_amount_deciles(payments: DataFrame) -> DataFrame:
    """Approximate deciles 1..9 of positive payment amounts over distinct records."""
    deciles = [d / 10 for d in range(1, 10)]
    q = payments.where(F.col("PaymentAmount") > 0).agg(
        F.percentile_approx("PaymentAmount", deciles, PERCENTILE_ACCURACY).alias("q")
    )
    return q.select(F.posexplode("q").alias("pos", "amount")).select(
        (F.col("pos") + 1).cast("int").alias("decile"), "amount"
    )


def heavy_hitter_loans(records: DataFrame, share: float = 0.01) -> DataFrame:
    """LoanIDs carrying at least ``share`` of all rows with a LoanID, with their row counts.

    Counts are exact: a distributed hash aggregation, combined map-side, whose
    memory per task is bounded by spilling. The threshold is a scalar subquery over
    the same counts, so nothing is collected to the driver and no cross join runs.
    """
    counts = records.where(F.col("LoanID").isNotNull()).groupBy("LoanID").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= F.lit(share) * total)


def daily_borrower_sketches(loans: DataFrame, records: DataFrame) -> DataFrame:
    """One distinct-count sketch of the borrowers who paid on each payment date.

    A loan's payments of one day are reduced to one row before the join with its
    borrowers, so a loan that holds a large share of all payments does not weigh.
    """
    borrowers = loans.select("LoanID", "BorrowerID").where("BorrowerID IS NOT NULL").distinct()
    days = records.select("LoanID", strict_date("PaymentDate").alias("day")).where("day IS NOT NULL").distinct()
    return days.join(borrowers, "LoanID").groupBy("day").agg(F.hll_sketch_agg("BorrowerID", SKETCH_BITS).alias("borrowers"))


def borrowers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct borrowers of every month, quarter and year, from the daily sketches alone."""
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in ("month", "quarter", "year")))
    return sketches.select("borrowers", F.inline(periods)).groupBy("period", "start").agg(F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("borrowers"))
