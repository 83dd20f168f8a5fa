"""Comparisons across daily deliveries and checks inside one delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.schemas import LOAN_FIELDS


def pair_with_previous(stacked: DataFrame, loads: list, date_col: str = "load_date") -> tuple[DataFrame, DataFrame]:
    """Splits rows stacked by load into (previous side, current side) of consecutive pairs.

    Both sides are labelled with the later load date of their pair, so a single
    grouping on that label and a key compares every consecutive pair at once.
    """
    following = F.create_map(*[x for p, d in zip(loads, loads[1:]) for x in (F.lit(p), F.lit(d))])
    previous = stacked.where(F.col(date_col) != F.lit(loads[-1])).withColumn(date_col, following[F.col(date_col)])
    current = stacked.where(F.col(date_col) != F.lit(loads[0]))
    return previous, current


def customer_moves(cleaned: DataFrame, loads: list) -> DataFrame:
    """Customers whose (City, State, Country) changed from one load to the next.

    Only ids with exactly one cleaned record in both loads are compared; NULL
    equals NULL and text is compared exactly.
    """
    loc = F.struct("City", "State", "Country")
    stacked = cleaned.where(F.col("CustomerID").isNotNull()).select("load_date", "CustomerID", loc.alias("loc"))
    previous, current = pair_with_previous(stacked, loads)
    both = previous.withColumn("_cur", F.lit(False)).unionByName(current.withColumn("_cur", F.lit(True)))
    per_id = both.groupBy("load_date", "CustomerID").agg(
        F.count(F.when(~F.col("_cur"), 1)).alias("n_old"),
        F.count(F.when(F.col("_cur"), 1)).alias("n_new"),
        F.max(F.when(~F.col("_cur"), F.col("loc"))).alias("old"),
        F.max(F.when(F.col("_cur"), F.col("loc"))).alias("new"),
    )
    moved = per_id.where(
        (F.col("n_old") == 1)
        & (F.col("n_new") == 1)
        & ~(
            F.col("old.City").eqNullSafe(F.col("new.City"))
            & F.col("old.State").eqNullSafe(F.col("new.State"))
            & F.col("old.Country").eqNullSafe(F.col("new.Country"))
        )
    )
    return moved.select(
        "load_date",
        "CustomerID",
        F.col("old.City").alias("old_city"),
        F.col("old.State").alias("old_state"),
        F.col("old.Country").alias("old_country"),
        F.col("new.City").alias("new_city"),
        F.col("new.State").alias("new_state"),
        F.col("new.Country").alias("new_country"),
    )


def loan_status_transitions(loan_records: DataFrame, loads: list) -> DataFrame:
    """Loans per (load, status before, status after) for ids with one record in both loads."""
    stacked = loan_records.where(F.col("LoanID").isNotNull()).select("load_date", *LOAN_FIELDS).distinct()
    previous, current = pair_with_previous(stacked.select("load_date", "LoanID", "LoanStatus"), loads)
    both = previous.withColumn("_cur", F.lit(False)).unionByName(current.withColumn("_cur", F.lit(True)))
    per_id = both.groupBy("load_date", "LoanID").agg(
        F.count(F.when(~F.col("_cur"), 1)).alias("n_old"),
        F.count(F.when(F.col("_cur"), 1)).alias("n_new"),
        F.max(F.when(~F.col("_cur"), F.struct("LoanStatus"))).alias("old"),
        F.max(F.when(F.col("_cur"), F.struct("LoanStatus"))).alias("new"),
    )
    one_each = per_id.where((F.col("n_old") == 1) & (F.col("n_new") == 1))
    return one_each.groupBy(
        "load_date", F.col("old.LoanStatus").alias("from_status"), F.col("new.LoanStatus").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("loans"))


def conflicting_loan_records(loan_records: DataFrame) -> DataFrame:
    """LoanIDs delivered with two or more distinct records in one load, naming the differing fields."""
    distinct = loan_records.where(F.col("LoanID").isNotNull()).select("load_date", *LOAN_FIELDS).distinct()
    aggs = [F.count(F.lit(1)).alias("records")]
    for c in LOAN_FIELDS:
        aggs += [F.count(c).alias(f"_n_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    per_id = distinct.groupBy("load_date", "LoanID").agg(*aggs).where(F.col("records") >= 2)

    def differs(c: str):
        n = F.col(f"_n_{c}")
        mixed_null = (n > 0) & (n < F.col("records"))
        return F.when(mixed_null | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")), F.lit(c))

    names = F.filter(F.array(*[differs(c) for c in LOAN_FIELDS]), lambda x: x.isNotNull())
    return per_id.select("load_date", "LoanID", "records", names.alias("differing_columns"))


def customer_name_variants(customers: DataFrame) -> DataFrame:
    """Customers whose raw names differ only in case or white space within one load."""
    names = customers.where(F.col("CustomerID").isNotNull() & F.col("CustomerName").isNotNull()).select(
        "load_date", "CustomerID", "CustomerName"
    ).distinct()
    normalized = F.trim(F.regexp_replace(F.lower("CustomerName"), r"(?U)\s+", " "))
    normalized = F.regexp_replace(normalized, r"(?U)^\s+|\s+$", "")
    return (
        names.groupBy("load_date", "CustomerID", normalized.alias("normalized"))
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def delivery_drift(records: DataFrame, dataset: str, loads: list) -> DataFrame:
    """How far the values of each field moved from one load's distinct ``records`` to the next one's.

    The drift is half the summed change of the values' shares: 0 if all keep theirs, 1 if
    no value stays, NULL if either load is empty. NULL counts as a value. Counts are
    compared as whole numbers, so the bounds are exact.
    """
    fields = [c for c in records.columns if c != "load_date"]
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in fields]))
    counts = records.distinct().select("load_date", values).groupBy("load_date", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    before, now = pair_with_previous(counts, loads)
    none = F.lit(0).cast("bigint")
    both = now.withColumn("old", none).unionByName(before.withColumnRenamed("n", "old").withColumn("n", none))
    both = both.groupBy("load_date", "field", "value").agg(F.sum("n").alias("n"), F.sum("old").alias("old"))
    key = ["load_date", "field"]
    sizes = both.groupBy(*key).agg(
        F.sum("n").alias("records"), F.sum("old").alias("previous_records"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls")
    )
    # One row for each load and field.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    moved = both.join(F.broadcast(sizes), key).groupBy(*key).agg(
        F.sum(F.abs(wide("n") * wide("previous_records") - wide("old") * wide("records"))).alias("moved")
    )
    days = records.sparkSession.createDataFrame([(d, c) for d in loads[1:] for c in fields], "load_date date, field string")
    found = days.join(sizes, key, "left").join(moved, key, "left").na.fill(0, ["records", "previous_records", "nulls"])
    drift = F.try_divide(F.col("moved").cast("double"), F.lit(2.0) * F.col("records") * F.col("previous_records"))
    return found.select("load_date", F.lit(dataset).alias("dataset"), "field", "records", "previous_records", "nulls", drift.alias("drift"))
