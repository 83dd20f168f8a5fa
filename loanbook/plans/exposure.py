"""The exposure report: what is lent per state and loan type, kept current by what each load changes.

The report is a small versioned table of its own. A load's entry is made of the
entry before it and the history rows that the load inserted or closed; the rest of
the history is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions import money, to_double
from loanbook.plans import loads
from loanbook.plans.detail import loan_detail_of_loads
from loanbook.plans.history import history_store_from_base
from loanbook.plans.schedule import DAILY_LOADS
from loanbook.sources.store import Commit, VersionedTable, new_table_root

GROUP = ["CustomerState", "LoanType"]
_AMOUNTS = [(f"{what}{way}", kind) for way in ("_in", "_out", "") for what, kind in (("loans", T.LongType()), ("principal", T.DecimalType(28, 2)))]
REPORT_SCHEMA = T.StructType(
    [T.StructField("load_date", T.DateType()), *(T.StructField(c, T.StringType()) for c in GROUP), *(T.StructField(*a) for a in _AMOUNTS)]
)


def _counted(rows: DataFrame, loans: str, principal: str) -> DataFrame:
    """``rows`` of the history counted and summed per group."""
    left = F.coalesce(money("PrincipalBalPymntLeft"), F.lit(0))
    return rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias(loans), F.sum(left).alias(principal))


def start_report(report: VersionedTable, history: VersionedTable) -> None:
    """The report's first entry, from the active rows of the history as it stands."""
    totals = _counted(loads.active_rows(history, history.current()), "loans", "principal")
    report.write_version(_entry(totals, None))


def _entry(parts: DataFrame, load_date: str | None) -> DataFrame:
    """``parts`` in the report's columns; amounts that they lack are 0."""
    amounts = [(F.coalesce(F.col(c), F.lit(0)) if c in parts.columns else F.lit(0)).cast(kind).alias(c) for c, kind in _AMOUNTS]
    return parts.select(F.lit(load_date).cast("date").alias("load_date"), *GROUP, *amounts)


def report_load(report: VersionedTable, history: VersionedTable, load: Commit) -> None:
    """Adds the entry of one committed load; a load that has one changes nothing."""
    if load.load_date in {c.load_date for c in report.commits()}:
        return
    spark, folder = history.spark, load.counts["dir"]
    written = T.StructType([*history.schema.fields, T.StructField("action", T.StringType())])
    parts = _entry(report.read().where("loans > 0").select(*GROUP, "loans", "principal"), load.load_date)
    for action, segment, way in (("inserted", loads.ACTIVE_SEGMENT, "in"), ("closed", loads.CLOSED_SEGMENT, "out")):
        if load.counts[action]:
            rows = spark.read.schema(written).parquet(f"{folder}/{segment}").where(F.col("action") == action)
            parts = parts.unionByName(_entry(_counted(rows, f"loans_{way}", f"principal_{way}"), load.load_date))
    sums = parts.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c, _ in _AMOUNTS))
    sums = sums.withColumns({c: F.col(c) + F.col(f"{c}_in") - F.col(f"{c}_out") for c in ("loans", "principal")})
    report.write_version(_entry(sums, load.load_date), load.load_date)


def exposure_from_changes(spark: SparkSession, data_dir: str, load_dates=DAILY_LOADS) -> DataFrame:
    """Loans and principal per state and loan type after each daily load, with what came in and went out."""
    history = history_store_from_base(spark, data_dir, "exposure_history")
    report = VersionedTable(spark, new_table_root(spark, "exposure"), REPORT_SCHEMA, fresh=True)
    start_report(report, history)
    for load in loads.run_loads(history, lambda days: loan_detail_of_loads(spark, data_dir, days), load_dates):
        report_load(report, history, load)
    return reported(report)


def reported(report: VersionedTable) -> DataFrame:
    """The entries of all loads."""
    entries = [path for commit in report.commits() if commit.load_date for path in commit.segments]
    found = report.spark.read.schema(REPORT_SCHEMA).parquet(*entries) if entries else report.spark.createDataFrame([], REPORT_SCHEMA)
    return found.select(*(to_double(F.col(f.name)).alias(f.name) if f.name.startswith("principal") else f.name for f in REPORT_SCHEMA))
