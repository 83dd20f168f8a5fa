"""History jobs: daily loads, backfills, replays, upserts and history reports.

Each job creates its own table folder under the session's checkpoint folder,
runs the loads (one committed version per load), and returns the stored result
as a lazy read of the written version.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import strict_date, utc_date, utc_instant
from loanbook.operators import history as hist
from loanbook.operators.cleaning import distinct_payments
from loanbook.operators.matching import likely_borrowers
from loanbook.plans import loads as L
from loanbook.plans.detail import loan_detail_of_load, loan_detail_of_loads
from loanbook.plans.inputs import all_payments
from loanbook.plans.schedule import DAILY_LOADS
from loanbook.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA, HISTORY_DDL, HISTORY_KEY
from loanbook.sources import tables
from loanbook.sources.store import VersionedTable, new_table_root, shared_root

FIRST_LOAD = DAILY_LOADS[0]


def _by_borrower(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("BorrowerID").asc_nulls_first())


def _stacked_detail(spark: SparkSession, data_dir: str):
    return lambda loads: loan_detail_of_loads(spark, data_dir, loads)


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.LOAN_HISTORY)


def history_store_from_base(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """A fresh versioned history whose version 0 is the stored loan history."""
    store = VersionedTable(spark, new_table_root(spark, name), fresh=True)
    L.import_base(store, stored_history(spark, data_dir))
    return store


def daily_load(spark: SparkSession, data_dir: str, load_date: str = FIRST_LOAD) -> DataFrame:
    """The stored history after merging one daily load, reported by BorrowerID."""
    store = history_store_from_base(spark, data_dir, "daily_load")
    L.daily_load(store, loan_detail_of_load(spark, data_dir, load_date), load_date, utc_instant(load_date))
    return _by_borrower(store.read())


def history_report(spark: SparkSession, data_dir: str, load_date: str = FIRST_LOAD) -> DataFrame:
    """Every stored version, active or closed, after the daily load, ordered by BorrowerID."""
    return daily_load(spark, data_dir, load_date)


def replay_safe_load(spark: SparkSession, data_dir: str, load_date: str = FIRST_LOAD) -> DataFrame:
    """The daily load run twice, as a retry would: the second run changes nothing."""
    store = history_store_from_base(spark, data_dir, "replay_safe_load")
    as_of = utc_instant(load_date)
    for _ in range(2):
        L.daily_load(store, loan_detail_of_load(spark, data_dir, load_date), load_date, as_of)
    return store.read()


def create_history_table(spark: SparkSession, name: str, location: str) -> None:
    """Creates the 20-column history table at ``location`` if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({HISTORY_DDL}) USING parquet LOCATION '{location}'")


def open_versions(spark: SparkSession, data_dir: str, load_date: str = FIRST_LOAD) -> DataFrame:
    """First load into an empty history: every detail row becomes an active version."""
    name = f"loan_history_{uuid.uuid4().hex[:12]}"
    create_history_table(spark, name, f"{shared_root(spark)}/loanbook/{name}")
    hist.open_versions(loan_detail_of_load(spark, data_dir, load_date)).write.insertInto(name)
    return spark.table(name)


def merge_history(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    """Type-2 history over all daily loads, starting from an empty table."""
    store = VersionedTable(spark, new_table_root(spark, "merge_history"), fresh=True)
    L.run_loads(store, _stacked_detail(spark, data_dir), loads)
    return store.read()


def backfill(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> VersionedTable:
    """Runs every daily load in order against the stored history; returns the table."""
    store = history_store_from_base(spark, data_dir, "backfill")
    L.run_loads(store, _stacked_detail(spark, data_dir), loads)
    return store


def backfill_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history after all daily loads, as after an outage."""
    return backfill(spark, data_dir).read()


def payments_with_terms_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the instalment, rate, status and city of its loan on that day, by the history after all loads."""
    payments = distinct_payments(all_payments(spark, data_dir)).where(strict_date("PaymentDate").isNotNull())
    return hist.payments_with_terms_then(backfill_loads(spark, data_dir), payments)


def likely_borrowers_of_orphans(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    """For each load's loans without a known borrower, the customers who most resemble the stored one."""
    of_loads = F.col("load_date").isin([tables.as_date(d) for d in loads])
    customers = tables.read_table(spark, data_dir, tables.BORROWER_SNAPSHOTS).where(of_loads)
    loans = tables.read_table(spark, data_dir, tables.LOAN_SNAPSHOTS).where(of_loads).select("load_date", "LoanID", "BorrowerID").distinct()
    ids = customers.select("load_date", F.col("CustomerID").alias("BorrowerID")).where("BorrowerID IS NOT NULL").distinct()
    orphans = loans.join(ids, ["load_date", "BorrowerID"], "left_anti").select("load_date", "LoanID", "BorrowerID")
    people = customers.select("load_date", "CustomerID", "CustomerName", "CustomerLocation.State")
    return likely_borrowers(orphans, stored_history(spark, data_dir), people)


def current_loan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active versions after all daily loads."""
    return backfill(spark, data_dir).read().where(F.col("ActiveInd") == hist.ACTIVE)


def history_versions_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, active versions and last closing time per loan key after all loads."""
    return hist.versions_per_key(backfill(spark, data_dir).read())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted, closed, kept and rejected by each daily load of the backfill."""
    store = backfill(spark, data_dir)
    schema = (
        "load_date date, snapshot_rows bigint, rejected bigint, inserted bigint, "
        "closed bigint, kept bigint, history_rows bigint"
    )
    return spark.createDataFrame(L.audit_rows(store), schema)


def rejected_snapshot_keys(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    """Detail rows each daily load refuses because their key is NULL or repeated."""
    stacked = loan_detail_of_loads(spark, data_dir, loads)
    return hist.rejected_rows(stacked, by=["load_date"]).select("load_date", "reason", *DETAIL_COLUMNS)


def loan_changes_between_loads(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    """Every loan key of each consecutive pair of loads as new, changed, unchanged or missing.

    Each load's detail is computed once; a row of load P also stands, relabelled
    with the next load date, as the previous side of the pair (P, next load).
    """
    loads = list(loads)
    stacked = loan_detail_of_loads(spark, data_dir, loads)
    following = F.create_map(
        *[x for p, d in zip(loads, loads[1:]) for x in (F.lit(tables.as_date(p)), F.lit(tables.as_date(d)))]
    )
    previous = stacked.where(F.col("load_date") != F.lit(tables.as_date(loads[-1]))).withColumn(
        "load_date", following[F.col("load_date")]
    )
    current = stacked.where(F.col("load_date") != F.lit(tables.as_date(loads[0])))
    return hist.classify_changes(previous, current, by=["load_date"])


def upsert_loans(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    """Type-1 current-state table: the active stored rows upserted with every daily load."""
    store = VersionedTable(spark, new_table_root(spark, "upsert_loans"), DETAIL_SCHEMA, fresh=True)
    base = stored_history(spark, data_dir).where(F.col("ActiveInd") == hist.ACTIVE).select(*DETAIL_COLUMNS)
    store.write_version(base)
    snapshot_of = L.persist_snapshots(store, loan_detail_of_loads(spark, data_dir, loads))
    for d in loads:
        store.write_version(hist.upsert(store.read(), snapshot_of(d), HISTORY_KEY), d)
    return store.read()


def merge_history_literal(spark: SparkSession, data_dir: str, loads=DAILY_LOADS[:2]) -> DataFrame:
    """The legacy borrower-only merge over two loads from an empty table."""
    store = VersionedTable(spark, new_table_root(spark, "merge_history_literal"), fresh=True)
    snapshot_of = L.persist_snapshots(store, loan_detail_of_loads(spark, data_dir, loads))
    for d in loads:
        snapshot = hist.legacy_snapshot(snapshot_of(d))
        store.write_version(hist.merge_history_literal(store.read(), snapshot, utc_instant(d)), d, utc_instant(d))
    return store.read()


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored history breaking each versioning rule."""
    return hist.integrity_violations(stored_history(spark, data_dir))


def matured_active_loans(spark: SparkSession, data_dir: str, as_of_date: str = FIRST_LOAD) -> DataFrame:
    """Active versions still recorded as Active although their maturity has passed."""
    h = stored_history(spark, data_dir)
    day = tables.as_date(as_of_date)
    return h.where(
        (F.col("ActiveInd") == hist.ACTIVE)
        & (F.col("LoanStatus") == "Active")
        & (F.col("EndDate") < F.lit(utc_instant(day)))
    ).select(
        "LoanID",
        "BorrowerID",
        "EndDate",
        F.datediff(F.lit(day), utc_date("EndDate")).alias("days_overdue"),
    )


def loan_detail_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan history after the daily job has run over each load's JSON files, in date order.

    A load with a bad file, or without files of a dataset, is refused with a warning
    and leaves the history as it was.
    """
    deliveries = tables.read_table(spark, data_dir, "load_deliveries")
    store = VersionedTable(spark, new_table_root(spark, "file_history"), fresh=True)
    for (day,) in sorted(deliveries.select("load_date").distinct().collect()):
        files = deliveries.where(F.col("load_date") == F.lit(day)).select("file_name", "dataset", "body")
        try:
            L.load_files(store, files, str(day), utc_instant(day))
        except (L.BadDeliveryError, L.EmptySnapshotError) as refused:
            logging.getLogger(__name__).warning("%s", refused)
    return _by_borrower(store.read())
