"""Daily loads into the versioned loan history.

A daily load computes the loan detail of its load date, persists it as that
load's snapshot (which also cuts the lineage the merge reads), stages the type-2
merge against the active rows of the current version, and writes the active,
closed and rejected rows in one partitioned write. Row counts for the audit are
read back from the written version (two columns, grouped). The version becomes current
only when its commit line is appended, so a load that dies half-way leaves the
previous version current, and rerunning a committed load is a no-op.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import utc_instant
from loanbook.operators import history as hist
from loanbook.schemas import DETAIL_SCHEMA, HISTORY_COLUMNS
from loanbook.sources.store import Commit, VersionedTable

ACTIVE_SEGMENT = "segment=active"
CLOSED_SEGMENT = "segment=closed"


class EmptySnapshotError(ValueError):
    """A full snapshot without rows would close every loan; it is refused."""


class LateLoadError(ValueError):
    """A load older than the latest one in the history can't be merged any more."""


class BadDeliveryError(ValueError):
    """A load lacks a dataset or has a file that can't be read in full; it is refused."""


def _segments_of(commit: Commit | None) -> tuple[list[str], str | None]:
    if commit is None:
        return [], None
    closed = [s for s in commit.segments if not s.endswith(ACTIVE_SEGMENT)]
    active = [s for s in commit.segments if s.endswith(ACTIVE_SEGMENT)]
    return closed, (active[0] if active else None)


def active_rows(store: VersionedTable, commit: Commit | None) -> DataFrame:
    _, active = _segments_of(commit)
    if active is None:
        return store.spark.createDataFrame([], store.schema)
    return store.spark.read.schema(store.schema).parquet(active)


def _segment_counts(spark: SparkSession, vdir: str) -> dict[tuple[str, str | None], int]:
    """Rows per (segment, action) of a written version: a small read of two columns."""
    try:
        written = spark.read.parquet(vdir)
    except Exception as err:  # a version with no rows at all
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return {}
        raise
    action = F.col("action") if "action" in written.columns else F.lit(None).cast("string")
    rows = written.groupBy("segment", action.alias("action")).count().collect()
    return {(r.segment, r.action): r["count"] for r in rows}


def import_base(store: VersionedTable, base: DataFrame) -> Commit:
    """Takes an existing history table as version 0, split into active and other rows."""
    vdir = store.attempt_dir(0)
    segment = F.when(F.col("ActiveInd") == hist.ACTIVE, F.lit("active")).otherwise(F.lit("closed"))
    base.select(*HISTORY_COLUMNS).withColumn("segment", segment).write.partitionBy("segment").parquet(vdir)
    per_segment = {}
    for (seg, _), n in _segment_counts(store.spark, vdir).items():
        per_segment[seg] = per_segment.get(seg, 0) + n
    segments = []
    if per_segment.get("closed"):
        segments.append(f"{vdir}/{CLOSED_SEGMENT}")
    if per_segment.get("active"):
        segments.append(f"{vdir}/{ACTIVE_SEGMENT}")
    return store.commit(0, segments, counts={"history_rows": sum(per_segment.values()), "dir": vdir})


def persist_snapshot(store: VersionedTable, detail: DataFrame, load_date: str) -> DataFrame:
    """Writes the load's detail to a new folder under the table and reads it back."""
    path = f"{store.root}/snapshots-{time.time_ns()}/load_date={load_date}"
    detail.select(*DETAIL_SCHEMA.fieldNames()).write.parquet(path)
    return store.spark.read.schema(DETAIL_SCHEMA).parquet(path)


def rejects_path(commit: Commit) -> str:
    return f"{commit.counts['dir']}/segment=rejected"


def daily_load(
    store: VersionedTable,
    detail: DataFrame,
    load_date: str,
    as_of: _dt.datetime | None = None,
    allow_empty: bool = False,
    persist: bool = True,
) -> Commit:
    """Merges one load's loan detail into the history and commits a new version.

    ``as_of`` (the closing time of replaced versions) defaults to now. A load whose
    date was committed before, as the latest or earlier, changes nothing; one that is
    older than the latest but was never committed is refused, as later versions
    already stand on its absence.
    ``persist=False`` takes ``detail`` as already stored (see ``persist_snapshots``).
    """
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    current = store.current()
    for done in store.commits():
        if done.load_date == str(load_date):
            return done
    if current is not None and current.load_date is not None and str(load_date) < current.load_date:
        raise LateLoadError(f"load {load_date} comes after {current.load_date} was merged")
    snapshot = persist_snapshot(store, detail, str(load_date)) if persist else detail
    if not allow_empty and snapshot.isEmpty():
        raise EmptySnapshotError(f"load {load_date} delivered no loan rows")

    version = (current.version + 1) if current else 1
    vdir = store.attempt_dir(version)
    staged = hist.stage_type2_merge(active_rows(store, current), snapshot, as_of)
    segment = (
        F.when(F.col("action") == "closed", F.lit("closed"))
        .when(F.col("action") == "rejected", F.lit("rejected"))
        .otherwise(F.lit("active"))
    )
    written = staged.where(F.col("action") != "matched").withColumn("segment", segment)
    written.write.partitionBy("segment").parquet(vdir)
    per_action = {a: n for (_, a), n in _segment_counts(store.spark, vdir).items()}
    counts = {a: per_action.get(a, 0) for a in ("kept", "closed", "inserted", "rejected")}
    snapshot_rows = snapshot.count()
    previous_rows = current.counts.get("history_rows", 0) if current else 0
    counts.update(snapshot_rows=snapshot_rows, history_rows=previous_rows + counts["inserted"], dir=vdir)

    closed_segments, _ = _segments_of(current)
    segments = list(closed_segments)
    if counts["closed"] > 0:
        segments.append(f"{vdir}/{CLOSED_SEGMENT}")
    if counts["kept"] + counts["inserted"] > 0:
        segments.append(f"{vdir}/{ACTIVE_SEGMENT}")
    return store.commit(version, segments, load_date, as_of, counts)


def persist_snapshots(store: VersionedTable, stacked: DataFrame) -> Callable[[str], DataFrame]:
    """Stores the detail of several loads (``load_date`` column) in one write.

    Returns a reader of one load's stored snapshot. Every call writes a new
    folder, so a restarted backfill writes the snapshots it still needs afresh.
    """
    path = f"{store.root}/snapshots-{time.time_ns()}"
    stacked.write.partitionBy("load_date").parquet(path)
    return lambda d: store.spark.read.schema(DETAIL_SCHEMA).parquet(f"{path}/load_date={d}")


def stored_detail(store: VersionedTable, stacked: DataFrame) -> DataFrame:
    """Stores the detail of several loads in one write and reads it back; a load without rows simply has none."""
    path = f"{store.root}/snapshots-{time.time_ns()}"
    stacked.write.partitionBy("load_date").parquet(path)
    return store.spark.read.schema(stacked.schema).parquet(path)


def run_loads(
    store: VersionedTable,
    stacked_detail: Callable[[list[str]], DataFrame],
    loads: Iterable[str],
) -> list[Commit]:
    """Applies daily loads in order with ``as_of`` = each load date at 00:00 UTC.

    Loads up to the last committed load date are skipped, so a backfill stopped
    after any load resumes where it stopped. The snapshots of all remaining loads
    are computed in one plan (``stacked_detail`` of their dates) and stored first.
    """
    current = store.current()
    done = current.load_date if current is not None else None
    todo = [str(d) for d in loads if done is None or str(d) > done]
    if not todo:
        return []
    snapshot_of = persist_snapshots(store, stacked_detail(todo))
    return [daily_load(store, snapshot_of(d), d, utc_instant(d), persist=False) for d in todo]


def audit_rows(store: VersionedTable) -> list[tuple]:
    """(load_date, snapshot_rows, rejected, inserted, closed, kept, history_rows) per committed load."""
    rows = []
    for c in store.commits():
        if c.load_date is None:
            continue
        k = c.counts
        rows.append(
            (
                _dt.date.fromisoformat(c.load_date),
                k["snapshot_rows"],
                k["rejected"],
                k["inserted"],
                k["closed"],
                k["kept"],
                k["history_rows"],
            )
        )
    return rows


def rejected_of(store: VersionedTable, commit: Commit) -> DataFrame:
    """Snapshot rows a committed load refused, with their reason."""
    if not commit.counts.get("rejected"):
        return store.spark.createDataFrame([], DETAIL_SCHEMA).withColumn("reason", F.lit(None).cast("string"))
    return store.spark.read.parquet(rejects_path(commit)).select(
        *DETAIL_SCHEMA.fieldNames(), "reason"
    )


def load_files(store: VersionedTable, files: DataFrame, load_date: str, as_of: _dt.datetime | None = None) -> Commit:
    """Merges one load's JSON files (file_name, dataset, body) into the history.

    Every file is checked before anything is written: the load is refused, with the
    names of the bad files, when one is malformed or lacks its root array, when a
    dataset has no file, or when no loan is left.
    """
    from loanbook.operators.detail import loan_detail
    from loanbook.sources.envelope import audit_landed, parse_landed
    from loanbook.schemas import ENVELOPES

    bad = audit_landed(files).where(F.col("status").isin("corrupt", "no_root"))
    if names := [f"{r['file_name']} ({r['status']})" for r in bad.orderBy("file_name").limit(20).collect()]:
        raise BadDeliveryError(f"load {load_date} has bad files: {', '.join(names)}")
    there = {r["dataset"] for r in files.select("dataset").distinct().collect()}
    if missing := sorted(set(ENVELOPES) - there):
        raise BadDeliveryError(f"load {load_date} has no files of {', '.join(missing)}")
    customers, loans, payments = (
        parse_landed(files.where(F.col("dataset") == name), name)[0].drop("file_name") for name in ("customers", "loans", "repayments")
    )
    return daily_load(store, loan_detail(customers, loans, payments), load_date, as_of)


def daily_load_from_files(
    spark: SparkSession,
    customer_path: str,
    loan_path: str,
    repayment_path: str,
    store: VersionedTable,
    load_date: str,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """The whole daily job: three JSON deliveries to the merged history, reported by borrower.

    See ``load_files`` for the deliveries that are refused.
    """
    paths = {"customers": customer_path, "loans": loan_path, "repayments": repayment_path}
    parts = [
        spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file_name"), F.lit(name).alias("dataset"), F.col("value").alias("body"))
        for name, path in paths.items()
    ]
    load_files(store, parts[0].unionByName(parts[1]).unionByName(parts[2]), load_date, as_of)
    return store.read().orderBy(F.col("BorrowerID").asc_nulls_first())
