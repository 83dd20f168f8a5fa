"""Loan-history maintenance: type-2 versioning, the borrower-only legacy merge,
keyed type-1 upserts, and checks over stored versions.

Every merge stages the stored active rows and the snapshot in one relation and
evaluates each key's fate with window functions partitioned by the key. That is
one shuffle, where a join to find changes plus an anti-join to find inserts
would be two. Window partitions group NULL key parts together, which gives the
NULL-equal-to-NULL key semantics the history needs. Closed rows never enter the
plan: they are immutable.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import maturity_date, strict_date, utc_midnight
from loanbook.schemas import (
    DETAIL_COLUMNS,
    HISTORY_COLUMNS,
    HISTORY_KEY,
    TRACKED_COLUMNS,
)

ACTIVE = "Y"
CLOSED = "N"

# Columns a keyed upsert refreshes on a matched row: the metrics and the location.
UPSERT_COLUMNS = [
    "LateEMIPaymntDaysCnt",
    "PartitialPymntDaysCnt",
    "TotalPenaltyPaid",
    "PrincipalBalPymntLeft",
    "CustomerCity",
    "CustomerState",
    "CustomerCountry",
]

# Columns the legacy borrower-only merge compares, with plain inequality.
LEGACY_COMPARED = [
    "CustomerName",
    "CustomerCity",
    "CustomerState",
    "CustomerCountry",
    "LoanAccountNumber",
    "LoanAmount",
    "InterestRate",
    "LoanTerm",
    "LoanType",
    "LoanStatus",
    "OriginationDate",
    "PrincipalBalPymntLeft",
    "TotalPenaltyPaid",
    "LateEMIPaymntDaysCnt",
]


def _all(conds: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def _any(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def maturity_instant(detail: DataFrame) -> Column:
    """OriginationDate plus LoanTerm years at 00:00 UTC; NULL for an invalid date."""
    return utc_midnight(maturity_date("OriginationDate", "LoanTerm"))


def open_versions(snapshot: DataFrame) -> DataFrame:
    """Snapshot detail rows as active versions ending at maturity; repeats stay repeated."""
    return snapshot.select(
        *DETAIL_COLUMNS, F.lit(ACTIVE).alias("ActiveInd"), maturity_instant(snapshot).alias("EndDate")
    )


def key_is_null(keys: Sequence[str] = HISTORY_KEY) -> Column:
    return _any([F.col(k).isNull() for k in keys])


def rejected_rows(snapshot: DataFrame, keys: Sequence[str] = HISTORY_KEY, by: Sequence[str] = ()) -> DataFrame:
    """Snapshot rows a merge refuses, with ``reason``: a NULL key part, else a repeated key.

    ``by`` names columns that tell several stacked snapshots apart.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*by, *keys))
    reason = F.when(key_is_null(keys), F.lit("null_key")).when(n > 1, F.lit("repeated_key"))
    return snapshot.withColumn("reason", reason).where(F.col("reason").isNotNull())


def accepted_rows(snapshot: DataFrame, keys: Sequence[str] = HISTORY_KEY) -> DataFrame:
    """Snapshot rows with a complete key that occurs once."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return snapshot.withColumn("_n", n).where(~key_is_null(keys) & (F.col("_n") == 1)).drop("_n")


def stage_type2_merge(active: DataFrame, snapshot: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Decides the fate of every active history row and every snapshot row.

    Returns the history columns plus ``action`` and ``reason``:

    - ``kept``: an active row left unchanged, because the snapshot has its key with
      equal tracked values (NULL equal to NULL), or because the snapshot's rows for
      that key are rejected;
    - ``closed``: an active row whose key is absent or changed, now ``N`` ending at ``as_of``;
    - ``inserted``: an accepted snapshot row whose key kept no unchanged active row,
      now ``Y`` ending at maturity;
    - ``matched``: a snapshot row whose version is already stored (written nowhere);
    - ``rejected``: a snapshot row with a NULL key part or a repeated key, with ``reason``.
    """
    stored = active.select(*HISTORY_COLUMNS).withColumn("_snap", F.lit(False))
    incoming = open_versions(snapshot).withColumn("_snap", F.lit(True))
    staged = stored.unionByName(incoming)

    by_key = Window.partitionBy(*HISTORY_KEY)
    tracked = F.struct(*[F.col(c) for c in TRACKED_COLUMNS])
    staged = staged.withColumn("_n_snap", F.count(F.when(F.col("_snap"), F.lit(1))).over(by_key)).withColumn(
        "_new", F.max(F.when(F.col("_snap"), tracked)).over(by_key)
    )
    null_key = key_is_null()
    rejected_key = (F.col("_n_snap") > 0) & (null_key | (F.col("_n_snap") > 1))
    same = _all([F.col(c).eqNullSafe(F.col("_new").getField(c)) for c in TRACKED_COLUMNS])
    unchanged = ~F.col("_snap") & (F.col("_n_snap") == 1) & ~null_key & same
    staged = staged.withColumn("_unchanged", unchanged).withColumn(
        "_key_kept", F.max(F.col("_unchanged").cast("int")).over(by_key)
    )
    action = F.when(
        ~F.col("_snap"),
        F.when(rejected_key | F.col("_unchanged"), F.lit("kept")).otherwise(F.lit("closed")),
    ).otherwise(
        F.when(rejected_key, F.lit("rejected"))
        .when(F.col("_key_kept") == 1, F.lit("matched"))
        .otherwise(F.lit("inserted"))
    )
    reason = F.when(F.col("_snap") & rejected_key, F.when(null_key, F.lit("null_key")).otherwise(F.lit("repeated_key")))
    staged = staged.withColumn("action", action).withColumn("reason", reason)
    closing = F.col("action") == "closed"
    return staged.select(
        *DETAIL_COLUMNS,
        F.when(closing, F.lit(CLOSED)).otherwise(F.col("ActiveInd")).alias("ActiveInd"),
        F.when(closing, F.lit(as_of)).otherwise(F.col("EndDate")).alias("EndDate"),
        "action",
        "reason",
    )


def merge_history(history: DataFrame, snapshot: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Type-2 merge of a full snapshot into a history table, as one lazy DataFrame.

    Closed rows pass unchanged, active rows are kept or closed, accepted new
    versions are inserted, and rejected snapshot rows leave their stored rows alone.
    """
    is_active = F.col("ActiveInd") == ACTIVE
    closed = history.where(~is_active | F.col("ActiveInd").isNull()).select(*HISTORY_COLUMNS)
    staged = stage_type2_merge(history.where(is_active), snapshot, as_of)
    written = staged.where(F.col("action").isin("kept", "closed", "inserted")).select(*HISTORY_COLUMNS)
    return closed.unionByName(written)


def legacy_snapshot(detail: DataFrame) -> DataFrame:
    """Detail rows of each borrower's smallest LoanID, dropping borrowers left with several rows."""
    by_borrower = Window.partitionBy("BorrowerID")
    smallest = detail.where(F.col("BorrowerID").isNotNull()).withColumn(
        "_min", F.min("LoanID").over(by_borrower)
    ).where(F.col("LoanID") == F.col("_min"))
    return (
        smallest.withColumn("_n", F.count(F.lit(1)).over(by_borrower))
        .where(F.col("_n") == 1)
        .select(*DETAIL_COLUMNS)
    )


def merge_history_literal(stored: DataFrame, snapshot: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The legacy merge on BorrowerID alone, reproduced as it behaves.

    Every stored row is closed at ``as_of``; each distinct snapshot row is added as
    active when its borrower is not stored, or when some stored row of that
    borrower differs from it in one of the compared columns by plain inequality (a
    comparison involving NULL never counts). ``snapshot`` must hold at most one
    row per borrower, as ``legacy_snapshot`` gives.
    """
    old = stored.select(*HISTORY_COLUMNS).withColumn("_snap", F.lit(False))
    new = open_versions(snapshot.distinct()).withColumn("_snap", F.lit(True))
    staged = old.unionByName(new)
    by_borrower = Window.partitionBy("BorrowerID")
    compared = F.struct(*[F.col(c) for c in LEGACY_COMPARED])
    staged = staged.withColumn("_new", F.max(F.when(F.col("_snap"), compared)).over(by_borrower))
    differs = _any([F.coalesce(F.col(c) != F.col("_new").getField(c), F.lit(False)) for c in LEGACY_COMPARED])
    staged = staged.withColumn("_differs", ~F.col("_snap") & F.col("_new").isNotNull() & differs)
    staged = staged.withColumn("_has_old", F.max((~F.col("_snap")).cast("int")).over(by_borrower)).withColumn(
        "_any_differs", F.max(F.col("_differs").cast("int")).over(by_borrower)
    )
    keep_new = F.col("_snap") & ((F.col("_has_old") == 0) | (F.col("_any_differs") == 1))
    out = staged.where(~F.col("_snap") | keep_new)
    return out.select(
        *DETAIL_COLUMNS,
        F.when(F.col("_snap"), F.lit(ACTIVE)).otherwise(F.lit(CLOSED)).alias("ActiveInd"),
        F.when(F.col("_snap"), F.col("EndDate")).otherwise(F.lit(as_of)).alias("EndDate"),
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = HISTORY_KEY,
    update_columns: Sequence[str] = UPSERT_COLUMNS,
) -> DataFrame:
    """Keyed type-1 upsert of ``source`` into ``target`` (both with the detail columns).

    Source keys with a NULL part or several rows are left out. A target row whose
    key is in the source takes the source's ``update_columns``, NULLs included (a
    presence marker decides, not ``coalesce``); other target rows stay; source keys
    absent from the target are inserted whole. Applying the same source twice gives
    the same table as once.
    """
    columns = target.columns
    t = target.withColumn("_src", F.lit(False))
    s = source.select(*columns).withColumn("_src", F.lit(True))
    staged = t.unionByName(s)
    by_key = Window.partitionBy(*keys)
    update = F.struct(*[F.col(c) for c in update_columns])
    staged = (
        staged.withColumn("_n_src", F.count(F.when(F.col("_src"), F.lit(1))).over(by_key))
        .withColumn("_new", F.max(F.when(F.col("_src"), update)).over(by_key))
        .withColumn("_has_target", F.max((~F.col("_src")).cast("int")).over(by_key))
    )
    accepted_key = ~key_is_null(keys) & (F.col("_n_src") == 1)
    matched = ~F.col("_src") & accepted_key
    inserted = F.col("_src") & accepted_key & (F.col("_has_target") == 0)
    out = staged.where(~F.col("_src") | inserted)
    return out.select(
        *[
            F.when(matched, F.col("_new").getField(c)).otherwise(F.col(c)).alias(c) if c in update_columns else F.col(c)
            for c in columns
        ]
    )


def classify_changes(previous: DataFrame, current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each key of two consecutive snapshots as new, missing, changed or unchanged.

    Keys with a NULL part or more than one row in either snapshot are left out.
    ``changed_columns`` names the differing tracked columns in detail order. ``by``
    names extra columns that tell snapshot pairs apart, so many consecutive pairs
    are classified in one aggregation.
    """
    by = list(by)
    tracked = F.struct(*[F.col(c) for c in TRACKED_COLUMNS])
    both = previous.select(*by, *HISTORY_KEY, tracked.alias("_v"), F.lit(False).alias("_cur")).unionByName(
        current.select(*by, *HISTORY_KEY, tracked.alias("_v"), F.lit(True).alias("_cur"))
    )
    per_key = (
        both.where(~key_is_null())
        .groupBy(*by, *HISTORY_KEY)
        .agg(
            F.count(F.when(F.col("_cur"), F.lit(1))).alias("_n_cur"),
            F.count(F.when(~F.col("_cur"), F.lit(1))).alias("_n_prev"),
            F.max(F.when(F.col("_cur"), F.col("_v"))).alias("_c"),
            F.max(F.when(~F.col("_cur"), F.col("_v"))).alias("_p"),
        )
        .where((F.col("_n_cur") <= 1) & (F.col("_n_prev") <= 1))
    )
    diffs = F.filter(
        F.array(
            *[
                F.when(~F.col("_c").getField(c).eqNullSafe(F.col("_p").getField(c)), F.lit(c))
                for c in TRACKED_COLUMNS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_n_prev") == 0, F.lit("new"))
        .when(F.col("_n_cur") == 0, F.lit("missing"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    empty = F.array().cast("array<string>")
    return per_key.select(
        *by,
        *HISTORY_KEY,
        change.alias("change"),
        F.when(change == "changed", diffs).otherwise(empty).alias("changed_columns"),
    )


def integrity_violations(history: DataFrame) -> DataFrame:
    """Rows breaking each versioning rule, one row per rule, every rule present.

    ``multiple_active``: active rows of keys with two or more active rows;
    ``closed_without_end``: closed rows without EndDate; ``bad_flag``: ActiveInd
    other than exactly Y or N; ``null_key``: a NULL key part; ``no_active``: rows
    of keys without an active row. Keys group NULL parts together.
    """
    is_active = F.coalesce(F.col("ActiveInd") == ACTIVE, F.lit(False))
    per_key = history.groupBy(*HISTORY_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_active, F.lit(1))).alias("active"),
        F.count(F.when((F.col("ActiveInd") == CLOSED) & F.col("EndDate").isNull(), F.lit(1))).alias("no_end"),
        F.count(F.when(~F.coalesce(F.col("ActiveInd").isin(ACTIVE, CLOSED), F.lit(False)), F.lit(1))).alias("bad"),
    )
    null_key = key_is_null()
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("active") >= 2, F.col("active"))), F.lit(0)).alias("multiple_active"),
        F.coalesce(F.sum("no_end"), F.lit(0)).alias("closed_without_end"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_flag"),
        F.coalesce(F.sum(F.when(null_key, F.col("rows"))), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum(F.when(F.col("active") == 0, F.col("rows"))), F.lit(0)).alias("no_active"),
    )
    rules = ["multiple_active", "closed_without_end", "bad_flag", "null_key", "no_active"]
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])
        ).alias("r")
    ).select("r.*")


def versions_per_key(history: DataFrame) -> DataFrame:
    """Per key: number of versions, of active versions, and the latest closing time."""
    return history.groupBy(*HISTORY_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("ActiveInd") == ACTIVE, F.lit(1))).alias("active"),
        F.max(F.when(F.col("ActiveInd") == CLOSED, F.col("EndDate"))).alias("last_closed"),
    )


def new_rows(snapshot: DataFrame, history: DataFrame, keys: Sequence[str] = HISTORY_KEY) -> DataFrame:
    """Snapshot rows whose key has no active stored row."""
    active = history.where(F.col("ActiveInd") == ACTIVE).select(*keys)
    return snapshot.join(active, list(keys), "left_anti")


def missing_rows(history: DataFrame, snapshot: DataFrame, keys: Sequence[str] = HISTORY_KEY) -> DataFrame:
    """Active stored rows whose key is absent from the snapshot."""
    return history.where(F.col("ActiveInd") == ACTIVE).join(snapshot.select(*keys), list(keys), "left_anti")


def changed_rows(
    snapshot: DataFrame,
    history: DataFrame,
    keys: Sequence[str] = HISTORY_KEY,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Snapshot rows whose key has an active stored row differing in a tracked column (NULL equal to NULL)."""
    s, h = snapshot.alias("s"), history.where(F.col("ActiveInd") == ACTIVE).alias("h")
    same_key = _all([F.col(f"s.{k}") == F.col(f"h.{k}") for k in keys])
    differs = _any([~F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}")) for c in tracked])
    return s.join(h, same_key & differs, "left_semi")


def stamp_closed(rows: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """History rows marked closed (``N``) with ``EndDate`` at ``as_of``."""
    return rows.withColumn("ActiveInd", F.lit(CLOSED)).withColumn("EndDate", F.lit(as_of))


def payments_with_terms_then(history: DataFrame, payments: DataFrame) -> DataFrame:
    """``payments`` with the terms of the loan version that was in force on their day.

    That is the version closed next after the day or, if none was, the active one;
    several rows that tie count as their smallest. The day's version is found once for
    each loan and payment date, by the next closing in time order, and then joined to
    the payments. Payments without a version stay.
    """
    terms = F.struct("EMIAmount", "InterestRate", "LoanStatus", "CustomerCity")
    known = history.where("LoanID IS NOT NULL").groupBy("LoanID", "ActiveInd", F.when(F.col("ActiveInd") == CLOSED, F.col("EndDate")).alias("closed_at"))
    known = known.agg(F.min(terms).alias("terms"))
    closings = known.where((F.col("ActiveInd") == CLOSED) & F.col("closed_at").isNotNull())
    active = known.where(F.col("ActiveInd") == ACTIVE).select("LoanID", F.col("terms").alias("active"))

    days = payments.select("LoanID", "PaymentDate").where("LoanID IS NOT NULL").distinct()
    days = days.select("LoanID", "PaymentDate", utc_midnight(strict_date("PaymentDate")).alias("at"))
    moments = days.unionByName(closings.select("LoanID", F.col("closed_at").alias("at"), F.struct("terms", "closed_at").alias("closing")), allowMissingColumns=True)
    # From the latest moment back; at the same moment the payment comes first, as its version must end later.
    later = Window.partitionBy("LoanID").orderBy(F.desc("at"), F.col("closing").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    then = moments.withColumn("closing", F.last("closing", ignorenulls=True).over(later)).where("PaymentDate IS NOT NULL").join(active, "LoanID", "left")
    then = then.select("LoanID", "PaymentDate", F.coalesce("closing.terms", "active").alias("terms"), "closing.closed_at")
    return payments.join(then, ["LoanID", "PaymentDate"], "left").select(*payments.columns, "terms.*", "closed_at")
