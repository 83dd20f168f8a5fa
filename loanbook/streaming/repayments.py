"""Streaming jobs over repayment files as they land.

The source is a folder where repayment files land as Parquet; each landed file
holds whole source files, named by the ``source_file`` column. Each job is a
Structured Streaming query with a checkpoint, so a stopped job restarts where it
stopped. Every ``foreachBatch`` write goes to a new attempt folder of its batch
id (``loanbook.streaming.batches``): a batch replayed after a failure adds a
second attempt and readers take one attempt per batch, so nothing counts twice
and nothing written earlier is deleted.

Nothing is dropped for arriving late: no watermark is used, because every
payment counts however late it lands, and a repeat must be recognised however
long after the first copy it arrives.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions import days_past_due_day, money, money_sum, strict_date
from loanbook.schemas import REPAYMENT_FIELDS, REPAYMENT_RECORD
from loanbook.streaming.batches import read_batches, read_merged, write_batch, write_merged

LANDED_SCHEMA = T.StructType(
    REPAYMENT_RECORD.fields
    + [T.StructField("landed_at", T.TimestampType()), T.StructField("source_file", T.StringType())]
)
LANDED_COLUMNS = REPAYMENT_FIELDS + ["source_file", "landed_at"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_MONEY = "decimal(38,2)"
#: Files that a batch writes for the day totals of one payment month, at most.
MONTH_FILES = 8
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 8) -> DataFrame:
    """Streaming rows of landed repayment files, oldest files first, ``files_per_trigger`` per batch."""
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .parquet(source_dir)
        .select(*LANDED_COLUMNS)
    )


def run(stream: DataFrame, checkpoint: str, batch: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Runs a stream over everything available now, then stops; resumable from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- landing each file exactly once -----------------------------------------------


def incremental_ingest(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int = 8) -> DataFrame:
    """Lands every repayment file once: a later delivery under a known name is skipped.

    A file's rows share their landing time and may arrive over several batches; the
    ledger at ``root/files`` keeps each name's first landing time, which tells the
    rest of a file from another delivery. The landed rows go to ``root/rows``; the
    checkpoint at ``root/_checkpoint`` makes a restart add nothing. Returns the
    landed table.
    """
    rows_path, files_path = f"{root}/rows", f"{root}/files"
    ledger = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("first_landed", T.TimestampType())])

    def land(batch: DataFrame, batch_id: int) -> None:
        seen = read_merged(spark, files_path, ledger, batch_id)
        here = batch.groupBy("source_file").agg(F.min("landed_at").alias("here"))
        names = here.join(seen, "source_file", "left").select(
            "source_file", F.coalesce("first_landed", "here").alias("first_landed"), F.col("first_landed").isNull().alias("new")
        )
        rows = batch.join(names, "source_file").where(F.col("landed_at") == F.col("first_landed"))
        write_batch(rows.select(*LANDED_COLUMNS), rows_path, batch_id)
        write_merged(names.where("new"), files_path, ledger, batch_id)

    run(landed_stream(spark, source_dir, files_per_trigger), f"{root}/_checkpoint", land)
    return landed_rows(spark, root)


def refresh_loan_metrics(spark: SparkSession, root: str, loans: DataFrame) -> DataFrame:
    """Recomputes the per-loan-record metrics from every landed payment and stores them."""
    from loanbook.operators.cleaning import distinct_payments
    from loanbook.operators.metrics import loan_record_metrics, payment_days

    payments = distinct_payments(landed_rows(spark, root))
    metrics = loan_record_metrics(loans, payment_days(payments))
    path = f"{root}/metrics/refresh={time.time_ns()}"
    metrics.write.parquet(path)
    return spark.read.parquet(path)


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/rows", LANDED_SCHEMA).select(*LANDED_COLUMNS)


# --- distinct records over the whole stream ----------------------------------------

def _earliest_landing():
    return F.min(F.struct("landed_at", "source_file")).alias("first")


def dedup_stream(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int = 8) -> DataFrame:
    """Each distinct six-field record once, with the file and time it first landed.

    A streaming aggregation keyed by the record keeps, in the state store, the
    earliest (landed_at, source_file) seen for it; there is no watermark, so a
    repeat arriving in a re-sent file days later is still recognised. Updated rows
    of each batch are stored under their batch id; the result takes each record's
    earliest row.
    """
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB)
    firsts = landed_stream(spark, source_dir, files_per_trigger).groupBy(*REPAYMENT_FIELDS).agg(_earliest_landing())
    out = f"{root}/records"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run(firsts, f"{root}/_checkpoint", store, mode="update")
    return distinct_records(spark, out)


_FIRST_SCHEMA = T.StructType(
    REPAYMENT_RECORD.fields
    + [
        T.StructField(
            "first",
            T.StructType([T.StructField("landed_at", T.TimestampType()), T.StructField("source_file", T.StringType())]),
        )
    ]
)


def distinct_records(spark: SparkSession, path: str) -> DataFrame:
    stored = read_batches(spark, path, _FIRST_SCHEMA)
    earliest = stored.groupBy(*REPAYMENT_FIELDS).agg(F.min("first").alias("first"))
    return earliest.select(
        *REPAYMENT_FIELDS,
        F.col("first.source_file").alias("first_source_file"),
        F.col("first.landed_at").alias("first_landed_at"),
    )


# --- per-loan metrics kept current --------------------------------------------------


def loan_metric_inputs(loans: DataFrame) -> DataFrame:
    """One row per LoanID: the largest due day (for lateness) and the largest EMI (for partial days)."""
    return loans.where(F.col("LoanID").isNotNull()).groupBy("LoanID").agg(
        F.max("MonthlyPaymentDay").alias("MonthlyPaymentDay"), F.max("EMIAmount").alias("EMIAmount")
    )


def metrics_from_days(days: DataFrame, loans: DataFrame) -> DataFrame:
    """PrincipalPaid, late days and partial days per loan from (LoanID, PaymentDate) totals."""
    joined = days.join(loan_metric_inputs(loans), "LoanID")
    d = strict_date("PaymentDate")
    late = days_past_due_day(d, "MonthlyPaymentDay")
    partial = d.isNotNull() & (F.col("amount") > 0) & (F.col("amount") < money("EMIAmount"))
    out = joined.groupBy("LoanID").agg(
        F.sum("principal").cast("double").alias("PrincipalPaid"),
        F.sum(F.when(d.isNotNull() & (late > 0), late * F.col("payments"))).alias("LateEMIPaymntDaysCnt"),
        F.count(F.when(partial, 1)).alias("_partial"),
    )
    return out.select(
        "LoanID",
        "PrincipalPaid",
        "LateEMIPaymntDaysCnt",
        F.when(F.col("_partial") > 0, F.col("_partial")).alias("PartitialPymntDaysCnt"),
    )


def _day_amounts(days: DataFrame) -> DataFrame:
    """Sums of amount deltas per (LoanID, PaymentDate): the total and how many amounts were non-NULL."""
    return days.groupBy("LoanID", "PaymentDate").agg(F.sum("amount").alias("amount"), F.sum("amount_n").alias("amount_n"))


def _is_partial(total, count, emi):
    return F.coalesce((count > 0) & (total > 0) & (total < money(emi)), F.lit(False))


def loan_metrics_stream(
    spark: SparkSession, source_dir: str, loans: DataFrame, root: str, files_per_trigger: int = 8
) -> DataFrame:
    """Per-loan PrincipalPaid, late days and partial days, brought up to date by every batch.

    The stream de-duplicates records in the state store (no watermark: a repeat is
    recognised however late), so a batch sees only records never seen before.
    Principal and late days add up record by record; a payment day turns partial
    or stops being partial as its total crosses zero or the EMI, so each batch
    reads the earlier totals of only the days it touches (day totals are stored
    by payment month, and late-landing payments are rare) and stores per-loan
    deltas. The result sums the deltas. Work per batch follows the batch, not the
    length of the stream. A batch's own day totals are stored first and everything else
    is computed from those, as each use of the batch itself would go through the whole
    state store again.
    """
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB)
    days_path, deltas_path = f"{root}/days", f"{root}/deltas"
    inputs_path = f"{root}/loans/run={time.time_ns()}"
    loan_metric_inputs(loans).write.parquet(inputs_path)
    inputs = spark.read.parquet(inputs_path)
    fresh_records = landed_stream(spark, source_dir, files_per_trigger).select(*REPAYMENT_FIELDS).dropDuplicates()

    def update(batch: DataFrame, batch_id: int) -> None:
        d = strict_date("PaymentDate")
        new_days = (
            batch.where(F.col("LoanID").isNotNull())
            .groupBy("LoanID", "PaymentDate")
            .agg(
                F.count(F.lit(1)).alias("payments"),
                money_sum("PrincipalPayment").alias("principal"),
                F.count("PrincipalPayment").alias("principal_n"),
                money_sum("PaymentAmount").alias("amount"),
                F.count("PaymentAmount").alias("amount_n"),
            )
            .join(inputs, "LoanID")
            .withColumn("month", F.date_format(d, "yyyy-MM"))
        )
        # A few files for each month, where every task would otherwise write one of its own.
        few = new_days.repartition("month", F.pmod(F.hash("LoanID"), F.lit(MONTH_FILES)))
        write_batch(few.select(*_DAY_SCHEMA.fieldNames()), days_path, batch_id, ["month"])
        day_delta = read_batches(spark, days_path, _DAY_SCHEMA, only=batch_id)
        valid = day_delta.where(F.col("month").isNotNull())
        months = [r[0] for r in valid.select("month").distinct().collect()]
        earlier = _earlier_days(spark, days_path, batch_id, months)
        touched = valid.select("LoanID", "PaymentDate", "amount", "amount_n", "EMIAmount").alias("n").join(
            _day_amounts(earlier).alias("o"), ["LoanID", "PaymentDate"], "left"
        )
        old_total, old_n = F.col("o.amount"), F.coalesce(F.col("o.amount_n"), F.lit(0))
        new_total = F.coalesce(F.col("o.amount"), F.lit(0)) + F.coalesce(F.col("n.amount"), F.lit(0))
        new_n = old_n + F.col("n.amount_n")
        partial_delta = touched.select(
            "LoanID",
            (
                _is_partial(new_total, new_n, "EMIAmount").cast("int") - _is_partial(old_total, old_n, "EMIAmount").cast("int")
            ).alias("partial_delta"),
        )
        late = days_past_due_day(d, "MonthlyPaymentDay")
        is_late = d.isNotNull() & (late > 0)
        additive = day_delta.groupBy("LoanID").agg(
            F.sum("principal").alias("principal"),
            F.sum("principal_n").alias("principal_n"),
            F.sum(F.when(is_late, late * F.col("payments"))).alias("late_days"),
            F.sum(F.when(is_late, F.col("payments"))).alias("late_n"),
        )
        partial = partial_delta.groupBy("LoanID").agg(F.sum("partial_delta").alias("partial_delta"))
        write_batch(additive.join(partial, "LoanID", "left"), deltas_path, batch_id)

    run(fresh_records, f"{root}/_checkpoint", update)
    return current_metrics(spark, deltas_path)


_DAY_SCHEMA = T.StructType(
    [
        T.StructField("LoanID", T.StringType()),
        T.StructField("PaymentDate", T.StringType()),
        T.StructField("payments", T.LongType()),
        T.StructField("principal", T.DecimalType(28, 2)),
        T.StructField("principal_n", T.LongType()),
        T.StructField("amount", T.DecimalType(28, 2)),
        T.StructField("amount_n", T.LongType()),
        T.StructField("MonthlyPaymentDay", T.LongType()),
        T.StructField("EMIAmount", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)
_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("LoanID", T.StringType()),
        T.StructField("principal", T.DecimalType(38, 2)),
        T.StructField("principal_n", T.LongType()),
        T.StructField("late_days", T.LongType()),
        T.StructField("late_n", T.LongType()),
        T.StructField("partial_delta", T.LongType()),
    ]
)


def _earlier_days(spark: SparkSession, days_path: str, batch_id: int, months: list[str]) -> DataFrame:
    """Day totals stored by earlier batches for the given payment months (partition pruning)."""
    return read_batches(spark, days_path, _DAY_SCHEMA, before=batch_id).where(F.col("month").isin(months))


def current_metrics(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Each loan's metrics: the sum of its per-batch deltas, NULL where nothing counted."""
    deltas = read_batches(spark, deltas_path, _DELTA_SCHEMA)
    total = deltas.groupBy("LoanID").agg(
        F.sum("principal").alias("principal"),
        F.sum("principal_n").alias("principal_n"),
        F.sum("late_days").alias("late_days"),
        F.sum("late_n").alias("late_n"),
        F.sum("partial_delta").alias("partial"),
    )
    return total.select(
        "LoanID",
        F.when(F.col("principal_n") > 0, F.col("principal")).cast("double").alias("PrincipalPaid"),
        F.when(F.col("late_n") > 0, F.col("late_days")).cast("bigint").alias("LateEMIPaymntDaysCnt"),
        F.when(F.col("partial") > 0, F.col("partial")).cast("bigint").alias("PartitialPymntDaysCnt"),
    )


# --- totals per landing day --------------------------------------------------------


def landing_day_totals(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int = 8) -> DataFrame:
    """Files, rows and money landed per UTC day, as one-day tumbling windows on ``landed_at``.

    Each batch stores its own sums per day and source file, and the days are added up
    from those when read, so the stream keeps no state. Money is summed exactly.
    """
    out = f"{root}/sums"
    by_file = [F.window("landed_at", "1 day").alias("w"), "source_file"]

    def store(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*by_file).agg(F.count(F.lit(1)).alias("rows"), money_sum("PaymentAmount").alias("amount"))
        write_batch(sums.select("w.start", "w.end", "source_file", "rows", F.col("amount").cast(_MONEY)), out, batch_id)

    run(landed_stream(spark, source_dir, files_per_trigger), f"{root}/_checkpoint", store)
    schema = T.StructType.fromDDL(f"start timestamp, end timestamp, source_file string, rows bigint, amount {_MONEY}")
    days = read_batches(spark, out, schema).groupBy("start", "end")
    totals = days.agg(
        F.countDistinct("source_file").alias("files"), F.sum("rows").alias("rows"), F.sum("amount").cast("double").alias("amount")
    )
    return totals.withColumnsRenamed({"start": "window_start", "end": "window_end"})
