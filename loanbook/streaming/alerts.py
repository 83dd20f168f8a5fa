"""Alerts on what did not land: instalments without a payment, deliveries without their counterpart.

Nothing arrives that could set off such an alert, so every batch moves a clock, the
latest landing time so far, and looks at what fell due since the batch before. The
clock and the alerts are stored with the batch; a repeated batch finds the same ones.
Deliveries are paired in the order in which they land, so their files must arrive in it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions import strict_date, utc_midnight
from loanbook.schemas import TABLES
from loanbook.sources.envelope import ids_of_files
from loanbook.streaming.batches import latest_attempts, read_batches, read_merged, write_batch, write_merged
from loanbook.streaming.repayments import landed_stream, run

#: Clocks are microseconds since 1970, which no time zone changes.
_CLOCK = T.StructType([T.StructField("clock", T.LongType())])
_ANSWERS = T.StructType([T.StructField("LoanID", T.StringType()), T.StructField("month", T.DateType()), T.StructField("answered_at", T.TimestampType())])
_ALERTS = T.StructType(
    [T.StructField("LoanID", T.StringType()), T.StructField("instalment", T.IntegerType()), T.StructField("due_date", T.DateType()), T.StructField("alerted_at", T.TimestampType())]
)
_RECORDS = T.StructType([T.StructField(c, T.StringType()) for c in ("dataset", "file_name", "id")] + [T.StructField("landed_at", T.TimestampType())])
_HOUR = 3_600_000_000
LANDED_FILE = TABLES["landed_files"]


def _moved_clock(landed: DataFrame, path: str, batch_id: int) -> tuple[int | None, int | None]:
    """The clock before this batch and after it; None while nothing has landed."""
    spark = landed.sparkSession
    before = read_merged(spark, path, _CLOCK, batch_id).agg(F.max("clock")).first()[0]
    here = landed.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    now = max((t for t in (before, here) if t is not None), default=None)
    write_merged(spark.createDataFrame([(now,)], _CLOCK), path, _CLOCK, batch_id)
    return before, now


def _at(clock: int) -> Column:
    return F.timestamp_micros(F.lit(clock))


# --- instalments without a payment --------------------------------------------------


def missed_instalment_alerts(
    spark: SparkSession, source_dir: str, due: DataFrame, root: str, days_allowed: int = 3, files_per_trigger: int = 8
) -> DataFrame:
    """An alert for each instalment of ``due`` (LoanID, instalment, due_date) that no payment answered in time.

    Any positive payment dated in the month of the due date answers it. The alert comes
    ``days_allowed`` days after the due date, at 00:00 UTC, unless such a payment has
    landed before; answered_at tells when one landed after all.
    """
    answers_path, alerts_path, due_path = f"{root}/answers", f"{root}/alerts", f"{root}/due/{_dt.datetime.now():%Y%m%d%H%M%S%f}"
    due.withColumn("alerted_at", utc_midnight(F.date_add("due_date", days_allowed))).sort("alerted_at").write.parquet(due_path)
    due, in_vain = spark.read.parquet(due_path), "answered_at IS NULL OR answered_at >= alerted_at"

    def update(batch: DataFrame, batch_id: int) -> None:
        month = F.trunc(strict_date("PaymentDate"), "month")
        answers = batch.where((F.col("PaymentAmount") > 0) & F.col("LoanID").isNotNull()).groupBy("LoanID", month.alias("month"))
        write_merged(answers.agg(F.min("landed_at").alias("answered_at")).where("month IS NOT NULL"), answers_path, _ANSWERS, batch_id)
        before, now = _moved_clock(batch, f"{root}/clock", batch_id)
        fallen = due.where(F.lit(False) if now is None else F.col("alerted_at") <= _at(now))
        if before is not None:
            fallen = fallen.where(F.col("alerted_at") > _at(before))
        write_batch(_answered(fallen, read_merged(spark, answers_path, _ANSWERS, batch_id + 1)).where(in_vain).drop("answered_at"), alerts_path, batch_id)

    run(landed_stream(spark, source_dir, files_per_trigger), f"{root}/_checkpoint", update)
    # A payment that landed in time but arrived here after the alert takes it back.
    return _answered(read_batches(spark, alerts_path, _ALERTS), read_batches(spark, answers_path, _ANSWERS)).where(in_vain)


def _answered(instalments: DataFrame, answers: DataFrame) -> DataFrame:
    """``instalments`` with answered_at, when the first payment for their month landed."""
    answers = answers.groupBy("LoanID", "month").agg(F.min("answered_at").alias("answered_at"))
    return instalments.withColumn("month", F.trunc("due_date", "month")).join(answers, ["LoanID", "month"], "left").select(*_ALERTS.fieldNames(), "answered_at")


# --- deliveries without their counterpart -------------------------------------------


def unpaired_deliveries(spark: SparkSession, source_dir: str, root: str, hours: int = 24, files_per_trigger: int = 8) -> DataFrame:
    """Customers without a loan file, and borrowers without a customer file, that landed within ``hours``.

    The source holds landed JSON files as rows (``LANDED_FILE``). An id is reported once for
    each file, when the clock has gone ``hours`` past that file; later ones still wait.
    A record without an id has no counterpart.
    """
    records_path, alerts_path, clock_path = f"{root}/records", f"{root}/unpaired", f"{root}/clock"
    wait = hours * _HOUR

    def known(batches: int, since: int | None) -> DataFrame:
        """Records of the first ``batches`` that may be the counterpart of one that landed at ``since`` or later."""
        found = read_merged(spark, records_path, _RECORDS, batches)
        return found if since is None else found.where(F.col("landed_at") >= _at(since - wait))

    def update(batch: DataFrame, batch_id: int) -> None:
        ids = [ids_of_files(batch.where(F.col("dataset") == d), d, field).withColumn("dataset", F.lit(d)) for d, field in (("customers", "CustomerID"), ("loans", "BorrowerID"))]
        files = ids[0].unionByName(ids[1]).join(batch.select("file_name", "landed_at"), "file_name")
        write_merged(files.select("dataset", "file_name", F.explode("ids").alias("id"), "landed_at"), records_path, _RECORDS, batch_id)
        before, now = _moved_clock(files, clock_path, batch_id)
        if now is not None:
            # What landed exactly ``hours`` ago may still find a counterpart in the next batch.
            edge = None if before is None else before - wait
            over = _unpaired(known(batch_id + 1, edge), wait).where(F.col("landed_at") < _at(now - wait))
            write_batch(over if edge is None else over.where(F.col("landed_at") >= _at(edge)), alerts_path, batch_id)

    stream = spark.readStream.schema(LANDED_FILE).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    run(stream, f"{root}/_checkpoint", update)
    reported = read_batches(spark, alerts_path, _RECORDS)
    batches = 1 + max(latest_attempts(spark, clock_path, _CLOCK), default=-1)
    last = read_merged(spark, clock_path, _CLOCK, batches).agg(F.max("clock")).first()[0]
    if last is not None:
        reported = reported.unionByName(_unpaired(known(batches, last - wait), wait).where(F.col("landed_at") == _at(last - wait)))
    return reported


def _unpaired(records: DataFrame, reach: int) -> DataFrame:
    """Those of ``records`` whose id has no record of the other dataset within ``reach`` microseconds."""
    near = Window.partitionBy("id", F.when(F.col("id").isNull(), F.col("file_name"))).orderBy(F.unix_micros("landed_at")).rangeBetween(-reach, reach)
    both = F.count(F.when(F.col("dataset") == "customers", 1)).over(near) * F.count(F.when(F.col("dataset") == "loans", 1)).over(near)
    return records.withColumn("both", both).where("both = 0 OR id IS NULL").drop("both")
