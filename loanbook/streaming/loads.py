"""Daily snapshot deliveries merged into the loan history as they land.

Loan and customer deliveries land as any number of files below folders named by
``load_date``. Once both are complete, a marker file announces the date. A
streaming query over the markers merges each announced load, in date order, from
all files of its date and the payments landed before it. The details of all loads
announced since the last batch are computed together, so that catching up on many
days reads the payments once. The history's commit log
records every merged load, so a restarted stream neither repeats a load (it is
already committed) nor skips one (the stream's checkpoint only advances after the
merges are committed). A date announced after a later one was merged is an error.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions import utc_instant
from loanbook.operators.detail import loan_detail
from loanbook.plans.loads import daily_load, stored_detail
from loanbook.schemas import CUSTOMER_RECORD, DETAIL_COLUMNS, LOAN_RECORD
from loanbook.sources.store import VersionedTable

_LOAD = T.StructField("load_date", T.DateType())


def announce_load(spark: SparkSession, marker_dir: str, load_date: str) -> None:
    """Tells the stream that all loan and customer files of ``load_date`` have landed."""
    day = spark.range(1).select(F.lit(str(load_date)).cast("date").alias("load_date"))
    day.coalesce(1).write.mode("append").parquet(marker_dir)


def merge_deliveries(
    spark: SparkSession,
    marker_dir: str,
    loan_dir: str,
    customer_dir: str,
    payments: DataFrame,
    store: VersionedTable,
    checkpoint: str,
) -> VersionedTable:
    """Runs the daily load for every announced load date, in date order.

    ``payments`` holds repayment records with ``landed_at``; each load uses those
    landed before its date.
    """
    markers = spark.readStream.schema(T.StructType([_LOAD])).parquet(marker_dir)

    def delivered(path: str, record: T.StructType) -> DataFrame:
        return spark.read.schema(T.StructType(record.fields + [_LOAD])).parquet(path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = {c.load_date for c in store.commits() if c.load_date}
        days = [day for (day,) in sorted(batch.distinct().collect()) if str(day) not in done]
        if not days:
            return
        detail = loan_detail(delivered(customer_dir, CUSTOMER_RECORD), delivered(loan_dir, LOAN_RECORD), payments, days)
        details = stored_detail(store, detail)
        for day in days:
            of_day = details.where(F.col("load_date") == F.lit(day)).select(*DETAIL_COLUMNS)
            daily_load(store, of_day, str(day), utc_instant(day), persist=False)

    query = (
        markers.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
