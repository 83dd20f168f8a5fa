"""Access to the delivered snapshot tables and the landed repayment records.

Each daily delivery is a full snapshot tagged with its ``load_date``; repayments
are tagged with the instant their file landed. Selecting a load or a landing
cut-off is a plain filter, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import utc_instant
from loanbook.schemas import CUSTOMER_FIELDS, LOAN_FIELDS, REPAYMENT_FIELDS, TABLES

BORROWER_SNAPSHOTS = "borrower_snapshots"
LOAN_SNAPSHOTS = "loan_snapshots"
REPAYMENT_RECORDS = "repayment_records"
LOAN_HISTORY = "loan_history"
LANDED_FILES = "landed_files"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as Parquet under ``data_dir``, read under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def as_date(day: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(day) if isinstance(day, str) else day


def customers_of_load(snapshots: DataFrame, load_date: str | _dt.date) -> DataFrame:
    """Raw customer records delivered with one daily load."""
    return snapshots.where(F.col("load_date") == F.lit(as_date(load_date))).select(*CUSTOMER_FIELDS)


def loans_of_load(snapshots: DataFrame, load_date: str | _dt.date) -> DataFrame:
    """Raw loan records delivered with one daily load."""
    return snapshots.where(F.col("load_date") == F.lit(as_date(load_date))).select(*LOAN_FIELDS)


def payments_landed_before(records: DataFrame, load_date: str | _dt.date | None) -> DataFrame:
    """Raw repayment records whose file landed before 00:00 UTC of ``load_date``.

    ``None`` keeps every landed record.
    """
    if load_date is not None:
        records = records.where(F.col("landed_at") < F.lit(utc_instant(as_date(load_date))))
    return records.select(*REPAYMENT_FIELDS)
