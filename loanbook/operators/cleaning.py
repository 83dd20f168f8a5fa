"""Cleaning of the three delivered record types.

Every function is a lazy DataFrame transform. De-duplication is an aggregate on
all columns, so Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import blank_to_null, capitalize_words
from loanbook.schemas import LOAN_FIELDS, LOCATION_FIELDS, REPAYMENT_FIELDS


def explode_records(envelope: DataFrame, array_column: str, *keep: str) -> DataFrame:
    """One row per element of an array-of-struct column; a NULL or empty array gives none.

    A NULL element gives one row of NULL fields.
    """
    element = F.explode(F.col(array_column)).alias("_record")
    return envelope.select(*keep, element).select(*keep, "_record.*")


def split_location(customers: DataFrame, location: str = "CustomerLocation") -> DataFrame:
    """Lifts City, State and Country out of the nested location; all NULL when it is NULL."""
    others = [c for c in customers.columns if c != location]
    return customers.select(*others, *[F.col(f"{location}.{f}").alias(f) for f in LOCATION_FIELDS])


def clean_customers(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Customers with the location split out, names capitalized per word, repeats removed.

    Names are capitalized before de-duplication, so records that differ only in the
    case of the name collapse into one. ``by`` names columns (such as ``load_date``)
    kept in front and taking part in the de-duplication. Rows are hash-partitioned
    by ``by`` and CustomerID once: that serves both the de-duplication and the join
    to loans on the borrower id.
    """
    flat = split_location(raw.select(*by, "CustomerID", "CustomerName", "CustomerLocation"))
    named = flat.withColumn("CustomerName", capitalize_words("CustomerName"))
    return named.repartition(*by, "CustomerID").dropDuplicates()


def distinct_loans(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct loan records over the eleven loan fields.

    The rows are hash-partitioned by LoanID first: that satisfies the
    de-duplication's distribution (LoanID is one of its keys) and is exactly the
    layout the joins with payments need, so one shuffle serves both. A LoanID has
    only a handful of records, so this partitioning cannot be skewed. ``by`` names
    columns kept in front and taking part in the de-duplication.
    """
    return raw.select(*by, *LOAN_FIELDS).repartition("LoanID").dropDuplicates()


def distinct_payments(raw: DataFrame) -> DataFrame:
    """Distinct repayment records over the six record fields.

    Re-sent files and repeats inside a file count once. Rows are hash-partitioned
    by (LoanID, PaymentDate) before de-duplication: that layout satisfies the
    de-duplication and every later grouping by loan and payment day, so both share
    one shuffle. A loan holding a large share of all payments is spread over as
    many partitions as it has payment dates.
    """
    return raw.select(*REPAYMENT_FIELDS).repartition("LoanID", "PaymentDate").dropDuplicates()


def clean_repayments(raw: DataFrame) -> DataFrame:
    """Distinct repayment records with an exactly empty reference turned into NULL.

    Repeats go first, so a record with '' and an otherwise equal record with NULL
    both remain and become equal.
    """
    return distinct_payments(raw).withColumn(
        "PaymentReferenceNumber", blank_to_null("PaymentReferenceNumber")
    )
