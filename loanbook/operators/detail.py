"""The loan detail: one row per loan with its borrower, terms and repayment metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.cleaning import clean_customers, distinct_loans, distinct_payments
from loanbook.operators.metrics import loan_record_metrics, loan_record_metrics_by_load, payment_days, payment_days_by_load
from loanbook.schemas import DESCRIPTIVE_COLUMNS, DETAIL_COLUMNS, LOAN_FIELDS
from loanbook.sources.tables import as_date


def _customer_as_borrower() -> list:
    return [
        F.col("CustomerID").alias("BorrowerID"),
        F.col("CustomerName"),
        F.col("City").alias("CustomerCity"),
        F.col("State").alias("CustomerState"),
        F.col("Country").alias("CustomerCountry"),
    ]


def _with_borrower(loans: DataFrame, customers: DataFrame, columns: list[str], by: Sequence[str] = ()) -> DataFrame:
    """Inner equi-join of loans to cleaned customers on BorrowerID = CustomerID.

    Loans without a known borrower and customers without loans drop out; NULL ids
    never match. Spark picks the join strategy; adaptive execution turns it into a
    broadcast only when the customer side measures small at run time.
    """
    borrowers = customers.select(*by, *_customer_as_borrower())
    return loans.join(borrowers, [*by, "BorrowerID"]).select(*by, *columns)


def customer_loans(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Each loan record paired with its borrower's cleaned customer record (14 columns)."""
    return _with_borrower(loans.select(*LOAN_FIELDS), customers, DESCRIPTIVE_COLUMNS)


def loan_detail_from_clean(customers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loan detail from cleaned customers, distinct loans and distinct payments.

    Metrics are computed per loan record before the borrower join, so each
    (loan record, customer record) pair carries its own record's metrics.
    """
    metrics = loan_record_metrics(loans, payment_days(payments))
    return _with_borrower(metrics, customers, DETAIL_COLUMNS)


def loan_detail(
    raw_customers: DataFrame, raw_loans: DataFrame, raw_payments: DataFrame, loads: Sequence[str] | None = None
) -> DataFrame:
    """The 18-column loan detail from raw customer, loan and repayment records.

    Customers are cleaned (names capitalized, repeats dropped), loans and payments
    de-duplicated, and the metrics attached per loan record. Unordered: sort only
    the final report. With ``loads``, customers and loans carry their ``load_date`` and
    payments their ``landed_at``, and one pass gives the detail of all those loads (see
    ``loan_detail_by_load``).
    """
    if loads is not None:
        return loan_detail_by_load(raw_customers, raw_loans, raw_payments, loads)
    return loan_detail_from_clean(
        clean_customers(raw_customers), distinct_loans(raw_loans), distinct_payments(raw_payments)
    )


def loan_detail_by_load(
    customer_snapshots: DataFrame, loan_snapshots: DataFrame, records: DataFrame, loads: Sequence[str]
) -> DataFrame:
    """The loan detail of several daily loads in one plan, with ``load_date`` in front.

    Load D takes the customers and loans delivered with D and the payments landed
    before D 00:00 UTC. The repayment records are de-duplicated and summed once for
    all loads (``payment_days_by_load``); snapshots are cleaned per load.
    """
    dates = [as_date(d) for d in loads]
    by = ["load_date"]
    customers = clean_customers(customer_snapshots.where(F.col("load_date").isin(dates)), by)
    loans = distinct_loans(loan_snapshots.where(F.col("load_date").isin(dates)), by)
    metrics = loan_record_metrics_by_load(loans, payment_days_by_load(records, dates))
    return _with_borrower(metrics, customers, DETAIL_COLUMNS, by)
