"""Report jobs of the loan detail and its parts, run on the delivered tables.

Each job takes a SparkSession and the folder holding the input tables and
returns a lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import cleaning, detail, metrics
from loanbook.plans.inputs import all_payments, load_inputs
from loanbook.plans.schedule import DAILY_LOADS, LATEST_LOAD
from loanbook.sources import tables


def clean_customers(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """The latest customer file cleaned, ordered by CustomerID."""
    return cleaning.clean_customers(load_inputs(spark, data_dir, load_date).customers).orderBy("CustomerID")


def clean_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All repayment records, repeats removed and empty references made NULL."""
    return cleaning.clean_repayments(all_payments(spark, data_dir))


def _loans_and_days(spark: SparkSession, data_dir: str, load_date: str):
    inputs = load_inputs(spark, data_dir, load_date)
    loans = cleaning.distinct_loans(inputs.loans)
    payments = cleaning.distinct_payments(inputs.payments)
    return loans, payments


def principal_balance(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Principal paid and left per loan that has received payments."""
    loans, payments = _loans_and_days(spark, data_dir, load_date)
    return metrics.principal_balance(loans, metrics.payment_days(payments))


def late_payments(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Every payment made after its loan's due day, with days late and daily penalty."""
    loans, payments = _loans_and_days(spark, data_dir, load_date)
    return metrics.late_payments(loans, metrics.payment_days(payments))


def late_penalty_per_loan(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Summed late days and penalty owed per loan paid late at least once."""
    loans, payments = _loans_and_days(spark, data_dir, load_date)
    return metrics.late_penalty_per_loan(loans, metrics.payment_days(payments))


def partial_payment_days(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Number of partial-payment dates per loan."""
    loans, payments = _loans_and_days(spark, data_dir, load_date)
    return metrics.partial_payment_days(loans, metrics.payment_days(payments))


def customer_loans(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Loans of the load paired with their borrower's cleaned record."""
    inputs = load_inputs(spark, data_dir, load_date)
    return detail.customer_loans(cleaning.clean_customers(inputs.customers), cleaning.distinct_loans(inputs.loans))


def loan_maturity(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Maturity date of every loan of the load."""
    return metrics.loan_maturity(load_inputs(spark, data_dir, load_date).loans)


def loan_detail_of_loads(spark: SparkSession, data_dir: str, loads) -> DataFrame:
    """Unordered loan detail of several loads, stacked with ``load_date`` in front."""
    return detail.loan_detail_by_load(
        tables.read_table(spark, data_dir, tables.BORROWER_SNAPSHOTS),
        tables.read_table(spark, data_dir, tables.LOAN_SNAPSHOTS),
        tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS),
        loads,
    )


def loan_detail_of_load(spark: SparkSession, data_dir: str, load_date: str) -> DataFrame:
    """Unordered loan detail of one load."""
    return loan_detail_of_loads(spark, data_dir, [load_date]).drop("load_date")


def loan_detail(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """The loan detail of the latest load, ordered by BorrowerID (NULL first)."""
    return loan_detail_of_load(spark, data_dir, load_date).orderBy(F.col("BorrowerID").asc_nulls_first())


def loan_detail_by_load(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    """The loan detail of every daily load, stacked with its load date, from one plan."""
    return loan_detail_of_loads(spark, data_dir, loads)
