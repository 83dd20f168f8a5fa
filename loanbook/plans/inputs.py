"""Raw inputs of one daily load, read from the delivered tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources import tables


@dataclass(frozen=True)
class LoadInputs:
    """Raw customer, loan and repayment records as one load sees them."""

    customers: DataFrame
    loans: DataFrame
    payments: DataFrame


def load_inputs(spark: SparkSession, data_dir: str, load_date: str) -> LoadInputs:
    """Customers and loans delivered with ``load_date``; payments landed before it."""
    return LoadInputs(
        customers=tables.customers_of_load(tables.read_table(spark, data_dir, tables.BORROWER_SNAPSHOTS), load_date),
        loans=tables.loans_of_load(tables.read_table(spark, data_dir, tables.LOAN_SNAPSHOTS), load_date),
        payments=tables.payments_landed_before(
            tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS), load_date
        ),
    )


def all_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed repayment record, six record fields."""
    return tables.payments_landed_before(tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS), None)
