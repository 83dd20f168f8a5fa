"""The cleaned inputs, the loan detail and the loan history under names for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions import utc_instant
from loanbook.operators import cleaning
from loanbook.plans import loads as L
from loanbook.plans.detail import loan_detail_of_load
from loanbook.plans.history import FIRST_LOAD, create_history_table, history_store_from_base
from loanbook.plans.inputs import load_inputs
from loanbook.schemas import DETAIL_SCHEMA
from loanbook.sources.store import new_table_root
from loanbook.sources.views import register_views

_TOTALS = """
SELECT 'customer' AS relation, count(*) AS rows, count(DISTINCT CustomerID) AS ids, CAST(NULL AS DOUBLE) AS amount
FROM customer
UNION ALL
SELECT 'loan', count(*), count(DISTINCT LoanID), CAST(sum(CAST(LoanAmount AS DECIMAL(20, 2))) AS DOUBLE)
FROM loan
UNION ALL
SELECT 'loan_repayment', count(*), count(DISTINCT LoanID), CAST(sum(CAST(PrincipalPayment AS DECIMAL(20, 2))) AS DOUBLE)
FROM loan_repayment
UNION ALL
SELECT 'loan_df_detail', count(*), count(DISTINCT LoanID), CAST(sum(CAST(PrincipalBalPymntLeft AS DECIMAL(20, 2))) AS DOUBLE)
FROM loan_df_detail
UNION ALL
SELECT 'customer_loan', count(*), count(DISTINCT LoanID),
  CAST(sum(CAST(PrincipalBalPymntLeft AS DECIMAL(20, 2))) FILTER (WHERE ActiveInd = 'Y') AS DOUBLE)
FROM {history}
"""


def publish_history(spark: SparkSession, history: DataFrame, schema: str) -> str:
    """Makes ``history`` the content of the table ``customer_loan`` in ``schema``; both are created if absent.

    The rows go to a new folder, to which the table then points. Whoever still reads
    the table's earlier content is not disturbed. Returns the table's full name.
    """
    name, path = f"{schema}.customer_loan", new_table_root(spark, "customer_loan")
    history.write.parquet(path)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{new_table_root(spark, schema)}'")
    create_history_table(spark, name, path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return name


def publish(spark: SparkSession, data_dir: str, load_date: str = FIRST_LOAD, schema: str = "loan_history") -> str:
    """Runs one daily load and names what it used and made; returns the history table's full name.

    ``customer``, ``loan``, ``loan_repayment`` and ``loan_df_detail`` are views of this
    session; ``customer_loan`` in ``schema`` is a table.
    """
    inputs = load_inputs(spark, data_dir, load_date)
    path = new_table_root(spark, "loan_df_detail")
    loan_detail_of_load(spark, data_dir, load_date).write.parquet(path)
    detail = spark.read.schema(DETAIL_SCHEMA).parquet(path)
    register_views(
        {
            "customer": cleaning.clean_customers(inputs.customers),
            "loan": cleaning.distinct_loans(inputs.loans),
            "loan_repayment": cleaning.clean_repayments(inputs.payments),
            "loan_df_detail": detail,
        }
    )
    store = history_store_from_base(spark, data_dir, "named_history")
    L.daily_load(store, detail, load_date, utc_instant(load_date), persist=False)
    return publish_history(spark, store.read(), schema)


def named_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids and money of each published relation, to check a load by."""
    return spark.sql(_TOTALS.format(history=publish(spark, data_dir)))
