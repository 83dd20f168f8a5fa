"""The relations published for SQL users hold what the jobs behind them return."""

from decimal import Decimal

import pytest

from loanbook.plans import detail, history, named
from loanbook.plans.history import FIRST_LOAD


def totals(df, key, amount=None, where=lambda r: True):
    rows = df.collect()
    cents = [round(Decimal(str(r[amount])), 2) for r in rows if where(r) and r[amount] is not None] if amount else []
    return len(rows), len({r[key] for r in rows} - {None}), float(sum(cents)) if cents else None


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_totals_of_published_relations(spark, data_root, data):
    folder = f"{data_root}/{data}"
    got = {r.relation: (r.rows, r.ids, r.amount) for r in named.named_table_totals(spark, folder).collect()}
    stored = history.daily_load(spark, folder)
    assert got["customer"] == totals(detail.clean_customers(spark, folder, FIRST_LOAD), "CustomerID")
    assert got["loan_df_detail"] == totals(detail.loan_detail(spark, folder, FIRST_LOAD), "LoanID", "PrincipalBalPymntLeft")
    assert got["customer_loan"] == totals(stored, "LoanID", "PrincipalBalPymntLeft", lambda r: r.ActiveInd == "Y")
    assert got["loan"] == totals(spark.table("loan"), "LoanID", "LoanAmount")
    assert got["loan_repayment"] == totals(spark.table("loan_repayment"), "LoanID", "PrincipalPayment")
    assert spark.sql("SELECT * FROM loan_repayment WHERE PaymentReferenceNumber = ''").isEmpty()


def test_publishing_again_replaces_the_history(spark):
    row = spark.range(1).selectExpr("'L1' AS LoanID", "'Y' AS ActiveInd")
    empty = spark.createDataFrame([], history.HISTORY_DDL)
    first = empty.unionByName(row, allowMissingColumns=True)
    name = named.publish_history(spark, first, "twice_published")
    before = spark.table(name)
    assert before.count() == 1
    assert named.publish_history(spark, first.union(first), "twice_published") == name
    assert (before.count(), spark.table(name).count()) == (1, 2)
    assert len(spark.table(name).columns) == 20
