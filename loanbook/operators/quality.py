"""Data-quality rules over one load's raw inputs, counted per dataset and rule."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import strict_date

log = logging.getLogger(__name__)


def _rule(dataset: str, rule: str, counted: DataFrame, column: str = "n") -> DataFrame:
    return counted.select(
        F.lit(dataset).alias("dataset"), F.lit(rule).alias("rule"), F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias("violations")
    )


def _records(rows: DataFrame) -> DataFrame:
    """Distinct records with ``_rows``, the number of raw rows carrying each: one shuffle per input."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows"))


def _rule_counts(dataset: str, records: DataFrame, rules: dict) -> DataFrame:
    """Several rules counted in one pass over the record aggregate, one output row per rule.

    ``rules`` maps a rule name to the number of raw rows each distinct record adds.
    """
    counts = records.agg(*[F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in rules.items()])
    rows = [
        F.struct(F.lit(dataset).alias("dataset"), F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations"))
        for n in rules
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _rows_where(cond) -> F.Column:
    return F.when(cond, F.col("_rows"))


def _repeated_key(dataset: str, records: DataFrame, key: str) -> DataFrame:
    """Raw rows whose non-NULL key appears in two or more distinct records."""
    per_key = (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_records"), F.sum("_rows").alias("_rows"))
    )
    return _rule(dataset, "repeated_key", per_key.agg(F.sum(F.when(F.col("_records") >= 2, F.col("_rows"))).alias("n")))


def _orphans(dataset: str, rule: str, records: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Raw rows whose ``column`` is NULL or matches no value of ``known`` (a one-column frame).

    Rows are summed per value before the join, so that a frequent one is one row in it.
    """
    ids = known.where(F.col(column).isNotNull()).distinct()
    orphan = records.groupBy(column).agg(F.sum("_rows").alias("_rows")).join(ids, column, "left_anti")
    return _rule(dataset, rule, orphan.agg(F.sum("_rows").alias("n")))


def data_quality_report(customers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """(dataset, rule, violations) for every rule over raw customers, loans and payments.

    customers and loans: duplicate_row, null_key, repeated_key; loans also
    orphan_loan (BorrowerID NULL or no such customer) and bad_date; repayments:
    duplicate_row, null_key, orphan_payment (LoanID NULL or no such loan),
    blank_reference (exactly '') and bad_date (invalid or NULL). Each input is
    aggregated once into distinct records with their row counts, and every rule
    is counted from that aggregate.
    """
    c, l, p = _records(customers), _records(loans), _records(payments)
    extra_copies = F.col("_rows") - 1
    parts = [
        _rule_counts("customers", c, {"duplicate_row": extra_copies, "null_key": _rows_where(F.col("CustomerID").isNull())}),
        _repeated_key("customers", c, "CustomerID"),
        _rule_counts(
            "loans",
            l,
            {
                "duplicate_row": extra_copies,
                "null_key": _rows_where(F.col("LoanID").isNull()),
                "bad_date": _rows_where(strict_date("OriginationDate").isNull()),
            },
        ),
        _repeated_key("loans", l, "LoanID"),
        _orphans("loans", "orphan_loan", l, "BorrowerID", customers.select(F.col("CustomerID").alias("BorrowerID"))),
        _rule_counts(
            "repayments",
            p,
            {
                "duplicate_row": extra_copies,
                "null_key": _rows_where(F.col("LoanID").isNull()),
                "blank_reference": _rows_where(F.col("PaymentReferenceNumber") == ""),
                "bad_date": _rows_where(strict_date("PaymentDate").isNull()),
            },
        ),
        _orphans("repayments", "orphan_payment", p, "LoanID", loans.select("LoanID")),
    ]
    return reduce(DataFrame.unionByName, parts)


def raise_alerts(report: DataFrame) -> list[str]:
    """Logs a warning per rule with violations and returns the messages (a handful of rows)."""
    messages = [
        f"{r.dataset}.{r.rule}: {r.violations} rows"
        for r in report.where(F.col("violations") > 0).collect()
    ]
    for m in messages:
        log.warning("data quality: %s", m)
    return messages
