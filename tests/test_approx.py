"""Approximate answers stay within their stated error bounds; default scores rank well."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from loanbook.operators import models
from loanbook.operators.cleaning import distinct_payments
from loanbook.plans import models as jobs
from loanbook.plans.detail import loan_detail_of_load
from loanbook.plans.inputs import all_payments
from loanbook.sources import tables


def test_distinct_borrowers_within_bounds(spark, sf001):
    got = {r.CustomerState: r.borrowers for r in jobs.approx_distinct_borrowers_by_state(spark, sf001).collect()}
    exact = {
        r.CustomerState: r.n
        for r in loan_detail_of_load(spark, sf001, "2024-06-04").groupBy("CustomerState").agg(F.countDistinct("BorrowerID").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 10 else 0.1 * n), (k, got[k], n)


def _rank_ok(values, v, p, slack):
    values = sorted(values)
    n = len(values)
    exact_rank = max(1, math.ceil(p * n))
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and min(abs(r - exact_rank) for r in ranks) <= slack * n + 1


def test_late_day_percentiles_within_rank_error(spark, sf001):
    detail = loan_detail_of_load(spark, sf001, "2024-06-04").where(F.col("LateEMIPaymntDaysCnt").isNotNull())
    groups = defaultdict(list)
    for r in detail.select("LoanType", "LateEMIPaymntDaysCnt").collect():
        groups[r.LoanType].append(r.LateEMIPaymntDaysCnt)
    for r in jobs.approx_late_days_percentiles(spark, sf001).collect():
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(groups[r.LoanType], v, p, 0.01), (r.LoanType, p, v)


def test_payment_deciles_within_rank_error(spark, sf001):
    amounts = [
        r.PaymentAmount
        for r in distinct_payments(all_payments(spark, sf001)).where(F.col("PaymentAmount") > 0).select("PaymentAmount").collect()
    ]
    rows = jobs.approx_payment_amount_deciles(spark, sf001).collect()
    assert [r.decile for r in rows] == list(range(1, 10))
    for r in rows:
        assert _rank_ok(amounts, r.amount, r.decile / 10, 0.001), (r.decile, r.amount)


def test_heavy_hitters_exact_and_complete(spark, sf001):
    records = tables.read_table(spark, sf001, tables.REPAYMENT_RECORDS).where(F.col("LoanID").isNotNull())
    n = records.count()
    exact = {r.LoanID: r.c for r in records.groupBy("LoanID").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.LoanID: r.rows for r in jobs.approx_heavy_hitter_loans(spark, sf001).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    for k, rows in got.items():
        assert exact[k] >= 0.009 * n and abs(rows - exact[k]) <= 0.001 * n


def test_default_scores_rank_defaults_first(spark, sf001):
    scores = jobs.default_risk_scoring(spark, sf001)
    rows = scores.collect()
    assert {r.fold for r in rows} <= set(range(5)) and all(0.0 <= r.score <= 1.0 for r in rows)
    assert models.area_under_roc(scores) >= 0.85
