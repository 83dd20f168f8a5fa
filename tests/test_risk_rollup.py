"""Default risk rolled up to borrowers and states."""

import pytest

from loanbook.operators.aging import borrower_risk_rollup


def test_risk_is_weighted_by_what_is_left(spark):
    scores = spark.createDataFrame([("L1", 0.2), ("L2", 0.8), ("L3", 0.5), ("L4", 0.9)], "LoanID string, score double")
    rows = [
        ("NY", "B1", "L1", 100.0, 500),
        ("NY", "B1", "L1", 100.0, 500),  # a borrower with two records counts once
        ("NY", "B1", "L2", None, 300),  # nothing repaid yet: the whole amount
        ("NY", "B2", "L3", -5.0, 50),  # overpaid
        (None, "B3", "L4", 10.0, 50),
        (None, "B3", "L5", 10.0, 50),  # has no score
    ]
    detail = spark.createDataFrame(rows, "CustomerState string, BorrowerID string, LoanID string, PrincipalBalPymntLeft double, LoanAmount bigint")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in borrower_risk_rollup(scores, detail).collect()}
    assert got == {
        ("borrower", "NY", "B1"): (2, 400.0, pytest.approx(0.65)),
        ("borrower", "NY", "B2"): (1, 0.0, None),
        ("borrower", None, "B3"): (1, 10.0, pytest.approx(0.9)),
        ("state", "NY", None): (3, 400.0, pytest.approx(0.65)),
        ("state", None, None): (1, 10.0, pytest.approx(0.9)),
    }
