"""Hand-worked cases of reports that no reference SQL covers."""

import datetime as dt

from loanbook.operators import reports
from loanbook.plans import reports as jobs
from loanbook.schemas import REPAYMENT_RECORD
from loanbook.sources import tables


def test_missed_instalments(spark):
    loans = spark.createDataFrame(
        [
            ("skipped", "B1", "Active", "2024-01-10", 5),  # owes February to May, missed March
            ("matured", "B2", "Active", "2022-05-10", 1),  # owes twelve months, not the years since
            ("closed", "B3", "Closed", "2024-01-10", 5),  # owes nothing after its last payment in March
            ("never paid", "B4", "Closed", "2024-01-10", 5),
        ],
        "LoanID string, BorrowerID string, LoanStatus string, OriginationDate string, LoanTerm long",
    )
    paid = {"skipped": ["2024-02-10", "2024-04-10", "2024-05-10"], "matured": ["2022-06-10", "2023-05-10"], "closed": ["2024-02-10", "2024-03-10"]}
    rows = [(loan, day, 10.0, 8.0, 2.0, None) for loan, days in paid.items() for day in days]
    payments = spark.createDataFrame(
        rows,
        "LoanID string, PaymentDate string, PaymentAmount double, PrincipalPayment double, InterestPayment double, PaymentReferenceNumber string",
    )
    got = reports.missed_instalments(loans, payments, dt.date(2024, 6, 5)).collect()
    assert {r.LoanID: (r.expected_months, r.paid_months, r.missed_months) for r in got} == {
        "skipped": (4, 3, 1),
        "matured": (12, 2, 10),
        "closed": (2, 2, 0),
        "never paid": (0, 0, 0),
    }


def test_orphans_with_nulls_and_repeats_come_once(spark):
    known, unknown = ("L1", "2024-01-10", 1.0, None, None, None), ("L2", "2024-01-10", 1.0, None, None, None)
    rows = [known, ("L1", None, *known[2:]), unknown, ("L2", None, *unknown[2:]), (None, "2024-01-10", 1.0, None, None, "R"), (None,) * 6]
    loans = spark.createDataFrame([("L1",), ("L1",), (None,)], "LoanID string")
    found = reports.orphan_repayments(spark.createDataFrame(rows * 2, REPAYMENT_RECORD), loans).collect()
    reason = lambda r: "null_loan" if r[0] is None else "unknown_loan"
    assert len(found) == 4 and {tuple(r) for r in found} == {(*r, reason(r)) for r in rows[2:]}


def test_matching_unapplied_payments_reads_few_times(spark, sf0001, monkeypatch):
    """Once to look the loans up, once for the payments without one, and once for the months in which loans were paid."""
    read, payments = spark.sparkContext.accumulator(0), jobs.all_payments

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(jobs, "all_payments", lambda *given: (rows := payments(*given)).mapInArrow(counted, rows.schema))
    jobs.unapplied_payment_matches(spark, sf0001).collect()
    assert read.value <= 3 * tables.read_table(spark, sf0001, tables.REPAYMENT_RECORDS).count()
