"""Golden loan detail worked out by hand, and column-function edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from loanbook.functions import blank_to_null, capitalize_words, maturity_date, strict_date
from loanbook.operators.detail import loan_detail
from loanbook.schemas import CUSTOMER_RECORD, LOAN_RECORD, REPAYMENT_RECORD

# Invented customers, loans and payments; every row exercises one rule.
CUSTOMERS = [
    ("K1", "mira o'dell-ray", ("Oslo", "S", "C")),
    ("K1", "mira o'dell-ray", ("Oslo", "S", "C")),
    ("K2", "JON PARK", None),
    ("K3", "lee wu", ("Rome", "L", "I")),
]
LOANS = [
    ("K1", 1000.0, 7.5, "A1", 12000, "N1", "Active", 1, "Car Loan", 5, "2020-02-29"),
    ("K2", 500.0, 7.5, "A2", 6000, "N2", "Active", 2, "Car Loan", 20, "2021-01-31"),
    ("K2", 250.0, 7.5, "A3", 3000, "N3", "Active", 1, "Car Loan", 10, "2021-06-01"),
    ("K9", 100.0, 7.5, "A4", 1000, "N4", "Active", 1, "Car Loan", 10, "2021-06-01"),
]
PAYMENTS = [
    ("N1", "2020-03-05", 1000.0, 900.0, 100.0, "X1"),
    ("N1", "2020-04-08", 1000.0, 910.0, 90.0, "X2"),
    ("N1", "2020-04-08", 1000.0, 910.0, 90.0, "X2"),
    ("N1", "2020-05-10", 400.0, 350.0, 50.0, ""),
    ("N2", "2021-02-20", 300.0, 270.0, 30.0, "X4"),
    ("N2", "2021-02-20", 200.0, 180.0, 20.0, "X5"),
    ("N2", "2021-04-02", 500.0, 455.0, 45.0, None),
    ("N8", "2021-01-15", 100.0, 90.0, 10.0, "X7"),
]


def test_golden_loan_detail(spark):
    detail = loan_detail(
        spark.createDataFrame(CUSTOMERS, CUSTOMER_RECORD),
        spark.createDataFrame(LOANS, LOAN_RECORD),
        spark.createDataFrame(PAYMENTS, REPAYMENT_RECORD),
    )
    got = {
        r.LoanID: (r.CustomerName, r.CustomerCity, r.PrincipalBalPymntLeft, r.LateEMIPaymntDaysCnt, r.TotalPenaltyPaid, r.PartitialPymntDaysCnt)
        for r in detail.collect()
    }
    assert got == {
        "N1": ("Mira O'dell-ray", "Oslo", 9840.0, 8, 200.0, 1),
        "N2": ("Jon Park", None, 5095.0, None, None, None),
        "N3": ("Jon Park", None, None, None, None, None),
    }


def test_column_functions(spark):
    rows = [
        ("mira o'dell-ray", "", "2020-02-29", 1),
        ("a\tb  c-d", " ", "2023-02-30", 2),
        (None, None, "2023-1-5", None),
        ("ÉLAN vital", "x", "05/03/2022", 3),
    ]
    df = spark.createDataFrame(rows, "name string, ref string, d string, term long")
    out = df.select(
        capitalize_words("name").alias("name"),
        blank_to_null("ref").alias("ref"),
        strict_date("d").alias("d"),
        maturity_date("d", "term").alias("m"),
    ).collect()
    assert [r.name for r in out] == ["Mira O'dell-ray", "A\tb  C-d", None, "Élan Vital"]
    assert [r.ref for r in out] == [None, " ", None, "x"]
    assert [r.d for r in out] == [dt.date(2020, 2, 29), None, None, None]
    assert [r.m for r in out] == [dt.date(2021, 2, 28), None, None, None]
    assert df.select(blank_to_null("ref", "null").alias("r")).where(F.col("r") == "null").count() == 1


def test_payment_days_have_a_row_only_for_loads_that_see_more(spark):
    from loanbook.operators.metrics import payment_days_by_load

    at = lambda day: dt.datetime(2024, 6, day, tzinfo=dt.timezone.utc)
    # Payments made up for the test: one early, one whose second part and its repeat land later.
    rows = [("L1", "2024-05-02", 5.0, 4.0, 1.0, "a", at(1) - dt.timedelta(days=9))]
    rows += [("L2", "2024-05-03", 7.0, 7.0, 0.0, ref, at(day)) for ref, day in (("b", 1), ("c", 2), ("c", 3))]
    records = spark.createDataFrame(rows, "LoanID string, PaymentDate string, PaymentAmount double, PrincipalPayment double, InterestPayment double, PaymentReferenceNumber string, landed_at timestamp")
    days = payment_days_by_load(records, [f"2024-06-0{n}" for n in range(1, 5)])
    found = {(r.LoanID, r.first_load.day, r.next_load and r.next_load.day, r.payments, float(r.amount)) for r in days.collect()}
    assert found == {("L1", 1, None, 1, 5.0), ("L2", 2, 3, 1, 7.0), ("L2", 3, None, 2, 14.0)}
