"""Per-loan repayment metrics: principal left, late days, penalty, partial-payment days.

Payments are first reduced to one row per (LoanID, PaymentDate): a payment day.
A loan's rows therefore number at most its distinct payment dates, so a loan that
holds a large share of all payments (a big facility) no longer skews the join with
the loan records, and the per-loan aggregates run on far fewer rows. All money is
summed as exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import (
    daily_penalty,
    days_past_due_day,
    maturity_date,
    money,
    money_sum,
    penalty_owed,
    strict_date,
    to_double,
    utc_instant,
)
from loanbook.schemas import LOAN_FIELDS, REPAYMENT_FIELDS
from loanbook.sources.tables import as_date


def payment_days(payments: DataFrame) -> DataFrame:
    """One row per (LoanID, PaymentDate text) of distinct payments.

    ``payments`` counts the records of the day, ``principal``, ``amount`` and
    ``interest`` are exact sums (NULL when every value is NULL), ``positive`` tells
    whether some record paid more than zero, and ``pay_date`` is the parsed date or
    NULL when the text is not a real ``yyyy-MM-dd`` day. A NULL LoanID forms its own
    rows, which joins on LoanID drop. Map-side partial aggregation keeps the shuffle
    small.
    """
    return (
        payments.groupBy("LoanID", "PaymentDate")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            money_sum("PrincipalPayment").alias("principal"),
            money_sum("PaymentAmount").alias("amount"),
            money_sum("InterestPayment").alias("interest"),
            F.max(F.col("PaymentAmount") > 0).alias("positive"),
        )
        .withColumn("pay_date", strict_date("PaymentDate"))
    )


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` in ``spark.sql.shuffle.partitions`` partitions by ``keys``.

    A number that is given is kept, while adaptive execution would merge partitions
    into few large ones. What follows holds much of a partition in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def first_landings(records: DataFrame) -> DataFrame:
    """Distinct landed repayment records, each with the instant when its first copy landed."""
    dealt = _dealt(records.select(*REPAYMENT_FIELDS, "landed_at"), "LoanID", "PaymentDate")
    return dealt.groupBy(*REPAYMENT_FIELDS).agg(F.min("landed_at").alias("first_landed"))


def days_as_seen(payments: DataFrame, seen: Column, loads: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Payment days with the loads that see them so; ``seen`` is the instant from which a payment counts.

    A day has one row for all loads from ``first_load`` until before ``next_load``, at
    which more of its payments are seen (NULL: none is). Most days are complete at the
    first load, so the rows hardly grow with the number of loads. ``by`` names further
    columns that tell days apart.
    """
    first_load = F.lit(None).cast("date")
    for d in sorted((as_date(d) for d in loads), reverse=True):
        first_load = F.when(seen < F.lit(utc_instant(d)), F.lit(d)).otherwise(first_load)
    day = [*by, "LoanID", "PaymentDate"]
    added = (
        payments.withColumn("first_load", first_load)
        .where(F.col("first_load").isNotNull())
        .groupBy(*day, "first_load")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            money_sum("PrincipalPayment").alias("principal"),
            money_sum("PaymentAmount").alias("amount"),
        )
    )
    in_order = Window.partitionBy(*day).orderBy("first_load")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        *day,
        "first_load",
        F.lead("first_load").over(in_order).alias("next_load"),
        *[F.sum(c).over(so_far).alias(c) for c in ("payments", "principal", "amount")],
    ).withColumn("pay_date", strict_date("PaymentDate"))


def payment_days_by_load(records: DataFrame, loads: Sequence[str]) -> DataFrame:
    """Payment days of every load at once, from landed repayment records (see ``days_as_seen``).

    A load sees the distinct records landed before its date. The largest table is read
    and shuffled once however many loads are computed, and every step after that
    shuffle keeps its (LoanID, PaymentDate) partitioning. Rows landed after the last
    load are filtered in the scan.
    """
    landed = records.where(F.col("landed_at") < F.lit(utc_instant(max(as_date(d) for d in loads))))
    return days_as_seen(first_landings(landed), F.col("first_landed"), loads)


def payments_with_day_attributes(payments: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Joins payment records to rows keyed by (LoanID, PaymentDate).

    Loan-level attributes are first attached to the few payment-day rows of each
    loan; only then are individual payments joined, on LoanID and PaymentDate
    together. A loan holding a large share of all payments is thereby spread over
    as many join keys as it has payment dates, instead of landing in one task.
    """
    return payments.join(day_rows, ["LoanID", "PaymentDate"])


def _late_days(days: DataFrame) -> DataFrame:
    late = days_past_due_day("pay_date", "MonthlyPaymentDay")
    return days.withColumn("late", F.when(late > 0, late))


def principal_balance(loans: DataFrame, days: DataFrame) -> DataFrame:
    """Principal paid and left per distinct (LoanID, LoanAmount) of loans with payments.

    The balance may go negative; it is NULL when no payment has a principal.
    """
    paid = days.groupBy("LoanID").agg(F.sum("principal").alias("paid"))
    amounts = loans.select("LoanID", "LoanAmount").distinct()
    return amounts.join(paid, "LoanID").select(
        "LoanID",
        "LoanAmount",
        to_double(F.col("paid")).alias("PrincipalPaid"),
        to_double(F.col("LoanAmount").cast("decimal(20,0)") - F.col("paid")).alias("PrincipalBalPymntLeft"),
    )


def late_payments(loans: DataFrame, days: DataFrame) -> DataFrame:
    """Every (payment, loan record) pair paid after the loan's monthly due day.

    Only the day of month counts. Lateness is decided once for each of the payment
    ``days``, whose row is then repeated for each payment of that day.
    """
    joined = _late_days(days.join(loans.select("LoanID", "BorrowerID", "MonthlyPaymentDay", "EMIAmount"), "LoanID"))
    late = joined.where(F.col("late").isNotNull()).select("*", F.explode(F.sequence(F.lit(1), F.col("payments"))).alias("payment"))
    return late.select(
        "BorrowerID",
        "LoanID",
        F.col("late").alias("PaymentLateDays"),
        "EMIAmount",
        daily_penalty("EMIAmount").alias("Penalty"),
    )


def late_penalty_per_loan(loans: DataFrame, days: DataFrame) -> DataFrame:
    """Summed late days and the penalty owed, per loan paid late at least once.

    EMI and daily penalty are the largest among the loan's late rows; the penalty
    owed is that daily penalty times the summed late days.
    """
    joined = _late_days(days.join(loans.select("LoanID", "MonthlyPaymentDay", "EMIAmount"), "LoanID"))
    late = joined.where(F.col("late").isNotNull())
    per_loan = late.groupBy("LoanID").agg(
        F.max("EMIAmount").alias("EMIAmount"),
        F.sum(F.col("late") * F.col("payments")).alias("LateEMIPaymntDaysCnt"),
    )
    return per_loan.select(
        "LoanID",
        "EMIAmount",
        daily_penalty("EMIAmount").alias("Penalty"),
        "LateEMIPaymntDaysCnt",
        penalty_owed("EMIAmount", "LateEMIPaymntDaysCnt").alias("TotalPenaltyPaid"),
    )


def partial_day_flags(loans: DataFrame, days: DataFrame) -> DataFrame:
    """(loan record, valid payment date) rows flagged partial when 0 < day total < EMI."""
    joined = days.where(F.col("pay_date").isNotNull()).join(
        loans.select("LoanID", "EMIAmount"), "LoanID"
    )
    partial = (F.col("amount") > 0) & (F.col("amount") < money("EMIAmount"))
    return joined.withColumn("partial", partial)


def partial_payment_days(loans: DataFrame, days: DataFrame) -> DataFrame:
    """Per loan, the number of distinct dates on which it received less than its EMI."""
    flagged = partial_day_flags(loans, days).where(F.col("partial"))
    return flagged.groupBy("LoanID").agg(F.countDistinct("pay_date").alias("PartitialPymntDaysCnt"))


def loan_record_metrics(loans: DataFrame, days: DataFrame) -> DataFrame:
    """The eleven loan fields plus the four detail metrics, one row per loan record.

    For a loan record and the payment days of its LoanID: principal left is the
    amount minus the principal paid; late days sum the positive differences between
    payment day of month and due day; the penalty owed is 2.5 % of the EMI per late
    day; partial days count dates whose total is above zero and below the EMI.
    Metrics without data are NULL.
    """
    return _record_metrics(loans.join(days, "LoanID", "left"))


def loan_record_metrics_by_load(loans: DataFrame, days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``loan_record_metrics`` of the records of several loads (``load_date``), by ``days_as_seen``.

    ``by`` names further columns that both inputs carry and that take part in the join.
    """
    by = list(by)
    days = days.select(*[F.col(c).alias(f"_{c}") if c in (*by, "LoanID") else F.col(c) for c in days.columns])
    same = F.col("LoanID") == F.col("_LoanID")
    for c in by:
        same &= F.col(c) == F.col(f"_{c}")
    seen = (F.col("first_load") <= F.col("load_date")) & (F.col("next_load").isNull() | (F.col("load_date") < F.col("next_load")))
    days = _dealt(days, "_LoanID", *[f"_{c}" for c in by])
    return _record_metrics(loans.join(days, same & seen, "left"), ["load_date", *by])


def _record_metrics(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    partial = (
        F.col("pay_date").isNotNull()
        & (F.col("amount") > 0)
        & (F.col("amount") < money("EMIAmount"))
    )
    per_record = _late_days(joined).groupBy(*by, *LOAN_FIELDS).agg(
        F.sum("principal").alias("paid"),
        F.sum(F.col("late") * F.col("payments")).alias("late_days"),
        F.count(F.when(partial, F.lit(1))).alias("partial_days"),
    )
    return per_record.select(
        *by,
        *LOAN_FIELDS,
        to_double(F.col("LoanAmount").cast("decimal(20,0)") - F.col("paid")).alias("PrincipalBalPymntLeft"),
        penalty_owed("EMIAmount", "late_days").alias("TotalPenaltyPaid"),
        F.col("late_days").alias("LateEMIPaymntDaysCnt"),
        F.when(F.col("partial_days") > 0, F.col("partial_days")).alias("PartitialPymntDaysCnt"),
    )


def loan_maturity(loans: DataFrame) -> DataFrame:
    """Maturity date of each distinct (LoanID, OriginationDate, LoanTerm)."""
    return (
        loans.select("LoanID", "OriginationDate", "LoanTerm")
        .distinct()
        .withColumn("maturity", maturity_date("OriginationDate", "LoanTerm"))
    )
