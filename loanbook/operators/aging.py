"""How loans repay over time: instalments settled, curves by age, and metrics restated for late files.

All of it works on one row per loan and payment date; single payments are not joined.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import days_past_due_day, money, money_sum, penalty_owed, strict_date, to_double, utc_instant, utc_midnight
from loanbook.operators.cleaning import distinct_loans
from loanbook.operators.metrics import days_as_seen, first_landings, loan_record_metrics_by_load, payment_days
from loanbook.schemas import LOAN_FIELDS


def single_record_loans(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Loans whose id comes with exactly one distinct record (per value of ``by``)."""
    fields = [c for c in LOAN_FIELDS if c != "LoanID"]
    records = distinct_loans(raw, by).where(F.col("LoanID").isNotNull()).groupBy(*by, "LoanID")
    one = records.agg(F.count(F.lit(1)).alias("_records"), F.first(F.struct(*fields)).alias("_loan")).where("_records = 1")
    return one.select(*by, "LoanID", "_loan.*")


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def _numbers(first: Column, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``; none if ``last`` is smaller or NULL."""
    first, last = first.cast("bigint"), last.cast("bigint")
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>")).cast("array<int>")


def _months_after(month: Column, start: Column) -> Column:
    return F.months_between(F.trunc(month, "month"), F.trunc(start, "month")).cast("int")


def loans_in_instalments(raw_loans: DataFrame, as_of: _dt.date) -> DataFrame:
    """Loans that are paid in instalments, with the instalment in cents and the number of the last one due by ``as_of``.

    Closed loans and loans without usable terms are left out.
    """
    due_day = F.col("MonthlyPaymentDay").between(1, 31)
    open_loan = F.coalesce(F.col("LoanStatus") != "Closed", F.lit(True))
    loans = single_record_loans(raw_loans).where(open_loan & due_day & (money("EMIAmount") > 0)).select(
        "LoanID",
        "MonthlyPaymentDay",
        F.trunc(strict_date("OriginationDate"), "month").alias("origin"),
        _cents(money("EMIAmount")).alias("emi"),
        F.least(F.col("LoanTerm") * 12, _months_after(F.lit(as_of), strict_date("OriginationDate"))).alias("last"),
        F.col("LoanTerm").isNotNull().alias("has_term"),
    )
    return loans.where("has_term AND origin IS NOT NULL").drop("has_term")


def instalments_due(loans: DataFrame, as_of: _dt.date) -> DataFrame:
    """(LoanID, instalment, due_date) of every instalment of ``loans_in_instalments`` due before ``as_of``."""
    month = F.add_months("origin", F.col("instalment"))
    day = F.least(F.col("MonthlyPaymentDay"), F.dayofmonth(F.last_day(month))).cast("int")
    due = loans.select("*", F.explode(_numbers(F.lit(1), F.col("last"))).alias("instalment"))
    return due.select("LoanID", "instalment", F.date_add(month, day - 1).alias("due_date")).where(F.col("due_date") < F.lit(as_of))


def instalment_settlement(raw_loans: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every instalment due before ``as_of``, with the day when the loan's payments first covered it.

    Money settles the oldest instalment first: number k is covered once the loan's
    payments add up to k instalments, and a later reversal does not undo that. A day
    therefore settles the instalments between the highest total before it and its own.
    """
    loans = loans_in_instalments(raw_loans, as_of)
    due = instalments_due(loans, as_of)

    days = payment_days(payments).where((F.col("pay_date") < F.lit(as_of)) & F.col("amount").isNotNull())
    so_far = Window.partitionBy("LoanID").orderBy("pay_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("LoanID").orderBy("pay_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select("LoanID", "pay_date", F.sum(_cents(F.col("amount"))).over(so_far).alias("total"))
    peaks = totals.withColumn("peak", F.greatest(F.coalesce(F.max("total").over(before), F.lit(0)), F.lit(0)))
    grown = peaks.where("total > peak").join(loans.select("LoanID", "emi", "last"), "LoanID")
    covered = _numbers(F.expr("peak div emi") + 1, F.least(F.expr("total div emi"), F.col("last")))
    settled = grown.select("LoanID", F.explode(covered).alias("instalment"), F.col("pay_date").alias("settled_on"))

    late = F.greatest(F.datediff(F.coalesce("settled_on", F.lit(as_of)), "due_date"), F.lit(0))
    return due.join(settled, ["LoanID", "instalment"], "left").select(
        "LoanID", "instalment", "due_date", "settled_on", late.alias("days_late")
    )


def vintage_repayment_curves(raw_loans: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """Principal repaid and loans ever paid late, per origination month and month since.

    Month 0 is the origination month and holds earlier payments too; the last month is
    the one before ``as_of``. Months without payments have rows.
    """
    last_month = as_of.replace(day=1) - _dt.timedelta(days=1)
    loans = single_record_loans(raw_loans).withColumn("vintage", F.trunc(strict_date("OriginationDate"), "month"))
    loans = loans.where("vintage IS NOT NULL")
    months = loans.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"), F.sum("LoanAmount").alias("amount"))
    book = _numbers(F.lit(0), _months_after(F.lit(last_month), F.col("vintage")))
    months = months.select("*", F.explode(book).alias("month_on_book"))

    days = payment_days(payments).where(F.col("pay_date") <= F.lit(last_month))
    paid = days.join(loans.select("LoanID", "vintage", "MonthlyPaymentDay"), "LoanID").select(
        "LoanID",
        "vintage",
        F.greatest(_months_after(F.col("pay_date"), F.col("vintage")), F.lit(0)).alias("month_on_book"),
        "principal",
        (days_past_due_day("pay_date", "MonthlyPaymentDay") > 0).alias("late"),
    )
    repaid = paid.groupBy("vintage", "month_on_book").agg(F.sum("principal").alias("principal"))
    first_late = paid.where("late").groupBy("vintage", "LoanID").agg(F.min("month_on_book").alias("month_on_book"))
    turned_late = first_late.groupBy("vintage", "month_on_book").agg(F.count(F.lit(1)).alias("late"))

    age = ["vintage", "month_on_book"]
    so_far = Window.partitionBy("vintage").orderBy("month_on_book").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    curves = months.join(repaid, age, "left").join(turned_late, age, "left").select(
        *age, "loans", "amount", to_double(running("principal")).alias("principal_repaid"), running("late").alias("late_loans")
    )
    return curves.withColumn("repaid_share", F.try_divide("principal_repaid", F.col("amount").cast("double")))


def time_to_first_late_payment(raw_loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of the loans of each type not yet paid late, by months since origination (Kaplan-Meier estimate).

    A loan that was never late is known to be on time up to its last payment only, and
    leaves the loans at risk there. Payments before the origination don't count.
    """
    loans = single_record_loans(raw_loans).select("LoanID", "LoanType", "MonthlyPaymentDay", strict_date("OriginationDate").alias("origin"))
    days = payment_days(payments).join(loans.where("MonthlyPaymentDay IS NOT NULL"), "LoanID").where("pay_date >= origin")
    age = _months_after(F.col("pay_date"), F.col("origin"))
    late = days_past_due_day("pay_date", "MonthlyPaymentDay") > 0
    seen = days.groupBy("LoanID", "LoanType").agg(F.min(F.when(late, age)).alias("late"), F.max(age).alias("last"))
    ends = seen.groupBy("LoanType", F.coalesce("late", "last").alias("end")).agg(F.count(F.lit(1)).alias("ended"), F.count("late").alias("first_late"))

    by_age = Window.partitionBy("LoanType").orderBy("end")
    ends = ends.withColumn("at_risk", F.sum("ended").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    ends = ends.withColumn("on_time", F.product(1 - F.col("first_late") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The ages since the last one at which a loan ended have the same loans at risk.
    ends = ends.withColumn("before", F.lag("end", 1, -1).over(by_age)).withColumn("on_time_before", F.lag("on_time", 1, 1.0).over(by_age))
    ages = ends.select("*", F.explode(_numbers(F.col("before") + 1, F.col("end"))).alias("age"))
    here = F.col("age") == F.col("end")
    return ages.select(
        "LoanType", "age", "at_risk", F.when(here, F.col("first_late")).otherwise(0).alias("first_late"), F.when(here, F.col("on_time")).otherwise(F.col("on_time_before")).alias("on_time_share")
    )


def delinquency_roll_rates(settlement: DataFrame, as_of: _dt.date) -> DataFrame:
    """How loans move between days-past-due buckets from each month's end to the next.

    Works on ``instalment_settlement``. Money settles the oldest instalment first, so
    an instalment is a loan's oldest open one from the day that settles the one before
    it until its own: each month's end falls to one instalment at most.
    """
    months = lambda first, last: F.when(last >= first, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    last_month = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    in_order = Window.partitionBy("LoanID").orderBy("instalment")
    never = F.lit(_dt.date.max)
    since = F.greatest("due_date", F.lag(F.coalesce("settled_on", never)).over(in_order))
    until = F.least(F.add_months(F.trunc("settled_on", "month"), -1), last_month)
    oldest = settlement.withColumn("since", F.trunc(since, "month")).select("LoanID", "due_date", F.explode(months(F.col("since"), until)).alias("month"))

    starts = settlement.groupBy("LoanID").agg(F.trunc(F.min("due_date"), "month").alias("first"))
    ends = starts.select("LoanID", F.explode(months(F.col("first"), last_month)).alias("month")).join(oldest, ["LoanID", "month"], "left")
    days = F.datediff(F.last_day("month"), "due_date")
    bucket = F.when(days.isNull(), "current").when(days < 30, "0-29").when(days < 60, "30-59").when(days < 90, "60-89").otherwise("90+")
    by_month = Window.partitionBy("LoanID").orderBy("month")
    moves = ends.withColumn("to_bucket", bucket).withColumn("from_bucket", F.lag("to_bucket").over(by_month)).where("from_bucket IS NOT NULL")
    counted = moves.groupBy("month", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    return counted.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "from_bucket")))


def monthly_loan_statements(raw_loans: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each loan's balance, payments, late days and penalty for every full month before ``as_of``.

    Months without payments have rows. Payments dated before the origination month count in it.
    """
    this_month = as_of.replace(day=1)
    loans = single_record_loans(raw_loans).withColumn("origin", F.trunc(strict_date("OriginationDate"), "month"))
    loans = loans.where((F.col("origin") < F.lit(this_month)) & F.col("LoanAmount").isNotNull()).select("LoanID", "LoanAmount", "EMIAmount", "MonthlyPaymentDay", "origin")
    days = payment_days(payments).where(F.col("pay_date") < F.lit(this_month)).join(loans.select("LoanID", "MonthlyPaymentDay", "origin"), "LoanID")
    late = F.greatest(days_past_due_day("pay_date", "MonthlyPaymentDay"), F.lit(0)) * F.col("payments")
    paid = days.groupBy("LoanID", F.greatest(F.trunc("pay_date", "month"), F.col("origin")).alias("month")).agg(
        *[F.sum(c).alias(c) for c in ("amount", "principal", "interest")], F.sum(late).alias("late_days")
    )
    months = F.explode(F.sequence(F.col("origin"), F.add_months(F.lit(this_month), -1), F.expr("INTERVAL 1 MONTH")))
    rows = loans.withColumn("month", months).join(paid, ["LoanID", "month"], "left").na.fill(0, ["amount", "principal", "interest", "late_days"])
    so_far = Window.partitionBy("LoanID").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.col("LoanAmount").cast("decimal(20,0)") - F.sum("principal").over(so_far)
    return rows.withColumn("closing", closing).select(
        "LoanID",
        "month",
        to_double(F.col("closing") + F.col("principal")).alias("opening_balance"),
        *[to_double(F.col(c)).alias(c) for c in ("amount", "principal", "interest")],
        "late_days",
        penalty_owed("EMIAmount", "late_days").alias("penalty"),
        to_double(F.col("closing")).alias("closing_balance"),
    )


def replayed_interest_split(raw_loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Each loan's payment days in order, with the interest that the balance left by the day before justified.

    Interest accrues by the day on a positive balance; what a payment doesn't cover is
    added to it. A loan is replayed in one row, as a list with at most one element for
    each day, however many payments it has.
    """
    terms = "LoanID", F.col("LoanAmount").cast("double").alias("amount"), "InterestRate", strict_date("OriginationDate").alias("origin")
    loans = single_record_loans(raw_loans).select(*terms).where("amount IS NOT NULL AND InterestRate IS NOT NULL")
    days = payment_days(payments.where("PaymentAmount IS NOT NULL")).withColumnRenamed("amount", "amount_paid").join(loans, "LoanID").where("pay_date >= origin")
    day = F.struct("pay_date", to_double(F.col("amount_paid")).alias("paid"), to_double(F.col("interest")).alias("recorded"))
    listed = days.groupBy("LoanID", "amount", "InterestRate", "origin").agg(F.sort_array(F.collect_list(day)).alias("days"))

    def replay(done: Column, day: Column) -> Column:
        accrued = F.greatest(done["balance"], F.lit(0.0)) * F.col("InterestRate") / 100 * F.datediff(day["pay_date"], done["since"]) / 365
        left = done["balance"] + accrued - day["paid"]
        row = F.struct(day["pay_date"].alias("PaymentDate"), day["paid"].alias("paid"), accrued.alias("interest_due"), day["recorded"].alias("interest_recorded"), left.alias("balance_after"))
        return F.struct(left.alias("balance"), day["pay_date"].alias("since"), F.array_append(done["rows"], row).alias("rows"))

    kind = "array<struct<PaymentDate: date, paid: double, interest_due: double, interest_recorded: double, balance_after: double>>"
    start = F.struct(F.col("amount").alias("balance"), F.col("origin").alias("since"), F.array().cast(kind).alias("rows"))
    return listed.select("LoanID", F.inline(F.aggregate("days", start, replay)["rows"]))


def restated_loan_metrics(loan_snapshots: DataFrame, records: DataFrame, loads: Sequence[_dt.date]) -> DataFrame:
    """Loan metrics that a load reported otherwise than its payments, whenever landed, would have it.

    For the restated values a payment counts from its own date on, if that is before its landing.
    """
    names = {
        "PrincipalBalPymntLeft": "balance",
        "LateEMIPaymntDaysCnt": "late_days",
        "TotalPenaltyPaid": "penalty",
        "PartitialPymntDaysCnt": "partial_days",
    }
    views = ["reported", "restated"]
    by = ["load_date", "LoanID"]
    loans = single_record_loans(loan_snapshots.where(F.col("load_date").isin(list(loads))), ["load_date"])
    # Both views come from one pass over the records.
    on_time = lambda landed: F.least(landed, utc_midnight(strict_date("PaymentDate")))
    payments = first_landings(records.where(on_time("landed_at") < F.lit(utc_instant(max(loads)))))
    seen = F.array(*[F.struct(F.lit(v).alias("view"), at.alias("seen")) for v, at in zip(views, (F.col("first_landed"), on_time("first_landed")))])
    days = days_as_seen(payments.select("*", F.inline(seen)), F.col("seen"), loads, ["view"])
    found = loan_record_metrics_by_load(loans.withColumn("view", F.explode(F.array(*map(F.lit, views)))), days, ["view"])
    both = found.groupBy(*by).agg(
        *[F.max(F.when(F.col("view") == v, F.col(c))).alias(f"{v}_{short}") for v in views for c, short in names.items()]
    )
    pairs = [(f"reported_{short}", f"restated_{short}") for short in names.values()]
    differs = F.lit(False)
    for reported, restated in pairs:
        differs |= ~F.col(reported).eqNullSafe(F.col(restated))
    return both.where(differs).select(*by, *[c for pair in pairs for c in pair])


def borrower_risk_rollup(scores: DataFrame, detail: DataFrame) -> DataFrame:
    """Default risk per borrower and per state, weighted by what each loan still owes.

    A loan without payments weighs its full amount, one that is overpaid nothing.
    """
    left = F.coalesce(money("PrincipalBalPymntLeft"), F.col("LoanAmount").cast("decimal(18,2)"), F.lit(0))
    weighed = detail.select("CustomerState", "BorrowerID", "LoanID", F.greatest(left, F.lit(0)).alias("weight")).distinct()
    loans = weighed.join(scores.select("LoanID", "score"), "LoanID")
    levels = [[F.col("CustomerState"), F.col("BorrowerID")], [F.col("CustomerState")]]
    rolled = loans.groupingSets(levels, "CustomerState", "BorrowerID").agg(
        F.when(F.grouping("BorrowerID") == 1, "state").otherwise("borrower").alias("level"),
        F.count(F.lit(1)).alias("loans"),
        to_double(money_sum("weight")).alias("principal_left"),
        F.sum(F.col("score") * F.col("weight").cast("double")).alias("_risk"),
    )
    risk = F.least(F.try_divide("_risk", "principal_left"), F.lit(1.0))
    return rolled.select("level", "CustomerState", "BorrowerID", "loans", "principal_left", F.when(F.col("principal_left") > 0, risk).alias("risk"))
