"""Portfolio, collections and delinquency reports over the loan detail and payments.

Payment reports start from ``payment_days`` (one row per loan and payment date)
wherever the answer allows, so that a loan holding a large share of all payments
costs at most one row per calendar day before any join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import (
    days_past_due_day,
    maturity_date,
    money,
    month_start,
    penalty_exact,
    strict_date,
    to_double,
    utc_date,
    utc_instant,
    utc_midnight,
)
from loanbook.operators.cleaning import distinct_payments
from loanbook.operators.metrics import partial_payment_days, payment_days, payments_with_day_attributes

# Scale used to sum doubles that came out of exact decimal arithmetic (penalties
# carry up to five places), so that their totals are exact too.
_SUM_SCALE = 6


def exact_sum(column: str) -> F.Column:
    """Sum of a double column computed as decimals, NULLs skipped, returned as double."""
    return to_double(F.sum(F.col(column).cast(f"decimal(30,{_SUM_SCALE})")))


# --- reports over the loan detail -------------------------------------------------


def borrower_exposure(detail: DataFrame) -> DataFrame:
    """Per borrower: loans, active loans, total lent, principal left and penalty owed."""
    return detail.groupBy("BorrowerID").agg(
        F.countDistinct("LoanID").alias("loans"),
        F.countDistinct(F.when(F.col("LoanStatus") == "Active", F.col("LoanID"))).alias("active_loans"),
        F.sum("LoanAmount").alias("total_amount"),
        exact_sum("PrincipalBalPymntLeft").alias("principal_left"),
        exact_sum("TotalPenaltyPaid").alias("penalty"),
    )


def delinquency_by_loan_type(detail: DataFrame) -> DataFrame:
    """Per loan type: loans, loans ever late, late days, penalty owed, loans with partial days."""
    return detail.groupBy("LoanType").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count("LateEMIPaymntDaysCnt").alias("late_loans"),
        F.sum("LateEMIPaymntDaysCnt").alias("late_days"),
        exact_sum("TotalPenaltyPaid").alias("penalty"),
        F.count("PartitialPymntDaysCnt").alias("partial_loans"),
    )


def portfolio_by_state_type(detail: DataFrame) -> DataFrame:
    """Totals per (state, loan type), subtotals per state and a grand total, via ROLLUP.

    ``level`` tells a subtotal apart from a group whose state or type is NULL.
    """
    rolled = detail.rollup("CustomerState", "LoanType").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("loans"),
        F.sum("LoanAmount").alias("amount"),
        exact_sum("PrincipalBalPymntLeft").alias("principal_left"),
        F.count("LateEMIPaymntDaysCnt").alias("late_loans"),
    )
    level = F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "CustomerState", "LoanType", "loans", "amount", "principal_left", "late_loans")


def top_late_loans(detail: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` loans with the most late days, ranked 1..k (late days desc, LoanID, BorrowerID).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a final merge, so
    only ``k`` rows per task reach the last step.
    """
    order = [F.col("LateEMIPaymntDaysCnt").desc(), F.col("LoanID").asc_nulls_first(), F.col("BorrowerID").asc_nulls_first()]
    top = detail.where(F.col("LateEMIPaymntDaysCnt").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "LoanID", "BorrowerID", "CustomerName", "LateEMIPaymntDaysCnt", "TotalPenaltyPaid"
    ).orderBy("rank")


def maturity_schedule(detail: DataFrame) -> DataFrame:
    """Active loans and principal left per maturity month; invalid maturities share a NULL month."""
    active = detail.where(F.col("LoanStatus") == "Active")
    month = month_start(maturity_date("OriginationDate", "LoanTerm"))
    return active.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("loans"), exact_sum("PrincipalBalPymntLeft").alias("principal_left")
    )


# --- reports over loan records --------------------------------------------------


def origination_volume(loans: DataFrame) -> DataFrame:
    """Loans originated and amount lent per month and loan type, one record per LoanID.

    A LoanID with several records counts once, with its smallest amount.
    """
    known = F.col("LoanAmount").isNull().alias("unknown")
    pick = F.min(F.struct(known, "LoanAmount", "OriginationDate", "LoanType")).alias("r")
    one = loans.where(F.col("LoanID").isNotNull()).groupBy("LoanID").agg(pick).select("LoanID", "r.*")
    month = month_start(strict_date("OriginationDate"))
    return one.groupBy(month.alias("month"), "LoanType").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("LoanAmount").alias("amount")
    )


def unpaid_loans(loans: DataFrame, raw_payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """Loan records without any payment of equal LoanID, with their age in whole months."""
    paid_ids = raw_payments.select("LoanID").where(F.col("LoanID").isNotNull()).distinct()
    unpaid = loans.where(F.col("LoanID").isNotNull()).join(paid_ids, "LoanID", "left_anti")
    d = strict_date("OriginationDate")
    months = (
        (F.lit(as_of.year) - F.year(d)) * 12
        + (F.lit(as_of.month) - F.month(d))
        - F.when(F.dayofmonth(d) > as_of.day, 1).otherwise(0)
    )
    return unpaid.select(
        "LoanID", "BorrowerID", "LoanStatus", "LoanAmount", "OriginationDate", months.cast("int").alias("months_since_origination")
    )


def emi_coverage_check(loans: DataFrame) -> DataFrame:
    """Loan records whose instalments over the whole term cannot repay the amount lent."""
    complete = loans.where(F.col("EMIAmount").isNotNull() & F.col("LoanTerm").isNotNull() & F.col("LoanAmount").isNotNull())
    repaid = money("EMIAmount") * F.lit(12) * F.col("LoanTerm").cast("decimal(20,0)")
    shortfall = F.col("LoanAmount").cast("decimal(20,0)") - repaid
    return complete.where(shortfall > 0).select(
        "LoanID", "LoanAmount", "EMIAmount", "LoanTerm", to_double(shortfall).alias("shortfall")
    )


def orphan_loans(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Loan records whose BorrowerID is NULL or matches no customer id."""
    ids = customers.select(F.col("CustomerID").alias("BorrowerID")).where(F.col("BorrowerID").isNotNull()).distinct()
    return loans.join(ids, "BorrowerID", "left_anti")


# --- reports over payments --------------------------------------------------------


def _days_with_loans(loans: DataFrame, payments: DataFrame, *loan_columns: str) -> DataFrame:
    days = payment_days(payments).where(F.col("pay_date").isNotNull())
    return days.join(loans.select("LoanID", *loan_columns), "LoanID")


def days_past_due_distribution(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and amount per (loan type, payment day of month minus due day)."""
    joined = _days_with_loans(loans, payments, "LoanType", "MonthlyPaymentDay").where(
        F.col("MonthlyPaymentDay").isNotNull()
    )
    diff = days_past_due_day("pay_date", "MonthlyPaymentDay")
    return joined.groupBy("LoanType", diff.alias("diff")).agg(
        F.sum("payments").alias("payments"), to_double(F.sum("amount")).alias("amount")
    )


def monthly_late_penalty(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Late payments, late days and penalty accrued per payment month and loan type."""
    joined = _days_with_loans(loans, payments, "LoanType", "MonthlyPaymentDay", "EMIAmount")
    late = days_past_due_day("pay_date", "MonthlyPaymentDay")
    late_rows = joined.where(late > 0).withColumn("late_days", late * F.col("payments"))
    owed = penalty_exact("EMIAmount", "late_days")
    return late_rows.groupBy(month_start("pay_date").alias("month"), "LoanType").agg(
        F.sum("payments").alias("late_payments"),
        F.sum("late_days").alias("late_days"),
        to_double(F.sum(owed)).alias("penalty"),
    )


def interest_income_by_type_year(loan_snapshots: DataFrame, payments: DataFrame) -> DataFrame:
    """Interest and principal collected per loan type and payment year.

    A payment's loan type comes from the latest load holding its LoanID (the
    smallest type if that load holds several); 'unknown' when no load holds it.
    """
    per_load = loan_snapshots.where(F.col("LoanID").isNotNull()).groupBy("LoanID", "load_date").agg(
        F.min("LoanType").alias("LoanType")
    )
    latest = per_load.groupBy("LoanID").agg(F.max_by("LoanType", "load_date").alias("LoanType"), F.lit(True).alias("_known"))
    days = payment_days(payments).where(F.col("pay_date").isNotNull())
    typed = days.join(latest, "LoanID", "left").withColumn(
        "LoanType", F.when(F.col("_known"), F.col("LoanType")).otherwise(F.lit("unknown"))
    )
    return typed.groupBy("LoanType", F.year("pay_date").alias("year")).agg(
        F.sum("payments").alias("payments"),
        to_double(F.sum("interest")).alias("interest"),
        to_double(F.sum("principal")).alias("principal"),
    )


def monthly_collections(payments: DataFrame) -> DataFrame:
    """Payments, loans paid, and money collected per calendar month of payment date."""
    days = payment_days(payments).where(F.col("pay_date").isNotNull())
    return days.groupBy(month_start("pay_date").alias("month")).agg(
        F.sum("payments").alias("payments"),
        F.countDistinct("LoanID").alias("loans"),
        to_double(F.sum("amount")).alias("amount"),
        to_double(F.sum("principal")).alias("principal"),
        to_double(F.sum("interest")).alias("interest"),
    )


def first_and_last_payment(payments: DataFrame) -> DataFrame:
    """Per LoanID: first and last valid payment date, payments, and distinct valid dates."""
    days = payment_days(payments).where(F.col("LoanID").isNotNull())
    return days.groupBy("LoanID").agg(
        F.min("pay_date").alias("first_payment"),
        F.max("pay_date").alias("last_payment"),
        F.sum("payments").alias("payments"),
        F.count("pay_date").alias("payment_days"),
    )


def payment_gaps(payments: DataFrame) -> DataFrame:
    """Per loan, the longest stretch between consecutive distinct positive payment dates.

    The window per loan holds one row per payment date, so even a loan with a
    large share of all payments sorts at most a few thousand rows.
    """
    days = payment_days(payments).where(
        F.col("LoanID").isNotNull() & F.col("pay_date").isNotNull() & F.coalesce(F.col("positive"), F.lit(False))
    )
    w = Window.partitionBy("LoanID").orderBy("pay_date")
    gaps = days.select("LoanID", F.lag("pay_date").over(w).alias("gap_start"), "pay_date").where(
        F.col("gap_start").isNotNull()
    )
    gaps = gaps.withColumn("gap", F.datediff("pay_date", "gap_start"))
    best = F.max(F.struct(F.col("gap"), (-F.unix_date("gap_start")).alias("neg_start"))).alias("best")
    return gaps.groupBy("LoanID").agg(best).select(
        "LoanID",
        F.col("best.gap").cast("int").alias("longest_gap"),
        F.date_from_unix_date(-F.col("best.neg_start")).alias("gap_start"),
    )


def running_balance(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Principal still owed after each payment, by payment date; same-day payments share it.

    The running sum is a window over each loan's payment days (one row per date),
    joined back to the payments on (LoanID, PaymentDate).
    """
    days = payment_days(payments).where(F.col("LoanID").isNotNull() & F.col("pay_date").isNotNull())
    w = Window.partitionBy("LoanID").orderBy("pay_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = days.select("LoanID", "PaymentDate", F.sum("principal").over(w).alias("paid"))
    amounts = loans.select("LoanID", "LoanAmount").distinct()
    per_day = cumulative.join(amounts, "LoanID").withColumn(
        "balance_after", to_double(F.col("LoanAmount").cast("decimal(20,0)") - F.col("paid"))
    )
    rows = payments_with_day_attributes(
        payments.select("LoanID", "PaymentDate", "PaymentAmount", "PrincipalPayment"),
        per_day.select("LoanID", "PaymentDate", "LoanAmount", "balance_after"),
    )
    return rows.select(
        "LoanID", "LoanAmount", strict_date("PaymentDate").alias("PaymentDate"), "PaymentAmount", "PrincipalPayment", "balance_after"
    )


def payments_after_maturity(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments dated after their loan matured, with the days after maturity."""
    maturities = (
        loans.select("LoanID", "OriginationDate", "LoanTerm")
        .distinct()
        .select("LoanID", maturity_date("OriginationDate", "LoanTerm").alias("maturity"))
        .where(F.col("maturity").isNotNull())
    )
    days = payments.select("LoanID", "PaymentDate").distinct().withColumn("pay_date", strict_date("PaymentDate"))
    late_days = days.join(maturities, "LoanID").where(F.col("pay_date") > F.col("maturity"))
    rows = payments_with_day_attributes(payments.select("LoanID", "PaymentDate", "PaymentAmount"), late_days)
    return rows.select(
        "LoanID",
        F.col("pay_date").alias("PaymentDate"),
        "PaymentAmount",
        "maturity",
        F.datediff("pay_date", "maturity").alias("days_after"),
    )


def borrower_payment_behavior(loans: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per borrower: payments, share paid late, partial-payment days and days since the last payment."""
    days = payment_days(payments).where(F.col("pay_date").isNotNull())
    joined = days.join(loans.select("LoanID", "BorrowerID", "MonthlyPaymentDay"), "LoanID").where(
        F.col("BorrowerID").isNotNull()
    )
    late = days_past_due_day("pay_date", "MonthlyPaymentDay") > 0
    stats = joined.groupBy("BorrowerID").agg(
        F.sum("payments").alias("payments"),
        F.sum(F.when(late, F.col("payments")).otherwise(0)).alias("late"),
        F.max("pay_date").alias("last"),
    )
    partial = partial_payment_days(loans, days)
    per_borrower = (
        loans.select("BorrowerID", "LoanID").where(F.col("BorrowerID").isNotNull()).distinct()
        .join(partial, "LoanID")
        .groupBy("BorrowerID")
        .agg(F.sum("PartitialPymntDaysCnt").alias("partial_days"))
    )
    return stats.join(per_borrower, "BorrowerID", "left").select(
        "BorrowerID",
        "payments",
        (F.col("late") / F.col("payments")).alias("late_share"),
        F.coalesce(F.col("partial_days"), F.lit(0)).cast("bigint").alias("partial_days"),
        F.datediff(F.lit(as_of), F.col("last")).alias("days_since_last"),
    )


def late_arrivals(records: DataFrame, loads: Sequence[str]) -> DataFrame:
    """Repayment rows landed more than 30 days after their payment date.

    ``missed_loads`` counts the load dates that ran after the payment date but
    before the row landed, so the row was missing from their metrics.
    """
    d = strict_date("PaymentDate")
    landed_day = utc_date("landed_at")
    late = records.where(d.isNotNull() & (F.col("landed_at") > utc_midnight(d) + F.expr("INTERVAL 30 DAYS")))
    missed = sum(
        (
            F.when((d < F.lit(_dt.date.fromisoformat(x))) & (F.col("landed_at") >= F.lit(utc_instant(x))), 1).otherwise(0)
            for x in loads
        ),
        F.lit(0),
    )
    return late.select(
        "LoanID",
        "PaymentDate",
        "PaymentAmount",
        "PrincipalPayment",
        "InterestPayment",
        "PaymentReferenceNumber",
        "source_file",
        "landed_at",
        F.datediff(landed_day, d).alias("lag_days"),
        missed.cast("int").alias("missed_loads"),
    )


def payment_split_check(payments: DataFrame) -> DataFrame:
    """Payments whose amount differs from principal plus interest by more than half a cent."""
    diff = money("PaymentAmount") - money("PrincipalPayment") - money("InterestPayment")
    complete = payments.where(
        F.col("PaymentAmount").isNotNull() & F.col("PrincipalPayment").isNotNull() & F.col("InterestPayment").isNotNull()
    )
    return complete.where(F.abs(diff) > F.lit(0.005)).withColumn("difference", to_double(diff))


def duplicate_payment_references(payments: DataFrame) -> DataFrame:
    """References carried by two or more distinct payment records, trimmed of white space."""
    ref = F.regexp_replace(F.col("PaymentReferenceNumber"), r"(?U)^\s+|\s+$", "")
    refs = payments.select(ref.alias("reference"), "LoanID").where(F.col("reference") != "")
    return (
        refs.groupBy("reference")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("LoanID").alias("loans"))
        .where(F.col("records") >= 2)
    )


def orphan_repayments(payments: DataFrame, loan_snapshots: DataFrame) -> DataFrame:
    """Distinct payments whose LoanID is NULL or matches no loan of any load.

    The loans are looked up once per payment date, and payments are joined on both,
    so that a loan with a large share of all payments is spread over its dates. Repeats
    are removed last, when only the few payments without a loan are left.
    """
    known = loan_snapshots.select("LoanID").where(F.col("LoanID").isNotNull()).distinct()
    # Dealt by both columns: if Spark looks the loans up before the distinct, that must not gather a loan's payments.
    dates = payments.select("LoanID", "PaymentDate").repartition("LoanID", "PaymentDate").distinct()
    unknown = dates.join(known, "LoanID", "left_anti")
    unknown = unknown.select(F.col("LoanID").alias("_loan"), F.col("PaymentDate").alias("_date"))
    same = F.col("LoanID").eqNullSafe(F.col("_loan")) & F.col("PaymentDate").eqNullSafe(F.col("_date"))
    orphans = distinct_payments(payments.join(unknown, same, "left_semi"))
    reason = F.when(F.col("LoanID").isNull(), "null_loan").otherwise("unknown_loan")
    return orphans.withColumn("reason", reason)


def reference_quality_by_file(records: DataFrame) -> DataFrame:
    """Per landed file: rows, and rows whose reference is empty, NULL or only white space."""
    ref = F.col("PaymentReferenceNumber")
    blank = ref.rlike(r"(?U)^\s+$")
    out = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ref == "", 1)).alias("empty_refs"),
        F.count(F.when(ref.isNull(), 1)).alias("null_refs"),
        F.count(F.when(blank, 1)).alias("blank_refs"),
    )
    return out.withColumn(
        "share_missing", (F.col("empty_refs") + F.col("null_refs") + F.col("blank_refs")) / F.col("rows")
    )


def quarantine_rules(payments: DataFrame) -> DataFrame:
    """Each payment record with the first rule it breaks, NULL when valid.

    Rules in order: null_loan (LoanID NULL or blank), bad_date, null_amount
    (amount or principal NULL), negative_amount.
    """
    loan = F.col("LoanID")
    rule = (
        F.when(loan.isNull() | loan.rlike(r"(?U)^\s*$"), "null_loan")
        .when(strict_date("PaymentDate").isNull(), "bad_date")
        .when(F.col("PaymentAmount").isNull() | F.col("PrincipalPayment").isNull(), "null_amount")
        .when(F.col("PaymentAmount") < 0, "negative_amount")
    )
    return payments.withColumn("rule", rule)


def resent_files(records: DataFrame) -> DataFrame:
    """Landed files whose every distinct record already arrived in a strictly earlier file.

    A file qualifies when each of its records first landed before the file did.
    ``earlier_files`` counts the distinct earlier files sharing a record with it.
    Records are shuffled once, to list the files that carry each. Records that the same
    files carry tell the same about them, so from then on there is one row for each
    such set of files.
    """
    fields = ["LoanID", "PaymentDate", "PaymentAmount", "PrincipalPayment", "InterestPayment", "PaymentReferenceNumber"]
    copy = F.struct("landed_at", "source_file")
    per_record = records.groupBy(*fields).agg(F.sort_array(F.collect_set(copy)).alias("files"))
    sets = per_record.groupBy("files").agg(F.count(F.lit(1)).alias("records"))
    set_id = [F.xxhash64(F.lit(seed), "files").alias(f"set{seed}") for seed in (1, 2)]
    carried = sets.select(*set_id, "records", F.col("files")[0]["landed_at"].alias("first_landed"), F.inline("files"))
    per_file = carried.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("records").alias("records"),
        F.sum(F.when(F.col("first_landed") >= F.col("landed_at"), F.col("records")).otherwise(0)).alias("new_records"),
    )
    resent = per_file.where(F.col("new_records") == 0).select("source_file", "landed_at", "records")
    telling = carried.select("source_file", "landed_at", "set1", "set2")
    mine = telling.join(resent.select("source_file"), "source_file").select(
        F.col("source_file").alias("f"), F.col("landed_at").alias("f_landed"), "set1", "set2"
    )
    earlier = mine.join(telling, ["set1", "set2"]).where(F.col("landed_at") < F.col("f_landed"))
    counts = earlier.select("f", "source_file").distinct().groupBy("f").agg(F.count(F.lit(1)).alias("earlier_files"))
    return resent.join(counts, resent.source_file == counts.f).select("source_file", "landed_at", "records", "earlier_files")


def missed_instalments(loans: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per loan record: instalment months since origination, months paid, months missed.

    Instalments fall in each calendar month after the origination month, for the
    loan's term at most and up to the month before ``as_of``. A closed loan owes
    nothing after the month of its last payment, and nothing at all if it never had
    one. A month counts as paid when a payment with a positive amount is dated in it;
    the lateness rule (day of month only) cannot see a month skipped entirely, this
    report does. Months are counted from the distinct paid months of each loan, so no
    calendar rows are generated.
    """
    origin = strict_date("OriginationDate")
    first_due = F.add_months(F.trunc(origin, "month"), 1)
    term_end = F.add_months(F.trunc(origin, "month"), (F.col("LoanTerm") * 12).cast("int"))
    last_due = F.least(F.add_months(F.lit(as_of.replace(day=1)), -1), term_end)
    paid_months = (
        payment_days(payments)
        .where(F.col("pay_date").isNotNull() & F.coalesce(F.col("positive"), F.lit(False)))
        .select("LoanID", F.trunc("pay_date", "month").alias("month"))
        .distinct()
    )
    own = ["LoanID", "BorrowerID", "LoanStatus", "OriginationDate", "first_due", "last_due"]
    records = loans.where(F.col("LoanID").isNotNull() & origin.isNotNull())
    records = records.withColumns({"first_due": first_due, "last_due": last_due}).select(*own).distinct()
    per_record = records.join(paid_months, "LoanID", "left").groupBy(*own).agg(
        F.count(F.when(F.col("month").between(F.col("first_due"), F.col("last_due")), 1)).alias("paid_months"),
        F.max("month").alias("last_paid"),
    )
    settled = F.least("last_due", F.coalesce("last_paid", F.add_months("first_due", -1)))
    end = F.when(F.col("LoanStatus") == "Closed", settled).otherwise(F.col("last_due"))
    expected = F.greatest(F.months_between(end, "first_due").cast("int") + 1, F.lit(0))
    return per_record.withColumn("expected_months", expected).select(
        *own[:4],
        "expected_months",
        F.col("paid_months").cast("int").alias("paid_months"),
        (F.col("expected_months") - F.col("paid_months")).cast("int").alias("missed_months"),
    )
