"""What each loan will pay in a month to come, learned from how loans like it went on in earlier months."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import money, strict_date, to_double, utc_instant, utc_midnight
from loanbook.schemas import REPAYMENT_FIELDS

#: A month is judged by so many months before it.
LOOK_BACK = 3
MEAN_PART = 0.2
#: What tells loans apart: which of the months before had a payment, and whether the term is over.
PATTERN = [f"paid_{n}" for n in range(1, LOOK_BACK + 1)] + ["term"]


def _months_before(month: _dt.date, n: int) -> _dt.date:
    at = month.year * 12 + month.month - 1 - n
    return _dt.date(at // 12, at % 12 + 1, 1)


def months_of_loans(loans: DataFrame, records: DataFrame, month: _dt.date) -> DataFrame:
    """Each loan in ``month`` and in three earlier months to learn from: what it paid, and what in the months before.

    ``loans`` has one record for each LoanID. Money counts as known at the start of a
    month if it had landed by then; what was paid in ``month`` itself counts whenever it
    landed, what was paid in an earlier month only if it landed before ``month``. The
    last month before ``month`` is not learned from, as much of its money is under way.
    """
    months = F.array(*(F.lit(_months_before(month, n)) for n in (4, 3, 2, 0)))
    first = records.select(*REPAYMENT_FIELDS, "landed_at").repartition("LoanID", "PaymentDate").groupBy(*REPAYMENT_FIELDS).agg(F.min("landed_at").alias("landed_at"))
    paid = first.select("LoanID", F.trunc(strict_date("PaymentDate"), "month").alias("paid_in"), money("PaymentAmount").alias("amount"), "landed_at")
    reached = F.filter(months, lambda m: (m >= F.col("paid_in")) & (m <= F.add_months("paid_in", LOOK_BACK)))
    paid = paid.where("paid_in IS NOT NULL AND amount IS NOT NULL").select("*", F.explode(reached).alias("month"))
    ago = F.months_between("month", "paid_in").cast("int")
    known_by = F.when(ago > 0, utc_midnight("month")).when(F.col("month") < F.lit(month), F.lit(utc_instant(month)))
    sums = paid.where(known_by.isNull() | (F.col("landed_at") < known_by)).groupBy("LoanID", "month").agg(
        *(F.sum(F.when(ago == n, F.col("amount"))).alias(f"amount_{n}") for n in range(LOOK_BACK + 1))
    )
    origin = strict_date("OriginationDate")
    grid = loans.select("LoanID", "EMIAmount", "LoanTerm", origin.alias("origin"), F.explode(F.filter(months, lambda m: origin < m)).alias("month"))
    return grid.join(sums, ["LoanID", "month"], "left").fillna(0, [f"amount_{n}" for n in range(LOOK_BACK + 1)])


def next_month_collections(behaviour: DataFrame, month: _dt.date) -> DataFrame:
    """Forecast for ``month`` of each loan, from ``months_of_loans``, next to its recent average and what it paid.

    Loans with the same pattern of payments are expected to pay the same share of
    their instalment, as such loans did in the earlier months. Most pay all or nothing:
    the median share is closest for single loans, but overstates the total, so the
    share of all their money has a part in it (``MEAN_PART``).
    """
    amounts = [F.col(f"amount_{n}") for n in range(1, LOOK_BACK + 1)]
    months_paid = sum((a > 0).cast("int") for a in amounts)
    before = sum(amounts)
    usual = F.coalesce(F.when(F.col("EMIAmount") > 0, F.col("EMIAmount")), to_double(F.try_divide(before, months_paid)))
    left = F.col("LoanTerm") * 12 - F.months_between("month", F.trunc("origin", "month"))
    known = behaviour.select(
        "LoanID", "month", usual.alias("usual"), to_double(before / LOOK_BACK).alias("recent"), to_double(F.col("amount_0")).alias("actual"),
        *((a > 0).alias(f"paid_{n}") for n, a in enumerate(amounts, 1)), F.coalesce(F.signum(left), F.lit(1.0)).alias("term"),
    )
    paid = F.col("actual") / F.col("usual")
    share = F.percentile_approx(paid, 0.5, 10_000) * (1 - MEAN_PART) + F.sum("actual") / F.sum("usual") * MEAN_PART
    shares = known.where((F.col("month") < F.lit(month)) & (F.col("usual") > 0)).groupBy(*PATTERN).agg(share.alias("share"))
    asked = known.where(F.col("month") == F.lit(month)).join(F.broadcast(shares), PATTERN, "left")  # two dozen patterns at most
    return asked.select("LoanID", F.coalesce(F.col("usual") * F.col("share"), "recent").alias("expected"), "recent", "actual")
