"""Scalar column expressions shared by the loan jobs.

All of them are built from Spark built-in functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is carried as double in and out, but summed and multiplied as decimals
# with this many places, so that totals are exact to the cent.
MONEY_SCALE = 2
MONEY_PRECISION = 18

# Share of the monthly instalment charged per day of late payment, in percent.
PENALTY_PERCENT = 2.5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_words(name: str | Column) -> Column:
    """Upper-cases the first character of every space-separated word and lower-cases the rest.

    Only the space character splits words: tabs, hyphens and apostrophes stay inside
    a word, and runs of spaces are kept, so ``mira o'dell-ray`` becomes ``Mira O'dell-ray``.
    """
    return F.initcap(_col(name))


def blank_to_null(reference: str | Column, replacement: str | None = None) -> Column:
    """Replaces an exactly empty text by ``replacement`` (NULL by default).

    White space and NULL pass through unchanged.
    """
    c = _col(reference)
    return F.when(c == F.lit(""), F.lit(replacement).cast("string")).otherwise(c)


def strict_date(text: str | Column) -> Column:
    """Parses ``yyyy-MM-dd`` text of a real calendar day; anything else is NULL.

    Exactly four, two and two ASCII digits are required, so ``2023-1-5``,
    ``05/03/2022``, padded text and ``2023-02-30`` all give NULL instead of failing.
    """
    c = _col(text)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def days_past_due_day(payment_date: str | Column, due_day: str | Column) -> Column:
    """Day of month of the payment minus the due day; negative when early.

    Only the day of month counts: a payment in a later month on an earlier day is
    not late.
    """
    return (F.dayofmonth(_col(payment_date)) - _col(due_day)).cast("bigint")


def money(amount: str | Column) -> Column:
    """A double amount as an exact decimal with cents."""
    return _col(amount).cast(f"decimal({MONEY_PRECISION},{MONEY_SCALE})")


def money_sum(amount: str | Column) -> Column:
    """Exact sum of a money column, NULLs skipped; NULL when all are NULL."""
    return F.sum(money(amount))


def to_double(c: Column) -> Column:
    return c.cast("double")


def daily_penalty(emi: str | Column, percent: float = PENALTY_PERCENT) -> Column:
    """Penalty charged per late day: ``percent`` % of the instalment, unrounded."""
    return to_double(money(emi) * F.lit(percent).cast("decimal(6,3)") / F.lit(100))


def penalty_exact(emi: str | Column, late_days: str | Column, percent: float = PENALTY_PERCENT) -> Column:
    """``percent`` % of the instalment per late day as an exact decimal (for sums)."""
    return money(emi) * F.lit(percent).cast("decimal(6,3)") / F.lit(100) * _col(late_days).cast("decimal(20,0)")


def penalty_owed(emi: str | Column, late_days: str | Column, percent: float = PENALTY_PERCENT) -> Column:
    """``percent`` % of the instalment per late day, computed exactly then given as double."""
    return to_double(penalty_exact(emi, late_days, percent))


def add_years(date: str | Column, years: str | Column) -> Column:
    """Calendar date ``years`` years later; 29 February lands on 28 February in a common year."""
    return F.add_months(_col(date), (_col(years) * F.lit(12)).cast("int"))


def maturity_date(origination: str | Column, term_years: str | Column) -> Column:
    """Origination plus the term in years, NULL for an invalid date or a NULL term."""
    return add_years(strict_date(origination), term_years)


def utc_midnight(date: str | Column) -> Column:
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    d = _col(date)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def utc_instant(day: str | _dt.date) -> _dt.datetime:
    """00:00 UTC of a calendar day as an aware datetime, usable in ``F.lit``."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def month_start(date: str | Column) -> Column:
    return F.trunc(_col(date), "month")


def any_differs(left: str, right: str, columns: Iterable[str]) -> Column:
    """True when some column differs between two aliased relations, NULL equal to NULL."""
    conds = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def differing_columns(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Names of the columns whose two values differ null-safely, in the given order."""
    names = [F.when(~a.eqNullSafe(b), F.lit(name)) for name, a, b in pairs]
    return F.filter(F.array(*names), lambda x: x.isNotNull())
