"""Column expressions: name cleaning, strict dates, lateness, exact money, maturity."""

from loanbook.functions.columns import (
    PENALTY_PERCENT,
    add_years,
    any_differs,
    blank_to_null,
    capitalize_words,
    daily_penalty,
    days_past_due_day,
    differing_columns,
    maturity_date,
    money,
    money_sum,
    month_start,
    penalty_exact,
    penalty_owed,
    strict_date,
    to_double,
    utc_date,
    utc_instant,
    utc_midnight,
)

__all__ = [
    "PENALTY_PERCENT",
    "add_years",
    "any_differs",
    "blank_to_null",
    "capitalize_words",
    "daily_penalty",
    "days_past_due_day",
    "differing_columns",
    "maturity_date",
    "money",
    "money_sum",
    "month_start",
    "penalty_exact",
    "penalty_owed",
    "strict_date",
    "to_double",
    "utc_date",
    "utc_instant",
    "utc_midnight",
]
