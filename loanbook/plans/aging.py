"""Jobs on how loans repay over time, over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import aging, cleaning
from loanbook.plans.detail import loan_detail_of_load
from loanbook.plans.inputs import load_inputs
from loanbook.plans.models import default_risk_scoring
from loanbook.plans.schedule import DAILY_LOADS, LATEST_LOAD
from loanbook.sources import tables


def instalment_settlement(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """When each instalment due so far was covered, and how many days late."""
    inputs = load_inputs(spark, data_dir, load_date)
    return aging.instalment_settlement(inputs.loans, cleaning.distinct_payments(inputs.payments), tables.as_date(load_date))


def vintage_repayment_curves(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Share repaid and loans ever paid late, per origination month and months on book."""
    inputs = load_inputs(spark, data_dir, load_date)
    return aging.vintage_repayment_curves(inputs.loans, cleaning.distinct_payments(inputs.payments), tables.as_date(load_date))


def time_to_first_late_payment(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """How long loans of each type are paid on time."""
    inputs = load_inputs(spark, data_dir, load_date)
    return aging.time_to_first_late_payment(inputs.loans, cleaning.distinct_payments(inputs.payments))


def replayed_interest_split(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """The interest that each payment day's balance justified, next to the interest recorded."""
    inputs = load_inputs(spark, data_dir, load_date)
    return aging.replayed_interest_split(inputs.loans, cleaning.distinct_payments(inputs.payments))


def delinquency_roll_rates(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """How loans move between days-past-due buckets from month to month, for credit risk."""
    return aging.delinquency_roll_rates(instalment_settlement(spark, data_dir, load_date), tables.as_date(load_date))


def monthly_loan_statements(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """The statement of every loan for every month on book."""
    inputs = load_inputs(spark, data_dir, load_date)
    return aging.monthly_loan_statements(inputs.loans, cleaning.distinct_payments(inputs.payments), tables.as_date(load_date))


def restated_loan_metrics(spark: SparkSession, data_dir: str, loads=DAILY_LOADS) -> DataFrame:
    """Loan metrics that each load reported wrongly because payments landed late."""
    snapshots = tables.read_table(spark, data_dir, tables.LOAN_SNAPSHOTS)
    records = tables.read_table(spark, data_dir, tables.REPAYMENT_RECORDS)
    return aging.restated_loan_metrics(snapshots, records, [tables.as_date(d) for d in loads])


def borrower_risk_rollup(spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD) -> DataFrame:
    """Default risk per borrower and per state, weighted by principal left."""
    return aging.borrower_risk_rollup(default_risk_scoring(spark, data_dir, load_date), loan_detail_of_load(spark, data_dir, load_date))
