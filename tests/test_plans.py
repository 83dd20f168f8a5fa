"""Physical plans stay on the JVM and push work into the scans."""

import pytest

from loanbook.plans import detail, history, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    detail.loan_detail,
    detail.loan_detail_by_load,
    detail.late_payments,
    reports.running_balance,
    reports.monthly_collections,
    reports.portfolio_by_state_type,
    reports.duplicate_payment_references,
    history.loan_changes_between_loads,
    history.rejected_snapshot_keys,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_load_filter_and_columns_reach_the_scan(spark, sf0001):
    text = plan_text(detail.loan_detail(spark, sf0001))
    assert "PushedFilters: [IsNotNull(landed_at), LessThan(landed_at" in text
    assert "EqualTo(load_date,2024-06-04)" in text


def test_payments_are_shuffled_once_for_dedup_and_day_sums(spark, sf0001):
    from loanbook.operators import cleaning, metrics
    from loanbook.plans.inputs import all_payments

    days = metrics.payment_days(cleaning.distinct_payments(all_payments(spark, sf0001)))
    text = days._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1


def test_only_the_final_report_is_sorted(spark, sf0001):
    text = plan_text(detail.loan_detail(spark, sf0001))
    assert text.count("rangepartitioning") == 1


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_merges_shuffle_once_by_key(spark, tmp_path):
    import datetime as dt

    from loanbook.operators import history as hist
    from loanbook.schemas import DETAIL_SCHEMA, HISTORY_SCHEMA

    spark.createDataFrame([], HISTORY_SCHEMA).write.parquet(str(tmp_path / "h"))
    spark.createDataFrame([], DETAIL_SCHEMA).write.parquet(str(tmp_path / "s"))
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(str(tmp_path / "h"))
    snapshot = spark.read.schema(DETAIL_SCHEMA).parquet(str(tmp_path / "s"))
    as_of = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    assert _exchanges(hist.stage_type2_merge(stored, snapshot, as_of)) == 1
    assert _exchanges(hist.upsert(snapshot, snapshot)) == 1


def test_loan_detail_shuffles_each_input_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(detail.loan_detail(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # loans, customers, repayments, payment days to the loan join, borrower join, final sort
    assert text.count("Exchange ") == 6


def test_restated_metrics_read_the_records_once(spark, sf0001):
    from loanbook.plans import aging

    assert plan_text(aging.restated_loan_metrics(spark, sf0001)).count("repayment_records.parquet") == 1


def test_resent_files_join_sets_of_files_only(spark, sf0001):
    """Payment records, the bulk of the data, are shuffled to list their files and then left behind."""
    joins = [line for line in plan_text(reports.resent_files(spark, sf0001)).splitlines() if "Join" in line]
    assert joins and not any("named_struct(LoanID" in line for line in joins)
