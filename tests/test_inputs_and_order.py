"""Inputs of another type are refused, reports keep their order, borrowers fall into segments."""

import pytest
from pyspark.sql import functions as F

from loanbook.plans import detail, history, models
from loanbook.sources import tables


@pytest.mark.parametrize(
    "name, column, kind", [("loan_snapshots", "LoanAmount", "string"), ("repayment_records", "PaymentAmount", "string"), ("borrower_snapshots", "CustomerID", "bigint")]
)
def test_a_column_of_another_type_is_an_error(spark, sf0001, tmp_path, name, column, kind):
    good = tables.read_table(spark, sf0001, name)
    good.withColumn(column, F.try_to_number(F.col(column).cast("string"), F.lit("999")).cast(kind)).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        tables.read_table(spark, str(tmp_path), name).select(column).collect()


@pytest.mark.parametrize("job", [detail.loan_detail, detail.clean_customers, history.daily_load, history.history_report, history.loan_detail_from_files], ids=lambda j: j.__name__)
def test_reports_are_sorted_with_null_first(spark, data_root, job):
    has_null = job not in (detail.loan_detail, history.loan_detail_from_files)  # these hold loans with a known borrower only
    column = "CustomerID" if job is detail.clean_customers else "BorrowerID"
    keys = [r[0] for r in job(spark, f"{data_root}/odd").select(column).collect()]
    assert keys == sorted(keys, key=lambda k: (k is not None, k)) and (keys[0] is None) == has_null and len(set(keys)) > 2


def test_late_payments_read_repayments_once(spark, sf0001):
    plan = detail.late_payments(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("landed_at") and plan.count("repayment_records.parquet") == 1


def test_borrower_segments(spark, sf0001):
    found = models.borrower_segmentation(spark, sf0001)
    known = {r[0] for r in detail.loan_detail(spark, sf0001).select("BorrowerID").collect()} - {None}
    rows = found.collect()
    assert len(rows) == len(known) and {r.BorrowerID for r in rows} == known and {r.segment for r in rows} <= set(range(4)) and len({r.segment for r in rows}) > 1


def test_segments_are_learned_from_stored_features(spark, sf0001):
    """Learning reads its rows many times, so they must not stand for the whole loan detail."""
    assert all("/borrower_features-" in f for f in models.borrower_segmentation(spark, sf0001).inputFiles())
