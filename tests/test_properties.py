"""Laws of the history merges on small generated snapshots."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanbook.operators import history as hist
from loanbook.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA, HISTORY_SCHEMA

T = [dt.datetime(2024, 6, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]

detail_row = st.fixed_dictionaries(
    {
        "LoanID": st.sampled_from(["L1", "L2", "L3", None]),
        "BorrowerID": st.sampled_from(["B1", "B2"]),
        "CustomerCity": st.sampled_from(["Oslo", "Rome", None]),
        "TotalPenaltyPaid": st.sampled_from([None, 1.5, 2.0]),
    }
)
snapshot = st.lists(detail_row, max_size=5)
slow = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def to_df(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(DETAIL_COLUMNS)
        base.update(LoanAmount=100, LoanTerm=1, OriginationDate="2021-03-01", EMIAmount=10.0)
        base.update(r)
        full.append(tuple(base[c] for c in DETAIL_COLUMNS))
    return spark.createDataFrame(full, DETAIL_SCHEMA)


def materialize(spark, df):
    return spark.createDataFrame(df.collect(), HISTORY_SCHEMA)


@slow
@given(loads=st.lists(snapshot, min_size=1, max_size=3))
def test_type2_merge_laws(spark, loads):
    h = spark.createDataFrame([], HISTORY_SCHEMA)
    for t, rows in zip(T, loads):
        before_closed = Counter(tuple(r) for r in h.collect() if r.ActiveInd == "N")
        h = materialize(spark, hist.merge_history(h, to_df(spark, rows), t))
        rows_after = h.collect()
        assert before_closed - Counter(tuple(r) for r in rows_after) == Counter()
        active = Counter((r.LoanID, r.BorrowerID) for r in rows_after if r.ActiveInd == "Y" and r.LoanID is not None)
        assert all(n == 1 for n in active.values())
        again = hist.merge_history(h, to_df(spark, rows), t).collect()
        assert Counter(tuple(r) for r in again) == Counter(tuple(r) for r in rows_after)


@slow
@given(target=snapshot, source=snapshot)
def test_upsert_is_idempotent(spark, target, source):
    once = spark.createDataFrame(hist.upsert(to_df(spark, target), to_df(spark, source)).collect(), DETAIL_SCHEMA)
    twice = hist.upsert(once, to_df(spark, source)).collect()
    assert Counter(tuple(r) for r in twice) == Counter(tuple(r) for r in once.collect())
