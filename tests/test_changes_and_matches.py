"""Terms in force, exposure from changes, forecasts, distinct borrowers and name matches against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.operators import history as hist
from loanbook.operators import snapshots
from loanbook.operators.matching import likely_borrowers
from loanbook.plans import exposure, history, models
from loanbook.plans.loads import run_loads
from loanbook.plans.detail import loan_detail_of_loads
from loanbook.schemas import HISTORY_SCHEMA, REPAYMENT_RECORD
from loanbook.sources.store import VersionedTable, new_table_root
from tests.support import run_duckdb


def day(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_terms_in_force(spark):
    def version(loan, emi, flag, end, city="A"):
        row = dict.fromkeys(HISTORY_SCHEMA.fieldNames()) | {"LoanID": loan, "EMIAmount": emi, "ActiveInd": flag, "EndDate": end and day(end), "CustomerCity": city}
        return tuple(row.values())

    stored = [
        version("L1", 1.0, "N", "2024-01-10"), version("L1", 2.0, "N", "2024-02-10"), version("L1", 3.0, "Y", "2020-01-01"), version("L1", 9.0, "N", None),
        version("L2", 5.0, "N", "2024-01-10", "B"), version("L2", 5.0, "N", "2024-01-10", None), version(None, 7.0, "Y", None),
    ]
    asked = {
        ("L1", "2024-01-09"): (1.0, "A", day("2024-01-10")), ("L1", "2024-01-10"): (2.0, "A", day("2024-02-10")), ("L1", "2024-02-10"): (3.0, "A", None),
        ("L2", "2024-01-09"): (5.0, None, day("2024-01-10")), ("L2", "2024-01-10"): (None, None, None), ("L3", "2024-01-10"): (None, None, None), (None, "2024-01-10"): (None, None, None),
    }
    payments = spark.createDataFrame([(*key, 1.0, None, None, None) for key in asked] * 2, REPAYMENT_RECORD)
    found = hist.payments_with_terms_then(spark.createDataFrame(stored, HISTORY_SCHEMA), payments).withColumn("closed", F.unix_timestamp("closed_at")).collect()
    assert len(found) == 2 * len(asked)
    for r in found:
        emi, city, closed = asked[r.LoanID, r.PaymentDate]
        assert (r.EMIAmount, r.CustomerCity, r.closed) == (emi, city, closed and closed.timestamp())


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_exposure_equals_a_count_of_every_version(spark, data_root, data):
    data_dir = f"{data_root}/{data}"
    store = history.history_store_from_base(spark, data_dir, "exposure_test")
    report = VersionedTable(spark, new_table_root(spark, "exposure_test"), exposure.REPORT_SCHEMA, fresh=True)
    exposure.start_report(report, store)
    rows = lambda commit: Counter(tuple(r) for r in store.read(commit).where("ActiveInd = 'Y'").collect())
    before = rows(store.current())
    expected = {}
    for load in run_loads(store, lambda days: loan_detail_of_loads(spark, data_dir, days), history.DAILY_LOADS):
        exposure.report_load(report, store, load)
        exposure.report_load(report, store, load)  # a repeated load changes nothing
        after = rows(load)
        sums = defaultdict(lambda: [0] * 8)
        for at, versions in enumerate((after - before, before - after, after, before)):
            for row, n in versions.items():
                group = sums[load.load_date, row[3], row[10]]
                group[2 * at] += n
                group[2 * at + 1] += n * round(100 * (row[14] or 0))
        expected.update({k: v[:6] for k, v in sums.items() if v[4] or v[6]})
        before = after
    got = {(str(r[0]), r[1], r[2]): [round(100 * v) if i % 2 else v for i, v in enumerate(r[3:])] for r in exposure.reported(report).collect()}
    assert got == expected


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_forecast_beats_the_recent_average(spark, data_root, data):
    found = models.next_month_collections(spark, f"{data_root}/{data}").toPandas()
    assert found.LoanID.is_unique and found.notna().all().all()
    assert (found.expected - found.actual).abs().mean() <= 0.85 * (found.recent - found.actual).abs().mean()
    assert abs(found.expected.sum() / found.actual.sum() - 1) <= 0.2
    paid = """
        SELECT LoanID, coalesce(sum(PaymentAmount) FILTER (PaymentDate LIKE '2024-05-%'), 0),
          coalesce(sum(PaymentAmount) FILTER (PaymentDate BETWEEN '2024-02-01' AND '2024-04-30' AND landed < TIMESTAMPTZ '2024-05-01 00:00:00+00'), 0) / 3
        FROM (SELECT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber, min(landed_at) AS landed
              FROM repayment_records WHERE regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(PaymentDate, '%Y-%m-%d') IS NOT NULL GROUP BY ALL)
        GROUP BY LoanID"""
    known = {loan: (actual, recent) for loan, actual, recent in run_duckdb(paid, f"{data_root}/{data}")[1]}
    for r in found.itertuples():
        assert (r.actual, r.recent) == pytest.approx(known.get(r.LoanID, (0, 0)), abs=0.01)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_borrowers_per_period(spark, data_root, data):
    exact = """
        SELECT period, CAST(date_trunc(period, d) AS DATE), count(DISTINCT BorrowerID)
        FROM (SELECT LoanID, try_strptime(PaymentDate, '%Y-%m-%d')::DATE AS d FROM repayment_records WHERE regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
        JOIN (SELECT * FROM loan_snapshots WHERE load_date = DATE '2024-06-04' AND BorrowerID IS NOT NULL) USING (LoanID), (VALUES ('month'), ('quarter'), ('year')) p(period)
        WHERE d IS NOT NULL GROUP BY ALL"""
    known = {(p, start): n for p, start, n in run_duckdb(exact, f"{data_root}/{data}")[1]}
    got = {(r.period, r.start): r.borrowers for r in models.borrowers_per_period(spark, f"{data_root}/{data}").collect()}
    assert set(got) == set(known)
    assert all(abs(got[k] - n) <= (1 if n < 20 else 0.05 * n) for k, n in known.items())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_likely_borrowers_against_every_pair(spark, data_root, data):
    data_dir = f"{data_root}/{data}"
    tidy = lambda t: None if t is None else " ".join(t.lower().split())
    read = lambda name, *columns: {tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns).collect()}
    people = read("borrower_snapshots", "load_date", "CustomerID", "CustomerName", "CustomerLocation.State")
    stored = defaultdict(set)
    for loan, name, state, flag in read("loan_history", "LoanID", "CustomerName", "CustomerState", "ActiveInd"):
        if flag == "Y" and loan is not None and name is not None and state is not None:
            stored[loan].add((tidy(name), tidy(state)))
    ids = {(load, person) for load, person, *_ in people}
    expected = set()
    for load, loan, borrower in read("loan_snapshots", "load_date", "LoanID", "BorrowerID"):
        if borrower is None or (load, borrower) not in ids:
            found = {
                (person, tidy(name), n)
                for known, state in stored[loan] for when, person, name, home in people
                if when == load and name is not None and tidy(home) == state and (n := edits(known, tidy(name))) <= 2
            }
            least = min((n for *_, n in found), default=None)
            expected |= {(load, loan, borrower, *f) for f in found if f[2] == least} or {(load, loan, borrower, None, None, None)}
    got = [tuple(r) for r in history.likely_borrowers_of_orphans(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and any(r[5] is not None for r in got)


def test_names_within_two_edits(spark):
    names = ["ann lee", "an lee", "nn lee", "ann  LEE ", "ann leeee", "xann leey", "ann lexyz", "a", "", "Élodie", "lodie", "elodi"]
    load = dt.date(2024, 6, 1)
    orphans = spark.createDataFrame([(load, f"L{i}", None) for i in range(len(names))], "load_date date, LoanID string, BorrowerID string")
    history_rows = spark.createDataFrame([(f"L{i}", n, " S ", "Y") for i, n in enumerate(names)], "LoanID string, CustomerName string, CustomerState string, ActiveInd string")
    people = spark.createDataFrame([(load, f"C{i}", n, "s") for i, n in enumerate(names[::-1])], "load_date date, CustomerID string, CustomerName string, State string")
    got = Counter((r.LoanID, r.CustomerID, r.edits) for r in likely_borrowers(orphans, history_rows, people).collect())
    tidy = [" ".join(n.lower().split()) for n in names]
    for i, own in enumerate(tidy):
        distances = {f"C{j}": edits(own, other) for j, other in enumerate(tidy[::-1])}
        assert {(c, n) for (loan, c, n) in got if loan == f"L{i}"} == {(c, n) for c, n in distances.items() if n == 0}
    lonely = people.where("CustomerName <> 'ann lee' AND CustomerName <> 'ann  LEE '")
    found = {(r.name, r.edits) for r in likely_borrowers(orphans.where("LoanID = 'L0'"), history_rows, lonely).collect()}
    assert found == {("an lee", 1), ("nn lee", 1)}


def test_drift_bounds_and_an_empty_delivery(spark):
    first, second, third = (dt.date(2024, 6, day) for day in (1, 2, 3))
    rows = [(first, "a", None), (first, "b", "x"), (second, "c", None), (second, "d", "x"), (second, "d", "x")]
    records = spark.createDataFrame(rows, "load_date date, id string, kind string")
    found = {(r.load_date, r.field): r for r in snapshots.delivery_drift(records, "made up", [first, second, third]).collect()}
    assert (found[second, "id"].drift, found[second, "kind"].drift, found[second, "kind"].nulls) == (1.0, 0.0, 1)
    assert (found[third, "id"].records, found[third, "id"].previous_records, found[third, "id"].drift) == (0, 2, None)
