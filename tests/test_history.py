"""Merge scenarios: type-2 history, the legacy borrower-only merge and keyed upserts."""

import datetime as dt

import pytest

from loanbook.operators import history as hist
from loanbook.plans import loads as L
from loanbook.schemas import DETAIL_COLUMNS, DETAIL_SCHEMA, HISTORY_SCHEMA
from loanbook.sources.store import VersionedTable, new_table_root

T1, T2, T3 = (dt.datetime(2024, 6, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3))


def row(loan="L1", borrower="B1", city="Oslo", emi=100.0, penalty=None, name="Ann Lee", origin="2020-02-29"):
    values = dict(
        BorrowerID=borrower, CustomerName=name, CustomerCity=city, CustomerState="S", CustomerCountry="C",
        LoanID=loan, LoanAccountNumber="A" + str(loan), LoanAmount=1000, InterestRate=7.5, LoanTerm=1,
        LoanType="Car Loan", LoanStatus="Active", OriginationDate=origin, EMIAmount=emi,
        PrincipalBalPymntLeft=500.0, TotalPenaltyPaid=penalty, LateEMIPaymntDaysCnt=None, PartitialPymntDaysCnt=None,
    )
    return tuple(values[c] for c in DETAIL_COLUMNS)


def snap(spark, *rows):
    return spark.createDataFrame(list(rows), DETAIL_SCHEMA)


def run_m2(spark, snapshots):
    h = spark.createDataFrame([], HISTORY_SCHEMA)
    for t, s in zip((T1, T2, T3), snapshots):
        h = hist.merge_history(h, snap(spark, *s), t)
        h = spark.createDataFrame(h.collect(), HISTORY_SCHEMA)
    return h


def run_m3(spark, snapshots):
    h = spark.createDataFrame([], HISTORY_SCHEMA)
    for t, s in zip((T1, T2, T3), snapshots):
        h = hist.merge_history_literal(h, hist.legacy_snapshot(snap(spark, *s)), t)
        h = spark.createDataFrame(h.collect(), HISTORY_SCHEMA)
    return h


def summary(h):
    out = []
    for r in h.collect():
        end = r.EndDate.replace(tzinfo=None) if r.ActiveInd == "N" else None
        out.append((r.LoanID, r.CustomerCity, r.EMIAmount, r.TotalPenaltyPaid, r.ActiveInd, end))
    return sorted(out, key=str)


A = row()
B_CITY = row(city="Bergen")
B_PENALTY = row(penalty=5.0)
B_EMI = row(emi=120.0)
C = row(loan="L2")
n = lambda t: t.replace(tzinfo=None)


def test_h1_first_load_is_active_until_maturity(spark):
    h = run_m2(spark, [[A]])
    (r,) = h.collect()
    assert r.ActiveInd == "Y" and r.EndDate == dt.datetime(2021, 2, 28)


def test_h2_same_snapshot_twice_keeps_one_active_row(spark):
    assert summary(run_m2(spark, [[A], [A]])) == [("L1", "Oslo", 100.0, None, "Y", None)]
    assert summary(run_m3(spark, [[A], [A]])) == [("L1", "Oslo", 100.0, None, "N", n(T2))]


def test_h3_changed_city_closes_and_reinserts(spark):
    want = sorted([("L1", "Oslo", 100.0, None, "N", n(T2)), ("L1", "Bergen", 100.0, None, "Y", None)], key=str)
    assert summary(run_m2(spark, [[A], [B_CITY]])) == want
    assert summary(run_m3(spark, [[A], [B_CITY]])) == want


def test_h4_legacy_merge_copies_after_a_change(spark):
    want_m2 = sorted([("L1", "Oslo", 100.0, None, "N", n(T2)), ("L1", "Bergen", 100.0, None, "Y", None)], key=str)
    assert summary(run_m2(spark, [[A], [B_CITY], [B_CITY]])) == want_m2
    want_m3 = sorted(
        [("L1", "Oslo", 100.0, None, "N", n(T3)), ("L1", "Bergen", 100.0, None, "N", n(T3)),
         ("L1", "Bergen", 100.0, None, "Y", None)],
        key=str,
    )
    assert summary(run_m3(spark, [[A], [B_CITY], [B_CITY]])) == want_m3


def test_h5_empty_snapshot_closes_everything(spark):
    assert summary(run_m2(spark, [[A], []])) == [("L1", "Oslo", 100.0, None, "N", n(T2))]


def test_h6_change_from_null_is_seen_null_safely(spark):
    m2 = summary(run_m2(spark, [[A], [B_PENALTY]]))
    assert ("L1", "Oslo", 100.0, 5.0, "Y", None) in m2 and len(m2) == 2
    assert summary(run_m3(spark, [[A], [B_PENALTY]])) == [("L1", "Oslo", 100.0, None, "N", n(T2))]


def test_h7_emi_change_is_tracked(spark):
    assert len(summary(run_m2(spark, [[A], [B_EMI]]))) == 2
    assert summary(run_m3(spark, [[A], [B_EMI]])) == [("L1", "Oslo", 100.0, None, "N", n(T2))]


def test_h8_two_loans_of_one_borrower(spark):
    got = summary(run_m2(spark, [[A, C], [A, C]]))
    assert [g[4] for g in got] == ["Y", "Y"]


def test_h9_loan_leaving_and_returning(spark):
    want = sorted([("L1", "Oslo", 100.0, None, "N", n(T2)), ("L1", "Oslo", 100.0, None, "Y", None)], key=str)
    assert summary(run_m2(spark, [[A], [], [A]])) == want
    assert summary(run_m3(spark, [[A], [], [A]])) == [("L1", "Oslo", 100.0, None, "N", n(T3))]


def test_rejected_keys_leave_stored_rows_alone(spark):
    h = run_m2(spark, [[A]])
    out = hist.merge_history(h, snap(spark, B_CITY, B_CITY, row(loan=None)), T2)
    assert summary(out) == [("L1", "Oslo", 100.0, None, "Y", None)]
    rejected = hist.rejected_rows(snap(spark, B_CITY, B_CITY, row(loan=None)))
    assert sorted(r.reason for r in rejected.collect()) == ["null_key", "repeated_key", "repeated_key"]


def test_closed_rows_never_change(spark):
    h = run_m2(spark, [[A], [B_CITY]])
    closed_before = {r for r in h.collect() if r.ActiveInd == "N"}
    after = hist.merge_history(h, snap(spark, row(city="Rome")), T3)
    assert closed_before <= set(after.collect())


def test_upsert_cases(spark):
    target = snap(spark, A, row(loan="L9", borrower="B9"))
    source = snap(
        spark,
        row(city="Bergen", name="Other Name", penalty=None),
        row(loan="L5", borrower="B5"),
    )
    once = hist.upsert(target, source)
    got = {(r.LoanID, r.CustomerCity, r.CustomerName) for r in once.collect()}
    assert got == {("L1", "Bergen", "Ann Lee"), ("L9", "Oslo", "Ann Lee"), ("L5", "Oslo", "Ann Lee")}
    twice = hist.upsert(spark.createDataFrame(once.collect(), DETAIL_SCHEMA), source)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_upsert_overwrites_with_null(spark):
    target = snap(spark, row(penalty=7.0))
    out = hist.upsert(target, snap(spark, row(penalty=None))).collect()
    assert [r.TotalPenaltyPaid for r in out] == [None]


def test_versioned_daily_loads_are_replay_safe_and_resume(spark):
    store = VersionedTable(spark, new_table_root(spark, "test_history"), fresh=True)
    c1 = L.daily_load(store, snap(spark, A, C), "2024-06-01", T1)
    again = L.daily_load(store, snap(spark, A, C), "2024-06-01", T1)
    assert again.version == c1.version
    c2 = L.daily_load(store, snap(spark, B_CITY), "2024-06-02", T2)
    counts = {k: v for k, v in c2.counts.items() if k != "dir"}
    assert counts == {"kept": 0, "closed": 2, "inserted": 1, "rejected": 0, "snapshot_rows": 1, "history_rows": 3}
    reopened = VersionedTable(spark, store.root)
    assert reopened.current().version == c2.version
    assert sorted(map(tuple, reopened.read().collect()), key=str) == sorted(map(tuple, store.read().collect()), key=str)
    with pytest.raises(L.EmptySnapshotError):
        L.daily_load(store, snap(spark), "2024-06-03", T3)
    assert VersionedTable(spark, store.root).current().version == c2.version


def test_change_selections(spark):
    h = run_m2(spark, [[A, C]])
    s = snap(spark, B_CITY, row(loan="L7"))
    assert [r.LoanID for r in hist.new_rows(s, h).collect()] == ["L7"]
    assert [r.LoanID for r in hist.missing_rows(h, s).collect()] == ["L2"]
    assert [r.CustomerCity for r in hist.changed_rows(s, h).collect()] == ["Bergen"]
    closed = hist.stamp_closed(h, T2).collect()
    assert {(r.ActiveInd, r.EndDate) for r in closed} == {("N", n(T2))}


def test_daily_load_from_json_files(spark, tmp_path):
    import json

    from loanbook.plans.loads import daily_load_from_files

    # Made-up deliveries for the test.
    (tmp_path / "c.json").write_text(json.dumps({"CustomerData": [
        {"CustomerID": "K1", "CustomerName": "mira o'dell-ray", "CustomerLocation": {"City": "Oslo", "State": "S", "Country": "C"}},
        {"CustomerID": "K1", "CustomerName": "mira o'dell-ray", "CustomerLocation": {"City": "Oslo", "State": "S", "Country": "C"}},
    ]}, indent=2))
    (tmp_path / "l.json").write_text(json.dumps({"LoanData": [
        {"BorrowerID": "K1", "EMIAmount": 1000.0, "InterestRate": 7.5, "LoanAccountNumber": "A1", "LoanAmount": 12000,
         "LoanID": "N1", "LoanStatus": "Active", "LoanTerm": 1, "LoanType": "Car Loan", "MonthlyPaymentDay": 5,
         "OriginationDate": "2020-02-29"}]}, indent=2))
    (tmp_path / "r.json").write_text(json.dumps({"LoanRepaymentData": [
        {"LoanID": "N1", "PaymentDate": "2020-03-05", "PaymentAmount": 1000.0, "PrincipalPayment": 900.0, "InterestPayment": 100.0, "PaymentReferenceNumber": "X1"},
        {"LoanID": "N1", "PaymentDate": "2020-04-08", "PaymentAmount": 1000.0, "PrincipalPayment": 910.0, "InterestPayment": 90.0, "PaymentReferenceNumber": "X2"},
        {"LoanID": "N1", "PaymentDate": "2020-04-08", "PaymentAmount": 1000.0, "PrincipalPayment": 910.0, "InterestPayment": 90.0, "PaymentReferenceNumber": "X2"},
        {"LoanID": "N1", "PaymentDate": "2020-05-10", "PaymentAmount": 400.0, "PrincipalPayment": 350.0, "InterestPayment": 50.0, "PaymentReferenceNumber": ""}]}, indent=2))
    store = VersionedTable(spark, new_table_root(spark, "test_files"), fresh=True)
    (r,) = daily_load_from_files(
        spark, str(tmp_path / "c.json"), str(tmp_path / "l.json"), str(tmp_path / "r.json"), store, "2024-06-01", T1
    ).collect()
    assert (r.CustomerName, r.PrincipalBalPymntLeft, r.LateEMIPaymntDaysCnt, r.TotalPenaltyPaid, r.PartitialPymntDaysCnt) == (
        "Mira O'dell-ray", 9840.0, 8, 200.0, 1
    )
    assert r.EndDate == dt.datetime(2021, 2, 28)


def test_repeating_an_earlier_load_changes_nothing(spark):
    store = VersionedTable(spark, new_table_root(spark, "test_repeat"), fresh=True)
    first = L.daily_load(store, snap(spark, A, C), "2024-06-01", T1)
    L.daily_load(store, snap(spark, B_CITY), "2024-06-03", T2)
    before = sorted(map(str, store.read().collect()))
    assert L.daily_load(store, snap(spark, A, C), "2024-06-01", T1) == first
    assert sorted(map(str, store.read().collect())) == before
    with pytest.raises(L.LateLoadError):
        L.daily_load(store, snap(spark, A), "2024-06-02", T2)


def test_a_load_with_one_bad_file_leaves_the_history_alone(spark):
    store = VersionedTable(spark, new_table_root(spark, "test_bad_file"), fresh=True)
    L.daily_load(store, snap(spark, A, C), "2024-06-01", T1)
    before = sorted(map(str, store.read().collect()))
    # Made-up deliveries: of three loan files, one has another root key.
    bodies = [("customers", '{"CustomerData": []}'), ("repayments", '{"LoanRepaymentData": []}')]
    bodies += [("loans", '{"LoanData": [{"LoanID": "L1"}]}')] * 2 + [("loans", '{"Loans": [{"LoanID": "L2"}]}')]
    rows = [(f"{n}.json", dataset, body) for n, (dataset, body) in enumerate(bodies)]
    files = spark.createDataFrame(rows, "file_name string, dataset string, body string")
    with pytest.raises(L.BadDeliveryError, match="4.json"):
        L.load_files(store, files, "2024-06-02", T2)
    with pytest.raises(L.BadDeliveryError, match="repayments"):
        L.load_files(store, files.where("dataset <> 'repayments' AND file_name <> '4.json'"), "2024-06-02", T2)
    assert sorted(map(str, store.read().collect())) == before
