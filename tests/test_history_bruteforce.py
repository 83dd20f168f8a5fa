"""The Spark history jobs equal plain-Python versions of the merge rules on sf0.01.

Each load's loan detail (checked against SQL elsewhere) is collected and merged
row by row in Python; the Spark jobs must give the same multisets.
"""

import calendar
import datetime as dt
import re
from collections import Counter

import pytest

from loanbook.plans import history
from loanbook.plans.detail import loan_detail_of_load
from loanbook.plans.schedule import DAILY_LOADS
from loanbook.schemas import DETAIL_COLUMNS, HISTORY_COLUMNS, HISTORY_KEY, TRACKED_COLUMNS
from loanbook.sources import tables

UPDATED = ["LateEMIPaymntDaysCnt", "PartitialPymntDaysCnt", "TotalPenaltyPaid", "PrincipalBalPymntLeft",
           "CustomerCity", "CustomerState", "CustomerCountry"]
LEGACY = ["CustomerName", "CustomerCity", "CustomerState", "CustomerCountry", "LoanAccountNumber", "LoanAmount",
          "InterestRate", "LoanTerm", "LoanType", "LoanStatus", "OriginationDate", "PrincipalBalPymntLeft",
          "TotalPenaltyPaid", "LateEMIPaymntDaysCnt"]


def midnight(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


def maturity(row: dict):
    text, term = row["OriginationDate"], row["LoanTerm"]
    if text is None or term is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        d = dt.date.fromisoformat(text)
    except ValueError:
        return None
    year = d.year + term
    day = min(d.day, calendar.monthrange(year, d.month)[1])
    return dt.datetime(year, d.month, day)


def key(r):
    return tuple(r[k] for k in HISTORY_KEY)


def merge_type2(stored, snapshot, as_of):
    counts = Counter(key(r) for r in snapshot)
    rejected = {k for k, n in counts.items() if n > 1 or None in k}
    accepted = {key(r): r for r in snapshot if key(r) not in rejected}
    out, kept = [], set()
    for h in stored:
        k = key(h)
        if h["ActiveInd"] != "Y" or k in rejected:
            out.append(h)
        elif k in accepted and all(h[c] == accepted[k][c] for c in TRACKED_COLUMNS):
            out.append(h)
            kept.add(k)
        else:
            out.append({**h, "ActiveInd": "N", "EndDate": as_of})
    for k, r in accepted.items():
        if k not in kept:
            out.append({**r, "ActiveInd": "Y", "EndDate": maturity(r)})
    return out


def legacy_snapshot(detail):
    smallest = {}
    for r in detail:
        b = r["BorrowerID"]
        if b is None or r["LoanID"] is None:
            continue
        smallest[b] = min(smallest.get(b, r["LoanID"]), r["LoanID"])
    chosen = [r for r in detail if r["BorrowerID"] is not None and r["LoanID"] == smallest.get(r["BorrowerID"])]
    per = Counter(r["BorrowerID"] for r in chosen)
    return [r for r in chosen if per[r["BorrowerID"]] == 1]


def merge_legacy(stored, snapshot, as_of):
    out = [{**h, "ActiveInd": "N", "EndDate": as_of} for h in stored]
    seen = set()
    for r in snapshot:
        t = tuple(r[c] for c in DETAIL_COLUMNS)
        if t in seen:
            continue
        seen.add(t)
        mine = [h for h in stored if h["BorrowerID"] == r["BorrowerID"]]
        differs = any(any(h[c] is not None and r[c] is not None and h[c] != r[c] for c in LEGACY) for h in mine)
        if not mine or differs:
            out.append({**r, "ActiveInd": "Y", "EndDate": maturity(r)})
    return out


def upsert(target, source):
    counts = Counter(key(r) for r in source)
    accepted = {key(r): r for r in source if counts[key(r)] == 1 and None not in key(r)}
    out = [{**t, **{c: accepted[key(t)][c] for c in UPDATED}} if key(t) in accepted else t for t in target]
    present = {key(t) for t in target}
    out += [r for k, r in accepted.items() if k not in present]
    return out


def bag(rows, columns):
    def norm(v):
        return v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v

    return Counter(tuple(norm(r[c]) for c in columns) for r in rows)


@pytest.fixture(scope="module")
def details(spark, sf001):
    return {d: [r.asDict() for r in loan_detail_of_load(spark, sf001, d).collect()] for d in DAILY_LOADS}


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return [r.asDict() for r in tables.read_table(spark, sf001, tables.LOAN_HISTORY).collect()]


def test_merge_history_from_empty(spark, sf001, details):
    h = []
    for d in DAILY_LOADS:
        h = merge_type2(h, details[d], midnight(d))
    got = history.merge_history(spark, sf001).collect()
    assert bag([r.asDict() for r in got], HISTORY_COLUMNS) == bag(h, HISTORY_COLUMNS)


def test_backfill_and_reports_from_stored_history(spark, sf001, details, stored):
    h = stored
    audit = []
    for d in DAILY_LOADS:
        before = h
        h = merge_type2(h, details[d], midnight(d))
        counts = Counter(key(r) for r in details[d])
        rejected = sum(1 for r in details[d] if counts[key(r)] > 1 or None in key(r))
        active_before = sum(1 for r in before if r["ActiveInd"] == "Y")
        closed = active_before - sum(1 for r in h[: len(before)] if r["ActiveInd"] == "Y")
        audit.append((dt.date.fromisoformat(d), len(details[d]), rejected, len(h) - len(before), closed, active_before - closed, len(h)))
    got = [r.asDict() for r in history.backfill_loads(spark, sf001).collect()]
    assert bag(got, HISTORY_COLUMNS) == bag(h, HISTORY_COLUMNS)
    assert sorted(tuple(r) for r in history.load_audit(spark, sf001).collect()) == audit
    active = [r for r in h if r["ActiveInd"] == "Y"]
    assert bag([r.asDict() for r in history.current_loan_state(spark, sf001).collect()], HISTORY_COLUMNS) == bag(active, HISTORY_COLUMNS)
    per_key = {}
    for r in h:
        v = per_key.setdefault(key(r), [0, 0, None])
        v[0] += 1
        v[1] += r["ActiveInd"] == "Y"
        if r["ActiveInd"] == "N" and r["EndDate"] is not None:
            end = r["EndDate"].replace(tzinfo=None)
            v[2] = end if v[2] is None else max(v[2], end)
    got_keys = {(r.LoanID, r.BorrowerID): [r.versions, r.active, r.last_closed] for r in history.history_versions_per_loan(spark, sf001).collect()}
    assert got_keys == per_key


def test_upsert_loans(spark, sf001, details, stored):
    t = [{c: r[c] for c in DETAIL_COLUMNS} for r in stored if r["ActiveInd"] == "Y"]
    for d in DAILY_LOADS:
        t = upsert(t, details[d])
    got = [r.asDict() for r in history.upsert_loans(spark, sf001).collect()]
    assert bag(got, DETAIL_COLUMNS) == bag(t, DETAIL_COLUMNS)


def test_merge_history_literal(spark, sf001, details):
    h = []
    for d in DAILY_LOADS[:2]:
        h = merge_legacy(h, legacy_snapshot(details[d]), midnight(d))
    got = [r.asDict() for r in history.merge_history_literal(spark, sf001).collect()]
    assert bag(got, HISTORY_COLUMNS) == bag(h, HISTORY_COLUMNS)


def test_open_versions_and_replay(spark, sf001, details, stored):
    first = DAILY_LOADS[0]
    opened = [{**r, "ActiveInd": "Y", "EndDate": maturity(r)} for r in details[first]]
    assert bag([r.asDict() for r in history.open_versions(spark, sf001).collect()], HISTORY_COLUMNS) == bag(opened, HISTORY_COLUMNS)
    once = merge_type2(stored, details[first], midnight(first))
    assert bag([r.asDict() for r in history.replay_safe_load(spark, sf001).collect()], HISTORY_COLUMNS) == bag(once, HISTORY_COLUMNS)
