"""Landed JSON envelopes: validity, quarantine reasons, audit statuses and the path reader."""

import json

from pyspark.sql import functions as F

from loanbook.schemas import LOAN_RECORD
from loanbook.sources import envelope

# Bodies below are made up for the test; each exercises one way a delivery can be malformed.
GOOD = json.dumps({"LoanData": [{"LoanID": "L1", "LoanAmount": 5, "EMIAmount": 1.5, "Extra": 1}, None, {"loanid": "x"}]})
BODIES = {
    "good.json": GOOD,
    "empty_array.json": '{"LoanData": []}',
    "fraction.json": '{"LoanData": [{"LoanID": "L2", "LoanAmount": 5.5}]}',
    "text_number.json": '{"LoanData": [{"LoanID": "L3", "EMIAmount": "abc"}]}',
    "truncated.json": '{"LoanData": [{"LoanID": "L4"',
    "empty.json": "",
    "csv.json": "LoanID,PaymentDate\nL1,2024-01-01",
    "wrong_root.json": '{"Loans": [{"LoanID": "L5"}]}',
    "root_not_array.json": '{"LoanData": {"LoanID": "L6"}}',
    "two_objects.json": '{"LoanData": []} {"LoanData": []}',
    "text_after.json": '{"LoanData": []} end',
    "more_fields.json": '{"LoanData": []}, "LoanData"',
    "single_quotes.json": "{'LoanData': [{'LoanID': 'L8'}]}",
    "truth_as_text.json": '{"LoanData": [{"LoanID": true}]}',
    "object_as_text.json": '{"LoanData": [{"LoanID": {"a": 1}}]}',
    "nan.json": '{"LoanData": [{"LoanID": "L9", "EMIAmount": NaN}]}',
    "nan_text.json": '{"LoanData": [{"LoanID": "L9", "EMIAmount": "NaN"}]}',
    "root_text.json": '{"LoanData": "[abc"}',
    "number_as_text.json": '{"LoanData": [{"LoanID": 7, "LoanStatus": "Active"}]}',
}
INVALID = ["two_objects", "text_after", "more_fields", "single_quotes", "truth_as_text", "object_as_text", "nan", "nan_text"]


def landed(spark):
    return spark.createDataFrame([(k, "loans", v) for k, v in BODIES.items()], "file_name string, dataset string, body string")


def test_audit_statuses(spark):
    got = {r.file_name: (r.status, r.records) for r in envelope.audit_landed(landed(spark)).collect()}
    assert got == {
        "good.json": ("ok", 3),
        "empty_array.json": ("empty", 0),
        "fraction.json": ("corrupt", None),
        "text_number.json": ("corrupt", None),
        "truncated.json": ("corrupt", None),
        "empty.json": ("corrupt", None),
        "csv.json": ("corrupt", None),
        **{f"{name}.json": ("corrupt", None) for name in INVALID},
        "root_text.json": ("no_root", None),
        "wrong_root.json": ("no_root", None),
        "root_not_array.json": ("no_root", None),
        "number_as_text.json": ("ok", 1),
    }


def test_parse_quarantines_invalid_files(spark):
    rows, quarantine = envelope.parse_landed(landed(spark), "loans")
    bad = {r.file_name: r.reason for r in quarantine.collect()}
    assert set(bad) == {"fraction.json", "text_number.json", "truncated.json", "empty.json", "csv.json", "wrong_root.json", "root_not_array.json", "root_text.json", *(f"{name}.json" for name in INVALID)}
    assert bad["fraction.json"] == "mistyped_field" and bad["wrong_root.json"] == "no_root_array"
    out = sorted(((r.file_name, r.LoanID, r.LoanAmount) for r in rows.collect()), key=str)
    assert out == sorted(
        [("good.json", None, None), ("good.json", None, None), ("good.json", "L1", 5), ("number_as_text.json", "7", None)],
        key=str,
    )


def test_json_envelope_scan_round_trip(spark, tmp_path):
    records = [{"LoanID": f"L{i}", "LoanAmount": i, "EMIAmount": i / 4} for i in range(25)]
    for part in range(5):
        (tmp_path / f"loans-{part}.json").write_text(json.dumps({"LoanData": records[part * 5:(part + 1) * 5]}, indent=2))
    df = envelope.json_envelope_scan(spark, str(tmp_path), "LoanData", LOAN_RECORD)
    got = sorted((r.LoanID, r.LoanAmount, r.EMIAmount) for r in df.select("LoanID", "LoanAmount", "EMIAmount").collect())
    assert got == sorted((r["LoanID"], r["LoanAmount"], r["EMIAmount"]) for r in records)
    assert df.where(F.col("BorrowerID").isNotNull()).count() == 0
