"""Declared record layouts of the loan-servicing inputs and outputs.

Inputs arrive as JSON envelopes (one object holding one array of records) or as
flat snapshot tables; every field is nullable and nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field order of the three record types, as delivered in the JSON files.
CUSTOMER_FIELDS = ["CustomerID", "CustomerName", "CustomerLocation"]
LOCATION_FIELDS = ["City", "State", "Country"]
LOAN_FIELDS = [
    "BorrowerID",
    "EMIAmount",
    "InterestRate",
    "LoanAccountNumber",
    "LoanAmount",
    "LoanID",
    "LoanStatus",
    "LoanTerm",
    "LoanType",
    "MonthlyPaymentDay",
    "OriginationDate",
]
REPAYMENT_FIELDS = [
    "LoanID",
    "PaymentDate",
    "PaymentAmount",
    "PrincipalPayment",
    "InterestPayment",
    "PaymentReferenceNumber",
]

LOCATION_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in LOCATION_FIELDS])

CUSTOMER_RECORD = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("CustomerName", T.StringType()),
        T.StructField("CustomerLocation", LOCATION_TYPE),
    ]
)

LOAN_RECORD = T.StructType(
    [
        T.StructField("BorrowerID", T.StringType()),
        T.StructField("EMIAmount", T.DoubleType()),
        T.StructField("InterestRate", T.DoubleType()),
        T.StructField("LoanAccountNumber", T.StringType()),
        T.StructField("LoanAmount", T.LongType()),
        T.StructField("LoanID", T.StringType()),
        T.StructField("LoanStatus", T.StringType()),
        T.StructField("LoanTerm", T.LongType()),
        T.StructField("LoanType", T.StringType()),
        T.StructField("MonthlyPaymentDay", T.LongType()),
        T.StructField("OriginationDate", T.StringType()),
    ]
)

REPAYMENT_RECORD = T.StructType(
    [
        T.StructField("LoanID", T.StringType()),
        T.StructField("PaymentDate", T.StringType()),
        T.StructField("PaymentAmount", T.DoubleType()),
        T.StructField("PrincipalPayment", T.DoubleType()),
        T.StructField("InterestPayment", T.DoubleType()),
        T.StructField("PaymentReferenceNumber", T.StringType()),
    ]
)

# Root key of each envelope and the record it holds, by dataset name.
ENVELOPES = {
    "customers": ("CustomerData", CUSTOMER_RECORD),
    "loans": ("LoanData", LOAN_RECORD),
    "repayments": ("LoanRepaymentData", REPAYMENT_RECORD),
}


def envelope_schema(root_key: str, record: T.StructType) -> T.StructType:
    """Schema of a whole envelope file: one array of records under ``root_key``."""
    return T.StructType([T.StructField(root_key, T.ArrayType(record))])


# The 14 descriptive columns of the loan detail, in output order.
DESCRIPTIVE_COLUMNS = [
    "BorrowerID",
    "CustomerName",
    "CustomerCity",
    "CustomerState",
    "CustomerCountry",
    "LoanID",
    "LoanAccountNumber",
    "LoanAmount",
    "InterestRate",
    "LoanTerm",
    "LoanType",
    "LoanStatus",
    "OriginationDate",
    "EMIAmount",
]
METRIC_COLUMNS = [
    "PrincipalBalPymntLeft",
    "TotalPenaltyPaid",
    "LateEMIPaymntDaysCnt",
    "PartitialPymntDaysCnt",
]
DETAIL_COLUMNS = DESCRIPTIVE_COLUMNS + METRIC_COLUMNS
HISTORY_COLUMNS = DETAIL_COLUMNS + ["ActiveInd", "EndDate"]

# Key of a loan version in the history, and the columns a new version is judged by.
HISTORY_KEY = ["LoanID", "BorrowerID"]
TRACKED_COLUMNS = [c for c in DETAIL_COLUMNS if c not in HISTORY_KEY]

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in DESCRIPTIVE_COLUMNS[:7]
    ]
    + [
        T.StructField("LoanAmount", T.LongType()),
        T.StructField("InterestRate", T.DoubleType()),
        T.StructField("LoanTerm", T.LongType()),
        T.StructField("LoanType", T.StringType()),
        T.StructField("LoanStatus", T.StringType()),
        T.StructField("OriginationDate", T.StringType()),
        T.StructField("EMIAmount", T.DoubleType()),
        T.StructField("PrincipalBalPymntLeft", T.DoubleType()),
        T.StructField("TotalPenaltyPaid", T.DoubleType()),
        T.StructField("LateEMIPaymntDaysCnt", T.LongType()),
        T.StructField("PartitialPymntDaysCnt", T.LongType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    DETAIL_SCHEMA.fields
    + [
        T.StructField("ActiveInd", T.StringType()),
        T.StructField("EndDate", T.TimestampType()),
    ]
)

# Column list of the stored history table, as SQL DDL.
HISTORY_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HISTORY_SCHEMA.fields)


def _delivered(key: str, kind: T.DataType, record: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(key, kind), T.StructField("source_file", T.StringType()), *record.fields])


# The input tables as they are delivered; a file whose column has another type can't be read.
TABLES = {
    "borrower_snapshots": _delivered("load_date", T.DateType(), CUSTOMER_RECORD),
    "loan_snapshots": _delivered("load_date", T.DateType(), LOAN_RECORD),
    "repayment_records": _delivered("landed_at", T.TimestampType(), REPAYMENT_RECORD),
    "loan_history": HISTORY_SCHEMA,
    "landed_files": T.StructType([T.StructField(c, T.StringType()) for c in ("file_name", "dataset", "body")] + [T.StructField("landed_at", T.TimestampType())]),
    "load_deliveries": T.StructType([T.StructField(c, T.StringType()) for c in ("file_name", "dataset", "body")] + [T.StructField("load_date", T.DateType())]),
}
