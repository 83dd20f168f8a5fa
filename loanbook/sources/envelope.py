"""Readers of JSON envelopes: one object per file holding one array of records.

Two entry points share the declared schemas: ``json_envelope_scan`` reads envelope
files at any Spark path, and ``parse_landed`` parses envelope texts already held
in a table column (one row per landed file). Both keep the parsing in Spark's own
JSON reader; nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators.cleaning import explode_records
from loanbook.schemas import ENVELOPES, envelope_schema

CORRUPT = "_corrupt_record"


def json_envelope_scan(
    spark: SparkSession,
    path: str,
    root_key: str,
    record: T.StructType,
    mode: str = "FAILFAST",
    recursive: bool = False,
) -> DataFrame:
    """One row per array element of every envelope file under ``path`` (files, folders or globs).

    Each file is one multi-line JSON document, so one task parses one file; scale
    comes from many moderate files. ``FAILFAST`` makes a malformed file fail the read
    instead of silently giving no rows. A NULL element gives a row of NULL fields.
    ``recursive`` reads every file below ``path`` without inferring partitions.
    """
    schema = envelope_schema(root_key, record)
    reader = spark.read.schema(schema).option("multiLine", True).option("mode", mode)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return explode_records(reader.json(path), root_key)


def _text_fields(record: T.StructType, path: str = "$") -> list[str]:
    """Paths of a record's string fields, those of nested records included."""
    found = []
    for field in record:
        if isinstance(field.dataType, T.StructType):
            found += _text_fields(field.dataType, f"{path}.{field.name}")
        elif isinstance(field.dataType, T.StringType):
            found.append(f"{path}.{field.name}")
    return found


def _parsed(files: DataFrame, dataset: str) -> DataFrame:
    """``file_name``, ``records`` and the ``reason`` why the body is invalid, NULL for a valid one.

    A body must be one JSON object and nothing else: put into an array before a
    marker, it has to be the only other element. The root key must hold an array,
    and each declared field a value of its type; a string field may also hold a
    number, which is read as its text, but not a truth value or a nested one.
    """
    root, record = ENVELOPES[dataset]
    typed = T.StructType(envelope_schema(root, record).fields + [T.StructField(CORRUPT, T.StringType())])
    raw = T.StructType([T.StructField(root, T.ArrayType(T.StringType()))])
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("\n,1]")), T.ArrayType(T.StringType()), strict)
    quoted = F.exists(
        F.try_variant_get(F.try_parse_json("body"), f"$.{root}", "array<variant>"),
        lambda row: F.coalesce(
            F.greatest(
                *(F.schema_of_variant(F.try_variant_get(row, path, "variant")).rlike("^(BOOLEAN|OBJECT|ARRAY)") for path in _text_fields(record)),
                F.lit(False),
            ),
            F.lit(False),
        ),
    )
    parts = files.select(
        "file_name",
        (F.ltrim(F.regexp_replace("body", "^\\s+", "")).startswith("{") & (F.size(alone) == 2)).alias("object"),
        F.from_json("body", typed, strict | {"columnNameOfCorruptRecord": CORRUPT}).alias("typed"),
        F.from_json("body", raw, strict)[root].isNotNull().alias("rooted"),
        quoted.alias("quoted"),
    )
    nonfinite = F.exists(
        f"typed.{root}",
        lambda row: F.coalesce(F.greatest(F.lit(False), *(F.isnan(row[f.name]) for f in record if isinstance(f.dataType, T.DoubleType)), F.lit(False)), F.lit(False)),
    )
    reason = (
        F.when(~F.coalesce("object", F.lit(False)), "not_json_object")
        .when(~F.col("rooted"), "no_root_array")
        .when(F.col(f"typed.{CORRUPT}").isNotNull() | F.coalesce("quoted", F.lit(False)) | F.coalesce(nonfinite, F.lit(False)), "mistyped_field")
    )
    return parts.select("file_name", F.col(f"typed.{root}").alias("records"), reason.alias("reason"))


def classify_files(files: DataFrame, dataset: str) -> DataFrame:
    """Per landed file: ``status`` and ``records``.

    ``corrupt``: the body is not one JSON object, or a declared field has the wrong
    type; ``no_root``: the object lacks the root key or it is not an array;
    ``empty``: the array has no elements; ``ok`` otherwise. ``records`` counts the
    array elements (NULL ones included) for ``ok`` and ``empty`` files.
    """
    status = (
        F.when(F.col("reason") == "no_root_array", "no_root")
        .when(F.col("reason").isNotNull(), "corrupt")
        .when(F.size("records") == 0, "empty")
        .otherwise("ok")
    )
    count = F.when(F.col("reason").isNull(), F.size("records").cast("bigint"))
    return _parsed(files, dataset).select("file_name", status.alias("status"), count.alias("records"))


def flat_records(files: DataFrame, dataset: str) -> DataFrame:
    """The records of all valid files and one row for each invalid file, told apart by ``reason``."""
    staged = _parsed(files, dataset).select("file_name", "reason", F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("records"))).alias("_n", "_r"))
    return staged.where("reason IS NOT NULL OR _n IS NOT NULL").select("file_name", "reason", "_r.*")


def ids_of_files(files: DataFrame, dataset: str, field: str) -> DataFrame:
    """``file_name`` and ``ids``, the distinct values of ``field``, of every valid file."""
    valid = _parsed(files, dataset).where("reason IS NULL")
    return valid.select("file_name", F.array_distinct(F.transform("records", lambda record: record[field])).alias("ids"))


def parse_landed(files: DataFrame, dataset: str) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of landed files of one dataset.

    ``rows``: one row per array element of every valid file, with ``file_name``;
    ``quarantine``: ``file_name`` and ``reason`` of every file that fails to parse.
    """
    flat = flat_records(files, dataset)
    return flat.where("reason IS NULL").drop("reason"), flat.where("reason IS NOT NULL").select("file_name", "reason")


def audit_landed(files: DataFrame) -> DataFrame:
    """``file_name, dataset, status, records`` for every landed file of any dataset."""
    parts = []
    for dataset in ENVELOPES:
        of_kind = files.where(F.col("dataset") == dataset)
        c = classify_files(of_kind, dataset)
        parts.append(c.select("file_name", F.lit(dataset).alias("dataset"), "status", "records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_customers(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Flat customers (CustomerID, CustomerName, City, State, Country) from customer envelopes."""
    from loanbook.operators.cleaning import split_location

    root, record = ENVELOPES["customers"]
    return split_location(json_envelope_scan(spark, path, root, record, mode))


def read_loans(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Flat loan records (eleven fields) from loan envelopes."""
    root, record = ENVELOPES["loans"]
    return json_envelope_scan(spark, path, root, record, mode)


def read_repayments(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Flat repayment records (six fields) from repayment envelopes."""
    root, record = ENVELOPES["repayments"]
    return json_envelope_scan(spark, path, root, record, mode)
