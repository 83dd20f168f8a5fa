"""A versioned loan-history table on plain Parquet.

The history is never overwritten in place: a plan that reads a Parquet path
while overwriting it destroys the data. Instead every load writes a new version
folder (a new one for every attempt, so nothing is ever deleted) and only then
appends one line to the table's commit log; a version
is current once its commit line exists, so a load that stops before its commit
leaves the previous version current and a retry starts from it.

A version is made of segments. Closed rows never change again, so each load
writes only the rows it closed and the rows that are active after it; closed
segments of earlier versions are reused by reference. The daily rewrite is thus
bounded by the number of live loans, not by the length of the history.

Table roots live under the session's ``spark.checkpoint.dir`` (a shared folder
on a cluster).
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanbook.schemas import HISTORY_SCHEMA

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("load_date", T.StringType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("counts", T.StringType()),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session gets a fresh temporary folder; any
    other session must name a shared folder, since executors on other machines
    cannot see a local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for the loan tables")
        root = tempfile.mkdtemp(prefix="loanbook-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one table under the shared root."""
    return f"{shared_root(spark)}/loanbook/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Commit:
    version: int
    load_date: str | None
    as_of: str | None
    segments: tuple[str, ...]
    counts: dict = field(default_factory=dict)


class VersionedTable:
    """History table stored as Parquet segments listed by an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = HISTORY_SCHEMA, fresh: bool = False):
        """``fresh`` marks a folder this process just named, which holds no commit yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._commits: list[Commit] | None = [] if fresh else None

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list[Commit]:
        """Every committed version, oldest first (one small row per load).

        The log is read once; this process, the table's single writer, keeps it
        current as it commits.
        """
        if self._commits is None:
            self._commits = self._read_log()
        return list(self._commits)

    def _read_log(self) -> list[Commit]:
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).json(self._log).collect()
        except Exception as err:  # a table without any commit yet
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return []
            raise
        out = [
            Commit(r.version, r.load_date, r.as_of, tuple(r.segments or ()), json.loads(r.counts or "{}"))
            for r in rows
        ]
        return sorted(out, key=lambda c: c.version)

    def current(self) -> Commit | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def read(self, commit: Commit | None = None) -> DataFrame:
        """All rows of a version (the current one by default); empty before the first commit."""
        commit = commit or self.current()
        if commit is None or not commit.segments:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*commit.segments)

    def attempt_dir(self, version: int) -> str:
        """A new folder for one attempt at writing ``version``; a retry never reuses one."""
        return f"{self.root}/v{version:06d}-{time.time_ns()}"

    def commit(self, version: int, segments: list[str], load_date=None, as_of=None, counts=None) -> Commit:
        """Makes a written version current by appending its commit line."""
        as_of_text = as_of.isoformat() if isinstance(as_of, _dt.datetime) else as_of
        load_text = str(load_date) if load_date is not None else None
        row = (version, load_text, as_of_text, list(segments), json.dumps(counts or {}))
        self.spark.createDataFrame([row], _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self._log)
        commit = Commit(version, load_text, as_of_text, tuple(segments), counts or {})
        self._commits = self.commits() + [commit]
        return commit

    def write_version(self, df: DataFrame, load_date=None, as_of=None) -> Commit:
        """Writes ``df`` whole as the next version and commits it."""
        current = self.current()
        version = (current.version + 1) if current else 1
        path = f"{self.attempt_dir(version)}/all"
        df.select(*self.schema.fieldNames()).write.parquet(path)
        return self.commit(version, [path], load_date, as_of)
