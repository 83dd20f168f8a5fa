"""Files written by many tasks in key order, and committed as a whole.

Rows are cut into shards, consecutive ranges of a key of about equal size, and
one task writes each. It writes under temporary names; the rows it returns name
its files. Only rows of finished tasks reach the stored manifest, so files of
lost or repeated attempts are never named there. The files it names then get
their final names, and the temporary folder that held the others goes. Shard
limits depend on the rows alone, so the same table gives the same files.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loanbook.llm.shared import stored

#: About so many keys, chosen by their hashes, tell where the limits lie.
SAMPLE_KEYS = 50_000
MANIFEST = "shard long, part long, temporary string, name string, records long, items long, bytes long"


def in_shards(df: DataFrame, key: str, size: Column, shard_size: int, then: Sequence[Column | str] = ()) -> DataFrame:
    """``df`` with a column shard; each shard is a partition of its own, sorted by ``key`` and ``then``.

    NULL keys come first, in shard 0. Rows of equal keys share a shard.
    """
    weighed = df.select(F.col(key).alias("key"), size.cast("double").alias("size"))
    rows, total = weighed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0.0))).first()
    shards = max(1, min(math.ceil(total / shard_size), SAMPLE_KEYS // 4))
    limits: list[int] = []
    if shards > 1:
        every = max(1, rows // SAMPLE_KEYS)
        picked = weighed.where(F.col("key").isNotNull() & (F.pmod(F.xxhash64("key"), F.lit(every)) == 0))
        known = sorted((r["key"], r["size"] or 0.0) for r in picked.collect())
        sums = list(accumulate(size for _, size in known))
        limits = sorted({known[min(bisect_right(sums, sums[-1] * n / shards), len(known) - 1)][0] for n in range(1, shards)})

    @F.pandas_udf("long")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series([0 if k is None or k != k else bisect_right(limits, k) for k in keys])

    numbered = df.withColumn("shard", shard(F.col(key)) if limits else F.lit(0).cast("long"))
    return numbered.repartitionById(len(limits) + 1, F.col("shard").cast("int")).sortWithinPartitions("shard", key, *then)


class NewFiles:
    """Opens the files of one attempt at a shard under temporary names."""

    def __init__(self, root: str, folder: str, suffix: str) -> None:
        self.root, self.folder, self.suffix, self.attempt = root, folder, suffix, uuid.uuid4().hex

    def open(self, shard: int, part: int) -> tuple[pa.NativeFile, str, str]:
        """A stream to write to, its temporary name and the name it will have."""
        store, path = fs.FileSystem.from_uri(self.root)
        temporary = f"{self.folder}/{self.attempt}-{shard:06d}-{part:05d}{self.suffix}"
        return store.open_output_stream(posixpath.join(path, temporary)), temporary, f"part-{shard:06d}-{part:05d}{self.suffix}"


def write_shards(
    shards: DataFrame, root: str, suffix: str, write: Callable[[Iterator[pa.RecordBatch], NewFiles], Iterator[dict]]
) -> DataFrame:
    """Writes ``shards`` to files below ``root`` and returns their manifest, one row per file.

    ``write`` gets the rows of one shard and yields one manifest row per file. The
    temporary folder is this run's own. A file that already has a new one's name is
    never replaced: that raises FileExistsError.
    """
    folder = f"_temporary-{uuid.uuid4().hex}"

    kind = to_arrow_schema(T.StructType.fromDDL(MANIFEST))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in write(batches, NewFiles(root, folder, suffix)):
            yield pa.RecordBatch.from_pylist([row], kind)

    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(root)
        for batch in batches:
            for temporary, name in zip(batch["temporary"], batch["name"]):
                made, final = posixpath.join(path, temporary), posixpath.join(path, name)
                # A repeated attempt finds the files that an earlier one has renamed.
                if store.get_file_info(made).type != fs.FileType.NotFound:
                    if store.get_file_info(final).type != fs.FileType.NotFound:
                        raise FileExistsError(final)
                    store.move(made, final)
            yield batch

    store, path = fs.FileSystem.from_uri(root)
    store.create_dir(posixpath.join(path, folder), recursive=True)
    finished = stored(shards.mapInArrow(run, MANIFEST), "manifest")
    named = stored(finished.mapInPandas(rename, finished.schema), "manifest")
    store.delete_dir(posixpath.join(path, folder))
    return named


def open_file(root: str, name: str) -> pa.NativeFile:
    """A committed file as a stream."""
    store, path = fs.FileSystem.from_uri(root)
    return store.open_input_stream(posixpath.join(path, name))
