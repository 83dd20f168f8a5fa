"""Intermediate tables in the session's shared folder, and fixed splits of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from loanbook.sources.store import new_table_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    This cuts the lineage: a lost executor costs its running tasks only, never
    the work behind the table.
    """
    path = new_table_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """The row's fold, from 0: the CRC-32 of its key as text modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def map_column(df: DataFrame, column: str, found: Callable[[list], dict], added: str, keep: bool = False) -> DataFrame:
    """``df`` with the columns ``added`` that ``found`` makes of the values of ``column``, which goes unless ``keep``.

    ``found`` gets up to 256 values at a time, so that very long ones do not add
    up, and returns one list or array for each added column. Other columns pass
    through untouched; one that has the name of an added column is replaced.
    """
    more = T.StructType.fromDDL(added)
    kept = [c for c in df.columns if (keep or c != column) and c.lower() not in map(str.lower, more.names)]
    kinds = {f.name: to_arrow_type(f.dataType) for f in more}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = found(part.column(column).to_pylist())
                arrays = [part.column(c) for c in kept] + [pa.array(made[c], kind) for c, kind in kinds.items()]
                yield pa.RecordBatch.from_arrays(arrays, kept + list(kinds))

    read = df.select(*kept) if keep else df.select(*kept, column)
    return read.mapInArrow(run, T.StructType([df.schema[c] for c in kept] + more.fields))
