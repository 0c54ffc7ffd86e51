"""What the corpus operators share: reading tables, cutting lineage through
the cluster's shared folder, and dealing rows out by ranges of a number."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import checkpoint_dir


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start
    from the files, also after executors were lost."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def range_bounds(df: DataFrame, column: str, parts: int) -> list:
    """At most ``parts - 1`` ascending values that cut ``column`` into ranges
    of about equally many rows."""
    if parts < 2:
        return []
    found = df.select(column).approxQuantile(column, [i / parts for i in range(1, parts)], 0.25 / parts)
    return sorted({int(x) for x in found})


def range_bucket(value: Column, bounds: list) -> Column:
    """How many of ``bounds`` are <= ``value``, found in two steps (coarse
    range, then the bounds inside it); null counts as below all bounds."""
    if not bounds:
        return F.lit(0)
    step = max(1, math.isqrt(len(bounds)))
    chunks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    coarse = F.array(*[F.lit(c[0]) for c in chunks])
    fine = F.array(*[F.array(*[F.lit(b) for b in c]) for c in chunks])
    chunk = F.size(F.filter(coarse, lambda b: b <= value))
    inside = F.size(F.filter(F.element_at(fine, chunk), lambda b: b <= value))
    return F.when(value.isNull() | (chunk == 0), F.lit(0)).otherwise((chunk - 1) * step + inside)


_ROWS = 1024  # rows turned into Python values at once
_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
          "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
          "array<string>": pa.list_(pa.string())}


def map_columns(rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """``mapInArrow`` for functions on plain columns: ``func`` gets an iterator
    of batches, each a dict of lists by column name, and yields such dicts
    with the columns of ``schema`` (like ``"doc_id long, score double"``).
    Integers keep their precision beside nulls, unlike in pandas."""
    fields = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (b.slice(at, _ROWS) for b in batches for at in range(0, max(b.num_rows, 1), _ROWS))
        for out in func(b.to_pydict() for b in small):
            yield pa.RecordBatch.from_pydict(out, schema=fields)

    return rows.mapInArrow(run, schema)
