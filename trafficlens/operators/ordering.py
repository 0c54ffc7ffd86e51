"""Ordered sequences without single-task windows.

Several operators read rows "in arrival order": running counts, the last N
requests, episodes.  A ``Window`` with no ``partitionBy`` (or partitioned by a
key that holds a large share of the rows, such as a hot client IP) runs in
one task.  The helpers here give the same results with balanced tasks:

* ``with_sequence`` numbers rows 0, 1, 2, ... in a total order, optionally
  restarting per key.  Rows are bucketed by ranges of (key, order), which
  splits even a single hot key over many buckets by quantiles of its time
  column, and each bucket adds the row counts of the buckets before it.
  The bucket bounds are computed once and kept as data, so a recomputed
  task (or a lost executor) cannot move rows between buckets.
* ``with_blocks`` cuts a numbered sequence into blocks of ``block_rows`` and
  copies the last ``halo`` rows of each block into the next one, so a frame
  of the ``halo`` previous rows can be evaluated per block.
* ``running_sums`` adds cumulative sums in sequence order: sums within a
  block plus the totals of the earlier blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits

DEFAULT_BLOCK_ROWS = 1 << 16  # a block is one task's share: small enough to keep every core busy


def _partition_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def _runs(bounds: Sequence, run: int) -> list[list]:
    """Ascending distinct bounds in runs of ``run``."""
    distinct = sorted({b for b in bounds if b is not None})
    return [distinct[at:at + run] for at in range(0, len(distinct), run)]


def _bucket_of(value: Column, runs: Column, run: int) -> Column:
    """Index of the bucket holding ``value``: how many bounds are <= it.  Only
    the first bound of each run and the bounds of one run are compared."""
    started = F.size(F.filter(runs, lambda r: r[0] <= value))
    inside = F.size(F.filter(F.get(runs, started - 1), lambda b: b <= value))
    return F.when(started > 0, (started - 1) * run + inside).otherwise(F.lit(0))


def with_sequence(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                  seq_col: str = "seq", num_partitions: int | None = None, hot_rows: int | None = None) -> DataFrame:
    """Add ``seq_col``: the 0-based rank of each row in ``order_by`` order,
    restarting for every distinct ``partition_by`` value.

    ``order_by`` must be unique within a partition key (end it with an id).
    Rows are cut into buckets by ranges of the first ``order_by`` column;
    each bucket is ranked on its own and adds the row counts of the buckets
    before it.  Without keys the ranges are global quantiles; with keys,
    only keys holding more than ``hot_rows`` rows are cut, by quantiles of
    their own rows, and every other key is one bucket.  The bounds are
    computed once and kept as data, so a recomputed task puts every row in
    the same bucket and the counts always agree with the ranks.
    """
    spark = df.sparkSession
    # the bounds are found by small jobs over the input before the ranking
    # reads it again: keep it (memory, spilling to disk) instead of
    # recomputing it each time
    df = df.persist()
    keys = list(partition_by)
    first = order_by[0]
    n = num_partitions or _partition_count(df)
    fractions = [i / n for i in range(1, n)]
    run = max(1, math.isqrt(n))
    order_cols = [F.col(c).asc_nulls_first() for c in order_by]
    rangeable = isinstance(df.schema[first].dataType, (T.NumericType, T.DateType, T.TimestampType))
    if not keys:
        # a leading column without a numeric order (text) stays one bucket
        runs = _runs(_quantiles_any(df, first, fractions) if rangeable and n > 1 else [], run)
        bucket = _bucket_of(F.col(first), F.array(*[F.array(*map(F.lit, r)) for r in runs]), run) if runs else F.lit(0)
        bucketed = df.withColumn("_bkt", bucket)
        bkeys = ["_bkt"]
    else:
        total = df.count()
        limit = hot_rows or max(1, total // max(n, 1))
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_kc"))
        hot = counts.filter(F.col("_kc") > limit) if rangeable else counts.filter(F.lit(False))
        cuts = max(2, n)
        hot_bounds = (df.join(hot.select(*keys), keys, "left_semi").groupBy(*keys)
                      .agg(F.percentile_approx(F.col(first), [i / cuts for i in range(1, cuts)], 1000).alias("_b"))
                      .collect())
        if hot_bounds:
            # a handful of hot keys, each with its bounds: small by construction
            schema = T.StructType([df.schema[k] for k in keys] + [
                T.StructField("_b", T.ArrayType(T.ArrayType(df.schema[first].dataType)))])
            bdf = spark.createDataFrame([(*r[:-1], _runs(r["_b"], run)) for r in hot_bounds], schema)
            bucketed = df.join(F.broadcast(bdf), keys, "left")
            bucketed = bucketed.withColumn("_bkt", F.when(F.col("_b").isNull(), F.lit(0))
                                           .otherwise(_bucket_of(F.col(first), F.col("_b"), run))).drop("_b")
        else:
            bucketed = df.withColumn("_bkt", F.lit(0))
        bkeys = keys + ["_bkt"]
    ranked = bucketed.withColumn("_pos", F.row_number().over(Window.partitionBy(*bkeys).orderBy(*order_cols)) - 1)
    sizes = bucketed.groupBy(*bkeys).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*bkeys, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    if not keys:
        # one row per bucket: bounded by the bucket count, safe to broadcast
        offsets = F.broadcast(offsets)
    joined = ranked.join(offsets, on=bkeys, how="inner")
    return joined.withColumn(seq_col, F.col("_offset") + F.col("_pos")).drop("_bkt", "_pos", "_offset")


def _quantiles_any(df: DataFrame, col: str, fractions: Sequence[float]) -> list:
    """Approximate quantiles of an orderable column (numbers or times)."""
    if not fractions:
        return []
    row = df.agg(F.percentile_approx(F.col(col), list(fractions), 1000).alias("q")).first()
    return list(row["q"] or [])


def with_blocks(df: DataFrame, seq_col: str, halo: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                block_col: str = "_block", halo_col: str = "_halo") -> DataFrame:
    """Assign each row to block ``seq // block_rows`` and copy the last
    ``halo`` rows of every block into the next block, marked ``halo_col``."""
    if halo >= block_rows:
        raise ValueError("halo must be smaller than block_rows")
    base = F.floor(F.col(seq_col) / F.lit(block_rows)).cast("long")
    in_tail = (F.col(seq_col) % F.lit(block_rows)) >= F.lit(block_rows - halo)
    copies = F.when(in_tail & F.lit(halo > 0), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return (df.withColumn(halo_col, F.explode(copies))
            .withColumn(block_col, base + F.col(halo_col).cast("long")))


def running_sums(df: DataFrame, seq_col: str, sums: dict[str, Column],
                 partition_by: Sequence[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Cumulative sums (in ``seq_col`` order, per ``partition_by``) of each
    expression in ``sums``, added under its key as column name."""
    block = F.floor(F.col(seq_col) / F.lit(block_rows)).cast("long")
    staged = df.withColumn("_sblock", block)
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    in_block = (Window.partitionBy(*partition_by, "_sblock").orderBy(seq_col)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in sums:
        staged = staged.withColumn(f"_c_{name}", F.sum(f"_v_{name}").over(in_block))
    totals = staged.groupBy(*partition_by, "_sblock").agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    earlier = Window.partitionBy(*partition_by).orderBy("_sblock").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*partition_by, "_sblock",
                           *[F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_o_{name}")
                             for name in sums])
    out = staged.join(totals, on=[*partition_by, "_sblock"], how="inner")
    for name in sums:
        out = out.withColumn(name, F.col(f"_c_{name}") + F.col(f"_o_{name}"))
    drop = ["_sblock"] + [f"_{p}_{n}" for n in sums for p in ("v", "c", "o")]
    return out.drop(*drop)


_SKETCH_ACCURACY = 10_000  # approximate ranks are off by at most a share of 1 / this


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], partition_by: Sequence[str] = (),
                    out: str = "q") -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (position q x (n - 1)), per ``partition_by``, NULL values ignored.

    Approximate quantiles enclose each position between two values.  Only the
    values between them are counted one by one, those below as a whole, so
    neither a group's values nor a sort of them is ever held anywhere.
    Returns partition_by, ``{out}_index`` (index into ``qs``), ``{out}``.
    """
    keys = list(partition_by)
    vals = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    margin = 4 / _SKETCH_ACCURACY
    ends = [min(1.0, max(0.0, q + side)) for q in qs for side in (-margin, margin)]
    found = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", ends, _SKETCH_ACCURACY).alias("_e"),
                                    F.min("_v").alias("_min"), F.max("_v").alias("_max")).filter("_n > 0")
    few = F.col("_n") <= _SKETCH_ACCURACY  # the margin is less than the two ranks around a position: count them all
    near = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(q)).alias("q"),
                              (F.col("_min") if q <= margin else F.when(few, F.col("_min")).otherwise(F.col("_e")[2 * i])).alias("low"),
                              (F.col("_max") if q >= 1 - margin else F.when(few, F.col("_max")).otherwise(F.col("_e")[2 * i + 1])).alias("high"))
                     for i, q in enumerate(qs)])
    found = found.select(*keys, "_n", near.alias("_near"))
    # a value below the enclosed ones is counted under NULL
    met = (vals.join(found, keys) if keys else vals.crossJoin(F.broadcast(found))).select(
        *keys, "_n", "_v", F.explode("_near").alias("_b")).filter(F.col("_v") <= F.col("_b.high"))
    counts = met.groupBy(*keys, F.col("_b.i").alias(f"{out}_index"), F.when(F.col("_v") >= F.col("_b.low"), F.col("_v")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"), F.first(F.col("_b.q") * (F.col("_n") - 1)).alias("_p"))
    order = Window.partitionBy(*keys, f"{out}_index").orderBy(F.col("_v").asc_nulls_first())
    upto = counts.withColumn("_upto", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_c") <= rank) & (rank < F.col("_upto")), F.col("_v")))

    got = upto.groupBy(*keys, f"{out}_index").agg(at(F.floor("_p")).alias("_vlo"), at(F.ceil("_p")).alias("_vhi"),
                                                  F.first("_p").alias("_p"))
    return got.select(*keys, f"{out}_index",
                      (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_p") - F.floor("_p"))).alias(out))
