import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from trafficlens.operators.ordering import exact_quantiles, running_sums, with_blocks, with_sequence


def _rows(spark):
    # made-up rows: one hot key with most rows, ties on ts broken by id
    data = [("hot", i // 3, i, i % 5) for i in range(300)] + [("cold", i, 1000 + i, 1) for i in range(7)]
    return spark.createDataFrame(data, "k string, ts long, id long, v long")


def test_sequence_matches_row_number(spark):
    df = _rows(spark)
    got = with_sequence(df, ["ts", "id"], ["k"], num_partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("ts", "id")) - 1)
    diff = got.join(want, ["k", "id"]).filter(F.col("seq") != F.col("rn")).count()
    assert got.count() == df.count() and diff == 0


def test_global_sequence_and_running_sums(spark):
    df = _rows(spark)
    seq = with_sequence(df, ["k", "ts", "id"], num_partitions=5)
    summed = running_sums(seq, "seq", {"cum": F.col("v")}, block_rows=16).toPandas().sort_values("seq")
    assert list(summed["seq"]) == list(range(df.count()))
    assert list(summed["cum"]) == list(summed["v"].cumsum())


def test_blocks_copy_the_lookback(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "seq")
    blocks = with_blocks(df, "seq", halo=3, block_rows=10)
    w = Window.partitionBy("_block").orderBy("seq").rowsBetween(-3, 0)
    out = blocks.withColumn("s", F.sum("seq").over(w)).filter(~F.col("_halo")).toPandas().sort_values("seq")
    expected = [sum(range(max(0, i - 3), i + 1)) for i in range(50)]
    assert list(out["s"]) == expected


def test_default_blocks_share_out_a_long_sequence(spark):
    df = spark.range(0, 400_000).withColumnRenamed("id", "seq")
    assert with_blocks(df, "seq", halo=9).select("_block").distinct().count() > 4


def test_quantiles_are_exact_without_ranking_all_values(spark):
    draw = np.random.default_rng(3)
    groups = {"many": draw.normal(size=5000), "ties": draw.integers(0, 3, 999).astype(float), "one": np.array([-0.5]),
              "large": draw.normal(size=30_011)} | {f"{n} values": draw.normal(size=n) for n in (2, 11, 15)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]
    qs = [0.0, 0.25, 0.5, 0.997, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "k string, v double"), "v", qs, ["k"])
    assert "row_number" not in found._jdf.queryExecution().toString()
    got = {(r["k"], r["q_index"]): r["q"] for r in found.collect()}
    assert len(got) == len(groups) * len(qs)
    for k, values in groups.items():
        assert np.allclose([got[k, i] for i in range(len(qs))], np.quantile(values, qs), rtol=0, atol=1e-12)
