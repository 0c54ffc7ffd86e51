"""Vector codes against a plain computation over all pairs of parts and entries."""

import math

import numpy as np

from trafficlens.llm import vector_codes


def plain_codes(rows, parts, entries, turns):
    """rows: (id, vector) with whole vectors only."""
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in sorted(rows, key=lambda r: r[0])]
    size = len(rows[0][1]) // parts
    cut = [[tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(turns):
        for p in range(parts):
            near = [nearest(c[p], books[p])[1] for c in cut]
            for k in range(len(books[p])):
                mine = [c[p] for c, n in zip(cut, near, strict=True) if n == k]
                if mine:
                    books[p][k] = tuple(sum(column) // len(mine) for column in zip(*mine, strict=True))
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(rows, found, strict=True)}, books


def test_codes_equal_the_plain_computation(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, draw.normal(size=8).round(1 + i % 3).tolist()) for i in range(400)]
    vectors += [(i, vectors[7][1]) for i in range(400, 700)]
    odd = [(901, None), (902, [1.0, None] * 4), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, []),
           (906, [1.0] * 9), (907, [1e300] * 8)]
    table = spark.createDataFrame([(i, v, None if i % 3 else i % 2, "x") for i, v in odd + vectors],
                                  "vec_id long, embedding array<double>, label int, code string")
    codes, codebooks = vector_codes.compress_vectors(table.repartition(5), parts=4, entries=10)
    expected, books = plain_codes(vectors, 4, 10, 2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    assert codebooks.tolist() == [[list(e) for e in book] for book in books]


def test_every_trie_leaf_takes_its_nearest_entry():
    draw = np.random.default_rng(1)
    rows = draw.integers(-6, 6, size=(5000, 4))
    entries = draw.integers(-6, 6, size=(20, 4))
    leaves, weights, which = vector_codes.distinct_rows(rows)
    nearest, away = vector_codes.nearest_entries(leaves, entries)
    distances = ((rows[:, None] - entries) ** 2).sum(axis=2)
    assert weights.sum() == 5000 and (leaves[which] == rows).all()
    assert (nearest[which] == distances.argmin(axis=1)).all() and (away[which] == distances.min(axis=1)).all()


def test_table_with_errors_by_label(spark, tables_dir):
    got = vector_codes.compress_embeddings(spark, tables_dir).toPandas()
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet").toPandas()
    whole = embeddings[[e is not None and len(e) == 64 and all(x is not None and np.isfinite(x) for x in e)
                        for e in embeddings["embedding"]]]
    assert sorted(got["vec_id"]) == sorted(whole["vec_id"]) and got["codebooks_sha256"].nunique() == 1
    label = dict(zip(whole["vec_id"], whole["label"].fillna(-1), strict=True))
    totals = got.groupby(got["vec_id"].map(label))["error"].transform("sum")
    assert (got["label_error"] == totals).all() and got["code"].str.len().eq(32).all()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(3, [0.5, -0.5, 0.25], 1), (None, [0.0, 0.0, 1.0], 1)],
                                  "vec_id long, embedding array<double>, label int")
    codes, codebooks = vector_codes.compress_vectors(table, parts=2)
    assert sorted((r["code"], r["error"]) for r in codes.collect()) == [("0000", 0), ("0101", 0)]
    assert codebooks.tolist() == [[[128, -128], [0, 0]], [[64, 0], [256, 0]]]
    codes, codebooks = vector_codes.compress_vectors(table.filter("vec_id < 0"))
    assert codes.count() == 0 and codebooks.size == 0
