"""The quality classifier on held-out documents and on odd rows."""

import numpy as np

from trafficlens.llm import quality_votes


def test_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    scored = quality_votes.score_corpus(spark, base)
    documents = spark.read.parquet(f"{base}/documents.parquet")
    assert scored.count() == documents.count()
    rows = scored.filter("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").toPandas()
    good = rows["quality"] == 1
    assert rows["score"].between(0, 1).all() and (rows["predicted"] == (rows["score"] >= 0.5)).all()
    assert (rows["score"][good].to_numpy()[:, None] > rows["score"][~good].to_numpy()).mean() > 0.98
    assert (rows["predicted"] == rows["quality"]).mean() > 0.95


def test_odd_rows(spark, data_root):
    documents = spark.createDataFrame(
        [(1, "a plain line of words"), (1, "a plain line of words"), (2, None), (3, ""), (None, "BUY!! NOW!! " * 200_000)],
        "doc_id long, score string").withColumnRenamed("score", "text").selectExpr("*", "1 as score", "'x' as quality")
    corpus = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    space = quality_votes.learn_space(corpus, labels)
    got = {(r["doc_id"], r["score"]) for r in quality_votes.score_quality(documents, space).collect()}
    assert len(got) == 4
    score = dict(got)
    assert score[None] < 0.5 < score[1] and score[2] == score[3]
    assert quality_votes.score_quality(documents.limit(0), space).count() == 0
    unlabelled = quality_votes.learn_space(corpus, labels.limit(0))
    assert {r["score"] for r in quality_votes.score_quality(documents, unlabelled).collect()} == {0.5}


def test_votes_equal_all_cosines():
    draw = np.random.default_rng(2)
    counts = draw.poisson(0.3, size=(120, quality_votes.TERMS)).astype(np.float32)
    labels = draw.integers(0, 2, 120)
    space = quality_votes.fit_space(counts, labels)
    vectors = quality_votes.weighted(counts, space.weights) @ space.axes
    for i in range(0, 120, 10):
        cosines = vectors @ vectors[i] / np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors[i])
        nearest = np.argsort(-cosines)[:quality_votes.VOTERS]
        weight = np.maximum(cosines[nearest], 0) ** 4
        np.testing.assert_allclose(space.vote(counts[i:i + 1])[0], weight @ labels[nearest] / weight.sum(), rtol=1e-4)
