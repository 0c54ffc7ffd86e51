"""URL filtering, nearest neighbours and the pipeline."""

import numpy as np

import corpus_pipeline
from trafficlens.llm import url_filter, vector_graph
from trafficlens.llm.tables import range_bucket


def test_url_rules_and_mined_rules(spark):
    listed = [(1, "HTTP://Shop.NET/x", "shop.net", "/x", "net/", "block"),
              (2, "http://a.example.net/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow"),
              (3, "http://example.com/de/#t", "example.com", "/de/", "example.com/de/", "block"),
              (4, "http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
              (5, "http://x.net", "x.net", "", None, "allow"), (6, None, "", "", None, "allow"),
              (7, "no scheme.net/", "", "", None, "allow"), (7, "no scheme.net/", "", "", None, "allow"),
              (None, "s://u@a.org/fr/?://b.net/", "u@a.org", "/fr/", "org/fr/", "allow")]
    mined = [(100 + i, f"http://{'cheap-pills' if i % 2 else 'news'}.com/{i}", i % 2) for i in range(100)]
    pages = spark.createDataFrame([(r[0], r[1], "x") for r in listed] + [(i, u, "x") for i, u, _ in mined],
                                  "page_id long, url string, tokens string")
    labels = spark.createDataFrame([(i, 1 - bad, 0) for i, _, bad in mined if i < 180] + [(None, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    got = url_filter.filter_urls(pages, labels).select("page_id", "host", "path", "rule", "verdict").collect()
    rows = sorted((tuple(r) for r in got if r[0] is None or r[0] < 100), key=str)
    assert rows == sorted(((r[0], *r[2:]) for r in listed), key=str)
    assert {r["page_id"]: r["verdict"] for r in got if r[0] and r[0] >= 100} == {
        i: "block" if bad else "allow" for i, _, bad in mined}
    assert url_filter.filter_urls(pages, labels.filter("doc_id < 0")).filter("verdict = 'block'").count() == 2


def test_rules_need_the_same_pages_in_large_tables(spark):
    F = url_filter.F
    hosts = spark.range(10_000).select(F.array(F.lit("host:com"), F.concat(F.lit("host:h"), F.col("id") % 400)).alias("tokens"),
                                       (F.col("id") % 400 == 7).alias("unwanted"))
    rare = spark.range(19).select(F.array(F.lit("host:rare")).alias("tokens"), F.lit(True).alias("unwanted"))
    rules = {tuple(r["antecedent"]): r["confidence"] for r in url_filter.mine_rules(hosts.unionByName(rare)).collect()}
    assert rules == {("host:h7",): 1.0, ("host:com", "host:h7"): 1.0}


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 16))
    vectors[600:660] = vectors[5]
    rows = [(i, v.tolist(), "n") for i, v in enumerate(vectors)]
    rows += [(5, vectors[5].tolist(), "n"), (900, None, "n"), (920, [0.0] * 16, "n"), (940, [float("nan")] * 16, "n"),
             (960, [None] * 16, "n"), (None, [1.0] * 16, "n"), (980, [1.0], "n"), (1000, [1.0] * 17, "n")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    found = {}
    for r in vector_graph.nearest_neighbours(table, vector_graph.F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 700, 20))
    hits = 0
    for query, got in found.items():
        scores = vectors @ vectors[query]
        expected = [int(i) for i in np.lexsort((np.arange(700), -scores.round(9))) if i != query][:20]
        got.sort()
        assert [g[0] for g in got] == list(range(1, 21))
        np.testing.assert_allclose([g[2] for g in got], [scores[g[1]] for g in got])
        hits += len({g[1] for g in got} & set(expected))
    assert hits >= 0.95 * 20 * len(found)


def test_a_node_keeps_its_own_neighbours_beside_many_others(spark):
    edges = spark.createDataFrame([(0, i, 1.0) for i in range(1, 33)] + [(i, 0, 0.5) for i in range(100, 600)],
                                  "node long, neighbour long, score double")
    drawn = [{r["neighbour"] for r in vector_graph.both_ways(edges, 16, turn).filter("node = 0").collect()} for turn in (0, 1)]
    assert all(len(d) == 48 and set(range(1, 33)) <= d for d in drawn) and drawn[0] != drawn[1]


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    everything = vector_graph.F.col("vec_id") == 0
    assert [tuple(r) for r in vector_graph.nearest_neighbours(table, everything).orderBy("rank").collect()] == [
        (0, 1, 1, 0.5), (0, 2, 2, 0.0)]
    assert vector_graph.nearest_neighbours(table.filter("vec_id < 0"), everything).count() == 0


def test_range_buckets(spark):
    bounds = [3, 7, 8, 20, 21]
    values = spark.createDataFrame([(x,) for x in (None, -5, 3, 7, 8, 19, 20, 99)], "x long")
    got = [r[0] for r in values.select(range_bucket(values["x"], bounds)).collect()]
    assert got == [0, 0, 1, 2, 3, 3, 4, 5]


def test_pipeline_packs_what_each_stage_kept(spark, tables_dir, tmp_path):
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns = documents.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        before = documents.count()
        stage(spark, documents, tables_dir).write.parquet(f"{tmp_path}/{name}")
        documents = spark.read.parquet(f"{tmp_path}/{name}")
        assert documents.columns == columns, name
        assert 0.8 * before < documents.count() <= before, name
    packed = corpus_pipeline.STAGES[3][1](spark, documents, tables_dir)
    assert packed.select("doc_id").distinct().count() == documents.count()


def test_only_documents_in_known_languages_stay(spark, small):
    labelled = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    unseen = ["Tänään on kaunis ilma ja menemme yhdessä ystävien kanssa metsään kävelemään",
              "Bugün hava çok güzel ve arkadaşlarımla birlikte ormanda yürüyüşe çıkacağız",
              "W dzisiejszych czasach wszyscy ludzie powinni wiedzieć jak działa komputer"]
    known = ["The weather is nice today", "short and clean", "Das ist ein guter Tag", "Bonjour tout le monde"]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(unseen + known)], labelled.schema)
    kept = corpus_pipeline.keep_known_languages(spark, labelled.unionByName(added), small)
    assert {r["text"] for r in kept.filter("doc_id < 0").collect()} == set(known)
    french = labelled.withColumn("lang", url_filter.F.expr("nullif(lang, 'fr')"))
    left = corpus_pipeline.keep_known_languages(spark, french, small).join(
        labelled.filter("lang = 'fr'").select("doc_id"), "doc_id", "left_semi").count()
    assert left <= 0.2 * labelled.filter("lang = 'fr'").count()
