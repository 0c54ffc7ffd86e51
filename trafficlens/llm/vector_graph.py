"""Approximate nearest neighbours over a graph made by NN-descent.

The measure is the inner product.  Equal vectors are one node.  A first graph
comes from blocks of vectors on the same sides of random planes; then, again
and again until few edges change, the neighbours of each node meet each other and
each keeps the nearest it has seen.  A query walks the graph: its nearest nodes so far are
asked for their neighbours until the walk's rounds end.  Each step is a Spark
join or grouping on nodes; the distances of a group are one matrix product.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import map_columns, materialize, read_table

NEIGHBOURS = 32
BLOCK_ROWS = 512
BLOCK_TURNS = 16
CHANGING = 0.01
MEETING = 16
POOL = 192
EXPANDED = 32
WALK_TURNS = 5
STARTS = 256

_EDGES = "node long, neighbour long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding as array<double> of the rows that can be compared:
    not null, not zero, without null or non-finite components."""
    values = F.col("embedding").cast("array<double>")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", values.alias("embedding"))
            .filter(F.col("embedding").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)))


def _packed(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and the embedding as single-precision bytes."""
    def pack(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {key: batch[key], "code": [np.array(e, dtype=np.float32).tobytes() for e in batch["embedding"]]}

    return map_columns(rows.select(key, "embedding"), pack, f"{key} long, code binary")


def _matrix(codes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(codes), dtype=np.float32).reshape(len(codes), -1)


def _top(column: str, order: list, most: int) -> Column:
    return F.row_number().over(Window.partitionBy(column).orderBy(*order)) <= most


def _best_edges(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest distinct neighbours of each node."""
    single = edges.groupBy("node", "neighbour").agg(F.max("score").alias("score"))
    return single.filter(F.col("node") != F.col("neighbour")).withColumn(
        "keep", _top("node", [F.desc("score"), "neighbour"], most)).filter("keep").drop("keep")


def _nearest_within(groups: Iterator[tuple[np.ndarray, np.ndarray]], most: int) -> Iterator[dict]:
    """For each group of (nodes, vectors), each node's nearest others in it."""
    for nodes, vectors in groups:
        if len(nodes) < 2:
            continue
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        kept = min(most, len(nodes) - 1)
        best = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
        yield {"node": np.repeat(nodes, kept), "neighbour": nodes[best].ravel(),
               "score": np.take_along_axis(scores, best, axis=1).ravel().astype(np.float64)}


def _meet(members: DataFrame, group: str, most: int) -> DataFrame:
    """Edges among the members (group, node, code) of each group.  Groups are
    bounded by the caller."""
    def groups(batches: Iterator[dict]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        now, nodes, codes = None, [], []
        for batch in batches:
            for key, node, code in zip(batch[group], batch["node"], batch["code"], strict=True):
                if key != now and nodes:
                    yield np.array(nodes), _matrix(codes)
                    nodes, codes = [], []
                now = key
                nodes.append(node)
                codes.append(code)
        if nodes:
            yield np.array(nodes), _matrix(codes)

    def gathered(batches: Iterator[dict]) -> Iterator[dict]:
        parts: list[dict] = []
        size = 0
        for part in _nearest_within(groups(batches), most):
            parts.append(part)
            size += len(part["node"])
            if size > 1 << 18:
                yield {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
                parts, size = [], 0
        if parts:
            yield {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}

    ready = members.select(group, "node", "code").repartition(group).sortWithinPartitions(group, "node")
    return map_columns(ready, gathered, _EDGES)


def first_graph(nodes: DataFrame, count: int, width: int, seed: int = 5) -> DataFrame:
    """Edges among nodes on the same sides of random planes, for several sets
    of planes.  A crowded block is dealt out over several."""
    bits = max(0, int(np.log2(max(1, count / BLOCK_ROWS))) + 1)
    planes = np.random.default_rng(seed).normal(size=(BLOCK_TURNS, bits, width)).astype(np.float32)

    def blocks(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            if not batch["node"]:
                continue
            vectors = _matrix(batch["code"])
            for turn in range(BLOCK_TURNS):
                side = (vectors @ planes[turn].T > 0) @ (1 << np.arange(bits)) if bits else np.zeros(len(vectors), int)
                yield {"node": batch["node"], "code": batch["code"], "block": side.astype(np.int64) * BLOCK_TURNS + turn}

    placed = map_columns(nodes, blocks, "node long, code binary, block long")
    crowds = placed.groupBy("block").agg((1 + F.floor(F.count(F.lit(1)) / (2 * BLOCK_ROWS))).alias("parts"))
    dealt = placed.join(crowds, "block").withColumn(
        "group", F.xxhash64("block", F.pmod(F.xxhash64("node", "block"), "parts")))
    return _best_edges(_meet(dealt, "group", NEIGHBOURS // 2), NEIGHBOURS)


def both_ways(edges: DataFrame, most: int, turn: int = 0) -> DataFrame:
    """All neighbours of each node, and at most ``most`` of the nodes it is a
    neighbour of, others in each turn: node, neighbour."""
    back = edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"))
    drawn = _top("node", [F.xxhash64("node", "neighbour", F.lit(turn)), "neighbour"], most)
    return edges.select("node", "neighbour").unionByName(
        back.withColumn("keep", drawn).filter("keep").drop("keep")).distinct()


def descend(edges: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """One turn of NN-descent: neighbours of a node, in both directions, meet."""
    members = both_ways(edges, MEETING, turn).select(F.col("node").alias("centre"), F.col("neighbour").alias("node")).join(
        nodes, "node")
    return _best_edges(edges.unionByName(_meet(members, "centre", NEIGHBOURS // 4)), NEIGHBOURS)


def build_graph(nodes: DataFrame) -> DataFrame:
    """The neighbour graph of ``nodes`` (node, code): node, neighbour, score."""
    first = nodes.select(F.octet_length("code").alias("n")).first()
    width = first["n"] // 4 if first else 1
    edges = materialize(first_graph(nodes, nodes.count(), width), "graph")
    for turn in itertools.count():
        before, edges = edges, materialize(descend(edges, nodes, turn), "graph")
        new = edges.join(before, ["node", "neighbour"], "left_anti").count()
        if new <= CHANGING * edges.count():
            return edges


def _scored(pairs: DataFrame, queries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner products of (query, node) pairs."""
    def multiply(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            if batch["query"]:
                scores = np.einsum("ij,ij->i", _matrix(batch["query_code"]), _matrix(batch["code"]))
                yield {"query": batch["query"], "node": batch["node"], "score": scores.astype(np.float64)}

    coded = pairs.join(nodes, "node").join(queries.withColumnRenamed("code", "query_code"), "query")
    return map_columns(coded, multiply, "query long, node long, score double")


def walk(queries: DataFrame, starts: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``POOL`` nearest nodes that each query meets on the graph.

    ``queries``: query, code; ``starts``: query, node.  In each turn the
    ``EXPANDED`` nearest nodes not yet asked give their neighbours.
    """
    links = materialize(both_ways(edges, NEIGHBOURS), "links")
    pool = materialize(_scored(starts.distinct(), queries, nodes).withColumn("asked", F.lit(False)), "pool")
    for _ in range(WALK_TURNS):
        turn = Window.partitionBy("query").orderBy("asked", F.desc("score"), "node")
        pool = pool.withColumn("now", ~F.col("asked") & (F.row_number().over(turn) <= EXPANDED))
        found = (pool.filter("now").select("query", "node").join(links, "node")
                 .select("query", F.col("neighbour").alias("node")).distinct()
                 .join(pool.select("query", "node"), ["query", "node"], "left_anti"))
        merged = pool.select("query", "node", "score", (F.col("asked") | F.col("now")).alias("asked")).unionByName(
            _scored(found, queries, nodes).withColumn("asked", F.lit(False)))
        pool = materialize(merged.withColumn("keep", _top("query", [F.desc("score"), "node"], POOL))
                           .filter("keep").drop("keep"), "pool")
    return pool.select("query", "node")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding; other columns
    are ignored) for each row that ``is_query`` (a condition on vec_id) picks.

    Returns query_id, rank (from 1), vec_id, score: the exact inner product of
    the found rows, nearest first, ties to the smaller vec_id.  A row is not
    its own neighbour, but its copies under other ids are.  Rows with a null
    vec_id, rows that ``usable_vectors`` leaves out, and rows of another width
    than most take no part; a repeated vec_id counts once.
    """
    usable = usable_vectors(vectors).filter("vec_id is not null").dropDuplicates(["vec_id"])
    usable = materialize(usable, "vectors")
    widths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    usable = usable.filter(F.size("embedding") == F.lit(widths["width"] if widths else 0))
    merged = materialize(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
                         "nodes")
    nodes = materialize(_packed(merged, "node"), "codes")
    edges = build_graph(nodes)
    asking = usable.filter(is_query).join(merged.select("embedding", "node"), "embedding")
    asking = materialize(asking.select(F.col("vec_id").alias("query"), "node", "embedding"), "queries")
    query_nodes = asking.select("node").distinct()
    codes = nodes.join(query_nodes, "node", "left_semi").withColumnRenamed("node", "query")
    spread = nodes.select("node").orderBy(F.xxhash64("node")).limit(STARTS)
    own = query_nodes.select(F.col("node").alias("query"), "node")
    near = own.join(edges, "node").select("query", F.col("neighbour").alias("node"))
    far = query_nodes.select(F.col("node").alias("query"), F.pmod(F.xxhash64("node"), F.lit(STARTS)).alias("place")).join(
        spread.withColumn("place", F.row_number().over(Window.orderBy("node")) - 1), "place").select("query", "node")
    pool = walk(codes, own.unionByName(near).unionByName(far), edges, nodes)
    return _ranked(pool, asking, merged, usable, k)


def _ranked(pool: DataFrame, asking: DataFrame, merged: DataFrame, usable: DataFrame, k: int) -> DataFrame:
    """Exact scores of the pool, with the copies of each node written out as
    far as they can be among the first ``k``."""
    product = F.aggregate(F.zip_with("embedding", "other", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    pairs = (pool.join(asking.select(F.col("node").alias("query"), "embedding").distinct(), "query")
             .join(merged.select("node", "copies", F.col("embedding").alias("other")), "node")
             .select("query", "node", "copies", product.alias("score"))
             .withColumn("keep", _top("query", [F.desc("score"), "node"], k + 1)).filter("keep"))
    repeated = usable.join(merged.filter("copies > 1").select("embedding", "node"), "embedding").select("node", "vec_id")
    copies = repeated.withColumn("keep", _top("node", [F.col("vec_id")], k + 1)).filter("keep").select("node", "vec_id")
    members = merged.filter("copies = 1").select("node", F.col("node").alias("vec_id")).unionByName(copies)
    found = pairs.join(members, "node").select("query", "vec_id", "score")
    found = found.withColumn("keep", _top("query", [F.desc("score"), "vec_id"], k + 1)).filter("keep")
    rows = asking.select(F.col("query").alias("query_id"), F.col("node").alias("query")).join(found, "query").filter(
        F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
