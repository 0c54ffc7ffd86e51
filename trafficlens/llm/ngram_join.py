"""Exact n-gram Jaccard join of documents over a prefix tree.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches the threshold.  All links count, but no pairs are written out:
the result is each document's component and its number of linked texts.

1. Documents with equal sets form one class, which is joined once.
2. A set can only link if enough of its shingles stand in other sets.  That is
   counted in blocks of shingles; most sets drop out here.
3. The remaining sets are ordered by how frequent their shingles are.  A pair
   over the threshold shares one of each side's rarest shingles, which tells
   which groups of sets (shards) a set has to be compared with.
4. Each shard keeps its sets in a prefix tree, most frequent shingles first.
   Sets are matched by walking the tree: overlaps are counted once for a
   shared start, and a subtree ends where the remaining shingles can't reach
   the threshold.  The shard gives each set's number of links and one edge
   towards its local component.
5. Components of those edges are found by star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.fingerprints import mix
from trafficlens.llm.tables import map_columns, materialize, read_table, shuffle_partitions

SHINGLE_WORDS = 5
PERCENT = 75
_BATCH_SHINGLES = 1 << 19
_BLOCK_SHINGLES = 1 << 20
_PART_SETS = 1 << 18
_SHARD_SHINGLES = 1 << 18
_BROADCAST_IDS = 1 << 21  # 16 MB of document ids
_PROBES = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class _Powers:
    """Powers of the hash's base and of its inverse, as long as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) <= n:
            size = 2 * n
            cls.up, cls.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x, np.uint64)]), dtype=np.uint64)
                                for x in (_ODD, _INVERSE))


def shingle_set(text: str | None) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct shingles of the whole text.

    Words are runs without ASCII white space, A-Z in lower case.  A text of
    fewer than five words is one shingle; null or a text without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACES[data], [True]])))
    if not len(edges):
        return np.zeros(0, np.uint64)
    begin, end = edges[::2], edges[1::2]
    _Powers.reach(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _Powers.up[:len(data)], dtype=np.uint64)])
    words = mix((sums[end] - sums[begin]) * _Powers.down[begin] + (end - begin).astype(np.uint64))
    width = min(SHINGLE_WORDS, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = mix(found * _ODD + words[i:len(words) - width + 1 + i])
    return np.unique(found)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    total = mix(shingles ^ _ODD).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _needed(n: np.ndarray | int):
    """Shingles that a set of ``n`` must share with any set it links to."""
    return -(-PERCENT * n // 100)


def document_sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key of every document."""
    def measure(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            sets = [shingle_set(text) for text in batch["text"]]
            yield {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "set_key": [set_key(s) for s in sets]}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), measure,
                       "doc_id long, n_shingles long, set_key long")


# --- step 2: which sets share enough shingles with others --------------------

def _support_rows(keys: list[int], sets: list[np.ndarray], blocks: int) -> dict:
    """The shingles of one batch by block.  A shingle that several sets of the
    batch have is counted for them here (``counts``) and sent once, under no
    set (key 0), so a very common shingle stays small."""
    names = np.array(keys, dtype=np.int64)
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    common = ~(first & np.append(first[1:], True))
    counts = np.bincount(owner[common], minlength=len(sets))
    sent = np.where(common[first], 0, names[owner[first]])
    shingles = shingles[first]
    block = (shingles % np.uint64(blocks)).astype(np.int64)
    order = np.lexsort((sent, block))
    block, sent, shingles = block[order], sent[order], (shingles[order] >> np.uint64(32)).astype(np.uint32)
    cuts = np.searchsorted(block, np.arange(blocks + 1))
    out: dict[str, list] = {"block": [], "keys": [], "sizes": [], "shingles": [], "counted": [], "counts": []}
    for b in range(blocks):
        part = slice(cuts[b], cuts[b + 1])
        mine = np.arange(b, len(names), blocks)
        if cuts[b] == cuts[b + 1] and not len(mine):
            continue
        starts = np.flatnonzero(np.concatenate([[True], sent[part][1:] != sent[part][:-1]])) if cuts[b + 1] > cuts[b] else np.zeros(0, np.int64)
        out["block"].append(b)
        out["keys"].append(sent[part][starts].tobytes())
        out["sizes"].append(np.diff(np.append(starts, cuts[b + 1] - cuts[b])).astype(np.uint32).tobytes())
        out["shingles"].append(shingles[part].tobytes())
        out["counted"].append(names[mine].tobytes())
        out["counts"].append(counts[mine].astype(np.uint32).tobytes())
    return out


def _joined(rows: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=kind)


def _block_support(parts: int, block: pa.Table) -> pa.Table:
    """How many shingles of the block each set shares with another set, packed
    by part of the sets."""
    owner = np.repeat(_joined(block, "keys", np.int64), _joined(block, "sizes", np.uint32))
    shingles = _joined(block, "shingles", np.uint32)
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate([[True], shingles[1:] != shingles[:-1]])[:len(shingles)]
    once = new | np.concatenate([[True], owner[1:] != owner[:-1]])[:len(shingles)]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(shingles)))
    known = np.logical_or.reduceat(owner == 0, first) if len(first) else np.zeros(0, bool)
    shared = np.repeat(known | (owner[first] != owner[first + sizes - 1]), sizes)
    keys = np.concatenate([owner[shared & once & (owner != 0)], _joined(block, "counted", np.int64)])
    counts = np.ones(len(keys), np.int64)
    counts[len(keys) - len(_joined(block, "counts", np.uint32)):] = _joined(block, "counts", np.uint32)
    keys, counts = _summed(keys, counts)
    part = keys % parts
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    slices = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"part": pa.array(np.arange(parts), pa.int64()), "keys": [keys[x].tobytes() for x in slices],
                     "counts": [counts[x].tobytes() for x in slices]})


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, back = np.unique(keys, return_inverse=True)
    total = np.bincount(back, weights=counts, minlength=len(keys)).astype(np.int64)
    return keys[total > 0], total[total > 0]


def _part_support(part: pa.Table) -> pa.Table:
    keys, counts = _summed(_joined(part, "keys", np.int64), _joined(part, "counts", np.int64))
    return pa.table({"set_key": keys, "support": counts})


def candidate_keys(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """set_key of the sets that share enough shingles with other sets to link;
    a few more may be among them, never fewer."""
    rows, total = sets.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    least = shuffle_partitions(documents.sparkSession)
    blocks, parts = max(least, total // _BLOCK_SHINGLES), max(least, rows // _PART_SETS)

    def deal(batches: Iterator[dict]) -> Iterator[dict]:
        waiting: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text)
                key = set_key(shingles)
                if len(shingles) and key not in waiting:
                    waiting[key] = shingles
                    size += len(shingles)
                if size >= _BATCH_SHINGLES:
                    yield _support_rows(list(waiting), list(waiting.values()), blocks)
                    waiting, size = {}, 0
        if waiting:
            yield _support_rows(list(waiting), list(waiting.values()), blocks)

    dealt = map_columns(documents.select("text"), deal,
                        "block int, keys binary, sizes binary, shingles binary, counted binary, counts binary")
    support = (dealt.groupBy("block")
               .applyInArrow(lambda block: _block_support(parts, block), "part long, keys binary, counts binary")
               .groupBy("part").applyInArrow(_part_support, "set_key long, support long"))
    classes = sets.filter("n_shingles > 0").groupBy("set_key").agg(F.max("n_shingles").alias("n"))
    return classes.join(support, "set_key").filter(F.col("support") * 100 >= F.col("n") * PERCENT).select("set_key")


# --- step 3: ordered sets, shards and routes --------------------------------

def candidate_sets(documents: DataFrame, sets: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per candidate set: set_key, n, shingles."""
    chosen = materialize(sets.join(keys, "set_key").groupBy("set_key").agg(F.min_by("doc_id", F.struct(
        F.col("doc_id").isNull(), "doc_id")).alias("doc_id")), "candidates")
    ids = chosen.select("doc_id").distinct()
    if chosen.count() <= _BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = documents.select(F.col("doc_id").cast("long"), "text").alias("d").join(
        ids.alias("i"), F.expr("d.doc_id <=> i.doc_id"), "left_semi")

    def gather(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [s for s in map(shingle_set, batch["text"]) if len(s)]
            yield {"set_key": [set_key(s) for s in found], "n": [len(s) for s in found],
                   "shingles": [s.astype(np.int64) for s in found]}

    found = map_columns(texts.select("text"), gather, "set_key long, n long, shingles array<long>")
    return materialize(found.join(chosen.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]), "sets")


def ordered_sets(found: DataFrame) -> DataFrame:
    """Sets with the shingles that other candidates have too, most frequent
    first, and the number ``tail`` of rarest ones of which a linked set must
    have one: set_key, n, shingles, tail."""
    single = found.select("set_key", "n", F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    kept = single.join(common, "shingle").groupBy("set_key", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "shingle")), asc=False).alias("pairs"))
    needed = F.ceil(F.col("n") * PERCENT / 100)
    return (kept.filter(F.size("pairs") >= needed)
            .select("set_key", "n", F.col("pairs.shingle").alias("shingles"), (F.size("pairs") - needed + 1).alias("tail")))


def with_shards(ordered: DataFrame) -> DataFrame:
    """Add ``shard``: sets with the same smallest shingle hash, as most near
    copies have, stand together, many of them over several shards."""
    total = ordered.agg(F.sum(F.size("shingles"))).first()[0] or 0
    shards = 1 + total // _SHARD_SHINGLES
    anchored = ordered.withColumn("anchor", F.array_min(F.transform("shingles", lambda s: F.xxhash64(s))))
    sizes = anchored.groupBy("anchor").agg((1 + F.floor(F.sum(F.size("shingles")) / _SHARD_SHINGLES)).alias("parts"))
    return (anchored.join(sizes, "anchor")
            .withColumn("shard", F.pmod(F.xxhash64("anchor", F.pmod("set_key", "parts")), F.lit(shards)))
            .drop("anchor", "parts"))


def shard_visits(sharded: DataFrame) -> DataFrame:
    """Which shards each set has to visit: those from its own on that hold a
    set with one of its rarest shingles among the rarest: set_key, visit."""
    rare = sharded.select("set_key", "shard", F.explode(F.slice("shingles", -F.col("tail"), F.col("tail"))).alias("shingle"))
    held = rare.select("shingle", F.col("shard").alias("visit")).distinct()
    return rare.join(held, "shingle").filter("visit >= shard").select("set_key", "visit").distinct()


# --- step 4: the prefix tree of a shard --------------------------------------

class PrefixTree:
    """Ordered sets (arrays of small integers, ascending) as a tree of runs."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        runs, parent, depth, rest, leaf = [np.zeros(0, np.int64)], [-1], [0], [0], np.zeros(len(sets), np.int64)
        path = [0]
        previous = np.zeros(0, np.int64)
        for i in self.order:
            own = sets[i]
            n = min(len(own), len(previous))
            differs = np.flatnonzero(own[:n] != previous[:n])
            shared = int(differs[0]) if len(differs) else n
            while depth[path[-1]] > shared:
                node = path.pop()
                above = depth[parent[node]]
                if above < shared:  # the run splits where the new set leaves it
                    middle = len(runs)
                    runs.append(runs[node][:shared - above])
                    parent.append(parent[node])
                    depth.append(shared)
                    rest.append(0)
                    runs[node], parent[node] = runs[node][shared - above:], middle
                    path.append(middle)
            if len(own) > shared:
                runs.append(own[shared:])
                parent.append(path[-1])
                depth.append(len(own))
                rest.append(0)
                path.append(len(runs) - 1)
            leaf[i] = path[-1]
            previous = own
        self.runs, self.parent, self.leaf = runs, np.array(parent), leaf
        self.depth = np.array(depth)
        deepest = self.depth.copy()
        for node in np.argsort(-self.depth, kind="stable")[:-1]:
            deepest[self.parent[node]] = max(deepest[self.parent[node]], deepest[node])
        self.rest = deepest - self.depth
        self.children: list[list[int]] = [[] for _ in runs]
        for node in range(1, len(runs)):
            self.children[self.parent[node]].append(node)

    def overlaps(self, member: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Shared shingles of each probe (a row of ``member``: which integers
        it has) with each set; -1 or less than needed where a subtree was left."""
        reached = np.full((len(member), len(self.runs)), -1, dtype=np.int32)
        reached[:, 0] = 0
        level = [c for c in self.children[0]]
        while level:
            runs = [self.runs[node] for node in level]
            starts = np.cumsum([0] + [len(r) for r in runs[:-1]])
            hits = np.add.reduceat(member[:, np.concatenate(runs)], starts, axis=1, dtype=np.int32)
            reached[:, level] = reached[:, self.parent[level]] + hits
            alive = (reached[:, level] + self.rest[level] >= needed[:, None]).any(axis=0)
            level = [c for node, on in zip(level, alive, strict=True) if on for c in self.children[node]]
        return reached[:, self.leaf]


def _shard_links(sets: pa.Table, visitors: pa.Table) -> pa.Table:
    """Each set and visitor of a shard with its number of links found here and
    the head of its local component."""
    keys = sets.column("set_key").to_numpy()
    guests = visitors.column("guest").to_numpy()
    empty = {"set_key": pa.array([], pa.int64()), "head": pa.array([], pa.int64()), "links": pa.array([], pa.int64())}
    if not len(keys) or not len(guests):
        return pa.table(empty)
    n, guest_n = sets.column("n").to_numpy(), visitors.column("guest_n").to_numpy()
    own = [np.asarray(x) for x in sets.column("shingles").to_numpy()]
    known, ranks = np.unique(np.concatenate(own)), {}
    # one order for all sets: a shingle's place counted from the frequent end
    frequency = np.bincount(np.searchsorted(known, np.concatenate(own)), minlength=len(known))
    ranks = np.empty(len(known), np.int64)
    ranks[np.lexsort((known, -frequency))] = np.arange(len(known))
    tree = PrefixTree([np.sort(ranks[np.searchsorted(known, s)]) for s in own], n)
    nodes = np.unique(np.concatenate([keys, guests]))
    head, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    at, guest_at = np.searchsorted(nodes, keys), np.searchsorted(nodes, guests)
    native = set(keys.tolist())
    column = visitors.column("guest_shingles")
    for begin in range(0, len(guests), _PROBES):
        part = slice(begin, begin + _PROBES)
        member = np.zeros((len(guests[part]), len(known)), dtype=np.uint8)
        for row, shingles in enumerate(column[part].to_numpy()):
            place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            member[row, ranks[place[known[place] == shingles]]] = 1
        both = tree.overlaps(member, _needed(guest_n[part])).astype(np.int64)
        union = guest_n[part][:, None] + n[None, :] - both
        linked = (both * 100 >= PERCENT * union) & (guests[part][:, None] != keys[None, :])
        for row in np.flatnonzero(linked.any(axis=1)):
            me, others = guest_at[begin + row], at[linked[row]]
            links[me] += len(others)
            if guests[begin + row] not in native:  # sets of this shard visit it too
                links[others] += 1
            heads = np.unique(head[np.append(others, me)])
            if len(heads) > 1:
                head[np.isin(head, heads)] = heads[0]
    on = links > 0
    return pa.table({"set_key": nodes[on], "head": nodes[head[on]], "links": links[on]})


def linked_sets(sharded: DataFrame, visits: DataFrame) -> DataFrame:
    """set_key, head, links for each set in each shard where it has links."""
    guests = sharded.select("set_key", F.col("n").alias("guest_n"), F.col("shingles").alias("guest_shingles"))
    visitors = visits.join(guests, "set_key").select(
        F.col("visit").alias("guest_shard"), F.col("set_key").alias("guest"), "guest_n", "guest_shingles")
    return (sharded.select("shard", "set_key", "n", "shingles").groupBy("shard").cogroup(visitors.groupBy("guest_shard"))
            .applyInArrow(_shard_links, "set_key long, head long, links long"))


# --- step 5: components --------------------------------------------------------

def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): node, component
    (the smallest node).  Alternates large and small stars until nothing
    moves; each round starts from a written table."""
    edges = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.filter("a <> b").distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.a", "e.b").filter("a <> b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now


def jaccard_components(documents: DataFrame) -> DataFrame:
    """Join all ``documents`` (doc_id, text; other columns are ignored).

    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to, its own included) and n_links (different sets it links
    to; equal ones are not counted).  A document without words links with
    nothing.  Rows with a null doc_id take part; a component of such rows
    alone has a null component_id.
    """
    sets = materialize(document_sets(documents), "document-sets")
    keys = materialize(candidate_keys(documents, sets), "candidate-keys")
    sharded = materialize(with_shards(ordered_sets(candidate_sets(documents, sets, keys))), "sharded-sets")
    links = materialize(linked_sets(sharded, shard_visits(sharded)), "links")
    joined = components(links.select(F.col("set_key").alias("a"), F.col("head").alias("b")))
    firsts = sets.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    degrees = links.groupBy("set_key").agg(F.sum("links").alias("n_links"))
    grouped = firsts.join(joined.withColumnRenamed("node", "set_key"), "set_key", "left")
    least = grouped.filter("component is not null").groupBy("component").agg(F.min("first_id").alias("least_id"))
    classes = grouped.join(least, "component", "left").join(degrees, "set_key", "left").select(
        "set_key", F.coalesce("least_id", "first_id").alias("component_id"), "n_links")
    worded = F.when(F.col("n_shingles") > 0, F.col("set_key"))
    return (sets.withColumn("set_key", worded).join(classes, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` with the smallest doc_id of their component,
    once each, all columns kept.  Rows with a null doc_id all stay."""
    joined = jaccard_components(documents)
    gone = joined.filter("doc_id <> component_id").select("doc_id").distinct()
    repeated = joined.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    kept = documents.join(gone, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(again).select(*documents.columns)


def join_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy components of all documents."""
    return jaccard_components(read_table(spark, base, "documents"))
