"""Which openings conversations share, as a prefix trie of their turns.

Training on conversations that begin alike repeats the same work.  The trie has
a node for each distinct sequence of first turns, with how many conversations
go through it and how many tokens would be saved by storing it once.

A conversation travels as a path: a digest and a word count for each turn.
Paths are sorted into ranges, so that a first turn that very many share is
spread over tasks as well.  Each task inserts its paths in batches into a z-fast
trie: unbranched runs of turns are one compacted node, found by the hash of its
prefix at the one depth in its range that is divisible by the highest power of
two.  So the node where a path leaves the trie is found in logarithmically many
steps.  Expanding the compacted nodes gives counts for each turn; what two
neighbouring batches both saw is one path, and is taken off once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import map_columns, materialize

_DIGEST = 16
#: Bytes of a turn in a path: digest of role and text, then the number of words.
TURN_BYTES = _DIGEST + 4
WORDS = r"[^\x20\x09-\x0D]+"
#: A batch ends when so many turns were inserted.
BATCH_TURNS = 1 << 17
_IDS_TOGETHER = 4096
_ROWS = 4096
_NOTHING = hashlib.sha256().hexdigest()


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """One row (conv_id, path) for each conversation of ``conversations``
    (conv_id, turn, role, text; other columns are ignored).

    Turns are ordered by number, null first; repeated numbers, repeated rows
    too, are turns of their own, ordered by their digests.  Null role and text
    count as empty.  Rows without conv_id are left out.  A path is held as a
    whole in one task, with ``TURN_BYTES`` for each turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _DIGEST)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 8, "0")
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn"), F.concat(digest, words).alias("code")).alias("turn"))
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["code"])
    return turns.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def first_turns(path: Column, turns: Column | int) -> Column:
    return F.substring(path, F.lit(1), F.lit(turns) * TURN_BYTES)


def after_turns(path: Column, turns: Column | int) -> Column:
    return F.substring(path, F.lit(turns) * TURN_BYTES + 1, F.length(path))


class Path:
    """A distinct path with the conversations that have exactly it."""

    __slots__ = ("ends", "first", "keys", "members", "words")

    def __init__(self, path: bytes):
        self.words, self.keys, key = [0], [b""], b""
        for at in range(0, len(path), TURN_BYTES):
            key = hashlib.blake2b(key + path[at:at + _DIGEST], digest_size=_DIGEST).digest()
            self.keys.append(key)
            self.words.append(int.from_bytes(path[at + _DIGEST:at + TURN_BYTES], "big"))
        self.first, self.members, self.ends = None, 0, hashlib.sha256()

    def add(self, first: int, members: int, ids: str) -> None:
        self.ends.update(f"{',' if self.members else ''}{ids}".encode())
        self.first = first if self.first is None else min(first, self.first)
        self.members += members

    def passes(self, depth: int, key: bytes) -> bool:
        return depth < len(self.keys) and self.keys[depth] == key


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """The nodes of depths (start, end] on ``path`` without a branch between them."""

    __slots__ = ("children", "end", "ending", "first", "leaves", "members", "parent", "path", "saved", "start")

    def __init__(self, parent: Node | None, path: Path, start: int, end: int):
        self.parent, self.path, self.start, self.end = parent, path, start, end
        self.children: dict[bytes, Node] = {}
        self.ending: Path | None = None

    def handle(self) -> bytes:
        return self.path.keys[two_fattest(self.start, self.end)]


class ZFastTrie:
    """A compacted trie over distinct paths whose nodes are hashed by their handles."""

    def __init__(self):
        self.root = Node(None, Path(b""), -1, 0)
        self.handles: dict[bytes, Node] = {}

    def exit(self, path: Path) -> tuple[Node, int]:
        """The node in which ``path`` leaves the trie, and the depth at which it does."""
        keys, node = path.keys, self.root
        low, high = 0, len(keys) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(keys[middle])
            if found is None:
                high = middle - 1
            elif path.passes(found.end, found.path.keys[found.end]):
                node, low = found, found.end
            else:
                return found, self._shared(found, path, middle)
        below = node.children.get(keys[low + 1]) if low + 1 < len(keys) else None
        return (node, low) if below is None else (below, self._shared(below, path, low + 1))

    @staticmethod
    def _shared(node: Node, path: Path, low: int) -> int:
        """The last depth in ``node`` that ``path`` has too; ``low`` is one."""
        high = min(node.end, len(path.keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if node.path.keys[middle] == path.keys[middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def _split(self, node: Node, depth: int) -> Node:
        del self.handles[node.handle()]
        upper = Node(node.parent, node.path, node.start, depth)
        node.parent.children[node.path.keys[node.start + 1]] = upper
        node.parent, node.start = upper, depth
        upper.children[node.path.keys[depth + 1]] = node
        self.handles[upper.handle()], self.handles[node.handle()] = upper, node
        return upper

    def insert(self, path: Path) -> None:
        node, depth = self.exit(path)
        if depth < node.end:
            node = self._split(node, depth)
        if depth < len(path.keys) - 1:
            leaf = Node(node, path, depth, len(path.keys) - 1)
            node.children[path.keys[depth + 1]] = leaf
            self.handles[leaf.handle()] = leaf
            node = leaf
        node.ending = path

    def _add_up(self) -> list[Node]:
        """Sums over each compacted node's conversations; the nodes, parents first."""
        nodes = [self.root]
        for node in nodes:
            nodes += node.children.values()
        for node in reversed(nodes):
            below, own = list(node.children.values()), node.ending
            node.members = sum(c.members for c in below) + (own.members if own else 0)
            node.first = min([c.first for c in below] + ([own.first] if own else []))
            node.leaves = sum(c.leaves for c in below) or 1
            node.saved = sum(c.saved + (c.members - 1) * sum(c.path.words[c.start + 1:c.end + 1]) for c in below)
        return nodes

    def expand(self) -> Iterator[tuple]:
        """A row for each turn: key, parent, depth, words, conv_id,
        parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends."""
        for node in self._add_up():
            saved, keys, above = node.saved, node.path.keys, node.parent.first if node.parent else None
            for depth in range(node.end, node.start, -1):
                words, last = node.path.words[depth], depth == node.end
                saved += (node.members - 1) * words
                yield (keys[depth], keys[depth - 1] if depth else None, depth, words, node.first,
                       above if depth == node.start + 1 else node.first, node.members,
                       len(node.children) if last else 1, node.leaves, saved,
                       node.ending.ends.hexdigest() if last and node.ending else None)


_NODE_SCHEMA = ("run long, opens boolean, closes boolean, closed boolean, key binary, parent binary, depth int, words long, "
                "conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string")
_NODE_COLUMNS = [c.split()[0] for c in _NODE_SCHEMA.split(", ")]


def _distinct_paths(batches: Iterable[dict]) -> Iterator[Path]:
    held, current = None, None
    for batch in batches:
        for path, first, members, ids in zip(batch["path"], batch["first"], batch["members"], batch["ids"], strict=True):
            if path != held:
                if current:
                    yield current
                held, current = path, Path(path)
            current.add(first, members, ids)
    if current:
        yield current


def _insert_sorted(batches: Iterator[dict], batch_turns: int) -> Iterator[dict]:
    """Nodes of sorted paths, batch by batch.  ``opens`` and ``closes`` mark
    the first and the last path of a batch, ``closed`` where the last one ends."""
    run = TaskContext.get().partitionId() << 32

    def rows(trie: ZFastTrie, first: Path, last: Path) -> Iterator[dict]:
        out = []
        for row in trie.expand():
            key, depth = row[0], row[2]
            closes = last.passes(depth, key)
            out.append((run, first.passes(depth, key), closes, closes and depth == len(last.keys) - 1, *row))
            if len(out) == _ROWS:
                yield dict(zip(_NODE_COLUMNS, zip(*out, strict=True), strict=True))
                out = []
        if out:
            yield dict(zip(_NODE_COLUMNS, zip(*out, strict=True), strict=True))

    trie, first, last, turns = ZFastTrie(), None, None, 0
    for path in _distinct_paths(batches):
        if turns >= batch_turns:
            yield from rows(trie, first, last)
            trie, first, turns, run = ZFastTrie(), None, 0, run + 1
        trie.insert(path)
        first, last, turns = first or path, path, turns + len(path.keys)
    if first:
        yield from rows(trie, first, last)


def _seen_twice(nodes: DataFrame) -> DataFrame:
    """What neighbouring batches both counted.  In sorted order it is the common
    part of the last path of one and the first path of the next."""
    # one row for each batch
    runs = nodes.filter("closes").select("run").distinct().select(
        "run", F.lead("run").over(Window.orderBy("run")).alias("next"))
    common = nodes.filter("closes").join(F.broadcast(runs), "run").join(
        nodes.filter("opens").select(F.col("run").alias("next"), "key"), ["next", "key"])
    seam, upward = Window.partitionBy("run"), Window.partitionBy("run").orderBy(F.desc("depth"))
    return common.select(
        "key", (-(F.col("depth") < F.max("depth").over(seam)).cast("long")).alias("n_children"),
        (-F.max("closed").over(seam).cast("long")).alias("n_leaves"), F.sum("words").over(upward).alias("saved_tokens"))


def prefix_trie(paths: DataFrame, batch_turns: int = BATCH_TURNS) -> DataFrame:
    """The trie of ``paths`` (conv_id, path; one row for each conversation),
    as one row for each node.

    A node is a distinct sequence of first turns; the root has none.  Returns
    conv_id, the smallest that begins with the sequence; depth, its turns;
    parent_conv_id, conv_id of the node above (null for the root); n_convs, how
    many conversations begin with it; n_children; n_leaves, the nodes without
    children from here on; saved_tokens, the words of last turns times the
    conversations but one, summed from here on; ends_sha256, over the ids of
    the conversations that end here, ascending and joined by commas.

    A conversation without turns ends at the root.  Without conversations the
    result is empty.
    """
    rows = paths.groupBy("path", F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("part")).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("members"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
    rows = rows.select("path", "part", "first", "members", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ranges = rows.repartitionByRange("path").sortWithinPartitions("path", "part")
    nodes = materialize(map_columns(ranges, lambda batches: _insert_sorted(batches, batch_turns), _NODE_SCHEMA), "trie-nodes")
    whole = nodes.unionByName(_seen_twice(nodes), allowMissingColumns=True).groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth", "ends")], *[F.min(c).alias(c) for c in ("conv_id", "parent_conv_id")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # only nodes on a batch's first or last path can have members in other batches
    shared = nodes.filter("opens or closes").groupBy(F.col("key").alias("parent")).agg(F.min("conv_id").alias("above"))
    return whole.join(shared, "parent", "left").select(
        "conv_id", F.col("depth").cast("long"), F.coalesce("above", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(_NOTHING)).alias("ends_sha256"))
