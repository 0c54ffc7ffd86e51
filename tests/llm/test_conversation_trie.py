"""The conversation trie against a plain count over all prefixes."""

import hashlib
import re

import numpy as np
import pytest

from trafficlens.llm import conversation_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    """conversations: id -> list of (role, text)."""
    members, below = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    saved, leaves, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below.get(node, ()))
        leaves[node] = sum(leaves[c] for c in below.get(node, ())) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(below.get(node, ())), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(trie):
    rows = [tuple(r) for r in trie.select(*COLUMNS).collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("batch_turns", [1, 7, 1 << 17])
def test_trie_equals_the_plain_count(spark, batch_turns):
    draw = np.random.default_rng(4)
    conversations = {}
    for i in range(300):
        start = list(list(conversations.values())[int(draw.integers(i))]) if i and draw.random() < 0.7 else []
        start = start[:int(draw.integers(len(start) + 1))]
        new = [(str(r), "word " * int(r)) for r in draw.integers(0, 4, int(draw.integers(0, 12)))]
        conversations[int(draw.integers(0, 1 << 40)) if i % 2 else i] = start + new
    conversations |= {5000 + i: conversations[0] for i in range(200)}
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    paths = conversation_trie.conversation_paths(turns)
    silent = [c for c, t in conversations.items() if not t]
    paths = paths.unionByName(spark.createDataFrame([(c, b"") for c in silent], paths.schema))
    assert found(conversation_trie.prefix_trie(paths, batch_turns)) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b"), (2, 0, None, None), (3, 5, "", ""),
            (None, 0, "user", "a"), (4, 0, "user", "a  \t b\x0b\xa0c"), (5, 0, "use", "ra")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "conv_id long, turn long, role string, text string, path string, first long")
    expected = plain_trie({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("", "")], 3: [("", "")],
                           4: [("user", "a  \t b\x0b\xa0c")], 5: [("use", "ra")]})
    assert found(conversation_trie.prefix_trie(conversation_trie.conversation_paths(table))) == expected
    assert not found(conversation_trie.prefix_trie(conversation_trie.conversation_paths(table.limit(0))))


def test_a_very_long_conversation(spark):
    turns = spark.range(200_000).selectExpr("id % 2 as conv_id", "id div 2 as turn", "'user' as role",
                                            "if(id = 199999, 'end', 'again and again') as text", "id")
    trie = conversation_trie.prefix_trie(conversation_trie.conversation_paths(turns))
    assert trie.count() == 100_002
    root = trie.filter("depth = 0").first()
    assert (root["n_convs"], root["n_leaves"], root["saved_tokens"]) == (2, 2, 3 * 99_999)


def test_exit_nodes_are_the_longest_common_prefixes():
    draw = np.random.default_rng(8)
    trie, seen = conversation_trie.ZFastTrie(), set()
    for _ in range(500):
        letters = bytes(draw.integers(0, 2, int(draw.integers(1, 40))).astype(np.uint8))
        path = conversation_trie.Path(b"".join(bytes([x]) * conversation_trie.TURN_BYTES for x in letters))
        if letters not in seen:
            common = max((next((i for i, (a, b) in enumerate(zip(letters, s)) if a != b), min(len(letters), len(s)))
                          for s in seen), default=0)
            assert trie.exit(path)[1] == common
            path.first, path.members = len(seen), 1
            trie.insert(path)
            seen.add(letters)
