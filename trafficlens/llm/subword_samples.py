"""Sampled subword segmentations without repeats.

Training on several segmentations of a text makes a model robust to spelling.
This encoder draws the ``k`` segmentations of a text that Gumbel top-k sampling
picks without replacement from the distribution that a SentencePiece
vocabulary's scores give, and says how likely each was to be among them.

The search is A* over sets of segmentations.  A set is a fixed start of the
lattice path with some next pieces excluded; its key is the perturbed log
probability of its best member, drawn top-down, never above its parent's.
The best set gives the next sample and falls apart into smaller sets along the
new path.  Words don't share pieces, so each distinct word's lattice is built
once, and the paths of a whole batch of texts are drawn together.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trafficlens.llm.fingerprints import mix
from trafficlens.llm.tables import map_columns, read_table

SAMPLES = 2
_KNOWN_WORDS = 300_000
_BATCH_CHARS = 2_000_000
_ADDED_CHARS = 100_000
_CHAR_BITS = 21
_WORD = re.compile("▁*[^▁\n]+|▁+|\n")
_GOLD = np.uint64(0x9E3779B97F4A7C15)


class Lattices:
    """Segmentation lattices of known words.

    A state is a position in a word; its edges are the pieces that can follow,
    with the share of the probability that goes through each.  A character
    that no piece has is one edge of its UTF-8 bytes.
    """

    def __init__(self, model_path: str):
        self.model = SentencePieceProcessor(model_file=model_path)
        size = self.model.get_piece_size()
        special = lambda i: (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)
                             or self.model.is_byte(i))
        usable = sorted((i for i in range(size) if not special(i)), key=lambda i: -self.model.get_score(i))
        # the scores of a byte-pair model are ranks: probabilities after Zipf's law
        total = sum(1 / (rank + 3) for rank in range(size))
        known = {self.model.id_to_piece(i): (i, 1 / (rank + 3) / total) for rank, i in enumerate(usable)}
        # the pieces as a trie: keys of (node, next character), and the node each leads to
        nodes = {start: n for n, start in enumerate(sorted({piece[:end] for piece in known for end in range(len(piece) + 1)}))}
        steps = sorted((nodes[start[:-1]] << _CHAR_BITS | ord(start[-1]), n) for start, n in nodes.items() if start)
        self.steps, self.nodes = np.array([*steps, (1 << 62, 0)], np.int64).T.copy()
        # starts of pieces have no share of their own
        self.node_piece, self.node_share = np.zeros(len(nodes), np.int64), np.zeros(len(nodes))
        for piece, (i, share) in known.items():
            self.node_piece[nodes[piece]], self.node_share[nodes[piece]] = i, share
        self.byte_ids = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_shares = np.array([(1 / (size + 3) / total) ** n for n in range(5)])
        self.longest = max(map(len, known))
        self.reset()

    def reset(self) -> None:
        self.words: dict[str, int] = {}
        self.edge_start, self.edge_share = array("q", [0]), array("d")
        self.edge_piece, self.edge_next = array("i"), array("i")

    def first_states(self, words: list[str]) -> np.ndarray:
        """The first state of each word; new words are added together, about
        ``_ADDED_CHARS`` characters at a time."""
        states = list(map(self.words.get, words))
        unknown = [i for i, state in enumerate(states) if state is None]
        new, size = [], 0
        for word in dict.fromkeys(words[i] for i in unknown):
            new.append(word)
            size += len(word)
            if size >= _ADDED_CHARS:
                self._add(new)
                new, size = [], 0
        if new:
            self._add(new)
        for i in unknown:
            states[i] = self.words[words[i]]
        return np.array(states, np.int64)

    def _edges(self, chars: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """All edges between positions of ``chars``: where each begins and
        ends, its piece and the piece's share.  ``stop``: the end of the word
        at each position.  Of one position, the shorter come first and the one
        of bytes last."""
        at, node, length, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0, []
        bare = np.ones(len(chars), bool)
        while len(at):
            key = node << _CHAR_BITS | chars[at + length]
            step = np.searchsorted(self.steps, key)
            on = self.steps[step] == key
            at, node, length = at[on], self.nodes[step[on]], length + 1
            share = self.node_share[node]
            whole = share > 0
            found.append((at[whole], at[whole] + length, self.node_piece[node[whole]], share[whole]))
            if length == 1:
                bare[at[whole]] = False
            on = at + length < stop[at]
            at, node = at[on], node[on]
        at = np.flatnonzero(bare)
        code = chars[at]
        found.append((at, at + 1, -1 - code, self.byte_shares[1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _add(self, words: list[str]) -> None:
        words = sorted(words, key=len, reverse=True)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        stops = np.cumsum(lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        begin, end, piece, share = self._edges(chars, stops[word])
        # from the words' ends to their starts, all words in step
        left = stops[word[begin]] - begin
        order = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable")  # small numbers sort faster
        begin, end, piece, share = begin[order], end[order], piece[order], share[order]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(left))]).tolist()
        edge_word = word[begin]
        # probability of the rest, up to a common factor; each word has a place more for its end
        after = np.ones(len(chars) + len(words))
        weight, shifted, ends = np.empty(len(begin)), end + edge_word, stops + np.arange(len(words))
        open_words = len(words) - np.cumsum(np.bincount(lengths))
        for n in range(1, len(bounds) - 1):
            now, many = slice(bounds[n], bounds[n + 1]), int(open_words[n - 1])
            found, which = share[now] * after[shifted[now]], edge_word[now]
            total = np.bincount(which, found, many)
            if total.min() < 1e-200:
                for w in np.flatnonzero(total < 1e-200):
                    at = ends[w] - n
                    after[at + 1:at + 1 + min(n, self.longest)] *= 1e150
                    found[which == w] *= 1e150
                    total[w] *= 1e150
            after[ends[:many] - n] = total
            weight[now] = found
            share[now] = found / total[which]
        order = np.lexsort((-weight, begin))  # the likeliest edge of a state comes first
        first, edges = len(self.edge_start) - 1, len(self.edge_share)
        self.edge_share.frombytes(share[order].tobytes())
        self.edge_piece.frombytes(piece[order].astype(np.int32).tobytes())
        following = np.where(end < stops[edge_word], first + end, -1)
        self.edge_next.frombytes(following[order].astype(np.int32).tobytes())
        self.edge_start.frombytes((edges + np.cumsum(np.bincount(begin, minlength=len(chars)))).tobytes())
        self.words.update(zip(words, (first + stops - lengths).tolist(), strict=True))

    def ids(self, pieces: np.ndarray) -> np.ndarray:
        """Vocabulary ids, with byte edges written out."""
        at = np.flatnonzero(pieces < 0)
        if not len(at):
            return pieces
        written = [chr(-1 - p).encode("utf-8", "surrogatepass") for p in pieces[at].tolist()]
        times = np.ones(len(pieces), np.int64)
        times[at] = [len(w) for w in written]
        ids = np.repeat(pieces, times)
        ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(written), np.uint8)]
        return ids


@lru_cache(maxsize=1)
def _lattices(path: str) -> Lattices:
    return Lattices(path)


class _Paths:
    """One lattice path per text of a batch: choices in order of text, word
    and step, with the slice of each text."""

    def __init__(self, text: np.ndarray, word: np.ndarray, state: np.ndarray, edge: np.ndarray, texts: int):
        self.text, self.word, self.state, self.edge = text, word, state, edge
        self.begin = np.searchsorted(text, np.arange(texts + 1))


def _uniform(*parts: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 that depend on ``parts`` alone."""
    x = np.zeros(1, np.uint64)
    for part in parts:
        x = mix(x * _GOLD + np.asarray(part).astype(np.uint64) + _GOLD)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


class SegmentationSearch:
    """The ``k`` first samples of each text of a batch."""

    def __init__(self, lattices: Lattices, texts: list[str], seeds: np.ndarray):
        self.lattices, self.seeds, self.texts = lattices, seeds, len(texts)
        words = [_WORD.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
        self.word_start = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        self.first = lattices.first_states([w for ws in words for w in ws])
        self.share = np.frombuffer(lattices.edge_share)
        self.next = np.frombuffer(lattices.edge_next, np.int32)
        self.piece = np.frombuffer(lattices.edge_piece, np.int32)
        self.start = np.frombuffer(lattices.edge_start, np.int64)

    def _walk(self, text: np.ndarray, word: np.ndarray, state: np.ndarray, turn: int) -> list[np.ndarray]:
        """Draw the rest of each word from its ``state`` on."""
        taken = []
        while len(text):
            u = _uniform(self.seeds[text], word - self.word_start[text], state - self.first[word], turn)
            edge = self._chosen(state, u)
            taken.append((text, word, state, edge))
            state = self.next[edge]
            on = state >= 0
            text, word, state = text[on], word[on], state[on]
        return [np.concatenate(x) for x in zip(*taken, strict=True)] if taken else [np.zeros(0, np.int64)] * 4

    def _chosen(self, state: np.ndarray, u: np.ndarray) -> np.ndarray:
        """The edge of each state at which the shares' sum passes ``u``; the
        likeliest edge comes first, so few need a second look."""
        edge, last = self.start[state], self.start[state + 1] - 1
        u = u - self.share[edge]
        open_ = np.flatnonzero((u > 0) & (edge < last))
        while len(open_):
            edge[open_] += 1
            u[open_] -= self.share[edge[open_]]
            open_ = open_[(u[open_] > 0) & (edge[open_] < last[open_])]
        return edge

    def _ordered(self, text, word, state, edge) -> _Paths:
        order = np.argsort(word << 32 | state - self.first[word])  # no two alike
        return _Paths(text[order], word[order], state[order], edge[order], self.texts)

    def _sets(self, paths: _Paths, bound: np.ndarray, turn: int, changed: dict[int, tuple]) -> tuple:
        """Keys of the sets that leave each path at each step, and the paths'
        log probabilities.  ``changed``: where a path left its parent's, and
        the share of the pieces excluded there; earlier sets are the parent's."""
        share = self.share[paths.edge]
        log = np.log(share)
        total = np.concatenate([[0.0], np.cumsum(log)])
        before = total[:-1] - total[paths.begin[:-1]][paths.text]
        rest = 1 - share
        for at, gone, _ in changed.values():
            rest[at] = 1 - gone
        single = self.start[paths.state + 1] - self.start[paths.state]
        for at, _, excluded in changed.values():
            single[at] -= len(excluded) - 1
        with np.errstate(divide="ignore"):
            mass = before + np.log(np.where((single > 1) & (rest > 1e-12), rest, 0.0))
        noise = -np.log(_uniform(self.seeds[paths.text], np.arange(len(log)) - paths.begin[paths.text], turn, 77))
        with np.errstate(over="ignore", invalid="ignore"):
            keys = np.where(np.isfinite(mass), mass - np.log(np.exp(mass - bound[paths.text]) + noise), -np.inf)
        for text, (at, _, _) in changed.items():
            keys[paths.begin[text]:at] = -np.inf
        return keys, total[paths.begin[1:]] - total[paths.begin[:-1]]

    def samples(self, k: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
        """(text, rank, pieces, log probability, inclusion probability)."""
        every = np.arange(self.texts)
        word_text = np.repeat(every, np.diff(self.word_start))
        bound = -np.log(-np.log(_uniform(self.seeds, 0, 1)))
        paths = self._ordered(*self._walk(word_text, np.arange(len(self.first)), self.first, 0))
        keys, logs = self._sets(paths, bound, 0, {})
        history, excluded = [(paths, keys)], {}
        found: list[list[tuple]] = [[(0, logs[t])] for t in every]
        while True:
            best = []  # the next set of each text: key, path, step
            for text in every:
                choices = []
                for number, (p, key) in enumerate(history):
                    begin, end = p.begin[text], p.begin[text + 1]
                    if end > begin:
                        at = begin + int(np.argmax(key[begin:end]))
                        choices.append((key[at], number, at))
                best.append(max(choices, default=(-np.inf, 0, 0)))
            if len(history) == k:
                break
            paths, keys, logs = self._leave(best, history, excluded, len(history))
            for text in every:
                if best[text][0] > -np.inf:
                    found[text].append((len(history), logs[text]))
            history.append((paths, keys))
        for text in every:
            threshold = best[text][0]
            for rank, (number, log) in enumerate(found[text]):
                p = history[number][0]
                pieces = self.piece[p.edge[p.begin[text]:p.begin[text + 1]]]
                inclusion = -math.expm1(-math.exp(min(700.0, log - threshold))) if threshold > -np.inf else 1.0
                yield text, rank, pieces, float(log), inclusion

    def _leave(self, best: list[tuple], history: list, excluded: dict, turn: int) -> tuple:
        """New paths that leave the old ones at the best sets' steps."""
        parts, starts, shares = [], [], {}
        for text, (key, number, at) in enumerate(best):
            if key == -np.inf:
                continue
            old, old_keys = history[number]
            begin, state, word = old.begin[text], int(old.state[at]), int(old.word[at])
            out = excluded.pop((number, at), ()) or (int(old.edge[at]),)
            left = [e for e in range(self.start[state], self.start[state + 1]) if e not in out]
            weights = self.share[left]
            u = float(_uniform(self.seeds[text], at - begin, turn, 5)[0])
            edge = left[min(len(left) - 1, int(np.searchsorted(np.cumsum(weights), u * weights.sum())))]
            old_keys[at] = -np.inf
            keep = slice(begin, at)
            parts.append((old.text[keep], old.word[keep], old.state[keep], old.edge[keep]))
            parts.append(tuple(np.array([x]) for x in (text, word, state, edge)))
            shares[text] = (at - begin, float(self.share[[*out, edge]].sum()), (*out, edge))
            later = np.arange(word + 1, self.word_start[text + 1])
            following = int(self.next[edge])
            if following >= 0:
                starts.append((np.array([text]), np.array([word]), np.array([following])))
            starts.append((np.full(len(later), text), later, self.first[later]))
        if starts:
            parts.append(tuple(self._walk(*(np.concatenate(x) for x in zip(*starts, strict=True)), turn)))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 4
        paths = self._ordered(*columns)
        changed = {text: (int(paths.begin[text]) + step, share, out) for text, (step, share, out) in shares.items()}
        excluded.update({(turn, at): out for at, _, out in changed.values()})
        keys, logs = self._sets(paths, np.array([b[0] for b in best]), turn, changed)
        return paths, keys, logs


def sample_segmentations(texts: DataFrame, model_path: str, k: int = SAMPLES) -> DataFrame:
    """Up to ``k`` distinct segmentations of each text, best-perturbed first.

    ``texts``: doc_id, text (other columns are ignored); the samples depend on
    doc_id and text alone, so repeated rows get the same.  Returns doc_id,
    sample (from 0), ids, log_prob, inclusion, restored (whether decoding the
    ids gives the text back).  A text with fewer segmentations has fewer rows;
    null or empty text has one, without ids.
    """
    schema = "doc_id long, sample int, ids array<int>, log_prob double, inclusion double, restored boolean"

    def draw(batches: Iterator[dict]) -> Iterator[dict]:
        lattices = _lattices(model_path)
        for batch in batches:
            size, begin = 0, 0
            for i, text in enumerate(batch["text"]):
                size += len(text or "")
                if size >= _BATCH_CHARS or i + 1 == len(batch["text"]):
                    yield _drawn(lattices, batch["doc_id"][begin:i + 1], batch["text"][begin:i + 1], k)
                    size, begin = 0, i + 1

    return map_columns(texts.select(F.col("doc_id").cast("long"), "text"), draw, schema)


def _drawn(lattices: Lattices, keys: list, texts: list, k: int) -> dict:
    if len(lattices.words) >= _KNOWN_WORDS:
        lattices.reset()
    texts = [t or "" for t in texts]
    seeds = mix(np.array([zlib.crc32(str(key).encode()) for key in keys], dtype=np.uint64) + _GOLD)
    rows = []
    for text, rank, pieces, log, inclusion in SegmentationSearch(lattices, texts, seeds).samples(k):
        ids = lattices.ids(pieces)
        rows.append((keys[text], rank, ids.astype(np.int32), log, inclusion,
                     lattices.model.decode(ids.tolist()) == texts[text]))
    names = ("doc_id", "sample", "ids", "log_prob", "inclusion", "restored")
    return {name: [r[i] for r in rows] for i, name in enumerate(names)}


def sample_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Two sampled segmentations of every document: their ids, with the number
    of pieces and a checksum."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    drawn = sample_segmentations(read_table(spark, base, "documents"), model)
    return drawn.select("doc_id", "sample", F.size("ids").alias("n_pieces"), F.hash("ids").alias("ids_hash"),
                        "log_prob", "inclusion", "restored", "ids")
