"""Text quality by votes of the nearest labelled documents.

A text is turned into frequencies of hashed terms: short runs of character
kinds (shouting, symbols, tables), words' letters, and words said again and
again.  A latent-semantic space is fitted on labelled documents; their vectors
are few enough to be sent to every task, where each document is compared with
all of them in blocks.  The nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import read_table

#: At most so many labelled documents are learned from: those whose ids have
#: the smallest hashes.
SAMPLE = 6000
TERMS = 1026
DIMENSIONS = 48
VOTERS = 11
_BLOCK = 256

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE, _OTHER = range(6)
_MIX = np.uint32(0x9E3779B1)
#: Runs of character kinds, pairs of letters, and whether neighbouring words are equal.
_GROUPS = (slice(0, 512), slice(512, 1024), slice(1024, 1026))


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each character: letters, digits and blanks by their kind,
    other characters each by themselves."""
    kinds = np.arange(0x110000, dtype=np.uint32) + _OTHER
    for i in range(0x110000):
        c = chr(i)
        if c.isalnum():
            kinds[i] = _UPPER if c.isupper() else _LOWER if c.isalpha() else _DIGIT
        elif c.isspace():
            kinds[i] = _LINE if c == "\n" else _SPACE
    return kinds


def _spread(x: np.ndarray, size: int) -> np.ndarray:
    x = x * _MIX
    return (x ^ (x >> np.uint32(15))) * _MIX >> np.uint32(33 - size.bit_length())


def term_counts(text: str) -> np.ndarray:
    """Counts of ``TERMS`` terms over the whole text: hashed runs of three
    character kinds, hashed pairs of letters, and how many words equal or
    don't equal the word before them."""
    x = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    counts = np.zeros(TERMS, np.float32)
    if not len(x):
        return counts
    kinds = _kinds()[x]
    runs = kinds[np.concatenate([[True], kinds[1:] != kinds[:-1]])]
    runs = np.concatenate([[np.uint32(_LINE)], runs, [np.uint32(_LINE)]])
    shapes = (runs[:-2] * np.uint32(31) + runs[1:-1]) * np.uint32(31) + runs[2:]
    counts[_GROUPS[0]] = np.bincount(_spread(shapes, 512), minlength=512)
    letters = kinds <= _UPPER
    pairs = (x[:-1] * np.uint32(65599) + x[1:])[letters[:-1] & letters[1:]]
    counts[_GROUPS[1]] = np.bincount(_spread(pairs, 512), minlength=512)
    words = text.split()
    again = sum(map(str.__eq__, words, words[1:]))
    counts[_GROUPS[2]] = again, max(len(words) - 1, 0) - again
    return counts


class LabelledSpace(NamedTuple):
    """A latent-semantic space with the labelled documents in it."""

    weights: np.ndarray   # inverse document frequency of each term
    axes: np.ndarray      # terms x dimensions
    vectors: np.ndarray   # labelled documents x dimensions, of length 1
    labels: np.ndarray    # 0 or 1 for each

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Vectors of length 1 of documents given by their term counts; zeros
        for a document without terms."""
        vectors = weighted(counts, self.weights) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def vote(self, counts: np.ndarray, voters: int = VOTERS) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, each
        counting by the fourth power of its cosine; the share of all if none is
        similar at all."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.project(counts) @ self.vectors.T
        voters = min(voters, len(self.labels))
        chosen = np.argpartition(-near, voters - 1, axis=1)[:, :voters]
        weight = np.maximum(np.take_along_axis(near, chosen, axis=1), 0).astype(np.float64) ** 4
        total = weight.sum(axis=1)
        share = (weight * self.labels[chosen]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-9, share, self.labels.mean()), 0, 1)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped term frequencies times ``weights``, each group of terms of length 1."""
    x = np.log1p(counts) * weights
    for group in _GROUPS:
        x[:, group] /= np.maximum(np.linalg.norm(x[:, group], axis=1, keepdims=True), 1e-12)
    return x


def fit_space(counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> LabelledSpace:
    """The leading right singular vectors of the weighted counts."""
    documents = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(counts)) / (1 + documents)).astype(np.float32) + 1
    x = weighted(counts, weights)
    _, axes = np.linalg.eigh((x.T @ x).astype(np.float64))
    space = LabelledSpace(weights, np.ascontiguousarray(axes[:, ::-1][:, :dimensions], np.float32), x[:0], labels)
    return space._replace(vectors=space.project(counts))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with the term counts of their last column."""
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            block = batch.slice(at, _BLOCK)
            yield block, np.stack([term_counts(t.as_py() or "") for t in block.column(block.num_columns - 1)])


def learn_space(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LabelledSpace:
    """Fit the space on at most ``sample`` documents (doc_id, text) that
    ``labels`` (doc_id, quality 0 or 1) knows.  Rows with a null id or quality
    are ignored; of several labels of a document the lowest counts.  If ids are
    repeated, at most ``2 * sample`` rows are learned from."""
    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, counts in _texts(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array([c.astype("<u4").tobytes() for c in counts])], ["quality", "terms"])

    # at most ``sample`` ids: small enough for every task
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
    rows = texts.mapInArrow(count, "quality int, terms binary").orderBy("terms", "quality").limit(2 * sample).collect()
    counts = np.frombuffer(b"".join(r["terms"] for r in rows), "<u4").reshape(-1, TERMS).astype(np.float32)
    return fit_space(counts, np.array([r["quality"] for r in rows], np.int64))


def score_quality(documents: DataFrame, space: LabelledSpace) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row of ``documents``
    (doc_id, text; other columns are ignored).  Only the text is looked at.  A
    null text counts as empty; an empty one gets the share of good ones among
    all labelled documents.  Repeated rows get a score each.  Without labels
    every score is 0.5."""
    sent = documents.sparkSession.sparkContext.broadcast(space)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, counts in _texts(batches):
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(sent.value.vote(counts))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """One third of the documents, by a checksum of their id, whose labels are
    never learned; null ids are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def score_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from the labels that are not
    held out: doc_id, held_out, score, predicted."""
    documents = read_table(spark, base, "documents")
    space = learn_space(documents, read_table(spark, base, "labels").filter(~held_out(F.col("doc_id"))))
    return score_quality(documents, space).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
