"""Order MinHash fingerprints of documents.

A plain MinHash forgets where its k-mers stand, so a text and its reshuffled
copy look the same.  Order MinHash picks, for each of many hash functions, the
few smallest k-mers and hashes them in the order in which they stand in the
text; the share of equal values estimates a likeness that follows the edit
distance.  Repeated k-mers are told apart by their occurrence number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import map_columns, range_bounds, range_bucket, read_table, shuffle_partitions

KMER = 8
VALUES = 64
MINIMA = 2

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ROLL = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
_LOWEST = -(1 << 63)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit integer."""
    x = (x ^ (x >> np.uint64(30))) * _ROLL[0]
    x = (x ^ (x >> np.uint64(27))) * _ROLL[1]
    return x ^ (x >> np.uint64(31))


def kmer_hashes(text: str) -> np.ndarray:
    """A hash of the k-mer at each position; a shorter text is one k-mer."""
    x = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + _ODD
    if len(x) < KMER:
        x = np.concatenate([x, np.zeros(KMER - len(x), np.uint64)]) if len(x) else x
    for step, factor in zip((1, 2, 4), _ROLL, strict=True):
        x = mix(x[:-step] * factor + x[step:]) if len(x) else x
    return x


def number_occurrences(hashes: np.ndarray) -> np.ndarray:
    """A hash of (k-mer, how many equal ones stand before it)."""
    n = len(hashes)
    low = np.uint64((1 << n.bit_length()) - 1)
    keyed = np.sort((hashes & ~low) | np.arange(n, dtype=np.uint64))
    where = (keyed & low).astype(np.int64)
    starts = np.empty(n, dtype=bool)
    starts[:1] = True
    np.not_equal(keyed[1:] & ~low, keyed[:-1] & ~low, out=starts[1:])
    rank = np.arange(n)
    occurrence = rank - np.maximum.accumulate(np.where(starts, rank, 0))
    numbered = np.empty(n, dtype=np.uint64)
    numbered[where] = mix(hashes[where] + occurrence.astype(np.uint64) * _ODD)
    return numbered


def order_min_hash(text: str) -> np.ndarray:
    """``VALUES`` 32-bit values; empty for an empty text.

    One hash deals the k-mers out to the values, and each takes its
    ``MINIMA`` smallest.  A value that got none takes that of the next one
    that did, changed by the distance.
    """
    hashes = kmer_hashes(text)
    if not len(hashes):
        return np.zeros(0, np.uint32)
    numbered = number_occurrences(hashes)
    # the minima are among the smallest hashes: look there first, then at all
    for share in (min(1.0, 8.0 * VALUES * MINIMA / len(numbered)), 1.0):
        near = np.flatnonzero(numbered <= np.uint64(min(share * 2.0**64, 2.0**64 - 2048)) if share < 1 else numbered >= 0)
        value = (numbered[near] % np.uint64(VALUES)).astype(np.int64)
        if share == 1 or (np.bincount(value, minlength=VALUES) >= MINIMA).all():
            break
    order = np.lexsort((numbered[near], value))
    value, near = value[order], near[order]
    first = np.searchsorted(value, np.arange(VALUES))
    kept = np.arange(len(value)) - first[value] < MINIMA
    value, near = value[kept], near[kept]
    order = np.lexsort((near, value))
    value, picked = value[order], hashes[near[order]]
    out, filled = np.zeros(VALUES, np.uint64), np.zeros(VALUES, bool)
    for place in range(MINIMA):
        start = np.searchsorted(value, np.arange(VALUES)) + place
        has = (start < len(value)) & (value[np.minimum(start, len(value) - 1)] == np.arange(VALUES))
        out[has] = mix(out[has] * _ODD + picked[start[has]])
        filled |= has
    source = np.flatnonzero(filled)
    taken = source[np.searchsorted(source, np.arange(VALUES)) % len(source)]
    away = ((taken - np.arange(VALUES)) % VALUES).astype(np.uint64)
    return (mix(out[taken] + away) >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal values; 1 for two empty texts, 0 if only one is empty."""
    return float(np.mean(a == b)) if len(a) and len(b) else float(len(a) == len(b))


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` in partitions where the row after each document is the
    next one by doc_id, and the first comes after the last.

    Rows marked ``is_copy`` only end a range: they repeat the first document
    of the following range.  Null ids come first, repeated ids are ordered by
    text, null text counts as empty.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(_LOWEST)))
    parts = shuffle_partitions(documents.sparkSession)
    bucket = range_bucket(F.col("place"), range_bounds(rows, "place", parts))
    rows = rows.withColumn("bucket", bucket)
    firsts = sorted((r["bucket"], r["first"]) for r in
                    rows.groupBy("bucket").agg(F.min("place").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    copies = rows.filter(F.col("place").isin(list(before))).groupBy("place").agg(
        F.min("text").alias("text"), F.first("doc_id").alias("doc_id"))
    if before:
        target = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        copies = copies.withColumn("bucket", target[F.col("place")])
    else:
        copies = copies.withColumn("bucket", F.lit(0))
    both = rows.withColumn("is_copy", F.lit(False)).unionByName(copies.withColumn("is_copy", F.lit(True)))
    return (both.repartition(parts, "bucket").sortWithinPartitions("bucket", "is_copy", "place", "text")
            .select("doc_id", "text", "is_copy"))


def edited_text(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many first characters of
    ``other``, or all of them."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document (doc_id, text; other columns are
    ignored) and of its text edited with the next document's, with likenesses:
    a check of how a corpus's fingerprints follow edits.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.  Fingerprints are hexadecimal, empty for an empty
    text.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [c.split()[0] for c in schema.split(", ")]

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, is_copy in zip(batch["doc_id"], batch["text"], batch["is_copy"], strict=True):
                values = order_min_hash(text)
                if held:
                    own_id, own, own_values = held
                    edited = edited_text(own, text)
                    edited_values = order_min_hash(edited)
                    rows.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                                 own_values.astype(">u4").tobytes().hex(), edited_values.astype(">u4").tobytes().hex(),
                                 likeness(own_values, edited_values), likeness(own_values, values)))
                held = None if is_copy else (doc_id, text, values)
            yield {name: [r[i] for r in rows] for i, name in enumerate(names)}

    return map_columns(with_next(documents), compare, schema)


def fingerprint_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Order MinHash fingerprints of every document and its edited text."""
    return fingerprint_edits(read_table(spark, base, "documents"))
