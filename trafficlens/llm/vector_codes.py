"""Vectors compressed to short codes by part-wise codebooks.

Components are scaled to integers and each vector is cut into equal parts.  A
part is stored as the number of the nearest entry in its position's codebook.
Codebooks are refined by turns of assigning all parts and averaging them, in
integers throughout, so that the codes don't depend on how rows are dealt out.

To find the nearest entries, the distinct parts of a batch are walked as a trie
in lexicographic order: the squared distances of a prefix to all entries are
added up once for all parts that share it.  Only sums per entry leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import materialize, read_table

PARTS = 16
ENTRIES = 64
TURNS = 2
SCALE = 256
#: Larger components would not add up exactly in 64 bits.
LARGEST = 2.0**20
_FEW_LEAVES = 256


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, how often each is there, and
    which of them each row is."""
    order = np.lexsort(rows.T[::-1])
    ranked = rows[order]
    starts = np.concatenate([[True], (ranked[1:] != ranked[:-1]).any(axis=1)])
    which = np.empty(len(rows), np.int64)
    which[order] = np.cumsum(starts) - 1
    first = np.flatnonzero(starts)
    return ranked[first], np.diff(np.append(first, len(rows))), which


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; of equally
    near entries the first.  ``parts`` are distinct and in lexicographic order.

    Depth first over the trie of the parts: each node hands the distances over
    its dimensions so far to its children.  A node with few leaves below it
    finishes them together.
    """
    nearest, away = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    waiting = [(0, len(parts), 0, np.zeros(len(entries), np.int64))]
    while waiting:
        low, high, depth, so_far = waiting.pop()
        if high - low <= _FEW_LEAVES or depth == parts.shape[1]:
            total = np.repeat(so_far[None], high - low, axis=0)
            for d in range(depth, parts.shape[1]):
                total += (parts[low:high, d, None] - entries[:, d]) ** 2
            nearest[low:high] = total.argmin(axis=1)
            away[low:high] = total.min(axis=1)
            continue
        column = parts[low:high, depth]
        starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        below = so_far + (column[starts, None] - entries[:, depth]) ** 2
        ends = np.append(starts[1:], high - low)
        waiting += [(low + a, low + b, depth + 1, sums)
                    for a, b, sums in zip(starts.tolist(), ends.tolist(), below, strict=True)][::-1]
    return nearest, away


def _cut(vectors: pa.Array, width: int, parts: int) -> np.ndarray:
    """Integer parts of a batch: [part position, row, component]; the last
    part is filled up with zeros."""
    x = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    x = np.pad(x.reshape(-1, width), ((0, 0), (0, -width % parts)))
    return x.reshape(len(x), parts, -1).transpose(1, 0, 2)


def usable_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Rows with a vector of finite components in the commonest width (of
    equally common ones the smallest), and that width (0 if there are none)."""
    kept = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label").filter(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)) & (F.size("embedding") > 0))
    widths = kept.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 0
    return kept.filter(F.size("embedding") == width), width


def first_codebooks(vectors: DataFrame, width: int, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids (null ids last), by position."""
    rows = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    return _cut(pa.array([r["embedding"] for r in rows], pa.list_(pa.float64())), width, parts).copy()


def refine_codebooks(vectors: DataFrame, codebooks: np.ndarray, width: int) -> np.ndarray:
    """Replace each entry by the rounded-down mean of the parts that are
    nearest to it; an entry without parts stays."""
    parts, entries, size = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            for position, rows in enumerate(_cut(batch.column(0), width, parts) if batch.num_rows else ()):
                leaves, weights, _ = distinct_rows(rows)
                nearest, _ = nearest_entries(leaves, codebooks[position])
                np.add.at(sums[position], nearest, np.column_stack([leaves, np.ones_like(weights)]) * weights[:, None])
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["slot", "total"])

    sums = np.zeros(parts * entries * (size + 1), np.int64)
    for row in (vectors.select("embedding").mapInArrow(add_up, "slot long, total long")
                .groupBy("slot").agg(F.sum("total").alias("total")).collect()):
        sums[row["slot"]] = row["total"]
    sums = sums.reshape(parts, entries, size + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, width: int) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits a part) and error, the
    squared distance of the vector to what its code stands for."""
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("code", pa.string()), ("error", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = np.empty((batch.num_rows, len(codebooks)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for position, rows in enumerate(_cut(batch.column(2), width, len(codebooks))):
                leaves, _, which = distinct_rows(rows)
                nearest, away = nearest_entries(leaves, codebooks[position])
                codes[:, position] = nearest[which]
                error += away[which]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                schema=schema)

    return vectors.select("vec_id", F.col("label").cast("long"), "embedding").mapInArrow(
        encode, "vec_id long, label long, code string, error long")


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     turns: int = TURNS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``embeddings`` (vec_id, embedding, label; other
    columns are ignored), and the codebooks as [part, entry, component].

    Rows take no part if their vector is null or empty, holds a null, a value
    that isn't finite or one beyond ``LARGEST``, or has another width than most.
    Repeated ids keep a row each.  Codebooks have at most 256 entries, and fewer
    than ``entries`` if there are fewer vectors; without any vector they are empty.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits for each part")
    vectors, width = usable_vectors(embeddings)
    if not width:
        codes = vectors.select("vec_id", F.col("label").cast("long"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return codes, np.zeros((parts, 0, 0), np.int64)
    codebooks = first_codebooks(vectors, width, parts, entries)
    for _ in range(turns):
        codebooks = refine_codebooks(vectors, codebooks, width)
    return encode_vectors(vectors, codebooks, width), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, to tell codebooks apart."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings
    of the same label: vec_id, code, error, label_error, codebooks_sha256."""
    codes, codebooks = compress_vectors(read_table(spark, base, "embeddings"))
    codes = materialize(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, codes["label"].eqNullSafe(totals["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
