"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized in place and only their lengths travel from there.
Each task packs its share with online best fit in bounded space: a piece goes
to the open sequence that it fills best, a fixed number of sequences is open
at a time, and when one more is needed the fullest closes.  What is still
open when a task ends is packed again, together with what the other tasks
left, until one task is enough.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from trafficlens.llm.tables import map_columns, materialize, read_table

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
PIECES_PER_TASK = 1 << 18
END_OF_DOCUMENT = 1

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]

#: The split of the word tokenizer, and the characters for which it can be
#: applied before normalization: Latin letters, common punctuation, white space.
_WORDS = re.compile(r"[^\W\d_]+|\d|'s|'t|'re|'ve|'m|'ll|'d|(?:[^\s\w]|_)+")
_UNUSUAL = re.compile("[^\t-\r -~\xa0-±´-¸º»¿-įı-ſ‐-‧€]|<\\|")
_KNOWN_RUNS = 700_000
_TOGETHER = 1 << 21
_WORDS_TOGETHER = 1 << 13


class WordIds:
    """Token ids of texts, as little-endian 32-bit integers.

    The word tokenizer encodes each word by itself and no word goes over white
    space.  So the ids of the runs between white space are kept, and a text's
    ids are put together from them.  Texts with characters that normalization
    might join or change go to the tokenizer whole.  When ``most`` runs are
    known, those not used again until as many new ones have come are
    forgotten (``_KNOWN_RUNS`` unless given).
    """

    def __init__(self, path: str, most: int | None = None):
        self.most = most
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # the same model for words that are split and in lower case already
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, runs: set[str]) -> None:
        """Add runs: their new words are encoded many at a time, kept apart by
        spaces.  A word's last token is one that only ends words."""
        again = runs & self.older.keys()
        self.known.update((run, self.older[run]) for run in again)
        runs = runs - again
        plain = {run for run in runs if run.isalpha()}
        parts = {run: _WORDS.findall(run) for run in runs - plain}
        new = list(plain.union(*parts.values()).difference(self.known))
        for first in range(0, len(new), _WORDS_TOGETHER):
            some = new[first:first + _WORDS_TOGETHER]
            found = np.array(self.words.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.closing[found]) + 1)).tolist()
            ids = found.tobytes()
            self.known.update((word, ids[begin:end]) for word, begin, end in zip(some, [0, *ends], ends, strict=False))
        for run, words in parts.items():
            self.known[run] = b"".join([self.known[word] for word in words])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; about ``_TOGETHER`` characters are split and
        looked up at a time."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= _TOGETHER:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
        if waiting:
            yield from self._encode_together(waiting)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        unusual = [bool(_UNUSUAL.search(text)) for text in texts]
        split = pc.utf8_split_whitespace(pa.array(["" if odd else text.lower() for text, odd in zip(texts, unusual, strict=True)]))
        runs = split.flatten().dictionary_encode()
        distinct = runs.dictionary.to_pylist()
        if len(self.known) >= (self.most or _KNOWN_RUNS):
            self.known, self.older = {}, self.known
        unknown = set(distinct).difference(self.known)
        if unknown:
            self._learn(unknown)
        parts = [self.known[run] for run in distinct]
        # the ids of all runs in a row: where each one's begin among those of the distinct runs
        flat = np.frombuffer(b"".join(parts), "<u4")
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        which = runs.indices.to_numpy()
        begins, sizes = (np.cumsum(lengths) - lengths)[which], lengths[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(begins - ends[:-1], sizes)
        places += np.arange(ends[-1])
        ids = flat[places]
        bounds = ends[split.offsets.to_numpy()].tolist()
        for text, odd, low, high in zip(texts, unusual, bounds[:-1], bounds[1:], strict=True):
            yield self._ids(text).tobytes() if odd else ids[low:high].tobytes()


@lru_cache(maxsize=1)
def _word_ids(path: str, most: int | None) -> WordIds:
    """One table for all tasks of a worker process."""
    return WordIds(path, most)


def document_pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                    known_runs: int | None = None) -> DataFrame:
    """Cut every row of ``documents`` (doc_id, text; other columns are ignored)
    into pieces of at most ``sequence_tokens`` tokens, end mark included.

    Null text counts as empty: one piece with the end mark alone.  Rows
    repeated under one doc_id give their pieces each.  Returns doc_id, piece,
    start, length, ids_crc32.
    """
    width = 4 * sequence_tokens
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[dict]) -> Iterator[dict]:
        words = _word_ids(tokenizer_path, known_runs)
        for batch in batches:
            out: dict[str, list] = {name: [] for name in PIECE_COLUMNS}
            for doc_id, encoded in zip(batch["doc_id"], words.encode(text or "" for text in batch["text"]), strict=True):
                ids = encoded + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    for name, value in zip(PIECE_COLUMNS, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)),
                                           strict=True):
                        out[name].append(value)
            yield out

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), cut, PIECE_SCHEMA)


class OpenSequences:
    """Open sequences by free space, with one bit set for each free space that
    some open sequence has."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.count, self.bits = capacity, most, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _push(self, sequence: int, free: int) -> None:
        self.by_free[free].append(sequence)
        self.bits |= 1 << free

    def _pop(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits &= ~(1 << free)
        return sequence

    def place(self, length: int, new: int) -> tuple[int, int]:
        """(sequence, offset) for a piece; ``new`` is the number of a sequence
        to open if it fits in none."""
        if length == self.capacity:
            return new, 0
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._pop(free)
        else:
            free, sequence = self.capacity, new
            self.count += 1
            if self.count > self.most:
                self._pop((self.bits & -self.bits).bit_length() - 1)
                self.count -= 1
        if free > length:
            self._push(sequence, free - length)
        else:
            self.count -= 1
        return sequence, self.capacity - free

    def still_open(self) -> set[int]:
        return {s for sequences in self.by_free for s in sequences}


def _pack_round(pieces: DataFrame, tasks: int, round_number: int, capacity: int, open_sequences: int) -> DataFrame:
    """Place all pieces; ``is_open`` marks those whose sequence was not full
    when its task ended."""
    def pack(batches: Iterator[dict]) -> Iterator[dict]:
        bins, opened, placed = OpenSequences(capacity, open_sequences), 0, []
        for batch in batches:
            sequences, offsets = np.empty(len(batch["length"]), np.int64), np.empty(len(batch["length"]), np.int64)
            for i, length in enumerate(batch["length"]):
                sequences[i], offsets[i] = sequence, _ = bins.place(length, opened)
                opened += sequence == opened
            placed.append(batch | {"sequence_id": sequences, "offset": offsets})
        unfinished = np.fromiter(bins.still_open(), dtype=np.int64)
        first = ((round_number << 24) + TaskContext.get().partitionId()) << 32
        for batch in placed:
            is_open = np.isin(batch["sequence_id"], unfinished)
            yield batch | {"sequence_id": batch["sequence_id"] + first, "is_open": is_open}

    mixed = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(
        F.xxhash64("doc_id", "piece"), "doc_id", "piece", "ids_crc32")
    return map_columns(mixed, pack, PIECE_SCHEMA + ", sequence_id long, offset long, is_open boolean")


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Place ``pieces`` (columns of ``PIECE_SCHEMA``, lengths from 1 to
    ``sequence_tokens``) into sequences: adds sequence_id and offset.

    Pieces come in an order mixed by a hash, so tasks see documents of all
    lengths.  A task holds its share of at most about ``pieces_per_task``
    narrow rows.
    """
    done, round_number, tasks = None, 0, 1 << 62
    while tasks > 1:
        tasks = max(1, min(-(-pieces.count() // pieces_per_task), tasks // 4))
        placed = materialize(_pack_round(pieces, tasks, round_number, sequence_tokens, open_sequences), "packed")
        final = (placed if tasks == 1 else placed.filter(~F.col("is_open"))).drop("is_open")
        done = final if done is None else done.unionByName(final)
        pieces = placed.filter("is_open").select(*PIECE_COLUMNS)
        round_number += 1
    return done


def pack_documents(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   open_sequences: int = OPEN_SEQUENCES, known_runs: int | None = None) -> DataFrame:
    """Tokenize and pack all ``documents``; one row per piece with its place.

    Each worker process remembers the ids of up to twice ``known_runs`` words
    (about 200 bytes each); with fewer it is slower and needs less memory.
    """
    pieces = materialize(document_pieces(documents, tokenizer_path, sequence_tokens, known_runs), "pieces")
    return pack_pieces(pieces, sequence_tokens, open_sequences)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences of 4096 tokens from every document."""
    return pack_documents(read_table(spark, base, "documents"), default_tokenizer())
