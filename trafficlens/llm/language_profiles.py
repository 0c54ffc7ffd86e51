"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three letters), most frequent first.  A document gets the same list, and the
language whose profile has the document's n-grams at the nearest ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import map_columns, read_table

PROFILE_GRAMS = 400
UNDETERMINED = "und"
_SPACE = 32
_FLUSH = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_codes(text: str) -> np.ndarray:
    """All n-grams of the words of ``text`` as integers of 21 bits a letter.
    Words are lower-case runs of letters with a space on each side."""
    x = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[x]
    if not letter.any():
        return np.zeros(0, np.int64)
    x = np.concatenate([[_SPACE], np.where(letter, x, _SPACE), [_SPACE]]).astype(np.int64)
    x = x[np.concatenate([[True], (x[1:] != _SPACE) | (x[:-1] != _SPACE)])]
    two = (x[:-1] << 21) | x[1:]
    inner = x[1:-1] != _SPACE
    return np.concatenate([x[x != _SPACE], two, ((two[:-1] << 21) | x[2:])[inner]])


def _counted(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with how often (or with which sum) each is there."""
    if counts is None:
        codes = np.sort(codes)
        starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        return codes[starts], np.diff(np.append(starts, len(codes)))
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[starts], np.add.reduceat(counts, starts)


def top_grams(text: str, most: int = PROFILE_GRAMS) -> np.ndarray:
    """The most frequent n-grams, ties by code."""
    codes = gram_codes(text)
    if not len(codes):
        return codes
    codes, counts = _counted(codes)
    if len(codes) > most:
        often = counts >= np.partition(counts, len(counts) - most)[len(counts) - most]
        codes, counts = codes[often], counts[often]
    return codes[np.argsort(-counts, kind="stable")][:most]


def gram_counts(labelled: DataFrame) -> DataFrame:
    """How often each n-gram stands in the texts of each language: lang, gram,
    n.  Rows of ``labelled`` (text, lang) with a null are ignored."""
    def count(batches: Iterator[dict]) -> Iterator[dict]:
        totals: dict[str, tuple] = {}
        waiting: dict[str, list] = {}

        def settle(lang: str) -> None:
            codes, counts = _counted(np.concatenate(waiting.pop(lang)))
            if lang in totals:
                codes, counts = _counted(np.concatenate([totals[lang][0], codes]),
                                         np.concatenate([totals[lang][1], counts]))
            totals[lang] = codes, counts

        def rows(lang: str) -> dict:
            codes, counts = totals.pop(lang)
            return {"lang": [lang] * len(codes), "gram": codes, "n": counts}

        sizes: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                codes = gram_codes(text)
                waiting.setdefault(lang, []).append(codes)
                sizes[lang] = sizes.get(lang, 0) + len(codes)
                if sizes[lang] >= _FLUSH:
                    settle(lang)
                    sizes[lang] = 0
                    if len(totals[lang][0]) >= 4 * _FLUSH:
                        yield rows(lang)
        for lang in list(waiting):
            settle(lang)
        for lang in list(totals):
            yield rows(lang)

    known = labelled.select("text", "lang").filter("text is not null and lang is not null")
    return map_columns(known, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_profiles(labelled: DataFrame, most: int = PROFILE_GRAMS) -> dict[str, list[int]]:
    """The profile of each language in ``labelled`` (text, lang): at most
    ``most`` n-grams for each, so the model is small."""
    ranked = gram_counts(labelled).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).filter(F.col("rank") <= most)
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class ProfileDistance:
    """Out-of-place distances of documents to all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]], most: int = PROFILE_GRAMS):
        self.languages, self.most = sorted(profiles), most
        self.grams = np.array(sorted({g for p in profiles.values() for g in p}), dtype=np.int64)
        self.ranks = np.full((len(profiles), len(self.grams) + 1), 2 * most, dtype=np.int64)
        for i, lang in enumerate(self.languages):
            self.ranks[i, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """(language, score): the score is 1 for a document whose n-grams have
        the profile's ranks, 0 if none of them is in it.  ``und`` and 0 for
        null, a text without letters, or without any profile."""
        grams = top_grams(text or "", self.most)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, grams)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != grams] = len(self.grams)
        away = np.minimum(np.abs(self.ranks[:, at] - np.arange(len(grams))), self.most).sum(axis=1)
        best = int(np.argmin(away))
        return self.languages[best], 1 - float(away[best]) / (self.most * len(grams))


def predict_language(documents: DataFrame, profiles: dict[str, list[int]], most: int = PROFILE_GRAMS) -> DataFrame:
    """Add lang_pred and score to the given columns doc_id and text's rows:
    returns doc_id, lang_pred, score.  Only the text is looked at; equally
    near languages go to the first by name."""
    def predict(batches: Iterator[dict]) -> Iterator[dict]:
        model = ProfileDistance(profiles, most)
        for batch in batches:
            found = [model.nearest(text) for text in batch["text"]]
            yield {"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), predict,
                       "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """One fifth of the documents, chosen by a checksum of their id, which the
    profiles never see; null ids are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from profiles of the labelled documents
    that are not held out: doc_id, held_out, lang_pred, score."""
    documents = read_table(spark, base, "documents")
    profiles = learn_profiles(documents.filter(~held_out(F.col("doc_id"))))
    return predict_language(documents, profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def in_known_language(text: Column, profiles: dict[str, list[int]], least: float) -> Column:
    """Whether a text has letters and a score of at least ``least`` with one of
    the profiles; false for null.  Without profiles letters are enough."""
    @F.arrow_udf("boolean")
    def known(column: pa.Array) -> pa.Array:
        model = ProfileDistance(profiles)
        texts = (value.as_py() for value in column)  # one at a time: a batch of long texts fills the memory
        return pa.array([_has_letters(t) and (not profiles or model.nearest(t)[1] >= least) for t in texts], pa.bool_())

    return known(text)


def _has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))
