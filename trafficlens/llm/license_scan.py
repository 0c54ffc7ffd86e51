"""Licences of files, from their own notices or from a directory above them.

The words of a file, over line ends, are compared with notices, usual headers
and telling passages of licence texts by the cosine of sparse TF-IDF vectors:
each notice with every window of its own length.  The weights come from all
files of the collection.  A window must hold the words that tell a notice from
those of other licences, so only places around the rarest of them are scored.
A licence file speaks for its directory: files without a notice of their own
take the licence of the nearest directory above them that has one, found by
joins on paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tables import map_columns, materialize

THRESHOLD = 0.7


def _gnu_notices() -> Iterator[tuple[str, tuple]]:
    for short, kind, versions in (("GPL", "*General", ("1", "2", "3")), ("LGPL", "*Library *General", ("2",)),
                                  ("LGPL", "*Lesser *General", ("2.1", "3")), ("AGPL", "*Affero *General", ("3",))):
        name = f"*GNU {kind} *Public *License"
        published = f"under the terms of the {name} as published by"
        for version in versions:
            yield f"{short}-{version}" + ".0" * ("." not in version), (
                f"{name} *Version *{version}", f"*version *{version} of the {name}",
                f"{published} the Free Software Foundation either *version *{version} of the License",
                f"*under the *{short}v{version}", f"*under the *{short}-{version}", f"*under the *{short} *{version}",
                f"*under the GNU *{short} version *{version}")
        yield short, (published,)


def _creative_commons_notices() -> Iterator[tuple[str, tuple]]:
    for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{short}-{version}", (
                f"*CC *{short} *{version}", f"*CC-{short} *{version}", f"*under *CC-{short}-{version}",
                f"*Creative *Commons *{name} *{version}", f"*creativecommons.org *licenses *{short} *{version}")


#: How files state their licence: notices, headers and passages of licence
#: texts.  Words after a star must stand in the window.  GPL, LGPL and AGPL
#: without a number are headers that name no version.
NOTICES = {
    "Apache-2.0": ("*Apache *License *Version *2.0", "*Apache *License *2.0", "*under the *Apache-2.0 license",
                   "a perpetual worldwide non-exclusive no-charge royalty-free irrevocable copyright license to reproduce "
                   "prepare *Derivative *Works of publicly display publicly perform sublicense and distribute the Work"),
    "BSD-2-Clause": ("*BSD *2-Clause License", "*Simplified *BSD *License", "*under the *BSD-2-Clause license",
                     "*Redistribution and use in source and *binary *forms"),
    "BSD-3-Clause": ("Use of this source code is governed by a *BSD-style license", "*BSD *3-Clause License",
                     "*New *BSD *License", "*under the *BSD-3-Clause license",
                     "nor the names of its contributors may be used to *endorse or *promote products derived from this "
                     "software without specific *prior written permission"),
    "BSD-4-Clause": ("All *advertising materials mentioning features or use of this software must display the following "
                     "*acknowledgement",),
    "BSL-1.0": ("*Boost *Software *License Version *1.0",
                "*free of *charge to any person or *organization obtaining a copy of the software and accompanying documentation"),
    "CC0-1.0": ("*CC0 *1.0", "*creativecommons.org *publicdomain *zero *1.0"),
    "EPL-1.0": ("*Eclipse *Public *License version *1.0", "*Eclipse *Public *License *1.0"),
    "EPL-2.0": ("*Eclipse *Public *License version *2.0", "*Eclipse *Public *License *2.0"),
    "ISC": ("*under the *ISC *License", "*Permission to use copy modify and/or distribute this software for any *purpose "
            "with or without *fee is hereby *granted"),
    "MIT": ("*under the *MIT *License", "*under *MIT *License", "*licensed *under *MIT", "*opensource.org *licenses *MIT",
            "*Permission is hereby *granted *free of *charge"),
    "MPL-1.1": ("*Mozilla *Public *License Version *1.1",),
    "MPL-2.0": ("*Mozilla *Public *License Version *2.0", "*Mozilla *Public *License *2.0"),
    "Unlicense": ("This is free and *unencumbered software released into the *public *domain",),
    "Zlib": ("*under the *zlib *License", "In no event will the *authors be *held *liable for any damages arising from the use "
             "of this software",),
} | dict(_creative_commons_notices())
for _name, _texts in _gnu_notices():
    NOTICES[_name] = NOTICES.get(_name, ()) + _texts

#: Licences whose own text holds passages of others.
_HOLDS = {"BSD-3-Clause": ("BSD-2-Clause",), "BSD-4-Clause": ("BSD-2-Clause", "BSD-3-Clause"), "BSL-1.0": ("MIT",),
          "GPL-1.0": ("GPL",), "GPL-2.0": ("GPL",), "GPL-3.0": ("GPL",), "AGPL-3.0": ("AGPL", "GPL"),
          "LGPL-2.0": ("LGPL", "GPL"), "LGPL-2.1": ("LGPL", "GPL"), "LGPL-3.0": ("LGPL", "GPL"),
          "AGPL": ("GPL",), "LGPL": ("GPL",)}

# a version's v is no part of its number
_TERM = re.compile(r"(?:(?<![a-z0-9])v(?=[0-9]))?([a-z0-9]+(?:[.-][a-z0-9]+)*)")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([()\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[()\w.+-]+)*)", re.ASCII)
#: Names too short to be told from prose unless they have a line to themselves.
_TITLE = re.compile(r"^[^a-z0-9\n]*+(?:the )?(?:(mit|isc) license|license[^a-z0-9\n]++(mit|isc))\b"
                    r"[^a-z0-9\n]*+(?:(?:mit|isc)\b[^a-z0-9\n]*+)?$", re.MULTILINE)
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def _plain(text: str) -> str:
    return text.lower().replace("licence", "license")


def terms(text: str) -> list[str]:
    return _TERM.findall(_plain(text))


class NoticeMatcher:
    """Notices as unit TF-IDF vectors.  Terms that no notice has count with
    the weight of a term found in no file."""

    def __init__(self, files: int, frequency: dict[str, int], notices: dict[str, tuple] = NOTICES,
                 threshold: float = THRESHOLD):
        self.threshold = threshold
        self.unknown = math.log(1 + files) + 1
        self.weight = {t: math.log((1 + files) / (1 + frequency.get(t, 0))) + 1
                       for texts in notices.values() for text in texts for t in terms(text)}
        #: by the rarest of the words that a notice needs: licence, those words, number of words, vector
        self.notices: dict[str, list[tuple]] = {}
        for name, texts in sorted(notices.items()):
            for text in texts:
                words = terms(text)
                vector = {t: n * self.weight[t] for t, n in Counter(words).items()}
                length = math.hypot(*vector.values())
                needed = {terms(w)[0] for w in text.split() if w.startswith("*")} or set(words)
                rarest = min(needed, key=lambda t: (frequency.get(t, 0), t))
                self.notices.setdefault(rarest, []).append(
                    (name, needed, len(words), {t: w / length for t, w in vector.items()}))

    def best(self, text: str) -> tuple[str, float] | None:
        """The licence that the first SPDX tag names, else that of the nearest
        notice over the threshold; ties go to the first licence by name."""
        if tag := _TAG.search(text):
            named = re.sub(r"-only\b|-or-later\b|\+", "", tag[1]).rstrip(".")
            return re.sub(r"^\(([^()]*)\)$|^([^()]*)\)+$", r"\1\2", named), 1.0
        text = _plain(text)
        words = _TERM.findall(text)
        there, found = set(words), {}
        if "license" in there and not there.isdisjoint(("mit", "isc")) and (title := _TITLE.search(text)):
            found[(title[1] or title[2]).upper()] = 1.0
        near = {t: [n for n in self.notices[t] if n[1] <= there] for t in self.notices.keys() & there}
        if any(near.values()):
            for at, word in enumerate(words):
                for name, needed, length, vector in near.get(word, ()):
                    if found.get(name, 0) < 1:
                        found[name] = max(found.get(name, 0), self._nearest(words, at, needed, length, vector))
        found = {name: score for name, score in found.items() if score >= self.threshold}
        held = {name for outer in found for name in _HOLDS.get(outer, ())}
        return min(((name, score) for name, score in found.items() if name not in held), key=lambda f: (-f[1], f[0]),
                   default=None)

    def _nearest(self, words: list[str], at: int, needed: set[str], length: int, vector: dict[str, float]) -> float:
        """The best score of the windows of ``length`` words that hold place
        ``at`` and all ``needed`` words; 0 if none does."""
        first, counts, product, square, best = max(0, at - length + 1), Counter(), 0.0, 0.0, 0.0
        for end in range(first, min(len(words), at + length)):
            word = words[end]
            weight = self.weight.get(word, self.unknown)
            square += weight**2 * (2 * counts[word] + 1)
            product += vector.get(word, 0.0) * weight
            counts[word] += 1
            if end - first >= length:
                word = words[end - length]
                weight = self.weight.get(word, self.unknown)
                counts[word] -= 1
                square -= weight**2 * (2 * counts[word] + 1)
                product -= vector.get(word, 0.0) * weight
            if end >= at and product > best * math.sqrt(square) and all(counts[t] for t in needed):
                best = product / math.sqrt(square)
        return round(min(best, 1.0), 6)


def term_frequency(files: DataFrame, notices: dict[str, tuple] = NOTICES) -> tuple[int, dict[str, int]]:
    """Number of files, and how many of them have each term of the notices."""
    known = {t for texts in notices.values() for text in texts for t in terms(text)}

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        total, found = 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                total += 1
                found.update(known.intersection(terms(text or "")))
        yield {"term": ["", *found], "n": [total, *found.values()]}

    rows = map_columns(files.select("text"), count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequency = {r["term"]: r["n"] for r in rows.collect()}
    return frequency.pop("", 0), frequency


def directory(path):
    return F.regexp_replace(path, "/?[^/]*$", "")


def inherited(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """For each directory the nearest one, itself or above it, in ``licensed``
    (directory, license): directory, license, from_directory."""
    parts = F.split("directory", "/")
    above = directories.filter("directory is not null").select("directory").distinct().select("directory", F.explode(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("ancestor"))
    nearest = above.join(licensed.withColumnRenamed("directory", "ancestor"), "ancestor").groupBy("directory").agg(
        F.max_by(F.struct("license", "ancestor"), F.length("ancestor")).alias("found"))
    return nearest.select("directory", "found.license", F.col("found.ancestor").alias("from_directory"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """The licence of each of ``files`` (doc_id, path, text; other columns are
    ignored): doc_id, path, license, score, from_directory.

    ``score`` is that of the file's own notice; ``from_directory`` names the
    directory that a licence was taken from.  Of several licence files in one
    directory the best score counts, then the first path.  A file without
    either has nulls, as has a null path without a notice; null text is empty.
    """
    matcher = NoticeMatcher(*term_frequency(files))

    def match(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            best = [matcher.best(text or "") or (None, None) for text in batch["text"]]
            yield {"doc_id": batch["doc_id"], "path": batch["path"], "own": [b[0] for b in best], "score": [b[1] for b in best]}

    rows = map_columns(files.select(F.col("doc_id").cast("long"), "path", "text"), match,
                       "doc_id long, path string, own string, score double")
    rows = materialize(rows.withColumn("directory", directory(F.col("path"))), "notices")
    licensed = rows.filter(F.col("own").isNotNull() & F.col("path").rlike(_LICENCE_FILE)).groupBy("directory").agg(
        F.min_by("own", F.struct(-F.col("score"), "path")).alias("license"))
    found = inherited(rows.filter("own is null"), licensed)
    return rows.join(found, "directory", "left").select(
        "doc_id", "path", F.coalesce("own", "license").alias("license"), "score",
        F.when(F.col("own").isNull(), F.col("from_directory")).alias("from_directory"))
