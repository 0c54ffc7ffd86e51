"""Personal data in documents: e-mail and IP addresses, card and phone numbers.

Patterns with checks (Luhn, digit counts) find the usual forms.  A character
tagger, trained on the patterns' own finds and on the same kinds of values in
other spellings, adds what the patterns miss: a card number with dots, a phone
number without its plus sign, an address with ``(at)``.  All these hold a digit
or an at sign, so the tagger reads the words around those.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.span_tagger import WINDOW, SpanTagger, character_codes
from trafficlens.llm.tables import map_columns, read_table

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 400
TRAINING_WINDOWS = 3000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]|\bat(?= [\w.-]+ dot )", re.ASCII)
_GAP = re.compile(r"\s")
_REACH = 24
_DOT = r"(?:\.| dot | ?\(dot\) ?| ?\[dot\] ?)"
_WRITTEN_AT = re.compile(rf"(?: ?@ ?| ?\(at\) ?| ?\[at\] ?| at )[\w-]++(?:{_DOT}[\w-]+)+", re.ASCII)
#: An address with this is one without the tagger's word for it.
_BRACKETED = re.compile(r"[(\[]at[)\]]")
#: Numbers in groups of two digits or more, maybe after a 1 and with the first group in brackets.
_GROUPED = re.compile(r"(?<![0-9])(?:1[ .-])?\(?[0-9]{2,}+\)?(?:(?: ?[./-] ?| )[0-9]{2,}+)++")
_NO_PHONE = re.compile(r"(?:19|20)[0-9]{2}([./-])[0-9]{2}\1[0-9]{2}.*|[0-9]{2}([./-])[0-9]{2}\2(?:19|20)[0-9]{2}.*"
                       r"|[1-9][0-9]{0,2}(?:([ .])[0-9]{3})(?:\3[0-9]{3})*|[0-9]+(?:\.[0-9]+){3}")
_TEXTS_TOGETHER = 500

Span = tuple[int, int, int]  # start, kind, end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(int(p.lstrip("0")[:4] or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from the at signs, so long words without one cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start, then kind.  Each kind is
    searched by itself from left to right; a match that fails its check is
    dropped as a whole."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


# --- the tagger ----------------------------------------------------------------

def _other_spelling(kind: int, draw: np.random.Generator) -> str:
    """An invented value of the kind, in one of the forms people write."""
    number = lambda n: "".join(map(str, draw.integers(0, 10, n)))
    word = lambda: "".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), draw.integers(3, 9)))
    pick = lambda *forms: forms[draw.integers(len(forms))]
    if kind == 0:
        at, dot = pick(("@", "."), (" (at) ", "."), (" at ", " dot "), (" @ ", "."), (" [at] ", "."), ("[at]", "."))
        return (f"{word()}{pick('', '.' + word(), number(2), f'.{word()}.{word()}')}{at}{word()}{pick('', '', '-' + word())}{dot}"
                f"{pick('com', 'org', 'net', 'example')}")
    if kind == 1:
        return pick(".", ".", " . ").join(str(x) for x in draw.integers(0, 256, 4))
    if kind == 2:
        return pick("", " ", "-", ".", "/").join(number(4) for _ in range(4))
    return pick(f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}",
                f"00{number(2)} {number(3)} {number(7)}", f"+{number(2)} {number(3)} {number(4)} {number(3)}",
                pick("-", ".", " ").join((number(3), number(3), number(4))), f"0{number(2)} {number(4)} {number(4)}",
                f"0{number(3)}{pick('-', '/', ' ')}{number(7)}")


def training_windows(texts: list[str], count: int = TRAINING_WINDOWS, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``texts`` with their tags (0 for none, else kind + 1): a
    third around the patterns' finds or at any place, the rest with an
    invented value put in."""
    draw = np.random.default_rng(seed)
    texts = [t for t in texts if t] or [" "]
    codes, tags = np.empty((count, WINDOW), np.int64), np.zeros((count, WINDOW), np.int64)
    spans = [pattern_spans(t) for t in texts]
    marked = [i for i, s in enumerate(spans) if s]
    for row in range(count):
        i = int(draw.choice(marked)) if marked and row % 6 == 0 else int(draw.integers(len(texts)))
        text, known = texts[i], spans[i]
        middle = known[int(draw.integers(len(known)))][0] if known and row % 6 == 0 else int(draw.integers(len(text)))
        begin = max(0, middle - int(draw.integers(WINDOW)))
        piece = text[begin:begin + WINDOW]
        tagged = np.zeros(len(piece), np.int64)
        for start, kind, end in known:
            tagged[max(0, start - begin):max(0, end - begin)] = kind + 1
        if row % 3:
            kind, at = row % 4, int(draw.integers(len(piece) + 1))
            value = _other_spelling(kind, draw)
            piece = f"{piece[:at]} {value} {piece[at:]}"
            tagged = np.concatenate([tagged[:at], [0], np.full(len(value), kind + 1), [0], tagged[at:]])
            cut = int(draw.integers(0, max(1, min(at, len(piece) - WINDOW) + 1)))
            piece, tagged = piece[cut:], tagged[cut:]
        codes[row] = character_codes(piece[:WINDOW].ljust(WINDOW))
        tags[row, :len(tagged[:WINDOW])] = tagged[:WINDOW]
    return codes, tags


def train_tagger(documents: DataFrame, texts: int = TRAINING_TEXTS) -> SpanTagger:
    """A tagger fitted on windows of at most ``texts`` documents, those with
    the smallest hash of their id."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = [r["doc_id"] for r in rows.filter("text is not null and doc_id is not null").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts).collect()]
    sample = rows.filter(F.col("doc_id").isin(chosen)).groupBy("doc_id").agg(F.min("text").alias("text")).collect()
    sample = sorted(sample)
    return SpanTagger(len(KINDS) + 1).fit(*training_windows([r["text"] for r in sample]))


def _plausible(kind: int, text: str) -> bool:
    """Whether a number that only the tagger found can be of its kind."""
    digits = _digits(text)
    if kind == 1:
        parts = re.split(r" ?\. ?", text)
        return len(parts) == 4 and all(p.isdigit() and p.isascii() for p in parts) and _is_ip(".".join(parts))
    if kind == 2:
        return _is_card(text) and bool(re.fullmatch(r"[0-9][0-9 ./-]+[0-9]", text))
    if 10 <= len(digits) <= 15 and re.fullmatch(r"(00|\()[0-9][ ().0-9-]+[0-9]", text):
        return True
    return 9 <= len(digits) <= 15 and bool(_GROUPED.fullmatch(text)) and not _NO_PHONE.fullmatch(text)


def _whole_values(text: str, begin: int, end: int) -> Iterator[Span]:
    """Addresses and grouped phone numbers between two places, as long as they
    are written: what the tagger marks may begin or end inside them."""
    for at in _WRITTEN_AT.finditer(text, begin, end):
        start = at.start()
        while start > begin and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at.start():
            yield start, 0, at.end()
    for number in _GROUPED.finditer(text, begin, end):
        if _plausible(3, number[0]):
            yield number.start(), 3, number.end()


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text around its digits, at signs and written-out ones, up
    to the ends of the words they touch."""
    found: list[list[int]] = []
    for sign in _SIGN.finditer(text):
        if found and sign.end() + _REACH <= found[-1][1]:
            continue
        begin, end = max(0, sign.start() - _REACH), min(len(text), sign.end() + _REACH)
        least = found[-1][1] if found else 0
        while begin > least and not text[begin - 1].isspace():
            begin -= 1
        end = gap.start() if (gap := _GAP.search(text, end)) else len(text)
        if found and begin <= least:
            found[-1][1] = end
        else:
            found.append([begin, end])
    return [(b, e) for b, e in found]


def find_spans(texts: list[str], tagger: SpanTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """(pattern spans, all spans) of each text.  The tagger's spans are added
    where they are plausible and meet no other span."""
    for first in range(0, len(texts), _TEXTS_TOGETHER):
        yield from _find_spans(texts[first:first + _TEXTS_TOGETHER], tagger)


def _find_spans(texts: list[str], tagger: SpanTagger) -> list[tuple[list[Span], list[Span]]]:
    based = [pattern_spans(t) for t in texts]
    places = [(i, begin, end) for i, t in enumerate(texts) for begin, end in _stretches(t)]
    every = [list(b) for b in based]
    tagged = tagger.tag([character_codes(texts[i][begin:end]) for i, begin, end in places])
    for (i, begin, end), tags in zip(places, tagged, strict=True):
        found = [(start, kind, stop) for start, kind, stop in _whole_values(texts[i], begin, end)
                 if _BRACKETED.search(texts[i], start, stop)
                 or 2 * np.count_nonzero(tags[start - begin:stop - begin]) >= stop - start]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(tags)) + 1, [len(tags)]])
        for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            kind, value = int(tags[start]) - 1, texts[i][begin + start:begin + stop]
            if kind > 0 and _plausible(kind, value.strip()):
                found.append((begin + start + len(value) - len(value.lstrip()), kind, begin + stop - len(value) + len(value.rstrip())))
        for start, kind, stop in found:
            if all(stop <= s or start >= e for s, _, e in every[i]):
                every[i].append((start, kind, stop))
    return [(b, sorted(e)) for b, e in zip(based, every, strict=True)]


def find_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Personal data of every row of ``documents`` (doc_id, text; other columns
    are ignored): doc_id, patterns array<string>, spans array<string>, each
    entry ``kind:start:end`` in characters.  Null text has none."""
    def find(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = list(find_spans([t or "" for t in batch["text"]], tagger))
            yield {"doc_id": batch["doc_id"], "patterns": [written(b) for b, _ in found],
                   "spans": [written(e) for _, e in found]}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), find,
                       "doc_id long, patterns string, spans string")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets;
    overlapping spans become the first one's mark."""
    out, free = [], 0
    for start, kind, end in spans:
        if start >= free:
            out += [text[free:start], f"<{KINDS[kind]}>"]
        free = max(free, end)
    return "".join(out) + text[free:]


def redact_texts(documents: DataFrame, tagger: SpanTagger, text: str = "text") -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced; other columns
    and rows, null text included, stay as they are."""
    @F.arrow_udf("string")
    def clean(column: pa.Array) -> pa.Array:
        done = [pa.array([], pa.string())]
        for first in range(0, len(column), _TEXTS_TOGETHER):  # a whole batch of long texts is too much at once
            texts = column.slice(first, _TEXTS_TOGETHER).to_pylist()
            found = find_spans([t or "" for t in texts], tagger)
            done.append(pa.array([t and redacted(t, spans) for t, (_, spans) in zip(texts, found, strict=True)], pa.string()))
        return pa.concat_arrays(done)

    return documents.withColumn(text, clean(F.col(text)))


def scan_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind the
    patterns found, a checksum of them, and all spans."""
    documents = read_table(spark, base, "documents")
    found = find_personal_data(documents, train_tagger(documents))
    count = lambda kind: F.regexp_count("patterns", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("patterns", 256).alias("base_sha256"), "spans")
