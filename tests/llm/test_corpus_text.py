"""Text operators on small made-up rows: odd ones included."""

import base64
import hashlib
import itertools
import math
import os
import re
import zipfile
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from trafficlens.llm import (
    fingerprints,
    language_profiles,
    license_scan,
    ngram_join,
    packing,
    personal_data,
    span_tagger,
    subword_samples,
    web_archives,
)

DOCUMENTS = "doc_id long, text string, set_key string, score string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENTS)


def sentence(seed, n):
    draw = np.random.default_rng(seed)
    return [f"w{x}" for x in draw.integers(0, 10_000, n)]


@pytest.fixture(scope="module")
def copies():
    base = sentence(1, 80)
    near = [" ".join([*base[:i], "Changed", *base[i + 1:]]) for i in range(2, 70, 7)]
    far = " ".join([*base[:40], *sentence(2, 40)])
    return [(5, " ".join(base)), (3, " ".join(base).upper()), *((10 + i, t) for i, t in enumerate(near)), (40, far),
            (41, None), (42, ""), (43, " \t\n"), (44, "too short"), (45, "TOO\u2003short"), (46, "too  short"),
            (47, "one two three four five"), (48, "word " * 3000), (49, "word " * 9), (49, "word " * 9), (None, "too short")]


def brute_components(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    least = {x: min((rows[i][0] for i, y in enumerate(label) if y == x and rows[i][0] is not None), default=None)
             for x in label}
    return [(rows[i][0], len(sets[i]), least[label[i]]) for i in range(len(rows))]


def test_jaccard_join_equals_brute_force(spark, copies):
    got = [tuple(r)[:3] for r in ngram_join.jaccard_components(frame(spark, copies)).collect()]
    assert Counter(got) == Counter(brute_components(copies))


def test_jaccard_join_over_several_shards(spark, copies, monkeypatch):
    monkeypatch.setattr(ngram_join, "_SHARD_SHINGLES", 100)
    got = [tuple(r)[:3] for r in ngram_join.jaccard_components(frame(spark, copies)).collect()]
    assert Counter(got) == Counter(brute_components(copies))


def test_near_copies_leave_one_document(spark, copies):
    kept = [r["doc_id"] for r in ngram_join.drop_near_copies(frame(spark, copies)).collect()]
    expected = {d for d, _, c in brute_components(copies) if d == c}
    assert Counter(kept) == Counter([*expected, None])


def test_empty_tables(spark):
    none = frame(spark, [(1, "x")]).filter("doc_id < 0")
    assert ngram_join.jaccard_components(none).count() == 0
    assert packing.pack_documents(none, packing.default_tokenizer()).count() == 0
    assert fingerprints.fingerprint_edits(none).count() == 0
    assert language_profiles.predict_language(none, {}).count() == 0


def test_packing_keeps_every_token(spark):
    rows = [(1, None), (2, ""), (3, "Hello, world's  best_text! " * 900), (4, "naïve café ＡＢＣ \u0301e <|endoftext|>"),
            (5, "tiny"), (5, "tiny"), (None, "no id"), *((100 + i, "some words here " * i) for i in range(60))]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    placed = packing.pack_documents(frame(spark, rows), packing.default_tokenizer(), 256).collect()
    lengths = Counter()
    for r in placed:
        lengths[r["doc_id"]] += r["length"]
        assert 1 <= r["length"] <= 256 and r["start"] == 256 * r["piece"]
    expected = Counter()
    for doc_id, text in rows:
        expected[doc_id] += len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    assert lengths == expected
    for _, sequence in itertools.groupby(sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for r in sequence:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 256
    assert len({r["sequence_id"] for r in placed}) <= 1.1 * sum(expected.values()) / 256 + 1


def test_word_ids_equal_the_tokenizer():
    words = packing.WordIds(packing.default_tokenizer())
    texts = ["It's 12.5% _of_ the's ÉCOLE", "a\xa0b ² ß", "", "  ", "x" * 300, "\x1cq\x85", "It's the ÉCOLE"]
    assert list(words.encode(texts)) == [words._ids(text).tobytes() for text in texts]
    packing._TOGETHER, together = 10, packing._TOGETHER
    packing._KNOWN_RUNS, known = 3, packing._KNOWN_RUNS
    assert list(words.encode(texts * 3)) == [words._ids(text).tobytes() for text in texts] * 3
    packing._TOGETHER, packing._KNOWN_RUNS = together, known


def test_open_sequences_take_the_best_fit():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n, i) for i, n in enumerate([6, 7, 3, 4, 10, 9, 8])] == [
        (0, 0), (1, 0), (1, 7), (0, 6), (4, 0), (5, 0), (6, 0)]
    assert bins.place(9, 7) == (7, 0) and bins.still_open() == {6, 7}


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a/ä b", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (5, "e", "ü" * 9000),
         (7, "f", "same"), (None, "g", "same"), (7, "f", "same")], "page_id long, url string, html string")
    records = web_archives.page_records(pages)
    archives = web_archives.write_archives(records, f"file://{tmp_path}/archives", archive_bytes=100)
    found = web_archives.read_records(web_archives.record_ranges(archives, range_bytes=50)).collect()
    assert len(found) == 8
    payload = {1: "same", 2: "same", 3: "", 4: "", 5: "ü" * 9000, 7: "same", None: "same"}
    refers = {1: 7, 2: 7, 3: 4, None: 7}
    for r in found:
        key = None if r["record_id"].endswith("none") else int(r["record_id"].rpartition(":")[2])
        data = payload[key].encode()
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r["refers_to"] == (f"urn:page:{refers[key]}" if key in refers else None)
        assert r["payload"] == (None if key in refers else data)


def test_zip64_directories_and_compressed_members(tmp_path, monkeypatch):
    path = tmp_path / "large.zip"
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a", b"x" * 50)
        package.writestr("b", b"second member")
    with path.open("rb") as source:
        members = web_archives.stored_members(source, path.stat().st_size)
        source.seek(members["b"][0])
        assert source.read(members["b"][1]) == b"second member" and members["archive/a"][1] == 50
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("a", b"x" * 500)
    with path.open("rb") as source, pytest.raises(ValueError, match="compressed"):
        web_archives.stored_members(source, path.stat().st_size)


def test_fingerprints_follow_order_and_edits(spark):
    text = " ".join(sentence(3, 600))
    halves = text[len(text) // 2:] + text[:len(text) // 2]
    own = fingerprints.order_min_hash(text)
    assert fingerprints.likeness(own, fingerprints.order_min_hash(text)) == 1
    assert fingerprints.likeness(own, fingerprints.order_min_hash(text[:900] + "!" + text[900:])) > 0.8
    assert 0.2 < fingerprints.likeness(own, fingerprints.order_min_hash(halves)) < 0.8  # a plain MinHash would give 1
    assert fingerprints.likeness(own, fingerprints.order_min_hash(" ".join(sentence(4, 600)))) < 0.1
    rows = [(7, "ab" * 500), (None, "x"), (3, None), (9, "último"), (3, text), (20, "ab" * 500)]
    got = fingerprints.fingerprint_edits(frame(spark, rows)).collect()
    order = sorted(((-1 if i is None else i, t or "") for i, t in rows))
    expected = {}
    for (i, t), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        half = len(t) // 2
        expected[i, len(t)] = hashlib.sha256((t[:len(t) - half] + following[:half]).encode()).hexdigest()
    assert {(-1 if r["doc_id"] is None else r["doc_id"], r["n_chars"]): r["edited_sha256"] for r in got} == expected
    assert len({r["fingerprint"] for r in got if r["doc_id"] in (7, 20)}) == 1


def test_repeated_kmers_are_numbered():
    hashes = np.array([5, 9, 5, 5, 9], dtype=np.uint64) << np.uint64(40)
    numbered = fingerprints.number_occurrences(hashes)
    assert len(set(numbered.tolist())) == 5
    assert numbered[0] == fingerprints.number_occurrences(hashes[:1])[0]


def test_languages_of_held_out_documents(spark, small):
    got = language_profiles.identify_languages(spark, small)
    truth = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    rows = got.filter("held_out").join(truth, "doc_id").collect()
    assert rows and np.mean([r["lang"] == r["lang_pred"] for r in rows]) >= 0.95
    model = language_profiles.ProfileDistance({"aa": language_profiles.top_grams("la casa").tolist()})
    assert model.nearest(None) == model.nearest("12 !!") == ("und", 0.0)
    assert model.nearest("la casa") == ("aa", 1.0)


def test_profile_ranks_by_plain_counting():
    text = "Été, la nuit; la vie"
    grams = Counter()
    for word in re.findall("[^ ,;]+", text.lower()):
        padded = f" {word} "
        grams.update(word)
        grams.update(padded[i:i + 2] for i in range(len(padded) - 1))
        grams.update(padded[i:i + 3] for i in range(len(padded) - 2))
    code = lambda g: int("".join(f"{ord(c):021b}" for c in g), 2)
    expected = sorted(grams, key=lambda g: (-grams[g], code(g)))
    assert language_profiles.top_grams(text).tolist() == [code(g) for g in expected]


def test_samples_are_distinct_and_unbiased():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattices = subword_samples.Lattices(model)
    texts = ["the then", "", "a\nb  é☃ ", "x" * 700]
    found = subword_samples._drawn(lattices, list(range(4)), texts, 4)
    assert all(found["restored"])
    by_text = {}
    for key, ids in zip(found["doc_id"], found["ids"], strict=True):
        by_text.setdefault(key, []).append(tuple(ids.tolist()))
    assert len(by_text[1]) == 1 and all(len(set(s)) == len(s) for s in by_text.values())
    n = 3000
    found = subword_samples._drawn(lattices, list(range(n)), ["then"] * n, 2)
    first = Counter(tuple(i.tolist()) for i, s in zip(found["ids"], found["sample"], strict=True) if s == 0)
    log = {tuple(i.tolist()): p for i, p in zip(found["ids"], found["log_prob"], strict=True)}
    for ids, count in first.items():
        assert abs(count / n - math.exp(log[ids])) < 0.03
    # weights of probability over inclusion add up to the whole distribution
    assert abs(sum(math.exp(p) / q for p, q in zip(found["log_prob"], found["inclusion"], strict=True)) / n - 1) < 0.05


def test_lattice_shares_give_every_segmentation_its_probability():
    lattices = subword_samples.Lattices(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = ["▁then", "☃a", "▁then"]
    states = lattices.first_states(words)
    assert states[0] == states[2] and len(lattices.words) == 2
    share = dict(zip(lattices.node_piece.tolist(), lattices.node_share.tolist(), strict=True))

    def paths(state):
        if state < 0:
            return [((), 1.0)]
        return [((lattices.edge_piece[e], *rest), lattices.edge_share[e] * p)
                for e in range(lattices.edge_start[state], lattices.edge_start[state + 1])
                for rest, p in paths(lattices.edge_next[e])]

    found = dict(paths(int(states[0])))
    cuts = [[w for w in re.split("#", "".join(c + ("#" if bits >> i & 1 else "") for i, c in enumerate("▁then"))) if w]
            for bits in range(16)]
    ids = [tuple(lattices.model.piece_to_id(w) for w in cut) for cut in cuts]
    weights = {i: math.prod(share[p] for p in i) for i in ids if all(share.get(p) for p in i)}
    assert found.keys() == weights.keys()
    assert all(math.isclose(found[i], w / sum(weights.values())) for i, w in weights.items())


def test_sampled_corpus_holds_the_segmentations(spark, tmp_path):
    texts = {1: "the then", 2: "a\nb  é☃ ", 3: None}
    frame(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    model = subword_samples.Lattices(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).model
    rows = subword_samples.sample_corpus(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == {1, 2, 3}
    assert all(model.decode(list(r["ids"])) == (texts[r["doc_id"]] or "") and len(r["ids"]) == r["n_pieces"] for r in rows)


def test_few_remembered_words_give_the_same_ids():
    texts = [" ".join(sentence(i, 20)) for i in range(6)]
    few, many = (packing.WordIds(packing.default_tokenizer(), most) for most in (25, None))
    for text in texts:
        assert list(few.encode([text])) == list(many.encode([text]))
    assert len(few.known) + len(few.older) < len(many.known)


def test_tagger_gradients_match_differences():
    draw = np.random.default_rng(0)
    model = span_tagger.SpanTagger(3, hidden=3)
    codes, tags = draw.integers(0, 40, (2, 5)), draw.integers(0, 3, (2, 5))
    _, grads = model.loss_and_gradients(codes, tags)
    for name, weights in model.weights.items():
        place = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        old, losses = weights[place], []
        for step in (1e-5, -1e-5):
            weights[place] = old + step
            losses.append(model.loss_and_gradients(codes, tags)[0])
        weights[place] = old
        assert abs((losses[0] - losses[1]) / 2e-5 - grads[name][place]) < 1e-6


def test_personal_data(spark):
    # the values are made up for the test
    text = "joe@site.example or +1 (743) 555-3824, 4111 1111 1111 1111 at 10.0.0.255; 10.0.0.256, 4111 1111 1111 1112"
    based = [text[a:b] for a, _, b in personal_data.pattern_spans(text)]
    assert based == ["joe@site.example", "+1 (743) 555-3824", "4111 1111 1111 1111", "10.0.0.255"]
    assert [(a, b) for a, k, b in personal_data.pattern_spans("a@b.c_d@e.f @x.y a@b") if k == 0] == [(0, 5), (5, 11)]
    rows = [(i, f"call {text} {' '.join(sentence(i, 30))}") for i in range(40)] + [(90, None), (91, ""), (92, "z" * 50_000)]
    documents = frame(spark, rows)
    tagger = personal_data.train_tagger(documents)
    codes, tags = personal_data.training_windows([t for _, t in rows if t], 600, seed=99)
    found = np.array([tagger._best_path(s) for s in tagger.scores(codes)])
    assert (found == tags)[tags > 0].mean() > 0.85 and (found == tags)[tags == 0].mean() > 0.97
    spans = {r["doc_id"]: r for r in personal_data.find_personal_data(documents, tagger).collect()}
    assert spans[90]["spans"] == spans[91]["spans"] == spans[92]["spans"] == ""
    assert set(spans[0]["patterns"].split(",")) <= set(spans[0]["spans"].split(","))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_texts(documents, tagger).collect()}
    assert clean[90] is None and clean[92] == "z" * 50_000
    assert clean[0].startswith("call <email> or <phone>, <card> at <ip>; ")


def test_whole_values_in_other_spellings_are_redacted(spark, small):
    # the values are made up for the test
    values = {"email": ["a.long.first.and.family.name (at) some-long-institute.example.org", "joe.miller [at] site.example",
                        "anna[at]mail.example.com"],
              "phone": ["555-123-4567", "030 1234 5678", "(555) 123-4567", "0171/2345678"]}
    tagger = personal_data.train_tagger(spark.read.parquet(f"{small}/documents.parquet"))
    for kind, group in values.items():
        for value in group:
            text = f"You can reach the office under {value} on every day of the week."
            (_, spans), = personal_data.find_spans([text], tagger)
            assert personal_data.redacted(text, spans) == text.replace(value, f"<{kind}>")
    plain = "On 2024-01-15 1030 there were 912 345 678 900 of 192.168.100.256 left."
    (_, spans), = personal_data.find_spans([plain], tagger)
    assert not spans


def test_licences_and_inheritance(spark):
    rows = [(1, "p/LICENSE", "MIT License"), (2, "p/a/b/x.py", "# Licensed under the Apache License, Version 2.0\ncode"),
            (3, "p/a/b/y.py", "a licensed electrician"), (4, "p/a/COPYING", "GNU General Public License\nGNU General Public License Version 3"),
            (5, "q/z.py", None), (6, None, "Released under the MIT License."), (7, None, ""), (8, "p/a/b", ""), (9, "pa/t", "")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    got = {r["doc_id"]: (r["license"], r["from_directory"]) for r in license_scan.scan_licenses(files).collect()}
    assert got == {1: ("MIT", None), 2: ("Apache-2.0", None), 3: ("GPL-3.0", "p/a"), 4: ("GPL-3.0", None), 5: (None, None),
                   6: ("MIT", None), 7: (None, None), 8: ("GPL-3.0", "p/a"), 9: (None, None)}


def test_licence_texts_headers_and_wrapped_notices():
    matcher = license_scan.NoticeMatcher(1000, {"the": 900, "of": 800, "to": 800, "a": 800, "mit": 200})
    prose = " ".join(sentence(5, 200))
    gnu = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
           "Public License as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your "
           "option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n")
    texts = {
        "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software",
                f"{prose} Released under the\n * MIT License. {prose}", "The MIT License (MIT)", "License: MIT"],
        "BSD-2-Clause": [bsd],
        "BSD-3-Clause": [f"{bsd}Neither the name of Some Company nor the names of its\ncontributors may be used to endorse or "
                         "promote products derived from\nthis software without specific prior written permission."],
        "GPL-2.0": [gnu.format("", 2), "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991", "under the GPLv2"],
        "GPL-3.0": [gnu.format("", 3), f"{prose} licensed under the GNU General Public\nLicense, version 3. {prose}"],
        "LGPL-2.1": [gnu.format("Lesser ", 2.1)], "AGPL-3.0": [gnu.format("Affero ", 3)],
        "GPL": ["it under the terms of the GNU General Public License as published by"],
        "ISC": ["Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
                "granted, provided that"],
        "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "https://creativecommons.org/licenses/by-sa/4.0/"],
        "Zlib": ["// SPDX-License-Identifier: Zlib"], "MIT OR Apache-2.0": ["/* SPDX-License-Identifier: (MIT OR Apache-2.0) */"],
        None: [prose, "", "we compared the MIT License with others", "Released under the Other License", "er kam mit dem Zug"],
    }
    for name, group in texts.items():
        for text in group:
            assert (matcher.best(text) or (None,))[0] == name, text


def test_addresses_of_any_length():
    assert [personal_data._is_ip(a) for a in ("0" * 5000 + "1.1.1.1", "1.2.3." + "9" * 5000, "000.0.255.1", "256.1.1.1")] == [
        True, False, True, False]
