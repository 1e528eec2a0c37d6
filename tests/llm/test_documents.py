"""The corpus operators on small documents made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from roadflow.llm import exact_dedup, licences, mixing, ngram_join, quality, repeated_text, sampled_segmentation, token_counts
from roadflow.llm.common import texts_of
from roadflow.llm.pieces import read_model

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, digest int, id string, n long, keep_id int"


def made_up_texts() -> list[str | None]:
    """Null, empty, repeated, short and long texts with rare characters."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [word() for _ in range(120)]
    near = []
    for _ in range(60):
        edited = list(base)
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(edited))] = word()
        near.append(" ".join(edited))
    shared = " ".join(base[:40])
    around = [" ".join(word() for _ in range(60)) + " " + shared + " " + " ".join(word() for _ in range(60)) for _ in range(20)]
    odd = [None, "", " \n\t ", "a", "a b", "A  B", "one two three four", "日本語 テキスト 🙂", "\x00 x", "a a a a a a a a a", "the \n" * 30,
           " ".join(word() for _ in range(30000)), "Released under the MIT License.", "MIT license apache License, cc-by-nc 4.0"]
    return near + around + odd + near[:5] + odd[:4]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts(), 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, "x", None, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_copies(spark, docs, empty, texts):
    index = exact_dedup.new_index(spark)
    found = by_id(exact_dedup.deduplicate(docs, index))
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(ids), len(ids), i == min(ids))
            assert bytes(found[i].digest) == hashlib.sha256(text.encode()).digest()
    indexed = index.rows().count()
    again = by_id(exact_dedup.deduplicate(docs, index))
    assert index.rows().count() == indexed == len(groups)
    assert {i for i, r in again.items() if r.kept} == {i for i, r in found.items() if r.kept}
    assert exact_dedup.deduplicate(empty, exact_dedup.new_index(spark)).count() == 0


def test_later_batches_keep_indexed_documents(spark):
    index = exact_dedup.new_index(spark)
    exact_dedup.deduplicate(spark.createDataFrame([(9, "a b"), (8, "c")], "doc_id long, text string"), index).collect()
    found = by_id(exact_dedup.deduplicate(spark.createDataFrame([(1, "a  b"), (2, "new")], "doc_id long, text string"), index))
    assert (found[1].keep_id, found[1].kept, found[2].kept) == (9, False, True)


def test_near_copies_agree_with_all_pairs(docs, empty, texts):
    sets = {}
    for i, t in texts.items():
        words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    found = by_id(ngram_join.similar_components(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), find(i)) for i, s in sets.items()}
    assert ngram_join.similar_components(empty).count() == 0


def test_token_counts_agree_with_the_library(docs, empty, texts):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = by_id(token_counts.count_tokens(docs, model))
    assert {i: (r.n_bytes, r.n_tokens) for i, r in found.items()} == {
        i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in texts.items()}
    assert token_counts.count_tokens(empty, model).count() == 0


def test_segmentations_are_distinct_and_decode_to_the_text(docs, empty, texts):
    model = read_model()
    encoded = sampled_segmentation.sample_segmentations(docs, model, samples=3)
    rows = sampled_segmentation.decode_pieces(encoded.withColumn("ids", encoded.pieces), model, "ids").collect()
    found: dict[int, list] = {}
    for r in rows:
        assert r.text == texts[r.doc_id]
        assert r.log_prob <= 0 and r.log_inclusion <= 0
        found.setdefault(r.doc_id, []).append(tuple(r.pieces))
    assert all(len(set(s)) == len(s) <= 3 for s in found.values())
    assert set(found) == {i for i, t in texts.items() if t}
    again = sampled_segmentation.sample_segmentations(docs.coalesce(1), model, samples=3).collect()
    assert sorted((r.doc_id, r.sample, r.pieces) for r in again) == sorted((r.doc_id, r.sample, r.pieces) for r in rows)
    assert sampled_segmentation.sample_segmentations(empty, model).count() == 0
    with_text = sampled_segmentation.sample_segmentations(docs, model, samples=3, decoded=True).collect()
    assert sorted((r.doc_id, r.sample, r.text) for r in with_text) == sorted((r.doc_id, r.sample, r.text) for r in rows)


def test_repeated_strings(docs, empty, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(raw[s:s + 100])
        want[i] = len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(raw, gone) if not g)
    for crowd in (10_000, 5, 0):  # the fewer pieces make a key crowded, the more strings travel on their own
        found = by_id(repeated_text.remove_repeats(docs, crowd=crowd))
        assert {i: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for i, r in found.items()} == want
    assert repeated_text.remove_repeats(empty).count() == 0


def test_licence_phrases_and_notices(docs, empty, texts):
    found = by_id(licences.scan_licences(docs))
    for i, t in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        places = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert licences.scan_licences(empty).count() == 0


def test_a_reworded_notice_is_found_unless_its_key_phrase_is_missing(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files"
    rows = [(1, "x " * 50 + notice), (2, notice.replace("free of charge", "for money"))]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1].labels == "mit" and found[1].score > 0.9 and found[2].labels == ""


def test_standard_notices_with_inserted_words(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and all associated documentation files"
    want = {
        gnu.format("Lesser "): "lgpl", gnu.format("Affero "): "agpl", gnu.format(""): "gpl", gnu.format("").replace("free software:", "free and open software:"): "gpl",
        mit: "mit", "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa", "Distributed under the Boost Software License, Version 1.0.": "boost",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": "cc0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": "epl",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software.": "zlib",
        "This work is licensed under the GNU Lesser General Public License version 3": "lgpl-3.0",
    }
    found = by_id(licences.scan_licences(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")))
    assert [found[i].labels for i in range(len(want))] == list(want.values())


def test_long_words_whose_sums_cancel_out_differ(spark):
    """Words made up for the test: in sums modulo a power of two, a Thue-Morse word and its opposite are equal."""
    word = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word.upper())]
    found = by_id(ngram_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].component_id for i in (1, 2, 3)] == [1, 2, 1]


def test_licence_identifiers_and_names(spark):
    want = {
        "// SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0", "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by,cc-by-sa", "GNU LESSER GENERAL PUBLIC LICENSE": "lgpl",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999": "lgpl-2.1",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "Creative Commons Attribution 4.0 International": "cc-by", "Apache License\nVersion 2.0, January 2004": "apache,apache-2.0",
        "an SPDX licence identifier, the MIT campus, a creative attribution": "", "SPDX-License-Identifier:": "", "": "",
    }
    found = by_id(licences.scan_licences(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")))
    assert [found[i].labels for i in range(len(want))] == list(want.values())


def test_quality_rules(docs, empty, texts, spark):
    found = by_id(quality.judge(docs))
    assert set(found) == set(texts)
    for i, t in texts.items():
        words = [w for w in SPACE.split(t or "") if w]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + d for k, w in enumerate(windows) if len(words) < 1000 and windows.count(w) > 1 for d in range(3)}
        lines = [x for x in (t or "").split("\n") if SPACE.sub("", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        if len(words) < 1000:
            assert r.n_repeat_words == len(again)
            assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert quality.judge(empty).count() == 0
    rng = random.Random(1)
    plain = [(k, " ".join("".join(rng.choice("abcdef") for _ in range(rng.randint(2, 9))) for _ in range(80)), "en", "s") for k in range(200)]
    junk = [(200 + k, " ".join(f"w{j}###$$" for j in range(80)), "en", "s") for k in range(5)]
    kept = {i for i, r in by_id(quality.judge(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string"))).items() if r.kept}
    assert kept == set(range(200))


def test_texts_with_a_tenth_of_symbols_are_outliers(spark):
    """Texts made up for the test; five of them have symbols as one character in ten and are plain otherwise."""
    rng = random.Random(2)
    text = lambda end: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) + (end if k % 2 else "") for k in range(100))
    rows = [(k, text("" if k < 200 else "#"), "en", "s") for k in range(205)]
    found = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {i for i, r in found.items() if r.kept} == set(range(200))
    assert not any(r.base_failed for r in found.values())


def smallest_determinant(x: np.ndarray, starts: int = 300) -> np.ndarray:
    """Plain version of the robust distances: many drawn starts, each followed until it stays."""
    rng, floor, best = np.random.default_rng(0), np.eye(x.shape[1]) * quality.LEAST_SPREAD**2, (np.inf, None)
    size = int(np.ceil(quality.CENTRAL_SHARE * len(x)))
    for _ in range(starts):
        central = rng.choice(len(x), quality.DRAWN_ROWS, replace=False)
        for _ in range(30):
            centre, cov = x[central].mean(0), np.cov(x[central].T, bias=True) + floor
            distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(cov), x - centre)
            central = np.argsort(distance)[:size]
        if np.linalg.det(cov) < best[0]:
            best = np.linalg.det(cov), distance * min(1.0, quality.CHI2_AT_SHARE / np.sort(distance)[size - 1])
    return best[1]


def test_robust_distances_equal_a_plain_version(spark):
    """Groups made up for the test: a quarter less one of the rows form a tight cluster beside a stretched cloud."""
    rng, groups = np.random.default_rng(4), {}
    for name, shift in (("near", 1.5), ("far", 4.0), (None, 9.0)):
        cloud = rng.normal(0, 1, (91, 4)) @ np.array([[1, .8, 0, 0], [0, .5, 0, .3], [0, 0, .7, 0], [0, 0, 0, .4]])
        groups[name] = np.concatenate([cloud, rng.normal(0, 0.1, (29, 4)) + [shift, -shift, shift, 0]])
    rows = [(i, name, *map(float, x)) for name, xs in groups.items() for i, x in enumerate(xs)]
    frame = spark.createDataFrame(rows, "id long, lang string, x0 double, x1 double, x2 double, x3 double")
    found = {(r.lang, r.id): r.distance for r in quality.central_distances(frame, ["lang"]).collect()}
    for name, xs in groups.items():
        own = np.array([found[name, i] for i in range(len(xs))])
        plain = smallest_determinant(xs)
        assert np.corrcoef(np.log(own), np.log(plain))[0, 1] > 0.99, name
        assert np.mean((own > quality.MOST_DISTANCE) != (plain > quality.MOST_DISTANCE)) < 0.03, name
        if name != "near":  # a near cluster lies within the smallest ellipsoid itself
            assert (own[91:] > quality.MOST_DISTANCE).all(), name


def test_sources_reach_their_targets(docs, empty, spark):
    rows = [(i, "w " * (1 + i * 7 % 90), f"s{min(i % 6, 2)}") for i in range(600)]
    mix = by_id(mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    for source in ("s0", "s1", "s2"):
        own = [mix[i] for i, _, s in rows if s == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 1
        assert max(r.copies for r in own) <= 2
    assert {i: r.copies for i, r in by_id(mixing.mix_sources(docs)).items()} == {i: r.copies for i, r in by_id(mixing.mix_sources(docs.coalesce(1))).items()}
    assert mixing.mix_sources(empty).count() == 0


def test_word_targets_stop_at_their_bound():
    targets = mixing.word_targets({"a": 100, "b": 1000, "c": 1000}, {"a": 3.0, "b": 1.0, "c": 2.0}, 1.5, 2.0)
    assert targets == {"a": 200, "b": pytest.approx(2950 / 3), "c": pytest.approx(5900 / 3)}


def test_budgets_whose_products_pass_64_bits():
    take = mixing.fit_budget(np.array([200_000, 100_000]), np.array([10_000_000, 10_000_000]), 1_500_000_000_000)
    assert take.tolist() == [5_000_000, 5_000_000]


def test_token_counts_do_not_depend_on_the_text_before():
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["ends in spaces     ", "            return 1"] + [" " * a + "x" + " " * b for a in range(0, 40, 3) for b in range(0, 40, 7)] + ["     ", " " * 33]
    import pyarrow as pa
    assert token_counts.PairMerger(model)(pa.array(texts)).tolist() == [len(library.encode(t)) for t in texts]


def test_texts_are_read_in_small_runs():
    texts = ["a" * 400_000, None, "b" * 500_000, "c" * 3_000_000, "d" * 200_000]
    runs = list(texts_of(pa.array(texts)))
    assert [(run.first, len(run), len(run.data)) for run in runs] == [(0, 3, 900_000), (3, 1, 3_000_000), (4, 1, 200_000)]
