"""Licence notices in texts, found through a positional index of rare words.

The rarest words of every template are looked up in a text. Each occurrence
says where the template would begin; the words that template and text have in
common, in order and near these places, are then counted. A notice counts if
enough of its words are there and none of its key phrase is missing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import SpanHash, Texts, byte_table, read_documents, texts_of, word_spans

WORD_BYTES = ~byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

# Phrases whose every complete occurrence counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, notice, and the part of it that must be there word for word.
NOTICES = [
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    ("agpl-3.0", "this work is licensed under the gnu affero general public license version 3", "affero general public license version 3"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu library general public license as published by the free software foundation", "gnu library general public license"),
    ("lgpl-3.0", "this work is licensed under the gnu lesser general public license version 3", "lesser general public license version 3"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0", "cc by nc nd"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "cc by nc sa"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "not use this file except in compliance"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "in source and binary forms"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "any person or organization obtaining a copy"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", "eclipse public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "redistribute it and or modify it"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge to any person obtaining a copy"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
]

# Labels of the identifiers that stand after "SPDX-License-Identifier:".
IDENTIFIERS = {
    "agpl 3 0": "agpl-3.0", "apache 2 0": "apache-2.0", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "bsl 1 0": "boost",
    "cc by 3 0": "cc-by", "cc by 4 0": "cc-by", "cc by nc 4 0": "cc-by-nc", "cc by nc nd 4 0": "cc-by-nc-nd", "cc by nc sa 4 0": "cc-by-nc-sa",
    "cc by nd 4 0": "cc-by-nd", "cc by sa 3 0": "cc-by-sa", "cc by sa 4 0": "cc-by-sa", "cc0 1 0": "cc0", "epl 1 0": "epl", "epl 2 0": "epl",
    "gpl 2 0": "gpl-2.0", "gpl 3 0": "gpl-3.0", "isc": "isc", "lgpl 2 1": "lgpl-2.1", "lgpl 3 0": "lgpl-3.0", "mit": "mit", "mpl 2 0": "mpl",
    "unlicense": "unlicense", "zlib": "zlib",
}

# Titles of whole licence texts and licence names written out, which must be there word for word.
TITLES = {
    "gnu affero general public license version 3": "agpl-3.0",
    "gnu lesser general public license version 2 1": "lgpl-2.1",
    "gnu lesser general public license version 3": "lgpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "apache license version 2 0": "apache-2.0",
    "mozilla public license version 2 0": "mpl",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution 3 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
}

# Notices that contain the words of another one, which doesn't count in the same place; they stand before it.
INSTEAD_OF = {"agpl": ["gpl"], "lgpl": ["gpl"], "agpl-3.0": ["gpl-3.0"], "lgpl-2.1": ["lgpl"], "lgpl-3.0": ["gpl-3.0", "lgpl"],
              "cc-by-nc-nd": ["cc-by-nc"], "cc-by-nc-sa": ["cc-by-nc"]}
SLACK = 3  # words by which parts of a notice may be shifted
APART = 1000  # words put between two texts, more than any notice has, so that places in one never count as near the other


class Template(NamedTuple):
    label: str
    words: np.ndarray  # hashes
    anchors: list[int]  # places of its rarest words
    key: range  # places of the key phrase
    base: bool


def common_words(equal: np.ndarray) -> np.ndarray:
    """The most words in order that each text shares with a template; ``equal`` is by text, shift and template word."""
    n, shifts, length = equal.shape
    best = np.zeros((n, shifts + 1), np.int64)
    for j in range(length):
        # A template word is matched in its place or left out; words of the text may be passed over.
        best[:, :-1] = np.maximum(best[:, :-1] + equal[:, :, j], best[:, 1:])
        best[:, :-1] = np.maximum.accumulate(best[:, :-1], 1)
        best[:, -1] = 0
    return best[:, :-1].max(1)


class Index:
    """Templates with their rarest words by inverse frequency over all templates."""

    def __init__(self, anchors: int = 4):
        self.hash = SpanHash(fold=True)
        texts = [(label, phrase, phrase, True) for phrase, label in PHRASES.items()] + [(*n, False) for n in NOTICES]
        named = {f"spdx license identifier {name}": label for name, label in IDENTIFIERS.items()} | TITLES
        texts += [(label, phrase, phrase, False) for phrase, label in named.items()]
        in_texts = Counter(w for _, text, _, _ in texts for w in set(text.split()))
        self.templates = []
        for label, text, key, base in texts:
            words = text.split()
            first = next(i for i in range(len(words)) if words[i:i + len(key.split())] == key.split())
            rare = sorted(range(len(words)), key=lambda i: (in_texts[words[i]], i))[:1 if key == text else anchors]
            self.templates.append(Template(label, self._hashes(text), rare, range(first, first + len(key.split())), base))
        self.rare = np.unique([t.words[i] for t in self.templates for i in t.anchors])

    def _hashes(self, text: str) -> np.ndarray:
        run = next(texts_of(pa.array([text])))
        return self.hash(run.data, *word_spans(run, WORD_BYTES))

    def scan(self, texts: Texts, least_share: float = 0.75) -> tuple[np.ndarray, list[tuple[Template, np.ndarray, np.ndarray, np.ndarray]]]:
        """First word of every row, and per template the rows, starts and shares of its places."""
        starts, ends = word_spans(texts, WORD_BYTES)
        words, rows = self.hash(texts.data, starts, ends), texts.row_of(starts)
        first = np.searchsorted(rows, np.arange(len(texts) + 1))
        hits = np.flatnonzero(self.rare[np.minimum(np.searchsorted(self.rare, words), len(self.rare) - 1)] == words)
        found, taken = [], {}
        for t in self.templates:
            anchors = [(hits[words[hits] == t.words[i]], i) for i in t.anchors]
            # A start belongs to the text of its rare word; words beyond the text's ends don't match.
            begin, row = np.unique(np.concatenate([(at - i, rows[at]) for at, i in anchors], 1), axis=1)
            if t.label in taken and not t.base:
                others = np.sort(np.concatenate(taken[t.label]))
                place = begin + row * APART
                free = np.searchsorted(others, place - 2 * SLACK) == np.searchsorted(others, place + 2 * SLACK, "right")
                begin, row = begin[free], row[free]
            shifts = np.arange(1) if t.base else np.arange(-SLACK, SLACK + 1)
            key = begin[:, None, None] + shifts[:, None] + np.arange(t.key.start, t.key.stop)
            same = lambda at, row, part: (
                (inside := (at >= first[row][:, None, None]) & (at < first[row + 1][:, None, None])) & (words[np.where(inside, at, 0)] == part)
                if len(at) else np.zeros(at.shape, bool))
            whole = same(key, row, t.words[t.key.start:t.key.stop]).all(2).any(1)
            begin, row = begin[whole], row[whole]
            equal = same(begin[:, None, None] + shifts[:, None] + np.arange(len(t.words)), row, t.words)
            share = common_words(equal) / len(t.words)
            good = share >= (1.0 if t.base else least_share)
            for other in INSTEAD_OF.get(t.label, ()):
                taken.setdefault(other, []).append(begin[good] + row[good] * APART)
            found.append((t, row[good], begin[good] - first[row[good]], share[good]))
        return first, found


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every whole text.

    Returns id, ``n_words``, ``n_base`` (places of the base phrases), the first
    word of the first and last such place (else null), ``base_labels`` and
    ``labels`` (with those of notices; sorted, comma-joined, empty if none) and
    ``score``: 1 for a phrase, else the share of the best notice's words that
    stand in place. A null text counts as empty; every row gives one row.
    """
    names = [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index()
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                first, found = index.scan(texts)
                n = len(texts)
                count, low, high = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                score, base, labels = np.zeros(n), {}, {}
                for t, rows, begin, share in found:
                    np.maximum.at(score, rows, share)
                    if t.base:
                        count += np.bincount(rows, minlength=n)
                        np.minimum.at(low, rows, begin)
                        np.maximum.at(high, rows, begin)
                    for r in np.unique(rows).tolist():
                        labels.setdefault(r, set()).add(t.label)
                        if t.base:
                            base.setdefault(r, set()).add(t.label)
                joined = lambda of: pa.array([",".join(sorted(of[r])) if r in of else "" for r in range(n)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, n), pa.array(np.diff(first)), pa.array(count), pa.array(low, mask=count == 0),
                     pa.array(high, mask=count == 0), joined(base), joined(labels), pa.array(score)], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(
        scan, f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licences(read_documents(spark, tables_dir, "doc_id", "text"))
