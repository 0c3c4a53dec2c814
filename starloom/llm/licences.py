"""Licence notices in documents, found line by line and across wrapped lines.

A logistic regression over word n-grams tells licence families, other licence
wording (``unknown``) and ordinary text apart. It is trained on the notices
below with words dropped and names and years put in, on general wording about
rights, and on ordinary paragraphs of the corpus. Its probabilities are
calibrated on notices kept aside, and a family counts only if the paragraph
also shares enough words with one of the family's templates.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.samples import bounded_sample
from starloom.llm.storage import bound_batches

# Customary notices of common licence families.
TEMPLATES = {
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
        "You may not use this file except in compliance with the Apache License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it under the terms of the GNU General Public License",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "mpl-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial License."],
}
UNKNOWN, NONE = "unknown", "none"
# Names that are a notice when they stand alone or end a copyright line. Case
# counts: "mit" is also a common word.
_VERSION = r"(?:[ -]?[vV]?\d+(?:\.\d+)*)?"
NAMES = {
    "mit": r"MIT",
    "apache-2.0": r"(?:Apache|ASL)(?: License,?)?[ -](?:[vV]ersion )?[vV]?2(?:\.0)?",
    "gpl": rf"(?:GNU )?GPL{_VERSION}(?:\+|-only|-or-later)?",
    "bsd": r"(?:[0234]-[Cc]lause )?BSD(?:[ -][0234](?:-[Cc]lause)?)?",
    "mpl-2.0": r"MPL[ -]?[vV]?2(?:\.0)?",
    "cc-by": rf"CC[ -]BY{_VERSION}",
    "cc-by-sa": rf"CC[ -]BY-SA{_VERSION}",
    "cc-by-nc": rf"CC[ -]BY-NC{_VERSION}",
    UNKNOWN: rf"(?:GNU )?[AL]GPL{_VERSION}(?:\+|-only|-or-later)?|CC[ -]BY-(?:ND|NC-SA|NC-ND){_VERSION}|CC0{_VERSION}",
}
OTHER_WORDING = [
    "All rights reserved.", "Copyright by the author, all rights reserved.", "Distributed under a proprietary license.",
    "Use of this text requires a license from the publisher.", "See the license file for the terms of use.",
    "Licensed to subscribers only.", "Reproduction without permission is prohibited.", "Released under the terms of our own license.",
]
# Ordinary paragraphs that the classifier is trained on, at most.
TRAINING_DOCUMENTS = 300
VARIANTS = 30
CONFIRMED = 0.6
# Words of adjacent lines that are judged together: twice the longest template.
WRAPPED_WORDS = 40

_WORDS = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_NAME = r"(?:[Tt]he )?(?:" + "|".join(f"({name})" for name in NAMES.values()) + r")(?: [Ll]icen[cs]e)?"
_NAMED, _NAMED_LAST = re.compile(_NAME), re.compile(rf"(?:.*\W)?{_NAME}", re.DOTALL)
_OWNED = re.compile(r"\W*?(?:©|\([cC]\)|[Cc]opyright|COPYRIGHT|[Ll]icen[cs]e:)")
_WORD_CHARACTER = re.compile(r"\w")
# Characters at the end of a copyright line that are searched for a name.
NAME_REACH = 120
# Short words that tell a licence in a longer line.
_TELLING = {"gpl", "lgpl", "agpl", "cc by", "cc by-sa", "cc by-nc", "gnu gpl", "gnu lgpl"}
_FILLER = ["2019", "2024", "contributors", "project", "authors", "file", "text", "work", "the", "please", "note"]


def _words(paragraph: str) -> list[str]:
    return _WORDS.findall(paragraph.lower())


def _short_notice(paragraph: str) -> str | None:
    """The family whose name is the whole paragraph, or ends a copyright line; in linear time."""
    first = _WORD_CHARACTER.search(paragraph)
    if not first:
        return None
    end = len(paragraph) - _WORD_CHARACTER.search(paragraph[::-1]).start()
    named = _NAMED.fullmatch(paragraph, first.start(), end)
    if not named and _OWNED.match(paragraph):
        named = _NAMED_LAST.fullmatch(paragraph, max(first.start(), end - NAME_REACH), end)
    return list(NAMES)[named.lastindex - 1] if named else None


def _grams(words: list[str]) -> set[str]:
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))}


class LicenceModel:
    """Sparse weights per n-gram and class, a temperature, and the templates."""

    def __init__(self, ordinary: list[str], seed: int = 2):
        rng = np.random.default_rng(seed)
        self.classes = [NONE, UNKNOWN, *TEMPLATES]
        self._templates = {family: [set(_words(t)) for t in texts] for family, texts in TEMPLATES.items()}
        examples = [(0, _words(p)) for p in ordinary] + [(0, [])]
        for number, texts in enumerate([OTHER_WORDING, *TEMPLATES.values()], 1):
            for text in texts:
                for _ in range(VARIANTS):
                    words = [w for w in _words(text) if rng.random() > 0.08]
                    for extra in rng.choice(_FILLER, rng.integers(0, 3)):
                        words.insert(int(rng.choice([0, len(words)])), str(extra))
                    examples.append((number, words))
        grams: dict[str, int] = {}
        for number, words in examples:
            if number:
                for gram in _grams(words):
                    grams.setdefault(gram, len(grams))
        self._grams = grams
        x = np.zeros((len(examples), len(grams) + 1))
        x[:, -1] = 1
        for row, (_, words) in zip(x, examples, strict=True):
            row[[grams[g] for g in _grams(words) if g in grams]] = 1
        y = np.eye(len(self.classes))[[n for n, _ in examples]]
        aside = rng.random(len(x)) < 0.2
        self._weights = np.zeros((x.shape[1], len(self.classes)))
        share = y[~aside].sum(axis=0)
        balance = (y[~aside] @ (1 / np.maximum(share, 1)))[:, None]
        for _ in range(300):
            p = self._softmax(x[~aside] @ self._weights)
            self._weights += 2.0 * (x[~aside].T @ ((y[~aside] - p) * balance) - 1e-4 * self._weights)
        logits = x[aside] @ self._weights
        losses = {t: -np.log((self._softmax(logits / t) * y[aside]).sum(axis=1) + 1e-9).mean() for t in (0.5, 0.7, 1.0, 1.5, 2.0, 3.0)}
        self._temperature = min(losses, key=losses.get)
        # Words without which a paragraph cannot be a notice.
        self._cues = {w for texts in [OTHER_WORDING, *TEMPLATES.values()] for t in texts for w in _words(t) if len(w) > 3} - {
            "this", "work", "file", "text", "with", "from", "without", "person", "that", "only", "source", "under"}

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        e = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """The family, its probability, and the share of its best template's words that occur.

        A licence name that makes up the notice is certain.
        """
        if short := _short_notice(paragraph):
            return short, 1.0, 1.0
        words = _words(paragraph)
        present = set(words)
        if self._cues.isdisjoint(present) and _TELLING.isdisjoint(_grams(words)):
            return NONE, 1.0, 0.0
        rows = [self._grams[g] for g in _grams(words) if g in self._grams]
        p = self._softmax((self._weights[rows].sum(axis=0) + self._weights[-1]) / self._temperature)
        family = self.classes[int(p.argmax())]
        similar = max((len(t & present) / len(t) for t in self._templates.get(family, [])), default=0.0)
        if family in TEMPLATES and similar < CONFIRMED:
            family = UNKNOWN
        return family, float(p.max()), similar

    def notices(self, text: str) -> Iterator[tuple[int, str, float, float, str]]:
        """First line, family, probability, similarity and wording of every notice.

        Adjacent lines are one notice if together they name a family that none
        of them names alone.
        """
        lines = text.split("\n")
        verdicts = [self.classify(line) for line in lines]
        words = [set() if v[0] in TEMPLATES else set(_words(line)) for line, v in zip(lines, verdicts, strict=True)]
        start = 0
        while start < len(lines):
            end, verdict = start + 1, verdicts[start]
            if not self._cues.isdisjoint(words[start]):
                end, verdict = self._wrapped(lines, words, start) or (end, verdict)
            if verdict[0] != NONE:
                yield start, *verdict, "\n".join(lines[start:end])
            start = end

    def _wrapped(self, lines: list[str], words: list[set[str]], start: int) -> tuple[int, tuple[str, float, float]] | None:
        """The end and verdict of the notice that is wrapped from line ``start`` on."""
        best, present, size, end = None, set(words[start]), len(words[start]), start + 1
        # An empty line, or one that names a family alone, has no words here and ends the notice.
        while end < len(lines) and words[end] and size < WRAPPED_WORDS:
            present |= words[end]
            size += len(words[end])
            end += 1
            if any(len(t & present) >= CONFIRMED * len(t) for ts in self._templates.values() for t in ts):
                verdict = self.classify(" ".join(lines[start:end]))
                if verdict[0] in TEMPLATES and (best is None or verdict[2] > best[1][2]):
                    best = end, verdict
        if best and words[start + 1]:
            # The notice starts at the last line from which it is as similar.
            later = self.classify(" ".join(lines[start + 1 : best[0]]))
            if later[0] == best[1][0] and later[2] >= best[1][2]:
                return None
        return best


def learn(documents: DataFrame) -> LicenceModel:
    """A model trained with ordinary paragraphs from a bounded sample of the corpus."""
    sample = bounded_sample(documents.select("doc_id", "text").where(F.col("text").isNotNull()), TRAINING_DOCUMENTS)
    pieces = sample.select(F.substring("text", 1, 4000).alias("text")).toArrow()["text"].to_pylist()
    by_first = defaultdict(list)
    for text in pieces:
        for paragraph in text.split("\n")[:10]:
            if not re.search(r"licen[sc]e|copyright|rights", paragraph, re.IGNORECASE):
                by_first[paragraph[:20]].append(paragraph)
    return LicenceModel([p[0] for p in by_first.values()][:2000])


def licence_notices(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id``, ``paragraph``, ``licence``, ``probability``, ``similarity`` and ``notice``.

    One row per licence notice; ``paragraph`` is its first line, numbered from
    0. A notice may be wrapped over adjacent lines. ``unknown`` stands for
    licence wording of no known family. NULL and empty
    texts have none. Repeated rows and NULL ids give their own rows; other
    columns are ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                found.extend((row, *notice) for notice in model.notices(text or ""))
            if found:
                row, *values = zip(*found, strict=True)
                types = [pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()]
                columns = [batch.column(0).take(pa.array(row)), *(pa.array(v, t) for v, t in zip(values, types, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "paragraph", "licence", "probability", "similarity", "notice"])

    return rows.mapInArrow(
        scan, f"doc_id {id_type}, paragraph int, licence string, probability double, similarity double, notice string")
