"""Benchmark passages that occur in documents, also with small edits.

A passage is searched in windows of its own size at every word. The CGK random
walk copies a word sequence into a longer one, at each step moving on or staying
by a random bit of the current word; sequences at a small edit distance end up
at a small Hamming distance. Samples of a few positions of the walk are then
equal for similar sequences with a fixed probability, and enough repetitions
reach the wanted recall. What they propose is verified by exact edit distance.

Windows that lack the passage's words cannot be close to it and are left out
first. A walk stops as soon as the positions sampled so far fit no passage.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import bound_batches

# Edits allowed per word of a passage, and the fewest words that identify one.
EDIT_SHARE = 0.2
LEAST_WORDS = 5
# A word in more than this share of the passages does not tell them apart.
COMMON_SHARE = 0.02
# Passages searched in one pass over the documents.
BLOCK_PASSAGES = 20_000
# A repetition samples positions of the walk within one stretch of the window, so
# it only fails if that stretch is edited. Every stretch is sampled a few times;
# together they find nine in ten passages at the largest distance, and nearly
# all at half of it.
STRETCH = 4
REPETITIONS = 3
SAMPLED = 4
# Share of passages at the largest distance that the repetitions must find, and
# the made-up passages on which it is measured. Short passages need more repetitions.
TARGET_RECALL = 0.95
TRIALS = 200

# Thai to Khmer, kana and Han are written without spaces: every character counts as a word.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_WORDS = re.compile(rf"[^\W{_UNSPACED}]+|(?=\w)[{_UNSPACED}]")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def edit_distance_within(passage: np.ndarray, text: np.ndarray) -> int:
    """The smallest edit distance of ``passage`` to any part of ``text``."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(passage, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(new - columns) + columns
    return int(row.min())


class PassageIndex:
    """Keys of all passages, by size class and repetition."""

    def __init__(self, ids: list[int], texts: list[str]):
        self._vocabulary: dict[str, int] = {}
        self._ids, self._passages = [], []
        for i, text in zip(ids, texts, strict=True):
            words = _WORDS.findall(text.lower())
            if len(words) >= LEAST_WORDS:
                number = self._vocabulary.setdefault
                self._ids.append(i)
                self._passages.append(np.array([number(w, len(self._vocabulary) + 1) for w in words], np.int64))
        classes: dict[int, list[int]] = defaultdict(list)
        for n, passage in enumerate(self._passages):
            classes[int(math.log(len(passage)) / math.log(1.15))].append(n)
        rng = np.random.default_rng(3)
        # Words of several passages are too common to tell windows apart.
        spread = np.bincount(np.concatenate([np.unique(p) for p in self._passages] or [np.zeros(0, np.int64)]), minlength=len(self._vocabulary) + 1)
        rare = spread <= max(1, COMMON_SHARE * len(self._passages))
        self._classes = []
        for members in classes.values():
            shortest = min(len(self._passages[n]) for n in members)
            padded = np.zeros((len(members), shortest), np.int64)
            for row, n in zip(padded, members, strict=True):
                row[:] = self._passages[n][:shortest]
            repetitions = []
            for offset, salts, sampled in self._samples(shortest, rng):
                _, keys = self._walk(padded[:, offset : offset + 2 * STRETCH], salts, sampled, None)
                opens = np.zeros(len(self._vocabulary) + 1, bool)
                opens[padded[:, offset]] = True
                by_key = defaultdict(list)
                for n, key in zip(members, keys[-1].tolist(), strict=True):
                    by_key[key].append(n)
                repetitions.append((offset, salts, sampled, opens, [np.unique(k) for k in keys], dict(by_key)))
            telling = np.zeros(len(self._vocabulary) + 1, bool)
            telling[padded[rare[padded]]] = True
            # Every edit takes away one telling word at most.
            needed = int(rare[padded].sum(axis=1).min()) - int(EDIT_SHARE * shortest)
            if needed < 1:
                telling[padded] = True
                needed = shortest - int(EDIT_SHARE * shortest)
            self._classes.append((shortest, members, telling, needed, repetitions))

    @classmethod
    def _samples(cls, size: int, rng: np.random.Generator) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Offset, walk and sampled steps of as many repetitions as passages of ``size`` words need."""

        def sample(offset: int) -> tuple[int, np.ndarray, np.ndarray]:
            salts = rng.integers(1, 2**63, 2 * STRETCH, dtype=np.uint64) | np.uint64(1)
            steps = np.sort(rng.choice(np.arange(1, 2 * STRETCH), SAMPLED - 1, replace=False))
            return offset, salts, np.concatenate([[0], steps])

        samples = [sample(offset) for offset in range(0, size - STRETCH + 1, STRETCH // 2) for _ in range(REPETITIONS)]
        passages, windows = cls._edited(size)
        missed = np.ones(TRIALS, bool)
        tried = 0
        while True:
            for offset, salts, sampled in samples[tried:]:
                key = cls._walk(passages[:, offset : offset + 2 * STRETCH], salts, sampled, None)[1][-1]
                met = cls._walk(windows[:, offset : offset + 2 * STRETCH], salts, sampled, None)[1][-1]
                missed &= (met.reshape(TRIALS, -1) != key[:, None]).all(axis=1)
            if missed.mean() <= 1 - TARGET_RECALL:
                return samples
            tried = len(samples)
            samples += [sample(offset) for offset in range(size - 1)]

    @staticmethod
    def _edited(size: int) -> tuple[np.ndarray, np.ndarray]:
        """Made-up passages, and the windows around copies at the largest distance."""
        rng = np.random.default_rng(size)
        edits = int(EDIT_SHARE * size)
        passages = rng.integers(1, 2**40, (TRIALS, size))
        windows = []
        for passage in passages:
            words = passage.tolist()
            for _ in range(edits):
                at, kind = int(rng.integers(len(words))), int(rng.integers(3))
                words[at : at + (kind != 0)] = [] if kind == 1 else [int(rng.integers(1, 2**40))]
            around = np.concatenate([rng.integers(1, 2**40, edits), words, rng.integers(1, 2**40, size + 2 * STRETCH)])
            windows += [around[start : start + size + 2 * STRETCH] for start in range(2 * edits + 1)]
        return passages, np.array(windows)

    @staticmethod
    def _walk(rows: np.ndarray, salts: np.ndarray, sampled: np.ndarray, fitting: list[np.ndarray] | None):
        """Walk over ``rows``; returns the rows left and their keys after each sample."""
        alive = np.arange(len(rows))
        at = np.zeros(len(rows), np.int64)
        key = np.zeros(len(rows), np.uint64)
        keys = []
        width = rows.shape[1]
        for step in range(int(sampled[-1]) + 1):
            word = np.where(at < width, rows[alive, np.minimum(at, width - 1)], 0).astype(np.uint64)
            if step in sampled:
                key = (key ^ (word + np.uint64(1))) * _STEP
                key ^= key >> np.uint64(29)
                if fitting is not None:
                    known = np.isin(key, fitting[len(keys)])
                    alive, at, key, word = alive[known], at[known], key[known], word[known]
                keys.append(key)
            at += (((word + np.uint64(1)) * salts[step]) >> np.uint64(63)).astype(np.int64)
        return alive, keys

    def _proposals(self, words: np.ndarray, borders: np.ndarray) -> set[tuple[int, int]]:
        """(passage, start) pairs whose keys meet in some repetition."""
        found: set[tuple[int, int]] = set()
        for shortest, members, telling, needed, repetitions in self._classes:
            edits = int(EDIT_SHARE * shortest)
            told = np.concatenate([[0], np.cumsum(telling[words])])
            reach = np.minimum(np.arange(len(words)) + shortest + edits, len(words))
            starts = np.flatnonzero(told[reach] - told[:-1] >= needed)
            # A window must not run into the next document by more than the edits.
            room = borders[np.searchsorted(borders, starts, side="right")] - starts
            starts = starts[room >= shortest - edits]
            if not len(starts):
                continue
            padded = np.concatenate([words, np.zeros(shortest + 2 * STRETCH, np.int64)])
            stretches = np.lib.stride_tricks.sliding_window_view(padded, 2 * STRETCH)
            for offset, salts, sampled, opens, fitting, by_key in repetitions:
                open_starts = starts[opens[padded[starts + offset]]]
                alive, reached = self._walk(stretches[open_starts + offset], salts, sampled, fitting)
                for row, key in zip(alive.tolist(), reached[-1].tolist(), strict=True):
                    found.update((n, int(open_starts[row])) for n in by_key[key])
        return found

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """(text number, passage id, edit distance, words of the passage) of every leak."""
        number = self._vocabulary.get
        parts = [np.array(list(map(number, _WORDS.findall((t or "").lower()), repeat(0))), np.int64) for t in texts]
        borders = np.cumsum([0, *map(len, parts)])
        words = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        best: dict[tuple[int, int], int] = {}
        tried: set[tuple[int, int]] = set()
        present = np.zeros(len(self._vocabulary) + 1, bool)
        for n, start in sorted(self._proposals(words, borders)):
            passage = self._passages[n]
            edits = int(EDIT_SHARE * len(passage))
            text = int(np.searchsorted(borders, start, side="right")) - 1
            # Neighbouring starts see the same stretch of text.
            if best.get((text, n)) == 0 or (n, start // (edits + 1)) in tried:
                continue
            tried.add((n, start // (edits + 1)))
            first = max(int(borders[text]), start - 2 * edits - 1)
            last = min(int(borders[text + 1]), start + len(passage) + 2 * edits + 1)
            # Every edit takes away one word at most.
            present[words[first:last]] = True
            shared = int(present[passage].sum())
            present[words[first:last]] = False
            if shared < len(passage) - edits:
                continue
            distance = edit_distance_within(passage, words[first:last])
            if distance <= edits:
                best[text, n] = min(distance, best.get((text, n), distance))
        return [(text, self._ids[n], d, len(self._passages[n])) for (text, n), d in best.items()]


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``item_words`` of every passage found in a document.

    A passage of ``benchmark`` (``item_id``, ``text``) is found when its words
    stand in the document with at most ``EDIT_SHARE`` edits per word; case and
    punctuation do not count. Passages under ``LEAST_WORDS`` words or NULL, and
    documents without text, match nothing. A repeated row or NULL id gives its
    own rows. Passages are searched in blocks of bounded size, each against all
    documents.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = items.count() // BLOCK_PASSAGES + 1
    schema = f"doc_id {id_type}, item_id long, edits int, item_words int"

    def search(index: PassageIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = index.search(batch.column(1).to_pylist())
                if found:
                    text, item, edits, words = zip(*found, strict=True)
                    columns = [batch.column(0).take(pa.array(text)), pa.array(item, pa.int64()), pa.array(edits, pa.int32()), pa.array(words, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "item_words"])

        return run

    parts = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        parts.append(rows.mapInArrow(search(PassageIndex(part["item_id"].to_pylist(), part["text"].to_pylist())), schema))
    return reduce(DataFrame.unionByName, parts)
