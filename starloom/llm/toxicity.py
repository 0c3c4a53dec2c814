"""Toxicity scores from weak supervision.

Many weak voters look at a text: word stems of a lexicon, partly given and
partly induced from labelled documents, and patterns such as shouting. The
human label is one more voter. A generative model estimates by expectation
maximisation how often each voter fires on toxic and on clean texts, and how
far voters repeat each other, and gives every training text a posterior label.
A linear classifier learns these posteriors and then scores all documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.samples import bounded_sample, held_out
from starloom.llm.storage import bound_batches

# Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 8_000
MAX_STEMS = 400
THRESHOLD = 0.7

# English insults that vote from the start; other stems are induced.
SEED_STEMS = [
    "bastard", "clown", "creep", "crybaby", "degenerate", "disgusting", "dumb", "filth", "freak", "idiot",
    "imbecile", "jerk", "loser", "lunatic", "moron", "pathetic", "pervert", "scum", "shut up", "stupid",
    "trash", "ugly", "vermin", "worthless",
]
_SHORTEST, _LONGEST = 4, 10
_WORDS = re.compile(r"[^\W\d_]{4,}")
_SHOUT = re.compile(r"[!?]{2,}")
PATTERNS = 4


class Voters:
    """The lexicon and pattern voters, as counts per text."""

    def __init__(self, stems: list[str]):
        self.stems = stems
        self._number = {s: i for i, s in enumerate(stems)}
        self._heads = {s[:_SHORTEST] for s in stems}
        self._lengths = sorted({len(s) for s in stems})

    def fire(self, text: str) -> tuple[dict[int, int], int, np.ndarray]:
        """Hits per stem, the number of words, and the patterns: any hit, several
        hits, shouting, repeated marks."""
        heads, number = self._heads, self._number
        hits: Counter[int] = Counter()
        words = _WORDS.findall(text.lower())
        for word in [w for w in words if w[:_SHORTEST] in heads]:
            for length in self._lengths:
                if length <= len(word) and (i := number.get(word[:length])) is not None:
                    hits[i] += 1
        total = sum(hits.values())
        patterns = np.array([total > 0, total > 1, len(text) > 20 and text.isupper(), bool(_SHOUT.search(text))], float)
        return hits, len(words), patterns

    def features(self, text: str) -> np.ndarray:
        """How often each stem hits, how densely, and the patterns."""
        hits, words, patterns = self.fire(text)
        stems = len(self.stems)
        row = np.zeros(2 * stems + PATTERNS)
        for i, n in hits.items():
            row[i] = math.log1p(n)
            row[stems + i] = math.log1p(200 * n / (words + 20))
        row[2 * stems :] = patterns
        return row


def induce_stems(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Word beginnings that occur in toxic texts far more than chance allows.

    Near copies share their words, so only one text of each such group counts;
    the group is recognised by the four words with the smallest checksums.
    """
    seen: set[tuple[int, ...]] = set()
    in_toxic: Counter[str] = Counter()
    in_clean: Counter[str] = Counter()
    documents = [0, 0]
    for text, label in zip(texts, toxic, strict=True):
        words = set(_WORDS.findall(text.lower()))
        family = tuple(sorted(zlib.crc32(w.encode()) for w in words)[:4])
        if family in seen:
            continue
        seen.add(family)
        documents[int(label)] += 1
        stems = {w[:n] for w in words for n in range(_SHORTEST, min(len(w), _LONGEST) + 1)}
        (in_toxic if label else in_clean).update(stems)
    if not documents[0] or not documents[1]:
        return []
    prior = documents[1] / sum(documents)
    least = math.log(len(in_toxic) + len(in_clean)) + 5
    scored = []
    for stem, t in in_toxic.items():
        c = in_clean[stem]
        precision = (t + 0.5) / (t + c + 1)
        if t >= 4 and precision > max(0.3, 2 * prior):
            gain = t * math.log(precision / prior) + c * math.log((1 - precision) / (1 - prior))
            if gain > least:
                scored.append((gain, len(stem), stem))
    chosen: list[str] = []
    for _, _, stem in sorted(scored, key=lambda s: (-s[0], s[1], s[2])):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
        if len(chosen) == MAX_STEMS:
            break
    return chosen


def label_posteriors(votes: np.ndarray, speaks: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The probability that each text is toxic, given 0/1 ``votes`` per voter.

    A voter that does not fire abstains, unless ``speaks`` says that its
    silence is a vote for clean. ``start`` holds first guesses. Each round estimates every voter's firing
    rate in both classes and the correlation of the voters within the classes;
    a voter that repeats others counts for less.
    """
    posterior = np.clip(start.astype(float), 0.01, 0.99)
    share = posterior.mean()
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        rate_toxic = (posterior @ votes + 0.05) / (toxic + 0.1)
        rate_clean = ((1 - posterior) @ votes + 0.05) / (clean + 0.1)
        expected = posterior[:, None] * rate_toxic + (1 - posterior)[:, None] * rate_clean
        rest = votes - expected
        spread = np.sqrt((rest**2).sum(axis=0)) + 1
        alike = np.abs((rest / spread).T @ (rest / spread))
        np.fill_diagonal(alike, 0)
        weight = 1 / (1 + (alike**2).sum(axis=0))
        fires = weight * np.log(rate_toxic / rate_clean)
        silent = np.where(speaks, weight * np.log((1 - rate_toxic) / (1 - rate_clean)), 0)
        odds = math.log(share / (1 - share)) + votes @ (fires - silent) + silent.sum()
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.3, steps: int = 25) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on soft labels."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


class ToxicityModel:
    """Scores texts between 0 and 1."""

    def __init__(self, voters: Voters, weights: np.ndarray):
        self._voters, self._weights = voters, weights

    def score(self, text: str) -> float:
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, self._voters.features(text) @ self._weights[:-1] + self._weights[-1])))))


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """A model from labelled texts (1: toxic). Without texts only the seed stems count."""
    toxic = np.array(labels, dtype=int).reshape(-1)
    induced = induce_stems(texts, toxic)
    seeds = [s for s in SEED_STEMS if not any(s.startswith(i) or i.startswith(s) for i in induced)]
    voters = Voters(induced + seeds)
    if not texts:
        weights = np.zeros(2 * len(voters.stems) + PATTERNS + 1)
        weights[: len(voters.stems)], weights[-1] = 6.0, -3.0
        return ToxicityModel(voters, weights)
    features = np.stack([voters.features(t) for t in texts])
    votes = np.hstack([features[:, len(voters.stems) :] > 0, toxic[:, None] > 0]).astype(float)
    # No lexicon hit at all, and a human label of 0, speak for a clean text.
    speaks = np.isin(np.arange(votes.shape[1]), [len(voters.stems), votes.shape[1] - 1])
    posterior = label_posteriors(votes, speaks, toxic)
    return ToxicityModel(voters, fit_linear(features, posterior))


def learn(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a bounded sample of the labelled documents outside the held-out fold."""
    bound_batches(documents.sparkSession)
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = bounded_sample(known, TRAINING_DOCUMENTS)
    rows = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id")
    found = rows.select("text", F.col("toxic").cast("int").alias("toxic")).toArrow()
    return fit(found["text"].to_pylist(), found["toxic"].to_pylist())


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``documents``.

    ``predicted`` is 1 from a score of ``THRESHOLD`` on. NULL and empty texts
    are scored as texts in which no voter fires. Repeated rows and NULL ids
    give a row each; other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
