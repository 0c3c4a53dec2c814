"""A language model of words whose memory is as long as the text needs: a probabilistic suffix tree.

The states of the tree are contexts of no, one or two words. All of them are
counted in all training texts. A context becomes a state when the words after it
are spread so differently from those after its own last words that the training
texts gain more than its entries cost. A state's distribution is smoothed with that of
the next shorter context: counts of frequent followers stay, and the weight of
all others goes to the shorter context.

Written in logarithms, the score of a word after the longest fitting state is a
sum of one weight for the word, one for the pair and one for the triple that end
there. A text's score is thus a sum over its words, pairs and triples of weights
in one table, missing ones being 0. Scan tasks hold the most used weights; the
others are joined, and only for texts in which they may occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.storage import bound_batches, materialise
from starloom.llm.text_bytes import text_bytes
from starloom.llm.word_hashes import SPACES, mix, word_hashes

# Followers of a context with an entry of their own, and contexts of two words that may be states.
LEAST_TIMES = 4
LEAST_CONTEXT = 16
# Weight that a state leaves to the shorter context, besides that of its rare followers.
SPARE = 1.0
# Decimal digits of likelihood that every entry of a state must bring.
ENTRY_COST = 1.0
# Positions counted together before they are shuffled.
COUNTED = 1 << 22
# Weights that every scan task holds.
HELD_WEIGHTS = 1 << 20
# A context with more than this share of all words is counted in several tasks.
WIDE_SHARE = 1e-3

_START, _END = np.array([1, 2], np.uint64)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * _PAIR + b)


@F.arrow_udf(T.LongType())
def _pair_key(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(_pair(a.to_numpy(zero_copy_only=False).view(np.uint64), b.to_numpy(zero_copy_only=False).view(np.uint64)).view(np.int64))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, each with an end, the word before each of them, and the texts' borders."""
    words, borders = word_hashes(*text_bytes(texts), SPACES)
    borders = borders + np.arange(len(borders))
    tokens = np.full(borders[-1], _END)
    inside = np.ones(len(tokens), bool)
    inside[borders[1:] - 1] = False
    tokens[inside] = words
    before = np.concatenate([[_START], tokens[:-1]])[: len(tokens)]
    before[borders[:-1]] = _START
    return tokens, before, borders


def _contexts(before: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The key of the two words before each token."""
    earlier = np.concatenate([[_START], before[:-1]])[: len(before)]
    earlier[borders[:-1]] = _START
    return _pair(earlier, before)


class KeyFilter:
    """A Bloom filter of 64-bit keys: three bits in one of ``WORDS`` integers.

    Spark sets the bits, so only the filter, of fixed size, passes the driver. When
    it is full it lets every key pass, which costs time but changes no result.
    """

    WORDS = 1 << 21

    def __init__(self, keys: DataFrame):
        key = F.col("key")
        bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, 6 * i).bitwiseAND(63).cast("int")) for i in range(3)]
        place = F.shiftrightunsigned(key, 65 - self.WORDS.bit_length()).alias("place")
        bits = keys.groupBy(place).agg(F.bit_or(bit[0].bitwiseOR(bit[1]).bitwiseOR(bit[2])).alias("bits")).toArrow()
        self._bits = np.zeros(self.WORDS, np.uint64)
        self._bits[bits["place"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bits = np.zeros(len(keys), np.uint64)
        for i in range(3):
            bits |= np.uint64(1) << ((keys >> np.uint64(6 * i)) & np.uint64(63))
        return self._bits[keys >> np.uint64(65 - self.WORDS.bit_length())] & bits == bits


def _word_counts(documents: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in _with_last(batches):
            if batch is not None:
                words, times = np.unique(_tokens(batch.column(0))[0], return_counts=True)
                waiting.append((words, times))
                held += len(words)
            if waiting and (batch is None or held >= COUNTED):
                words, place = np.unique(np.concatenate([w for w, _ in waiting]), return_inverse=True)
                times = np.bincount(place, np.concatenate([t for _, t in waiting])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])
                waiting, held = [], 0

    return documents.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("total"))


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _followers(documents: DataFrame, wide: np.ndarray, contexts: KeyFilter | None) -> DataFrame:
    """``context``, ``word`` and ``times`` of all words that follow a context often enough.

    Contexts are single words, or with a filter the pairs of words that pass it.
    Rows are dealt by context, so rows of one context lie together and pack
    well; those of ``wide`` contexts are dealt by word, too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in _with_last(batches):
            if batch is not None:
                words, before, borders = _tokens(batch.column(0))
                if contexts is not None:
                    before = _contexts(before, borders)
                    passing = contexts.may_hold(before)
                    words, before = words[passing], before[passing]
                waiting.append((before, words))
                held += len(words)
            if held and (batch is None or held >= COUNTED):
                before, words = (np.concatenate(parts) for parts in zip(*waiting, strict=True))
                waiting, held = [], 0
                keys = _pair(before, words)
                order = np.argsort(keys)
                firsts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
                times = np.diff(firsts, append=len(order))
                before, words = before[order[firsts]], words[order[firsts]]
                order = np.argsort(before)
                before, words, times = before[order], words[order], times[order]
                part = np.where(np.isin(before, wide), words & np.uint64(63), 0).astype(np.int32)
                columns = [pa.array(before.view(np.int64)), pa.array(part), pa.array(words.view(np.int64)), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["context", "part", "word", "times"])

    rows = documents.select("text").mapInArrow(count, "context long, part int, word long, times long")
    counted = rows.repartition("context", "part").groupBy("context", "part", "word").agg(F.sum("times").alias("times"))
    return counted.where(F.col("times") >= LEAST_TIMES).drop("part")


def _wide(contexts: DataFrame, total: int) -> np.ndarray:
    rows = contexts.where(F.col("total") > max(1, WIDE_SHARE * total)).select("context").toArrow()
    return rows["context"].to_numpy().view(np.uint64)


def _states(entries: DataFrame, contexts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The contexts that pass the divergence test, and the weights of their entries.

    ``entries`` have ``context``, ``word``, ``times`` and ``shorter``, the word's
    probability after the shorter context; ``contexts`` the ``total`` of each context.
    """
    seen = entries.groupBy("context").agg(F.sum("times").alias("seen"), F.count("*").alias("entries"))
    known = materialise(seen.join(contexts, "context").withColumn("spare", F.col("total") - F.col("seen") + SPARE))
    weighted = entries.join(known, "context").withColumn("weight", F.log10(1 + F.col("times") / (F.col("spare") * F.col("shorter"))))
    gained = weighted.groupBy("context").agg(F.sum(F.col("times") * F.col("weight")).alias("gained"))
    left = F.log10(F.col("spare") / (F.col("total") + SPARE))
    states = known.join(gained, "context").withColumn("weight", left)
    states = materialise(states.where(F.col("gained") + F.col("total") * left > ENTRY_COST * (1 + F.col("entries"))).drop("gained", "seen", "entries"))
    return states, weighted.join(states.select("context"), "context", "left_semi")


@dataclass
class SuffixModel:
    """The weights of words, pairs and triples, by key, and the size of the training texts."""

    weights: DataFrame
    tokens: int
    vocabulary: int
    start: float


def learn(documents: DataFrame) -> SuffixModel:
    """The model of all texts of ``documents``. NULL texts count as empty, repeated rows every time."""
    bound_batches(documents.sparkSession)
    words = materialise(_word_counts(documents))
    tokens, vocabulary = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    start, end = (int(x) for x in (_START, _END))
    contexts = words.select(F.when(F.col("word") == end, start).otherwise(F.col("word")).alias("context"), "total")
    shorter = (F.col("total") + 1) / (tokens + vocabulary + 1)
    pairs = materialise(
        _followers(documents, _wide(contexts, tokens), None).join(words, "word").select("context", "word", "times", shorter.alias("shorter")))
    states, pair_weights = _states(pairs, contexts)

    last = states.select(F.col("context").alias("last"), F.col("total").alias("last_total"), F.col("spare").alias("last_spare"))
    longer = materialise(pairs.where(F.col("times") >= LEAST_CONTEXT).withColumnsRenamed({"word": "last", "times": "total"})
                         .join(last, "last").select(_pair_key("context", "last").alias("context"), "total", "last", "last_total", "last_spare"))
    triples = _followers(documents, _wide(longer, tokens), KeyFilter(longer.select(F.col("context").alias("key"))))
    after = pairs.select(F.col("context").alias("last"), "word", F.col("times").alias("last_times"), "shorter")
    smoothed = (F.col("last_times") + F.col("last_spare") * F.col("shorter")) / (F.col("last_total") + SPARE)
    triples = materialise(triples.join(longer, "context").join(after, ["last", "word"]).select("context", "word", "times", smoothed.alias("shorter")))
    longer_states, triple_weights = _states(triples, longer.select("context", "total"))

    def weights(rows: DataFrame, key: Column, used: str, weight: Column, total: Column) -> DataFrame:
        return rows.select(key.alias("key"), F.col(used).alias("used"), weight.alias("weight"), total.cast("long").alias("total"))

    none, weight = F.lit(None), F.col("weight")
    parts = [
        weights(words, F.col("word"), "total", F.lit(0.0), F.col("total")),
        *(weights(rows, F.col("context"), "total", weight, none) for rows in (states, longer_states)),
        *(weights(rows, _pair_key("context", "word"), "times", weight, none) for rows in (pair_weights, triple_weights)),
    ]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    opening = states.where(F.col("context") == start).select("weight").first()
    return SuffixModel(materialise(table), tokens, vocabulary, opening[0] if opening else 0.0)


class _HeldWeights:
    """The most used weights of a model, as sorted arrays; ``bound`` is the use from which they are held."""

    def __init__(self, model: SuffixModel):
        uses = model.weights.agg(*(F.count_if(F.col("used") >= 2**i) for i in range(63))).first()
        self.bound = next((2**i for i in range(63) if uses[i] <= HELD_WEIGHTS), 2**62)
        rows = model.weights.where(F.col("used") >= self.bound).toArrow()
        self._keys, place = np.unique(rows["key"].to_numpy().view(np.uint64), return_inverse=True)
        self._weights = np.bincount(place, rows["weight"].to_numpy(), len(self._keys))
        self._totals = np.bincount(place, rows["total"].fill_null(0).to_numpy(), len(self._keys))
        self._filter = KeyFilter(model.weights)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where held weights are, with the weights and word counts, and where others may be."""
        possible = np.flatnonzero(self._filter.may_hold(keys))
        if not len(self._keys):
            return possible[:0], self._weights, self._totals, possible
        place = np.minimum(np.searchsorted(self._keys, keys[possible]), len(self._keys) - 1)
        held = self._keys[place] == keys[possible]
        return possible[held], self._weights[place[held]], self._totals[place[held]], possible[~held]


def score_documents(documents: DataFrame, model: SuffixModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``documents``.

    Scores are decimal logarithms of the text's probability: ``score`` by the
    model, and ``base_score`` by the frequency of its words alone. Texts are
    scored whole, as words between white space with A-Z lower-cased, and an end.
    NULL texts count as empty and have only the end. Repeated rows and NULL ids give
    a row each; other columns are ignored. A model of no texts gives 0.
    """
    bound_batches(documents.sparkSession)
    held = _HeldWeights(model)
    none, start = np.log10(model.tokens + model.vocabulary + 1), model.start
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            words, before, borders = _tokens(batch.column(1))
            rows, n = len(batch.column(0)), np.diff(borders)
            text = np.repeat(np.arange(rows), n)
            sums = np.zeros((3, rows))
            open_keys, open_texts = [], []
            for keys in (words, _pair(before, words), _pair(_contexts(before, borders), words)):
                at, weights, totals, unsure = held.find(keys)
                known = totals > 0
                sums[0] += np.bincount(text[at], known, rows)
                sums[1] += np.bincount(text[at], np.log10(totals + 1), rows)
                sums[2] += np.bincount(text[at], weights, rows)
                open_keys.append(keys[unsure])
                open_texts.append(text[unsure])
            open_texts = np.concatenate(open_texts)
            order = np.argsort(open_texts, kind="stable")
            offsets = np.searchsorted(open_texts[order], np.arange(rows + 1))
            base = sums[1] - n * none
            columns = [
                pa.array(row + np.arange(rows)), batch.column(0), pa.array(n, pa.int64()), pa.array(sums[0].astype(np.int64)),
                pa.array(base), pa.array(base + sums[2] + start),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(open_keys)[order].view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "open"])
            row += rows

    schema = f"row long, doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, open array<long>"
    scored = materialise(documents.select("doc_id", "text").mapInArrow(score, schema))
    rare = model.weights.where(F.col("used") < held.bound).select("key", "weight", "total")
    rest = scored.select("row", F.explode("open").alias("key")).join(rare, "key").groupBy("row").agg(
        F.count("total").alias("known"), F.sum(F.coalesce(F.log10(F.col("total") + 1), F.lit(0.0))).alias("base"), F.sum("weight").alias("weight"))

    def more(column: str, *others: str) -> Column:
        return sum((F.coalesce(F.col(other), F.lit(0)) for other in others), F.col(column)).alias(column)

    return scored.drop("open").join(rest, "row", "left").select(
        "doc_id", "n_tokens", more("n_known", "known"), more("base_score", "base"), more("score", "base", "weight"))
