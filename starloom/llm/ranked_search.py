"""The best documents for each item of a query table, by an integer form of BM25.

Scan tasks turn every document into postings of the items' terms. Search tasks
build posting lists over blocks of documents, with a sparse table that answers
which posting of a stretch has the greatest impact. An item searches intervals
of documents, best first: the summed maxima of its terms bound every document
inside, the document of the greatest impact is scored and splits the interval in
two, and an interval whose bound is under the worst result so far is never
opened. Each task returns its best documents, and the best of all stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import bound_batches, materialise
from starloom.llm.text_bytes import text_bytes
from starloom.llm.word_hashes import PUNCTUATION, word_hashes

# Distinct terms of the items that are searched in one pass over the documents.
BLOCK_TERMS = 1_000_000
# Postings of one block of documents, and of an interval that is scored as a whole.
BLOCK_POSTINGS = 1_000_000
LEAF_POSTINGS = 2_000


class PostingLists:
    """Documents by term with their impacts, and the strongest posting of any stretch of a list."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, vocabulary: int, size: int):
        self._size = size
        keys = terms.astype(np.int64) * size + documents
        order = np.argsort(keys)
        self._keys, self._impacts = keys[order], impacts[order]
        self.borders = np.searchsorted(self._keys, np.arange(vocabulary + 1) * size)
        longest = int(np.diff(self.borders).max(initial=0))
        # Row k has, for every posting, the strongest of the 2^k from it on.
        self._strongest = np.zeros((longest.bit_length() or 1, len(keys)), np.int32)
        self._strongest[0] = np.arange(len(keys))
        for k in range(1, len(self._strongest)):
            half = 1 << (k - 1)
            left, right = self._strongest[k - 1, :-half], self._strongest[k - 1, half:]
            self._strongest[k, :-half] = np.where(self._impacts[left] >= self._impacts[right], left, right)

    def _range_maxima(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        left, right = self._strongest[level, first], self._strongest[level, last - (1 << level)]
        return np.where(self._impacts[left] >= self._impacts[right], left, right)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents with a score of ``floor`` at least, and their scores; ties go to the lower number."""
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        heap: list[tuple] = []
        order = count()

        def push(terms, weights, first, last):
            filled = first < last
            if filled.any():
                terms, weights, first, last = terms[filled], weights[filled], first[filled], last[filled]
                strongest = self._range_maxima(first, last)
                gains = weights * self._impacts[strongest]
                if (bound := int(gains.sum())) >= floor:
                    heappush(heap, (-bound, next(order), terms, weights, first, last, strongest[gains.argmax()]))

        push(terms, weights, self.borders[terms], self.borders[terms + 1])
        while heap and -heap[0][0] >= floor:
            _, _, terms, weights, first, last, strongest = heappop(heap)
            lengths = last - first
            if lengths.sum() <= LEAF_POSTINGS:
                postings = np.repeat(last - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
                new, place = np.unique(self._keys[postings] % self._size, return_inverse=True)
                gained = np.zeros(len(new), np.int64)
                np.add.at(gained, place, np.repeat(weights, lengths) * self._impacts[postings])
            else:
                split = self._keys[strongest] % self._size
                places = np.searchsorted(self._keys, terms * self._size + split)
                held = self._keys[np.minimum(places, len(self._keys) - 1)] == terms * self._size + split
                new, gained = np.array([split]), np.array([(weights * self._impacts[places * held])[held].sum()])
                push(terms, weights, first, places)
                push(terms, weights, places + held, last)
            good = gained >= floor
            if good.any():
                found, scores = np.concatenate([found, new[good]]), np.concatenate([scores, gained[good]])
                best = np.lexsort([found, -scores])[:top]
                found, scores = found[best], scores[best]
                if len(found) == top:
                    floor = max(floor, int(scores[-1]))
        return found, scores


def _item_terms(items: DataFrame) -> DataFrame:
    """``item``, and the ``term`` hashes of every item with their ``times``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, borders = word_hashes(*text_bytes(batch.column(1)), PUNCTUATION)
            for i, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
                terms, times = np.unique(words[a:b].view(np.int64), return_counts=True)
                columns = [batch.column(0).take(pa.array(np.full(len(terms), i))), pa.array(terms), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["item", "term", "times"])

    return items.mapInArrow(scan, "item long, term long, times long")


def _postings(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and the places in ``vocabulary`` and the times of those it holds."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        possible = np.zeros(1 << 20, bool)
        possible[vocabulary.view(np.uint64) >> np.uint64(44)] = True
        for batch in batches:
            words, borders = word_hashes(*text_bytes(batch.column(1)), PUNCTUATION)
            held = np.flatnonzero(possible[words >> np.uint64(44)])
            words = words[held].view(np.int64)
            term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[term] == words
            document = np.searchsorted(borders, held[known], side="right") - 1
            pairs, times = np.unique(document * len(vocabulary) + term[known], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(len(batch.column(0)) + 1) * len(vocabulary)), pa.int32())
            columns = [
                batch.column(0), pa.array(np.diff(borders), pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(pairs % len(vocabulary), pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return documents.mapInArrow(scan, f"doc_id {id_type}, n long, terms array<int>, times array<int>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of bounded size, ordered by ``doc_id`` with NULL last."""
    waiting, postings = [], 0
    for batch in batches:
        waiting.append(batch)
        postings += len(batch.column(2).flatten())
        if postings >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(waiting).sort_by("doc_id").combine_chunks()
            waiting, postings = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting).sort_by("doc_id").combine_chunks()


def _search(postings: DataFrame, items: list[tuple], vocabulary: int, total: int, length: int, top: int) -> DataFrame:
    id_type = postings.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in items]
        arrow_type = pa.int64()
        for block in _blocks(batches):
            ids, arrow_type = block["doc_id"].combine_chunks(), block["doc_id"].type
            terms, times = (block[c].combine_chunks() for c in ("terms", "times"))
            held = np.diff(terms.offsets.to_numpy())
            tf = times.flatten().to_numpy().astype(np.int64)
            norm = 100 - 25 + 25 * block["n"].to_numpy() * total // max(length, 1)
            impacts = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(norm, held))
            lists = PostingLists(terms.flatten().to_numpy(), np.repeat(np.arange(len(ids)), held), impacts, vocabulary, len(ids))
            for results, (_, item_terms, weights) in zip(best, items, strict=True):
                floor = -results[-1][0] if len(results) == top else 1
                found, scores = lists.search(item_terms, weights, top, floor)
                new = ids.take(pa.array(found)).to_pylist()
                results += [(-score, i is None, i) for score, i in zip(scores.tolist(), new, strict=True)]
                results.sort(key=lambda r: r[:2] if r[1] else r)
                del results[top:]
        rows = [(item, i, -score) for results, (item, *_) in zip(best, items, strict=True) for score, _, i in results]
        if rows:
            item, ids, scores = zip(*rows, strict=True)
            columns = [pa.array(item, pa.int64()), pa.array(ids, arrow_type), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return postings.mapInArrow(search, f"item long, doc_id {id_type}, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each row of ``items``.

    Terms are runs of ASCII letters and digits and of other characters beyond
    ASCII, in whole texts of any length; only A-Z is lower-cased. Documents with
    score 0 are left out, so items or documents without text, NULL or empty, and
    empty tables give no rows. Equal scores rank by ascending ``doc_id``, NULL
    last. Every repeated document row ranks for itself; equal rows of ``items`` count once.
    Other columns are ignored. Items are searched in blocks with a bounded number of terms.
    """
    bound_batches(documents.sparkSession)
    numbered = materialise(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()))
    terms = materialise(_item_terms(numbered.select("item", "text")))
    blocks = terms.count() // BLOCK_TERMS + 1
    found = []
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "term").toArrow()
        vocabulary = np.unique(part["term"].to_numpy())
        if not len(vocabulary):
            continue
        postings = materialise(_postings(documents.select("doc_id", "text"), vocabulary))
        total, length = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for place, holding in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[place] = holding
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)
        number = part["item"].to_numpy()
        firsts = np.flatnonzero(np.diff(number, prepend=-1))
        place = np.searchsorted(vocabulary, part["term"].to_numpy())
        weighted = weights[place] * part["times"].to_numpy()
        queries = [
            (int(number[a]), place[a:b], weighted[a:b])
            for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(number)], strict=True)
        ]
        found.append(_search(postings, queries, len(vocabulary), total, length or 0, top))
    if not found:
        found = [documents.select(F.lit(0).cast("long").alias("item"), "doc_id", F.lit(0).cast("long").alias("score")).limit(0)]
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).join(numbered, "item").select("item_id", "rank", "doc_id", "score")
