"""Language identification by a small convolutional network over bytes.

Texts are lower-cased, every byte that is not part of a letter becomes a space,
and the bytes are cut into windows of fixed length. Filters of several widths
slide over a window, each keeps its strongest response, and a softmax layer
turns these into language probabilities; a text gets the mean of its windows.
A filter's first layer is a table per position in the filter, so a window is
evaluated by table lookups. The network is trained here with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.samples import bounded_sample_by, held_out
from starloom.llm.storage import bound_batches

# Labelled documents that the network is trained on, about, and the windows taken of each.
TRAINING_DOCUMENTS = 4_000
TRAINING_WINDOWS = 3
# Characters of a training document that are used.
PIECE = 2_000
WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"
# Windows evaluated together.
_CALL = 512

# Letters, and numerals such as ½ that are no digits.
_LETTER_LIKE = re.compile(r"[^\W\d_]")
_LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_SPACES = re.compile(rb"  +")


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER_LIKE.finditer(text))


def windows(text: str) -> np.ndarray:
    """The text's bytes in rows of ``WINDOW``; the last row is filled up with spaces."""
    data = _SPACES.sub(b" ", text.lower().encode().translate(_LETTERS_ONLY))
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """Multi-width byte filters, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def _pool(self, rows: np.ndarray, positions: bool = False):
        pooled, where = [], []
        for table in self.tables:
            width = len(table)
            reach = WINDOW - width + 1
            response = table[0][rows[:, :reach]]
            for k in range(1, width):
                response += table[k][rows[:, k : k + reach]]
            if positions:
                where.append(response.argmax(axis=1))
            pooled.append(response.max(axis=1))
        pooled.append(np.ones((len(rows), 1), np.float32))
        return np.hstack(pooled), where

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        parts = []
        for start in range(0, len(rows), _CALL):
            logits = np.tanh(self._pool(rows[start : start + _CALL])[0]) @ self.out
            e = np.exp(logits - logits.max(axis=1, keepdims=True))
            parts.append(e / e.sum(axis=1, keepdims=True))
        return np.concatenate(parts)

    def train(self, rows: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 64) -> None:
        """Adam on the cross-entropy; gradients reach only the strongest positions."""
        rng = np.random.default_rng(11)
        parameters = [*self.tables, self.out]
        mean = [np.zeros_like(p) for p in parameters]
        square = [np.zeros_like(p) for p in parameters]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(rows), batch)
            x, y = rows[pick], labels[pick]
            pooled, where = self._pool(x, positions=True)
            hidden = np.tanh(pooled)
            logits = hidden @ self.out
            e = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = e / e.sum(axis=1, keepdims=True)
            error[np.arange(batch), y] -= 1
            error /= batch
            back = (error @ self.out.T) * (1 - hidden**2)
            slopes = []
            for i, table in enumerate(self.tables):
                slope = np.zeros_like(table)
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(table)):
                    seen = x[np.arange(batch)[:, None], where[i] + k]
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes.append(hidden.T @ error)
            rate = 0.02 * (1 - 0.9 * step / steps)
            for p, g, m, v in zip(parameters, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and its probability."""
        found = [(UNDETERMINED, 0.0)] * len(texts)
        lettered = [i for i, t in enumerate(texts) if t and has_letter(t)] if self.languages else []
        if lettered:
            cut = [windows(texts[i]) for i in lettered]
            counts = np.array([len(c) for c in cut])
            p = self.probabilities(np.concatenate(cut))
            means = np.add.reduceat(p, np.cumsum(counts) - counts, axis=0) / counts[:, None]
            for i, row in zip(lettered, means, strict=True):
                found[i] = (self.languages[int(row.argmax())], float(min(1.0, row.max())))
        return found


def fit(texts: list[str], languages: list[str]) -> ByteNetwork:
    """A network trained on labelled texts; without texts it knows no language."""
    known = sorted(set(languages))
    network = ByteNetwork(known)
    rng = np.random.default_rng(5)
    rows, labels = [], []
    for text, language in zip(texts, languages, strict=True):
        cut = windows(text)
        for i in rng.permutation(len(cut))[:TRAINING_WINDOWS]:
            rows.append(cut[i])
            labels.append(known.index(language))
    if rows:
        network.train(np.stack(rows), np.array(labels))
    return network


def learn(documents: DataFrame) -> ByteNetwork:
    """A network from a bounded sample of the documents of every language, outside the held-out fold."""
    known = documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    # The sample keeps a bounded piece of each text, from a place that a hash of the text chooses.
    place = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - PIECE + 1)).cast("int") + 1
    rows = bounded_sample_by(known, TRAINING_DOCUMENTS, "lang").select(F.substring("text", place, F.lit(PIECE)).alias("text"), "lang").toArrow()
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify_languages(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row of ``documents``.

    Texts that are NULL or have no letter are ``und`` with score 0. Repeated
    rows and NULL ids give a row each; other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [f for i in range(0, len(texts), 200) for f in network.identify(texts[i : i + 200])]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
