"""Token counts of whole texts, without keeping any token.

A byte-level BPE tokenizer never merges across a single space that stands
between two visible characters, because its splitting pattern starts a new
piece there. Texts are therefore cut at those spaces, each distinct piece is
encoded once, and the lengths are added up. Natural text repeats its words, so
the tokenizer sees a small part of the corpus only.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.storage import bound_batches

# Bytes of pieces in one call of the tokenizer.
CALL_BYTES = 1 << 18
# Remembered pieces per worker, and the longest piece that is remembered.
CACHE_PIECES = 800_000
CACHE_CHARS = 48

_UNSAFE_SPACE = re.compile(r"\s\s|\A\s|\s\Z")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_at_safe_spaces(text: str) -> list[str]:
    """Pieces of ``text``; every piece but the first has lost one leading space."""
    return _SAFE_SPACE.split(text) if _UNSAFE_SPACE.search(text) else text.split(" ")


def byte_balanced(pieces: Iterable[str], limit: int = CALL_BYTES) -> Iterator[list[str]]:
    """Group pieces into lists of about ``limit`` bytes; a longer piece stands alone."""
    group: list[str] = []
    size = 0
    for piece in pieces:
        cost = len(piece) + 16
        if group and size + cost > limit:
            yield group
            group, size = [], 0
        group.append(piece)
        size += cost
    if group:
        yield group


class PieceLengths:
    """Token counts of texts through a cache of piece lengths."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}

    def _encode(self, texts: Iterable[str]) -> Iterator[int]:
        for group in byte_balanced(texts):
            for encoding in self._tokenizer.encode_batch_fast(group, add_special_tokens=False):
                yield len(encoding)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        split = [split_at_safe_spaces(t) for t in texts]
        totals = list(self._encode(pieces[0] for pieces in split))
        new: set[str] = set()
        for pieces in split:
            pieces[0] = ""
            new.update(pieces)
        new -= self._known.keys()
        new.discard("")
        if len(self._known) + len(new) > CACHE_PIECES:
            self._known = {}
            new = {p for pieces in split for p in pieces if p}
        ordered = list(new)
        lengths = dict(zip(ordered, self._encode(" " + p for p in ordered), strict=True))
        long_pieces = [p for p in ordered if len(p) > CACHE_CHARS]
        self._known.update(lengths)
        self._known[""] = 0
        length = self._known.__getitem__
        totals = [t + sum(map(length, pieces)) for t, pieces in zip(totals, split, strict=True)]
        for piece in long_pieces:
            del self._known[piece]
        return totals


def token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` of every row of ``documents``.

    No special tokens are added; their strings inside a text count as the
    tokenizer's file defines. A NULL text counts as empty (0 bytes, 0 tokens).
    Repeated rows and NULL ids give a row each; other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PieceLengths(tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            n_bytes = [len(t) if t.isascii() else len(t.encode()) for t in texts]
            columns = [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(lengths.count(texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
