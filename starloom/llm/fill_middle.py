"""Fill-in-the-middle training texts: a text cut in three, its middle moved to the end.

A cut text is written as ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, or with
prefix and suffix in the other order. All texts of a batch move at once: each
part of a text has one displacement, a difference array over the batch's bytes
holds where it changes, and its running sum says where every byte goes. Writing
the bytes there makes the outputs; reading them from there restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import bound_batches
from starloom.llm.text_bytes import text_bytes, texts_of

FORMS = ["plain", "psm", "spm"]
PLAIN, PSM, SPM = range(3)
MARKER = 3  # bytes of <P>, <S> and <M>
# Bytes whose displacement is held at once, so a very long text needs no more memory.
WINDOW = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _targets(starts: np.ndarray, lengths: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Windows of the bytes of consecutive parts, and the place each byte is displaced to."""
    filled = lengths > 0
    starts, shifts = starts[filled], shifts[filled]
    steps = np.diff(shifts, prepend=0)
    for first in range(0, size, WINDOW):
        last = min(first + WINDOW, size)
        a, b = np.searchsorted(starts, [first, last])
        moved = np.ones(last - first, np.int64)
        moved[0] = first + (shifts[a - 1] if a else 0)
        moved[starts[a:b] - first] += steps[a:b]
        yield slice(first, last), np.cumsum(moved, out=moved)


def _displacements(forms: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of prefix, middle and suffix in each output, and where each output starts.

    ``lengths`` has one row of three part lengths per text; a plain text is all prefix.
    """
    prefix, middle, suffix = lengths.T
    places = np.zeros_like(lengths)
    cut, swapped = forms != PLAIN, forms == SPM
    places[:, 0] = np.where(swapped, 2 * MARKER + suffix, np.where(cut, MARKER, 0))
    places[:, 1] = 3 * MARKER + prefix + suffix
    places[:, 2] = np.where(swapped, MARKER, 2 * MARKER + prefix)
    return places, np.concatenate([[0], np.cumsum(lengths.sum(axis=1) + 3 * MARKER * cut)])


def _markers(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all markers, and the number of the text of each."""
    at = np.flatnonzero(data[: max(0, len(data) - 2)] == ord("<"))
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], np.frombuffer(b"PSM", np.uint8))]
    text = np.searchsorted(borders, at, side="right") - 1
    inside = at + MARKER <= borders[text + 1]
    return at[inside], text[inside]


def _units(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of all words, each with the white space before it, and the number of units up to each border."""
    space = _IS_SPACE[data]
    closing = np.append(~space[:-1] & space[1:], True)[: len(data)]
    # White space at the end of a text is a unit of its own.
    closing[borders[1:][np.diff(borders) > 0] - 1] = True
    ends = np.flatnonzero(closing) + 1
    return ends, np.searchsorted(ends, borders, side="right")


def cut_texts(data: np.ndarray, borders: np.ndarray, draws: np.ndarray, rate: int, swapped: int):
    """Number of units, form, part lengths and output bytes with borders of a batch of texts.

    ``draws`` has four random numbers per text: two for the cuts, one against
    ``rate`` and one against ``swapped``, both per cent.
    """
    ends, before = _units(data, borders)
    n = np.diff(before)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    forms = np.where(draws[:, 3] % 100 < swapped, SPM, PSM)
    forms[(draws[:, 2] % 100 >= rate) | (n == 0)] = PLAIN
    forms[_markers(data, borders)[1]] = PLAIN
    cuts[forms == PLAIN] = n[forms == PLAIN, None]
    # The unit before a cut ends at it; a cut before all units is the start of the text.
    ends = np.append(ends, 0)
    places = np.where(cuts > 0, ends[before[:-1, None] + cuts - 1], borders[:-1, None])
    starts = np.column_stack([borders[:-1], places])
    lengths = np.column_stack([starts[:, 1:], borders[1:]]) - starts

    within, outputs = _displacements(forms, lengths)
    out = np.empty(outputs[-1], np.uint8)
    shifts = within + outputs[:-1, None] - starts
    for window, target in _targets(starts.ravel(), lengths.ravel(), shifts.ravel(), len(data)):
        out[target] = data[window]
    cut = forms != PLAIN
    for marker, part in ((b"<P>", 0), (b"<M>", 1), (b"<S>", 2)):
        at = (outputs[:-1] + within[:, part])[cut] - MARKER
        out[at[:, None] + np.arange(MARKER)] = np.frombuffer(marker, np.uint8)
    return n, forms, starts, lengths, out, outputs


def restore_texts(out: np.ndarray, outputs: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and borders of the texts that ``cut_texts`` wrote as ``out`` in ``forms``."""
    lengths = np.zeros((len(forms), 3), np.int64)
    plain = forms == PLAIN
    lengths[plain, 0] = np.diff(outputs)[plain]
    at, text = _markers(out, outputs)
    at = at[~plain[text]].reshape(-1, 3)
    parts = np.column_stack([at[:, 1:], outputs[1:][~plain]]) - at - MARKER
    # The middle is written last; prefix and suffix come in the order of the form.
    lengths[~plain] = np.where((forms[~plain] == PSM)[:, None], parts[:, [0, 2, 1]], parts[:, [1, 2, 0]])
    within, _ = _displacements(forms, lengths)
    borders = np.concatenate([[0], np.cumsum(lengths.sum(axis=1))])
    starts = borders[:-1, None] + np.cumsum(lengths, axis=1) - lengths
    shifts = within + outputs[:-1, None] - starts
    data = np.empty(borders[-1], np.uint8)
    for window, source in _targets(starts.ravel(), lengths.ravel(), shifts.ravel(), len(data)):
        data[window] = out[source]
    return data, borders


def _characters(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The code points in each of the consecutive parts of the bytes."""
    if not len(data):
        return np.zeros(starts.shape, np.int64)
    first = np.append((data & 0xC0) != 0x80, False)
    counts = np.add.reduceat(first, starts.ravel(), dtype=np.int64).reshape(starts.shape)
    return np.where(lengths > 0, counts, 0)


def _draws(seed: int) -> list[Column]:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: int = 50, swapped: int = 80, restore: bool = False) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row of ``documents``.

    A text is cut at two of its ``n`` units: words with the white space before
    them, and white space at its end. ``seed`` and ``doc_id`` decide where, so
    rows with the same text and id are cut alike. ``rate`` per cent of the texts are
    cut, and ``swapped`` per cent of those have form ``spm``, suffix first; the
    others ``psm``. Empty and NULL texts, and texts that hold a marker already,
    stay ``plain``, and their part lengths are NULL. A NULL id draws like an
    empty one. Very long texts are cut as a whole. With ``restore``, the column
    ``restored`` holds the text rebuilt from output and form. Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", "text", *_draws(seed))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", *(["restored"] if restore else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = text_bytes(batch.column(1))
            draws = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2, 6)])
            n, forms, starts, lengths, out, outputs = cut_texts(data, borders, draws, rate, swapped)
            characters = _characters(data, starts, lengths)[:, :2]
            columns = [
                batch.column(0), pa.array(n, pa.int64()), pa.DictionaryArray.from_arrays(forms, FORMS).dictionary_decode(),
                *(pa.array(c, pa.int64(), mask=forms == PLAIN) for c in characters.T), texts_of(out, outputs),
            ]
            if restore:
                columns.append(texts_of(*restore_texts(out, outputs, forms)))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(cut, schema + (", restored string" if restore else ""))


def restore_documents(transformed: DataFrame) -> DataFrame:
    """``doc_id`` and the original ``text`` of rows that ``fill_in_middle`` returned."""
    bound_batches(transformed.sparkSession)
    rows = transformed.select("doc_id", "form", "output")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.array([FORMS.index(form) for form in batch.column(1).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), texts_of(*restore_texts(*text_bytes(batch.column(2)), forms))], ["doc_id", "text"])

    return rows.mapInArrow(restore, f"doc_id {id_type}, text string")
