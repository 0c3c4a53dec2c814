"""Byte-level BPE encoding and decoding of whole texts.

Where a new piece starts depends on the classes of the neighbouring characters
and on a small amount of context, which a finite automaton carries. Its
transition functions compose associatively, so a scan over numpy arrays finds
the state before every character of a whole batch at once, with no regular
expression. The pieces between the starts are merged by rank, each distinct
piece once per worker. Every token keeps its end offset in the text's bytes,
which the decoder uses to put the token's bytes in place.

The boundaries are those of this pattern:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.storage import bound_batches

CACHE_PIECES = 200_000
CACHE_CHARS = 48
# Up to this many bytes, searching a list for the next merge is faster than a heap.
SHORT_PIECE = 64
# Characters scanned at a time, and tokens decoded at a time.
WINDOW_CHARS = 1 << 18
WINDOW_TOKENS = 1 << 18

# Character classes.
_OTHER, _LETTER, _NUMBER, _SPACE, _BREAK = range(5)
# White space of the pattern besides the plain space.
_WHITE = [9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# A lone surrogate cannot occur in UTF-8 text, so it separates texts.
_SEPARATOR = "\ud800"

# Automaton states: the kind of the current piece, a space that joins the next
# piece, and how many letters a contraction such as 're still takes.
_FRESH, _IN_LETTERS, _IN_NUMBERS, _IN_OTHER, _IN_WHITE, _JOINS, _TAKES_1, _TAKES_2 = range(8)
# Automaton symbols: classes refined by what follows.
_L, _N, _O, _WHITE_RUN, _LAST_SPACE, _LAST_WHITE, _SHORT, _LONG, _END = range(9)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            table[code] = _LETTER if kind == "L" else _NUMBER
    table[_WHITE] = _BREAK
    table[32] = _SPACE
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character starts a piece."""
    if symbol == _L:
        if state in (_TAKES_1, _TAKES_2):
            return (_FRESH if state == _TAKES_1 else _TAKES_1), False
        return _IN_LETTERS, state not in (_IN_LETTERS, _JOINS)
    if symbol == _N:
        return _IN_NUMBERS, state not in (_IN_NUMBERS, _JOINS)
    if symbol in (_O, _SHORT, _LONG):
        if state in (_IN_OTHER, _JOINS):
            return _IN_OTHER, False
        return {_O: _IN_OTHER, _SHORT: _TAKES_1, _LONG: _TAKES_2}[symbol], True
    if symbol == _WHITE_RUN:
        return _IN_WHITE, state != _IN_WHITE
    return (_JOINS if symbol == _LAST_SPACE else _FRESH), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the transition functions.

    Returns the function of each symbol, the composition table, what each
    function does to each state, and which (state, symbol) start a piece.
    """
    functions = [tuple(range(8))]
    number = {functions[0]: 0}
    symbols = []
    for symbol in range(9):
        f = tuple(_step(state, symbol)[0] for state in range(8))
        if f not in number:
            number[f] = len(functions)
            functions.append(f)
        symbols.append(number[f])
    done = 0
    while done < len(functions):
        f = functions[done]
        done += 1
        for symbol in range(9):
            g = tuple(_step(state, symbol)[0] for state in f)
            if g not in number:
                number[g] = len(functions)
                functions.append(g)
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    starts = np.array([[_step(state, symbol)[1] for symbol in range(9)] for state in range(8)])
    return np.array(symbols, np.uint16), compose, np.array(functions, np.uint8), starts


def _prefixes(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Inclusive scan: the composition of each function with all before it."""
    n = len(functions)
    width = 64
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], out[i]]
        return out
    blocks = -(-n // width)
    grid = np.zeros(blocks * width, functions.dtype)
    grid[:n] = functions
    grid = grid.reshape(blocks, width).T.copy()
    for i in range(1, width):
        grid[i] = compose[grid[i - 1], grid[i]]
    before = np.concatenate([[0], _prefixes(grid[-1], compose)[:-1]])
    return compose[before[None, :], grid].T.reshape(-1)[:n]


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Positions in an array of code points at which a piece starts."""
    classes = character_classes()[codes]
    classes[codes == ord(_SEPARATOR)] = _OTHER
    ends = codes == ord(_SEPARATOR)
    white = classes >= _SPACE
    visible_next = np.zeros(len(codes), bool)
    visible_next[:-1] = ~white[1:] & ~ends[1:]
    symbols = np.array([_O, _L, _N, _WHITE_RUN, _WHITE_RUN], np.uint8)[classes]
    symbols[(classes == _SPACE) & visible_next] = _LAST_SPACE
    symbols[(classes == _BREAK) & visible_next] = _LAST_WHITE
    quotes = np.flatnonzero(codes == ord("'"))
    if len(quotes):
        padded = np.concatenate([codes, [0, 0]])
        first, second = padded[quotes + 1], padded[quotes + 2]
        symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = _SHORT
        two = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e"))
        symbols[quotes[two | ((first == ord("l")) & (second == ord("l")))]] = _LONG
    symbols[ends] = _END
    functions, compose, act, starts = _automaton()
    after = act[_prefixes(functions[symbols], compose), _FRESH]
    before = np.concatenate([[_FRESH], after[:-1]])
    return np.flatnonzero(starts[before, symbols])


def split_pieces(text: str, width: int = WINDOW_CHARS) -> Iterator[list[str]]:
    """The pieces of ``text`` in order, in lists of about ``width`` characters.

    A window's last two characters may belong elsewhere once the text after them
    is known, so the next window begins at the last start before them. A piece
    longer than the window widens it.
    """
    first, size = 0, width
    while first < len(text):
        window = text[first : first + size]
        cuts = piece_starts(np.frombuffer(window.encode("utf-32-le", "surrogatepass"), np.uint32))
        end = len(window)
        if first + end < len(text):
            cuts = cuts[cuts < end - 2]
            end = int(cuts[-1]) if len(cuts) else 0
            cuts = cuts[:-1]
            if not end:
                size *= 2
                continue
        yield [window[a:b] for a, b in pairwise([*cuts.tolist(), end])]
        first, size = first + end, width


class BytePairCodec:
    """Encodes texts to token ids by merge ranks, and decodes them."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as f:
            self._ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in f if line.strip())}
        tokens = [b""] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self._table = np.frombuffer(b"".join(tokens), np.uint8)
        self._table_starts = np.cumsum(self.lengths) - self.lengths
        self._known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: merge the pair of lowest rank, leftmost first."""
        ranks = self._ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        if n <= SHORT_PIECE:
            return self._merge_short(piece)
        part: list[bytes | None] = [piece[i : i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if part[i] is None or j >= n or len(part[i]) + len(part[j]) != size:
                continue  # one of the two has been merged since
            part[i] += part[j]
            part[j] = None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    pair = part[a] + part[b]
                    if (r := ranks.get(pair)) is not None:
                        heapq.heappush(heap, (r, a, len(pair)))
        return [ranks[p] for p in part if p is not None]

    def _merge_short(self, piece: bytes) -> list[int]:
        rank, never = self._ranks.get, len(self.lengths)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < never:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], never)
        return [self._ranks[part] for part in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        begun: list[bytes] = []  # the ids so far of a text that windows cut
        for pieces in split_pieces("".join(text + _SEPARATOR for text in texts)):
            long_pieces = self._learn(pieces)
            first = 0
            for stop in [i for i, piece in enumerate(pieces) if piece == _SEPARATOR]:
                out.append(b"".join([*begun, *map(self._known.__getitem__, pieces[first:stop])]))
                begun, first = [], stop + 1
            begun.append(b"".join(map(self._known.__getitem__, pieces[first:])))
            for piece in long_pieces:
                del self._known[piece]
        return out

    def _learn(self, pieces: list[str]) -> list[str]:
        """Merge the pieces not known yet; returns those too long to be remembered."""
        new = set(pieces)
        if len(self._known) + len(new) > CACHE_PIECES:
            self._known = {}
        new -= self._known.keys()
        new.discard(_SEPARATOR)
        for piece in new:
            self._known[piece] = np.array(self.merge(piece.encode()), "<u4").tobytes()
        return [piece for piece in new if len(piece) > CACHE_CHARS]

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The end offset of each token in the bytes of its text."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of a text, each token put at its retained offset."""
        out = []
        for first in range(0, len(ids), WINDOW_TOKENS):
            part = slice(first, first + WINDOW_TOKENS)
            lengths = self.lengths[ids[part]]
            starts = ends[part].astype(np.int64) - lengths
            shift = np.repeat(self._table_starts[ids[part]] - starts, lengths)
            out.append(self._table[shift + np.arange(starts[0], starts[0] + len(shift))].tobytes())
        return b"".join(out)


@lru_cache(maxsize=1)
def codec(ranks_path: str) -> BytePairCodec:
    """The codec of this worker, which keeps its known pieces from task to task."""
    return BytePairCodec(ranks_path)


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``ends`` of every row of ``documents``.

    ``ids`` are the token ids and ``ends`` the tokens' end offsets in the
    text's bytes, both packed as little-endian unsigned integers of 32 and 64
    bits. No special tokens are used. A NULL text counts as empty and has no
    tokens. Repeated rows and NULL ids give a row each; other columns are
    ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks_path)
        for batch in batches:
            packed = bpe.encode([t or "" for t in batch.column(1).to_pylist()])
            ends = [bpe.ends(np.frombuffer(p, "<u4")).astype("<u8").tobytes() for p in packed]
            columns = [
                batch.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()),
                pa.array(packed, pa.binary()), pa.array(ends, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "ends"])

    return rows.mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids binary, ends binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the ``decoded`` bytes of encoded documents."""
    rows = encoded.select("doc_id", "n_tokens", "ids", "ends")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks_path)
        for batch in batches:
            pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            decoded = [bpe.decode(np.frombuffer(i, "<u4"), np.frombuffer(e, "<u8")) for i, e in pairs]
            columns = [batch.column(0), batch.column(1), batch.column(2), pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    return rows.mapInArrow(decode, f"doc_id {id_type}, n_tokens long, ids binary, decoded binary")


def round_trips(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the bytes ``decoded`` from them, in one pass.

    The same rows as decoding the result of ``encode_documents``, without passing
    the ids from one Python worker to a second.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks_path)
        for batch in batches:
            packed = bpe.encode([t or "" for t in batch.column(1).to_pylist()])
            tokens = [np.frombuffer(p, "<u4") for p in packed]
            columns = [
                batch.column(0), pa.array([len(ids) for ids in tokens], pa.int64()), pa.array(packed, pa.binary()),
                pa.array([bpe.decode(ids, bpe.ends(ids)) for ids in tokens], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    return rows.mapInArrow(there_and_back, f"doc_id {id_type}, n_tokens long, ids binary, decoded binary")
