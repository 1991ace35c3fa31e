"""Arrow text columns as NumPy arrays: words, polynomial hashes, packed ids.

Python stages read texts as one byte buffer per piece of a batch, so that
splitting and hashing are array operations over all documents of the piece.
Pieces are bounded in bytes; only a single longer text makes a longer piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.session import python_workers

#: Bytes of text handled at once; arrays of eight bytes per text byte follow.
PIECE_BYTES = 2 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_RADIX = 0x9E3779B97F4A7C55
_INVERSE = pow(_RADIX, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_RADIX, _INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random value for each byte, so that hashes do not depend on code order.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    if len(have) < n:
        grown = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        grown[0] = 1
        have = _powers[base] = np.multiply.accumulate(grown)
    return have[:n]


class Rolling:
    """Rabin-Karp hashes of any spans of a sequence, modulo 2**64."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_RADIX, len(values)), out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` values, by start."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * _power(_INVERSE, n)) if n else np.zeros(0, np.uint64)


class Piece:
    """Consecutive texts of a batch: rows ``first`` to ``last``, their bytes
    and the offsets at which each begins (one more than texts)."""

    def __init__(self, first: int, last: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.last, self.data, self.offsets = first, last, data, offsets

    def __len__(self) -> int:
        return self.last - self.first

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def texts(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            yield data[a:b]

    def words(self, separator: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and row numbers of all words; none crosses a text."""
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return none, none, none
        inside = ~separator[self.data]
        begin, stop = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        stop[:-1] &= ~inside[1:]
        heads = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        tails = self.offsets[1:][self.offsets[1:] > 0] - 1
        begin[heads], stop[tails] = inside[heads], inside[tails]
        start = np.flatnonzero(begin)
        return start, np.flatnonzero(stop) + 1, np.searchsorted(self.offsets, start, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return Rolling(BYTE_VALUES[self.data]).spans(start, end)


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string or binary column into pieces; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield Piece(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def count_by(rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Per row number below ``n``: how often it occurs, or its weights' sum."""
    return np.bincount(rows, weights, n).astype(np.int64)


def repeated(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (row, key) pairs in text order: which equal an earlier pair, and
    which have any equal pair."""
    code = mix(keys + mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(code, kind="stable")
    same = code[order][1:] == code[order][:-1]
    later, shared = np.zeros(len(code), bool), np.zeros(len(code), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places some span [start, end) covers."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0


def with_text_columns(texts: DataFrame, text: str, measure: Callable[..., Sequence], added: str,
                      keep_text: bool = True, beside: str | None = None) -> DataFrame:
    """Add columns that ``measure`` computes from the texts, piece by piece.

    ``added`` lists them as DDL, in the order in which ``measure`` returns
    arrays or lists of one value a text. Null texts are measured as empty.
    Columns of the same names (in any case) are replaced; all others pass
    through, and so does the text unless ``keep_text`` is off. A column named
    by ``beside`` goes to ``measure`` with each piece and is dropped.
    """
    python_workers(texts.sparkSession)
    fields = StructType.fromDDL(added)
    taken = {f.name.lower() for f in fields}
    others = [c for c in texts.columns if c.lower() not in taken and (keep_text or c != text) and c != beside]
    read = texts.select(*others, *([] if text in others else [texts[text]]), *([beside] if beside else []))
    schema = StructType([read.schema[c] for c in others] + list(fields))
    kinds = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for piece in pieces(column):
                part = batch.slice(piece.first, len(piece))
                more = [part.column(part.schema.get_field_index(beside))] if beside else []
                made = [pa.array(values, kind.type) for values, kind in zip(measure(piece, *more), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(part.schema.get_field_index(c)) for c in others), *made],
                    names=[*others, *fields.names])

    return read.mapInArrow(run, schema)
