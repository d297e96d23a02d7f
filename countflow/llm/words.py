"""Vectorised word splitting and hashing of whole Arrow text columns.

Texts are handled as UTF-8 bytes, a slice of a column at a time, so that one
NumPy pass covers many documents. Nothing here depends on how rows are dealt
out to tasks: a word has the same hash everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled in one NumPy pass; a longer text forms a slice of its own.
SLICE_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that each bit depends on all bits."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of space and of tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) <= n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n + 1, SLICE_BYTES + 1), base, _U)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=_U)
    return _powers[kind]


@dataclass
class TextSlice:
    """Consecutive rows of a text column: their bytes end to end, and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(part: TextSlice, separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of every word, and the number of the first word of each row.

    ``separator`` marks the bytes between words. Words never cross rows.
    """
    inside = ~separator[part.data]
    begins = np.empty(len(inside), bool)
    begins[1:] = inside[1:] & ~inside[:-1]
    edges = part.offsets[:-1][part.offsets[:-1] < len(inside)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    ends_at = np.empty(len(inside), bool)
    ends_at[:-1] = inside[:-1] & ~inside[1:]
    edges = part.offsets[1:][part.offsets[1:] > 0] - 1
    ends_at[edges] = inside[edges]
    ends = np.flatnonzero(ends_at) + 1
    return starts, ends, np.searchsorted(starts, part.offsets)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial over the bytes, from which ``span_hashes`` takes any span."""
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_VALUE[data] * _power("up", len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the bytes stand."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from every place on; its upper bits are the good ones."""
    sums = byte_sums(data)
    return (sums[width:] - sums[:-width]) * _power("down", len(data))[: len(data) - width + 1] * _U(0xD6E8FEB86659FD93)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return span_hashes(byte_sums(data), starts, ends)


def numbers(values: np.ndarray) -> pa.Array:
    """Hashes as a column of longs, the type Spark knows."""
    return pa.array(values.view(np.int64))
