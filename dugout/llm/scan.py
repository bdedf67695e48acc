"""Vectorised text scanning inside tasks: words, their hashes, windows and anchors.

All functions work on whole Arrow text columns as byte arrays, so no Python object is made per
word. Texts are UTF-8; a null text counts as empty. Hashes are 64-bit polynomials over random
byte values, so two different words share one with a probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15
#: Longer ranges have a cryptographic hash: polynomials modulo 2^64 agree on some regular strings of 512 values or more.
LONG_RANGE = 256

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@cache
def _power_table(of: int) -> np.ndarray:
    """The powers 0 .. SLICE_BYTES + 1 of a number, modulo 2^64."""
    return _powers(of, SLICE_BYTES + 2)


def _powers(of: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, of % 2**64, np.uint64)]))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the powers 0 .. n-1, and the inverses; only tables of usual size are kept."""
    power = _power_table if n <= SLICE_BYTES + 2 else lambda of: _powers(of, n)
    return power(_BASE)[:n], power(pow(_BASE, -1, 1 << 64))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, both ascending; ``values`` are uint64 or bytes.

    Long inputs are hashed in pieces, so that memory stays within a few times that of a slice.
    """
    if len(values) <= SLICE_BYTES:
        return _piece_hashes(values, start, end)
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, "right")))
        low, high = start[at], end[upto - 1]
        out[at:upto] = _piece_hashes(values[low:high], start[at:upto] - low, end[at:upto] - low)
        at = upto
    return out


def _piece_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    if values.dtype == np.uint8:
        values = _BYTE_VALUES[values]
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    out = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    for i in np.flatnonzero(end - start > LONG_RANGE):
        out[i] = int.from_bytes(blake2b(values[start[i] : end[i]], digest_size=8).digest(), "little")
    return out


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    start = np.arange(len(values) - size + 1)
    return range_hashes(values, start, start + size)


class Texts(NamedTuple):
    """Some documents' bytes: text ``i`` is ``data[offset[i]:offset[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offset: np.ndarray


def texts(batches: Iterable[pa.RecordBatch], column: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut record batches into slices of about ``slice_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        column_at = batch.schema.get_field_index(column)
        whole = batch.column(column_at).cast(pa.large_binary())
        if whole.null_count:
            whole = whole.fill_null(b"")
        offset = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset : whole.offset + len(whole) + 1]
        data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(batch):
            upto = int(np.searchsorted(offset, offset[at] + slice_bytes, "right")) - 1
            upto = min(max(upto, at + 1), at + SLICE_ROWS, len(batch))
            yield Texts(batch.slice(at, upto - at), data[offset[at] : offset[upto]], offset[at : upto + 1] - offset[at])
            at = upto


class Words(NamedTuple):
    """Words of some texts in order: the text's index, byte range and hash of each."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def words(part: Texts, lower: bool = False) -> Words:
    """Maximal runs of bytes other than space and 0x09-0x0D; ``lower`` folds A-Z first."""
    data = LOWER[part.data] if lower else part.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cut = part.offset[1:-1]  # a word ends with its text
    joined = cut[inside[cut] & inside[cut + 1]]
    starts[joined] = ends[joined] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    doc = np.searchsorted(part.offset, start, "right") - 1
    return Words(doc, start, end, range_hashes(_BYTE_VALUES[data], start, end))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def sliding(of: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """``of`` (minimum or maximum) over every run of ``size`` elements."""
    span = 1
    while span * 2 <= size:
        x = of(x[:-span], x[span:])
        span *= 2
    rest = size - span
    return of(x[:-rest], x[rest:]) if rest else x


NO_KEY = np.uint64(2**64 - 1)


def anchors(keys: np.ndarray, size: int) -> np.ndarray:
    """Positions that are the smallest key of some run of ``size`` keys.

    Equal runs choose equal positions wherever they stand, so two texts that share a run also
    share its anchor. Keys equal to ``NO_KEY`` are never chosen.
    """
    if len(keys) < size:
        return np.empty(0, np.int64)
    pad = np.zeros(size - 1, np.uint64)
    least = np.concatenate([pad, sliding(np.minimum, keys, size), pad])
    return np.flatnonzero((sliding(np.maximum, least, size) == keys) & (keys != NO_KEY))


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true flags."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` of all pairs."""
    total = int(length.sum())
    first = np.cumsum(length) - length
    return np.arange(total) - np.repeat(first - start, length)


def cover(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Flags of the positions inside any of the ranges."""
    edge = np.bincount(start, minlength=size + 1)[: size + 1] - np.bincount(end, minlength=size + 1)[: size + 1]
    return np.cumsum(edge[:size]) > 0


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]
