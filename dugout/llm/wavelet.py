"""Wavelet matrix: a sequence of small numbers as bit planes with rank directories.

One plane per bit, highest first; below each plane, the numbers are parted by that bit, zeros
first. Any element, the count of a number in a prefix and the place of its k-th occurrence take
one rank or select step per plane.
"""

from __future__ import annotations

import struct

import numpy as np

_BLOCK = 512
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        step = _BLOCK // 8
        self.ranks = []
        for plane in planes:
            padded = np.zeros(-(-len(plane) // step) * step, np.uint8)
            padded[: len(plane)] = _ONES[plane]
            counts = padded.reshape(-1, step).sum(1, dtype=np.int64)
            self.ranks.append(np.concatenate([[0], np.cumsum(counts)]))
        self.zeros = [size - int(rank[-1]) for rank in self.ranks]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        width = int(values.max(initial=0)).bit_length() or 1
        values = values.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for k in reversed(range(width)):
            bit = (values >> k) & 1 == 1
            planes.append(np.packbits(bit))
            values = np.concatenate([values[~bit], values[bit]])
        return cls(len(values), planes)

    def to_bytes(self) -> bytes:
        return struct.pack("<QB", self.size, len(self.planes)) + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, blob: bytes) -> WaveletMatrix:
        size, width = struct.unpack_from("<QB", blob)
        planes = np.frombuffer(blob, np.uint8, offset=9).reshape(width, -1)
        return cls(size, list(planes))

    def _rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block = at // _BLOCK
        begin, whole = block * _BLOCK // 8, at // 8
        ones = int(self.ranks[level][block]) + int(_ONES[self.planes[level][begin:whole]].sum())
        return ones + (int(self.planes[level][whole]) >> (8 - at % 8)).bit_count() if at % 8 else ones

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Place of the ``nth`` (from 0) such bit of a plane."""
        low, high = 0, self.size
        while low < high:
            mid = (low + high) // 2
            ones = self._rank(level, mid + 1)
            if (ones if bit else mid + 1 - ones) > nth:
                high = mid
            else:
                low = mid + 1
        return low

    def _step(self, level: int, bit: int, at: int) -> int:
        ones = self._rank(level, at)
        return self.zeros[level] + ones if bit else at - ones

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = plane[at // 8] >> (7 - at % 8) & 1
            value = value << 1 | int(bit)
            at = self._step(level, bit, at)
        return value

    def _span(self, value: int, upto: int) -> tuple[int, int]:
        low, high = 0, upto
        for level in range(len(self.planes)):
            bit = value >> (len(self.planes) - 1 - level) & 1
            low, high = self._step(level, bit, low), self._step(level, bit, high)
        return low, high

    def count(self, value: int, upto: int | None = None) -> int:
        """Occurrences of ``value`` among the first ``upto`` elements (all by default)."""
        if value >> len(self.planes):
            return 0
        low, high = self._span(value, self.size if upto is None else upto)
        return high - low

    def find(self, value: int, nth: int = 0) -> int:
        """Place of the ``nth`` occurrence of ``value``, counted from 0; -1 if there are fewer."""
        if nth >= self.count(value):
            return -1
        at = self._span(value, self.size)[0] + nth
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, count=self.size).view(bool)
            zeros = self.size - np.count_nonzero(bit)
            above = np.empty_like(out)
            above[~bit], above[bit] = out[:zeros], out[zeros:] | out.dtype.type(1 << k)
            out = above
        return out
