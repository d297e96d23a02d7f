"""Elias-Fano coding of monotone sequences, read in place from a memory map."""

from __future__ import annotations

import numpy as np


class MonotoneSequence:
    """A rising sequence in about two bits a value plus its lower bits.

    The upper part of each value is written in unary: a one for the value after
    a zero for every step up. ``ones`` counts the ones before each block of 64 bits.
    """

    BLOCK = 64

    def __init__(self, low: np.ndarray, upper: np.ndarray, ones: np.ndarray, shift: int):
        self.low, self.upper, self.ones, self.shift = low, upper, ones, shift

    @classmethod
    def encode(cls, values: np.ndarray) -> MonotoneSequence:
        shift = max(0, int(values[-1] // len(values)).bit_length() - 1)
        low = values & ((1 << shift) - 1)
        bits = np.zeros(-(-(int(values[-1] >> shift) + len(values) + 1) // cls.BLOCK) * cls.BLOCK, np.uint8)
        bits[(values >> shift) + np.arange(len(values))] = 1
        ones = np.concatenate([[0], np.cumsum(bits.reshape(-1, cls.BLOCK).sum(axis=1, dtype=np.int64))[:-1]])
        return cls(low.astype(np.min_scalar_type(1 << shift)), np.packbits(bits), ones, shift)

    def take(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``: find the i-th one, and the zeros before it are the upper part."""
        block = np.searchsorted(self.ones, index, "right") - 1
        bytes_ = self.upper.reshape(-1, self.BLOCK // 8)[block]
        seen = np.cumsum(np.unpackbits(bytes_, axis=1), axis=1, dtype=np.uint8)
        inside = (seen <= (index - self.ones[block])[:, None]).sum(axis=1)
        return ((block * self.BLOCK + inside - index) << self.shift) | self.low[index].astype(np.int64)
