"""A learned index from the rank of a boundary to its place.

Boundaries of tokens lie nearly on straight lines. The index keeps a few lines
and, for every boundary, by how little it misses the line: one byte instead of eight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: How far a boundary may lie from its line; a residual then fits one byte.
ERROR = 127
#: Boundaries that are tried at first when a line is drawn.
FIRST_TRY = 1024


@dataclass
class RankIndex:
    """Lines by their first rank, and the residual of every boundary."""

    first: np.ndarray
    start: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self.start[line] + np.rint((ranks - self.first[line]) * self.slope[line]).astype(np.int64)

    def places(self, ranks: np.ndarray) -> np.ndarray:
        """The exact places of the boundaries with these ranks."""
        return self._predict(ranks) + self.residual[ranks]


def fit_rank_index(boundaries: np.ndarray, error: int = ERROR) -> RankIndex:
    """Fit the index to ascending places.

    Each line starts at a boundary and goes on for as long as one slope keeps all
    later ones within ``error``: every boundary narrows the range of such slopes,
    and the line ends where the range is empty.
    """
    first, start, slope = [], [], []
    at, room = 0, error - 0.5  # half a place is lost when predictions are rounded
    while at < len(boundaries):
        low, high, width, end = -np.inf, np.inf, FIRST_TRY, at + 1
        while end < len(boundaries):
            steps = np.arange(end, min(end + width, len(boundaries))) - at
            rise = boundaries[end : end + width] - boundaries[at]
            lows = np.maximum.accumulate(np.maximum((rise - room) / steps, low))
            highs = np.minimum.accumulate(np.minimum((rise + room) / steps, high))
            fits = int(np.searchsorted(lows > highs, True))
            if fits:
                low, high, end = lows[fits - 1], highs[fits - 1], end + fits
            if fits < len(steps):
                break
            width *= 2
        first.append(at)
        start.append(boundaries[at])
        slope.append((low + high) / 2 if end > at + 1 else 0.0)
        at = end
    index = RankIndex(np.array(first), np.array(start), np.array(slope), np.zeros(0, np.int8))
    index.residual = (boundaries - index._predict(np.arange(len(boundaries)))).astype(np.int8)
    return index
