"""Suffix arrays by induced sorting, bucket by bucket in NumPy."""

from __future__ import annotations

import numpy as np

from countflow.llm.words import byte_sums, rolling_hashes, span_hashes


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True for every suffix smaller than the next one (S-type). The last sign must be the unique smallest."""
    step = np.diff(text.astype(np.int16))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    ahead = np.minimum.accumulate(at[::-1])[::-1]  # the next place where the sign changes
    return np.append(np.append(step, 1)[ahead] > 0, True)


class Buckets:
    """Suffixes by first sign, in the order they are found."""

    def __init__(self, signs: int):
        self.parts: list[list[np.ndarray]] = [[] for _ in range(signs)]

    def take(self, sign: int) -> np.ndarray:
        parts = self.parts[sign]
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def spread(self, suffixes: np.ndarray, signs: np.ndarray) -> None:
        """Append each suffix to the bucket of its sign, keeping their order."""
        if not len(suffixes):
            return
        order = np.argsort(signs, kind="stable")
        suffixes, signs = suffixes[order], signs[order]
        edges = np.flatnonzero(np.diff(signs)) + 1
        for sign, part in zip(signs[np.concatenate([[0], edges])].tolist(), np.split(suffixes, edges)):
            self.parts[sign].append(part)


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from ordered ``seeds``, the leftmost S-type ones.

    A first sweep over the buckets, upwards, places the L-type suffixes: each
    follows from the one that begins a sign later. A second sweep, downwards,
    places the S-type ones from those. Every suffix is handled once per sweep.
    """
    signs = int(text.max()) + 1

    def sweep(order: range, settled: list[np.ndarray], wanted: bool) -> list[np.ndarray]:
        buckets = Buckets(signs)
        for sign in order:
            fresh, found = buckets.take(sign), []
            while len(fresh):
                found.append(fresh)
                before = fresh[fresh > 0] - 1
                before = before[small[before] == wanted]
                first = text[before]
                own = first == sign
                buckets.spread(before[~own], first[~own])
                fresh = before[own]
            before = settled[sign][settled[sign] > 0] - 1
            before = before[small[before] == wanted]
            buckets.spread(before, text[before])
            buckets.parts[sign] = [np.concatenate(found)] if found else []
        return [buckets.take(sign) for sign in range(signs)]

    by_sign = Buckets(signs)
    by_sign.spread(seeds, text[seeds])
    large = sweep(range(signs), [by_sign.take(s) for s in range(signs)], False)
    least = sweep(range(signs - 1, -1, -1), [part[::-1] for part in large], True)
    # The closing sign precedes nothing, so only the seeds know it.
    least[0] = np.array([len(text) - 1], np.int32)
    return np.concatenate([part for s in range(signs) for part in (large[s], least[s][::-1])])


def rank_names(names: np.ndarray) -> np.ndarray:
    """Order the suffixes of a string of names by doubling the compared length."""
    rank, width = names.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[: max(0, len(rank) - width)] = rank[width:] + 1
        _, rank = np.unique(rank * (len(rank) + 2) + ahead, return_inverse=True)
        if rank.max() == len(rank) - 1:
            return np.argsort(rank)
        width *= 2


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``data`` (bytes, under 2 GB), in order.

    The leftmost S-type (LMS) substrings are sorted by one round of inducing and
    named by rank. The string of their names, a third as long at most as the
    text in practice, gives the order of the LMS suffixes, which induces all.
    """
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = data.astype(np.int16) + 1
    small = suffix_types(text)
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        ordered = induce(text, small, leftmost)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        ordered = ordered[is_leftmost[ordered]]
        ends = np.full(len(text), len(text) - 1)
        ends[leftmost[:-1]] = leftmost[1:]
        # Neighbours in this order have the same name if their substrings are equal.
        stop = np.minimum(ends[ordered] + 1, len(data))
        length, print_ = ends[ordered] - ordered, span_hashes(byte_sums(data), np.minimum(ordered, len(data)), stop)
        changed = (length[1:] != length[:-1]) | (print_[1:] != print_[:-1])
        names = np.empty(len(text), np.int32)
        names[ordered] = np.concatenate([[0], np.cumsum(changed)])
        names = names[leftmost]
        leftmost = leftmost[rank_names(names)]
    return induce(text, small, leftmost)[1:]


def repeats_before(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """The suffix before each one in order where both begin with the same ``length`` bytes, else -1.

    Like a permuted array of common prefixes, the result is in text order. Only
    whether a common prefix reaches ``length`` matters, so all are compared at
    that length at once.
    """
    before = np.full(len(data), -1, suffixes.dtype)
    before[suffixes[1:]] = suffixes[:-1]
    full = len(data) - length + 1
    if full < 1:
        return np.full(len(data), -1, suffixes.dtype)
    prints = rolling_hashes(data, length)
    fits = (before[:full] >= 0) & (before[:full] < full)
    same = fits & (prints == prints[np.where(fits, before[:full], 0)])
    before[:full][~same] = -1
    before[full:] = -1
    return before
