"""Random numbers that depend only on a row's id and the number of the draw.

Every cell (row and draw) has a key, and each number it needs is a hash of that
key. A row thus gets the same numbers wherever and with whatever rows it is
handled, and whole arrays are drawn at once.
"""

from __future__ import annotations

import math

import numpy as np

from countflow.models.nbmath import lgamma

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit depends on all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def cell_keys(row_ids: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Keys of all cells, one row per id and one column per draw."""
    rows = scramble(np.asarray(row_ids, np.int64).view(_U) + _U((int(_STEP) * (seed + 1)) % 2**64))
    return scramble(rows[:, None] + _STEP * np.arange(1, draws + 1, dtype=_U))


def uniform(keys: np.ndarray, number: int) -> np.ndarray:
    """The ``number``-th value of each cell, above 0 and below 1."""
    apart = _U((int(_STEP) * (number + 1)) % 2**64)
    return (scramble(keys + apart) >> _U(11)) * 2.0**-53 + 2.0**-54


def gamma(shape: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Gamma values of the given shapes and scale 1, by the squeeze of Marsaglia and Tsang (2000)."""
    shape, flat = np.broadcast_to(shape, keys.shape).ravel(), keys.ravel()
    d = np.where(shape < 1, shape + 1, shape) - 1 / 3
    found, open_, number = np.empty(len(flat)), np.arange(len(flat)), 0
    while len(open_):
        key, scale = flat[open_], d[open_]
        normal = np.sqrt(-2 * np.log(uniform(key, number))) * np.cos(2 * math.pi * uniform(key, number + 1))
        cube = (1 + normal / np.sqrt(9 * scale)) ** 3
        safe = np.where(cube > 0, cube, 1.0)
        taken = (cube > 0) & (np.log(uniform(key, number + 2)) < normal**2 / 2 + scale * (1 - safe + np.log(safe)))
        found[open_[taken]] = (scale * cube)[taken]
        open_, number = open_[~taken], number + 3
    # A shape below 1 is drawn one higher and scaled down.
    small = shape < 1
    found[small] *= uniform(flat[small], 1 << 20) ** (1 / shape[small])
    return found.reshape(keys.shape)


def poisson(mean: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Poisson counts: small means by inversion, others by transformed rejection (Hörmann, 1993)."""
    mean, flat = mean.ravel(), scramble(keys.ravel())
    found = np.zeros(len(mean), np.int64)

    small = np.flatnonzero(mean < 10)
    left, term, count = uniform(flat[small], 0), np.exp(-mean[small]), 0
    while len(small):
        more = (left > term) & (term > 0)
        found[small[~more]] = count
        small, left, count = small[more], (left - term)[more], count + 1
        term = term[more] * mean[small] / count

    open_, number = np.flatnonzero(mean >= 10), 0
    while len(open_):
        m, key = mean[open_], flat[open_]
        b = 0.931 + 2.53 * np.sqrt(m)
        a = 0.02483 * b - 0.059
        u, v = uniform(key, number) - 0.5, uniform(key, number + 1)
        near = 0.5 - np.abs(u)
        k = np.floor((2 * a / near + b) * u + m + 0.43)
        bound = np.log(v * (1.1239 + 1.1328 / (b - 3.4)) / (a / near**2 + b))
        within = k >= 0
        taken = within & (bound <= k * np.log(m) - m - lgamma(np.where(within, k, 0) + 1))
        found[open_[taken]] = k[taken]
        open_, number = open_[~taken], number + 2
    return found.reshape(keys.shape)


def negative_binomial(mean: np.ndarray, alpha: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Counts with the given means and dispersion, as Poisson counts of gamma-distributed rates."""
    return poisson(gamma(alpha, keys) * mean / alpha, keys)
