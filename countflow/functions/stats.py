"""Statistical Column expressions evaluated inside Spark's generated code.

Spark has no log-gamma function, so ``lgamma`` is built from the recurrence
lnG(x) = lnG(x + 6) - ln(x (x+1) ... (x+5)) and Stirling's series at x + 6,
accurate to about 1e-10 for x > 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_TWO_PI = 0.5 * math.log(2.0 * math.pi)


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def lgamma(x: Column | str | float) -> Column:
    """Natural log of the gamma function for positive arguments."""
    v = _col(x).cast("double")
    z = v + F.lit(6.0)
    shift = F.log(v * (v + 1.0) * (v + 2.0) * (v + 3.0) * (v + 4.0) * (v + 5.0))
    inv = F.lit(1.0) / z
    inv2 = inv * inv
    series = inv * (F.lit(1.0 / 12) - inv2 * (F.lit(1.0 / 360) - inv2 * (F.lit(1.0 / 1260) - inv2 * F.lit(1.0 / 1680))))
    stirling = (z - 0.5) * F.log(z) - z + F.lit(_HALF_LOG_TWO_PI) + series
    return stirling - shift


def nb_loglik(y: Column | str, mu: Column | str, alpha: Column | str | float) -> Column:
    """Log probability of count ``y`` under a negative binomial with mean ``mu``
    and dispersion ``alpha`` (variance mu + mu^2 / alpha)."""
    yc = _col(y).cast("double")
    m = _col(mu)
    a = _col(alpha)
    return (
        lgamma(yc + a) - lgamma(a) - lgamma(yc + 1.0)
        + a * F.log(a / (a + m))
        + F.when(yc == 0, F.lit(0.0)).otherwise(yc * F.log(m / (a + m)))
    )


def hdi_of_sorted(sorted_values: Column | str, prob: float) -> Column:
    """Narrowest interval holding ``prob`` of an ascending array.

    With n values and k = floor(prob * n), the interval is [x[i], x[i+k]] for
    the i in 0 .. n-1-k with the smallest width, the smallest i on ties.
    Returns ``struct(low, high)``; NULL for an empty array.
    """
    arr = _col(sorted_values)
    n = F.size(arr)
    k = F.floor(F.lit(prob) * n).cast("int")
    candidates = F.transform(
        F.sequence(F.lit(0), n - F.lit(1) - k),
        lambda i: F.struct(
            (F.get(arr, i + k) - F.get(arr, i)).alias("width"),
            i.alias("i"),
        ),
    )
    best = F.array_min(candidates)
    start = best.getField("i")
    return F.when(
        n > 0,
        F.struct(F.get(arr, start).alias("low"), F.get(arr, start + k).alias("high")),
    )
