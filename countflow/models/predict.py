"""Predictions from fitted models: expected counts, predictive draws and
leave-one-out scores.

Expected counts are Column expressions over the fitted estimates. For draws and
scores, the rows of a group are packed into one row, which its fit joins once;
NumPy then handles the group as whole arrays. Parameter draws are shared by
all rows of a fit, and what is random about a single row depends on its id.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countflow.models import draws as D
from countflow.models import nbmath as M
from countflow.models.fit import arrays_of, complete_rows, packed
from countflow.session import ship_code

#: Rows whose scores are smoothed at once; bounds the memory of a task.
ROWS_AT_ONCE = 256


def with_fits(rows: DataFrame, fits: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """Attach columns of each row's fit. Groups without a name are matched like any other."""
    named = fits.select(*[F.col(c).alias(f"_fit_{c}") for c in group_cols], *columns)
    same = [rows[c].eqNullSafe(named[f"_fit_{c}"]) for c in group_cols]
    return rows.join(named, same).drop(*[f"_fit_{c}" for c in group_cols])


def expected_counts(inp: DataFrame, fits: DataFrame, spec, group_cols: list[str] | None = None) -> DataFrame:
    """Add ``mu``, the expected count of each row under its group's fit, and the fit's ``estimate``, ``alpha`` and ``scales``."""
    joined = with_fits(inp, fits, group_cols or ["site_name"], ["estimate", "alpha", "scales"])
    return joined.withColumn("mu", F.exp(spec.predictor(F.col("estimate"))))


def with_tails(scored: DataFrame) -> DataFrame:
    """Add ``p_at_most`` and ``p_at_least``: how likely a count as low, or as high, as ``y`` is under ``mu`` and ``alpha``."""
    ship_code()

    @F.pandas_udf("p_at_most double, p_at_least double")
    def tails(y: pd.Series, mu: pd.Series, alpha: pd.Series) -> pd.DataFrame:
        low, high = M.nb_tails(*(c.to_numpy(float) for c in (y, mu, alpha)))
        return pd.DataFrame({"p_at_most": low, "p_at_least": high})

    return scored.withColumn("_tails", tails("y", "mu", "alpha")).select("*", "_tails.*").drop("_tails")


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add ``row_id``, which follows from a row's values and tells repeated rows apart."""
    values = [F.col(c) for c in rows.columns]
    nth = F.row_number().over(Window.partitionBy(*values).orderBy(F.lit(1)))
    # Nulls leave a hash as it is, so each value also says whether it is there.
    return rows.withColumn("nth", nth).withColumn("row_id", F.xxhash64(*values, *[v.isNull() for v in values], "nth")).drop("nth")


def parameter_draws(theta: np.ndarray, alpha: float, cov, n_draws: int, rng: np.random.Generator):
    """Draws of (theta, alpha) from the Laplace approximation; alpha on the log scale."""
    p = theta.size
    if cov is None:
        return np.tile(theta, (n_draws, 1)), np.full(n_draws, alpha)
    cov = np.asarray(cov, dtype=float)
    sub = cov[:p, :p]
    jitter = 1e-12
    while True:
        try:
            chol = np.linalg.cholesky(sub + jitter * np.eye(p))
            break
        except np.linalg.LinAlgError:
            jitter *= 10.0
    thetas = theta + rng.standard_normal((n_draws, p)) @ chol.T
    log_sd = math.sqrt(max(cov[p, p], 0.0)) / alpha
    alphas = alpha * np.exp(log_sd * rng.standard_normal(n_draws) - 0.5 * log_sd**2)
    return thetas, alphas


def drawn_means(batch: pa.RecordBatch, number: int, spec, n_draws: int, seed: int) -> tuple[dict, np.ndarray, np.ndarray]:
    """The packed rows of one group, their expected counts under each parameter draw (rows x draws), and the drawn dispersions."""
    one = {name: batch.column(name)[number].as_py() for name in ("model", "site_name", "year", "estimate", "alpha", "cov")}
    rows = arrays_of(batch.column("rows"), number)
    name = "|".join("" if one[k] is None else str(one[k]) for k in ("model", "site_name", "year"))
    rng = np.random.default_rng([seed, zlib.crc32(name.encode())])
    thetas, alphas = parameter_draws(np.array(one["estimate"], dtype=float), one["alpha"], one["cov"], n_draws, rng)
    return rows, np.exp(np.clip(spec.design(rows) @ thetas.T, -50.0, 50.0)), alphas


def smoothed_tails(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log importance weights (rows x draws) with the largest ones replaced by quantiles of a fitted Pareto tail, and its shape."""
    rows, draws = weights.shape
    tail = int(math.ceil(min(0.2 * draws, 3.0 * math.sqrt(draws))))
    if tail < 5 or draws <= tail + 1:
        return weights, np.full(rows, np.inf)
    order = np.argsort(weights, axis=1)
    last = order[:, -tail:]
    cutoff = np.take_along_axis(weights, order[:, -tail - 1 : -tail], axis=1)
    excess = np.exp(np.take_along_axis(weights, last, axis=1)) - np.exp(cutoff)
    shape, scale = pareto_fit(np.maximum(excess, 1e-300))
    usable = np.isfinite(shape) & np.isfinite(scale) & (scale > 0) & (excess[:, -1] > 0)
    k = np.where(np.abs(shape) < 1e-12, 1e-12, shape)[:, None]
    quantiles = np.expm1(-k * np.log1p(-(np.arange(1, tail + 1) - 0.5) / tail)) / k
    with np.errstate(invalid="ignore", divide="ignore"):
        smooth = np.minimum(np.log(scale[:, None] * quantiles + np.exp(cutoff)), 0.0)
    result = weights.copy()
    np.put_along_axis(result, last, np.where(usable[:, None], smooth, np.take_along_axis(weights, last, axis=1)), axis=1)
    return result, np.where(usable, shape, np.inf)


def pareto_fit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generalised Pareto shape and scale of each row of ascending values, by the empirical Bayes method of
    Zhang and Stephens (2009), with the weak prior on the shape used for importance weights."""
    n = x.shape[1]
    m = 30 + int(math.sqrt(n))
    quartile = x[:, [max(int(n / 4 + 0.5) - 1, 0)]]
    with np.errstate(all="ignore"):
        b = (1.0 - np.sqrt(m / (np.arange(1, m + 1) - 0.5))) / (3.0 * quartile) + 1.0 / x[:, [-1]]
        ks = np.log1p(-b[:, :, None] * x[:, None, :]).mean(axis=2)
        profile = n * (np.log(-b / ks) - ks - 1.0)
        weights = np.exp(profile - np.nanmax(profile, axis=1, keepdims=True))
        weights = np.where(weights >= 10 * np.finfo(float).eps, weights, 0.0)
        b_hat = (b * weights).sum(axis=1) / weights.sum(axis=1)
        k_hat = np.log1p(-b_hat[:, None] * x).mean(axis=1)
        return -(n * k_hat + 5.0) / (n + 10), -k_hat / b_hat


def log_sum_exp(v: np.ndarray) -> np.ndarray:
    top = v.max(axis=-1, keepdims=True)
    return (top + np.log(np.exp(v - top).sum(axis=-1, keepdims=True)))[..., 0]


def psis_loo(ll: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pareto-smoothed importance-sampling leave-one-out scores.

    ``ll`` holds each row's log likelihood under each parameter draw. Returns
    elpd_loo, lppd and pareto_k per row, following Vehtari, Gelman and Gabry (2017).
    """
    if ll.ndim == 1:
        return tuple(v[0] for v in psis_loo(ll[None, :]))
    weights = -ll - (-ll).max(axis=1, keepdims=True)
    weights, k = smoothed_tails(weights)
    weights = weights - log_sum_exp(weights)[:, None]
    return log_sum_exp(weights + ll), log_sum_exp(ll) - math.log(ll.shape[1]), k


DRAWS_SCHEMA = "model string, site_name string, year int, key timestamp_ntz, y bigint, draws array<bigint>"


def predictive_draws(inp: DataFrame, fits: DataFrame, spec, group_cols: list[str] | None = None,
                     n_draws: int = 200, seed: int = 0) -> DataFrame:
    """``n_draws`` posterior predictive counts for every row with all its covariates.

    Rows travel in packs of one group and calendar year, each with one copy of its
    fit. Repeated rows get draws of their own.
    """
    ship_code()
    group_cols = group_cols or ["site_name"]
    cols = spec.required_columns()
    rows = with_row_ids(complete_rows(inp.select(*group_cols, "key", "y", *cols), cols)).withColumn("pack", F.year("key"))
    packs = packed(rows, [*group_cols, "pack"], ["row_id", "key", "y", *cols])
    joined = with_fits(packs, fits, group_cols, ["model", "estimate", "cov", "alpha"])
    if "year" not in group_cols:
        joined = joined.withColumn("year", F.lit(None).cast("int"))

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, means, alphas = drawn_means(batch, k, spec, n_draws, seed)
                counts = D.negative_binomial(means, alphas, D.cell_keys(rows["row_id"], n_draws, seed))
                content, n = batch.column("rows")[k].values, len(counts)
                same = lambda name, kind: pa.array([batch.column(name)[k].as_py()] * n, kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        same("model", pa.string()), same("site_name", pa.string()), same("year", pa.int32()), content.field("key"),
                        content.field("y"), pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * n_draws, counts.ravel()),
                    ],
                    names=["model", "site_name", "year", "key", "y", "draws"],
                )

    return joined.mapInArrow(draw, DRAWS_SCHEMA)


SCORES = ["elpd_loo", "lppd", "pareto_k", "covered"]


def loo_scores(packs: DataFrame, fits: DataFrame, spec, group_cols: list[str] | None = None,
               n_draws: int = 400, seed: int = 0, prob: float = 0.9) -> DataFrame:
    """Score every distinct row of packed groups (see ``fit.patterns``) under their fits.

    Returns the group, ``model``, ``w`` (how often each distinct row occurs) and one array each, in the
    same order: ``elpd_loo``, ``lppd``, ``pareto_k`` and ``covered``, which says whether the count lies in the narrowest
    interval with ``prob`` of its predictive draws.
    """
    ship_code()
    group_cols = group_cols or ["site_name"]
    joined = with_fits(packs, fits, group_cols, ["model", "estimate", "cov", "alpha"])
    if "year" not in group_cols:
        joined = joined.withColumn("year", F.lit(None).cast("int"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                rows, means, alphas = drawn_means(batch, k, spec, n_draws, seed)
                y, parts = rows["y"].astype(float), []
                for at in range(0, len(y), ROWS_AT_ONCE):
                    mean, count = means[at : at + ROWS_AT_ONCE], y[at : at + ROWS_AT_ONCE, None]
                    ids = np.arange(at, at + len(mean))
                    low, high = narrowest(np.sort(D.negative_binomial(mean, alphas, D.cell_keys(ids, n_draws, seed)), axis=1), prob)
                    parts.append([*psis_loo(M.nb_loglik(count, mean, alphas)), ((low <= count[:, 0]) & (count[:, 0] <= high)).astype(float)])
                found.append([rows["w"].astype(float), *[np.concatenate(part) for part in zip(*parts)]])
            columns = [pa.array([one[c] for one in found], pa.list_(pa.float64())) for c in range(1 + len(SCORES))]
            kept = [batch.column(name) for name in ("site_name", "year", "model")]
            yield pa.RecordBatch.from_arrays([*kept, *columns], names=["site_name", "year", "model", "w", *SCORES])

    arrays = ", ".join(f"{name} array<double>" for name in ["w", *SCORES])
    return joined.mapInArrow(score, f"site_name string, year int, model string, {arrays}")


#: Counts less likely than this are left out of a predicted distribution.
LEAST_SHARE = 1e-4
#: Points at which the uncertainty of a fitted level is weighed.
LEVELS = 21


def count_shares(level: float, sd: float, alpha: float) -> tuple[np.ndarray, np.ndarray, float, float]:
    """The predictive distribution of counts whose log mean is normal around ``level``.

    Returns the counts that have at least ``LEAST_SHARE``, their shares, and the mean and
    deviation of the whole distribution.
    """
    points, weights = np.polynomial.hermite_e.hermegauss(LEVELS)
    weights = weights / weights.sum()
    means = np.exp(np.clip(level + sd * points, -50.0, 50.0))
    mean = float(weights @ means)
    spread = math.sqrt(float(weights @ (means + means**2 * (1 + 1 / alpha))) - mean**2)
    counts = np.arange(int(mean + 12 * spread) + 10)
    shares = weights @ np.exp(M.nb_loglik(counts[None, :], means[:, None], alpha))
    return counts[shares >= LEAST_SHARE], shares[shares >= LEAST_SHARE], mean, spread


def predicted_counts(fits: DataFrame) -> DataFrame:
    """The predictive distribution of each level of fits whose terms are log means, such as the hours of a periodic profile.

    Returns ``site_name``, ``year``, ``level`` (the number of the term), ``value``, ``share``, ``mean`` and ``sd``. A
    distribution follows from its fit alone, so no observed row is needed.
    """
    ship_code()

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for site, year, estimate, sd, alpha in zip(*[column.to_pylist() for column in batch.columns]):
                for level, (center, width) in enumerate(zip(estimate, sd)):
                    values, shares, mean, deviation = count_shares(center, width or 0.0, alpha)
                    same = lambda value, kind: pa.array([value] * len(values), kind)
                    yield pa.RecordBatch.from_arrays(
                        [
                            same(site, pa.string()), same(year, pa.int32()), same(level, pa.int32()), pa.array(values, pa.int64()),
                            pa.array(shares), same(mean, pa.float64()), same(deviation, pa.float64()),
                        ],
                        names=["site_name", "year", "level", "value", "share", "mean", "sd"],
                    )

    return fits.select("site_name", "year", "estimate", "sd", "alpha").mapInArrow(
        spread, "site_name string, year int, level int, value long, share double, mean double, sd double"
    )


def narrowest(ascending: np.ndarray, prob: float) -> tuple[np.ndarray, np.ndarray]:
    """The first narrowest interval with ``prob`` of each row's values."""
    n = ascending.shape[1]
    k = int(prob * n)
    widths = ascending[:, k:] - ascending[:, : n - k]
    at = widths.argmin(axis=1)[:, None]
    return np.take_along_axis(ascending, at, axis=1)[:, 0], np.take_along_axis(ascending, at + k, axis=1)[:, 0]


def predictive_summary(draws: DataFrame, prob: float = 0.9) -> DataFrame:
    """Mean and highest-density interval of each row's draws, many rows at a time. Rows without draws have neither."""
    ship_code()

    @F.pandas_udf("mean double, hdi_low long, hdi_high long")
    def summary(drawn: pd.Series) -> pd.DataFrame:
        sizes = drawn.map(len).to_numpy()
        found = pd.DataFrame({"mean": np.full(len(drawn), np.nan), "hdi_low": pd.NA, "hdi_high": pd.NA})
        found = found.astype({"hdi_low": "Int64", "hdi_high": "Int64"})
        for size in np.unique(sizes[sizes > 0]):
            at = np.flatnonzero(sizes == size)
            values = np.sort(np.stack(drawn.to_numpy()[at]), axis=1)
            low, high = narrowest(values, prob)
            found.loc[at, "mean"], found.loc[at, "hdi_low"], found.loc[at, "hdi_high"] = values.sum(axis=1) / size, low, high
        return found

    return draws.withColumn("_summary", summary("draws")).select("model", "site_name", "year", "key", "y", "_summary.*")
