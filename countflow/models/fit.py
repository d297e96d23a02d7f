"""Fitting negative-binomial models for many groups at once on Spark.

Per-group fits (one model per site, or per site and year) run inside
``groupBy(...).applyInPandas``. Before that, each group's rows are reduced to
distinct covariate patterns with a weight - an aggregation Spark combines
map-side - so a group holds at most one row per distinct (count, covariates)
and repeated rows (a site-hour exported in many files) cost nothing.

The all-sites model has common parameters for every row and a level per site. It
is fitted with Newton steps whose gradient and Hessian are summed on the
executors, with the levels eliminated site by site. Only those sums, as large as
the common parameters, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from countflow.models import nbmath as M
from countflow.models import specs
from countflow.models.specs import ModelSpec
from countflow.session import ensure_checkpoint_dir, ship_code

FIT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("estimate", T.ArrayType(T.DoubleType())),
    T.StructField("sd", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("alpha_sd", T.DoubleType()),
    T.StructField("scales", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("logpost", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("iterations", T.IntegerType()),
])


def daily_input(frame: DataFrame) -> DataFrame:
    """Standard model input from a daily model frame (per-site z-scores)."""
    return frame.select(
        "site_name", F.col("date").cast("timestamp_ntz").alias("key"), F.col("count_outgoing").alias("y"),
        F.col("time_in_years").alias("t"), "weekday", "month",
        F.col("log_total_rainfall").alias("rain"), F.col("wind_speed_z").alias("wind"),
        F.col("temperature_z").alias("temp"),
    )


def hourly_input(frame: DataFrame) -> DataFrame:
    """Standard model input from an hourly model frame."""
    return frame.select(
        "site_name", F.col("record_time").alias("key"), F.col("count_outgoing").alias("y"),
        F.col("time_in_years").alias("t"), "weekday", "month",
        F.col("log_rainfall").alias("rain"), F.col("wind_speed_z").alias("wind"),
        F.col("temperature_z").alias("temp"),
    )


def multi_site_input(frame: DataFrame) -> DataFrame:
    """Standard model input from the all-sites frame: raw wind and temperature."""
    return frame.select(
        "site_name", F.col("date").cast("timestamp_ntz").alias("key"), F.col("count_outgoing").alias("y"),
        F.col("time_in_years").alias("t"), "weekday", "month",
        F.col("log_rainfall").alias("rain"), F.col("median_wind_speed").alias("wind"),
        F.col("average_temperature").alias("temp"),
    )


def complete_rows(inp: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with the response and every given covariate present."""
    return inp.dropna(subset=["y", *columns])


def _fit_row(model: str, site, year, n: int, terms: list[str], fit: M.Fit) -> dict:
    p = len(terms)
    cov = fit.cov
    finite = np.all(np.isfinite(cov))
    diag = np.sqrt(np.maximum(np.diag(cov), 0.0)) if finite else np.full(p + 1, np.nan)
    return {
        "model": model,
        "site_name": site,
        "year": None if year is None or (isinstance(year, float) and math.isnan(year)) else int(year),
        "n": int(n),
        "terms": list(terms),
        "estimate": [float(v) for v in fit.theta],
        "sd": [None if not np.isfinite(v) else float(v) for v in diag[:p]],
        "cov": [[float(v) for v in row] for row in cov] if finite else None,
        "alpha": float(fit.alpha),
        "alpha_sd": None if not np.isfinite(diag[p]) else float(diag[p]),
        "scales": {k: float(v) for k, v in fit.scales.items()},
        "logpost": float(fit.logpost),
        "converged": bool(fit.converged),
        "iterations": int(fit.iterations),
    }


def _fit_frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[f.name for f in FIT_SCHEMA.fields])


def fit_per_group(inp: DataFrame, spec: ModelSpec, group_cols: list[str] | None = None) -> DataFrame:
    """Fit ``spec`` separately for every group (by default, every site)."""
    ship_code()
    group_cols = group_cols or ["site_name"]
    cols = spec.required_columns()
    weighted = complete_rows(inp, cols).groupBy(*group_cols, "y", *cols).agg(F.count(F.lit(1)).alias("w"))

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf["y"].to_numpy(dtype=float)
        w = pdf["w"].to_numpy(dtype=float)
        X = spec.design(pdf)
        log_mean, alpha0 = M.start_values(y, w)
        prior_mean = np.array(spec.prior_mean, dtype=float)
        if spec.centre_intercept:
            prior_mean[0] = log_mean
        theta0 = np.zeros(spec.size)
        theta0[0] = log_mean
        fit = M.fit_pooled(M.local_terms(X, y, w), prior_mean, np.array(spec.prior_sd), spec.blocks,
                           theta0, alpha0, spec.alpha_rate)
        site = pdf["site_name"].iloc[0]
        year = pdf["year"].iloc[0] if "year" in pdf.columns else None
        return _fit_frame([_fit_row(spec.name, site, year, int(w.sum()), spec.terms, fit)])

    return weighted.groupBy(*group_cols).applyInPandas(fit_group, FIT_SCHEMA)


def packed(rows: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """Each group as one row, with its rows in the array ``rows``.

    What belongs to a group, such as its fitted parameters, can then be joined once
    per group. Use it for groups whose size the calendar bounds.
    """
    content = F.array_sort(F.collect_list(F.struct(*columns)))
    return rows.groupBy(*group_cols).agg(content.alias("rows"))


def arrays_of(rows: pa.ListArray, number: int) -> dict[str, np.ndarray]:
    """The packed rows of one group, as an array per column."""
    group = rows[number].values
    return {field.name: group.field(k).to_numpy(zero_copy_only=False) for k, field in enumerate(group.type)}


def patterns(inp: DataFrame, spec: ModelSpec, group_cols: list[str]) -> DataFrame:
    """The distinct rows of each group with their number ``w``, packed."""
    cols = spec.required_columns()
    counted = complete_rows(inp, cols).groupBy(*group_cols, "y", *cols).agg(F.count(F.lit(1)).alias("w"))
    return packed(counted, group_cols, ["y", *cols, "w"])


def site_level(terms, theta: np.ndarray, alpha: float, start: float) -> tuple[float, M.Terms]:
    """The best level of one site for given common parameters, and the derivatives there."""
    level = start
    for _ in range(50):
        found = terms(np.append(theta, level), alpha)
        step = (found.grad_theta[-1] - level / specs.SITE_SD**2) / (1 / specs.SITE_SD**2 - found.hess_theta[-1, -1])
        if abs(step) < 1e-10:
            break
        level += float(np.clip(step, -2.0, 2.0))
    return level, found


def start_level(X: np.ndarray, y: np.ndarray, w: np.ndarray, theta: np.ndarray) -> float:
    expected = float((w * np.exp(np.clip(X[:, :-1] @ theta, -50.0, 50.0))).sum())
    return math.log(max(float((w * y).sum()), 0.5) / expected)


def profiled_terms(sites: DataFrame, spec: ModelSpec):
    """The log likelihood of all sites with each site's own level at its best, and its derivatives.

    A level only touches its own site's rows, so every site is eliminated where its
    rows are (a Schur complement). What is added up has the size of the common
    parameters, whatever the number of sites.
    """
    p = spec.size
    ship_code()

    def terms(theta: np.ndarray, alpha: float) -> M.Terms:
        def add_up(batches):
            total = np.zeros(3 + 2 * p + p * p)
            for batch in batches:
                for k, first in enumerate(batch.column("first").to_pylist()):
                    rows = arrays_of(batch.column("rows"), k)
                    X, y, w = spec.design(rows), rows["y"].astype(float), rows["w"].astype(float)
                    if first or not spec.site_level:
                        X = X[:, :p]
                        t = M.local_terms(X, y, w)(theta, alpha)
                        parts = [[t.loglik, t.grad_alpha, t.hess_alpha], t.grad_theta, t.hess_cross, t.hess_theta.ravel()]
                    else:
                        level, t = site_level(M.local_terms(X, y, w), theta, alpha, start_level(X, y, w, theta))
                        own = t.hess_theta[p, p] - 1 / specs.SITE_SD**2
                        with_theta, with_alpha = t.hess_theta[:p, p], t.hess_cross[p]
                        parts = [
                            [t.loglik - level**2 / (2 * specs.SITE_SD**2), t.grad_alpha, t.hess_alpha - with_alpha**2 / own],
                            t.grad_theta[:p], t.hess_cross[:p] - with_theta * with_alpha / own,
                            (t.hess_theta[:p, :p] - np.outer(with_theta, with_theta) / own).ravel(),
                        ]
                    total += np.concatenate(parts)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["at", "value"])

        sums = sites.mapInArrow(add_up, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
        v = np.zeros(3 + 2 * p + p * p)
        for r in sums:
            v[r["at"]] = r["value"]
        return M.Terms(v[0], v[3 : 3 + p], v[3 + 2 * p :].reshape(p, p), v[1], v[2], v[3 + p : 3 + 2 * p])

    return terms


def fit_all_sites(inp: DataFrame, spec: ModelSpec) -> tuple[DataFrame, DataFrame]:
    """Fit one model over all sites.

    Returns the fit of the common parameters (one row without a site), and one row
    per site with its whole parameters: the common ones, then its own level where
    the model has levels. The first site by name (null first) has the level 0.
    """
    spark = inp.sparkSession
    ensure_checkpoint_dir(spark)
    sites = patterns(inp, spec, ["site_name"]).checkpoint()
    first = sites.orderBy(F.col("site_name").asc_nulls_first()).select("site_name").first()
    if first is None:
        raise ValueError("the all-sites model has no complete rows to fit")
    sites = sites.withColumn("first", F.col("site_name").eqNullSafe(F.lit(first["site_name"])))
    row = F.explode("rows").alias("r")
    moments = sites.select(row).agg(
        F.sum("r.w").alias("n"), F.sum(F.col("r.w") * F.col("r.y")).alias("sy"),
        F.sum(F.col("r.w") * F.col("r.y").cast("double") * F.col("r.y")).alias("syy"),
    ).first()
    n = float(moments["n"])
    mean = max(moments["sy"] / n, 1e-3)
    var = max(moments["syy"] / n - mean * mean, 0.0)
    alpha0 = mean * mean / (var - mean) if var > mean * 1.01 else 10.0
    theta0 = np.zeros(spec.size)
    theta0[0] = math.log(mean)
    common = M.fit_pooled(profiled_terms(sites, spec), np.array(spec.prior_mean), np.array(spec.prior_sd), spec.blocks,
                          theta0, float(min(max(alpha0, 0.05), 1e4)), spec.alpha_rate)
    p, theta, alpha = spec.size, common.theta, common.alpha

    def per_site(batches):
        for batch in batches:
            found = []
            for k, (site, is_first) in enumerate(zip(batch.column("site_name").to_pylist(), batch.column("first").to_pylist())):
                rows = arrays_of(batch.column("rows"), k)
                count, one = int(rows["w"].sum()), common
                if spec.site_level:
                    X, y, w = spec.design(rows), rows["y"].astype(float), rows["w"].astype(float)
                    # Common parameters come first, then the level, then alpha. The level follows the others by ``lean``.
                    cov, order = np.zeros((p + 2, p + 2)), [*range(p), p + 1]
                    cov[np.ix_(order, order)] = common.cov
                    level = 0.0
                    if not is_first:
                        level, t = site_level(M.local_terms(X, y, w), theta, alpha, start_level(X, y, w, theta))
                        own = 1 / specs.SITE_SD**2 - t.hess_theta[p, p]
                        lean = np.append(t.hess_theta[:p, p], t.hess_cross[p]) / own
                        cov[p, order] = cov[order, p] = common.cov @ lean
                        cov[p, p] = 1 / own + lean @ common.cov @ lean
                    one = replace(common, theta=np.append(theta, level), cov=cov)
                names = [*spec.terms, *(["site"] if spec.site_level else [])]
                found.append(_fit_row(spec.name, site, None, count, names, one))
            yield pa.RecordBatch.from_pylist(found, schema=to_arrow_schema(FIT_SCHEMA))

    row = _fit_row(spec.name, None, None, int(n), spec.terms, common)
    return spark.createDataFrame([row], FIT_SCHEMA), sites.mapInArrow(per_site, FIT_SCHEMA).checkpoint()


#: Months that a forecast is held against.
FORECAST_MONTHS = 3

BACKTEST = (
    "site_name string, origin date, train_rows long, test_rows long, actual long, forecast double, mean_abs_error double"
)


def backtest_trend(rows: DataFrame, spec: ModelSpec, months: int = FORECAST_MONTHS) -> DataFrame:
    """Refit a trend at every start of a month and compare its forecast with the months that followed.

    ``rows`` has ``site_name``, ``date``, ``y`` and ``t``. Each fit knows only the rows before its
    origin. A site's daily rows are bounded by the calendar, so one task handles a
    site with all its origins, each fit starting from the one before.
    """
    ship_code()
    mean, precision = np.array(spec.prior_mean, dtype=float), np.diag(1.0 / np.array(spec.prior_sd, dtype=float) ** 2)

    def test_site(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date", "y"])
        dates = pd.to_datetime(pdf["date"]).to_numpy()
        y, X, found, start = pdf["y"].to_numpy(float), spec.design(pdf), [], None
        origins = pd.date_range(dates[0], dates[-1], freq="MS")
        for origin in origins[origins > dates[0]]:
            known, end = np.searchsorted(dates, [origin.to_datetime64(), (origin + pd.DateOffset(months=months)).to_datetime64()])
            if known == end:
                continue
            weight = np.ones(known)
            if start is None:
                log_mean, alpha = M.start_values(y[:known], weight)
                start = (np.array([log_mean] + [0.0] * (spec.size - 1)), alpha)
            fit = M.map_fit(M.local_terms(X[:known], y[:known], weight), M.gaussian_prior(mean, precision), *start, spec.alpha_rate)
            start = (fit.theta, fit.alpha)
            expected, actual = np.exp(X[known:end] @ fit.theta), y[known:end]
            found.append((
                pdf["site_name"].iloc[0], origin.date(), known, end - known, int(actual.sum()), expected.sum(), np.abs(expected - actual).mean(),
            ))
        return pd.DataFrame(found, columns=[part.split(" ")[0] for part in BACKTEST.split(", ")])

    return rows.groupBy("site_name").applyInPandas(test_site, BACKTEST)


# Weekday rates -----------------------------------------------------------------

WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


class WeekdayRateSpec:
    """y ~ NB(mu[weekday], phi), mu[d] ~ Gamma(a[day type], b[day type]),
    a ~ HalfNormal(2.5), b ~ Exponential(1), phi ~ Exponential(1). Zeros are kept."""

    name = "weekday_rates"
    terms = [f"log_mu[{d}]" for d in WEEKDAY_NAMES]
    size = 7
    alpha_rate = 1.0
    a_scale = 2.5
    b_rate = 1.0

    def design(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.eye(7)[np.asarray(pdf["weekday"], dtype=int)]

    def required_columns(self) -> list[str]:
        return ["weekday"]


def gamma_prior_update(eta: np.ndarray, variance: np.ndarray, a: float, b_rate: float, a_scale: float) -> tuple[float, float]:
    """EM update of a gamma prior's shape a and rate b, given log rates ``eta`` that are known up to their variances.

    Each rate's posterior is taken for a gamma distribution with that mode and variance of
    its log. The fixed point is then the mode of the marginal likelihood. Without
    the variances it would be the joint mode, which takes noise for spread.
    """
    k, rates, shape = eta.size, float(np.exp(eta).sum()), 1 / variance
    eta = eta + M.digamma(shape) - np.log(shape)
    for _ in range(100):
        b = k * a / (rates + b_rate)
        grad = k * math.log(b) - k * float(M.digamma(a)) + eta.sum() - a / a_scale**2
        hess = -k * float(M.trigamma(a)) - 1.0 / a_scale**2
        new_a = max(a - grad / hess, 1e-6)
        if abs(new_a - a) < 1e-10:
            a = new_a
            break
        a = new_a
    return a, k * a / (rates + b_rate)


def fit_weekday_rates(hist: DataFrame, spec: WeekdayRateSpec | None = None) -> DataFrame:
    """Fit weekday rates per site and year from ``(site_name, year, weekday, y, w)``."""
    ship_code()
    spec = spec or WeekdayRateSpec()
    types = np.array([0, 0, 0, 0, 0, 1, 1])

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf["y"].to_numpy(dtype=float)
        w = pdf["w"].to_numpy(dtype=float)
        X = spec.design(pdf)
        log_mean, alpha0 = M.start_values(y, w)
        theta = np.full(7, log_mean)
        a = np.array([2.0, 2.0])
        b = a / math.exp(log_mean)
        alpha = alpha0
        settled = False
        for _ in range(500):
            a_d, b_d = a[types], b[types]

            def prior(th, a_d=a_d, b_d=b_d):
                e = np.exp(np.clip(th, -50, 50))
                return float((a_d * th - b_d * e).sum()), a_d - b_d * e, np.diag(-b_d * e)

            fit = M.map_fit(M.local_terms(X, y, w), prior, theta, alpha, spec.alpha_rate)
            theta, alpha = fit.theta, fit.alpha
            if settled:
                break
            variance = np.diag(fit.cov)[:7]
            new = [gamma_prior_update(theta[types == t], variance[types == t], a[t], spec.b_rate, spec.a_scale) for t in (0, 1)]
            new_a = np.array([v[0] for v in new])
            new_b = np.array([v[1] for v in new])
            settled = max(np.abs(new_a / a - 1).max(), np.abs(new_b / b - 1).max()) < 1e-6
            a, b = new_a, new_b
        fit.converged = fit.converged and settled
        fit.scales = {"a_weekday": a[0], "b_weekday": b[0], "a_weekend": a[1], "b_weekend": b[1]}
        return _fit_frame([_fit_row(spec.name, pdf["site_name"].iloc[0], pdf["year"].iloc[0], int(w.sum()), spec.terms, fit)])

    return hist.groupBy("site_name", "year").applyInPandas(fit_group, FIT_SCHEMA)


# Periodic hourly profile -------------------------------------------------------------


class PeriodicProfileSpec:
    """ln mu = f[hour], f ~ MVN(0, K), K a periodic kernel of period 24 with
    length scale ``length_scale`` plus white noise 1e-4; phi ~ Exponential with
    mean 3. Zeros are kept."""

    name = "periodic_profile"
    terms = [f"f[{h}]" for h in range(24)]
    size = 24
    alpha_rate = 1.0 / 3.0

    def __init__(self, length_scale: float = 0.1, period: float = 24.0, noise: float = 1e-4):
        self.length_scale = length_scale
        self.period = period
        self.noise = noise

    def kernel(self) -> np.ndarray:
        h = np.arange(24, dtype=float)
        d = np.abs(h[:, None] - h[None, :])
        K = np.exp(-np.sin(np.pi * d / self.period) ** 2 / (2.0 * self.length_scale**2))
        return K + self.noise * np.eye(24)

    def design(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.eye(24)[np.asarray(pdf["hour"], dtype=int)]

    def required_columns(self) -> list[str]:
        return ["hour"]


def fit_periodic_profile(hist: DataFrame, spec: PeriodicProfileSpec | None = None) -> DataFrame:
    """Fit the periodic profile per site and year from ``(site_name, year, hour, y, w)``."""
    ship_code()
    spec = spec or PeriodicProfileSpec()
    precision = np.linalg.inv(spec.kernel())

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf["y"].to_numpy(dtype=float)
        w = pdf["w"].to_numpy(dtype=float)
        log_mean, alpha0 = M.start_values(y, w)
        fit = M.map_fit(M.local_terms(spec.design(pdf), y, w), M.gaussian_prior(np.zeros(24), precision),
                        np.full(24, log_mean), alpha0, spec.alpha_rate, max_iter=200)
        fit.scales = {"length_scale": spec.length_scale}
        return _fit_frame([_fit_row(spec.name, pdf["site_name"].iloc[0], pdf["year"].iloc[0], int(w.sum()), spec.terms, fit)])

    return hist.groupBy("site_name", "year").applyInPandas(fit_group, FIT_SCHEMA)
