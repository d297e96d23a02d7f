"""Model specifications: design, priors, pooled blocks and the Spark-side
linear predictor of each negative-binomial model.

Every model reads a standard model input with columns ``site_name``, ``key``
(the row's date or time), ``y`` (the outgoing count), ``t`` (elapsed years),
``weekday``, ``month``, ``rain``, ``wind`` and ``temp``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = 7
MONTHS = 12
WEATHER = ["rain", "wind", "temp"]


@dataclass
class ModelSpec:
    name: str
    terms: list[str]
    prior_mean: list[float]
    prior_sd: list[float]
    blocks: list[tuple[str, list[int], float]] = field(default_factory=list)
    alpha_rate: float = 1.0
    # Replace the intercept prior mean by the log of the group's mean count.
    centre_intercept: bool = False
    uses: list[str] = field(default_factory=list)
    # The last parameter is the level of the row's own site, in a model of all sites.
    site_level: bool = False

    @property
    def size(self) -> int:
        return len(self.terms)

    def design(self, rows: Mapping[str, np.ndarray]) -> np.ndarray:
        """The design matrix of rows given as one array per column."""
        t = np.asarray(rows["t"], dtype=float)
        cols = [np.ones(len(t)), t]
        if "weekday" in self.uses:
            cols += list(np.eye(WEEKDAYS)[np.asarray(rows["weekday"], dtype=int)].T)
        if "month" in self.uses:
            cols += list(np.eye(MONTHS)[np.asarray(rows["month"], dtype=int)].T)
        if "weather" in self.uses:
            cols += [np.asarray(rows[c], dtype=float) for c in WEATHER]
        if self.site_level:
            cols.append(np.ones(len(t)))
        return np.column_stack(cols)

    def predictor(self, theta: Column) -> Column:
        """Linear predictor of a row, given the fitted estimate array."""
        eta = F.get(theta, 0) + F.get(theta, 1) * F.col("t")
        offset = 2
        if "weekday" in self.uses:
            eta = eta + F.get(theta, F.lit(offset) + F.col("weekday"))
            offset += WEEKDAYS
        if "month" in self.uses:
            eta = eta + F.get(theta, F.lit(offset) + F.col("month"))
            offset += MONTHS
        if "weather" in self.uses:
            for i, c in enumerate(WEATHER):
                eta = eta + F.get(theta, offset + i) * F.col(c)
            offset += len(WEATHER)
        return eta + F.get(theta, offset) if self.site_level else eta

    def weather_part(self, theta: Column) -> Column:
        """The share of the linear predictor that comes from the weather."""
        offset = self.size - len(WEATHER)
        first, *others = [F.get(theta, offset + i) * F.col(c) for i, c in enumerate(WEATHER)]
        return sum(others, first)

    def required_columns(self) -> list[str]:
        cols = ["t"]
        if "weekday" in self.uses:
            cols.append("weekday")
        if "month" in self.uses:
            cols.append("month")
        if "weather" in self.uses:
            cols += WEATHER
        return cols


def _weekday_terms() -> list[str]:
    return [f"weekday[{d}]" for d in range(WEEKDAYS)]


def _month_terms() -> list[str]:
    return [f"month[{m}]" for m in range(MONTHS)]


def trend(centre: bool = False) -> ModelSpec:
    """ln mu = gamma + beta t; gamma ~ N(0, 5), beta ~ N(0, 0.1), alpha ~ Exp(1)."""
    return ModelSpec("trend", ["gamma", "beta"], [0.0, 0.0], [5.0, 0.1], centre_intercept=centre)


def weekday_pooled(centre: bool = False, single_scale: bool = False) -> ModelSpec:
    """Trend plus weekday effects ~ N(0, sigma[day type]), sigma ~ HN(0.25);
    gamma ~ N(5.3, 0.15). With ``single_scale`` one sigma serves all days."""
    terms = ["gamma", "beta"] + _weekday_terms()
    idx = list(range(2, 2 + WEEKDAYS))
    blocks = [("sigma_weekday", idx, 0.25)] if single_scale else [
        ("sigma_workday", idx[:5], 0.25), ("sigma_weekend", idx[5:], 0.25),
    ]
    return ModelSpec(
        "weekday_single_scale" if single_scale else "weekday_pooled",
        terms, [5.3, 0.0] + [0.0] * WEEKDAYS, [0.15, 0.1] + [1.0] * WEEKDAYS,
        blocks=blocks, centre_intercept=centre, uses=["weekday"],
    )


def month_pooled(centre: bool = False) -> ModelSpec:
    """The weekday model plus month effects ~ N(0, sigma_m), sigma_m ~ HN(0.25)."""
    base = weekday_pooled(centre)
    start = base.size
    return ModelSpec(
        "month_pooled", base.terms + _month_terms(),
        base.prior_mean + [0.0] * MONTHS, base.prior_sd + [1.0] * MONTHS,
        blocks=base.blocks + [("sigma_month", list(range(start, start + MONTHS)), 0.25)],
        centre_intercept=centre, uses=["weekday", "month"],
    )


def weather(centre: bool = False) -> ModelSpec:
    """The month model plus slopes on log rain, wind z and temperature z ~ N(0, 0.1)."""
    base = month_pooled(centre)
    return ModelSpec(
        "weather", base.terms + ["beta_rain", "beta_wind", "beta_temp"],
        base.prior_mean + [0.0] * 3, base.prior_sd + [0.1] * 3,
        blocks=base.blocks, centre_intercept=centre, uses=["weekday", "month", "weather"],
    )


def nested_suite(centre: bool = False) -> list[ModelSpec]:
    """The four nested models of a suite, simplest first."""
    return [trend(centre), weekday_pooled(centre), month_pooled(centre), weather(centre)]


def all_sites(effects: bool = True) -> ModelSpec:
    """One model over all sites: trend, and with ``effects`` a random month intercept, log rain, raw wind and temperature.

    Explicit wide priors: intercept ~ N(0, 10), slopes ~ N(0, 1), month effects
    ~ N(0, sigma_m) with sigma_m ~ HN(1). With ``effects``, each site but the first
    also has a level of its own, ~ N(0, ``SITE_SD``); see ``fit.fit_all_sites``.
    """
    if not effects:
        return ModelSpec("multi_site_trend", ["gamma", "beta"], [0.0, 0.0], [10.0, 1.0])
    return ModelSpec(
        "multi_site", ["gamma", "beta", *_month_terms(), "beta_rain", "beta_wind", "beta_temp"],
        [0.0] * (5 + MONTHS), [10.0, 1.0] + [1.0] * (3 + MONTHS),
        blocks=[("sigma_month", list(range(2, 2 + MONTHS)), 1.0)], uses=["month", "weather"], site_level=True,
    )


#: Prior deviation of a site's level from that of the first site, on the log scale.
SITE_SD = 5.0
