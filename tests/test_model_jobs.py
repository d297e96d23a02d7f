"""The model jobs run end to end on the small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from countflow.models import nbmath
from countflow.plans import features, modelling


@pytest.fixture(scope="module")
def frame(spark, sf_small):
    return features.daily_model_frame(spark, sf_small).toPandas()


@pytest.fixture(scope="module")
def trends(spark, sf_small):
    return {r.site_name: r for r in modelling.fit_trend(spark, sf_small).collect()}


def test_trend_predictions_follow_the_fits(spark, sf_small, frame, trends):
    means = {(r.site_name, r.date): r for r in modelling.trend_mean_prediction(spark, sf_small).collect()}
    scores = {(r.site_name, r.date): r.loglik for r in modelling.trend_pointwise_loglik(spark, sf_small).collect()}
    assert len(means) == len(scores) == len(frame)
    for row in frame.itertuples():
        one, found = trends[row.site_name], means[row.site_name, row.date]
        mu = math.exp(one.gamma + one.beta * row.time_in_years)
        assert found.mu == pytest.approx(mu) and found.count_outgoing == row.count_outgoing
        assert scores[row.site_name, row.date] == pytest.approx(float(nbmath.nb_loglik(row.count_outgoing, mu, one.alpha)), abs=1e-6)


def test_forecast_covers_three_months(spark, sf_small, frame, trends):
    rows = modelling.trend_forecast_three_months(spark, sf_small).fillna("", ["site_name"]).toPandas()
    last = frame.fillna({"site_name": ""}).groupby("site_name")["date"].max()
    spans = rows.groupby("site_name")["date"].agg(["min", "max", "count"])
    assert set(spans.index) == {site or "" for site in trends}
    for site, span in spans.iterrows():
        assert (span["min"] - last[site]).days == 1 and 89 <= (span["max"] - last[site]).days == span["count"] <= 92


def test_expected_counts_are_the_mode_at_their_scales(spark, sf_small, frame):
    """No coefficient can be moved to a better posterior; the factor is what the weather terms add."""
    found = modelling.expected_daily_counts(spark, sf_small).toPandas().merge(frame, on=["site_name", "date"], suffixes=("", "_frame"))
    assert len(found) == len(frame.dropna(subset=["wind_speed_z", "temperature_z"]))
    site = found[found["site_name"] == found["site_name"].value_counts().index[0]]
    y, mu, alpha = site["count_outgoing"].to_numpy(float), site["mu"].to_numpy(), site["alpha"].iloc[0]
    weather = site[["log_total_rainfall", "wind_speed_z", "temperature_z"]].to_numpy(float)
    slopes = np.linalg.lstsq(weather, np.log(site["weather_factor"].to_numpy()), rcond=None)[0]
    assert np.allclose(weather @ slopes, np.log(site["weather_factor"]), atol=1e-8)
    pull = alpha * (y - mu) / (alpha + mu)
    # At the mode, the pull of the data on each slope equals that of its prior.
    assert np.allclose(weather.T @ pull, slopes / 0.1**2, atol=1e-3)
    level = np.log(mu) - weather @ slopes
    for days, scale in ((site["weekday"] < 5, site["sigma_weekday"]), (site["weekday"] >= 5, site["sigma_weekend"])):
        assert scale.nunique() == 1 and scale.iloc[0] > 0 and np.isfinite(level[days.to_numpy()]).all()


@pytest.mark.parametrize("job", [
    modelling.fit_multi_site, modelling.fit_weekday_single_scale, modelling.fit_weekday_rates, modelling.fit_periodic_profile,
])
def test_fits_report_every_parameter(spark, sf_small, job):
    rows = job(spark, sf_small).collect()
    fitted = [r for r in rows if r.sd is not None]
    assert fitted and all(r.lower_94 <= r.estimate <= r.upper_94 for r in fitted)


@pytest.mark.parametrize("job,models", [
    (modelling.model_comparison, 4), (modelling.daily_model_suite, 4), (modelling.hourly_model_suite, 4), (modelling.multi_site_model_suite, 2),
])
def test_suites_rank_every_model(spark, sf_small, job, models):
    rows = job(spark, sf_small).toPandas()
    for _, group in rows.groupby("site_name", dropna=False):
        assert sorted(group["rank"]) == list(range(models))
        assert group["weight"].sum() == pytest.approx(1) and group["settled"].all() and group["n"].nunique() == 1
        assert (group.sort_values("rank")["elpd_diff"].diff().dropna() >= 0).all()


def test_predictive_checks_hold_both_series(spark, sf_small):
    weekdays = modelling.weekday_predictive_check(spark, sf_small)
    counts = {r.series: r["count"] for r in weekdays.groupBy("series").count().collect()}
    assert counts["observed"] == counts["predicted"] > 0
    hours = modelling.hourly_predictive_check(spark, sf_small)
    shares = hours.groupBy("site_name", "year", "hour", "series").agg(F.sum("share").alias("all")).collect()
    assert all(0.9 < r["all"] < 1 + 1e-9 for r in shares) and {r.series for r in shares} == {"observed", "predicted"}


def test_intervals_cover_most_counts(spark, sf_small):
    rows = modelling.predictive_interval(spark, sf_small).toPandas()
    assert 0.75 < ((rows["hdi_low"] <= rows["y"]) & (rows["y"] <= rows["hdi_high"])).mean() <= 1
