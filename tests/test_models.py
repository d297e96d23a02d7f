"""Model numerics, fits, predictions and comparison on made-up data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from countflow.functions.stats import lgamma as lgamma_col
from countflow.functions.stats import nb_loglik as nb_loglik_col
from countflow.models import compare, draws, fit, nbmath, predict, specs


def test_numpy_special_functions_match_math():
    xs = np.array([0.02, 0.5, 1.0, 3.7, 12.0, 250.5, 1e5])
    assert np.max(np.abs(nbmath.lgamma(xs) - [math.lgamma(x) for x in xs])) < 1e-9
    h = 1e-5
    numeric = (nbmath.lgamma(xs + h) - nbmath.lgamma(xs - h)) / (2 * h)
    assert np.allclose(nbmath.digamma(xs), numeric, rtol=1e-6, atol=1e-5)
    numeric2 = (nbmath.digamma(xs + h) - nbmath.digamma(xs - h)) / (2 * h)
    assert np.allclose(nbmath.trigamma(xs), numeric2, rtol=1e-5, atol=1e-4)


def test_column_lgamma_and_loglik(spark):
    rows = spark.range(1).select(
        lgamma_col(F.lit(0.3)).alias("a"), lgamma_col(F.lit(42.0)).alias("b"),
        nb_loglik_col(F.lit(3), F.lit(2.0), F.lit(2.0)).alias("ll"),
    ).first()
    assert abs(rows.a - math.lgamma(0.3)) < 1e-9
    assert abs(rows.b - math.lgamma(42.0)) < 1e-9
    assert abs(rows.ll - math.log(1 / 8)) < 1e-9


def test_gradient_and_hessian_match_finite_differences():
    rng = np.random.default_rng(3)
    X = np.column_stack([np.ones(50), rng.normal(size=50)])
    y = rng.poisson(5, size=50).astype(float)
    w = rng.integers(1, 3, size=50).astype(float)
    terms = nbmath.local_terms(X, y, w)
    theta, alpha, h = np.array([1.4, 0.2]), 3.0, 1e-6
    t = terms(theta, alpha)
    for j in range(2):
        e = np.zeros(2)
        e[j] = h
        assert abs((terms(theta + e, alpha).loglik - terms(theta - e, alpha).loglik) / (2 * h) - t.grad_theta[j]) < 1e-4
        g = (terms(theta + e, alpha).grad_theta - terms(theta - e, alpha).grad_theta) / (2 * h)
        assert np.allclose(g, t.hess_theta[:, j], atol=1e-4)
    ga = (terms(theta, alpha + h).loglik - terms(theta, alpha - h).loglik) / (2 * h)
    assert abs(ga - t.grad_alpha) < 1e-4
    ha = (terms(theta, alpha + h).grad_alpha - terms(theta, alpha - h).grad_alpha) / (2 * h)
    assert abs(ha - t.hess_alpha) < 1e-3
    hx = (terms(theta, alpha + h).grad_theta - terms(theta, alpha - h).grad_theta) / (2 * h)
    assert np.allclose(hx, t.hess_cross, atol=1e-4)


def _simulated_panel(spark, sites=6, days=1200, seed=7):
    """A made-up daily panel from the weather model with known parameters."""
    rng = np.random.default_rng(seed)
    start = dt.date(2020, 1, 1)
    rows = []
    for s in range(sites):
        weekday_effect = rng.normal(0, 0.2, 7)
        month_effect = rng.normal(0, 0.2, 12)
        for d in range(days):
            day = start + dt.timedelta(days=d)
            t = (day - dt.date(2018, 1, 1)).days / 365.25
            rain, wind, temp = rng.exponential(1.0), rng.normal(), rng.normal()
            eta = 5.3 + 0.05 * t + weekday_effect[day.weekday()] + month_effect[day.month - 1] - 0.15 * rain - 0.08 * wind + 0.10 * temp
            mu = math.exp(eta)
            y = rng.poisson(rng.gamma(10.0, mu / 10.0))
            rows.append((f"site{s}", dt.datetime(day.year, day.month, day.day), int(y), t, day.weekday(), day.month - 1, rain, wind, temp))
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["site_name", "key", "y", "t", "weekday", "month", "rain", "wind", "temp"])
    )


def test_weather_model_recovers_known_slopes(spark):
    panel = _simulated_panel(spark)
    fits = {r.site_name: r for r in fit.fit_per_group(panel, specs.weather()).collect()}
    assert len(fits) == 6
    for r in fits.values():
        est = dict(zip(r.terms, r.estimate))
        assert abs(est["beta_rain"] + 0.15) < 0.04
        assert abs(est["beta_wind"] + 0.08) < 0.04
        assert abs(est["beta_temp"] - 0.10) < 0.04
        assert 5.0 < r.alpha < 20.0
        assert r.converged


def test_trend_fit_is_a_stationary_point_of_the_posterior(spark):
    panel = _simulated_panel(spark, sites=2, days=400, seed=11)
    r = fit.fit_per_group(panel, specs.trend()).filter(F.col("site_name") == "site0").first()
    data = panel.filter(F.col("site_name") == "site0").toPandas()
    y, t = data["y"].to_numpy(float), data["t"].to_numpy(float)

    def objective(g, b, a):
        ll = nbmath.nb_loglik(y, np.exp(g + b * t), a).sum()
        return ll - 0.5 * (g / 5.0) ** 2 - 0.5 * (b / 0.1) ** 2 - a

    g, b = r.estimate
    h = 1e-5
    for d in [(h, 0, 0), (0, h, 0), (0, 0, h)]:
        up = objective(g + d[0], b + d[1], r.alpha + d[2])
        down = objective(g - d[0], b - d[1], r.alpha - d[2])
        assert abs((up - down) / (2 * h)) < 1e-2


def test_predictive_interval_example(spark):
    draws = spark.createDataFrame(
        [("m", "s", None, None, dt.datetime(2022, 1, 1), 5, [1, 2, 3, 4, 5, 6, 7, 8, 9, 100])],
        "model string, site_name string, year int, unit string, key timestamp_ntz, y bigint, draws array<bigint>",
    )
    r = predict.predictive_summary(draws, 0.8).first()
    assert (r.hdi_low, r.hdi_high, r.mean) == (1, 9, 14.5)


def test_psis_loo_is_close_to_exact_for_well_behaved_draws():
    rng = np.random.default_rng(5)
    ll = rng.normal(-3.0, 0.1, 400)
    elpd, lppd, k = predict.psis_loo(ll)
    assert elpd <= lppd + 1e-12
    assert abs(elpd - lppd) < 0.05
    assert k < 0.7


def scored(panel, models):
    """Scores of models fitted per site, on the distinct rows of the last one."""
    packs, scores = fit.patterns(panel, models[-1], ["site_name"]), None
    for spec in models:
        one = predict.loo_scores(packs, fit.fit_per_group(panel, spec), spec, n_draws=200)
        scores = one if scores is None else scores.unionByName(one)
    return scores


def test_comparison_ranks_the_generating_model_first(spark):
    panel = _simulated_panel(spark, sites=2, days=600, seed=13)
    table = compare.compare_models(scored(panel, [specs.trend(), specs.weather()])).collect()
    for site in ("site0", "site1"):
        ranks = {r.model: r for r in table if r.site_name == site}
        assert ranks["weather"].rank == 0
        assert ranks["weather"].weight > 0.9
        assert abs(sum(r.weight for r in ranks.values()) - 1.0) < 1e-6


def test_parameter_summary_intervals(spark):
    panel = _simulated_panel(spark, sites=1, days=300, seed=17)
    summary = compare.parameter_summary(fit.fit_per_group(panel, specs.trend())).collect()
    terms = {r.term: r for r in summary}
    assert set(terms) == {"gamma", "beta", "alpha"}
    for r in summary:
        assert r.lower_94 < r.estimate < r.upper_94
        assert abs((r.upper_94 - r.estimate) - compare.Z94 * r.sd) < 1e-9


def test_periodic_kernel_is_periodic_and_positive_definite():
    K = fit.PeriodicProfileSpec().kernel()
    assert np.allclose(K, K.T)
    assert np.allclose(K[0, 1], K[0, 23])
    assert np.all(np.linalg.eigvalsh(K) > 0)


def test_repeated_rows_and_nameless_sites_are_compared(spark):
    """Twice the same rows: the best model is as much better again, and its standard error grows by the root of two."""
    panel = _simulated_panel(spark, sites=1, days=300, seed=19).withColumn("site_name", F.lit(None).cast("string"))
    packs = fit.patterns(panel, specs.weather(), ["site_name"])
    doubled = fit.patterns(panel.unionAll(panel), specs.weather(), ["site_name"])
    fits = [(spec, fit.fit_per_group(panel, spec)) for spec in (specs.trend(), specs.weather())]
    tables = []
    for rows in (packs, doubled):
        first, second = [predict.loo_scores(rows, fitted, spec, n_draws=100) for spec, fitted in fits]
        tables.append({r.model: r for r in compare.compare_models(first.unionByName(second)).collect()})
    once, twice = (table["trend"] for table in tables)
    assert once.site_name is None and once.rank == 1 and once.dse > 0 and once.settled
    assert (twice.n, twice.elpd_diff) == (2 * once.n, pytest.approx(2 * once.elpd_diff))
    assert twice.dse == pytest.approx(once.dse * math.sqrt(2))
    assert 0.8 < once.coverage_90 <= 1


def test_stacking_weights_are_optimal():
    rng = np.random.default_rng(3)
    for k in (1, 2, 4):
        elpd, w = rng.normal(-3, 1, (300, k)), rng.integers(1, 4, 300).astype(float)
        best, settled = compare.stacking_weights(lambda v: compare.log_density(elpd, w, v), k)
        value = compare.log_density(elpd, w, best)[0]
        assert settled and best.min() >= 0 and best.sum() == pytest.approx(1)
        assert all(compare.log_density(elpd, w, v)[0] <= value + 1e-6 for v in rng.dirichlet(np.ones(k), 200))


def test_drawn_counts_have_the_right_distribution():
    keys = draws.cell_keys(np.arange(200), 1000, 0)
    for mean, alpha in [(0.4, 0.5), (6.0, 2.0), (250.0, 12.0)]:
        counts = draws.negative_binomial(np.full(keys.shape, mean), np.float64(alpha), keys)
        values, shares = np.unique(counts, return_counts=True)
        expected = np.exp(nbmath.nb_loglik(values, mean, alpha))
        assert abs(shares / counts.size - expected).max() < 0.005
        assert counts.mean() == pytest.approx(mean, rel=0.02)
        assert counts.var() == pytest.approx(mean + mean**2 / alpha, rel=0.04)


def test_draws_do_not_depend_on_partitions(spark):
    """Repeated rows get draws of their own, and every row keeps its draws however the rows are dealt out."""
    panel = _simulated_panel(spark, sites=2, days=40, seed=23)
    panel = panel.unionAll(panel.filter("t < 2.01"))
    fits = fit.fit_per_group(panel, specs.trend())
    once, again = [
        sorted((r.site_name, r.key, tuple(r.draws)) for r in predict.predictive_draws(rows, fits, specs.trend(), n_draws=20).collect())
        for rows in (panel, panel.repartition(7))
    ]
    assert once == again and len(set(once)) == panel.count()


def test_all_sites_model_agrees_with_a_dense_fit(spark):
    panel = _simulated_panel(spark, sites=5, days=150, seed=29).withColumn("y", (F.col("y") * (1 + F.crc32("site_name") % 3)).cast("long"))
    panel = panel.withColumn("site_name", F.when(F.col("site_name") != "site3", F.col("site_name")))
    spec = specs.all_sites()
    common, sites = fit.fit_all_sites(panel, spec)
    common, levels = common.first(), {r.site_name: r for r in sites.collect()}

    rows = panel.toPandas()
    names = sorted(set(rows["site_name"].dropna()))
    own = np.column_stack([(rows["site_name"] == name).to_numpy(float) for name in names])
    X = np.column_stack([spec.design(rows)[:, :-1], own])
    dense = nbmath.fit_pooled(
        nbmath.local_terms(X, rows["y"].to_numpy(float), np.ones(len(rows))), np.zeros(X.shape[1]),
        np.array(spec.prior_sd + [specs.SITE_SD] * len(names)), spec.blocks,
        np.append(math.log(rows["y"].mean()), np.zeros(X.shape[1] - 1)), 5.0, spec.alpha_rate,
    )
    assert common.converged and common.alpha == pytest.approx(dense.alpha, rel=1e-4)
    assert np.allclose(common.estimate, dense.theta[: spec.size], atol=1e-4)
    assert np.allclose(common.sd, np.sqrt(np.diag(dense.cov))[: spec.size], rtol=1e-3)
    for k, name in enumerate(names):
        assert levels[name].estimate[-1] == pytest.approx(dense.theta[spec.size + k], abs=1e-4)
        assert levels[name].sd[-1] == pytest.approx(math.sqrt(dense.cov[spec.size + k, spec.size + k]), rel=1e-3)
    assert levels[None].estimate[-1] == 0.0


def test_pooling_scales_settle(spark):
    r = fit.fit_per_group(_simulated_panel(spark, sites=1, days=900, seed=31), specs.month_pooled()).first()
    assert r.converged
    cov, est = np.array(r.cov), np.array(r.estimate)
    for name, idx, h in specs.month_pooled().blocks:
        assert nbmath.pooled_scale_update(est[idx], np.diag(cov)[idx], h) == pytest.approx(r.scales[name], rel=1e-3)


def test_gamma_prior_of_noisy_rates_is_recovered():
    """Rates from a known prior, seen through known noise on the log scale."""
    rng = np.random.default_rng(37)
    rates = rng.gamma(1.8, 1 / 0.02, 20_000)
    variance = np.full(len(rates), 0.04)
    seen = np.log(rates) + rng.normal(0, 0.2, len(rates))
    # The best guess of a noisy log rate leans to the mean of all.
    spread = seen.var() - 0.04
    guess, left = seen.mean() + (seen - seen.mean()) * spread / seen.var(), variance * spread / seen.var()
    a, b = fit.gamma_prior_update(guess, left, 1.0, 1.0, 2.5)
    for _ in range(50):
        a, b = fit.gamma_prior_update(guess, left, a, 1.0, 2.5)
    assert a == pytest.approx(1.8, rel=0.1) and b == pytest.approx(0.02, rel=0.12)


def test_predicted_counts_agree_with_draws():
    values, shares, mean, sd = predict.count_shares(3.0, 0.1, 4.0)
    rng = np.random.default_rng(41)
    mu = np.exp(rng.normal(3.0, 0.1, 400_000))
    drawn = rng.poisson(rng.gamma(4.0, mu / 4.0))
    assert shares.sum() > 0.99 and drawn.mean() == pytest.approx(mean, rel=0.01) and drawn.std() == pytest.approx(sd, rel=0.01)
    assert np.abs(np.bincount(drawn, minlength=values[-1] + 1)[values] / len(drawn) - shares).max() < 0.001


def test_backtest_refits_at_every_month(spark):
    panel = _simulated_panel(spark, sites=2, days=200, seed=43).select("site_name", F.to_date("key").alias("date"), "y", "t")
    panel = panel.filter("NOT (site_name = 'site1' AND date BETWEEN '2020-02-10' AND '2020-05-31')")
    found = {(r.site_name, str(r.origin)): r for r in fit.backtest_trend(panel, specs.trend()).collect()}
    assert [o for s, o in sorted(found) if s == "site0"] == [f"2020-0{m}-01" for m in range(2, 8)]
    assert ("site1", "2020-03-01") not in found and ("site1", "2020-04-01") in found
    r = found["site0", "2020-04-01"]
    known = panel.filter("site_name = 'site0' AND date < '2020-04-01'")
    one = fit.fit_per_group(known, specs.trend()).first()
    later = panel.filter("site_name = 'site0' AND date >= '2020-04-01' AND date < '2020-07-01'").toPandas()
    mu = np.exp(one.estimate[0] + one.estimate[1] * later["t"])
    assert (r.train_rows, r.test_rows, r.actual) == (91, 91, later["y"].sum())
    assert r.forecast == pytest.approx(mu.sum(), rel=1e-6) and r.mean_abs_error == pytest.approx((mu - later["y"]).abs().mean(), rel=1e-6)


def test_summary_of_draws(spark):
    draws = [[3, 1, 2, 9, 1, 1, 2, 1, 1, 1], [5], []]
    rows = [("m", "s", None, None, k, d) for k, d in enumerate(draws)]
    found = predict.predictive_summary(spark.createDataFrame(rows, predict.DRAWS_SCHEMA), 0.8).orderBy("y").collect()
    assert [(r["mean"], r.hdi_low, r.hdi_high) for r in found] == [(2.2, 1, 3), (5.0, 5, 5), (None, None, None)]
