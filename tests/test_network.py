"""Gap-free hours, comparisons between sites, wind and unusual days."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from countflow.models import nbmath
from countflow.operators import network as operators
from countflow.plans import analysis, modelling, network
from countflow.session import ensure_checkpoint_dir
from tests.conftest import assert_same_rows, duck

CASES = [
    (network.completed_hourly_counts, network.COMPLETED_HOURS_SQL),
    (network.network_growth, network.NETWORK_GROWTH_SQL),
    (network.similar_sites, network.SIMILAR_SITES_SQL),
]
HOURS = "site_id long, hour_start timestamp_ntz, count_incoming double, count_outgoing double"


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, build, sql):
    assert_same_rows(build(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, sf_odd, build, sql):
    assert_same_rows(build(spark, sf_odd), sql, sf_odd)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_wind_effect_matches_expected_sql(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    expected = {row[:3]: row[3:] for row in duck(source_dir).sql(analysis.WIND_EFFECT_SQL).fetchall()}
    got = {tuple(row[:3]): tuple(row[3:]) for row in analysis.wind_effect(spark, source_dir).collect()}
    assert got and got.keys() == expected.keys()
    same = lambda a, b: a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9)
    assert all(same(a, b) for key in got for a, b in zip(got[key], expected[key]))


def hours_of(spark, weekly: dict[int, list[float | None]]):
    """Hourly rows made up for the test: a site's trips of each week, spread evenly; None leaves the week out."""
    start = dt.datetime(2022, 1, 3)
    rows = [
        (site, start + dt.timedelta(hours=168 * week + hour), float(trips) / 336, float(trips) / 336)
        for site, weeks in weekly.items() for week, trips in enumerate(weeks) if trips is not None for hour in range(168)
    ]
    return spark.createDataFrame(rows, HOURS)


def test_level_shift_agrees_with_a_dense_fit(spark):
    rng = np.random.default_rng(3)
    common = np.exp(rng.normal(8, 0.3, 14))
    weekly = {site: list(common * site * np.exp(rng.normal(0, 0.05, 14))) for site in (1, 2, 3, 4)}
    weekly[2][9:] = [x * 1.5 for x in weekly[2][9:]]
    weekly[3][4] = weekly[4][0] = None
    weekly[5] = [100.0] * 7 + [None] * 7  # too short for a split
    weekly[1].append(500.0)  # a week of one site only
    got = {r.site_id: r for r in operators.level_shifts(hours_of(spark, weekly)).collect()}
    cells = [(s, w, math.log(x)) for s, weeks in weekly.items() for w, x in enumerate(weeks) if x is not None and w < 14]
    design = np.zeros((len(cells), 6 + 14))
    for k, (s, w, _) in enumerate(cells):
        design[k, s] = design[k, 6 + w] = 1
    level = np.array([c[2] for c in cells])
    r = level - design @ np.linalg.lstsq(design, level, rcond=None)[0]
    sites = defaultdict(list)
    for (s, w, _), value in zip(cells, r):
        sites[s].append((w, value))
    assert set(got) == {1, 2, 3, 4}
    for s in got:
        weeks, values = (np.array(x) for x in zip(*sorted(sites[s])))
        left = lambda k: values[:k].var() * k + values[k:].var() * (len(values) - k)
        best = min(range(4, len(values) - 3), key=left)
        assert got[s].shift_week == dt.date(2022, 1, 3) + dt.timedelta(weeks=int(weeks[best])) and got[s].weeks == len(weeks)
        assert got[s].change == pytest.approx(math.exp(values[best:].mean() - values[:best].mean()) - 1)
        assert got[s].explained == pytest.approx(1 - left(best) / (values.var() * len(values)))
    assert got[2].shift_week == dt.date(2022, 3, 7) and got[2].change > 0.3


def test_sites_that_move_alike_have_no_shift(spark):
    assert operators.level_shifts(hours_of(spark, {1: list(range(10, 20)), 2: list(range(100, 200, 10))})).count() == 0
    assert operators.level_shifts(spark.createDataFrame([], HOURS)).count() == 0
    assert operators.similar_sites(spark.createDataFrame([], HOURS)).count() == 0


def test_partners_agree_with_brute_force_in_groups_of_any_size(spark, monkeypatch):
    ensure_checkpoint_dir(spark)
    rng = np.random.default_rng(5)
    weekly = {site: list(rng.integers(100, 9000, 12).astype(float)) for site in range(1, 12)}
    weekly[12] = [3 * x for x in weekly[4]]  # both match every third site equally well
    weekly[13] = [500.0] * 12
    weekly[14] = [500.0] * 11 + [90_000.0]  # constant where its partner below has days
    weekly[6][-1] = None
    weekly[7][3:] = [None] * 9  # too few days for any partner
    hours = hours_of(spark, weekly).checkpoint()
    expected = {}
    for site, own in weekly.items():
        found = []
        for other, theirs in weekly.items():
            both = [(a, b) for a, b in zip(own, theirs) if a is not None and b is not None]
            one, two = np.array(both).T
            if other != site and len(both) >= 4 and np.ptp(one) > 0 and np.ptp(two) > 0:
                found.append((-round(float(np.corrcoef(one, two)[0, 1]), 10), other, 7 * len(both)))
        for rank, (r, other, days) in enumerate(sorted(found)[:5], 1):
            expected[site, rank] = (other, -r, days)
    for size in (256, 3):
        monkeypatch.setattr(operators, "SITES_AT_ONCE", size)
        got = {(r.site_id, r.rank): (r.other_site_id, r.correlation, r.common_days) for r in operators.similar_sites(hours).collect()}
        assert got == expected


def test_tails_agree_with_summed_probabilities():
    for mu, alpha in ((0.5, 0.3), (40.0, 6.0), (900.0, 25.0)):
        share = np.exp(nbmath.nb_loglik(np.arange(20_000.0), mu, alpha))
        for y in (0, 1, 7, 60, 900, 2500):
            low, high = nbmath.nb_tails(np.array([float(y)]), np.array([mu]), np.array([alpha]))
            assert low[0] == pytest.approx(share[: y + 1].sum(), rel=1e-7)
            assert high[0] == pytest.approx(share[y:].sum(), rel=1e-7, abs=1e-300)


def test_unusual_days_share_the_expected_counts(spark, sf_small):
    expected = {(r.site_name, r.date): r for r in modelling.expected_daily_counts(spark, sf_small).collect()}
    found = {(r.site_name, r.date): r for r in modelling.unusual_day_scores(spark, sf_small).collect()}
    assert expected.keys() == {key for key, r in found.items() if r.count_outgoing > 0}
    for key, r in found.items():
        assert 0 <= r.p_at_most <= 1 and 0 <= r.p_at_least <= 1 and r.p_at_most + r.p_at_least >= 1 - 1e-9
        if key in expected:
            assert r.mu == pytest.approx(expected[key].mu, rel=1e-6) and r.alpha == pytest.approx(expected[key].alpha, rel=1e-6)
        else:
            assert r.p_at_least == 1
