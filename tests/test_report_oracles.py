"""Quality reports, profiles, analyses and model frames against expected-result SQL."""

from __future__ import annotations

import pytest

from countflow.plans import analysis as A
from countflow.plans import profiles as PR
from countflow.plans.preprocess import COUNTER_DATA_SQL
from tests.conftest import assert_same_rows, duck


def test_quantiles_within_rank_error(spark, sf_small):
    got = {(r.site_name, r.hour): r for r in PR.hourly_count_quantiles_approx(spark, sf_small).collect()}
    con = duck(sf_small)
    groups = con.sql(
        f"WITH c AS ({COUNTER_DATA_SQL}) SELECT site_name, hour, list_sort(list(count_outgoing)) FROM c "
        "WHERE record_time IS NOT NULL AND count_outgoing IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(groups) == len(got)
    for site, hour, xs in groups:
        row = got[(site, hour)]
        n = len(xs)
        assert row.n == n
        for q, value in [(0.5, row.q50), (0.9, row.q90), (0.99, row.q99)]:
            # Ranks (1-based) held by the returned value among the sorted counts.
            lo = xs.index(value) + 1
            hi = n - xs[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (site, hour, q, value)


@pytest.mark.parametrize("build,sql", [(A.rain_travel_timing, A.RAIN_TIMING_SQL)])
def test_matches_expected_sql_on_odd_rows(spark, sf_odd, build, sql):
    assert_same_rows(build(spark, sf_odd), sql, sf_odd)
