"""Published tables and datasets against expected-result SQL run by DuckDB."""

from __future__ import annotations

import pytest

from countflow.plans import datasets as D
from countflow.plans import preprocess as P
from tests.conftest import assert_same_rows

CASES = [
    ("counter_data", P.counter_data_frame, P.COUNTER_DATA_SQL),
    ("wind", lambda s, d: P.weather_frame(s, d, "wind"), P.WEATHER_WIND_SQL),
    ("rain", lambda s, d: P.weather_frame(s, d, "rain"), P.WEATHER_RAIN_SQL),
    ("temp", lambda s, d: P.weather_frame(s, d, "temp"), P.WEATHER_TEMP_SQL),
    ("holidays", P.holidays_frame, P.HOLIDAYS_SQL),
    ("combined", D.weather_combined_frame, D.COMBINED_WEATHER_SQL),
    ("hourly", D.hourly_frame, D.HOURLY_COUNTS_SQL),
    ("hourly_first_row", lambda s, d: D.hourly_frame(s, d, time_mode="first_row"), D.HOURLY_COUNTS_FIRST_ROW_SQL),
    ("daily", D.daily_frame, D.DAILY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_small, name, build, sql):
    assert_same_rows(build(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name,build,sql", [CASES[0], CASES[8]], ids=["counter_data", "daily"])
def test_matches_expected_sql_on_odd_rows(spark, sf_odd, name, build, sql):
    assert_same_rows(build(spark, sf_odd), sql, sf_odd)
