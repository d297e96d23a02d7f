"""Count profile jobs over the reconciled counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countflow.operators import profiles
from countflow.plans.preprocess import COUNTER_DATA_SQL, counter_data_frame


def hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.hourly_profile(counter_data_frame(spark, source_dir))


def hour_of_week_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.hour_of_week_profile(counter_data_frame(spark, source_dir))


def hourly_count_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.hourly_count_histogram(counter_data_frame(spark, source_dir))


def weekday_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.weekday_count_distribution(counter_data_frame(spark, source_dir))


def hourly_count_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.hourly_count_bands(counter_data_frame(spark, source_dir))


def observed_count_hdi(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.observed_count_hdi(counter_data_frame(spark, source_dir))


def hourly_count_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.hourly_count_quantiles(counter_data_frame(spark, source_dir))


def peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.peak_hours(profiles.hourly_profile(counter_data_frame(spark, source_dir)))


# Expected-result SQL (DuckDB dialect) over the raw tables registered as views.

_TIMED = f"WITH counter_data AS ({COUNTER_DATA_SQL}), timed AS (SELECT * FROM counter_data WHERE record_time IS NOT NULL)"



def _twelve_hour_sql(h: str) -> str:
    return f"(CAST((({h} + 11) % 12) + 1 AS VARCHAR) || CASE WHEN {h} < 12 THEN 'am' ELSE 'pm' END)"


HOURLY_PROFILE_SQL = f"""
{_TIMED}, prof AS (
  SELECT site_name, CAST(weekday >= 5 AS INTEGER) AS day_type, hour,
         avg(count_incoming) AS mean_incoming, avg(count_outgoing) AS mean_outgoing, count(*) AS rows
  FROM timed GROUP BY ALL
)
SELECT site_name, day_type, hour,
       {_twelve_hour_sql('hour')} || ' --> ' || {_twelve_hour_sql('((hour + 1) % 24)')} AS hour_label,
       mean_incoming, mean_outgoing, rows
FROM prof
"""

HOUR_OF_WEEK_SQL = f"""
{_TIMED}
SELECT site_name, CAST(24 * weekday + hour AS INTEGER) AS hour_of_week,
       avg(count_incoming) AS mean_incoming, avg(count_outgoing) AS mean_outgoing,
       count(DISTINCT CAST(record_time AS DATE)) AS days
FROM timed GROUP BY ALL
"""

HISTOGRAM_SQL = f"""
{_TIMED}, h AS (
  SELECT site_name, year, hour, count_outgoing AS value, count(*) AS rows
  FROM timed WHERE count_outgoing IS NOT NULL AND weekday < 5 GROUP BY ALL
)
SELECT *, rows / sum(rows) OVER (PARTITION BY site_name, year, hour) AS share FROM h
"""

WEEKDAY_DISTRIBUTION_SQL = f"""
{_TIMED}
SELECT site_name, year, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][weekday + 1] AS weekday_label,
       count_outgoing AS value, count_outgoing = 0 AS is_zero, count(*) AS rows
FROM timed WHERE hour = 8 AND count_outgoing IS NOT NULL GROUP BY ALL
"""

BANDS_SQL = f"""
{_TIMED}, s AS (
  SELECT site_name, hour, count(*) AS rows, avg(count_outgoing) AS mean, stddev_pop(count_outgoing) AS sd
  FROM timed WHERE count_outgoing IS NOT NULL AND weekday < 5 GROUP BY ALL
)
SELECT site_name, hour, rows, mean, sd, greatest(0.0, mean - sd) AS lower_1, mean + sd AS upper_1,
       greatest(0.0, mean - 2 * sd) AS lower_2, mean + 2 * sd AS upper_2
FROM s
"""

HDI_SQL = f"""
{_TIMED}, g AS (
  SELECT site_name, hour, list_sort(list(count_outgoing)) AS xs, count(*) AS n, avg(count_outgoing) AS mean
  FROM timed WHERE count_outgoing IS NOT NULL AND weekday < 5 GROUP BY ALL
), c AS (
  SELECT *, CAST(floor(0.9 * n) AS BIGINT) AS k FROM g
), cand AS (
  SELECT site_name, hour, n, mean, k, xs, unnest(range(0, n - k)) AS i FROM c
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_name, hour ORDER BY xs[i + k + 1] - xs[i + 1], i) AS rn FROM cand
)
SELECT site_name, hour, n, mean, xs[i + 1] AS hdi_low, xs[i + k + 1] AS hdi_high FROM ranked WHERE rn = 1
"""

PEAK_HOURS_SQL = f"""
WITH prof AS ({HOURLY_PROFILE_SQL}), long AS (
  SELECT site_name, day_type, hour, 'incoming' AS direction, mean_incoming AS mean FROM prof
  UNION ALL
  SELECT site_name, day_type, hour, 'outgoing' AS direction, mean_outgoing AS mean FROM prof
), am AS (
  SELECT site_name, day_type, direction, hour, mean,
         row_number() OVER (PARTITION BY site_name, day_type, direction ORDER BY mean DESC, hour) AS rn
  FROM long WHERE hour BETWEEN 0 AND 11 AND mean IS NOT NULL
), pm AS (
  SELECT site_name, day_type, direction, hour, mean,
         row_number() OVER (PARTITION BY site_name, day_type, direction ORDER BY mean DESC, hour) AS rn
  FROM long WHERE hour BETWEEN 12 AND 23 AND mean IS NOT NULL
), keys AS (SELECT DISTINCT site_name, day_type, direction FROM long)
SELECT k.site_name, k.day_type, k.direction, am.hour AS am_peak_hour, am.mean AS am_peak_mean,
       pm.hour AS pm_peak_hour, pm.mean AS pm_peak_mean
FROM keys k
LEFT JOIN am ON k.site_name IS NOT DISTINCT FROM am.site_name AND k.day_type = am.day_type AND k.direction = am.direction AND am.rn = 1
LEFT JOIN pm ON k.site_name IS NOT DISTINCT FROM pm.site_name AND k.day_type = pm.day_type AND k.direction = pm.direction AND pm.rn = 1
"""
