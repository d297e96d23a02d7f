"""Trend, timing, direction, seasonality and weather analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from countflow.operators import trends
from countflow.operators.parts import dealt
from countflow.plans.datasets import DAILY_COUNTS_SQL, HOURLY_COUNTS_SQL, daily_frame, hourly_frame
from countflow.plans.preprocess import COUNTER_DATA_SQL, WEATHER_RAIN_SQL, counter_data_frame, weather_frame
from countflow.sources import tables

# The route change studied by the difference-in-differences job.
TREATED_SITE = "Harbour Promenade"
CHANGE_DATE = dt.date(2021, 7, 1)


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_growth(daily_frame(spark, source_dir))


def time_of_day_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.time_of_day_shift(counter_data_frame(spark, source_dir))


def direction_preference(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.direction_preference(counter_data_frame(spark, source_dir))


def seasonality_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.seasonality_index(daily_frame(spark, source_dir))


def intervention_diff_in_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.difference_in_differences(daily_frame(spark, source_dir), TREATED_SITE, CHANGE_DATE)


def weather_band_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weather_band_volume(daily_frame(spark, source_dir))


def rain_lookaround(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.rain_lookaround(weather_frame(spark, source_dir, "rain"))


def holiday_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.holiday_effect(daily_frame(spark, source_dir))


def weekly_site_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekly_site_ranking(daily_frame(spark, source_dir))


def rain_lag_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.rain_lag_effect(hourly_frame(spark, source_dir), rain_lookaround(spark, source_dir))


def rain_travel_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.rain_travel_timing(counter_data_frame(spark, source_dir), rain_lookaround(spark, source_dir))


def wind_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """How wind speed and direction change hourly traffic each way."""
    readings = tables.counter_readings(spark, source_dir).count()
    return trends.wind_effect(dealt(hourly_frame(spark, source_dir), readings, "site_name", "year", "month"))


# Expected-result SQL (DuckDB dialect) over the raw tables registered as views.

_DAILY = f"WITH daily AS ({DAILY_COUNTS_SQL})"
_TIMED = f"WITH counter_data AS ({COUNTER_DATA_SQL}), timed AS (SELECT * FROM counter_data WHERE record_time IS NOT NULL)"

MONTHLY_GROWTH_SQL = f"""
{_DAILY}, m AS (
  SELECT site_name, year, month, sum(count_incoming + count_outgoing) AS total, year * 12 + month AS mi
  FROM daily WHERE year IS NOT NULL GROUP BY site_name, year, month
), d1 AS (
  SELECT a.*, py.total AS prev_year_total, a.total - pm.total AS diff_1
  FROM m a
  LEFT JOIN m py ON a.site_name IS NOT DISTINCT FROM py.site_name AND py.mi = a.mi - 12
  LEFT JOIN m pm ON a.site_name IS NOT DISTINCT FROM pm.site_name AND pm.mi = a.mi - 1
)
SELECT a.site_name, a.year, a.month, CAST(a.total AS BIGINT) AS total, CAST(a.prev_year_total AS BIGINT) AS prev_year_total,
       CASE WHEN a.prev_year_total IS NULL OR a.prev_year_total = 0 THEN NULL ELSE a.total / a.prev_year_total - 1 END AS yoy_growth,
       CAST(a.diff_1 AS BIGINT) AS diff_1, CAST(a.diff_1 - b.diff_1 AS BIGINT) AS diff_2
FROM d1 a LEFT JOIN d1 b ON a.site_name IS NOT DISTINCT FROM b.site_name AND b.mi = a.mi - 1
"""

TIME_OF_DAY_SHIFT_SQL = f"""
{_TIMED}, v AS (
  SELECT site_name, year, hour, CAST(sum(coalesce(count_incoming, 0) + coalesce(count_outgoing, 0)) AS BIGINT) AS volume
  FROM timed GROUP BY ALL
)
SELECT *, CASE WHEN sum(volume) OVER (PARTITION BY site_name, year) = 0 THEN NULL
               ELSE volume / sum(volume) OVER (PARTITION BY site_name, year) END AS share
FROM v
"""

DIRECTION_PREFERENCE_SQL = f"""
{_TIMED}, s AS (
  SELECT site_name, year, month, CAST(sum(count_incoming) AS BIGINT) AS incoming, CAST(sum(count_outgoing) AS BIGINT) AS outgoing
  FROM timed WHERE count_incoming IS NOT NULL AND count_outgoing IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN incoming + outgoing = 0 THEN NULL ELSE incoming / (incoming + outgoing) END AS incoming_share FROM s
"""

SEASONALITY_SQL = f"""
{_DAILY}, base AS (SELECT * FROM daily WHERE date IS NOT NULL), site AS (
  SELECT site_name, avg(count_outgoing) AS site_mean FROM base GROUP BY site_name
), mon AS (
  SELECT site_name, month, count(*) AS days, avg(count_outgoing) AS month_mean FROM base GROUP BY site_name, month
)
SELECT m.site_name, m.month, m.days, m.month_mean, s.site_mean,
       CASE WHEN s.site_mean = 0 THEN NULL ELSE m.month_mean / s.site_mean END AS seasonality_index
FROM mon m JOIN site s ON m.site_name IS NOT DISTINCT FROM s.site_name
"""

DID_SQL = f"""
{_DAILY}, base AS (SELECT * FROM daily WHERE date IS NOT NULL), means AS (
  SELECT avg(count_outgoing) FILTER (WHERE site_name = 'Harbour Promenade' AND date < DATE '2021-07-01') AS treated_before,
         avg(count_outgoing) FILTER (WHERE site_name = 'Harbour Promenade' AND date >= DATE '2021-07-01') AS treated_after,
         avg(count_outgoing) FILTER (WHERE site_name IS NOT NULL AND site_name <> 'Harbour Promenade' AND date < DATE '2021-07-01') AS control_before,
         avg(count_outgoing) FILTER (WHERE site_name IS NOT NULL AND site_name <> 'Harbour Promenade' AND date >= DATE '2021-07-01') AS control_after
  FROM base
)
SELECT *, (treated_after - treated_before) - (control_after - control_before) AS did FROM means
"""

WEATHER_BAND_SQL = f"""
{_DAILY}
SELECT site_name,
       CASE WHEN total_rainfall = 0 THEN 'dry' WHEN total_rainfall > 0 AND total_rainfall <= 5 THEN 'light'
            WHEN total_rainfall > 5 THEN 'heavy' END AS rain_band,
       CAST(floor(average_temperature / 5) * 5 AS INTEGER) AS temp_band,
       count(*) AS days, avg(count_incoming) AS mean_incoming, avg(count_outgoing) AS mean_outgoing
FROM daily WHERE date IS NOT NULL GROUP BY ALL
"""

RAIN_LOOKAROUND_SQL = f"""
WITH rain AS ({WEATHER_RAIN_SQL}), hours AS (
  SELECT record_time, max(amount) AS rainfall FROM rain GROUP BY record_time
)
SELECT h.record_time, h.rainfall, p.rainfall AS rain_prev_1h,
       (SELECT max(x.rainfall) FROM hours x WHERE x.record_time > h.record_time AND x.record_time <= h.record_time + INTERVAL 1 HOUR) AS max_next_1h,
       (SELECT max(x.rainfall) FROM hours x WHERE x.record_time > h.record_time AND x.record_time <= h.record_time + INTERVAL 3 HOUR) AS max_next_3h,
       (SELECT max(x.rainfall) FROM hours x WHERE x.record_time > h.record_time AND x.record_time <= h.record_time + INTERVAL 6 HOUR) AS max_next_6h
FROM hours h LEFT JOIN hours p ON p.record_time = h.record_time - INTERVAL 1 HOUR
"""

HOLIDAY_EFFECT_SQL = f"""
{_DAILY}
SELECT site_name,
       count(*) FILTER (WHERE is_holiday = 1) AS holiday_days,
       avg(count_outgoing) FILTER (WHERE is_holiday = 1) AS holiday_mean,
       count(*) FILTER (WHERE is_holiday = 0) AS workday_days,
       avg(count_outgoing) FILTER (WHERE is_holiday = 0) AS workday_mean,
       CASE WHEN avg(count_outgoing) FILTER (WHERE is_holiday = 0) = 0 THEN NULL
            ELSE avg(count_outgoing) FILTER (WHERE is_holiday = 1) / avg(count_outgoing) FILTER (WHERE is_holiday = 0) END AS ratio
FROM daily WHERE date IS NOT NULL AND weekday < 5 GROUP BY site_name
"""

WEEKLY_RANKING_SQL = f"""
{_DAILY}, weeks AS (
  SELECT site_name, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days,
         CAST(sum(count_outgoing) AS BIGINT) AS total_outgoing
  FROM daily WHERE date IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, (SELECT count(*) + 1 FROM weeks o WHERE o.week_start = w.week_start AND o.total_outgoing > w.total_outgoing) AS rank
  FROM weeks w
)
SELECT r.*, p.rank AS prev_rank, p.rank - r.rank AS rank_change, coalesce(p.rank <> r.rank, false) AS rank_changed
FROM ranked r LEFT JOIN ranked p ON p.site_name IS NOT DISTINCT FROM r.site_name AND p.week_start = r.week_start - 7
"""

RAIN_LAG_SQL = f"""
WITH hourly AS ({HOURLY_COUNTS_SQL}), raw_rain AS ({WEATHER_RAIN_SQL}), rain AS (
  SELECT record_time, max(amount) AS mm FROM raw_rain GROUP BY record_time
), lagged AS (
  SELECT h.*, a.mm AS one, a.mm + b.mm + c.mm AS three
  FROM hourly h
  LEFT JOIN rain a ON a.record_time = h.record_time - INTERVAL 1 HOUR
  LEFT JOIN rain b ON b.record_time = h.record_time - INTERVAL 2 HOUR
  LEFT JOIN rain c ON c.record_time = h.record_time - INTERVAL 3 HOUR
  WHERE h.record_time IS NOT NULL
), amounts AS (
  SELECT site_name, 1 AS lag_hours, one AS mm, count_incoming, count_outgoing FROM lagged
  UNION ALL SELECT site_name, 3, three, count_incoming, count_outgoing FROM lagged
)
SELECT site_name, lag_hours, CAST(ceil(round(mm, 3)) AS INTEGER) AS rain_mm, count(*) AS rows,
       avg(count_incoming) AS mean_incoming, avg(count_outgoing) AS mean_outgoing
FROM amounts GROUP BY ALL
"""

RAIN_TIMING_SQL = f"""
{_TIMED}, rain AS ({RAIN_LOOKAROUND_SQL}), halves AS (
  SELECT CAST(record_time AS DATE) AS date, hour(record_time) >= 12 AS pm, max(rainfall) > 0 AS wet
  FROM rain WHERE rainfall IS NOT NULL GROUP BY ALL
), trips AS (
  SELECT c.site_name, CAST(c.weekday >= 5 AS INTEGER) AS day_type, c.hour >= 12 AS pm, c.hour, h.wet,
         coalesce(c.count_incoming, 0) + coalesce(c.count_outgoing, 0) AS n
  FROM timed c LEFT JOIN halves h ON CAST(c.record_time AS DATE) = h.date AND (c.hour >= 12) = h.pm
), sums AS (
  SELECT site_name, day_type, pm, coalesce(sum(CASE WHEN NOT wet THEN n END), 0) AS dry, coalesce(sum(CASE WHEN wet THEN n END), 0) AS rainy,
         sum(CASE WHEN NOT wet THEN n * hour END) AS dry_hours, sum(CASE WHEN wet THEN n * hour END) AS wet_hours
  FROM trips GROUP BY site_name, day_type, pm
), means AS (
  SELECT *, CASE WHEN dry <> 0 THEN dry_hours / dry END AS dry_mean, CASE WHEN rainy <> 0 THEN wet_hours / rainy END AS wet_mean FROM sums
)
SELECT site_name, day_type, CASE WHEN pm THEN 'pm' ELSE 'am' END AS half_day, CAST(dry AS BIGINT) AS dry_trips, CAST(rainy AS BIGINT) AS wet_trips,
       dry_mean AS dry_mean_hour, wet_mean AS wet_mean_hour, 60 * (wet_mean - dry_mean) AS shift_minutes
FROM means
"""

WIND_EFFECT_SQL = f"""
WITH hourly AS ({HOURLY_COUNTS_SQL}), usual AS (
  SELECT *, avg(count_incoming) OVER alike AS usual_in, avg(count_outgoing) OVER alike AS usual_out
  FROM hourly WHERE record_time IS NOT NULL AND is_holiday = 0
  WINDOW alike AS (PARTITION BY site_name, year, month, hour, weekday >= 5)
)
SELECT site_name, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(round(wind_direction / 45) AS INTEGER) % 8 + 1] AS wind_from,
       CAST(ceil(wind_speed) AS INTEGER) AS wind_band, count(*) AS rows,
       sum(count_incoming) / nullif(sum(usual_in) FILTER (WHERE count_incoming IS NOT NULL), 0) AS incoming_ratio,
       sum(count_outgoing) / nullif(sum(usual_out) FILTER (WHERE count_outgoing IS NOT NULL), 0) AS outgoing_ratio
FROM usual WHERE wind_speed IS NOT NULL AND wind_direction IS NOT NULL GROUP BY ALL
"""
