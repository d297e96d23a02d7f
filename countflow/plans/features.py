"""Model input frames built end to end from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countflow.operators import features
from countflow.plans.datasets import DAILY_COUNTS_SQL, HOURLY_COUNTS_SQL, daily_frame, hourly_frame

# The cohort and slice used by the model suites.
FIRST_YEAR = 2020
LAST_YEAR = 2023
MODEL_HOUR = 9
STRIDE_START, STRIDE_END, STRIDE_STEP = 365, 730, 3


def daily_model_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.daily_model_frame(daily_frame(spark, source_dir), FIRST_YEAR, LAST_YEAR)


def hourly_model_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.hourly_model_frame(hourly_frame(spark, source_dir), MODEL_HOUR, FIRST_YEAR, LAST_YEAR)


def multi_site_model_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.multi_site_model_frame(daily_frame(spark, source_dir), FIRST_YEAR, LAST_YEAR)


def daily_stride_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    frame = daily_model_frame(spark, source_dir)
    sample = features.stride_sample(frame, "site_name", "date", STRIDE_START, STRIDE_END, STRIDE_STEP)
    return sample.select("site_name", "date", "position", "count_outgoing")


# Expected-result SQL (DuckDB dialect) over the raw tables registered as views.

DAILY_MODEL_FRAME_SQL = f"""
WITH daily AS ({DAILY_COUNTS_SQL}), cohort AS (
  SELECT * FROM daily WHERE year BETWEEN 2020 AND 2023 AND is_holiday IS DISTINCT FROM 1
), scored AS (
  SELECT *,
    CASE WHEN stddev_samp(median_wind_speed) OVER w = 0 THEN NULL
         ELSE (median_wind_speed - avg(median_wind_speed) OVER w) / stddev_samp(median_wind_speed) OVER w END AS wind_speed_z,
    CASE WHEN stddev_samp(average_temperature) OVER w = 0 THEN NULL
         ELSE (average_temperature - avg(average_temperature) OVER w) / stddev_samp(average_temperature) OVER w END AS temperature_z
  FROM cohort WINDOW w AS (PARTITION BY site_name)
)
SELECT site_name, date, year, month, day, weekday, is_holiday, holiday_name, time_in_years, count_incoming,
       count_outgoing, median_wind_speed, total_rainfall, average_temperature, ln(1 + total_rainfall) AS log_total_rainfall,
       wind_speed_z, temperature_z
FROM scored WHERE count_outgoing > 0
"""

HOURLY_MODEL_FRAME_SQL = f"""
WITH hourly AS ({HOURLY_COUNTS_SQL}), cohort AS (
  SELECT * FROM hourly WHERE year BETWEEN 2020 AND 2023 AND is_holiday IS DISTINCT FROM 1
), scored AS (
  SELECT *,
    CASE WHEN stddev_samp(wind_speed) OVER w = 0 THEN NULL
         ELSE (wind_speed - avg(wind_speed) OVER w) / stddev_samp(wind_speed) OVER w END AS wind_speed_z,
    CASE WHEN stddev_samp(average_temperature) OVER w = 0 THEN NULL
         ELSE (average_temperature - avg(average_temperature) OVER w) / stddev_samp(average_temperature) OVER w END AS temperature_z
  FROM cohort WINDOW w AS (PARTITION BY site_name)
)
SELECT site_name, record_time, year, month, day, hour, weekday, is_holiday, holiday_name, time_in_years,
       count_incoming, count_outgoing, wind_speed, wind_speed_std, wind_direction, rainfall, average_temperature,
       max_temperature, min_temperature, ln(1 + rainfall) AS log_rainfall, wind_speed_z, temperature_z
FROM scored
WHERE hour = 9 AND count_outgoing > 0 AND rainfall IS NOT NULL AND wind_speed IS NOT NULL AND average_temperature IS NOT NULL
"""

MULTI_SITE_MODEL_FRAME_SQL = f"""
WITH daily AS ({DAILY_COUNTS_SQL})
SELECT *, ln(1 + total_rainfall) AS log_rainfall FROM daily
WHERE year BETWEEN 2020 AND 2023 AND count_outgoing > 0 AND is_holiday IS DISTINCT FROM 1
"""

DAILY_STRIDE_SAMPLE_SQL = f"""
WITH frame AS ({DAILY_MODEL_FRAME_SQL}), pos AS (
  SELECT site_name, date, CAST(row_number() OVER (PARTITION BY site_name ORDER BY date) - 1 AS BIGINT) AS position,
         count_outgoing FROM frame
)
SELECT * FROM pos WHERE position >= 365 AND position < 730 AND (position - 365) % 3 = 0
"""
