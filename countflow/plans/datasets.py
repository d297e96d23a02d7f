"""The hourly and daily feature datasets, built end to end from raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countflow.operators.datasets import combine_weather, daily_dataset, hourly_dataset
from countflow.operators.parts import dealt
from countflow.plans.preprocess import (
    COUNTER_DATA_SQL,
    HOLIDAYS_SQL,
    WEATHER_RAIN_SQL,
    WEATHER_TEMP_SQL,
    WEATHER_WIND_SQL,
    counter_data_frame,
    holidays_frame,
    row_counts,
    weather_frames,
)
from countflow.sources import tables

DATASET_HOURLY = "dataset_hourly_counts"
DATASET_DAILY = "dataset_daily_counts"


def weather_combined_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wind, rain and temperature on the wind hours."""
    series = weather_frames(spark, source_dir)
    return combine_weather(series["wind"], series["rain"], series["temp"])


def hourly_frame(spark: SparkSession, source_dir: str, time_mode: str = "per_row") -> DataFrame:
    return hourly_dataset(
        counter_data_frame(spark, source_dir),
        weather_combined_frame(spark, source_dir),
        holidays_frame(spark, source_dir),
        time_mode=time_mode,
    )


def daily_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_dataset(hourly_frame(spark, source_dir))


def weather_combined_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_combined_frame(spark, source_dir)


def hourly_counts_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``dataset_hourly_counts``."""
    return tables.publish(
        hourly_frame(spark, source_dir), DATASET_HOURLY, partition_by=["year"], sort_by=["site_name", "record_time"]
    )


def hourly_counts_dataset_first_row_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hourly dataset with elapsed years as one constant, from the first row."""
    return hourly_frame(spark, source_dir, time_mode="first_row")


def daily_counts_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``dataset_daily_counts``, run end to end from the raw tables."""
    return tables.publish(daily_frame(spark, source_dir), DATASET_DAILY)


def build_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both datasets; the daily one aggregates the stored hourly table
    instead of recomputing the joins."""
    hourly = tables.publish(hourly_frame(spark, source_dir), DATASET_HOURLY, partition_by=["year"])
    days = dealt(hourly, hourly.count(), "site_name", "year", "month", "day")
    daily = tables.publish(daily_dataset(days), DATASET_DAILY)
    return row_counts(spark, {DATASET_HOURLY: hourly, DATASET_DAILY: daily})


# Expected-result SQL (DuckDB dialect) over the raw tables registered as views.

COMBINED_WEATHER_SQL = f"""
WITH wind AS ({WEATHER_WIND_SQL}), rain AS ({WEATHER_RAIN_SQL}), temp AS ({WEATHER_TEMP_SQL})
SELECT w.record_time, w.dir_deg AS wind_direction, w.speed_ms AS wind_speed, w.speed_std AS wind_speed_std,
       r.amount AS rainfall, t.temp_max_c AS max_temperature, t.temp_min_c AS min_temperature,
       t.temp_avg_c AS average_temperature
FROM wind w
LEFT JOIN rain r ON w.record_time = r.record_time
LEFT JOIN temp t ON w.record_time = t.record_time
"""


def _hourly_sql(time_expr: str) -> str:
    return f"""
WITH counter_data AS ({COUNTER_DATA_SQL}), weather AS ({COMBINED_WEATHER_SQL}), holidays AS ({HOLIDAYS_SQL})
SELECT c.site_name, c.record_time, c.year, c.month, c.day, c.hour, c.weekday,
       CAST(CASE WHEN h.holiday_name IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
       h.holiday_name,
       {time_expr} AS time_in_years,
       c.count_incoming, c.count_outgoing, w.wind_speed, w.wind_speed_std, w.wind_direction, w.rainfall,
       w.average_temperature, w.max_temperature, w.min_temperature
FROM counter_data c
LEFT JOIN weather w ON c.record_time = w.record_time
LEFT JOIN holidays h ON CAST(c.record_time AS DATE) = h.date
"""


HOURLY_COUNTS_SQL = _hourly_sql("date_diff('day', DATE '2018-01-01', CAST(c.record_time AS DATE)) / 365.25")

HOURLY_COUNTS_FIRST_ROW_SQL = _hourly_sql(
    "(SELECT date_diff('day', DATE '2018-01-01', CAST(record_time AS DATE)) / 365.25 FROM counter_data "
    "ORDER BY site_name NULLS FIRST, record_time NULLS FIRST LIMIT 1)"
)

DAILY_COUNTS_SQL = f"""
WITH hourly AS ({HOURLY_COUNTS_SQL})
SELECT site_name, min(CAST(record_time AS DATE)) AS date, year, month, day,
       min(weekday) AS weekday, min(is_holiday) AS is_holiday, min(holiday_name) AS holiday_name,
       date_diff('day', DATE '2018-01-01', min(CAST(record_time AS DATE))) / 365.25 AS time_in_years,
       CAST(coalesce(sum(count_incoming), 0) AS BIGINT) AS count_incoming,
       CAST(coalesce(sum(count_outgoing), 0) AS BIGINT) AS count_outgoing,
       median(wind_speed) AS median_wind_speed,
       coalesce(CAST(sum(CAST(rainfall AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS total_rainfall,
       CAST(avg(CAST(average_temperature AS DECIMAL(38, 9))) AS DOUBLE) AS average_temperature
FROM hourly
GROUP BY site_name, year, month, day
"""
