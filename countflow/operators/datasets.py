"""Combined weather, and the hourly and daily feature datasets.

Plan shape: the counts are the only large input. Weather (one row per station
hour) and the holiday calendar (one row per date of a bounded year range) are
broadcast behind size checks, so the hourly dataset is built without shuffling
the counts at all; the daily dataset is then one aggregation of the hourly rows
on ``(site_name, year, month, day)``, combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countflow.functions.time import DEFAULT_ORIGIN, holiday_flag, time_in_years
from countflow.operators.joins import broadcast_if_small
from countflow.sources.schemas import COMBINED_WEATHER_COLUMNS, DAILY_DATASET_COLUMNS, HOURLY_DATASET_COLUMNS

# Daily rainfall totals and mean temperatures are summed exactly in decimal and
# rounded to double once, so a day totalling exactly 5.0 mm is 5.0 and not
# 5.000000000000001, whatever order the hours are added in.
EXACT = "decimal(38,9)"

# The study years of the published holiday calendar.
FIRST_YEAR = 2018
LAST_YEAR = 2023


def holidays_for_years(calendar: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The published holiday table: calendar rows dated within the year range.

    Accepts any ``(holiday_date, holiday_name)`` frame with unique dates.
    """
    return calendar.filter(F.year("holiday_date").between(first_year, last_year)).select(
        F.col("holiday_date").alias("date"), F.col("holiday_name")
    )


def combine_weather(wind: DataFrame, rain: DataFrame, temp: DataFrame) -> DataFrame:
    """Rain and temperature joined onto the wind hours.

    Hours without a wind row are lost, and repeated stamps multiply rows: the
    combined table is keyed on the wind series.
    """
    rain_cols = rain.select("record_time", F.col("amount").alias("rainfall"))
    temp_cols = temp.select(
        "record_time",
        F.col("temp_max_c").alias("max_temperature"),
        F.col("temp_min_c").alias("min_temperature"),
        F.col("temp_avg_c").alias("average_temperature"),
    )
    wind_cols = wind.select(
        "record_time",
        F.col("dir_deg").alias("wind_direction"),
        F.col("speed_ms").alias("wind_speed"),
        F.col("speed_std").alias("wind_speed_std"),
    )
    joined = wind_cols.join(rain_cols, "record_time", "left").join(temp_cols, "record_time", "left")
    return joined.select(*COMBINED_WEATHER_COLUMNS)


def hourly_dataset(
    counts: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    time_mode: str = "per_row",
    origin: dt.date = DEFAULT_ORIGIN,
) -> DataFrame:
    """Each reconciled count row with that hour's weather, holiday and elapsed years.

    ``time_mode="per_row"`` computes ``time_in_years`` from each row's date.
    ``time_mode="first_row"`` gives the column one constant instead: the value
    of the first row in ``(site_name, record_time)`` order, nulls first. The constant is a scalar subquery that
    Spark evaluates once.
    """
    weather_side = broadcast_if_small(weather)
    # One row per date of a bounded year range: a proven size bound.
    holiday_side = F.broadcast(holidays.select(F.col("date").alias("_hdate"), "holiday_name"))
    joined = (
        counts.drop("site_id")
        .join(weather_side, "record_time", "left")
        .withColumn("_date", F.to_date("record_time"))
        .join(holiday_side, F.col("_date") == F.col("_hdate"), "left")
    )
    if time_mode == "per_row":
        years = time_in_years(F.col("_date"), origin)
    elif time_mode == "first_row":
        first_date = counts.select(
            F.min_by(F.to_date("record_time"), F.struct("site_name", "record_time"))
        ).scalar()
        years = time_in_years(first_date, origin)
    else:
        raise ValueError(f"unknown time_mode {time_mode!r}; use 'per_row' or 'first_row'")
    return joined.withColumn("is_holiday", holiday_flag("holiday_name")).withColumn(
        "time_in_years", years
    ).select(*HOURLY_DATASET_COLUMNS)


def daily_dataset(hourly: DataFrame, origin: dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """Per site name and day: totals each way, rainfall, median wind, mean
    temperature and the day's calendar attributes.

    Sums ignore NULLs and are 0 when every value is NULL; the median is exact
    (the two middle values averaged); rainfall and temperature are summed in
    decimal, so band thresholds downstream see exact values. Site ids sharing a name merge, and rows
    repeated by the weather pairing or by a site-hour in two export files count
    each time.
    """
    daily = hourly.groupBy("site_name", "year", "month", "day").agg(
        F.min(F.to_date("record_time")).alias("date"),
        F.min("weekday").alias("weekday"),
        F.min("is_holiday").alias("is_holiday"),
        F.min("holiday_name").alias("holiday_name"),
        F.coalesce(F.sum("count_incoming"), F.lit(0).cast("bigint")).alias("count_incoming"),
        F.coalesce(F.sum("count_outgoing"), F.lit(0).cast("bigint")).alias("count_outgoing"),
        F.median("wind_speed").alias("median_wind_speed"),
        F.coalesce(F.sum(F.col("rainfall").cast(EXACT)).cast("double"), F.lit(0.0)).alias("total_rainfall"),
        F.avg(F.col("average_temperature").cast(EXACT)).cast("double").alias("average_temperature"),
    )
    return daily.withColumn("time_in_years", time_in_years(F.col("date"), origin)).select(*DAILY_DATASET_COLUMNS)
