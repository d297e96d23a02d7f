"""Preprocessing: raw counter exports, weather reports and the holiday
calendar into the five published clean tables.

The ``*_frame`` functions build the DataFrames without side effects; the
query functions named after the published tables also write them, replacing
the previous version, and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.operators.datasets import FIRST_YEAR, LAST_YEAR, holidays_for_years
from countflow.operators.reconcile import reconcile_directions
from countflow.operators.reports import checked_series
from countflow.sources import tables

COUNTER_DATA = "counter_data"
WEATHER_WIND = "weather_wind"
WEATHER_RAIN = "weather_rain"
WEATHER_TEMP = "weather_temp"
HOLIDAYS = "holidays"


def counter_data_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciled counts: one row per export file, site and hour."""
    return reconcile_directions(tables.counter_readings(spark, source_dir))


def weather_frame(spark: SparkSession, source_dir: str, section: str) -> DataFrame:
    """One typed weather series ('wind', 'rain' or 'temp') of every report."""
    return weather_frames(spark, source_dir)[section]


def weather_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All three series from one shared parse of the reports."""
    return checked_series(tables.weather_report_lines(spark, source_dir))


def holidays_frame(
    spark: SparkSession, source_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    return holidays_for_years(tables.holiday_calendar(spark, source_dir), first_year, last_year)


def clean_counter_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``counter_data``, partitioned by year for pruning by cohort."""
    return tables.publish(
        counter_data_frame(spark, source_dir), COUNTER_DATA, partition_by=["year"], sort_by=["site_name", "record_time"]
    )


def publish_series(series: DataFrame, name: str) -> DataFrame:
    """Publish a weather series in order of time."""
    return tables.publish(series, name, sort_by=["record_time"])


def clean_weather_wind(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_series(weather_frame(spark, source_dir, "wind"), WEATHER_WIND)


def clean_weather_rain(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_series(weather_frame(spark, source_dir, "rain"), WEATHER_RAIN)


def clean_weather_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_series(weather_frame(spark, source_dir, "temp"), WEATHER_TEMP)


def publish_holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.publish(holidays_frame(spark, source_dir), HOLIDAYS)


def preprocess_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all five clean tables and report the rows written to each.

    Reports are checked for all three sections before anything is written.
    Every table is replaced from the raw input, so a rerun after a stop
    rebuilds all five.
    """
    series = weather_frames(spark, source_dir)
    written = {
        COUNTER_DATA: clean_counter_exports(spark, source_dir),
        WEATHER_WIND: publish_series(series["wind"], WEATHER_WIND),
        WEATHER_RAIN: publish_series(series["rain"], WEATHER_RAIN),
        WEATHER_TEMP: publish_series(series["temp"], WEATHER_TEMP),
        HOLIDAYS: publish_holiday_calendar(spark, source_dir),
    }
    return row_counts(spark, written)


def row_counts(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` for stored tables, counted from their files."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in written.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Expected-result SQL (DuckDB dialect) over the raw tables registered as views under
# their names. Tests compare each published table with its statement.

COUNTER_DATA_SQL = r"""
WITH grouped AS (
  SELECT source_file, site_id, site_name, record_time,
         max(CASE WHEN count_incoming IS NOT NULL AND count_outgoing = 0 THEN count_incoming END) AS count_incoming,
         max(CASE WHEN count_outgoing IS NOT NULL AND count_incoming = 0 THEN count_outgoing END) AS count_outgoing
  FROM counter_readings
  GROUP BY source_file, site_id, site_name, record_time
), parsed AS (
  SELECT site_id, site_name,
         CASE WHEN regexp_full_match(record_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
              THEN try_cast(replace(record_time, 'T', ' ') AS TIMESTAMP) END AS record_time,
         count_incoming, count_outgoing
  FROM grouped
)
SELECT site_id, site_name, record_time, count_incoming, count_outgoing,
       CAST(year(record_time) AS INTEGER) AS year,
       CAST(month(record_time) - 1 AS INTEGER) AS month,
       CAST(day(record_time) AS INTEGER) AS day,
       CAST(hour(record_time) AS INTEGER) AS hour,
       CAST(isodow(record_time) - 1 AS INTEGER) AS weekday
FROM parsed
"""

# Data lines of every report section, with the header names of their section
# and the row number by stamp that marks the dropped earliest row.
REPORT_ROWS_SQL = r"""
WITH cleaned AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS line FROM weather_report_lines
), flagged AS (
  SELECT *, CAST(trim(line) = '' AS INTEGER) AS blank FROM cleaned
), blocks AS (
  SELECT *,
         sum(blank) OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block,
         max(CASE WHEN blank = 1 THEN line_no END) OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start
  FROM flagged
), labelled AS (
  SELECT source_file, block, line_no, line, line_no - start AS off
  FROM blocks WHERE blank = 0 AND block BETWEEN 1 AND 3
), headers AS (
  SELECT source_file, block, string_split(line, ',') AS names FROM labelled WHERE off = 2
), data AS (
  SELECT l.source_file, l.block, l.line_no, string_split(l.line, ',') AS vals, h.names
  FROM labelled l LEFT JOIN headers h USING (source_file, block)
  WHERE l.off > 2
), stamped AS (
  SELECT *, try_strptime(vals[list_position(names, 'Date(NZST)')], '%Y%m%d:%H%M') AS stamp FROM data
)
SELECT *, row_number() OVER (PARTITION BY source_file, block ORDER BY stamp NULLS LAST, line_no) AS rn
FROM stamped
"""


def _report_field(header: str, dtype: str) -> str:
    return f"try_cast(trim(nullif(vals[list_position(names, '{header}')], '-')) AS {dtype})"


def _series_sql(block: int, columns: list[tuple[str, str, str]]) -> str:
    fields = ",\n       ".join(f"{_report_field(h, t)} AS {name}" for name, h, t in columns)
    return (
        f"WITH report_rows AS ({REPORT_ROWS_SQL})\n"
        f"SELECT stamp - INTERVAL 1 HOUR AS record_time,\n       {fields}\n"
        f"FROM report_rows WHERE block = {block} AND NOT (stamp IS NOT NULL AND rn = 1)"
    )


WEATHER_WIND_SQL = _series_sql(1, [
    ("dir_deg", "Dir(DegT)", "BIGINT"),
    ("speed_ms", "Speed(m/s)", "DOUBLE"),
    ("dir_std", "Dir StdDev", "DOUBLE"),
    ("speed_std", "Spd StdDev", "DOUBLE"),
    ("period", "Period(Hrs)", "DOUBLE"),
])

WEATHER_RAIN_SQL = _series_sql(2, [("amount", "Amount(mm)", "DOUBLE")])

WEATHER_TEMP_SQL = _series_sql(3, [
    ("temp_max_c", "Tmax(C)", "DOUBLE"),
    ("temp_min_c", "Tmin(C)", "DOUBLE"),
    ("temp_avg_c", "Tmean(C)", "DOUBLE"),
    ("rel_humidity_perc", "RHmean(%)", "BIGINT"),
])

HOLIDAYS_SQL = """
SELECT holiday_date AS date, holiday_name FROM holiday_calendar
WHERE year(holiday_date) BETWEEN 2018 AND 2023
"""
