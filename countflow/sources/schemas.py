"""Declared schemas of every raw input and published table.

Schemas are never inferred: raw inputs are read with these types and the
published tables are written with exactly these columns in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs ------------------------------------------------------------------

COUNTER_READINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("record_time", T.StringType()),
    T.StructField("count_incoming", T.LongType()),
    T.StructField("count_outgoing", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

# The five columns of one counter export file, as named in the table.
COUNTER_EXPORT_COLUMNS = ["site_id", "site_name", "record_time", "count_incoming", "count_outgoing"]

# Header names of a counter export CSV, mapped to the canonical names above.
COUNTER_CSV_HEADER = {
    "Site ID": "site_id",
    "Site name": "site_name",
    "Date/time": "record_time",
    "Incoming count": "count_incoming",
    "Outgoing count": "count_outgoing",
}

COUNTER_CSV = T.StructType([
    T.StructField("Site ID", T.LongType()),
    T.StructField("Site name", T.StringType()),
    T.StructField("Date/time", T.StringType()),
    T.StructField("Incoming count", T.LongType()),
    T.StructField("Outgoing count", T.LongType()),
])

WEATHER_REPORT_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

# Published clean tables --------------------------------------------------------

COUNTER_DATA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("record_time", T.TimestampNTZType()),
    T.StructField("count_incoming", T.LongType()),
    T.StructField("count_outgoing", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])

WEATHER_WIND = T.StructType([
    T.StructField("record_time", T.TimestampNTZType()),
    T.StructField("dir_deg", T.LongType()),
    T.StructField("speed_ms", T.DoubleType()),
    T.StructField("dir_std", T.DoubleType()),
    T.StructField("speed_std", T.DoubleType()),
    T.StructField("period", T.DoubleType()),
])

WEATHER_RAIN = T.StructType([
    T.StructField("record_time", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
])

WEATHER_TEMP = T.StructType([
    T.StructField("record_time", T.TimestampNTZType()),
    T.StructField("temp_max_c", T.DoubleType()),
    T.StructField("temp_min_c", T.DoubleType()),
    T.StructField("temp_avg_c", T.DoubleType()),
    T.StructField("rel_humidity_perc", T.LongType()),
])

HOLIDAYS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

HOURLY_DATASET_COLUMNS = [
    "site_name", "record_time", "year", "month", "day", "hour", "weekday",
    "is_holiday", "holiday_name", "time_in_years", "count_incoming", "count_outgoing",
    "wind_speed", "wind_speed_std", "wind_direction", "rainfall",
    "average_temperature", "max_temperature", "min_temperature",
]

DAILY_DATASET_COLUMNS = [
    "site_name", "date", "year", "month", "day", "weekday", "is_holiday", "holiday_name",
    "time_in_years", "count_incoming", "count_outgoing", "median_wind_speed",
    "total_rainfall", "average_temperature",
]

COMBINED_WEATHER_COLUMNS = [
    "record_time", "wind_direction", "wind_speed", "wind_speed_std", "rainfall",
    "max_temperature", "min_temperature", "average_temperature",
]
