"""The relational warehouse: five validated tables loaded all or nothing.

All five tables are built and checked before any is written. Only when no
``not_null`` or ``duplicate_key`` violation exists are the tables dropped,
recreated from their DDL and loaded; otherwise nothing is written or changed.
Ids follow a total order, so a rerun writes identical tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.operators import warehouse as W
from countflow.session import ensure_checkpoint_dir
from countflow.sources import tables
from countflow.plans.preprocess import (
    COUNTER_DATA_SQL,
    WEATHER_RAIN_SQL,
    WEATHER_TEMP_SQL,
    WEATHER_WIND_SQL,
    counter_data_frame,
    weather_frames,
)

DATABASE = "warehouse"

BLOCKING_CHECKS = ["not_null", "duplicate_key"]

TABLE_ORDER = ["site", "count", "wind", "rain", "temperature"]


def offered_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The rows offered for loading into each warehouse table."""
    ensure_checkpoint_dir(spark)
    counts = counter_data_frame(spark, source_dir).checkpoint()
    series = weather_frames(spark, source_dir)
    return {
        "site": W.site_table(counts),
        "count": W.count_table(counts),
        "wind": W.wind_table(series["wind"]),
        "rain": W.rain_table(series["rain"]),
        "temperature": W.temperature_table(series["temp"]),
    }


def _load(spark: SparkSession, frames: dict[str, DataFrame], database: str) -> None:
    """Replace the five tables together.

    All rows are written to new folders first. Only then are the tables dropped and
    created anew over those folders, which takes no data. If that fails midway, the
    tables that were there before come back.
    """
    version = f"version-{uuid.uuid4().hex}"
    staged = {table: f"{tables.table_location(spark, table, database)}/{version}" for table in TABLE_ORDER}
    for table, path in staged.items():
        frames[table].write.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    before = {
        table: spark.sql(f"DESCRIBE FORMATTED {database}.`{table}`").filter("col_name = 'Location'").first()["data_type"]
        for table in TABLE_ORDER if spark.catalog.tableExists(f"{database}.{table}")
    }
    try:
        for table, path in staged.items():
            _create(spark, database, table, path)
    except Exception:
        for table in TABLE_ORDER:
            if table in before:
                _create(spark, database, table, before[table])
            else:
                spark.sql(f"DROP TABLE IF EXISTS {database}.`{table}`")
        raise


def _create(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Drop a table and create it over the files in ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {database}.`{table}`")
    spark.sql(f"CREATE TABLE {database}.`{table}` ({W.DDL[table]}) USING parquet LOCATION '{path}'")


def _validated_load(spark: SparkSession, source_dir: str, database: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build, check and (when clean) load the five tables.

    Each offered table is computed once and checkpointed to the shared folder;
    the checks, the row counts, the load and the returned rows all read the
    stored rows.
    """
    ensure_checkpoint_dir(spark)
    frames = {name: df.checkpoint() for name, df in offered_tables(spark, source_dir).items()}
    found = W.violations(frames).filter(F.col("check_name").isin(BLOCKING_CHECKS))
    per_table = {r.table_name: r.v for r in found.groupBy("table_name").agg(F.sum("violations").alias("v")).collect()}
    loaded = sum(per_table.values()) == 0
    if loaded:
        _load(spark, frames, database)
    offered = {table: frames[table].count() for table in TABLE_ORDER}
    rows = [(t, offered[t], int(per_table.get(t, 0)), loaded) for t in TABLE_ORDER]
    report = spark.createDataFrame(rows, "table_name string, rows_offered bigint, violations bigint, loaded boolean")
    return report, frames


def load_warehouse(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Validate all five tables, load them only if every constraint holds, and
    report ``(table_name, rows_offered, violations, loaded)`` per table."""
    return _validated_load(spark, source_dir, database)[0]


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_warehouse(spark, source_dir)


def _offered_after_load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return _validated_load(spark, source_dir, DATABASE)[1][table]


def warehouse_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the validated load and return the site rows offered for loading."""
    return _offered_after_load(spark, source_dir, "site")


def warehouse_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _offered_after_load(spark, source_dir, "count")


def warehouse_wind(spark: SparkSession, source_dir: str) -> DataFrame:
    return _offered_after_load(spark, source_dir, "wind")


def warehouse_rain(spark: SparkSession, source_dir: str) -> DataFrame:
    return _offered_after_load(spark, source_dir, "rain")


def warehouse_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    return _offered_after_load(spark, source_dir, "temperature")


def warehouse_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.violations(offered_tables(spark, source_dir))


# Expected-result SQL (DuckDB dialect) over the raw tables registered as views. Ties
# in the id order are broken by all columns, ascending with NULLs first.


def _nf(cols: list[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


_COUNT_COLS = ["site_name", "record_time", "count_incoming", "count_outgoing", "year", "month", "day", "hour", "weekday"]
_WIND_COLS = ["record_time", "direction_deg", "speed_ms", "direction_std", "speed_std", "period"]
_RAIN_COLS = ["record_time", "amount"]
_TEMP_COLS = ["record_time", "temp_max_c", "temp_min_c", "temp_avg_c", "rel_humidity_perc"]

WAREHOUSE_SITE_SQL = f"WITH counter_data AS ({COUNTER_DATA_SQL}) SELECT DISTINCT site_id, site_name FROM counter_data"

WAREHOUSE_COUNT_SQL = f"""
WITH counter_data AS ({COUNTER_DATA_SQL})
SELECT CAST(row_number() OVER (ORDER BY {_nf(_COUNT_COLS)}) AS BIGINT) AS count_id, {', '.join(_COUNT_COLS)}
FROM counter_data
"""

WAREHOUSE_WIND_SQL = f"""
WITH w AS (
  SELECT record_time, dir_deg AS direction_deg, speed_ms, dir_std AS direction_std, speed_std, period
  FROM ({WEATHER_WIND_SQL})
)
SELECT CAST(row_number() OVER (ORDER BY {_nf(_WIND_COLS)}) AS BIGINT) AS wind_record_id, * FROM w
"""

WAREHOUSE_RAIN_SQL = f"""
WITH r AS ({WEATHER_RAIN_SQL})
SELECT CAST(row_number() OVER (ORDER BY {_nf(_RAIN_COLS)}) AS BIGINT) AS rain_record_id, * FROM r
"""

WAREHOUSE_TEMPERATURE_SQL = f"""
WITH t AS ({WEATHER_TEMP_SQL})
SELECT CAST(row_number() OVER (ORDER BY {_nf(_TEMP_COLS)}) AS BIGINT) AS temperature_record_id, * FROM t
"""


def _not_null_sql(table: str, source: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM ({source})"
        for c in cols
    )


def _dup_time_sql(table: str, source: str) -> str:
    return (
        f"SELECT '{table}', 'duplicate_time', 'record_time', count(*) FROM "
        f"(SELECT record_time FROM ({source}) WHERE record_time IS NOT NULL GROUP BY record_time HAVING count(*) > 1)"
    )


WAREHOUSE_VIOLATIONS_SQL = f"""
WITH v AS (
  {_not_null_sql('site', WAREHOUSE_SITE_SQL, W.REQUIRED['site'])}
  UNION ALL {_not_null_sql('count', WAREHOUSE_COUNT_SQL, W.REQUIRED['count'])}
  UNION ALL {_not_null_sql('wind', WAREHOUSE_WIND_SQL, W.REQUIRED['wind'])}
  UNION ALL {_not_null_sql('rain', WAREHOUSE_RAIN_SQL, W.REQUIRED['rain'])}
  UNION ALL {_not_null_sql('temperature', WAREHOUSE_TEMPERATURE_SQL, W.REQUIRED['temperature'])}
  UNION ALL SELECT 'site', 'duplicate_key', 'site_id', count(*) FROM
    (SELECT site_id FROM ({WAREHOUSE_SITE_SQL}) GROUP BY site_id HAVING count(*) > 1)
  UNION ALL {_dup_time_sql('wind', WAREHOUSE_WIND_SQL)}
  UNION ALL {_dup_time_sql('rain', WAREHOUSE_RAIN_SQL)}
  UNION ALL {_dup_time_sql('temperature', WAREHOUSE_TEMPERATURE_SQL)}
)
SELECT table_name, check_name, column_name, CAST(violations AS BIGINT) AS violations FROM v WHERE violations > 0
"""

BUILD_WAREHOUSE_SQL = f"""
WITH v AS ({WAREHOUSE_VIOLATIONS_SQL}), blocking AS (
  SELECT table_name, sum(violations) AS violations FROM v
  WHERE check_name IN ('not_null', 'duplicate_key') GROUP BY table_name
), offered AS (
  SELECT 'site' AS table_name, count(*) AS rows_offered FROM ({WAREHOUSE_SITE_SQL})
  UNION ALL SELECT 'count', count(*) FROM ({WAREHOUSE_COUNT_SQL})
  UNION ALL SELECT 'wind', count(*) FROM ({WAREHOUSE_WIND_SQL})
  UNION ALL SELECT 'rain', count(*) FROM ({WAREHOUSE_RAIN_SQL})
  UNION ALL SELECT 'temperature', count(*) FROM ({WAREHOUSE_TEMPERATURE_SQL})
)
SELECT o.table_name, CAST(o.rows_offered AS BIGINT) AS rows_offered,
       CAST(coalesce(b.violations, 0) AS BIGINT) AS violations,
       (SELECT coalesce(sum(violations), 0) = 0 FROM blocking) AS loaded
FROM offered o LEFT JOIN blocking b USING (table_name)
"""
