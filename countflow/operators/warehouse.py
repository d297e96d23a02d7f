"""Warehouse tables: consecutive surrogate ids and load-time constraint checks.

Consecutive ids from 1 in a global order are assigned without a global window.
Rows are dealt out by ranges and stored in order. A row's id is its place within its
part plus the rows in the parts before, and only one count per part reaches the
driver. A busy site or day simply spreads over several parts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countflow.operators.parts import in_order
from countflow.session import ensure_checkpoint_dir


def consecutive_ids(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Add ``name``: 1 to n without gaps, following the columns of ``order`` (ascending, NULLs first).

    Ties are broken by all other columns, so a rerun numbers the rows the same way.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in [*order, *[c for c in df.columns if c not in order]]]
    # The generated number holds the part in its upper bits and the place within it in the lower 33.
    placed = in_order(df, *keys).withColumn(name, F.monotonically_increasing_id()).checkpoint()
    counts = dict(placed.groupBy(F.shiftright(name, 33).alias("part")).count().collect())
    parts = sorted(counts)
    before = dict(zip(parts, accumulate([0, *[counts[p] for p in parts]])))
    shift = F.lit(1).cast("long")
    if parts:
        starts = F.array(*[F.lit(before.get(p, 0)).cast("long") for p in range(parts[-1] + 1)])
        shift = F.get(starts, F.shiftright(name, 33).cast("int")) + 1
    return placed.select((F.col(name).bitwiseAND((1 << 33) - 1) + shift).alias(name), *df.columns)


def by_site_and_time(df: DataFrame, name: str) -> DataFrame:
    """Ids in ascending site name, then time (NULLs first)."""
    return consecutive_ids(df, name, ["site_name", "record_time"])


def by_time(df: DataFrame, name: str) -> DataFrame:
    """Ids in ascending time (NULLs first)."""
    return consecutive_ids(df, name, ["record_time"])


def site_table(counts: DataFrame) -> DataFrame:
    """Every distinct (site_id, site_name) pair, including a NULL name."""
    return counts.select("site_id", "site_name").distinct()


def count_table(counts: DataFrame) -> DataFrame:
    return by_site_and_time(counts.drop("site_id"), "count_id").select(
        "count_id", "site_name", "record_time", "count_incoming", "count_outgoing",
        "year", "month", "day", "hour", "weekday",
    )


def wind_table(wind: DataFrame) -> DataFrame:
    renamed = wind.select(
        "record_time", F.col("dir_deg").alias("direction_deg"), "speed_ms",
        F.col("dir_std").alias("direction_std"), "speed_std", "period",
    )
    return by_time(renamed, "wind_record_id")


def rain_table(rain: DataFrame) -> DataFrame:
    return by_time(rain.select("record_time", "amount"), "rain_record_id")


def temperature_table(temp: DataFrame) -> DataFrame:
    return by_time(
        temp.select("record_time", "temp_max_c", "temp_min_c", "temp_avg_c", "rel_humidity_perc"),
        "temperature_record_id",
    )


# Required (NOT NULL) columns of each warehouse table.
REQUIRED = {
    "site": ["site_id", "site_name"],
    "count": ["site_name", "record_time", "year", "month", "day", "hour", "weekday"],
    "wind": ["record_time", "speed_ms", "period"],
    "rain": ["record_time", "amount"],
    "temperature": ["record_time"],
}

# DDL of the warehouse tables, in column order.
DDL = {
    "site": "site_id BIGINT NOT NULL, site_name STRING NOT NULL",
    "count": "count_id BIGINT NOT NULL, site_name STRING NOT NULL, record_time TIMESTAMP_NTZ NOT NULL, "
             "count_incoming BIGINT, count_outgoing BIGINT, year INT NOT NULL, month INT NOT NULL, "
             "day INT NOT NULL, hour INT NOT NULL, weekday INT NOT NULL",
    "wind": "wind_record_id BIGINT NOT NULL, record_time TIMESTAMP_NTZ NOT NULL, direction_deg BIGINT, "
            "speed_ms DOUBLE NOT NULL, direction_std DOUBLE, speed_std DOUBLE, period DOUBLE NOT NULL",
    "rain": "rain_record_id BIGINT NOT NULL, record_time TIMESTAMP_NTZ NOT NULL, amount DOUBLE NOT NULL",
    "temperature": "temperature_record_id BIGINT NOT NULL, record_time TIMESTAMP_NTZ NOT NULL, "
                   "temp_max_c DOUBLE, temp_min_c DOUBLE, temp_avg_c DOUBLE, rel_humidity_perc BIGINT",
}

# Tables whose duplicate times are reported but do not block a load.
TIMED_TABLES = ["wind", "rain", "temperature"]


def violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Every constraint violation of the warehouse tables, one row per table,
    check and column with a positive count.

    ``not_null`` counts rows with a NULL required column; ``duplicate_key``
    counts site ids held by more than one site row; ``duplicate_time`` counts
    record times held by more than one weather row (reported only).
    """
    parts = []
    for table, cols in REQUIRED.items():
        agg = frames[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = agg.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in cols])).alias("v")
        ).select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"), "v.column_name", "v.violations"
        )
        parts.append(stacked)
    dup_sites = (
        frames["site"].groupBy("site_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("site").alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                F.lit("site_id").alias("column_name"), "violations")
    )
    parts.append(dup_sites)
    for table in TIMED_TABLES:
        dup_times = (
            frames[table].filter(F.col("record_time").isNotNull())
            .groupBy("record_time").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_time").alias("check_name"),
                    F.lit("record_time").alias("column_name"), "violations")
        )
        parts.append(dup_times)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.filter(F.col("violations") > 0).withColumn("violations", F.col("violations").cast("bigint"))
