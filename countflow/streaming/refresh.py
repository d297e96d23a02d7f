"""Incremental refresh of the hourly and daily datasets as files arrive.

Counter export files and weather reports land in two folders, in any order.
Each arrival is appended to its clean table by a file stream; the batch then
names the (year, month) partitions it touches, and only those partitions of
``dataset_hourly_counts`` are recomputed from the clean tables - so counts that
arrived before their weather gain it when the report lands - and the same
months of ``dataset_daily_counts`` are re-aggregated from them. All files that
landed together are one batch, so a month is rewritten once for all of them.
Partitions are replaced with dynamic partition overwrite and never read by the
step that replaces them, so replays are harmless and nothing else is rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.functions.time import parse_counter_time
from countflow.operators.datasets import combine_weather, daily_dataset, hourly_dataset
from countflow.operators.reconcile import reconcile_directions
from countflow.operators.reports import checked_series
from countflow.session import ensure_checkpoint_dir
from countflow.sources import schemas
from countflow.streaming.common import file_stream, read_batches, run_available, write_batch
from countflow.streaming.weather import SERIES_SCHEMAS


@dataclass(frozen=True)
class RefreshLayout:
    """Folders of one incremental refresh: landing inputs, clean tables,
    datasets and stream checkpoints."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def landing_counters(self) -> str:
        """Counter export files land one per folder under ``landing_counters_files``."""
        return self.path("landing_counters_files/*/*.parquet")

    @property
    def landing_weather(self) -> str:
        """Weather reports land one per folder under ``landing_weather_files``."""
        return self.path("landing_weather_files/*/*.parquet")


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return read_batches(spark, path, schema)
    except Exception as missing:
        if "PATH_NOT_FOUND" in str(missing) or "does not exist" in str(missing):
            return None
        raise


def _refresh_months(spark: SparkSession, layout: RefreshLayout, holidays: DataFrame, months: list[tuple]) -> None:
    if not months:
        return
    counts = _existing(spark, layout.path("counter_data"), schemas.COUNTER_DATA)
    if counts is None:
        return
    series = {s: _existing(spark, layout.path(f"weather_{s}"), SERIES_SCHEMAS[s]) for s in ("wind", "rain", "temp")}
    for s, df in series.items():
        if df is None:
            series[s] = spark.createDataFrame([], SERIES_SCHEMAS[s])
    known = [m for m in months if m[0] is not None]
    wanted = F.lit(False)
    for y, m in known:
        wanted = wanted | ((F.col("year") == y) & (F.col("month") == m))
    if any(m[0] is None for m in months):
        wanted = wanted | F.col("year").isNull()
    weather = combine_weather(series["wind"], series["rain"], series["temp"])
    hourly = hourly_dataset(counts.filter(wanted), weather, holidays)
    _replace_months(hourly, layout.path("dataset_hourly_counts"))
    written = spark.read.schema(hourly.schema).parquet(layout.path("dataset_hourly_counts"))
    _replace_months(daily_dataset(written.filter(wanted)), layout.path("dataset_daily_counts"))


def _replace_months(df: DataFrame, path: str) -> None:
    """Replace the months that ``df`` holds, each in few files."""
    (
        df.hint("rebalance", F.col("year"), F.col("month")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)
    )


def refresh_on_arrival(spark: SparkSession, layout: RefreshLayout, holidays: DataFrame) -> DataFrame:
    """Process every counter file and weather report that has landed since the
    last call, refresh the affected months, and return the hourly dataset."""
    ensure_checkpoint_dir(spark)

    def counter_batch(batch: DataFrame, batch_id: int) -> None:
        # Stored by month, so a refresh reads only the months it recomputes.
        write_batch(reconcile_directions(batch), layout.path("counter_data"), batch_id, partition_by=["year", "month"])
        times = batch.select(parse_counter_time(F.col("record_time")).alias("t"))
        months = times.select(F.year("t").alias("year"), (F.month("t") - 1).alias("month")).distinct().collect()
        _refresh_months(spark, layout, holidays, [(r.year, r.month) for r in months])

    def weather_batch(batch: DataFrame, batch_id: int) -> None:
        months = set()
        for section, series in checked_series(batch).items():
            series = series.checkpoint()
            write_batch(series, layout.path(f"weather_{section}"), batch_id)
            months |= set(
                (r.year, r.month)
                for r in series.select(F.year("record_time").alias("year"), (F.month("record_time") - 1).alias("month"))
                .distinct().collect()
            )
        _refresh_months(spark, layout, holidays, sorted(months, key=lambda m: (m[0] is None, m)))

    counters = file_stream(spark, layout.landing_counters, schemas.COUNTER_READINGS)
    run_available(counters.writeStream.foreachBatch(counter_batch).option("checkpointLocation", layout.path("_stream_counters")))
    reports = file_stream(spark, layout.landing_weather, schemas.WEATHER_REPORT_LINES)
    run_available(reports.writeStream.foreachBatch(weather_batch).option("checkpointLocation", layout.path("_stream_weather")))
    return hourly_table(spark, layout)


def hourly_table(spark: SparkSession, layout: RefreshLayout) -> DataFrame:
    stored = spark.read.parquet(layout.path("dataset_hourly_counts"))
    return stored.select(*schemas.HOURLY_DATASET_COLUMNS)


def daily_table(spark: SparkSession, layout: RefreshLayout) -> DataFrame:
    stored = spark.read.parquet(layout.path("dataset_daily_counts"))
    return stored.select(*schemas.DAILY_DATASET_COLUMNS)
