"""Streaming ingestion of weather reports into the three hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.operators.reports import SERIES_FIELDS, checked_series
from countflow.sources import schemas
from countflow.streaming.common import file_stream, read_batches, run_available, write_batch

SERIES_SCHEMAS = {"wind": schemas.WEATHER_WIND, "rain": schemas.WEATHER_RAIN, "temp": schemas.WEATHER_TEMP}


def ingest_weather_reports(
    spark: SparkSession, landing_dir: str, output_dirs: dict[str, str], checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """Parse every landed report and append its rows to the wind, rain and
    temperature series (``output_dirs`` maps 'wind', 'rain', 'temp' to folders).

    Each report is parsed on its own, including dropping its own earliest row
    per section; a report lacking a section or column fails its batch.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        series = checked_series(batch)
        for section, path in output_dirs.items():
            write_batch(series[section], path, batch_id)

    stream = file_stream(spark, landing_dir, schemas.WEATHER_REPORT_LINES, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir))
    return {section: read_batches(spark, path, SERIES_SCHEMAS[section]) for section, path in output_dirs.items()}


def series_long_form(series: dict[str, DataFrame]) -> DataFrame:
    """One row per series row and measure: (series, record_time, measure, value)."""
    parts = []
    for section, df in series.items():
        measures = [f.name for f in SERIES_FIELDS[section]]
        long = df.select(
            F.lit(section).alias("series"), "record_time",
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("m"),
        ).select("series", "record_time", "m.measure", "m.value")
        parts.append(long)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
