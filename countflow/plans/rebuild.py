"""The whole workflow from the original files: clean tables, warehouse and datasets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from countflow.plans.datasets import DATASET_DAILY, build_datasets
from countflow.plans.preprocess import preprocess_data
from countflow.plans.warehouse import build_warehouse
from countflow.session import checkpoint_root
from countflow.sources import schemas, tables
from countflow.sources.files import read_counter_exports, read_report_lines


def import_files(spark: SparkSession, exports: str, reports: str, holidays: DataFrame, report_pattern: str = "weather-*") -> str:
    """Read the original files once and keep them as a folder of raw tables, which the other jobs read."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/raw-{uuid.uuid4().hex}"
    raw = {
        tables.COUNTER_READINGS: read_counter_exports(spark, exports),
        tables.WEATHER_REPORT_LINES: read_report_lines(spark, reports, report_pattern),
        tables.HOLIDAY_CALENDAR: holidays.select(*schemas.HOLIDAY_CALENDAR.fieldNames()),
    }
    for name, rows in raw.items():
        rows.write.parquet(tables.table_path(folder, name))
    return folder


def rebuild_from_files(spark: SparkSession, exports: str, reports: str, holidays: DataFrame, report_pattern: str = "weather-*") -> DataFrame:
    """Rebuild every table from the original files and return the daily dataset.

    ``exports`` and ``reports`` are folders with counter export CSVs and weather report
    texts. The clean tables come first, then the warehouse, then the datasets. A
    warehouse load that is rejected leaves the old warehouse and does not stop the rest.
    A report without one of its sections stops the job before anything is replaced.
    """
    folder = import_files(spark, exports, reports, holidays, report_pattern)
    preprocess_data(spark, folder)
    build_warehouse(spark, folder)
    build_datasets(spark, folder)
    return spark.table(DATASET_DAILY)
