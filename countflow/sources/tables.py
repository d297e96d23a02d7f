"""Reading the raw tables of a source folder and publishing result tables.

A source folder holds one Parquet table per raw input, named after the input:
``counter_readings.parquet``, ``weather_report_lines.parquet`` and
``holiday_calendar.parquet``. Readers select and cast the declared columns, so a
table with extra or reordered columns still yields the declared schema, and
Catalyst prunes every column a job does not use at the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countflow.operators.parts import in_order
from countflow.session import ensure_checkpoint_dir
from countflow.sources import schemas

COUNTER_READINGS = "counter_readings"
WEATHER_REPORT_LINES = "weather_report_lines"
HOLIDAY_CALENDAR = "holiday_calendar"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to a declared schema by column name."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def counter_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, COUNTER_READINGS), schemas.COUNTER_READINGS)


def weather_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, WEATHER_REPORT_LINES), schemas.WEATHER_REPORT_LINES)


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, HOLIDAY_CALENDAR), schemas.HOLIDAY_CALENDAR)


def table_location(spark: SparkSession, name: str, database: str | None = None) -> str:
    """The folder of a published table inside the SQL warehouse.

    Tables are registered with this explicit location, so a rerun replaces
    the files even when the catalog of a new session does not know the table
    (an in-memory catalog forgets it, but its folder stays).
    """
    db = database or spark.catalog.currentDatabase()
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{name}" if db == "default" else f"{root}/{db}.db/{name}"


def publish(
    df: DataFrame, name: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None
) -> DataFrame:
    """Replace the catalog table ``name`` with ``df`` and return the stored rows.

    Every version gets a folder of its own below the table's location, and the
    catalog table is pointed at the newest. A returned DataFrame reads its own
    version, so it stays valid when the table is replaced. Older versions are
    left in place for such readers.

    ``sort_by`` deals the rows out by ranges and orders them within each file,
    which keeps Parquet min/max statistics tight for later filters and each
    partition in few files.
    """
    spark = df.sparkSession
    order = [*(partition_by or []), *(sort_by or [])]
    if sort_by:
        # Dealing rows out by ranges reads them twice, so their joins and sums come first.
        ensure_checkpoint_dir(spark)
        df = df.checkpoint()
        # The writer needs the partition columns first, else it sorts again.
        df = in_order(df, *order)
    path = f"{table_location(spark, name)}/version-{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    # Partition columns move to the end of a stored table; restore the order.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
