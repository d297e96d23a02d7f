"""Shared pieces of the streaming jobs: file sources and idempotent sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``landing_dir``, oldest first.

    Without a limit, a batch takes all files that have landed since the last one, so
    that a backlog costs one pass and not one per file.
    """
    stream = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(landing_dir)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch as its own partitions; a replay overwrites them.

    ``partition_by`` adds leading partition columns (such as year and month)
    so readers can prune to the partitions they need. Rows are dealt out by them
    first, so that each partition gets few files.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), "batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch``, in the declared column order."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def run_available(query_builder) -> None:
    """Process every file available now, in micro-batches, then stop."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
