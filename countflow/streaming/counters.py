"""Streaming ingestion of counter export files.

* ``ingest_counter_exports`` appends each export file's reconciled rows to
  ``counter_data``: the result equals the batch reconciliation over all files.
* ``upsert_latest_exports`` keeps one row per site and hour, taken from the
  latest export holding it, so correction files replace earlier counts.
* ``daily_totals_windowed`` keeps daily totals per site, with late readings
  apart from those on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countflow.functions.time import parse_counter_time
from countflow.operators.reconcile import reconcile_directions
from countflow.session import ensure_checkpoint_dir
from countflow.sources import schemas
from countflow.streaming.common import file_stream, read_batches, run_available, write_batch


def ingest_counter_exports(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reconcile every landed export file on its own and append its rows.

    Returns the stored ``counter_data`` rows. Rerunning with the same
    checkpoint processes only files that landed since.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(reconcile_directions(batch), output_dir, batch_id)

    stream = file_stream(spark, landing_dir, schemas.COUNTER_READINGS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir))
    return read_batches(spark, output_dir, schemas.COUNTER_DATA)


LATEST_COLUMNS = ["site_id", "record_time", "site_name", "count_incoming", "count_outgoing", "source_file", "exported_at"]


def _winners(rows: DataFrame) -> DataFrame:
    """One row per (site_id, record_time): latest export, then larger file
    name, then greatest site name (NULL lowest)."""
    rank = Window.partitionBy("site_id", "record_time").orderBy(
        F.col("exported_at").desc(), F.col("source_file").desc(), F.col("site_name").desc_nulls_last(),
        F.col("count_incoming").desc_nulls_last(), F.col("count_outgoing").desc_nulls_last(),
    )
    return rows.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") == 1).drop("_r")


def upsert_latest_exports(
    spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge each landed export file into a site-hour table where the latest
    export wins; rows with a NULL or invalid time are set aside.

    The table is partitioned by month and a batch rewrites only the months it
    touches, once for all files of the batch. Where the table has rows of those
    months, the merge is checkpointed to the shared folder, so the overwrite never
    reads the files it replaces. A replayed file merges to the same rows, so it
    leaves the table unchanged.
    """
    ensure_checkpoint_dir(spark)
    month = F.trunc(F.to_date("record_time"), "month").alias("month_start")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        time = parse_counter_time(F.col("record_time"))
        write_batch(batch.filter(time.isNull()), quarantine_dir, batch_id)
        valid = batch.filter(time.isNotNull())
        months = [r.month_start for r in valid.select(time.alias("record_time")).select(month).distinct().collect()]
        if not months:
            return
        fresh = reconcile_directions(valid, keep_source=True, extra_keys=["exported_at"]).select(*LATEST_COLUMNS, month)
        try:
            old = spark.read.parquet(table_dir).filter(F.col("month_start").isin(months)).select(*LATEST_COLUMNS, "month_start")
            merged = _winners(fresh) if old.isEmpty() else _winners(old.unionByName(fresh)).checkpoint()
        except Exception as missing:  # the first batch finds no table yet
            if "PATH_NOT_FOUND" not in str(missing) and "does not exist" not in str(missing):
                raise
            merged = _winners(fresh)
        (
            merged.hint("rebalance", F.col("month_start")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_start").parquet(table_dir)
        )

    stream = file_stream(spark, landing_dir, schemas.COUNTER_READINGS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir))
    return spark.read.parquet(table_dir).select(*LATEST_COLUMNS)


DAILY_PARTS = T.StructType([
    T.StructField("site_name", T.StringType()), T.StructField("date", T.DateType()), T.StructField("late", T.BooleanType()),
    T.StructField("count_incoming", T.LongType()), T.StructField("count_outgoing", T.LongType()), T.StructField("hours", T.LongType()),
])


BATCH_DATES = T.StructType([T.StructField("date", T.DateType()), T.StructField("batch_id", T.LongType())])


def daily_totals_windowed(
    spark: SparkSession, landing_dir: str, totals_dir: str, checkpoint_dir: str,
    lateness_days: int = 7, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily totals per site from exports as they land, on time and late apart.

    A day is open until an earlier export has readings more than ``lateness_days``
    newer. What an export adds to a day that is still open counts as on time; the
    rest is kept too, marked ``late``. Both together are the totals of all readings.
    Exports of earlier batches are earlier, and those of one batch follow each other
    by export time, so it does not matter how many files a batch has. An export
    arrives in one piece, so its hours are reconciled within the batch. Each batch
    writes its own part of the totals; a replay after a failure overwrites that part.

    Returns ``site_name``, ``date``, ``late``, ``count_incoming``, ``count_outgoing`` and ``hours``.
    """
    stream = file_stream(spark, landing_dir, schemas.COUNTER_READINGS, max_files_per_trigger)
    date = F.to_date("record_time")

    def add(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema(BATCH_DATES).parquet(totals_dir) if batch_id else None
        newest = earlier.filter(F.col("batch_id") < batch_id).agg(F.max("date")).first()[0] if earlier is not None else None
        # One row per export, with the newest date of all exports before it.
        before = Window.orderBy("exported_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        exports = batch.groupBy("source_file").agg(
            F.min("exported_at").alias("exported_at"), F.max(F.to_date(parse_counter_time(F.col("record_time")))).alias("last")
        ).select(
            F.col("source_file").alias("export"), F.greatest(F.max("last").over(before), F.lit(newest).cast("date")).alias("newest")
        )
        hourly = reconcile_directions(batch, keep_source=True).filter("record_time IS NOT NULL")
        dated = hourly.join(F.broadcast(exports), F.col("source_file").eqNullSafe(F.col("export")))
        late = F.coalesce(date < F.date_sub("newest", lateness_days), F.lit(False))
        total = lambda name: F.coalesce(F.sum(name), F.lit(0).cast("bigint")).alias(name)
        daily = dated.groupBy("site_name", date.alias("date"), late.alias("late")).agg(
            total("count_incoming"), total("count_outgoing"), F.count(F.lit(1)).alias("hours")
        )
        write_batch(daily, totals_dir, batch_id)

    run_available(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir))
    return read_batches(spark, totals_dir, DAILY_PARTS).groupBy("site_name", "date", "late").agg(
        *[F.sum(name).alias(name) for name in ("count_incoming", "count_outgoing", "hours")]
    )
