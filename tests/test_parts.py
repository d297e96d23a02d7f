"""Tasks that sort or group hold a bounded part of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countflow.operators import parts, reports, warehouse
from countflow.sources import tables
from countflow.sources.files import CSV_FORMAT, read_counter_exports


@pytest.mark.parametrize("job", ["publish", "number"])
def test_a_task_sorts_a_bounded_part(spark, monkeypatch, job):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 100)
    rows = spark.range(2000).select(F.col("id").alias("k"))
    stored = tables.publish(rows, "bounded_parts", sort_by=["k"]) if job == "publish" else warehouse.consecutive_ids(rows, "n", ["k"])
    place = F.input_file_name() if job == "publish" else F.spark_partition_id()
    sizes = [r["count"] for r in stored.groupBy(place.alias("place")).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 300


@pytest.mark.parametrize(("name", "tasks"), [("Quay", 2), ("Two\nlines", 1)])
def test_a_large_export_is_read_by_several_tasks(spark, tmp_path, name, tasks):
    """Exports made up for the test."""
    rows = spark.range(40_000).select(
        F.col("id").alias("Site ID"), F.lit(name).alias("Site name"), F.lit("2022-01-01T00:00:00").alias("Date/time"),
        F.lit(0).alias("Incoming count"), F.lit(1).alias("Outgoing count"),
    )
    rows.coalesce(1).write.options(**CSV_FORMAT).csv(str(tmp_path / "exports"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        found = read_counter_exports(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() >= tasks and (tasks > 1 or found.rdd.getNumPartitions() == 1)
        assert found.filter(F.col("site_name") == name).agg(F.count_distinct("site_id")).first()[0] == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_task_parses_a_bounded_part_of_the_reports(spark, monkeypatch):
    """Reports made up for the test: 80 of them with 25 lines each."""
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 100)
    sections = [["", title, "Station,Date(NZST)", *[f"Quay,20220101:0{hour}00" for hour in range(1, 6)]] for title in ("Wind", "Rain", "Temperature")]
    text = ["Preamble", *[line for section in sections for line in section]]
    lines = spark.createDataFrame(
        [(f"report {k}", n, line) for k in range(80) for n, line in enumerate(text, 1)], "source_file string, line_no int, line string"
    )
    sizes = [r["count"] for r in reports.sectioned_lines(lines).groupBy(F.spark_partition_id().alias("part")).count().collect()]
    assert sum(sizes) == 80 * 21 and max(sizes) <= 300
