"""Warehouse tables, surrogate ids and the all-or-nothing load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countflow.operators import warehouse as W
from countflow.plans import warehouse as WH
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "table,sql",
    [
        ("site", WH.WAREHOUSE_SITE_SQL),
        ("count", WH.WAREHOUSE_COUNT_SQL),
        ("wind", WH.WAREHOUSE_WIND_SQL),
        ("rain", WH.WAREHOUSE_RAIN_SQL),
        ("temperature", WH.WAREHOUSE_TEMPERATURE_SQL),
    ],
)
def test_offered_tables_match_expected_sql(spark, sf_small, table, sql):
    assert_same_rows(WH.offered_tables(spark, sf_small)[table], sql, sf_small)


def test_violations_match_expected_sql(spark, sf_small):
    assert_same_rows(WH.warehouse_constraint_violations(spark, sf_small), WH.WAREHOUSE_VIOLATIONS_SQL, sf_small)


def test_build_report_matches_expected_sql(spark, sf_small):
    assert_same_rows(WH.build_warehouse(spark, sf_small), WH.BUILD_WAREHOUSE_SQL, sf_small)


def test_ids_are_consecutive_under_repartitioning(spark):
    rows = [(f"s{i % 3}" if i % 7 else None, i % 5, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "site_name string, k int, v double").repartition(7)
    got = W.consecutive_ids(df, "id", ["site_name", "k"]).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 201))
    keys = [((r.site_name is not None, r.site_name or ""), r.k, r.v) for r in got]
    assert keys == sorted(keys)


def test_failed_validation_writes_nothing(spark, sf_small):
    # The test tables hold a NULL site name and an id with two names.
    report = {r.table_name: r for r in WH.load_warehouse(spark, sf_small, database="wh_fail").collect()}
    assert not any(r.loaded for r in report.values())
    assert report["site"].violations > 0
    assert not spark.catalog.databaseExists("wh_fail")


def test_clean_tables_load_and_rerun_identically(spark, sf_small, monkeypatch):
    clean = {
        name: (frame.filter(F.col("site_name").isNotNull()) if name == "count" else frame)
        for name, frame in WH.offered_tables(spark, sf_small).items()
    }
    clean["site"] = spark.createDataFrame([(1, "North"), (2, "South")], "site_id bigint, site_name string")
    clean["count"] = clean["count"].filter(F.col("record_time").isNotNull())
    clean["rain"] = clean["rain"].filter(F.col("amount").isNotNull())
    clean["wind"] = clean["wind"].filter(F.col("speed_ms").isNotNull() & F.col("period").isNotNull())
    monkeypatch.setattr(WH, "offered_tables", lambda s, d: clean)
    first = WH.load_warehouse(spark, sf_small, database="wh_ok")
    assert all(r.loaded for r in first.collect())
    snapshot = spark.table("wh_ok.`count`").orderBy("count_id").collect()
    WH.load_warehouse(spark, sf_small, database="wh_ok")
    assert spark.table("wh_ok.`count`").orderBy("count_id").collect() == snapshot


@pytest.mark.parametrize("stage", ["write", "switch"])
def test_a_stopped_load_leaves_the_old_tables(spark, monkeypatch, stage):
    """The third table is deliberately made to fail, once while it is written and once while tables are switched."""
    time = "CAST('2022-01-01' AS TIMESTAMP_NTZ)"
    values = {"BIGINT": "{n}L", "STRING": "'{n}'", "TIMESTAMP_NTZ": time, "INT": "{n}", "DOUBLE": "{n}D"}
    row = lambda table, n: spark.sql("SELECT " + ", ".join(
        f"{values[part.split()[1]].format(n=n)} AS {part.split()[0]}" for part in W.DDL[table].split(", ")))
    database = f"wh_{stage}"
    WH._load(spark, {table: row(table, 1) for table in WH.TABLE_ORDER}, database)
    new = {table: row(table, 2) for table in WH.TABLE_ORDER}
    if stage == "write":
        new["wind"] = new["wind"].withColumn("speed_ms", F.raise_error(F.lit("stopped")).cast("double"))
    else:
        create, calls = WH._create, []
        monkeypatch.setattr(WH, "_create", lambda *a: (calls.append(a), 1 / (len(calls) != 3), create(*a)))
    with pytest.raises(Exception):
        WH._load(spark, new, database)
    assert all(spark.table(f"{database}.{table}").first()[0] in (1, "1") for table in WH.TABLE_ORDER)
