"""Small worked examples of single operators, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from countflow.functions.time import hour_label
from countflow.operators import features, profiles, warehouse
from countflow.operators.datasets import daily_dataset


def test_zscores_come_before_the_positive_filter(spark):
    rows = [("a", 2020, 0, 1.0), ("a", 2020, 5, 2.0), ("a", 2020, 9, 3.0)]
    df = spark.createDataFrame(rows, "site_name string, year int, count_outgoing bigint, median_wind_speed double")
    scored = features.zscores(df, "site_name", {"wind_speed_z": "median_wind_speed"})
    kept = features.filter_positive(scored).orderBy("count_outgoing").collect()
    assert [round(r.wind_speed_z, 6) for r in kept] == [0.0, 1.0]


def test_zero_deviation_gives_null_score(spark):
    df = spark.createDataFrame([(None, 2.0), (None, 2.0)], "site_name string, x double")
    assert [r.z for r in features.zscores(df, "site_name", {"z": "x"}).collect()] == [None, None]


def test_stride_positions(spark):
    df = spark.createDataFrame([("s", i) for i in range(10)], "site_name string, d int")
    got = [r.position for r in features.stride_sample(df, "site_name", "d", 2, 9, 3).orderBy("position").collect()]
    assert got == [2, 5, 8]


def test_hour_labels(spark):
    got = spark.createDataFrame([(0,), (11,), (23,)], "h int").select(hour_label("h").alias("l")).collect()
    assert [r.l for r in got] == ["12am --> 1am", "11am --> 12pm", "11pm --> 12am"]


def test_band_example(spark):
    base = dt.datetime(2024, 1, 1, 8)
    rows = [("s", base + dt.timedelta(days=i), v, 0, 8) for i, v in enumerate([0, 0, 0, 8])]
    df = spark.createDataFrame(rows, "site_name string, record_time timestamp_ntz, count_outgoing bigint, weekday int, hour int")
    r = profiles.hourly_count_bands(df).first()
    assert r.mean == 2.0 and abs(r.sd - 3.464102) < 1e-6 and r.lower_1 == 0.0 and abs(r.upper_1 - 5.464102) < 1e-6


def test_hdi_example_from_histogram(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]
    hist = spark.createDataFrame([("s", v, 1) for v in values], "g string, value bigint, rows bigint")
    r = profiles.histogram_hdi(hist, ["g"], 0.8).first()
    assert (r.hdi_low, r.hdi_high, r.mean) == (1, 9, 14.5)


def test_hdi_matches_brute_force_with_ties(spark):
    import random

    rnd = random.Random(4)
    groups = {g: [rnd.choice([0, 0, 1, 2, 2, 3, 5, 8, 13]) for _ in range(rnd.randint(1, 40))] for g in "abcdef"}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    hist = spark.createDataFrame(rows, "g string, value bigint").groupBy("g", "value").agg(F.count(F.lit(1)).alias("rows"))
    got = {r.g: (r.hdi_low, r.hdi_high) for r in profiles.histogram_hdi(hist, ["g"], 0.9).collect()}
    for g, vs in groups.items():
        xs = sorted(vs)
        n, k = len(xs), int(0.9 * len(xs))
        best = min(range(n - k), key=lambda i: (xs[i + k] - xs[i], i))
        assert got[g] == (xs[best], xs[best + k]), g


def test_duplicate_site_key_and_null_rain_are_violations(spark):
    frames = {
        "site": spark.createDataFrame([(1, "North"), (1, "South")], "site_id bigint, site_name string"),
        "count": spark.createDataFrame([], "site_name string, record_time timestamp_ntz, year int, month int, day int, hour int, weekday int"),
        "wind": spark.createDataFrame([], "record_time timestamp_ntz, speed_ms double, period double"),
        "rain": spark.createDataFrame([(dt.datetime(2022, 1, 1), None)], "record_time timestamp_ntz, amount double"),
        "temperature": spark.createDataFrame([], "record_time timestamp_ntz"),
    }
    got = {(r.table_name, r.check_name, r.column_name): r.violations for r in warehouse.violations(frames).collect()}
    assert got == {("site", "duplicate_key", "site_id"): 1, ("rain", "not_null", "amount"): 1}


def test_all_null_sums_are_zero_and_median_is_exact(spark):
    base = dt.datetime(2022, 10, 25, 8)
    rows = [("North", base + dt.timedelta(hours=h), 2022, 9, 25, 1, 0, None, None, None, w, None)
            for h, w in enumerate([1.0, 2.0, 3.0, 10.0])]
    df = spark.createDataFrame(rows, "site_name string, record_time timestamp_ntz, year int, month int, day int, weekday int, is_holiday int, holiday_name string, count_incoming bigint, count_outgoing bigint, wind_speed double, rainfall double")
    df = df.withColumn("average_temperature", F.lit(None).cast("double"))
    r = daily_dataset(df).first()
    assert (r.count_incoming, r.count_outgoing, r.total_rainfall) == (0, 0, 0.0)
    assert r.median_wind_speed == 2.5 and r.average_temperature is None
    assert abs(r.time_in_years - 4.813142) < 1e-6
