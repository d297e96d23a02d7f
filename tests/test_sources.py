"""Raw-file readers round-trip through a fresh folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from countflow.operators.reconcile import reconcile_directions
from countflow.operators.reports import ReportStructureError, report_rows, structure_report, weather_series
from countflow.plans.preprocess import clean_counter_exports, weather_frame
from countflow.sources import schemas, tables
from countflow.sources.files import CSV_FORMAT, read_counter_exports, read_report_lines

# A made-up export file for the test, with the dirt the reconciliation handles.
EXPORT = """Site ID,Site name,Date/time,Incoming count,Outgoing count
1,North,2022-10-24T08:00:00,5,0
1,North,2022-10-24T08:00:00,7,0
1,North,2022-10-24T08:00:00,0,3
1,North,2022-10-24T09:00:00,0,0
1,North,2022-10-24T10:00:00,4,0
1,North,2022-10-25T08:00:00,3,4
1,North,2022-10-25T09:00:00,5,
"""

# A made-up report for the test: two preamble lines, three sections, a footer.
REPORT = """Station preamble
Query period

Wind title
Station,Date(NZST),Dir(DegT),Speed(m/s),Dir StdDev,Spd StdDev,Period(Hrs),Freq
1,20221024:0800,350,9.0,10.0,1.0,1,H
1,20221024:0900,10,2.0,-,0.5,1,H
1,20221024:1000,180,5.0,12.0,0.7,1,H

Rain title
Station,Date(NZST),Amount(mm),Period(Hrs),Freq
1,20221024:0800,9.0,1,H
1,20221024:0900,0.5,1,H
1,20221024:1000,1.0,1,H
1,20221024:1100,4.0,1,H

Temperature title
Station,Date(NZST),Tmax(C),Period(Hrs),Tmin(C),Period(Hrs),Tgmin(C),Period(Hrs),Tmean(C),RHmean(%),Period(Hrs),Freq
1,20221024:0800,11.0,1,9.0,1,-,-,10.0,80,1,H
1,20221024:0900,13.0,1,11.0,1,-,-,12.0,75,1,H

Footer
"""


def test_export_csv_reconciles_as_documented(spark):
    folder = tempfile.mkdtemp(prefix="countflow-csv-")
    with open(os.path.join(folder, "2022_counter_export_b000_1.csv"), "w") as fh:
        fh.write(EXPORT)
    raw = read_counter_exports(spark, folder)
    assert raw.count() == 7
    got = {(r.record_time.strftime("%d %H"), r.count_incoming, r.count_outgoing) for r in reconcile_directions(raw).collect()}
    assert got == {("24 08", 7, 3), ("24 09", 0, 0), ("24 10", 4, None), ("25 08", None, None), ("25 09", None, None)}


def test_report_text_parses_to_series(spark):
    folder = tempfile.mkdtemp(prefix="countflow-report-")
    with open(os.path.join(folder, "weather-1-2022.txt"), "w", newline="") as fh:
        fh.write(REPORT.replace("\n", "\r\n"))
    lines = read_report_lines(spark, folder)
    assert lines.count() == len(REPORT.rstrip("\n").split("\n"))
    rows = report_rows(lines)
    wind = sorted((r.record_time.hour, r.speed_ms, r.dir_std) for r in weather_series(rows, "wind").collect())
    rain = sorted((r.record_time.hour, r.amount) for r in weather_series(rows, "rain").collect())
    temp = sorted((r.record_time.hour, r.temp_avg_c, r.rel_humidity_perc) for r in weather_series(rows, "temp").collect())
    assert wind == [(8, 2.0, None), (9, 5.0, 12.0)]
    assert rain == [(8, 0.5), (9, 1.0), (10, 4.0)]
    assert temp == [(8, 12.0, 75)]


def test_a_published_result_outlives_the_next_version(spark):
    first = tables.publish(spark.range(5), "versions")
    tables.publish(spark.range(7), "versions")
    assert first.count() == 5
    assert spark.table("versions").count() == 7


def test_published_files_are_sorted_within_each_partition(spark, sf_small):
    stored = clean_counter_exports(spark, sf_small)
    assert stored.count() > 0
    for path in stored.inputFiles():
        rows = spark.read.parquet(path).coalesce(1).select("site_name", "record_time").collect()
        keys = [(r.site_name is not None, r.site_name or "", r.record_time is not None, str(r.record_time)) for r in rows]
        assert keys == sorted(keys)


@pytest.mark.parametrize("footer", [True, False])
@pytest.mark.parametrize("section", [1, 2, 3])
def test_a_report_without_a_section_fails_every_series(spark, sf_small, tmp_path, section, footer):
    """Reports are deliberately cut for this test."""
    lines = [r.asDict() for r in tables.weather_report_lines(spark, sf_small).orderBy("source_file", "line_no").collect()]
    one = [r for r in lines if r["source_file"] == lines[0]["source_file"]]
    block, kept = 0, []
    for row in one:
        block += not row["line"].strip()
        if block != section and (footer or block < 4):
            kept.append(row)
    spark.createDataFrame(kept, "source_file string, line_no long, line string").write.parquet(str(tmp_path / "weather_report_lines.parquet"))
    for series in ("wind", "rain", "temp"):
        with pytest.raises(ReportStructureError):
            weather_frame(spark, str(tmp_path), series).count()


def test_a_malformed_stamp_does_not_stop_the_structure_report(spark, sf_small):
    """One stamp is deliberately broken for this test."""
    lines = tables.weather_report_lines(spark, sf_small)
    broken = lines.withColumn("line", F.when(F.col("line_no") == 20, F.regexp_replace("line", "[0-9]{8}:", "2022xx01:")).otherwise(F.col("line")))
    assert structure_report(broken).count() == structure_report(lines).count()


def test_exports_keep_every_sign_of_a_name(spark, tmp_path):
    """Names with quotes, commas, line breaks and blanks, made up for the test."""
    names = ['say "no"', "a,b", "two\nlines", "cr\r\nlf", " blanks ", "", None, "\\", 'end\\"', "Māori ō", "'", '"', "\t"]
    rows = spark.createDataFrame([(k, name, "2022-01-01T00:00:00", None, k) for k, name in enumerate(names)], schemas.COUNTER_CSV)
    rows.coalesce(1).write.options(**CSV_FORMAT).csv(str(tmp_path / "exports"))
    assert {r.site_id: r.site_name for r in read_counter_exports(spark, str(tmp_path)).collect()} == dict(enumerate(names))
