"""Parsing sectioned weather reports into typed hourly series.

A report is one station's yearly text file, stored one row per line as
``(source_file, line_no, line)``. Blank lines split it into blocks: a preamble,
then the wind, rain and temperature sections (each a title line, a CSV header
line and data lines), then a footer that is ignored.

Plan shape: the lines are dealt out once by ``source_file``, into parts of a
bounded size; every later window is partitioned by ``source_file`` plus more
keys, so it reuses that one exchange. A report covers one station-year (about
26,000 short lines), so a task holds at most some whole reports, however many
there are. The three series share the parse, and Spark reuses its exchange when
they are combined in one plan.

Columns are located by their header name, so files whose headers order the
columns differently, or repeat a name that is not used (the temperature
header repeats ``Period(Hrs)``), are read correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countflow.functions.time import parse_report_time, period_start
from countflow.operators.parts import dealt
from countflow.session import ensure_checkpoint_dir

SECTIONS = ["wind", "rain", "temp"]

STAMP_COLUMN = "Date(NZST)"

MISSING_VALUE = "-"


@dataclass(frozen=True)
class Field:
    """One output column of a series: its name, header name and type."""

    name: str
    header: str
    dtype: str


# Output columns of each series and the report header each is read from.
SERIES_FIELDS: dict[str, list[Field]] = {
    "wind": [
        Field("dir_deg", "Dir(DegT)", "bigint"),
        Field("speed_ms", "Speed(m/s)", "double"),
        Field("dir_std", "Dir StdDev", "double"),
        Field("speed_std", "Spd StdDev", "double"),
        Field("period", "Period(Hrs)", "double"),
    ],
    "rain": [
        Field("amount", "Amount(mm)", "double"),
    ],
    "temp": [
        Field("temp_max_c", "Tmax(C)", "double"),
        Field("temp_min_c", "Tmin(C)", "double"),
        Field("temp_avg_c", "Tmean(C)", "double"),
        Field("rel_humidity_perc", "RHmean(%)", "bigint"),
    ],
}


class ReportStructureError(ValueError):
    """A weather report lacks a section or a column a series needs."""


def required_headers(section: str) -> list[str]:
    return [STAMP_COLUMN] + [f.header for f in SERIES_FIELDS[section]]


def _section_name(block: Column) -> Column:
    name = F.lit(None).cast("string")
    for i, section in enumerate(SECTIONS, start=1):
        name = F.when(block == i, F.lit(section)).otherwise(name)
    return name


def header_ok(names: Column, section: Column) -> Column:
    """True when a header holds every column its section's series needs."""
    ok = F.lit(False)
    for name in SECTIONS:
        present = F.lit(True)
        for h in required_headers(name):
            present = present & F.array_contains(names, F.lit(h))
        ok = F.when(section == name, F.coalesce(present, F.lit(False))).otherwise(ok)
    return ok


def sectioned_lines(lines: DataFrame) -> DataFrame:
    """Label the lines of the three sections.

    Returns ``(source_file, section, block, line_no, line, role, names,
    blocks)``: role is ``title``, ``header`` or ``data``; ``names`` is the
    section's header split into column names (NULL on title lines); ``blocks``
    the number of section blocks the file has (at most three). One trailing
    carriage return is dropped from each line.

    Every window is partitioned by ``source_file`` and either runs in line order
    or spans the whole file, so Spark sorts the lines once and evaluates all of
    them over that one order.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    blank = (F.trim(text) == "").cast("int")
    running = Window.partitionBy("source_file").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole_file = Window.partitionBy("source_file")
    # Split every line once, before the windows, so later steps read the
    # fields from a column instead of re-splitting the line per field.
    split_lines = dealt(lines, lines.count(), "source_file").select(
        "source_file", "line_no", text.alias("line"), blank.alias("blank"), F.split(text, ",", -1).alias("values"),
    )
    labelled = split_lines.select(
        "*",
        F.sum("blank").over(running).alias("block"),
        F.max(F.when(F.col("blank") == 1, F.col("line_no"))).over(running).alias("start"),
    )
    offset = F.col("line_no") - F.col("start")
    role = F.when(offset == 1, F.lit("title")).when(offset == 2, F.lit("header")).otherwise(F.lit("data"))
    header = F.when((F.col("role") == "header") & F.col("block").between(1, len(SECTIONS)), F.col("values"))
    # A section's header precedes its data lines, so the last header seen so
    # far in line order is the header of the current section.
    named = (
        labelled.withColumn("role", F.when(F.col("start").isNotNull(), role))
        .withColumn("names", F.last(header, ignorenulls=True).over(running))
        .withColumn("names", F.when(F.col("role") != "title", F.col("names")))
    )
    kept = named.filter((F.col("blank") == 0) & F.col("block").between(1, len(SECTIONS)))
    return kept.select(
        "source_file", _section_name(F.col("block")).alias("section"), "block", "line_no", "line", "role", "names",
        "values", F.max("block").over(whole_file).alias("blocks"),
    )


def _field(names: Column, values: Column, header: str) -> Column:
    """The value under ``header``; NULL when the header lacks it or the value is ``-``."""
    raw = F.get(values, (F.array_position(names, F.lit(header)) - 1).cast("int"))
    return F.nullif(raw, F.lit(MISSING_VALUE))


def report_rows(lines: DataFrame) -> DataFrame:
    """Every header and data line of the three sections with its section's header.

    Returns ``(source_file, section, block, line_no, role, stamp, blocks, is_first,
    names, values)``: ``stamp`` is the parsed end-of-period time, ``names``
    the header's column names and ``values`` the line's fields; ``is_first``
    marks the one row per file and section with the earliest stamp (the
    previous year's last hour), the lowest line on ties. Typed columns are
    read per series, after the rows are narrowed to that series' section.
    """
    data = sectioned_lines(lines).filter(F.col("role") != "title")
    with_stamp = data.withColumn("stamp", parse_report_time(_field(F.col("names"), F.col("values"), STAMP_COLUMN)))
    whole_file = Window.partitionBy("source_file")
    point = F.struct("stamp", "line_no")
    firsts = {
        i: F.min(F.when((F.col("block") == i) & F.col("stamp").isNotNull(), point)).over(whole_file)
        for i in range(1, len(SECTIONS) + 1)
    }
    is_first = F.lit(False)
    for i, first in firsts.items():
        is_first = F.when(F.col("block") == i, F.coalesce(point == first, F.lit(False))).otherwise(is_first)
    return with_stamp.withColumn("is_first", is_first).select(
        "source_file", "section", "block", "line_no", "role", "stamp", "blocks", "is_first", "names", "values",
    )


def _checked(rows: DataFrame, section: str) -> DataFrame:
    """Rows of one section, failing the job if a report lacks a section or a
    required column. The check runs inside the parse, not as a separate job."""
    problem = (
        F.when(F.col("blocks") < len(SECTIONS), F.lit("a section is missing"))
        .when(~header_ok(F.col("names"), F.lit(section)), F.lit(f"the {section} header lacks a required column"))
    )
    guard = F.when(
        problem.isNotNull(),
        F.raise_error(F.concat(F.lit("weather report "), F.col("source_file"), F.lit(": "), problem)),
    ).otherwise(F.lit(True))
    return rows.filter(F.col("block") == SECTIONS.index(section) + 1).filter(guard.cast("boolean"))


def weather_series(rows: DataFrame, section: str, check: bool = True) -> DataFrame:
    """Typed hourly series of one section, with period-start times.

    The row with the earliest stamp of each file is dropped - exactly one row
    even when that stamp repeats; repeated stamps otherwise stay.
    """
    sec = _checked(rows, section) if check else rows.filter(F.col("block") == SECTIONS.index(section) + 1)
    fields = [
        F.trim(_field(F.col("names"), F.col("values"), f.header)).try_cast(f.dtype).alias(f.name)
        for f in SERIES_FIELDS[section]
    ]
    return sec.filter((F.col("role") == "data") & ~F.col("is_first")).select(period_start(F.col("stamp")).alias("record_time"), *fields)


def structure_report(lines: DataFrame) -> DataFrame:
    """Per file and section: data rows, time range, repeated stamps, missing
    hours and whether the header carries every column the series needs."""
    sectioned = sectioned_lines(lines)
    stamp = period_start(
        parse_report_time(_field(F.col("names"), F.col("values"), STAMP_COLUMN))
    )
    per_stamp = (
        sectioned.withColumn("stamp", F.when(F.col("role") == "data", stamp))
        .groupBy("source_file", "section", "stamp")
        .agg(
            F.count_if(F.col("role") == "data").alias("n"),
            F.max("names").alias("names"),
        )
    )
    stats = per_stamp.groupBy("source_file", "section").agg(
        F.sum("n").alias("data_rows"),
        F.min("stamp").alias("first_time"),
        F.max("stamp").alias("last_time"),
        F.count_if(F.col("stamp").isNotNull() & (F.col("n") > 1)).alias("duplicate_stamps"),
        F.count_distinct(F.date_trunc("hour", F.col("stamp"))).alias("distinct_hours"),
        F.max("names").alias("names"),
    )
    span_hours = F.timestamp_diff("HOUR", F.col("first_time"), F.col("last_time"))
    return stats.select(
        "source_file",
        "section",
        F.col("data_rows").cast("bigint").alias("data_rows"),
        "first_time",
        "last_time",
        F.col("duplicate_stamps").cast("bigint").alias("duplicate_stamps"),
        F.when(F.col("first_time").isNotNull(), (span_hours + 1 - F.col("distinct_hours")).cast("bigint")).alias(
            "missing_hours"
        ),
        header_ok(F.col("names"), F.col("section")).alias("header_ok"),
    )


#: Faulty sections named in an error message.
LISTED = 20


def validate_sections(lines: DataFrame, rows: DataFrame, sections: list[str] = SECTIONS) -> None:
    """Fail before anything is written when a report lacks one of
    ``sections`` or a column a series needs.

    ``rows`` are the parsed ``lines`` (see ``report_rows``), best stored before. Only
    one small row per file and section reaches the driver.
    """
    present = (
        rows.filter(F.col("role") == "header")
        .groupBy("source_file", "section")
        .agg(F.max("names").alias("names"))
    )
    expected = (
        lines.select("source_file").distinct()
        .withColumn("section", F.explode(F.array(*[F.lit(s) for s in sections])))
    )
    checked = expected.join(present, ["source_file", "section"], "left").withColumn(
        "ok", F.col("names").isNotNull() & header_ok(F.col("names"), F.col("section"))
    )
    bad = checked.filter(~F.col("ok")).select("source_file", "section").limit(LISTED + 1).collect()
    if bad:
        listing = ", ".join(f"{r.source_file}:{r.section}" for r in bad[:LISTED])
        listing += " and more" if len(bad) > LISTED else ""
        raise ReportStructureError(f"weather reports lack a section or a required column: {listing}")


def checked_series(lines: DataFrame) -> dict[str, DataFrame]:
    """The three series of report lines, by section.

    The job fails if a report lacks any of its sections or a column they need. The
    parsed reports are checkpointed once (they do not grow with the counts), so
    this check, the series and any join built on them read stored rows.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    rows = report_rows(lines).checkpoint()
    validate_sections(lines, rows)
    return {section: weather_series(rows, section) for section in SECTIONS}
