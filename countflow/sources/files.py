"""Readers for the raw export files themselves.

``read_counter_exports`` reads counter export CSV files with a declared five-column
schema (the header must name exactly these columns). Each row keeps the path of its
file, so the reconciliation can group per file, and the file's modification time as
its export time. ``read_report_lines`` turns weather report text files into
``(source_file, line_no, line)`` rows: each report (one station-year, about a
megabyte) is read whole and split into numbered lines, in parallel over files.
Both also look in folders below the given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.sources import schemas

#: How exports are quoted: a quote inside a name is doubled, a name may go on over lines, and blanks count.
#: An empty field is null; a quoted one without text is an empty text.
CSV_FORMAT = {
    "header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: What an empty field is taken for while it is read. It must differ from an empty text, and no name holds this sign.
MISSING = "\uE000"


def read_counter_exports(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Counter export CSV files as ``counter_readings`` rows.

    A row can only go on over lines if a line opens a quote and does not close it.
    Where no line does, a large file is read by several tasks, else by one.
    """
    found = {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}
    lines = spark.read.options(**found).text(path)
    broken = lines.filter(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1)
    style = CSV_FORMAT | {"multiLine": str(not broken.isEmpty()).lower()}
    raw = (
        spark.read.schema(schemas.COUNTER_CSV)
        .options(**style, **found, enforceSchema="false", nullValue=MISSING)
        .csv(path)
    )
    renamed = raw.select(
        *[F.col(f"`{header}`").alias(name) for header, name in schemas.COUNTER_CSV_HEADER.items()],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
    )
    return renamed.select(*[f.name for f in schemas.COUNTER_READINGS.fields])


def read_report_lines(spark: SparkSession, path: str, pattern: str = "weather-*") -> DataFrame:
    """Weather report files as numbered lines, line breaks removed."""
    whole = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup="true").text(path, wholetext=True)
    # A file ending in a line break yields one empty piece after it: not a line.
    pieces = whole.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.split(F.regexp_replace(F.col("value"), "\n$", ""), "\n", -1).alias("lines"),
    )
    return pieces.select("source_file", F.posexplode("lines").alias("pos", "line")).select(
        "source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line",
    )
