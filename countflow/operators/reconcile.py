"""Reconciling raw directional counter rows into one row per file, site and hour.

A counter export has, per site and hour, usually one row ``(n, 0)`` for the
incoming channel and one ``(0, m)`` for the outgoing channel. A row counts for
one direction only when the other direction is exactly 0, so ``(3, 4)`` and
``(5, NULL)`` count for neither and ``(0, 0)`` for both; repeated readings of a
direction collapse to their maximum.

Both directions come out of **one** aggregation keyed on the export file, the
site and the raw time string (NULL keys form their own group). The readings are
dealt out by site and day first, into parts of a bounded size: a task then holds
the groups of one part, whatever the size of the table. The days of a busy site
spread over all parts, and sums per day are nearly done where the readings are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countflow.functions.time import calendar_parts, parse_counter_time
from countflow.operators.parts import ROWS_PER_TASK, dealt

GROUP_KEYS = ["source_file", "site_id", "site_name", "record_time"]

#: Readings that one task reconciles.
READINGS_PER_TASK = ROWS_PER_TASK
#: The date as the export writes it. All readings of a site with the same one are in one part.
DAY_KEY = "recorded_on"


def dealt_by_group(raw: DataFrame) -> DataFrame:
    """Deal raw readings out by site and day, into parts of about ``READINGS_PER_TASK``, and add the day as ``DAY_KEY``."""
    return dealt(raw.withColumn(DAY_KEY, F.substring("record_time", 1, 10)), raw.count(), "site_id", DAY_KEY, size=READINGS_PER_TASK)


def incoming_reading(incoming: Column, outgoing: Column) -> Column:
    """The incoming count of a row that counts for the incoming direction."""
    return F.when(incoming.isNotNull() & (outgoing == 0), incoming)


def outgoing_reading(incoming: Column, outgoing: Column) -> Column:
    """The outgoing count of a row that counts for the outgoing direction."""
    return F.when(outgoing.isNotNull() & (incoming == 0), outgoing)


def reconcile_directions(raw: DataFrame, keep_source: bool = False, extra_keys: list[str] | None = None) -> DataFrame:
    """Collapse raw readings to one row per export file, site and raw hour string.

    Returns the published ``counter_data`` columns; with ``keep_source`` the
    export file (and any ``extra_keys`` that are constant within a file, such as
    its export time) are kept as well. ``DAY_KEY`` can be one of them: grouping by
    ``site_id``, ``DAY_KEY`` and more then needs no further shuffle.
    """
    keys = list(dict.fromkeys([*GROUP_KEYS, DAY_KEY, *(extra_keys or [])]))
    inc, out = F.col("count_incoming"), F.col("count_outgoing")
    grouped = dealt_by_group(raw).groupBy(*keys).agg(
        F.max(incoming_reading(inc, out)).alias("count_incoming"),
        F.max(outgoing_reading(inc, out)).alias("count_outgoing"),
    )
    ts = parse_counter_time(F.col("record_time"))
    parts = calendar_parts(F.col("record_time"))
    parsed = grouped.withColumn("record_time", ts).withColumns(parts)
    cols = ["site_id", "site_name", "record_time", "count_incoming", "count_outgoing",
            "year", "month", "day", "hour", "weekday"]
    if keep_source:
        cols = ["source_file", *list(extra_keys or []), *cols]
    return parsed.select(*cols)


def direction_losses(raw: DataFrame) -> DataFrame:
    """Per export file and site: hours, and hours where reconciliation leaves a
    direction empty although the group has a reading for it."""
    inc, out = F.col("count_incoming"), F.col("count_outgoing")
    per_hour = dealt_by_group(raw).groupBy(*GROUP_KEYS, DAY_KEY).agg(
        F.max(incoming_reading(inc, out)).alias("kept_in"),
        F.max(outgoing_reading(inc, out)).alias("kept_out"),
        F.max(inc.isNotNull().cast("int")).alias("seen_in"),
        F.max(out.isNotNull().cast("int")).alias("seen_out"),
    )
    return per_hour.groupBy("source_file", "site_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("kept_in").isNull() & (F.col("seen_in") == 1)).alias("incoming_lost"),
        F.count_if(F.col("kept_out").isNull() & (F.col("seen_out") == 1)).alias("outgoing_lost"),
    )
