"""Dealing rows out into parts of a bounded size.

Left to itself, Spark merges the parts of a shuffle until there are about as many as
cores, so a task sorts or groups more rows the larger the table is. Here the number of
parts follows the number of rows, and the memory of a task stays the same.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups. The memory of a task follows from it.
ROWS_PER_TASK = 500_000


def parts_for(rows: int, size: int | None = None) -> int:
    """The number of parts for so many rows, of ``size`` or ``ROWS_PER_TASK`` each."""
    return max(1, math.ceil(rows / (size or ROWS_PER_TASK)))


def dealt(df: DataFrame, rows: int, *keys: str, size: int | None = None) -> DataFrame:
    """Deal ``df``, which has up to ``rows`` rows, out by ``keys``. Whatever is grouped by these and more stays in its part."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, parts_for(rows, size)), *keys)


def in_order(stored: DataFrame, *order) -> DataFrame:
    """Deal stored rows out by ranges of ``order``, and sort each part."""
    return stored.repartitionByRange(parts_for(stored.count()), *order).sortWithinPartitions(*order)
