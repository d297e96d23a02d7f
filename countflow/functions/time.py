"""Time parsing, calendar parts and calendar labels as Column expressions.

All timestamps are zone-less (``TIMESTAMP_NTZ``): counts and weather are both
stamped in local standard time and are joined without any zone conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counter export time stamps: a date, then `T` or one blank, then the time.
COUNTER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"

# Weather report stamps, such as 20220101:0100; each marks the end of an hour.
REPORT_TIME_FORMAT = "yyyyMMdd:HHmm"

# Day zero of the elapsed-years feature.
DEFAULT_ORIGIN = dt.date(2018, 1, 1)

DAYS_PER_YEAR = 365.25

# Weekday labels, Monday first (weekday 0).
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_counter_time(raw: Column | str) -> Column:
    """True when a raw export time string has the accepted layout."""
    return _col(raw).rlike(COUNTER_TIME_PATTERN)


def parse_counter_time(raw: Column | str) -> Column:
    """Read an export time string as a zone-less timestamp.

    Both `T` and a blank separate date and time. Strings of another layout, or
    with impossible field values, give NULL instead of failing the job.
    """
    c = _col(raw)
    return F.when(is_counter_time(c), c.try_cast("timestamp_ntz"))


def parse_report_time(raw: Column | str) -> Column:
    """Read a weather report stamp such as ``20220101:0100``; a malformed one is NULL."""
    return F.try_to_timestamp(_col(raw), F.lit(REPORT_TIME_FORMAT)).cast("timestamp_ntz")


def period_start(end_time: Column | str) -> Column:
    """Turn the end of a one-hour reporting period into its start."""
    return _col(end_time) - F.expr("INTERVAL 1 HOUR")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month (January = 0), day of month, hour and weekday (Monday = 0)."""
    t = _col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t) - 1,
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "weekday": F.weekday(t),
    }


def time_in_years(date: Column | str, origin: dt.date = DEFAULT_ORIGIN) -> Column:
    """Whole days from ``origin`` to ``date``, divided by 365.25."""
    return F.datediff(_col(date), F.lit(origin)) / F.lit(DAYS_PER_YEAR)


def holiday_flag(name: Column | str) -> Column:
    """1 when a holiday name is present, otherwise 0."""
    return F.when(_col(name).isNotNull(), F.lit(1)).otherwise(F.lit(0))


def day_type(weekday: Column | str) -> Column:
    """0 for Monday to Friday, 1 for Saturday and Sunday."""
    return (_col(weekday) >= 5).cast("int")


def hour_of_week(weekday: Column | str, hour: Column | str) -> Column:
    """Hours since Monday 00:00."""
    return F.lit(24) * _col(weekday) + _col(hour)


def _twelve_hour(hour: Column) -> Column:
    number = F.pmod(hour + F.lit(11), F.lit(12)) + F.lit(1)
    suffix = F.when(hour < 12, F.lit("am")).otherwise(F.lit("pm"))
    return F.concat(number.cast("string"), suffix)


def hour_label(hour: Column | str) -> Column:
    """Label an hour of day as a 12-hour range, such as ``11pm --> 12am``."""
    h = _col(hour)
    return F.concat(_twelve_hour(h), F.lit(" --> "), _twelve_hour(F.pmod(h + F.lit(1), F.lit(24))))


def map_labels(key: Column | str, labels: dict) -> Column:
    """Recode values through a literal map; unmapped keys give NULL."""
    pairs = []
    for k, v in labels.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), _col(key))


def weekday_label(weekday: Column | str) -> Column:
    return map_labels(weekday, dict(enumerate(WEEKDAY_LABELS)))
