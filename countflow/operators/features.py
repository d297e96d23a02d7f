"""Model inputs: cohort filters, z-scores and positional samples.

Z-scores use statistics of each site's rows: they are computed by one
aggregation per site and broadcast back, instead of a window over all of a
site's rows, so a site holding a large share of the rows does not land in one
task. The cohort is checkpointed first, since both the statistics and the rows
read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countflow.operators.joins import broadcast_if_small
from countflow.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint a frame that is read twice (for statistics and for rows) into
    the shared checkpoint folder, so its upstream joins run once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def filter_cohort(df: DataFrame, first_year: int, last_year: int, sites: list[str] | None = None) -> DataFrame:
    """Inclusive year range and an optional list of site names."""
    out = df.filter(F.col("year").between(first_year, last_year))
    if sites is not None:
        out = out.filter(F.col("site_name").isin(sites))
    return out


def filter_day_types(df: DataFrame, weekdays: bool = True, weekends: bool = True, holidays: bool = False) -> DataFrame:
    """Three switches: keep weekdays, weekends and holidays."""
    out = df
    if not weekends:
        out = out.filter(F.col("weekday") < 5)
    if not weekdays:
        out = out.filter(F.col("weekday") > 4)
    if not holidays:
        out = out.filter(~F.col("is_holiday").eqNullSafe(1))
    return out


def filter_slice(
    df: DataFrame, site: str | None = None, year: int | None = None, month: int | None = None,
    max_day: int | None = None, hour: int | None = None,
) -> DataFrame:
    """Equality slice on site and calendar parts; optionally the first days of a month."""
    out = df
    for col, value in [("site_name", site), ("year", year), ("month", month), ("hour", hour)]:
        if value is not None:
            out = out.filter(F.col(col) == value)
    if max_day is not None:
        out = out.filter(F.col("day") <= max_day)
    return out


def filter_positive(df: DataFrame, col: str = "count_outgoing") -> DataFrame:
    """Drop zero, negative and NULL counts."""
    return df.filter(F.col(col) > 0)


def filter_complete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every given column is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def zscores(df: DataFrame, by: str, columns: dict[str, str]) -> DataFrame:
    """Add ``(x - mean) / sd`` per group for each ``{output: input}`` column.

    Mean and sample standard deviation come from the group's non-null values;
    a z-score is NULL when its value is NULL or the deviation is 0 or undefined.
    Groups are matched null-safely, so rows without a group name get scores too.
    """
    stats_cols = []
    for out, src in columns.items():
        stats_cols += [F.avg(src).alias(f"_{out}_mean"), F.stddev_samp(src).alias(f"_{out}_sd")]
    # One row per group: broadcast behind a size check, so the rows are not
    # shuffled by group and a group holding most rows does not land in one task.
    stats = broadcast_if_small(df.groupBy(F.col(by).alias("_by")).agg(*stats_cols))
    joined = df.join(stats, df[by].eqNullSafe(stats["_by"]), "left")
    for out, src in columns.items():
        sd = F.col(f"_{out}_sd")
        z = F.when(sd != 0, (F.col(src) - F.col(f"_{out}_mean")) / sd)
        joined = joined.withColumn(out, z)
    return joined.select(*df.columns, *columns.keys())


def log_rainfall(col: str) -> Column:
    """Natural log of rainfall + 1."""
    return F.log1p(F.col(col))


def daily_cohort(daily: DataFrame, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """Days without holidays, with log rainfall and per-site z-scores of wind and temperature; zero counts are kept."""
    cohort = stored(filter_day_types(filter_cohort(daily, first_year, last_year)))
    scored = zscores(cohort, "site_name", {"wind_speed_z": "median_wind_speed", "temperature_z": "average_temperature"})
    return scored.withColumn("log_total_rainfall", log_rainfall("total_rainfall")).select(
        *daily.columns, "log_total_rainfall", "wind_speed_z", "temperature_z"
    )


def daily_model_frame(daily: DataFrame, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """Daily model input: the cohort's days with a count above zero."""
    return filter_positive(daily_cohort(daily, first_year, last_year))


def hourly_model_frame(hourly: DataFrame, hour: int = 9, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """Hourly model input at one hour of day, with complete weather.

    Z-scores use all hours of the cohort; the hour, positive-count and
    complete-weather filters come after them.
    """
    cohort = stored(filter_day_types(filter_cohort(hourly, first_year, last_year)))
    scored = zscores(cohort, "site_name", {"wind_speed_z": "wind_speed", "temperature_z": "average_temperature"})
    sliced = filter_positive(filter_slice(scored.withColumn("log_rainfall", log_rainfall("rainfall")), hour=hour))
    return filter_complete(sliced, ["rainfall", "wind_speed", "average_temperature"]).select(
        *hourly.columns, "log_rainfall", "wind_speed_z", "temperature_z"
    )


def multi_site_model_frame(daily: DataFrame, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """All-sites daily model input: positive counts, no holidays, raw weather."""
    cohort = filter_positive(filter_day_types(filter_cohort(daily, first_year, last_year)))
    return cohort.withColumn("log_rainfall", log_rainfall("total_rainfall"))


def stride_sample(frame: DataFrame, by: str, order: str, start: int, end: int, step: int) -> DataFrame:
    """Every ``step``-th row of positions [start, end) per group, counting rows
    from 0 in ``order``. Positions count rows, so gaps in the data shift them."""
    if end < start:
        raise ValueError("the end position precedes the start")
    position = F.row_number().over(Window.partitionBy(by).orderBy(order)) - 1
    return (
        frame.withColumn("position", position.cast("bigint"))
        .filter((F.col("position") >= start) & (F.col("position") < end))
        .filter(F.pmod(F.col("position") - start, F.lit(step)) == 0)
    )
