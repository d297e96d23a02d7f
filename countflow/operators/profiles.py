"""Hourly and weekday count profiles of the reconciled counts.

Every profile is an aggregation combined map-side before its shuffle. Where a
result needs the whole distribution of a group (shares, intervals), the counts
are first reduced to a histogram of distinct values, whose size is bounded by
the range of counts rather than the number of rows, so a busy site with many
rows per hour costs no more task memory than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countflow.functions.time import day_type, hour_label, hour_of_week, weekday_label


def _weekdays_only():
    return F.col("weekday") < 5


def _timed(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("record_time").isNotNull())


def hourly_profile(counts: DataFrame) -> DataFrame:
    """Mean counts each way per site name, day type and hour of day."""
    return (
        _timed(counts)
        .groupBy("site_name", day_type("weekday").alias("day_type"), "hour")
        .agg(
            F.avg("count_incoming").alias("mean_incoming"),
            F.avg("count_outgoing").alias("mean_outgoing"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            "site_name", "day_type", "hour", hour_label("hour").alias("hour_label"),
            "mean_incoming", "mean_outgoing", "rows",
        )
    )


def hour_of_week_profile(counts: DataFrame) -> DataFrame:
    """Mean counts each way for each hour of the week, with the number of days."""
    per_day = (
        _timed(counts)
        .groupBy("site_name", hour_of_week("weekday", "hour").alias("hour_of_week"), F.to_date("record_time").alias("d"))
        .agg(
            F.sum("count_incoming").alias("s_in"),
            F.count("count_incoming").alias("n_in"),
            F.sum("count_outgoing").alias("s_out"),
            F.count("count_outgoing").alias("n_out"),
        )
    )
    return per_day.groupBy("site_name", "hour_of_week").agg(
        F.try_divide(F.sum("s_in").cast("double"), F.sum("n_in")).alias("mean_incoming"),
        F.try_divide(F.sum("s_out").cast("double"), F.sum("n_out")).alias("mean_outgoing"),
        F.count(F.lit(1)).alias("days"),
    )


def outgoing_histogram(counts: DataFrame, keys: list, weekdays_only: bool = True) -> DataFrame:
    """Rows per distinct outgoing count value within each group of ``keys``."""
    base = _timed(counts).filter(F.col("count_outgoing").isNotNull())
    if weekdays_only:
        base = base.filter(_weekdays_only())
    return base.groupBy(*keys, F.col("count_outgoing").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def hourly_count_histogram(counts: DataFrame) -> DataFrame:
    """Share of each outgoing count value per site, year and weekday hour."""
    hist = outgoing_histogram(counts, ["site_name", "year", "hour"])
    group = Window.partitionBy("site_name", "year", "hour")
    return hist.withColumn("share", F.col("rows") / F.sum("rows").over(group)).select(
        "site_name", "year", "hour", "value", "rows", "share"
    )


def weekday_count_distribution(counts: DataFrame, hour: int = 8) -> DataFrame:
    """Distribution of the outgoing count at one hour per named weekday."""
    base = _timed(counts).filter((F.col("hour") == hour) & F.col("count_outgoing").isNotNull())
    return (
        base.groupBy("site_name", "year", weekday_label("weekday").alias("weekday_label"), F.col("count_outgoing").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("site_name", "year", "weekday_label", "value", (F.col("value") == 0).alias("is_zero"), "rows")
    )


def hourly_count_bands(counts: DataFrame) -> DataFrame:
    """Mean weekday outgoing count per site and hour with 1 and 2 sd bands,
    the lower bands clipped at zero (population standard deviation)."""
    base = _timed(counts).filter(F.col("count_outgoing").isNotNull() & _weekdays_only())
    stats = base.groupBy("site_name", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("count_outgoing").alias("mean"),
        F.stddev_pop("count_outgoing").alias("sd"),
    )
    m, s = F.col("mean"), F.col("sd")
    return stats.select(
        "site_name", "hour", "rows", "mean", "sd",
        F.greatest(F.lit(0.0), m - s).alias("lower_1"),
        (m + s).alias("upper_1"),
        F.greatest(F.lit(0.0), m - 2 * s).alias("lower_2"),
        (m + 2 * s).alias("upper_2"),
    )


def histogram_hdi(hist: DataFrame, keys: list[str], prob: float = 0.9) -> DataFrame:
    """Exact highest-density interval of each group's values from its histogram.

    With the n sorted values x[0..n-1] and k = floor(prob * n), the interval is
    the narrowest [x[i], x[i+k]], the smallest i on ties. For a value v whose
    run starts at position s, the best i inside the run is s, so the candidates
    are one per distinct value. x[s + k] is found as-of style: the candidates'
    target positions and the runs' start positions are merged in one ordered
    window per group and each target takes the last run started at or before
    it. The windows run over distinct values only.
    """
    group = Window.partitionBy(*keys)
    ordered = group.orderBy("value")
    runs = (
        hist.withColumn("n", F.sum("rows").over(group))
        .withColumn("total", F.sum(F.col("value") * F.col("rows")).over(group))
        .withColumn("start", F.coalesce(F.sum("rows").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("k", F.floor(F.lit(prob) * F.col("n")).cast("bigint"))
    )
    empty = F.lit(None).cast("bigint")
    starts = runs.select(*keys, F.col("start").alias("pos"), F.lit(0).alias("kind"), F.col("value").alias("run_value"),
                         empty.alias("low"), empty.alias("i"), empty.alias("n"), empty.alias("total"))
    # Every group has at least the candidate i = 0, so it keeps its n and total.
    targets = runs.filter(F.col("start") <= F.col("n") - 1 - F.col("k")).select(
        *keys, (F.col("start") + F.col("k")).alias("pos"), F.lit(1).alias("kind"),
        empty.alias("run_value"), F.col("value").alias("low"), F.col("start").alias("i"), "n", "total",
    )
    merged = starts.unionByName(targets)
    asof = group.orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    candidates = merged.withColumn("high", F.last("run_value", ignorenulls=True).over(asof)).filter(F.col("kind") == 1)
    best = candidates.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max("total").alias("total"),
        F.min(F.struct((F.col("high") - F.col("low")).alias("width"), F.col("i"), F.col("low"), F.col("high"))).alias("b"),
    )
    return best.select(
        *keys, "n", (F.col("total") / F.col("n")).alias("mean"),
        F.col("b.low").alias("hdi_low"),
        F.col("b.high").alias("hdi_high"),
    )


def observed_count_hdi(counts: DataFrame, prob: float = 0.9) -> DataFrame:
    """Per site and weekday hour: the narrowest interval holding ``prob`` of the
    observed outgoing counts, with the mean."""
    hist = outgoing_histogram(counts, ["site_name", "hour"])
    return histogram_hdi(hist, ["site_name", "hour"], prob)


def hourly_count_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the hourly outgoing count.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation bounds task memory; its rank error is at most n / accuracy.
    """
    base = _timed(counts).filter(F.col("count_outgoing").isNotNull())
    q = F.percentile_approx("count_outgoing", [0.5, 0.9, 0.99], accuracy)
    return base.groupBy("site_name", "hour").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "site_name", "hour", "n",
        F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"),
    )


def peak_hours(profile: DataFrame) -> DataFrame:
    """Morning (0-11) and evening (12-23) peak hour per site, day type and
    direction; the smallest hour wins ties, NULL means are skipped."""
    long = profile.select(
        "site_name", "day_type", "hour",
        F.explode(
            F.array(
                F.struct(F.lit("incoming").alias("direction"), F.col("mean_incoming").alias("mean")),
                F.struct(F.lit("outgoing").alias("direction"), F.col("mean_outgoing").alias("mean")),
            )
        ).alias("d"),
    ).select("site_name", "day_type", "hour", "d.direction", "d.mean")

    def best(lo: int, hi: int):
        # Largest mean first, then the smallest hour.
        ordering = F.when(
            F.col("hour").between(lo, hi) & F.col("mean").isNotNull(),
            F.struct(F.col("mean"), (-F.col("hour")).alias("neg_hour")),
        )
        return F.max_by(F.struct("hour", "mean"), ordering)

    peaks = long.groupBy("site_name", "day_type", "direction").agg(best(0, 11).alias("am"), best(12, 23).alias("pm"))
    return peaks.select(
        "site_name", "day_type", "direction",
        F.col("am.hour").alias("am_peak_hour"), F.col("am.mean").alias("am_peak_mean"),
        F.col("pm.hour").alias("pm_peak_hour"), F.col("pm.mean").alias("pm_peak_mean"),
    )
