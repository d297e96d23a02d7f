"""Growth, timing, direction, seasonality and weather analyses of the counts.

Each analysis first aggregates to a small grain (site-month, site-year-hour,
site-day) and only then uses windows, partitioned by site, over those
aggregates - never over raw readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countflow.operators.joins import broadcast_if_small


def _hours(n):
    return F.make_dt_interval(hours=n)


def monthly_growth(daily: DataFrame) -> DataFrame:
    """Monthly traffic per site, the change on the same month a year earlier,
    and first and second month-to-month differences.

    The comparisons look up exactly the previous month or year with range
    frames on a month index, so a missing month gives NULL instead of silently
    comparing with an older one.
    """
    monthly = (
        daily.filter(F.col("year").isNotNull())
        .groupBy("site_name", "year", "month")
        .agg(F.sum(F.col("count_incoming") + F.col("count_outgoing")).alias("total"))
        .withColumn("m", F.col("year") * 12 + F.col("month"))
    )
    site = Window.partitionBy("site_name").orderBy("m")
    with_prev = (
        monthly.withColumn("prev_year_total", F.first("total").over(site.rangeBetween(-12, -12)))
        .withColumn("prev_month_total", F.first("total").over(site.rangeBetween(-1, -1)))
        .withColumn("diff_1", F.col("total") - F.col("prev_month_total"))
    )
    with_diff2 = with_prev.withColumn(
        "diff_2", F.col("diff_1") - F.first("diff_1").over(site.rangeBetween(-1, -1))
    )
    return with_diff2.select(
        "site_name", "year", "month", "total", "prev_year_total",
        (F.try_divide(F.col("total").cast("double"), F.col("prev_year_total")) - 1).alias("yoy_growth"),
        "diff_1", "diff_2",
    )


def time_of_day_shift(counts: DataFrame) -> DataFrame:
    """Share of each site's yearly traffic in each hour of the day."""
    volume = F.coalesce(F.col("count_incoming"), F.lit(0)) + F.coalesce(F.col("count_outgoing"), F.lit(0))
    per_hour = (
        counts.filter(F.col("record_time").isNotNull())
        .groupBy("site_name", "year", "hour")
        .agg(F.sum(volume).alias("volume"))
    )
    site_year = Window.partitionBy("site_name", "year")
    return per_hour.withColumn(
        "share", F.try_divide(F.col("volume").cast("double"), F.sum("volume").over(site_year))
    ).select("site_name", "year", "hour", "volume", "share")


def direction_preference(counts: DataFrame) -> DataFrame:
    """Per site and month, the split of traffic between the two directions."""
    both = counts.filter(
        F.col("record_time").isNotNull() & F.col("count_incoming").isNotNull() & F.col("count_outgoing").isNotNull()
    )
    sums = both.groupBy("site_name", "year", "month").agg(
        F.sum("count_incoming").alias("incoming"), F.sum("count_outgoing").alias("outgoing")
    )
    return sums.withColumn(
        "incoming_share",
        F.try_divide(F.col("incoming").cast("double"), F.col("incoming") + F.col("outgoing")),
    )


def seasonality_index(daily: DataFrame) -> DataFrame:
    """Each calendar month's mean daily outgoing count relative to the site's
    overall daily mean."""
    monthly = (
        daily.filter(F.col("date").isNotNull())
        .groupBy("site_name", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("count_outgoing").alias("out_sum"),
            F.avg("count_outgoing").alias("month_mean"),
        )
    )
    site = Window.partitionBy("site_name")
    return monthly.withColumn(
        "site_mean", F.sum("out_sum").over(site).cast("double") / F.sum("days").over(site)
    ).select(
        "site_name", "month", "days", "month_mean", "site_mean",
        F.try_divide(F.col("month_mean"), F.col("site_mean")).alias("seasonality_index"),
    )


def difference_in_differences(daily: DataFrame, treated_site: str, change_date: dt.date) -> DataFrame:
    """Effect of a change at one site on its mean daily outgoing count,
    against all other named sites, before and after ``change_date``."""
    base = daily.filter(F.col("date").isNotNull())
    treated = F.col("site_name") == F.lit(treated_site)
    control = F.col("site_name").isNotNull() & (F.col("site_name") != F.lit(treated_site))
    before = F.col("date") < F.lit(change_date)
    after = F.col("date") >= F.lit(change_date)
    y = F.col("count_outgoing")
    means = base.agg(
        F.avg(F.when(treated & before, y)).alias("treated_before"),
        F.avg(F.when(treated & after, y)).alias("treated_after"),
        F.avg(F.when(control & before, y)).alias("control_before"),
        F.avg(F.when(control & after, y)).alias("control_after"),
    )
    return means.withColumn(
        "did",
        (F.col("treated_after") - F.col("treated_before")) - (F.col("control_after") - F.col("control_before")),
    )


def weather_band_volume(daily: DataFrame, heavy_rain_mm: float = 5.0, band_degrees: int = 5) -> DataFrame:
    """Mean daily traffic per site by rainfall band and temperature band."""
    rain = F.col("total_rainfall")
    rain_band = (
        F.when(rain == 0, F.lit("dry"))
        .when((rain > 0) & (rain <= heavy_rain_mm), F.lit("light"))
        .when(rain > heavy_rain_mm, F.lit("heavy"))
    )
    temp_band = (F.floor(F.col("average_temperature") / band_degrees) * band_degrees).cast("int")
    return (
        daily.filter(F.col("date").isNotNull())
        .groupBy("site_name", rain_band.alias("rain_band"), temp_band.alias("temp_band"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("count_incoming").alias("mean_incoming"),
            F.avg("count_outgoing").alias("mean_outgoing"),
        )
    )


def rain_lookaround(rain: DataFrame, horizons: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """For every rain hour: its rainfall, the previous hour's, and the largest
    hourly rainfall in the next 1, 3 and 6 hours.

    Each reading is copied to the hours whose look-around it falls in (one
    hour later for "previous", up to six hours earlier for "next"), then one
    aggregation per target hour collects all of it - no ordered window over
    the whole series, so the work splits across tasks by hour.
    """
    reach = max(horizons)
    offsets = F.array(*[F.lit(j) for j in range(-1, reach + 1)])
    spread = rain.select("record_time", "amount", F.explode(offsets).alias("j")).withColumn(
        "target", F.col("record_time") - _hours(F.col("j"))
    )
    spread = spread.filter((F.col("j") == 0) | F.col("record_time").isNotNull())
    aggs = [
        F.count_if(F.col("j") == 0).alias("own_rows"),
        F.max(F.when(F.col("j") == 0, F.col("amount"))).alias("rainfall"),
        F.max(F.when(F.col("j") == -1, F.col("amount"))).alias("rain_prev_1h"),
    ] + [F.max(F.when(F.col("j").between(1, h), F.col("amount"))).alias(f"max_next_{h}h") for h in horizons]
    looked = spread.groupBy("target").agg(*aggs).filter(F.col("own_rows") > 0)
    return looked.select(
        F.col("target").alias("record_time"), "rainfall", "rain_prev_1h", *[f"max_next_{h}h" for h in horizons]
    )


def holiday_effect(daily: DataFrame) -> DataFrame:
    """Per site: mean daily outgoing count on weekday holidays against ordinary
    weekdays, and their ratio."""
    base = daily.filter(F.col("date").isNotNull() & (F.col("weekday") < 5))
    hol = F.col("is_holiday") == 1
    work = F.col("is_holiday") == 0
    y = F.col("count_outgoing")
    return base.groupBy("site_name").agg(
        F.count_if(hol).alias("holiday_days"),
        F.avg(F.when(hol, y)).alias("holiday_mean"),
        F.count_if(work).alias("workday_days"),
        F.avg(F.when(work, y)).alias("workday_mean"),
    ).withColumn("ratio", F.try_divide(F.col("holiday_mean"), F.col("workday_mean")))


def weekly_site_ranking(daily: DataFrame) -> DataFrame:
    """Rank sites by their outgoing total of each week, Monday to Sunday.

    Ties share a rank. The change compares with the week before, and is NULL for
    a site without days in it; a site without a name is ranked like any other.
    """
    weeks = (
        daily.filter(F.col("date").isNotNull())
        .groupBy("site_name", F.date_trunc("week", "date").cast("date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("days"), F.sum("count_outgoing").cast("bigint").alias("total_outgoing"))
        .withColumn("rank", F.rank().over(Window.partitionBy("week_start").orderBy(F.col("total_outgoing").desc())))
    )
    site = Window.partitionBy("site_name").orderBy("week_start")
    follows = F.lag("week_start").over(site) == F.date_sub("week_start", 7)
    change = F.col("prev_rank") - F.col("rank")
    return (
        weeks.withColumn("prev_rank", F.when(follows, F.lag("rank").over(site)))
        .withColumn("rank_change", change)
        .withColumn("rank_changed", F.coalesce(change != 0, F.lit(False)))
    )


def rain_lag_effect(hourly: DataFrame, rain_hours: DataFrame) -> DataFrame:
    """Mean counts by the rain of the one and three hours before, in whole millimetres.

    The hour of the count itself is left out. An amount is NULL, and a group of
    its own, if any of its hours has no rain data.
    """
    felt = (
        rain_hours.filter(F.col("rainfall").isNotNull())
        .withColumn("ahead", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))))
        .groupBy((F.col("record_time") + _hours(F.col("ahead"))).alias("felt_time"))
        .agg(
            F.max(F.when(F.col("ahead") == 1, F.col("rainfall"))).alias("one"),
            F.when(F.count(F.lit(1)) == 3, F.sum("rainfall")).alias("three"),
        )
    )
    millimetres = lambda name: F.ceil(F.round(F.col(name), 3)).cast("int").alias("rain_mm")
    timed = hourly.filter(F.col("record_time").isNotNull()).select("site_name", "record_time", "count_incoming", "count_outgoing")
    lags = F.array(
        F.struct(F.lit(1).alias("lag_hours"), millimetres("one")), F.struct(F.lit(3).alias("lag_hours"), millimetres("three"))
    )
    return (
        timed.join(broadcast_if_small(felt), timed["record_time"] == felt["felt_time"], "left")
        .select("site_name", "count_incoming", "count_outgoing", F.inline(lags))
        .groupBy("site_name", "lag_hours", "rain_mm")
        .agg(
            F.count(F.lit(1)).alias("rows"), F.avg("count_incoming").alias("mean_incoming"), F.avg("count_outgoing").alias("mean_outgoing")
        )
    )


def rain_travel_timing(counts: DataFrame, rain_hours: DataFrame) -> DataFrame:
    """Whether people travel earlier or later when it rains, per site, day type and half of the day.

    Each half of a date is wet if any of its hours has rain, dry if it has readings but
    none above 0. The mean hour of travel is weighted by the trips of both directions.
    """
    half = lambda hour: F.when(hour < 12, F.lit("am")).otherwise(F.lit("pm"))
    weather = rain_hours.filter("rainfall IS NOT NULL").groupBy(
        F.to_date("record_time").alias("date"), half(F.hour("record_time")).alias("half_day")
    ).agg((F.max("rainfall") > 0).alias("wet"))
    trips = F.coalesce("count_incoming", F.lit(0)) + F.coalesce("count_outgoing", F.lit(0))
    # One row per site and half of a date before the weather is looked up.
    halves = counts.filter("record_time IS NOT NULL").groupBy(
        "site_name", F.to_date("record_time").alias("date"), half(F.col("hour")).alias("half_day")
    ).agg(F.sum(trips).alias("trips"), F.sum(trips * F.col("hour")).alias("trip_hours"))
    sums = halves.join(weather, ["date", "half_day"], "left").groupBy(
        "site_name", (F.weekday("date") >= 5).cast("int").alias("day_type"), "half_day"
    ).agg(*[
        F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast("long").alias(f"{name}_{c}")
        for name, when in (("dry", ~F.col("wet")), ("wet", F.col("wet"))) for c in ("trips", "trip_hours")
    ])
    mean = lambda name: F.when(F.col(f"{name}_trips") != 0, F.col(f"{name}_trip_hours") / F.col(f"{name}_trips"))
    return sums.select(
        "site_name", "day_type", "half_day", "dry_trips", "wet_trips", mean("dry").alias("dry_mean_hour"), mean("wet").alias("wet_mean_hour"),
        (60 * (mean("wet") - mean("dry"))).alias("shift_minutes"),
    )


def wind_effect(hourly: DataFrame) -> DataFrame:
    """Traffic by wind direction and speed, as a ratio to what is usual, per site and direction of travel.

    Usual is the mean count of the same site, year, month, hour and day type, holidays
    left out. Hours without wind data count for it, but are in no group of their own.
    """
    sector = F.pmod(F.round(F.col("wind_direction") / 45), F.lit(8)).cast("int")
    names = F.array(*[F.lit(n) for n in ("N", "NE", "E", "SE", "S", "SW", "W", "NW")])
    alike = ["site_name", "year", "month", "hour", "weekend"]
    counts = ["incoming", "outgoing"]
    # Hours alike in wind are added up before the usual count is looked up.
    sums = (
        hourly.filter("record_time IS NOT NULL AND is_holiday = 0")
        .withColumn("weekend", F.col("weekday") >= 5)
        .withColumn("windy", F.col("wind_speed").isNotNull() & F.col("wind_direction").isNotNull())
        .groupBy(
            *alike, F.when(F.col("windy"), F.get(names, sector)).alias("wind_from"),
            F.when(F.col("windy"), F.ceil("wind_speed").cast("int")).alias("wind_band"),
        )
        .agg(F.count(F.lit(1)).alias("rows"), *[f(f"count_{c}").alias(f"{c}_{n}") for c in counts for f, n in ((F.sum, "sum"), (F.count, "n"))])
    )
    group = Window.partitionBy(*alike)
    usual = lambda c: F.col(f"{c}_n") * F.try_divide(F.sum(f"{c}_sum").over(group), F.sum(f"{c}_n").over(group))
    return (
        sums.withColumns({f"{c}_usual": usual(c) for c in counts})
        .filter("wind_from IS NOT NULL")
        .groupBy("site_name", "wind_from", "wind_band")
        .agg(F.sum("rows").alias("rows"), *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_usual")).alias(f"{c}_ratio") for c in counts])
    )
