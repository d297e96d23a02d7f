"""Hourly counts without gaps, and comparisons between the sites of the network.

Recorded counts are first brought to one row per site and hour. What is compared
afterwards are sums per day, week or month, so the number of rows per site is bounded
by the time it covers, however often its readings were exported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countflow.operators.joins import broadcast_if_small
from countflow.operators.parts import dealt
from countflow.operators.reconcile import DAY_KEY, reconcile_directions
from countflow.session import ensure_checkpoint_dir, ship_code

HOURS_A_WEEK = 168
#: A missing count is estimated from the same hour of up to this many weeks before and after.
WEEKS_AROUND = 4
#: Sites compared with each other in one task: two groups of about this size.
SITES_AT_ONCE = 256
#: Weeks that a change of level needs on each side.
WEEKS_PER_SIDE = 4
#: Relative differences of sums below this come from rounding.
ROUNDING = 1e-10

DIRECTIONS = ["count_incoming", "count_outgoing"]


def _days(time: Column) -> Column:
    """Days since Monday, 5 January 1970."""
    return F.datediff(F.to_date(time), F.lit("1970-01-05").cast("date"))


def completed_hours(raw: DataFrame) -> DataFrame:
    """One row per site and hour from its first to its last, with missing counts estimated.

    A direction's count comes from the newest export file that has one. An hour without
    one gets the mean of the counts recorded at the same hour one to four weeks before
    and after, and is marked; without any of those it stays NULL. Readings without a
    valid time are left out.
    """
    files = broadcast_if_small(raw.groupBy(F.col("source_file").alias("_file")).agg(F.max("exported_at").alias("exported_at")))
    rows = reconcile_directions(raw, keep_source=True, extra_keys=[DAY_KEY]).filter("record_time IS NOT NULL")
    rows = rows.join(files, rows["source_file"].eqNullSafe(files["_file"]))
    newest = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct("exported_at", "source_file", name)))[name].cast("double")
    recorded = rows.groupBy("site_id", DAY_KEY, (_days(F.col("record_time")).cast("long") * 24 + F.hour("record_time")).alias("found")).agg(
        *[newest(name).alias(name) for name in DIRECTIONS]
    )
    recorded = dealt(recorded, raw.count(), "site_id")
    # Each hour is followed by the empty ones up to the next.
    until = F.coalesce(F.lead("found").over(Window.partitionBy("site_id").orderBy("found")) - 1, F.col("found"))
    hours = recorded.withColumn("until", until).withColumn("at", F.explode(F.sequence("found", "until"))).select(
        "site_id", "at", *[F.when(F.col("at") == F.col("found"), F.col(name)).alias(name) for name in DIRECTIONS]
    )
    # An hour that needs an estimate has no count, so it adds nothing to its own mean.
    reach = WEEKS_AROUND * HOURS_A_WEEK
    same_hour = Window.partitionBy("site_id", F.pmod("at", F.lit(HOURS_A_WEEK))).orderBy("at").rangeBetween(-reach, reach)
    around = hours.select("*", *[F.avg(name).over(same_hour).alias(f"{name}_around") for name in DIRECTIONS])
    day, hour = F.floor(F.col("at") / 24).cast("int"), F.pmod("at", F.lit(24)).cast("int")
    return around.select(
        "site_id", (F.expr("TIMESTAMP_NTZ'1970-01-05'") + F.make_dt_interval(days=day, hours=hour)).alias("hour_start"),
        *[F.coalesce(name, f"{name}_around").alias(name) for name in DIRECTIONS],
        *[
            (F.col(name).isNull() & F.col(f"{name}_around").isNotNull()).alias(name.replace("count_", "") + "_estimated")
            for name in DIRECTIONS
        ],
    )


def _both_counts() -> Column:
    return F.col("count_incoming") + F.col("count_outgoing")


def network_growth(hours: DataFrame) -> DataFrame:
    """Traffic of each month, and its growth on a year earlier over the sites complete in both months.

    A site is complete in a month if all its hours have both counts. Others affect no sum.
    """
    days = F.dayofmonth(F.last_day(F.make_date("year", F.col("month") + 1, F.lit(1))))
    months = (
        hours.groupBy("site_id", F.year("hour_start").alias("year"), (F.month("hour_start") - 1).alias("month"))
        .agg(F.count(_both_counts()).alias("hours"), F.sum(_both_counts()).alias("found"))
        .withColumn("trips", F.when(F.col("hours") == 24 * days, F.col("found")))
    )
    year_before = Window.partitionBy("site_id", "month").orderBy("year").rangeBetween(-1, -1)
    compared = F.col("trips").isNotNull() & F.col("previous").isNotNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return (
        months.withColumn("previous", F.max("trips").over(year_before))
        .groupBy("year", "month")
        .agg(
            F.count("trips").alias("complete_sites"), total(F.col("trips")).alias("trips"),
            F.count_if(compared).alias("compared_sites"), total(F.when(compared, F.col("trips"))).alias("compared_trips"),
            total(F.when(compared, F.col("previous"))).alias("previous_trips"),
        )
        .withColumn("growth", F.try_divide("compared_trips", "previous_trips") - 1)
    )


def _correlations(x: np.ndarray, seen: np.ndarray, first: np.ndarray, second: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's coefficient over common days of each site of ``first`` with each of ``second``, and their number."""
    a, b, in_a, in_b = x[first], x[second], seen[first], seen[second]
    n = in_a @ in_b.T
    sum_a, sum_b = a @ in_b.T, in_a @ b.T
    square_a, square_b = n * ((a * a) @ in_b.T), n * (in_a @ (b * b).T)
    spread_a, spread_b = square_a - sum_a**2, square_b - sum_b**2
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (n * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b)
    # Where little varies on the common days, differences of sums lose digits. Such pairs are computed one by one.
    for i, j in np.argwhere((n >= min_days) & ((spread_a <= 1e-4 * square_a) | (spread_b <= 1e-4 * square_b))):
        common = (in_a[i] > 0) & (in_b[j] > 0)
        one, other = a[i, common], b[j, common]
        r[i, j] = np.nan if min(np.ptp(one), np.ptp(other)) < ROUNDING else np.corrcoef(one, other)[0, 1]
    return np.where(n >= min_days, np.round(r, 10), np.nan), n


def similar_sites(hours: DataFrame, partners: int = 5, min_days: int = 28) -> DataFrame:
    """For each site, the ``partners`` sites whose daily totals correlate most with its own.

    Only days with both counts at all 24 hours are compared. Pairs with fewer than
    ``min_days`` of them in common, or where a site's total never changes, are left out.
    Sites are dealt into groups, and every two groups meet in one task as matrices. A
    task passes on only the best partners that it found for each site.
    """
    ensure_checkpoint_dir(hours.sparkSession)
    ship_code()
    daily = (
        hours.groupBy("site_id", _days(F.col("hour_start")).alias("day"))
        .agg(F.count(_both_counts()).alias("hours"), F.sum(_both_counts()).alias("total"))
        .filter("hours = 24")
    )
    sites = daily.groupBy("site_id").agg(F.collect_list(F.struct("day", "total")).alias("rows")).filter(F.size("rows") >= min_days)
    sites = sites.select("site_id", F.col("rows.day").alias("days"), F.col("rows.total").alias("totals")).checkpoint()
    groups = max(1, -(-sites.count() // SITES_AT_ONCE))
    met = sites.withColumn("part", F.pmod(F.xxhash64("site_id"), F.lit(groups)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    )

    def best_partners(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("site_id", ignore_index=True)
        ids, part = pdf["site_id"].to_numpy(), pdf["part"].to_numpy()
        days, place = np.unique(np.concatenate(pdf["days"].to_list()), return_inverse=True)
        x, seen = np.zeros((len(ids), len(days))), np.zeros((len(ids), len(days)))
        at = 0
        for k, totals in enumerate(pdf["totals"]):
            where = place[at : at + len(totals)]
            # In units of its own spread, a site that counts more weighs no more.
            spread = totals.std()
            x[k, where] = (totals - totals.mean()) / spread if spread > ROUNDING * abs(totals.mean()) else 0.0
            seen[k, where] = 1.0
            at += len(totals)
        first, second = (np.flatnonzero(part == pdf[c].iloc[0]) for c in ("first", "second"))
        r, n = _correlations(x, seen, first, second, min_days)
        ways = [(first, second, r, n), (second, first, r.T, n.T)]
        if pdf["first"].iloc[0] == pdf["second"].iloc[0]:
            # One value for both sides of a pair, and none for a site with itself.
            upper = np.triu(np.ones_like(r, dtype=bool), 1)
            ways = [(first, second, np.where(upper, r, np.where(upper.T, r.T, np.nan)), n)]
        found = []
        for own, others, values, common in ways:
            best = np.argsort(-values, axis=1, kind="stable")[:, :partners]  # equal ones stay in order of their ids
            row = np.repeat(np.arange(len(own)), best.shape[1])
            col = best.ravel()
            found.append(pd.DataFrame({
                "site_id": ids[own][row], "other_site_id": ids[others][col], "correlation": values[row, col],
                "common_days": common[row, col].astype("int64"),
            }).dropna(subset=["correlation"]))
        return pd.concat(found)

    best = met.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")}).groupBy("first", "second").applyInPandas(
        best_partners, "site_id long, other_site_id long, correlation double, common_days long"
    )
    order = Window.partitionBy("site_id").orderBy(F.col("correlation").desc(), "other_site_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= partners).select(
        "site_id", "rank", "other_site_id", "correlation", "common_days"
    )


def _week_effects(weekly: DataFrame) -> DataFrame:
    """The common level of each week, from least squares with a level for every site and every week.

    Sites are eliminated where their rows are: each adds to one equation per week, and only
    these sums reach Spark's driver. Their number depends on the weeks covered, not on the sites.
    """
    ship_code()
    weeks = np.array(sorted(r.week for r in weekly.select("week").distinct().collect()), dtype=int)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((len(weeks), len(weeks))), np.zeros(len(weeks))
        for pdf in batches:
            for found, level in zip(pdf["weeks"], pdf["levels"]):
                at = np.searchsorted(weeks, found)
                left[np.ix_(at, at)] -= 1 / len(at)
                left[at, at] += 1
                right[at] += level - level.mean()
        row, col = np.nonzero(left)
        yield pd.DataFrame({"row": row, "col": col, "value": left[row, col]})
        yield pd.DataFrame({"row": np.arange(len(weeks)), "col": -1, "value": right})

    sites = weekly.groupBy("site_id").agg(F.collect_list(F.struct("week", "level")).alias("rows"))
    sums = (
        sites.select(F.col("rows.week").alias("weeks"), F.col("rows.level").alias("levels"))
        .mapInPandas(equations, "row int, col int, value double").groupBy("row", "col").agg(F.sum("value").alias("value")).toPandas()
    )
    left, right = np.zeros((len(weeks), len(weeks))), np.zeros(len(weeks))
    known = sums[sums["col"] < 0]
    right[known["row"]] = known["value"]
    others = sums[sums["col"] >= 0]
    left[others["row"], others["col"]] = others["value"]
    # The smallest solution will do: levels that sites and weeks could exchange cancel in the residuals.
    effects = np.linalg.lstsq(left, right, rcond=1e-10)[0] if len(weeks) else []
    return weekly.sparkSession.createDataFrame([(int(w), float(e)) for w, e in zip(weeks, effects)], "week int, effect double")


def level_shifts(hours: DataFrame) -> DataFrame:
    """When each site's weekly traffic changed most against the rest of the network, and by how much.

    Weeks count from Monday, and only with both counts at all hours. What a site's weeks
    differ from the common course of all sites is split in two by date, where that explains
    most. Sites with fewer than four weeks on each side, or without any difference, are left out.
    """
    ensure_checkpoint_dir(hours.sparkSession)
    weekly = (
        hours.groupBy("site_id", F.floor(_days(F.col("hour_start")) / 7).cast("int").alias("week"))
        .agg(F.count(_both_counts()).alias("hours"), F.sum(_both_counts()).alias("trips"))
        .filter((F.col("hours") == HOURS_A_WEEK) & (F.col("trips") > 0))
        .withColumn("sites", F.count(F.lit(1)).over(Window.partitionBy("week")))
        .filter("sites > 1")
        .select("site_id", "week", F.log("trips").alias("level"))
        .checkpoint()
    )
    site = Window.partitionBy("site_id")
    in_order = site.orderBy("week")
    above = weekly.join(F.broadcast(_week_effects(weekly)), "week").withColumn("above", F.col("level") - F.col("effect"))
    residuals = above.withColumn("r", F.col("above") - F.avg("above").over(site))
    splits = residuals.select(
        "site_id", F.lead("week").over(in_order).alias("next_week"), F.row_number().over(in_order).alias("before"),
        F.count(F.lit(1)).over(site).alias("weeks"), F.sum(F.col("r") * F.col("r")).over(site).alias("squares"),
        F.sum("r").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("sum"),
    ).withColumn("after", F.col("weeks") - F.col("before"))
    # The residuals of a site add up to 0, so those after a split sum to minus those before.
    step = -F.col("sum") / F.col("after") - F.col("sum") / F.col("before")
    explained = F.col("sum") * F.col("sum") * (1 / F.col("before") + 1 / F.col("after")) / F.col("squares")
    best = (
        splits.filter((F.col("before") >= WEEKS_PER_SIDE) & (F.col("after") >= WEEKS_PER_SIDE))
        .filter(F.col("squares") > 1e-18 * F.col("weeks"))
        .groupBy("site_id")
        .agg(F.max(F.struct(
            F.round(explained, 10).alias("share"), (-F.col("next_week")).alias("earliest"), "next_week", "weeks",
            (F.exp(step) - 1).alias("change"), explained.alias("explained"),
        )).alias("best"))
    )
    return best.select(
        "site_id", F.date_add(F.lit("1970-01-05").cast("date"), F.col("best.next_week") * 7).alias("shift_week"),
        "best.weeks", "best.change", "best.explained",
    )
