"""Model jobs: fits, predictions, comparisons, suites and predictive checks.

Per-site models use the daily model frame (or the 09:00 hourly frame); the
weekday-rate and periodic-profile models use reconciled counts at one hour or
on weekdays, per site and year. Fitted parameter tables are written as catalog
tables, so later steps read the stored fits instead of refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countflow.functions.stats import nb_loglik
from countflow.functions.time import time_in_years, weekday_label
from countflow.models import compare, fit, predict, specs
from countflow.plans.datasets import daily_frame, hourly_frame
from countflow.plans.features import FIRST_YEAR, LAST_YEAR, MODEL_HOUR
from countflow.plans.preprocess import counter_data_frame
from countflow.operators import features
from countflow.session import ensure_checkpoint_dir
from countflow.sources import tables

FORECAST_MONTHS = 3
DRAWS = 200
LOO_DRAWS = 400
RATES_HOUR = 8


# Inputs -----------------------------------------------------------------------------


def daily_model_input(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit.daily_input(features.daily_model_frame(daily_frame(spark, source_dir), FIRST_YEAR, LAST_YEAR))


def hourly_model_input(spark: SparkSession, source_dir: str) -> DataFrame:
    frame = features.hourly_model_frame(hourly_frame(spark, source_dir), MODEL_HOUR, FIRST_YEAR, LAST_YEAR)
    return fit.hourly_input(frame)


def multi_site_model_input(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit.multi_site_input(features.multi_site_model_frame(daily_frame(spark, source_dir), FIRST_YEAR, LAST_YEAR))


def _stored(df: DataFrame) -> DataFrame:
    """Cut the lineage of a reused frame into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _suite_input(inp: DataFrame) -> DataFrame:
    """Rows complete for every model of a suite, so all models score the same rows."""
    return _stored(fit.complete_rows(inp, ["t", "weekday", "month", "rain", "wind", "temp"]))


# Fits ---------------------------------------------------------------------------------


def fit_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend model per site; writes the fitted parameter table ``fit_trend``."""
    fits = tables.publish(fit.fit_per_group(daily_model_input(spark, source_dir), specs.trend()), "fit_trend")
    return fits.select(
        "site_name", "n",
        F.col("estimate")[0].alias("gamma"), F.col("estimate")[1].alias("beta"), "alpha",
        F.col("sd")[0].alias("gamma_sd"), F.col("sd")[1].alias("beta_sd"),
    )


def _fit_report(fits: DataFrame) -> DataFrame:
    """Parameters with intervals, plus the pooling scales and fit diagnostics."""
    params = compare.parameter_summary(fits)
    scales = fits.select(
        "model", "site_name", "year", F.explode("scales").alias("term", "estimate")
    ).select("model", "site_name", "year", "term", "estimate", F.lit(None).cast("double").alias("sd"),
             F.lit(None).cast("double").alias("lower_94"), F.lit(None).cast("double").alias("upper_94"))
    return params.unionByName(scales)


def fit_weekday_pooled(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_report(fit.fit_per_group(daily_model_input(spark, source_dir), specs.weekday_pooled()))


def fit_weekday_single_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_report(fit.fit_per_group(daily_model_input(spark, source_dir), specs.weekday_pooled(single_scale=True)))


def fit_month_pooled(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_report(fit.fit_per_group(daily_model_input(spark, source_dir), specs.month_pooled()))


def fit_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_report(fit.fit_per_group(daily_model_input(spark, source_dir), specs.weather()))


def fit_multi_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """The common parameters of the all-sites model, and the level of every site."""
    common, sites = fit.fit_all_sites(multi_site_model_input(spark, source_dir), specs.all_sites())
    levels = compare.parameter_summary(sites).filter("term = 'site'")
    return _fit_report(common).unionByName(levels)


def _rates_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = counter_data_frame(spark, source_dir)
    return counts.filter(
        F.col("record_time").isNotNull() & (F.col("hour") == RATES_HOUR) & F.col("count_outgoing").isNotNull()
    ).select("site_name", "year", F.col("record_time").alias("key"), F.col("count_outgoing").alias("y"), "weekday")


def _profile_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = counter_data_frame(spark, source_dir)
    return counts.filter(
        F.col("record_time").isNotNull() & (F.col("weekday") < 5) & F.col("count_outgoing").isNotNull()
    ).select("site_name", "year", F.col("record_time").alias("key"), F.col("count_outgoing").alias("y"), "hour")


def _histogram(rows: DataFrame, by: str) -> DataFrame:
    return rows.groupBy("site_name", "year", by, "y").agg(F.count(F.lit(1)).alias("w"))


def fit_weekday_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_report(fit.fit_weekday_rates(_histogram(_rates_rows(spark, source_dir), "weekday")))


def fit_periodic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_report(fit.fit_periodic_profile(_histogram(_profile_rows(spark, source_dir), "hour")))


# Trend predictions ---------------------------------------------------------------------


def _trend_params(fits: DataFrame) -> DataFrame:
    return fits.select(
        F.col("site_name").alias("_site"), F.col("estimate")[0].alias("gamma"),
        F.col("estimate")[1].alias("beta"), "alpha",
    )


def _with_trend(frame: DataFrame, fits: DataFrame) -> DataFrame:
    params = _trend_params(fits)
    joined = frame.join(params, frame["site_name"].eqNullSafe(params["_site"])).drop("_site")
    return joined.withColumn("mu", F.exp(F.col("gamma") + F.col("beta") * F.col("time_in_years")))


def trend_mean_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    frame = _stored(features.daily_model_frame(daily_frame(spark, source_dir), FIRST_YEAR, LAST_YEAR))
    fits = fit.fit_per_group(fit.daily_input(frame), specs.trend())
    return _with_trend(frame, fits).select("site_name", "date", "count_outgoing", "mu")


def trend_pointwise_loglik(spark: SparkSession, source_dir: str) -> DataFrame:
    frame = _stored(features.daily_model_frame(daily_frame(spark, source_dir), FIRST_YEAR, LAST_YEAR))
    fits = fit.fit_per_group(fit.daily_input(frame), specs.trend())
    scored = _with_trend(frame, fits)
    return scored.select(
        "site_name", "date", "count_outgoing", nb_loglik("count_outgoing", "mu", "alpha").alias("loglik")
    )


def trend_forecast_three_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected daily outgoing counts for three months after each site's last day."""
    frame = _stored(features.daily_model_frame(daily_frame(spark, source_dir), FIRST_YEAR, LAST_YEAR))
    fits = fit.fit_per_group(fit.daily_input(frame), specs.trend())
    last = frame.groupBy("site_name").agg(F.max("date").alias("last"))
    days = last.select(
        "site_name",
        F.explode(F.sequence(F.date_add("last", 1), F.add_months("last", FORECAST_MONTHS))).alias("date"),
    ).withColumn("time_in_years", time_in_years(F.col("date")))
    return _with_trend(days, fits).select("site_name", "date", "time_in_years", "mu")


def trend_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well three-month forecasts would have worked, from every start of a month on."""
    frame = features.daily_model_frame(daily_frame(spark, source_dir), FIRST_YEAR, LAST_YEAR)
    rows = frame.select("site_name", "date", F.col("count_outgoing").alias("y"), F.col("time_in_years").alias("t"))
    return fit.backtest_trend(rows, specs.trend(), FORECAST_MONTHS)


def expected_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected daily counts under the weather model, and the factor by which that day's weather changed them."""
    inp = _suite_input(daily_model_input(spark, source_dir))
    spec = specs.weather()
    scored = predict.expected_counts(inp, _stored(fit.fit_per_group(inp, spec)), spec)
    return scored.select(
        "site_name", F.to_date("key").alias("date"), F.col("y").alias("count_outgoing"), "mu",
        F.exp(spec.weather_part(F.col("estimate"))).alias("weather_factor"), "alpha",
        F.col("scales")["sigma_workday"].alias("sigma_weekday"), F.col("scales")["sigma_weekend"].alias("sigma_weekend"),
        F.col("scales")["sigma_month"].alias("sigma_month"),
    )


def unusual_day_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How unusual each site's daily count is for its date and weather.

    The weather model is fitted to days above zero, and all days are held against it, so
    closed routes and dead counters show. Low ``p_at_most`` marks quiet days, low ``p_at_least`` busy ones.
    """
    days = fit.daily_input(features.daily_cohort(daily_frame(spark, source_dir), FIRST_YEAR, LAST_YEAR))
    inp, spec = _suite_input(days), specs.weather()
    fits = _stored(fit.fit_per_group(inp.filter("y > 0"), spec))
    scored = predict.with_tails(predict.expected_counts(inp, fits, spec))
    return scored.select(
        "site_name", F.to_date("key").alias("date"), F.col("y").alias("count_outgoing"), "mu", "alpha",
        F.col("scales")["sigma_workday"].alias("sigma_weekday"), F.col("scales")["sigma_weekend"].alias("sigma_weekend"),
        F.col("scales")["sigma_month"].alias("sigma_month"), "p_at_most", "p_at_least",
    )


# Draws, intervals, comparison -------------------------------------------------------------


def predictive_draws(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posterior predictive draws of the daily trend model for every model row."""
    inp = _stored(daily_model_input(spark, source_dir))
    fits = _stored(fit.fit_per_group(inp, specs.trend()))
    return predict.predictive_draws(inp, fits, specs.trend(), n_draws=DRAWS)


def predictive_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and 90% highest-density interval of each row's predictive draws."""
    return predict.predictive_summary(predictive_draws(spark, source_dir), 0.9)


def _suite_report(packs: DataFrame, fitted: list[tuple[specs.ModelSpec, DataFrame]], per_site: bool = True) -> DataFrame:
    """Compare fitted models on the same packed rows, with each fit's dispersion and whether it converged."""
    scores, diagnostics = None, None
    for spec, fits in fitted:
        one = predict.loo_scores(packs, fits, spec, n_draws=LOO_DRAWS)
        scores = one if scores is None else scores.unionByName(one)
        said = fits.select(F.col("model").alias("_model"), F.col("site_name").alias("_site"), "alpha", "converged")
        diagnostics = said if diagnostics is None else diagnostics.unionByName(said)
    ranking = compare.compare_models(_stored(scores), per_site=per_site)
    if not per_site:  # every site has the same dispersion
        diagnostics = diagnostics.withColumn("_site", F.lit(None).cast("string")).distinct()
    same = (ranking["model"] == diagnostics["_model"]) & ranking["site_name"].eqNullSafe(diagnostics["_site"])
    return ranking.join(diagnostics, same, "left").drop("_model", "_site")


def _compared_per_site(inp: DataFrame, model_specs: list[specs.ModelSpec]) -> DataFrame:
    """Fit, score and compare models per site. The last one must use all columns of the others."""
    inp = _suite_input(inp)
    packs = _stored(fit.patterns(inp, model_specs[-1], ["site_name"]))
    return _suite_report(packs, [(spec, _stored(fit.fit_per_group(inp, spec))) for spec in model_specs])


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the four nested daily models per site by PSIS-LOO."""
    return _compared_per_site(daily_model_input(spark, source_dir), specs.nested_suite()).drop("alpha", "converged", "coverage_90")


def parameter_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimates and 94% intervals of every parameter of the four daily models."""
    inp = _suite_input(daily_model_input(spark, source_dir))
    fits = None
    for spec in specs.nested_suite():
        f = fit.fit_per_group(inp, spec)
        fits = f if fits is None else fits.unionByName(f)
    return compare.parameter_summary(fits)


def daily_model_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, score and compare the four nested daily models per site."""
    return _compared_per_site(daily_model_input(spark, source_dir), specs.nested_suite())


def hourly_model_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four nested models on the 09:00 frame; intercept priors are centred
    on each site's hourly mean rather than on a daily total."""
    return _compared_per_site(hourly_model_input(spark, source_dir), specs.nested_suite(centre=True))


def multi_site_model_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend-only and full all-sites models, fitted, scored and compared."""
    inp = _suite_input(multi_site_model_input(spark, source_dir))
    models = [specs.all_sites(effects=False), specs.all_sites()]
    packs = _stored(fit.patterns(inp, models[-1], ["site_name"]))
    return _suite_report(packs, [(spec, fit.fit_all_sites(inp, spec)[1]) for spec in models], per_site=False)


# Predictive checks -------------------------------------------------------------------------------


def weekday_predictive_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed 08:00 counts against one predictive draw per row, by named weekday, long form."""
    rows = _stored(_rates_rows(spark, source_dir))
    fits = _stored(fit.fit_weekday_rates(_histogram(rows, "weekday")))
    draws = predict.predictive_draws(rows, fits, fit.WeekdayRateSpec(), ["site_name", "year"], n_draws=1)
    keyed = draws.select("site_name", "year", "key", "y", F.col("draws")[0].alias("predicted"))
    labelled = keyed.withColumn("weekday_label", weekday_label(F.weekday("key")))
    return labelled.unpivot(
        ["site_name", "year", "key", "weekday_label"], ["y", "predicted"], "series", "count"
    ).withColumn("series", F.when(F.col("series") == "y", F.lit("observed")).otherwise(F.lit("predicted")))


def hourly_predictive_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed weekday hourly counts against the predictive distribution of the
    periodic profile: per site, year, hour and series, the mean, 1 and 2 sd bands
    clipped at zero, and the share of each count value."""
    hist = _stored(_histogram(_profile_rows(spark, source_dir), "hour"))
    predicted = predict.predicted_counts(fit.fit_periodic_profile(hist)).withColumnRenamed("level", "hour")
    keys = ["site_name", "year", "hour"]
    y = F.col("y").cast("double")
    sums = hist.groupBy(*keys).agg(F.sum("w").alias("n"), F.sum(y * F.col("w")).alias("total"), F.sum(y * y * F.col("w")).alias("squares"))
    mean = F.col("total") / F.col("n")
    moments = sums.select(
        *[F.col(k).alias(f"_{k}") for k in keys], "n", mean.alias("mean"),
        F.sqrt(F.greatest(F.col("squares") / F.col("n") - mean * mean, F.lit(0.0))).alias("sd"),
    )
    observed = hist.join(moments, [hist[k].eqNullSafe(moments[f"_{k}"]) for k in keys]).select(
        *keys, F.col("y").alias("value"), (F.col("w") / F.col("n")).alias("share"), "mean", "sd"
    )
    both = observed.withColumn("series", F.lit("observed")).unionByName(predicted.withColumn("series", F.lit("predicted")))
    m, s = F.col("mean"), F.col("sd")
    return both.select(
        *keys, "series", "value", "share", "mean", "sd",
        F.greatest(F.lit(0.0), m - s).alias("lower_1"), (m + s).alias("upper_1"),
        F.greatest(F.lit(0.0), m - 2 * s).alias("lower_2"), (m + 2 * s).alias("upper_2"),
    )
