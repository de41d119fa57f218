"""Per-SKU demand model with a level, a linear trend and one annual harmonic."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.dates import add_weeks
from stockloom.models.least_squares import fitted_value, fit_least_squares
from stockloom.operators.staging import AsOf, latest_snapshot, latest_week
from stockloom.operators.usage import MOVING_AVERAGE_WEEKS, known_usage
from stockloom.policy import DAYS_PER_WEEK, FORECAST_WEEKS, WEEKS_PER_YEAR

# Gives observation weights a half-life of about four months when estimating the current level.
_WEEKLY_DECAY = 0.96

# At or below this share of weeks with usage, demand is intermittent and has no useful median.
_INTERMITTENT_SHARE = 0.75


def usage_with_week_offset(panel: DataFrame, origin: Column) -> DataFrame:
    """Return ``known_usage`` with ``t``, the signed number of weeks since ``origin``."""
    return known_usage(panel).withColumn(
        "t", F.datediff("week_start_date", origin) / DAYS_PER_WEEK
    )


def _regression_terms(t: Column) -> dict[str, Column]:
    angle = 2 * math.pi * F.pmod(t, F.lit(WEEKS_PER_YEAR)) / WEEKS_PER_YEAR
    return {"trend": t, "sine": F.sin(angle), "cosine": F.cos(angle)}


def fit_trend_and_season(
    usage: DataFrame, min_weeks: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Fit least-squares coefficients for each SKU with at least ``min_weeks`` observations.

    ``usage`` is the output of ``usage_with_week_offset``.
    """
    fit_df = fit_least_squares(
        usage, F.col("qty_used"), _regression_terms(F.col("t")), by=["sku_id"]
    )
    return fit_df.filter(F.col("observations") >= min_weeks)


def seasonal_component(t: Column) -> Column:
    """Return the seasonal component of a fitted curve, ``t`` weeks from its origin."""
    terms = _regression_terms(t)
    return F.col("sine") * terms["sine"] + F.col("cosine") * terms["cosine"]


def _expected_usage(t: Column) -> Column:
    return F.greatest(fitted_value(_regression_terms(t)), F.lit(0.0))


def demand_trend_season_fit(panel: DataFrame) -> DataFrame:
    """Return level, trend and seasonal amplitude for SKUs with a year of non-constant usage."""
    fit_df = fit_trend_and_season(usage_with_week_offset(panel, latest_week(panel)))
    return fit_df.filter("target_varies").select(
        "sku_id",
        F.col("observations").alias("weeks_observed"),
        F.col("intercept").alias("current_level"),
        F.col("trend").alias("trend_per_week"),
        F.hypot("sine", "cosine").alias("season_amplitude"),
        "rmse",
        _expected_usage(F.lit(1.0)).alias("next_week_forecast"),
    )


def train_demand_model(usage: DataFrame) -> DataFrame:
    """Fit each SKU's demand curve, its ``scale`` factor and a moving-average ``baseline_qty``.

    The scale is a weighted median of the actual-to-fitted usage ratio, which minimises the
    recency-weighted absolute error over the last year of observations. It tracks recent level
    shifts and moves the forecast from the mean to the median. That is best for individual weeks
    but underestimates multi-week totals: the median of a rarely used SKU is zero.
    """
    fit_df = fit_trend_and_season(usage)
    sku_window = Window.partitionBy("sku_id")
    recent_usage = (
        usage.withColumn(
            "recency", F.row_number().over(sku_window.orderBy(F.desc("t")))
        )
        .filter(F.col("recency") <= WEEKS_PER_YEAR)
        .join(fit_df, "sku_id")
        .withColumn("fitted", _expected_usage(F.col("t")))
        .withColumn("ratio", F.try_divide("qty_used", "fitted"))
    )
    weight = F.col("fitted") * F.pow(_WEEKLY_DECAY, "recency")
    is_upper_half = 2 * F.sum(weight).over(sku_window.orderBy("ratio")) >= F.sum(
        weight
    ).over(sku_window)
    baseline_usage = F.when(F.col("recency") <= MOVING_AVERAGE_WEEKS, F.col("qty_used"))
    return (
        recent_usage.withColumn("upper_ratio", F.when(is_upper_half, F.col("ratio")))
        .groupBy("sku_id")
        .agg(
            *(F.first(name).alias(name) for name in fit_df.columns if name != "sku_id"),
            F.coalesce(F.min("upper_ratio"), F.lit(1.0)).alias("scale"),
            F.avg(baseline_usage).alias("baseline_qty"),
        )
    )


def seasonal_demand_forecast(
    panel: DataFrame, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Forecast weekly demand for each active SKU, choosing the ``method`` from its history.

    "trend_and_season" requires a year of regular usage and a positive forecast somewhere in the
    horizon. Other SKUs fall back to a recency-weighted "mean_rate", or null if usage is unknown.
    """
    origin = latest_week(panel)
    weeks_ahead = F.col("step") + 1
    usage = usage_with_week_offset(panel, origin)
    weight = F.pow(_WEEKLY_DECAY, -F.col("t"))
    usage_rates = usage.groupBy("sku_id").agg(
        F.try_divide(F.sum(weight * F.col("qty_used")), F.sum(weight)).alias("rate"),
        F.try_divide(F.sum(weight * F.signum("qty_used")), F.sum(weight)).alias(
            "use_share"
        ),
    )
    horizon = F.sequence(F.lit(1), F.lit(weeks))
    curve = F.transform(horizon, lambda t: F.col("scale") * _expected_usage(t))
    use_curve = (F.col("use_share") > _INTERMITTENT_SHARE) & (F.array_max("curve") > 0)
    forecast = F.when(use_curve, F.col("curve")).otherwise(
        F.array_repeat("rate", weeks)
    )
    return (
        latest_snapshot(panel, origin)
        .select("sku_id")
        .join(usage_rates, "sku_id", "left")
        .join(
            train_demand_model(usage).select("sku_id", curve.alias("curve")),
            "sku_id",
            "left",
        )
        .select("*", F.posexplode(forecast).alias("step", "forecast_qty"))
        .select(
            "sku_id",
            weeks_ahead.alias("weeks_ahead"),
            add_weeks(origin, weeks_ahead).alias("forecast_week"),
            "forecast_qty",
            F.when(use_curve, "trend_and_season")
            .otherwise("mean_rate")
            .alias("method"),
        )
    )


def holdout_forecast(
    panel: DataFrame, weeks: int = FORECAST_WEEKS, as_of: AsOf = None
) -> DataFrame:
    """Train on all but the last ``weeks`` weeks and return holdout forecasts with actuals."""
    usage = usage_with_week_offset(
        panel, add_weeks(latest_week(panel, as_of), F.lit(-weeks))
    )
    model = train_demand_model(usage.filter(F.col("t") <= 0))
    actual = F.col("qty_used")
    forecast = F.col("scale") * _expected_usage(F.col("t"))
    return (
        usage.filter(F.col("t") > 0)
        .join(model, "sku_id")
        .select(
            "sku_id",
            "week_start_date",
            actual.alias("actual_qty"),
            "baseline_qty",
            forecast.alias("forecast_qty"),
            _percentage_error(forecast, actual).alias("abs_pct_error"),
        )
    )


def forecast_accuracy(holdout: DataFrame) -> DataFrame:
    """Return one row with the MAE and MAPE of the model and the baseline."""
    actual, metrics = F.col("actual_qty"), []
    forecasts = {"model": F.col("forecast_qty"), "baseline": F.col("baseline_qty")}
    for name, forecast in forecasts.items():
        metrics += [
            F.avg(F.abs(forecast - actual)).alias(f"{name}_mae"),
            F.avg(_percentage_error(forecast, actual)).alias(f"{name}_mape"),
        ]
    return holdout.agg(F.count("*").alias("scored_weeks"), *metrics)


def _percentage_error(forecast: Column, actual: Column) -> Column:
    return F.when(actual > 0, 100 * F.abs(forecast - actual) / actual)
