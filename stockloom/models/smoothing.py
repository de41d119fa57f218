"""Exponential smoothing of each SKU's recorded usage. Nulls and missing weeks are skipped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.dates import add_weeks
from stockloom.operators.staging import AsOf, latest_week
from stockloom.operators.usage import known_usage
from stockloom.policy import FORECAST_WEEKS, NEGLIGIBLE_QTY


def smoothed_demand_forecast(
    panel: DataFrame,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
    weeks: int = FORECAST_WEEKS,
    as_of: AsOf = None,
) -> DataFrame:
    """Forecast weekly demand for each active SKU with Holt's linear trend method (Holt, 1957)."""

    def build_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def update_state(state: Column, usage: Column) -> Column:
        level = level_weight * usage + (1 - level_weight) * (state.level + state.trend)
        trend = trend_weight * (level - state.level) + (1 - trend_weight) * state.trend
        return build_state(level, trend)

    record = F.when(
        F.col("qty_used").isNotNull(), F.struct("week_start_date", "qty_used")
    )
    series = F.col("series")
    weeks_ahead = F.col("weeks_ahead")
    first_value = series[0]
    remaining_values = F.slice(series, 2, F.size(series))
    smoothed = F.aggregate(
        remaining_values, build_state(first_value, F.lit(0.0)), update_state
    )
    forecast = F.col("smoothed.level") + weeks_ahead * F.col("smoothed.trend")
    return (
        panel.groupBy("sku_id")
        .agg(
            F.max("week_start_date").alias("last_week"),
            F.sort_array(F.collect_list(record))["qty_used"].alias("series"),
        )
        .filter(
            (F.col("last_week") == latest_week(panel, as_of)) & (F.size(series) > 0)
        )
        .select("sku_id", "last_week", smoothed.alias("smoothed"))
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .select(
            "sku_id",
            weeks_ahead,
            add_weeks(F.col("last_week"), weeks_ahead).alias("forecast_week"),
            F.when(forecast >= NEGLIGIBLE_QTY, forecast)
            .otherwise(0.0)
            .alias("forecast_qty"),
        )
    )


def intermittent_demand_forecast(
    panel: DataFrame, alpha: float = 0.1, max_use_share: float = 0.75
) -> DataFrame:
    """Forecast a weekly rate for intermittent demand with Croston's method (Croston, 1972).

    The rate is the smoothed demand size divided by the smoothed interval between demands. SKUs
    with no usage, or with usage in more than ``max_use_share`` of their weeks, are excluded.
    """
    sku_window = Window.partitionBy("sku_id")
    history_window = sku_window.orderBy("week_start_date")
    demand_events = (
        known_usage(panel)
        .withColumns(
            {
                "position": F.row_number().over(history_window),
                "weeks_observed": F.count("*").over(sku_window),
            }
        )
        .filter(F.col("qty_used") > 0)
        .withColumns(
            {
                "interval": F.col("position")
                - F.lag("position", 1, 0).over(history_window),
                "use_number": F.row_number().over(history_window),
                "weeks_with_use": F.count("*").over(sku_window),
            }
        )
        .filter(F.col("weeks_with_use") <= max_use_share * F.col("weeks_observed"))
    )
    # In closed form, exponential smoothing is a weighted sum in which each event's weight decays
    # by a factor of (1 - alpha) per subsequent event.
    initial_weight = F.when(F.col("use_number") == 1, 1.0).otherwise(alpha)
    weight = initial_weight * F.pow(
        1 - alpha, F.col("weeks_with_use") - F.col("use_number")
    )
    return (
        demand_events.groupBy("sku_id", "weeks_observed", "weeks_with_use")
        .agg(
            F.sum(weight * F.col("qty_used")).alias("smoothed_size"),
            F.sum(weight * F.col("interval")).alias("smoothed_interval"),
        )
        .withColumn("weekly_rate", F.col("smoothed_size") / F.col("smoothed_interval"))
    )
