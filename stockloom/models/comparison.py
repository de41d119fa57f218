"""Compare demand forecasting methods by backtesting on a holdout period."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.dates import add_weeks
from stockloom.models.arima import arima_demand_forecast
from stockloom.models.seasonal import holdout_forecast
from stockloom.models.smoothing import smoothed_demand_forecast
from stockloom.operators.staging import as_of_date
from stockloom.policy import FORECAST_WEEKS
from stockloom.schemas import PANEL_KEY


def compare_forecasts(panel: DataFrame, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Return one row of error metrics per method, holding out the last ``weeks`` weeks.

    Only SKU-weeks covered by every method are scored. ``wape`` and ``bias`` are the summed absolute
    and signed errors, as a percentage of actual usage.
    """
    latest_date = F.lit(as_of_date(panel).first()[0]).cast("date")
    cutoff = add_weeks(latest_date, F.lit(-weeks))
    # collect_list blocks predicate pushdown, so all methods share one scan and one shuffle by SKU.
    history_df = (
        panel.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.collect_list(F.struct("week_start_date", "qty_used")).alias("weeks"))
        .select("sku_id", F.inline("weeks"))
    )
    train_df = history_df.filter(F.col("week_start_date") <= cutoff)
    forecasts_by_method = {
        "smoothing": smoothed_demand_forecast(train_df, weeks=weeks, as_of=cutoff),
        "arima": arima_demand_forecast(train_df, weeks, cutoff),
    }
    holdout_renames = {
        "baseline_qty": "moving_average",
        "forecast_qty": "trend_and_season",
    }
    forecast_dfs = [
        holdout_forecast(history_df, weeks, latest_date).withColumnsRenamed(
            holdout_renames
        )
    ] + [
        df.selectExpr(
            "sku_id", "forecast_week AS week_start_date", f"forecast_qty AS {method}"
        )
        for method, df in forecasts_by_method.items()
    ]
    error = F.col("forecast") - F.col("actual_qty")
    return (
        reduce(lambda left, right: left.join(right, list(PANEL_KEY)), forecast_dfs)
        .unpivot(
            "actual_qty",
            [*holdout_renames.values(), *forecasts_by_method],
            "method",
            "forecast",
        )
        .groupBy("method")
        .agg(
            F.count("*").alias("scored_weeks"),
            F.avg(F.abs(error)).alias("mae"),
            F.try_divide(100 * F.sum(F.abs(error)), F.sum("actual_qty")).alias("wape"),
            F.try_divide(100 * F.sum(error), F.sum("actual_qty")).alias("bias"),
        )
    )
