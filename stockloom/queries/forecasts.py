"""Forecasting and machine learning queries.

Queries with a holdout set write their evaluation metrics to the one-row table ``<query>_report``.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockloom.models import (
    arima,
    comparison,
    delivery_time,
    lost_demand,
    seasonal,
    segments,
    smoothing,
    stockout_risk,
)
from stockloom.queries.shared_sql import LATEST_WEEK
from stockloom.sources.inputs import read_panel, read_table
from stockloom.sources.scratch import materialize, new_run_folder
from stockloom.sources.store import TableStore

log = logging.getLogger(__name__)

_SERIES = """(
    SELECT sku_id, max(week_start_date) AS last_week,
           list(qty_used ORDER BY week_start_date) FILTER (qty_used IS NOT NULL) AS y
    FROM inventory_weekly GROUP BY ALL HAVING count(qty_used) > 0
)"""


def _report_holdout_metric(
    query: str, holdout: DataFrame, metric_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    spark = holdout.sparkSession
    materialized = materialize(holdout)
    store = TableStore(spark, new_run_folder(spark, query))
    log.info(
        "%s: %s",
        query,
        store.replace(f"{query}_report", metric_fn(materialized)).first().asDict(),
    )
    return materialized


def smoothed_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 13 weeks per active SKU using double exponential smoothing."""
    return smoothing.smoothed_demand_forecast(read_panel(spark, data_dir))


SMOOTHED_DEMAND_FORECAST_SQL = f"""
SELECT sku_id, weeks_ahead, last_week + 7 * weeks_ahead AS forecast_week,
       if(s[1] + weeks_ahead * s[2] < 0.000001, 0, s[1] + weeks_ahead * s[2]) AS forecast_qty
FROM (
    SELECT sku_id, last_week, unnest(range(1, 14))::INT AS weeks_ahead,
           list_reduce([[v, 0] FOR v IN y], lambda s, v: [
               0.3 * v[1] + 0.7 * (s[1] + s[2]),
               0.1 * (0.3 * v[1] + 0.7 * (s[1] + s[2]) - s[1]) + 0.9 * s[2]]) AS s
    FROM {_SERIES} WHERE last_week = {LATEST_WEEK}
)
"""


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly demand rate of intermittent-demand SKUs using Croston's method."""
    return smoothing.intermittent_demand_forecast(read_panel(spark, data_dir))


INTERMITTENT_DEMAND_FORECAST_SQL = f"""
SELECT sku_id, len(y) AS weeks_observed, len(uses) AS weeks_with_use,
       list_reduce([y[n] FOR n IN uses], lambda s, v: 0.1 * v + 0.9 * s) AS smoothed_size,
       list_reduce([(n - if(i = 1, 0, uses[i - 1]))::DOUBLE FOR n, i IN uses],
                   lambda s, v: 0.1 * v + 0.9 * s) AS smoothed_interval,
       smoothed_size / smoothed_interval AS weekly_rate
FROM (SELECT *, [n FOR n IN range(1, len(y) + 1) IF y[n] > 0] AS uses FROM {_SERIES})
WHERE len(uses) BETWEEN 1 AND 0.75 * len(y)
"""


def demand_trend_season_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each SKU's demand level, weekly trend and annual seasonality by least squares."""
    return seasonal.demand_trend_season_fit(read_panel(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last 13 weeks against actual usage and a moving-average baseline."""
    holdout = seasonal.holdout_forecast(read_panel(spark, data_dir))
    return _report_holdout_metric(
        "demand_forecast", holdout, seasonal.forecast_accuracy
    )


def seasonal_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 13 weeks per active SKU with the model ``demand_forecast`` backtests."""
    return seasonal.seasonal_demand_forecast(read_panel(spark, data_dir))


def arima_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 13 weeks with prediction intervals, using seasonal ARIMA per SKU."""
    return arima.arima_demand_forecast(read_panel(spark, data_dir))


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four demand forecasts' error and bias on the last 13 weeks to select a model."""
    return comparison.compare_forecasts(read_panel(spark, data_dir))


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-week stockout risk for a holdout of the last six months of snapshots."""
    holdout = stockout_risk.holdout_stockout_risk(read_panel(spark, data_dir))
    return _report_holdout_metric(
        "stockout_risk_model", holdout, stockout_risk.stockout_risk_quality
    )


def next_week_stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next week's stockout probability for each SKU currently in stock."""
    return stockout_risk.next_week_stockout_risk(read_panel(spark, data_dir))


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted, quoted and actual delivery times for the last six months of orders."""
    holdout = delivery_time.predict_holdout_delivery_times(
        read_table(spark, data_dir, "purchase_orders"),
        read_table(spark, data_dir, "goods_receipts"),
    )
    return _report_holdout_metric(
        "delivery_time_model", holdout, delivery_time.delivery_time_accuracy
    )


def sku_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs into five demand segments so that policies can be set per segment."""
    return segments.sku_demand_segments(read_panel(spark, data_dir))


def lost_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand censored by stockouts, with each SKU's corrected mean and reorder point."""
    return lost_demand.estimate_lost_demand(read_panel(spark, data_dir))
