"""Per-SKU usage time series. Missing weeks and nulls are treated as unknown, not zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockloom.functions.dates import week_number

MOVING_AVERAGE_WEEKS = 4


def calendar_week_window(start: int, end: int) -> WindowSpec:
    """Return a per-SKU window over week offsets ``start`` to ``end`` (negative for past weeks)."""
    sku_window = Window.partitionBy("sku_id").orderBy(
        week_number(F.col("week_start_date"))
    )
    return sku_window.rangeBetween(start, end)


def known_usage(panel: DataFrame) -> DataFrame:
    """Select SKU, week and usage from snapshots with non-null usage."""
    non_null_usage = panel.filter(F.col("qty_used").isNotNull())
    return non_null_usage.select("sku_id", "week_start_date", "qty_used")


def sku_usage_trend(panel: DataFrame, skus: DataFrame | Sequence[str]) -> DataFrame:
    """Return weekly usage for ``skus``, given as IDs or a DataFrame with a ``sku_id`` column."""
    usage = panel.select("sku_id", "week_start_date", "sku_name", "qty_used")
    if isinstance(skus, DataFrame):
        return usage.join(skus.select("sku_id").distinct(), "sku_id", "left_semi")
    return usage.filter(F.col("sku_id").isin(list(skus)))


def demand_moving_average(
    panel: DataFrame, weeks: int = MOVING_AVERAGE_WEEKS
) -> DataFrame:
    """Compute average usage over the trailing calendar weeks, including the current week."""
    trailing_window = calendar_week_window(1 - weeks, 0)
    return panel.select(
        "sku_id",
        "week_start_date",
        "qty_used",
        F.count("qty_used").over(trailing_window).alias("weeks_in_window"),
        F.avg("qty_used").over(trailing_window).alias("moving_avg"),
    )


def moving_average_accuracy(
    panel: DataFrame, weeks: int = MOVING_AVERAGE_WEEKS
) -> DataFrame:
    """Compute MAE, MAPE and WAPE per SKU for a one-week-ahead moving average forecast."""
    actual = F.col("qty_used")
    abs_error = F.abs(actual - F.avg(actual).over(calendar_week_window(-weeks, -1)))
    return (
        known_usage(panel)
        .withColumn("error", abs_error)
        .filter(F.col("error").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("scored_weeks"),
            F.avg("error").alias("mae"),
            (100 * F.avg(F.when(actual > 0, F.col("error") / actual))).alias("mape"),
            F.try_divide(100 * F.sum("error"), F.sum(actual)).alias("wape"),
        )
    )


def seasonal_indices(panel: DataFrame) -> DataFrame:
    """Compute each SKU's mean usage per month of the year, relative to its overall mean."""
    monthly_totals = (
        known_usage(panel)
        .groupBy("sku_id", F.month("week_start_date").alias("month_of_year"))
        .agg(F.count("*").alias("weeks_observed"), F.sum("qty_used").alias("qty"))
    )
    sku_window = Window.partitionBy("sku_id")
    monthly_mean = F.col("qty") / F.col("weeks_observed")
    overall_mean = F.sum("qty").over(sku_window) / F.sum("weeks_observed").over(
        sku_window
    )
    return monthly_totals.withColumns(
        {
            "avg_qty_used": monthly_mean,
            "seasonal_index": F.try_divide(monthly_mean, overall_mean),
        }
    ).drop("qty")
