"""Company-wide time series aggregates. Grouping keys are taken as-is from each row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.operators.pareto import consumption_value
from stockloom.operators.quality import distinct_skus_per_week
from stockloom.policy import DEFAULT_POLICY, WEEKS_PER_YEAR, Policy

MONTHS = range(1, 13)


def _weekly_totals() -> list[Column]:
    # Each SKU has at most one row per week, so a row count avoids the shuffle of a distinct count.
    return [
        F.sum("qty_used").alias("total_qty_used"),
        F.sum("qty_received").alias("total_qty_received"),
        F.sum("stock_value").alias("total_stock_value"),
        F.sum("is_stockout").alias("stockout_sku_count"),
        F.count("*").alias("active_sku_count"),
    ]


def weekly_trend(staged: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Aggregate usage, receipts, stock value, stockouts and distinct SKUs per week.

    Set ``unique_keys`` if the input has no duplicate SKU-weeks. This avoids a second scan and also
    supports streaming DataFrames.
    """
    totals = staged.groupBy("week_start_date").agg(*_weekly_totals())
    if unique_keys:
        return totals
    sku_counts = distinct_skus_per_week(staged)
    joined = totals.drop("active_sku_count").join(sku_counts, "week_start_date", "left")
    return joined.fillna({"active_sku_count": 0})


def weeks_in_order(trend: DataFrame) -> DataFrame:
    """Sort by week in ascending order, with nulls last."""
    return trend.orderBy(F.asc_nulls_last("week_start_date"))


def weekly_trend_cube(staged: DataFrame) -> DataFrame:
    """Compute weekly totals by category, by warehouse, by both and overall.

    ``grain`` identifies the aggregation level, distinguishing subtotals from null grouping keys.
    """
    week, category, warehouse = group_cols = (
        "week_start_date",
        "category",
        "warehouse_id",
    )
    # Pre-aggregate at the finest grain so snapshots are not replicated for each grouping set.
    base_totals = staged.groupBy(*group_cols).agg(*_weekly_totals())
    metric_cols = [name for name in base_totals.columns if name not in group_cols]
    grouping_sets = [group_cols, (week, category), (week, warehouse), (week,)]
    grain = F.lit(["both", "category", "warehouse", "all"])[F.grouping_id().cast("int")]
    return (
        base_totals.groupingSets(grouping_sets, *group_cols)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in metric_cols))
        .select(week, "grain", category, warehouse, *metric_cols)
    )


def monthly_usage(panel: DataFrame) -> DataFrame:
    """Aggregate usage per category and calendar month, assigning weeks by their Monday."""
    return (
        panel.groupBy("category", "week_start_date")
        .agg(F.sum("qty_used").alias("qty_used"))
        .groupBy("category", F.trunc("week_start_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("week_count"), F.sum("qty_used").alias("total_qty_used")
        )
    )


def usage_heatmap(panel: DataFrame) -> DataFrame:
    """Pivot usage per category into month columns ``m01`` to ``m12``, summed across years."""
    return (
        panel.withColumn("month", F.month("week_start_date"))
        .groupBy("category")
        .pivot("month", list(MONTHS))
        .sum("qty_used")
        .toDF("category", *(f"m{month:02d}" for month in MONTHS))
    )


def monthly_usage_growth(panel: DataFrame) -> DataFrame:
    """Compute year-over-year ``monthly_usage`` growth, per week to normalize for month length."""
    month_window = Window.partitionBy("category", F.month("month_start"))
    prior_year_window = month_window.orderBy(F.year("month_start")).rangeBetween(-1, -1)
    return (
        monthly_usage(panel)
        .withColumn("weekly_rate", F.col("total_qty_used") / F.col("week_count"))
        .withColumn("prior_year_rate", F.first("weekly_rate").over(prior_year_window))
        .withColumn("growth_ratio", F.try_divide("weekly_rate", "prior_year_rate"))
    )


def annual_turnover(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute annualized turnover by value and holding cost per year, warehouse and category.

    Snapshots with null usage, stock or cost are dropped so both sides of the ratio cover the same
    rows.
    """
    week_count = F.col("week_count")
    avg_stock_value = F.col("avg_stock_value")
    return (
        staged.dropna(subset=["qty_used", "ending_stock", "unit_cost"])
        .groupBy("week_start_date", "warehouse_id", "category")
        .agg(consumption_value(), F.sum("stock_value").alias("stock_value"))
        .groupBy(
            F.year("week_start_date").alias("calendar_year"), "warehouse_id", "category"
        )
        .agg(
            F.count("*").alias("week_count"),
            F.sum("total_value_used").alias("value_used"),
            F.avg("stock_value").alias("avg_stock_value"),
        )
        .withColumns(
            {
                "annual_turnover": F.try_divide(
                    WEEKS_PER_YEAR * F.col("value_used") / week_count, avg_stock_value
                ),
                "holding_cost": policy.holding_rate
                * avg_stock_value
                * week_count
                / WEEKS_PER_YEAR,
            }
        )
    )
