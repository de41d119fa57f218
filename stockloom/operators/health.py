"""Current and historical inventory health metrics. ``skus`` is the output of ``sku_summary``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions import stock
from stockloom.functions.dates import week_number
from stockloom.operators.sku import with_reorder_point
from stockloom.operators.staging import latest_week
from stockloom.policy import DEFAULT_POLICY, Policy


def is_understocked() -> Column:
    """Return whether a summary row is below its reorder point; never null."""
    return F.col("stock_status") == stock.UNDERSTOCK


def is_urgent(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return whether a summary row is understocked and close to a stockout; never null."""
    return is_understocked() & stock.coalesce_false(
        F.col("days_of_stock_remaining") < policy.urgent_days
    )


def _value_on_hand() -> Column:
    return stock.stock_value(F.col("current_stock"), F.col("unit_cost"))


def stock_status_summary(skus: DataFrame) -> DataFrame:
    """Count SKUs by stock status."""
    return skus.groupBy("stock_status").agg(F.count("*").alias("sku_count"))


def executive_kpis(skus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row of summary KPIs. Active SKUs are those with a row in the latest week."""
    active_count = F.count_if("is_active")
    understocked_count = F.count_if(is_understocked())
    return skus.agg(
        F.max("last_week").alias("as_of_date"),
        F.count("*").alias("sku_count"),
        active_count.alias("active_sku_count"),
        F.sum(_value_on_hand()).alias("inventory_value"),
        understocked_count.alias("understocked_count"),
        F.try_divide(100.0 * understocked_count, active_count).alias(
            "understocked_pct"
        ),
        F.count_if(is_urgent(policy)).alias("urgent_count"),
    )


def stock_health(
    skus: DataFrame, edges: Sequence[int] = stock.DAYS_BAND_EDGES
) -> DataFrame:
    """Count SKUs by stock status and days-of-supply band."""
    band = stock.days_band(F.col("days_of_stock_remaining"), edges).alias("days_band")
    return skus.groupBy("stock_status", band).agg(F.count("*").alias("sku_count"))


def with_coverage(skus: DataFrame) -> DataFrame:
    """Add ``coverage_ratio``, the current stock as a multiple of the reorder point."""
    ratio = stock.stock_coverage_ratio(F.col("current_stock"), F.col("reorder_point"))
    return skus.withColumn("coverage_ratio", ratio)


def slow_movers(flagged_skus: DataFrame) -> DataFrame:
    """Return the SKUs flagged as slow movers, with their on-hand value as ``idle_value``."""
    return flagged_skus.filter("is_slow_mover").withColumn(
        "idle_value", _value_on_hand()
    )


def idle_capital(
    flagged_skus: DataFrame, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Return the count, on-hand value and mean turnover of slow movers per group."""
    return (
        slow_movers(flagged_skus)
        .groupBy(*by)
        .agg(
            F.count("*").alias("sku_count"),
            F.sum("idle_value").alias("idle_value"),
            F.avg("turnover_ratio").alias("avg_turnover_ratio"),
        )
    )


def dead_stock(skus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return stock idle for ``dead_stock_days`` or more, from its first week if never used."""
    idle_days = F.datediff(
        "last_week", F.coalesce("last_used_week", "first_week")
    ).cast("long")
    return skus.filter(
        (F.col("current_stock") > 0) & (idle_days >= policy.dead_stock_days)
    ).select(
        "sku_id",
        "category",
        "current_stock",
        "last_used_week",
        idle_days.alias("idle_days"),
        _value_on_hand().alias("dead_value"),
    )


def stockout_episodes(panel: DataFrame) -> DataFrame:
    """Return each run of consecutive stockout weeks per SKU. A missing week ends a run."""
    week = F.col("week_start_date")
    # Gaps and islands: week number minus row number is constant within a run.
    run_id = week_number(week) - F.row_number().over(
        Window.partitionBy("sku_id").orderBy(week)
    )
    return (
        panel.filter(F.col("ending_stock") == 0)
        .withColumn("run", run_id)
        .groupBy("sku_id", "run")
        .agg(
            F.min(week).alias("first_week"),
            F.max(week).alias("last_week"),
            F.count("*").alias("week_count"),
        )
        .withColumn("is_ongoing", F.col("last_week") == latest_week(panel))
        .drop("run")
    )


def stock_status_history(
    panel: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each snapshot's point-in-time reorder point and status, including its own week."""
    sku_window = Window.partitionBy("sku_id").orderBy("week_start_date")
    expanding_window = sku_window.rowsBetween(Window.unboundedPreceding, 0)
    running_stats = panel.withColumns(
        {
            "avg_weekly_demand": F.avg("qty_used").over(expanding_window),
            "demand_std": F.stddev_samp("qty_used").over(expanding_window),
            "lead_time_avg_days": F.avg("lead_time_days").over(expanding_window),
        }
    )
    status = stock.stock_status(F.col("ending_stock"), F.col("reorder_point"), policy)
    return with_reorder_point(running_stats, policy).select(
        "sku_id",
        "week_start_date",
        "ending_stock",
        "reorder_point",
        status.alias("stock_status"),
        F.lag(status).over(sku_window).alias("previous_status"),
    )
