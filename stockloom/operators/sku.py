"""Aggregate weekly snapshots to one row per SKU, with statistics, reorder metrics and classes.

Statistics cover recorded values only: missing weeks and nulls are not treated as zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.concurrency import run_concurrently
from stockloom.functions import reorder, stock
from stockloom.operators.ordered import exact_quantile
from stockloom.operators.pareto import abc_classify, consumption_value
from stockloom.operators.staging import latest_week
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.schemas import SKU_OWN_FIGURES, SKU_SUMMARY_FINAL
from stockloom.sources.scratch import materialize

LABELS = ("sku_name", "category", "warehouse_id")


def latest_known(column: str) -> Column:
    """Return an aggregate expression for the column's latest non-null value by week."""
    non_null_week = F.when(F.col(column).isNotNull(), F.col("week_start_date"))
    return F.max_by(column, non_null_week).alias(column)


def sku_labels(panel: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return each SKU's latest non-null value of the given string columns."""
    # Strings in an aggregation buffer force a sort aggregation. Grouping by the labels first uses
    # a hash aggregation and leaves only a few distinct combinations per SKU to sort.
    last_seen = F.max("week_start_date").alias("week_start_date")
    distinct_labels = panel.groupBy("sku_id", *labels).agg(last_seen)
    return distinct_labels.groupBy("sku_id").agg(*map(latest_known, labels))


def stable_stddev(column: str) -> Column:
    """Return a sample standard deviation aggregate that is exactly 0 if all values are equal.

    Merging partial aggregates can leave a small floating-point error, enough to make the status of
    a SKU exactly at its reorder point depend on how the rows were partitioned.
    """
    return F.stddev_samp(column) * (F.max(column) > F.min(column)).cast("int")


def demand_stats() -> list[Column]:
    """Return aggregate expressions for the mean and standard deviation of weekly demand."""
    return [
        F.avg("qty_used").alias("avg_weekly_demand"),
        stable_stddev("qty_used").alias("demand_std"),
    ]


def lead_time_stats() -> list[Column]:
    """Return aggregate expressions for the mean and standard deviation of lead time."""
    return [
        F.avg("lead_time_days").alias("lead_time_avg_days"),
        stable_stddev("lead_time_days").alias("lead_time_std_days"),
    ]


def sku_aggregates(panel: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Compute all aggregates that depend only on a SKU's own rows. Spark prunes unused columns.

    String ``labels`` require a second, narrow scan, so request only those that are needed.
    """
    week = F.col("week_start_date")
    aggregates = panel.groupBy("sku_id").agg(
        *map(latest_known, ("supplier_id", "unit_cost", "min_order_qty")),
        *demand_stats(),
        *lead_time_stats(),
        F.sum("qty_used").alias("total_qty_used"),
        consumption_value(),
        F.sum(stock.stockout_flag(F.col("ending_stock"))).alias("weeks_stockout_count"),
        F.count("*").alias("weeks_recorded"),
        F.avg("ending_stock").alias("avg_stock_level"),
        F.min(week).alias("first_week"),
        F.max(week).alias("last_week"),
        F.max(F.when(F.col("qty_used") > 0, week)).alias("last_used_week"),
        F.max_by("ending_stock", week).alias("last_stock"),
    )
    return (
        aggregates.join(sku_labels(panel, labels), "sku_id", "left")
        if labels
        else aggregates
    )


def with_current_stock(aggregates: DataFrame, as_of_week: Column) -> DataFrame:
    """Add ``is_active`` and ``current_stock``, which is null for SKUs absent in the latest week."""
    is_active = F.col("last_week") == as_of_week
    return aggregates.withColumns(
        {
            "is_active": is_active,
            "current_stock": F.when(is_active, F.col("last_stock")),
        }
    )


def attach_current_stock(aggregates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Left join ``current_stock`` from a separate snapshot, leaving it null for unmatched SKUs."""
    return aggregates.join(snapshot.select("sku_id", "current_stock"), "sku_id", "left")


def with_reorder_point(stats: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add lead weeks, safety stock and reorder point to demand and lead-time statistics."""
    lead_weeks = reorder.lead_time_weeks(F.col("lead_time_avg_days"))
    safety_stock = reorder.safety_stock(
        F.col("demand_std"), lead_weeks, policy.service_z
    )
    return stats.withColumns(
        {
            "lead_time_weeks": lead_weeks,
            "safety_stock": safety_stock,
            "reorder_point": reorder.reorder_point(
                F.col("avg_weekly_demand"), lead_weeks, safety_stock
            ),
        }
    )


def with_stock_status(skus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``stock_status``, which defaults to optimal if current stock or reorder point is null."""
    status = stock.stock_status(F.col("current_stock"), F.col("reorder_point"), policy)
    return skus.withColumn("stock_status", status)


def with_stock_metrics(skus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add reorder metrics, turnover, days of stock and status to aggregates with current stock."""
    demand = F.col("avg_weekly_demand")
    current_stock = F.col("current_stock")
    return with_stock_status(with_reorder_point(skus, policy), policy).withColumns(
        {
            "eoq": reorder.eoq(
                demand, F.col("unit_cost"), policy.order_cost, policy.holding_rate
            ),
            "turnover_ratio": stock.turnover_ratio(
                F.col("total_qty_used"), F.col("avg_stock_level")
            ),
            "days_of_stock_remaining": stock.days_of_stock(current_stock, demand),
        }
    )


def sku_summary(
    panel: DataFrame, policy: Policy = DEFAULT_POLICY, labels: Sequence[str] = ()
) -> DataFrame:
    """Compute all per-SKU metrics that need no global ranking. Most reports build on this."""
    skus = with_current_stock(sku_aggregates(panel, labels), latest_week(panel))
    return with_stock_metrics(skus, policy)


def demand_percentile(skus: DataFrame, quantile: float) -> DataFrame:
    """Return one row with the exact, interpolated quantile of mean demand across SKUs."""
    return exact_quantile(skus, "avg_weekly_demand", quantile).toDF("demand_threshold")


def attach_demand_threshold(
    skus: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``demand_threshold``, the inclusive upper bound for low demand."""
    materialized = materialize(skus)
    threshold = demand_percentile(materialized, policy.slow_demand_quantile)
    return materialized.withColumn("demand_threshold", threshold.scalar())


def flag_slow_movers(skus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``demand_threshold`` and ``is_slow_mover``, which flags low demand with excess stock."""
    return attach_demand_threshold(skus, policy).withColumn(
        "is_slow_mover", _is_slow_mover(F.col("demand_threshold"), policy)
    )


def _is_slow_mover(threshold: Column, policy: Policy) -> Column:
    has_excess_stock = (
        F.col("current_stock") > F.col("reorder_point") * policy.slow_stock_multiple
    )
    return stock.coalesce_false(
        (F.col("avg_weekly_demand") <= threshold) & has_excess_stock
    )


def materialize_own_figures(aggregates: DataFrame) -> DataFrame:
    """Materialize the ``SKU_OWN_FIGURES`` columns of ``sku_aggregates``. Reapplying is a no-op."""
    columns = SKU_OWN_FIGURES.names
    return materialize(
        aggregates if aggregates.columns == columns else aggregates.selectExpr(*columns)
    )


def classify_skus(aggregates: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add all metrics and classes to ``sku_aggregates`` without rescanning the panel."""
    materialized = materialize_own_figures(aggregates)
    # Submit separate jobs: as subqueries of one plan, the two rankings would run sequentially.
    classified, threshold, as_of_week = run_concurrently(
        materialized.sparkSession,
        lambda: materialize(abc_classify(materialized, policy)),
        lambda: demand_percentile(materialized, policy.slow_demand_quantile).first()[0],
        lambda: materialized.agg(F.max("last_week")).first()[0],
    )
    skus = with_stock_metrics(with_current_stock(classified, F.lit(as_of_week)), policy)
    return skus.withColumn("is_slow_mover", _is_slow_mover(F.lit(threshold), policy))


def sku_summary_final(panel: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the published SKU table: stats, reorder metrics, ABC class, slow-mover flag, status."""
    return classify_skus(sku_aggregates(panel), policy).selectExpr(
        *SKU_SUMMARY_FINAL.names
    )
