"""Individual SKU summary metrics with their inputs, for tracing how each value is derived.

Each query reads only the panel columns that its metric needs.
"""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import ordered, pareto, sku, staging
from stockloom.policy import DEFAULT_POLICY
from stockloom.queries.shared_sql import RANKED_SKUS, SKUS
from stockloom.schemas import SKU_AGGREGATES
from stockloom.sources.inputs import read_panel, read_table
from stockloom.sources.scratch import materialize


def _load_sku_metrics(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    labels = [name for name in columns if name in sku.LABELS]
    return sku.sku_summary(read_panel(spark, data_dir), labels=labels).select(
        "sku_id", *columns
    )


def _load_sku_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.sku_values(read_panel(spark, data_dir))


def sku_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's latest known name, category, warehouse, supplier and cost."""
    return _load_sku_metrics(spark, data_dir, *sku.LABELS, "supplier_id", "unit_cost")


SKU_ATTRIBUTES_SQL = f"""
SELECT sku_id, sku_name, category, warehouse_id, supplier_id, unit_cost FROM {SKUS}
"""


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and total of each SKU's weekly usage."""
    return _load_sku_metrics(
        spark, data_dir, "avg_weekly_demand", "demand_std", "total_qty_used"
    )


DEMAND_STATS_SQL = (
    f"SELECT sku_id, avg_weekly_demand, demand_std, total_qty_used FROM {SKUS}"
)


def lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each SKU's lead time."""
    return _load_sku_metrics(
        spark, data_dir, "lead_time_avg_days", "lead_time_std_days"
    )


LEAD_TIME_STATS_SQL = (
    f"SELECT sku_id, lead_time_avg_days, lead_time_std_days FROM {SKUS}"
)


def consumption_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's consumption value, pricing weekly usage at that week's unit cost."""
    return _load_sku_values(spark, data_dir)


CONSUMPTION_VALUE_SQL = f"SELECT sku_id, total_value_used FROM {SKUS}"


def stock_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's stockout week count, recorded week count and mean stock level."""
    return _load_sku_metrics(
        spark, data_dir, "weeks_stockout_count", "weeks_recorded", "avg_stock_level"
    )


STOCK_HISTORY_STATS_SQL = f"""
SELECT sku_id, weeks_stockout_count, weeks_recorded, avg_stock_level FROM {SKUS}
"""


def sku_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's attributes with all its demand, lead-time and stock statistics."""
    return sku.sku_aggregates(read_panel(spark, data_dir)).select(SKU_AGGREGATES.names)


SKU_AGGREGATES_SQL = f"SELECT {', '.join(SKU_AGGREGATES.names)} FROM {SKUS}"


def attach_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest week's stock to the SKU aggregates; null for SKUs absent in that week."""
    latest_df = staging.latest_snapshot(read_panel(spark, data_dir))
    return sku.attach_current_stock(sku_aggregates(spark, data_dir), latest_df)


ATTACH_CURRENT_STOCK_SQL = (
    f"SELECT {', '.join(SKU_AGGREGATES.names)}, current_stock FROM {SKUS}"
)


def demand_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean weekly demand threshold at or below which a SKU counts as low-demand."""
    demand_df = _load_sku_metrics(spark, data_dir, "avg_weekly_demand")
    return sku.demand_percentile(demand_df, DEFAULT_POLICY.slow_demand_quantile)


DEMAND_PERCENTILE_SQL = (
    f"SELECT any_value(demand_threshold) AS demand_threshold FROM {SKUS}"
)


def attach_demand_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's mean demand with the low-demand threshold."""
    return sku.attach_demand_threshold(
        _load_sku_metrics(spark, data_dir, "avg_weekly_demand")
    )


ATTACH_DEMAND_THRESHOLD_SQL = (
    f"SELECT sku_id, avg_weekly_demand, demand_threshold FROM {SKUS}"
)


def lead_time_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's mean lead time in fractional weeks."""
    return _load_sku_metrics(spark, data_dir, "lead_time_avg_days", "lead_time_weeks")


LEAD_TIME_WEEKS_SQL = f"SELECT sku_id, lead_time_avg_days, lead_time_weeks FROM {SKUS}"


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's safety stock, which covers demand variability during its lead time."""
    return _load_sku_metrics(
        spark, data_dir, "demand_std", "lead_time_weeks", "safety_stock"
    )


SAFETY_STOCK_SQL = (
    f"SELECT sku_id, demand_std, lead_time_weeks, safety_stock FROM {SKUS}"
)


def reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock level at which each SKU should be reordered."""
    return _load_sku_metrics(
        spark, data_dir, "avg_weekly_demand", "safety_stock", "reorder_point"
    )


REORDER_POINT_SQL = (
    f"SELECT sku_id, avg_weekly_demand, safety_stock, reorder_point FROM {SKUS}"
)


def eoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's economic order quantity."""
    return _load_sku_metrics(spark, data_dir, "avg_weekly_demand", "unit_cost", "eoq")


EOQ_SQL = f"SELECT sku_id, avg_weekly_demand, unit_cost, eoq FROM {SKUS}"


def turnover_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's inventory turnover (total usage / mean stock) over its full history."""
    return _load_sku_metrics(
        spark, data_dir, "total_qty_used", "avg_stock_level", "turnover_ratio"
    )


TURNOVER_RATIO_SQL = (
    f"SELECT sku_id, total_qty_used, avg_stock_level, turnover_ratio FROM {SKUS}"
)


def days_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's days of stock remaining at its mean demand."""
    columns = ("current_stock", "avg_weekly_demand", "days_of_stock_remaining")
    return _load_sku_metrics(spark, data_dir, *columns)


DAYS_OF_STOCK_SQL = f"""
SELECT sku_id, current_stock, avg_weekly_demand, days_of_stock_remaining FROM {SKUS}
"""


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU as understocked, optimal or overstocked."""
    return _load_sku_metrics(
        spark, data_dir, "current_stock", "reorder_point", "stock_status"
    )


STOCK_STATUS_SQL = (
    f"SELECT sku_id, current_stock, reorder_point, stock_status FROM {SKUS}"
)


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's consumption value with the grand total across all SKUs."""
    values_df = materialize(_load_sku_values(spark, data_dir))
    return values_df.withColumn(
        "grand_total", ordered.grand_total(values_df, "total_value_used")
    )


GRAND_TOTAL_SQL = f"""
SELECT sku_id, total_value_used,
       (SELECT sum(qty_used * unit_cost) FROM inventory_weekly) AS grand_total
FROM {SKUS}
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of consumption value in SKU rank order."""
    ranked_df = pareto.cumulative_share(_load_sku_values(spark, data_dir))
    return ranked_df.select("sku_id", "total_value_used", "running_total")


RUNNING_TOTAL_SQL = f"SELECT sku_id, total_value_used, running_total FROM {RANKED_SKUS}"


def cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative fraction of total consumption value in SKU rank order."""
    ranked_df = pareto.cumulative_share(_load_sku_values(spark, data_dir))
    return ranked_df.select("sku_id", "total_value_used", "cum_pct_value")


CUMULATIVE_SHARE_SQL = (
    f"SELECT sku_id, total_value_used, cum_pct_value FROM {RANKED_SKUS}"
)


def abc_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's ABC class and the cumulative share that determines it."""
    classified_df = pareto.abc_classify(_load_sku_values(spark, data_dir))
    return classified_df.select("sku_id", "cum_pct_value", "abc_class")


ABC_CLASSIFY_SQL = f"SELECT sku_id, cum_pct_value, abc_class FROM {RANKED_SKUS}"


def attach_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planning records with their ABC class; null for SKUs that were never stocked."""
    sku_master_df = read_table(spark, data_dir, "sku_master")
    return pareto.attach_abc(sku_master_df, abc_classify(spark, data_dir))


ATTACH_ABC_SQL = f"""
SELECT m.*, abc_class, cum_pct_value FROM sku_master m LEFT JOIN {RANKED_SKUS} USING (sku_id)
"""
