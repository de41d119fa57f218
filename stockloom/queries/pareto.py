"""ABC analysis."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import pareto, sku, staging
from stockloom.queries.shared_sql import LATEST_WEEK, RANKED_SKUS, STAGED, ranked_sql
from stockloom.sources.inputs import read_panel


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by consumption value, with running totals, cumulative shares and ABC class."""
    return pareto.abc_classify(pareto.sku_values(read_panel(spark, data_dir)))


PARETO_CURVE_SQL = f"""
SELECT sku_id, total_value_used, value_rank, running_total, cum_pct_value,
       value_rank / count(*) OVER () AS cum_pct_skus, abc_class
FROM {RANKED_SKUS}
"""


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SKU count and consumption value by ABC class, sorted from A to C."""
    return pareto.abc_summary(pareto_curve(spark, data_dir))


ABC_SUMMARY_SQL = f"""
SELECT abc_class, count(*) AS sku_count, sum(total_value_used) AS total_value
FROM {RANKED_SKUS} GROUP BY ALL ORDER BY ALL
"""


def abc_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumption value range of each ABC class, sorted from A to C."""
    return pareto.sort_by_abc_class(
        pareto.abc_value_ranges(pareto_curve(spark, data_dir))
    )


ABC_IN_ORDER_SQL = f"""
SELECT abc_class, max(total_value_used) AS highest_value, min(total_value_used) AS lowest_value
FROM {RANKED_SKUS} GROUP BY ALL ORDER BY ALL
"""


def abc_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ABC class's share of SKU count, consumption value and current stock value."""
    return pareto.abc_shares(staging.with_stock_measures(read_panel(spark, data_dir)))


ABC_SHARES_SQL = f"""
SELECT abc_class, sku_count, sku_count / sum(sku_count) OVER () AS sku_share,
       used / nullif(sum(used) OVER (), 0) AS value_share,
       held / nullif(sum(held) OVER (), 0) AS stock_value_share
FROM (
    SELECT abc_class, count(*) AS sku_count, ifnull(sum(total_value_used), 0) AS used,
           ifnull(sum(stock_value), 0) AS held
    FROM {RANKED_SKUS}
    LEFT JOIN (FROM {STAGED} WHERE week_start_date = {LATEST_WEEK}) USING (sku_id)
    GROUP BY ALL
)
"""


def abc_xyz_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SKU count, value and stockouts by ABC class and XYZ (demand variability) class."""
    return pareto.abc_xyz_matrix(
        sku.sku_aggregates(read_panel(spark, data_dir), labels=())
    )


ABC_XYZ_MATRIX_SQL = f"""
SELECT abc_class,
       CASE WHEN demand_std IS NULL OR avg_weekly_demand <= 0 THEN 'unknown'
            WHEN demand_std / avg_weekly_demand <= 0.5 THEN 'X'
            WHEN demand_std / avg_weekly_demand <= 1 THEN 'Y' ELSE 'Z' END AS xyz_class,
       count(*) AS sku_count, sum(total_value_used) AS total_value,
       sum(weeks_stockout_count)::BIGINT AS stockout_weeks
FROM {RANKED_SKUS} GROUP BY ALL
"""


def abc_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes within each warehouse to identify each site's key SKUs."""
    return pareto.abc_by_warehouse(read_panel(spark, data_dir))


_VALUES_BY = """(
    SELECT {}, sku_id, sum(qty_used * unit_cost) AS total_value_used
    FROM inventory_weekly GROUP BY ALL
)"""

ABC_BY_WAREHOUSE_SQL = f"""
SELECT warehouse_id, sku_id, total_value_used, cum_pct_value, abc_class
FROM {ranked_sql(_VALUES_BY.format("warehouse_id"), "warehouse_id")}
"""


def abc_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKUs by ABC class transition between consecutive calendar years."""
    return pareto.abc_migration(read_panel(spark, data_dir))


ABC_MIGRATION_SQL = f"""
WITH classes AS {ranked_sql(_VALUES_BY.format("year(week_start_date)::INT AS y"), "y")}
SELECT ifnull(b.y, a.y + 1) AS to_year, ifnull(a.abc_class, 'none') AS from_class,
       ifnull(b.abc_class, 'none') AS to_class, count(*) AS sku_count
FROM classes a FULL JOIN classes b ON b.sku_id = a.sku_id AND b.y = a.y + 1
WHERE to_year IN (SELECT y FROM classes INTERSECT SELECT y + 1 FROM classes)
GROUP BY ALL
"""
