"""Inventory health reports."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import health, sku, staging
from stockloom.queries.shared_sql import LATEST_WEEK, SKUS, STAGED
from stockloom.sources.inputs import read_panel_as_of_date, read_panel


def _load_sku_summary(spark: SparkSession, data_dir: str, *labels: str) -> DataFrame:
    return sku.sku_summary(read_panel(spark, data_dir), labels=labels)


def _load_flagged_skus(spark: SparkSession, data_dir: str, *labels: str) -> DataFrame:
    metric_cols = (
        "avg_weekly_demand",
        "current_stock",
        "reorder_point",
        "turnover_ratio",
        "unit_cost",
    )
    skus = _load_sku_summary(spark, data_dir, *labels).select(
        "sku_id", *labels, *metric_cols
    )
    return sku.flag_slow_movers(skus)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock per SKU for the latest week and the same week a year earlier."""
    panel = staging.with_stock_measures(read_panel(spark, data_dir))
    return staging.compare_snapshots(
        panel, as_of=read_panel_as_of_date(spark, data_dir)
    )


LATEST_SNAPSHOT_SQL = f"""
SELECT week_start_date AS as_of_date, sku_id, warehouse_id, ending_stock AS current_stock,
       stock_value, week_start_date = {LATEST_WEEK} AS is_latest
FROM {STAGED} WHERE {LATEST_WEEK} - week_start_date IN (0, 364)
"""


def stock_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKUs by stock status: understocked, optimal or overstocked."""
    return health.stock_status_summary(_load_sku_summary(spark, data_dir))


STOCK_STATUS_SUMMARY_SQL = (
    f"SELECT stock_status, count(*) AS sku_count FROM {SKUS} GROUP BY ALL"
)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-level KPIs: inventory value and active, understocked and urgent SKU counts."""
    return health.executive_kpis(_load_sku_summary(spark, data_dir))


EXECUTIVE_KPIS_SQL = f"""
SELECT {LATEST_WEEK} AS as_of_date, count(*) AS sku_count,
       count(*) FILTER (is_active) AS active_sku_count,
       sum(current_stock * unit_cost) AS inventory_value,
       count(*) FILTER (current_stock < reorder_point) AS understocked_count,
       100 * understocked_count / nullif(active_sku_count, 0) AS understocked_pct,
       count(*) FILTER (current_stock < reorder_point AND days_of_stock_remaining < 7)
           AS urgent_count
FROM {SKUS}
"""


def stock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKUs by stock status and days-of-supply band."""
    return health.stock_health(_load_sku_summary(spark, data_dir))


STOCK_HEALTH_SQL = f"""
SELECT stock_status,
       CASE WHEN d >= 60 THEN '60+' WHEN d >= 30 THEN '30-60' WHEN d >= 14 THEN '14-30'
            WHEN d >= 7 THEN '7-14' WHEN d < 7 THEN '<7' ELSE 'unknown' END AS days_band,
       count(*) AS sku_count
FROM (SELECT stock_status, days_of_stock_remaining AS d FROM {SKUS}) GROUP BY ALL
"""


def stock_coverage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's ratio of current stock to reorder point."""
    coverage = health.with_coverage(_load_sku_summary(spark, data_dir, "category"))
    return coverage.select(
        "sku_id", "category", "current_stock", "reorder_point", "coverage_ratio"
    )


STOCK_COVERAGE_RATIO_SQL = f"""
SELECT sku_id, category, current_stock, reorder_point, coverage_ratio FROM {SKUS}
"""


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs with low demand and high stock, along with their idle inventory value."""
    return health.slow_movers(_load_flagged_skus(spark, data_dir)).select(
        "sku_id",
        "avg_weekly_demand",
        "demand_threshold",
        "current_stock",
        "reorder_point",
        "turnover_ratio",
        "idle_value",
    )


SLOW_MOVERS_SQL = f"""
SELECT sku_id, avg_weekly_demand, demand_threshold, current_stock, reorder_point, turnover_ratio,
       current_stock * unit_cost AS idle_value
FROM {SKUS} WHERE is_slow_mover
"""


def idle_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the inventory value of slow movers by category."""
    return health.idle_capital(_load_flagged_skus(spark, data_dir, "category"))


IDLE_CAPITAL_SQL = f"""
SELECT category, count(*) AS sku_count, sum(current_stock * unit_cost) AS idle_value,
       avg(turnover_ratio) AS avg_turnover_ratio
FROM {SKUS} WHERE is_slow_mover GROUP BY ALL
"""


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity and value of stock on hand with no usage for at least 26 weeks."""
    return health.dead_stock(_load_sku_summary(spark, data_dir, "category"))


DEAD_STOCK_SQL = f"""
SELECT sku_id, category, current_stock, last_used_week,
       last_week - ifnull(last_used_week, first_week) AS idle_days,
       current_stock * unit_cost AS dead_value
FROM {SKUS} WHERE current_stock > 0 AND idle_days >= 182
"""


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each SKU's consecutive stockout weeks into episodes and flag ongoing ones."""
    return health.stockout_episodes(read_panel(spark, data_dir))


STOCKOUT_EPISODES_SQL = f"""
WITH bare AS (SELECT sku_id, week_start_date AS w FROM inventory_weekly WHERE ending_stock = 0),
starts AS (FROM bare a ANTI JOIN bare b ON a.sku_id = b.sku_id AND b.w = a.w - 7),
stops AS (FROM bare a ANTI JOIN bare b ON a.sku_id = b.sku_id AND b.w = a.w + 7)
SELECT a.sku_id, a.w AS first_week, b.w AS last_week, (b.w - a.w) // 7 + 1 AS week_count,
       b.w = {LATEST_WEEK} AS is_ongoing
FROM starts a ASOF JOIN stops b ON a.sku_id = b.sku_id AND a.w <= b.w
"""


def stock_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time reorder point and status per SKU and week, without lookahead."""
    return health.stock_status_history(read_panel(spark, data_dir))


STOCK_STATUS_HISTORY_SQL = """
SELECT *, lag(stock_status) OVER (PARTITION BY sku_id ORDER BY week_start_date) AS previous_status
FROM (
    SELECT sku_id, week_start_date, ending_stock, d * l + 1.65 * s * sqrt(l) AS reorder_point,
           if(ending_stock < reorder_point, 'Understock',
              if(ending_stock > 2.5 * reorder_point, 'Overstock', 'Optimal')) AS stock_status
    FROM (
        SELECT *, list(qty_used) OVER so_far AS usage, list_avg(usage) AS d,
               ifnull(list_stddev_samp(usage), 0) AS s,
               list_avg(list(lead_time_days) OVER so_far) / 7 AS l
        FROM inventory_weekly WINDOW so_far AS (PARTITION BY sku_id ORDER BY week_start_date)
    )
)
"""
