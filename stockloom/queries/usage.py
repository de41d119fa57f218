"""Time-series reports on usage and stock."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import staging, trends, usage
from stockloom.queries.marts import WEEKLY_TREND_SQL
from stockloom.queries.shared_sql import WEEKLY_TOTALS
from stockloom.sources.inputs import read_panel, read_table


def _load_panel_with_stock_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.with_stock_measures(read_panel(spark, data_dir))


def weeks_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide weekly totals in chronological order."""
    return trends.weeks_in_order(
        trends.weekly_trend(_load_panel_with_stock_measures(spark, data_dir))
    )


WEEKS_IN_ORDER_SQL = f"{WEEKLY_TREND_SQL} ORDER BY week_start_date"


def weekly_trend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of weekly totals by category and warehouse, including subtotals."""
    return trends.weekly_trend_cube(_load_panel_with_stock_measures(spark, data_dir))


WEEKLY_TREND_CUBE_SQL = f"""
SELECT week_start_date,
       if(grouping(category) = 0, if(grouping(warehouse_id) = 0, 'both', 'category'),
          if(grouping(warehouse_id) = 0, 'warehouse', 'all')) AS grain,
       category, warehouse_id, {WEEKLY_TOTALS}
FROM inventory_weekly GROUP BY week_start_date, CUBE (category, warehouse_id)
"""


def annual_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annualised turnover and holding cost by year, warehouse and category."""
    return trends.annual_turnover(_load_panel_with_stock_measures(spark, data_dir))


ANNUAL_TURNOVER_SQL = """
SELECT year(week_start_date)::INT AS calendar_year, warehouse_id, category,
       count(DISTINCT week_start_date) AS week_count, sum(qty_used * unit_cost) AS value_used,
       sum(ending_stock * unit_cost) / week_count AS avg_stock_value,
       52 * value_used / week_count / nullif(avg_stock_value, 0) AS annual_turnover,
       0.20 * avg_stock_value * week_count / 52 AS holding_cost
FROM inventory_weekly WHERE qty_used + ending_stock + unit_cost IS NOT NULL GROUP BY 1, 2, 3
"""


def usage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each category's usage into twelve month-of-year columns."""
    return trends.usage_heatmap(read_panel(spark, data_dir))


_MONTH_CELLS = ", ".join(
    f"sum(qty_used) FILTER (month(week_start_date) = {month}) AS m{month:02d}"
    for month in trends.MONTHS
)

USAGE_HEATMAP_SQL = (
    f"SELECT category, {_MONTH_CELLS} FROM inventory_weekly GROUP BY ALL"
)


def monthly_usage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in mean weekly usage by category and calendar month."""
    return trends.monthly_usage_growth(read_panel(spark, data_dir))


MONTHLY_USAGE_GROWTH_SQL = """
WITH monthly AS (
    SELECT category, date_trunc('month', week_start_date)::DATE AS month_start,
           count(DISTINCT week_start_date) AS week_count, sum(qty_used) AS total_qty_used,
           total_qty_used / week_count AS weekly_rate
    FROM inventory_weekly GROUP BY 1, 2
)
SELECT m.*, p.weekly_rate AS prior_year_rate,
       m.weekly_rate / nullif(p.weekly_rate, 0) AS growth_ratio
FROM monthly m LEFT JOIN monthly p
  ON p.category IS NOT DISTINCT FROM m.category AND p.month_start + INTERVAL 1 YEAR = m.month_start
"""


def sku_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly usage of the SKUs on the planners' watchlist."""
    watchlist_df = read_table(spark, data_dir, "sku_watchlist")
    return usage.sku_usage_trend(read_panel(spark, data_dir), watchlist_df)


SKU_USAGE_TREND_SQL = """
SELECT sku_id, week_start_date, sku_name, qty_used
FROM inventory_weekly WHERE sku_id IN (SELECT sku_id FROM sku_watchlist)
"""


def demand_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average of each SKU's usage over the trailing four calendar weeks."""
    return usage.demand_moving_average(read_panel(spark, data_dir))


DEMAND_MOVING_AVERAGE_SQL = """
SELECT sku_id, week_start_date, qty_used, count(qty_used) OVER recent AS weeks_in_window,
       avg(qty_used) OVER recent AS moving_avg
FROM inventory_weekly
WINDOW recent AS (PARTITION BY sku_id ORDER BY week_start_date RANGE INTERVAL 21 DAYS PRECEDING)
"""


def moving_average_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-week-ahead forecast error of the four-week moving average for each SKU."""
    return usage.moving_average_accuracy(read_panel(spark, data_dir))


MOVING_AVERAGE_ACCURACY_SQL = """
SELECT sku_id, count(*) AS scored_weeks, avg(miss) AS mae,
       100 * avg(miss / qty_used) FILTER (qty_used > 0) AS mape,
       100 * sum(miss) / nullif(sum(qty_used), 0) AS wape
FROM (
    SELECT *, abs(qty_used - avg(qty_used) OVER (
        PARTITION BY sku_id ORDER BY week_start_date
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)) AS miss
    FROM inventory_weekly
) WHERE miss IS NOT NULL GROUP BY ALL
"""


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each SKU's mean usage per month of the year to its overall mean."""
    return usage.seasonal_indices(read_panel(spark, data_dir))


SEASONAL_INDICES_SQL = """
SELECT sku_id, month(week_start_date)::INT AS month_of_year, count(*) AS weeks_observed,
       avg(qty_used) AS avg_qty_used, avg_qty_used / nullif(any_value(overall), 0) AS seasonal_index
FROM (SELECT *, avg(qty_used) OVER (PARTITION BY sku_id) AS overall FROM inventory_weekly)
WHERE qty_used IS NOT NULL GROUP BY 1, 2
"""
