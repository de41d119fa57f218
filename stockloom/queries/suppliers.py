"""Supplier performance reports."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.functions.dates import week_end
from stockloom.operators import health, purchasing, sku, staging, suppliers
from stockloom.queries.health import STOCKOUT_EPISODES_SQL
from stockloom.queries.marts import SUPPLIER_PERFORMANCE_SQL
from stockloom.queries.shared_sql import LATEST_WEEK, RECEIPTS, SKUS
from stockloom.sources.inputs import read_panel, read_table


def suppliers_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead-time statistics per supplier, sorted by ascending mean lead time."""
    performance_df = suppliers.supplier_performance(read_panel(spark, data_dir))
    return suppliers.suppliers_by_lead_time(performance_df)


SUPPLIERS_BY_LEAD_TIME_SQL = (
    f"{SUPPLIER_PERFORMANCE_SQL} ORDER BY avg_lead_time_days, supplier_id"
)


def supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by lead-time mean (speed) and standard deviation (reliability)."""
    performance_df = suppliers.supplier_performance(read_panel(spark, data_dir))
    return suppliers.supplier_ranking(
        performance_df, read_table(spark, data_dir, "supplier_terms")
    )


SUPPLIER_RANKING_SQL = f"""
SELECT supplier_id, supplier_name, avg_lead_time_days, p.lead_time_std_days,
       rank() OVER (ORDER BY round(avg_lead_time_days, 6) NULLS LAST) AS speed_rank,
       rank() OVER (ORDER BY round(p.lead_time_std_days, 6) NULLS LAST) AS reliability_rank
FROM ({SUPPLIER_PERFORMANCE_SQL}) p LEFT JOIN supplier_terms USING (supplier_id)
WHERE supplier_id IS NOT NULL
"""


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rate, on-time rates and delivery time per supplier from orders and receipts."""
    return suppliers.supplier_scorecard(
        read_table(spark, data_dir, "purchase_orders"),
        read_table(spark, data_dir, "goods_receipts"),
    )


SUPPLIER_SCORECARD_SQL = f"""
WITH due AS (
    SELECT *, order_date + ceil(lead_time_days)::INT AS due_on FROM purchase_orders
    WHERE order_qty > 0 AND due_on <= (SELECT max(received_at)::DATE FROM goods_receipts)
), outcomes AS (
    SELECT supplier_id, order_qty, ifnull(sum(qty_received), 0) AS qty,
           ifnull(sum(qty_received) FILTER (received_on <= due_on), 0) AS qty_by_due,
           min(received_on - order_date) AS waited
    FROM due o LEFT JOIN {RECEIPTS} r
      ON r.order_id = o.order_id AND received_on >= order_date AND qty_received > 0
    GROUP BY o.order_id, supplier_id, order_qty
)
SELECT supplier_id, count(*) AS order_count,
       sum(least(qty, order_qty)) / sum(order_qty) AS fill_rate,
       avg((qty_by_due > 0)::INT) AS on_time_rate,
       avg((qty_by_due >= order_qty)::INT) AS on_time_in_full_rate,
       avg(waited) AS avg_delivery_days, stddev(waited) AS delivery_std_days
FROM outcomes GROUP BY ALL
"""


def supplier_lead_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's recorded lead times with the agreed terms, by quarter."""
    terms_df = read_table(spark, data_dir, "supplier_terms")
    return suppliers.supplier_lead_time_drift(read_panel(spark, data_dir), terms_df)


SUPPLIER_LEAD_TIME_DRIFT_SQL = """
SELECT supplier_id, date_trunc('quarter', week_start_date)::DATE AS quarter_start,
       count(*) AS observations, avg(lead_time_days) AS avg_days,
       quantile_cont(lead_time_days, 0.5) AS median_days,
       quantile_cont(lead_time_days, 0.9) AS p90_days, lead_time_avg_days AS agreed_days,
       avg((lead_time_days > lead_time_avg_days)::INT) AS share_over_agreed
FROM inventory_weekly LEFT JOIN supplier_terms USING (supplier_id)
WHERE supplier_id IS NOT NULL AND lead_time_days IS NOT NULL GROUP BY ALL
"""


def supplier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's consumption share, understocked SKU count and shortfall value."""
    return suppliers.supplier_exposure(sku.sku_summary(read_panel(spark, data_dir)))


SUPPLIER_EXPOSURE_SQL = f"""
SELECT supplier_id, count(*) AS sku_count,
       count(*) FILTER (current_stock < reorder_point) AS understocked_count,
       ifnull(sum((reorder_point - current_stock) * unit_cost)
              FILTER (current_stock < reorder_point), 0) AS shortfall_value,
       ifnull(sum(total_value_used), 0)
           / (SELECT nullif(sum(qty_used * unit_cost), 0) FROM inventory_weekly) AS value_share
FROM {SKUS} GROUP BY supplier_id
"""


def overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are past due and not fully received at the end of the latest week."""
    return purchasing.overdue_orders(
        read_table(spark, data_dir, "purchase_orders"),
        read_table(spark, data_dir, "goods_receipts"),
        cutoff=week_end(staging.latest_week(read_panel(spark, data_dir))),
    )


OVERDUE_ORDERS_SQL = f"""
SELECT o.*, order_qty - ifnull(delivered, 0) AS open_qty,
       {LATEST_WEEK} + 6 - order_date - ceil(lead_time_days)::BIGINT AS days_overdue,
       if(delivered > 0, 'partial', 'none') AS delivery_status
FROM purchase_orders o LEFT JOIN (
    SELECT order_id, sum(qty_received) AS delivered
    FROM {RECEIPTS} WHERE received_on <= {LATEST_WEEK} + 6 GROUP BY ALL
) USING (order_id)
WHERE days_overdue > 0 AND open_qty > 0.000001
"""


def stockout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stockout's cause: late delivery, short delivery, late order or no order."""
    return purchasing.stockout_causes(
        health.stockout_episodes(read_panel(spark, data_dir)),
        read_table(spark, data_dir, "purchase_orders"),
        read_table(spark, data_dir, "goods_receipts"),
    )


STOCKOUT_CAUSES_SQL = f"""
WITH compared AS (
    SELECT e.*, order_id, order_qty, first_week + 6 - order_date AS age,
           age - ceil(ifnull(lead_time_days, 0)) AS days_due
    FROM ({STOCKOUT_EPISODES_SQL}) e
    LEFT JOIN purchase_orders o ON o.sku_id = e.sku_id AND order_qty > 0
), blamed AS (
    SELECT sku_id, first_week, week_count, bool_or(age >= 0 AND days_due < 0) AS on_its_way,
           first({{id: order_id, qty: order_qty}} ORDER BY days_due, order_id DESC)
               FILTER (days_due >= 0) AS due
    FROM compared GROUP BY ALL
)
SELECT sku_id, first_week, week_count, due.id AS order_id,
       if(due IS NULL, NULL, greatest(due.qty - got, 0)) AS missing_qty,
       CASE WHEN due IS NOT NULL AND got = 0 THEN 'late_delivery'
            WHEN missing_qty > 0.000001 THEN 'short_delivery'
            WHEN on_its_way THEN 'ordered_late' ELSE 'not_ordered' END AS cause
FROM (
    SELECT b.*, ifnull(sum(qty_received), 0) AS got
    FROM blamed b LEFT JOIN {RECEIPTS} r ON r.order_id = due.id AND received_on <= first_week + 6
    GROUP BY ALL
)
"""
