"""Expiry and stock aging queries for perishable inventory."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import expiry, staging
from stockloom.queries.marts import EXPIRY_RISK_SQL
from stockloom.queries.shared_sql import LATEST_WEEK, RECEIPTS, SKUS, expiry_bucket_sql
from stockloom.sources.inputs import read_panel, read_table

LOTS_ON_HAND = f"""(
    SELECT r.*, last_week, r.expiry_date - last_week AS days_to_expiry,
           ifnull(avg_weekly_demand / 7, 0) AS daily_rate,
           least(r.qty_received, current_stock - ifnull(sum(r.qty_received) OVER newer, 0))
               AS qty_on_hand
    FROM {RECEIPTS} r JOIN {SKUS} s USING (sku_id)
    WHERE current_stock > 0 AND r.qty_received > 0 AND received_on <= last_week + 6
    WINDOW newer AS (PARTITION BY sku_id ORDER BY received_at, receipt_id
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY qty_on_hand > 0
)"""


def _load_lots_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    receipts = read_table(spark, data_dir, "goods_receipts")
    return expiry.lots_on_hand(read_panel(spark, data_dir), receipts)


def expiry_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate perishable stock and potential loss by category and expiry bucket."""
    staged = staging.stage_inventory(read_panel(spark, data_dir))
    return expiry.expiry_aging(expiry.expiry_risk(staged))


EXPIRY_AGING_SQL = f"""
SELECT category, expiry_bucket, count(*) AS sku_count, sum(current_stock) AS total_stock,
       sum(potential_loss_value) AS potential_loss_value
FROM ({EXPIRY_RISK_SQL}) GROUP BY ALL
"""


def assign_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each snapshot's expiry date from its category's shelf life."""
    panel = read_panel(spark, data_dir)
    snapshots = panel.select("sku_id", "week_start_date", "category", "ending_stock")
    return expiry.assign_expiry(
        snapshots, read_table(spark, data_dir, "category_terms")
    )


ASSIGN_EXPIRY_SQL = """
SELECT sku_id, week_start_date, category, ending_stock, shelf_life_days,
       if(ending_stock > 0, week_start_date + shelf_life_days, NULL) AS assigned_expiry_date
FROM inventory_weekly LEFT JOIN category_terms USING (category)
"""


def lot_expiry_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock on hand to receipt lots and compute each lot's days to expiry."""
    return expiry.lot_expiry_risk(_load_lots_on_hand(spark, data_dir))


LOT_EXPIRY_RISK_SQL = f"""
SELECT receipt_id, sku_id, qty_on_hand, expiry_date, days_to_expiry,
       {expiry_bucket_sql("days_to_expiry")} AS expiry_bucket,
       qty_on_hand * unit_cost AS potential_loss_value
FROM {LOTS_ON_HAND} WHERE expiry_date IS NOT NULL
"""


def expected_expiry_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each SKU's stock will expire unused at average demand."""
    return expiry.expected_expiry_waste(
        _load_lots_on_hand(spark, data_dir), read_panel(spark, data_dir)
    )


EXPECTED_EXPIRY_WASTE_SQL = f"""
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY expiry_date, receipt_id) AS n
    FROM {LOTS_ON_HAND} WHERE expiry_date IS NOT NULL
), walk(sku_id, n, used, used_so_far) AS (
    SELECT DISTINCT sku_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM queue
    UNION ALL
    SELECT q.sku_id, q.n,
           least(greatest(daily_rate * days_to_expiry - used_so_far, 0), qty_on_hand) AS taken,
           used_so_far + taken
    FROM walk w JOIN queue q ON q.sku_id = w.sku_id AND q.n = w.n + 1
)
SELECT sku_id, sum(qty_on_hand) AS dated_stock, sum(qty_on_hand - used) AS waste_qty,
       sum((qty_on_hand - used) * ifnull(unit_cost, 0)) AS waste_value
FROM queue JOIN walk USING (sku_id, n) GROUP BY ALL HAVING waste_qty > 0.000001
"""


def stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-hand quantity and value by age band, measured from the receipt date."""
    return expiry.stock_aging(
        _load_lots_on_hand(spark, data_dir), read_panel(spark, data_dir)
    )


STOCK_AGING_SQL = f"""
SELECT CASE WHEN age >= 365 THEN '365+' WHEN age >= 180 THEN '180-365' WHEN age >= 90 THEN '90-180'
            WHEN age >= 30 THEN '30-90' ELSE '<30' END AS age_band,
       count(*) AS lot_count, sum(qty) AS qty_on_hand, sum(qty * unit_cost) AS stock_value
FROM (SELECT last_week + 6 - received_on AS age, qty_on_hand AS qty, unit_cost FROM {LOTS_ON_HAND})
GROUP BY ALL
UNION ALL
SELECT 'untraced', 0, sum(qty), sum(qty * unit_cost)
FROM (
    SELECT p.unit_cost, ending_stock - ifnull(sum(r.qty_received), 0) AS qty
    FROM inventory_weekly p
    LEFT JOIN {RECEIPTS} r ON r.sku_id = p.sku_id AND received_on <= week_start_date + 6
    WHERE week_start_date = {LATEST_WEEK} GROUP BY p.sku_id, p.unit_cost, ending_stock
) WHERE qty > 0.000001 HAVING count(*) > 0
"""
