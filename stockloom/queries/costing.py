"""Costing queries for consumption, purchases and inventory valuation."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import costing
from stockloom.queries.shared_sql import RECEIPTS
from stockloom.sources.inputs import read_panel, read_table


def lot_consumption_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate usage to source lots in FIFO order, for recall tracing and actual costing."""
    receipts = read_table(spark, data_dir, "goods_receipts")
    return costing.lot_consumption_trace(read_panel(spark, data_dir), receipts)


LOT_CONSUMPTION_TRACE_SQL = f"""
WITH RECURSIVE supplies AS MATERIALIZED (
    SELECT *,
           sum(qty) OVER (PARTITION BY sku_id ORDER BY received_at NULLS FIRST, receipt_id) AS upto
    FROM (
        SELECT sku_id, 'opening' AS source, DATE '0001-01-01' AS received_on,
               greatest(first(beginning_stock ORDER BY week_start_date), 0) AS qty
        FROM inventory_weekly GROUP BY sku_id
        UNION ALL BY NAME
        SELECT *, 'lot' AS source, qty_received AS qty FROM {RECEIPTS} WHERE qty_received > 0
    )
), weeks AS MATERIALIZED (
    SELECT p.sku_id, week_start_date, qty_used, max(upto) AS supplied,
           row_number() OVER (PARTITION BY p.sku_id ORDER BY week_start_date) AS n
    FROM inventory_weekly p JOIN supplies s
      ON s.sku_id = p.sku_id AND received_on <= week_start_date + 6
    WHERE qty_used > 0 GROUP BY p.sku_id, week_start_date, qty_used
), walk(sku_id, n, drawn_before, drawn) AS (
    SELECT DISTINCT sku_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM weeks
    UNION ALL
    SELECT k.sku_id, k.n, drawn, least(drawn + qty_used, supplied)
    FROM walk w JOIN weeks k ON k.sku_id = w.sku_id AND k.n = w.n + 1
)
FROM (
    SELECT sku_id, week_start_date, source, receipt_id,
           least(drawn, upto) - greatest(drawn_before, upto - qty) AS qty_issued,
           qty_issued * unit_cost AS issued_value,
           if(source = 'lot', (expiry_date <= week_start_date) IS TRUE, NULL) AS past_expiry
    FROM weeks JOIN walk USING (sku_id, n) JOIN supplies USING (sku_id)
    UNION ALL
    SELECT sku_id, week_start_date, 'untraced', NULL, drawn_before + qty_used - drawn, NULL, NULL
    FROM weeks JOIN walk USING (sku_id, n)
) WHERE qty_issued > 0.000001
"""


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase price variance against standard cost, by supplier and quarter."""
    return costing.purchase_price_variance(
        read_table(spark, data_dir, "goods_receipts"),
        read_table(spark, data_dir, "purchase_orders"),
        read_panel(spark, data_dir),
    )


PURCHASE_PRICE_VARIANCE_SQL = f"""
SELECT supplier_id, quarter_start, count(*) AS receipt_count,
       count(*) - count(excess) AS unpriced_count,
       ifnull(sum(qty * price) FILTER (excess IS NOT NULL), 0) AS paid_value,
       ifnull(sum(qty * standard) FILTER (excess IS NOT NULL), 0) AS standard_value,
       ifnull(sum(excess), 0) AS price_variance,
       ifnull(sum(excess) FILTER (excess > 0), 0) AS overpaid_value,
       price_variance / nullif(standard_value, 0) AS variance_rate
FROM (
    SELECT o.supplier_id, date_trunc('quarter', received_on)::DATE AS quarter_start,
           r.qty_received AS qty, r.unit_cost AS price, p.unit_cost AS standard,
           qty * (price - standard) AS excess
    FROM {RECEIPTS} r
    ASOF LEFT JOIN (FROM inventory_weekly WHERE unit_cost IS NOT NULL) p
      ON p.sku_id = r.sku_id AND p.week_start_date <= r.received_on
    LEFT JOIN purchase_orders o ON o.order_id = r.order_id
    WHERE r.qty_received > 0
) GROUP BY supplier_id, quarter_start
"""


def stock_value_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll inventory value forward from opening to closing balance, by warehouse and month."""
    return costing.stock_value_rollforward(read_panel(spark, data_dir))


STOCK_VALUE_ROLLFORWARD_SQL = """
WITH filled AS (
    SELECT sku_id, row_number() OVER so_far AS n,
           date_trunc('month', week_start_date)::DATE AS month_start,
           ifnull(qty_received, 0) AS received, ifnull(qty_used, 0) AS used,
           last_value(warehouse_id IGNORE NULLS) OVER so_far AS warehouse_id,
           ifnull(last_value(unit_cost IGNORE NULLS) OVER so_far, 0) AS cost,
           ifnull(last_value(ending_stock IGNORE NULLS) OVER so_far, 0) AS stock
    FROM inventory_weekly WINDOW so_far AS (PARTITION BY sku_id ORDER BY week_start_date)
), steps AS (
    SELECT a.*, b.warehouse_id AS old_warehouse, b.cost AS old_cost, b.stock AS old_stock,
           if(a.warehouse_id IS DISTINCT FROM b.warehouse_id, b.stock * b.cost, NULL) AS moved
    FROM filled a LEFT JOIN filled b ON b.sku_id = a.sku_id AND b.n = a.n - 1
), months AS (
    SELECT warehouse_id, month_start,
           ifnull(sum((stock - received + used) * cost) FILTER (n = 1), 0) AS initial_value,
           ifnull(sum(received * cost), 0) AS received_value,
           ifnull(sum(used * cost), 0) AS used_value,
           ifnull(sum(old_stock * (cost - old_cost)), 0) AS revaluation,
           ifnull(sum(moved), 0) AS transfer_value,
           ifnull(sum((stock - old_stock - received + used) * cost), 0) AS adjustment_value
    FROM (
        FROM steps UNION ALL BY NAME
        SELECT old_warehouse AS warehouse_id, month_start, -moved AS moved
        FROM steps WHERE moved IS NOT NULL
    ) GROUP BY ALL
), closed AS (
    SELECT *, sum(initial_value + received_value - used_value + revaluation + transfer_value
                  + adjustment_value) OVER (PARTITION BY warehouse_id ORDER BY month_start)
                  AS closing_value
    FROM months
)
SELECT warehouse_id, month_start,
       lag(closing_value, 1, 0) OVER (PARTITION BY warehouse_id ORDER BY month_start)
           AS opening_value,
       * EXCLUDE (warehouse_id, month_start)
FROM closed
"""
