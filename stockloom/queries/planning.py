"""Stock movement, production planning and reorder policy queries."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import ledger, movements, purchasing, suppliers
from stockloom.queries.shared_sql import (
    LATEST_WEEK,
    PLANNED_SKUS,
    SCANS,
    SKUS,
    whole_weeks_sql,
)
from stockloom.sources.inputs import read_panel, read_table


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scanner log into a gap-filled table of weekly receipts and usage per SKU."""
    return movements.weekly_panel(
        read_table(spark, data_dir, "stock_movements"),
        read_table(spark, data_dir, "sku_master"),
    )


WEEKLY_PANEL_SQL = f"""
WITH scans AS {SCANS},
grid AS (
    SELECT sku_id, unnest((
        SELECT generate_series(min(week_start_date), max(week_start_date), INTERVAL 7 DAYS)
        FROM scans))::DATE AS week_start_date
    FROM sku_master
)
SELECT sku_id, week_start_date, count(movement_id) AS movement_count,
       ifnull(sum(qty_received), 0) AS qty_received, ifnull(sum(qty_used), 0) AS qty_used
FROM grid LEFT JOIN scans USING (sku_id, week_start_date) GROUP BY ALL
"""


def movement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the scanner log with the weekly snapshots and return mismatched SKU-weeks."""
    stock_movements = read_table(spark, data_dir, "stock_movements")
    return movements.movement_reconciliation(
        stock_movements, read_panel(spark, data_dir)
    )


MOVEMENT_RECONCILIATION_SQL = f"""
WITH logged AS (
    SELECT sku_id, week_start_date, sum(qty_received) AS qty_received, sum(qty_used) AS qty_used
    FROM {SCANS} WHERE sku_id IS NOT NULL GROUP BY ALL
)
SELECT sku_id, week_start_date,
       ifnull(p.qty_received, 0) AS panel_received, ifnull(l.qty_received, 0) AS log_received,
       ifnull(p.qty_used, 0) AS panel_used, ifnull(l.qty_used, 0) AS log_used,
       if(p.sku_id IS NULL, 'no_snapshot', if(l.sku_id IS NULL, 'no_movements', 'differs'))
           AS finding
FROM inventory_weekly p FULL JOIN logged l USING (sku_id, week_start_date)
WHERE week_start_date IN (
          SELECT week_start_date FROM logged INTERSECT SELECT week_start_date FROM inventory_weekly)
  AND greatest(abs(panel_received - log_received), abs(panel_used - log_used)) > 0.05
"""


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each SKU's stock over the production plan; unmet demand is lost, not backordered."""
    flows = read_table(spark, data_dir, "planned_flows")
    return ledger.project_plan(flows, read_panel(spark, data_dir))


STOCK_LEDGER_SQL = f"""
WITH RECURSIVE flows AS MATERIALIZED (
    SELECT sku_id, week_start_date, ifnull(sum(qty_received), 0) AS qty_received,
           ifnull(sum(demand), 0) AS demand,
           row_number() OVER (PARTITION BY sku_id ORDER BY week_start_date) AS n
    FROM planned_flows WHERE week_start_date > {LATEST_WEEK} GROUP BY sku_id, week_start_date
), walk(sku_id, n, beginning_stock, qty_used, ending_stock) AS (
    SELECT sku_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, greatest(current_stock, 0)
    FROM flows LEFT JOIN {SKUS} USING (sku_id) WHERE n = 1
    UNION ALL
    SELECT f.sku_id, f.n, ending_stock, least(demand, ending_stock + qty_received) AS taken,
           ending_stock + qty_received - taken
    FROM walk w JOIN flows f ON f.sku_id = w.sku_id AND f.n = w.n + 1
)
SELECT sku_id, week_start_date, beginning_stock, qty_received, demand, qty_used, ending_stock,
       demand - qty_used AS unmet_demand
FROM flows JOIN walk USING (sku_id, n)
"""


def projected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize projected stockouts per SKU: first shortage week, unmet quantity and its value."""
    return ledger.projected_stockouts(
        stock_ledger(spark, data_dir), read_panel(spark, data_dir)
    )


PROJECTED_STOCKOUTS_SQL = f"""
SELECT sku_id, min(week_start_date) AS first_short_week, count(*) AS short_weeks,
       sum(unmet_demand) AS unmet_qty, unmet_qty * any_value(unit_cost) AS unmet_value
FROM ({STOCK_LEDGER_SQL}) LEFT JOIN {SKUS} USING (sku_id)
WHERE unmet_demand > 0.000001 GROUP BY sku_id
"""


def attach_supplier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each SKU master record with its supplier's agreed lead time and variability."""
    return suppliers.attach_supplier_terms(
        read_table(spark, data_dir, "sku_master"),
        read_table(spark, data_dir, "supplier_terms"),
    )


ATTACH_SUPPLIER_TERMS_SQL = f"SELECT * EXCLUDE (lead_weeks) FROM {PLANNED_SKUS}"


def policy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's reorder trigger, opening stock and order-up-to level."""
    return ledger.policy_levels(attach_supplier_terms(spark, data_dir)).select(
        "sku_id",
        "lead_weeks",
        "trigger_level",
        "opening_stock",
        "target_level",
        "min_order_qty",
    )


POLICY_LEVELS_SQL = f"""
SELECT sku_id, lead_weeks, base_demand * lead_weeks * 1.5 AS trigger_level,
       trigger_level * 1.3 AS opening_stock, trigger_level * 1.8 AS target_level, min_order_qty
FROM {PLANNED_SKUS}
"""


def order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest week's order quantity per SKU under the (s, S) reorder policy."""
    return ledger.orders_this_week(
        read_panel(spark, data_dir), policy_levels(spark, data_dir)
    )


ORDER_QUANTITY_SQL = f"""
SELECT sku_id, ending_stock AS current_stock, trigger_level, target_level,
       if(current_stock < trigger_level,
          greatest(ifnull(l.min_order_qty, 0), target_level - current_stock), 0) AS order_qty
FROM inventory_weekly LEFT JOIN ({POLICY_LEVELS_SQL}) l USING (sku_id)
WHERE week_start_date = {LATEST_WEEK}
"""


def schedule_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expected purchase order receipts by SKU and arrival week."""
    return purchasing.schedule_receipts(read_table(spark, data_dir, "purchase_orders"))


SCHEDULE_RECEIPTS_SQL = f"""
SELECT sku_id,
       date_trunc('week', order_date)::DATE + 7 * {whole_weeks_sql("lead_time_days", 8)}
           AS arrival_week,
       count(*) AS order_count, sum(order_qty) AS qty_expected
FROM purchase_orders WHERE order_qty + lead_time_days IS NOT NULL GROUP BY ALL
"""


def planned_order_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule purchase orders for the production plan and flag those past their release week."""
    flows = read_table(spark, data_dir, "planned_flows")
    levels = policy_levels(spark, data_dir)
    return ledger.planned_order_schedule(flows, read_panel(spark, data_dir), levels)


PLANNED_ORDER_SCHEDULE_SQL = f"""
WITH RECURSIVE flows AS MATERIALIZED (
    SELECT f.*, row_number() OVER (PARTITION BY sku_id ORDER BY due_week) AS n, lead_weeks,
           current_stock, unit_cost, ifnull(safety_stock, 0) AS safety,
           greatest(eoq, l.min_order_qty, 0) AS lot_size
    FROM (
        SELECT sku_id, week_start_date AS due_week,
               ifnull(sum(qty_received), 0) - ifnull(sum(demand), 0) AS change
        FROM planned_flows WHERE week_start_date > {LATEST_WEEK} GROUP BY ALL
    ) f LEFT JOIN {SKUS} USING (sku_id) LEFT JOIN {PLANNED_SKUS} l USING (sku_id)
), walk(sku_id, n, net_requirement, order_qty, projected_stock) AS (
    SELECT sku_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, greatest(current_stock, 0)
    FROM flows WHERE n = 1
    UNION ALL
    SELECT f.sku_id, f.n, safety - (projected_stock + change) AS lacking,
           if(lacking > 0.000001, greatest(lacking, lot_size), 0) AS ordered,
           projected_stock + change + ordered
    FROM walk w JOIN flows f ON f.sku_id = w.sku_id AND f.n = w.n + 1
)
SELECT sku_id, due_week, due_week - 7 * lead_weeks AS release_week, net_requirement, order_qty,
       projected_stock, order_qty * unit_cost AS order_value,
       (due_week - 7 * lead_weeks < {LATEST_WEEK}) IS TRUE AS is_late
FROM flows JOIN walk USING (sku_id, n) WHERE order_qty > 0
"""
