"""DuckDB SQL fragments shared across query definitions."""


def iso_date_sql(text_expr: str) -> str:
    """Build SQL that parses ``text_expr`` strictly as yyyy-MM-dd, returning null if invalid."""
    return f"""CASE WHEN regexp_full_match({text_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    AND {text_expr} NOT LIKE '0000%' THEN try_cast({text_expr} AS DATE) END"""


def whole_weeks_sql(days_expr: str, max_weeks: int) -> str:
    """Build SQL converting days to weeks, rounded half to even and clamped to [1, max_weeks]."""
    return f"""CASE WHEN {days_expr} IS NOT NULL
                    THEN least(greatest(round_even({days_expr} / 7, 0), 1), {max_weeks})::INT END"""


def expiry_bucket_sql(days_expr: str) -> str:
    """Build SQL that maps ``days_expr`` to its 30-day expiry bucket label."""
    return f"""['Expired', '0-30 hari', '31-60 hari', '61-90 hari', '90+ hari']
               [1 + least(greatest(ceil(({days_expr}) / 30), 0), 4)::INT]"""


def ranked_sql(relation: str, partition_by: str = "") -> str:
    """Build SQL adding rank, running total, cumulative share and ABC class by consumption value."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""(
    SELECT *,
           row_number() OVER so_far AS value_rank,
           sum(total_value_used) OVER so_far AS running_total,
           running_total / nullif(sum(total_value_used) OVER ({partition_clause}), 0) AS cum_pct_value,
           if(cum_pct_value <= 0.80, 'A', if(cum_pct_value <= 0.95, 'B', 'C')) AS abc_class
    FROM {relation}
    WINDOW so_far AS ({partition_clause} ORDER BY total_value_used DESC NULLS LAST, sku_id)
)"""


def skus_sql(panel: str) -> str:
    """Build SQL for per-SKU statistics, reorder metrics, stock status and the slow-mover flag."""
    latest_values = ", ".join(
        f"arg_max({col_name}, week_start_date) AS {col_name}"
        for col_name in "sku_name category warehouse_id supplier_id unit_cost min_order_qty".split()
    )
    return f"""(
    SELECT *,
           lead_time_avg_days / 7 AS lead_time_weeks,
           1.65 * ifnull(demand_std, 0) * sqrt(lead_time_weeks) AS safety_stock,
           avg_weekly_demand * lead_time_weeks + safety_stock AS reorder_point,
           if(unit_cost > 0, sqrt(2 * avg_weekly_demand * 52 * 150000 / (unit_cost * 0.20)), NULL)
               AS eoq,
           if(avg_stock_level <> 0, total_qty_used / avg_stock_level, NULL) AS turnover_ratio,
           if(avg_weekly_demand <> 0, current_stock / (avg_weekly_demand / 7), NULL)
               AS days_of_stock_remaining,
           if(reorder_point <> 0, current_stock / reorder_point, NULL) AS coverage_ratio,
           quantile_cont(avg_weekly_demand, 0.25) OVER () AS demand_threshold,
           (avg_weekly_demand <= demand_threshold AND current_stock > 2 * reorder_point) IS TRUE
               AS is_slow_mover,
           if(current_stock < reorder_point, 'Understock',
              if(current_stock > 2.5 * reorder_point, 'Overstock', 'Optimal')) AS stock_status
    FROM (
        SELECT sku_id, {latest_values},
               avg(qty_used) AS avg_weekly_demand, stddev(qty_used) AS demand_std,
               avg(lead_time_days) AS lead_time_avg_days,
               stddev(lead_time_days) AS lead_time_std_days,
               sum(qty_used) AS total_qty_used, sum(qty_used * p.unit_cost) AS total_value_used,
               count(*) FILTER (ending_stock = 0) AS weeks_stockout_count,
               count(*) AS weeks_recorded, avg(ending_stock) AS avg_stock_level,
               min(week_start_date) AS first_week, max(week_start_date) AS last_week,
               max(week_start_date) FILTER (qty_used > 0) AS last_used_week,
               bool_or(is_latest) AS is_active,
               max(ending_stock) FILTER (is_latest) AS current_stock
        FROM (SELECT *, week_start_date = max(week_start_date) OVER () AS is_latest FROM {panel}) p
        GROUP BY sku_id
    )
)"""


LATEST_WEEK = "(SELECT max(week_start_date) FROM inventory_weekly)"

STAGED = f"""(
    SELECT * REPLACE ({iso_date_sql("expiry_date")} AS expiry_date),
           ending_stock * unit_cost AS stock_value,
           (ending_stock IS NOT DISTINCT FROM 0)::INT AS is_stockout
    FROM inventory_weekly
)"""

SKUS = skus_sql("inventory_weekly")

RANKED_SKUS = ranked_sql(SKUS)

WEEKLY_TOTALS = """
    sum(qty_used) AS total_qty_used, sum(qty_received) AS total_qty_received,
    sum(ending_stock * unit_cost) AS total_stock_value,
    count(*) FILTER (ending_stock = 0) AS stockout_sku_count,
    count(DISTINCT sku_id) AS active_sku_count
"""

RECEIPTS = "(SELECT DISTINCT *, received_at::DATE AS received_on FROM goods_receipts)"

SCANS = """(
    SELECT DISTINCT *, date_trunc('week', moved_at)::DATE AS week_start_date FROM stock_movements
)"""

PLANNED_SKUS = f"""(
    SELECT *, {whole_weeks_sql("lead_time_avg_days", 6)} AS lead_weeks
    FROM sku_master LEFT JOIN supplier_terms USING (supplier_id)
)"""
