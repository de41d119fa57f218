"""Backtests of reorder policies against historical demand."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import backtest, ledger
from stockloom.queries import planning
from stockloom.queries.shared_sql import PLANNED_SKUS, SKUS, whole_weeks_sql
from stockloom.sources.inputs import read_panel


def _simulation_sql(factors: str) -> str:
    """Build simulation SQL with one row per SKU, safety factor and week.

    The ``due`` array tracks the quantities scheduled to arrive in the following weeks.
    """
    return f"""(
    WITH RECURSIVE levels AS MATERIALIZED (
        SELECT sku_id, first_week, last_week, m.lead_time_avg_days AS agreed_days,
               ifnull(m.min_order_qty, 0) AS moq, unnest({factors}::DOUBLE[]) AS factor,
               base_demand * lead_weeks * factor AS trigger_level
        FROM {PLANNED_SKUS} m JOIN {SKUS} USING (sku_id)
        WHERE base_demand * lead_weeks IS NOT NULL
    ), walk AS (
        SELECT sku_id, factor, first_week - 7 AS week_start_date, 0::DOUBLE AS demand,
               0::DOUBLE AS beginning_stock, 0::DOUBLE AS qty_received, 0::DOUBLE AS qty_used,
               trigger_level * 1.3 AS ending_stock, NULL::DOUBLE AS order_qty,
               0 AS transit, [0]::DOUBLE[] AS due
        FROM levels
        UNION ALL
        SELECT * EXCLUDE (pending),
               [ifnull(pending[i + 1], 0) + if(i = transit, placed, 0) FOR i IN range(1, 9)]
        FROM (
            SELECT w.sku_id, w.factor, w.week_start_date + 7, ifnull(p.qty_used, 0) AS wanted,
                   w.ending_stock, due[1], least(wanted, w.ending_stock + due[1]) AS taken,
                   w.ending_stock + due[1] - taken AS remaining,
                   if(trigger_level - remaining > 0.000001,
                      greatest(moq, trigger_level * 1.8 - remaining), 0) AS placed,
                   {whole_weeks_sql("ifnull(p.lead_time_days, agreed_days)", 8)} AS transit,
                   due AS pending
            FROM walk w JOIN levels l ON l.sku_id = w.sku_id AND l.factor = w.factor
            LEFT JOIN inventory_weekly p
              ON p.sku_id = w.sku_id AND p.week_start_date = w.week_start_date + 7
            WHERE w.week_start_date < last_week
        )
    )
    SELECT * EXCLUDE (transit, due) FROM walk WHERE order_qty IS NOT NULL
)"""


def backtest_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate weekly stock levels under the min-max reorder rule."""
    levels = ledger.policy_levels(planning.attach_supplier_terms(spark, data_dir))
    return backtest.backtest_policy(read_panel(spark, data_dir), levels)


BACKTEST_POLICY_SQL = f"SELECT * EXCLUDE (factor) FROM {_simulation_sql('[1.5]')}"


def tune_safety_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each SKU's smallest safety factor that reaches a 95% fill rate on historical demand."""
    planned_skus = planning.attach_supplier_terms(spark, data_dir)
    return backtest.tune_safety_factor(read_panel(spark, data_dir), planned_skus)


TUNE_SAFETY_FACTOR_SQL = f"""
SELECT sku_id, factor AS safety_factor, fill_rate >= 0.95 AS target_met, fill_rate, avg_stock,
       order_count
FROM (
    SELECT sku_id, factor, sum(qty_used) / sum(demand) AS fill_rate, avg(ending_stock) AS avg_stock,
           count(*) FILTER (order_qty > 0) AS order_count
    FROM {_simulation_sql("[0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4]")} GROUP BY ALL HAVING sum(demand) > 0
)
WHERE target_met OR factor = 4
QUALIFY factor = min(factor) OVER (PARTITION BY sku_id)
"""


def backtest_eoq_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the fill rate and cost of the recommended reorder points and order quantities."""
    return backtest.backtest_eoq_policy(read_panel(spark, data_dir))


BACKTEST_EOQ_POLICY_SQL = f"""
WITH RECURSIVE levels AS MATERIALIZED (
    SELECT *, 7 * {whole_weeks_sql("lead_time_avg_days", 8)} AS transit_days
    FROM {SKUS} WHERE avg_weekly_demand > 0 AND lead_time_weeks > 0 AND unit_cost > 0
), walk(sku_id, w, met, stock, placed, due) AS (
    SELECT sku_id, first_week - 7, NULL::DOUBLE, reorder_point + eoq, false, []::DATE[] FROM levels
    UNION ALL
    SELECT sku_id, today, least(wanted, shelf) AS taken, shelf - taken AS remaining,
           remaining + len(pending) * eoq < reorder_point AS low,
           if(low, list_append(pending, today + transit_days), pending)
    FROM (
        SELECT l.*, w + 7 AS today, ifnull(p.qty_used, 0) AS wanted,
               stock + list_contains(due, w + 7)::INT * eoq AS shelf,
               [d FOR d IN due IF d > w + 7] AS pending
        FROM walk JOIN levels l USING (sku_id)
        LEFT JOIN inventory_weekly p ON p.sku_id = l.sku_id AND p.week_start_date = w + 7
        WHERE w < last_week
    )
)
SELECT sku_id, reorder_point, eoq, count(*) AS week_count, count(*) FILTER (placed) AS order_count,
       sum(met) / total_qty_used AS fill_rate, avg(stock) AS avg_stock,
       150000 * order_count * 52 / week_count + 0.20 * unit_cost * avg_stock AS annual_cost
FROM walk JOIN levels USING (sku_id) WHERE met IS NOT NULL
GROUP BY sku_id, reorder_point, eoq, total_qty_used, unit_cost
"""
