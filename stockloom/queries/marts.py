"""Data marts and the jobs that materialize, export and join them."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import expiry, sku, staging, suppliers, trends
from stockloom.plans import dashboard, marts, rebuild
from stockloom.plans.releases import ReleaseStore
from stockloom.queries.shared_sql import (
    LATEST_WEEK,
    RANKED_SKUS,
    STAGED,
    WEEKLY_TOTALS,
    expiry_bucket_sql,
)
from stockloom.schemas import SKU_SUMMARY_FINAL, STAGED_PANEL
from stockloom.sources import csv_files
from stockloom.sources.inputs import read_panel_as_of_date, read_panel
from stockloom.sources.scratch import new_run_folder
from stockloom.sources.store import WEEKLY_LAYOUT, TableStore


def _load_staged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_inventory(read_panel(spark, data_dir))


def _publish(mart: marts.Mart, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    return marts.MartFolder(spark, new_run_folder(spark, mart.table)).publish(
        mart, rows
    )


def sku_summary_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export the main SKU mart: statistics, reorder metrics and classifications."""
    return _publish(marts.SKUS, sku.sku_summary_final(read_panel(spark, data_dir)))


SKU_SUMMARY_FINAL_SQL = (
    f"SELECT {', '.join(SKU_SUMMARY_FINAL.names)} FROM {RANKED_SKUS}"
)


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export the SKU count and lead-time statistics per supplier."""
    return _publish(
        marts.SUPPLIERS, suppliers.supplier_performance(read_panel(spark, data_dir))
    )


SUPPLIER_PERFORMANCE_SQL = """
SELECT supplier_id, count(DISTINCT sku_id) AS sku_count, avg(lead_time_days) AS avg_lead_time_days,
       stddev(lead_time_days) AS lead_time_std_days, max(lead_time_days) AS max_lead_time_days
FROM inventory_weekly GROUP BY ALL
"""


def expiry_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export the latest week's perishable stock, days to expiry and potential loss."""
    as_of = read_panel_as_of_date(spark, data_dir)
    return _publish(
        marts.EXPIRY,
        expiry.expiry_risk(_load_staged_panel(spark, data_dir), as_of=as_of),
    )


EXPIRY_RISK_SQL = f"""
SELECT sku_id, sku_name, category, warehouse_id, ending_stock AS current_stock, expiry_date,
       expiry_date - week_start_date AS days_to_expiry, stock_value AS potential_loss_value,
       {expiry_bucket_sql("days_to_expiry")} AS expiry_bucket
FROM {STAGED}
WHERE week_start_date = {LATEST_WEEK} AND current_stock > 0 AND days_to_expiry IS NOT NULL
"""


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export company-wide usage, receipts, stock value and stockouts per week."""
    return _publish(
        marts.WEEKS, trends.weekly_trend(_load_staged_panel(spark, data_dir))
    )


WEEKLY_TREND_SQL = (
    f"SELECT week_start_date, {WEEKLY_TOTALS} FROM inventory_weekly GROUP BY ALL"
)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged panel to the ``stg_inventory`` table using the weekly layout."""
    store = TableStore(spark, new_run_folder(spark, "staging"))
    return store.replace(
        marts.FACTS.table, _load_staged_panel(spark, data_dir), WEEKLY_LAYOUT
    )


MATERIALIZE_TABLE_SQL = f"SELECT * FROM {STAGED}"


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged panel as CSV and read it back as a dashboard would."""
    run_dir = new_run_folder(spark, "export")
    path = csv_files.export_csv(
        _load_staged_panel(spark, data_dir), run_dir, marts.FACTS.export
    )
    return csv_files.read_csv(spark, path, STAGED_PANEL)


EXPORT_CSV_SQL = MATERIALIZE_TABLE_SQL


def rebuild_tables_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a build, then return row counts for the ten analysis tables."""
    panel = read_panel(spark, data_dir)
    run_dir = new_run_folder(spark, "rebuild")
    rebuild.build_tables(
        panel, TableStore(spark, run_dir), "initial", stop_after="sku_agg"
    )
    resumed_store = TableStore(spark, run_dir)
    rebuild.build_tables(panel, resumed_store, "initial")
    return rebuild.count_table_rows(resumed_store)


REBUILD_TABLES_AFTER_STOP_SQL = f"""
UNPIVOT (
    SELECT count(*) AS stg_inventory, 1 AS meta_last_date,
           count(*) FILTER (week_start_date = {LATEST_WEEK}) AS sku_current,
           count(DISTINCT sku_id) AS sku_agg,
           sku_agg AS sku_summary, sku_agg AS sku_abc, sku_agg AS sku_summary_final,
           (SELECT count(*) FROM ({SUPPLIER_PERFORMANCE_SQL})) AS supplier_performance,
           (SELECT count(*) FROM ({EXPIRY_RISK_SQL})) AS expiry_risk,
           count(DISTINCT week_start_date) AS weekly_trend_national
    FROM inventory_weekly
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly facts to the SKU, supplier and week dimensions using the five exports."""
    release_store = ReleaseStore(spark, new_run_folder(spark, "star"))
    return release_store.publish(read_panel(spark, data_dir)).star()


STAR_JOIN_SQL = f"""
SELECT f.week_start_date, f.sku_id, f.supplier_id, f.qty_used, f.stock_value,
       k.abc_class, k.stock_status, k.is_slow_mover, k.total_qty_used AS sku_total_qty_used,
       k.lead_time_std_days AS sku_lead_time_std_days, e.expiry_bucket,
       s.avg_lead_time_days AS supplier_avg_lead_time_days,
       s.lead_time_std_days AS supplier_lead_time_std_days, w.total_qty_used AS week_total_qty_used
FROM {STAGED} f
LEFT JOIN {RANKED_SKUS} k ON k.sku_id = f.sku_id
LEFT JOIN ({EXPIRY_RISK_SQL}) e ON e.sku_id = f.sku_id
LEFT JOIN ({SUPPLIER_PERFORMANCE_SQL}) s ON s.supplier_id = f.supplier_id
LEFT JOIN ({WEEKLY_TREND_SQL}) w ON w.week_start_date = f.week_start_date
"""


def dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a release as five plain CSV files for a dashboard and profile each file."""
    run_dir = new_run_folder(spark, "dashboard")
    release = ReleaseStore(spark, run_dir).publish(read_panel(spark, data_dir))
    export_dir = dashboard.export_dashboard_files(release, run_dir)
    return dashboard.profile_files(spark, export_dir, release.multiline)


MART_SQL = {
    marts.FACTS: MATERIALIZE_TABLE_SQL,
    marts.SKUS: SKU_SUMMARY_FINAL_SQL,
    marts.SUPPLIERS: SUPPLIER_PERFORMANCE_SQL,
    marts.EXPIRY: EXPIRY_RISK_SQL,
    marts.WEEKS: WEEKLY_TREND_SQL,
}


def _file_profile_sql(mart: marts.Mart) -> str:
    sort_keys = {
        marts.SUPPLIERS: "avg_lead_time_days, supplier_id",
        marts.WEEKS: "week_start_date",
    }
    key_expr = (
        f"{mart.schema.names[0]} ORDER BY {sort_keys[mart]}"
        if mart in sort_keys
        else "NULL"
    )
    return f"""
SELECT '{mart.file_name}' AS file_name, '{",".join(mart.schema.names)}' AS header_line,
       count(*) AS row_count, ifnull(sum({mart.control_column}), 0) AS control_total,
       first({key_expr})::VARCHAR AS first_key, last({key_expr})::VARCHAR AS last_key
FROM ({MART_SQL[mart]})
"""


DASHBOARD_FILES_SQL = "UNION ALL".join(map(_file_profile_sql, MART_SQL))
