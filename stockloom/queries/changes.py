"""Apply late-arriving rows, corrections and deletes to stored tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.operators import changes
from stockloom.plans.close import close_week
from stockloom.plans.maintenance import (
    StoredMoments,
    StoredPanel,
    StoredSkuSummary,
    StoredWeeklyTrend,
)
from stockloom.plans.marts import Mart
from stockloom.plans.releases import ReleaseStore
from stockloom.queries.loading import LOADED_LINES
from stockloom.queries.marts import MART_SQL
from stockloom.queries.shared_sql import (
    RANKED_SKUS,
    WEEKLY_TOTALS,
    iso_date_sql,
    ranked_sql,
    skus_sql,
)
from stockloom.schemas import DOUBLE, PANEL, SKU_AGGREGATES
from stockloom.sources.inputs import read_panel, read_table
from stockloom.sources.scratch import materialize, new_run_folder

UPDATED_PANEL = f"""(
    SELECT {", ".join(PANEL.names)}, update_id
    FROM (FROM inventory_weekly UNION ALL BY NAME FROM snapshot_updates)
    QUALIFY is_delete IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY sku_id, week_start_date ORDER BY changed_at DESC NULLS LAST, update_id DESC)
)"""


def _read_panel_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_panel(spark, data_dir), read_table(spark, data_dir, "snapshot_updates")


def merge_snapshot_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the stored panel and return the result."""
    panel, updates = _read_panel_and_updates(spark, data_dir)
    table = StoredPanel(spark, new_run_folder(spark, "merge"))
    table.create(panel)
    table.merge(updates)
    return table.read()


MERGE_SNAPSHOT_UPDATES_SQL = f"SELECT * FROM {UPDATED_PANEL}"


def refresh_sku_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored summary and return each SKU's stock, reorder point, ABC class and status
    before and after the updates."""
    panel, updates = _read_panel_and_updates(spark, data_dir)
    table = StoredSkuSummary(spark, new_run_folder(spark, "refresh"))
    table.create(panel)
    return table.refresh(changes.apply_updates(panel, updates), updates)


REFRESH_SKU_SUMMARY_SQL = f"""
SELECT sku_id,
       o.current_stock AS old_current_stock, n.current_stock AS new_current_stock,
       o.reorder_point AS old_reorder_point, n.reorder_point AS new_reorder_point,
       o.abc_class AS old_abc_class, n.abc_class AS new_abc_class,
       o.stock_status AS old_stock_status, n.stock_status AS new_stock_status
FROM {RANKED_SKUS} o FULL JOIN {ranked_sql(skus_sql(UPDATED_PANEL))} n USING (sku_id)
"""


def merged_sku_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's attributes and statistics after the updates, computed from incrementally
    maintained quarterly moments."""
    panel, updates = _read_panel_and_updates(spark, data_dir)
    table = StoredMoments(spark, new_run_folder(spark, "moments"))
    table.create(panel)
    table.follow(changes.apply_updates(panel, updates), updates)
    return table.aggregates().select(SKU_AGGREGATES.names)


MERGED_SKU_AGGREGATES_SQL = f"""
SELECT {", ".join(SKU_AGGREGATES.names)} FROM {skus_sql(UPDATED_PANEL)}
"""


def restate_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute totals for the weeks affected by updates, and return the full weekly trend."""
    panel, updates = _read_panel_and_updates(spark, data_dir)
    table = StoredWeeklyTrend(spark, new_run_folder(spark, "restate"))
    table.create(panel)
    table.restate(changes.apply_updates(panel, updates), updates)
    return table.read()


RESTATE_WEEKLY_TREND_SQL = f"""
SELECT week_start_date, {WEEKLY_TOTALS},
       week_start_date IN (SELECT week_start_date FROM snapshot_updates) AS restated
FROM {UPDATED_PANEL} GROUP BY week_start_date
"""


def sku_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each SKU's warehouse, supplier and unit cost."""
    return changes.sku_attribute_history(read_panel(spark, data_dir))


SKU_ATTRIBUTE_HISTORY_SQL = """
WITH filled AS (
    SELECT sku_id, week_start_date,
           last_value(warehouse_id IGNORE NULLS) OVER so_far AS warehouse_id,
           last_value(supplier_id IGNORE NULLS) OVER so_far AS supplier_id,
           last_value(unit_cost IGNORE NULLS) OVER so_far AS unit_cost,
           row_number() OVER so_far AS n
    FROM inventory_weekly WINDOW so_far AS (PARTITION BY sku_id ORDER BY week_start_date)
), runs AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY sku_id, warehouse_id, supplier_id, unit_cost ORDER BY n) AS run
    FROM filled
)
SELECT sku_id, min(week_start_date) AS valid_from,
       lead(min(week_start_date)) OVER (PARTITION BY sku_id ORDER BY min(n)) AS valid_to,
       warehouse_id, supplier_id, unit_cost, count(*) AS weeks_recorded
FROM runs GROUP BY sku_id, warehouse_id, supplier_id, unit_cost, run
"""


def weekly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published manifest after a failed weekly close and after a successful retry."""
    panel, updates = _read_panel_and_updates(spark, data_dir)
    csv_lines = read_table(spark, data_dir, "inventory_csv_lines")
    out_dir = new_run_folder(spark, "close")
    table = StoredPanel(spark, out_dir)
    releases = ReleaseStore(spark, out_dir, gzip=True)
    table.create(panel)
    releases.publish(panel)

    def capture_manifest(label: str) -> DataFrame:
        manifest = releases.current().dated_manifest()
        columns = ("export_name", "latest_week", "row_count", "control_total")
        return materialize(manifest.select(F.lit(label).alias("moment"), *columns))

    def inject_failure(mart: Mart) -> None:
        raise InterruptedError(f"Stopped after {mart.export}")

    with suppress(InterruptedError):
        close_week(
            table, updates, csv_lines, out_dir, on_export=inject_failure, gzip=True
        )
    after_failure = capture_manifest("after_failure")
    close_week(table, updates, csv_lines, out_dir, gzip=True)
    return after_failure.union(capture_manifest("after_close"))


WEEKLY_CLOSE_SQL = f"""
WITH delivered AS (SELECT * REPLACE (expiry_date::VARCHAR AS expiry_date) FROM {LOADED_LINES}),
closed AS (
    FROM {UPDATED_PANEL} ANTI JOIN delivered USING (sku_id, week_start_date)
    UNION ALL BY NAME FROM delivered
), snapshots AS MATERIALIZED (
    SELECT *, ending_stock * unit_cost AS value,
           max(week_start_date) OVER (PARTITION BY moment) AS latest_week
    FROM (SELECT 'after_failure' AS moment, * FROM inventory_weekly
          UNION ALL BY NAME SELECT 'after_close' AS moment, * FROM closed)
), exported(moment, latest_week, export_name, control) AS (
    SELECT moment, latest_week, 'fct_inventory_weekly', value FROM snapshots
    UNION ALL
    SELECT moment, latest_week, 'dim_sku_summary', sum(qty_used * unit_cost)
    FROM snapshots GROUP BY moment, latest_week, sku_id
    UNION ALL
    SELECT moment, latest_week, 'dim_supplier_performance', avg(lead_time_days)
    FROM snapshots GROUP BY moment, latest_week, supplier_id
    UNION ALL
    SELECT moment, latest_week, 'fct_expiry_risk', value FROM snapshots
    WHERE week_start_date = latest_week AND ending_stock > 0
      AND {iso_date_sql("expiry_date")} IS NOT NULL
    UNION ALL
    SELECT moment, latest_week, 'fct_weekly_trend_national', sum(value)
    FROM snapshots GROUP BY moment, latest_week, week_start_date
)
SELECT moment, export_name, latest_week, count(*) AS row_count,
       ifnull(sum(control), 0) AS control_total
FROM exported GROUP BY ALL
"""


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes in each export between the releases before and after the updates."""
    panel, updates = _read_panel_and_updates(spark, data_dir)
    releases = ReleaseStore(spark, new_run_folder(spark, "releases"), gzip=True)
    baseline = releases.publish(panel)
    return releases.publish(changes.apply_updates(panel, updates)).changes_since(
        baseline
    )


def _mart_changes_sql(mart: Mart) -> str:
    def build_diff_predicate(name: str) -> str:
        if mart.schema[name].dataType != DOUBLE:
            return f"o.{name} IS DISTINCT FROM n.{name}"
        exceeds_tol = f"abs(o.{name} - n.{name}) > 1e-9 * greatest(abs(o.{name}), abs(n.{name}), 1)"
        return f"coalesce({exceeds_tol}, o.{name} IS DISTINCT FROM n.{name})"

    value_cols = [name for name in mart.schema.names if name not in mart.key]
    diff_exprs = ", ".join(
        f"if({build_diff_predicate(name)}, '{name}', '')" for name in value_cols
    )
    return f"""
SELECT '{mart.export}' AS export_name, change, column_name, count(*) AS row_count
FROM (
    SELECT if(was IS NULL, 'added', if(now IS NULL, 'removed', 'changed')) AS change,
           unnest(if(change = 'changed', [{diff_exprs}], [NULL])) AS column_name
    FROM (SELECT *, true AS was FROM ({MART_SQL[mart]})) o
    FULL JOIN (
        WITH inventory_weekly AS (FROM updated) SELECT *, true AS now FROM ({MART_SQL[mart]})
    ) n ON {" AND ".join(f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in mart.key)}
)
WHERE column_name IS DISTINCT FROM '' GROUP BY ALL
"""


RELEASE_CHANGES_SQL = f"""
WITH updated AS MATERIALIZED {UPDATED_PANEL} {"UNION ALL".join(map(_mart_changes_sql, MART_SQL))}
"""
