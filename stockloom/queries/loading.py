"""Ingestion and data quality queries for raw snapshot files."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import quality, raw_lines, staging
from stockloom.plans.gate import (
    validate_and_commit_lines,
    validate_and_commit_panel,
    delivery_report,
)
from stockloom.plans.ingest import load_lines
from stockloom.queries.shared_sql import STAGED, iso_date_sql
from stockloom.schemas import PANEL
from stockloom.sources.inputs import read_panel, read_table
from stockloom.sources.scratch import new_run_folder
from stockloom.sources.store import TableStore

_FIELD = '("(?:[^"]|"")*"|[^",]*),'

JUDGED_LINES = rf"""(
    SELECT *, CASE
        WHEN ifnull(trim(line_text, ' '), '') = '' OR line_text = '{",".join(PANEL.names)}'
            THEN 'skipped'
        WHEN NOT regexp_full_match(line_text || ',', '(?:{_FIELD}){{14}}') THEN 'bad_shape'
        WHEN f[2] IS NULL OR {iso_date_sql("f[1]")} IS NULL THEN 'bad_key'
        WHEN len([x FOR x IN f[7:12] IF NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')]) > 0
          OR len([x FOR x IN [f[6], f[13]] IF x IS NOT NULL AND
                  NOT (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)]) > 0
            THEN 'bad_number'
        ELSE 'good' END AS verdict
    FROM (
        SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
                   FOR x IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)] AS f
        FROM inventory_csv_lines
    )
)"""

GOOD_LINES = f"""(
    SELECT f[1]::DATE AS week_start_date, f[2] AS sku_id, f[3] AS sku_name, f[4] AS category,
           f[5] AS warehouse_id, f[6]::BIGINT AS supplier_id, f[7]::DOUBLE AS beginning_stock,
           f[8]::DOUBLE AS qty_received, f[9]::DOUBLE AS qty_used, f[10]::DOUBLE AS ending_stock,
           f[11]::DOUBLE AS unit_cost, f[12]::DOUBLE AS lead_time_days,
           f[13]::BIGINT AS min_order_qty, {iso_date_sql("f[14]")} AS expiry_date,
           line_id, file_name
    FROM {JUDGED_LINES}
    WHERE verdict = 'good'
)"""

LOADED_LINES = f"""(
    FROM {GOOD_LINES} QUALIFY line_id = max(line_id) OVER (PARTITION BY week_start_date, sku_id)
)"""


def read_inventory_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV lines into a typed panel table, quarantining lines that violate the schema."""
    store = TableStore(spark, new_run_folder(spark, "load"))
    return load_lines(read_table(spark, data_dir, "inventory_csv_lines"), store)


READ_INVENTORY_CSV_SQL = f"SELECT * EXCLUDE (file_name) FROM {LOADED_LINES}"


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, invalid, superseded and loaded lines per input file."""
    lines = read_table(spark, data_dir, "inventory_csv_lines")
    return raw_lines.load_audit(raw_lines.validate_lines(lines))


CSV_LOAD_AUDIT_SQL = f"""
SELECT j.file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'bad_key') AS bad_key,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'good' AND l.line_id IS NULL) AS superseded,
       count(l.line_id) AS loaded
FROM {JUDGED_LINES} j LEFT JOIN {LOADED_LINES} l ON l.line_id = j.line_id
GROUP BY ALL
"""


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly distinct, duplicate, conflicting and missing SKUs for the stored panel plus all
    valid lines, and the stored row count after the quality gate accepts or rejects the batch.
    """
    store = TableStore(spark, new_run_folder(spark, "gate"))
    validate_and_commit_panel(read_panel(spark, data_dir), store).enforce()
    validation_result = validate_and_commit_lines(
        read_table(spark, data_dir, "inventory_csv_lines"), store
    )
    return delivery_report(validation_result, store)


DELIVERY_GATE_SQL = f"""
WITH candidate AS (
    SELECT {", ".join(PANEL.names)} FROM {STAGED}
    UNION ALL SELECT {", ".join(PANEL.names)} FROM {GOOD_LINES}
), snapshots AS MATERIALIZED (
    SELECT week_start_date, sku_id, sum(copies)::BIGINT AS n, count(*) AS versions
    FROM (SELECT *, count(*) AS copies FROM candidate GROUP BY ALL) GROUP BY ALL
), weeks AS (
    SELECT week_start_date, sum(n)::BIGINT AS row_count, count(*) AS active_sku_count,
           count(*) FILTER (n > 1) AS repeated_skus,
           count(*) FILTER (versions > 1) AS conflicting_skus,
           lag(week_start_date) OVER (ORDER BY week_start_date) AS week_before
    FROM snapshots GROUP BY week_start_date
)
SELECT * EXCLUDE (week_before),
       (SELECT count(*) FROM (
            SELECT sku_id FROM snapshots WHERE week_start_date = w.week_before
            EXCEPT SELECT sku_id FROM snapshots WHERE week_start_date = w.week_start_date
       )) AS missing_skus,
       if((SELECT max(n) FROM snapshots) = 1, row_count,
          (SELECT count(*) FROM inventory_weekly WHERE week_start_date = w.week_start_date))
           AS stored_rows
FROM weeks w
"""


def validate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check snapshot values, balance and continuity, and write violations to ``panel_findings``."""
    store = TableStore(spark, new_run_folder(spark, "validation"))
    return store.replace(
        "panel_findings", quality.validate_panel(read_panel(spark, data_dir))
    )


_NULL_COUNT = " + ".join(
    f"({col_name} IS NULL)::INT"
    for col_name in PANEL.names
    if col_name != "expiry_date"
)

VALIDATE_PANEL_SQL = f"""
SELECT sku_id, week_start_date, 'missing_value' AS check_name, ({_NULL_COUNT})::DOUBLE AS amount
FROM inventory_weekly WHERE amount > 0
UNION ALL
SELECT sku_id, week_start_date, 'negative_stock', ending_stock
FROM inventory_weekly WHERE ending_stock < 0
UNION ALL
SELECT sku_id, week_start_date, 'unbalanced',
       ending_stock - (beginning_stock + qty_received - qty_used) AS amount
FROM inventory_weekly WHERE abs(amount) > 0.25
UNION ALL
SELECT b.sku_id, b.week_start_date, 'broken_carry', b.beginning_stock - a.ending_stock AS amount
FROM inventory_weekly a
JOIN inventory_weekly b ON b.sku_id = a.sku_id AND b.week_start_date = a.week_start_date + 7
WHERE abs(amount) > 0.25
UNION ALL
SELECT sku_id, week_start_date, 'gap',
       (week_start_date - lag(week_start_date) OVER (PARTITION BY sku_id ORDER BY week_start_date))
           / 7 - 1 AS amount
FROM inventory_weekly QUALIFY amount > 0
UNION ALL
SELECT sku_id, week_start_date, 'bad_expiry', NULL
FROM inventory_weekly WHERE expiry_date <> '' AND {iso_date_sql("expiry_date")} IS NULL
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten snapshots, ordered by week and SKU, to spot-check a new load."""
    return staging.preview(read_panel(spark, data_dir))


PREVIEW_SQL = "SELECT * FROM inventory_weekly ORDER BY week_start_date, sku_id LIMIT 10"
