"""Snapshot queries for inspecting one staging rule at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions import dates, stock
from stockloom.operators import raw_lines, staging
from stockloom.queries.loading import JUDGED_LINES
from stockloom.queries.shared_sql import (
    LATEST_WEEK,
    STAGED,
    expiry_bucket_sql,
    iso_date_sql,
)
from stockloom.schemas import PANEL_KEY
from stockloom.sources.inputs import read_panel_as_of_date, read_panel, read_table


def _load_staged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_inventory(read_panel(spark, data_dir))


def as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's latest week, which the analysis uses as its as-of date."""
    return staging.as_of_row(spark, read_panel_as_of_date(spark, data_dir))


AS_OF_DATE_SQL = f"SELECT {LATEST_WEEK} AS last_date"


def parse_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid CSV lines by source file and parsed week."""
    validated_df = raw_lines.validate_lines(
        read_table(spark, data_dir, "inventory_csv_lines")
    )
    first_field = F.btrim(F.substring_index("line_text", ",", 1), F.lit('"'))
    return (
        validated_df.filter(F.col("verdict") == raw_lines.GOOD)
        .groupBy("file_name", dates.parse_week(first_field).alias("week_start_date"))
        .agg(F.count("*").alias("line_count"))
    )


PARSE_WEEK_SQL = f"""
SELECT file_name, f[1]::DATE AS week_start_date, count(*) AS line_count
FROM {JUDGED_LINES} WHERE verdict = 'good' GROUP BY ALL
"""


def parse_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct expiry string with its row count and parsed date (null if invalid)."""
    return (
        read_panel(spark, data_dir)
        .groupBy(F.col("expiry_date").alias("expiry_text"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("expiry_date", dates.parse_expiry(F.col("expiry_text")))
    )


PARSE_EXPIRY_SQL = f"""
SELECT *, {iso_date_sql("expiry_text")} AS expiry_date
FROM (SELECT expiry_date AS expiry_text, count(*) AS row_count FROM inventory_weekly GROUP BY ALL)
"""


def stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each snapshot's ending stock."""
    return _load_staged_panel(spark, data_dir).select(
        *PANEL_KEY, "ending_stock", "unit_cost", "stock_value"
    )


STOCK_VALUE_SQL = f"""
SELECT sku_id, week_start_date, ending_stock, unit_cost, stock_value FROM {STAGED}
"""


def stockout_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the snapshots that ended out of stock."""
    return _load_staged_panel(spark, data_dir).select(
        *PANEL_KEY, "ending_stock", "is_stockout"
    )


STOCKOUT_FLAG_SQL = (
    f"SELECT sku_id, week_start_date, ending_stock, is_stockout FROM {STAGED}"
)


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and ending stock of each SKU in the latest week."""
    return staging.latest_snapshot(read_panel(spark, data_dir)).select(
        "sku_id", "current_stock"
    )


CURRENT_STOCK_SQL = f"""
SELECT sku_id, ending_stock AS current_stock
FROM inventory_weekly WHERE week_start_date = {LATEST_WEEK}
"""


def perishable_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots with stock on hand and an expiry date, across all weeks."""
    return staging.perishable_on_hand(_load_staged_panel(spark, data_dir))


PERISHABLE_ON_HAND_SQL = (
    f"FROM {STAGED} WHERE ending_stock > 0 AND expiry_date IS NOT NULL"
)


def days_to_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days to expiry of perishable stock for each week it was on hand."""
    days = stock.days_to_expiry(F.col("expiry_date"), F.col("week_start_date"))
    perishable_df = perishable_on_hand(spark, data_dir)
    return perishable_df.select(*PANEL_KEY, "expiry_date", days.alias("days_to_expiry"))


DAYS_TO_EXPIRY_SQL = f"""
SELECT sku_id, week_start_date, expiry_date, expiry_date - week_start_date AS days_to_expiry
{PERISHABLE_ON_HAND_SQL}
"""


def expiry_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKUs by week and expiry bucket."""
    bucket = stock.expiry_bucket(F.col("days_to_expiry")).alias("expiry_bucket")
    grouped = days_to_expiry(spark, data_dir).groupBy("week_start_date", bucket)
    return grouped.agg(F.count("*").alias("sku_count"))


EXPIRY_BUCKET_SQL = f"""
SELECT week_start_date, {expiry_bucket_sql("days_to_expiry")} AS expiry_bucket,
       count(*) AS sku_count
FROM ({DAYS_TO_EXPIRY_SQL}) GROUP BY ALL
"""
