"""Convert weekly snapshots to the staging schema and filter them by week."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.dates import parse_expiry, parse_week
from stockloom.functions.stock import stock_value, stockout_flag
from stockloom.schemas import DATE, STAGED_PANEL

AsOf = Column | datetime.date | None


def stage_inventory(panel: DataFrame) -> DataFrame:
    """Parse date columns and add stock value and a stockout flag. No row is dropped or merged."""
    parsers = {"week_start_date": parse_week, "expiry_date": parse_expiry}
    date_cols = {
        name: parse(F.col(name))
        for name, parse in parsers.items()
        if panel.schema[name].dataType != DATE
    }
    return with_stock_measures(panel.withColumns(date_cols)).selectExpr(
        *STAGED_PANEL.names
    )


def with_stock_measures(panel: DataFrame) -> DataFrame:
    """Add ``stock_value`` and ``is_stockout``, both as of the end of the week."""
    stock = F.col("ending_stock")
    return panel.withColumns(
        {
            "stock_value": stock_value(stock, F.col("unit_cost")),
            "is_stockout": stockout_flag(stock),
        }
    )


def as_of_date(panel: DataFrame) -> DataFrame:
    """Return one row with the panel's latest week, used as the as-of date of the analysis."""
    return panel.agg(F.max("week_start_date").alias("last_date"))


def as_of_row(spark: SparkSession, week: datetime.date | None) -> DataFrame:
    """Build the single-row result of ``as_of_date`` from a known latest week."""
    return spark.range(0, 1, numPartitions=1).select(
        F.lit(week).cast("date").alias("last_date")
    )


def latest_week(panel: DataFrame, as_of: AsOf = None) -> Column:
    """Return ``as_of`` as a column if given, else a scalar subquery for the panel's latest week."""
    return as_of_date(panel).scalar() if as_of is None else F.lit(as_of)


def latest_snapshot(panel: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return the rows of the as-of week, with ``ending_stock`` renamed to ``current_stock``.

    SKUs with no row in that week are excluded; earlier rows are not forward-filled.
    """
    is_as_of_week = F.col("week_start_date") == latest_week(panel, as_of)
    return panel.filter(is_as_of_week).withColumnRenamed(
        "ending_stock", "current_stock"
    )


def compare_snapshots(
    staged: DataFrame, lookback_days: int = 364, as_of: AsOf = None
) -> DataFrame:
    """Return stock per SKU for the latest week and an earlier one, by default a year before."""
    week = F.col("week_start_date")
    as_of_week = latest_week(staged, as_of)
    return staged.filter(
        (week == as_of_week) | (week == F.date_sub(as_of_week, lookback_days))
    ).select(
        week.alias("as_of_date"),
        "sku_id",
        "warehouse_id",
        F.col("ending_stock").alias("current_stock"),
        "stock_value",
        (week == as_of_week).alias("is_latest"),
    )


def perishable_on_hand(staged: DataFrame) -> DataFrame:
    """Return snapshots with stock on hand and an expiry date, regardless of category."""
    return staged.filter(F.col("expiry_date").isNotNull() & (F.col("ending_stock") > 0))


def preview(panel: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` snapshots ordered by week and SKU."""
    week = F.col("week_start_date")
    # Find the cutoff from the date column alone to avoid reading full rows for later weeks.
    cutoff_week = latest_week(panel.select(week).orderBy(week).limit(n))
    return panel.filter(week <= cutoff_week).orderBy(week, "sku_id").limit(n)
