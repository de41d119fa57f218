"""Aggregate the scanner log by day and week, and reconcile it with the snapshots."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.dates import week_start
from stockloom.functions.stock import coalesce_zero
from stockloom.operators.repeats import deduplicate_by_id
from stockloom.schemas import PANEL_KEY

LATE_UPLOAD_HOURS = 24


def _movement_week() -> Column:
    return week_start(F.col("moved_at")).alias("week_start_date")


def _totals() -> list[Column]:
    return [
        F.count("*").alias("movement_count"),
        F.sum(coalesce_zero("qty_received")).alias("qty_received"),
        F.sum(coalesce_zero("qty_used")).alias("qty_used"),
    ]


def weekly_movements(movements: DataFrame) -> DataFrame:
    """Count deduplicated scans and sum receipts and usage per SKU and week, net of returns."""
    valid_movements = movements.filter(F.col("sku_id").isNotNull())
    scans = deduplicate_by_id(
        valid_movements,
        "movement_id",
        "sku_id",
        _movement_week(),
        "qty_received",
        "qty_used",
    )
    return scans.groupBy(*PANEL_KEY).agg(*_totals())


def daily_movements(scans: DataFrame) -> DataFrame:
    """Compute totals and late upload counts per warehouse and day.

    ``scans`` must already be deduplicated. Supports both batch and streaming DataFrames.
    """
    delay = F.col("recorded_at") - F.col("moved_at")
    is_late = delay > F.make_dt_interval(hours=F.lit(LATE_UPLOAD_HOURS))
    return scans.groupBy(
        "warehouse_id", F.col("moved_at").cast("date").alias("movement_date")
    ).agg(*_totals(), F.count_if(is_late).alias("late_count"))


def weekly_panel(
    movements: DataFrame,
    skus: DataFrame,
    span: tuple[datetime.date, datetime.date] | None = None,
) -> DataFrame:
    """Return ``weekly_movements`` for every SKU and week, zero-filling weeks with no movements.

    ``span`` is the inclusive date range to cover and defaults to the date range of the log.
    """

    def generate_week_starts(start: Column, end: Column) -> Column:
        return F.sequence(week_start(start), week_start(end), F.expr("INTERVAL 7 DAYS"))

    if span:
        calendar = generate_week_starts(*map(F.lit, span))
    else:
        calendar = movements.agg(
            generate_week_starts(F.min("moved_at"), F.max("moved_at"))
        ).scalar()
    sku_weeks = skus.select("sku_id", calendar.alias("weeks")).select(
        "sku_id", F.explode("weeks").alias("week_start_date")
    )
    return sku_weeks.join(weekly_movements(movements), list(PANEL_KEY), "left").fillna(
        0
    )


def movement_reconciliation(
    movements: DataFrame, panel: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Return the SKU-weeks where log and snapshot quantities differ, for weeks present in both."""
    logged_weeks = movements.filter(F.col("sku_id").isNotNull()).select(
        _movement_week()
    )
    snapshots = _filter_to_shared_weeks(panel, logged_weeks).select(
        *PANEL_KEY,
        F.col("qty_received").alias("panel_received"),
        F.col("qty_used").alias("panel_used"),
        F.lit(True).alias("has_snapshot"),
    )
    log_totals = _filter_to_shared_weeks(
        weekly_movements(movements), panel
    ).withColumnsRenamed({"qty_received": "log_received", "qty_used": "log_used"})
    finding = (
        F.when(F.col("has_snapshot").isNull(), "no_snapshot")
        .when(F.col("movement_count").isNull(), "no_movements")
        .otherwise("differs")
    )
    quantity_cols = ["panel_received", "log_received", "panel_used", "log_used"]
    return (
        snapshots.join(log_totals, list(PANEL_KEY), "full")
        .select(*PANEL_KEY, *quantity_cols, finding.alias("finding"))
        .fillna(0)
        .filter(
            (F.abs(F.col("panel_received") - F.col("log_received")) > tolerance)
            | (F.abs(F.col("panel_used") - F.col("log_used")) > tolerance)
        )
    )


def _filter_to_shared_weeks(df: DataFrame, other: DataFrame) -> DataFrame:
    # Safe to broadcast: there are at most 53 distinct weeks per year.
    weeks = F.broadcast(other.select("week_start_date").distinct())
    return df.join(weeks, "week_start_date", "left_semi")
