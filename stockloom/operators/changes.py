"""Apply upserts and deletes to the panel, and track SKU attribute history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.operators.lookups import excluding
from stockloom.operators.repeats import get_latest_per_key
from stockloom.schemas import BOOLEAN, LONG, PANEL, PANEL_KEY, TIMESTAMP, build_schema

# The update with the latest change time takes precedence, regardless of arrival order.
UPDATE_VERSION = ("changed_at", "update_id")

VERSIONED_PANEL = build_schema(
    PANEL, update_id=LONG, changed_at=TIMESTAMP, is_delete=BOOLEAN
)

TRACKED_ATTRIBUTES = ("warehouse_id", "supplier_id", "unit_cost")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each SKU and week, including deletes."""
    return get_latest_per_key(updates, PANEL_KEY, UPDATE_VERSION)


def apply_updates(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the panel. Each update upserts or deletes an entire snapshot row."""
    latest_updates = get_latest_updates(
        updates.select(*panel.columns, *UPDATE_VERSION, "is_delete")
    )
    unchanged_rows = excluding(panel, updates.select(*PANEL_KEY).distinct())
    return (
        latest_updates.filter(~F.col("is_delete"))
        .select(*panel.columns)
        .unionByName(unchanged_rows)
    )


def sku_attribute_history(
    panel: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build an SCD Type 2 table with one row per period of unchanged SKU attributes.

    Nulls are forward-filled. ``valid_to`` is exclusive, and null for the current period.
    """
    history_window = Window.partitionBy("sku_id").orderBy("week_start_date")
    cumulative_window = history_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_attributes = (
        F.last(name, ignorenulls=True).over(cumulative_window).alias(name)
        for name in attributes
    )
    weekly_states = panel.select(
        *PANEL_KEY,
        F.struct(*filled_attributes).alias("state"),
        F.row_number().over(history_window).alias("position"),
        F.count("*").over(full_window).alias("length"),
    )
    has_changed = ~F.col("state").eqNullSafe(F.lag("state").over(history_window))
    next_position = F.coalesce(
        F.lead("position").over(history_window), F.col("length") + 1
    )
    return (
        weekly_states.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            "sku_id",
            F.col("week_start_date").alias("valid_from"),
            F.lead("week_start_date").over(history_window).alias("valid_to"),
            "state.*",
            (next_position - F.col("position")).alias("weeks_recorded"),
        )
    )
