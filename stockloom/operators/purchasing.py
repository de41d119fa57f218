"""Reconcile purchase orders with goods receipts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.dates import add_weeks, week_number, week_start
from stockloom.functions.reorder import transit_weeks
from stockloom.functions.stock import coalesce_zero
from stockloom.operators.repeats import deduplicate_by_id
from stockloom.policy import DAYS_PER_WEEK, DEFAULT_RULE, NEGLIGIBLE_QTY, ReorderRule

# After eight weeks an order is no longer expected to arrive.
DELIVERY_WINDOW_DAYS = 56


def receipt_day() -> Column:
    """Return the calendar date of a goods receipt."""
    return F.col("received_at").cast("date")


def order_deliveries(
    orders: DataFrame, receipts: DataFrame, within_days: int | None = None
) -> DataFrame:
    """Left join orders to their daily receipt totals, giving one row per order and delivery day.

    Adds ``delivery_days`` (days since the order), ``delivered_qty`` and ``delivered_lots``, which
    are null for orders with no deliveries. Receipts dated before their order are ignored. Receipts
    are pre-aggregated by day, so an order ID with millions of lots still joins as a few rows.
    """
    order_receipts = receipts.filter(F.col("order_id").isNotNull())
    daily_receipts = (
        deduplicate_by_id(
            order_receipts,
            "receipt_id",
            "order_id",
            receipt_day().alias("day"),
            "qty_received",
        )
        .groupBy(F.col("order_id").alias("delivered_order"), "day")
        .agg(
            F.sum(coalesce_zero("qty_received")).alias("delivered_qty"),
            F.count("*").alias("delivered_lots"),
        )
    )
    days = F.datediff("day", "order_date")
    in_window = days >= 0 if within_days is None else days.between(0, within_days)
    joined = orders.join(
        daily_receipts,
        (F.col("order_id") == F.col("delivered_order")) & in_window,
        "left",
    )
    return joined.withColumn("delivery_days", days).drop("delivered_order", "day")


def order_states(
    orders: DataFrame, receipts: DataFrame, within_days: int = DELIVERY_WINDOW_DAYS
) -> DataFrame:
    """Add each order's receipt totals and status (none, partial or complete) within the window."""
    status = (
        F.when(F.col("receipt_count") == 0, "none")
        .when(F.col("qty_received") < F.col("order_qty"), "partial")
        .otherwise("complete")
    )
    return (
        order_deliveries(orders, receipts, within_days)
        .groupBy(*orders.columns)
        .agg(
            F.sum(coalesce_zero("delivered_lots")).alias("receipt_count"),
            F.sum(coalesce_zero("delivered_qty")).alias("qty_received"),
            F.min("delivery_days").alias("first_delivery_days"),
        )
        .withColumn("delivery_status", status)
    )


def open_orders(
    orders: DataFrame,
    receipts: DataFrame,
    cutoff: Column,
    within_days: int = DELIVERY_WINDOW_DAYS,
) -> DataFrame:
    """Return orders in the window ending at ``cutoff``, with their ``open_qty`` as of that date."""
    recent_orders = orders.filter(
        F.col("order_date").between(F.date_sub(cutoff, within_days - 1), cutoff)
    )
    return _with_open_qty(recent_orders, receipts, cutoff).drop("delivered_qty")


def _with_open_qty(orders: DataFrame, receipts: DataFrame, cutoff: Column) -> DataFrame:
    order_receipts = receipts.filter(
        F.col("order_id").isNotNull() & (receipt_day() <= cutoff)
    )
    delivered = (
        deduplicate_by_id(order_receipts, "receipt_id", "order_id", "qty_received")
        .groupBy("order_id")
        .agg(F.sum("qty_received").alias("delivered_qty"))
    )
    open_qty = F.greatest(
        coalesce_zero("order_qty") - coalesce_zero("delivered_qty"), F.lit(0.0)
    )
    return orders.join(delivered, "order_id", "left").withColumn("open_qty", open_qty)


def overdue_orders(orders: DataFrame, receipts: DataFrame, cutoff: Column) -> DataFrame:
    """Return orders of any age that are past their quoted lead time and open at ``cutoff``.

    ``delivery_status`` is "none" if nothing was received and "partial" otherwise.
    """
    days_overdue = F.datediff(cutoff, "order_date") - F.ceil("lead_time_days")
    status = F.when(F.col("delivered_qty") > 0, "partial").otherwise("none")
    past_due = orders.withColumn("days_overdue", days_overdue).filter(
        F.col("days_overdue") > 0
    )
    return (
        _with_open_qty(past_due, receipts, cutoff)
        .filter(F.col("open_qty") > NEGLIGIBLE_QTY)
        .select(
            *orders.columns, "open_qty", "days_overdue", status.alias("delivery_status")
        )
    )


def stockout_causes(
    episodes: DataFrame, orders: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Classify the root cause of each stockout as of the end of its first week.

    The cause is "late_delivery" if nothing was received for the most recently due order, or
    "short_delivery" if only part of it was. Otherwise it is "ordered_late" if an order was still
    in transit, and "not_ordered" if none was.
    """
    order_week = week_number(F.col("order_date"))
    lead_days = F.ceil(coalesce_zero("lead_time_days"))
    due_week = order_week + F.floor(
        (F.weekday("order_date") + lead_days) / DAYS_PER_WEEK
    )
    order = F.struct(
        (F.unix_date("order_date") + lead_days).alias("due_day"),
        "order_id",
        "order_qty",
    )

    def build_event(week: Column, expected_week: Column, due_order: Column) -> Column:
        return F.struct(
            week.alias("week"),
            expected_week.alias("awaited"),
            due_order.alias("last_due"),
        )

    # Pre-aggregate by SKU and week to keep window partitions small, even with millions of orders.
    events = F.array(
        build_event(order_week, due_week, F.lit(None)),
        build_event(due_week, F.lit(None), order),
    )
    weekly_events = (
        orders.filter(F.col("order_qty") > 0)
        .select("sku_id", F.inline(events))
        .groupBy("sku_id", "week")
        .agg(F.max("awaited").alias("awaited"), F.max("last_due").alias("last_due"))
    )
    episode_cols = ["sku_id", "first_week", "week_count"]
    running_window = Window.partitionBy("sku_id").orderBy("week")
    episode_orders = (
        episodes.select(*episode_cols, week_number(F.col("first_week")).alias("week"))
        .unionByName(weekly_events, allowMissingColumns=True)
        .withColumn("on_its_way", F.max("awaited").over(running_window) > F.col("week"))
        .withColumn("last_due", F.max("last_due").over(running_window))
        .filter(F.col("first_week").isNotNull())
        .select(*episode_cols, "on_its_way", "last_due.order_id", "last_due.order_qty")
        # Salt null join keys to avoid skew. Any matches on the salted keys are ignored below.
        .withColumn("order_key", F.coalesce("order_id", F.xxhash64(*episode_cols)))
    )
    arrival_week = week_start(F.col("received_at")).alias("arrival_week")
    weekly_receipts = (
        deduplicate_by_id(
            receipts, "receipt_id", "order_id", arrival_week, "qty_received"
        )
        .groupBy(F.col("order_id").alias("order_key"), "arrival_week")
        .agg(F.sum("qty_received").alias("qty"))
    )
    qty_to_date = F.when(F.col("arrival_week") <= F.col("first_week"), F.col("qty"))
    received_qty = F.when(
        F.col("order_id").isNotNull(), coalesce_zero(F.sum(qty_to_date))
    )
    missing_qty = F.col("order_qty") - F.least("order_qty", received_qty)
    cause = (
        F.when(received_qty == 0, "late_delivery")
        .when(missing_qty > NEGLIGIBLE_QTY, "short_delivery")
        .when(F.col("on_its_way"), "ordered_late")
        .otherwise("not_ordered")
    )
    return (
        episode_orders.join(weekly_receipts, "order_key", "left")
        .groupBy(episode_orders.columns)
        .agg(missing_qty.alias("missing_qty"), cause.alias("cause"))
        .drop("on_its_way", "order_qty", "order_key")
    )


def schedule_receipts(orders: DataFrame, rule: ReorderRule = DEFAULT_RULE) -> DataFrame:
    """Sum the quantity due per SKU and week for orders with a quantity and a quoted lead time."""
    weeks_in_transit = transit_weeks(F.col("lead_time_days"), rule)
    return (
        orders.filter(
            F.col("order_qty").isNotNull() & F.col("lead_time_days").isNotNull()
        )
        .withColumn(
            "arrival_week", add_weeks(week_start(F.col("order_date")), weeks_in_transit)
        )
        .groupBy("sku_id", "arrival_week")
        .agg(
            F.count("*").alias("order_count"), F.sum("order_qty").alias("qty_expected")
        )
    )
