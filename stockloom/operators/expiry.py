"""Expiry risk, inventory aging and expected waste of perishable stock."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.dates import week_end
from stockloom.functions.stock import (
    days_band,
    days_to_expiry,
    expiry_bucket,
    coalesce_zero,
    stock_value,
)
from stockloom.operators.lookups import join_lookup
from stockloom.operators.ordered import allocate
from stockloom.operators.purchasing import receipt_day
from stockloom.operators.repeats import deduplicate_by_id
from stockloom.operators.sku import sku_aggregates
from stockloom.operators.staging import (
    AsOf,
    latest_snapshot,
    latest_week,
    perishable_on_hand,
)
from stockloom.policy import DAYS_PER_WEEK, DEFAULT_POLICY, NEGLIGIBLE_QTY, Policy
from stockloom.sources.scratch import materialize

UNTRACED = "untraced"


def expiry_risk(
    staged: DataFrame, policy: Policy = DEFAULT_POLICY, as_of: AsOf = None
) -> DataFrame:
    """Return perishable stock on hand in the as-of week, with its full value as potential loss."""
    on_hand = latest_snapshot(perishable_on_hand(staged), latest_week(staged, as_of))
    days = days_to_expiry(F.col("expiry_date"), F.col("week_start_date"))
    return on_hand.select(
        "sku_id",
        "sku_name",
        "category",
        "warehouse_id",
        "current_stock",
        "expiry_date",
        days.alias("days_to_expiry"),
        F.col("stock_value").alias("potential_loss_value"),
        expiry_bucket(days, policy).alias("expiry_bucket"),
    )


def expiry_aging(
    risk: DataFrame, by: Sequence[str] = ("category",), within_days: int | None = None
) -> DataFrame:
    """Aggregate ``expiry_risk`` by bucket, optionally only for stock expiring ``within_days``."""
    if within_days is not None:
        risk = risk.filter(F.col("days_to_expiry") <= within_days)
    return risk.groupBy(*by, "expiry_bucket").agg(
        F.count("*").alias("sku_count"),
        F.sum("current_stock").alias("total_stock"),
        F.sum("potential_loss_value").alias("potential_loss_value"),
    )


def assign_expiry(panel: DataFrame, category_terms: DataFrame) -> DataFrame:
    """Add the category's shelf life and derive an expiry date for rows with stock on hand."""
    expiry_date = F.date_add("week_start_date", F.col("shelf_life_days").cast("int"))
    shelf_lives = category_terms.select("category", "shelf_life_days")
    return join_lookup(panel, shelf_lives, "category").withColumn(
        "assigned_expiry_date", F.when(F.col("ending_stock") > 0, expiry_date)
    )


def lots_on_hand(panel: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the received lots that make up the latest week's stock, with their ``qty_on_hand``.

    Assumes FIFO consumption, so remaining stock is allocated to the newest lots first.
    """
    as_of = latest_week(panel)
    delivered = receipts.filter(
        (receipt_day() <= week_end(as_of)) & (F.col("qty_received") > 0)
    )
    lots = deduplicate_by_id(
        delivered,
        "receipt_id",
        "sku_id",
        "received_at",
        "qty_received",
        "unit_cost",
        "expiry_date",
    )
    stock = latest_snapshot(panel, as_of).withColumnRenamed(
        "current_stock", "qty_on_hand"
    )
    received_micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), "received_at"
    )
    newest_first = [-received_micros, -F.col("receipt_id")]
    allocated = allocate(
        stock, "qty_on_hand", lots, "qty_received", ["sku_id"], newest_first
    )
    return allocated.withColumn("as_of_date", as_of)


def stock_aging(
    lots: DataFrame, panel: DataFrame, edges: Sequence[int] = (30, 90, 180, 365)
) -> DataFrame:
    """Aggregate all stock on hand, perishable or not, by age at the end of the latest week.

    Stock not covered by ``lots_on_hand`` is labelled "untraced" and valued at the snapshot's cost.
    """
    lots = materialize(lots)
    age = F.datediff(week_end(F.col("as_of_date")), receipt_day())
    aged_lots = lots.select(
        days_band(age, edges).alias("age_band"), "qty_on_hand", "unit_cost"
    )
    traced = lots.groupBy("sku_id").agg(F.sum("qty_on_hand").alias("traced"))
    untraced_qty = F.col("current_stock") - coalesce_zero("traced")
    untraced = (
        latest_snapshot(panel)
        .join(traced, "sku_id", "left")
        .filter(untraced_qty > NEGLIGIBLE_QTY)
    )
    stock = aged_lots.union(untraced.select(F.lit(UNTRACED), untraced_qty, "unit_cost"))
    return stock.groupBy("age_band").agg(
        F.count_if(F.col("age_band") != UNTRACED).alias("lot_count"),
        F.sum("qty_on_hand").alias("qty_on_hand"),
        F.sum(stock_value(F.col("qty_on_hand"), F.col("unit_cost"))).alias(
            "stock_value"
        ),
    )


def _get_perishable_lots(lots: DataFrame) -> DataFrame:
    return lots.filter(F.col("expiry_date").isNotNull()).withColumn(
        "days_to_expiry", days_to_expiry(F.col("expiry_date"), F.col("as_of_date"))
    )


def lot_expiry_risk(lots: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the perishable ``lots_on_hand``, each valued at its purchase cost."""
    return _get_perishable_lots(lots).select(
        "receipt_id",
        "sku_id",
        "qty_on_hand",
        "expiry_date",
        "days_to_expiry",
        expiry_bucket(F.col("days_to_expiry"), policy).alias("expiry_bucket"),
        stock_value(F.col("qty_on_hand"), F.col("unit_cost")).alias(
            "potential_loss_value"
        ),
    )


def expected_expiry_waste(lots: DataFrame, panel: DataFrame) -> DataFrame:
    """Estimate how much of each SKU's ``lots_on_hand`` will expire unused at average demand.

    Lots are consumed in expiry date order (FEFO), with ties broken by receipt id.
    """
    perishable_lots = materialize(_get_perishable_lots(lots))
    demand = sku_aggregates(panel, labels=()).select("sku_id", "avg_weekly_demand")
    expiring = (
        perishable_lots.groupBy("sku_id", "days_to_expiry")
        .agg(F.sum("qty_on_hand").alias("qty"))
        .join(demand, "sku_id", "left")
    )
    # Cumulative waste is the running maximum of cumulative expiring stock in excess of demand.
    expiry_window = Window.partitionBy("sku_id").orderBy("days_to_expiry")
    cum_demand = (
        coalesce_zero("avg_weekly_demand")
        / DAYS_PER_WEEK
        * F.greatest("days_to_expiry", F.lit(0))
    )
    daily_waste = (
        expiring.withColumn(
            "excess",
            F.greatest(F.sum("qty").over(expiry_window) - cum_demand, F.lit(0.0)),
        )
        .withColumn("wasted", F.max("excess").over(expiry_window))
        .withColumn(
            "waste", F.col("wasted") - F.lag("wasted", 1, 0.0).over(expiry_window)
        )
    )
    receipt_id_desc = [-F.col("receipt_id")]
    wasted_lots = allocate(
        daily_waste,
        "waste",
        perishable_lots,
        "qty_on_hand",
        ["sku_id", "days_to_expiry"],
        receipt_id_desc,
    )
    waste = wasted_lots.groupBy("sku_id").agg(
        F.sum("waste").alias("waste_qty"),
        F.sum(F.col("waste") * coalesce_zero("unit_cost")).alias("waste_value"),
    )
    stock = perishable_lots.groupBy("sku_id").agg(
        F.sum("qty_on_hand").alias("dated_stock")
    )
    return stock.join(waste.filter(F.col("waste_qty") > NEGLIGIBLE_QTY), "sku_id")
