"""Inventory planning: stock projections, order schedules and the min/max reorder rule."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions import reorder
from stockloom.functions.dates import add_weeks, round_and_clamp_weeks
from stockloom.functions.stock import coalesce_false, coalesce_zero
from stockloom.operators.sku import sku_aggregates, sku_summary
from stockloom.operators.staging import latest_snapshot, latest_week
from stockloom.policy import (
    DEFAULT_POLICY,
    DEFAULT_RULE,
    NEGLIGIBLE_QTY,
    Policy,
    ReorderRule,
)
from stockloom.schemas import PANEL_KEY

_PLANNED_ORDERS_TYPE = (
    "array<struct<"
    "due_week: date, net_requirement: double, order_qty: double, projected_stock: double>>"
)


def stock_ledger(flows: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Compute weekly stock from ``qty_received`` and ``demand`` rows and an ``opening_stock``.

    Unmet demand is lost, not backordered. A missing or negative opening stock is treated as 0.

    The recurrence ``stock = max(0, stock + received - demand)`` has a closed form (Lindley, 1952):
    the unclamped running balance plus its largest deficit to date.
    """
    weekly_flows = flows.groupBy(*PANEL_KEY).agg(
        F.sum(coalesce_zero("qty_received")).alias("qty_received"),
        F.sum(coalesce_zero("demand")).alias("demand"),
    )
    sku_window = Window.partitionBy("sku_id").orderBy("week_start_date")
    opening_stock = F.greatest("opening_stock", F.lit(0.0))
    received = F.col("qty_received")
    demand = F.col("demand")
    balance = F.col("balance")
    qty_used = F.least(demand, F.col("beginning_stock") + received)
    return (
        weekly_flows.join(
            opening_balances.select("sku_id", "opening_stock"), "sku_id", "left"
        )
        .withColumn(
            "balance", opening_stock + F.sum(received - demand).over(sku_window)
        )
        .withColumn(
            "ending_stock",
            balance - F.least(F.min(balance).over(sku_window), F.lit(0.0)),
        )
        .withColumn(
            "beginning_stock",
            F.coalesce(F.lag("ending_stock").over(sku_window), opening_stock),
        )
        .select(
            *PANEL_KEY,
            "beginning_stock",
            received,
            demand,
            qty_used.alias("qty_used"),
            "ending_stock",
            (demand - qty_used).alias("unmet_demand"),
        )
    )


def project_plan(planned_flows: DataFrame, panel: DataFrame) -> DataFrame:
    """Project the ``stock_ledger`` past the end of the panel, starting from its latest stock."""
    future_flows = planned_flows.filter(F.col("week_start_date") > latest_week(panel))
    opening_balances = latest_snapshot(panel).withColumnRenamed(
        "current_stock", "opening_stock"
    )
    return stock_ledger(future_flows, opening_balances)


def projected_stockouts(ledger: DataFrame, panel: DataFrame) -> DataFrame:
    """Summarize a ledger's shortages per SKU: first week, week count, unmet quantity and value."""
    shortages = (
        ledger.filter(F.col("unmet_demand") > NEGLIGIBLE_QTY)
        .groupBy("sku_id")
        .agg(
            F.min("week_start_date").alias("first_short_week"),
            F.count("*").alias("short_weeks"),
            F.sum("unmet_demand").alias("unmet_qty"),
        )
    )
    costs = sku_aggregates(panel, labels=()).select("sku_id", "unit_cost")
    return shortages.join(costs, "sku_id", "left").select(
        *shortages.columns,
        (F.col("unmet_qty") * F.col("unit_cost")).alias("unmet_value"),
    )


def planned_order_schedule(
    planned_flows: DataFrame,
    panel: DataFrame,
    levels: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Schedule the orders needed to maintain each SKU's safety stock over the planning horizon.

    The order quantity is the greatest of the shortfall, the EOQ and the minimum order quantity. An
    order is late if the lead time from ``policy_levels`` puts its release before the latest week.
    """
    as_of = latest_week(panel)
    plans = (
        planned_flows.filter(F.col("week_start_date") > as_of)
        .groupBy(*PANEL_KEY)
        .agg(
            (
                F.sum(coalesce_zero("qty_received")) - F.sum(coalesce_zero("demand"))
            ).alias("change")
        )
        .groupBy("sku_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("week_start_date", "change"))).alias(
                "weeks"
            )
        )
    )

    def build_state(balance: Column, orders: Column) -> Column:
        return F.struct(balance.alias("balance"), orders.alias("orders"))

    def plan_week(acc: Column, week: Column) -> Column:
        balance = acc.balance + week.change
        shortfall = coalesce_zero("safety_stock") - balance
        quantity = F.greatest(shortfall, "eoq", "min_order_qty")
        order = F.struct(
            week.week_start_date.alias("due_week"),
            shortfall.alias("net_requirement"),
            quantity.alias("order_qty"),
            (balance + quantity).alias("projected_stock"),
        )
        replenished = build_state(
            balance + quantity, F.concat(acc.orders, F.array(order))
        )
        return F.when(shortfall > NEGLIGIBLE_QTY, replenished).otherwise(
            build_state(balance, acc.orders)
        )

    initial_state = build_state(
        F.greatest("current_stock", F.lit(0.0)), F.array().cast(_PLANNED_ORDERS_TYPE)
    )
    release_week = add_weeks(F.col("due_week"), -F.col("lead_weeks"))
    return (
        plans.join(sku_summary(panel, policy).drop("min_order_qty"), "sku_id", "left")
        .join(levels.select("sku_id", "lead_weeks", "min_order_qty"), "sku_id", "left")
        .select(
            "*", F.inline_outer(F.aggregate("weeks", initial_state, plan_week).orders)
        )
        .filter(F.col("due_week").isNotNull())
        .select(
            "sku_id",
            "due_week",
            release_week.alias("release_week"),
            "net_requirement",
            "order_qty",
            "projected_stock",
            (F.col("order_qty") * F.col("unit_cost")).alias("order_value"),
            coalesce_false(release_week < as_of).alias("is_late"),
        )
    )


def policy_levels(
    skus: DataFrame,
    rule: ReorderRule = DEFAULT_RULE,
    safety_factor: Column | None = None,
) -> DataFrame:
    """Add trigger, opening and target stock levels from ``base_demand`` and the agreed lead time.

    ``safety_factor`` overrides the rule's factor with a per-row expression.
    """
    lead_weeks = round_and_clamp_weeks(
        reorder.lead_time_weeks(F.col("lead_time_avg_days")), rule.max_planning_weeks
    )
    factor = rule.safety_factor if safety_factor is None else safety_factor
    trigger = F.col("base_demand") * lead_weeks * factor
    return skus.withColumns(
        {
            "lead_weeks": lead_weeks,
            "trigger_level": trigger,
            "opening_stock": trigger * rule.opening_multiple,
            "target_level": trigger * rule.target_multiple,
        }
    )


def orders_this_week(panel: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute the reorder quantity for each SKU in the latest week, ignoring open orders."""
    stock = F.col("current_stock")
    trigger = F.col("trigger_level")
    target = F.col("target_level")
    quantity = reorder.order_quantity(stock, trigger, target, F.col("min_order_qty"))
    return (
        latest_snapshot(panel)
        .select("sku_id", stock)
        .join(levels, "sku_id", "left")
        .select("sku_id", stock, trigger, target, quantity.alias("order_qty"))
    )
