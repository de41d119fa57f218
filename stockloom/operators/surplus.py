"""Identify open orders that would overstock a SKU."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.stock import coalesce_zero
from stockloom.operators.ordered import running_totals
from stockloom.policy import DAYS_PER_WEEK, DEFAULT_POLICY, NEGLIGIBLE_QTY, Policy
from stockloom.sources.scratch import materialize

_DELIVERY_DAY_KEY = ["sku_id", "due_date"]


def surplus_order_cuts(
    skus: DataFrame,
    open_orders: DataFrame,
    cutoff: Column,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return orders that would push a SKU over its overstock limit, with the quantity to cut.

    Stock is projected from its level at ``cutoff`` by subtracting mean daily demand, floored at 0.
    An order is due after its quoted lead time, but no earlier than the day after the cutoff.
    Same-day orders arrive in ID order, and only the quantity left after the cut is added to stock.
    SKUs with a null reorder point or current stock are excluded, and order minimums are ignored.
    """
    quoted_date = F.date_add(
        "order_date", F.ceil(coalesce_zero("lead_time_days")).cast("int")
    )
    due_date = F.greatest(quoted_date, F.date_add(cutoff, 1)).alias("due_date")
    pending_orders = open_orders.filter(F.col("open_qty") > 0)
    orders = materialize(
        pending_orders.select("order_id", "sku_id", "supplier_id", due_date, "open_qty")
    )
    surplus_days = materialize(_days_with_surplus(skus, orders, cutoff, policy))

    # Within a day stock only rises, up to the limit, so a running total replaces the recurrence.
    orders_with_totals = running_totals(
        orders.join(surplus_days, _DELIVERY_DAY_KEY),
        ["order_id"],
        {"qty": F.col("open_qty")},
        _DELIVERY_DAY_KEY,
    )
    stock_before = _stock_after_arrival(
        F.col("morning_stock"), coalesce_zero("before_qty")
    )
    cut_qty = F.least(
        stock_before + F.col("open_qty") - F.col("limit"), F.col("open_qty")
    )
    return orders_with_totals.filter(cut_qty > NEGLIGIBLE_QTY).select(
        *orders.columns,
        stock_before.alias("stock_before"),
        cut_qty.alias("cut_qty"),
        (cut_qty * F.col("unit_cost")).alias("cut_value"),
    )


def _stock_after_arrival(stock: Column, quantity: Column) -> Column:
    return F.greatest(stock, F.least(stock + quantity, F.col("limit")))


def _days_with_surplus(
    skus: DataFrame, orders: DataFrame, cutoff: Column, policy: Policy
) -> DataFrame:
    """Return the days on which deliveries would push stock over the limit, with opening stock.

    Orders are pre-aggregated by day, so the number of steps per SKU is bounded by the date range
    rather than the order count.
    """
    daily_totals = orders.groupBy(_DELIVERY_DAY_KEY).agg(F.sum("open_qty").alias("qty"))
    sorted_deliveries = F.sort_array(F.collect_list(F.struct("due_date", "qty")))
    sku_limits = skus.dropna(subset=["reorder_point", "current_stock"]).withColumn(
        "limit", policy.overstock_multiple * F.col("reorder_point")
    )

    def build_day_state(date: Column, stock: Column, quantity: Column) -> Column:
        return F.struct(
            date.alias("due_date"), stock.alias("morning_stock"), quantity.alias("qty")
        )

    def append_day_state(acc: Column, delivery: Column) -> Column:
        previous = F.element_at(acc, -1)
        elapsed_days = F.datediff(delivery["due_date"], previous["due_date"])
        demand = F.col("avg_weekly_demand") / DAYS_PER_WEEK * elapsed_days
        opening_stock = F.greatest(
            _stock_after_arrival(previous["morning_stock"], previous["qty"]) - demand,
            F.lit(0.0),
        )
        return F.concat(
            acc,
            F.array(
                build_day_state(delivery["due_date"], opening_stock, delivery["qty"])
            ),
        )

    return (
        sku_limits.join(
            daily_totals.groupBy("sku_id").agg(sorted_deliveries.alias("due")), "sku_id"
        )
        .withColumn(
            "start",
            F.array(build_day_state(cutoff, F.col("current_stock"), F.lit(0.0))),
        )
        .select(
            "sku_id",
            "limit",
            "unit_cost",
            F.inline(F.aggregate("due", "start", append_day_state)),
        )
        .filter(F.col("morning_stock") + F.col("qty") > F.col("limit"))
        .drop("qty")
    )
