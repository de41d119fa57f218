"""Replenishment order quantities and costs. ``skus`` is the output of ``sku_summary``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.reorder import eoq
from stockloom.functions.sorting import asc_nulls_last_key
from stockloom.functions.stock import coalesce_zero
from stockloom.operators.health import is_understocked, is_urgent, with_coverage
from stockloom.operators.lookups import join_lookup
from stockloom.operators.ordered import number_rows, running_totals
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.sources.scratch import materialize


def replenishment_plan(skus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Propose an EOQ order for every understocked SKU, prioritized by lowest coverage."""
    orders = with_coverage(skus.filter(is_understocked())).select(
        "sku_id",
        "supplier_id",
        "current_stock",
        "reorder_point",
        "coverage_ratio",
        "days_of_stock_remaining",
        "eoq",
        (F.col("eoq") * F.col("unit_cost")).alias("order_value"),
        is_urgent(policy).alias("is_urgent"),
    )
    # Round off floating-point noise so that SKUs with identical histories tie-break on sku_id.
    coverage_sort_key = asc_nulls_last_key(F.round("coverage_ratio", 12))
    return number_rows(orders, [coverage_sort_key, "sku_id"], "priority")


def urgent_skus(skus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return SKUs close to a stockout, with the expected days out of stock if ordered today."""
    days_uncovered = F.col("lead_time_avg_days") - F.col("days_of_stock_remaining")
    return skus.filter(is_urgent(policy)).select(
        "sku_id",
        "sku_name",
        "warehouse_id",
        "supplier_id",
        "current_stock",
        "reorder_point",
        "days_of_stock_remaining",
        "lead_time_avg_days",
        F.greatest(days_uncovered, F.lit(0.0)).alias("days_uncovered"),
    )


def net_order_proposals(skus: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Propose orders for SKUs whose on-hand plus on-order stock is below the reorder point."""
    on_order = open_orders.groupBy("sku_id").agg(F.sum("open_qty").alias("on_order"))
    return (
        skus.join(on_order, "sku_id", "left")
        .select(
            "sku_id",
            "supplier_id",
            "current_stock",
            coalesce_zero("on_order").alias("on_order"),
            "reorder_point",
            F.greatest("eoq", "min_order_qty").alias("proposed_qty"),
        )
        .filter(F.col("current_stock") + F.col("on_order") < F.col("reorder_point"))
    )


def category_eoq(
    skus: DataFrame, category_terms: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each SKU's EOQ from its category's costs, falling back to the policy defaults."""
    order_cost = F.coalesce("order_cost", F.lit(policy.order_cost))
    holding_rate = F.coalesce("holding_rate", F.lit(policy.holding_rate))
    quantity = eoq(
        F.col("avg_weekly_demand"), F.col("unit_cost"), order_cost, holding_rate
    )
    return join_lookup(skus, category_terms, "category").select(
        "sku_id",
        "category",
        order_cost.alias("order_cost"),
        holding_rate.alias("holding_rate"),
        F.col("eoq").alias("default_eoq"),
        quantity.alias("category_eoq"),
        (quantity * F.col("unit_cost") * holding_rate).alias("annual_cost"),
    )


def budget_constrained_eoq(
    skus: DataFrame, budget_share: float = 0.5, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute minimum-cost order quantities for active SKUs, subject to a cycle stock budget.

    ``budget_share`` interpolates the budget between the capital tied up at minimum order quantities
    and at economic order quantities. The budget is enforced by ``capital_charge``, a uniform
    surcharge on the holding rate that is the Lagrange multiplier of the constraint.
    """
    if not 0 < budget_share <= 1:
        raise ValueError("budget_share must be above 0 and at most 1")
    demand = F.col("avg_weekly_demand")
    cost = F.col("unit_cost")
    eligible_skus = materialize(
        skus.filter(F.col("is_active") & (demand > 0) & (cost > 0)).select(
            "sku_id",
            demand,
            cost,
            coalesce_zero("min_order_qty").cast("double").alias("minimum"),
        )
    )

    def compute_order_qty(capital_charge: float) -> Column:
        economic_qty = eoq(
            demand, cost, policy.order_cost, policy.holding_rate + capital_charge
        )
        return F.greatest(economic_qty, F.col("minimum"))

    unconstrained = eligible_skus.withColumn("free_qty", compute_order_qty(0.0))
    capital_charge = policy.holding_rate * (
        _solve_budget_scale(unconstrained, budget_share) ** -2 - 1
    )
    return unconstrained.select(
        "sku_id",
        "free_qty",
        compute_order_qty(capital_charge).alias("budget_qty"),
        F.lit(capital_charge).alias("capital_charge"),
    )


def _solve_budget_scale(skus: DataFrame, budget_share: float) -> float:
    """Return the largest scale factor on the unconstrained quantities that fits the budget.

    Each SKU has a breakpoint at which its scaled quantity exceeds its minimum, so capital is convex
    and piecewise linear in the factor. Each prefix of SKUs sorted by breakpoint defines a linear
    function, and capital is their maximum. The solution is the smallest factor at which any of them
    reaches the budget, which is exact and needs no iteration.
    """
    unconstrained_qty = F.col("free_qty")
    min_qty = F.col("minimum")
    cost = F.col("unit_cost")
    segments = running_totals(
        skus.filter(unconstrained_qty > min_qty).withColumn(
            "leaves_minimum_at", min_qty / unconstrained_qty
        ),
        ["leaves_minimum_at", "sku_id"],
        {"free": unconstrained_qty * cost, "least": min_qty * cost},
    )
    budget_above_min = budget_share * (F.col("grand_free") - F.col("grand_least"))
    scale_at_budget = (budget_above_min + F.col("running_least")) / F.col(
        "running_free"
    )
    return segments.agg(F.least(F.min(scale_at_budget), F.lit(1.0))).first()[0]
