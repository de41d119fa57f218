"""Reorder point and order quantity formulas. Demand is weekly, and quantities are not rounded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.functions.dates import round_and_clamp_weeks
from stockloom.functions.stock import coalesce_zero
from stockloom.policy import (
    DAYS_PER_WEEK,
    DEFAULT_POLICY,
    DEFAULT_RULE,
    WEEKS_PER_YEAR,
    ReorderRule,
)


def lead_time_weeks(days: Column) -> Column:
    """Convert a lead time from days to fractional weeks."""
    return days / DAYS_PER_WEEK


def transit_weeks(lead_time_days: Column, rule: ReorderRule = DEFAULT_RULE) -> Column:
    """Return the number of whole weeks until an order arrives."""
    return round_and_clamp_weeks(
        lead_time_weeks(lead_time_days), rule.max_transit_weeks
    )


def safety_stock(
    demand_std: Column, lead_weeks: Column, z: Column | float = DEFAULT_POLICY.service_z
) -> Column:
    """Compute safety stock for demand variability over the lead time. A null stddev counts as 0."""
    return z * coalesce_zero(demand_std) * F.sqrt(lead_weeks)


def safety_stock_with_lead_variance(
    demand: Column,
    demand_std: Column,
    lead_weeks: Column,
    lead_std_weeks: Column,
    z: Column | float = DEFAULT_POLICY.service_z,
) -> Column:
    """Compute safety stock when lead time and demand vary independently.

    The result is bit-identical to ``safety_stock`` when the lead time is constant.
    """
    return F.hypot(
        safety_stock(demand_std, lead_weeks, z),
        z * demand * coalesce_zero(lead_std_weeks),
    )


def reorder_point(
    demand: Column, lead_weeks: Column, safety_stock_qty: Column
) -> Column:
    """Compute the reorder point as expected lead-time demand plus safety stock."""
    return demand * lead_weeks + safety_stock_qty


def eoq(
    demand: Column,
    unit_cost: Column,
    order_cost: Column | float = DEFAULT_POLICY.order_cost,
    holding_rate: Column | float = DEFAULT_POLICY.holding_rate,
    periods: int = WEEKS_PER_YEAR,
) -> Column:
    """Compute the economic order quantity (Harris, 1913), or null if the holding cost is zero."""
    return F.sqrt(
        F.try_divide(2.0 * demand * periods * order_cost, unit_cost * holding_rate)
    )


def order_quantity(
    stock: Column, trigger: Column, target: Column, minimum: Column
) -> Column:
    """Return the quantity needed to reach ``target``, but at least ``minimum``.

    The result is 0 unless stock is below ``trigger``.
    """
    return F.when(
        stock < trigger, F.greatest(coalesce_zero(minimum), target - stock)
    ).otherwise(0.0)
