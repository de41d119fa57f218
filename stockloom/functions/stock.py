"""Column expressions for stock valuation, coverage and status.

Results are not rounded. A null operand or a zero divisor yields null, and comparisons with null
are treated as false.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.policy import DAYS_PER_WEEK, DEFAULT_POLICY, Policy

UNDERSTOCK = "Understock"
OPTIMAL = "Optimal"
OVERSTOCK = "Overstock"

DAYS_BAND_EDGES = (7, 14, 30, 60)


def coalesce_zero(quantity: Column | str) -> Column:
    """Replace a null quantity with 0."""
    return F.coalesce(quantity, F.lit(0))


def coalesce_false(condition: Column) -> Column:
    """Replace a null condition with false."""
    return F.coalesce(condition, F.lit(False))


def stock_value(stock: Column, unit_cost: Column) -> Column:
    """Compute the value of ``stock`` units at cost."""
    return stock * unit_cost


def stockout_flag(stock: Column) -> Column:
    """Return 1 if stock is exactly 0. Negative stock (a booking error) and null both return 0."""
    return F.when(stock == 0, 1).otherwise(0)


def turnover_ratio(total_used: Column, avg_stock: Column) -> Column:
    """Compute inventory turnover for the period covered by ``total_used``."""
    return F.try_divide(total_used, avg_stock)


def days_of_stock(stock: Column, weekly_demand: Column) -> Column:
    """Compute the days of supply at average demand."""
    return F.try_divide(stock, weekly_demand / DAYS_PER_WEEK)


def stock_coverage_ratio(stock: Column, reorder_point: Column) -> Column:
    """Divide stock by the reorder point, making SKUs with different volumes comparable."""
    return F.try_divide(stock, reorder_point)


def stock_status(
    stock: Column, reorder_point: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Classify stock as understock, optimal or overstock.

    Understock is below the reorder point; overstock exceeds it times ``policy.overstock_multiple``.
    """
    return (
        F.when(stock < reorder_point, UNDERSTOCK)
        .when(stock > reorder_point * policy.overstock_multiple, OVERSTOCK)
        .otherwise(OPTIMAL)
    )


def days_band(days: Column, edges: Sequence[int] = DAYS_BAND_EDGES) -> Column:
    """Bucket days into bands such as "<7", "7-14" or "60+". Lower bounds are inclusive."""
    band = F.when(days.isNull(), "unknown").when(days < edges[0], f"<{edges[0]}")
    for lower, upper in pairwise(edges):
        band = band.when(days < upper, f"{lower}-{upper}")
    return band.otherwise(f"{edges[-1]}+")


def abc_class(cumulative_share: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Assign an ABC class from the cumulative share of value, including the item itself."""
    return (
        F.when(cumulative_share <= policy.class_a_share, "A")
        .when(cumulative_share <= policy.class_b_share, "B")
        .otherwise("C")
    )


def xyz_class(
    mean: Column, std: Column, steady: float = 0.5, variable: float = 1.0
) -> Column:
    """Classify demand as X (steady), Y (variable) or Z (erratic) by coefficient of variation."""
    cv = F.when(mean > 0, F.try_divide(std, mean))
    return (
        F.when(cv <= steady, "X")
        .when(cv <= variable, "Y")
        .when(cv.isNotNull(), "Z")
        .otherwise("unknown")
    )


def days_to_expiry(expiry_date: Column, as_of: Column) -> Column:
    """Return the days from the as-of date until expiry, negative if already expired."""
    return F.datediff(expiry_date, as_of).cast("long")


def expiry_bucket(days: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Assign an aging bucket from the days until expiry. Upper bounds are inclusive."""
    matches = [
        F.when(days <= edge, label)
        for edge, label in zip(policy.expiry_edges, policy.expiry_labels)
    ]
    return F.coalesce(*matches, F.lit(policy.expiry_labels[-1]))
