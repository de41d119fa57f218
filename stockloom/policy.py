"""Business assumptions and thresholds shared by all inventory metrics."""

from dataclasses import dataclass

DAYS_PER_WEEK = 7
WEEKS_PER_YEAR = 52

# The forecast horizon is one quarter.
FORECAST_WEEKS = 13

# Quantities below this tolerance are treated as floating-point error rather than stock.
NEGLIGIBLE_QTY = 1e-6


@dataclass(frozen=True)
class Policy:
    """Costs, service level and classification thresholds for the inventory analysis.

    Attributes:
        service_z: z-score used to size safety stock; 1.65 gives a 95% service level.
        order_cost: fixed cost of placing one order, in the currency of ``unit_cost``.
        holding_rate: annual holding cost, as a fraction of unit cost.
        class_a_share, class_b_share: upper bounds on cumulative value share for classes A and B.
        slow_demand_quantile: demand at or below this quantile of all SKUs counts as low.
        slow_stock_multiple: slow movers have stock above this multiple of the reorder point.
        overstock_multiple: stock above this multiple of the reorder point is overstock.
        urgent_days: understock with fewer days of supply than this is urgent.
        dead_stock_days: days without usage after which inventory counts as dead stock.
        expiry_edges, expiry_labels: inclusive upper bounds, in days, of all expiry buckets except
            the open-ended one, and the dashboard labels ("hari" is Indonesian for days).
    """

    service_z: float = 1.65
    order_cost: float = 150_000.0
    holding_rate: float = 0.20
    class_a_share: float = 0.80
    class_b_share: float = 0.95
    slow_demand_quantile: float = 0.25
    slow_stock_multiple: float = 2.0
    overstock_multiple: float = 2.5
    urgent_days: float = 7.0
    dead_stock_days: int = 182
    expiry_edges: tuple[int, ...] = (0, 30, 60, 90)
    expiry_labels: tuple[str, ...] = (
        "Expired",
        "0-30 hari",
        "31-60 hari",
        "61-90 hari",
        "90+ hari",
    )

    def __post_init__(self) -> None:
        if not 0 <= self.class_a_share <= self.class_b_share <= 1:
            raise ValueError("class shares must satisfy 0 <= A <= B <= 1")
        if not 0 <= self.slow_demand_quantile <= 1:
            raise ValueError("slow_demand_quantile must lie between 0 and 1")
        if self.order_cost <= 0 or self.holding_rate <= 0:
            raise ValueError("order_cost and holding_rate must be positive")
        if len(self.expiry_labels) != len(self.expiry_edges) + 1:
            raise ValueError("expiry_labels needs one more entry than expiry_edges")


@dataclass(frozen=True)
class ReorderRule:
    """The planners' min-max heuristic: when stock falls below a trigger, order up to a target.

    Attributes:
        safety_factor: trigger level, as a multiple of lead-time demand.
        opening_multiple, target_multiple: opening stock and target, as multiples of the trigger.
        max_planning_weeks: cap on the lead time used to compute the trigger level.
        max_transit_weeks: cap on an order's assumed transit time.
    """

    safety_factor: float = 1.5
    opening_multiple: float = 1.3
    target_multiple: float = 1.8
    max_planning_weeks: int = 6
    max_transit_weeks: int = 8


DEFAULT_POLICY = Policy()
DEFAULT_RULE = ReorderRule()
