"""Backtest reorder policies against recorded demand.

Each week's receipts depend on earlier orders, a recurrence that window functions cannot express.
Spark collects each SKU's history into one row, and a vectorised Arrow UDF simulates it week by week
for a batch of SKUs at a time. Demand is recorded usage; missing weeks and nulls count as zero.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions import reorder
from stockloom.functions.dates import add_weeks, week_number
from stockloom.functions.stock import coalesce_zero
from stockloom.operators.ledger import policy_levels
from stockloom.operators.sku import (
    demand_stats,
    latest_known,
    lead_time_stats,
    with_reorder_point,
)
from stockloom.policy import (
    DEFAULT_POLICY,
    DEFAULT_RULE,
    NEGLIGIBLE_QTY,
    WEEKS_PER_YEAR,
    Policy,
    ReorderRule,
)

SAFETY_FACTORS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)

_LEDGER_FIELDS = (
    "demand",
    "beginning_stock",
    "qty_received",
    "qty_used",
    "ending_stock",
    "order_qty",
)
_LEDGER_TYPE = (
    f"array<struct<{', '.join(f'{name}: double' for name in _LEDGER_FIELDS)}>>"
)
_TOTALS_TYPE = "struct<qty_used: double, stock_weeks: double, order_count: bigint>"


def backtest_policy(
    panel: DataFrame, levels: DataFrame, rule: ReorderRule = DEFAULT_RULE
) -> DataFrame:
    """Simulate the weekly stock ledger under the trigger-and-target rule with ``policy_levels``.

    The rule ignores open orders, so it reorders every week until stock recovers. An order uses the
    lead time recorded in its week, falling back to the agreed lead time.
    """
    skus = _collect_sku_histories(panel, rule).join(
        levels.filter(F.col("trigger_level").isNotNull()), "sku_id"
    )
    ledger = _apply_simulation_udf(
        _weekly_ledgers, _LEDGER_TYPE, _trigger_target_params(rule)
    )
    return (
        skus.withColumn("ledger", ledger)
        .select(
            "sku_id", "first_week", F.posexplode_outer("ledger").alias("age", "week")
        )
        .select(
            "sku_id",
            add_weeks(F.col("first_week"), F.col("age")).alias("week_start_date"),
            "week.*",
        )
    )


def tune_safety_factor(
    panel: DataFrame,
    planned_skus: DataFrame,
    factors: Sequence[float] = SAFETY_FACTORS,
    target_fill_rate: float = 0.95,
    rule: ReorderRule = DEFAULT_RULE,
) -> DataFrame:
    """Select each SKU's smallest safety factor that meets the target fill rate in a backtest.

    Falls back to the largest factor if none does. Every factor is simulated, because fill rate
    does not increase monotonically with the factor.
    """
    trials = (
        _collect_sku_histories(panel, rule)
        .filter(F.col("total_demand") > 0)
        .join(
            planned_skus.dropna(subset=["base_demand", "lead_time_avg_days"]), "sku_id"
        )
        .withColumn(
            "safety_factor", F.explode(F.lit([float(factor) for factor in factors]))
        )
    )
    factor = F.col("safety_factor")
    target_met = F.col("target_met")
    scored_trials = _with_backtest_metrics(
        policy_levels(trials, rule, factor), _trigger_target_params(rule)
    )
    # Sort factors that meet the target first, ascending, followed by the rest, descending.
    sort_key = F.when(target_met, factor).otherwise(2 * max(factors) + 1 - factor)
    output_columns = (
        "safety_factor",
        "target_met",
        "fill_rate",
        "avg_stock",
        "order_count",
    )
    return (
        scored_trials.withColumn("target_met", F.col("fill_rate") >= target_fill_rate)
        .groupBy("sku_id")
        .agg(*(F.min_by(name, sort_key).alias(name) for name in output_columns))
    )


def backtest_eoq_policy(
    panel: DataFrame, policy: Policy = DEFAULT_POLICY, rule: ReorderRule = DEFAULT_RULE
) -> DataFrame:
    """Backtest an EOQ policy and return each SKU's fill rate and annual cost.

    One EOQ is ordered whenever stock plus open orders is below the reorder point.
    """
    demand, unit_cost, lead_days = map(
        F.col, ("avg_weekly_demand", "unit_cost", "lead_time_avg_days")
    )
    histories = _collect_sku_histories(
        panel, None, *demand_stats(), *lead_time_stats(), latest_known("unit_cost")
    ).filter((demand > 0) & (lead_days > 0) & (unit_cost > 0))
    skus = with_reorder_point(histories, policy).withColumn(
        "eoq", reorder.eoq(demand, unit_cost, policy.order_cost, policy.holding_rate)
    )
    eoq_params = _build_policy_params(
        opening=F.col("reorder_point") + F.col("eoq"),
        trigger=F.col("reorder_point"),
        target=F.lit(0.0),
        minimum=F.col("eoq"),
        usual_transit=reorder.transit_weeks(lead_days, rule),
        counts_open_orders=True,
    )
    ordering_cost = (
        policy.order_cost * F.col("order_count") * WEEKS_PER_YEAR / F.col("week_count")
    )
    return _with_backtest_metrics(skus, eoq_params).select(
        "sku_id",
        "reorder_point",
        "eoq",
        "week_count",
        "order_count",
        "fill_rate",
        "avg_stock",
        (ordering_cost + policy.holding_rate * unit_cost * F.col("avg_stock")).alias(
            "annual_cost"
        ),
    )


def _collect_sku_histories(
    panel: DataFrame, rule: ReorderRule | None, *aggregates: Column
) -> DataFrame:
    """Collect weekly records into one row per SKU. Without a rule, their lead times are ignored."""
    week = F.col("week_start_date")
    transit_weeks = (
        reorder.transit_weeks(F.col("lead_time_days"), rule) if rule else F.lit(0)
    )
    record = F.struct(
        week_number(week).cast("int").alias("week"),
        coalesce_zero("qty_used").alias("demand"),
        coalesce_zero(transit_weeks).alias("transit"),
    )
    return panel.groupBy("sku_id").agg(
        F.collect_list(record).alias("records"),
        F.min(week).alias("first_week"),
        (week_number(F.max(week)) - week_number(F.min(week)) + 1).alias("week_count"),
        F.sum("qty_used").alias("total_demand"),
        *aggregates,
    )


def _build_policy_params(
    opening: Column,
    trigger: Column,
    target: Column,
    minimum: Column,
    usual_transit: Column,
    counts_open_orders: bool,
) -> Column:
    """Build the struct of policy parameters passed to the simulation.

    Below ``trigger``, the policy orders up to ``target``, with a quantity of at least ``minimum``.
    """
    return F.struct(
        week_number(F.col("first_week")).alias("first_week"),
        "week_count",
        opening.alias("opening"),
        trigger.alias("trigger"),
        target.alias("target"),
        minimum.alias("minimum"),
        usual_transit.alias("usual_transit"),
        F.lit(counts_open_orders).alias("counts_open_orders"),
    )


def _trigger_target_params(rule: ReorderRule) -> Column:
    return _build_policy_params(
        opening=F.col("opening_stock"),
        trigger=F.col("trigger_level") - NEGLIGIBLE_QTY,
        target=F.col("target_level"),
        minimum=coalesce_zero("min_order_qty"),
        usual_transit=reorder.transit_weeks(F.col("lead_time_avg_days"), rule),
        counts_open_orders=False,
    )


def _with_backtest_metrics(skus: DataFrame, ordering: Column) -> DataFrame:
    simulated = skus.withColumn(
        "totals", _apply_simulation_udf(_ledger_totals, _TOTALS_TYPE, ordering)
    )
    return simulated.withColumns(
        {
            "fill_rate": F.col("totals.qty_used") / F.col("total_demand"),
            "avg_stock": F.col("totals.stock_weeks") / F.col("week_count"),
            "order_count": F.col("totals.order_count"),
        }
    )


def _apply_simulation_udf(func: Callable, return_type: str, ordering: Column) -> Column:
    return F.arrow_udf(func, return_type)("records", ordering)


def _weekly_ledgers(records: pa.Array, ordering: pa.Array) -> pa.Array:
    offsets, ledger = _simulate_batch(records, ordering)
    entries = pa.StructArray.from_arrays(
        [ledger[name] for name in _LEDGER_FIELDS], _LEDGER_FIELDS
    )
    return pa.ListArray.from_arrays(offsets, entries)


def _ledger_totals(records: pa.Array, ordering: pa.Array) -> pa.Array:
    offsets, ledger = _simulate_batch(records, ordering)
    weekly_metrics = (
        ledger["qty_used"],
        ledger["ending_stock"],
        (ledger["order_qty"] > 0).astype("int64"),
    )
    totals = [np.add.reduceat(values, offsets[:-1]) for values in weekly_metrics]
    return pa.StructArray.from_arrays(
        totals, ["qty_used", "stock_weeks", "order_count"]
    )


def _fields(structs: pa.StructArray) -> dict[str, np.ndarray]:
    return {
        field.name: values.to_numpy(zero_copy_only=False)
        for field, values in zip(structs.type, structs.flatten())
    }


def _simulate_batch(
    records: pa.Array, ordering: pa.Array
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Simulate a batch of SKUs and return per-SKU offsets and the concatenated ledger arrays."""
    params = _fields(ordering)
    history = _fields(records.flatten())
    offsets = np.concatenate([[0], np.cumsum(params["week_count"])])
    ledger = {name: np.zeros(offsets[-1]) for name in _LEDGER_FIELDS}
    demand, beginning_stock, qty_received, qty_used, ending_stock, order_qty = (
        ledger.values()
    )

    record_idx = np.repeat(
        offsets[:-1] - params["first_week"], pc.list_value_length(records)
    )
    record_idx += history["week"]
    demand[record_idx] = history["demand"]
    transit_weeks = np.repeat(params["usual_transit"], params["week_count"])
    has_lead_time = history["transit"] > 0
    transit_weeks[record_idx[has_lead_time]] = history["transit"][has_lead_time]

    on_order = np.zeros(len(ordering))
    for week in range(params["week_count"].max(initial=0)):
        sku_idx = np.flatnonzero(params["week_count"] > week)
        row_idx = offsets[sku_idx] + week
        beginning_stock[row_idx] = (
            ending_stock[row_idx - 1] if week else params["opening"]
        )
        on_hand = beginning_stock[row_idx] + qty_received[row_idx]
        qty_used[row_idx] = np.minimum(demand[row_idx], on_hand)
        ending_stock[row_idx] = on_hand - qty_used[row_idx]
        on_order[sku_idx] -= qty_received[row_idx]

        inventory_position = (
            ending_stock[row_idx]
            + on_order[sku_idx] * params["counts_open_orders"][sku_idx]
        )
        needs_reorder = inventory_position < params["trigger"][sku_idx]
        sku_idx = sku_idx[needs_reorder]
        row_idx = row_idx[needs_reorder]
        order_qty[row_idx] = np.maximum(
            params["minimum"][sku_idx],
            params["target"][sku_idx] - ending_stock[row_idx],
        )
        on_order[sku_idx] += order_qty[row_idx]
        row_idx = row_idx[row_idx + transit_weeks[row_idx] < offsets[sku_idx + 1]]
        qty_received[row_idx + transit_weeks[row_idx]] += order_qty[row_idx]
    return offsets, ledger
