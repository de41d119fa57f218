"""Tests for stock ledgers, backtests and order quantities using hand-calculated cases."""

import pytest
from stockloom.operators import backtest, expiry, ledger, movements, replenishment, sku
from tests.helpers import (
    day,
    make_df,
    history,
    timestamp_at,
    make_panel,
    collect_sorted,
    table,
    week,
)

PLANNING_SCHEMA = (
    "sku_id string, base_demand double, lead_time_avg_days double, min_order_qty long"
)


def test_unmet_demand_is_not_backordered(spark):
    flows = history("S", qty_received=[0, None, 20, 0], demand=[4, 9, 5, 15])
    opening_df = make_df(spark, "sku_id string, opening_stock double", [("S", 10)])
    ledger_df = ledger.stock_ledger(table(spark, "planned_flows", flows), opening_df)
    assert collect_sorted(
        ledger_df, "week_start_date", "qty_used", "ending_stock", "unmet_demand"
    ) == [
        (week(0), 4, 6, 0),
        (week(1), 6, 0, 3),
        (week(2), 5, 15, 0),
        (week(3), 15, 0, 0),
    ]


def test_backtest_reorders_until_stock_recovers(spark):
    panel = make_panel(
        spark, history("S", qty_used=[10, 10, 60, 10, 10, 10], lead_time_days=14)
    )
    levels_df = ledger.policy_levels(
        make_df(spark, PLANNING_SCHEMA, [("S", 10, 14, 30)])
    )
    assert collect_sorted(
        backtest.backtest_policy(panel, levels_df).drop("sku_id")
    ) == [
        (week(0), 10, 39, 0, 10, 29, 30),
        (week(1), 10, 29, 0, 10, 19, 35),
        (week(2), 60, 19, 30, 49, 0, 54),
        (week(3), 10, 0, 35, 10, 25, 30),
        (week(4), 10, 25, 54, 10, 69, 0),
        (week(5), 10, 69, 30, 10, 89, 0),
    ]


def test_backtest_fills_missing_weeks_and_sums_orders_due_in_same_week(spark):
    snapshots = history(
        "S", weeks=[0, 3], qty_used=[39, None], lead_time_days=[21, None]
    )
    levels_df = ledger.policy_levels(
        make_df(spark, PLANNING_SCHEMA, [("S", 10, 14, None)])
    )
    backtest_df = backtest.backtest_policy(make_panel(spark, snapshots), levels_df)
    assert collect_sorted(
        backtest_df, "week_start_date", "qty_received", "order_qty"
    ) == [
        (week(0), 0, 54),
        (week(1), 0, 54),
        (week(2), 0, 54),
        (week(3), 108, 0),
    ]


def make_skus_with_min_order_qty(spark, min_order_qtys):
    histories = [
        history(
            f"S{n}",
            qty_used=[10 * (n + 1)],
            unit_cost=5_000 / (n + 1),
            min_order_qty=min_qty,
        )
        for n, min_qty in enumerate(min_order_qtys)
    ]
    return sku.sku_summary(make_panel(spark, *histories))


@pytest.mark.parametrize("share", [0.1, 0.5, 1.0])
def test_constrained_eoq_spends_exact_budget(spark, share):
    skus_df = make_skus_with_min_order_qty(spark, [None, 700, 900, 10**6, 50])
    eoq_df = replenishment.budget_constrained_eoq(skus_df, share)
    rows = eoq_df.join(skus_df, "sku_id").fillna(0).collect()
    min_cost, budget_cost, unconstrained_cost = (
        sum(row[qty_col] * row.unit_cost for row in rows)
        for qty_col in ("min_order_qty", "budget_qty", "free_qty")
    )
    assert budget_cost - min_cost == pytest.approx(
        share * (unconstrained_cost - min_cost)
    )
    assert all(row.min_order_qty <= row.budget_qty <= row.free_qty for row in rows)


def test_shadow_price_is_zero_when_all_skus_are_at_min_order_qty(spark):
    eoq_df = replenishment.budget_constrained_eoq(
        make_skus_with_min_order_qty(spark, [10**6])
    )
    assert collect_sorted(eoq_df) == [("S0", 1e6, 1e6, 0)]


def test_stock_is_allocated_to_newest_lots_and_expires_if_unused(spark):
    panel = make_panel(spark, history("S", qty_used=[7], ending_stock=45))
    # Each lot is (received day, quantity, expiry day, unit cost).
    lots = [(-30, 50, -5, 1), (-20, 10, 4, 10), (-10, 10, 4, 100)]
    lots += [(-5, 10, None, 7), (6, 10, 99, 7)]
    receipts = [
        {
            "receipt_id": receipt_id,
            "sku_id": "S",
            "received_at": timestamp_at(received_day),
            "qty_received": qty,
            "expiry_date": None if expiry_day is None else day(expiry_day),
            "unit_cost": cost,
        }
        for receipt_id, (received_day, qty, expiry_day, cost) in enumerate(
            [*lots, (7, 500, 8, 1)]
        )
    ]
    on_hand_df = expiry.lots_on_hand(
        panel, table(spark, "goods_receipts", receipts * 2)
    )
    assert collect_sorted(on_hand_df, "receipt_id", "qty_on_hand") == list(
        enumerate([5, 10, 10, 10, 10])
    )
    # Four days of demand consume 4 units of lot 1 before expiry. Lots 0 and 2 expire in full.
    assert collect_sorted(expiry.expected_expiry_waste(on_hand_df, panel)) == [
        ("S", 35, 21, 5 + 60 + 1000)
    ]


def test_weekly_panel_covers_requested_date_range(spark):
    movement_rows = [
        {
            "movement_id": movement_id,
            "sku_id": "S",
            "moved_at": timestamp_at(days),
            "qty_used": 2,
        }
        for movement_id, days in [(1, -1), (2, 6), (2, 6), (3, 14)]
    ]
    movements_df = table(spark, "stock_movements", movement_rows)
    skus_df = table(spark, "sku_master", [{"sku_id": "S"}])
    assert collect_sorted(
        movements.weekly_panel(movements_df, skus_df, span=(day(2), day(13)))
    ) == [
        ("S", week(0), 1, 0, 2),
        ("S", week(1), 0, 0, 0),
    ]


def test_replenishment_priority_breaks_ties_by_sku_id(spark, as_on_a_cluster):
    values = [3 + (n * 7 % 11) / 10 for n in range(60)]
    sku_ids = [f"S{n:02d}" for n in range(30)]
    histories = [
        history(s, qty_used=values, lead_time_days=values, ending_stock=1)
        for s in sku_ids
    ]
    skus_df = sku.sku_summary(make_panel(spark, *histories).repartition(7))
    plan_df = replenishment.replenishment_plan(skus_df)
    assert collect_sorted(plan_df, "priority", "sku_id") == list(
        enumerate(sku_ids, start=1)
    )
