"""Tests for surplus order cuts against a reference loop over days and orders."""

import math
import random

from pyspark.sql import functions as F

from stockloom.operators.surplus import surplus_order_cuts
from tests.helpers import assert_same_rows, day, make_df, collect_sorted

SKU_SCHEMA = (
    "sku_id string, avg_weekly_demand double, reorder_point double, current_stock double, "
    "unit_cost double"
)
ORDER_SCHEMA = (
    "order_id long, sku_id string, supplier_id long, order_date date, lead_time_days double, "
    "open_qty double"
)


def collect_order_cuts(spark, skus, orders):
    input_dfs = make_df(spark, SKU_SCHEMA, skus), make_df(spark, ORDER_SCHEMA, orders)
    return collect_sorted(surplus_order_cuts(*input_dfs, F.lit(day(0))))


def test_only_quantity_within_limit_is_added_to_projected_stock(spark):
    skus = [
        ("S", 14, 40, 90, 3),
        ("absent", 14, 40, None, 3),
        ("no lead time", 14, None, 90, 3),
    ]
    orders = [
        (1, "S", 7, day(-9), None, 10),
        (2, "S", 7, day(-1), 1.5, 30),
        (3, "S", None, day(0), 6, 10),
        (4, "S", 8, day(0), 5.1, 4),
        *((5 + i, sku[0], 7, day(0), 1, 999) for i, sku in enumerate(skus[1:])),
    ]
    assert collect_order_cuts(spark, skus, orders) == [
        (2, "S", 7, day(1), 30, 98, 28, 84),
        (4, "S", 8, day(6), 4, 100, 4, 12),
    ]
    assert collect_order_cuts(spark, skus, []) == []


def test_cuts_match_reference_implementation_on_skewed_orders(spark, as_on_a_cluster):
    rng = random.Random(0)
    skus = [
        ("busy", 21_000, 2_000, 10, 2),
        ("idle", 0, 0, 0, None),
        ("owing", 70, 30, -50, 1),
    ]
    skus += [("over", 7, 10, 60, 5), ("fast", 7_000, 20, 5, 1)]
    skewed_sku_ids = ["busy"] * 40 + [sku[0] for sku in skus]
    orders = [
        (
            i,
            rng.choice(skewed_sku_ids),
            1,
            day(-i % 9 - 8),
            rng.choice([0, 9.5, 70]),
            rng.randrange(60),
        )
        for i in range(3000)
    ]
    expected = []
    for sku_id, weekly_demand, reorder_point, stock, unit_cost in skus:
        sku_orders = [order for order in orders if order[1] == sku_id]
        for day_offset in range(1, 71):
            stock = max(stock - weekly_demand / 7, 0)
            for order_id, _, supplier_id, order_date, lead_time_days, qty in sku_orders:
                if (
                    max((order_date - day(0)).days + math.ceil(lead_time_days), 1)
                    == day_offset
                ):
                    cut_qty = min(max(stock + qty - 2.5 * reorder_point, 0), qty)
                    row = (
                        order_id,
                        sku_id,
                        supplier_id,
                        day(day_offset),
                        qty,
                        stock,
                        cut_qty,
                        unit_cost and cut_qty * unit_cost,
                    )
                    expected += [row] * (cut_qty > 0)
                    stock += qty - cut_qty
    assert {row[1] for row in expected} == set(skewed_sku_ids)
    assert_same_rows(collect_order_cuts(spark, skus, orders), expected)
