"""Small synthetic input tables covering nulls, ties, gaps, duplicates and special characters."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from stockloom.schemas import INPUT_TABLES, PANEL
from tests.helpers import make_arrow_table, day, timestamp_at, week

_WEEKS = range(-6, 58)
_NAMES = [
    '3/4" bolt',
    "salt, fine",
    " padded ",
    "back\\slash\\",
    '"',
    "Ø12 µm",
    "#hash",
    "NULL",
]
_CATEGORIES = ["food", "FOOD", "food ", "metal, sheet"]
_WAREHOUSES = ["north", "Söder"]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    skus = [f"S{i}" for i in range(24)] + ["s1", "É1", "S1 "]

    def choice_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def random_quantity(upper_bound=40):
        return choice_or_null(
            0.0, *(rng.randrange(upper_bound * 2) / 2 for _ in range(3))
        )

    def random_skewed_sku():
        return "S1" if rng.random() < 1 / 3 else rng.choice([*skus, "unknown"])

    def make_snapshot(sku, week_number):
        expiry = str(
            day(7 * week_number + rng.choice([-1, 0, 1, 30, 31, 60, 61, 90, 91]))
        )
        return {
            "week_start_date": week(week_number),
            "sku_id": sku,
            "sku_name": choice_or_null(*_NAMES),
            "category": choice_or_null(*_CATEGORIES),
            "warehouse_id": choice_or_null(*_WAREHOUSES),
            "supplier_id": choice_or_null(1, 1, 2, 3, 9),
            "beginning_stock": random_quantity(),
            "qty_received": random_quantity(),
            "qty_used": random_quantity(),
            "ending_stock": choice_or_null(
                -2.0,
                random_quantity(),
                random_quantity(),
                random_quantity(200),
                random_quantity(200),
            ),
            "unit_cost": choice_or_null(0.0, 50.0, 4_000.0, 900_000.0, 7_000_000.0),
            "lead_time_days": choice_or_null(0.0, 3.0, 7.0, 10.5, 17.5, 70.0),
            "min_order_qty": choice_or_null(0, 10, 500),
            "expiry_date": choice_or_null(
                expiry, expiry, expiry, "", "2025-02-30", "2025-11", "2025-1-05"
            ),
        }

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20

    steady_values = {
        "qty_used": 8.0,
        "unit_cost": 300.0,
        "lead_time_days": 14.0,
        "ending_stock": 16.0,
    }
    sku_overrides = {
        "S2": steady_values | {"supplier_id": 4},
        "S3": steady_values | {"supplier_id": 5},
        "S4": {"qty_used": None},
        "S5": {"qty_used": 0.0, "ending_stock": 12.0},
        "S6": {"unit_cost": None},
        "S7": {"lead_time_days": None, "supplier_id": 6},
        "S8": {"ending_stock": 0.0},
        "S9": {"qty_used": 0.0, "ending_stock": -1.0},
    }
    weeks_by_sku = {
        "S10": _WEEKS[-1:],
        "S11": _WEEKS[:1],
        "S12": _WEEKS[:20],
        "S13": _WEEKS[40:],
    }
    weeks_by_sku |= dict.fromkeys(["S2", "S3", "S5", "S9"], _WEEKS)
    panel = [
        make_snapshot(sku, week_number) | sku_overrides.get(sku, {})
        for sku in skus
        for week_number in weeks_by_sku.get(sku, _WEEKS)
        if sku in weeks_by_sku or rng.random() < 0.93
    ]

    def make_fuzzed_csv_line(row):
        fields = ["" if value is None else str(value) for value in row.values()]
        if rng.random() < 0.3:
            malformed_values = [
                "",
                "1e3",
                "+1",
                " 1",
                "1.",
                ".5",
                "1,5",
                "NaN",
                "1.0",
                "9" * 19,
                "2024-2-5",
            ]
            fields[rng.choice([0, 1, 5, 7, 11, 12])] = rng.choice(malformed_values)
        line = ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if set(field) & set('",') or rng.random() < 0.1
                else field
            )
            for field in fields
        )
        malformed_lines = [
            None,
            "",
            "  ",
            ",".join(PANEL.names),
            line + ",",
            line[:30],
            line + '"',
            "end",
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.2 else line

    orders = [
        {
            "order_id": order_id,
            "sku_id": random_skewed_sku(),
            "supplier_id": choice_or_null(1, 1, 2, 9),
            "order_date": day(rng.randrange(150, 440)),
            "order_qty": random_quantity(),
            "lead_time_days": choice_or_null(0.0, 3.0, 10.5, 17.5, 400.0),
        }
        for order_id in range(200)
    ]

    def make_receipt(receipt_id):
        order = orders[0] if rng.random() < 1 / 3 else rng.choice(orders)
        days = (order["order_date"] - day(0)).days + rng.choice(
            [-70, -1, 0, 3, 11, 18, 56, 57]
        )
        return {
            "receipt_id": receipt_id,
            "order_id": choice_or_null(
                order["order_id"], order["order_id"], order["order_id"], 999
            ),
            "sku_id": random_skewed_sku(),
            "received_at": timestamp_at(days, rng.choice([0, 23])),
            "qty_received": random_quantity(),
            "unit_cost": choice_or_null(0.0, 10.0, 35.0),
            "expiry_date": choice_or_null(
                *(
                    day(7 * _WEEKS[-1] + days_left)
                    for days_left in (-9, 0, 2, 7, 30, 95)
                )
            ),
        }

    def make_scan(movement_id):
        days = rng.randrange(360, 450)
        return {
            "movement_id": movement_id,
            "sku_id": choice_or_null(random_skewed_sku()),
            "warehouse_id": choice_or_null(*_WAREHOUSES),
            "moved_at": timestamp_at(days, rng.choice([0, 23])),
            "recorded_at": timestamp_at(days, rng.choice([23, 24, 25, 500])),
            "qty_received": random_quantity(),
            "qty_used": choice_or_null(-3.0, random_quantity(60), random_quantity(60)),
            "note": choice_or_null("checked"),
        }

    def make_update(update_id):
        return make_snapshot(
            rng.choice([*skus, "new"]), rng.choice([-6, 20, 56, 57, 57, 58])
        ) | {
            "update_id": update_id,
            "changed_at": timestamp_at(410 + rng.randrange(3)),
            "received_at": timestamp_at(413 + rng.randrange(9)),
            "is_delete": rng.random() < 0.5,
        }

    return {
        "inventory_weekly": rng.sample(panel, len(panel)),
        "inventory_csv_lines": [
            {
                "line_id": line_id,
                "file_name": f"file{line_id // 40}.csv",
                "line_text": make_fuzzed_csv_line(
                    make_snapshot(random_skewed_sku(), rng.randrange(60, 63))
                ),
            }
            for line_id in range(300)
        ],
        "snapshot_updates": with_duplicates([make_update(i) for i in range(250)]),
        "stock_movements": with_duplicates([make_scan(i) for i in range(600)]),
        "purchase_orders": orders,
        "goods_receipts": with_duplicates([make_receipt(i) for i in range(400)]),
        "planned_flows": [
            {
                "plan_line_id": plan_line_id,
                "sku_id": random_skewed_sku(),
                "week_start_date": week(rng.randrange(56, 68)),
                "qty_received": random_quantity(),
                "demand": random_quantity(60),
            }
            for plan_line_id in range(400)
        ],
        "sku_master": [
            {
                "sku_id": sku,
                "category": choice_or_null(*_CATEGORIES),
                "supplier_id": choice_or_null(1, 2, 3, 4, 5, 9),
                "base_demand": random_quantity(),
                "min_order_qty": choice_or_null(0, 10, 500),
            }
            for sku in [*skus[1:], "never stocked"]
        ],
        "sku_watchlist": with_duplicates(
            [{"sku_id": choice_or_null(random_skewed_sku())} for _ in range(10)]
        ),
        "supplier_terms": [
            {
                "supplier_id": supplier_id,
                "supplier_name": choice_or_null(*_NAMES),
                "lead_time_avg_days": days,
            }
            for supplier_id, days in {
                1: 10.5,
                2: 17.5,
                3: None,
                4: 3.0,
                5: 70.0,
                77: 7.0,
            }.items()
        ],
        "category_terms": [
            {"category": "food", "shelf_life_days": 30, "order_cost": 900.0},
            {"category": "FOOD", "shelf_life_days": 0, "holding_rate": 0.0},
            {"category": "metal, sheet", "order_cost": 0.0, "holding_rate": 0.1},
        ],
    }


def write_tables(output_dir, tables):
    """Write all input tables as Parquet; those missing from ``tables`` are empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)
