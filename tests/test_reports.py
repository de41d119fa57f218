"""Tests for built-in reports using small inputs and hand-calculated results."""

import math
from datetime import date

import pytest

from stockloom.queries.catalog import all_queries
from tests.awkward_data import write_tables
from tests.helpers import (
    HEADER,
    assert_same_rows,
    csv_line,
    day,
    history,
    timestamp_at,
    collect_sorted,
    week,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on SKU histories and optional extra tables."""

    def run_query(name, *histories, **tables):
        panel_rows = [row for rows in histories for row in rows]
        data_dir = write_tables(tmp_path, {"inventory_weekly": panel_rows, **tables})
        return collect_sorted(all_queries()[name](spark, data_dir))

    return run_query


def make_order(order_id, order_day, qty, lead_days=None, sku_id="A"):
    keys = {
        "order_id": order_id,
        "sku_id": sku_id,
        "supplier_id": 1,
        "order_date": day(order_day),
    }
    return keys | {"order_qty": qty, "lead_time_days": lead_days}


def make_lot(receipt_id, received_day, qty, order_id=None, sku_id="A", **extra_fields):
    keys = {"receipt_id": receipt_id, "order_id": order_id, "sku_id": sku_id}
    return (
        keys
        | {"received_at": timestamp_at(received_day), "qty_received": qty}
        | extra_fields
    )


def test_tuning_selects_smallest_sufficient_safety_factor(report):
    tuned = report(
        "tune_safety_factor",
        history("A", qty_used=[30]),
        history("B", qty_used=[104, 0]),
        history("C", qty_used=[0]),
        sku_master=[
            {"sku_id": sku, "supplier_id": 1, "base_demand": 10} for sku in "ABC"
        ],
        supplier_terms=[{"supplier_id": 1, "lead_time_avg_days": 7}],
    )
    assert_same_rows(tuned, [("A", 2.5, True, 1, 2.5, 1), ("B", 4, False, 0.5, 36, 1)])


def test_eoq_backtest_accounts_for_open_orders(report):
    # Weekly stock levels: 35, 25, 15 (order placed), 5, 20.
    snapshots = history("A", qty_used=[10] * 5, lead_time_days=14, unit_cost=1_248_000)
    assert_same_rows(
        report("backtest_eoq_policy", snapshots),
        [("A", 20, 25, 5, 1, 1, 20, 6_552_000)],
    )


def test_scorecard_caps_receipts_at_order_qty_and_skips_orders_not_due(report):
    scorecard = report(
        "supplier_scorecard",
        purchase_orders=[
            make_order(1, 0, 10, 4.5),
            make_order(2, 0, 10, 5),
            make_order(3, 0, 20, 5),
            make_order(4, 0, 99, 30),
        ],
        goods_receipts=[
            make_lot(1, 5, 12, 1),
            make_lot(2, 3, 4, 2),
            make_lot(3, 9, 4, 2),
            make_lot(4, -1, 9, 3),
        ]
        * 2,
    )
    assert_same_rows(scorecard, [(1, 3, 0.45, 2 / 3, 1 / 3, 4, math.sqrt(2))])


def test_abc_migration_counts_class_transitions_between_years(report):
    migrations = report(
        "abc_migration",
        history("falls", weeks=[0, 52], qty_used=[80, 15], unit_cost=1),
        history("rises", weeks=[0, 52], qty_used=[15, 80], unit_cost=1),
        history("ends", weeks=[0], qty_used=5, unit_cost=1),
        history("starts", weeks=[52], qty_used=5, unit_cost=1),
    )
    transitions = [("A", "B"), ("B", "A"), ("C", "none"), ("none", "C")]
    assert migrations == [(2025, *transition, 1) for transition in transitions]


def test_abc_classes_are_computed_per_warehouse(report):
    classes = report(
        "abc_by_warehouse",
        history("A", qty_used=[8, 1], warehouse_id=["north", None], unit_cost=1),
        history("B", qty_used=[2, 9], warehouse_id=["north", None], unit_cost=1),
    )
    assert classes == [
        (None, "A", 1, 1, "C"),
        (None, "B", 9, 0.9, "B"),
        ("north", "A", 8, 0.8, "A"),
        ("north", "B", 2, 1, "C"),
    ]


def test_xyz_class_thresholds_are_inclusive(report):
    matrix = report(
        "abc_xyz_matrix",
        history("half", qty_used=[1, 2, 3], unit_cost=10, ending_stock=[0, 0, 1]),
        history("whole", qty_used=[0, 10, 20], unit_cost=1),
        history("erratic", qty_used=[0, 0, 9], unit_cost=1),
        history("new", qty_used=[1], unit_cost=1),
    )
    assert matrix == [
        ("A", "X", 1, 60, 2),
        ("B", "Y", 1, 30, 0),
        ("C", "Z", 1, 9, 0),
        ("C", "unknown", 1, 1, 0),
    ]


def test_validation_reports_violation_type_and_magnitude(report):
    common_fields = {
        "sku_name": "a",
        "warehouse_id": "w",
        "supplier_id": 1,
        "unit_cost": 1,
    }
    snapshots = history(
        "A",
        weeks=[0, 1, 4],
        beginning_stock=[10, 6, 0],
        qty_received=[0, 0, 5],
        qty_used=[5.25, 7, 0],
        ending_stock=[5, -1, 9],
        category=["c", "c", None],
        expiry_date=["", None, "2024-02-30"],
        lead_time_days=7,
        min_order_qty=1,
        **common_fields,
    )
    assert [row[1:] for row in report("validate_panel", snapshots)] == [
        (week(1), "broken_carry", 1),
        (week(1), "negative_stock", -1),
        (week(4), "bad_expiry", None),
        (week(4), "gap", 2),
        (week(4), "missing_value", 1),
        (week(4), "unbalanced", 4),
    ]


def test_csv_load_audit_accounts_for_every_line(report):
    # The malformed lines are synthetic test data.
    first_file = [
        HEADER,
        None,
        "a,b",
        csv_line(sku_id=""),
        csv_line(qty_used="1e3"),
        csv_line(),
    ]
    texts = [("first", text) for text in first_file] + [("second", csv_line())]
    lines = [
        {"line_id": n, "file_name": name, "line_text": text}
        for n, (name, text) in enumerate(texts)
    ]
    audit = report("csv_load_audit", inventory_csv_lines=lines)
    assert audit == [("first", 6, 2, 1, 1, 1, 1, 0), ("second", 1, 0, 0, 0, 0, 0, 1)]


def test_scd2_version_starts_on_change_but_not_on_null_or_gap(report):
    costs = history(
        "A", weeks=[0, 1, 5, 6, 7], unit_cost=[1, None, 1, 2, 1], warehouse_id="w"
    )
    assert report("sku_attribute_history", costs) == [
        ("A", week(0), week(6), "w", None, 1, 3),
        ("A", week(6), week(7), "w", None, 2, 1),
        ("A", week(7), None, "w", None, 1, 1),
    ]


def test_dead_stock_is_flagged_after_182_idle_days(report):
    rows = report(
        "dead_stock",
        history("dead", weeks=[0, 26], qty_used=[1, 0], ending_stock=4, unit_cost=3),
        history("nearly", weeks=[1, 26], qty_used=[1, 0], ending_stock=4),
        history("never used", weeks=[-1, 26], ending_stock=2),
        history("empty", weeks=[0, 26], ending_stock=0),
    )
    assert rows == [
        ("dead", None, 4, week(0), 182, 12),
        ("never used", None, 2, None, 189, None),
    ]


def test_stock_status_history_has_no_lookahead(report):
    snapshots = history(
        "A", qty_used=[10, 10, 40], ending_stock=[26, 10, 30], lead_time_days=7
    )
    assert_same_rows(
        [row[1:] for row in report("stock_status_history", snapshots)],
        [
            (week(0), 26, 10, "Overstock", None),
            (week(1), 10, 10, "Optimal", "Overstock"),
            (week(2), 30, 20 + 1.65 * math.sqrt(300), "Understock", "Optimal"),
        ],
    )


def test_overdue_orders_include_old_and_long_lead_time_orders(report):
    overdue = report(
        "overdue_orders",
        history("A", weeks=[0]),
        purchase_orders=[
            make_order(1, -194, 10, 7),
            make_order(2, -65, 10, 70),
            make_order(3, -64, 10, 70),
            make_order(4, -300, 10, 7),
        ],
        goods_receipts=[
            make_lot(1, 0, 4, 2),
            make_lot(2, -1, 10, 4),
            make_lot(3, 7, 10, 1),
        ],
    )
    assert [(row[0], *row[-3:]) for row in overdue] == [
        (1, 10, 193, "none"),
        (2, 6, 1, "partial"),
    ]


def test_aging_buckets_sum_to_stock_on_hand(report):
    age_buckets = report(
        "stock_aging",
        history("A", ending_stock=[20], unit_cost=2),
        history("no lots", ending_stock=[3], unit_cost=10),
        history("negative", ending_stock=[-5], unit_cost=1),
        goods_receipts=[
            make_lot(1, -24, 8, unit_cost=1),
            make_lot(2, 6, 7, unit_cost=3),
            make_lot(3, 7, 50),
        ],
    )
    assert age_buckets == [
        ("30-90", 1, 8, 8),
        ("<30", 1, 7, 21),
        ("untraced", 0, 8, 40),
    ]


def test_exposure_attributes_full_sku_history_to_current_supplier(report):
    common_fields = {"lead_time_days": 7, "unit_cost": 2}
    exposure = report(
        "supplier_exposure",
        history("A", supplier_id=[1, 2], qty_used=15, ending_stock=11, **common_fields),
        history(
            "B", supplier_id=[1, None], qty_used=5, ending_stock=5, **common_fields
        ),
    )
    assert exposure == [(1, 1, 0, 0, 0.25), (2, 1, 1, 8, 0.75)]


def test_lead_time_percentiles_are_interpolated(report):
    drift = report(
        "supplier_lead_time_drift",
        history("A", supplier_id=1, lead_time_days=[4, 4, None, 6, 16]),
        supplier_terms=[{"supplier_id": 1, "lead_time_avg_days": 6}],
    )
    assert_same_rows(drift, [(1, JANUARY, 4, 7.5, 5, 13, 6, 0.25)])


def test_tied_suppliers_share_rank_and_null_metrics_rank_last(report):
    lead_times = {1: [4, 6], 2: [5, 5], 3: [9], 4: [None], None: [1, 1]}
    ranking = report(
        "supplier_ranking",
        *(
            history(f"S{n}", supplier_id=n, lead_time_days=days)
            for n, days in lead_times.items()
        ),
    )
    assert [(row[0], *row[-2:]) for row in ranking] == [
        (1, 1, 2),
        (2, 1, 1),
        (3, 3, 3),
        (4, 4, 3),
    ]


def test_cube_distinguishes_null_groups_from_totals(report):
    cube = report(
        "weekly_trend_cube",
        history("A", qty_used=[1], category="c", warehouse_id="w"),
        history("B", qty_used=[2], warehouse_id="w"),
    )
    assert [row[1:5] for row in cube] == [
        ("all", None, None, 3),
        ("both", None, "w", 2),
        ("both", "c", "w", 1),
        ("category", None, None, 2),
        ("category", "c", None, 1),
        ("warehouse", None, "w", 3),
    ]


def test_turnover_is_annualized(report):
    snapshots = history(
        "A", qty_used=[10, 20, None], ending_stock=[120, 140, 999], unit_cost=2
    )
    assert_same_rows(
        report("annual_turnover", snapshots), [(2024, None, None, 2, 60, 260, 6, 2)]
    )


def test_usage_growth_compares_weekly_rates_year_over_year(report):
    snapshots = history("A", weeks=[0, 1, 52, 56], qty_used=[10, 30, 30, 7])
    assert [row[1:] for row in report("monthly_usage_growth", snapshots)] == [
        (JANUARY, 2, 40, 20, None, None),
        (date(2025, 1, 1), 1, 30, 30, 20, 1.5),
        (date(2025, 2, 1), 1, 7, 7, None, None),
    ]


def test_seasonality_groups_by_month_across_years(report):
    snapshots = history("A", weeks=[0, 52, 3, 4], qty_used=[4, 6, 20, None])
    assert report("seasonal_indices", snapshots) == [
        ("A", 1, 2, 5, 0.5),
        ("A", 2, 1, 20, 2),
    ]
    assert report("usage_heatmap", snapshots) == [(None, 10, 20, *[None] * 10)]


def test_moving_average_windows_span_calendar_weeks(report):
    snapshots = history("A", weeks=[0, 1, 4, 9], qty_used=[10, 20, 0, 50])
    averages = report("demand_moving_average", snapshots)
    assert [row[-2:] for row in averages] == [(1, 10), (2, 15), (2, 10), (1, 50)]
    assert report("moving_average_accuracy", snapshots) == [("A", 2, 12.5, 50, 125)]


def test_intermittent_forecast_divides_demand_size_by_interval(report):
    rates = report(
        "intermittent_demand_forecast",
        history("rare", qty_used=[0, 10, 0, None, 0, 0, 20, 0]),
        history("regular", qty_used=[1, 1, 1, 1, 0]),
    )
    assert_same_rows(rates, [("rare", 7, 2, 11, 2.2, 5)])


def test_reconciliation_identifies_missing_source(report):
    movements = [
        (1, "agrees", 5),
        (1, "agrees", 5),
        (2, "differs", 4),
        (3, "scanned", 1),
    ]
    discrepancies = report(
        "movement_reconciliation",
        *(history(sku, qty_used=[5, 5]) for sku in ("agrees", "differs", "counted")),
        stock_movements=[
            {
                "movement_id": n,
                "sku_id": sku,
                "moved_at": timestamp_at(6),
                "qty_used": qty,
            }
            for n, sku, qty in movements
        ],
    )
    assert [(row[0], *row[-3:]) for row in discrepancies] == [
        ("counted", 5, 0, "no_movements"),
        ("differs", 5, 4, "differs"),
        ("scanned", 0, 1, "no_snapshot"),
    ]


def test_planned_flows_produce_projected_stockouts_and_order_schedule(report):
    stock = history("A", ending_stock=[10], unit_cost=2)
    tables = {
        "planned_flows": history(
            "A", demand=[99, 8, 5, 30], qty_received=[0, 0, None, 1]
        ),
        "sku_master": [{"sku_id": "A", "supplier_id": 1, "min_order_qty": 12}],
        "supplier_terms": [{"supplier_id": 1, "lead_time_avg_days": 21}],
    }
    assert report("projected_stockouts", stock, **tables) == [("A", week(2), 2, 32, 64)]
    assert report("planned_order_schedule", stock, **tables) == [
        ("A", week(2), week(-1), 3, 12, 9, 24, True),
        ("A", week(3), week(0), 20, 20, 0, 40, False),
    ]


def test_lot_consumption_is_fifo_and_excludes_future_receipts(report):
    allocations = report(
        "lot_consumption_trace",
        history("A", qty_used=[3, 9, 4, 2], beginning_stock=5),
        goods_receipts=[
            *[make_lot(2, 13, 6, unit_cost=10)] * 2,
            make_lot(1, 0, 2, unit_cost=1, expiry_date=week(1)),
            make_lot(3, 21, 50),
        ],
    )
    assert [row[1:] for row in allocations] == [
        (week(0), "opening", None, 3, None, None),
        (week(1), "lot", 1, 2, 2, True),
        (week(1), "lot", 2, 5, 50, False),
        (week(1), "opening", None, 2, None, None),
        (week(2), "lot", 2, 1, 10, False),
        (week(2), "untraced", None, 3, None, None),
        (week(3), "lot", 3, 2, None, False),
    ]


def test_price_variance_uses_cost_as_of_receipt_date(report):
    prices = {-1: 7, 0: 12, 13: 9, 14: 20}
    variances = report(
        "purchase_price_variance",
        history("A", unit_cost=[10, None, 20]),
        purchase_orders=[make_order(1, 0, 1)],
        goods_receipts=[
            make_lot(n, n, 2, 1, unit_cost=price) for n, price in prices.items()
        ],
    )
    assert variances == [(1, JANUARY, 4, 1, 82, 80, 2, 4, 0.025)]


def test_rollforward_transfers_value_when_sku_changes_warehouse(report):
    snapshots = history(
        "A",
        weeks=[0, 3],
        warehouse_id=["old", "new"],
        unit_cost=[2, 3],
        qty_received=[4, 1],
        qty_used=[1, 2],
        ending_stock=[10, 8],
    )
    assert report("stock_value_rollforward", snapshots) == [
        ("new", FEBRUARY, 0, 0, 3, 6, 10, 20, -3, 24),
        ("old", JANUARY, 0, 14, 8, 2, 0, 0, 0, 20),
        ("old", FEBRUARY, 20, 0, 0, 0, 0, -20, 0, 0),
    ]


def test_stockout_is_assigned_first_matching_cause(report):
    causes = report(
        "stockout_causes",
        *(history(sku, ending_stock=[0, 0]) for sku in "ABCD"),
        purchase_orders=[
            make_order(1, -99, 10, 3),
            make_order(2, 0, 10, 5.5, "B"),
            make_order(3, 6, 10, 0.5, "C"),
            make_order(4, 0, 10, None, "D"),
            make_order(5, 7, 10, 1, "D"),
        ],
        goods_receipts=[
            make_lot(1, 7, 10, 1),
            *[make_lot(2, 6, 7, 2)] * 2,
            make_lot(3, 1, 11, 4),
        ],
    )
    assert [row[2:] for row in causes] == [
        (2, 1, 10, "late_delivery"),
        (2, 2, 3, "short_delivery"),
        (2, None, None, "ordered_late"),
        (2, 4, 0, "not_ordered"),
    ]


def test_receipts_are_scheduled_in_whole_weeks(report):
    orders = [
        make_order(n, 6, 1, days) for n, days in enumerate([3, 10.5, 17.5, 70, None])
    ]
    schedule = report("schedule_receipts", purchase_orders=orders)
    assert schedule == [
        ("A", week(1), 1, 1),
        ("A", week(2), 2, 2),
        ("A", week(8), 1, 1),
    ]


def test_category_and_supplier_terms_are_left_joined(report):
    stock = history("A", category=["milk", "milk", "steel"], ending_stock=[1, 0, 1])
    terms = [{"category": "milk", "shelf_life_days": 9}]
    stock_with_expiry = report("assign_expiry", stock, category_terms=terms)
    assert [row[-2:] for row in stock_with_expiry] == [
        (9, day(9)),
        (9, None),
        (None, None),
    ]
    skus_with_terms = report(
        "attach_supplier_terms",
        sku_master=[
            {"sku_id": "A", "supplier_id": 1},
            {"sku_id": "B", "supplier_id": 2},
        ],
        supplier_terms=[
            {"supplier_id": 1, "lead_time_avg_days": 7, "lead_time_std_days": 2}
        ],
    )
    assert [row[-2:] for row in skus_with_terms] == [(7, 2), (None, None)]
