"""Tests for marts built from the seven-SKU panel against hand-calculated values."""

from stockloom import Policy
from stockloom.models.seasonal import demand_trend_season_fit
from stockloom.operators import (
    expiry,
    health,
    pareto,
    sku,
    staging,
    suppliers,
    trends,
    usage,
)
from stockloom.operators.ordered import grand_total
from stockloom.plans.releases import ReleaseStore
from tests.helpers import history, make_panel, collect_sorted, week


def collect_rounded(df, *columns):
    return [
        tuple(round(value, 4) if isinstance(value, float) else value for value in row)
        for row in collect_sorted(df, *columns)
    ]


def test_sku_summary(small_panel):
    summary_df = sku.sku_summary_final(small_panel).cache()
    reorder_cols = (
        "avg_weekly_demand",
        "demand_std",
        "safety_stock",
        "reorder_point",
        "eoq",
    )
    assert collect_rounded(summary_df, "sku_id", *reorder_cols) == [
        ("S1", 100, 16.3299, 26.9444, 126.9444, 6244.998),
        ("S2", 25, 5.7735, 13.4722, 63.4722, 3605.5513),
        ("S3", 1.5, 0.5774, 0.9526, 2.4526, 1081.6654),
        ("S4", 13.3333, 5.7735, 16.5, 56.5, 4560.7017),
        ("S5", 8, None, 0, 16, 3532.7043),
        ("S6", 0, 0, 0, 0, None),
        ("S7", 5, 0, 0, 5, 1974.8418),
    ]
    stock_cols = ("current_stock", "turnover_ratio", "days_of_stock_remaining")
    classification_cols = (
        "cum_pct_value",
        "abc_class",
        "is_slow_mover",
        "stock_status",
    )
    assert collect_rounded(summary_df, "sku_id", *stock_cols, *classification_cols) == [
        ("S1", 50, 3.3333, 3.5, 0.8, "A", False, "Understock"),
        ("S2", 80, 1.1111, 22.4, 0.95, "B", False, "Optimal"),
        ("S3", 50, 0.1143, 233.3333, 0.996, "C", True, "Overstock"),
        ("S4", None, 2.1818, None, 0.97, "C", False, "Optimal"),
        ("S5", 16, 0.5, 14, 1, "C", False, "Optimal"),
        ("S6", 10, 0, None, 1, "C", True, "Overstock"),
        ("S7", 0, None, 0, 0.99, "C", False, "Understock"),
    ]


def test_sku_summary_applies_custom_policy(small_panel):
    policy = Policy(service_z=0, order_cost=50, holding_rate=0.13, class_a_share=0.5)
    s1_summary_df = sku.sku_summary_final(small_panel, policy).filter("sku_id = 'S1'")
    assert collect_rounded(s1_summary_df, "reorder_point", "eoq", "abc_class") == [
        (100, 141.4214, "B")
    ]


def test_demand_threshold(small_panel):
    assert collect_sorted(
        sku.demand_percentile(sku.sku_summary(small_panel), 0.25)
    ) == [(3.25,)]


def test_executive_kpis(small_panel):
    kpis_df = health.executive_kpis(sku.sku_summary(small_panel))
    assert collect_rounded(kpis_df) == [(week(3), 7, 6, 27800, 2, 33.3333, 2)]


def test_supplier_performance(small_panel):
    assert collect_rounded(suppliers.supplier_performance(small_panel)) == [
        (1, 3, 9.3333, 3.6515, 16),
        (2, 3, 10.8182, 6.5394, 21),
        (3, 1, 14, None, 14),
    ]


def test_weekly_trend(small_panel):
    assert collect_sorted(
        trends.weekly_trend(staging.stage_inventory(small_panel))
    ) == [
        (week(0), 136, None, 62250, 1, 6),
        (week(1), 177, None, 32550, 1, 6),
        (week(2), 116, None, 51950, 1, 6),
        (week(3), 145, None, 27800, 1, 6),
    ]


def test_expiry_risk_at_latest_and_historical_as_of_dates(small_panel):
    staged_df = staging.stage_inventory(small_panel)
    risk_df = expiry.expiry_risk(staged_df)
    columns = ("sku_id", "days_to_expiry", "potential_loss_value", "expiry_bucket")
    assert collect_sorted(risk_df, *columns) == [
        ("S1", 30, 10000, "0-30 hari"),
        ("S2", 180, 12000, "90+ hari"),
        ("S5", 0, 800, "Expired"),
    ]
    assert collect_sorted(expiry.expiry_aging(risk_df, by=(), within_days=0)) == [
        ("Expired", 1, 16, 800)
    ]
    assert collect_sorted(expiry.expiry_risk(staged_df, as_of=week(2)), *columns) == [
        ("S1", 37, 30000, "31-60 hari"),
        ("S2", 187, 16500, "90+ hari"),
    ]


def test_usage_trend_filters_by_sku_id(small_panel):
    assert collect_sorted(usage.sku_usage_trend(small_panel, ["S5", "s4"])) == [
        ("S5", week(3), None, 8)
    ]


def test_each_sku_attribute_uses_latest_non_null_value(spark):
    sku_history = history(
        "S",
        sku_name=["old", "new", None],
        warehouse_id=["north", "south", "north"],
        supplier_id=[1, None, None],
        unit_cost=[5, 7, 6],
    )
    attribute_cols = (
        "sku_name",
        "category",
        "warehouse_id",
        "supplier_id",
        "unit_cost",
    )
    assert collect_sorted(
        sku.sku_aggregates(make_panel(spark, sku_history)), *attribute_cols
    ) == [("new", None, "north", 1, 6)]


def test_constant_usage_has_zero_stddev_regardless_of_partitioning(spark):
    constant_histories = [
        history(f"S{i}", qty_used=[i + 0.5] * 150, lead_time_days=7) for i in range(40)
    ]
    panel_df = make_panel(spark, *constant_histories).repartition(7)
    assert set(
        collect_sorted(sku.sku_summary(panel_df), "demand_std", "safety_stock")
    ) == {(0, 0)}
    assert collect_sorted(demand_trend_season_fit(panel_df)) == []


def test_stock_history_with_current_stock_and_threshold(small_panel):
    skus_df = sku.attach_current_stock(
        sku.sku_aggregates(small_panel), staging.latest_snapshot(small_panel)
    )
    result_df = sku.attach_demand_threshold(skus_df).filter(
        "sku_id IN ('S1', 'S4', 'S7')"
    )
    history_cols = ("weeks_stockout_count", "weeks_recorded", "avg_stock_level")
    assert collect_rounded(
        result_df, "sku_id", *history_cols, "current_stock", "demand_threshold"
    ) == [
        ("S1", 0, 4, 120, 50, 3.25),
        ("S4", 0, 3, 18.3333, None, 3.25),
        ("S7", 4, 4, 0, 0, 3.25),
    ]


def test_abc_class_shares(small_panel):
    assert collect_rounded(pareto.abc_shares(staging.stage_inventory(small_panel))) == [
        ("A", 1, 0.1429, 0.8, 0.3597),
        ("B", 1, 0.1429, 0.15, 0.4317),
        ("C", 5, 0.7143, 0.05, 0.2086),
    ]


def test_attaches_abc_class_and_grand_total(small_panel):
    values_df = pareto.sku_values(small_panel)
    classes_df = pareto.abc_classify(values_df).filter("sku_id != 'S1'")
    result_df = pareto.attach_abc(values_df.filter("sku_id < 'S3'"), classes_df)
    total_col = grand_total(pareto.sku_values(small_panel), "total_value_used")
    assert collect_sorted(result_df, "sku_id", "abc_class", total_col) == [
        ("S1", None, 1e5),
        ("S2", "B", 1e5),
    ]


def test_stock_health_and_idle_capital(small_panel):
    skus_df = sku.flag_slow_movers(sku.sku_summary(small_panel, labels=["category"]))
    assert collect_sorted(health.stock_health(skus_df)) == [
        ("Optimal", "14-30", 2),
        ("Optimal", "unknown", 1),
        ("Overstock", "60+", 1),
        ("Overstock", "unknown", 1),
        ("Understock", "<7", 2),
    ]
    assert collect_rounded(health.idle_capital(skus_df)) == [
        ("metal", 1, 5000, 0.1143),
        ("pack", 1, 0, 0),
    ]


def test_preview_starts_with_earliest_week(small_panel):
    preview_keys = [row[:2] for row in staging.preview(small_panel).collect()]
    assert preview_keys == [(week(0), f"S{n}") for n in "123467"] + [
        (week(1), f"S{n}") for n in "1234"
    ]


def test_star_schema_joins_facts_to_sku_supplier_and_week(spark, tmp_path, small_panel):
    facts = collect_rounded(
        ReleaseStore(spark, str(tmp_path)).publish(small_panel).star()
    )
    sku_attributes = ("A", "Understock", False, 400, 0, "0-30 hari")
    supplier_attributes = (9.3333, 3.6515)
    assert facts[0] == (
        week(0),
        "S1",
        1,
        100,
        40_000,
        *sku_attributes,
        *supplier_attributes,
        136,
    )
    assert len(facts) == 24
