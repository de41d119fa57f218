"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from stockloom.operators import sku, staging
from stockloom.operators.backtest import backtest_eoq_policy
from stockloom.operators.lookups import join_lookup, excluding
from stockloom.operators.usage import demand_moving_average
from stockloom.plans.maintenance import StoredPanel
from stockloom.plans.marts import MartFolder
from stockloom.queries.catalog import all_queries
from stockloom.sources.inputs import read_panel
from stockloom.sources.store import Layout
from tests.helpers import assert_same_rows, collect_sorted


@pytest.fixture
def plan_of(spark, awkward_dir, as_on_a_cluster, capsys):
    def explain(query):
        df = (
            all_queries()[query](spark, awkward_dir)
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


def test_lookup_is_broadcast_only_within_threshold(spark, plan_of):
    df = spark.range(9)
    lookup_df = spark.range(4).selectExpr("id", "id * 2 AS twice")
    broadcast_df, shuffled_df = (
        join_lookup(df, lookup_df, "id", limit) for limit in (4, 3)
    )
    assert "Broadcast" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
        shuffled_df
    )
    assert (
        collect_sorted(broadcast_df)
        == collect_sorted(shuffled_df)
        == [(n, 2 * n if n < 4 else None) for n in range(9)]
    )


def test_anti_join_keys_are_broadcast_only_within_threshold(spark, plan_of):
    df = spark.range(9).selectExpr("-id AS other", "id")
    keys_df = spark.range(4)
    broadcast_df, shuffled_df = (excluding(df, keys_df, limit) for limit in (4, 3))
    assert "BroadcastHashJoin LeftAnti" in plan_of(broadcast_df)
    assert "SortMergeJoin LeftAnti" in plan_of(shuffled_df)
    assert (
        collect_sorted(broadcast_df)
        == collect_sorted(shuffled_df)
        == [(-n, n) for n in range(8, 3, -1)]
    )


def test_reports_prune_unused_columns(plan_of):
    assert get_scanned_columns(plan_of("demand_stats")) == [{"sku_id", "qty_used"}]
    assert get_scanned_columns(plan_of("stock_status_summary")) == [
        {"sku_id", "week_start_date", "qty_used", "ending_stock", "lead_time_days"},
        {"week_start_date"},
    ]


def test_sku_aggregates_use_hash_aggregation_on_snapshots(spark, awkward_dir, plan_of):
    tree = plan_of(sku.sku_aggregates(read_panel(spark, awkward_dir))).split("\n\n")[0]
    nodes = [
        node
        for node in re.findall(r"- (\w+)", tree)
        if node not in ("Filter", "Project")
    ]
    scan_parents = [node for node, child in zip(nodes, nodes[1:]) if child == "Scan"]
    assert scan_parents == ["HashAggregate"] * 2


def test_latest_snapshot_prunes_partitions(spark, tmp_path, small_panel, plan_of):
    stored_panel = StoredPanel(spark, str(tmp_path))
    stored_panel.create(small_panel)
    plan = plan_of(staging.latest_snapshot(stored_panel.read()))
    assert re.search(r"PartitionFilters: \[.*week_start_date#\d+ = Subquery", plan)


def test_bucketing_by_sku_avoids_shuffle(spark, tmp_path, small_panel, plan_of):
    bucketed_df = MartFolder(spark, str(tmp_path)).stage(
        small_panel, Layout(sku_buckets=4)
    )
    for operator in (sku.sku_aggregates, demand_moving_average, backtest_eoq_policy):
        assert "hashpartitioning" not in plan_of(operator(bucketed_df))
        assert_same_rows(
            collect_sorted(operator(bucketed_df)), collect_sorted(operator(small_panel))
        )


def test_forecast_comparison_uses_single_scan(spark, data_root, plan_of):
    comparison_df = all_queries()["forecast_comparison"](spark, f"{data_root}/sf0.001")
    comparison_df.collect()
    final_plan = plan_of(comparison_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1
