"""Tests comparing stored moments with a full recomputation over all snapshots."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockloom.operators import changes
from stockloom.operators.changes import apply_updates
from stockloom.operators.lookups import excluding
from stockloom.operators.moments import aggregates_from_moments, sku_moments
from stockloom.operators.sku import sku_aggregates, sku_summary_final
from stockloom.plans.maintenance import StoredMoments, StoredPanel, StoredSkuSummary
from stockloom.schemas import SKU_OWN_FIGURES
from stockloom.sources.inputs import read_panel, read_table
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    history,
    timestamp_at,
    make_panel,
    collect_sorted,
    collect_stage_metrics,
    table,
    week,
)


def recompute_sku_aggregates(panel):
    return collect_sorted(sku_aggregates(panel), *SKU_OWN_FIGURES.names)


def make_updates(spark, snapshots, is_delete=False):
    change_metadata = {
        "update_id": 1,
        "changed_at": timestamp_at(999),
        "is_delete": is_delete,
    }
    return table(
        spark, "snapshot_updates", [row | change_metadata for row in snapshots]
    )


def test_merged_partial_moments_match_full_aggregation(spark, awkward_dir):
    panel = read_panel(spark, awkward_dir)
    in_subset = F.hash("sku_id", "week_start_date") % 5 == 0
    partial_moments = sku_moments(panel.filter(in_subset)).union(
        sku_moments(panel.filter(~in_subset))
    )
    assert (
        aggregates_from_moments(partial_moments).schema.simpleString()
        == SKU_OWN_FIGURES.simpleString()
    )
    assert_same_rows(
        collect_sorted(aggregates_from_moments(partial_moments)),
        recompute_sku_aggregates(panel),
    )


def test_stddev_is_numerically_stable_for_large_mean(spark):
    large_mean_rows = history("large", qty_used=[1e9 - 1, 1e9 + 1] * 30 + [1e9])
    panel = make_panel(spark, large_mean_rows, history("steady", qty_used=[0.1] * 61))
    stddevs = collect_sorted(
        aggregates_from_moments(sku_moments(panel)), "sku_id", "demand_std"
    )
    assert stddevs == [("large", pytest.approx(1, rel=1e-6)), ("steady", 0)]


@pytest.mark.parametrize(
    ("number", "needed"),
    [(30, [30]), (40, [40]), (13, range(11, 24))],
    ids=["new", "later", "old"],
)
def test_refresh_scans_only_new_week_or_corrected_quarter(
    spark, tmp_path, number, needed
):
    usage = [float(n * n % 11) for n in range(30)]
    panel = make_panel(
        spark, *(history(sku_id, qty_used=usage, unit_cost=2) for sku_id in "ABC")
    )
    upsert_rows = [
        row
        for sku_id in "ABD"
        for row in history(sku_id, [number], qty_used=50, category="new")
    ]
    updates = make_updates(spark, upsert_rows)
    store_dir = str(tmp_path)
    stored_panel = StoredPanel(spark, store_dir)
    summary = StoredSkuSummary(spark, store_dir)
    stored_panel.create(panel)
    summary.create(stored_panel.read())
    first_quarter_files = list_data_files(
        f"{summary.moments.table.path}/quarter=2024-01-01"
    )

    # Corrupt all other week partitions so that scanning any of them fails the test.
    for pruned_week in set(range(30)) - set(needed):
        for file in list_data_files(
            f"{stored_panel.table.path}/week_start_date={week(pruned_week)}"
        ):
            Path(file).write_bytes(b"unreadable")
    stored_panel.merge(updates)
    summary.refresh(stored_panel.read(), updates)
    expected_df = sku_summary_final(apply_updates(panel, updates))
    assert_same_rows(collect_sorted(summary.read()), collect_sorted(expected_df))
    assert (
        first_quarter_files
        == list_data_files(f"{summary.moments.table.path}/quarter=2024-01-01")
        != set()
    )


def test_incremental_update_is_idempotent_and_matches_full_rebuild(
    spark, tmp_path, awkward_dir
):
    panel = read_panel(spark, awkward_dir)
    updates = read_table(spark, awkward_dir, "snapshot_updates")
    moments = StoredMoments(spark, str(tmp_path))
    updated_panel = apply_updates(panel, updates)
    moments.create(panel)
    for batch in (updates, updates, updates.limit(0)):
        moments.follow(updated_panel, batch)
        assert_same_rows(
            collect_sorted(moments.aggregates()),
            recompute_sku_aggregates(updated_panel),
        )


def test_correction_does_not_shuffle_snapshots_of_unaffected_skus(
    spark, tmp_path, as_on_a_cluster
):
    panel = make_panel(
        spark, *(history(f"S{n}", qty_used=[n] * 10) for n in range(100))
    )
    updates = make_updates(spark, history("S1", [3], qty_used=50))
    moments = StoredMoments(spark, str(tmp_path))
    moments.create(panel)
    metrics = collect_stage_metrics(
        spark, lambda: moments.follow(apply_updates(panel, updates), updates)
    )
    # The quarter's 100 moment rows are shuffled twice: to find their last week and to write them.
    assert metrics.rows_shuffled < 250
    assert_same_rows(
        collect_sorted(moments.aggregates()),
        recompute_sku_aggregates(apply_updates(panel, updates)),
    )


@pytest.mark.parametrize("limit", [0, 9], ids=["many updates", "few updates"])
def test_updates_preserve_null_keys_and_unmatched_duplicates(spark, monkeypatch, limit):
    monkeypatch.setattr(changes, "excluding", partial(excluding, limit=limit))
    panel = make_panel(
        spark, *(history(sku_id, qty_used=[1]) * 2 for sku_id in ("A", "B", None))
    )
    updates = make_updates(
        spark, history("A", qty_used=[5]) * 2 + history(None, qty_used=[7])
    )
    expected = [(None, 1), (None, 1), (None, 7), ("A", 5), ("B", 1), ("B", 1)]
    assert (
        collect_sorted(apply_updates(panel, updates), "sku_id", "qty_used") == expected
    )


def test_removes_moments_of_fully_deleted_quarter(spark, tmp_path):
    retained_rows = history("A", [0, 1], qty_used=3)
    deleted_rows = history("A", [20]) + history("B", [21])
    moments = StoredMoments(spark, str(tmp_path))
    moments.create(make_panel(spark, retained_rows, deleted_rows))
    moments.follow(
        make_panel(spark, retained_rows),
        make_updates(spark, deleted_rows, is_delete=True),
    )
    assert_same_rows(
        collect_sorted(moments.aggregates()),
        recompute_sku_aggregates(make_panel(spark, retained_rows)),
    )
