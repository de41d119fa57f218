"""Tests that weekly close and publish jobs avoid redundant snapshot scans."""

import pytest
from pyspark.sql import functions as F

from stockloom.operators.changes import VERSIONED_PANEL
from stockloom.operators.sku import LABELS, sku_labels
from stockloom.operators.suppliers import sku_sourcing, supplier_performance
from stockloom.plans.close import close_week
from stockloom.plans.maintenance import StoredPanel
from stockloom.plans.marts import FACTS
from stockloom.plans.releases import ReleaseStore
from stockloom.schemas import PANEL_KEY
from stockloom.sources.csv_files import export_csv
from stockloom.sources.keyed_table import KeyedTable
from stockloom.sources.layouts import align_to_schema
from tests.helpers import (
    assert_same_rows,
    csv_line,
    history,
    timestamp_at,
    make_panel,
    collect_sorted,
    collect_stage_metrics,
    table,
    week,
)

SKUS, WEEKS = 200, 10


def make_correction(week_index, changed_at, ending_stock):
    key = {"sku_id": "S1", "week_start_date": week(week_index)}
    change_metadata = {
        "update_id": ending_stock,
        "changed_at": changed_at,
        "is_delete": False,
    }
    return key | change_metadata | {"ending_stock": ending_stock}


@pytest.fixture(scope="module")
def wide_panel(spark):
    return make_panel(
        spark, *(history(f"S{n}", ending_stock=[n] * WEEKS) for n in range(SKUS))
    )


def test_change_lookup_skips_weeks_without_recent_changes(spark, tmp_path, wide_panel):
    def make_updates(days):
        rows = [make_correction(n, timestamp_at(days), days) for n in range(1, WEEKS)]
        return table(spark, "snapshot_updates", rows)

    stored_panel = StoredPanel(spark, str(tmp_path), fold_share=9)
    stored_panel.create(wide_panel)
    stored_panel.merge(make_updates(100))
    stored_panel.fold()
    assert (
        collect_stage_metrics(
            spark, lambda: stored_panel.merge(make_updates(101))
        ).rows_read
        < SKUS
    )
    recent_df = stored_panel.change_times(since=timestamp_at(101))
    assert (
        collect_stage_metrics(spark, recent_df.collect).rows_read
        == recent_df.count()
        == WEEKS - 1
    )
    assert collect_sorted(stored_panel.change_times().distinct()) == [
        (timestamp_at(100),),
        (timestamp_at(101),),
    ]


@pytest.mark.parametrize(
    "has_days", [True, False], ids=["with days", "stored without days"]
)
def test_compacted_change_supersedes_older_same_day_update(
    spark, tmp_path, small_panel, has_days
):
    folder = str(tmp_path)
    stored_panel = StoredPanel(spark, folder, fold_share=9)
    stored_panel.create(small_panel)
    stored_panel.merge(
        table(
            spark,
            "snapshot_updates",
            [make_correction(0, timestamp_at(50, hours=12), 1)],
        )
    )
    stored_panel.fold()
    if not has_days:
        table_args = (
            stored_panel.table.name,
            VERSIONED_PANEL,
            PANEL_KEY,
            "week_start_date",
        )
        KeyedTable(spark, folder, *table_args).create(
            align_to_schema(stored_panel.versions(), VERSIONED_PANEL)
        )
    late_updates = [
        make_correction(0, timestamp_at(50, hours=11), 2),
        make_correction(1, None, 3),
    ]
    stored_panel.merge(table(spark, "snapshot_updates", late_updates + late_updates))
    assert collect_sorted(
        stored_panel.read().filter("update_id > 0"), "ending_stock"
    ) == [(1,), (3,)]


@pytest.mark.parametrize(
    "times", [[], [None], [timestamp_at(20)]], ids=["none", "undated", "older"]
)
def test_csv_line_supersedes_compacted_change_regardless_of_updates(
    spark, tmp_path, small_panel, times
):
    stored_panel = StoredPanel(spark, str(tmp_path), fold_share=0)
    stored_panel.create(small_panel)
    stored_panel.merge(
        table(spark, "snapshot_updates", [make_correction(0, timestamp_at(50), 1)])
    )
    updates_df = table(
        spark, "snapshot_updates", [make_correction(0, time, 2) for time in times]
    )
    lines = [{"line_id": 1, "line_text": csv_line(sku_id="S1", ending_stock=77)}]
    release = close_week(
        stored_panel,
        updates_df,
        table(spark, "inventory_csv_lines", lines),
        str(tmp_path),
    )
    facts_df = release.tables.read(FACTS.table).filter(
        F.col("week_start_date") == week(0)
    )
    assert ("S1", 77) in collect_sorted(facts_df, "sku_id", "ending_stock")


def test_dated_manifest_scans_fact_export_once(spark, tmp_path, wide_panel):
    release = ReleaseStore(spark, str(tmp_path)).publish(wide_panel)
    manifest_rows = []
    rows_read = collect_stage_metrics(
        spark, lambda: manifest_rows.extend(collect_sorted(release.dated_manifest()))
    ).rows_read
    assert manifest_rows == [
        (*row, week(WEEKS - 1)) for row in collect_sorted(release.manifest())
    ]
    assert rows_read < SKUS * (WEEKS + 2)

    export_csv(release.export_rows(FACTS).limit(0), release.exports, FACTS.export)
    assert (FACTS.export, 0, 16, 0, None) in collect_sorted(release.dated_manifest())


def test_publish_uses_single_scan_for_labels_and_suppliers(spark, tmp_path):
    panel = make_panel(
        spark, *(history(sku_id, lead_time_days=[7] * 500) for sku_id in "AB")
    )
    rows_read = collect_stage_metrics(
        spark, lambda: ReleaseStore(spark, str(tmp_path)).publish(panel)
    ).rows_read
    # One scan each for validation, sourcing, SKU metrics, expiry, weekly totals and fact export.
    assert rows_read // panel.count() == 6


def test_supplier_metrics_and_labels_from_sourcing_match_raw_snapshots(spark):
    panel = make_panel(
        spark,
        history(
            "A",
            supplier_id=[1, 1, 2],
            sku_name=["a", "b", None],
            lead_time_days=[3, 9, 4],
        ),
        history("B", supplier_id=1, lead_time_days=[20, None, 25]) * 2,
        history(None, supplier_id=[1, None, None], lead_time_days=[1, 2, 8]),
        history("C", supplier_id=[1, 3], lead_time_days=None),
        history("D", supplier_id=4, lead_time_days=[1e9 - 1, 1e9 + 1, 1e9]),
        history("E", supplier_id=4, lead_time_days=[1e9 + 2]),
        history("F", supplier_id=5, category=[*"xyyy"], lead_time_days=0.1),
    )
    sourcing_df = sku_sourcing(panel, LABELS)
    pooled_rows = collect_sorted(supplier_performance(sourcing_df, summed=True))
    assert_same_rows(pooled_rows, collect_sorted(supplier_performance(panel)))
    assert [row[3] for row in pooled_rows if row[0] in (2, 3, 5)] == [None, None, 0]
    assert collect_sorted(sku_labels(sourcing_df)) == collect_sorted(sku_labels(panel))
    assert supplier_performance(sourcing_df.limit(0), summed=True).isEmpty()
