"""Tests for the batch jobs: publishing, full rebuilds and incremental refreshes."""

import shutil

import pytest

from stockloom.operators import sku
from stockloom.operators.changes import apply_updates
from stockloom.plans import marts, rebuild
from stockloom.plans.close import close_week
from stockloom.plans.maintenance import (
    StoredPanel,
    StoredSkuSummary,
    StoredWeeklyTrend,
    run_incremental_refresh,
)
from stockloom.plans.releases import ReleaseStore, publish_marts
from stockloom.queries import marts as definitions
from stockloom.queries.changes import MERGE_SNAPSHOT_UPDATES_SQL
from stockloom.sources.csv_files import export_csv
from stockloom.sources.inputs import read_panel
from stockloom.sources.store import TableStore
from tests.helpers import (
    HEADER,
    Interrupted,
    assert_matches_sql,
    assert_same_rows,
    csv_line,
    read_exported_rows,
    interrupt,
    killed_at_rename,
    timestamp_at,
    count_parquet_rows,
    collect_sorted,
    crash_at_each_rename,
    table,
    week,
)

MART_SQL = {
    marts.FACTS.table: definitions.MATERIALIZE_TABLE_SQL,
    marts.SKUS.table: definitions.SKU_SUMMARY_FINAL_SQL,
    marts.SUPPLIERS.table: definitions.SUPPLIER_PERFORMANCE_SQL,
    marts.EXPIRY.table: definitions.EXPIRY_RISK_SQL,
    marts.WEEKS.table: definitions.WEEKLY_TREND_SQL,
}


def test_republishing_replaces_all_exports(spark, tmp_path, small_panel, awkward_dir):
    out_dir = str(tmp_path / "new" / "marts")
    for panel in (small_panel, read_panel(spark, awkward_dir)):
        published = publish_marts(
            spark, export_csv(panel, str(tmp_path), "input"), out_dir
        )
    folder = published.folder
    for mart in marts.MARTS:
        assert_matches_sql(folder.read_export(mart), awkward_dir, MART_SQL[mart.table])
        assert_matches_sql(spark.table(mart.table), awkward_dir, MART_SQL[mart.table])
    assert [row.abc_class for row in published.abc_classes] == ["A", "B", "C"]
    assert sum(row.sku_count for row in published.stock_statuses) == 27

    expiry_df = folder.tables.read(marts.EXPIRY.table)
    export_csv(expiry_df.union(expiry_df), folder.exports, marts.EXPIRY.export)
    with pytest.raises(ValueError, match="expiry.sku_id"):
        folder.star()


def test_failed_load_preserves_previous_tables_and_exports(
    spark, tmp_path, small_panel
):
    out_dir = str(tmp_path / "marts")
    valid_csv = export_csv(small_panel, str(tmp_path), "input")
    folder = publish_marts(spark, valid_csv, out_dir).folder
    expected_manifest = collect_sorted(folder.manifest())
    # The malformed line is synthetic.
    (tmp_path / "bad.csv").write_text(f"{HEADER}\n{csv_line(week_start_date='soon')}")
    with pytest.raises(Exception, match="Unreadable week_start_date"):
        publish_marts(spark, str(tmp_path / "bad.csv"), out_dir)
    assert (
        collect_sorted(ReleaseStore(spark, out_dir).current().manifest())
        == expected_manifest
    )
    assert spark.table("stg_inventory").count() == 24

    extra_column_df = folder.tables.read(marts.WEEKS.table).selectExpr(
        "*", "1 AS extra"
    )
    export_csv(extra_column_df, folder.exports, marts.WEEKS.export)
    assert (marts.WEEKS.export, 7) in collect_sorted(
        folder.manifest(), "export_name", "column_count"
    )


def test_close_week_publishes_atomically(
    spark, tmp_path, small_panel, last_week_withdrawn
):
    out_dir = str(tmp_path)
    stored_panel = StoredPanel(spark, out_dir)
    releases = ReleaseStore(spark, out_dir)
    stored_panel.create(small_panel)
    releases.publish(small_panel)
    # The malformed line is synthetic.
    lines = [csv_line(sku_id="S1", week_start_date=week(3), ending_stock=77), "damaged"]
    line_rows = [{"line_id": n, "line_text": line} for n, line in enumerate(lines)]
    inputs = (
        stored_panel,
        last_week_withdrawn,
        table(spark, "inventory_csv_lines", line_rows),
        out_dir,
    )

    def count_published_rows():
        folder = releases.current()
        export_counts = [
            len(read_exported_rows(f"{folder.exports}/{mart.export}"))
            for mart in marts.MARTS
        ]
        assert export_counts == [
            spark.table(mart.table).count() for mart in marts.MARTS
        ]
        return export_counts

    initial_counts = count_published_rows()
    with pytest.raises(Interrupted):
        close_week(*inputs, on_export=interrupt)
    assert count_published_rows() == initial_counts
    assert len(list(tmp_path.glob("releases/000002-*/exports/**/_SUCCESS"))) == 1
    for _ in range(2):
        close_week(*inputs)
        assert count_published_rows() == [19, 6, 3, 0, 4]
        assert collect_sorted(spark.table("quarantined_lines"), "reason") == [
            ("bad_shape",)
        ]
    assert ("S1", 77) in collect_sorted(
        spark.table("sku_summary_final"), "sku_id", "current_stock"
    )


@pytest.mark.parametrize("renames", [1, 2, 3, 4])
def test_interrupted_compaction_does_not_drop_or_duplicate_weeks(
    spark, tmp_path, small_panel, renames
):
    base_update = {
        "sku_id": "S1",
        "changed_at": timestamp_at(40),
        "is_delete": False,
        "ending_stock": 7,
    }
    updates = [
        base_update | {"update_id": n, "week_start_date": week(n)} for n in (1, 4)
    ]
    stored_panel = StoredPanel(spark, str(tmp_path), fold_share=10)
    stored_panel.create(small_panel)
    stored_panel.merge(table(spark, "snapshot_updates", updates))
    expected = collect_sorted(stored_panel.read())
    with killed_at_rename(renames), pytest.raises(Interrupted):
        stored_panel.fold()
    assert (
        len(expected) == 25
        and collect_sorted(StoredPanel(spark, str(tmp_path)).read()) == expected
    )


def test_resumed_build_registers_existing_tables(spark, tmp_path, small_panel):
    store_dir = str(tmp_path)
    rebuild.build_tables(
        small_panel, TableStore(spark, store_dir), "today", stop_after="sku_agg"
    )
    spark.sql("CREATE DATABASE empty_catalog")
    rebuild.build_tables(
        small_panel, TableStore(spark, store_dir, "empty_catalog"), "today"
    )
    assert all(spark.table(f"empty_catalog.{name}").count() for name in rebuild.TABLES)


@pytest.mark.parametrize(
    ("mart", "query", "column", "parse"),
    [
        (
            marts.SUPPLIERS,
            definitions.supplier_performance,
            "avg_lead_time_days",
            float,
        ),
        (marts.WEEKS, definitions.weekly_trend, "week_start_date", str),
    ],
)
def test_exports_are_sorted_across_part_files(
    spark, tmp_path, awkward_dir, as_on_a_cluster, mart, query, column, parse
):
    folder = marts.MartFolder(spark, str(tmp_path))
    folder.publish(mart, query(spark, awkward_dir))
    exported_rows = read_exported_rows(f"{folder.exports}/{mart.export}")
    values = [parse(row[column] or "inf") for row in exported_rows]
    assert len(values) > 5 and values == sorted(values)


def test_build_recovers_from_failure_at_each_stage(
    spark, tmp_path, small_panel, awkward_dir
):
    class PartialWriteStore(TableStore):
        def replace(self, name, df, layout):
            super().replace(name, df.limit(1), layout)
            raise Interrupted

    store_dir = str(tmp_path)
    panel = read_panel(spark, awkward_dir)
    rebuild.build_tables(small_panel, TableStore(spark, store_dir), "last week")
    for stage in rebuild.STAGES:
        with pytest.raises(Interrupted):
            rebuild.build_tables(panel, PartialWriteStore(spark, store_dir), "today")
        store = TableStore(spark, store_dir)
        assert rebuild.build_tables(panel, store, "today", stop_after=stage[0]) == list(
            stage
        )
    assert rebuild.build_tables(panel, store, "today") == []
    for name, sql in MART_SQL.items():
        assert_matches_sql(store.read(name), awkward_dir, sql)


@pytest.mark.parametrize(
    "fold_share", [0, 0.2, 9], ids=["always folded", "at times", "never"]
)
def test_merge_is_order_independent_and_idempotent(
    spark, tmp_path, awkward, awkward_dir, fold_share
):
    stored_panel = StoredPanel(spark, str(tmp_path), fold_share)
    stored_panel.create(read_panel(spark, awkward_dir))
    updates = sorted(awkward["snapshot_updates"], key=lambda row: row["changed_at"])
    for batch in (updates[150:], updates[:150], updates[100:200]):
        stored_panel.merge(table(spark, "snapshot_updates", batch))
    assert_matches_sql(stored_panel.read(), awkward_dir, MERGE_SNAPSHOT_UPDATES_SQL)


@pytest.fixture
def last_week_withdrawn(spark):
    """Return updates that delete the latest week (removing S5) and correct S3's first week."""
    rows = [
        {"sku_id": f"S{n}", "week_start_date": week(3), "is_delete": True}
        for n in "123567"
    ]
    correction = {"is_delete": False, "qty_used": 9_000, "unit_cost": 100}
    rows.append({"sku_id": "S3", "week_start_date": week(0)} | correction)
    updates = [
        row | {"update_id": n, "changed_at": timestamp_at(30)}
        for n, row in enumerate(rows)
    ]
    return table(spark, "snapshot_updates", updates)


def test_merge_writes_only_changed_rows(
    spark, tmp_path, small_panel, last_week_withdrawn
):
    stored_panel = StoredPanel(spark, str(tmp_path), fold_share=9)
    stored_panel.create(small_panel)
    stored_panel.merge(last_week_withdrawn)
    assert count_parquet_rows(tmp_path) == 24 + 7
    expected = collect_sorted(apply_updates(small_panel, last_week_withdrawn))
    stored_panel.merge(last_week_withdrawn.limit(0))
    assert collect_sorted(stored_panel.read().drop("update_id")) == expected
    stored_panel.create(small_panel)
    assert stored_panel.read().count() == 24


def test_merge_can_be_retried_after_crash_at_any_rename(
    spark, tmp_path, small_panel, last_week_withdrawn
):
    seed_dir, attempt_dirs = tmp_path / "start", []
    StoredPanel(spark, str(seed_dir)).create(small_panel)
    expected = collect_sorted(apply_updates(small_panel, last_week_withdrawn))

    def merge_into_copy():
        attempt_dirs.append(
            str(shutil.copytree(seed_dir, tmp_path / str(len(attempt_dirs))))
        )
        StoredPanel(spark, attempt_dirs[-1], fold_share=0).merge(last_week_withdrawn)

    for _ in crash_at_each_rename(merge_into_copy):
        resumed_panel = StoredPanel(spark, attempt_dirs[-1], fold_share=9)
        resumed_panel.merge(last_week_withdrawn)
        assert collect_sorted(resumed_panel.read().drop("update_id")) == expected
    assert len(attempt_dirs) > 5


def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, small_panel, last_week_withdrawn
):
    updated_panel = apply_updates(small_panel, last_week_withdrawn)
    stored_summary = StoredSkuSummary(spark, str(tmp_path))
    stored_summary.create(small_panel)
    first_diff = {
        row.sku_id: row
        for row in stored_summary.refresh(updated_panel, last_week_withdrawn).collect()
    }
    assert (first_diff["S5"].old_stock_status, first_diff["S5"].new_stock_status) == (
        "Optimal",
        None,
    )
    # S4 has no update, but its last snapshot now falls in the panel's latest week.
    assert (first_diff["S4"].old_current_stock, first_diff["S4"].new_current_stock) == (
        None,
        5,
    )

    second_diff = stored_summary.refresh(updated_panel, last_week_withdrawn).collect()
    assert_same_rows(
        [row[1::2] for row in second_diff], [row[2::2] for row in second_diff]
    )
    assert_same_rows(
        collect_sorted(stored_summary.read()),
        collect_sorted(sku.sku_summary_final(updated_panel)),
    )


def test_restate_removes_fully_deleted_weeks(
    spark, tmp_path, small_panel, last_week_withdrawn
):
    stored_trend = StoredWeeklyTrend(spark, str(tmp_path))
    stored_trend.create(small_panel)
    for _ in range(2):
        stored_trend.restate(
            apply_updates(small_panel, last_week_withdrawn), last_week_withdrawn
        )
        assert collect_sorted(
            stored_trend.read(), "week_start_date", "total_qty_used", "restated"
        ) == [
            (week(0), 9_135, True),
            (week(1), 177, False),
            (week(2), 116, False),
        ]


def test_incremental_refresh_resumes_after_failure_between_tables(
    spark, tmp_path, small_panel, last_week_withdrawn, monkeypatch
):
    store_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(StoredWeeklyTrend, "restate", interrupt)
        run_incremental_refresh(small_panel, last_week_withdrawn, store_dir)
    run_incremental_refresh(small_panel.limit(0), last_week_withdrawn, store_dir)
    expected_df = sku.sku_summary_final(apply_updates(small_panel, last_week_withdrawn))
    assert_same_rows(
        collect_sorted(StoredSkuSummary(spark, store_dir).read()),
        collect_sorted(expected_df),
    )
    assert StoredWeeklyTrend(spark, store_dir).read().count() == 3
