"""Test that publishing jobs avoid redundant writes and minimize output size."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stockloom.plans.close import close_week
from stockloom.plans.dashboard import export_dashboard_files
from stockloom.plans.maintenance import StoredPanel
from stockloom.plans.marts import FACTS, MARTS
from stockloom.plans.releases import ReleaseStore
from stockloom.queries import changes
from stockloom.sources.csv_files import export_csv
from tests.helpers import (
    Interrupted,
    csv_line,
    list_data_files,
    interrupt,
    collect_sorted,
    table,
)


def test_compressed_export_matches_uncompressed_content(tmp_path, small_panel):
    sorted_df = small_panel.orderBy("sku_id", "week_start_date")
    plain_parts = Path(export_csv(sorted_df, str(tmp_path), "plain")).glob("part-*.csv")
    gzip_parts = Path(export_csv(sorted_df, str(tmp_path), "packed", gzip=True)).glob(
        "part-*.csv.gz"
    )
    contents = [gzip.decompress(part.read_bytes()) for part in sorted(gzip_parts)]
    assert contents == [part.read_bytes() for part in sorted(plain_parts)] != []
    with pytest.raises(ValueError, match="single file"):
        export_csv(sorted_df, str(tmp_path), "whole", single_file=True, gzip=True)


def test_publish_interrupted_at_first_export_does_not_export_facts(
    spark, tmp_path, small_panel
):
    with pytest.raises(Interrupted):
        ReleaseStore(spark, str(tmp_path), on_export=interrupt).publish(small_panel)
    (success_marker,) = tmp_path.glob("releases/*/exports/**/_SUCCESS")
    assert success_marker.parent.name != FACTS.export


def test_close_week_compresses_tables_and_exports(spark, tmp_path, small_panel):
    stored_panel = StoredPanel(spark, str(tmp_path))
    stored_panel.create(small_panel)
    lines_df = table(
        spark, "inventory_csv_lines", [{"line_id": 1, "line_text": csv_line()}]
    )
    updates_df = table(spark, "snapshot_updates", [])
    release = close_week(stored_panel, updates_df, lines_df, str(tmp_path), gzip=True)
    assert {part.suffix for part in Path(release.exports).rglob("part-*")} == {".gz"}
    footers = [
        footer
        for footer in map(pq.read_metadata, list_data_files(tmp_path))
        if footer.num_rows
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert release.read_export(FACTS).count() == 25
    for mart in MARTS:
        assert collect_sorted(release.read_export(mart)) == collect_sorted(
            release.tables.read(mart.table)
        )


def test_release_changes_keeps_all_exports_compressed(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(changes, "new_run_folder", lambda spark, job: str(tmp_path))
    changes.release_changes(spark, awkward_dir)
    parts = list(tmp_path.glob("releases/*/exports/*/part-*"))
    assert len({part.parent for part in parts}) == 2 * len(MARTS)
    assert {part.suffix for part in parts} == {".gz"}


@pytest.mark.parametrize("compressed", [False, True])
def test_dashboard_files_are_concatenated_from_exports_unless_compressed(
    spark, tmp_path, small_panel, as_on_a_cluster, monkeypatch, compressed
):
    release = ReleaseStore(spark, str(tmp_path), gzip=compressed).publish(
        small_panel.repartition(3)
    )
    if not compressed:
        monkeypatch.setattr(DataFrameWriter, "csv", interrupt)
    dashboard_dir = export_dashboard_files(release, str(tmp_path))
    decompress = gzip.decompress if compressed else bytes
    for mart in MARTS:
        parts = sorted(Path(release.export_path(mart)).glob("part-*"))
        first, *rest = (decompress(part.read_bytes()) for part in parts)
        expected = first + b"".join(content.partition(b"\n")[2] for content in rest)
        assert Path(dashboard_dir, mart.file_name).read_bytes() == expected
        assert rest or mart is not FACTS
