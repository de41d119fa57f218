"""Test recovery of exports interrupted between renames, and part file concatenation."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockloom.sources import joined_files, markers
from stockloom.sources.csv_files import export_csv, find_export
from tests.helpers import Interrupted, read_exported_rows, killed_at_rename


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize(
    ("renames", "found", "recovered"), [(0, 1, 1), (1, 1, 2), (2, 2, 2)]
)
def test_export_is_recoverable_after_crash_at_any_rename(
    spark, tmp_path, single_file, renames, found, recovered
):
    export_args = (str(tmp_path), "things", single_file)
    path = export_csv(spark.range(1), *export_args)
    with killed_at_rename(renames), pytest.raises(Interrupted):
        export_csv(spark.range(2), *export_args)
    assert len(read_exported_rows(find_export(spark, *export_args))) == found
    markers.recover_pending_commits(spark, str(tmp_path))
    assert len(read_exported_rows(path)) == recovered


def test_next_export_completes_pending_commit_even_if_its_write_fails(spark, tmp_path):
    path = export_csv(spark.range(1), str(tmp_path), "things")
    with killed_at_rename(2), pytest.raises(Interrupted):
        export_csv(spark.range(2), str(tmp_path), "things")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export_csv(spark.range(1).selectExpr("1 DIV id AS id"), str(tmp_path), "things")
    assert len(read_exported_rows(path)) == 2


def test_previous_export_is_restored_when_final_rename_fails(
    spark, tmp_path, monkeypatch
):
    path = export_csv(spark.range(1), str(tmp_path), "things")
    original_move = markers.move

    def fail_on_new_version(spark, source, target):
        if "ready-versions" in source:
            raise OSError("refused")
        original_move(spark, source, target)

    monkeypatch.setattr(markers, "move", fail_on_new_version)
    with pytest.raises(OSError, match="refused"):
        export_csv(spark.range(2), str(tmp_path), "things")
    assert len(read_exported_rows(path)) == 1


def link_on_the_raw_file_system(spark, parts, joined):
    raw_fs = markers.locate(spark, joined.toString())[0].getRawFileSystem()
    joined_files._concat_blocks(spark, raw_fs, parts, joined)


@pytest.mark.parametrize("storage", ["mounted", "linking", "other"])
def test_single_file_export_writes_in_parallel_and_preserves_order(
    spark, tmp_path, monkeypatch, storage
):
    local_dir = str(tmp_path / "100% my exports")
    destination = local_dir
    if storage == "linking":
        monkeypatch.setattr(
            joined_files, "_copy_side_by_side", link_on_the_raw_file_system
        )
    if storage == "other":
        mount_key = "fs.viewfs.mounttable.exports.link./shared"
        spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        destination = "viewfs://exports/shared/100% my exports"
    df = spark.range(0, 1200, numPartitions=12).filter("id NOT BETWEEN 100 AND 299")
    df = df.withColumn('the "task", é', F.spark_partition_id())
    assert (
        export_csv(df, destination, "things", single_file=True)
        == f"{destination}/things.csv"
    )

    expected_lines = [
        'id,"the ""task"", é"',
        *(f"{n},{n // 100}" for n in range(1200) if not 99 < n < 300),
    ]
    assert (
        Path(local_dir, "things.csv").read_bytes().decode()
        == "\n".join(expected_lines) + "\n"
    )
    assert not list(tmp_path.rglob("part-*"))
    if storage == "mounted":
        assert sorted(os.listdir(local_dir)) == ["_stockloom", "things.csv"]


def test_export_does_not_overwrite_unmanaged_file(spark, tmp_path):
    (tmp_path / "things.csv").write_text("keep")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path), "things", single_file=True)
    assert (tmp_path / "things.csv").read_text() == "keep"
