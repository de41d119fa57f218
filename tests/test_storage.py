"""Tests for table storage idempotency and crash recovery."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockloom.schemas import INT, STRING, build_schema
from stockloom.sources import markers, scratch
from stockloom.sources.batch_log import BatchLog
from stockloom.sources.csv_files import export_csv
from stockloom.sources.keyed_table import KeyedTable
from stockloom.sources.store import TableStore
from stockloom.sources.upsert_log import UpsertLog
from tests.helpers import (
    Interrupted,
    list_data_files,
    read_exported_rows,
    make_df,
    killed_at_rename,
    count_parquet_rows,
    collect_sorted,
)

SCHEMA = build_schema(part=INT, key=STRING, version=INT)


def rows(spark, *values):
    return make_df(spark, SCHEMA.toDDL(), values)


def open_table(spark, base_dir):
    return KeyedTable(spark, str(base_dir), "things", SCHEMA, ["key"], "part")


@pytest.fixture
def things(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert collect_sorted(table.read()) == []
    table.upsert(rows(spark, (1, "a", 5), (1, None, None), (2, "b", 5)))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, things):
    unaffected_files = list_data_files(f"{things.path}/part=2")
    things.upsert(
        rows(spark, (1, "a", 4), (1, None, 0), (3, "c", 1)), version=["version"]
    )
    assert collect_sorted(things.read()) == [
        (1, None, 0),
        (1, "a", 5),
        (2, "b", 5),
        (3, "c", 1),
    ]
    assert (
        unaffected_files
        and list_data_files(f"{things.path}/part=2") == unaffected_files
    )


def test_early_write_failure_leaves_table_unchanged(spark, things):
    rows_before = collect_sorted(things.read())
    with pytest.raises(Exception, match="lost task"):
        things.rewrite(
            things.read().withColumn("version", F.raise_error("lost task").cast("int"))
        )
    things.recover()
    assert collect_sorted(things.read()) == rows_before


@pytest.mark.parametrize("renames", [1, 2, 3])
def test_recovers_from_swap_interrupted_between_renames(
    spark, tmp_path, things, monkeypatch, renames
):
    remaining_moves = [markers.move] * renames

    def move_or_fail(*args):
        if not remaining_moves:
            raise Interrupted
        remaining_moves.pop()(*args)

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(markers, "move", move_or_fail)
        things.upsert(rows(spark, (1, "a", 6)))

    reopened = open_table(spark, tmp_path)
    assert collect_sorted(reopened.read()) == [
        (1, None, None),
        (1, "a", 6),
        (2, "b", 5),
    ]
    assert reopened.partitions() == {"1", "2"}
    with pytest.raises(RuntimeError, match="unfinished write"):
        reopened.rewrite(reopened.read())
    reopened.upsert(rows(spark, (2, "b", 1)))
    assert collect_sorted(reopened.read()) == [
        (1, None, None),
        (1, "a", 6),
        (2, "b", 1),
    ]


@pytest.mark.parametrize("write", [KeyedTable.create, KeyedTable.rewrite])
def test_reads_new_version_when_table_path_is_missing_mid_swap(spark, tmp_path, write):
    table = KeyedTable(spark, str(tmp_path), "things", SCHEMA, ["key"])
    table.create(rows(spark, (1, "a", 1)))
    with killed_at_rename(2), pytest.raises(Interrupted):
        write(table, rows(spark, (2, "b", 2)))
    assert not os.path.exists(table.path) and collect_sorted(table.read()) == [
        (2, "b", 2)
    ]


def test_upsert_writes_each_affected_partition_once(spark, tmp_path, things):
    count_before = count_parquet_rows(tmp_path)
    things.upsert(rows(spark, (1, "a", 6)))
    assert count_parquet_rows(tmp_path) - count_before == 2


def test_upsert_log_writes_only_changed_rows(spark, tmp_path):
    def make_skus(count, version):
        return (
            spark.range(count)
            .selectExpr("0", "string(id)", str(version))
            .toDF(*SCHEMA.names)
        )

    log = UpsertLog(spark, str(tmp_path), "skus", SCHEMA, ["key"])
    log.start_with(make_skus(100_000, 1))
    log.upsert(make_skus(30, 2), batch_id=0)
    assert count_parquet_rows(tmp_path) == 100_030
    assert collect_sorted(log.read().groupBy("version").count()) == [
        (1, 99_970),
        (2, 30),
    ]
    for num_keys in (40, 4_000):
        keys_df = make_skus(num_keys, 0).select("key")
        totals = [
            log.look_up(keys_df, batch_id).agg(F.sum("version")).first()[0]
            for batch_id in (0, 1)
        ]
        assert totals == [num_keys, num_keys + 30]


def test_compaction_preserves_rows_and_reduces_input_files(spark, tmp_path):
    log = UpsertLog(
        spark, str(tmp_path), "log", SCHEMA, ["key"], ["version"], compact_after=2
    )
    log.start_with(rows(spark, (0, "first", 0), (0, "a", 0)))
    for batch_id in (0, 1, 2, 2, 3, 5, 6):
        changes = [
            (batch_id, "a", 9 - batch_id),
            (batch_id, "b", 0),
            (0, f"k{batch_id}", 0),
        ]
        log.upsert(rows(spark, *changes), batch_id)
    other_rows = [(0, key, 0) for key in ("first", "k0", "k1", "k2", "k3", "k5", "k6")]
    assert collect_sorted(log.read()) == [(0, "a", 9), *other_rows, (6, "b", 0)]
    assert len(log.read().inputFiles()) == 4


def test_failed_write_preserves_previous_table_and_export(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    failing_df = spark.range(1).selectExpr("1 DIV id AS id")
    writers = [
        lambda df: store.replace("things", df),
        lambda df: export_csv(df, store.folder, "csv"),
    ]
    for write in writers:
        write(spark.range(1))
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df)
    assert collect_sorted(spark.table("things")) == [(0,)]
    assert read_exported_rows(tmp_path / "csv") == [{"id": "0"}]


def test_replace_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(FileExistsError):
        TableStore(spark, str(tmp_path)).replace("precious", spark.range(1))
    assert spark.table("precious").count() == 3


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "log", SCHEMA, "part")
    for batch_id in (0, 1, 1):
        log.append(rows(spark, (1, "a", batch_id)), batch_id)
    log.append(rows(spark), 2)
    log.append(rows(spark, (2, "b", 3)), 3)
    assert collect_sorted(log.read(), "part", "batch_id") == [(1, 0), (1, 1), (2, 3)]
    assert collect_sorted(log.read([2, 9])) == [(2, "b", 3, 3)]


def test_replaced_table_is_readable_from_catalog_and_reopened_store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("things", rows(spark, (1, "a", 1)))
    store.replace("things", spark.range(1))
    assert collect_sorted(spark.table("things")) == [(0,)]
    spark.sql("DROP TABLE things")
    assert collect_sorted(TableStore(spark, str(tmp_path)).read("things")) == [(0,)]


def test_store_supports_relative_path_with_spaces(spark, tmp_path):
    store_dir = tmp_path / "100% my tables"
    stored_df = TableStore(spark, os.path.relpath(store_dir)).replace(
        "things", spark.range(1)
    )
    assert collect_sorted(stored_df) == collect_sorted(spark.table("things")) == [(0,)]
    assert list_data_files(store_dir)


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError):
        TableStore(spark, str(tmp_path)).replace(name, spark.range(1))


def test_writers_do_not_overwrite_unrelated_directory(spark, tmp_path):
    existing_file = tmp_path / "things" / "notes.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep")
    writers = [
        lambda: TableStore(spark, str(tmp_path)).replace("things", spark.range(1)),
        lambda: export_csv(spark.range(1), str(tmp_path), "things"),
        lambda: open_table(spark, tmp_path).create(rows(spark)),
    ]
    for write in writers:
        with pytest.raises(FileExistsError):
            write()
    assert existing_file.read_text() == "keep"


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_and_requires_shared_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_run_folder(configured_session, "job").startswith(
        "hdfs:///shared/stockloom/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session("yarn", {}))
