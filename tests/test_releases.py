"""Tests for release crash recovery, concurrent commits, input validation and dashboard exports."""

import os
import shutil
from collections import Counter
from functools import reduce

import pytest
from pyspark.errors import ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.operators.differences import count_differences
from stockloom.plans.dashboard import (
    DashboardFolder,
    export_dashboard_files,
    profile_files,
)
from stockloom.plans.gate import DeliveryRejectedError
from stockloom.plans.marts import FACTS, MARTS, SKUS
from stockloom.plans.releases import ReleaseStore, publish_marts
from stockloom.sources import markers
from stockloom.sources.catalog import ExternalTable
from stockloom.sources.csv_files import export_csv
from stockloom.sources.inputs import read_panel
from stockloom.sources.store import Layout
from stockloom.sources.versions import ConcurrentCommitError
from tests.helpers import (
    Interrupted,
    read_exported_rows,
    make_df,
    interrupt,
    collect_sorted,
    crash_at_each_rename,
    week,
)

# Row counts of the five marts for the full and partial panels. Every count differs between them.
WHOLE, PART = [24, 7, 3, 3, 4], [4, 2, 1, 2, 2]


@pytest.fixture
def part_of_panel(small_panel):
    return small_panel.filter(
        (F.col("sku_id") < "S3") & (F.col("week_start_date") < week(2))
    )


def count_mart_rows(mart_dfs):
    tagged_dfs = (df.select(F.lit(index)) for index, df in enumerate(mart_dfs))
    counts = Counter(reduce(DataFrame.union, tagged_dfs).collect())
    return [counts[index,] for index in range(len(MARTS))]


def count_rows_in_folder(folder):
    export_counts = [
        len(read_exported_rows(f"{folder.exports}/{mart.export}")) for mart in MARTS
    ]
    assert (
        count_mart_rows(folder.tables.read(mart.table) for mart in MARTS)
        == export_counts
    )
    return export_counts


def count_rows_via_catalog(spark, prefix=""):
    return count_mart_rows(spark.table(prefix + mart.table) for mart in MARTS)


def count_rows_via_sql(folder):
    subqueries = (f"(SELECT count(*) FROM {mart.table})" for mart in MARTS)
    return list(folder.sql(f"SELECT {', '.join(subqueries)}").first())


def test_crash_at_any_rename_leaves_previous_release_intact(
    spark, tmp_path, small_panel, part_of_panel
):
    def count_published_rows():
        return count_rows_in_folder(
            ReleaseStore(spark, str(tmp_path)).current()
        ), count_rows_via_catalog(spark)

    store = ReleaseStore(spark, str(tmp_path))
    first_release = store.publish(part_of_panel)
    counts = [
        count_published_rows()
        for _ in crash_at_each_rename(lambda: store.publish(small_panel))
    ]
    assert len(counts) > 10 and counts == [(PART, PART)] * len(counts)
    assert count_published_rows() == (WHOLE, WHOLE)
    assert count_rows_in_folder(first_release) == PART
    assert [len(store.expirable(keep)) - len(counts) for keep in (1, 2)] == [1, 0]


def test_register_syncs_catalog_after_post_commit_crash(
    spark, tmp_path, small_panel, part_of_panel, monkeypatch
):
    store = ReleaseStore(spark, str(tmp_path))
    store.publish(part_of_panel)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(ExternalTable, "point_at", interrupt)
        store.publish(small_panel, layout=Layout(sku_buckets=2))
    assert (count_rows_in_folder(store.current()), count_rows_via_catalog(spark)) == (
        WHOLE,
        PART,
    )
    assert [count_rows_via_sql(store.earlier(version)) for version in (1, 2)] == [
        PART,
        WHOLE,
    ]
    store.register()
    assert count_rows_via_catalog(spark) == WHOLE

    spark.sql("CREATE DATABASE next_morning")
    ReleaseStore(spark, str(tmp_path), "next_morning").register()
    assert count_rows_via_catalog(spark, "next_morning.") == WHOLE
    columns = spark.catalog.listColumns(f"next_morning.{FACTS.table}")
    assert [column.name for column in columns if column.isBucket] == ["sku_id"]

    pre_restore_df = store.current().sql(f"SELECT * FROM {FACTS.table}")
    assert (
        count_rows_in_folder(store.restore(1)) == count_rows_via_catalog(spark) == PART
    )
    assert pre_restore_df.count() == WHOLE[0]
    history = [(entry.number, entry.notes["row_count"]) for entry in store.history()]
    assert history == [(1, 4), (2, 24), (3, 4)]


def test_concurrent_publish_rejects_later_commit(
    spark, tmp_path, small_panel, part_of_panel
):
    def publish_competing_release(mart):
        if mart is FACTS:
            ReleaseStore(spark, str(tmp_path)).publish(part_of_panel)

    slow_writer = ReleaseStore(
        spark, str(tmp_path), on_export=publish_competing_release
    )
    with pytest.raises(FileNotFoundError):
        slow_writer.current()
    with pytest.raises(ConcurrentCommitError):
        slow_writer.publish(small_panel)
    assert (
        count_rows_in_folder(slow_writer.current())
        == count_rows_via_catalog(spark)
        == PART
    )


def test_publish_rejects_duplicate_input_files(
    spark, tmp_path, small_panel, part_of_panel
):
    landing_dir = export_csv(small_panel, str(tmp_path), "landing")
    out_dir = str(tmp_path / "out")
    publish_marts(spark, landing_dir, out_dir)
    duplicate_file = export_csv(part_of_panel, str(tmp_path), "again", single_file=True)
    for name in ("again.csv", "and again.csv"):
        shutil.copy(duplicate_file, f"{landing_dir}/{name}")
    with pytest.raises(
        DeliveryRejectedError, match="Refused 32 rows: 4 repeated SKU-weeks"
    ) as exc_info:
        publish_marts(spark, landing_dir, out_dir)
    assert exc_info.value.verdict.repeated_snapshots == 4
    assert (
        count_rows_in_folder(ReleaseStore(spark, out_dir).current())
        == count_rows_via_catalog(spark)
        == WHOLE
    )


def test_count_differences_ignores_rounding_and_matches_null_keys(spark):
    schema = "key int, amount double, label string"
    old = [
        (None, 1.0, "a"),
        (1, 0.3, None),
        (2, None, "a"),
        (3, 5.0, "a"),
        (4, 1e12, "gone"),
    ]
    new = [
        (None, 1.0, None),
        (1, 0.1 + 0.2, None),
        (2, 0.0, "A"),
        (3, 5.0, "a"),
        (5, None, None),
    ]
    counts_df = count_differences(
        make_df(spark, schema, old), make_df(spark, schema, new), ["key"]
    )
    assert collect_sorted(counts_df) == [
        ("added", None, 1),
        ("changed", "amount", 1),
        ("changed", "label", 2),
        ("removed", None, 1),
    ]


def test_release_reads_multiline_exports(spark, tmp_path, small_panel):
    input_dir = export_csv(
        small_panel.withColumn("sku_name", F.lit("a\nb")), str(tmp_path), "input"
    )
    publish_marts(spark, input_dir, str(tmp_path / "out"), multiline=True)
    release = ReleaseStore(spark, str(tmp_path / "out")).current()
    assert collect_sorted(release.read_export(SKUS), "sku_name") == [("a\nb",)] * 7
    assert [row.row_count for row in release.manifest().collect()] == WHOLE


def test_release_sql_accepts_queries_and_rejects_ddl(spark, tmp_path, part_of_panel):
    release = ReleaseStore(spark, str(tmp_path)).publish(part_of_panel)
    query = "WITH own AS (FROM sku_summary_final) SELECT '{' || sku_id FROM own ORDER BY 1 DESC"
    for suffix in (";\n", " -- the last one first"):
        assert release.sql(query + suffix).collect() == [("{S2",), ("{S1",)]
    with pytest.raises(ParseException):
        release.sql(f"DROP TABLE {SKUS.table}")


def test_dashboard_sync_recovers_from_crash_at_any_rename(
    spark, tmp_path, small_panel, part_of_panel
):
    def count_dashboard_rows():
        folder = markers.resolve_read_path(spark, str(tmp_path), dashboard.name)
        return [len(read_exported_rows(f"{folder}/{mart.file_name}")) for mart in MARTS]

    store = ReleaseStore(spark, str(tmp_path))
    dashboard = DashboardFolder(store)
    store.publish(part_of_panel)
    dashboard.catch_up()
    assert not (tmp_path / dashboard.name).exists()

    dashboard.deliver()
    store.publish(small_panel)
    states = [
        (count_dashboard_rows(), dashboard.is_behind())
        for _ in crash_at_each_rename(dashboard.catch_up)
    ]
    assert len(states) > 2 and all(
        state in [(PART, True), (WHOLE, True)] for state in states
    )
    assert count_dashboard_rows() == WHOLE and not dashboard.is_behind()


def test_dashboard_files_overwrite_previous_files_and_match_exports(
    spark, tmp_path, small_panel, awkward_dir, as_on_a_cluster
):
    store = ReleaseStore(spark, str(tmp_path))
    folder = export_dashboard_files(store.publish(small_panel.limit(0)), str(tmp_path))
    expected = [
        (mart.file_name, ",".join(mart.schema.names), 0, 0, None, None)
        for mart in MARTS
    ]
    assert collect_sorted(profile_files(spark, folder)) == sorted(expected)

    release = store.publish(read_panel(spark, awkward_dir))
    assert export_dashboard_files(release, str(tmp_path)) == folder
    assert sorted(os.listdir(folder)) == sorted(mart.file_name for mart in MARTS)
    for mart in MARTS:
        paths = f"{folder}/{mart.file_name}", f"{release.exports}/{mart.export}"
        merged_rows, part_rows = (
            [*map(str, read_exported_rows(path))] for path in paths
        )
        assert (
            merged_rows == part_rows
            if mart.in_order
            else sorted(merged_rows) == sorted(part_rows)
        )

    (tmp_path / "dashboard" / "notes.txt").write_text("stray")
    assert collect_sorted(profile_files(spark, folder))[-1] == (
        "notes.txt",
        *[None] * 5,
    )
