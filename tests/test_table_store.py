"""Tests for named tables: catalog swaps, storage layouts and Parquet footer statistics."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockloom.operators.staging import latest_snapshot
from stockloom.sources.footers import as_of_from_footers, read_as_of_date
from stockloom.sources.store import WEEKLY_LAYOUT, Layout, TableStore
from tests.helpers import (
    FIRST_MONDAY,
    Interrupted,
    make_arrow_table,
    history,
    collect_sorted,
    count_scanned_rows,
    crash_at_each_rename,
    week,
)


@pytest.fixture
def store(spark, tmp_path):
    yield TableStore(spark, str(tmp_path / "100% my tables"))
    spark.sql("DROP TABLE IF EXISTS stock")


@pytest.fixture
def before_each_statement(spark, monkeypatch):
    def install_hook(hook):
        original_sql = spark.sql
        monkeypatch.setattr(
            spark,
            "sql",
            lambda statement: (hook(statement), original_sql(statement))[1],
        )

    return install_hook


@pytest.mark.parametrize("columns", [["id"], ["id", "1 AS added"]])
def test_table_name_resolves_throughout_swap(
    spark, store, before_each_statement, columns
):
    previous_df = store.replace("stock", spark.range(1))
    counts_by_statement = {}
    before_each_statement(
        lambda statement: counts_by_statement.update(
            {statement: spark.table("stock").count()}
        )
    )
    for _ in crash_at_each_rename(
        lambda: store.replace("stock", spark.range(2).selectExpr(*columns))
    ):
        assert store.read("stock").count() == spark.table("stock").count() == 1
    assert (
        set(counts_by_statement.values()) == {1}
        and "SET LOCATION" in list(counts_by_statement)[-1]
    )
    assert collect_sorted(spark.table("stock")) == collect_sorted(
        spark.range(2).selectExpr(*columns)
    )
    assert collect_sorted(previous_df) == [(0,)]


@pytest.mark.parametrize(
    "failing", ["CREATE TABLE", "TABLE stock RENAME", "TABLE stock_"]
)
def test_failed_schema_change_preserves_catalog_entry(
    spark, store, before_each_statement, failing
):
    store.replace("stock", spark.range(1))
    pending_failures = [Interrupted]

    def fail_once(statement):
        if pending_failures and statement.removeprefix("ALTER ").startswith(failing):
            raise pending_failures.pop()

    before_each_statement(fail_once)
    with pytest.raises(Interrupted):
        store.replace("stock", spark.range(1).selectExpr("'new' AS other"))
    assert collect_sorted(spark.table("stock")) == [(0,)]
    store.register("stock")
    assert collect_sorted(spark.table("stock")) == [("new",)]
    assert [
        table.name for table in spark.catalog.listTables(pattern="stock|stock_*")
    ] == ["stock"]


def test_prepared_version_is_not_visible_until_committed(spark, store):
    prepared_version = store.prepare("stock", spark.range(3))
    assert store.read("stock", prepared_version).count() == 3
    assert not store.exists("stock") and not spark.catalog.tableExists("stock")
    store.commit("stock", prepared_version)
    assert store.exists("stock") and spark.table("stock").count() == 3


@pytest.mark.parametrize("by_week", [False, True])
def test_reregistering_table_preserves_bucketing(
    spark, store, small_panel, as_on_a_cluster, capsys, by_week
):
    store.replace("stock", small_panel.limit(1))
    store.replace("stock", small_panel, Layout(sku_buckets=4, by_week=by_week))
    spark.sql("DROP TABLE stock")
    reopened = TableStore(spark, store.folder)
    assert collect_sorted(reopened.read("stock")) == collect_sorted(small_panel)
    for _ in range(2):
        reopened.register("stock")
        sku_counts_df = reopened.read("stock").groupBy("sku_id").count()
        sku_counts_df.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert collect_sorted(sku_counts_df) == collect_sorted(
            small_panel.groupBy("sku_id").count()
        )


def test_latest_snapshot_uses_aggregate_pushdown_and_data_skipping(
    spark, store, capsys
):
    week_col = F.date_add(F.lit(FIRST_MONDAY), (F.col("id") % 40 * 7).cast("int"))
    panel_df = spark.range(800_000).select(
        week_col.alias("week_start_date"), F.col("id").alias("sku_id")
    )
    stored_df = store.replace("stock", panel_df, WEEKLY_LAYOUT)

    as_of_from_footers(spark, store.path("stock")).explain("formatted")
    assert "PushedAggregation: [MAX(week_start_date)]" in capsys.readouterr().out
    as_of = read_as_of_date(spark, store.path("stock"))
    assert as_of == week(39) and latest_snapshot(stored_df, as_of).count() == 20_000
    assert count_scanned_rows(latest_snapshot(stored_df, as_of)) <= 3 * 20_000
    assert (
        count_scanned_rows(latest_snapshot(store.replace("stock", panel_df), as_of))
        == 800_000
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


@pytest.mark.parametrize(("weeks", "statistics"), [([3, 9, 5], False), ([], True)])
def test_as_of_date_handles_missing_statistics_and_empty_files(
    spark, tmp_path, weeks, statistics
):
    arrow_table = make_arrow_table("inventory_weekly", history("S", weeks))
    pq.write_table(arrow_table, tmp_path / "panel.parquet", write_statistics=statistics)
    assert read_as_of_date(spark, str(tmp_path)) == max(map(week, weeks), default=None)
