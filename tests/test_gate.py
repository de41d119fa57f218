"""Tests for the staging table's data quality gate. The input CSV lines are synthetic."""

import datetime
import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from stockloom.operators.quality import count_duplicate_snapshots
from stockloom.operators.staging import stage_inventory
from stockloom.operators.trends import weekly_trend
from stockloom.plans.gate import (
    SnapshotMetrics,
    QualityGate,
    validate_and_commit_lines,
    validate_and_commit_panel,
    delivery_report,
)
from stockloom.sources.store import WEEKLY_LAYOUT, Layout, TableStore
from tests.helpers import (
    HEADER,
    csv_line,
    history,
    make_panel,
    collect_sorted,
    table,
    week,
)


def make_snapshot_line(sku_id, week_number, **fields):
    return csv_line(sku_id=sku_id, week_start_date=week(week_number), **fields)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that ingests lines into a panel seeded with A (weeks 0-1), B (week 0)."""
    store = TableStore(spark, str(tmp_path))
    validate_and_commit_panel(
        make_panel(spark, history("A", [0, 1], qty_used=1), history("B", [0])), store
    )

    def ingest_lines(*lines):
        lines_df = table(
            spark, "inventory_csv_lines", [{"line_text": line} for line in lines]
        )
        result = validate_and_commit_lines(lines_df, store)
        return result, collect_sorted(delivery_report(result, store))

    return ingest_lines


def test_commits_delivery_without_duplicates(spark, deliver):
    result, report = deliver(
        HEADER,
        make_snapshot_line("B", 5),
        make_snapshot_line("C", 5),
        make_snapshot_line("C", 5, qty_used="bad"),
    )
    assert (result.accepted, result.repeated_snapshots) == (True, 0)
    assert report == [
        (week(0), 2, 2, 0, 0, 0, 2),
        (week(1), 1, 1, 0, 0, 1, 1),
        (week(5), 2, 2, 0, 0, 1, 2),
    ]
    assert spark.table("stg_inventory").count() == 5


@pytest.mark.parametrize("times", [1, 500])
def test_counts_duplicates_and_rejects_delivery(spark, deliver, as_on_a_cluster, times):
    duplicate_lines = [
        make_snapshot_line("A", 1, qty_used='"1.0"', expiry_date="unreadable")
    ] * times
    conflicting_lines = [
        make_snapshot_line("B", 2, category="x"),
        make_snapshot_line("B", 2, category="x "),
        make_snapshot_line("C", 2),
    ]
    result, report = deliver(*duplicate_lines, *conflicting_lines)
    assert (result.accepted, result.repeated_snapshots) == (False, 2)
    assert report == [
        (week(0), 2, 2, 0, 0, 0, 2),
        (week(1), 1 + times, 1, 1, 0, 1, 1),
        (week(2), 3, 2, 1, 1, 1, 0),
    ]
    assert spark.table("stg_inventory").count() == 3


@pytest.mark.parametrize(
    "layout", [Layout(), WEEKLY_LAYOUT, Layout(sku_buckets=2)], ids=str
)
def test_observes_metrics_and_writes_rows_in_single_pass(spark, tmp_path, layout):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    dirty_rows = history("A", sku_name=["a\rb", None, "c"], ending_stock=[-1, -2, None])
    panel = make_panel(spark, dirty_rows, history(None, [7]))
    store = TableStore(spark, str(tmp_path))
    gate = QualityGate(max_negative_share=0.25)
    result = validate_and_commit_panel(
        panel.mapInArrow(count_rows, panel.schema), store, gate, layout
    )
    assert (rows_read.value, result.candidate.figures) == (
        4,
        SnapshotMetrics(4, 1, 2, 1, week(7)),
    )
    assert result.objections == ("1 rows without a SKU", "2 rows with negative stock")
    assert collect_sorted(delivery_report(result, store), "stored_rows") == [(0,)] * 4


def test_observing_metrics_does_not_break_mllib(spark, deliver):
    train_df = spark.range(4).selectExpr("id % 2 AS label", "array(double(id)) AS x")
    train_df = train_df.withColumn("features", array_to_vector("x"))
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )


def test_distinct_sku_and_duplicate_counts_are_exact_for_arbitrary_dates(spark):
    rng = random.Random(0)
    epoch_days = [
        0,
        1,
        6,
        7,
        441,
        447,
        448,
        449,
        896,
        -1,
        -7,
        -448,
        -449,
        20_000,
        -700_000,
    ]
    dates = [datetime.date(1970, 1, 1) + datetime.timedelta(days=n) for n in epoch_days]
    keys = [(rng.choice(dates), rng.choice("ABCDEFGH")) for _ in range(150)]
    rows = [{"week_start_date": date, "sku_id": sku_id} for date, sku_id in keys]
    staged_df = stage_inventory(table(spark, "inventory_weekly", rows))
    expected = {
        (date, len({sku for key_date, sku in keys if key_date == date}))
        for date, _ in keys
    }
    assert collect_sorted(
        weekly_trend(staged_df), "week_start_date", "active_sku_count"
    ) == sorted(expected)
    assert count_duplicate_snapshots(staged_df) == len(
        {key for key in keys if keys.count(key) > 1}
    )
    assert count_duplicate_snapshots(staged_df.distinct()) == 0
