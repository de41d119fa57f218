"""Tests for streaming jobs on hand-written micro-batches, restarting after each batch.

The last batch also fails after its writes, which forces Spark to replay it.
"""

import pytest
from pyspark.errors import StreamingQueryException

from stockloom.operators import sku, staging, trends
from stockloom.sources.inputs import stream_table
from stockloom.sources.text_files import stream_file_lines
from stockloom.streaming.aggregates import ReorderPointStream, WeeklyTrendStream
from stockloom.streaming.alerts import UnderstockAlertStream
from stockloom.streaming.current_stock import CurrentStockStream
from stockloom.streaming.ingest import SnapshotFileStream, SnapshotIngestStream
from stockloom.streaming.orders import OrderReceiptStream
from stockloom.streaming.scans import DailyMovementStream
from tests.helpers import (
    HEADER,
    Interrupted,
    assert_same_rows,
    csv_line,
    day,
    history,
    timestamp_at,
    make_panel,
    count_parquet_rows,
    collect_sorted,
    table,
    week,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that runs a job over each input table's batches and returns the job."""

    def run(job_class, *args, **batches_by_table):
        class FailAfterWriteStream(job_class):
            def apply_batch(self, batch_df, batch_id):
                super().apply_batch(batch_df, batch_id)
                raise Interrupted

        def run_to_completion(stream_class):
            job = stream_class(spark, str(tmp_path / "job"), *args)
            input_streams = [
                stream_table(spark, str(tmp_path / name), name)
                for name in batches_by_table
            ]
            job.start(*input_streams).awaitTermination()
            return job

        micro_batches = list(zip(*batches_by_table.values()))
        for micro_batch in micro_batches:
            for name, rows in zip(batches_by_table, micro_batch):
                table(spark, name, rows).write.parquet(
                    str(tmp_path / name), mode="append"
                )
            if micro_batch is micro_batches[-1]:
                with pytest.raises(StreamingQueryException, match="Interrupted"):
                    run_to_completion(FailAfterWriteStream)
            job = run_to_completion(job_class)
        return job

    return run


@pytest.fixture
def snapshots_out_of_order(small_panel):
    rows = [row.asDict() for row in small_panel.collect()]
    return [rows[1::3], rows[2::3] + rows[::3]]


def test_weekly_totals_include_late_rows(
    spark, feed, small_panel, snapshots_out_of_order
):
    job = feed(WeeklyTrendStream, inventory_weekly=snapshots_out_of_order)
    assert collect_sorted(job.read()) == collect_sorted(
        trends.weekly_trend(staging.stage_inventory(small_panel))
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_reorder_points_match_batch_summary(
    spark, feed, small_panel, snapshots_out_of_order
):
    result_df = feed(ReorderPointStream, inventory_weekly=snapshots_out_of_order).read()
    assert_same_rows(
        collect_sorted(result_df),
        collect_sorted(sku.sku_summary(small_panel), *result_df.columns),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def make_scan(movement_id, moved_day, qty_delta, sku_id="S", delay_hours=0):
    return {
        "movement_id": movement_id,
        "sku_id": sku_id,
        "moved_at": timestamp_at(moved_day),
        "recorded_at": timestamp_at(moved_day, 12 + delay_hours),
        "qty_received" if qty_delta > 0 else "qty_used": abs(qty_delta),
    }


def test_scans_are_deduplicated_and_aggregated_by_event_date(feed):
    batches = [
        [
            make_scan(1, 0, -5),
            make_scan(1, 0, -5),
            make_scan(2, 400, 7, sku_id=None, delay_hours=24),
        ],
        [make_scan(1, 0, -5), make_scan(3, 0, -2, delay_hours=24 * 400)],
    ]
    job = feed(DailyMovementStream, stock_movements=batches)
    assert collect_sorted(job.read()) == [
        (None, day(0), 2, 0, 7, 1),
        (None, day(400), 1, 7, 0, 0),
    ]


def test_alerts_once_per_drop_below_reorder_point(spark, feed):
    panel_df = make_panel(
        spark,
        history("S", qty_used=[10], lead_time_days=7, ending_stock=12),
        history("low", qty_used=[10], lead_time_days=7, ending_stock=9),
        history("no lead time", qty_used=[10], ending_stock=12),
    )
    already_counted_scan = make_scan(1, 6, -50, delay_hours=48)
    non_alerting_scans = [
        make_scan(20 + i, 8, -5, sku_id)
        for i, sku_id in enumerate(["low", "no lead time", "s", None])
    ]
    batches = [
        [
            already_counted_scan,
            make_scan(2, 7, -2),
            make_scan(3, 8, -1),
            make_scan(4, 9, -1),
            *non_alerting_scans,
        ],
        [
            make_scan(3, 8, -1),
            make_scan(6, 7, 3, delay_hours=72),
            make_scan(5, 11, -20),
        ],
    ]
    job = feed(UnderstockAlertStream, panel_df, stock_movements=batches)
    assert collect_sorted(job.read()) == [(3, "S", 9, 10), (5, "S", -9, 10)]
    assert collect_sorted(job.balances.read(), "sku_id", "balance") == [
        ("S", -9),
        ("low", 4),
    ]


def update(update_id, sku_id, week_number, stock=None):
    return {
        "update_id": update_id,
        "changed_at": timestamp_at(update_id),
        "is_delete": stock is None,
        "sku_id": sku_id,
        "week_start_date": week(week_number),
        "ending_stock": stock,
    }


def test_history_is_not_read_unless_latest_week_is_deleted(spark, feed):
    class NoHistoryStream(CurrentStockStream):
        def apply_batch(self, batch_df, batch_id):
            self.history = None
            super().apply_batch(batch_df, batch_id)

    sku_ids = [f"S{i:04}" for i in range(1000)]
    panel_df = make_panel(
        spark, *(history(sku_id, ending_stock=[10, 11]) for sku_id in sku_ids)
    )
    new_week_updates = [update(20, sku_id, 2, stock=12) for sku_id in sku_ids]
    noop_updates = [
        u
        for sku_id in sku_ids
        for u in (update(9, sku_id, 2, stock=9), update(21, sku_id, 0))
    ]
    delete_then_insert = [
        update(22, sku_ids[0], 2),
        update(23, sku_ids[0], 3, stock=13),
    ]
    job = feed(
        NoHistoryStream,
        panel_df,
        snapshot_updates=[new_week_updates, noop_updates + delete_then_insert],
    )
    expected = [
        (sku_ids[0], week(3), 13),
        *((sku_id, week(2), 12) for sku_id in sku_ids[1:]),
    ]
    assert collect_sorted(job.read(), "sku_id", "last_week", "last_stock") == expected


def test_deleting_latest_week_falls_back_to_previous_week(spark, feed):
    sku_ids = ["uncovered", "gone", "restored", "untouched"]
    panel_df = make_panel(
        spark, *(history(sku_id, ending_stock=[10, 11]) for sku_id in sku_ids)
    )
    batches = [
        [update(5, "uncovered", 1), update(6, "gone", 0), update(7, "restored", 1)],
        [
            update(1, "uncovered", 1, stock=99),
            update(8, "gone", 1),
            update(9, "restored", 1, stock=7),
            update(10, "new", 2, stock=3),
        ],
    ]
    job = feed(CurrentStockStream, panel_df, snapshot_updates=batches)
    assert collect_sorted(job.read().drop("warehouse_id")) == [
        ("new", week(2), 3, 10),
        ("restored", week(1), 7, 9),
        ("uncovered", week(0), 10, None),
        ("untouched", week(1), 11, None),
    ]


def test_receipts_join_to_orders_regardless_of_arrival_order(feed):
    def make_order(order_id, ordered_day):
        return {
            "order_id": order_id,
            "sku_id": "S",
            "order_date": day(ordered_day),
            "order_qty": 10,
        }

    def make_receipt(receipt_id, order_id, received_day, qty):
        receipt = {"receipt_id": receipt_id, "order_id": order_id, "qty_received": qty}
        return receipt | {"received_at": timestamp_at(received_day)}

    job = feed(
        OrderReceiptStream,
        purchase_orders=[
            [make_order(1, 0), make_order(3, 0), make_order(4, 600)],
            [make_order(2, 200)],
        ],
        goods_receipts=[
            [
                make_receipt(1, 1, 0, 4),
                make_receipt(2, 2, 256, 10),
                make_receipt(3, 4, 656, 1),
            ],
            [
                *[make_receipt(4, 1, 56, 5)] * 2,
                make_receipt(5, 3, 57, 10),
                make_receipt(6, 4, 544, 9),
            ],
        ],
    )
    assert collect_sorted(job.read().drop("sku_id", "order_qty")) == [
        (1, 2, 9, 0, "partial"),
        (2, 1, 10, 56, "complete"),
        (3, 0, 0, None, "none"),
        (4, 1, 1, 56, "partial"),
    ]


def test_receipt_updates_only_matching_order(feed):
    orders = [{"order_id": i, "sku_id": "S", "order_date": day(i)} for i in range(50)]
    receipt = {
        "receipt_id": 1,
        "order_id": 7,
        "received_at": timestamp_at(9),
        "qty_received": 1,
    }
    job = feed(
        OrderReceiptStream, purchase_orders=[orders, []], goods_receipts=[[], [receipt]]
    )
    assert count_parquet_rows(job.states.path) == 51
    assert collect_sorted(
        job.read().filter("delivery_status = 'complete'"), "order_id"
    ) == [(7,)]


def test_ingest_keeps_highest_valid_line_id_and_quarantines_invalid_lines_once(feed):
    def make_line(line_id, **fields):
        return {
            "line_id": line_id,
            "file_name": "stock.csv",
            "line_text": csv_line(**fields),
        }

    # The malformed lines are synthetic test data.
    batches = [
        [
            make_line(5, ending_stock=0),
            make_line(1, sku_id="T", ending_stock=1),
            make_line(2, sku_id=""),
        ],
        [
            make_line(3, ending_stock=8),
            make_line(4, sku_id="T", ending_stock=2),
            make_line(6, ending_stock="?"),
        ],
    ]
    job = feed(SnapshotIngestStream, inventory_csv_lines=batches)
    assert collect_sorted(job.read(), "sku_id", "line_id", "is_stockout") == [
        ("S", 5, 1),
        ("T", 4, 0),
    ]
    quarantined = collect_sorted(job.quarantine.read(), "line_id", "reason")
    assert quarantined == [(2, "bad_key"), (6, "bad_number")]


def test_running_stream_ingests_new_raw_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = SnapshotFileStream(spark, str(tmp_path / "job"))
    query = job.start(
        stream_file_lines(spark, str(landing_dir)), every="100 milliseconds"
    )
    try:
        for file_name, stock_levels in {"b.csv": (1, 2, 3), "a.csv": (4, 5)}.items():
            lines = [HEADER, *(csv_line(ending_stock=stock) for stock in stock_levels)]
            (tmp_path / file_name).write_text("\n".join(lines))
            (tmp_path / file_name).rename(landing_dir / file_name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.read(), "file_name", "ending_stock") == [("a.csv", 5)]
