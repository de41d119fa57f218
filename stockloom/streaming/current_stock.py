"""Maintain each SKU's last known stock from a CDC feed of snapshot inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockloom.functions.stock import coalesce_false
from stockloom.operators.changes import UPDATE_VERSION, get_latest_updates
from stockloom.operators.repeats import get_latest_per_key
from stockloom.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    PANEL_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from stockloom.sources.layouts import align_to_schema
from stockloom.sources.scratch import materialize
from stockloom.sources.upsert_log import UpsertLog
from stockloom.streaming.job import StreamJob

_SNAPSHOT_SCHEMA = build_schema(
    sku_id=STRING,
    week_start_date=DATE,
    warehouse_id=STRING,
    ending_stock=DOUBLE,
    update_id=LONG,
)
_CHANGE_SCHEMA = build_schema(_SNAPSHOT_SCHEMA, changed_at=TIMESTAMP, is_delete=BOOLEAN)


class CurrentStockStream(StreamJob):
    """Maintains the latest non-deleted snapshot of each SKU, initialized from a panel.

    A batch is normally merged with the stored row for each of its SKUs and with the updates logged
    for its weeks, so a stale update cannot overwrite a newer one. The panel's history is read only
    for SKUs whose latest week is deleted, to fall back to the previous week. A SKU with no
    remaining snapshots is kept as a tombstone with a null week and filtered out on read.
    """

    name = "last_known_stock"

    def __init__(self, spark: SparkSession, folder: str, panel: DataFrame) -> None:
        super().__init__(spark, folder)
        self.panel = panel
        self.stock = UpsertLog(spark, folder, self.name, _SNAPSHOT_SCHEMA, ["sku_id"])
        self.history = UpsertLog(
            spark, folder, "starting_weeks", _SNAPSHOT_SCHEMA, PANEL_KEY
        )
        self.changes = UpsertLog(
            spark, folder, "changed_weeks", _CHANGE_SCHEMA, PANEL_KEY, UPDATE_VERSION
        )

    def start(self, updates_df: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self.stock.is_started():
            self.history.start_with(align_to_schema(self.panel, _SNAPSHOT_SCHEMA))
            # Hash-aggregate to a few candidates per SKU first to avoid sorting the panel again.
            latest_per_warehouse_df = self.panel.groupBy("sku_id", "warehouse_id").agg(
                F.max("week_start_date").alias("week_start_date"),
                F.max_by("ending_stock", "week_start_date").alias("ending_stock"),
            )
            self.stock.start_with(_get_latest_per_sku(latest_per_warehouse_df))
        return self._start(updates_df.select(_CHANGE_SCHEMA.names), "append", every)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.upsert(get_latest_updates(batch_df), batch_id)
        skus_df = batch_df.select("sku_id").distinct()
        weeks = batch_df.agg(F.collect_set("week_start_date")).first()[0]
        changes_df = self.changes.look_up(skus_df, batch_id + 1)
        versions_df = align_to_schema(
            self.stock.look_up(skus_df, batch_id), _CHANGE_SCHEMA
        ).union(changes_df.filter(F.col("week_start_date").isin(weeks)))
        resolved_df = materialize(_resolve_latest_snapshots(versions_df))

        stock_df = resolved_df.filter(~F.col("is_uncovered")).select("latest.*")
        fallback_skus_df = resolved_df.filter("is_uncovered").select("sku_id")
        if not fallback_skus_df.isEmpty():
            history_df = align_to_schema(
                self.history.look_up(fallback_skus_df, batch_id), _CHANGE_SCHEMA
            )
            # Initial snapshots have a null change timestamp, so any update takes precedence.
            merged_df = get_latest_updates(
                history_df.union(self.changes.look_up(fallback_skus_df, batch_id + 1))
            )
            # Add a tombstone per SKU, which is selected only if no snapshot remains.
            candidates_df = merged_df.filter(~coalesce_false(F.col("is_delete"))).union(
                align_to_schema(fallback_skus_df, _CHANGE_SCHEMA)
            )
            stock_df = stock_df.union(_get_latest_per_sku(candidates_df))
        self.stock.upsert(stock_df, batch_id)

    def read(self) -> DataFrame:
        active_df = self.stock.read().filter(F.col("week_start_date").isNotNull())
        return active_df.withColumnsRenamed(
            {"week_start_date": "last_week", "ending_stock": "last_stock"}
        )


def _resolve_latest_snapshots(versions_df: DataFrame) -> DataFrame:
    """Merge each SKU's stored row with its updates to find the ``latest`` non-deleted snapshot.

    ``is_uncovered`` flags SKUs with no remaining snapshot in or after the stored row's week.
    """
    week = F.col("week_start_date")
    is_deleted = coalesce_false(F.col("is_delete"))
    is_stored = F.col("is_delete").isNull()
    stored_week = F.max(F.when(is_stored, week)).over(Window.partitionBy("sku_id"))
    latest_updates_df = get_latest_updates(
        versions_df.withColumn("stored_week", stored_week)
    )
    # A delete becomes a tombstone with null values, which is selected only if no snapshot remains.
    value_cols = (
        F.when(~is_deleted, F.col(name)).alias(name)
        for name in _SNAPSHOT_SCHEMA.names[1:]
    )
    latest = F.max(F.struct("sku_id", *value_cols))
    has_current_snapshot = coalesce_false(
        latest["week_start_date"] >= F.max("stored_week")
    )
    return latest_updates_df.groupBy("sku_id").agg(
        latest.alias("latest"),
        (F.max("stored_week").isNotNull() & ~has_current_snapshot).alias(
            "is_uncovered"
        ),
    )


def _get_latest_per_sku(snapshots_df: DataFrame) -> DataFrame:
    return get_latest_per_key(
        align_to_schema(snapshots_df, _SNAPSHOT_SCHEMA), ["sku_id"], ["week_start_date"]
    )
