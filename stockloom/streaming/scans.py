"""Streaming deduplication and daily aggregation of scanner events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockloom.functions.dates import week_start
from stockloom.operators.movements import daily_movements
from stockloom.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from stockloom.sources.batch_log import BatchLog
from stockloom.sources.upsert_log import UpsertLog
from stockloom.streaming.job import StreamJob

SCAN_SCHEMA = build_schema(
    movement_id=LONG,
    sku_id=STRING,
    warehouse_id=STRING,
    moved_at=TIMESTAMP,
    recorded_at=TIMESTAMP,
    qty_received=DOUBLE,
    qty_used=DOUBLE,
)

_DAILY_KEY_SCHEMA = build_schema(warehouse_id=STRING, movement_date=DATE)
_TOTALS_SCHEMA = build_schema(
    movement_count=LONG, qty_received=DOUBLE, qty_used=DOUBLE, late_count=LONG
)


class ScanDeduplicator:
    """Deduplicates scans against the full history, since duplicates can arrive arbitrarily late.

    Streaming state would grow unbounded and shuffle all duplicates of a scan to one task. This
    uses a Parquet log partitioned by upload week instead: a duplicate keeps its original upload
    time, so each batch only reads the partitions for its own upload weeks.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self._log = BatchLog(
            spark,
            folder,
            name,
            build_schema(SCAN_SCHEMA, upload_week=DATE),
            "upload_week",
        )

    def keep_new(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the distinct scans not seen in any earlier batch."""
        scans_df = batch_df.withColumn("upload_week", week_start(F.col("recorded_at")))
        weeks, min_movement_id = scans_df.agg(
            F.collect_set("upload_week"), F.min("movement_id")
        ).first()
        batch_id_col = F.col("batch_id")
        # If IDs increase over time, predicate pushdown also skips most data in these partitions.
        candidates_df = self._log.read(weeks).filter(
            F.col("movement_id") >= min_movement_id
        )
        seen_df = candidates_df.filter(batch_id_col < batch_id)
        self._log.append(
            scans_df.distinct().join(seen_df, "movement_id", "left_anti"), batch_id
        )
        return (
            self._log.read(weeks)
            .filter(batch_id_col == batch_id)
            .select(SCAN_SCHEMA.names)
        )


class DailyMovementStream(StreamJob):
    """Aggregates receipts and usage by warehouse and event date, including late-arriving scans."""

    name = "daily_movements"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = ScanDeduplicator(spark, folder, f"{self.name}_scans")
        self.table = UpsertLog(
            spark,
            folder,
            self.name,
            build_schema(_DAILY_KEY_SCHEMA, _TOTALS_SCHEMA),
            _DAILY_KEY_SCHEMA.names,
        )

    def start(
        self, movements_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return self._start(movements_df.select(SCAN_SCHEMA.names), "append", every)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = daily_movements(self.seen.keep_new(batch_df, batch_id))
        previous_totals_df = self.table.look_up(
            batch_totals_df.select("movement_date").distinct(), batch_id
        )
        totals_df = (
            batch_totals_df.withColumn("changed", F.lit(True))
            .unionByName(previous_totals_df, allowMissingColumns=True)
            .groupBy(_DAILY_KEY_SCHEMA.names)
            .agg(
                F.max("changed").alias("changed"),
                *(F.sum(c).alias(c) for c in _TOTALS_SCHEMA.names),
            )
        )
        self.table.upsert(totals_df.filter("changed"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
