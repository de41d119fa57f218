"""Streaming reconciliation of receipts and purchase orders, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockloom.operators.purchasing import (
    DELIVERY_WINDOW_DAYS,
    order_states,
    receipt_day,
)
from stockloom.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from stockloom.sources.batch_log import BatchLog
from stockloom.sources.upsert_log import UpsertLog
from stockloom.streaming.job import StreamJob

_ORDER_SCHEMA = build_schema(
    order_id=LONG, sku_id=STRING, order_qty=DOUBLE, order_date=DATE
)
_RECEIPT_SCHEMA = build_schema(
    order_id=LONG, receipt_id=LONG, received_at=TIMESTAMP, qty_received=DOUBLE
)
_EVENT_SCHEMA = build_schema(_ORDER_SCHEMA, _RECEIPT_SCHEMA, period=LONG)
_STATE_SCHEMA = build_schema(
    _ORDER_SCHEMA,
    receipt_count=LONG,
    qty_received=DOUBLE,
    first_delivery_days=INT,
    delivery_status=STRING,
)


class OrderReceiptStream(StreamJob):
    """Maintains the delivery state of every order.

    A stream-stream outer join needs a watermark and would drop late rows. Instead, orders and
    receipts go to an event log partitioned into periods the length of the delivery window. A
    receipt can only match an order from the same or the previous period, so each batch reads only
    its own and adjacent partitions and recomputes only the orders it references.
    """

    name = "order_states"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = BatchLog(spark, folder, "order_events", _EVENT_SCHEMA, "period")
        self.states = UpsertLog(spark, folder, self.name, _STATE_SCHEMA, ["order_id"])

    def start(
        self, orders_df: DataFrame, receipts_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        order_receipts_df = receipts_df.filter(F.col("order_id").isNotNull()).select(
            _RECEIPT_SCHEMA.names
        )
        event_date = F.coalesce("order_date", receipt_day())
        events_df = (
            orders_df.select(_ORDER_SCHEMA.names)
            .unionByName(order_receipts_df, allowMissingColumns=True)
            .withColumn(
                "period", F.floor(F.unix_date(event_date) / DELIVERY_WINDOW_DAYS)
            )
        )
        return self._start(events_df, "append", every)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append(batch_df.distinct(), batch_id)
        periods = batch_df.agg(F.collect_set("period")).first()[0]
        order_ids_df = batch_df.select("order_id").distinct()

        def read_events(*offsets: int) -> DataFrame:
            events_df = self.events.read(
                period + offset for period in periods for offset in offsets
            )
            return events_df.join(order_ids_df, "order_id", "left_semi")

        orders_df = (
            read_events(-1, 0)
            .filter(F.col("receipt_id").isNull())
            .select(_ORDER_SCHEMA.names)
        )
        receipts_df = read_events(-1, 0, 1).filter(F.col("receipt_id").isNotNull())
        self.states.upsert(order_states(orders_df, receipts_df), batch_id)

    def read(self) -> DataFrame:
        return self.states.read().drop("order_date")
