"""Alerts for scans that take a SKU below its reorder point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockloom.functions.dates import week_end
from stockloom.functions.stock import coalesce_zero
from stockloom.operators.ordered import running_totals
from stockloom.operators.sku import sku_summary
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from stockloom.sources.batch_log import BatchLog
from stockloom.sources.upsert_log import UpsertLog
from stockloom.streaming.job import StreamJob
from stockloom.streaming.scans import SCAN_SCHEMA, ScanDeduplicator

_ALERT_SCHEMA = build_schema(
    movement_id=LONG, sku_id=STRING, balance_after=DOUBLE, reorder_point=DOUBLE
)
_BALANCE_SCHEMA = build_schema(
    sku_id=STRING, reorder_point=DOUBLE, counted_on=DATE, balance=DOUBLE
)


class UnderstockAlertStream(StreamJob):
    """Tracks each SKU's stock balance per scan, starting from the panel's latest week.

    Batches must arrive in upload time order. Within a batch, the balance is a distributed running
    total rather than per-key state, so a hot SKU does not skew the work onto a single task.
    A SKU alerts again only after its stock has returned to at least the reorder point.
    """

    name = "understock_alerts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        panel: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, folder)
        self.panel = panel
        self.policy = policy
        self.seen = ScanDeduplicator(spark, folder, f"{self.name}_scans")
        self.alerts = BatchLog(spark, folder, self.name, _ALERT_SCHEMA)
        self.balances = UpsertLog(
            spark, folder, "running_stock", _BALANCE_SCHEMA, ["sku_id"]
        )

    def start(
        self, movements_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        if not self.balances.is_started():
            self.balances.start_with(self._opening_balances())
        cutoff_date = self.balances.read().agg(F.max("counted_on")).first()[0]
        is_uncounted = (
            F.col("moved_at").cast("date") > F.lit(cutoff_date)
        ) & F.isnotnull("sku_id")
        return self._start(
            movements_df.filter(is_uncounted).select(SCAN_SCHEMA.names), "append", every
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        net_change = (coalesce_zero("qty_received") - coalesce_zero("qty_used")).alias(
            "change"
        )
        scans_df = self.seen.keep_new(batch_df, batch_id).select(
            "sku_id", "recorded_at", "movement_id", net_change
        )
        opening_df = self.balances.look_up(
            scans_df.select("sku_id").distinct(), batch_id
        )
        opening_df = opening_df.withColumnRenamed("balance", "change")
        # The opening balance row has a null upload time, so it sorts before the SKU's scans.
        ledger_df = running_totals(
            opening_df.unionByName(scans_df, allowMissingColumns=True),
            order_by=["recorded_at", "movement_id"],
            amounts={"stock": F.col("change"), "limit": F.col("reorder_point")},
            by=["sku_id"],
        )
        reorder_point = F.col("grand_limit")
        balance = F.col("running_stock")
        alerts_df = ledger_df.filter(
            (F.col("before_stock") >= reorder_point) & (balance < reorder_point)
        )
        self.alerts.append(
            alerts_df.withColumns(
                {"balance_after": balance, "reorder_point": reorder_point}
            ),
            batch_id,
        )
        closing_df = ledger_df.filter(F.isnull("movement_id")).withColumn(
            "balance", F.col("grand_stock")
        )
        self.balances.upsert(closing_df, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")

    def _opening_balances(self) -> DataFrame:
        monitored_skus_df = sku_summary(self.panel, self.policy).dropna(
            subset=["current_stock", "reorder_point"]
        )
        return monitored_skus_df.select(
            "sku_id",
            "reorder_point",
            week_end(F.col("last_week")).alias("counted_on"),
            F.col("current_stock").alias("balance"),
        )
