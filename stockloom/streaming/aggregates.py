"""Stateful streaming aggregations. Spark manages the state; each batch upserts the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockloom.operators.sku import demand_stats, lead_time_stats, with_reorder_point
from stockloom.operators.staging import with_stock_measures
from stockloom.operators.trends import weekly_trend
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.schemas import DATE, DOUBLE, LONG, STRING, WEEKLY_TREND, build_schema
from stockloom.sources.upsert_log import UpsertLog
from stockloom.streaming.job import StreamJob

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_REORDER_POINT_SCHEMA = build_schema(
    sku_id=STRING,
    weeks_recorded=LONG,
    last_week=DATE,
    avg_weekly_demand=DOUBLE,
    demand_std=DOUBLE,
    safety_stock=DOUBLE,
    reorder_point=DOUBLE,
)


class WeeklyTrendStream(StreamJob):
    """Maintains company-wide weekly totals. Snapshots may be out of order but not duplicated."""

    name = "weekly_trend"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertLog(
            spark, folder, self.name, WEEKLY_TREND, ["week_start_date"]
        )

    def start(
        self, snapshots_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        totals_df = weekly_trend(with_stock_measures(snapshots_df), unique_keys=True)
        return self._start(totals_df, "update", every)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _state_settings(self, keeps_running: bool) -> dict[str, str]:
        # The state is one row per week, so more state store partitions would only add overhead.
        return {"spark.sql.shuffle.partitions": "4"}


class ReorderPointStream(StreamJob):
    """Maintains demand statistics and reorder points from a few running moments per SKU."""

    name = "reorder_points"

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, folder)
        self.policy = policy
        self.table = UpsertLog(
            spark, folder, self.name, _REORDER_POINT_SCHEMA, ["sku_id"]
        )

    def start(
        self, snapshots_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        stats_df = snapshots_df.groupBy("sku_id").agg(
            F.count("*").alias("weeks_recorded"),
            F.max("week_start_date").alias("last_week"),
            *demand_stats(),
            *lead_time_stats(),
        )
        return self._start(with_reorder_point(stats_df, self.policy), "update", every)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _state_settings(self, keeps_running: bool) -> dict[str, str]:
        # State grows with the SKU count, so keep it off-heap in RocksDB. Changelog checkpointing
        # suits long-running jobs; a job that restarts would replay the changelog on every run.
        return {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
                keeps_running
            ).lower(),
        }
