"""Parquet sinks for streaming micro-batches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.schemas import LONG, build_schema
from stockloom.sources.layouts import TABLE_CODEC, create_empty_df
from stockloom.sources.markers import (
    list_child_names,
    claim_output_path,
    new_staging_path,
    path_exists,
    commit_staged,
)


class BatchLog:
    """A table partitioned by ``batch_id``, so that a replayed batch overwrites its own rows.

    An optional ``period`` column (date or numeric) is used as the top-level partition.
    The cost of reading recent periods is then independent of the size of the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        period: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder, self.name = folder, name
        self.path = claim_output_path(spark, folder, name)
        self.schema = build_schema(schema, batch_id=LONG)
        self.period = period

    def append(self, df: DataFrame, batch_id: int) -> None:
        partition_cols = [self.period] if self.period else []
        staging_path = new_staging_path(self.folder, self.name)
        output_df = df.select(self.schema.names[:-1]).hint("rebalance", *partition_cols)
        output_df.write.parquet(
            staging_path, partitionBy=partition_cols, compression=TABLE_CODEC
        )
        if not self.period:
            self.publish(staging_path, batch_id)
            return
        for child_name in list_child_names(self.spark, staging_path):
            if "=" in child_name:
                self.publish(
                    f"{staging_path}/{child_name}",
                    batch_id,
                    child_name.partition("=")[2],
                )

    def publish(self, staging_path: str, batch_id: int, period: object = None) -> None:
        """Commit a fully written Parquet directory as the partition for one batch and period."""
        parent_dir = f"{self.name}/{self.period}={period}" if self.period else self.name
        commit_staged(
            self.spark, staging_path, self.folder, f"{parent_dir}/batch_id={batch_id}"
        )

    def read(self, periods: Iterable | None = None) -> DataFrame:
        """Read the given periods (all by default), including the ``batch_id`` column."""
        paths = [self.path]
        if periods is not None:
            paths = [f"{self.path}/{self.period}={period}" for period in set(periods)]
        paths = [path for path in paths if path_exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)
