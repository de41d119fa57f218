"""Parquet tables that support batch upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom.operators.lookups import split_join_candidates
from stockloom.operators.repeats import get_latest_per_key
from stockloom.sources import markers
from stockloom.sources.layouts import TABLE_CODEC, create_empty_df
from stockloom.sources.scratch import materialize


class KeyedTable:
    """A table with one row per key, updated by overwriting only the affected partitions.

    New partitions are written once to a staging path and then renamed into the table. If a job
    fails during the renames, ``read`` already returns the new rows and ``recover`` completes the
    commit; if it fails earlier, the table is unchanged. Only one writer may run at a time, a key
    must not move between partitions, and partition values must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder, self.name = folder, name
        self.path = markers.claim_output_path(spark, folder, name)
        self.schema = schema
        self.key = list(key)
        self.partition_by = [partition_by] if partition_by else []
        self._pending = markers.internal_path(folder, f"{name}-pending")

    def exists(self) -> bool:
        paths = (self._stored_path(), self._pending)
        return any(markers.path_exists(self.spark, path) for path in paths)

    def read(self) -> DataFrame:
        """Read the last complete write, including pending partitions; empty if never written."""
        stored_df = self._rows_in(self._stored_path())
        if not markers.path_exists(self.spark, self._pending):
            return stored_df
        pending_df = self._rows_in(self._pending)
        return stored_df.filter(~self._in_partitions_of(pending_df)).union(pending_df)

    def partitions(self) -> set[str]:
        """Return the partition values visible to ``read``, as encoded in their folder names."""
        paths = (self._stored_path(), self._pending)
        names = (
            name
            for path in paths
            for name in markers.list_child_names(self.spark, path)
        )
        return {name.partition("=")[2] for name in names if "=" in name}

    def create(self, df: DataFrame) -> None:
        """Create or replace the table."""
        self.recover()
        with markers.replacing(self.spark, self.folder, self.name) as staging_path:
            self._write(
                self._own_columns(df).hint("rebalance", *self.partition_by),
                staging_path,
            )

    def upsert(self, changes_df: DataFrame, version: Sequence[str] = ()) -> None:
        """Insert or replace rows. Keys must be unique in ``changes_df``.

        With ``version`` columns, a stored row is never overwritten by a lower version (null sorts
        lowest), so upserts are idempotent and order-independent. Stored rows with no matching
        change are copied without a shuffle.
        """
        self.recover()
        if not self.exists():
            self.create(changes_df)
            return
        changes_df = materialize(self._own_columns(changes_df))
        affected_df = self.read().filter(self._in_partitions_of(changes_df))
        candidates_df, unchanged_df = split_join_candidates(
            affected_df, changes_df, *self.key
        )
        versions_df = candidates_df.withColumn("_is_change", F.lit(False)).union(
            changes_df.withColumn("_is_change", F.lit(True))
        )
        merged_df = self._own_columns(
            get_latest_per_key(versions_df, self.key, [*version, "_is_change"])
        )
        self.rewrite(
            unchanged_df.union(merged_df.hint("rebalance", *self.partition_by))
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        ``df`` may be derived from the table itself, provided it was read after ``recover``.
        """
        if markers.path_exists(self.spark, self._pending):
            raise RuntimeError(
                f"{self.path} has an unfinished write; recover it before reading"
            )
        staging_path = markers.new_staging_path(self.folder, self.name)
        self._write(self._own_columns(df), staging_path)
        markers.move(self.spark, staging_path, self._pending)
        self.recover()

    def recover(self) -> None:
        """Complete the last write if it was interrupted."""
        markers.recover_pending_commit(self.spark, self.folder, self.name)
        if not markers.path_exists(self.spark, self._pending):
            return
        if not self.partition_by:
            markers.commit_staged(self.spark, self._pending, self.folder, self.name)
            return
        for child_name in markers.list_child_names(self.spark, self._pending):
            if "=" in child_name:
                staging_path = f"{self._pending}/{child_name}"
                markers.commit_staged(
                    self.spark, staging_path, self.folder, f"{self.name}/{child_name}"
                )
        markers.move(
            self.spark, self._pending, markers.new_staging_path(self.folder, self.name)
        )

    def _stored_path(self) -> str:
        return markers.resolve_read_path(self.spark, self.folder, self.name)

    def _rows_in(self, path: str) -> DataFrame:
        if not markers.path_exists(self.spark, path):
            return create_empty_df(self.spark, self.schema)
        return self._own_columns(self.spark.read.schema(self.schema).parquet(path))

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, partitionBy=self.partition_by, compression=TABLE_CODEC)

    def _in_partitions_of(self, df: DataFrame) -> Column:
        """Build a filter matching the partitions in ``df``. Assumes few distinct values."""
        if not self.partition_by:
            return F.lit(True)
        (partition_col,) = self.partition_by
        return F.col(partition_col).isin(
            df.agg(F.collect_set(partition_col)).first()[0]
        )
