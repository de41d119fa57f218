"""Register external Parquet tables in the Spark catalog and update their locations."""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.sources.markers import absolute_path


class BucketSpec(NamedTuple):
    """A table's bucket count, bucketing column and within-bucket sort column."""

    count: int
    column: str
    sorted_by: str


class ExternalTable:
    """An external table's catalog entry. Catalog operations never modify its data files."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    def point_at(
        self, path: str, schema: StructType, buckets: BucketSpec | None = None
    ) -> None:
        """Create the table or update its location, keeping it queryable during the switch.

        The exception is a change that Spark cannot make in place: different bucketing, or any
        schema change other than appending columns. A new definition is then swapped in with two
        catalog renames, and the old one is restored if the second rename fails.
        """
        metadata = self.require_replaceable()
        if not metadata:
            self._create(self.name, path, schema, buckets)
            return
        old_schema = self.spark.table(self.name).schema
        is_schema_compatible = (
            schema[: len(old_schema)].simpleString() == old_schema.simpleString()
        )
        if not (is_schema_compatible and _matches_storage_spec(metadata, buckets)):
            self._redefine(path, schema, buckets)
            return
        if added_columns := schema[len(old_schema) :]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({added_columns.toDDL()})"
            )
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {self._location(path)}")

    def points_at(self, path: str) -> bool:
        location = self._describe().get("location")
        return bool(location) and self._location(location) == self._location(path)

    def require_replaceable(self) -> dict:
        """Return the catalog metadata, raising ``FileExistsError`` for a view or managed table."""
        metadata = self._describe()
        if metadata and metadata["type"] != "EXTERNAL":
            raise FileExistsError(
                f"{self.name} was not made by stockloom and will not be replaced"
            )
        return metadata

    def write_buckets(self, df: DataFrame, buckets: BucketSpec, path: str) -> None:
        """Write bucketed files via a temporary table, as ``bucketBy`` requires ``saveAsTable``."""
        temp_table, (count, column, sorted_by) = self._spare_name(), buckets
        writer = (
            df.repartition(count, column)
            .write.bucketBy(count, column)
            .sortBy(sorted_by)
        )
        writer.saveAsTable(temp_table, "parquet", path=absolute_path(self.spark, path))
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _describe(self) -> dict:
        if not self.spark.catalog.tableExists(self.name):
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _create(
        self, name: str, path: str, schema: StructType, buckets: BucketSpec | None
    ) -> None:
        bucket_ddl = "CLUSTERED BY ({1}) SORTED BY ({2}) INTO {0:d} BUCKETS"
        storage_ddl = f"{bucket_ddl.format(*buckets) if buckets else ''} LOCATION {self._location(path)}"
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {storage_ddl}"
        )

    def _redefine(
        self, path: str, schema: StructType, buckets: BucketSpec | None
    ) -> None:
        staging_table = self._spare_name()
        backup_table = self._spare_name()
        self._create(staging_table, path, schema, buckets)
        try:
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {backup_table}")
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")
        finally:
            if not self.spark.catalog.tableExists(self.name):
                self.spark.sql(f"ALTER TABLE {backup_table} RENAME TO {self.name}")
            for temp_table in (staging_table, backup_table):
                self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _spare_name(self) -> str:
        return f"{self.name}_{uuid.uuid4().hex}"

    def _location(self, path: str) -> str:
        """Quote the absolute path for SQL; a relative one would resolve under the warehouse dir."""
        escaped = (
            absolute_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"'{escaped}'"


def _matches_storage_spec(metadata: dict, buckets: BucketSpec | None) -> bool:
    expected = (
        [buckets.count, [buckets.column], [buckets.sorted_by]]
        if buckets
        else [None] * 3
    )
    keys = (
        "provider",
        "partition_columns",
        "num_buckets",
        "bucket_columns",
        "sort_columns",
    )
    return [metadata.get(key) for key in keys] == ["parquet", None, *expected]
