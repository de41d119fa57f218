"""Named tables that are updated by full refresh."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.sources import markers
from stockloom.sources.catalog import BucketSpec, ExternalTable
from stockloom.sources.layouts import TABLE_CODEC
from stockloom.sources.versions import Version, VersionLog


@dataclass(frozen=True)
class Layout:
    """The physical layout of a snapshot table. Either option costs one shuffle on write.

    Attributes:
        sku_buckets: number of buckets to hash SKUs into. Queries that read the table by name can
            then group, join and window by SKU without a shuffle.
        by_week: cluster rows by week, so that week filters benefit from data skipping.
    """

    sku_buckets: int | None = None
    by_week: bool = False

    @property
    def buckets(self) -> BucketSpec | None:
        sort_col = "week_start_date" if self.by_week else "sku_id"
        return (
            BucketSpec(self.sku_buckets, "sku_id", sort_col)
            if self.sku_buckets
            else None
        )


DEFAULT_LAYOUT = Layout()
WEEKLY_LAYOUT = Layout(by_week=True)


class TableStore:
    """Parquet tables under one folder, each registered by name in the Spark SQL catalog.

    The schema and layout are stored with every table version. Later sessions load them by path,
    so no persistent metastore is needed. If ``registers`` is False, tables are written without
    being registered in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        registers: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.database = database
        self.registers = registers

    def replace(
        self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Create or replace a table and return its stored rows.

        Readers see the old version until the new one is committed, so a failed write does not
        affect them. Reads that started before the commit can finish on the old version.
        """
        self.commit(name, self.prepare(name, df, layout))
        return self.read(name)

    def prepare(
        self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> Version:
        """Write a table's next version, which can be validated before it is committed."""
        if self.registers:
            self.catalog_name(name).require_replaceable()
        version = self.versions(name).begin()
        if layout.buckets:
            self.catalog_name(name).write_buckets(df, layout.buckets, version.path)
        elif layout.by_week:
            rebalanced_df = df.hint("rebalance", "week_start_date")
            sorted_df = rebalanced_df.sortWithinPartitions("week_start_date")
            sorted_df.write.parquet(version.path, compression=TABLE_CODEC)
        else:
            df.write.parquet(version.path, compression=TABLE_CODEC)
        schema = df.schema.toNullable().jsonValue()
        return version._replace(notes={"layout": asdict(layout), "schema": schema})

    def commit(self, name: str, version: Version) -> None:
        self.versions(name).commit(version)
        if self.registers:
            self.register(name)

    def register(self, name: str) -> None:
        """Register the current version in the catalog with the bucket spec it was written with."""
        version = self.versions(name).get()
        self.catalog_name(name).point_at(
            version.path, _get_schema(version), _get_layout(version).buckets
        )

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read the given version of a table, defaulting to the current one."""
        version = version or self.versions(name).get()
        catalog_table = self.catalog_name(name)
        # Spark gets bucketing metadata only from the catalog.
        if _get_layout(version).buckets and catalog_table.points_at(version.path):
            return self.spark.table(catalog_table.name)
        return self.spark.read.schema(_get_schema(version)).parquet(version.path)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name).numbers())

    def path(self, name: str) -> str:
        """Return the folder containing the current version's Parquet files."""
        return self.versions(name).get().path

    def versions(self, name: str) -> VersionLog:
        return VersionLog(self.spark, self.folder, name)

    def catalog_name(self, name: str) -> ExternalTable:
        markers.child_path(self.folder, name)
        return ExternalTable(
            self.spark, f"{self.database}.{name}" if self.database else name
        )


def _get_schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"])


def _get_layout(version: Version) -> Layout:
    return Layout(**version.notes["layout"])
