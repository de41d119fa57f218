"""Export the marts for a dashboard that loads five plain CSV files with fixed names."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.concurrency import map_concurrently
from stockloom.plans.marts import MARTS, Mart, MartFolder
from stockloom.plans.releases import ReleaseStore
from stockloom.sources import markers
from stockloom.sources.csv_files import read_csv_as_strings, write_csv_file

DASHBOARD = "dashboard"


class DashboardFolder:
    """A folder alongside a ``ReleaseStore`` that holds one complete release as plain CSV files."""

    def __init__(self, releases: ReleaseStore, name: str = DASHBOARD) -> None:
        self.releases, self.name = releases, name
        self._delivered = markers.internal_path(releases.out_dir, f"{name}-releases")

    def deliver(self) -> str:
        """Export the current release and return the folder path."""
        release_number = self.releases.current_number()
        folder = export_dashboard_files(
            self.releases.earlier(release_number), self.releases.out_dir, self.name
        )
        markers.MarkerFile(
            self.releases.spark, f"{self._delivered}/{release_number}"
        ).set()
        return folder

    def is_behind(self) -> bool:
        """Return whether a previous release was exported here but the current one was not."""
        exported_releases = markers.list_child_names(
            self.releases.spark, self._delivered
        )
        return (
            bool(exported_releases)
            and str(self.releases.current_number()) not in exported_releases
        )

    def catch_up(self) -> None:
        """Export the current release if the folder is stale. Safe to retry after any failure."""
        if self.is_behind():
            self.deliver()


def export_dashboard_files(
    marts: MartFolder, out_dir: str, name: str = DASHBOARD
) -> str:
    """Write one CSV file per mart to ``<out_dir>/<name>`` and return the folder path.

    The folder contains only these files and replaces any previous version as a whole, so a
    dashboard never sees a mix of files from different runs.
    """
    with markers.replacing(marts.spark, out_dir, name) as staging_dir:

        def write_mart(mart: Mart) -> None:
            path = f"{staging_dir}/{mart.file_name}"
            write_csv_file(
                marts.export_rows(mart), path, out_dir, marts.export_path(mart)
            )

        map_concurrently(marts.spark, write_mart, MARTS)
    return markers.child_path(out_dir, name)


def profile_files(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Read each file in a dashboard folder and return its header, row count and control total.

    Sorted files also report the first field of their first and last rows. Entries other than the
    five expected files report only their name.
    """
    marts_by_file = {mart.file_name: mart for mart in MARTS}

    def profile_file(name: str) -> DataFrame:
        if name not in marts_by_file:
            return spark.range(1).select(F.lit(name).alias("file_name"))
        df = read_csv_as_strings(spark, f"{folder}/{name}", multiline)
        first_key = last_key = F.lit(None).cast("string")
        if marts_by_file[name].in_order:
            first_key, last_key = (
                agg_func(df.columns[0], "place") for agg_func in (F.min_by, F.max_by)
            )
        row_position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        return df.withColumn("place", row_position).agg(
            F.lit(name).alias("file_name"),
            F.lit(",".join(df.columns)).alias("header_line"),
            F.count("*").alias("row_count"),
            marts_by_file[name].control_total(),
            first_key.alias("first_key"),
            last_key.alias("last_key"),
        )

    file_names = sorted(
        markers.list_child_names(spark, folder),
        key=lambda name: (name not in marts_by_file, name),
    )
    if not file_names:
        raise FileNotFoundError(f"{folder} holds no files")
    profiles = map_concurrently(spark, profile_file, file_names)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), profiles
    )
