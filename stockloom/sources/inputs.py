"""Read the Parquet input tables with their declared schemas."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from stockloom.schemas import INPUT_TABLES
from stockloom.sources.footers import read_as_of_date


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    schema = INPUT_TABLES[name]
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    return df.selectExpr(*schema.names)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly stock snapshots."""
    return read_table(spark, data_dir, "inventory_weekly")


def read_panel_as_of_date(spark: SparkSession, data_dir: str) -> datetime.date | None:
    """Return the latest snapshot week from the Parquet footer statistics."""
    return read_as_of_date(spark, f"{data_dir}/inventory_weekly.parquet")


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream table ``name`` from the Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
