"""Read input files as raw text lines with source file metadata."""

from pyspark.sql import DataFrame, SparkSession

_LINE_AND_METADATA_COLUMNS = (
    "_metadata.file_modification_time AS arrived_at",
    "_metadata.file_path",
    "_metadata.file_block_start",
    "_metadata.file_name",
    "value AS line_text",
)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file or a folder of files."""
    return spark.read.text(path).selectExpr(*_LINE_AND_METADATA_COLUMNS)


def stream_file_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream lines from files as they arrive in the landing directory."""
    return spark.readStream.text(landing_dir).selectExpr(*_LINE_AND_METADATA_COLUMNS)
