"""Corpus table readers and the split into training and held-out documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return true for the 20% of documents held out from training, or null if the id is null."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def read_training_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the training split of a table keyed by ``doc_id``."""
    return read_corpus_table(spark, data_dir, name).filter(~is_held_out())
