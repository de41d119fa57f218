"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps each materialized DataFrame to its row count, or None until the count is first requested.
_materialized_row_counts: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stockloom-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/stockloom/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that all later reads see the same values.

    Materializing the result again is a no-op.
    """
    if df not in _materialized_row_counts:
        get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _materialized_row_counts[df] = None
    return df


def count_materialized_rows(df: DataFrame) -> int:
    """Return the row count of a ``materialize`` result, caching it on the first call."""
    if _materialized_row_counts[df] is None:
        _materialized_row_counts[df] = df.count()
    return _materialized_row_counts[df]


def materialize_as_parquet(
    df: DataFrame, name: str, files: int | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet table in the checkpoint directory and read it back.

    Unlike a checkpoint, the table is compressed, has a known size and supports column pruning.
    ``files`` caps the file count, so a small table avoids one file per shuffle partition.
    """
    path = new_run_folder(df.sparkSession, name)
    (df.coalesce(files) if files else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
