"""Deduplication operators.

Both operators use map-side aggregation, so a key with millions of duplicates shuffles only one row
per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_id(df: DataFrame, id_col: str, *columns: Column | str) -> DataFrame:
    """Select ``id_col`` and ``columns`` once per ID. Assumes rows sharing an ID are identical."""
    # Unlike dropDuplicates on the ID alone, this stays a hash aggregation with string columns.
    return df.select(id_col, *columns).distinct()


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key, ordered by ``version_cols``."""
    payload = F.struct(*(name for name in df.columns if name not in key_cols))
    latest = df.groupBy(*key_cols).agg(
        F.max_by(payload, F.struct(*version_cols)).alias("newest")
    )
    return latest.select(*key_cols, "newest.*").select(df.columns)
