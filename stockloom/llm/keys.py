"""Key-based filtering of wide rows, and skew-tolerant joins and ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.operators.lookups import split_join_candidates
from stockloom.sources.scratch import materialize_as_parquet

_SLICES_PER_PARTITION = 8


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``. Null keys never match."""
    return split_join_candidates(df, keys_df, key)[0].join(
        keys_df.select(key).distinct(), key, "left_semi"
    )


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    key: str,
    how: str = "inner",
    files: int | None = None,
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` so that Spark's skew join optimization can apply.

    Spark only splits skewed partitions when both join sides read directly from a shuffle, but it
    would run this join in the same stage as the final aggregation. The aggregate is therefore
    materialized first, in at most ``files`` files.
    """
    return df.join(materialize_as_parquet(agg_df, f"by-{key}", files), key, how)


def uniform(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(1 << 53)


def rank_by_random_value(df: DataFrame, *tiebreakers: Column | str) -> DataFrame:
    """Add zero-based ``rank`` and ``group_size`` per ``group``, by ``draw`` then ``tiebreakers``.

    ``draw`` must be uniform over [0, 1), so that equal-width ranges split a group of any size into
    balanced slices without sampling. Only a group's per-slice row counts go to a single partition.
    ``group`` must not be null. ``df`` is scanned twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = num_partitions * _SLICES_PER_PARTITION
    sliced_df = df.withColumn("slice", F.floor(F.col("draw") * num_slices))
    group_window = Window.partitionBy("group")
    offsets_df = (
        sliced_df.groupBy("group", "slice")
        .count()
        .select(
            "group",
            "slice",
            (F.sum("count").over(group_window.orderBy("slice")) - F.col("count")).alias(
                "earlier"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("group", "slice").orderBy("draw", *tiebreakers)
    )
    joined_df = sliced_df.join(offsets_df, ["group", "slice"])
    return joined_df.withColumn("rank", F.col("earlier") + rank_in_slice - 1).drop(
        "slice", "earlier"
    )
