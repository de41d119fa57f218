"""Stratified sharding that preserves the corpus's source distribution in every shard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.keys import rank_by_random_value, uniform
from stockloom.sources.scratch import materialize_as_parquet


def interleave_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    The rows of each source are randomly ordered by the seed and spaced evenly over [0, 1). Sorting
    all rows by that fractional rank interleaves the sources, so any contiguous range contains them
    in proportion. The sorted rows are split into shards whose row counts differ by at most one. The
    result depends only on the rows and the seed, not on the input partitioning.

    A null source is treated as a separate source. Rows with a null or duplicate id are kept, each
    in its own slot. Existing ``shard`` or ``slot`` columns are replaced, and all other columns pass
    through two shuffles regardless of their contents. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    payload = docs.drop("shard", "slot")
    rows = docs.select(
        F.struct(docs[source_col].alias("source")).alias("group"),
        uniform(seed, docs[id_col]).alias("draw"),
        F.struct(*(docs[f"`{name}`"] for name in payload.columns)).alias("row"),
    )
    rows = materialize_as_parquet(
        rows.withColumn("tie", F.xxhash64(F.col("row").cast("string"))), "shuffled"
    )

    # Give each source a random offset, or small sources would all land in the middle shard.
    fractional_rank = (F.col("rank") + uniform(seed, "group")) / F.col("group_size")
    source_ranked = rank_by_random_value(rows, "tie").select(
        F.lit(0).alias("group"),
        fractional_rank.alias("draw"),
        F.col("group").alias("source"),
        "row",
    )
    globally_ranked = rank_by_random_value(
        materialize_as_parquet(source_ranked, "interleaved"), "source"
    )

    shard = F.expr(f"rank * {num_shards:d} DIV group_size")
    first_rank = F.expr(f"(shard * group_size + {num_shards - 1:d}) DIV {num_shards:d}")
    return globally_ranked.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int"), (F.col("rank") - first_rank).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows in slot order by file name."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
