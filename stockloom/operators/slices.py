"""Range-partition rows into any number of balanced slices, using boundaries computed once.

The boundaries form a search tree that is broadcast as a table with one row per node. Each row is
assigned a slice through one hash join per level and carries only one node's boundaries at a time,
so neither the query plan nor the row width grows in proportion to the number of slices.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from stockloom.functions.sorting import count_at_most

FAN_OUT = 32
_SAMPLE_PER_SLICE = 8


def with_slice(
    rows: DataFrame, order_by: Sequence[str], num_slices: int, row_count: int
) -> DataFrame:
    """Add ``_slice``, which has about ``num_slices`` values and is non-decreasing in sort order.

    ``rows`` is evaluated twice and must be deterministic. Equal keys share a slice. The amount of
    data collected and broadcast depends only on ``num_slices``, not on ``row_count``.
    """
    key = F.struct(*order_by)
    keys = rows.select(key.alias("key"))
    cuts = _sample_range_boundaries(keys, num_slices, row_count)
    levels = 1
    while FAN_OUT**levels <= len(cuts):
        levels += 1
    tree = F.broadcast(
        _build_search_tree(rows.sparkSession, cuts, levels, keys.schema["key"].dataType)
    )

    # Start at the root, node 0. Use a masked hash: Spark plans a join on a literal as a cross join.
    sliced = rows.withColumn("_slice", F.xxhash64(key).bitwiseAND(0))
    child_id = (
        F.col("_slice") * FAN_OUT + 1 + count_at_most(F.col("_cuts"), key, FAN_OUT - 1)
    )
    for _ in range(levels):
        sliced = (
            sliced.join(tree, "_slice", "left")
            .withColumn("_slice", child_id)
            .drop("_cuts")
        )
    return sliced


def _sample_range_boundaries(
    keys: DataFrame, num_slices: int, row_count: int
) -> list[str]:
    """Return ascending boundary keys as JSON. Keys are downsampled per task before merging."""
    sample_size = num_slices * _SAMPLE_PER_SLICE
    key_hash = F.xxhash64("key")
    downsampled = keys.filter(
        F.pmod(key_hash, max(row_count // (2 * sample_size), 1)) == 0
    )
    sample = (
        downsampled.orderBy(key_hash).limit(sample_size).sortWithinPartitions("key")
    )
    sorted_keys = sample.select(F.to_json("key")).collect()
    return [
        boundary for (boundary,) in sorted_keys[_SAMPLE_PER_SLICE::_SAMPLE_PER_SLICE]
    ]


def _build_search_tree(
    spark: SparkSession, cuts: Sequence[str], levels: int, key_type: DataType
) -> DataFrame:
    """Return each node with its children's boundaries. Child IDs start at ``node * FAN_OUT + 1``."""
    nodes, first_node_id = {}, 0
    for level in range(levels):
        step = FAN_OUT ** (levels - level - 1)
        span = step * FAN_OUT
        for offset, start in enumerate(range(0, len(cuts) + 1, span)):
            nodes[first_node_id + offset] = (
                f"[{','.join(cuts[start + step - 1 : start + span - 1 : step])}]"
            )
        first_node_id = first_node_id * FAN_OUT + 1
    tree = spark.createDataFrame(
        pa.table({"_slice": list(nodes), "json": list(nodes.values())})
    )
    # Sort again because JSON truncates timestamps to milliseconds, which can swap close boundaries.
    boundaries = F.sort_array(F.from_json("json", ArrayType(key_type)))
    return tree.select("_slice", boundaries.alias("_cuts"))
