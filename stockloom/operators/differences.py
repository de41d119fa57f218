"""Diff two versions of a table that has one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from stockloom.operators.lookups import split_join_candidates
from stockloom.schemas import DOUBLE
from stockloom.sources.scratch import materialize_as_parquet

# Floating-point error caused by a different summation order stays below this tolerance.
RELATIVE_TOLERANCE = 1e-9


def row_differences(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the key columns of each differing row, with its ``old`` and ``new`` values.

    ``change`` is "added", "removed" or "changed", and ``columns`` lists the changed columns. Key
    and value comparisons are null-safe, and doubles are compared within ``RELATIVE_TOLERANCE``.
    For identical rows, usually the majority, only the key and a row hash are shuffled.
    """

    def column_diff_sql(field: StructField) -> str:
        old_col, new_col = (f"{side}.`{field.name}`" for side in ("old", "new"))
        is_changed = f"NOT {old_col} <=> {new_col}"
        if field.dataType == DOUBLE:
            scale = f"greatest(abs({old_col}), abs({new_col}), 1)"
            is_changed = f"coalesce(abs({old_col} - {new_col}) > {RELATIVE_TOLERANCE} * {scale}, {is_changed})"
        return f"if({is_changed}, '{field.name}', NULL)"

    changed_cols_sql = (
        f"array_compact(array({', '.join(map(column_diff_sql, old.schema))}))"
    )
    versions = [
        df.select(F.struct(*key_cols).alias("key"), F.struct(*old.columns).alias("row"))
        for df in (old, new)
    ]
    row_hashes = [
        df.select("key", F.unhex(F.md5(F.to_json("row"))).alias("md5"))
        for df in versions
    ]
    # Keys are unique within each task, so partial aggregation would only use memory and spill.
    all_hashes = DataFrame.union(*row_hashes).repartition("key", "md5")
    unmatched = all_hashes.groupBy("key", "md5").count().filter("count = 1")
    candidate_keys = materialize_as_parquet(unmatched.select("key"), "differing-keys")
    old_rows, new_rows = (
        split_join_candidates(df, candidate_keys, "key")[0] for df in versions
    )
    joined = old_rows.toDF("key", "old").join(
        new_rows.toDF("key", "new"), "key", "full"
    )
    return joined.selectExpr(
        "key.*",
        "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change",
        f"if(old IS NULL OR new IS NULL, NULL, {changed_cols_sql}) AS columns",
        "old",
        "new",
    ).filter("change != 'changed' OR size(columns) > 0")


def count_differences(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Count differing rows by ``change`` type and, for changed rows, by ``column_name``."""
    changed_column = F.explode_outer("columns").alias("column_name")
    differences = row_differences(old, new, key_cols).select("change", changed_column)
    return differences.groupBy("change", "column_name").agg(
        F.count("*").alias("row_count")
    )
