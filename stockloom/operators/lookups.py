"""Joins between a large table and a small one that avoid shuffling the large table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000
MAX_PUSHDOWN_KEYS = 200
FILTER_WORDS = 1 << 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which must be unique on ``join_key``.

    A lookup of up to ``limit`` rows is broadcast to avoid shuffling ``rows`` by a key such as
    supplier or category. A larger one uses a shuffle join and relies on Spark's skew handling.
    """
    can_broadcast = lookup.limit(limit + 1).count() <= limit
    lookup_cols = [name for name in lookup.columns if name != join_key]
    joined = rows.join(
        F.broadcast(lookup) if can_broadcast else lookup, join_key, "left"
    )
    return joined.select(*rows.columns, *lookup_cols)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, limit: int = MAX_PUSHDOWN_KEYS
) -> DataFrame:
    """Return the rows whose key is in the single-column DataFrame ``keys``.

    Uses an ``IN`` filter for up to ``limit`` keys to allow predicate pushdown, else a semi join.
    """
    (key_col,) = keys.columns
    key_values = [value for (value,) in keys.take(limit + 1)]
    if len(key_values) <= limit:
        return rows.filter(F.col(key_col).isin(key_values))
    return rows.join(keys, key_col, "left_semi").select(rows.columns)


def excluding(
    rows: DataFrame, keys: DataFrame, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Anti join ``rows`` against ``keys``, using all columns of ``keys`` as the join key.

    Up to ``limit`` keys are broadcast. With more, only the candidate rows from
    ``split_join_candidates`` are shuffled.
    """
    if keys.limit(limit + 1).count() <= limit:
        return rows.join(F.broadcast(keys), keys.columns, "left_anti").select(
            rows.columns
        )
    candidates, unmatched = split_join_candidates(rows, keys, *keys.columns)
    return unmatched.unionByName(candidates.join(keys, keys.columns, "left_anti"))


def split_join_candidates(
    rows: DataFrame, keys: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``keys`` and those that definitely do not.

    Only the candidates need a join, so most rows are never shuffled. Broadcasts a single-hash Bloom
    filter of at most ``FILTER_WORDS`` 64-bit words regardless of the key count; more keys only
    raise the false positive rate. Key columns must have the same types on both sides.
    """

    def get_bit_position(*cols: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*cols)
        return F.pmod(key_hash, FILTER_WORDS), F.shiftrightunsigned(key_hash, 58).cast(
            "int"
        )

    word_index, bit_index = get_bit_position(*key_cols)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    word_index, bit_index = get_bit_position(*(F.col("row")[name] for name in key_cols))
    row_structs = rows.select(F.struct("*").alias("row"))
    joined = row_structs.join(
        F.broadcast(bloom_filter), word_index == F.col("word"), "left"
    )
    is_candidate = F.getbit("bits", bit_index).eqNullSafe(1)
    return joined.filter(is_candidate).select("row.*"), joined.filter(
        ~is_candidate
    ).select("row.*")
