"""Running totals, ranks, quantiles and allocations over groups of any size.

A window function processes each group in a single task, or all rows if it is unpartitioned. These
operators instead range-partition rows into slices at sampled boundaries, so a large group spans
many tasks. Each slice is summed independently, and only slice totals are exchanged between them.

Sort order is ascending, nulls first; use ``functions.sorting`` to build keys for other orderings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.sorting import asc_nulls_last_key
from stockloom.functions.stock import coalesce_zero
from stockloom.operators.slices import with_slice
from stockloom.sources.scratch import materialize, count_materialized_rows

SortKeys = Sequence[Column | str]

_SLICES_PER_PARTITION = 2
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def running_totals(
    df: DataFrame,
    order_by: SortKeys,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running and grand totals for each named amount, partitioned by the ``by`` columns.

    ``before_<name>`` sums the preceding rows, ``running_<name>`` includes the current row, and
    ``grand_<name>`` sums the whole group. Like SQL sums, they ignore nulls and are null if there
    are no non-null values. Null keys form their own group. ``order_by`` should have no ties, since
    tied rows are assigned to the same slice.
    """
    sliced = _assign_range_slices(df, order_by, by)
    sliced = sliced.withColumns(
        {f"_own_{name}": amount for name, amount in amounts.items()}
    )
    # Union the offsets in as an extra row that sorts first in each slice, to avoid a join.
    offsets = _compute_slice_offsets(sliced, list(amounts), grouped=bool(by))
    with_offsets = sliced.unionByName(offsets, allowMissingColumns=True)

    slice_window = "PARTITION BY _group, _slice ORDER BY _order"
    unbounded_window = (
        f"{slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    window_exprs, total_exprs = [], []
    for name in amounts:
        window_exprs += [
            f"sum(_own_{name}) OVER ({slice_window} {_PRECEDING_ROWS_FRAME}) AS _above_{name}",
            f"sum(_own_{name}) OVER ({unbounded_window}) AS _slice_{name}",
            f"max(_earlier_{name}) OVER ({unbounded_window}) AS _start_{name}",
            f"max(_later_{name}) OVER ({unbounded_window}) AS _rest_{name}",
        ]
        offset = f"_start_{name}"
        preceding = f"_above_{name}"
        # This addition order makes the last running total bitwise equal to the grand total.
        total_exprs += [
            f"{_null_safe_add_sql(offset, preceding)} AS before_{name}",
            f"{_null_safe_add_sql(offset, _null_safe_add_sql(preceding, f'_own_{name}'))} AS running_{name}",
            f"{_null_safe_add_sql(_null_safe_add_sql(offset, f'_slice_{name}'), f'_rest_{name}')} AS grand_{name}",
        ]
    partial_sums = with_offsets.selectExpr("*", *window_exprs).filter(
        "_order IS NOT NULL"
    )
    return partial_sums.selectExpr(*(f"`{name}`" for name in df.columns), *total_exprs)


def _assign_range_slices(
    df: DataFrame, order_by: SortKeys, by: Sequence[str]
) -> DataFrame:
    """Add the ``_group`` and ``_order`` keys and a ``_slice`` id range-partitioned on both."""
    # Materialize before slicing: a floating-point sum recomputed after executor loss can differ in
    # its last bit and move a row across a slice boundary.
    materialized = materialize(df)
    keyed = materialized.withColumns(
        {"_group": F.struct(*by) if by else F.lit(0), "_order": F.struct(*order_by)}
    )
    num_slices = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return with_slice(
        keyed, ["_group", "_order"], num_slices, count_materialized_rows(materialized)
    )


def _compute_slice_offsets(
    sliced: DataFrame, names: Sequence[str], grouped: bool
) -> DataFrame:
    """For each group and slice, compute the group's sums over preceding and following slices."""
    totals = sliced.groupBy("_group", "_slice").agg(
        *(F.sum(f"_own_{n}").alias(n) for n in names)
    )
    offset_exprs = (
        f"sum({name}) OVER (PARTITION BY _group ORDER BY _slice {direction} {_PRECEDING_ROWS_FRAME}) AS _{prefix}_{name}"
        for name in names
        for prefix, direction in (("earlier", "ASC"), ("later", "DESC"))
    )
    # Ungrouped totals have only one row per slice, so coalesce them to avoid another shuffle.
    offsets = (totals if grouped else totals.coalesce(1)).selectExpr(
        "_group", "_slice", *offset_exprs
    )
    return offsets.dropna(how="all", subset=offsets.columns[2:])


def _null_safe_add_sql(left: str, right: str) -> str:
    return f"coalesce({left} + {right}, {left}, {right})"


def grand_total(df: DataFrame, value: Column | str) -> Column:
    """Return the sum of ``value`` over ``df`` as a scalar subquery."""
    return df.agg(F.sum(value)).scalar()


def number_rows(df: DataFrame, order_by: SortKeys, output_col: str) -> DataFrame:
    """Add a global, 1-based row number in the given order."""
    numbered = running_totals(df, order_by, {"rows": F.lit(1)})
    return numbered.select(*df.columns, F.col("running_rows").alias(output_col))


def value_ranks(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct value in a group, with its ``frequency`` and cumulative counts.

    ``before_rows`` counts the rows with a smaller value, ``running_rows`` includes equal values
    and ``grand_rows`` is the group size. Nulls sort last.
    """
    frequencies = df.groupBy(*by, column).agg(F.count("*").alias("frequency"))
    sort_keys = [asc_nulls_last_key(column)]
    ranked = running_totals(frequencies, sort_keys, {"rows": F.col("frequency")}, by)
    return ranked.withColumn("before_rows", coalesce_zero("before_rows"))


def rank_rows(df: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Add an ascending rank for each named score, like SQL ``RANK``. Input rows must be distinct.

    Nulls rank last, tied with each other. All scores are ranked in one pass.
    """
    measures = (
        F.struct(F.lit(n).alias("_measure"), s.alias("_score"))
        for n, s in scores.items()
    )
    unpivoted = materialize(df.select("*", F.inline(F.array(*measures))))
    join_key = F.struct("_measure", "_score").alias("_value")
    score_ranks = value_ranks(unpivoted, "_score", ["_measure"]).select(
        join_key, "before_rows"
    )
    rank_exprs = (
        F.max(F.when(F.col("_measure") == n, F.col("before_rows") + 1)) for n in scores
    )
    ranked = unpivoted.select("*", join_key).join(score_ranks, "_value")
    return ranked.groupBy(df.columns).agg(*rank_exprs).toDF(*df.columns, *scores)


def quantile_from_ranks(column: str, probability: float) -> Column:
    """Build an exact, interpolated quantile aggregate over ``value_ranks`` of non-null values."""
    position = (F.col("grand_rows") - 1) * float(probability)
    lower = F.min(F.when(F.col("running_rows") > F.floor(position), F.col(column)))
    upper = F.min(F.when(F.col("running_rows") > F.ceil(position), F.col(column)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantile(df: DataFrame, column: str, probability: float) -> DataFrame:
    """Return one row with the interpolated ``quantile`` of a column's non-null values."""
    materialized = materialize(df)
    sort_keys = [asc_nulls_last_key(column), F.xxhash64(*materialized.columns)]
    ranks = running_totals(
        materialized, sort_keys, {"rows": F.isnotnull(column).cast("long")}
    )
    return ranks.agg(quantile_from_ranks(column, probability).alias("quantile"))


def allocate(
    pools: DataFrame,
    amount_col: str,
    items: DataFrame,
    capacity_col: str,
    by: Sequence[str],
    order_by: SortKeys,
) -> DataFrame:
    """Allocate each group's ``amount_col`` to its items in order, up to their ``capacity_col``.

    ``pools`` has one row per group. Returns the items that receive an allocation, with the
    allocated quantity in ``amount_col``. Any amount beyond the group's total capacity is ignored.
    """
    # Union the pool in as the first row of its group, to avoid a join on a possibly skewed key.
    pool_rows = pools.select(*by, amount_col, F.lit(False).alias("_is_item"))
    combined = items.withColumn("_is_item", F.lit(True)).unionByName(
        pool_rows, allowMissingColumns=True
    )
    totals = running_totals(
        combined,
        ["_is_item", *order_by],
        {"pool": F.col(amount_col), "taken": F.col(capacity_col)},
        by,
    )
    remaining = F.col("grand_pool") - coalesce_zero("before_taken")
    return totals.filter(F.col("_is_item") & (remaining > 0)).select(
        *items.columns, F.least(remaining, F.col(capacity_col)).alias(amount_col)
    )
