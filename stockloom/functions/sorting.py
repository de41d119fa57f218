"""Comparable sort keys and binary search over sorted arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on the number of weeks in the supported date range.
MAX_WEEKS = 1 << 19


def asc_nulls_last_key(column: Column | str) -> Column:
    """Build a sort key for ascending order with nulls last."""
    column = F.col(column) if isinstance(column, str) else column
    return F.struct(column.isNull().alias("missing"), column.alias("value"))


def desc_nulls_last_key(column: Column | str) -> Column:
    """Build a sort key for descending numeric order with nulls last."""
    return asc_nulls_last_key(F.negative(column))


def count_at_most(
    sorted_array: Column, value: Column, max_length: int = MAX_WEEKS
) -> Column:
    """Count the elements less than or equal to ``value`` using binary search.

    The array must be in ascending order and have at most ``max_length`` elements.
    """
    steps = ", ".join(
        str(1 << power) for power in reversed(range(max_length.bit_length()))
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(F.expr(f"array({steps or 1})"), F.lit(0), advance)
