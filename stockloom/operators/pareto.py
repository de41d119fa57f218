"""ABC analysis: ranking SKUs by consumption value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.sorting import desc_nulls_last_key
from stockloom.functions.stock import abc_class, coalesce_zero, xyz_class
from stockloom.operators.ordered import grand_total, running_totals
from stockloom.operators.staging import latest_week
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.sources.scratch import materialize

UNCLASSIFIED = "none"


def consumption_value() -> Column:
    """Build an aggregate that sums usage valued at each week's unit cost."""
    return F.sum(F.col("qty_used") * F.col("unit_cost")).alias("total_value_used")


def sku_values(panel: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute ``total_value_used`` per SKU, optionally within groups."""
    return panel.groupBy(*by, "sku_id").agg(consumption_value())


def cumulative_share(
    items: DataFrame,
    value_col: str = "total_value_used",
    key_col: str = "sku_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank items by value within each group: descending, nulls last, ties broken by ``key_col``.

    Adds the rank, the inclusive running total, and both as fractions of their group totals.
    """
    sort_keys = [desc_nulls_last_key(value_col), key_col]
    totals = running_totals(
        items, sort_keys, {"value": F.col(value_col), "items": F.lit(1)}, by
    )
    shares = {
        "value_rank": F.col("running_items"),
        "running_total": F.col("running_value"),
        "cum_pct_value": F.try_divide("running_value", "grand_value"),
        "cum_pct_skus": F.try_divide("running_items", "grand_items"),
    }
    return totals.withColumns(shares).drop(*set(totals.columns) - set(items.columns))


def abc_classify(
    items: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    value_col: str = "total_value_used",
    key_col: str = "sku_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``cumulative_share`` columns and ``abc_class``.

    An item that crosses a threshold falls into the next class. A group with no value is all C.
    """
    shares = cumulative_share(items, value_col, key_col, by)
    return shares.withColumn("abc_class", abc_class(F.col("cum_pct_value"), policy))


def attach_abc(skus: DataFrame, classified: DataFrame) -> DataFrame:
    """Join class and cumulative share from an existing classification; null for unmatched SKUs."""
    return skus.join(
        classified.select("sku_id", "abc_class", "cum_pct_value"), "sku_id", "left"
    )


def abc_summary(classified: DataFrame) -> DataFrame:
    """Return the SKU count and consumption value per class, sorted A, B, C."""
    class_totals = classified.groupBy("abc_class").agg(
        F.count("*").alias("sku_count"), F.sum("total_value_used").alias("total_value")
    )
    return sort_by_abc_class(class_totals)


def abc_value_ranges(classified: DataFrame) -> DataFrame:
    """Return the maximum and minimum consumption value per class."""
    return classified.groupBy("abc_class").agg(
        F.max("total_value_used").alias("highest_value"),
        F.min("total_value_used").alias("lowest_value"),
    )


def sort_by_abc_class(df: DataFrame) -> DataFrame:
    """Sort rows by class, from A to C."""
    return df.orderBy("abc_class")


def abc_shares(staged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute each class's share of SKU count, consumption value and current stock value."""
    on_hand_value = F.when(
        F.col("week_start_date") == latest_week(staged), F.col("stock_value")
    )
    skus = staged.groupBy("sku_id").agg(
        consumption_value(), F.sum(on_hand_value).alias("in_stock")
    )
    class_totals = materialize(
        abc_classify(skus, policy)
        .groupBy("abc_class")
        .agg(
            F.count("*").alias("sku_count"),
            F.sum(coalesce_zero("total_value_used")).alias("used"),
            F.sum(coalesce_zero("in_stock")).alias("in_stock"),
        )
    )
    shares = {
        "sku_share": "sku_count",
        "value_share": "used",
        "stock_value_share": "in_stock",
    }
    return class_totals.select(
        "abc_class",
        "sku_count",
        *(
            F.try_divide(col, grand_total(class_totals, col)).alias(name)
            for name, col in shares.items()
        ),
    )


def abc_xyz_matrix(skus: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate SKU count, value and stockout weeks by ABC class and demand variability (XYZ)."""
    variability = xyz_class(F.col("avg_weekly_demand"), F.col("demand_std")).alias(
        "xyz_class"
    )
    sku_metrics = skus.select(
        "sku_id", "total_value_used", "weeks_stockout_count", variability
    )
    return (
        abc_classify(sku_metrics, policy)
        .groupBy("abc_class", "xyz_class")
        .agg(
            F.count("*").alias("sku_count"),
            F.sum("total_value_used").alias("total_value"),
            F.sum("weeks_stockout_count").alias("stockout_weeks"),
        )
    )


def abc_by_warehouse(panel: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Classify SKUs per warehouse. A relocated SKU is ranked in each by its consumption there."""
    values = sku_values(panel, ["warehouse_id"])
    classified = abc_classify(values, policy, by=["warehouse_id"])
    return classified.select(*values.columns, "cum_pct_value", "abc_class")


def abc_migration(panel: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count SKUs by class transition between consecutive calendar years.

    Each year is classified independently; "none" marks a year in which a SKU has no rows.
    """
    values = sku_values(panel, [F.year("week_start_date").alias("year")])
    year = F.col("year")
    current_class = F.col("abc_class")
    unclassified = F.lit(UNCLASSIFIED)
    sku_window = Window.partitionBy("sku_id").orderBy("year")
    classified = abc_classify(values, policy, by=["year"]).withColumns(
        {
            "class_before": F.first(current_class).over(
                sku_window.rangeBetween(-1, -1)
            ),
            "class_after": F.first(current_class).over(sku_window.rangeBetween(1, 1)),
        }
    )
    entry_transition = _class_transition(
        year, F.coalesce("class_before", unclassified), current_class
    )
    exit_transition = F.when(
        F.col("class_after").isNull(),
        _class_transition(year + 1, current_class, unclassified),
    )
    transitions = (
        classified.select(
            F.inline(F.array_compact(F.array(entry_transition, exit_transition)))
        )
        .groupBy("to_year", "from_class", "to_class")
        .agg(F.count("*").alias("sku_count"))
    )
    year_window = Window.partitionBy("to_year")
    has_from_year = F.bool_or(F.col("from_class") != unclassified).over(year_window)
    has_to_year = F.bool_or(F.col("to_class") != unclassified).over(year_window)
    flagged = transitions.withColumn("comparable", has_from_year & has_to_year)
    return flagged.filter("comparable").drop("comparable")


def _class_transition(to_year: Column, from_class: Column, to_class: Column) -> Column:
    return F.struct(
        to_year.alias("to_year"),
        from_class.alias("from_class"),
        to_class.alias("to_class"),
    )
