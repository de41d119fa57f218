"""SKU statistics stored as mergeable partial aggregates, so that history is scanned only once.

Means and standard deviations are not additive, but their underlying moments can be merged: the
count, the sum and the sum of squared deviations from the mean (Chan, Golub and LeVeque 1979).
Unlike a plain sum of squares, these are numerically stable when usage is large with low variance.
Each attribute is stored with the week of its last non-null value, so a merge keeps the latest one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.stock import stockout_flag
from stockloom.operators.pareto import consumption_value
from stockloom.operators.sku import LABELS
from stockloom.schemas import (
    DATE,
    DOUBLE,
    LONG,
    PANEL,
    SKU_OWN_FIGURES,
    STRING,
    build_schema,
)

MOMENTS_KEY = ("sku_id", "quarter")

_ATTRIBUTES = (*LABELS, "supplier_id", "unit_cost")
_MEASURES = ("qty_used", "lead_time_days", "ending_stock")
_SUM_COLUMN_TYPES = {
    "total_value_used": DOUBLE,
    "weeks_stockout_count": LONG,
    "weeks_recorded": LONG,
}

SKU_MOMENTS = build_schema(
    sku_id=STRING,
    quarter=DATE,
    last=build_schema(week=DATE, value=DOUBLE),
    **{
        name: build_schema(week=DATE, value=PANEL[name].dataType)
        for name in _ATTRIBUTES
    },
    **dict.fromkeys(
        _MEASURES,
        build_schema(n=LONG, total=DOUBLE, m2=DOUBLE, low=DOUBLE, high=DOUBLE),
    ),
    **_SUM_COLUMN_TYPES,
)


def quarter_start() -> Column:
    """Truncate ``week_start_date`` to the first day of its calendar quarter."""
    return F.trunc("week_start_date", "quarter").alias("quarter")


def sku_moments(panel: DataFrame) -> DataFrame:
    """Compute ``SKU_MOMENTS`` for each SKU and quarter in the panel, in a single scan."""

    def last_non_null_sql(name: str) -> str:
        week = f"if({name} IS NULL, NULL, week_start_date)"
        value = name if name in LABELS else f"max_by({name}, {week})"
        return f"struct(max({week}) AS week, {value} AS value) AS known_{name}"

    def moments_sql(name: str) -> str:
        return f"""struct(
            count({name}) AS n, sum({name}) AS total, var_pop({name}) * count({name}) AS m2,
            min({name}) AS low, max({name}) AS high
        ) AS {name}"""

    last_stock_sql = "struct(max(week_start_date) AS week, max_by(ending_stock, week_start_date) AS value)"
    # Grouping by the labels allows hash aggregation; aggregating them would force a sort aggregate.
    partials = panel.groupBy("sku_id", quarter_start(), *LABELS).agg(
        *map(
            F.expr,
            [
                last_stock_sql,
                *map(last_non_null_sql, _ATTRIBUTES),
                *map(moments_sql, _MEASURES),
            ],
        ),
        consumption_value(),
        F.sum(stockout_flag(F.col("ending_stock"))),
        F.count("*"),
    )
    return merge_moments(partials.drop(*LABELS).toDF(*SKU_MOMENTS.names), MOMENTS_KEY)


def merge_moments(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial moments over disjoint sets of a SKU's snapshots into one row per group.

    An all-null partial aggregate is treated as empty.
    """

    def recenter_m2(name: str) -> Column:
        n, total, m2 = (F.col(name)[field] for field in ("n", "total", "m2"))
        group_window = Window.partitionBy(*by)
        group_mean = F.try_divide(
            F.sum(total).over(group_window), F.sum(n).over(group_window)
        )
        delta = F.try_divide(total, n) - group_mean
        return m2 + n * delta * delta

    def merged_moments_sql(name: str) -> str:
        return f"""struct(
            sum({name}.n) AS n, sum({name}.total) AS total, sum(m2_{name}) AS m2,
            min({name}.low) AS low, max({name}.high) AS high
        ) AS {name}"""

    recentered = partials.withColumns(
        {f"m2_{name}": recenter_m2(name) for name in _MEASURES}
    )
    return recentered.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in ("last", *_ATTRIBUTES)),
        *(F.expr(merged_moments_sql(name)) for name in _MEASURES),
        *(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES),
    )


def aggregates_from_moments(partials: DataFrame) -> DataFrame:
    """Derive ``SKU_OWN_FIGURES`` from moments, matching ``sku_aggregates`` on the source rows."""

    def mean_sql(name: str) -> str:
        return f"try_divide({name}.total, {name}.n)"

    def stddev_sql(name: str) -> str:
        return (
            f"sqrt(try_divide({name}.m2, {name}.n - 1)) * int({name}.high > {name}.low)"
        )

    column_exprs = {
        **{name: f"{name}.value" for name in _ATTRIBUTES},
        "avg_weekly_demand": mean_sql("qty_used"),
        "demand_std": stddev_sql("qty_used"),
        "lead_time_avg_days": mean_sql("lead_time_days"),
        "lead_time_std_days": stddev_sql("lead_time_days"),
        "total_qty_used": "qty_used.total",
        "avg_stock_level": mean_sql("ending_stock"),
        "last_week": "last.week",
        "last_stock": "last.value",
    }
    skus = merge_moments(partials, ["sku_id"]).filter("weeks_recorded > 0")
    return skus.selectExpr(
        *(f"{column_exprs.get(n, n)} AS {n}" for n in SKU_OWN_FIGURES.names)
    )
