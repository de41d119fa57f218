"""Approximate aggregations that use fixed-size sketches to avoid shuffling or sorting rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.sources.scratch import materialize

# 2^14 registers give distinct counts a standard error of about 0.8%.
HLL_PRECISION = 14

LEAD_TIME_QUANTILES = {"p50_days": 0.50, "p90_days": 0.90, "p99_days": 0.99}

# A frequent-items sketch with m counters has an error of at most 3.5 / m times its row count.
_FREQUENT_ITEMS_ERROR = 3.5

_HISTOGRAM_CELLS = 2048


def approx_active_skus(panel: DataFrame) -> DataFrame:
    """Estimate distinct SKUs in use per warehouse by month, by year and overall, in one pass.

    Monthly HyperLogLog sketches are merged into the coarser grains.
    """
    monthly_sketches = (
        panel.filter(F.col("qty_used") > 0)
        .groupBy("warehouse_id", F.trunc("week_start_date", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("sku_id", HLL_PRECISION).alias("skus"),
        )
    )
    period_starts = {
        "month": F.col("month"),
        "year": F.trunc("month", "year"),
        "all": F.lit(None),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        monthly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("warehouse_id", "grain", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("skus")).alias("approx_sku_count"),
        )
    )


def approx_lead_time_quantiles(
    panel: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate lead time quantiles per supplier, with relative rank error up to ``rank_error``."""
    estimates = F.percentile_approx(
        "lead_time_days", list(LEAD_TIME_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        panel.filter(F.col("lead_time_days").isNotNull())
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("observations"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(LEAD_TIME_QUANTILES)
            ),
        )
    )


def approx_busiest_skus(movements: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find SKUs with at least ``min_share`` of a warehouse's movement rows, including duplicates.

    The count error is at most a quarter of that share, so every heavy hitter is reported and no
    SKU with less than half of the share is.
    """
    max_error = min_share / 4
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    return (
        movements.filter(F.col("sku_id").isNotNull())
        .groupBy("warehouse_id")
        .agg(
            F.count("*").alias("warehouse_rows"),
            F.expr(f"approx_top_k(sku_id, {top_k}, {num_counters})").alias("busiest"),
        )
        .select("*", F.inline("busiest").alias("sku_id", "approx_rows"))
        .filter(
            F.col("approx_rows") >= (min_share - max_error) * F.col("warehouse_rows")
        )
        .select("warehouse_id", "sku_id", "warehouse_rows", "approx_rows")
    )


def approx_abc_classes(
    sku_values: DataFrame, policy: Policy = DEFAULT_POLICY, tolerance: float = 0.005
) -> DataFrame:
    """Add ``abc_class`` by comparing ``total_value_used`` with two cutoffs, without ranking.

    Only SKUs whose cumulative share is within ``tolerance`` of a class boundary can be one class
    too low. SKUs tied on value all get the class of the last SKU in the tie.
    """
    materialized = materialize(sku_values)
    value = F.col("total_value_used")
    positive_values = materialized.filter(value > 0).select(value.alias("value"))
    min_value, max_value, total = positive_values.agg(
        F.min("value"), F.max("value"), F.sum("value")
    ).first()
    if total is None:
        return materialized.withColumn("abc_class", F.lit("C"))
    bins = _histogram(positive_values, min_value, max_value)
    a_cutoff, b_cutoff = (
        _find_cutoff(positive_values, bins, share * total, tolerance * total)
        for share in (policy.class_a_share, policy.class_b_share)
    )
    abc_class = F.when(value > a_cutoff, "A").when(value > b_cutoff, "B").otherwise("C")
    return materialized.withColumn("abc_class", abc_class)


def _histogram(
    positive_values: DataFrame, min_value: float, max_value: float
) -> list[tuple]:
    """Collect the (min, max, sum) of values in a fixed number of bins, in descending order."""
    value = F.col("value")
    # Use log-scale bins because values span many orders of magnitude.
    log_ratio = F.log1p((value - min_value) / min_value)
    normalized = F.try_divide(
        log_ratio, F.lit(math.log1p((max_value - min_value) / min_value))
    )
    bins = (
        positive_values.filter(value.between(min_value, max_value))
        .groupBy(F.floor(normalized * _HISTOGRAM_CELLS).alias("cell"))
        .agg(F.min(value), F.max(value), F.sum(value))
        .drop("cell")
    )
    return sorted(bins.collect(), reverse=True)


def _find_cutoff(
    positive_values: DataFrame, bins: list[tuple], target_sum: float, max_error: float
) -> float:
    """Return the cutoff above which SKU values sum to at most ``target_sum``.

    The bin that crosses the target is split recursively until its sum is at most ``max_error``.
    """
    for bin_min, bin_max, bin_sum in bins:
        if bin_sum <= target_sum:
            target_sum -= bin_sum
        elif bin_sum <= max_error or bin_min == bin_max:
            return bin_max
        else:
            return _find_cutoff(
                positive_values,
                _histogram(positive_values, bin_min, bin_max),
                target_sum,
                max_error,
            )
    return math.nextafter(bins[-1][0], 0)
