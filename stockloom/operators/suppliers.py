"""Supplier lead-time, reliability and exposure metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.stock import coalesce_false, coalesce_zero
from stockloom.operators.health import is_understocked
from stockloom.operators.lookups import join_lookup
from stockloom.operators.ordered import (
    grand_total,
    quantile_from_ranks,
    rank_rows,
    value_ranks,
)
from stockloom.operators.purchasing import order_deliveries, receipt_day
from stockloom.sources.scratch import materialize

# Round metrics to this many decimals before ranking so floating-point noise does not break ties.
RANK_DECIMALS = 6


def sku_sourcing(panel: DataFrame, label_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate the latest week and lead-time moments by SKU, supplier and ``label_cols``.

    The result has few rows per SKU and can replace the panel as input to ``supplier_performance``
    and ``sku_labels``.
    """
    lead_time = F.col("lead_time_days")
    return panel.groupBy("sku_id", "supplier_id", *label_cols).agg(
        F.max("week_start_date").alias("week_start_date"),
        F.count(lead_time).alias("n"),
        F.sum(lead_time).alias("total"),
        F.regr_sxx(lead_time, lead_time).alias("m2"),
        F.min(lead_time).alias("low"),
        F.max(lead_time).alias("high"),
    )


def supplier_performance(panel: DataFrame, summed: bool = False) -> DataFrame:
    """Compute the SKU count and lead-time statistics per supplier, weighting snapshots equally.

    Set ``summed`` if the input is pre-aggregated by ``sku_sourcing``.
    """
    lead_time = F.col("lead_time_days")
    mean, stddev, maximum = (
        _pooled_lead_time_stats()
        if summed
        else (F.avg(lead_time), F.stddev_samp(lead_time), F.max(lead_time))
    )
    return panel.groupBy("supplier_id").agg(
        F.count_distinct("sku_id").alias("sku_count"),
        mean.alias("avg_lead_time_days"),
        stddev.alias("lead_time_std_days"),
        maximum.alias("max_lead_time_days"),
    )


def _pooled_lead_time_stats() -> tuple[Column, Column, Column]:
    """Return lead-time mean, sample stddev and max aggregates over ``sku_sourcing`` rows."""
    mean = F.try_divide(F.sum("total"), F.sum("n"))
    group_mean = F.try_divide("total", "n")
    # Between-group sum of squares: sum(n * (group_mean - mean)^2). Using co-moments avoids a
    # window, which would shuffle all SKUs of a large supplier into a single task.
    between_group_ss = F.regr_sxy("total", group_mean) - mean * F.regr_sxy(
        "n", group_mean
    )
    variance = F.try_divide(F.sum("m2") + F.abs(between_group_ss), F.sum("n") - 1)
    # Force the stddev to exactly 0 when all lead times are equal, despite rounding error.
    has_variance = (F.max("high") > F.min("low")).cast("int")
    return mean, F.sqrt(variance) * has_variance, F.max("high")


def suppliers_by_lead_time(performance: DataFrame) -> DataFrame:
    """Sort suppliers by ascending average lead time, with nulls last."""
    return performance.orderBy(
        F.asc_nulls_last("avg_lead_time_days"), F.asc_nulls_last("supplier_id")
    )


def attach_supplier_terms(df: DataFrame, supplier_terms: DataFrame) -> DataFrame:
    """Join the agreed supplier terms to each row. Null or unmatched suppliers get null terms."""
    return join_lookup(df, supplier_terms, "supplier_id")


def supplier_ranking(performance: DataFrame, supplier_terms: DataFrame) -> DataFrame:
    """Rank suppliers by lead-time mean and by stddev. Ties share a rank; nulls rank last."""
    rank_metrics = {
        "speed_rank": "avg_lead_time_days",
        "reliability_rank": "lead_time_std_days",
    }
    scores = {
        rank_col: F.round(metric, RANK_DECIMALS)
        for rank_col, metric in rank_metrics.items()
    }
    suppliers = performance.filter(F.col("supplier_id").isNotNull())
    ranked = rank_rows(suppliers.select("supplier_id", *rank_metrics.values()), scores)
    with_names = attach_supplier_terms(
        ranked, supplier_terms.select("supplier_id", "supplier_name")
    )
    return with_names.select(
        "supplier_id", "supplier_name", *rank_metrics.values(), *rank_metrics
    )


def supplier_scorecard(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute fill rate, on-time rates and delivery time per supplier for orders that are due.

    An order is due after its quoted lead time, rounded up to whole days. The latest receipt date
    is used as the as-of date.
    """
    as_of_date = receipts.agg(F.max(receipt_day())).scalar()
    due_orders = orders.withColumn("days_allowed", F.ceil("lead_time_days")).filter(
        (F.col("order_qty") > 0)
        & (F.col("days_allowed") <= F.datediff(as_of_date, "order_date"))
    )
    is_on_time = F.col("delivery_days") <= F.col("days_allowed")
    order_metrics = (
        order_deliveries(due_orders, receipts.filter(F.col("qty_received") > 0))
        .groupBy("order_id", "supplier_id", "order_qty")
        .agg(
            F.sum(coalesce_zero("delivered_qty")).alias("qty"),
            F.sum(F.when(is_on_time, F.col("delivered_qty"))).alias("qty_in_time"),
            F.min("delivery_days").alias("days"),
        )
    )
    is_on_time_in_full = coalesce_false(F.col("qty_in_time") >= F.col("order_qty"))
    return order_metrics.groupBy("supplier_id").agg(
        F.count("*").alias("order_count"),
        (F.sum(F.least("qty", "order_qty")) / F.sum("order_qty")).alias("fill_rate"),
        F.avg(F.col("qty_in_time").isNotNull().cast("double")).alias("on_time_rate"),
        F.avg(is_on_time_in_full.cast("double")).alias("on_time_in_full_rate"),
        F.avg("days").alias("avg_delivery_days"),
        F.stddev_samp("days").alias("delivery_std_days"),
    )


def supplier_lead_time_drift(panel: DataFrame, supplier_terms: DataFrame) -> DataFrame:
    """Compare observed and agreed lead times per supplier and quarter, with exact percentiles."""
    group_cols = ["supplier_id", "quarter_start"]
    observed = panel.dropna(subset=["supplier_id", "lead_time_days"]).withColumn(
        "quarter_start", F.trunc("week_start_date", "quarter")
    )
    agreed_terms = supplier_terms.select(
        "supplier_id", F.col("lead_time_avg_days").alias("agreed_days")
    )
    lead_time = F.col("lead_time_days")
    frequency = F.col("frequency")
    observation_count = F.sum("frequency")
    exceeds_agreed = (lead_time > F.col("agreed_days")).cast("long")
    return (
        attach_supplier_terms(
            value_ranks(observed, "lead_time_days", group_cols), agreed_terms
        )
        .groupBy(*group_cols)
        .agg(
            observation_count.alias("observations"),
            (F.sum(lead_time * frequency) / observation_count).alias("avg_days"),
            quantile_from_ranks("lead_time_days", 0.5).alias("median_days"),
            quantile_from_ranks("lead_time_days", 0.9).alias("p90_days"),
            F.max("agreed_days").alias("agreed_days"),
            (F.sum(exceeds_agreed * frequency) / observation_count).alias(
                "share_over_agreed"
            ),
        )
    )


def supplier_exposure(skus: DataFrame) -> DataFrame:
    """Compute each supplier's share of consumption value and its stock shortfall.

    A SKU's entire history is attributed to its current supplier.
    """
    shortfall_value = (F.col("reorder_point") - F.col("current_stock")) * F.col(
        "unit_cost"
    )
    supplier_totals = materialize(
        skus.groupBy("supplier_id").agg(
            F.count("*").alias("sku_count"),
            F.count_if(is_understocked()).alias("understocked_count"),
            F.sum(coalesce_zero(F.when(is_understocked(), shortfall_value))).alias(
                "shortfall_value"
            ),
            F.sum(coalesce_zero("total_value_used")).alias("value_used"),
        )
    )
    value_share = F.try_divide("value_used", grand_total(supplier_totals, "value_used"))
    return supplier_totals.withColumn("value_share", value_share).drop("value_used")
