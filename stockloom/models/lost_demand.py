"""Estimate demand that went unrecorded because of stockouts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions import reorder
from stockloom.functions.stock import stockout_flag
from stockloom.policy import DEFAULT_POLICY, Policy


def estimate_lost_demand(
    panel: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each SKU's demand and reorder point, before and after correcting for stockouts.

    Usage in a week that ended out of stock is right-censored: it is only a lower bound on demand.
    The product-limit estimator (Kaplan and Meier, 1958) redistributes that week's weight equally
    across weeks with the same or higher usage. It is nonparametric, so it also suits intermittent
    demand. It never extrapolates beyond the highest observed usage, so it tends to underestimate.
    """
    sku_window = Window.partitionBy("sku_id")
    usage_window = sku_window.orderBy("qty_used", F.desc("ran_out"), "week_start_date")
    weekly_usage = (
        panel.withColumn("lead_days", F.avg("lead_time_days").over(sku_window))
        .filter(F.col("qty_used").isNotNull())
        .withColumn("ran_out", stockout_flag(F.col("ending_stock")))
        .withColumns(
            {
                "higher": F.count("*").over(sku_window)
                - F.row_number().over(usage_window),
                "deviation": F.col("qty_used") - F.avg("qty_used").over(sku_window),
            }
        )
    )
    is_redistributed = (F.col("ran_out") == 1) & (F.col("higher") > 0)
    log_growth = F.when(is_redistributed, F.log1p(1 / F.col("higher"))).otherwise(0.0)
    weight = F.when(is_redistributed, 0.0).otherwise(
        F.exp(F.sum(log_growth).over(usage_window))
    )
    weight_delta = F.col("weight") - 1
    deviation = F.col("deviation")
    sku_stats = (
        weekly_usage.withColumn("weight", weight)
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("weeks_observed"),
            F.sum("ran_out").alias("stockout_weeks"),
            F.avg("qty_used").alias("recorded_demand"),
            F.stddev_samp("qty_used").alias("recorded_std"),
            F.greatest(F.sum(weight_delta * deviation), F.lit(0.0)).alias("lost_qty"),
            F.sum(F.col("weight") * deviation * deviation).alias("squares"),
            reorder.lead_time_weeks(F.first("lead_days")).alias("lead_weeks"),
        )
    )

    def compute_reorder_point(demand: Column, std: Column) -> Column:
        safety_stock = reorder.safety_stock(std, F.col("lead_weeks"), policy.service_z)
        return reorder.reorder_point(demand, F.col("lead_weeks"), safety_stock)

    week_count = F.col("weeks_observed")
    lost_qty = F.col("lost_qty")
    corrected_demand = F.col("recorded_demand") + lost_qty / week_count
    sum_of_squares = F.greatest(
        F.col("squares") - lost_qty * lost_qty / week_count, F.lit(0.0)
    )
    corrected_std = F.sqrt(F.try_divide(sum_of_squares, week_count - 1))
    return sku_stats.select(
        "sku_id",
        "weeks_observed",
        "stockout_weeks",
        "lost_qty",
        "recorded_demand",
        corrected_demand.alias("corrected_demand"),
        compute_reorder_point(F.col("recorded_demand"), F.col("recorded_std")).alias(
            "reorder_point"
        ),
        compute_reorder_point(corrected_demand, corrected_std).alias(
            "corrected_reorder_point"
        ),
    )
