"""Approximate reports for tables too large to count or rank exactly."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import pareto, sketches
from stockloom.sources.inputs import read_panel, read_table


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of SKUs used per warehouse by month, by year and overall."""
    return sketches.approx_active_skus(read_panel(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's median, 90th and 99th percentile lead time."""
    return sketches.approx_lead_time_quantiles(read_panel(spark, data_dir))


def approx_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-exact ABC classes without a global ranking of the SKUs."""
    return sketches.approx_abc_classes(pareto.sku_values(read_panel(spark, data_dir)))


def approx_busiest_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs that account for at least 1% of a warehouse's scans, with approximate counts."""
    return sketches.approx_busiest_skus(read_table(spark, data_dir, "stock_movements"))
