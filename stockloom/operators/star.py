"""Join the published marts as a star schema, mirroring a dashboard's data model."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.operators.lookups import join_lookup
from stockloom.operators.quality import find_duplicate_keys


def star_join(
    facts: DataFrame,
    skus: DataFrame,
    suppliers: DataFrame,
    expiry: DataFrame,
    weeks: DataFrame,
) -> DataFrame:
    """Enrich each weekly fact with computed attributes from the SKU, supplier and week dimensions.

    Metrics that exist at more than one grain are prefixed with their grain. Raises ``ValueError``
    if a dimension has duplicate keys, since the join would fan out fact rows.
    """
    _require_unique_keys(
        skus=(skus, "sku_id"),
        suppliers=(suppliers, "supplier_id"),
        expiry=(expiry, "sku_id"),
        weeks=(weeks, "week_start_date"),
    )
    sku_dim = skus.select(
        "sku_id",
        "abc_class",
        "stock_status",
        "is_slow_mover",
        F.col("total_qty_used").alias("sku_total_qty_used"),
        F.col("lead_time_std_days").alias("sku_lead_time_std_days"),
    )
    supplier_dim = suppliers.select(
        "supplier_id",
        F.col("avg_lead_time_days").alias("supplier_avg_lead_time_days"),
        F.col("lead_time_std_days").alias("supplier_lead_time_std_days"),
    )
    week_dim = weeks.select(
        "week_start_date", F.col("total_qty_used").alias("week_total_qty_used")
    )
    fact_cols = ["week_start_date", "sku_id", "supplier_id", "qty_used", "stock_value"]
    with_skus = (
        facts.select(*fact_cols)
        .join(sku_dim, "sku_id", "left")
        .join(expiry.select("sku_id", "expiry_bucket"), "sku_id", "left")
    )
    # The week dimension has at most 53 rows per year, so it is safe to broadcast.
    joined = join_lookup(with_skus, supplier_dim, "supplier_id").join(
        F.broadcast(week_dim), "week_start_date", "left"
    )
    return joined.select(
        *fact_cols, *(name for name in joined.columns if name not in fact_cols)
    )


def _require_unique_keys(**tables: tuple[DataFrame, str]) -> None:
    duplicate_counts = [
        find_duplicate_keys(df, key).agg(
            F.lit(f"{name}.{key}").alias("key"), F.count("*").alias("n")
        )
        for name, (df, key) in tables.items()
    ]
    non_unique_keys = [
        row.key for row in reduce(DataFrame.union, duplicate_counts).collect() if row.n
    ]
    if non_unique_keys:
        raise ValueError(f"Keys occur more than once in {', '.join(non_unique_keys)}")
