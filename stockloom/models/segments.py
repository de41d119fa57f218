"""Segment SKUs by demand pattern using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.operators.usage import known_usage
from stockloom.sources.scratch import materialize

FEATURES = ("log_demand", "variation", "zero_share")

_SEEDS = (1, 2, 3, 4, 5)

# A standard deviation at or below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def demand_features(panel: DataFrame, min_weeks: int = 13) -> DataFrame:
    """Compute log demand, coefficient of variation and share of zero-usage weeks per SKU.

    Only SKUs with at least ``min_weeks`` observations and positive mean usage are included.
    """
    mean_usage = F.avg("qty_used")
    return (
        known_usage(panel)
        .groupBy("sku_id")
        .agg(
            ((F.count("*") >= min_weeks) & (mean_usage > 0)).alias("eligible"),
            F.log1p(mean_usage).alias("log_demand"),
            F.try_divide(F.stddev_samp("qty_used"), mean_usage).alias("variation"),
            F.avg((F.col("qty_used") == 0).cast("double")).alias("zero_share"),
        )
        .filter("eligible")
        .drop("eligible")
    )


def sku_demand_segments(panel: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return ``demand_features`` with a k-means ``segment``, numbered by ascending volume.

    Features are standardised first so that they have equal weight.
    """
    sku_features = materialize(demand_features(panel))
    distinct_count = sku_features.select(*FEATURES).distinct().count()
    k = min(num_segments, distinct_count)
    if k < 2:
        return sku_features.withColumn("segment", F.lit(1))

    training_df = sku_features.withColumn(
        "features", array_to_vector(_standardise_features(sku_features))
    )
    # K-means occasionally produces an empty cluster; retry with another seed when it does.
    for seed in _SEEDS:
        model = KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=1e-3).fit(
            training_df
        )
        clustered = model.transform(training_df)
        volumes = (
            clustered.groupBy("prediction")
            .agg(F.avg("log_demand").alias("volume"))
            .collect()
        )
        if len(volumes) == k:
            break
    cluster_order = [
        row.prediction for row in sorted(volumes, key=lambda row: row.volume)
    ]
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered.select(*sku_features.columns, segment.alias("segment"))


def _standardise_features(df: DataFrame) -> Column:
    feature_stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return F.array(
        *(
            (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, feature_stats)
        )
    )
