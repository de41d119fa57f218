"""Test skewed joins where one join key accounts for a third of all rows."""

import pytest
from pyspark.sql import functions as F

from stockloom.llm.keys import join_aggregate


@pytest.fixture
def small_tasks(spark, as_on_a_cluster):
    """Lower AQE thresholds so kilobytes trigger skew handling, as gigabytes would on a cluster."""
    config_keys = [
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    for key in config_keys:
        spark.conf.set(key, "16k")
    yield
    for key in config_keys:
        spark.conf.unset(key)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_aggregate_splits_skewed_key_across_partitions(spark, small_tasks, how):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    aggregate_df = (
        skewed_df.groupBy("key").agg(F.min("value").alias("least")).filter("least != 0")
    )

    def get_partition_sizes(joined_df):
        by_partition = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task"
        )
        return [
            row[1]
            for row in by_partition.agg(F.count("*"), F.max(F.hash("*"))).collect()
        ]

    assert max(get_partition_sizes(skewed_df.join(aggregate_df, "key", how))) >= 30_000
    sizes = get_partition_sizes(join_aggregate(skewed_df, aggregate_df, "key", how))
    assert sum(sizes) == 90_000 and max(sizes) < 8_000
