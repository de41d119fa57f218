"""Helpers for aligning DataFrames to a table schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Roughly halves table size compared with Spark's default codec, Snappy.
TABLE_CODEC = "zstd"


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, filling any missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                f"`{field.name}`"
                if field.name in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            )
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return align_to_schema(spark.range(0).limit(0).select(), schema)
