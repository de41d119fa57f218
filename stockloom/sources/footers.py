"""Compute aggregates from Parquet footer statistics without scanning rows."""

import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.staging import as_of_date
from stockloom.schemas import DATE, build_schema
from stockloom.session import get_derived_session

# Aggregate pushdown requires the DataSource V2 Parquet reader and must be enabled explicitly.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_WEEK_SCHEMA = build_schema(week_start_date=DATE)


def read_as_of_date(spark: SparkSession, path: str) -> datetime.date | None:
    """Return the latest snapshot week in a Parquet file or directory, or None if it has no rows.

    Filtering on this literal date allows predicate pushdown, so on a table clustered by week,
    loading the latest snapshot reads only the footers and that week's rows. Falls back to a scan
    if files were written without statistics.
    """
    try:
        return as_of_from_footers(spark, path).first()[0]
    except (Py4JJavaError, PySparkException) as error:
        if "No min/max found" not in str(error):
            raise
        return as_of_date(spark.read.schema(_WEEK_SCHEMA).parquet(path)).first()[0]


def as_of_from_footers(spark: SparkSession, path: str) -> DataFrame:
    """Build an ``as_of_date`` query that reads the maximum week from each file's footer.

    The query uses a separate session, so the caller's config is unchanged.
    """
    return as_of_date(
        get_derived_session(spark, _AGGREGATE_PUSHDOWN_CONF)
        .read.schema(_WEEK_SCHEMA)
        .parquet(path)
    )
