"""SparkSession helpers with defaults tuned for these jobs. Any other session works too."""

from collections.abc import Mapping
from contextlib import suppress
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One publishing run generates more classes than the default 100-entry codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cap the byte size of Arrow batches sent to Python, even when rows contain long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_derived_sessions: WeakKeyDictionary[SparkSession, dict[frozenset, SparkSession]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("stockloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(overrides or {})}
    ).getOrCreate()


def get_derived_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a separate, cached session for work that would modify the state of ``spark``.

    It uses the same cluster, catalog, current database and config, with ``overrides`` applied.
    """
    overrides = dict(overrides or {})
    session_cache = _derived_sessions.setdefault(spark, {})
    cache_key = frozenset(overrides.items())
    if cache_key not in session_cache:
        session_cache[cache_key] = spark.newSession()
    session = session_cache[cache_key]
    current_conf = session.conf.getAll
    target_conf = spark.conf.getAll | overrides
    for key in current_conf.keys() - target_conf.keys():
        session.conf.unset(key)
    for key, value in target_conf.items() - current_conf.items():
        # Application-level configs cannot be set at runtime and already apply to both sessions.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session
