"""Build the ten analysis tables in stages, so that an interrupted run can be resumed."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import schemas
from stockloom.concurrency import map_concurrently
from stockloom.operators import pareto, sku, staging
from stockloom.operators.expiry import expiry_risk
from stockloom.operators.suppliers import supplier_performance
from stockloom.operators.trends import weekly_trend
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.sources.footers import read_as_of_date
from stockloom.sources.markers import MarkerFile
from stockloom.sources.store import DEFAULT_LAYOUT, WEEKLY_LAYOUT, TableStore

# Tables in each stage depend only on tables from earlier stages.
STAGES = (
    ("stg_inventory",),
    ("meta_last_date", "sku_agg"),
    (
        "sku_current",
        "sku_abc",
        "supplier_performance",
        "expiry_risk",
        "weekly_trend_national",
    ),
    ("sku_summary",),
    ("sku_summary_final",),
)
TABLES = tuple(name for stage in STAGES for name in stage)


def build_tables(
    panel: DataFrame,
    store: TableStore,
    build_id: str,
    policy: Policy = DEFAULT_POLICY,
    stop_after: str | None = None,
) -> list[str]:
    """Create or replace the ten tables, and return the names of those written by this call.

    ``build_id`` identifies the input and policy, for example by load date. Each completed table
    gets a marker file with that ID. A rerun with the same ID registers the completed tables, which
    a new session's catalog would lack, and writes the rest. A new ID rebuilds every table.
    ``stop_after`` ends the run after the stage containing that table.
    """
    if stop_after is not None and stop_after not in TABLES:
        raise ValueError(f"Unknown table: {stop_after}")
    builders = _get_table_builders(panel, store, policy)

    def get_marker(name: str) -> MarkerFile:
        return MarkerFile(
            store.spark, f"{store.path(name)}/_BUILD_{build_id.encode().hex()}"
        )

    def build(name: str) -> str:
        layout = WEEKLY_LAYOUT if name == "stg_inventory" else DEFAULT_LAYOUT
        store.replace(name, builders[name](), layout)
        get_marker(name).set()
        return name

    written = []
    for stage in STAGES:
        pending = [
            name
            for name in stage
            if not (store.exists(name) and get_marker(name).is_set())
        ]
        for name in set(stage) - set(pending):
            store.register(name)
        written += map_concurrently(store.spark, build, pending)
        if stop_after in stage:
            break
    return written


def _get_table_builders(
    panel: DataFrame, store: TableStore, policy: Policy
) -> dict[str, Callable[[], DataFrame]]:
    read = store.read

    def build_meta_last_date() -> DataFrame:
        as_of_date = read_as_of_date(store.spark, store.path("stg_inventory"))
        return staging.as_of_row(store.spark, as_of_date)

    def build_sku_agg() -> DataFrame:
        return sku.sku_aggregates(read("stg_inventory")).select(
            schemas.SKU_AGGREGATES.names
        )

    def build_sku_current() -> DataFrame:
        latest = staging.latest_snapshot(
            read("stg_inventory"), read("meta_last_date").first()[0]
        )
        return latest.select("sku_id", "current_stock")

    def build_sku_abc() -> DataFrame:
        values = read("sku_agg").select("sku_id", "total_value_used")
        return pareto.abc_classify(values, policy).select(
            "sku_id", "cum_pct_value", "abc_class"
        )

    def build_sku_summary() -> DataFrame:
        skus = sku.attach_current_stock(read("sku_agg"), read("sku_current"))
        return sku.with_stock_metrics(skus, policy).select(schemas.SKU_SUMMARY.names)

    def build_sku_summary_final() -> DataFrame:
        flagged = sku.flag_slow_movers(
            sku.with_stock_status(read("sku_summary"), policy), policy
        )
        return pareto.attach_abc(flagged, read("sku_abc")).select(
            schemas.SKU_SUMMARY_FINAL.names
        )

    return {
        "stg_inventory": lambda: staging.stage_inventory(panel),
        "meta_last_date": build_meta_last_date,
        "sku_agg": build_sku_agg,
        "sku_current": build_sku_current,
        "sku_abc": build_sku_abc,
        "supplier_performance": lambda: supplier_performance(read("stg_inventory")),
        "expiry_risk": lambda: expiry_risk(
            read("stg_inventory"), policy, read("meta_last_date").first()[0]
        ),
        "weekly_trend_national": lambda: weekly_trend(read("stg_inventory")),
        "sku_summary": build_sku_summary,
        "sku_summary_final": build_sku_summary_final,
    }


def count_table_rows(store: TableStore) -> DataFrame:
    """Return the row count of each of the ten stored tables."""
    row_counts = (
        store.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in TABLES
    )
    return reduce(DataFrame.union, row_counts)
