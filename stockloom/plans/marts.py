"""Define the five data marts and manage their tables and CSV exports."""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom import schemas
from stockloom.concurrency import FailFastRunner, map_concurrently, run_concurrently
from stockloom.functions.stock import coalesce_zero
from stockloom.operators.differences import count_differences
from stockloom.operators.expiry import expiry_risk
from stockloom.operators.sku import (
    LABELS,
    classify_skus,
    sku_aggregates,
    sku_labels,
    materialize_own_figures,
)
from stockloom.operators.staging import AsOf, latest_week, stage_inventory
from stockloom.operators.star import star_join
from stockloom.operators.suppliers import (
    sku_sourcing,
    supplier_performance,
    suppliers_by_lead_time,
)
from stockloom.operators.trends import weekly_trend, weeks_in_order
from stockloom.plans.gate import STAGED_TABLE
from stockloom.policy import Policy
from stockloom.sources import csv_files
from stockloom.sources.markers import child_path
from stockloom.sources.scratch import materialize
from stockloom.sources.store import DEFAULT_LAYOUT, Layout, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A mart's table and export names, schema, primary key, control total column and sort order."""

    table: str
    export: str
    schema: StructType
    key: tuple[str, ...]
    control_column: str
    in_order: Callable[[DataFrame], DataFrame] | None = None

    @property
    def file_name(self) -> str:
        return f"{self.export}.csv"

    def control_total(self) -> Column:
        return coalesce_zero(F.sum(F.col(self.control_column).cast("double"))).alias(
            "control_total"
        )

    def measure(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return the manifest row for an export, computing ``extra_aggs`` in the same pass."""
        return df.agg(
            F.lit(self.export).alias("export_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            self.control_total(),
            *extra_aggs,
        )


FACTS = Mart(
    STAGED_TABLE,
    "fct_inventory_weekly",
    schemas.STAGED_PANEL,
    schemas.PANEL_KEY,
    "stock_value",
)
SKUS = Mart(
    "sku_summary_final",
    "dim_sku_summary",
    schemas.SKU_SUMMARY_FINAL,
    ("sku_id",),
    "total_value_used",
)
SUPPLIERS = Mart(
    "supplier_performance",
    "dim_supplier_performance",
    schemas.SUPPLIER_PERFORMANCE,
    ("supplier_id",),
    "avg_lead_time_days",
    suppliers_by_lead_time,
)
EXPIRY = Mart(
    "expiry_risk",
    "fct_expiry_risk",
    schemas.EXPIRY_RISK,
    ("sku_id",),
    "potential_loss_value",
)
WEEKS = Mart(
    "weekly_trend_national",
    "fct_weekly_trend_national",
    schemas.WEEKLY_TREND,
    ("week_start_date",),
    "total_stock_value",
    weeks_in_order,
)
MARTS = (FACTS, SKUS, SUPPLIERS, EXPIRY, WEEKS)


def log_export(mart: Mart) -> None:
    log.info("Wrote %s", mart.export)


class MartFolder:
    """A directory with Parquet tables under ``tables`` and their CSV exports under ``exports``.

    ``registers`` is passed to ``TableStore``. Set ``multiline`` if exported values contain line
    breaks. ``gzip`` compresses exports on write; reads handle both plain and compressed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        registers: bool = True,
        multiline: bool = False,
        gzip: bool = False,
    ) -> None:
        self.spark = spark
        self.tables = TableStore(spark, child_path(path, "tables"), database, registers)
        self.exports = child_path(path, "exports")
        self.multiline = multiline
        self.gzip = gzip

    def stage(self, panel: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
        """Create or replace the staged fact table, and return the stored table."""
        return self.tables.replace(FACTS.table, stage_inventory(panel), layout)

    def stage_csv(self, input_path: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
        """Stage snapshots from a CSV file or directory. Files must have a header row."""
        panel = csv_files.read_inventory_csv(
            self.spark, input_path, multiline=self.multiline
        )
        return self.stage(panel, layout)

    def publish(self, mart: Mart, df: DataFrame) -> DataFrame:
        """Overwrite a mart's table and export, and return the stored table."""
        stored_df = self.tables.replace(mart.table, df)
        self.export(mart)
        return stored_df

    def export(self, mart: Mart) -> None:
        """Export an existing mart table to CSV."""
        csv_files.export_csv(
            self.export_rows(mart), self.exports, mart.export, gzip=self.gzip
        )

    def export_rows(self, mart: Mart) -> DataFrame:
        """Read a mart's table and apply its export sort order, if any."""
        stored_df = self.tables.read(mart.table)
        return mart.in_order(stored_df) if mart.in_order else stored_df

    def read_export(self, mart: Mart) -> DataFrame:
        return csv_files.read_csv(
            self.spark, self.export_path(mart), mart.schema, self.multiline
        )

    def manifest(self, marts: Sequence[Mart] = MARTS) -> DataFrame:
        """Compute each export's row count, column count and control total from its files."""
        return reduce(
            DataFrame.union, map_concurrently(self.spark, self._measure, marts)
        )

    def dated_manifest(self) -> DataFrame:
        """Return the manifest with the fact export's ``latest_week``, scanning that export once."""
        max_week = F.max("week_start_date").alias("week_start_date")
        fact_stats = materialize(FACTS.measure(self.read_export(FACTS), max_week))
        other_stats = self.manifest([mart for mart in MARTS if mart is not FACTS])
        manifest = fact_stats.drop("week_start_date").union(other_stats)
        return manifest.withColumn("latest_week", latest_week(fact_stats))

    def changes_since(self, baseline: "MartFolder") -> DataFrame:
        """Count each mart's added rows, removed rows and per-column changes since ``baseline``."""

        def diff_mart(mart: Mart) -> DataFrame:
            tables = (folder.tables.read(mart.table) for folder in (baseline, self))
            counts = count_differences(*tables, mart.key)
            return counts.select(F.lit(mart.export).alias("export_name"), "*")

        return reduce(DataFrame.union, map(diff_mart, MARTS))

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query with the five mart table names bound to this folder's tables.

        This bypasses the catalog, so a query never mixes two releases during a catalog update.
        """
        tables = {mart.table: self.tables.read(mart.table) for mart in MARTS}
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.rstrip("; \n").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **tables)

    def star(self) -> DataFrame:
        """Join the five exports as a star schema on SKU, supplier and week."""
        return star_join(
            *map(self.read_export, (FACTS, SKUS, SUPPLIERS, EXPIRY, WEEKS))
        )

    def export_path(self, mart: Mart) -> str:
        return csv_files.find_export(self.spark, self.exports, mart.export)

    def _measure(self, mart: Mart) -> DataFrame:
        df = csv_files.read_csv_as_strings(
            self.spark, self.export_path(mart), self.multiline
        )
        return mart.measure(df)


def build_marts(
    folder: MartFolder,
    policy: Policy,
    as_of: AsOf,
    validate: Callable[[], None],
    on_export: Callable[[Mart], None] = log_export,
) -> None:
    """Build, write and export all marts from the folder's staged table.

    No mart is written until ``validate`` passes; it must raise on duplicate (SKU, week) keys.
    The tables are then built concurrently. Exports run one at a time, and no new export starts
    after any failure. The fact export is by far the largest, so it runs after the three fast
    marts to let export errors surface cheaply.
    """
    staged = folder.tables.read(FACTS.table)
    runner = FailFastRunner()
    export_lock = threading.Lock()
    # Compute SKU labels and supplier lead times from a single scan.
    _, sourcing = run_concurrently(
        folder.spark, validate, lambda: materialize(sku_sourcing(staged, LABELS))
    )
    # Materialize SKU statistics first, so the other marts can use idle capacity during SKU ranking.
    sku_stats = sku_aggregates(staged, labels=())
    skus = materialize_own_figures(
        sku_stats.join(sku_labels(sourcing), "sku_id", "left")
    )
    builders = {
        SKUS: lambda: classify_skus(skus, policy).selectExpr(*SKUS.schema.names),
        SUPPLIERS: lambda: supplier_performance(sourcing, summed=True),
        EXPIRY: lambda: expiry_risk(staged, policy, as_of),
        WEEKS: lambda: weekly_trend(staged, unique_keys=True),
    }

    def export(mart: Mart) -> None:
        folder.export(mart)
        on_export(mart)

    def build(mart: Mart) -> None:
        if mart in builders:
            folder.tables.replace(mart.table, builders[mart]())
        with export_lock:
            runner.run(partial(export, mart))

    def build_all(*marts: Mart) -> None:
        map_concurrently(
            folder.spark, runner.run, [partial(build, mart) for mart in marts]
        )

    def build_fast_marts_then_facts() -> None:
        build_all(SUPPLIERS, EXPIRY, WEEKS)
        build_all(FACTS)

    run_concurrently(
        folder.spark, partial(build_all, SKUS), build_fast_marts_then_facts
    )
