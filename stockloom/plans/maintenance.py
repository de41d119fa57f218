"""Incrementally maintain the stored panel, SKU summary and weekly totals from a change feed.

Each job recomputes only the affected data, is idempotent, and can resume after an interruption.
"""

import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom import schemas
from stockloom.functions.dates import timestamp_ntz_literal
from stockloom.functions.stock import coalesce_false
from stockloom.operators.changes import (
    UPDATE_VERSION,
    VERSIONED_PANEL,
    get_latest_updates,
)
from stockloom.operators.lookups import excluding, split_join_candidates
from stockloom.operators.moments import (
    MOMENTS_KEY,
    SKU_MOMENTS,
    aggregates_from_moments,
    merge_moments,
    quarter_start,
    sku_moments,
)
from stockloom.operators.sku import classify_skus
from stockloom.operators.staging import with_stock_measures
from stockloom.operators.trends import weekly_trend
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.sources import markers
from stockloom.sources.batch_log import BatchLog
from stockloom.sources.keyed_table import KeyedTable
from stockloom.sources.layouts import align_to_schema
from stockloom.sources.scratch import materialize

COMPACTION_THRESHOLD = 0.2

# Sentinel ``changed_day`` for snapshots that were never updated. Sorts before any date.
_UNCHANGED = -(2**31)


class StoredPanel:
    """A merge-on-read panel: a base table partitioned by week plus a log of uncompacted changes.

    A merge writes only the changed rows and commits them with a single rename. When the log reaches
    ``fold_share`` of the base table's size, compaction rewrites each affected week once.

    Deleted snapshots are retained as tombstones, which prevents an older, late-arriving update from
    restoring them.

    Spark does not push TIMESTAMP_NTZ filters down to Parquet. Stored rows therefore also include
    ``changed_day``, whose statistics enable data skipping when querying recent changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fold_share: float = COMPACTION_THRESHOLD
    ) -> None:
        self.spark = spark
        self.fold_share = fold_share
        schema = schemas.build_schema(VERSIONED_PANEL, changed_day=schemas.INT)
        self.table = KeyedTable(
            spark,
            folder,
            "inventory_panel",
            schema,
            schemas.PANEL_KEY,
            "week_start_date",
        )
        self.log = BatchLog(spark, folder, "inventory_changes", VERSIONED_PANEL)

    def create(self, panel: DataFrame) -> None:
        """Create or replace the panel. A failure preserves the previous panel and its changes."""
        self.fold()
        versioned = align_to_schema(
            panel.withColumn("is_delete", F.lit(False)), VERSIONED_PANEL
        )
        self.table.create(self._with_changed_day(versioned))

    def merge(self, updates: DataFrame) -> None:
        """Upsert and delete snapshots. The result is independent of merge order."""
        self.table.recover()
        latest_updates = materialize(
            get_latest_updates(updates.select(VERSIONED_PANEL.names))
        )
        self.log.append(self._not_outdated(latest_updates), self._batches())
        log_size, table_size = (
            markers.get_folder_size(self.spark, t.path) for t in (self.log, self.table)
        )
        if log_size >= self.fold_share * table_size:
            self.fold()

    def fold(self) -> None:
        """Compact the change log into the week partitions without changing query results."""
        if self._batches():
            self.table.upsert(self._with_changed_day(self._logged()), UPDATE_VERSION)
            markers.archive_version(self.spark, self.log.folder, self.log.name)

    def read(self) -> DataFrame:
        """Return the current snapshots, each with the ``update_id`` of its last change, if any."""
        return (
            self.versions().filter(~F.col("is_delete")).drop("changed_at", "is_delete")
        )

    def versions(self) -> DataFrame:
        """Return the latest version of each SKU-week, including tombstones.

        Only weeks present in both the base table and the log are joined, so new weeks need no join.
        """
        stored = self.table.read().drop("changed_day")
        week = F.col("week_start_date")
        if not self._batches():
            return stored
        changes = self.log.read()
        stored_weeks = self.table.partitions()
        changed_weeks = changes.agg(F.collect_set(week)).first()[0]
        is_restated = week.isin(
            [
                week_start
                for week_start in changed_weeks
                if week_start.isoformat() in stored_weeks
            ]
        )
        unchanged = excluding(
            stored.filter(is_restated),
            changes.filter(is_restated).select(*schemas.PANEL_KEY),
        )
        return stored.filter(~is_restated).union(unchanged).union(self._logged())

    def change_times(self, since: datetime.datetime | None = None) -> DataFrame:
        """Return table and log change times at or after ``since``, including superseded rows."""
        since = since or datetime.datetime.min
        changes = self.log.read().filter(
            F.col("changed_at") >= timestamp_ntz_literal(since)
        )
        return (
            self._changed_since(since)
            .select("changed_at")
            .union(changes.select("changed_at"))
        )

    @staticmethod
    def _with_changed_day(df: DataFrame) -> DataFrame:
        changed_day = F.unix_date(F.to_date("changed_at"))
        return df.withColumn("changed_day", F.coalesce(changed_day, F.lit(_UNCHANGED)))

    def _changed_since(self, since: datetime.datetime | None) -> DataFrame:
        """Return base table rows changed at or after ``since``.

        Files without ``changed_day`` cannot be skipped and are scanned.
        """
        changed_day = F.col("changed_day")
        since_ts = timestamp_ntz_literal(since)
        pushdown_filter = changed_day.isNull() | (
            changed_day >= F.unix_date(F.to_date(since_ts))
        )
        return self.table.read().filter(
            pushdown_filter & (F.col("changed_at") >= since_ts)
        )

    def _batches(self) -> int:
        return len(markers.list_child_names(self.spark, self.log.path))

    def _logged(self) -> DataFrame:
        return get_latest_updates(self.log.read().drop("batch_id"))

    def _not_outdated(self, updates: DataFrame) -> DataFrame:
        """Drop updates superseded by a compacted change, so the log always overrides the table.

        Parquet statistics let the scan skip rows changed before the oldest update.
        """
        key_cols = list(schemas.PANEL_KEY)
        version = F.struct(*UPDATE_VERSION)
        affected_weeks, min_update_ts = updates.agg(
            F.collect_set("week_start_date"), F.min("changed_at")
        ).first()
        recent_changes = self._changed_since(min_update_ts).filter(
            F.col("week_start_date").isin(affected_weeks)
        )
        stored_versions = recent_changes.select(*key_cols, version.alias("folded"))
        joined = updates.join(
            split_join_candidates(stored_versions, updates, *key_cols)[0],
            key_cols,
            "left",
        )
        return joined.filter(~coalesce_false(F.col("folded") > version))


class StoredMoments:
    """Moments per SKU and quarter, used to derive SKU statistics without scanning snapshots."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, folder, "sku_moments", SKU_MOMENTS, MOMENTS_KEY, "quarter"
        )

    def create(self, panel: DataFrame) -> None:
        self.table.create(sku_moments(panel))

    def follow(self, panel: DataFrame, updates: DataFrame) -> None:
        """Idempotently apply ``updates`` to the moments. ``panel`` must already include them.

        Weeks after a SKU-quarter's last aggregated week are merged incrementally, reading only
        their own rows. Any other update triggers a full recompute of that SKU-quarter.
        """
        self.table.recover()
        week = F.col("week_start_date")
        key_cols = list(MOMENTS_KEY)
        first_updated_weeks = updates.groupBy("sku_id", quarter_start()).agg(
            F.min(week).alias("first_named")
        )
        affected_quarters = updates.agg(F.collect_set(quarter_start())).first()[0]
        stored = self.table.read().filter(F.col("quarter").isin(affected_quarters))
        needs_recompute = coalesce_false(F.col("first_named") <= F.col("last.week"))
        since = F.when(needs_recompute, F.col("quarter")).otherwise(
            F.col("first_named")
        )
        affected_keys = materialize(
            first_updated_weeks.join(stored, key_cols, "left").select(
                *key_cols, needs_recompute.alias("is_redone"), since.alias("since")
            )
        )
        # Collect the date ranges (at most four per year) as literals to enable partition pruning.
        date_ranges = (
            affected_keys.groupBy(F.add_months("quarter", 3))
            .agg(F.min("since"))
            .collect()
        )
        partition_filter = reduce(
            or_,
            ((week >= start) & (week < end) for end, start in date_ranges),
            F.lit(False),
        )
        # Join and merge only the snapshots and moments that may belong to an affected SKU-quarter.
        candidate_snapshots, _ = split_join_candidates(
            panel.filter(partition_filter).select("*", quarter_start()),
            affected_keys,
            *key_cols,
        )
        candidate_moments, unaffected_moments = split_join_candidates(
            stored, affected_keys, *key_cols
        )
        affected_snapshots = candidate_snapshots.join(affected_keys, key_cols)
        retained_moments = candidate_moments.join(
            affected_keys.filter("is_redone"), key_cols, "left_anti"
        )
        # Add a placeholder row per affected key so quarters with no snapshots left are overwritten.
        partial_moments = retained_moments.union(
            sku_moments(affected_snapshots.filter(week >= F.col("since")))
        )
        merged = merge_moments(
            partial_moments.union(align_to_schema(affected_keys, SKU_MOMENTS)), key_cols
        )
        self.table.rewrite(
            unaffected_moments.unionByName(merged).hint("rebalance", "quarter")
        )

    def aggregates(self, skus: DataFrame | None = None) -> DataFrame:
        """Return aggregates for all SKUs that have snapshots, optionally filtered to ``skus``."""
        moments = self.table.read()
        return aggregates_from_moments(
            moments if skus is None else moments.join(skus, "sku_id", "semi")
        )


class StoredSkuSummary:
    """The final SKU summary, stored with each SKU's latest week and stock level.

    These two columns allow current stock and all rankings to be recomputed from the summary alone.
    Statistics for updated SKUs come from ``StoredMoments``, so a refresh avoids a full history
    scan.
    """

    _COMPARED = ("current_stock", "reorder_point", "abc_class", "stock_status")

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        schema = schemas.build_schema(
            schemas.SKU_SUMMARY_FINAL, schemas.SKU_OWN_FIGURES
        )
        self.table = KeyedTable(
            spark, folder, "sku_summary_current", schema, ["sku_id"]
        )
        self.moments = StoredMoments(spark, folder)
        self.policy = policy

    def create(self, panel: DataFrame) -> None:
        self.moments.create(panel)
        self.table.create(classify_skus(self.moments.aggregates(), self.policy))

    def refresh(self, panel: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply ``updates`` to the summary and return each SKU's old and new values.

        ``panel`` must already include the updates. SKUs with no remaining snapshots are removed.
        """
        self.table.recover()
        if self.moments.table.exists():
            self.moments.follow(panel, updates)
        else:
            self.moments.create(panel)
        old_values = materialize(self._compared("old"))
        affected_skus = updates.select("sku_id").distinct()
        aggregate_cols = schemas.SKU_OWN_FIGURES.names
        unchanged = (
            self.table.read()
            .join(affected_skus, "sku_id", "left_anti")
            .select(aggregate_cols)
        )
        self.table.rewrite(
            classify_skus(
                unchanged.union(self.moments.aggregates(affected_skus)), self.policy
            )
        )
        comparison_cols = [
            f"{prefix}_{name}" for name in self._COMPARED for prefix in ("old", "new")
        ]
        return old_values.join(self._compared("new"), "sku_id", "full").select(
            "sku_id", *comparison_cols
        )

    def read(self) -> DataFrame:
        return self.table.read().select(schemas.SKU_SUMMARY_FINAL.names)

    def _compared(self, prefix: str) -> DataFrame:
        prefixed_cols = (
            F.col(name).alias(f"{prefix}_{name}") for name in self._COMPARED
        )
        return self.table.read().select("sku_id", *prefixed_cols)


class StoredWeeklyTrend:
    """Company-wide weekly totals, with a flag marking restated weeks."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = schemas.build_schema(schemas.WEEKLY_TREND, restated=schemas.BOOLEAN)
        self.table = KeyedTable(
            spark, folder, "weekly_trend_restated", schema, ["week_start_date"]
        )

    def create(self, panel: DataFrame) -> None:
        self.table.create(self._totals(panel, restated=False))

    def restate(self, panel: DataFrame, updates: DataFrame) -> None:
        """Recompute totals for the weeks affected by ``updates``.

        ``panel`` must already include the updates. Weeks with no remaining snapshots are removed.
        """
        self.table.recover()
        # Collect the weeks (bounded by the date range) as literals to enable partition pruning.
        affected_weeks = updates.agg(F.collect_set("week_start_date")).first()[0]
        is_affected = F.col("week_start_date").isin(affected_weeks)
        recomputed = self._totals(panel.filter(is_affected), restated=True)
        self.table.rewrite(
            self.table.read().filter(~is_affected).unionByName(recomputed)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _totals(panel: DataFrame, restated: bool) -> DataFrame:
        totals = weekly_trend(with_stock_measures(panel), unique_keys=True)
        return totals.withColumn("restated", F.lit(restated))


def run_incremental_refresh(
    initial_panel: DataFrame,
    updates: DataFrame,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge updates into the stored panel, then refresh the SKU summary and weekly totals.

    ``initial_panel`` is read only if the folder has no panel yet. Returns each SKU's old and new
    values. If interrupted, rerun with the same updates.
    """
    spark = updates.sparkSession
    panel = StoredPanel(spark, folder)
    summary = StoredSkuSummary(spark, folder, policy)
    trend = StoredWeeklyTrend(spark, folder)
    panel.table.recover()
    if not panel.table.exists():
        panel.create(initial_panel)
    for derived in (summary, trend):
        if not derived.table.exists():
            derived.create(panel.read())
    panel.merge(updates)
    merged = panel.read()
    trend.restate(merged, updates)
    return summary.refresh(merged, updates)
