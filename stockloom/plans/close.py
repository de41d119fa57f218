"""Weekly close: ingest corrections and new files, then publish a new release atomically."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.dates import timestamp_ntz_literal
from stockloom.operators.changes import VERSIONED_PANEL
from stockloom.plans.ingest import load_lines
from stockloom.plans.maintenance import StoredPanel
from stockloom.plans.marts import Mart, MartFolder, log_export
from stockloom.plans.releases import ReleaseStore
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.schemas import PANEL
from stockloom.sources.layouts import align_to_schema
from stockloom.sources.markers import child_path
from stockloom.sources.store import TableStore


def close_week(
    panel: StoredPanel,
    updates: DataFrame,
    lines: DataFrame,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    on_export: Callable[[Mart], None] = log_export,
    gzip: bool = False,
) -> MartFolder:
    """Merge ``updates`` and then the valid ``lines`` into the stored panel, and publish it.

    An ingested line upserts its snapshot even if an update deleted it. Invalid lines go to the
    ``quarantined_lines`` table under ``intake`` and never fail the close. If the close fails, the
    previous release stays current; the job is idempotent and safe to rerun. ``gzip`` is passed to
    ``ReleaseStore``.
    """
    spark = updates.sparkSession
    ingested = load_lines(lines, TableStore(spark, child_path(out_dir, "intake")))

    # Timestamp ingested lines just after the latest known change so later corrections still apply.
    panel.table.recover()
    max_update_ts = updates.agg(F.max("changed_at")).first()[0]
    max_stored_ts = (
        panel.change_times(since=max_update_ts).agg(F.max("changed_at")).scalar()
    )
    latest_change_ts = F.coalesce(
        max_stored_ts, timestamp_ntz_literal(max_update_ts or datetime.datetime.min)
    )
    upserts = ingested.withColumns(
        {
            "expiry_date": F.col("expiry_date").cast("string"),
            "changed_at": latest_change_ts + datetime.timedelta(microseconds=1),
            "is_delete": F.lit(False),
        }
    )
    panel.merge(
        align_to_schema(updates, VERSIONED_PANEL).union(
            align_to_schema(upserts, VERSIONED_PANEL)
        )
    )

    releases = ReleaseStore(spark, out_dir, on_export=on_export, gzip=gzip)
    return releases.publish(panel.read().select(PANEL.names), policy)
