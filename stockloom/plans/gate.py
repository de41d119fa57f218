"""Data quality checks that snapshots must pass before they replace the staged table.

This follows the write-audit-publish pattern. A candidate is written as the table's next version,
which is not yet visible to readers. Most metrics are observed during that write, with no extra
scan. The candidate is committed only if all checks pass; a rejected one is retained for debugging.
"""

import datetime
import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockloom.operators.quality import count_duplicate_snapshots, profile_weeks
from stockloom.operators.raw_lines import GOOD, validate_lines
from stockloom.operators.staging import stage_inventory
from stockloom.schemas import STAGED_PANEL, STRING
from stockloom.session import get_derived_session
from stockloom.sources.layouts import create_empty_df
from stockloom.sources.store import DEFAULT_LAYOUT, Layout, TableStore
from stockloom.sources.versions import Version

log = logging.getLogger(__name__)

STAGED_TABLE = "stg_inventory"


class SnapshotMetrics(NamedTuple):
    """Metrics observed while writing the snapshots."""

    row_count: int
    rows_without_sku: int
    rows_with_negative_stock: int
    rows_with_line_breaks: int
    latest_week: datetime.date | None


class CandidateTable(NamedTuple):
    """Staged snapshots that have been written but not committed."""

    version: Version
    rows: DataFrame
    figures: SnapshotMetrics


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a candidate, which is accepted if ``objections`` is empty."""

    candidate: CandidateTable
    repeated_snapshots: int
    objections: tuple[str, ...]

    @property
    def accepted(self) -> bool:
        return not self.objections

    def enforce(self) -> None:
        if not self.accepted:
            raise DeliveryRejectedError(self)

    def __str__(self) -> str:
        row_count = self.candidate.figures.row_count
        if self.accepted:
            return f"Accepted {row_count} rows: 0 repeated SKU-weeks"
        return f"Refused {row_count} rows: {'; '.join(self.objections)}"


class DeliveryRejectedError(ValueError):
    """Raised when validation fails and nothing is committed. ``verdict`` holds the reasons."""

    def __init__(self, result: ValidationResult) -> None:
        super().__init__(result)
        self.verdict = result


@dataclass(frozen=True)
class QualityGate:
    """Rejects candidates with null SKUs or duplicate SKU-weeks, or that exceed optional limits.

    Attributes:
        max_lost_share: maximum fractional drop in row count relative to the table being replaced.
            A low value catches truncated deliveries.
        max_negative_share: maximum fraction of rows with negative ending stock.
    """

    max_lost_share: float = 1.0
    max_negative_share: float = 1.0

    def judge(
        self, candidate: CandidateTable, previous_count: int = 0
    ) -> ValidationResult:
        row_count, null_sku_count, negative_stock_count, *_ = candidate.figures
        duplicate_count = count_duplicate_snapshots(candidate.rows)
        checks = {
            "repeated SKU-weeks": (duplicate_count, 0),
            "rows without a SKU": (null_sku_count, 0),
            "rows with negative stock": (
                negative_stock_count,
                self.max_negative_share * row_count,
            ),
            "rows fewer than before": (
                previous_count - row_count,
                self.max_lost_share * previous_count,
            ),
        }
        violations = (
            f"{count} {label}"
            for label, (count, threshold) in checks.items()
            if count > threshold
        )
        result = ValidationResult(candidate, duplicate_count, tuple(violations))
        log.log(logging.INFO if result.accepted else logging.WARNING, "%s", result)
        return result


DEFAULT_GATE = QualityGate()


def stage_candidate(
    panel: DataFrame, store: TableStore, layout: Layout = DEFAULT_LAYOUT
) -> CandidateTable:
    """Write the next version of the staged table in a single pass over ``panel``."""
    concatenated_text = F.concat_ws(
        "", *(field.name for field in STAGED_PANEL if field.dataType == STRING)
    )
    metric_exprs = SnapshotMetrics(
        row_count=F.count("*"),
        rows_without_sku=F.count_if(F.col("sku_id").isNull()),
        rows_with_negative_stock=F.count_if(F.col("ending_stock") < 0),
        rows_with_line_breaks=F.count_if(
            concatenated_text.contains("\n") | concatenated_text.contains("\r")
        ),
        latest_week=F.max(F.unix_date("week_start_date")),
    )
    # Use a derived session: an Observation makes its session unserializable, breaking MLlib models.
    staged = create_empty_df(get_derived_session(store.spark), STAGED_PANEL).union(
        stage_inventory(panel)
    )
    observation = Observation()
    aliased_exprs = (expr.alias(name) for name, expr in metric_exprs._asdict().items())
    version = store.prepare(
        STAGED_TABLE, staged.observe(observation, *aliased_exprs), layout
    )
    metrics = SnapshotMetrics(**observation.get)
    latest_week = STAGED_PANEL["week_start_date"].fromInternal(metrics.latest_week)
    return CandidateTable(
        version,
        store.read(STAGED_TABLE, version),
        metrics._replace(latest_week=latest_week),
    )


def validate_and_commit_panel(
    panel: DataFrame,
    store: TableStore,
    gate: QualityGate = DEFAULT_GATE,
    layout: Layout = DEFAULT_LAYOUT,
) -> ValidationResult:
    """Replace the staged table with ``panel`` only if it passes the quality gate."""
    previous_count = (
        store.read(STAGED_TABLE).count() if store.exists(STAGED_TABLE) else 0
    )
    result = gate.judge(stage_candidate(panel, store, layout), previous_count)
    if result.accepted:
        store.commit(STAGED_TABLE, result.candidate.version)
    return result


def validate_and_commit_lines(
    lines: DataFrame,
    store: TableStore,
    gate: QualityGate = DEFAULT_GATE,
    layout: Layout = DEFAULT_LAYOUT,
) -> ValidationResult:
    """Run ``validate_and_commit_panel`` on stored rows plus valid lines, without deduplicating."""
    panel = stage_inventory(validate_lines(lines).filter(F.col("verdict") == GOOD))
    if store.exists(STAGED_TABLE):
        panel = store.read(STAGED_TABLE).union(panel)
    return validate_and_commit_panel(panel, store, gate, layout)


def delivery_report(result: ValidationResult, store: TableStore) -> DataFrame:
    """Return the candidate's ``profile_weeks`` output with each week's current ``stored_rows``."""
    weekly_profile = profile_weeks(result.candidate.rows)
    stored = (
        store.read(STAGED_TABLE)
        if store.exists(STAGED_TABLE)
        else weekly_profile.limit(0)
    )
    stored_counts = stored.groupBy("week_start_date").agg(
        F.count("*").alias("stored_rows")
    )
    return weekly_profile.join(stored_counts, "week_start_date", "left").fillna(
        {"stored_rows": 0}
    )
