"""Publish the five mart tables and their exports atomically."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from stockloom.concurrency import map_concurrently
from stockloom.operators.health import stock_status_summary
from stockloom.operators.pareto import abc_summary
from stockloom.plans.gate import DEFAULT_GATE, QualityGate, stage_candidate
from stockloom.plans.marts import (
    FACTS,
    MARTS,
    SKUS,
    Mart,
    MartFolder,
    build_marts,
    log_export,
)
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.sources.csv_files import read_inventory_csv
from stockloom.sources.store import DEFAULT_LAYOUT, Layout
from stockloom.sources.versions import Version, VersionLog

log = logging.getLogger(__name__)


class ReleaseStore:
    """Versioned releases under ``<out_dir>/releases``, each a complete ``MartFolder``.

    Each release is built in its own directory and committed atomically by renaming its version
    record. Wherever a job fails, ``current`` returns a complete release, either old or new.

    The catalog cannot update five tables atomically, so entries are updated individually after the
    commit. Each always points to a complete table, and ``register`` resyncs them after a failure.
    Use ``current().sql`` for multi-table queries that must read from a single release.

    All releases are retained, and CSV makes up most of their size. ``gzip`` compresses new exports.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        database: str | None = None,
        gate: QualityGate = DEFAULT_GATE,
        on_export: Callable[[Mart], None] = log_export,
        gzip: bool = False,
    ) -> None:
        self.spark = spark
        self.out_dir = out_dir
        self.database = database
        self.gate = gate
        self.on_export = on_export
        self.gzip = gzip
        self._versions = VersionLog(spark, out_dir, "releases")

    def publish(
        self,
        panel: DataFrame,
        policy: Policy = DEFAULT_POLICY,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> MartFolder:
        """Build, validate and commit the next release. ``layout`` applies to its staged table.

        Raises ``DeliveryRejectedError`` if the snapshots fail the quality gate, and
        ``ConcurrentCommitError`` if another job published in the meantime. Neither affects readers.
        """
        version = self._versions.begin()
        draft = self._open(version)
        previous_row_count = (
            self._versions.get().notes["row_count"] if version.number > 1 else 0
        )
        candidate = stage_candidate(panel, draft.tables, layout)
        draft.tables.commit(FACTS.table, candidate.version)

        def validate() -> None:
            self.gate.judge(candidate, previous_row_count).enforce()
            for mart in MARTS:
                draft.tables.catalog_name(mart.table).require_replaceable()

        build_marts(
            draft, policy, candidate.figures.latest_week, validate, self.on_export
        )
        return self._commit(version._replace(notes=candidate.figures._asdict()))

    def restore(self, release_number: int) -> MartFolder:
        """Roll back to an earlier release by creating a new commit, without copying data."""
        target_version = self._versions.get(release_number)
        return self._commit(
            target_version._replace(number=self._versions.begin().number)
        )

    def current(self) -> MartFolder:
        """Return the latest release as a snapshot that later commits do not affect."""
        return self._open(self._versions.get())

    def current_number(self) -> int:
        return self._versions.get().number

    def earlier(self, release_number: int) -> MartFolder:
        """Return the given release exactly as it was published."""
        return self._open(self._versions.get(release_number))

    def expirable(self, retain_count: int) -> list[str]:
        """List directories safe to delete while retaining the latest ``retain_count`` releases."""
        return self._versions.expirable(retain_count)

    def history(self) -> list[Version]:
        """Return all releases, oldest first, with the metrics observed on their snapshots."""
        return [self._versions.get(number) for number in self._versions.numbers()]

    def register(self) -> None:
        """Point the catalog at the current release, e.g. in a new session or after a failure."""
        map_concurrently(
            self.spark, self.current().tables.register, [mart.table for mart in MARTS]
        )

    def _commit(self, version: Version) -> MartFolder:
        self._versions.commit(version)
        log.info("Release %d is in %s", version.number, version.path)
        self.register()
        return self._open(version)

    def _open(self, version: Version) -> MartFolder:
        multiline = bool(version.notes.get("rows_with_line_breaks"))
        return MartFolder(
            self.spark, version.path, self.database, False, multiline, self.gzip
        )


@dataclass(frozen=True)
class PublishResult:
    """A run's output folder and its ABC and stock status summaries (at most three rows each)."""

    folder: MartFolder
    abc_classes: list[Row]
    stock_statuses: list[Row]


def publish_marts(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    database: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
    gate: QualityGate = DEFAULT_GATE,
    multiline: bool = False,
    gzip: bool = False,
) -> PublishResult:
    """Build the marts from snapshot CSV files with headers, and publish them as a new release."""
    panel = read_inventory_csv(spark, input_path, multiline=multiline)
    folder = ReleaseStore(spark, out_dir, database, gate, gzip=gzip).publish(
        panel, policy, layout
    )
    skus = folder.tables.read(SKUS.table)
    classes, statuses = map_concurrently(
        spark,
        lambda summarize: summarize(skus).collect(),
        [abc_summary, stock_status_summary],
    )
    for row in classes:
        log.info("Class %s: %d SKUs, consumption value %s", *row)
    for row in statuses:
        log.info("%s: %d SKUs", *row)
    return PublishResult(folder, classes, statuses)
