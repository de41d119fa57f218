"""Streaming ingestion of inventory snapshot files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockloom.operators.raw_lines import (
    accepted_rows,
    validate_lines,
    number_lines,
    rejected_lines,
)
from stockloom.operators.staging import with_stock_measures
from stockloom.schemas import (
    INPUT_TABLES,
    LONG,
    PANEL_KEY,
    STAGED_PANEL,
    STRING,
    build_schema,
)
from stockloom.sources.batch_log import BatchLog
from stockloom.sources.scratch import materialize
from stockloom.sources.upsert_log import UpsertLog
from stockloom.streaming.job import StreamJob

_STAGED_LINE_SCHEMA = build_schema(STAGED_PANEL, line_id=LONG, file_name=STRING)
_QUARANTINE_SCHEMA = build_schema(INPUT_TABLES["inventory_csv_lines"], reason=STRING)


class SnapshotIngestStream(StreamJob):
    """Upserts valid lines into a staged panel and quarantines each invalid line once.

    For each SKU and week, the row with the highest ``line_id`` is kept, regardless of batch order.
    """

    name = "staged_snapshots"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertLog(
            spark, folder, self.name, _STAGED_LINE_SCHEMA, PANEL_KEY, ["line_id"]
        )
        self.quarantine = BatchLog(
            spark, folder, "quarantined_lines", _QUARANTINE_SCHEMA
        )

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._start(lines_df, "append", every)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_lines(batch_df))
        self.quarantine.append(rejected_lines(validated_df), batch_id)
        self.table.upsert(with_stock_measures(accepted_rows(validated_df)), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class SnapshotFileStream(SnapshotIngestStream):
    """Ingests raw file lines from ``stream_file_lines``, assigning line IDs in each batch."""

    _IDS_PER_BATCH = 10**12

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply_batch(
            number_lines(batch_df, after=batch_id * self._IDS_PER_BATCH), batch_id
        )
