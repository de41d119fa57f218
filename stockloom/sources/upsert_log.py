"""Merge-on-read tables that a stream updates by appending only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom.operators.lookups import filter_by_keys
from stockloom.operators.repeats import get_latest_per_key
from stockloom.schemas import LONG, build_schema
from stockloom.sources import markers
from stockloom.sources.batch_log import BatchLog

COMPACTION_THRESHOLD = 16

# The initial rows have their own generation. Like the compacted rows that start each later
# generation, they use a sentinel batch ID that sorts before all real batches.
_START, _COMPACTED = -2, -1


class UpsertLog:
    """A change log that is deduplicated on read to the latest row per key.

    The highest ``version`` wins, with ties broken by the latest batch. Once at least
    ``compact_after`` batches have written as many bytes as the last compaction produced, the changes
    are compacted into a new generation. This bounds compaction cost at twice the bytes logged.
    Initial rows are never rewritten. Superseded generations stay on disk but are not read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.spark = spark
        self.columns = schema.names
        self.key, self.version = list(key), list(version)
        self.compact_after = compact_after
        self._log = BatchLog(
            spark, folder, name, build_schema(schema, generation=LONG), "generation"
        )
        self.path = self._log.path
        self._complete = markers.internal_path(folder, f"{name}-generations")

    def is_started(self) -> bool:
        return _START in self._generations()

    def start_with(self, df: DataFrame) -> None:
        """Write the table's initial rows, which precede the first batch."""
        self._open_generation(_START, df, _START)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Log a batch's changed rows, overwriting any earlier attempt of the same batch."""
        generation = self._current()
        if batch_id >= generation + self.compact_after and self._has_doubled(
            generation
        ):
            prior_df = self._log.read([generation]).filter(F.col("batch_id") < batch_id)
            self._open_generation(
                generation := batch_id, self._newest(prior_df), _COMPACTED
            )
        self._write(changes_df, generation, batch_id)

    def read(self) -> DataFrame:
        return self._newest(self._logged())

    def look_up(self, keys_df: DataFrame, before_batch: int) -> DataFrame:
        """Return the latest row before ``before_batch`` for each key in single-column ``keys_df``."""
        prior_df = self._logged().filter(F.col("batch_id") < before_batch)
        return self._newest(filter_by_keys(prior_df, keys_df))

    def _generations(self) -> list[int]:
        return [
            int(name) for name in markers.list_child_names(self.spark, self._complete)
        ]

    def _current(self) -> int:
        return max([0, *self._generations()])

    def _logged(self) -> DataFrame:
        return self._log.read([_START, self._current()])

    def _newest(self, log_df: DataFrame) -> DataFrame:
        return get_latest_per_key(log_df, self.key, [*self.version, "batch_id"]).select(
            self.columns
        )

    def _has_doubled(self, generation: int) -> bool:
        folder = f"{self.path}/generation={generation}"
        compacted_bytes = markers.get_folder_size(
            self.spark, f"{folder}/batch_id={_COMPACTED}"
        )
        return markers.get_folder_size(self.spark, folder) >= 2 * compacted_bytes

    def _open_generation(self, generation: int, df: DataFrame, batch_id: int) -> None:
        self._write(df, generation, batch_id)
        markers.MarkerFile(self.spark, f"{self._complete}/{generation}").set()

    def _write(self, df: DataFrame, generation: int, batch_id: int) -> None:
        # Sort by key so that lookups can skip pages using Parquet statistics.
        rebalanced_df = df.select(self.columns).hint("rebalance", *self.key)
        staging_path = markers.new_staging_path(self._log.folder, self._log.name)
        rebalanced_df.sortWithinPartitions(self.key).write.parquet(staging_path)
        self._log.publish(staging_path, batch_id, generation)
