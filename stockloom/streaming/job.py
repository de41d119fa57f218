"""Base class for streaming jobs with checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockloom.sources.layouts import create_empty_df
from stockloom.sources.markers import child_path


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder on shared storage.

    A job restarted on the same folder resumes from the checkpoint. Spark replays interrupted
    batches, so ``apply_batch`` must be idempotent.
    """

    name: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def _state_settings(self, keeps_running: bool) -> dict[str, str]:
        """Return Spark config overrides for the job's streaming state, if any."""
        return {}

    def _start(
        self, stream_df: DataFrame, output_mode: str, every: str | None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _temporary_conf(
            self.spark, self._state_settings(keeps_running=bool(every))
        ):
            return (
                stream_df.writeStream.outputMode(output_mode)
                .option(
                    "checkpointLocation",
                    child_path(self.folder, f"{self.name}_progress"),
                )
                .trigger(**trigger)
                .foreachBatch(self._on_batch)
                .start()
            )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query disables adaptive execution in its cloned session. The union rebinds
        # the batch to the job's own session, where skewed joins and writes are still split.
        self.apply_batch(
            create_empty_df(self.spark, batch_df.schema).union(batch_df), batch_id
        )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
