"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD = 64
_BATCH_BYTES = 1 << 22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    The default batch is 10,000 rows, which for documents means tens of megabytes, with several
    copies in memory across the executor and its Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers that a list would need."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema_ddl)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), arrow_type))
    )


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An element that exceeds the limit gets its own slice.
    """
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        cutoff = limit + (cumulative_weights[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(cumulative_weights, cutoff, side="right"))
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes without splitting any text."""
    return chunk_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD, limit
    )


def buffer_batches(batches: Iterable, flush_bytes: int) -> Iterator[list]:
    """Buffer consecutive Arrow batches or arrays into lists, flushing at ``flush_bytes``."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= flush_bytes:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), dtype=bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal, non-null ``keys`` in a non-empty batch."""
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.append(0, np.flatnonzero(key_changed) + 1)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = int(find_group_starts(combined, keys)[-1])
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def add_text_columns(
    docs: DataFrame,
    text_col: str,
    func: Callable[[list[str]], list[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, replacing existing columns with the same names.

    ``func`` receives a chunk of texts, with nulls as empty strings, and returns one tuple per text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = pa.struct(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        chunk_results = (func(texts[chunk].to_pylist()) for chunk in chunk_texts(texts))
        return pa.array([row for rows in chunk_results for row in rows], arrow_type)

    # Mark the UDF as non-deterministic so that a downstream filter does not evaluate it again.
    temp_col = "_" * max(map(len, docs.columns)) + "described"
    result_df = docs.withColumn(
        temp_col, compute_columns.asNondeterministic()(docs[text_col])
    )
    return result_df.drop(*schema.names).select("*", f"{temp_col}.*").drop(temp_col)


def map_partition_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's row tuples, buffering a few megabytes at a time."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in transform(_iter_tuples(batches)):
            buffer.append(row)
            buffer_bytes += _ROW_OVERHEAD + sum(
                len(v) for v in row if isinstance(v, (str, bytes))
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(process_partition, schema)


def _iter_tuples(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )
