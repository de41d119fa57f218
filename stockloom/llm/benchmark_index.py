"""Sharded BM25 index of a benchmark, built on executors and written to shared storage.

Shards are bounded in size. Document frequencies and average entry length are computed once over
all items, so sharding does not affect scores.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.llm.batches import add_text_columns
from stockloom.llm.bm25 import Bm25Index, CollectionStats
from stockloom.llm.task_files import TaskFiles
from stockloom.llm.words import CharNormalizer, hash_words, build_lowercase_normalizer
from stockloom.sources.markers import absolute_path, list_child_names
from stockloom.sources.scratch import new_run_folder, materialize_as_parquet

ENTRY_WORDS = 64

_WORD_HASHES_SCHEMA = (
    "question array<long>, answer array<long>, entries array<array<long>>"
)


class BenchmarkItem(NamedTuple):
    """A benchmark item with its question and answer as word hashes."""

    item_id: object
    question: np.ndarray
    answer: np.ndarray


class IndexPart(NamedTuple):
    """An index shard: its items, the BM25 index of their entries and an entry-to-item mapping."""

    items: list[BenchmarkItem]
    index: Bm25Index
    item_of_entry: list[int]


class BenchmarkIndex:
    """A lightweight handle to the stored index shards that can be passed to tasks."""

    def __init__(self, items: DataFrame, min_words: int, shard_bytes: int) -> None:
        """Index every item that has at least one word.

        Questions and answers with at least ``min_words`` words are also indexed separately.
        """
        spark = items.sparkSession
        path = new_run_folder(items.sparkSession, "benchmark-index")
        self._fold = build_lowercase_normalizer("LMN")
        _build_parts(
            _hash_items(items, self._fold, min_words), shard_bytes
        ).write.parquet(path)
        self._folder = absolute_path(spark, path)
        self._files = sorted(
            name for name in list_child_names(spark, path) if name.endswith(".parquet")
        )
        self.part_count = spark.read.schema("part binary").parquet(path).count()
        self._only_part: list[IndexPart] = []

    def words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes and per-text offsets, ignoring case and punctuation."""
        return _words(texts, self._fold)

    def parts(self) -> Iterator[IndexPart]:
        """Load shards lazily so only one is in memory at a time. A single-shard index is cached."""
        if self.part_count != 1:
            return self._read()
        self._only_part = self._only_part or list(self._read())
        return iter(self._only_part)

    def _read(self) -> Iterator[IndexPart]:
        folder = TaskFiles(self._folder)
        for name in self._files:
            for batch in pq.ParquetFile(folder.open(name)).iter_batches(
                1, use_threads=False
            ):
                yield cloudpickle.loads(batch["part"][0].as_buffer())


def _words(texts: Sequence[str], fold: CharNormalizer) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words([text.encode() for text in fold(texts)])
    return hashes.view(np.int64), offsets


def _hash_items(items: DataFrame, fold: CharNormalizer, min_words: int) -> DataFrame:
    """Deduplicate items and compute their size in ``bytes``, word hashes and index ``entries``."""
    has_answers = {"question", "answer"} <= set(items.columns)
    text_cols = ["question", "answer"] if has_answers else ["text"]
    cleaned_cols = (
        F.translate(F.coalesce(name, F.lit("")), "\n", " ") for name in text_cols
    )
    texts_df = items.select(
        "item_id", F.concat_ws("\n", *cleaned_cols).alias("text")
    ).distinct()

    def hash_texts(texts: list[str]) -> list[tuple]:
        hashes, offsets = _words(
            [field for text in texts for field in text.partition("\n")[::2]], fold
        )
        rows = []
        for start, answer_start, stop in zip(
            offsets[::2], offsets[1::2], offsets[2::2]
        ):
            field_spans = {
                (a, b)
                for a, b in [(start, answer_start), (answer_start, stop)]
                if b - a >= min_words
            }
            segments = [
                hashes[a:b] for a, b in sorted({(start, stop), *field_spans}) if a < b
            ]
            entries = [
                np.array_split(segment, -(-len(segment) // ENTRY_WORDS))
                for segment in segments
            ]
            answer_start = answer_start if has_answers else stop - (stop - start) // 4
            rows.append(
                (
                    hashes[start:answer_start],
                    hashes[answer_start:stop],
                    sum(entries, []),
                )
            )
        return rows

    hashed_df = add_text_columns(
        texts_df, "text", hash_texts, _WORD_HASHES_SCHEMA
    ).withColumn("bytes", F.octet_length("text"))
    return materialize_as_parquet(
        hashed_df.where(F.size("entries") > 0).drop("text"), "benchmark-items"
    )


def _build_parts(items: DataFrame, shard_bytes: int) -> DataFrame:
    """Hash-partition items into shards and return one row per pickled ``IndexPart``."""
    size_cols = ("bytes", F.size("entries"), F.size(F.flatten("entries")))
    total_bytes, entry_count, word_count = items.agg(*map(F.sum, size_cols)).first()
    shard_id = F.pmod(
        F.xxhash64("item_id", "entries"), (total_bytes or 0) // shard_bytes + 1
    )
    doc_freqs_df = (
        items.select(shard_id.alias("number"), F.explode("entries").alias("entry"))
        .select("number", F.explode(F.array_distinct("entry")).alias("word"))
        .groupBy("number", "word")
        .count()
        .select(
            "number",
            "word",
            F.sum("count").over(Window.partitionBy("word")).alias("holders"),
        )
    )

    def build_shard(shard_items: pa.Table, shard_freqs: pa.Table) -> pa.Table:
        field_hashes = (
            [hashes.values.to_numpy() for hashes in shard_items[name]]
            for name in ("question", "answer")
        )
        entries_by_item = shard_items["entries"].combine_chunks()
        entries = [entry.values.to_numpy() for entry in entries_by_item.flatten()]
        doc_freqs = pd.Series(
            shard_freqs["holders"].to_numpy(), shard_freqs["word"].to_numpy()
        )
        shard = IndexPart(
            list(map(BenchmarkItem, shard_items["item_id"].to_pylist(), *field_hashes)),
            Bm25Index(
                entries,
                CollectionStats(entry_count, word_count / entry_count, doc_freqs),
            ),
            entries_by_item.value_parent_indices().to_pylist(),
        )
        return pa.table({"part": [cloudpickle.dumps(shard)]})

    items_by_shard = (
        items.toDF(*items.columns).withColumn("number", shard_id).groupBy("number")
    )
    return items_by_shard.cogroup(doc_freqs_df.groupBy("number")).applyInArrow(
        build_shard, "part binary"
    )
