"""Benchmark decontamination: detect training documents that contain benchmark test items.

The items are indexed with BM25, and every document passage is run as a query. All items above a
score threshold are retrieved, then verified by the n-gram overlap of their question and answer with
the matching passages. Documents are scanned once, map-side, and are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from stockloom.llm.batches import (
    limit_arrow_batch_size,
    buffer_batches,
    concat_ranges,
    chunk_texts,
)
from stockloom.llm.benchmark_index import (
    ENTRY_WORDS,
    BenchmarkIndex,
    IndexPart,
    BenchmarkItem,
)
from stockloom.schemas import DOUBLE, build_schema

INDEX_BYTES = 1 << 22
_STRIDE = (
    ENTRY_WORDS  # passages are two strides long, so every entry fits within one passage
)
_NGRAM_SIZE = 3
_TEXT_BYTES_PER_PASS = 1 << 25
_SCORE_COLUMNS = ("bm25", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage must reach ``min_bm25``, as a fraction of the item's self-score. The match is
    confirmed if matching trigrams cover ``min_overlap`` of both the question and the answer, or
    ``min_alone`` of either one that has at least ``min_words`` words. An item with fewer than
    ``min_words`` words in total must appear as an exact phrase.
    """

    min_bm25: float = 0.5
    min_overlap: float = 0.5
    min_alone: float = 0.8
    min_words: int = 6


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and leaked ``item_id``, with ``bm25`` and both overlaps (0 to 1).

    ``items`` has an ``item_id`` of any type and either ``question`` and ``answer``, or a single
    ``text`` whose last quarter is treated as the answer. Case and punctuation are ignored. Short
    items are not filtered out, so a single common word matches wherever it occurs. The index is
    split into parts of about ``index_bytes`` of items, which does not affect the result.

    Null and empty texts in either input never match, and long texts are not truncated. Duplicate
    rows count once, and null ids are preserved. Other columns are ignored. If either input is
    empty, the result is empty.
    """
    matches = _build_matches_column(docs[text_col], items, rule, index_bytes).alias(
        "matches"
    )
    exploded = docs.select(docs[id_col].alias("id"), matches).select(
        "id", F.inline("matches")
    )
    max_scores = [F.max(name).alias(name) for name in _SCORE_COLUMNS]
    return exploded.groupBy(F.col("id").alias(id_col), "item_id").agg(*max_scores)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_col: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop documents that ``find_benchmark_matches`` would flag, preserving all columns.

    Each row is checked on its own text, so a clean row is kept even with a null or duplicate id.
    """
    matches = _build_matches_column(docs[text_col], items, rule, index_bytes).alias(
        "matches"
    )
    annotated = docs.select(F.struct("*").alias("row"), matches)
    return annotated.where(F.size("matches") == 0).select("row.*")


def _build_matches_column(
    text: Column, items: DataFrame, rule: ContaminationRule, index_bytes: int
) -> Column:
    """Build an array column of the confirmed matches for each text."""
    limit_arrow_batch_size(items.sparkSession)
    index = BenchmarkIndex(items, rule.min_words, index_bytes)
    match_schema = build_schema(
        item_id=items.schema["item_id"].dataType,
        **dict.fromkeys(_SCORE_COLUMNS, DOUBLE)
    )
    arrow_type = to_arrow_type(ArrayType(match_schema))
    # Buffer text to amortize the cost of swapping multiple index parts in and out of memory.
    buffer_bytes = _TEXT_BYTES_PER_PASS if index.part_count > 1 else 0

    @F.arrow_udf(ArrayType(match_schema))
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buffered in buffer_batches(batches, buffer_bytes):
            texts = pa.concat_arrays(buffered).fill_null("")
            tokenized_chunks = [
                index.words(texts[chunk].to_pylist()) for chunk in chunk_texts(texts)
            ]
            results = [[[] for _ in offsets[1:]] for _, offsets in tokenized_chunks]
            for part in index.parts():
                for chunk_results, (words, offsets) in zip(results, tokenized_chunks):
                    for text_idx, match in _iter_confirmed_matches(
                        part, words, offsets, rule
                    ):
                        chunk_results[text_idx].append(match)
            yield pa.array(
                [matches for chunk_results in results for matches in chunk_results],
                arrow_type,
            )

    # Mark the UDF non-deterministic so that a downstream filter does not evaluate it twice.
    return find_matches.asNondeterministic()(text)


def _iter_confirmed_matches(
    part: IndexPart, words: np.ndarray, offsets: np.ndarray, rule: ContaminationRule
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, match) for each confirmed match against an item in this index part."""
    for (text_idx, item_idx), hits in _retrieve_candidates(
        part, words, offsets, rule.min_bm25
    ).items():
        item, (scores, passages) = part.items[item_idx], zip(*hits)
        overlaps = [
            _compute_ngram_overlap(field, passages)
            for field in (item.question, item.answer)
        ]
        if _is_confirmed_match(item, overlaps, passages, rule):
            yield text_idx, (item.item_id, max(scores), *overlaps)


def _retrieve_candidates(
    part: IndexPart, words: np.ndarray, offsets: np.ndarray, threshold: float
) -> dict[tuple[int, int], list]:
    """Return the BM25 scores and words of matching passages, keyed by (text index, item index)."""
    passage_counts = np.maximum(1, (np.diff(offsets) - 1) // _STRIDE)
    text_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
    starts = offsets[text_idx] + _STRIDE * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    stops = np.minimum(starts + 2 * _STRIDE, offsets[text_idx + 1])

    terms = part.index.terms(words)
    term_positions = np.flatnonzero(terms >= 0)
    term_offsets = np.searchsorted(term_positions, starts)
    term_counts = np.searchsorted(term_positions, stops) - term_offsets
    passage_ids = np.repeat(np.arange(len(starts)), term_counts)
    retrieved = part.index.search(
        passage_ids,
        terms[term_positions][concat_ranges(term_offsets, term_counts)],
        threshold,
    )
    hits = defaultdict(list)
    for passage_id, entry_id, score in retrieved:
        hit = (score, words[starts[passage_id] : stops[passage_id]])
        hits[text_idx[passage_id], part.item_of_entry[entry_id]].append(hit)
    return hits


def _is_confirmed_match(
    item: BenchmarkItem,
    overlaps: Sequence[float | None],
    passages: Sequence[np.ndarray],
    rule: ContaminationRule,
) -> bool:
    item_words = np.concatenate([item.question, item.answer])
    if len(item_words) < rule.min_words:
        return _compute_ngram_overlap(item_words, passages, len(item_words)) == 1
    field_stats = [
        (len(field), overlap)
        for field, overlap in zip(item[1:], overlaps)
        if len(field)
    ]
    return all(overlap >= rule.min_overlap for _, overlap in field_stats) or any(
        length >= rule.min_words and overlap >= rule.min_alone
        for length, overlap in field_stats
    )


def _compute_ngram_overlap(
    reference: np.ndarray, passages: Sequence[np.ndarray], ngram_size: int = _NGRAM_SIZE
) -> float | None:
    """Return the fraction of ``reference`` covered by passage n-grams, or None if it is empty."""
    n = min(ngram_size, len(reference))

    def iter_ngrams(words: np.ndarray) -> zip:
        return zip(*(words[i:].tolist() for i in range(n)))

    passage_ngrams = {ngram for passage in passages for ngram in iter_ngrams(passage)}
    starts = [
        start
        for start, ngram in enumerate(iter_ngrams(reference))
        if ngram in passage_ngrams
    ]
    return (
        len({start + i for start in starts for i in range(n)}) / len(reference)
        if n
        else None
    )
