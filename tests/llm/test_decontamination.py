"""Test retrieval against exhaustive BM25 scoring, and contamination detection on synthetic text."""

import math
from collections import Counter

import numpy as np
import pytest

from stockloom.llm.bm25 import Bm25Index
from stockloom.llm.decontamination import find_benchmark_matches, drop_contaminated
from tests.helpers import assert_same_rows, make_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("threshold", [0.05, 0.4, 1.0])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.4, rng.integers(1, 30)).astype(np.uint64) for _ in range(61)]
    queries = [*entries[:5], *(rng.zipf(1.4, 80).astype(np.uint64) for _ in range(40))]
    doc_freqs = Counter(word for entry in entries for word in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])

    def compute_bm25(query, entry):
        return sum(
            math.log(
                1 + (len(entries) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
            for word, term_freq in Counter(entry).items()
            if word in query
        )

    normalized_scores = {
        (q, e): compute_bm25(query, entry) / compute_bm25(entry, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    index = Bm25Index(entries)
    term_ids = index.terms(np.concatenate(queries))
    query_ids = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
    actual = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    expected = {
        pair: score for pair, score in normalized_scores.items() if score >= threshold
    }
    assert expected and {(q, e): score for q, e, score in actual} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 3000])
def test_detects_contamination_at_any_offset_without_false_positives(
    spark, index_bytes
):
    items = [
        generate_text(f"item {n}", num_words)
        for n, num_words in enumerate([12, 40, 64, 500])
    ]
    contaminated = [
        f"{generate_text(n, n)} {items[n % 4]} {generate_text(-n, 70)}"
        for n in range(131)
    ]
    contaminated += [
        f"{generate_text(0, 60_000)} {items[3]}",
        items[0].upper().replace(" ", ",\n"),
    ]
    contaminated.append(replace_random_words(items[1], 0, 3))
    clean = [
        None,
        "",
        "yes",
        generate_text(1, 5000),
        " ".join(sorted(items[1].split())),
        items[2][:70],
    ]
    edge_case_items = [(0, items[0]), (5, None), (6, ""), (7, "yes or no")]
    items_df = make_df(spark, ITEM_SCHEMA, [*enumerate(items), *edge_case_items])
    matches_df = find_benchmark_matches(
        make_documents(spark, contaminated + clean), items_df, index_bytes=index_bytes
    )
    assert collect_sorted(matches_df, "doc_id", "item_id") == [
        (n, n % 4) for n in range(len(contaminated))
    ]


def test_short_items_require_full_match_and_support_string_ids(spark):
    items = [
        ("q/1", "Who wrote Hamlet?", "William Shakespeare"),
        ("q/2", None, "Xyzzy"),
    ]
    items = make_df(spark, "item_id string, question string, answer string", items)
    texts = [
        f"{generate_text(0, 62)} who wrote HAMLET: William Shakespeare. {generate_text(1, 200)}",
        "xyzzy!",
        "William Shakespeare, who wrote Hamlet",
        "Who wrote Hamlet? Not William Shakespeare",
    ]
    actual = collect_sorted(
        find_benchmark_matches(make_documents(spark, texts), items), "doc_id", "item_id"
    )
    assert actual == [(0, "q/1"), (1, "q/2")]


def test_edited_items_match_with_same_scores_regardless_of_index_sharding(spark):
    items = [generate_text(f"item {n}", 20 + n % 41) for n in range(300)]
    edited_items = [
        replace_random_words(item, n, len(item.split()) // 10)
        for n, item in enumerate(items)
    ]
    docs_df = make_documents(
        spark, [f"{generate_text(n, n)} {item}" for n, item in enumerate(edited_items)]
    )
    items_df = make_df(spark, ITEM_SCHEMA, enumerate(items))
    unsharded, sharded = (
        collect_sorted(find_benchmark_matches(docs_df, items_df, index_bytes=n))
        for n in (10**6, 9000)
    )
    assert_same_rows(sharded, unsharded)
    assert all(doc_id == item_id for doc_id, item_id, *_ in unsharded)
    assert len({bm25 for _, _, bm25, *_ in unsharded}) > 200
    assert len(unsharded) >= 0.95 * len(items)


def test_question_and_answer_overlaps_are_scored_separately(spark):
    question = generate_text("question", 20)
    answer = "forty two"
    items_df = make_df(
        spark, "item_id long, question string, answer string", [(1, question, answer)]
    )
    docs_df = make_documents(
        spark, [f"Q: {question}? A: Forty-two.", question, f"it is {answer}"]
    )
    overlaps_df = find_benchmark_matches(docs_df, items_df).select(
        "doc_id", "question_overlap", "answer_overlap"
    )
    assert collect_sorted(overlaps_df) == [(0, 1, 1), (1, 1, 0)]


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_text("item", 30)
    rows = [(1, item), (1, item), (None, item), (2, "clean"), (2, "clean"), (3, None)]
    extra_columns = ("matches", "item_id", "key", "row")
    docs_df = with_extra_columns(make_df(spark, DOCUMENT_SCHEMA, rows), *extra_columns)
    items = [(None, item)]
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, items))
    assert collect_sorted(clean_df) == [(*row, *extra_columns) for row in rows[3:]]
    assert drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, [])).count() == len(
        rows
    )
    assert drop_contaminated(
        docs_df.limit(0), make_df(spark, ITEM_SCHEMA, items)
    ).isEmpty()


@pytest.mark.parametrize("index_bytes", [1 << 20, 500])
def test_keeps_clean_row_with_same_id_as_contaminated_row(spark, index_bytes):
    items = [generate_text(f"item {n}", 30) for n in range(6)]
    clean_rows = [(1, "clean"), (None, "clean"), (1, None), (None, "")]
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        clean_rows + [(doc_id, item) for item in items for doc_id in (1, None)],
    )
    items_df = make_df(spark, ITEM_SCHEMA, enumerate(items))
    clean_df = drop_contaminated(
        with_extra_columns(docs_df, "id"), items_df, index_bytes=index_bytes
    )
    assert Counter(collect_sorted(clean_df)) == Counter(
        (*row, "id") for row in clean_rows
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 200])
def test_drop_contaminated_scans_documents_once(spark, index_bytes):
    item = generate_text("item", 30)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = make_documents(spark, [item, "clean", None]).mapInArrow(
        count_rows, DOCUMENT_SCHEMA
    )
    items_df = make_df(
        spark, ITEM_SCHEMA, enumerate([item, *(generate_text(n, 30) for n in range(9))])
    )
    clean_df = drop_contaminated(docs_df, items_df, index_bytes=index_bytes)
    assert (
        collect_sorted(clean_df) == [(1, "clean"), (2, None)] and rows_read.value == 3
    )
