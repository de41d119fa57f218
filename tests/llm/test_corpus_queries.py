"""Test the built-in corpus queries on full tables against Python references or held-out labels."""

import base64
import hashlib
import html
import math
import re
import zlib
from itertools import groupby
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from stockloom.llm import queries
from stockloom.llm.chat import format_conversations, summarize_rendered_conversations
from stockloom.llm.tables import read_corpus_table
from stockloom.llm.tokens import get_tokenizer_path
from tests.helpers import collect_sorted, arrow_to_tuples
from tests.llm.brute_force import (
    count_sequences,
    near_duplicate_rows,
    piece_rows,
    quality_counts,
    source_audit_rows,
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(data_root, request):
    """Return the path to the standard dataset or its optional variant with nulls and duplicates."""
    if not Path(data_root, request.param).exists():
        pytest.skip(f"{data_root} has no folder {request.param}")
    return f"{data_root}/{request.param}"


def read(data_dir, table, *columns):
    return dict(
        arrow_to_tuples(
            pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
        )
    )


def sql_rows(data_dir, table, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(conn.sql(sql).fetchall())


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        doc_id: text or ""
        for doc_id, text in read(data_dir, "documents", "doc_id", "text").items()
    }


@pytest.fixture(scope="module")
def pages(data_dir):
    return {
        page_id: page or ""
        for page_id, page in read(data_dir, "pages", "page_id", "html").items()
    }


def held_out(rows):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [row for row in rows if row.held_out]


def test_shards_contain_every_document(spark, data_dir, texts):
    shards_df = queries.document_shards(spark, data_dir)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert collect_sorted(shards_df, "doc_id", "size", "text_crc32") == sorted(expected)
    assert collect_sorted(shards_df.filter("slot = 0"), "shard") == list(zip(range(40)))


def test_page_articles_match_article_element_text(spark, data_dir, pages):
    def extract_article(page):
        inner_html = page and re.search("<article>(.*)</article>", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = sorted(
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages.items()
    )
    assert (
        collect_sorted(queries.page_articles(spark, data_dir).drop("url")) == expected
    )


def test_packing_is_within_one_sequence_of_lower_bound(spark, data_dir, texts):
    packed_rows = queries.packed_documents(spark, data_dir).collect()
    pieces = piece_rows(texts.items(), get_tokenizer_path(queries.TOKENIZER), 4096)
    expected = [
        (*key, len(ids), zlib.crc32(np.array(ids, "<u4"))) for *key, ids in pieces
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        count_sequences(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )


def test_toxicity_meets_recall_thresholds_on_held_out_labels(spark, data_dir, texts):
    labels = read(data_dir, "labels", "doc_id", "toxic")
    predictions = held_out(queries.document_toxicity(spark, data_dir).collect())
    predictions = [row for row in predictions if texts[row.doc_id]]
    for label, min_recall in {0: 0.98, 1: 0.8}.items():
        is_correct = [
            row.predicted == label
            for row in predictions
            if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_contamination_flags_match_benchmark_ngram_overlap(spark, data_dir, texts):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(10))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read(data_dir, "benchmark", "item_id", "text").values())
    )
    expected = sorted(
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in texts.items()
    )
    actual = collect_sorted(
        queries.contaminated_documents(spark, data_dir), "doc_id", "contaminated"
    )
    assert actual == expected and any(is_contaminated for _, is_contaminated in actual)


def test_language_accuracy_on_held_out_documents(spark, data_dir, texts):
    languages = read(data_dir, "documents", "doc_id", "lang")
    predictions = held_out(queries.document_languages(spark, data_dir).collect())
    assert all(row.lang_pred == "und" for row in predictions if not texts[row.doc_id])
    predictions = [
        row for row in predictions if texts[row.doc_id] and languages[row.doc_id]
    ]
    assert (
        np.mean([row.lang_pred == languages[row.doc_id] for row in predictions]) > 0.98
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01


def test_formatted_conversations_round_trip(spark, data_dir):
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    expected = []
    turn_rows = (
        turns_df.fillna("")
        .selectExpr("conv_id", "turn IS NULL", "turn", "role", "text")
        .collect()
    )
    for conv_id, turns in groupby(sorted(turn_rows), key=lambda turn: turn[0]):
        turns = [turn[-2:] for turn in turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        )
        expected.append(
            (conv_id, len(turns), full_hash, len(assistant_text), assistant_hash)
        )
    assert [
        row[:5]
        for row in collect_sorted(
            summarize_rendered_conversations(format_conversations(turns_df))
        )
    ] == expected


def test_nearest_embeddings_match_sql(spark, data_dir):
    expected = sql_rows(data_dir, "embeddings", queries.NEAREST_EMBEDDINGS_SQL)
    assert (
        expected
        and collect_sorted(queries.nearest_embeddings(spark, data_dir)) == expected
    )


def test_archived_pages_round_trip(spark, data_dir, pages):
    def compute_digest(page):
        return base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()

    expected = sorted(
        (page_id, len(page.encode()), compute_digest(page))
        for page_id, page in pages.items()
    )
    actual = collect_sorted(queries.archived_pages(spark, data_dir))
    assert [row[:3] for row in actual] == expected
    assert actual == sql_rows(data_dir, "pages", queries.ARCHIVED_PAGES_SQL)


def test_near_duplicates_match_brute_force_and_sql(spark, data_dir, texts):
    actual = collect_sorted(queries.near_duplicate_documents(spark, data_dir))
    assert actual == near_duplicate_rows(texts, 2)
    assert actual == sql_rows(
        data_dir, "documents", queries.NEAR_DUPLICATE_DOCUMENTS_SQL
    )


def test_quality_counts_match_python_reference_and_sql(spark, data_dir, texts):
    quality_rows = collect_sorted(queries.document_quality(spark, data_dir))
    assert [row[:6] for row in quality_rows] == [
        (doc_id, *quality_counts(texts[doc_id])) for doc_id in sorted(texts)
    ]
    expected = sql_rows(data_dir, "documents", queries.WORD_AND_REPEAT_COUNTS_SQL)
    assert [row[:7] for row in quality_rows] == expected
    assert not any(base_failed and kept for *_, base_failed, kept, _ in quality_rows)


def test_quality_rules_agree_with_labels(spark, data_dir):
    labels = read(data_dir, "labels", "doc_id", "quality")
    quality_rows = (
        queries.document_quality(spark, data_dir).filter("NOT base_failed").collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [r.kept == label for r in quality_rows if labels.get(r.doc_id) == label]
            )
            > 0.98
        )


def test_source_divergences_match_python_reference_and_sql(spark, data_dir):
    actual = collect_sorted(queries.source_divergences(spark, data_dir))
    docs_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["text", "lang", "source"]
    )
    assert actual and actual == source_audit_rows(arrow_to_tuples(docs_table))
    assert actual == sql_rows(data_dir, "documents", queries.SOURCE_DIVERGENCES_SQL)
