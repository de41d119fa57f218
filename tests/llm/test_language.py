"""Test language identification on held-out texts in synthetic languages."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockloom.llm import language
from stockloom.llm.language import (
    MIN_MARGIN,
    calibrate_margin,
    fit_dictionaries,
    identify_language,
)
from stockloom.llm.tables import is_held_out, read_corpus_table
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_text,
    with_extra_columns,
)

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    doc_counts = {"north": 30, "south": 200, "east": 10}
    rows = [
        (n, generate_text(n, 150, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (None, None, "silent"),
        (1, "123", "silent"),
        (2, generate_text(0, 50), None),
    ]
    return fit_dictionaries(
        make_df(spark, LABELLED_DOCUMENT_SCHEMA, rows), sample_docs=40
    )


def test_fit_orders_languages_by_frequency_and_skips_those_without_words(dictionaries):
    assert list(dictionaries) == ["south", "north", "east"]


def test_identifies_unseen_texts_of_any_length_and_case(spark, dictionaries):
    rows = [
        (n, generate_text(-n, n, lang), lang)
        for lang in SYLLABLES
        for n in (4, 9, 30, 400, 30_000)
    ]
    rows += [(None, text.upper().replace(" ", "!! "), lang) for _, text, lang in rows]
    predictions_df = identify_language(
        make_df(spark, LABELLED_DOCUMENT_SCHEMA, rows), dictionaries
    )
    assert predictions_df.filter(
        "lang = lang_pred AND NOT rejected AND score < 1"
    ).count() == len(rows)


def test_scores_full_text_and_rejects_evenly_mixed_languages(spark, dictionaries):
    mostly_north = (
        f"{generate_text(-1, 2000, 'south')} {generate_text(-2, 9000, 'north')}"
    )
    evenly_mixed = (
        f"{generate_text(-1, 2000, 'south')} {generate_text(-2, 1900, 'north')}"
    )
    predictions_df = identify_language(
        make_documents(spark, [mostly_north, evenly_mixed]),
        dictionaries,
        min_margin=0.1,
    )
    (_, north_pred, north_rejected), (_, _, mixed_rejected) = collect_sorted(
        predictions_df, "doc_id", "lang_pred", "rejected"
    )
    assert (north_pred, north_rejected, mixed_rejected) == ("north", False, True)


def test_handles_edge_case_texts_ties_and_column_name_collisions(spark, dictionaries):
    docs_df = with_extra_columns(
        make_documents(spark, [None, "", "12 + 3 \u0301", "漢", "漢"]),
        "score",
        "folded",
    )
    predictions_df = identify_language(docs_df, dictionaries)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "folded",
        "lang_pred",
        "score",
        "rejected",
    ]
    expected = [("und", 0, True)] * 3 + [("south", 0, True)] * 2
    assert [row[3:] for row in collect_sorted(predictions_df)] == expected
    assert identify_language(docs_df.limit(0), dictionaries).isEmpty()


def test_handles_zero_or_one_dictionary(spark, dictionaries):
    docs_df = make_documents(spark, [generate_text(-1, 50)])
    no_dictionaries = fit_dictionaries(make_df(spark, LABELLED_DOCUMENT_SCHEMA, []))
    assert collect_sorted(
        identify_language(docs_df, no_dictionaries), "lang_pred", "rejected"
    ) == [("und", True)]
    single_dictionary = {"south": dictionaries["south"]}
    assert collect_sorted(
        identify_language(docs_df, single_dictionary), "lang_pred", "rejected"
    ) == [("south", False)]


def test_predictions_match_direct_compression(spark, dictionaries):
    texts = [
        f"{generate_text(n, n, 'north')} {generate_text(n, 60 - n, 'south')}".strip()
        for n in range(61)
    ]
    compressors = list(language._iter_compressors(dictionaries))
    expected = []
    for doc_id, text in enumerate(texts):
        sizes = [
            len(compressor.compress(f" {text} ".encode() + bytes(32)))
            for compressor in compressors
        ]
        smallest, second_smallest = sorted(sizes)[:2]
        expected.append(
            (
                doc_id,
                list(dictionaries)[sizes.index(smallest)],
                1 - smallest / second_smallest,
            )
        )
    predictions_df = identify_language(make_documents(spark, texts), dictionaries)
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "score") == expected


def test_learns_language_without_spaces(spark):
    def generate_unspaced_text(seed):
        return "".join(
            random.Random(seed).choices("กา ขอ คน งู จะ ดี ตา นา".split(), k=2000)
        )

    rows = [(n, generate_unspaced_text(n), "th") for n in range(5)] + [
        (9, generate_text(0, 500), "south")
    ]
    fitted_dictionaries = fit_dictionaries(
        make_df(spark, LABELLED_DOCUMENT_SCHEMA, rows)
    )
    predictions_df = identify_language(
        make_documents(spark, [generate_unspaced_text(99)]), fitted_dictionaries
    )
    assert collect_sorted(predictions_df, "lang_pred", "rejected") == [("th", False)]


def test_calibrated_margin_rejects_unknown_language(spark, data_root):
    docs_df = read_corpus_table(spark, f"{data_root}/sf0.1", "documents")
    train_df = docs_df.filter(~is_held_out())
    held_out_df = docs_df.filter(is_held_out())
    fitted_dictionaries = fit_dictionaries(train_df)
    margin = calibrate_margin(train_df, fitted_dictionaries)

    def count_rejected(df, excluded_lang=None):
        known_dictionaries = {
            lang: words
            for lang, words in fitted_dictionaries.items()
            if lang != excluded_lang
        }
        return (
            identify_language(df, known_dictionaries, margin).filter("rejected").count()
        )

    num_rejected_unknown = sum(
        count_rejected(held_out_df.filter(F.col("lang") == lang), lang)
        for lang in fitted_dictionaries
    )
    assert (
        num_rejected_unknown >= 0.9 * held_out_df.count()
        and count_rejected(held_out_df) <= 0.01 * held_out_df.count()
    )
    assert calibrate_margin(train_df.limit(0), fitted_dictionaries) == MIN_MARGIN


def test_dictionary_includes_words_from_every_document(spark):
    words = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=4)]
    docs_df = make_df(
        spark,
        LABELLED_DOCUMENT_SCHEMA,
        [(n, word, "north") for n, word in enumerate(words)],
    )
    assert sorted(fit_dictionaries(docs_df)["north"].decode().split()) == words


def test_dictionary_contains_only_most_frequent_words(spark):
    words = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)]
    docs_df = make_df(
        spark,
        LABELLED_DOCUMENT_SCHEMA,
        [(n, " ".join(words[n:]), "north") for n in range(len(words))],
    )
    assert (
        fit_dictionaries(docs_df, dictionary_bytes=80)["north"].decode().split()
        == words[-10:]
    )


@pytest.mark.parametrize(
    ("reject", "keep", "mixed"),
    [(0.92, 0.01, True), (1.0, 0.0, False), (1.0, 0.99, False)],
)
def test_margin_is_exact_quantile_over_all_texts(
    spark, dictionaries, reject, keep, mixed
):
    def make_text(n):
        if mixed:
            return f"{generate_text(-n, 20 + n % 50, 'south')} {generate_text(n, 1 + n % 7, 'north')}"
        return generate_text(-n, 5 + n % 90, "south")

    texts = [make_text(n) for n in range(4000)]
    compressors = list(language._iter_compressors(dictionaries))
    known_margins = []
    unknown_margins = []
    for text in texts:
        sizes = [
            len(compressor.compress(f" {text} ".encode() + bytes(32)))
            for compressor in compressors
        ]
        for margins, candidate_sizes in (
            (known_margins, sizes),
            (unknown_margins, sizes[1:]),
        ):
            smallest, second_smallest = sorted(candidate_sizes)[:2]
            margins.append(1 - smallest / second_smallest)
    expected = min(
        np.quantile(unknown_margins, reject), np.quantile(known_margins, 1 - keep)
    )
    docs_df = make_df(
        spark,
        LABELLED_DOCUMENT_SCHEMA,
        [(n, text, "south") for n, text in enumerate([*texts, None])],
    )
    assert expected > MIN_MARGIN
    assert calibrate_margin(docs_df, dictionaries, reject, keep) == pytest.approx(
        expected, rel=1e-12
    )
