"""Test quality counts against a Python reference, and each rule on synthetic text that violates it."""

import random
import re

import pytest

from stockloom.llm.quality_rules import (
    COUNT_METRICS,
    QualityRule,
    evaluate_quality,
    count_rejections_by_rule,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.brute_force import quality_counts
from tests.llm.corpus import make_documents, generate_text, with_extra_columns

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LINES = [f"The {generate_text(n, 9)} of {generate_text(-n, 4)}" for n in range(1, 11)]
GOOD_TEXT = "\n".join(LINES)


def test_counts_match_python_reference(spark):
    rng, alphabet = random.Random(0), [*"ab#é🧪 \x1c\x85\t\r\x0b\x0c", *" \n" * 4]
    texts = [None, "", " \n\n", "a", "a a", "a a a", "a a a a"]
    texts += ["x\nx\n x\n \n \nx\r", "a b c A B C"]
    texts += ["".join(rng.choices(alphabet, k=n % 90)) for n in range(400)]
    texts += [" ".join(rng.choices("abcd", k=n)) for n in range(60)]
    texts += [
        generate_text(0, 200_000),
        "la " * 200_000,
        " " * 10**6,
        "-" * 10**6 + "x",
        "." * 10**6 + "x",
    ]
    actual = collect_sorted(
        evaluate_quality(make_documents(spark, texts)), "doc_id", *BASE_COUNT_COLUMNS
    )
    assert actual == [(n, *quality_counts(text)) for n, text in enumerate(texts)]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    """With this many n-grams, about twenty pairs collide on 32 bits of their hash."""
    text = " ".join(map(str, range(400_000)))
    assert collect_sorted(
        evaluate_quality(make_documents(spark, [text])), "n_repeat_words"
    ) == [(0,)]


def test_each_default_rule_rejects_violating_text(spark):
    cases = {
        "n_words": " ".join(GOOD_TEXT.split()[:49]),
        "mean_word_length": GOOD_TEXT + " " + "x" * 1500,
        "symbols_per_word": GOOD_TEXT.replace("a ", "a# "),
        "repeat_word_share": f"{GOOD_TEXT} {GOOD_TEXT}".replace("\n", " "),
        "stop_word_share": generate_text(0, 150),
        "letterless_word_share": GOOD_TEXT + " " + " ".join(map(str, range(60))),
        "capital_runs_per_word": GOOD_TEXT.upper(),
        "dup_line_share": "\nAmen\n".join(LINES),
        "bullet_line_share": "\n".join(f" • {line}" for line in LINES),
        "ellipsis_line_share": "... \n".join(LINES[:3]) + "…\n".join(LINES[3:]),
    }
    rows = [(n, text, "en") for n, text in enumerate([GOOD_TEXT, *cases.values()])]
    evaluated_df = evaluate_quality(make_df(spark, LABELLED_DOCUMENT_SCHEMA, rows))
    expected = [([], True), *(([metric], False) for metric in cases)]
    assert [
        row[1:]
        for row in collect_sorted(evaluated_df, "doc_id", "failed_rules", "kept")
    ] == expected
    assert collect_sorted(count_rejections_by_rule(evaluated_df, "lang")) == [
        ("en", m, 1, 1) for m in sorted(cases)
    ]


def test_custom_rules_have_inclusive_bounds_and_language_filters(spark):
    rules = [
        QualityRule("n_words", 2, 3),
        QualityRule("stop_word_share", low=0.5, langs=["south"]),
    ]
    texts = ["ma", "Ma ri", "ma ri lu", "ma ri lu", "ma ri lu", "ma ri lu na"]
    langs = ["south", "south", "south", "north", None, "south"]
    evaluated_df = evaluate_quality(
        make_df(spark, LABELLED_DOCUMENT_SCHEMA, zip(range(6), texts, langs)),
        rules,
        ["ma"],
    )
    failure_counts = [
        len(row.failed_rules) for row in evaluated_df.orderBy("doc_id").collect()
    ]
    assert failure_counts == [1, 0, 1, 0, 0, 2]
    assert collect_sorted(count_rejections_by_rule(evaluated_df)) == [
        ("n_words", 2, 1),
        ("stop_word_share", 2, 1),
    ]
    assert collect_sorted(
        evaluate_quality(make_documents(spark, [None]), [], []), "kept"
    ) == [(True,)]


@pytest.mark.parametrize("row", [("words", 1), ("n_words", 2, 1)])
def test_rule_with_unknown_metric_or_inverted_bounds_raises(row):
    with pytest.raises(ValueError):
        QualityRule(*row)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, None, None), (1, GOOD_TEXT, None), (1, GOOD_TEXT, None)]
    docs_df = with_extra_columns(
        make_df(spark, LABELLED_DOCUMENT_SCHEMA, rows),
        "kept",
        "N_WORDS",
        "words",
        "at",
        "a.b",
    )
    evaluated_df = evaluate_quality(docs_df)
    assert evaluated_df.columns[3:] == [
        "words",
        "at",
        "a.b",
        *COUNT_METRICS,
        "failed_rules",
        "kept",
    ]
    assert collect_sorted(evaluated_df, "doc_id", "failed_rules") == [
        (None, ["n_words"]),
        (1, []),
        (1, []),
    ]
    assert evaluate_quality(docs_df.limit(0)).isEmpty()


def test_filter_plan_computes_metrics_once_without_shuffles_or_udfs(
    spark, tmp_path, capsys
):
    make_documents(spark, [GOOD_TEXT]).write.parquet(str(tmp_path / "docs"))
    evaluate_quality(spark.read.parquet(str(tmp_path / "docs"))).filter(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Join|Python|Arrow", plan)
    assert plan.count("array_remove") == 1
