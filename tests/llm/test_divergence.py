"""Test the source audit against a pure-Python reference that uses dense distributions."""

import random

import pytest
from pyspark.sql import functions as F

from stockloom.llm import divergence
from stockloom.llm.divergence import (
    SCALE,
    audit_sources,
    compute_pairwise_divergences,
    build_term_profiles,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.brute_force import source_audit_rows
from tests.llm.corpus import generate_text, with_extra_columns

SOURCE_DOCUMENT_SCHEMA = "text string, lang string, source string"


@pytest.fixture(scope="module")
def corpus():
    """Generate documents for 40 sources in two languages, with about a third from one source."""
    rng = random.Random(0)
    sources = ["hot"] * 20 + [f"site{n}" for n in range(39)]
    langs = [("south", "east")[n % 2] for n in range(600)]
    return [
        (generate_text(n, n % 70, lang), lang, rng.choice(sources))
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def profiles(spark, corpus):
    return build_term_profiles(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, corpus).repartition(5), min_docs=5
    )


def test_audit_matches_python_reference(profiles, corpus):
    assert collect_sorted(audit_sources(profiles)) == source_audit_rows(
        corpus, min_docs=5
    )


@pytest.mark.parametrize(("group_side", "term_side"), [(2, 500), (7, 40), (100, 3)])
def test_divergences_are_independent_of_cell_size(
    profiles, as_on_a_cluster, group_side, term_side
):
    divergences_df = compute_pairwise_divergences(profiles, group_side, term_side)
    assert collect_sorted(divergences_df) == collect_sorted(
        compute_pairwise_divergences(profiles)
    )


def test_cell_is_limited_to_two_source_blocks_and_one_term_block(profiles):
    slices_df = divergence._replicate_slices(profiles, group_side=8, term_side=50)
    cells = (
        slices_df.groupBy(divergence._CELL)
        .agg(F.count("*"), F.max(F.size("shares")))
        .collect()
    )
    assert len(cells) > 150
    assert (
        max(cell[-2] for cell in cells) < 2 * 2 * 8
        and max(cell[-1] for cell in cells) < 2 * 50
    )


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark, as_on_a_cluster):
    rows = [
        *[("Tea TEA tea2tea_É é ￮ 🧪 it's a b", "en", "a")] * 2,
        ("cake, cake\x00cake\x7fPIE pie", "en", None),
        ("cake pie rare", "en", ""),
        *((None, "en", empty_source) for empty_source in ("🧪", "￮", "Z", "z")),
        ("one", "unshared", "a"),
        ("two", "unshared", "b"),
        ("", None, "a"),
        *[("same same", "", "b"), ("alone", "single", "a")] * 2,
        (generate_text(0, 300_000), "south", "long"),
        (generate_text(1, 500), "south", "short"),
    ]
    docs_df = with_extra_columns(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows),
        "term",
        "uses",
        "docs",
        "rank",
        "value",
    )
    actual = collect_sorted(
        audit_sources(build_term_profiles(docs_df, min_docs=2), top_terms=6)
    )
    assert actual == source_audit_rows(rows, min_docs=2, top_terms=6)
    assert ("unshared", "a", "pair", "b", 0, 1) in actual


def test_empty_input_returns_empty_audit(spark):
    assert audit_sources(
        build_term_profiles(make_df(spark, SOURCE_DOCUMENT_SCHEMA, []))
    ).isEmpty()


def test_shares_are_exact_for_very_large_term_counts(spark, monkeypatch):
    term_counts = {"the": 3 * 10**14 - 6, "of": 10**14 - 4}
    schema = divergence.count_terms(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, [])
    ).schema.toDDL()
    rows = [
        ("en", term, 99, count, [("web", count)]) for term, count in term_counts.items()
    ]
    monkeypatch.setattr(
        divergence, "count_terms", lambda _: make_df(spark, schema, rows)
    )
    shares_df = build_term_profiles(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, [("", "en", "web")])
    ).shares
    assert collect_sorted(shares_df, "term", "share") == [
        ("of", SCALE // 4 + 1),
        ("the", 3 * SCALE // 4),
    ]
