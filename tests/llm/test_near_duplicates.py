"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from stockloom.llm import near_duplicates
from stockloom.llm.components import connected_components
from stockloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from stockloom.llm.shingles import ParityBitmaps, SimilarityConfig
from tests.helpers import make_df, collect_sorted
from tests.llm.brute_force import (
    near_duplicate_rows,
    shingle_set,
    find_connected_components,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)
EDGE_CASE_TEXTS = [None, "", " \n", "one", "ONE ", "É", "é"]
EDGE_CASE_TEXTS += ["a b", "a\tB", "a\u00a0b", "a b a b", "b a b"]


@pytest.mark.parametrize("crowd", [0, 1000], ids=["all regrouped", "none regrouped"])
def test_clusters_match_brute_force(spark, as_on_a_cluster, monkeypatch, crowd):
    monkeypatch.setattr("stockloom.llm.near_duplicates._CROWD", crowd)
    monkeypatch.setattr("stockloom.llm.prefix_filter.SHINGLES_PER_PART", 2000)
    monkeypatch.setattr("stockloom.llm.near_duplicates._FIRST_TRIES", 1)
    base_text = generate_text(0, 100)
    numbers = [str(n) for n in range(12)]
    near_threshold = [
        replace_random_words(base_text, seed, 3 + seed % 5) for seed in range(60)
    ]
    edit_chain = [generate_text(1, 80)]
    for seed in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    shared_passage = [
        f"{generate_text(2, 60)} {generate_text(100 + n, 14)}" for n in range(40)
    ]
    at_threshold = [" ".join(numbers[:n]) for n in (4, 5, 6, 9, 11)]
    long_text = generate_text(3, 30_000)
    texts = [
        *near_threshold,
        *edit_chain,
        *shared_passage,
        *at_threshold,
        *EDGE_CASE_TEXTS,
        *[base_text] * 30,
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 500),
        long_text[: len(long_text) // 2],
    ]
    random.Random(0).shuffle(texts)

    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), BIGRAM_SIMILARITY, tile_side=8
    )
    assert collect_sorted(clusters_df) == near_duplicate_rows(dict(enumerate(texts)), 2)


def test_comparisons_scale_roughly_linearly_for_templated_pages(spark, monkeypatch):
    original_tiles = near_duplicates._tiles
    comparison_counts = []

    def count_comparisons(members_df, tile_side):
        comparison_counts[-1] += members_df.groupBy().sum("askers").first()[0] or 0
        return original_tiles(members_df, tile_side)

    monkeypatch.setattr(near_duplicates, "_tiles", count_comparisons)
    for num_pages in (1000, 2000):
        pages = [
            f"{generate_text('template', 140)} {generate_text(n, 60)}"
            for n in range(num_pages)
        ]
        edited_copies = [
            replace_random_words(page, n, 8)
            for n, page in enumerate(pages[: num_pages // 10])
        ]
        comparison_counts.append(0)
        clusters_df = cluster_near_duplicates(
            make_documents(spark, pages + edited_copies), BIGRAM_SIMILARITY
        )
        expected = [(n, n % num_pages) for n in range(num_pages + len(edited_copies))]
        assert collect_sorted(clusters_df, "doc_id", "component_id") == expected
    assert (
        comparison_counts[1] <= 2.5 * comparison_counts[0]
        and comparison_counts[1] < 100 * num_pages
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(0, 300)
    other_text = generate_text(1, 50)
    rows = [
        (7, text),
        (5, replace_random_words(text, 0, 1)),
        (5, replace_random_words(text, 0, 1)),
        (9, text),
        (None, text),
    ]
    rows += [(1, None), (2, None), (3, ""), (4, other_text), (4, None)]
    extra_columns = ("id", "kept", "row", "halves", "word")
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(make_df(spark, DOCUMENT_SCHEMA, rows), *extra_columns)
    )
    expected = [
        (None, text),
        (1, None),
        (2, None),
        (3, ""),
        (4, other_text),
        (5, replace_random_words(text, 0, 1)),
    ]
    assert collect_sorted(deduplicated_df) == [
        (*row, *extra_columns) for row in expected
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark, as_on_a_cluster):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((300, leaf) for leaf in range(200, 260)), (-4, -4)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges).repartition(4)
    )
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_sets_and_bitmaps_are_consistent_with_exact_shingle_sets(width):
    similarity = SimilarityConfig(shingle_words=width)
    base_text = generate_text(0, 520)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        base_text,
        replace_random_words(base_text, 1, 9),
        base_text[:3000],
    ]
    exact_sets = [shingle_set(text, width) for text in texts]
    hashed_sets = [set(hashes.tolist()) for hashes in similarity.hashed_sets(texts)]
    assert [similarity.shingles(text) for text in texts] == exact_sets

    pairs = list(combinations(range(len(texts)), 2))
    bitmaps = ParityBitmaps([bitmap for _, bitmap in similarity.parities(texts)])
    for (a, b), lower_bound in zip(pairs, bitmaps.distances(*np.array(pairs).T)):
        assert (
            lower_bound
            <= len(exact_sets[a] ^ exact_sets[b])
            == len(hashed_sets[a] ^ hashed_sets[b])
        )


def test_signature_collision_rate_matches_theoretical_rate():
    unigram_similarity = SimilarityConfig(shingle_words=1)
    word_ranges = (range(90), range(10, 100))
    texts = [
        " ".join(f"{pair_id}-{n}" for n in word_range)
        for pair_id in range(2000)
        for word_range in word_ranges
    ]
    keys = np.array(
        [half_keys for _, _, half_keys in unigram_similarity.signatures(texts)]
    )
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(28 * 0.8**4, rel=0.02)
    assert collision_counts.var() == pytest.approx(28 * 0.8**4 * (1 - 0.8**4), rel=0.15)
    assert (
        collision_counts.min() >= 2 and unigram_similarity.miss_probability(0.8) < 1e-5
    )
