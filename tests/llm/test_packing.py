"""Test tokenization, the bin-packing configuration LP, and packing pieces into sequences."""

import math
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockloom.llm.configurations import (
    solve_bounded_knapsack,
    plan_sequences,
    solve_covering,
)
from stockloom.llm.packing import assemble_sequences, pack_pieces
from stockloom.llm.tokens import (
    CachingEncoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)
from tests.helpers import make_df
from tests.llm.brute_force import count_sequences, piece_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_extra_columns

WORD_TOKENIZER = "word_bpe_49k.json"
EDGE_CASE_TEXTS = ["", " \n", "z" * 900]
EDGE_CASE_TEXTS += [
    "It's 12,5% <|endoftext|>x",
    "e\u0301 \u0301 ΟΔΟΣ İ\u00a0\x1c\0 漢字🙂",
]


def count_planned_sequences(plan):
    return sum(pattern.copies for pattern in plan)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    encoder = CachingEncoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"), cache_bytes=600
    )
    for seed in (0, 1, 0):
        texts = [*EDGE_CASE_TEXTS, generate_text(seed, 40)]
        token_ids, end_offsets = encoder(pa.array(["skipped", *texts])[1:])
        expected = piece_rows(enumerate(texts), get_tokenizer_path(name), 10_000)
        assert [
            (*doc_tokens, 1) for doc_tokens in np.split(token_ids, end_offsets[:-1])
        ] == [row[-1] for row in expected]


def test_normalization_and_separators_preserve_token_ids():
    path = get_tokenizer_path(WORD_TOKENIZER)
    encoder = CachingEncoder(Path(path).read_text("utf-8"))
    reference_tokenizer = Tokenizer.from_file(path)
    text_strategy = st.lists(
        st.sampled_from([*"aJ .,'s\n\x01é\u030c1", "<|ENDOFTEXT|>"])
    ).map("".join)

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(st.lists(text_strategy, min_size=1))
    def assert_matches_reference(batch):
        token_ids, end_offsets = encoder(pa.array(batch))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, end_offsets[:-1])
        ] == expected

    assert_matches_reference()


@settings(deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 200), st.integers(1, 9) | st.integers(1, 10**10)))
def test_plan_assigns_every_piece_once_within_capacity(histogram):
    assigned_counts = Counter()
    for lengths, copies in plan_sequences(histogram, 200):
        assert 0 < sum(lengths) <= 200 and copies > 0
        for length in lengths:
            assigned_counts[length] += copies
    assert assigned_counts == Counter(histogram)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert (
        count_planned_sequences(
            plan_sequences({510: 600, 270: 600, 260: 600, 230: 1200}, 1000)
        )
        == 900
    )


def test_padding_is_negligible_for_realistic_document_lengths():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 50_000).astype(int) % 4096 + 1
    assert (
        count_planned_sequences(plan_sequences(Counter(lengths.tolist()), 4096))
        < lengths.sum() / 4094
    )


def test_fractional_solution_covers_demand():
    sizes = np.array([3, 4, 5, 8])
    demand = np.array([70, 10, 31, 20])
    solution = solve_covering(sizes, demand, 12, rate=1.0)
    assert all(sizes @ counts <= 12 for counts in solution)
    covered = sum(copies * np.array(counts) for counts, copies in solution.items())
    assert covered == pytest.approx(demand)


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        sizes, values, limits = (
            rng.integers(1, 25, 4),
            rng.random(4),
            rng.integers(0, 6, 4),
        )
        feasible_counts = (
            c for c in product(*map(range, limits + 1)) if sizes @ c <= 20
        )
        solution = solve_bounded_knapsack(sizes, values, limits, 20)
        assert values @ solution == pytest.approx(
            max(values @ counts for counts in feasible_counts)
        )
        assert sizes @ solution <= 20 and (solution <= limits).all()


def test_tokens_round_trip_through_packed_sequences(spark, as_on_a_cluster):
    rows = list(
        enumerate(
            [None, *EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(0, 3000)]
        )
    )
    rows += [(100 + n, generate_text(n, n)) for n in range(30)] + [
        (None, "no id"),
        *[(99, "twice")] * 2,
    ]
    path = get_tokenizer_path(WORD_TOKENIZER)
    docs_df = with_extra_columns(make_df(spark, DOCUMENT_SCHEMA, rows), "length", "id")
    pieces_df = with_extra_columns(
        tokenize_into_pieces(docs_df, path, 64, 1, id_bytes=2),
        "offset",
        "rank",
        "group",
    )
    packed_df = pack_pieces(pieces_df, 64)

    packed_rows = packed_df.collect()
    tokens_by_sequence = {
        row[0]: np.frombuffer(row.ids, "<u2")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            *r[:3],
            tuple(tokens_by_sequence[r.sequence_id][r.offset : r.offset + r.length]),
        )
        for r in packed_rows
    ]
    assert Counter(actual) == Counter(piece_rows(rows, path, 64))
    assert (
        count_sequences(packed_rows, 64)
        <= math.ceil(sum(row.length for row in packed_rows) / 64) + 1
    )
    assert {(row["rank"], row["group"]) for row in packed_rows} == {("rank", "group")}
    assert pack_pieces(
        tokenize_into_pieces(docs_df.limit(0), path, 64, 1), 64
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_pieces(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]), 64
        )
