"""Test suffix trees and periodic run detection against brute-force references."""

import os
import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm.periodic_runs import find_runs, summarize_runs
from stockloom.llm.suffix_trees import (
    TERMINATOR,
    LongestCommonExtensionIndex,
    RangeMinimumIndex,
    build_suffix_trees,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.brute_force import (
    collapse_runs,
    find_periodic_runs,
    run_report_row,
    split_words,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    generate_text,
    with_extra_columns,
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=3))
def test_longest_common_extensions_and_suffix_order_match_brute_force(sequences):
    terminated = [[*sequence, TERMINATOR] for sequence in sequences]
    suffixes = [
        (n, sequence[start:])
        for n, sequence in enumerate(terminated)
        for start in range(len(sequence))
    ]
    lce_index = LongestCommonExtensionIndex(np.concatenate(terminated))
    assert [suffixes[i] for i in np.argsort(lce_index.places)] == sorted(suffixes)

    pairs = np.array(list(combinations(range(len(suffixes)), 2)), int).reshape(-1, 2)
    expected = [
        len(os.path.commonprefix([left, right])) * (left_id == right_id)
        for (left_id, left), (right_id, right) in combinations(suffixes, 2)
    ]
    assert (
        lce_index(*pairs.T).tolist() == lce_index(*pairs.T[::-1]).tolist() == expected
    )


def test_range_minimum_queries_match_slice_minima():
    values = np.random.default_rng(0).integers(1000, size=200).astype(np.int32)
    starts, stops = np.array(list(combinations(range(201), 2))).T
    expected = [values[start:stop].min() for start, stop in zip(starts, stops)]
    assert RangeMinimumIndex(values)(starts, stops).tolist() == expected


def fibonacci_word(length):
    """Return a prefix of the Fibonacci word, a worst-case input for nested repetitions."""
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


@pytest.mark.parametrize(
    "text", ["a" * 20_000, fibonacci_word(20_000)], ids=["one", "nested"]
)
def test_suffix_tree_construction_is_linear_on_highly_repetitive_text(text):
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    symbols = ReadCountingList([*text.encode(), TERMINATOR])
    assert len(build_suffix_trees(symbols).depth) <= len(
        text
    ) and symbols.reads < 8 * len(text)


@pytest.mark.parametrize(("min_length", "min_repeats"), [(2, 2), (1, 3), (6, 4)])
def test_runs_match_brute_force(spark, min_length, min_repeats):
    rng = random.Random(0)

    def generate_nested_repeats(depth):
        if not depth:
            return rng.choice("abc")
        return "".join(
            generate_nested_repeats(depth - 1) * rng.randint(1, 5)
            for _ in range(rng.randint(1, 3))
        )

    sequences = [
        *product("ab", repeat=10),
        fibonacci_word(900),
        *(generate_nested_repeats(3) for _ in range(300)),
    ]
    texts = [" ".join(sequence) for sequence in sequences]
    actual = collect_sorted(
        find_runs(make_documents(spark, texts), min_length, min_repeats)
    )
    assert len(actual) == len(texts)
    for (_, _, runs, collapsed), words in zip(actual, map(list, sequences)):
        expected = find_periodic_runs(words, min_length, min_repeats)
        assert (runs, collapsed) == (expected, collapse_runs(words, expected))


def test_finds_runs_in_very_long_text_without_truncation(spark):
    prefix = " ".join(f"w{n}" for n in range(100_000))
    repeat_unit = " ".join(map(str, range(30_000)))
    texts = [f"{prefix} {f'{repeat_unit} ' * 4}0 end", "la " * 200_000]
    assert collect_sorted(find_runs(make_documents(spark, texts)).drop("text")) == [
        (0, [(100_000, 120_001, 30_000)], f"{prefix} {repeat_unit} end"),
        (1, [(0, 200_000, 1)], "la"),
    ]


def test_summary_handles_edge_case_rows_ties_and_column_name_collisions(
    spark, as_on_a_cluster
):
    tied_text = "a b " * 6 + "c " * 6
    # Both runs repeat 4.000 times to three decimals, but the second has a slightly higher ratio.
    nearly_tied_text = " ".join(
        f"{f'x{n} {generate_text(n, n)} ' * 4}x{n}" for n in (1200, 1100)
    )
    texts = [
        None,
        "",
        " \t\n",
        "a " * 5,
        "é\té\né\x0bé\x0cé\ré É",
        "a " * 9,
        tied_text,
        nearly_tied_text,
    ]
    rows = [(None, tied_text), *enumerate(texts), (7, nearly_tied_text)]
    docs_df = with_extra_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "runs", "collapsed", "worst", "start"
    )
    expected = [run_report_row(doc_id, split_words(text)) for doc_id, text in rows]
    assert collect_sorted(summarize_runs(find_runs(docs_df))) == expected
    assert (expected[0][2:6], expected[-1][4:6]) == ((0, 12, 2, 6000), (1101, 4000))
    assert summarize_runs(find_runs(docs_df.limit(0))).isEmpty()
    with pytest.raises(ValueError):
        find_runs(docs_df, min_repeats=1)
