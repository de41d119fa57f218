"""Test the vectorised text helpers against plain Python equivalents."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm.batches import chunk_by_weight, rebatch_by_group
from stockloom.llm.words import hash_words, build_lowercase_normalizer

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
CASE_FOLD = build_lowercase_normalizer("LN")
byte_fragments = st.sampled_from(
    [b"a", b"\0", b" ", b"\n", b"\x1c", b"\xc3\xa9", b"12345678", b"b" * 30]
)


@deterministic_settings
@given(st.lists(st.lists(byte_fragments).map(b"".join)))
def test_hashes_match_only_for_equal_words(texts):
    hashes, offsets = hash_words(texts)
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(text.split()) for text in texts
    ]
    words = [word for text in texts for word in text.split()]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@deterministic_settings
@given(st.lists(st.text("aZÉß7 .\n\0\U00020000")))
def test_case_folding_preserves_words_of_each_text(texts):
    expected = [" ".join(["", *re.findall(r"\w+", text.lower()), ""]) for text in texts]
    assert CASE_FOLD(texts) == expected


def test_oversized_element_gets_its_own_chunk():
    assert list(chunk_by_weight([2, 3, 9, 1, 1], 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_batches_are_split_at_group_boundaries():
    batches = [
        pa.record_batch({"k": pa.array(k, pa.int64())})
        for k in ([1, 2], [], [2], [2, 3])
    ]
    assert [b["k"].to_pylist() for b in rebatch_by_group(batches, ["k"])] == [
        [1],
        [2, 2, 2],
        [3],
    ]
