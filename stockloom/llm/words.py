"""Vectorized character normalization and word hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import xxhash

_TABLE_SIZE = 0x20000  # Covers the Unicode planes that contain cased or styled letters
_SPACE, _NEWLINE = 0x20, 0x0A
_LONG_WORD = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class CharNormalizer:
    """A lookup table that replaces or deletes each character. Spaces act as word delimiters."""

    def __init__(self, replace: Callable[[str], str]) -> None:
        code_points = (
            ord(replace(chr(code))[:1] or "\0") for code in range(_TABLE_SIZE)
        )
        self._table = np.fromiter(code_points, np.uint32, _TABLE_SIZE)

    def __call__(self, texts: Sequence[str]) -> list[str]:
        """Normalize each text, leaving a single space before, between and after its words."""
        if not texts:
            return []
        code_points = np.frombuffer(
            (" " + " \n ".join(texts) + " ").encode("utf-32-le"), np.uint32
        )
        normalized = self._table.take(code_points, mode="clip")
        np.copyto(normalized, code_points, where=code_points >= _TABLE_SIZE)
        normalized[np.cumsum([len(text) + 3 for text in texts])[:-1] - 1] = _NEWLINE
        if not normalized.all():
            normalized = normalized[normalized != 0]
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        return normalized[keep_mask].tobytes().decode("utf-32-le").split("\n")


def build_lowercase_normalizer(categories: str) -> CharNormalizer:
    """Build a normalizer that lowercases the given Unicode categories and maps others to spaces.

    Categories are given by initial: ``L`` for letters, ``M`` for marks, ``N`` for numbers.
    """
    return CharNormalizer(
        lambda c: c.lower() if unicodedata.category(c)[0] in categories else " "
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that diffuses each input bit across all 64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return 64-bit word hashes and per-text offsets.

    The word hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    data = b" " + b" ".join(texts) + b" " * 8
    raw = np.frombuffer(data, np.uint8)
    is_whitespace = (raw == _SPACE) | (raw - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD, 8):
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending_idx] - offset, 8)]
        hashes[pending_idx] = mix64(
            hashes[pending_idx] ^ (uint64_view[starts[pending_idx] + offset] & mask)
        )
        pending_idx = pending_idx[lengths[pending_idx] > offset + 8]
    for i in pending_idx:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
    )
