"""Word shingle sets, their MinHash signatures and their parity bitmaps."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from stockloom.llm.batches import sorted_distinct
from stockloom.llm.words import hash_words, mix64

_SHINGLES_PER_BATCH = 1024
_MIN_PARITY_BITS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Each of the ``collections`` holds ``hashes`` MinHash values, and every pair of collections keys
    one LSH table. The defaults give 378 tables of 8 values from 112 values instead of 3,024.
    """

    shingle_words: int = 5
    percent: int = 80
    collections: int = 28
    hashes: int = 4
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.hashes, self.collections - 1) < 1:
            raise ValueError(
                "Need a word per shingle, a hash per collection and two collections"
            )
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    def miss_probability(self, jaccard: float) -> float:
        """Return the LSH false negative rate at this similarity (8e-6 at 0.8 by default)."""
        p_match = jaccard**self.hashes
        n = self.collections
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def allows(self, total_size, diff_size):
        """Check the Jaccard threshold from two sets' summed sizes and symmetric difference size."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)

    def shingles(self, text: str | None) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles, or the whole word sequence if shorter than one shingle."""
        words = (text or "").encode().lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def hashed_sets(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the ``shingles`` of each text as sorted 64-bit hashes."""
        word_hashes, offsets = hash_words([text.encode().lower() for text in texts])
        ends = np.repeat(offsets[1:], np.diff(offsets))
        remaining_words = ends - np.arange(len(word_hashes))
        shingles = word_hashes
        for step in range(1, self.shingle_words):
            shingles = mix64(shingles) + np.roll(word_hashes, -step) * (
                remaining_words > step
            )
        shingles = mix64(shingles)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            shingle_stop = max(stop - self.shingle_words + 1, min(stop, start + 1))
            yield sorted_distinct(shingles[start:shingle_stop])

    def signatures(self, texts: Sequence[str]) -> list[tuple[int, bytes, np.ndarray]]:
        """Return each text's shingle set size, 128-bit set digest and one key per collection."""
        num_hashes = self.collections * self.hashes
        factors = (
            np.random.default_rng(self.seed).integers(1 << 32, size=(num_hashes, 1)) | 1
        )
        factors = factors.astype(np.uint32)
        minhashes = np.full((len(texts), num_hashes), 0xFFFFFFFF, np.uint32)
        sizes, digests = [], []
        for signature, shingles in zip(minhashes, self.hashed_sets(texts)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = factors * shingles[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                np.minimum(signature, permuted.min(axis=1), out=signature)
        keys = mix64(np.arange(1, self.collections + 1, dtype=np.uint64))
        for values in np.split(minhashes, self.hashes, axis=1):
            keys = mix64(keys + values)
        return list(zip(sizes, digests, keys.view(np.int64)))

    def parities(self, texts: Sequence[str]) -> list[tuple[int, bytes]]:
        """Return each text's shingle set size and a bitmap in which every shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of their sets'
        symmetric difference, so they prune candidate pairs without false negatives. The number of
        bits is a power of two, with at least four per shingle.
        """
        results = []
        for shingles in self.hashed_sets(texts):
            num_bits = max(_MIN_PARITY_BITS, 4 << len(shingles).bit_length())
            flip_counts = np.bincount(
                shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
            )
            results.append((len(shingles), np.packbits(flip_counts & 1).tobytes()))
        return results


class ParityBitmaps:
    """Variable-length parity bitmaps, compared by XOR-folding to the shorter length."""

    def __init__(self, bitmaps: Sequence[bytes]) -> None:
        self._bitmaps = bitmaps
        self._widths = np.array([len(bitmap) // 8 for bitmap in bitmaps])

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the number of differing shingles for each pair of indices."""
        result = np.empty(len(left), np.int64)
        widths = np.minimum(self._widths[left], self._widths[right])
        for width in sorted_distinct(widths).tolist():
            pairs = np.flatnonzero(widths == width)
            used = np.zeros(len(self._bitmaps), dtype=bool)
            used[left[pairs]] = used[right[pairs]] = True
            buffer = b"".join(
                self._folded(i, width) for i in np.flatnonzero(used).tolist()
            )
            table = np.frombuffer(buffer, np.uint64).reshape(-1, width)
            row = np.cumsum(used) - 1
            for batch in np.array_split(pairs, 1 + (len(pairs) * width >> 18)):
                diff_bits = table[row[left[batch]]] ^ table[row[right[batch]]]
                result[batch] = np.bitwise_count(diff_bits).sum(axis=1)
        return result

    def _folded(self, index: int, width: int) -> bytes:
        bitmap = self._bitmaps[index]
        if len(bitmap) == 8 * width:
            return bitmap
        return np.bitwise_xor.reduce(
            np.frombuffer(bitmap, np.uint64).reshape(-1, width)
        ).tobytes()
