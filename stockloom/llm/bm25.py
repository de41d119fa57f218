"""A BM25 inverted index that finds all entries above a threshold using block-max WAND.

Blocks are aligned ranges of entry ids (Ding and Suel 2011; Dimopoulos et al. 2013). This allows
block upper bounds to be summed for many queries at once, so cursors only traverse the few blocks
whose bound reaches the threshold. The long posting lists of common terms are never fully scanned:
they are probed only in candidate blocks selected by rarer terms.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from stockloom.llm.batches import chunk_by_weight, concat_ranges, sorted_distinct

BLOCK_ENTRIES = 4
_K1, _B = 1.2, 0.75
_COMMON_TERM_FRACTION = (
    0.2  # maximum fraction of an entry's score from terms treated as common
)
_BOUNDS_PER_BATCH = 1 << 17
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Collection-wide statistics for an index that contains only a subset of the entries.

    ``holders`` is the document frequency of each indexed word, keyed by word hash.
    """

    entries: int
    mean_length: float
    holders: pd.Series


class Bm25Index:
    """An inverted index over entries, each a non-empty array of word hashes.

    Scores are normalized by the entry's self-score, so one threshold works for all entry lengths.
    """

    def __init__(
        self, entries: Sequence[np.ndarray], stats: CollectionStats | None = None
    ) -> None:
        num_entries = len(entries)
        lengths = np.array([len(entry) for entry in entries])
        words, terms = np.unique(np.concatenate(entries), return_inverse=True)
        occurrences = terms * num_entries + np.repeat(np.arange(num_entries), lengths)
        postings, term_freq = np.unique(occurrences, return_counts=True)
        term_ids, self._entry = np.divmod(postings, num_entries)

        stats = stats or CollectionStats(
            num_entries, lengths.mean(), pd.Series(np.bincount(term_ids), words)
        )
        doc_freq = stats.holders.loc[words].to_numpy()[term_ids]
        idf = np.log(1 + (stats.entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = _K1 * (1 - _B + _B * lengths[self._entry] / stats.mean_length)
        impact = idf * term_freq * (_K1 + 1) / (term_freq + length_norm)
        self._impact = impact / np.bincount(self._entry, impact)[self._entry]

        # A run is the slice of a term's posting list that falls within one block.
        self._blocks = -(-num_entries // BLOCK_ENTRIES)
        block_ids = self._entry // BLOCK_ENTRIES
        run_starts = np.flatnonzero(
            np.diff(term_ids * self._blocks + block_ids, prepend=-1)
        )
        self._run_keys = pd.Index(
            term_ids[run_starts] * self._blocks + block_ids[run_starts]
        )
        self._run_max = np.maximum.reduceat(self._impact, run_starts)
        self._run_postings = np.append(run_starts, len(postings))
        self._words = pd.Index(words)

        # Each entry's impacts sum to 1, so subtracting the entry id gives a per-entry running sum.
        freq_order = np.lexsort((-doc_freq, self._entry))
        cum_impact = (
            np.cumsum(self._impact[freq_order])[freq_order.argsort()] - self._entry
        )
        rare_max = np.maximum.reduceat(
            self._impact * (cum_impact > _COMMON_TERM_FRACTION), run_starts
        )
        rare_starts = run_starts[rare_max > 0]
        self._rare_block = block_ids[rare_starts]
        self._rare_max = rare_max[rare_max > 0]
        self._rare_runs = np.searchsorted(
            term_ids[rare_starts], np.arange(len(words) + 1)
        )

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is not in the index."""
        return self._words.get_indexer(words)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) at or above a positive threshold.

        Query ``queries[i]`` contains term ``terms[i]``; duplicate terms in a query count once.
        """
        threshold -= _ROUNDING_TOLERANCE
        pairs = sorted_distinct(queries << 32 | terms)
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        term_counts = np.bincount(queries)
        term_offsets = np.cumsum(term_counts) - term_counts
        query_ids, block_ids = self._within_reach(queries, terms, threshold)
        for chunk in chunk_by_weight(term_counts[query_ids], _BOUNDS_PER_BATCH):
            counts = term_counts[query_ids[chunk]]
            query_terms = terms[concat_ranges(term_offsets[query_ids[chunk]], counts)]
            runs = self._run_keys.get_indexer(
                query_terms * self._blocks + np.repeat(block_ids[chunk], counts)
            )
            scan_ids = np.repeat(np.arange(len(counts)), counts)[runs >= 0]
            runs = runs[runs >= 0]
            active = (np.bincount(scan_ids, self._run_max[runs]) >= threshold)[scan_ids]
            yield from self._wand(
                query_ids[chunk], scan_ids[active], runs[active], threshold
            )

    def _within_reach(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query-block pairs that could reach the threshold if all common terms match."""
        first_run = self._rare_runs[terms]
        run_counts = self._rare_runs[terms + 1] - first_run
        is_first = np.diff(queries, prepend=-1) > 0
        query_idx = np.cumsum(is_first) - 1
        candidates = [np.zeros(0, np.int64)]
        query_costs = np.bincount(query_idx, run_counts).astype(np.int64) + self._blocks
        for chunk in chunk_by_weight(query_costs, _BOUNDS_PER_BATCH):
            term_slice = slice(*np.searchsorted(query_idx, [chunk.start, chunk.stop]))
            runs = concat_ranges(first_run[term_slice], run_counts[term_slice])
            cells = np.repeat(
                (query_idx[term_slice] - chunk.start) * self._blocks,
                run_counts[term_slice],
            )
            size = (chunk.stop - chunk.start) * self._blocks
            bounds = np.bincount(
                cells + self._rare_block[runs], self._rare_max[runs], size
            )
            cells = np.flatnonzero(bounds >= threshold - _COMMON_TERM_FRACTION)
            candidates.append(chunk.start * self._blocks + cells)
        query_idx, block_ids = np.divmod(np.concatenate(candidates), self._blocks)
        return queries[is_first][query_idx], block_ids

    def _wand(
        self,
        queries: np.ndarray,
        scan_ids: np.ndarray,
        runs: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[int, int, float]]:
        """Run vectorized WAND with one scan per query-block pair and one cursor per run.

        The pivot is the first entry where the cursors' cumulative upper bound reaches the
        threshold. It is scored once no cursor lags behind it; earlier entries are skipped.
        """
        cursors = self._run_postings[runs]
        ends = self._run_postings[runs + 1]
        bounds = self._run_max[runs]
        while len(cursors):
            slot = self._entry[cursors] % BLOCK_ENTRIES
            slot_bounds = np.bincount(
                scan_ids * BLOCK_ENTRIES + slot, bounds, len(queries) * BLOCK_ENTRIES
            )
            cum_bounds = slot_bounds.reshape(-1, BLOCK_ENTRIES).cumsum(axis=1)
            pivot = (cum_bounds < threshold).sum(axis=1)[scan_ids]
            lagging = slot < pivot
            should_score = (slot == pivot) & (np.bincount(scan_ids, lagging) == 0)[
                scan_ids
            ]
            scores = np.bincount(scan_ids, self._impact[cursors] * should_score)
            entries = np.zeros(len(scores), np.int64)
            entries[scan_ids[should_score]] = self._entry[cursors[should_score]]
            for hit in np.flatnonzero(scores >= threshold):
                yield int(queries[hit]), int(entries[hit]), min(1.0, float(scores[hit]))
            cursors = cursors + (lagging | should_score)
            active = (cursors < ends) & (pivot < BLOCK_ENTRIES)
            scan_ids = scan_ids[active]
            cursors = cursors[active]
            ends = ends[active]
            bounds = bounds[active]
