"""Detecting and collapsing periodic runs (tandem repeats), common in generated and scraped text.

Under either the word ordering or its reverse, every run's period is the longest Lyndon word
starting at one of its positions (Bannai et al. 2017). That leaves two candidates per word. Each is
extended in constant time, to the right using the document's suffix tree and to the left using that
of the reversed document. Finding all runs of all periods therefore takes linear time.
"""

from functools import partial
from itertools import compress, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.batches import add_text_columns
from stockloom.llm.suffix_trees import TERMINATOR, LongestCommonExtensionIndex

_RUNS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def find_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add each text's ``runs``, sorted by start and then period, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of
    ``length`` words from ``start`` that repeats its smallest ``period`` at least ``min_repeats``
    times, has at least ``min_length`` words, and cannot be extended in either direction. Runs may
    overlap and nest. ``collapsed`` drops the words of each run after its first period, and joins
    the remaining words with single spaces.

    Null and blank texts have no runs and collapse to an empty string. Texts are never truncated,
    and memory use is linear in the longest one. Rows are processed independently, so duplicate rows
    get identical results and empty input produces empty output. Existing columns with the output
    names are replaced.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice")
    process_batch = partial(
        _find_and_collapse_runs, min_length=min_length, min_repeats=min_repeats
    )
    return add_text_columns(docs, text_col, process_batch, _RUNS_SCHEMA)


def summarize_runs(runs_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Summarize each row from ``find_runs`` with its run count and its most repetitive run.

    The most repetitive run has the highest exponent (length / period), with ties going to the
    first; it is null if there are no runs. Two SHA-256 digests allow corpora to be compared without
    their texts: one over a ``start,length,period`` line per run, and one over the collapsed text.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return F.when(keep_best, best).otherwise(run)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    return runs_df.select(
        F.col(id_col).alias("id"),
        F.size("runs").cast("long").alias("n_runs"),
        F.aggregate("runs", F.get("runs", 0), max_by_exponent).alias("worst"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        F.col("id").alias(id_col),
        "n_runs",
        "worst.*",
        F.expr("1000 * worst.length DIV worst.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def _find_and_collapse_runs(
    texts: list[str], min_length: int, min_repeats: int
) -> list[tuple[list, str]]:
    words = [b""]
    for text in texts:
        words += text.encode().split()
        words.append(b"")
    symbols = np.fromiter(
        map({}.setdefault, words, count(TERMINATOR)), np.int64, len(words)
    )
    start, period, length = _compute_runs(symbols, min_length, min_repeats).T

    coverage_deltas = np.bincount(start + period, minlength=len(words))
    coverage_deltas -= np.bincount(start + length, minlength=len(words))
    keep_mask = (np.cumsum(coverage_deltas) == 0).tolist()
    text_offsets = np.flatnonzero(symbols == TERMINATOR) + 1
    relative_start = (
        start - text_offsets[np.searchsorted(text_offsets, start, side="right") - 1]
    )
    runs = list(zip(relative_start.tolist(), length.tolist(), period.tolist()))
    run_offsets = np.searchsorted(start, text_offsets)
    return [
        (
            runs[first_run:end_run],
            b" ".join(compress(words[begin : end - 1], keep_mask[begin:end])).decode(),
        )
        for first_run, end_run, begin, end in zip(
            run_offsets, run_offsets[1:], text_offsets, text_offsets[1:]
        )
    ]


def _compute_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return sorted (start, period, length) rows for texts with ``TERMINATOR`` on both sides.

    Every period of a run contains a Lyndon root that extends to the whole run. Only the first root
    reports it: that root has less than one period before it, and so all but two repeats after it.
    """
    root, period, right_ext = _compute_right_extensions(symbols)
    may_be_first = right_ext > (min_repeats - 2) * period
    root = root[may_be_first]
    period = period[may_be_first]
    right_ext = right_ext[may_be_first]
    left_ext = _compute_left_extensions(symbols, root, root + period)
    length = left_ext + period + right_ext
    is_run = (left_ext < period) & (
        length >= np.maximum(min_length, min_repeats * period)
    )
    return np.unique(np.column_stack([root - left_ext, period, length])[is_run], axis=0)


def _compute_right_extensions(symbols: np.ndarray) -> np.ndarray:
    """Return the start, length and right extension of the longest Lyndon words in both orders."""
    lce_index = LongestCommonExtensionIndex(symbols)
    candidates = []
    for ranks in (lce_index.places, -lce_index.places):
        ends = _find_lyndon_ends(ranks)
        root = np.flatnonzero(ends < len(symbols))
        candidates.append([root, ends[root] - root, lce_index(root, ends[root])])
    return np.hstack(candidates)


def _compute_left_extensions(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Count the matching words before two positions in a text. Only queried texts are reversed."""
    text_ids = np.cumsum(symbols == TERMINATOR)
    is_queried = np.isin(text_ids, text_ids[first])
    is_queried[0] = True
    reversed_pos = is_queried.sum() - np.cumsum(is_queried)
    return LongestCommonExtensionIndex(symbols[is_queried][::-1])(
        reversed_pos[first - 1], reversed_pos[second - 1]
    )


def _find_lyndon_ends(ranks: np.ndarray) -> np.ndarray:
    """Return the end of the longest Lyndon word at each position: the next lower-ranked suffix."""
    ends = list(range(1, len(ranks) + 1))
    padded_ranks = np.append(ranks, ranks.min() - 1).tolist()
    for pos in np.flatnonzero(np.diff(ranks) > 0)[::-1].tolist():
        end = ends[pos + 1]
        current_rank = padded_ranks[pos]
        while padded_ranks[end] > current_rank:
            end = ends[end]
        ends[pos] = end
    return np.fromiter(ends, np.int64, len(ends))
