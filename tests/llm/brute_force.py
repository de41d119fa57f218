"""Brute-force reference implementations of the operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, shingle_size):
    words = re.findall(
        rb"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP).encode()
    )
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_connected_components(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def near_duplicate_rows(texts, shingle_size):
    shingle_sets = {
        doc_id: shingle_set(text, shingle_size)
        for doc_id, text in sorted(texts.items())
    }

    def is_near_duplicate(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    root = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingles), root[doc_id], root[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def piece_rows(docs, tokenizer_path, capacity):
    """Return the document ID, piece index, start offset and token IDs of every piece."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        starts = enumerate(range(0, len(token_ids), capacity))
        rows += [
            (doc_id, piece, start, tuple(token_ids[start : start + capacity]))
            for piece, start in starts
        ]
    return rows


def count_sequences(packed_rows, capacity):
    """Count packed sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def find_periodic_runs(words, min_length=6, min_repeats=4):
    """Return each run's start, length and period by checking every period at every position."""
    word_ids = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, stops = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = stops - starts + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            min_periods.setdefault(span, period)
    runs = [(*span, period) for span, period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def run_report_row(doc_id, words):
    runs = find_periodic_runs(words)
    most_repeated_run = (None,) * 4
    if runs:
        start, length, period = max(runs, key=lambda run: Fraction(run[1], run[2]))
        most_repeated_run = (start, length, period, 1000 * length // period)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapse_runs(
        words, runs
    )
    return (
        doc_id,
        len(runs),
        *most_repeated_run,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def source_audit_rows(docs, min_docs=30, top_terms=50):
    """Compute the source audit for (text, language, source) rows using dense distributions."""
    rows, docs = [], [[value or "" for value in doc] for doc in docs]
    for lang in {lang for _, lang, _ in docs}:
        term_counts, doc_freq = defaultdict(Counter), Counter()
        for text, _, source in (doc for doc in docs if doc[1] == lang):
            terms = re.findall(
                r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(_ASCII_LOWERCASE_MAP)
            )
            term_counts[source].update(terms)
            doc_freq.update(set(terms))
        vocab = [term for term, count in doc_freq.items() if count >= min_docs]
        overall_dist = _smooth_distribution(sum(term_counts.values(), Counter()), vocab)
        source_dists = {
            source: _smooth_distribution(counts, vocab)
            for source, counts in term_counts.items()
        }
        for source, dist in source_dists.items():
            l1_distances = {
                other: sum(abs(dist[t] - source_dists[other][t]) for t in vocab)
                for other in term_counts
                if other != source
            }
            source_terms = [term for term in vocab if term_counts[source][term]]
            terms = {
                t: dist[t] - overall_dist[t]
                for t in source_terms
                if dist[t] > overall_dist[t]
            }
            for part, values, limit in (
                ("pair", l1_distances, None),
                ("term", terms, top_terms),
            ):
                items = sorted(values, key=lambda item: (-values[item], item.encode()))[
                    :limit
                ]
                rows += [
                    (lang, source, part, x, values[x], rank)
                    for rank, x in enumerate(items, 1)
                ]
    return sorted(rows)


def _smooth_distribution(counts, vocab):
    total = sum(counts[term] + 5 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}
