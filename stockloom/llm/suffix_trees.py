"""Constant-time longest common extension queries using suffix trees.

The trees are built online (Ukkonen 1995). The common prefix length of two suffixes is the string
depth of the lowest common ancestor of their leaves, and that ancestor is the shallowest node an
Euler tour visits between them (Bender and Farach-Colton 2000).
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

TERMINATOR = 0
_BLOCK_BITS = 4


class SuffixForest(NamedTuple):
    """Suffix trees. Internal nodes are numbered from 0, and the leaf of suffix ``i`` is ``~i``."""

    roots: list[int]
    children: list[dict[int, int]]
    depth: list[int]


def build_suffix_trees(symbols: Sequence[int]) -> SuffixForest:
    """Build a suffix tree for each segment ending in ``TERMINATOR``, in linear time.

    Edge labels are implicit: each node stores its depth and the start of one suffix in its subtree.
    """
    roots = [0]
    children = [{}]
    depth = [0]
    suffix_start = [0]
    suffix_link = [0]
    root = node = start = 0
    for pos, symbol in enumerate(symbols):
        # Extend each suffix from ``start`` on by the symbol, until an extension already exists.
        unlinked = root
        while start <= pos:
            edges, match_length = children[node], pos - start
            if depth[node] == match_length:
                suffix_link[unlinked], unlinked = node, root
                if symbol in edges:
                    break
                edges[symbol] = ~start
            else:
                edge_symbol = symbols[start + depth[node]]
                child = edges[edge_symbol]
                if child < 0:
                    next_symbol = symbols[~child + match_length]
                elif depth[child] > match_length:
                    next_symbol = symbols[suffix_start[child] + match_length]
                else:
                    node = child
                    continue
                if next_symbol == symbol:
                    break
                edges[edge_symbol] = suffix_link[unlinked] = unlinked = len(depth)
                children.append({next_symbol: child, symbol: ~start})
                depth.append(match_length)
                suffix_start.append(start)
                suffix_link.append(root)
            start += 1
            if node != root:
                node = suffix_link[node]
        if symbol == TERMINATOR:
            root = node = len(depth)
            roots.append(root)
            children.append({})
            for column in (depth, suffix_start, suffix_link):
                column.append(0)
    return SuffixForest(roots[:-1], children[:-1], depth[:-1])


def euler_tour(forest: SuffixForest, num_leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the depths along an Euler tour of the forest and each leaf's position in the tour.

    The tour enters an internal node, visits its children in symbol order, and exits it. Each step
    has the depth of its edge's parent node. The steps form a linked list, which is ranked by
    pointer doubling instead of a sequential traversal.
    """
    num_internal = len(forest.depth)
    fanout = np.fromiter(map(len, forest.children), np.int64)
    parent = np.repeat(np.arange(num_internal), fanout)
    symbol = np.fromiter(chain.from_iterable(forest.children), np.int64)
    child = np.fromiter(
        chain.from_iterable(map(dict.values, forest.children)), np.int64
    )
    child = child[np.argsort(parent << 32 | symbol)]

    # Array layout: internal node entries, then their exits, then leaves indexed from the end.
    successor, depth = np.zeros((2, 2 * num_internal + num_leaves), np.int64)
    exit_step = np.where(child < 0, child, child + num_internal)
    last_edge = np.cumsum(fanout) - 1
    successor[:num_internal] = child[last_edge - fanout + 1]
    successor[exit_step[:-1]] = child[1:]
    successor[exit_step[last_edge]] = np.arange(num_internal) + num_internal
    final_step = forest.roots[-1] + num_internal
    successor[np.add(forest.roots, num_internal)] = [*forest.roots[1:], final_step]
    depth[child] = depth[exit_step] = np.take(forest.depth, parent)

    distance_to_end = np.ones(len(successor), np.int32)
    distance_to_end[final_step] = 0
    while successor[0] != final_step:
        distance_to_end += distance_to_end.take(successor)
        successor = successor.take(successor)
    positions = distance_to_end[0] - distance_to_end
    tour_depths = np.empty(len(positions), np.int32)
    tour_depths[positions] = depth
    return tour_depths, positions[::-1][:num_leaves].copy()


class LongestCommonExtensionIndex:
    """Common prefix lengths of any two suffixes, within segments that end in ``TERMINATOR``.

    ``places`` holds each suffix's Euler tour position, which increases with the lexicographic order
    of the suffixes in a segment.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        depths, self.places = euler_tour(
            build_suffix_trees(symbols.tolist()), len(symbols)
        )
        self._shallowest = RangeMinimumIndex(depths)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the common prefix length of suffixes at distinct positions; 0 across segments."""
        pos_a = self.places[first]
        pos_b = self.places[second]
        return self._shallowest(
            np.minimum(pos_a, pos_b) + 1, np.maximum(pos_a, pos_b) + 1
        )


class RangeMinimumIndex:
    """Constant-time range minimum queries, using about six times the memory of the input array.

    A range is covered by a short window at each end and the full blocks between them.
    """

    def __init__(self, values: np.ndarray) -> None:
        block_minima = np.minimum.reduceat(
            values, np.arange(0, len(values), 1 << _BLOCK_BITS)
        )
        self._short = _build_sparse_table(values, _BLOCK_BITS + 1)
        self._blocks = _build_sparse_table(block_minima, len(block_minima).bit_length())

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``values[start:stop]``, which must not be empty."""
        window_size = np.minimum(stops - starts, 1 << _BLOCK_BITS)
        minima = np.minimum(
            _look_up(self._short, starts, starts + window_size),
            _look_up(self._short, stops - window_size, stops),
        )
        first = (starts >> _BLOCK_BITS) + 1
        last = stops >> _BLOCK_BITS
        long = np.flatnonzero(first < last)
        minima[long] = np.minimum(
            minima[long], _look_up(self._blocks, first[long], last[long])
        )
        return minima


def _build_sparse_table(values: np.ndarray, levels: int) -> np.ndarray:
    """Build a table whose row k holds the minimum of the 2**k values starting at each index."""
    table = np.tile(values, (levels, 1))
    for level in range(1, levels):
        half, prev_row = 1 << level - 1, table[level - 1]
        np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
    return table


def _look_up(table: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    level = np.frexp(stops - starts)[1] - 1
    offset = level * np.int64(table.shape[1])
    return np.minimum(
        table.take(offset + starts), table.take(offset + stops - (1 << level))
    )
