"""Extract the main text of web pages by sequence labelling of their text blocks.

A page is a sequence of leaf blocks, each represented by its tag path and hashed words. A
bidirectional LSTM uses the context of the whole page to classify each block as main content or
boilerplate (Leonhardt, Anand and Khosla 2020).
"""

import random
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.batches import add_text_columns, concat_ranges, map_partition_rows
from stockloom.llm.html_blocks import Block, PathLevels, element_features, split_blocks
from stockloom.llm.keys import uniform
from stockloom.llm.lstm import BiLstm, Sequences
from stockloom.llm.page_layouts import (
    BOILERPLATE_FLAG,
    MAIN_FLAG,
    SyntheticPageGenerator,
)
from stockloom.llm.words import hash_words

_FLAGS = (f"[{MAIN_FLAG}]", f"[{BOILERPLATE_FLAG}]")
_PATH_BITS = 144
_WORD_BUCKETS = 32
_LEVELS = 3
_PAGES_PER_STEP = 24
_LAYOUTS_PER_STEP = 4
_LEARNING_RATE = 0.02


class BlockLabeller:
    """A trained model that classifies text blocks as main content or boilerplate."""

    def __init__(
        self, annotated_pages: Sequence[str], steps: int = 1000, seed: int = 0
    ) -> None:
        """Train on generated or hand-labelled pages that use ``SyntheticPageGenerator``'s flags."""
        element_counts = Counter()

        def count_element(tag: str, attributes: str) -> int:
            element_counts[tag, attributes] += 1
            return 0

        for html in annotated_pages:
            split_blocks(html, count_element)
        feature_counts = Counter()
        for element, count in element_counts.items():
            feature_counts.update(
                {f: count for f in element_features(*element) if f not in _FLAGS}
            )
        top_features = (
            name for name, _ in feature_counts.most_common(_PATH_BITS - len(_FLAGS))
        )
        self._bits = {
            name: 1 << index for index, name in enumerate([*_FLAGS, *top_features])
        }

        pages = self._split(annotated_pages)
        block_features = _BlockFeatures(pages)
        flags = np.array([block.path & 3 for page in pages for block in page])
        self._network = BiLstm(block_features.width, seed=seed)
        self._network.train(
            _batches(block_features, flags == 1, seed), steps, _LEARNING_RATE
        )

    def main_texts(self, html_pages: Sequence[str]) -> list[str]:
        """Return each page's main content blocks, joined by single spaces."""
        block_features = _BlockFeatures(self._split(html_pages))
        batch = Sequences(block_features.features(slice(None)), block_features.lengths)
        main_indices = np.flatnonzero(self._network.logits(batch) > 0)
        by_page = np.split(
            main_indices, np.searchsorted(main_indices, np.cumsum(batch.lengths))
        )[:-1]
        return [
            " ".join([block_features.texts[i] for i in indices.tolist()])
            for indices in by_page
        ]

    def _split(self, html_pages: Sequence[str]) -> list[list[Block]]:
        @cache
        def encode_element(tag: str, attributes: str) -> int:
            return sum(
                {self._bits.get(name, 0) for name in element_features(tag, attributes)}
            )

        return [split_blocks(html, encode_element) for html in html_pages]


class _BlockFeatures:
    """Block feature vectors for a set of pages. Paths stay bit-packed until rows are requested."""

    def __init__(self, pages: list[list[Block]]) -> None:
        blocks = [block for page in pages for block in page]
        self.lengths = np.array([len(page) for page in pages], np.int64)
        self.texts = [" ".join(block.words) for block in blocks]
        # Shift the annotation flags (the lowest bits) out of every level to avoid label leakage.
        levels = (bits >> len(_FLAGS) for block in blocks for bits in block.levels[:-1])
        packed = b"".join(bits.to_bytes(_PATH_BITS // 8, "little") for bits in levels)
        path_bytes = (len(PathLevels._fields) - 1) * _PATH_BITS // 8
        self._paths = np.frombuffer(packed, np.uint8).reshape(-1, path_bytes)

        word_hashes, offsets = hash_words(
            [text.encode().lower() for text in self.texts]
        )
        word_counts = np.diff(offsets)
        bucket_indices = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts)
        bucket_indices += word_hashes.view(np.int64) % _WORD_BUCKETS
        bucket_counts = np.bincount(
            bucket_indices, minlength=len(blocks) * _WORD_BUCKETS
        )

        block_stats = [(block.levels.box_share, *block[3:]) for block in blocks]
        box_share, link_density, closed, opened = np.array(block_stats).reshape(-1, 4).T
        columns = [
            bucket_counts.reshape(-1, _WORD_BUCKETS) / (word_counts[:, None] + 8),
            np.column_stack(
                [np.log1p(word_counts).clip(max=5) / 3, link_density, box_share]
            ),
            closed[:, None] > np.arange(_LEVELS),
            opened[:, None] > np.arange(_LEVELS),
        ]
        self._others = np.hstack(columns, dtype=np.float32)
        self.width = 8 * path_bytes + self._others.shape[1]

    def features(self, rows: np.ndarray | slice) -> np.ndarray:
        paths = np.unpackbits(self._paths[rows], axis=1)
        return np.hstack([paths, self._others[rows]], dtype=np.float32)


def _batches(
    pages: _BlockFeatures, labels: np.ndarray, seed: int
) -> Iterator[tuple[Sequences, np.ndarray]]:
    rng = np.random.default_rng(seed)
    starts = np.cumsum(pages.lengths) - pages.lengths
    while True:
        page_indices = rng.integers(len(starts), size=_PAGES_PER_STEP)
        rows = concat_ranges(starts[page_indices], pages.lengths[page_indices])
        yield Sequences(pages.features(rows), pages.lengths[page_indices]), labels[rows]


def fit_block_labeller(
    pages_df: DataFrame,
    sample_pages: int = 1000,
    layouts: int = 4000,
    html_col: str = "html",
) -> BlockLabeller:
    """Train a labeller on ``layouts`` synthetic pages, so no labelled data is required.

    Their text is sampled as one full block from each of up to ``sample_pages`` input pages.
    If no text is available, the layouts are filled with a placeholder word.
    """

    def sample_blocks(rows: Iterator[tuple[str]]) -> Iterator[tuple[str]]:
        for (html,) in rows:
            if blocks := split_blocks(html or "", lambda *_: 0):
                yield (" ".join(random.Random(len(html)).choice(blocks).words),)

    sample_df = pages_df.select(html_col).filter(
        uniform(0, html_col) * pages_df.count() < sample_pages
    )
    texts = map_partition_rows(sample_df, sample_blocks, "text string")
    texts = texts.distinct().orderBy(F.xxhash64("text"), "text").take(sample_pages)
    generator = SyntheticPageGenerator([row.text for row in texts])
    return BlockLabeller(
        [generator.page() for _ in range(layouts)], layouts // _LAYOUTS_PER_STEP
    )


def extract_main_text(
    pages_df: DataFrame, labeller: BlockLabeller, html_col: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with each page's main content.

    Character references are decoded, and whitespace within and between blocks is collapsed to one
    space. Each page is processed independently and in full, even if long or malformed. Null or
    empty HTML and pages with no main content produce an empty string. Empty input produces empty
    output.
    """
    return add_text_columns(
        pages_df,
        html_col,
        lambda html_pages: list(zip(labeller.main_texts(html_pages))),
        "text string",
    )
