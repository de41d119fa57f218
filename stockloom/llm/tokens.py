"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockloom.llm.batches import limit_arrow_batch_size, concat_ranges, chunk_texts

_TEXT_BYTES_PER_BATCH = 5 << 20
_ENCODED_BYTES_PER_BATCH = 1 << 19
_CACHE_BYTES = 1 << 24
_BYTES_PER_ENTRY = 12  # Two offsets and a count
_WORDS_PER_LINE = 128
_SEPARATOR = "\x01"
_PROBE = "one  Two,\tthree..\nFour's. 5 "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    id_bytes: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece with the document id, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its tokens followed by ``eos_id``. It is split only if it exceeds
    ``max_length``, into pieces of that length and a final one that may be shorter. ``ids`` holds
    unsigned little-endian integers of ``id_bytes`` bytes. The tokenizer file only needs to exist on
    the driver.

    A null or empty text encodes to just ``eos_id``. Rows are processed independently, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if max(Tokenizer.from_str(definition).get_vocab_size() - 1, eos_id) >> 8 * id_bytes:
        raise ValueError(f"The tokenizer's ids do not fit into {id_bytes} bytes")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            os.environ.setdefault(
                "TOKENIZERS_PARALLELISM", "false"
            )  # Each task has one core
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            doc_ids, texts = batch.columns
            for chunk in chunk_texts(texts, _TEXT_BYTES_PER_BATCH):
                ids, ends = broadcast_state.value["encoder"](texts[chunk].fill_null(""))
                ids = np.insert(ids, ends, eos_id).astype(f"<u{id_bytes}", copy=False)
                yield _split_into_pieces(
                    doc_ids[chunk], ids, np.diff(ends, prepend=0) + 1, max_length
                )
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(docs[id_col].cast("long"), text_col)
    pieces = texts.mapInArrow(
        tokenize, "id long, piece int, start long, length long, ids binary"
    )
    return pieces.withColumnRenamed("id", id_col)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    length = np.minimum(max_length, doc_lengths[doc_index] - piece_index * max_length)
    offsets = (np.append(0, np.cumsum(length)) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * max_length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
        }
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    Caching requires a tokenizer that ignores whitespace and the changes ``_normalize_texts`` makes,
    which is checked with a probe string. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = pa.array([_PROBE])
        words = pc.ascii_split_whitespace(_normalize_texts(probe)).values
        self._by_word = self._encode(probe).values.equals(self._encode(words).values)
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._by_word:
            ids = self._encode(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:].astype(np.int64)
        word_lists = pc.ascii_split_whitespace(_normalize_texts(texts))
        words = word_lists.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        ends = ids.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]]
        return ids.values.to_numpy(), ends.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. A full cache is halved by LFU eviction."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(misses)])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        token_ids = self._ids.take(cache_indices)
        if (
            self._words.nbytes + self._ids.nbytes + self._uses.nbytes
            > self._cache_bytes
        ):
            lengths = (
                pc.binary_length(self._words).to_numpy(),
                self._ids.value_lengths().to_numpy(),
            )
            entry_bytes = _BYTES_PER_ENTRY + lengths[0] + 4 * lengths[1]
            most_used = np.argsort(-self._uses, kind="stable")
            retained = most_used[
                np.cumsum(entry_bytes[most_used]) <= self._cache_bytes // 2
            ]
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._uses = self._uses[retained]
        return token_ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words more cheaply than ``_encode`` by joining them into delimited batches."""
        separator = self._encode(pa.array([_SEPARATOR])).values.to_numpy()
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        delimited = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        ids = self._encode(
            pc.binary_join(pa.ListArray.from_arrays(offsets, delimited), " ")
        ).values
        is_separator = np.isin(ids.to_numpy(), separator)
        if is_separator.sum() != len(words):
            return self._encode(words)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.ListArray.from_arrays(np.append(0, ends), ids.filter(~is_separator))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        lengths, ids = [0], [np.zeros(0, np.uint32)]
        for chunk in chunk_texts(texts, _ENCODED_BYTES_PER_BATCH):
            batch = texts[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            lengths += map(len, encodings)
            ids.append(
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), np.uint32
                )
            )
        return pa.ListArray.from_arrays(
            np.cumsum(lengths, dtype=np.int32), np.concatenate(ids)
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase first letters and split off periods and commas (ASCII only) for more cache hits."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    raw = np.frombuffer(data, np.uint8, offsets[-1]).copy()
    raw[1:-1][
        (raw[1:-1] - ord("A") < 26) & (raw[:-2] <= ord(" ")) & (raw[2:] < 128)
    ] |= 32
    is_punct = (raw[1:] == ord(".")) | (raw[1:] == ord(","))
    punct_indices = np.flatnonzero(is_punct & (raw[:-1] - ord("a") < 26)) + 1
    offsets = (offsets + np.searchsorted(punct_indices, offsets)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(raw, punct_indices, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.string(), len(texts), buffers)
