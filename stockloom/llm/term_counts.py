"""Map-side term counting, so that only partial counts need to be shuffled."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockloom.llm.batches import limit_arrow_batch_size, buffer_batches

_CHUNK_BYTES = 1 << 23
_GROUP_COLUMNS = ("lang", "source")
_COUNTS_SCHEMA = (
    "lang string, term string, docs long, uses long, "
    "by_source array<struct<source: string, uses: long>>"
)
# UTF-8 translation table: lowercase ASCII letters, map other ASCII to spaces, keep all other bytes.
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


def count_terms(texts: DataFrame) -> DataFrame:
    """Compute partial term counts from non-null ``lang``, ``source`` and ``text`` columns.

    Each chunk of about 8 MB yields one row per ``lang`` and ``term``, with the document frequency
    (``docs``), occurrence count (``uses``) and occurrences per source (``by_source``). The partial
    counts sum to exact totals.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_batch_terms(pa.concat_batches(chunk))
            for chunk in buffer_batches(batches, _CHUNK_BYTES)
        )

    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _count_batch_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Count terms by ordering documents by group, then sorting all (term, document) keys once."""
    docs = docs.sort_by([(name, "ascending") for name in _GROUP_COLUMNS])
    normalized = [
        text.translate(_TERM_BYTES)
        for text in docs["text"].cast(pa.binary()).to_pylist()
    ]
    term_lists = pc.ascii_split_whitespace(pa.array(normalized, docs["text"].type))
    terms = term_lists.flatten().dictionary_encode()
    occurrences = terms.indices.to_numpy().astype(np.int64) << 32
    occurrences = np.sort(occurrences | pc.list_parent_indices(term_lists).to_numpy())

    doc_starts = _find_run_starts(occurrences)
    term, doc = np.divmod(occurrences[doc_starts], 1 << 32)
    lang, source = (
        docs[name].dictionary_encode().indices.to_numpy()[doc]
        for name in _GROUP_COLUMNS
    )
    lang_starts = _find_run_starts(term, lang)
    source_starts = _find_run_starts(term, lang, source)

    def count_occurrences(starts: np.ndarray) -> np.ndarray:
        return np.diff(doc_starts[starts], append=len(occurrences))

    source_counts = [
        docs["source"].take(doc[source_starts]),
        count_occurrences(source_starts),
    ]
    offsets = np.append(np.searchsorted(source_starts, lang_starts), len(source_starts))
    columns = {
        "lang": docs["lang"].take(doc[lang_starts]),
        "term": terms.dictionary.take(term[lang_starts]),
        "docs": np.diff(lang_starts, append=len(doc)),
        "uses": count_occurrences(lang_starts),
        "by_source": pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(source_counts, ["source", "uses"])
        ),
    }
    # Splitting produces an empty term wherever a text begins or ends with a separator.
    return pa.record_batch(columns).filter(pc.not_equal(columns["term"], ""))


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row. Values must be >= 0."""
    return np.flatnonzero(
        np.any([np.diff(column, prepend=-1) != 0 for column in columns], axis=0)
    )
