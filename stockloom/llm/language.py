"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its words, with the most frequent last,
where a match costs the fewest bits. A text is assigned to the language that compresses it best.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.llm.batches import add_text_columns
from stockloom.llm.keys import uniform
from stockloom.llm.words import CharNormalizer, build_lowercase_normalizer
from stockloom.operators.ordered import quantile_from_ranks, value_ranks

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_MARGIN = 0.005
_WINDOW_BYTES = 1024
_BYTES_PER_WORD = 8
_WORD_CHARS = (
    32  # longer runs of letters, as in scripts without spaces, count as several words
)
# Compressible padding: zstd stores poorly compressing blocks raw, hiding matches in short texts.
_EASY_GAIN = bytes(32)
_TOP_K_GROUP_COUNTS = (256, 16, 1)


def fit_dictionaries(
    docs_df: DataFrame,
    sample_docs: int | None = None,
    dictionary_bytes: int = 1 << 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build a compression dictionary per language, ordered by descending document count.

    Uses the full text of every document, or of about ``sample_docs`` documents per language if set.
    Rows with no language or no text contribute no words. The result is empty if there are no
    usable rows.
    """
    labelled_df = docs_df.select(id_col, lang_col, text_col).toDF("id", "lang", "text")
    labelled_df = labelled_df.dropna(subset="lang")
    doc_counts = _count_documents_per_language(labelled_df)
    if not doc_counts:
        return {}
    if sample_docs is not None:
        count_map = F.map_from_arrays(
            F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
        )
        labelled_df = labelled_df.filter(
            uniform(0, "id", "text") * count_map[F.col("lang")] < sample_docs
        )
    fold = build_lowercase_normalizer("LM")
    tokens = F.regexp_extract_all("folded", F.lit(f"[^ ]{{1,{_WORD_CHARS}}}"), 0)
    normalized_df = add_text_columns(
        labelled_df, "text", lambda texts: list(zip(fold(texts))), "folded string"
    )
    words_df = normalized_df.select(
        "lang", F.explode(F.array_distinct(tokens)).alias("word")
    )
    ranked_df = _get_top_words(
        words_df.groupBy("lang", "word").count(), dictionary_bytes // _BYTES_PER_WORD
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("rank", "word")), asc=False)[
        "word"
    ]
    content = dict(
        ranked_df.groupBy("lang").agg(F.array_join(rarest_first, " ")).collect()
    )
    return {
        lang: f" {content[lang]} ".encode()[-dictionary_bytes:].rjust(_BYTES_PER_WORD)
        for lang in doc_counts
        if lang in content
    }


def calibrate_margin(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    reject_rate: float = 0.92,
    accept_rate: float = 0.99,
    text_col: str = "text",
    lang_col: str = "lang",
) -> float:
    """Calibrate ``min_margin`` to reject unknown languages while limiting false rejections.

    Each text labelled with a known language is scored twice: with all dictionaries, and with its
    own held out to simulate an unknown language. The threshold targets rejecting ``reject_rate``
    of the held-out trials, capped so that ``accept_rate`` of the regular trials still pass. Both
    quantiles are exact. The result is at least ``MIN_MARGIN``, and equals it with fewer than three
    languages, which is too few to hold one out.
    """
    if len(dictionaries) < 3:
        return MIN_MARGIN
    labelled_df = docs_df.select(lang_col, text_col).toDF("lang", "text")
    known_df = labelled_df.filter(F.col("lang").isin(list(dictionaries)))
    compute_sizes = partial(
        _iter_compressed_sizes,
        dictionaries=dict(dictionaries),
        fold=build_lowercase_normalizer("LM"),
    )
    sizes_df = add_text_columns(
        known_df,
        "text",
        lambda texts: list(zip(compute_sizes(texts))),
        "sizes array<long>",
    )
    sizes = F.col("sizes")
    label_index = F.array_position(F.lit(list(dictionaries)), F.col("lang")) - 1

    def compute_margin(candidates: Column) -> Column:
        return 1 - F.array_min(candidates) / F.sort_array(candidates)[1]

    margins = compute_margin(sizes), compute_margin(
        F.filter(sizes, lambda _, i: i != label_index)
    )
    trials = F.posexplode(F.array(*margins)).alias("trial", "margin")
    ranks_df = value_ranks(
        sizes_df.filter(F.size(sizes) > 0).select(trials), "margin", ["trial"]
    )
    quantiles_df = ranks_df.groupBy("trial").agg(
        quantile_from_ranks("margin", reject_rate).alias("wanted"),
        quantile_from_ranks("margin", 1 - accept_rate).alias("affordable"),
    )
    quantile_rows = sorted(quantiles_df.collect())
    if not quantile_rows:
        return MIN_MARGIN
    known_row, held_out_row = quantile_rows
    return max(MIN_MARGIN, min(held_out_row.wanted, known_row.affordable))


def identify_language(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, replacing existing columns with those names.

    ``score`` is the margin: the fraction of bytes the best dictionary saves over the second best
    (or over no dictionary, if there is only one). Texts scoring below ``min_margin`` are rejected
    but still get a prediction; ties go to the language listed first. Each row is classified
    independently, without truncation. Null texts, texts with no letters, and all texts when
    ``dictionaries`` is empty are labelled ``und``, score 0 and are rejected. Empty input produces
    empty output.
    """
    classify = partial(
        _classify_texts,
        dictionaries=dict(dictionaries),
        fold=build_lowercase_normalizer("LM"),
    )
    predictions_df = add_text_columns(
        docs_df, text_col, classify, "lang_pred string, score double"
    )
    is_rejected = (F.col("score") < min_margin) | (F.col("lang_pred") == UNDETERMINED)
    return predictions_df.withColumn("rejected", is_rejected)


def _count_documents_per_language(labelled_df: DataFrame) -> dict[str, int]:
    """Return the document count for each language, in descending order."""
    counts = labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    counts = dict(counts.take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    return counts


def _get_top_words(counts_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words per language by ``count``, with their ``rank``.

    Words are ranked within progressively fewer hash buckets so that no task sorts a whole
    vocabulary. The result is exact: a word in its language's top k is also in its bucket's top k.
    """
    word_hash = F.xxhash64("word")
    for num_buckets in _TOP_K_GROUP_COUNTS:
        window = Window.partitionBy("lang", F.pmod(word_hash, num_buckets)).orderBy(
            F.desc("count"), word_hash
        )
        ranked_df = counts_df.withColumn("rank", F.row_number().over(window))
        counts_df = ranked_df.filter(F.col("rank") <= k)
    return counts_df


def _classify_texts(
    texts: list[str], dictionaries: dict[str, bytes], fold: CharNormalizer
) -> list[tuple]:
    languages, predictions = list(dictionaries), []
    for sizes in _iter_compressed_sizes(texts, dictionaries, fold):
        if not sizes:
            predictions.append((UNDETERMINED, 0.0))
            continue
        best = min(range(len(languages)), key=sizes.__getitem__)
        predictions.append(
            (languages[best], max(0.0, 1 - sizes.pop(best) / min(sizes)))
        )
    return predictions


def _iter_compressed_sizes(
    texts: list[str], dictionaries: dict[str, bytes], fold: CharNormalizer
) -> Iterator[list[int]]:
    """Yield each text's compressed size per compressor, or an empty list if it has no letters."""
    compressors = list(_iter_compressors(dictionaries))
    for normalized in fold(texts):
        # Compress each window separately so that a long text cannot act as its own dictionary.
        data = normalized.encode()
        offsets = range(0, len(data), _WINDOW_BYTES)
        windows = [
            data[offset : offset + _WINDOW_BYTES] + _EASY_GAIN for offset in offsets
        ]
        active_compressors = compressors if any(map(str.isalpha, normalized)) else []
        yield [
            sum(map(len, map(compressor.compress, windows)))
            for compressor in active_compressors
        ]


def _iter_compressors(
    dictionaries: dict[str, bytes],
) -> Iterator[zstandard.ZstdCompressor]:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=4,
    )
    for content in dictionaries.values():
        zstd_dict = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        yield zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
    if len(dictionaries) == 1:
        yield zstandard.ZstdCompressor(compression_params=params)
