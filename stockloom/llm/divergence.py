"""Term distribution divergence between the sources of a corpus.

Comparing all source pairs in a language over its vocabulary has the structure of a matrix
multiplication, so it uses the same 3D block partitioning (Agarwal et al. 1995). The work forms a
source-by-source-by-term grid, with each cell handled by one task. Slices of the source-by-term
table are replicated along one axis, each cell computes partial divergences, and these are summed
along the term axis. No task holds a full vocabulary or all sources, and there is no self-join on
terms shared by every source.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.llm.term_counts import count_terms
from stockloom.operators.lookups import split_join_candidates
from stockloom.sources.scratch import materialize_as_parquet

SCALE = 1_000_000_000
GROUP_SIDE = 64
TERM_SIDE = 4096

_GROUP = ["lang", "source"]
_CELL = ["lang", "row_block", "column_block", "term_block"]


class TermProfiles(NamedTuple):
    """Smoothed term distributions per language and source, as integers scaled by ``SCALE``.

    ``shares`` has one row for each term a source uses, with its ``share`` in that source and its
    ``lang_share``. ``groups`` has one row per source, with the ``base_share`` assigned to unseen
    terms and the ``n_terms`` and ``n_sources`` of its language.
    """

    shares: DataFrame
    groups: DataFrame


def audit_sources(profiles: TermProfiles, top_terms: int = 50) -> DataFrame:
    """Rank the most divergent sources and most overused terms for each ``lang`` and ``source``.

    Part ``pair`` lists every other source in the language as ``item``, with the divergence as
    ``value``. Part ``term`` lists the ``top_terms`` most overused terms. ``rank`` starts at 1 in
    each part and follows descending value, with ties broken by the UTF-8 order of the items.
    """

    def rank_items(df: DataFrame, part: str) -> DataFrame:
        window = Window.partitionBy(_GROUP).orderBy(F.desc("value"), "item")
        rank = F.row_number().over(window).alias("rank")
        renamed = df.toDF(*_GROUP, "item", "value")
        return renamed.select(*_GROUP, F.lit(part).alias("part"), "item", "value", rank)

    terms = rank_items(find_overused_terms(profiles), "term").filter(
        F.col("rank") <= top_terms
    )
    return rank_items(compute_pairwise_divergences(profiles), "pair").union(terms)


def build_term_profiles(
    docs: DataFrame,
    min_docs: int = 30,
    smoothing: int = 5,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> TermProfiles:
    """Count terms in a single scan of the documents and materialize each source's distribution.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's
    vocabulary contains the terms that occur in at least ``min_docs`` of its documents. A share is
    ``1 + floor(SCALE * p)``, where ``p`` is the term's relative frequency after adding
    ``smoothing`` to every count. All arithmetic is exact.

    A null text, language or source is treated as empty. Long texts are not truncated, and rows are
    not deduplicated. A source with no vocabulary terms has a uniform distribution. Other columns
    are ignored, and empty input produces no groups.
    """
    if smoothing < 1:
        raise ValueError(
            "smoothing must be at least 1, or a source without terms has no shares"
        )
    columns = (docs[name].cast("string") for name in (lang_col, source_col, text_col))
    texts = docs.select(*columns).toDF(*_GROUP, "text").fillna("")
    counts = materialize_as_parquet(count_terms(texts), "term-counts")

    lang_counts = counts.groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs")
    )
    vocabulary = lang_counts.filter(F.col("docs") >= min_docs).drop("docs")
    vocabulary = materialize_as_parquet(
        vocabulary.withColumn("term_id", F.monotonically_increasing_id()), "terms"
    )
    # Most terms are too rare for the vocabulary, so filter them out before the join shuffles them.
    candidates, _ = split_join_candidates(
        counts.select("lang", "term", "by_source"), vocabulary, "lang", "term"
    )
    source_counts = (
        candidates.join(vocabulary, ["lang", "term"])
        .select(*vocabulary.columns, F.inline("by_source"))
        .groupBy("source", *vocabulary.columns)
        .agg(F.sum("uses").alias("uses"))
    )
    source_counts = materialize_as_parquet(source_counts, "kept-term-counts")

    def compute_share(term_count: Column, total_col: str) -> Column:
        scaled = (term_count + smoothing).cast("decimal(20, 0)") * SCALE
        smoothed_total = F.nullif(
            F.col(total_col) + smoothing * F.col("n_terms"), F.lit(0)
        )
        return 1 + F.coalesce(F.call_function("div", scaled, smoothed_total), F.lit(0))

    groups = _compute_group_totals(texts, source_counts, vocabulary)
    groups = materialize_as_parquet(
        groups.withColumn("base_share", compute_share(F.lit(0), "total")), "sources"
    )
    shares = source_counts.join(groups, _GROUP).withColumns(
        {
            "share": compute_share(F.col("uses"), "total"),
            "lang_share": compute_share(F.col("lang_uses"), "lang_total"),
        }
    )
    return TermProfiles(shares, groups)


def find_overused_terms(profiles: TermProfiles) -> DataFrame:
    """Return each ``term`` whose source share exceeds its language share, with the ``excess``."""
    excess = (F.col("share") - F.col("lang_share")).alias("excess")
    return profiles.shares.select(*_GROUP, "term", excess).filter("excess > 0")


def compute_pairwise_divergences(
    profiles: TermProfiles, group_side: int = GROUP_SIDE, term_side: int = TERM_SIDE
) -> DataFrame:
    """Compute the ``divergence`` of every ordered (``source``, ``other``) pair within a language.

    Divergence is the L1 distance between their shares: 0 for identical distributions or an empty
    vocabulary, and about twice ``SCALE`` for disjoint ones. A grid cell spans about ``group_side``
    sources on each source axis and ``term_side`` terms; neither setting affects the result.
    """
    partials = (
        _replicate_slices(profiles, group_side, term_side)
        .groupBy(_CELL)
        .applyInArrow(
            _compute_partial_divergences,
            "lang string, one string, two string, part long",
        )
    )
    divergences = partials.groupBy("lang", "one", "two").agg(
        F.sum("part").alias("divergence")
    )
    symmetric_pairs_expr = "stack(2, one, two, two, one) AS (source, other)"
    return divergences.selectExpr("lang", symmetric_pairs_expr, "divergence")


def _compute_group_totals(
    texts: DataFrame, source_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each source's ``total`` vocabulary term occurrences, with its language's totals."""
    sources = texts.select(_GROUP).distinct()
    counts = sources.withColumn("uses", F.lit(0)).union(
        source_counts.select(*_GROUP, "uses")
    )
    sources_and_terms = sources.unionByName(vocabulary, allowMissingColumns=True)
    lang_stats = sources_and_terms.groupBy("lang").agg(
        F.count("source").alias("n_sources"),
        F.count("term").alias("n_terms"),
        F.sum("lang_uses").alias("lang_total"),
    )
    return (
        counts.groupBy(_GROUP)
        .agg(F.sum("uses").alias("total"))
        .join(lang_stats, "lang")
    )


def _replicate_slices(
    profiles: TermProfiles, group_side: int, term_side: int
) -> DataFrame:
    """Slice each source's shares by term block and replicate each slice to the cells that need it.

    The grid is symmetric, so only cells with ``row_block <= column_block`` are generated.
    """
    num_group_blocks = F.ceil(F.col("n_sources") / group_side)
    num_term_blocks = F.greatest(F.ceil(F.col("n_terms") / term_side), F.lit(1))
    bucketed_shares = profiles.shares.withColumn(
        "term_block", F.pmod(F.xxhash64("term"), num_term_blocks)
    )
    # Every source must appear in every term block, even if it uses none of the block's terms.
    placeholders = profiles.groups.withColumn(
        "term_block", F.explode(F.sequence(F.lit(0), num_term_blocks - 1))
    )
    entry = F.when(F.col("term_id").isNotNull(), F.struct("term_id", "share"))
    slices = (
        bucketed_shares.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*_GROUP, "term_block", "base_share", "n_terms", "n_sources")
        .agg(F.collect_list(entry).alias("entries"))
        .withColumn("block", F.pmod(F.xxhash64("source"), num_group_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_group_blocks - 1)))
    )
    return slices.withColumns(
        {
            "row_block": F.least("block", "partner"),
            "column_block": F.greatest("block", "partner"),
            "term_ids": F.col("entries.term_id"),
            "shares": F.col("entries.share").cast("array<int>"),
        }
    ).drop("entries", "partner", "n_sources")


def _compute_partial_divergences(key: tuple, cell: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the divergence of each source pair in a cell.

    A term that no source in the cell uses contributes the difference between the pair's base
    shares. The first term block adds this baseline for the whole vocabulary, and every block
    subtracts it for the terms present in its cell.
    """
    lang, row_block, column_block, term_block = (scalar.as_py() for scalar in key)
    source_blocks = cell["block"].to_numpy()
    base_shares = cell["base_share"].to_numpy()
    terms, term_idx = np.unique(
        pc.list_flatten(cell["term_ids"]).to_numpy(), return_inverse=True
    )
    source_idx = np.repeat(
        np.arange(len(base_shares)), pc.list_value_length(cell["shares"]).to_numpy()
    )
    shares = np.repeat(base_shares[:, None].astype(np.int32), len(terms), axis=1)
    shares[source_idx, term_idx] = pc.list_flatten(cell["shares"]).to_numpy()
    baseline_weight = (0 if term_block else cell["n_terms"][0].as_py()) - len(terms)

    # Sort by source name so that a pair within one block has the same order in every cell.
    name_order = pc.sort_indices(cell["source"]).to_numpy()
    rows, columns = (
        name_order[source_blocks[name_order] == block]
        for block in (row_block, column_block)
    )
    pairs = [np.zeros((3, 0), np.int64)]
    for i, left in enumerate(rows):
        right = columns[i + 1 :] if row_block == column_block else columns
        partials = np.abs(shares[right] - shares[left]).sum(axis=1, dtype=np.int64)
        partials += baseline_weight * np.abs(base_shares[right] - base_shares[left])
        pairs.append(np.array([np.full(len(right), left), right, partials], np.int64))
    left, right, partials = np.hstack(pairs)
    sources = {"one": cell["source"].take(left), "two": cell["source"].take(right)}
    return pa.table(
        {"lang": pa.repeat(lang, len(partials)), **sources, "part": partials}
    )
