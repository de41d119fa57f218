"""Prefix filtering, which prunes candidate pairs among similar texts with no false negatives.

Sort every set's shingles in one global order, rarest first. The first shingle that two matching
sets share must be followed by enough shingles in both to reach the required overlap (Xiao et al.
2008). Texts that share only a template start with unique shingles, so they are never paired.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.batches import add_text_columns
from stockloom.llm.keys import join_aggregate
from stockloom.llm.shingles import SimilarityConfig
from stockloom.sources.scratch import materialize_as_parquet

SHINGLES_PER_PART = 1 << 19

# Statistics over the sets containing a shingle: output column -> (source column, aggregate).
_AGGREGATIONS = {
    "holders": ("one", "sum"),
    "first": ("id", "min"),
    "last": ("id", "max"),
    "fewest": ("n", "min"),
}
_SUMMARY_SCHEMA = ", ".join(
    f"{name} long" for name in ("part", "shingle", *_AGGREGATIONS)
)


def build_prefix_groups(
    texts: DataFrame, similarity: SimilarityConfig, files: int
) -> DataFrame:
    """Return (``leader``, ``id``) rows such that any two ids with matching texts share a leader.

    Here a leader is just an opaque group key. Texts are hashed into partitions of bounded size, and
    a partition emits and looks up each shingle once, however many of its texts contain it.
    """

    def hash_shingles(batch: list[str]) -> list[tuple]:
        return [
            (len(hashes), hashes.view("int64"))
            for hashes in similarity.hashed_sets(batch)
        ]

    sets = add_text_columns(
        texts, "text", hash_shingles, "n long, shingles array<long>"
    ).drop("text")
    sets = materialize_as_parquet(sets, "shingles")
    n_partitions = (sets.agg(F.sum("n")).first()[0] or 0) // SHINGLES_PER_PART + 1
    by_partition = sets.withColumn(
        "part", F.pmod(F.xxhash64("id"), n_partitions)
    ).groupBy("part")

    partial_stats = materialize_as_parquet(
        by_partition.applyInArrow(_summarize_shingles, _SUMMARY_SCHEMA),
        "shingles-by-part",
    )
    agg_exprs = (
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in _AGGREGATIONS.items()
    )
    shared = partial_stats.groupBy("shingle").agg(*agg_exprs).where("first < last")
    # Near-duplicates share many shingles, so shingles with the same min and max id form one group.
    shared = shared.selectExpr(
        "shingle", "holders", "fewest", "xxhash64(first, last) AS leader"
    )
    shingle_lookup = join_aggregate(
        partial_stats.select("part", "shingle"), shared, "shingle", files=files
    )

    groups = by_partition.cogroup(shingle_lookup.groupBy("part")).applyInArrow(
        lambda partition_sets, shingles: _assign_prefix_groups(
            partition_sets, shingles, similarity.percent
        ),
        "leader long, id long",
    )
    return materialize_as_parquet(groups, "prefix-circles", files)


def _summarize_shingles(sets: pa.Table) -> pa.Table:
    shingles = sets["shingles"].combine_chunks()
    postings = sets.drop_columns("shingles").append_column(
        "one", pa.repeat(1, len(sets))
    )
    postings = postings.take(shingles.value_parent_indices()).append_column(
        "shingle", shingles.flatten()
    )
    summary = postings.group_by(["part", "shingle"], use_threads=False).aggregate(
        [*_AGGREGATIONS.values()]
    )
    return summary.rename_columns(["part", "shingle", *_AGGREGATIONS])


def _assign_prefix_groups(sets: pa.Table, shared: pa.Table, percent: int) -> pa.Table:
    """Pair each set with the leaders of the shared shingles at which its overlap could start."""
    shared = shared.sort_by([("holders", "descending"), ("shingle", "ascending")])
    sizes = sets["n"].to_numpy()
    shingles = sets["shingles"].combine_chunks().flatten()
    shingle_idx = pd.Index(shared["shingle"].to_numpy()).get_indexer(
        shingles.to_numpy()
    )
    set_idx = np.repeat(np.arange(len(sets)), sizes)
    set_idx, shingle_idx = np.divmod(
        np.sort((set_idx << 32 | shingle_idx)[shingle_idx >= 0]), 1 << 32
    )

    # A shingle's rank in its set, most frequent first, bounds any overlap that starts at it.
    max_overlap = np.arange(len(set_idx)) - np.searchsorted(set_idx, set_idx) + 1
    size = sizes[set_idx]
    min_total_size = size + shared["fewest"].to_numpy()[shingle_idx]
    in_prefix = (100 * max_overlap >= percent * size) & (
        (100 + percent) * max_overlap >= percent * min_total_size
    )
    leaders = shared["leader"].take(shingle_idx[in_prefix])
    ids = sets["id"].take(set_idx[in_prefix])
    members = pa.table({"leader": leaders, "id": ids})
    return members.group_by(["leader", "id"], use_threads=False).aggregate([])
