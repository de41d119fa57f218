"""Near-duplicate detection by MinHash LSH with tensored banding.

Hash table keys are pairs of small MinHash collections (Andoni and Indyk 2006; Christiani 2019), so
the hashing cost is about the square root of that of as many independent bands. Documents that share
a key form a candidate pair, which becomes an edge only once verified on the full shingle sets.

No bucket is expanded into all its pairs. Identical sets are deduplicated first, and buckets with
the same minimum id (the leader) are merged into one candidate group. Each document is compared with
two of its leaders, which connects a large cluster of near-duplicates in linear time. In groups that
still span several components, the outliers (members outside the group's largest component) are then
compared with all members, tile by tile, until no cross-component candidate remains unverified.
Skewed groups with many outliers, such as pages built from one template, are first split by an exact
prefix filter.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.llm.batches import (
    add_text_columns,
    find_group_starts,
    chunk_by_weight,
    concat_ranges,
    map_partition_rows,
    rebatch_by_group,
)
from stockloom.llm.components import (
    update_components,
    connected_components,
    with_component,
)
from stockloom.llm.keys import join_aggregate, filter_by_keys
from stockloom.llm.prefix_filter import build_prefix_groups
from stockloom.llm.shingles import ParityBitmaps, SimilarityConfig
from stockloom.operators.lookups import split_join_candidates
from stockloom.sources.scratch import materialize_as_parquet

TILE_SIDE = 1024
_CROWD = 32
_FIRST_TRIES, _TRIES_GROWTH = 8, 256
_PAIRS_AT_ONCE = 1 << 17


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A to Z lowercased. Two documents share an edge if the
    Jaccard similarity of their shingle sets is at least ``similarity.percent``. ``component_id`` is
    the minimum id in the connected component, and ``kept`` flags that document. There are no false
    positives; a true edge is missed with probability ``similarity.miss_probability``.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Rows
    that share an id are treated as one document with the edges of all its texts. A row with a null
    id matches nothing, has no component and is kept. Other columns are ignored, and empty input
    produces no clusters.
    """
    texts = docs.select(
        docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")
    )
    signature_schema = "n_shingles long, digest binary, halves array<long>"
    signatures = materialize_as_parquet(
        add_text_columns(texts, "text", similarity.signatures, signature_schema).drop(
            "text"
        ),
        "minhash",
    )
    # Downstream tables scale with the signatures, so one file per signature partition is enough.
    files = max(1, signatures.rdd.getNumPartitions())

    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    distinct_sets = valid_signatures.groupBy("digest").agg(
        F.min("id").alias("first"),
        F.any_value("halves").alias("halves"),
        F.count("*").alias("n"),
    )
    distinct_sets = materialize_as_parquet(distinct_sets, "sets", files)
    exact_matches = valid_signatures.join(
        distinct_sets.filter("n > 1"), "digest"
    ).select("id", "first")
    members = _build_candidate_groups(
        distinct_sets.selectExpr("first AS id", "halves"), files
    )

    verifier = _PairVerifier(
        filter_by_keys(texts, members, "id").distinct(), similarity, files
    )
    components = connected_components(
        verifier.confirm(_build_leader_pairs(members)).union(exact_matches), files
    )
    components = verifier.link_strays(members, components, tile_side)

    return with_component(signatures.select("id", "n_shingles"), components).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` keeps, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts last.
    """
    clusters = cluster_near_duplicates(docs, similarity, id_col, text_col)
    status_by_id = clusters.groupBy(
        F.col(id_col).cast(docs.schema[id_col].dataType).alias("id")
    ).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    duplicates = materialize_as_parquet(
        status_by_id.filter("NOT kept OR rows > 1"), "duplicates"
    )
    candidates, passthrough = split_join_candidates(
        docs, duplicates.select(F.col("id").alias(id_col)), id_col
    )
    flagged = candidates.select(
        F.col(id_col).alias("id"), F.struct("*").alias("row")
    ).join(duplicates, "id", "left")
    max_text_row = F.max_by("row", F.coalesce(F.col("row")[text_col], F.lit(""))).alias(
        "row"
    )
    deduplicated = flagged.filter("kept").groupBy("id").agg(max_text_row)
    return passthrough.union(flagged.filter("kept IS NULL").select("row.*")).union(
        deduplicated.select("row.*")
    )


def _build_candidate_groups(signatures: DataFrame, files: int) -> DataFrame:
    """Pair each ``id`` with each shared bucket's ``leader``, counting collisions in ``tables``."""
    # A key can collide only if both of its halves do, so most sets never generate a key.
    halves = signatures.select("id", F.explode("halves").alias("half"))
    shared_halves = halves.groupBy("half").count().filter("count > 1").select("half")
    halves_by_id = join_aggregate(
        halves, shared_halves, "half", "left_semi", files
    ).groupBy("id")
    halves_by_id = halves_by_id.agg(F.sort_array(F.collect_set("half")).alias("halves"))
    bucket_keys = (
        materialize_as_parquet(
            halves_by_id.filter(F.size("halves") > 1), "halves", files
        )
        .selectExpr("id", "halves", "posexplode(halves) AS (place, left)")
        .selectExpr("id", "left", "explode(slice(halves, 1, place)) AS right")
        .select("id", F.xxhash64("left", "right").alias("bucket"))
    )
    buckets = bucket_keys.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    leaders = buckets.filter("leader < last").drop("last")
    # Near-duplicates collide in hundreds of hash tables, but under only a few distinct leaders.
    groups = join_aggregate(bucket_keys, leaders, "bucket", files=files).groupBy(
        "leader", "id"
    )
    return materialize_as_parquet(
        groups.agg(F.count("*").alias("tables")), "circles", files
    )


def _build_leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each document with its smallest leader and the leader it collides with most often."""
    leaders = F.array(F.min("leader"), F.max(F.struct("tables", "leader"))["leader"])
    leaders_by_id = (
        members.filter("id != leader").groupBy("id").agg(leaders.alias("leaders"))
    )
    return leaders_by_id.select(
        "id", F.explode(F.array_distinct("leaders")).alias("partner")
    )


class _PairVerifier:
    """Verifies candidate pairs among the texts that share an LSH bucket with another text."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, files: int
    ) -> None:
        self._similarity, self._files = similarity, files
        sketches = add_text_columns(
            texts, "text", similarity.parities, "n_shingles long, parity binary"
        )
        self._suspects = materialize_as_parquet(sketches, "suspects", files)

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the (``id``, ``partner``) pairs whose full shingle sets meet the threshold."""
        texts = self._suspects.select("id", "text")
        text_pairs = pairs.join(texts, "id").join(
            texts.toDF("partner", "partner_text"), "partner"
        )
        edges = map_partition_rows(
            text_pairs.select("id", "partner", "text", "partner_text"),
            partial(_filter_similar_pairs, similarity=self._similarity),
            "id long, partner long",
        )
        return materialize_as_parquet(edges, "links", self._files)

    def link_strays(
        self, members: DataFrame, components: DataFrame, tile_side: int
    ) -> DataFrame:
        """Merge components until every cross-component candidate pair has been ruled out.

        One edge is enough to join a component, so each outlier's closest candidates are verified
        first. Outliers with more candidates are retried with a higher limit, until a pass covers
        them all.
        """
        labelled = with_component(members.select("leader", "id"), components)
        members = self._without_crowds(
            _find_cross_component_groups(labelled, self._files)
        )
        limit = _FIRST_TRIES
        while True:
            candidates = self._candidates(members, tile_side, limit + 1)
            max_rank = candidates.agg(F.max("turn")).first()[0]
            if max_rank is None:
                return components
            edges = self.confirm(candidates.filter(F.col("turn") <= limit))
            if not edges.isEmpty():
                components = update_components(components, edges, self._files)
            if max_rank <= limit:
                return components
            pending_ids = candidates.filter(F.col("turn") > limit).select("id")
            pending_groups = _filter_pending_groups(members, pending_ids, self._files)
            relabelled = with_component(pending_groups.drop("component"), components)
            members = materialize_as_parquet(relabelled, "mixed-circles", self._files)
            limit *= _TRIES_GROWTH

    def _without_crowds(self, members: DataFrame) -> DataFrame:
        """Regroup the members of skewed groups by their rarest shingles, without losing edges."""
        is_skewed = F.col("askers") > _CROWD
        member_cols = ["leader", "id", "component"]
        skewed_members = members.filter(is_skewed).select("id", "component").distinct()
        if skewed_members.isEmpty():
            return members
        texts = filter_by_keys(
            self._suspects.select("id", "text"), skewed_members, "id"
        )
        regrouped = build_prefix_groups(texts, self._similarity, self._files).join(
            skewed_members, "id"
        )
        labelled = (
            members.filter(~is_skewed)
            .select(member_cols)
            .union(regrouped.select(member_cols))
        )
        return _find_cross_component_groups(labelled, self._files)

    def _candidates(self, members: DataFrame, tile_side: int, limit: int) -> DataFrame:
        """Return each outlier's ``limit`` closest candidates, with their rank in ``turn``."""
        sketches = members.join(self._suspects.drop("text"), "id")
        closest = _tiles(sketches, tile_side).mapInArrow(
            partial(_find_closest_candidates, similarity=self._similarity, limit=limit),
            "id long, partner long, distance long",
        )
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy("distance", "partner")
        )
        candidates = (
            closest.distinct().withColumn("turn", rank).filter(F.col("turn") <= limit)
        )
        return materialize_as_parquet(candidates, "candidates", self._files)


def _filter_similar_pairs(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    cached_text, partner_shingles = None, set()
    for doc_id, partner, text, partner_text in rows:
        if partner_text != cached_text:
            cached_text = partner_text
            partner_shingles = similarity.shingles(partner_text)
        shingles = similarity.shingles(text)
        total_size = len(shingles) + len(partner_shingles)
        if shingles and similarity.allows(
            total_size, total_size - 2 * len(shingles & partner_shingles)
        ):
            yield doc_id, partner


def _find_cross_component_groups(labelled: DataFrame, files: int) -> DataFrame:
    """Return members of groups that span components, flagging those outside the largest one."""
    component_sizes = labelled.groupBy("leader", "component").count()
    group_stats = component_sizes.groupBy("leader").agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("askers"),
        F.max(F.struct("count", "component"))["component"].alias("largest"),
    )
    is_outlier = F.col("component") != F.col("largest")
    cross_component = join_aggregate(
        labelled, group_stats.filter("askers > 0"), "leader", files=files
    )
    flagged = cross_component.withColumns(
        {"is_stray": is_outlier, "is_asking": is_outlier}
    ).drop("largest")
    return materialize_as_parquet(flagged, "mixed-circles", files)


def _filter_pending_groups(members: DataFrame, ids: DataFrame, files: int) -> DataFrame:
    """Keep the groups with outliers in ``ids``, and flag only those outliers as probe rows."""
    flagged = members.join(ids.withColumn("listed", F.lit(True)), "id", "left")
    flagged = flagged.withColumn("is_asking", F.expr("is_stray AND listed")).drop(
        "listed", "askers"
    )
    probe_counts = (
        flagged.filter("is_asking").groupBy("leader").agg(F.count("*").alias("askers"))
    )
    return join_aggregate(flagged, probe_counts, "leader", files=files)


def _tiles(members: DataFrame, side: int) -> DataFrame:
    """Partition each group into tiles of about ``side`` probe rows by ``side`` target members."""
    n_rows = F.ceil(F.col("askers") / side)
    n_cols = F.ceil(F.col("size") / side)

    def hash_bucket(n_buckets: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n_buckets)

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            (row * n_cols + column).alias("tile"), F.lit(is_probe).alias("asks")
        )

    target_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1),
        lambda r: assign_tile(r, hash_bucket(n_cols), False),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), n_cols - 1),
        lambda c: assign_tile(hash_bucket(n_rows), c, True),
    )
    assignments = F.when(
        F.col("is_asking"), F.concat(target_tiles, probe_tiles)
    ).otherwise(target_tiles)
    tiled = members.select("*", F.inline(assignments)).drop(
        "size", "askers", "is_asking"
    )
    return tiled.repartition("leader", "tile").sortWithinPartitions(
        "leader", "tile", "asks"
    )


def _find_closest_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig, limit: int
) -> Iterator[pa.RecordBatch]:
    """For each probe row in a tile, yield the closest possible matches from other components."""
    for batch in rebatch_by_group(batches, ["leader", "tile"]):
        ids, component, size, is_outlier, is_probe = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("id", "component", "n_shingles", "is_stray", "asks")
        )
        bitmaps = ParityBitmaps(batch["parity"].to_pylist())
        starts = find_group_starts(batch, ["leader", "tile"])
        probes = np.flatnonzero(is_probe)
        tile = np.searchsorted(starts, probes, side="right") - 1
        n_targets = np.add.reduceat(~is_probe, starts, dtype=np.int64)[tile]
        for chunk in chunk_by_weight(n_targets, _PAIRS_AT_ONCE):
            a = np.repeat(probes[chunk], n_targets[chunk])
            b = concat_ranges(starts[tile[chunk]], n_targets[chunk])
            is_candidate = (component[a] != component[b]) & (
                ~is_outlier[b] | (ids[b] < ids[a])
            )
            is_candidate &= similarity.allows(
                size[a] + size[b], np.abs(size[a] - size[b])
            )
            a, b = a[is_candidate], b[is_candidate]
            distance = bitmaps.distances(a, b)
            is_close = similarity.allows(size[a] + size[b], distance)
            pairs = np.unique(
                np.column_stack([ids[a], distance, ids[b]])[is_close], axis=0
            )
            pairs = pairs[
                np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
                < limit
            ]
            yield pa.record_batch(
                {"id": pairs[:, 0], "partner": pairs[:, 2], "distance": pairs[:, 1]}
            )
