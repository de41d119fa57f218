"""Exact top-k maximum inner product search over a pivot-distance index.

Vectors are sorted by nearest pivot and distance to that pivot (Jagadish et al. 2005), and
consecutive rows are stored as annuli. The triangle inequality gives an upper bound on the scores in
an annulus, so a query scans annuli by descending bound and stops once none can enter its top k.

Shards are evenly sized range partitions of that sort order, so identical vectors do not cause skew.
The same bound prunes shards, so a query is routed only to those that can affect its result. A task
holds one shard and one block of queries, both of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.llm.batches import concat_ranges, sorted_distinct
from stockloom.sources.scratch import materialize_as_parquet

_ANNULUS_ROWS = 256
_QUERIES_AT_ONCE = 2048
_PRODUCTS_AT_ONCE = 1 << 21
_PIVOT_ROUNDS = 5
_SAMPLE_PER_PIVOT = 4
_SHARD_GROUPS = 4096
_NO_SCORE = np.iinfo(np.int64).min + 1
_ANNULI = "pivot long, inner double, outer double, largest_square double, ids binary, vectors binary"


@dataclass(frozen=True)
class PivotIndex:
    """The pivots, the stored annuli of every shard, and the ``zones`` used to route queries.

    A zone is the annulus covering one pivot's vectors in shards ``first`` to ``last``. Shards are
    grouped so that there are at most 4,096 more zones than pivots, regardless of the data.
    """

    pivots: np.ndarray
    annuli: DataFrame
    zones: pa.Table


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x); null or non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(scale * x.cast("double")))

    return F.transform(vector, quantize_component)


def build_index(
    vectors: DataFrame,
    sample_rows: int = 1 << 14,
    shard_rows: int = 1 << 15,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> PivotIndex:
    """Index integer vectors, using the k-means centroids of ``sample_rows`` of them as pivots.

    The pivot count is the square root of the row count, capped at one per four sampled rows.
    Rows with a null id, vector or component are dropped, and the rest are deduplicated. Vectors
    shorter than the longest are zero-padded. Other columns are ignored.
    """
    vectors_df = materialize_as_parquet(
        _prepare_vectors(vectors, id_col, vector_col), "vectors"
    )
    row_count, dim = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    sampled_df = vectors_df.filter(
        F.pmod("hash", max(1, row_count // (2 * sample_rows))) == 0
    )
    sample = _to_matrix(
        sampled_df.orderBy("hash").limit(sample_rows).toArrow()["vector"], dim or 1
    )
    num_pivots = max(1, min(math.isqrt(row_count), sample_rows // _SAMPLE_PER_PIVOT))
    pivots = _k_means(sample.astype(float), num_pivots)

    keyed_schema = f"{vectors_df.schema.toDDL()}, pivot long, distance double"
    keyed_df = materialize_as_parquet(
        vectors_df.mapInArrow(partial(_add_pivot_keys, pivots=pivots), keyed_schema),
        "keyed-vectors",
    )
    num_shards = max(1, math.ceil(row_count / shard_rows))
    sort_cols = ("pivot", "distance", "hash")
    sorted_df = keyed_df.repartitionByRange(
        num_shards, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    annuli = sorted_df.mapInArrow(
        lambda batches: (_build_annuli(b, pivots) for b in batches), _ANNULI
    )
    annuli = materialize_as_parquet(
        annuli.withColumn("shard", F.spark_partition_id().cast("long")), "annuli"
    )

    shard_group = F.floor(F.col("shard") / math.ceil(num_shards / _SHARD_GROUPS))
    zones = annuli.groupBy("pivot", shard_group.alias("group")).agg(
        F.min("shard").alias("first"),
        F.max("shard").alias("last"),
        F.min("inner").alias("inner"),
        *(F.max(name).alias(name) for name in ("outer", "largest_square")),
    )
    return PivotIndex(pivots, annuli, zones.toArrow())


def top_inner_products(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 1 << 14,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, match id and ``score``.

    Scores are exact as long as they fit in 64 bits, and ties go to the smaller id. Queries are
    cleaned as in ``build_index``; different vectors with the same id share one ranking. The result
    is empty if the index is empty or there are no queries.
    """
    pivots, zones = index.pivots, index.zones

    def search(queries_df: DataFrame, scouting: bool) -> DataFrame:
        route = partial(_route_queries, pivots=pivots, zones=zones, scouting=scouting)
        routed = queries_df.mapInArrow(
            route, f"{queries_df.schema.toDDL()}, shards array<long>"
        )
        left, right = _tiles(
            materialize_as_parquet(routed, "routed-queries"), index.annuli, block_rows
        )
        search_tile = partial(
            _search_shard, pivots=pivots, k=k, skip_own_id=skip_own_id
        )
        tiles = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
        return tiles.applyInArrow(
            lambda a, b: search_tile(a, b), "query_id long, id long, score long"
        )

    def select_top_k(candidates_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)

    # Search each query's most promising shard first to get a score threshold for pruning the rest.
    queries_df = materialize_as_parquet(
        _prepare_vectors(queries, id_col, vector_col), "queries"
    )
    top_k_df = materialize_as_parquet(
        select_top_k(
            search(queries_df.withColumn("floor", F.lit(None).cast("long")), True)
        ),
        "scouted",
    )
    thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    top_k_df = select_top_k(
        top_k_df.drop("rank").union(
            search(queries_df.join(thresholds_df, "id", "left"), False)
        )
    )
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    pivots: np.ndarray,
    zones: pa.Table,
    scouting: bool,
) -> Iterator[pa.RecordBatch]:
    """Add a ``shards`` column listing the shards to search for each query.

    The first pass (``scouting``) selects the query's primary shard. The second selects all other
    shards whose upper bound meets the query's score threshold.
    """
    if not len(zones):
        return
    first_shard, last_shard, pivot_idx = (
        zones[name].to_numpy() for name in ("first", "last", "pivot")
    )
    chunk_size = max(1, _PRODUCTS_AT_ONCE // len(zones))
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        queries = _to_matrix(chunk["vector"], pivots.shape[1])
        # Use exact integer scores so that both passes select the same primary shard.
        primary_shard = first_shard[
            _inner_products(queries, pivots[pivot_idx].astype(np.int64)).argmax(axis=1)
        ]
        query_idx = np.arange(len(chunk))
        shard_ids = primary_shard
        if not scouting:
            thresholds = chunk["floor"].fill_null(_NO_SCORE).to_numpy()
            query_idx, zone_idx = np.nonzero(
                compute_score_upper_bounds(queries, zones, pivots)
                >= thresholds[:, None]
            )
            shard_counts = (last_shard - first_shard + 1)[zone_idx]
            pairs = sorted_distinct(
                np.repeat(query_idx, shard_counts) << 32
                | concat_ranges(first_shard[zone_idx], shard_counts)
            )
            query_idx, shard_ids = np.divmod(
                pairs[pairs & 0xFFFFFFFF != primary_shard[pairs >> 32]], 1 << 32
            )
        offsets = np.searchsorted(query_idx, np.arange(len(chunk) + 1))
        yield chunk.append_column(
            "shards", pa.ListArray.from_arrays(offsets, shard_ids)
        )


def _tiles(
    routed: DataFrame, annuli: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Key queries and annuli by ``shard`` and ``block`` for cogrouping.

    A shard's queries are hashed into enough blocks to average at most ``block_rows`` each, and its
    annuli are replicated to every block.
    """
    query_shards_df = routed.withColumn("shard", F.explode("shards")).drop("shards")
    block_counts_df = query_shards_df.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    block_counts_df = materialize_as_parquet(block_counts_df, "blocks", files=1)
    query_block = F.pmod("hash", "blocks")
    all_blocks = F.expr("explode(sequence(0, blocks - 1))")
    return (
        query_shards_df.join(block_counts_df, "shard")
        .withColumn("block", query_block)
        .drop("blocks"),
        annuli.join(block_counts_df, "shard")
        .withColumn("block", all_blocks)
        .drop("blocks"),
    )


def _prepare_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = vectors.select(
        vectors[id_col].cast("long"), vectors[vector_col].cast("array<long>")
    )
    df = df.toDF("id", "vector").filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return df.distinct().withColumn("hash", F.xxhash64("id", "vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with ``dim`` columns, zero-padding or truncating as needed.

    Truncation does not affect scores, as the extra components would only be multiplied by zero.
    """
    list_array = vectors if isinstance(vectors, pa.Array) else vectors.combine_chunks()
    lengths = np.minimum(list_array.value_lengths().to_numpy(), dim)
    matrix = np.zeros((len(list_array), dim), np.int64)
    value_idx = concat_ranges(list_array.offsets.to_numpy()[:-1], lengths)
    matrix[np.arange(dim) < lengths[:, None]] = list_array.values.to_numpy()[value_idx]
    return matrix


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_norms = (centroids**2).sum(axis=1)
    num_chunks = 1 + len(points) * len(centroids) // _PRODUCTS_AT_ONCE
    return np.concatenate(
        [
            (sq_norms - 2 * chunk @ centroids.T).argmin(axis=1)
            for chunk in np.array_split(points, num_chunks)
        ]
    )


def _k_means(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:num_clusters]
    for _ in range(_PIVOT_ROUNDS):
        labels = _find_nearest_centroids(sample, centroids)
        centroids = np.array(
            [sample[labels == c].mean(axis=0) for c in np.unique(labels)]
        )
    return centroids


def _add_pivot_keys(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        pivot_idx = _find_nearest_centroids(vectors, pivots)
        distance = np.linalg.norm(vectors - pivots[pivot_idx], axis=1)
        yield batch.append_column("pivot", pivot_idx).append_column(
            "distance", distance
        )


def _build_annuli(rows: pa.RecordBatch, pivots: np.ndarray) -> pa.RecordBatch:
    """Pack sorted rows into annuli, storing vectors in the smallest integer dtype that fits."""
    ids, pivot_idx, distance = (
        rows[name].to_numpy() for name in ("id", "pivot", "distance")
    )
    vectors = _to_matrix(rows["vector"], pivots.shape[1])
    storage_dtype = np.min_scalar_type(min(vectors.min(), ~vectors.max()))
    return pa.RecordBatch.from_pylist(
        [
            {
                "pivot": pivot_idx[annulus_rows[0]],
                "inner": distance[annulus_rows[0]],
                "outer": distance[annulus_rows[-1]],
                "largest_square": (vectors[annulus_rows].astype(float) ** 2)
                .sum(axis=1)
                .max(),
                "ids": ids[annulus_rows].tobytes(),
                "vectors": vectors[annulus_rows].astype(storage_dtype).tobytes(),
            }
            for cluster_rows in np.split(
                np.arange(len(ids)), np.flatnonzero(np.diff(pivot_idx)) + 1
            )
            for annulus_rows in np.array_split(
                cluster_rows, math.ceil(len(cluster_rows) / _ANNULUS_ROWS)
            )
        ]
    )


def get_annulus_rows(
    annuli: pa.Table, number: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ids and vectors of the annulus at index ``number``."""
    ids = np.frombuffer(annuli["ids"][number].as_py(), np.int64)
    data = annuli["vectors"][number]
    item_bytes = len(data.as_buffer()) // (len(ids) * dim)
    return ids, np.frombuffer(data.as_py(), f"i{item_bytes}").reshape(-1, dim)


def compute_score_upper_bounds(
    queries: np.ndarray, annuli: pa.Table, pivots: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the score for each pair of query and annulus.

    Since q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, the minimum distance to the annulus gives one
    bound. Another is q.p + |q| r, for pivot p and outer radius r. The tighter one is used.
    """
    queries = queries.astype(float)
    pivot_idx, inner_radius, outer_radius, max_sq_norm = (
        annuli[name].to_numpy()
        for name in ("pivot", "inner", "outer", "largest_square")
    )
    query_sq_norm = (queries**2).sum(axis=1, keepdims=True)
    pivot_dot = queries @ pivots[pivot_idx].T
    pivot_sq_norm = (pivots[pivot_idx] ** 2).sum(axis=1)
    pivot_distance = np.sqrt((query_sq_norm - 2 * pivot_dot + pivot_sq_norm).clip(0))
    min_distance = np.maximum(
        pivot_distance - outer_radius, inner_radius - pivot_distance
    ).clip(0)
    ball_bound = pivot_dot + np.sqrt(query_sq_norm) * outer_radius
    tolerance = 1e-6 * (query_sq_norm + max_sq_norm + pivot_sq_norm)
    return (
        np.minimum((query_sq_norm + max_sq_norm - min_distance**2) / 2, ball_bound)
        + tolerance
    )


class _TopKAccumulator:
    """Tracks the running top ``k`` scores and ids for each query in a batch."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.needed = thresholds.copy()
        self.scores = np.full((len(thresholds), k), _NO_SCORE)
        self.ids = np.zeros((len(thresholds), k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores.max(axis=1) >= self.needed[query_idx]
        query_idx = query_idx[meets_threshold]
        scores = scores[meets_threshold]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k_idx = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k_idx, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        self.needed[query_idx] = np.maximum(
            self.needed[query_idx], self.scores[query_idx, -1]
        )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using faster float64 math when all sums fit in 53 bits."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2.0**53:
        return (left @ right.T).astype(np.int64)
    return queries @ vectors.T.astype(np.int64)


def _search_shard(
    block: pa.Table, annuli: pa.Table, pivots: np.ndarray, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(block), _QUERIES_AT_ONCE):
        chunk = block.slice(start, _QUERIES_AT_ONCE)
        query_ids = chunk["id"].to_numpy()
        queries = _to_matrix(chunk["vector"], pivots.shape[1])
        top_k = _TopKAccumulator(chunk["floor"].fill_null(_NO_SCORE).to_numpy(), k)
        bounds = compute_score_upper_bounds(queries, annuli, pivots)
        # Scan in rounds of 1, 2, 4, ... annuli per query so that queries share each matrix product.
        scan_round = np.log2(1 + np.argsort(-bounds, axis=1).argsort(axis=1)).astype(
            int
        )
        for current_round in range(len(annuli).bit_length()):
            scan_mask = (scan_round == current_round) & (
                bounds >= top_k.needed[:, None]
            )
            if not scan_mask.any():
                break
            for annulus_idx in np.flatnonzero(scan_mask.any(axis=0)):
                active_idx = np.flatnonzero(scan_mask[:, annulus_idx])
                ids, vectors = get_annulus_rows(annuli, annulus_idx, pivots.shape[1])
                scores = _inner_products(queries[active_idx], vectors)
                if skip_own_id:
                    scores[query_ids[active_idx, None] == ids] = _NO_SCORE
                top_k.offer(active_idx, ids, scores)
        query_idx, rank_idx = np.nonzero(top_k.scores > _NO_SCORE)
        results.append(
            [
                query_ids[query_idx],
                top_k.ids[query_idx, rank_idx],
                top_k.scores[query_idx, rank_idx],
            ]
        )
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])
