"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.batches import rebatch_by_group
from stockloom.llm.keys import join_aggregate
from stockloom.sources.scratch import materialize_as_parquet

_EDGES_SCHEMA = "id long, component long"


def connected_components(
    input_edges: DataFrame, max_files: int | None = None
) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``component``, the smallest reachable id.

    The smallest id in each component has no output row. Each iteration contracts the edges within
    a batch and redirects every edge to its target's parent (pointer jumping), until the graph is a
    star forest. The centre of a large star is only used as a join key, where Spark can split skewed
    partitions, and never as a grouping key. Each iteration is materialized in at most
    ``max_files`` files.
    """
    edges = materialize_as_parquet(
        input_edges.toDF("id", "component").mapInArrow(_contract_edges, _EDGES_SCHEMA),
        "edges",
        max_files,
    )
    while not _is_star_forest(edges):
        parents = (
            edges.groupBy("id").agg(F.min("component")).toDF("component", "parent")
        )
        redirected = join_aggregate(
            edges, parents, "component", "left", max_files
        ).select("id", F.coalesce("parent", "component").alias("component"))
        contracted = (
            redirected.repartition("id")
            .sortWithinPartitions("id")
            .mapInArrow(
                lambda batches: _contract_edges(rebatch_by_group(batches, ["id"])),
                _EDGES_SCHEMA,
            )
        )
        edges = materialize_as_parquet(contracted, "edges", max_files)
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to its own ``id`` if no smaller id is connected."""
    labelled = df.join(components, "id", "left")
    return labelled.withColumn("component", F.coalesce("component", "id"))


def update_components(
    components: DataFrame, new_edges: DataFrame, max_files: int | None = None
) -> DataFrame:
    """Incrementally update components with new edges, recomputing only the affected ones."""
    src_labelled = with_component(new_edges.toDF("id", "other"), components)
    component_edges = with_component(
        src_labelled.selectExpr("other AS id", "component AS other"), components
    )
    merged = connected_components(
        component_edges.select("component", "other"), max_files
    )
    remapped = components.join(merged.toDF("component", "into"), "component", "left")
    return materialize_as_parquet(
        merged.union(remapped.select("id", F.coalesce("into", "component"))),
        "edges",
        max_files,
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, id, 1, 0, component, 0, 1) AS (node, parents, has_child)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("parents") + F.max("has_child")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each batch's edges to point every node at the smallest id reachable in that batch."""
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        left, right = node_idx.reshape(2, batch.num_rows)
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        is_child = nodes[root] != nodes
        yield pa.record_batch(
            {"id": nodes[is_child], "component": nodes[root[is_child]]}
        )
