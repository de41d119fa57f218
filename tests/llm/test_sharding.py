"""Test stratified interleaving: balanced shards, contiguous slots and the same source mix per shard."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockloom.llm.keys import rank_by_random_value, uniform
from stockloom.llm.sharding import interleave_shards, write_shards
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import with_extra_columns

SOURCE_EXPR = "CASE WHEN id < 600 THEN 'web' WHEN id < 900 THEN 'books' WHEN id < 983 THEN 'code' END"


def assert_balanced_shards(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (n, slot) for n in range(num_shards) for slot in range(sizes[n])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_every_shard_preserves_source_proportions(spark, as_on_a_cluster):
    docs_df = spark.range(1003).selectExpr("id AS doc_id", f"{SOURCE_EXPR} AS source")
    rows = interleave_shards(docs_df, 10).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1003))
    assert_balanced_shards([(row.shard, row.slot) for row in rows], 10)
    source_counts = Counter((row.shard, row.source) for row in rows)
    for source, total in {"web": 600, "books": 300, "code": 83, None: 20}.items():
        assert all(
            abs(source_counts[shard, source] - total / 10) <= 2 for shard in range(10)
        )


def test_shards_match_reference_sort_by_fractional_rank(spark, as_on_a_cluster):
    docs_df = spark.range(1003).selectExpr("id AS doc_id", f"{SOURCE_EXPR} AS source")
    keyed_rows = docs_df.select(
        uniform(0, "doc_id"), "doc_id", uniform(0, F.struct("source"))
    ).collect()
    fractional_ranks = []
    for offset in {row[2] for row in keyed_rows}:
        shuffled = sorted(row for row in keyed_rows if row[2] == offset)
        fractional_ranks += [
            ((rank + offset) / len(shuffled), row[1])
            for rank, row in enumerate(shuffled)
        ]
    shard_ids = [position * 10 // 1003 for position in range(1003)]
    assignments = [
        (shard, position - shard_ids.index(shard))
        for position, shard in enumerate(shard_ids)
    ]
    expected = [
        (doc_id, *assignment)
        for (_, doc_id), assignment in zip(sorted(fractional_ranks), assignments)
    ]
    assert collect_sorted(
        interleave_shards(docs_df, 10), "doc_id", "shard", "slot"
    ) == sorted(expected)


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = spark.range(200).selectExpr("id AS doc_id", "id % 3 AS source")
    baseline = collect_sorted(interleave_shards(docs_df, 4))
    assert collect_sorted(interleave_shards(docs_df.repartition(3), 4)) == baseline
    assert collect_sorted(interleave_shards(docs_df, 4, seed=1)) != baseline


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [(None, None, None)] * 2 + [(1, "a", "")] * 3 + [(2, "a", "long " * 200_000)]
    docs_df = make_df(spark, "doc_id long, source string, text string", rows)
    extra_columns = ["group", "rank", "row", "draw", "tie", "a.b"]
    sharded_df = interleave_shards(
        with_extra_columns(docs_df, "shard", *extra_columns), 8
    )
    assert sharded_df.columns == [*docs_df.columns, *extra_columns, "shard", "slot"]
    sharded_rows = sharded_df.collect()
    assert Counter(row[:-2] for row in sharded_rows) == Counter(
        (*row, *extra_columns) for row in rows
    )
    assert_balanced_shards([row[-2:] for row in sharded_rows], 8)
    assert interleave_shards(docs_df.limit(0), 8).isEmpty()
    with pytest.raises(ValueError):
        interleave_shards(docs_df, 0)


def test_bucketed_ranks_match_window_function(spark, as_on_a_cluster):
    df = spark.range(3000).selectExpr("id", "greatest(id - 2000, 0) % 50 AS group")
    ranked_df = rank_by_random_value(df.withColumn("draw", uniform(1, "id")))
    rank_matches = "row_number() OVER (PARTITION BY group ORDER BY draw) - 1 = rank"
    size_matches = "count(*) OVER (PARTITION BY group) = group_size"
    assert (
        collect_sorted(ranked_df.selectExpr(rank_matches, size_matches))
        == [(True, True)] * 3000
    )


def test_written_shards_are_in_slot_order(spark, tmp_path, as_on_a_cluster):
    sharded_df = spark.range(90).selectExpr(
        "CAST(id % 2 AS INT) AS shard", "44 - id DIV 2 AS slot"
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted(Path(tmp_path, "out", "shard=1").glob("part-*"))
    assert [
        slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
    ] == list(range(45))
