"""Tests comparing range-partitioned running totals, quantiles and allocations to local results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockloom.functions.sorting import desc_nulls_last_key
from stockloom.operators import ordered, slices
from stockloom.operators.pareto import abc_classify
from tests.helpers import assert_same_rows, make_df, collect_sorted

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
amounts = st.none() | st.sampled_from([0.0, 5.0]) | st.integers(-9, 99).map(float)


def sum_non_null(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def test_running_totals_match_python_reference(spark, as_on_a_cluster):
    @few_examples
    @given(
        st.lists(
            st.tuples(st.sampled_from(["a", "a", "b", None]), amounts), min_size=20
        )
    )
    def check(pairs):
        rows = [(row_id, group, amount) for row_id, (group, amount) in enumerate(pairs)]
        expected = []
        for group in {group for group, _ in pairs}:
            group_rows = [row for row in rows if row[1] == group]
            group_rows.sort(key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
            values = [row[2] for row in group_rows]
            expected += [
                (
                    *row,
                    sum_non_null(values[:i]),
                    sum_non_null(values[: i + 1]),
                    sum_non_null(values),
                )
                for i, row in enumerate(group_rows)
            ]
        df = make_df(spark, "id int, g string, v double", rows).repartition(3)
        sort_keys = [desc_nulls_last_key("v"), "id"]
        actual_df = ordered.running_totals(df, sort_keys, {"v": F.col("v")}, ["g"])
        assert_same_rows(collect_sorted(actual_df), expected)

    check()


def test_quantiles_match_numpy(spark, as_on_a_cluster):
    probabilities = [0, 0.25, 0.5, 0.9, 1]

    @few_examples
    @given(st.lists(amounts.filter(lambda value: value is not None), min_size=1))
    def check(values):
        ranks_df = ordered.value_ranks(
            make_df(spark, "v double", [(v,) for v in values]), "v"
        )
        actual = ranks_df.agg(
            *(ordered.quantile_from_ranks("v", p) for p in probabilities)
        ).first()
        assert list(actual) == pytest.approx(np.quantile(values, probabilities))

    check()


@pytest.mark.parametrize("partitions", [1, 3])
def test_exact_quantile_is_independent_of_partitioning(
    spark, as_on_a_cluster, partitions
):
    df = make_df(spark, "v double", [(10,), (None,), (1,), (3,), (2,)]).repartition(
        partitions
    )
    assert collect_sorted(ordered.exact_quantile(df, "v", 0.25)) == [(1.75,)]


def test_skewed_group_with_ties_is_split_across_slices(spark, as_on_a_cluster):
    df = spark.range(30_000).selectExpr("id", "if(id < 20000, 0, id) AS g", "1 AS v")
    slice_counts = (
        ordered._assign_range_slices(df, ["v", "id"], ["g"]).groupBy("_slice").count()
    )
    assert max(row["count"] for row in slice_counts.collect()) < 6_000
    totals_df = ordered.running_totals(df, ["v", "id"], {"v": F.col("v")}, ["g"])
    assert totals_df.filter("running_v = if(g = 0, id + 1, 1)").count() == 30_000


@pytest.mark.parametrize("partitions", [1, 16, 17, 1500])
def test_slice_count_scales_with_shuffle_partitions_without_changing_totals(
    spark, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = session.range(60_000).selectExpr("id", "string(id % 3) AS g")
    sliced_df = ordered._assign_range_slices(df, ["id"], ["g"]).select(
        "g", "id", "_slice"
    )
    totals_df = ordered.running_totals(df, ["id"], {"n": F.lit(1)}, ["g"])
    session.conf.set("spark.sql.shuffle.partitions", 8)

    slice_ids = sliced_df.toArrow().sort_by([("g", "ascending"), ("id", "ascending")])[
        "_slice"
    ]
    sizes = np.unique(slice_ids, return_counts=True)[1]
    assert (np.diff(slice_ids) >= 0).all()
    assert len(sizes) == 2 * partitions and sizes.max() < 4 * sizes.mean()
    assert (
        totals_df.filter("running_n = id DIV 3 + 1 AND grand_n = 20000").count()
        == 60_000
    )
    assert len(sliced_df._jdf.queryExecution().optimizedPlan().toString()) < 10_000


@pytest.mark.parametrize("count", [1, 3, 4, 9, 10, 26, 27, 28])
def test_slice_ids_are_complete_and_sorted_for_any_search_tree_shape(
    spark, monkeypatch, count
):
    monkeypatch.setattr(slices, "FAN_OUT", 3)
    sliced_df = slices.with_slice(spark.range(400), ["id"], count, 400)
    slice_ids = [slice_id for _, slice_id in collect_sorted(sliced_df, "id", "_slice")]
    assert slice_ids == sorted(slice_ids) and (len(slice_ids), len(set(slice_ids))) == (
        400,
        count,
    )


def test_final_cumulative_share_is_exactly_one(spark, as_on_a_cluster):
    df = spark.range(5_000).selectExpr(
        "id AS sku_id", "exp(id / 301) AS total_value_used"
    )
    assert abc_classify(df).agg(
        F.max("cum_pct_value"), F.max("cum_pct_skus")
    ).first() == (1, 1)


@pytest.mark.parametrize(
    ("values", "classes"),
    [
        ([90, 6, 4], "BCC"),
        ([70, 10, 10, 10], "AABC"),
        ([0, 0], "CC"),
        ([None, 4, 1], "CAC"),
    ],
)
def test_sku_crossing_threshold_gets_next_abc_class(spark, values, classes):
    df = make_df(spark, "sku_id int, total_value_used double", enumerate(values))
    assert collect_sorted(abc_classify(df), "sku_id", "abc_class") == list(
        enumerate(classes)
    )


def test_allocation_fills_items_in_order(spark, as_on_a_cluster):
    pools = [
        ("part", 12),
        ("exact", 10.1),
        ("excess", 99),
        ("negative", -1),
        ("null", None),
    ]
    items = [
        (group, *item)
        for group in [*dict(pools), "none"]
        for item in [(1, 10.1), (2, 20.2)]
    ]
    allocated_df = ordered.allocate(
        make_df(spark, "g string, qty double", [*pools, ("unused", 5)]),
        "qty",
        make_df(spark, "g string, n int, size double", items),
        "size",
        ["g"],
        ["n"],
    )
    assert_same_rows(
        collect_sorted(allocated_df, "g", "n", "qty"),
        [
            ("part", 1, 10.1),
            ("part", 2, 1.9),
            ("exact", 1, 10.1),
            ("excess", 1, 10.1),
            ("excess", 2, 20.2),
        ],
    )
