"""Compare approximate reports with exact counts and ranks."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockloom.operators import sketches
from stockloom.operators.pareto import abc_classify
from stockloom.queries import sketches as queries
from tests.helpers import make_df, collect_sorted, run_sql, arrow_to_tuples


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_skus = defaultdict(list)
    query = "SELECT warehouse_id, week_start_date, sku_id FROM inventory_weekly WHERE qty_used > 0"
    for warehouse, week, sku in arrow_to_tuples(run_sql(data_dir, query)):
        exact_skus[warehouse, "month", week.replace(day=1)].append(sku)
        exact_skus[warehouse, "year", week.replace(month=1, day=1)].append(sku)
        exact_skus[warehouse, "all", None].append(sku)
    rows = queries.approx_active_skus(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(list(exact_skus))
    for row in rows:
        assert row.row_count == len(exact_skus[row[:3]])
        assert row.approx_sku_count == pytest.approx(
            len(set(exact_skus[row[:3]])), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """SELECT supplier_id, list(lead_time_days) FROM inventory_weekly
                  WHERE lead_time_days IS NOT NULL GROUP BY ALL"""
    lead_times_by_supplier = dict(arrow_to_tuples(run_sql(data_dir, query)))
    rows = queries.approx_lead_time_quantiles(spark, data_dir).collect()
    assert len(rows) == len(lead_times_by_supplier)
    for row in rows:
        lead_times = np.array(lead_times_by_supplier[row.supplier_id])
        assert row.observations == len(lead_times)
        for column, quantile in sketches.LEAD_TIME_QUANTILES.items():
            assert (lead_times < row[column]).sum() <= (quantile + 0.005) * len(
                lead_times
            ) + 1
            assert (lead_times <= row[column]).sum() >= (quantile - 0.005) * len(
                lead_times
            ) - 1


def assert_finds_heavy_hitters(actual_rows, exact_counts):
    totals = Counter()
    for (warehouse, _), count in exact_counts.items():
        totals[warehouse] += count
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual_rows}
    for row in actual_rows:
        assert row.warehouse_rows == totals[row.warehouse_id]
        assert exact_counts[row[:2]] >= 0.005 * row.warehouse_rows
        assert (
            abs(row.approx_rows - exact_counts[row[:2]]) <= 0.005 * row.warehouse_rows
        )


def test_finds_heavy_hitter_skus(spark, data_dir):
    query = "SELECT warehouse_id, sku_id FROM stock_movements WHERE sku_id NOTNULL"
    movements = run_sql(data_dir, query)
    actual_rows = queries.approx_busiest_skus(spark, data_dir).collect()
    assert_finds_heavy_hitters(actual_rows, Counter(arrow_to_tuples(movements)))


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    sku_expr = "CASE WHEN id < 20000 THEN id DIV 1000 WHEN id < 30000 THEN id DIV 499 ELSE id END"
    df = spark.range(100_000).selectExpr(
        "'W' AS warehouse_id", f"string({sku_expr}) AS sku_id"
    )
    actual_rows = sketches.approx_busiest_skus(df.repartition(8)).collect()
    assert_finds_heavy_hitters(actual_rows, Counter(arrow_to_tuples(df.toArrow())))


def assert_near_exact(approx_df):
    exact_df = abc_classify(approx_df.withColumnRenamed("abc_class", "approximate"))
    rows = exact_df.orderBy("value_rank").collect()
    assert [row.approximate for row in rows] == sorted(row.approximate for row in rows)
    last_row_by_value = {row.total_value_used: row for row in rows}
    for row in last_row_by_value.values():
        is_near_cutoff = (
            min(abs(row.cum_pct_value - cutoff) for cutoff in (0.8, 0.95)) <= 0.01
        )
        assert row.approximate == row.abc_class or is_near_cutoff


def test_approx_abc_classes_differ_only_near_cutoffs(spark, data_dir):
    assert_near_exact(queries.approx_abc_classes(spark, data_dir))


@pytest.mark.parametrize(
    "value",
    [
        "if(id = 0, 1e-3, 1e9 + id * 1e-6)",
        "if(id < 1000, 7, id / 1000)",
        "exp(id / 10)",
        "5",
    ],
    ids=["nearly equal", "a third tied", "vast range", "all equal"],
)
def test_approx_abc_classes_handle_skewed_and_tied_values(spark, value):
    values_df = spark.range(3_000).select(
        F.col("id").alias("sku_id"),
        F.expr(value).cast("double").alias("total_value_used"),
    )
    assert_near_exact(sketches.approx_abc_classes(values_df))


def test_skus_with_zero_or_null_value_are_class_c(spark):
    values_df = make_df(
        spark, "sku_id int, total_value_used double", [(1, 0), (2, None)]
    )
    assert collect_sorted(sketches.approx_abc_classes(values_df), "abc_class") == [
        ("C",),
        ("C",),
    ]
