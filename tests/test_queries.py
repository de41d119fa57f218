"""Compare every exact (non-approximate) built-in query with its reference SQL."""

from pathlib import Path

import pytest

from stockloom.queries.catalog import all_queries, sql_definition
from tests.helpers import assert_matches_sql

QUERIES = all_queries()
EXACT_QUERY_NAMES = [name for name, query in QUERIES.items() if sql_definition(query)]

# Single-metric views compute the same values as the full reports, so they only need one dataset.
REPORT_QUERY_NAMES = [
    n
    for n in EXACT_QUERY_NAMES
    if not QUERIES[n].__module__.endswith(("sku_figures", "snapshots"))
]


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, sql_definition(QUERIES[name])
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_matches_reference_sql_on_edge_cases_across_partitions(
    spark, awkward_dir, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    assert assert_matches_sql(result_df, awkward_dir, sql_definition(QUERIES[name])) > 0


@pytest.mark.parametrize(
    "name",
    [
        "sku_summary_final",
        "csv_load_audit",
        "lot_consumption_trace",
        "movement_reconciliation",
        "planned_order_schedule",
        "stock_aging",
        "stockout_causes",
        "supplier_scorecard",
    ],
)
def test_matches_reference_sql_with_nulls_and_duplicates(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    if not Path(data_dir).exists():
        pytest.skip(f"{data_dir} is optional and absent")
    result_df = QUERIES[name](spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, sql_definition(QUERIES[name])) > 0
