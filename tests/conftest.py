import os

import pytest

from stockloom.session import build_session
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.helpers import history, make_panel


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, dominated by codegen and plan formatting.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate large-scale execution with many partitions, shuffle joins and tiny Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def small_panel(spark):
    """Return a panel of seven SKUs over four weeks, small enough to verify by hand."""

    def make_sku_history(sku_id, category, supplier_id, unit_cost, **weekly_values):
        attributes = {
            "category": category,
            "supplier_id": supplier_id,
            "unit_cost": unit_cost,
        }
        return history(sku_id, **attributes, **weekly_values)

    return make_panel(
        spark,
        # Exactly 80% of total value, urgent, and 30 days from expiry.
        make_sku_history(
            "S1",
            "food",
            1,
            200,
            qty_used=[100, 120, 80, 100],
            ending_stock=[200, 80, 150, 50],
            lead_time_days=7,
            expiry_date="2024-03-06",
        ),
        # Brings the cumulative share to exactly 95%.
        make_sku_history(
            "S2",
            "chem",
            1,
            150,
            qty_used=[20, 30, 20, 30],
            ending_stock=[100, 70, 110, 80],
            lead_time_days=[12, 16, 12, 16],
            expiry_date="2024-08-03",
        ),
        # A slow mover with an unparseable expiry date.
        make_sku_history(
            "S3",
            "metal",
            2,
            100,
            qty_used=[1, 2, 1, 2],
            ending_stock=[55, 53, 52, 50],
            lead_time_days=7,
            expiry_date="not-a-date",
        ),
        # Absent from the last week, and tied in value with S7.
        make_sku_history(
            "S4",
            "metal",
            2,
            50,
            qty_used=[10, 20, 10],
            ending_stock=[35, 15, 5],
            lead_time_days=21,
        ),
        # A single snapshot, with stock exactly at the reorder point and expiring the same day.
        make_sku_history(
            "S5",
            "food",
            3,
            50,
            weeks=[3],
            qty_used=8,
            ending_stock=16,
            lead_time_days=14,
            expiry_date="2024-02-05",
        ),
        # Zero demand and zero cost.
        make_sku_history(
            "S6", "pack", 2, 0, qty_used=[0] * 4, ending_stock=10, lead_time_days=7
        ),
        # Always out of stock, though it has an expiry date.
        make_sku_history(
            "S7",
            "food",
            1,
            100,
            qty_used=[5] * 4,
            ending_stock=0,
            lead_time_days=7,
            expiry_date="2024-03-06",
        ),
    )
