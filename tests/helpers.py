"""Helpers for building test tables and comparing results."""

import csv
import datetime
import io
import itertools
import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloom.schemas import INPUT_TABLES, PANEL
from stockloom.sources import markers

FIRST_MONDAY = datetime.date(2024, 1, 15)
HEADER = ",".join(PANEL.names)


def week(number):
    return FIRST_MONDAY + datetime.timedelta(weeks=number)


def day(number):
    return FIRST_MONDAY + datetime.timedelta(days=number)


def timestamp_at(days, hours=12):
    return datetime.datetime.combine(day(days), datetime.time()) + datetime.timedelta(
        hours=hours
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow input table from dictionaries. Missing columns default to null."""
    schema = INPUT_TABLES[table_name]
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def history(sku_id, weeks=None, **columns):
    """Build one SKU's snapshots. Lists give one value per week; scalars apply to all weeks."""
    if weeks is None:
        weeks = range(max(len(v) for v in columns.values() if isinstance(v, list)))
    return [
        {"sku_id": sku_id, "week_start_date": week(number)}
        | {name: v[index] if isinstance(v, list) else v for name, v in columns.items()}
        for index, number in enumerate(weeks)
    ]


def make_panel(spark, *histories):
    return table(spark, "inventory_weekly", [row for rows in histories for row in rows])


def collect_sorted(df, *columns):
    """Collect the selected columns as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing doubles to nine significant digits."""

    def sort_key(row):
        exact_key = [
            (v is not None, v) for v, inexact in zip(row, is_double) if not inexact
        ]
        rounded_key = [
            (v is not None, round(v or 0, 4))
            for v, inexact in zip(row, is_double)
            if inexact
        ]
        return exact_key + rounded_key

    actual, expected = list(actual), list(expected)
    is_double = [
        any(isinstance(v, float) for v in values) for values in zip(*actual, *expected)
    ]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
    return actual.num_rows


def evaluate(spark, expression, schema, inputs):
    """Evaluate ``expression`` for each input, in order. It takes one argument per column."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    input_df = make_df(spark, schema, rows)
    result_df = input_df.select(
        expression(*(input_df[name] for name in input_df.columns))
    )
    return [row[0] for row in result_df.collect()]


def make_df(spark, schema_ddl, rows):
    """Build a DataFrame from tuples and a DDL schema such as "a int, b string"."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class Interrupted(Exception):
    """Raised to simulate a job crash."""


def interrupt(*args, **kwargs):
    raise Interrupted


@contextmanager
def killed_at_rename(number):
    """Allow the first ``number`` renames in the block, then raise ``Interrupted`` on the rest."""
    original_move = markers.move
    attempts = itertools.count()

    def move_or_interrupt(*args):
        (original_move if next(attempts) < number else interrupt)(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(markers, "move", move_or_interrupt)
        yield


def crash_at_each_rename(job):
    """Rerun ``job`` until it succeeds, crashing one rename later and yielding after each crash."""
    for number in itertools.count():
        try:
            with killed_at_rename(number):
                job()
        except Interrupted:
            yield number
        else:
            return


def count_scanned_rows(df):
    """Execute a plan without joins or aggregates and return its file scans' output row count."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def collect_stage_metrics(spark, job):
    """Run ``job`` and return its total input and shuffle write record counts."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = [
        *map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for j in jobs for stage_id in j.stageIds},
        )
    ]
    return SimpleNamespace(
        rows_read=sum(stage.inputRecords() for stage in stages),
        rows_shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
    )


def csv_line(**fields):
    """Build a snapshot CSV line from unescaped fields. Defaults to a valid key and empty values."""
    values = {"week_start_date": week(0), "sku_id": "S"} | fields
    return ",".join(str(values.get(name, "")) for name in PANEL.names)


def read_exported_rows(path):
    """Read an export file by file with a standard CSV reader, as a downstream consumer would."""
    parts = (
        [Path(path)] if Path(path).is_file() else sorted(Path(path).glob("part-*.csv"))
    )
    buffers = (io.StringIO(part.read_bytes().decode(), newline="") for part in parts)
    return [row for buffer in buffers for row in csv.DictReader(buffer)]


def list_data_files(path):
    return set(Path(path).rglob("part-*.parquet"))


def count_parquet_rows(path):
    """Count the rows in all Parquet data files under ``path``, including unreferenced files."""
    return sum(pq.read_metadata(file).num_rows for file in list_data_files(path))
