"""Ingest raw snapshot files, quarantining invalid lines instead of failing the load."""

from pyspark.sql import DataFrame

from stockloom.concurrency import map_concurrently
from stockloom.operators.raw_lines import (
    accepted_rows,
    validate_lines,
    number_lines,
    rejected_lines,
)
from stockloom.sources.store import TableStore
from stockloom.sources.text_files import read_file_lines

LOADED_TABLE = "loaded_snapshots"
QUARANTINE_TABLE = "quarantined_lines"


def load_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Store valid lines as a typed panel, quarantine invalid lines, and return the panel."""
    validated = validate_lines(lines)
    tables = {
        LOADED_TABLE: accepted_rows(validated).drop("file_name"),
        QUARANTINE_TABLE: rejected_lines(validated),
    }
    map_concurrently(
        store.spark, lambda name: store.replace(name, tables[name]), list(tables)
    )
    return store.read(LOADED_TABLE)


def load_files(path: str, store: TableStore) -> DataFrame:
    """Run ``load_lines`` on a file or folder. For duplicates, the newest file takes precedence."""
    return load_lines(number_lines(read_file_lines(store.spark, path)), store)
