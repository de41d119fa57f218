"""Parse and validate raw snapshot files line by line.

``lines`` has the columns ``line_id`` (increasing in arrival order), ``file_name`` and ``line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.csv_fields import DECIMAL, INTEGER, fields_match, split_record
from stockloom.functions.dates import parse_iso_date
from stockloom.functions.stock import coalesce_zero
from stockloom.operators.ordered import number_rows
from stockloom.operators.repeats import get_latest_per_key
from stockloom.schemas import DATE, DOUBLE, LONG, PANEL, PANEL_KEY, STAGED_PANEL
from stockloom.sources.scratch import materialize

GOOD = "good"
SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"
BAD_KEY = "bad_key"
BAD_NUMBER = "bad_number"
REJECTION_REASONS = (BAD_SHAPE, BAD_KEY, BAD_NUMBER)

_HEADER = ",".join(PANEL.names)
_NUMERIC_PATTERNS = {
    position: {LONG: INTEGER, DOUBLE: DECIMAL}[field.dataType]
    for position, field in enumerate(PANEL)
    if field.dataType in (LONG, DOUBLE)
}


def number_lines(file_lines: DataFrame, after: int = 0) -> DataFrame:
    """Assign a ``line_id`` to newly read lines, ordered by file arrival and position in the file."""
    with_position = file_lines.withColumn("position", F.monotonically_increasing_id())
    sort_cols = ["arrived_at", "file_path", "file_block_start", "position"]
    return number_rows(with_position, sort_cols, "number").select(
        (F.col("number") + after).alias("line_id"), "file_name", "line_text"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the typed panel columns to every line. Supports streaming input.

    The first matching verdict applies: skipped (blank or a header), bad shape (wrong field count
    or malformed quoting), bad key (missing SKU or unparseable week), bad number, otherwise good.
    An unparseable expiry date becomes null and does not invalidate the line. The typed columns are
    valid only for good lines.
    """
    line = F.col("line_text")
    typed_cols, overflow_checks = {}, []
    for position, name in enumerate(PANEL.names):
        text = F.get("fields", position)
        data_type = STAGED_PANEL[name].dataType
        if data_type == DATE:
            typed_cols[name] = parse_iso_date(text)
        elif position in _NUMERIC_PATTERNS:
            typed_cols[name] = F.when(
                F.col("plain_numbers") & (text != ""), text.try_cast(data_type)
            )
        else:
            typed_cols[name] = F.when(text != "", text)
        if data_type == LONG:
            overflow_checks.append((text != "") & F.col(name).isNull())

    verdict = (
        F.when(line.isNull() | (F.trim(line) == "") | (line == _HEADER), SKIPPED)
        .when(~F.array_size("fields").eqNullSafe(len(PANEL)), BAD_SHAPE)
        .when(F.col("sku_id").isNull() | F.col("week_start_date").isNull(), BAD_KEY)
        .when(~F.col("plain_numbers") | F.greatest(*overflow_checks), BAD_NUMBER)
        .otherwise(GOOD)
    )
    return (
        lines.withColumn("fields", split_record(line))
        .withColumn("plain_numbers", fields_match(F.col("fields"), _NUMERIC_PATTERNS))
        .withColumns(typed_cols)
        .withColumn("verdict", _evaluate_once(verdict))
        .drop("fields", "plain_numbers")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters do not each recompute it."""
    return F.explode(F.array(expr))


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the latest valid line per SKU-week: panel columns, ``line_id`` and ``file_name``."""
    valid_lines = validated.filter(F.col("verdict") == GOOD).select(
        *PANEL.names, "line_id", "file_name"
    )
    return get_latest_per_key(valid_lines, PANEL_KEY, ["line_id"])


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines that failed schema validation, with the rejection ``reason``."""
    return validated.filter(F.col("verdict").isin(*REJECTION_REASONS)).select(
        "line_id", "file_name", "line_text", F.col("verdict").alias("reason")
    )


def load_audit(validated: DataFrame) -> DataFrame:
    """Count the lines per file that were skipped, rejected, superseded or loaded."""
    results = materialize(
        validated.select("file_name", "line_id", "verdict", *PANEL_KEY)
    )
    verdict = F.col("verdict")
    counts = results.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(verdict == name).alias(name)
            for name in (SKIPPED, *REJECTION_REASONS, GOOD)
        ),
    )
    latest_lines = get_latest_per_key(
        results.filter(verdict == GOOD), PANEL_KEY, ["line_id"]
    )
    loaded_counts = latest_lines.groupBy("file_name").agg(F.count("*").alias("loaded"))
    return counts.join(loaded_counts, "file_name", "left").select(
        "file_name",
        "line_count",
        SKIPPED,
        *REJECTION_REASONS,
        (F.col(GOOD) - coalesce_zero("loaded")).alias("superseded"),
        coalesce_zero("loaded").alias("loaded"),
    )
