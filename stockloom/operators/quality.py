"""Data quality checks and profiling for inventory snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.dates import parse_expiry
from stockloom.functions.stock import coalesce_zero
from stockloom.operators.lookups import split_join_candidates
from stockloom.policy import DAYS_PER_WEEK
from stockloom.schemas import PANEL, PANEL_KEY
from stockloom.sources.scratch import materialize

# Allows for the combined error of four values that are each rounded to one decimal place.
ROUNDING_TOLERANCE = 0.25

_WEEKS_PER_BITMAP = 64


def validate_panel(
    panel: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return one row per snapshot and failed check, with the ``amount`` of the violation.

    A check passes if a value or an earlier week that it depends on is missing.
    """
    beginning, ending, expiry = map(
        F.col, ("beginning_stock", "ending_stock", "expiry_date")
    )
    required_cols = [name for name in PANEL.names if name != "expiry_date"]
    # Run row-level checks first to keep names and other string columns out of the shuffle.
    row_metrics = panel.select(
        *PANEL_KEY,
        beginning,
        ending,
        sum(F.col(name).isNull().cast("int") for name in required_cols).alias("nulls"),
        (ending - (beginning + F.col("qty_received") - F.col("qty_used"))).alias(
            "imbalance"
        ),
        ((expiry != "") & parse_expiry(expiry).isNull()).alias("unreadable_expiry"),
    )
    sku_window = Window.partitionBy("sku_id").orderBy("week_start_date")
    with_deltas = row_metrics.withColumns(
        {
            "days": F.datediff(
                "week_start_date", F.lag("week_start_date").over(sku_window)
            ),
            "jump": beginning - F.lag(ending).over(sku_window),
        }
    )
    null_count, imbalance, days, carryover_diff = map(
        F.col, ("nulls", "imbalance", "days", "jump")
    )
    checks = {
        "missing_value": (null_count > 0, null_count),
        "negative_stock": (ending < 0, ending),
        "unbalanced": (F.abs(imbalance) > tolerance, imbalance),
        "broken_carry": (
            (days == DAYS_PER_WEEK) & (F.abs(carryover_diff) > tolerance),
            carryover_diff,
        ),
        "gap": (days > DAYS_PER_WEEK, days / DAYS_PER_WEEK - 1),
        "bad_expiry": (F.col("unreadable_expiry"), F.lit(None)),
    }
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            amount.cast("double").alias("amount"),
            failed.alias("failed"),
        )
        for name, (failed, amount) in checks.items()
    ]
    any_failed = F.greatest(*(failed for failed, _ in checks.values()))
    return (
        with_deltas.filter(any_failed)
        .select(*PANEL_KEY, F.inline(F.array(*check_results)))
        .filter("failed")
        .drop("failed")
    )


def find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def _build_week_bitmaps(panel: DataFrame) -> DataFrame:
    """Encode the weeks in which each SKU appears as 64-bit bitmaps starting at ``first_day``.

    Rows are aggregated into bitmaps map-side, so an exact distinct count shuffles only a few longs
    per SKU instead of one row per snapshot.
    """
    epoch_day = F.unix_date("week_start_date")
    bit_index = F.pmod(F.floor(epoch_day / DAYS_PER_WEEK), _WEEKS_PER_BITMAP).cast(
        "int"
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    return (
        panel.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id", (epoch_day - bit_index * DAYS_PER_WEEK).alias("first_day"))
        .agg(F.bit_or(bit_mask).alias("weeks"), F.count("*").alias("row_count"))
    )


def distinct_skus_per_week(panel: DataFrame) -> DataFrame:
    """Return the exact ``active_sku_count`` per week, counting duplicate snapshots once."""
    bit_indexes = F.explode(F.sequence(F.lit(0), F.lit(_WEEKS_PER_BITMAP - 1)))
    bits = _build_week_bitmaps(panel).withColumn("bit", bit_indexes)
    week = F.date_from_unix_date(F.col("first_day") + F.col("bit") * DAYS_PER_WEEK)
    active_by_week = bits.filter(F.getbit("weeks", "bit") == 1).groupBy(
        week.alias("week_start_date")
    )
    return active_by_week.agg(F.count("*").alias("active_sku_count"))


def count_duplicate_snapshots(panel: DataFrame) -> int:
    """Count the SKU-weeks with more than one row. Keys are shuffled only if duplicates exist."""
    if (
        _build_week_bitmaps(panel)
        .filter(F.col("row_count") > F.bit_count("weeks"))
        .isEmpty()
    ):
        return 0
    return find_duplicate_keys(
        panel.filter(F.col("sku_id").isNotNull()), *PANEL_KEY
    ).count()


def profile_weeks(staged: DataFrame) -> DataFrame:
    """Return row and SKU counts per week for snapshots that may contain duplicates.

    ``active_sku_count`` counts distinct SKUs, ``repeated_skus`` those with multiple rows, and
    ``conflicting_skus`` those whose rows differ under null-safe comparison. ``missing_skus`` counts
    absent SKUs that were present in the previous recorded week, regardless of any gap.
    """
    week = F.col("week_start_date")
    row_count = F.col("row_count")
    prev_seen_week = F.lag(week).over(Window.partitionBy("sku_id").orderBy(week))
    key_counts = staged.groupBy(*PANEL_KEY).agg(F.count("*").alias("row_count"))
    key_counts = materialize(key_counts.withColumn("seen_before", prev_seen_week))

    # Compare full rows only for candidate duplicate keys to avoid shuffling the rest.
    candidates, _ = split_join_candidates(
        staged.select(PANEL.names), key_counts.filter(row_count > 1), *PANEL_KEY
    )
    conflicts = find_duplicate_keys(candidates.distinct(), *PANEL_KEY).groupBy(week)

    weekly_counts = (
        key_counts.groupBy(week, "seen_before")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.count("*").alias("skus"),
            F.count_if(row_count > 1).alias("repeated_skus"),
        )
        .groupBy(week)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum("skus").alias("active_sku_count"),
            F.sum("repeated_skus").alias("repeated_skus"),
            F.max(F.struct("seen_before", "skus")).alias("recent"),
        )
        .join(conflicts.agg(F.count("*").alias("conflicts")), "week_start_date", "left")
    )
    # An unpartitioned window is safe here because there is only one row per week.
    week_window = Window.orderBy(week)
    retained_skus = F.when(
        F.col("recent.seen_before") == F.lag(week).over(week_window),
        F.col("recent.skus"),
    )
    return weekly_counts.select(
        week,
        row_count,
        "active_sku_count",
        "repeated_skus",
        coalesce_zero("conflicts").alias("conflicting_skus"),
        (
            F.lag("active_sku_count", 1, 0).over(week_window)
            - coalesce_zero(retained_skus)
        ).alias("missing_skus"),
    )
