"""Predict the probability that an in-stock SKU is out of stock one week later."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.stock import coalesce_false, coalesce_zero, stockout_flag
from stockloom.operators.ordered import running_totals
from stockloom.operators.staging import latest_week
from stockloom.policy import DAYS_PER_WEEK
from stockloom.schemas import PANEL_KEY
from stockloom.sources.scratch import materialize

HOLDOUT_DAYS = 182

# Each signal is clipped and rounded to a grid, given as (min, max, step).
SIGNAL_GRIDS = {
    "shortfall": (-4.0, 2.0, 0.25),
    "stock_level": (-2.5, 0.5, 0.5),
    "idle_share": (0.0, 1.0, 0.25),
    "stockout_rate": (-6.0, -1.0, 0.5),
    "recent_stockouts": (0.0, 2.0, 1.0),
    "delivery_wait": (0.0, 1.25, 0.25),
    "lead_time": (1.0, 4.0, 0.5),
}

_RECENT_ROWS = 8


def stockout_examples(panel: DataFrame) -> DataFrame:
    """Build one example per in-stock snapshot, with signals from that week and earlier only.

    The ``stocked_out`` label is the outcome exactly one week later, or null if unknown.
    """
    history_window = Window.partitionBy("sku_id").orderBy("week_start_date")
    cumulative_window = history_window.rowsBetween(Window.unboundedPreceding, 0)
    rolling_window = history_window.rowsBetween(1 - _RECENT_ROWS, 0)
    week = F.col("week_start_date")
    stock = F.col("ending_stock")
    qty_used = F.col("qty_used")
    has_delivery = coalesce_false(F.col("qty_received") > 0)
    has_next_week = F.datediff(F.lead(week).over(history_window), week) == DAYS_PER_WEEK

    snapshot_stats = panel.withColumns(
        {
            "stocked_out": F.when(
                has_next_week, (F.lead(stock).over(history_window) == 0).cast("int")
            ),
            "weeks": F.count("*").over(cumulative_window),
            "recent_usage": coalesce_zero(
                F.avg(F.when(stock > 0, qty_used)).over(rolling_window)
            ),
            "usage_std": coalesce_zero(F.stddev_samp(qty_used).over(cumulative_window)),
            "avg_stock": F.avg(F.greatest(stock, F.lit(0.0))).over(cumulative_window),
            "lead_days": coalesce_zero(F.avg("lead_time_days").over(cumulative_window)),
            "idle_weeks": F.count_if(qty_used == 0).over(cumulative_window),
            "stockouts": F.sum(stockout_flag(stock)).over(cumulative_window),
            "recent_stockouts": F.sum(stockout_flag(stock)).over(rolling_window),
            "deliveries": F.count_if(has_delivery).over(cumulative_window),
            "last_delivery": F.coalesce(
                F.max(F.when(has_delivery, week)).over(cumulative_window),
                F.min(week).over(cumulative_window),
            ),
        }
    ).filter(stock > 0)

    week_count = F.col("weeks")
    usage = F.col("recent_usage")
    weeks_since_delivery = F.datediff(week, "last_delivery") / DAYS_PER_WEEK
    signals = {
        "shortfall": (usage - stock) / (F.col("usage_std") + 0.1 * (usage + stock)),
        "stock_level": F.log(stock / F.col("avg_stock")),
        "idle_share": F.col("idle_weeks") / week_count,
        "stockout_rate": F.log((F.col("stockouts") + 0.5) / (week_count + 10)),
        "recent_stockouts": F.col("recent_stockouts"),
        "delivery_wait": F.log1p(
            weeks_since_delivery * (F.col("deliveries") + 1) / week_count
        ),
        "lead_time": F.log1p("lead_days"),
    }
    binned_signals = (
        _snap_to_grid(signals[name], *grid).alias(name)
        for name, grid in SIGNAL_GRIDS.items()
    )
    return snapshot_stats.select("sku_id", week, "stocked_out", *binned_signals)


def _snap_to_grid(
    signal: Column, min_value: float, max_value: float, step: float
) -> Column:
    return (
        F.rint(F.least(F.greatest(signal, F.lit(min_value)), F.lit(max_value)) / step)
        * step
    )


def _features() -> list[Column]:
    # Exposure approximates the probability that a week's usage depletes the stock if nothing is
    # received. The interaction terms give the other signals more influence as exposure increases.
    exposure = _logistic(2 * F.col("shortfall"))
    signals = [F.col(name) for name in SIGNAL_GRIDS]
    return [exposure, *signals, *(exposure * signal for signal in signals)]


def train_stockout_model(example_counts: DataFrame) -> Column:
    """Fit a logistic regression and return the risk as an expression over the signal columns.

    ``example_counts`` holds the ``count`` of examples per label and combination of signals. Binning
    bounds its row count, so the cost of an optimiser iteration does not grow with the history.
    If either class is missing, the result is a constant Laplace-smoothed stockout rate.
    """
    label_counts = dict(example_counts.groupBy("stocked_out").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
    features = _features()
    model = LogisticRegression(
        labelCol="stocked_out", weightCol="count", regParam=1e-4, maxIter=25, tol=1e-4
    ).fit(example_counts.withColumn("features", array_to_vector(F.array(*features))))
    weights = model.coefficients.toArray().tolist()
    return _logistic(
        model.intercept + sum(w * feature for w, feature in zip(weights, features))
    )


def holdout_stockout_risk(
    panel: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train on earlier snapshots and return the ``risk`` and label of each holdout snapshot."""
    is_holdout = F.col("week_start_date") >= F.date_sub(
        latest_week(panel), holdout_days
    )
    return _train_and_score(
        stockout_examples(panel).filter(F.col("stocked_out").isNotNull()), is_holdout
    )


def next_week_stockout_risk(panel: DataFrame) -> DataFrame:
    """Train on all history and predict the ``risk`` of each SKU in stock in the latest week."""
    is_latest = F.col("week_start_date") == latest_week(panel)
    return _train_and_score(stockout_examples(panel), is_latest).drop("stocked_out")


def _train_and_score(examples: DataFrame, should_score: Column) -> DataFrame:
    """Score the examples matching ``should_score`` with a model trained on the rest."""
    # A single pass aggregates the training examples into counts and preserves each row to score.
    example_counts = materialize(
        examples.withColumn("snapshot", F.when(should_score, F.struct(*PANEL_KEY)))
        .groupBy("snapshot", "stocked_out", *SIGNAL_GRIDS)
        .count()
    )
    is_training = F.col("snapshot").isNull()
    risk = train_stockout_model(
        example_counts.filter(is_training & F.col("stocked_out").isNotNull())
    )
    return example_counts.filter(~is_training).select(
        "snapshot.*", "stocked_out", risk.alias("risk")
    )


def stockout_risk_quality(holdout: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and the predicted and actual stockout rates."""
    risk = F.col("risk")
    positives = F.col("ran_out")
    negatives = F.col("lasted")
    label_counts = holdout.groupBy(risk).agg(
        F.count_if(F.col("stocked_out") == 1).alias("ran_out"),
        F.count_if(F.col("stocked_out") == 0).alias("lasted"),
    )
    total_count = F.sum(positives + negatives)
    concordant_pairs = F.sum(
        positives * (coalesce_zero("before_lasted") + negatives / 2)
    )
    return running_totals(label_counts, [risk], {"lasted": negatives}).agg(
        coalesce_zero(total_count).alias("examples"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        (F.sum(risk * (positives + negatives)) / total_count).alias("mean_risk"),
        (F.sum(positives) / total_count).alias("stockout_rate"),
    )


def _logistic(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))
