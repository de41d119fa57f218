"""Predict actual delivery times for orders."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.stock import coalesce_zero
from stockloom.models.least_squares import fit_least_squares
from stockloom.operators.lookups import join_lookup
from stockloom.operators.purchasing import receipt_day
from stockloom.sources.scratch import materialize

HOLDOUT_DAYS = 182

_DAYS_PER_YEAR = 365.25

# Ridge penalty in squared days. Stabilizes the slope when there are only a few similar quotes.
_QUOTE_PENALTY = 25.0


def get_delivered_orders(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return delivered orders with ``quoted_days`` and ``actual_days`` to the first receipt."""
    receipt_dates_df = receipts.select(
        "order_id", receipt_day().alias("day")
    ).distinct()
    quoted = F.col("lead_time_days").alias("quoted_days")
    return (
        orders.join(receipt_dates_df, "order_id")
        .filter(F.col("day") >= F.col("order_date"))
        .groupBy("order_id", "supplier_id", "order_date", quoted)
        .agg(F.min(F.datediff("day", "order_date")).alias("actual_days"))
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Predicts delivery time as the supplier's mean, adjusted for quoted lead time and seasonality.

    The quote's weight is fitted per supplier from past deliveries. An unseen supplier falls back to
    its quote plus the mean overrun or, without a quote, to the global mean delivery time.
    """

    suppliers: DataFrame
    usual_days: float
    usual_overrun: float
    season: dict[str, float]

    @classmethod
    def train(cls, delivered_df: DataFrame) -> "DeliveryTimeModel":
        actual = F.col("actual_days")
        quoted = F.col("quoted_days")
        slope = F.regr_sxy(actual, quoted) / (
            F.regr_sxx(actual, quoted) + _QUOTE_PENALTY
        )
        supplier_stats_df = materialize(
            delivered_df.groupBy("supplier_id").agg(
                F.avg(actual).alias("supplier_days"),
                F.avg(quoted).alias("usual_quote"),
                slope.alias("quote_weight"),
            )
        )
        global_stats_df = delivered_df.agg(
            coalesce_zero(F.avg(actual)), coalesce_zero(F.avg(actual - quoted))
        )
        mean_days, mean_overrun = global_stats_df.first()
        terms = _season_terms()
        train_df = join_lookup(
            delivered_df.dropna(subset="supplier_id"), supplier_stats_df, "supplier_id"
        )
        coefs = fit_least_squares(
            train_df, actual - _supplier_estimate(), terms
        ).first()
        return cls(
            supplier_stats_df,
            mean_days,
            mean_overrun,
            {name: coefs[name] for name in terms},
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days`` to rows with a supplier, an order date and ``quoted_days``."""
        baseline = F.coalesce(
            _supplier_estimate(),
            F.col("quoted_days") + self.usual_overrun,
            F.lit(self.usual_days),
        )
        seasonal = sum(
            self.season[name] * term for name, term in _season_terms().items()
        )
        return join_lookup(orders, self.suppliers, "supplier_id").select(
            *orders.columns,
            F.greatest(baseline + seasonal, F.lit(0.0)).alias("predicted_days")
        )


def _supplier_estimate() -> Column:
    quote_deviation = F.col("quoted_days") - F.col("usual_quote")
    return F.col("supplier_days") + coalesce_zero(
        F.col("quote_weight") * quote_deviation
    )


def _season_terms() -> dict[str, Column]:
    angle = 2 * math.pi * F.dayofyear("order_date") / _DAYS_PER_YEAR
    return {"sine": F.sin(angle), "cosine": F.cos(angle)}


def predict_holdout_delivery_times(
    orders: DataFrame, receipts: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict delivery times for holdout orders, training only on orders received by the cutoff."""
    cutoff = orders.agg(F.date_sub(F.max("order_date"), holdout_days)).first()[0]
    delivered_df = materialize(get_delivered_orders(orders, receipts))
    delivery_date = F.date_add("order_date", "actual_days")
    model = DeliveryTimeModel.train(delivered_df.filter(delivery_date <= F.lit(cutoff)))
    return model.predict(delivered_df.filter(F.col("order_date") > F.lit(cutoff))).drop(
        "order_date"
    )


def delivery_time_accuracy(holdout: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and the quotes, on quoted orders."""
    actual = F.col("actual_days")
    return holdout.filter(F.col("quoted_days").isNotNull()).agg(
        F.count("*").alias("scored_orders"),
        F.avg(F.abs(F.col("predicted_days") - actual)).alias("model_mae"),
        F.avg(F.abs(F.col("quoted_days") - actual)).alias("quote_mae"),
    )
