"""Per-SKU seasonal ARIMA models, with the order selected from each SKU's history.

Spark removes annual seasonality by harmonic regression, as is usual for weekly data, and collects
the deseasonalized series into one row per SKU. An Arrow UDF then fits ARIMA(p,d,q)(P,D,Q)[52] to
one block of SKUs at a time, with each series stored as a column of a weeks-by-SKUs matrix.
"""

from itertools import product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.dates import add_weeks
from stockloom.functions.stock import coalesce_zero
from stockloom.models.seasonal import (
    fit_trend_and_season,
    usage_with_week_offset,
    seasonal_component,
)
from stockloom.operators.staging import AsOf, latest_week
from stockloom.policy import FORECAST_WEEKS, WEEKS_PER_YEAR

INTERVAL_LEVELS = (80, 95)

_SEASON = WEEKS_PER_YEAR
_LAGS = (1, 2, _SEASON)
_LONG_LAGS = (*range(1, 17), _SEASON)

# Candidate model orders, as (p, P, q, Q).
_ORDERS = [
    (p, sp, q, sq)
    for p, q, (sp, sq) in product(range(3), range(3), ((0, 0), (1, 0), (0, 1)))
]

_KPSS_CRITICAL_VALUE = 0.463
_SEASONALITY_THRESHOLD = 0.64
_MIN_WEEKS_FOR_VARIANCE = 5

# Maximum cells in a weeks-by-SKUs matrix, unless a single SKU's history is longer.
_BLOCK_CELLS = 40_000

_RESULT_TYPE = "struct<model: string, steps: array<struct<mean: double, std: double>>>"


def arima_demand_forecast(
    panel: DataFrame, weeks: int = FORECAST_WEEKS, as_of: AsOf = None
) -> DataFrame:
    """Forecast the weeks after the panel with 80% and 95% prediction intervals, all clipped at 0.

    Every SKU with recorded usage is forecast. Gaps within its history are interpolated; if its
    history ends early, the forecast is extended from there and its intervals widen accordingly.
    A SKU with too few weeks to estimate its variance uses the pooled coefficient of variation.
    """

    def fit_and_forecast(histories: pa.Array) -> pa.Array:
        return _forecast_in_blocks(histories, weeks)

    as_of_week = latest_week(panel, as_of)
    usage_df = usage_with_week_offset(panel, as_of_week)
    seasonal_fit_df = fit_trend_and_season(usage_df, min_weeks=_SEASON + _SEASON // 2)
    deseasonalized = (
        F.col("qty_used") - coalesce_zero(seasonal_component(F.col("t")))
    ).alias("value")
    weeks_ahead = F.col("step") + 1
    point_forecast = F.col("forecast.mean") + coalesce_zero(
        seasonal_component(weeks_ahead)
    )
    fallback_std = F.when(
        F.size("history") < _MIN_WEEKS_FOR_VARIANCE,
        point_forecast * _pooled_coefficient_of_variation(usage_df),
    )
    std = F.greatest("forecast.std", fallback_std)
    forecast_cols = {"forecast_qty": point_forecast}
    for level in INTERVAL_LEVELS:
        margin = NormalDist().inv_cdf(0.5 + level / 200) * std
        forecast_cols |= {
            f"lower_{level}": point_forecast - margin,
            f"upper_{level}": point_forecast + margin,
        }
    return (
        usage_df.join(seasonal_fit_df, "sku_id", "left")
        .groupBy("sku_id", "sine", "cosine")
        .agg(F.collect_list(F.struct("t", deseasonalized)).alias("history"))
        .withColumn("fit", F.arrow_udf(fit_and_forecast, _RESULT_TYPE)("history"))
        .select("*", F.posexplode_outer("fit.steps").alias("step", "forecast"))
        .select(
            "sku_id",
            "fit.model",
            weeks_ahead.alias("weeks_ahead"),
            add_weeks(as_of_week, weeks_ahead).alias("forecast_week"),
            *(
                F.greatest(col, F.lit(0.0)).alias(name)
                for name, col in forecast_cols.items()
            ),
        )
    )


def _pooled_coefficient_of_variation(usage_df: DataFrame) -> Column:
    """Return the mean coefficient of variation of SKUs whose usage varies, or 1 if there are none."""
    cv = F.try_divide(F.stddev_samp("qty_used"), F.avg("qty_used")).alias("spread")
    sku_cv_df = usage_df.groupBy("sku_id").agg(cv).filter("spread > 0")
    return F.coalesce(sku_cv_df.agg(F.avg("spread")).scalar(), F.lit(1.0))


def _forecast_in_blocks(histories: pa.Array, weeks: int) -> pa.Array:
    total_weeks = weeks - histories.flatten().field("t").to_numpy().min()
    if len(histories) == 1 or total_weeks * len(histories) <= _BLOCK_CELLS:
        return _forecast(histories, weeks)
    halves = histories[: len(histories) // 2], histories[len(histories) // 2 :]
    return pa.concat_arrays([_forecast_in_blocks(half, weeks) for half in halves])


def _forecast(histories: pa.Array, weeks: int) -> pa.Array:
    """Difference each series, fit its model, and forecast with future innovations set to zero."""
    series, first_row, last_row = _as_matrix(histories, weeks)
    row_idx = np.arange(len(series))[:, None]

    def build_history_mask(offset: np.ndarray | int) -> np.ndarray:
        return (row_idx >= first_row + offset) & (row_idx <= last_row)

    seasonal_diff_order = _needs_seasonal_differencing(
        series - _lag(series, 1), build_history_mask(1 + _SEASON)
    )
    differenced = _apply_lag_polynomial(series, [seasonal_diff_order], _SEASON)
    diff_order = _needs_differencing(
        differenced, build_history_mask(_SEASON * seasonal_diff_order)
    )
    differenced = _apply_lag_polynomial(differenced, [diff_order], 1)
    valid_mask = build_history_mask(_SEASON * seasonal_diff_order + diff_order)
    drift = _masked_mean(differenced, valid_mask) * (
        seasonal_diff_order + diff_order < 2
    )
    centred = (differenced - drift) * valid_mask

    order, ar, ma = _choose_model(centred, valid_mask)
    innovations = _apply_arma_filter(centred, ar, ma) * valid_mask
    variance = (innovations**2).sum(0) / np.maximum(
        valid_mask.sum(0) - order.sum(1) - 1, 1
    )

    def integrate(values: np.ndarray) -> np.ndarray:
        return _apply_inverse_lag_polynomial(
            _apply_inverse_lag_polynomial(values, [diff_order], 1),
            [seasonal_diff_order],
            _SEASON,
        )

    mean = integrate(
        np.where(
            row_idx > last_row,
            drift + _apply_arma_filter(innovations, ma, ar),
            differenced,
        )
    )
    impulse_response = integrate(
        _apply_arma_filter((row_idx == last_row + 1).astype(float), ma, ar)
    )
    std = np.sqrt(variance * np.cumsum(impulse_response**2, axis=0))

    steps = pa.StructArray.from_arrays(
        [x[-weeks:].T.ravel() for x in (mean, std)], ["mean", "std"]
    )
    model_names = [
        f"ARIMA({p},{d},{q})({sp},{sd},{sq})[{_SEASON}]"
        for (p, sp, q, sq), d, sd in zip(order, diff_order, seasonal_diff_order)
    ]
    steps_per_sku = pa.ListArray.from_arrays(
        np.arange(len(model_names) + 1) * weeks, steps
    )
    return pa.StructArray.from_arrays(
        [pa.array(model_names), steps_per_sku], ["model", "steps"]
    )


def _as_matrix(
    histories: pa.Array, weeks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weeks-by-SKUs matrix and the first and last observed row of each series.

    The matrix includes rows for the forecast horizon and is zero outside each SKU's history.
    """
    week_offsets, values = (field.to_numpy() for field in histories.flatten().flatten())
    row_idx = np.rint(week_offsets - week_offsets.min()).astype(int)
    bounds = histories.offsets.to_numpy() - histories.offsets[0].as_py()
    series = np.zeros((round(-week_offsets.min()) + 1 + weeks, len(histories)))
    for sku_idx, (start, end) in enumerate(zip(bounds, bounds[1:])):
        sorted_idx = start + np.argsort(row_idx[start:end])
        series[:, sku_idx] = np.interp(
            np.arange(len(series)), row_idx[sorted_idx], values[sorted_idx], 0, 0
        )
    return (
        series,
        np.minimum.reduceat(row_idx, bounds[:-1]),
        np.maximum.reduceat(row_idx, bounds[:-1]),
    )


def _needs_seasonal_differencing(
    differenced: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Return D per series: 1 if first differences are strongly autocorrelated at a one-year lag."""
    current = differenced * valid_mask
    lagged = _lag(differenced, _SEASON) * valid_mask
    scale = np.sqrt((current**2).sum(0) * (lagged**2).sum(0))
    is_correlated = (current * lagged).sum(0) > _SEASONALITY_THRESHOLD * scale
    return (is_correlated & (valid_mask.sum(0) >= _SEASON)).astype(int)


def _needs_differencing(series: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return d per series: 1 if KPSS (Kwiatkowski et al., 1992) rejects level stationarity."""
    centred = (series - _masked_mean(series, valid_mask)) * valid_mask
    scaled_long_run_variance = (centred**2).sum(0) + sum(
        2 * (1 - lag / 4) * (centred * _lag(centred, lag)).sum(0) for lag in (1, 2, 3)
    )
    kpss_numerator = (np.cumsum(centred, axis=0) ** 2 * valid_mask).sum(0)
    return (
        kpss_numerator
        > _KPSS_CRITICAL_VALUE * valid_mask.sum(0) * scaled_long_run_variance
    ).astype(int)


def _choose_model(series: np.ndarray, valid_mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the stable order with the lowest AICc, and its AR and MA coefficients at ``_LAGS``.

    The residuals of a long autoregression estimate the unobserved innovations, which reduces each
    candidate to a linear regression (Hannan and Rissanen, 1982).
    """
    num_obs = valid_mask.sum(0)
    lagged = np.stack([_lag(series, lag) * valid_mask for lag in _LONG_LAGS])
    innovations = series - np.einsum(
        "lws,sl->ws", lagged, _solve_ridge(*_build_normal_equations(lagged, series))
    )
    regressors = np.stack(
        [_lag(x, lag) * valid_mask for x in (series, -innovations) for lag in _LAGS]
    )
    gram, xty = _build_normal_equations(regressors, series)
    tss = (series**2).sum(0)

    candidate_coefs, scores = [], []
    for p, sp, q, sq in _ORDERS:
        active_idx = np.flatnonzero([p >= 1, p >= 2, sp, q >= 1, q >= 2, sq])
        coefs = np.zeros_like(xty)
        coefs[:, active_idx] = _solve_ridge(
            gram[:, active_idx][:, :, active_idx], xty[:, active_idx]
        )
        rss = np.maximum(tss - (coefs * xty).sum(1), 1e-12)
        num_params = len(active_idx) + 2
        aicc = num_obs * np.log(rss) + 2 * num_params * num_obs / np.maximum(
            num_obs - num_params - 1, 1
        )
        min_obs = (
            8 * len(active_idx) + _SEASON * (sp or sq) + 2 * len(_LONG_LAGS) * (q > 0)
        )
        is_eligible = (
            (num_obs >= min_obs) & _is_stable(*coefs.T[:3]) & _is_stable(*coefs.T[3:])
        )
        candidate_coefs.append(coefs)
        scores.append(np.where(is_eligible, aicc, np.inf))
    best_idx = np.argmin(scores, axis=0)
    best_coefs = np.stack(candidate_coefs)[best_idx, np.arange(len(best_idx))].T
    return np.array(_ORDERS)[best_idx], best_coefs[:3], best_coefs[3:]


def _is_stable(
    lag1_coef: np.ndarray, lag2_coef: np.ndarray, seasonal_coef: np.ndarray
) -> np.ndarray:
    return (
        (abs(lag1_coef) + lag2_coef < 1)
        & (abs(lag2_coef) < 1)
        & (abs(seasonal_coef) < 1)
    )


def _build_normal_equations(
    regressors: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sku_regressors = np.ascontiguousarray(regressors.transpose(2, 0, 1))
    return sku_regressors @ sku_regressors.transpose(0, 2, 1), np.einsum(
        "lws,ws->sl", regressors, target
    )


def _solve_ridge(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    ridge = (
        1e-9
        * (1 + np.trace(gram, axis1=1, axis2=2))[:, None, None]
        * np.eye(gram.shape[1])
    )
    return np.linalg.solve(gram + ridge, xty[..., None])[..., 0]


def _masked_mean(series: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    return (series * valid_mask).sum(0) / np.maximum(valid_mask.sum(0), 1)


def _lag(series: np.ndarray, weeks: int) -> np.ndarray:
    shifted = np.zeros_like(series)
    shifted[weeks:] = series[:-weeks]
    return shifted


def _apply_lag_polynomial(
    series: np.ndarray, coefficients: np.ndarray, step: int
) -> np.ndarray:
    """Apply the lag polynomial 1 - c1 B^step - c2 B^(2 step) - ..."""
    return series - sum(
        c * _lag(series, k * step) for k, c in enumerate(coefficients, start=1)
    )


def _apply_inverse_lag_polynomial(
    series: np.ndarray, coefficients: np.ndarray, step: int
) -> np.ndarray:
    """Invert ``_apply_lag_polynomial``."""
    restored = series.copy()
    for week in range(step, len(series)):
        for k, c in enumerate(coefficients[: week // step], start=1):
            restored[week] += c * restored[week - k * step]
    return restored


def _apply_arma_filter(
    series: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Apply a ratio of seasonal lag polynomials: AR/MA whitens a series, MA/AR reconstructs it."""
    filtered = _apply_lag_polynomial(
        _apply_lag_polynomial(series, numerator[:2], 1), numerator[2:], _SEASON
    )
    return _apply_inverse_lag_polynomial(
        _apply_inverse_lag_polynomial(filtered, denominator[:2], 1),
        denominator[2:],
        _SEASON,
    )
