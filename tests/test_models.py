"""Tests for the models: brute-force reference checks, holdout accuracy and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockloom.models import (
    arima,
    delivery_time,
    seasonal,
    segments,
    smoothing,
    stockout_risk,
)
from stockloom.models.least_squares import fit_least_squares
from stockloom.models.lost_demand import estimate_lost_demand
from stockloom.queries import forecasts
from stockloom.sources.inputs import read_panel, read_table
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    history,
    timestamp_at,
    make_panel,
    collect_sorted,
    run_sql,
    table,
    arrow_to_tuples,
    week,
)

PANEL_WITH_WEEK_OFFSET_SQL = """(SELECT *, (week_start_date - max(week_start_date) OVER ()) // 7 AS t
                 FROM inventory_weekly)"""


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def perturb_after_cutoff(df, date_column, cutoff, *columns):
    is_after_cutoff = F.col(date_column) > cutoff
    return df.withColumns(
        {
            name: F.when(is_after_cutoff, F.col(name) * 3 + 1).otherwise(F.col(name))
            for name in columns
        }
    )


def days_before_end(df, date_column, days):
    return df.agg(F.date_sub(F.max(date_column), days)).first()[0]


def test_least_squares_drops_constant_and_collinear_terms(spark):
    x = F.col("x")
    points_df = make_df(spark, "x double", [(0.1,), (0.7,), (4.3,)])
    fit = fit_least_squares(
        points_df, 3 * x + 2, {"flat": F.lit(1.0), "slope": x, "again": x / 3}
    ).first()
    assert (fit.intercept, fit.flat, fit.slope, fit.again) == pytest.approx(
        (2, 0, 3, 0)
    )


def test_seasonal_fit_matches_numpy(spark, awkward_dir):
    series_sql = f"""SELECT sku_id, list(t), list(qty_used) FROM {PANEL_WITH_WEEK_OFFSET_SQL} WHERE qty_used NOTNULL
                 GROUP BY ALL HAVING count(*) >= 52 AND min(qty_used) < max(qty_used)"""
    expected = []
    for sku, weeks, usage in arrow_to_tuples(run_sql(awkward_dir, series_sql)):
        t = np.array([*weeks, 1.0])
        design = np.c_[t**0, t, np.sin(2 * np.pi * t / 52), np.cos(2 * np.pi * t / 52)]
        coefs = np.linalg.lstsq(design[:-1], usage)[0]
        rmse = np.sqrt(np.mean((design[:-1] @ coefs - usage) ** 2))
        next_week_qty = max(design[-1] @ coefs, 0)
        expected.append(
            (sku, len(usage), *coefs[:2], np.hypot(*coefs[2:]), rmse, next_week_qty)
        )
    assert expected
    assert_same_rows(
        collect_sorted(forecasts.demand_trend_season_fit(spark, awkward_dir)), expected
    )


def test_constant_series_yields_constant_forecast(spark):
    panel = make_panel(spark, history("S", [0, 1, 5, 6], qty_used=[4, None, 4, None]))
    for forecast_fn in (
        smoothing.smoothed_demand_forecast,
        arima.arima_demand_forecast,
    ):
        rows = collect_sorted(
            forecast_fn(panel, weeks=2), "forecast_week", "forecast_qty"
        )
        assert_same_rows(rows, [(week(7), 4.0), (week(8), 4.0)])


def test_demand_forecast_outperforms_moving_average(spark, data_dir):
    expected_sql = f"""
        SELECT sku_id, week_start_date, qty_used, baseline FROM {PANEL_WITH_WEEK_OFFSET_SQL} JOIN (
            SELECT sku_id, list_avg(arg_max(qty_used, t, 4)) AS baseline FROM {PANEL_WITH_WEEK_OFFSET_SQL}
            WHERE t <= -13 AND qty_used NOTNULL GROUP BY ALL HAVING count(*) >= 52
        ) USING (sku_id) WHERE t > -13 AND qty_used NOTNULL"""
    holdout_df = forecasts.demand_forecast(spark, data_dir)
    rows = holdout_df.collect()
    assert_same_rows(
        [row[:4] for row in rows], arrow_to_tuples(run_sql(data_dir, expected_sql))
    )
    assert all(row.forecast_qty >= 0 for row in rows)
    accuracy = seasonal.forecast_accuracy(holdout_df).first()
    assert accuracy.model_mae == pytest.approx(
        np.mean([abs(row[4] - row[2]) for row in rows])
    )
    assert accuracy.model_mae < 0.9 * accuracy.baseline_mae
    assert accuracy.model_mape < accuracy.baseline_mape


def test_demand_forecast_adapts_to_recent_level_shift(spark):
    panel = make_panel(spark, history("S", qty_used=[100] * 160 + [300] * 33))
    predictions = [
        row.forecast_qty for row in seasonal.holdout_forecast(panel).collect()
    ]
    assert len(predictions) == 13 and min(predictions) > 200


def test_demand_forecast_has_no_holdout_leakage(spark, awkward_dir):
    panel = read_panel(spark, awkward_dir)
    cutoff = days_before_end(panel, "week_start_date", 14)
    perturbed_panel = perturb_after_cutoff(panel, "week_start_date", cutoff, "qty_used")
    before, after = (
        collect_sorted(
            seasonal.holdout_forecast(df, weeks=2).drop("actual_qty", "abs_pct_error")
        )
        for df in (panel, perturbed_panel)
    )
    assert before and before == after


def test_live_forecast_matches_holdout_forecast(spark, awkward_dir):
    panel = read_panel(spark, awkward_dir)
    train_df = panel.where(
        F.col("week_start_date") <= days_before_end(panel, "week_start_date", 14)
    )
    live_rows = (
        seasonal.seasonal_demand_forecast(train_df, weeks=2)
        .drop("weeks_ahead")
        .collect()
    )
    holdout_qty = {
        row[:2]: row.forecast_qty
        for row in seasonal.holdout_forecast(panel, 2).collect()
    }
    matched_rows = [
        row
        for row in live_rows
        if row[:2] in holdout_qty and row.method == "trend_and_season"
    ]
    assert len(matched_rows) > 10 and "S12" not in {row.sku_id for row in live_rows}
    assert [row.forecast_qty for row in matched_rows] == pytest.approx(
        [holdout_qty[row[:2]] for row in matched_rows]
    )


def test_forecast_covers_all_active_skus(spark):
    panel = make_panel(
        spark,
        history("steady", qty_used=[20] * 60),
        history("young", weeks=range(50, 60), qty_used=6),
        history("rare", qty_used=[0, 0, 0, 0, 40, 0] * 10),
        history("unknown", weeks=[59]),
        history("ended", qty_used=[5] * 59),
    )
    by_sku = seasonal.seasonal_demand_forecast(panel).groupBy("sku_id", "method")
    assert collect_sorted(by_sku.agg(F.count("*"), F.round(F.avg("forecast_qty")))) == [
        ("rare", "mean_rate", 13, 7),
        ("steady", "trend_and_season", 13, 20),
        ("unknown", "mean_rate", 13, None),
        ("young", "mean_rate", 13, 6),
    ]


def test_arima_intervals_have_nonzero_width_for_short_series(spark):
    panel = make_panel(
        spark,
        history("one", weeks=[9], qty_used=5),
        history("two", weeks=[0, 9], qty_used=[5, 8]),
    )
    forecast_df = arima.arima_demand_forecast(panel)
    assert (
        forecast_df.where(
            "lower_80 < forecast_qty AND forecast_qty + 1 < upper_80"
        ).count()
        == 26
    )


@pytest.mark.parametrize(
    "name", ["demand_forecast", "stockout_risk_model", "delivery_time_model"]
)
def test_holdout_metrics_are_saved_to_report_table(spark, data_root, name):
    scored_count = getattr(forecasts, name)(spark, f"{data_root}/sf0.001").count()
    (report,) = spark.table(f"{name}_report").collect()
    assert report[0] == scored_count > 0 and None not in report


def test_arima_model_selection_and_interval_coverage(spark):
    rng, t = np.random.default_rng(5), np.arange(260)

    def simulate_ar1(phi):
        values = rng.normal(0, 10, len(t))
        for step in t[1:]:
            values[step] += phi * values[step - 1]
        return values

    processes = {
        "noise": lambda: simulate_ar1(0),
        "sticky": lambda: simulate_ar1(0.6),
        "walk": lambda: simulate_ar1(1),
        "trend": lambda: simulate_ar1(0) + 2 * t + 80 * np.sin(2 * np.pi * t / 52),
        "yearly": lambda: simulate_ar1(0) + np.tile(rng.normal(0, 90, 52), 5),
    }
    series = {
        f"{process} {n}": 1_000 + simulate()
        for process, simulate in processes.items()
        for n in range(40)
    }
    panel = make_panel(
        spark, *(history(sku, qty_used=list(y[:-13])) for sku, y in series.items())
    )
    forecast_pdf = arima.arima_demand_forecast(panel).toPandas()
    actual = np.array(
        [series[row.sku_id][row.weeks_ahead - 14] for row in forecast_pdf.itertuples()]
    )
    process = forecast_pdf.sku_id.str.split().str[0]

    assert len(forecast_pdf) == 13 * len(series)
    for level in arima.INTERVAL_LEVELS:
        in_interval = (forecast_pdf[f"lower_{level}"] <= actual) & (
            actual <= forecast_pdf[f"upper_{level}"]
        )
        assert in_interval.mean() == pytest.approx(level / 100, abs=0.05)
    rmse = ((forecast_pdf.forecast_qty - actual) ** 2).groupby(process).mean() ** 0.5
    assert rmse.drop("walk").max() < 16 and rmse["walk"] < 35
    seasonal_diff_rate = (
        forecast_pdf.model.str.contains(r",1,\d\)\[").groupby(process).mean()
    )
    assert seasonal_diff_rate.to_dict() == {
        name: name == "yearly" for name in processes
    }
    assert (
        forecast_pdf.model[process == "walk"].str.match(r"ARIMA\(\d,1,").mean() > 0.85
    )


def test_arima_forecasts_each_sku_with_usage_independently(spark, awkward_dir):
    panel = read_panel(spark, awkward_dir)
    rows = forecasts.arima_demand_forecast(spark, awkward_dir).collect()
    assert (
        len(rows)
        == 13 * panel.dropna(subset="qty_used").select("sku_id").distinct().count()
    )
    for row in rows:
        assert 0 <= row.lower_95 <= row.lower_80 <= row.forecast_qty
        assert row.forecast_qty <= row.upper_80 <= row.upper_95 < 1_000
    single_sku_df = arima.arima_demand_forecast(panel.where("sku_id = 'S13'"))
    assert_same_rows(
        single_sku_df.collect(), [row for row in rows if row.sku_id == "S13"]
    )


def test_seasonal_methods_outperform_moving_average(spark, data_dir):
    methods = {
        row.method: row
        for row in forecasts.forecast_comparison(spark, data_dir).collect()
    }
    assert len({row.scored_weeks for row in methods.values()}) == 1
    assert set(methods) == {"moving_average", "smoothing", "trend_and_season", "arima"}
    for name in ("trend_and_season", "arima"):
        assert methods[name].wape < 0.95 * methods["moving_average"].wape


def test_stockout_risk_has_high_auc_and_is_calibrated(spark, data_dir):
    expected_sql = f"""
        SELECT a.sku_id, a.week_start_date, (b.ending_stock = 0)::INT
        FROM {PANEL_WITH_WEEK_OFFSET_SQL} a JOIN {PANEL_WITH_WEEK_OFFSET_SQL} b ON b.sku_id = a.sku_id AND b.t = a.t + 1
        WHERE a.ending_stock > 0 AND b.ending_stock NOTNULL AND a.t >= -26"""
    holdout_df = forecasts.stockout_risk_model(spark, data_dir)
    rows = holdout_df.collect()
    assert_same_rows(
        [row[:3] for row in rows], arrow_to_tuples(run_sql(data_dir, expected_sql))
    )
    neg_scores, pos_scores = (
        np.array([r.risk for r in rows if r.stocked_out == label]) for label in (0, 1)
    )
    metrics = stockout_risk.stockout_risk_quality(holdout_df).first()
    assert metrics.auc == pytest.approx(
        (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    )
    assert metrics.auc > 0.9
    assert metrics.mean_risk == pytest.approx(len(pos_scores) / len(rows), abs=0.01)


def test_stockout_risk_has_no_future_leakage(spark, awkward_dir):
    panel = read_panel(spark, awkward_dir)
    cutoff = days_before_end(panel, "week_start_date", 182)
    input_columns = ("qty_used", "qty_received", "ending_stock", "lead_time_days")
    before, after = (
        stockout_risk.holdout_stockout_risk(df).where(
            F.col("week_start_date") <= cutoff
        )
        for df in (
            panel,
            perturb_after_cutoff(panel, "week_start_date", cutoff, *input_columns),
        )
    )
    risks = collect_sorted(before, "sku_id", "risk")
    assert risks and all(0 <= risk <= 1 for _, risk in risks)
    assert_same_rows(collect_sorted(after, "sku_id", "risk"), risks)


def test_next_week_risk_is_high_for_imminent_stockout(spark):
    def make_cyclic_history(sku, last_stock):
        stock_levels = ([30, 20, 10, 0] * 11)[: 44 - last_stock // 10]
        return history(sku, ending_stock=stock_levels[-40:], qty_used=10)

    panel = make_panel(
        spark,
        make_cyclic_history("full", 30),
        make_cyclic_history("low", 10),
        make_cyclic_history("out", 0),
    )
    risks = dict(
        collect_sorted(stockout_risk.next_week_stockout_risk(panel), "sku_id", "risk")
    )
    assert risks == pytest.approx({"full": 0, "low": 1}, abs=0.05)


def test_stockout_risk_defaults_to_half_without_training_data(spark):
    panel = make_panel(spark, history("S", ending_stock=[5, 0]))
    assert collect_sorted(stockout_risk.holdout_stockout_risk(panel)) == [
        ("S", week(0), 1, 0.5)
    ]


def test_delivery_time_model_outperforms_quoted_lead_times(spark, data_dir):
    expected_sql = """
        SELECT order_id, supplier_id, lead_time_days, min(received_at::DATE - order_date)
        FROM purchase_orders JOIN goods_receipts USING (order_id)
        WHERE received_at >= order_date
          AND order_date > (SELECT max(order_date) - 182 FROM purchase_orders) GROUP BY ALL"""
    holdout_df = forecasts.delivery_time_model(spark, data_dir)
    assert_same_rows(
        [row[:4] for row in holdout_df.collect()],
        arrow_to_tuples(run_sql(data_dir, expected_sql)),
    )
    accuracy = delivery_time.delivery_time_accuracy(holdout_df).first()
    assert accuracy.model_mae < 0.6 * accuracy.quote_mae


def test_delivery_time_model_ignores_receipts_after_cutoff(spark, awkward_dir):
    orders = read_table(spark, awkward_dir, "purchase_orders")
    receipts = read_table(spark, awkward_dir, "goods_receipts")
    is_after_cutoff = F.col("received_at").cast("date") > days_before_end(
        orders, "order_date", 182
    )
    delay = F.make_dt_interval(days=F.when(is_after_cutoff, 40).otherwise(0))
    before, after = (
        {
            row.order_id: row.predicted_days
            for row in delivery_time.predict_holdout_delivery_times(
                orders, df
            ).collect()
        }
        for df in (
            receipts,
            receipts.withColumn("received_at", F.col("received_at") + delay),
        )
    )
    assert before and min(before.values()) >= 0
    assert {order_id: after[order_id] for order_id in before} == pytest.approx(before)


def test_unseen_supplier_falls_back_to_quote_plus_global_delay(spark):
    cases = [(0, 1, 10), (300, 1, None), (300, 2, 20), (300, None, None)]
    orders = [
        dict(
            order_id=n,
            order_date=day(order_day),
            supplier_id=supplier,
            lead_time_days=quoted_days,
        )
        for n, (order_day, supplier, quoted_days) in enumerate(cases)
    ]
    receipt_rows = [
        dict(order_id=n, received_at=timestamp_at(case[0] + 13))
        for n, case in enumerate(cases)
    ]
    receipts = table(spark, "goods_receipts", receipt_rows)

    def predict(order_rows):
        orders_df = table(spark, "purchase_orders", order_rows)
        holdout_df = delivery_time.predict_holdout_delivery_times(orders_df, receipts)
        return collect_sorted(holdout_df, "order_id", "predicted_days")

    assert predict(orders) == [(1, 13), (2, 23), (3, 13)]
    assert predict(orders[1:]) == [(1, 0), (2, 20), (3, 0)]


def test_segments_have_low_inertia_and_are_ordered_by_demand(spark, data_dir):
    segments_pdf = forecasts.sku_demand_segments(spark, data_dir).toPandas()
    features_sql = """SELECT sku_id, ln(1 + avg(qty_used)), stddev(qty_used) / avg(qty_used),
                         avg((qty_used = 0)::INT)
                  FROM inventory_weekly
                  GROUP BY ALL HAVING count(qty_used) >= 13 AND avg(qty_used) > 0"""
    assert_same_rows(
        [tuple(row[:4]) for row in segments_pdf.values],
        arrow_to_tuples(run_sql(data_dir, features_sql)),
    )
    features = segments_pdf[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(segments_pdf.segment).mean()
    sq_distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.log_demand.is_monotonic_increasing
    )
    assert (sq_distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() >= 0.98
    assert (
        sq_distances[segments_pdf.index, segments_pdf.segment - 1].sum()
        <= 0.3 * (scaled.values**2).sum()
    )


@pytest.mark.parametrize("levels", [[], [3], [3, 3, 9], [1] * 30 + [2, 3, 4, 10**6]])
def test_assigns_one_segment_per_distinct_demand_level(spark, levels):
    histories = [history(f"S{n}", qty_used=[qty] * 13) for n, qty in enumerate(levels)]
    segments_df = segments.sku_demand_segments(make_panel(spark, *histories))
    actual = [
        segment for _, segment in collect_sorted(segments_df, "log_demand", "segment")
    ]
    assert actual == [sorted(set(levels)).index(level) + 1 for level in levels]


def test_lost_demand_matches_manual_calculation(spark):
    panel = make_panel(
        spark,
        history(
            "cut",
            qty_used=[2, 4, 6, 10, None],
            ending_stock=[9, 0, 9, 0, 0],
            lead_time_days=7,
        ),
        history("never", qty_used=[2, 4], ending_stock=[None, -1], lead_time_days=7),
    )
    censored, uncensored = sorted(estimate_lost_demand(panel).collect())
    # The week censored at 4 has its weight split equally between the observations 6 and 10.
    assert censored[1:6] == pytest.approx((4, 2, 4, 5.5, 6.5))
    assert censored.corrected_reorder_point == pytest.approx(6.5 + 1.65 * 13**0.5)
    assert uncensored.lost_qty == 0
    assert uncensored.corrected_reorder_point == pytest.approx(uncensored.reorder_point)


def test_lost_demand_corrects_most_censoring_bias(spark):
    rng = np.random.default_rng(3)
    demand = rng.gamma(4, 10, (20, 200)) * (rng.random((20, 200)) < 0.8)
    available = rng.uniform(0, 150, demand.shape) * (rng.random(demand.shape) < 0.9)
    used = np.minimum(demand, available)
    histories = [
        history(
            f"S{n:02d}",
            qty_used=list(used[n]),
            ending_stock=list(available[n] - used[n]),
        )
        for n in range(len(demand))
    ]
    rows = collect_sorted(
        estimate_lost_demand(make_panel(spark, *histories)),
        "sku_id",
        "corrected_demand",
    )
    corrected_mae = np.abs([value for _, value in rows] - demand.mean(axis=1)).mean()
    assert corrected_mae < 0.15 * (demand - used).mean()
