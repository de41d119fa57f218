"""Test the column expressions with boundary values."""

import datetime

import pytest
from pyspark.errors import PySparkException

from stockloom import Policy
from stockloom.functions import dates, reorder, stock
from tests.helpers import day, evaluate, timestamp_at, week


def test_parse_expiry_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        None,
        "",
        "soon",
        "2025",
        "2025-11",
        "2025-02-30",
        "2025-1-05",
        "0000-01-01",
    ]
    invalid_dates += [
        " 2025-01-05",
        "2025-01-05 ",
        "2025-01-05T00",
        "2025/01/05",
        "2025-01-05 ",
    ]
    parsed = evaluate(
        spark, dates.parse_expiry, "text string", ["2024-02-29", *invalid_dates]
    )
    assert parsed == [datetime.date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_parse_expiry_supports_custom_format(spark):
    def parse_day_first(text):
        return dates.parse_expiry(text, "dd/MM/yyyy")

    parsed = evaluate(spark, parse_day_first, "text string", ["31/12/2025", "n/a"])
    assert parsed == [datetime.date(2025, 12, 31), None]


@pytest.mark.parametrize("text", ["x", "2025-11", None])
def test_parse_week_raises_on_invalid_date(spark, text):
    with pytest.raises(PySparkException, match="Unreadable week_start_date"):
        evaluate(spark, dates.parse_week, "text string", [text])


def test_weeks_run_from_monday_to_sunday(spark):
    timestamps = [timestamp_at(0, 0), timestamp_at(6, 23), timestamp_at(7, 0)]
    week_starts = evaluate(spark, dates.week_start, "at timestamp_ntz", timestamps)
    assert week_starts == [week(0), week(0), week(1)]
    days = [
        day(-1),
        day(0),
        day(6),
        datetime.date(1969, 12, 28),
        datetime.date(1969, 12, 29),
    ]
    previous_week, monday_week, sunday_week, *pre_epoch_weeks = evaluate(
        spark, dates.week_number, "day date", days
    )
    assert (previous_week + 1, sunday_week, pre_epoch_weeks) == (
        monday_week,
        monday_week,
        [-1, 0],
    )


def test_transit_is_rounded_half_to_even_and_clamped(spark):
    days = [0, 3, 10.5, 17.5, 24.5, 70, 1e300, None]
    assert evaluate(spark, reorder.transit_weeks, "d double", days) == [
        1,
        1,
        2,
        2,
        4,
        8,
        8,
        None,
    ]


def test_only_zero_is_a_stockout(spark):
    assert evaluate(spark, stock.stockout_flag, "s double", [0, 0.1, -1, None]) == [
        1,
        0,
        0,
        0,
    ]


def test_optimal_stock_status_bounds_are_inclusive(spark):
    cases = [(9.9, 10), (10, 10), (25, 10), (25.1, 10), (None, 10), (5, None)]
    statuses = evaluate(spark, stock.stock_status, "s double, r double", cases)
    assert statuses == [
        "Understock",
        "Optimal",
        "Optimal",
        "Overstock",
        "Optimal",
        "Optimal",
    ]


def test_expiry_buckets_include_upper_bound(spark):
    buckets = evaluate(
        spark, stock.expiry_bucket, "d int", [-1, 0, 1, 30, 31, 60, 61, 90, 91, 999]
    )
    labels = ["Expired", "0-30 hari", "31-60 hari", "61-90 hari", "90+ hari"]
    assert buckets == [label for label in labels for _ in range(2)]


def test_day_bands_include_lower_bound(spark):
    bands = evaluate(spark, stock.days_band, "d double", [-1, 6.9, 7, 14, 30, 60, None])
    assert bands == ["<7", "<7", "7-14", "14-30", "30-60", "60+", "unknown"]


def test_xyz_class_thresholds(spark):
    cases = [(10, 5), (10, 10), (10, 10.1), (0, 0), (10, None)]
    classes = evaluate(spark, stock.xyz_class, "mean double, std double", cases)
    assert classes == ["X", "Y", "Z", "unknown", "unknown"]


@pytest.mark.parametrize(
    "formula",
    [
        reorder.eoq,
        stock.turnover_ratio,
        stock.days_of_stock,
        stock.stock_coverage_ratio,
    ],
)
def test_zero_divisors_and_nulls_return_null(spark, formula):
    cases = [(5, 0), (None, 5), (5, None)]
    assert evaluate(spark, formula, "a double, b double", cases) == [None] * 3


def test_eoq_does_not_overflow_on_integer_inputs(spark):
    assert evaluate(
        spark, reorder.eoq, "d int, c int", [(1_000_000, 78)]
    ) == pytest.approx([1e6])


def test_order_quantity(spark):
    cases = [(29, 30, 54, 30), (19, 30, 54, 30), (30, 30, 54, 30)]
    cases += [(29, 30, 54, None), (None, 1, 2, 3)]
    schema = "stock double, low double, target double, minimum long"
    assert evaluate(spark, reorder.order_quantity, schema, cases) == [30, 35, 0, 25, 0]


def test_constant_lead_time_adds_no_safety_stock(spark):
    def compute_extra_safety_stock(demand, demand_std, lead_weeks, lead_std):
        adjusted = reorder.safety_stock_with_lead_variance(
            demand, demand_std, lead_weeks, lead_std
        )
        return adjusted - reorder.safety_stock(demand_std, lead_weeks)

    cases = [(13.7, 3.3, 1.9, 0), (13.7, 3.3, 1.9, None), (10, 0, 2, 1)]
    assert evaluate(
        spark,
        compute_extra_safety_stock,
        "d double, s double, l double, t double",
        cases,
    ) == [0, 0, 16.5]


@pytest.mark.parametrize(
    "settings",
    [{"class_a_share": 0.99}, {"holding_rate": 0}, {"expiry_edges": (0, 30)}],
)
def test_invalid_policy_settings_raise(settings):
    with pytest.raises(ValueError):
        Policy(**settings)
