"""Tests for rate and gauge operators on time series small enough to verify by hand."""

import pytest

from quayside.functions.times import HOUR, MINUTE, SECOND
from quayside.operators.series import (
    TimeGrid,
    grid_gauge,
    grid_rate,
    fit_linear_trend,
    trailing_rate,
)
from tests.builders import second
from tests.compare import assert_rows

SERIES_KEYS = ["series"]


@pytest.fixture
def samples(frame):
    """Return a function that builds one series from {second: reading}, duplicating each sample."""

    def build_series(readings: dict):
        rows = [(1, second(offset), reading) for offset, reading in readings.items()]
        return frame(rows * 2, "series int, ts timestamp_ntz, reading double")

    return build_series


def test_trailing_rate_uses_inclusive_bounds_and_handles_counter_resets(samples):
    counter_df = samples({0: 10.0, 30: 40.0, 45: float("nan"), 60: 6.0, 200: 9.0})
    assert_rows(
        trailing_rate(counter_df, SERIES_KEYS, MINUTE).drop("series"),
        [
            (second(0), 1, None),
            (second(30), 2, 1.0),
            (second(60), 3, 0.6),
            (second(200), 1, None),
        ],
    )


def test_outlier_does_not_reduce_precision_of_later_rates(samples):
    counter_df = samples({-10: 0.0, -5: 1e30, **{t: t / 10 for t in range(0, 2000, 5)}})
    rates = [
        row.rate
        for row in trailing_rate(counter_df, SERIES_KEYS, MINUTE).collect()
        if row.ts >= second(60)
    ]
    assert rates == pytest.approx([0.1] * 388)


@pytest.mark.parametrize(
    ("readings", "rate"),
    [
        ({5: 100.0, 30: 125.0, 55: 150.0}, 60 / 60),
        ({25: 100.0, 30: 105.0, 35: 110.0}, 15 / 60),
        ({5: 1.0, 30: 26.0, 55: 51.0}, 56 / 60),
    ],
    ids=["to both edges", "by half a step", "not below zero"],
)
def test_extrapolation(samples, readings, rate):
    rates_df = grid_rate(
        samples(readings), SERIES_KEYS, MINUTE, TimeGrid(MINUTE), extrapolate=True
    )
    assert_rows(rates_df, [(1, second(60), rate)])


def test_gauge_is_forward_filled_until_stale_on_unaligned_grid(samples):
    grid = TimeGrid(7 * SECOND, second(3), second(31))
    filled_df = grid_gauge(
        samples({0: 1.0, 30: 2.0, 31: 3.0}), SERIES_KEYS, 10 * SECOND, grid
    )
    assert_rows(
        filled_df, [(1, second(3), 1.0), (1, second(10), 1.0), (1, second(31), 3.0)]
    )


def test_linear_trend_returns_slope_and_forecast(samples):
    trend_df = fit_linear_trend(
        samples({0: 5.0, 900: 6.0, 3600: 9.0}), SERIES_KEYS, HOUR
    )
    assert_rows(trend_df, [(1, 3, 4.0, 13.0)])
