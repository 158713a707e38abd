"""Tests for periods and time range filtering."""

from datetime import datetime

import pytest

from millrace.sources.ranges import ALL_TIME, Period, load_periods, within
from tests.support import assert_rows

START = datetime(2015, 1, 1)
END = datetime(2015, 1, 31)
BEFORE = datetime(2014, 12, 31, 23, 59, 59, 999999)
AFTER = datetime(2015, 1, 31, 0, 0, 0, 1)


@pytest.fixture(scope="module")
def series(frame):
    return frame("t timestamp_ntz", [(BEFORE,), (START,), (END,), (AFTER,), (None,)])


@pytest.mark.parametrize(
    "period, expected",
    [
        (Period(START, END), [START]),
        (Period(START, END, includes_end=True), [START, END]),
        (Period(end=END), [BEFORE, START]),
        (Period(start=END), [END, AFTER]),
        (ALL_TIME, [BEFORE, START, END, AFTER]),
    ],
)
def test_within_respects_period_bounds(series, period, expected):
    assert_rows(within(series, "t", period), zip(expected))


def test_load_periods_returns_row_once_per_matching_period(series):
    actual = load_periods(
        series, "t", [Period(BEFORE, END), Period(START, AFTER)], "number"
    )
    assert_rows(actual, [(BEFORE, 0), (START, 0), (START, 1), (END, 1)])


def test_months_later_clamps_to_month_end():
    ends = [Period(START, END).months_later(months).end for months in (1, 2, 13)]
    assert ends == [datetime(2015, 2, 28), datetime(2015, 3, 31), datetime(2016, 2, 29)]


def test_calendar_months_splits_at_month_boundaries():
    assert Period(BEFORE, END).calendar_months() == [
        Period(BEFORE, START),
        Period(START, END),
    ]


def test_rejects_invalid_periods():
    with pytest.raises(ValueError, match="before its start"):
        Period(END, START)
    with pytest.raises(ValueError, match="a start and an end"):
        Period(START).calendar_months()
