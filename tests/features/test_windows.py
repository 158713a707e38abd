"""Tests that compare window aggregations against brute-force row counts."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.features.windows import aggregate_windows, sliding_totals
from tests.support import assert_rows

SECONDS = [-3601, -1, 0, 0, 899.999999, 900, 1000, 3599, 3600, 1457836200, 2**31 + 5]
EVENTS = [
    (key, second) for second in SECONDS for key in ("a", "b" if second > 0 else None)
]


@pytest.fixture(scope="module")
def events(frame):
    rows = [
        (key, datetime(1970, 1, 1) + timedelta(seconds=second))
        for key, second in EVENTS
    ]
    return frame("key string, t timestamp_ntz", [*rows, ("a", None)])


@pytest.mark.parametrize("aggregate", [aggregate_windows, sliding_totals])
@pytest.mark.parametrize("minutes, slide", [(60, 15), (30, 30)])
def test_window_start_is_inclusive_and_end_is_exclusive(
    events, aggregate, minutes, slide
):
    expected = Counter(
        (key, end)
        for key, second in EVENTS
        for end in range(int(second) - 1, int(second) + 60 * minutes + 1)
        if key and end % (60 * slide) == 0 and end - 60 * minutes <= second < end
    )
    result_df = aggregate(events, ["key"], "t", {"rows": F.count("*")}, minutes, slide)
    assert_rows(result_df, [(*window, count) for window, count in expected.items()])


def test_sliding_totals_requires_window_to_be_multiple_of_slide(events):
    with pytest.raises(ValueError, match="multiple"):
        sliding_totals(events, ["key"], "t", {"rows": F.count("*")}, 60, 25)
