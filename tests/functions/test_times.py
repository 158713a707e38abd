"""Tests that time functions match Python's datetime regardless of the session time zone."""

from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

import pytest

from millrace.functions import times
from millrace.plans.scopes import session_options
from tests.support import assert_rows

TIME_ZONE = "America/New_York"
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2016, 1, 1, 10, 15),
    datetime(2016, 1, 1, 10, 15, 0, 1),
    datetime(2016, 1, 2, 4, 59, 59),
    datetime(2016, 1, 2, 5),
    datetime(2016, 1, 31, 23, 59, 59, 999999),
    datetime(2016, 3, 13, 2, 30),
    datetime(2016, 3, 14, 3, 59, 59),
    datetime(2016, 3, 14, 4),
    datetime(2016, 11, 6, 1, 31),
    datetime(2041, 7, 1, 0, 7),
]


def by_calendar(moment: datetime) -> tuple:
    since_epoch = moment - times.EPOCH
    quarter_hour = timedelta(minutes=15)
    return (
        since_epoch // timedelta(seconds=1),
        -(-since_epoch // quarter_hour) * 900,
        moment.replace(minute=0, second=0, microsecond=0),
        f"{moment:%Y-%m}",
        int(moment.replace(tzinfo=UTC).astimezone(ZoneInfo(TIME_ZONE)).weekday() >= 5),
    )


@pytest.mark.parametrize("zone", ["UTC", TIME_ZONE, "Asia/Kathmandu"])
def test_time_keys_match_python_datetime(spark, frame, zone):
    with session_options(spark, {"spark.sql.session.timeZone": zone}):
        result = frame("t timestamp_ntz", [(ts,) for ts in [*TIMESTAMPS, None]]).select(
            times.epoch_seconds("t"),
            times.ceil_to_epoch_seconds("t", 15),
            times.floor_time("t", 60),
            times.month_id("t"),
            times.is_weekend("t", TIME_ZONE),
        )
        assert_rows(result, [*map(by_calendar, TIMESTAMPS), [None] * 5])


@pytest.mark.parametrize("minutes", [0, -15, 7, 90])
def test_interval_must_be_positive_divisor_of_60(spark, minutes):
    with pytest.raises(ValueError, match="divide 60"):
        times.ceil_to_epoch_seconds("t", minutes)


@pytest.mark.parametrize(
    "first, last", [(time(2, 30), time(10, 15)), (time(23), time(0, 7))]
)
def test_time_of_day_between_includes_both_bounds(frame, first, last):
    def is_in_range(time_of_day: time) -> bool:
        return (
            first <= time_of_day <= last
            if first <= last
            else not last < time_of_day < first
        )

    df = frame("t timestamp_ntz", [(ts,) for ts in TIMESTAMPS])
    result = df.where(times.time_of_day_between("t", first, last))
    assert_rows(result, [(ts,) for ts in TIMESTAMPS if is_in_range(ts.time())])
