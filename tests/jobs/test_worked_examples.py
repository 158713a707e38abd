"""Test jobs on small synthetic inputs against hand-computed results."""

import math
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from millrace.jobs.catalog import discover_jobs
from millrace.jobs.inputs import SCHEMAS, WINE_MEASURES, get_input_path
from tests.support import assert_rows

JOBS = discover_jobs()
FIRST, SECOND, THIRD = (datetime(2022, 4, day) for day in (1, 2, 3))


@pytest.fixture
def run(spark, frame, tmp_path_factory):
    """Run a job on input tables, each given as space-separated column names followed by rows."""

    def run_job(job_name: str, **tables: list):
        data_dir = str(tmp_path_factory.mktemp("tables"))
        for name, (columns, *rows) in tables.items():
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            field_names = StructType.fromDDL(SCHEMAS[name]).names
            df = frame(
                SCHEMAS[name], [list(map(row.get, field_names)) for row in records]
            )
            df.coalesce(2).write.parquet(get_input_path(data_dir, name))
        return JOBS[job_name](spark, data_dir)

    return run_job


def test_sweep_comparison_summarizes_numeric_params(run):
    def make_trial(
        run_id: str, parent_run_id: str | None, depth: str, auc: float
    ) -> tuple:
        params = [("depth", depth), ("depth", "99"), ("rate", " .5"), ("loss", "log")]
        return run_id, parent_run_id, FIRST, params, [("auc", auc, 0, FIRST)]

    runs = [
        "run_id parent_run_id start_time params metrics",
        make_trial("a", "sweep", "1", 0.6),
        make_trial("b", "sweep", "2", 0.8),
        make_trial("c", "sweep", "3", 0.7),
        make_trial("d", "sweep", "4", math.nan),
        make_trial("e", "sweep", "12d", 0.9),
        make_trial("f", None, "5", 1.0),
    ]
    assert_rows(
        run("runs_sweep_comparison", tracking_runs=runs),
        [("sweep", "depth", 3, 0.8, 2.0, 0.5), ("sweep", "rate", 4, 0.9, 0.5, None)],
    )


def test_learning_curve_keeps_latest_entry_per_step(run):
    entries = [
        ("loss", 0.3, 1, SECOND),
        ("loss", 0.9, 0, FIRST),
        ("loss", 0.5, 1, FIRST),
        ("loss", math.nan, 2, THIRD),
        ("loss", 0.1, None, THIRD),
        ("auc", 0.7, 0, THIRD),
    ]
    runs = ["run_id metrics", ("a", entries), ("b", None)]
    result_df = run("runs_learning_curves", tracking_runs=runs)
    assert_rows(result_df, [("a", 0, 0.9), ("a", 1, 0.3)])


EVENTS = [
    "event_id model_name model_version stage run_id changed_at",
    (1, "wine", "9", "production", "a", FIRST),
    (2, "wine", "10", "Production", "b", SECOND),
    (3, "wine", "10", "Archived", "b", SECOND),
    (4, "wine", "03", "Staging", None, THIRD),
    (5, "wine", "3", "Production", None, FIRST),
    (6, "wine", "2", "Production", "c", THIRD),
    (7, "Wine", "1e2", "Production", "a", FIRST),
    (8, "news", "4", "None", "a", FIRST),
]


def test_versions_are_compared_numerically(run):
    result_df = run("registry_latest_version", registry_events=EVENTS)
    assert_rows(result_df, [("wine", 10, 4), ("Wine", 1, 0), ("news", 4, 1)])


def test_selects_highest_version_still_in_production(run):
    runs = ["run_id experiment_id status", ("a", 7, "FINISHED")]
    assert_rows(
        run("registry_production_models", registry_events=EVENTS, tracking_runs=runs),
        [
            ("wine", 2, 1, 1, 9, "a", FIRST, 7, "FINISHED"),
            ("news", 0, 0, 0, *[None] * 5),
        ],
    )


def test_signature_check_rejects_missing_or_non_numeric_columns(run):
    header = [name.replace("_", " ").upper() for name in WINE_MEASURES]
    lines = [
        "file_path line_no line_text",
        ("uploads/wine/good", 1, ";".join([*reversed(header), "extra"])),
        ("uploads/wine/good", 2, ";" * 10 + '" .5";text'),
        ("uploads/wine/good", 3, "damaged;line"),
        ("uploads/wine/poor", 1, ";".join(header[1:])),
        ("uploads/wine/poor", 2, "1;" * 9 + "9,4"),
    ]
    result_df = run("wine_signature_check", upload_lines=lines)
    assert (result_df.count(), result_df.where("file_accepted").count()) == (22, 11)
    assert_rows(
        result_df.where("verdict != 'ok'"),
        [
            ("uploads/wine/poor", "fixed_acidity", 0, "missing", False),
            ("uploads/wine/poor", "alcohol", 1, "wrong_type", False),
        ],
    )


def test_cleaning_range_bounds_are_inclusive_except_max_distance(run):
    trips = [
        "vendor_code pickup_latitude pickup_longitude trip_distance passenger_count total_amount",
        (1, 40.53, -74.09, 0.25, 1, 0.01),
        (2, 40.88, -73.72, 30.9, 6, 80.0),
        (3, 40.52, -74.0, 1.0, 1, 5.0),
        (4, 40.7, -73.71, 1.0, 1, 5.0),
        (5, 40.7, -74.0, 31.0, 1, 5.0),
        (6, 40.7, -74.0, 1.0, 0, 5.0),
        (7, 40.7, -74.0, 1.0, 1, 0.0),
        (8, 40.7, -74.0, 1.0, 1, math.nan),
        (9, None, -74.0, 1.0, 1, 5.0),
    ]
    result_df = run("green_taxi_clean", green_trips=trips)
    assert_rows(result_df, [(1, None, 1, 0.25, 0.01), (2, None, 6, 30.9, 80.0)])


@pytest.mark.parametrize("own_fare", [30.0, 1000.0])
def test_trip_fare_does_not_leak_into_its_own_features(run, own_fare):
    def make_trip(trip_id: int, minute: int, fare: float) -> tuple:
        monday = datetime(2016, 1, 4, 10, minute)
        return trip_id, monday, monday, fare, 1, 2

    trips = [
        "trip_id tpep_pickup_datetime tpep_dropoff_datetime fare_amount pickup_zip dropoff_zip",
        make_trip(1, 5, 10.0),
        make_trip(2, 15, 20.0),
        make_trip(3, 31, own_fare),
    ]
    assert_rows(
        run("taxi_training_set_lagged", taxi_trips=trips),
        [
            (1, None, 10.0, 1, 2, None, None, None, None),
            (2, None, 20.0, 1, 2, None, None, None, None),
            (3, None, own_fare, 1, 2, 15.0, 2, 2, 0),
        ],
    )


def test_weekend_flag_uses_window_end_time(run):
    # Local time is UTC-5, so these are Friday 23:29 and 23:40, and Sunday 23:29 and 23:40.
    times = [
        datetime(2016, 1, day, 4, minute) for day in (9, 11) for minute in (29, 40)
    ]
    trips = [
        (timestamp, 1) for timestamp in [*times, times[1], datetime(2016, 1, 31, 12)]
    ]
    table = ["tpep_dropoff_datetime dropoff_zip", *trips, (times[0], None)]
    assert_rows(run("taxi_weekend_rides", taxi_trips=table), [(0, 2), (1, 3)])
