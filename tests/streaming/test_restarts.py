"""Streaming results match batch results regardless of arrival order or restarts."""

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from millrace.features.store import FeatureStore
from millrace.jobs.inputs import SCHEMAS, read_input, read_input_stream
from millrace.jobs.taxi import features, streams
from millrace.jobs.taxi import sql as taxi_sql
from millrace.jobs.taxi.features import DROPOFF, PICKUP
from millrace.jobs.weather import reports
from millrace.jobs.weather import sql as weather_sql
from millrace.streaming.sinks import await_all, merge_stream
from millrace.streaming.sources import stream_table
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def deliver(spark, odd_data, tmp_path):
    """Write a table as two shuffled batches, starting the stream after each from one checkpoint."""

    def run(name: str, start: Callable[[DataFrame, str], None]) -> None:
        table = pq.read_table(f"{odd_data}/{name}.parquet")
        input_dir = tmp_path / "inbox"
        permutation = np.random.default_rng(0).permutation(table.num_rows)
        input_dir.mkdir()
        for batch_id, row_indexes in enumerate(np.array_split(permutation, 2)):
            pq.write_table(table.take(row_indexes), input_dir / f"{batch_id}.parquet")
            start(
                stream_table(spark, str(input_dir), SCHEMAS[name]),
                str(tmp_path / "progress"),
            )

    return run


@pytest.fixture
def interrupted(monkeypatch):
    """Run a stream three times: fail before the merge, fail after it, then run to completion."""
    original_merge = FeatureStore.merge

    def fail(*_):
        raise OSError("stopped")

    def run(start: Callable[[], tuple]) -> None:
        for failing_merge in (fail, lambda *args: fail(original_merge(*args))):
            with monkeypatch.context() as patch:
                patch.setattr(FeatureStore, "merge", failing_merge)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    await_all(*start())
        await_all(*start())

    return run


def test_sliding_window_features_match_batch(deliver, interrupted, store, odd_data):
    def start(trips, checkpoint):
        interrupted(lambda: [PICKUP.add(store, trips, checkpoint)])

    deliver("taxi_trips", start)
    stored_df = store.read(PICKUP.table)
    assert_matches_sql(stored_df, taxi_sql.TAXI_PICKUP_FEATURES_STREAM, odd_data)


def test_on_time_and_late_trips_reconcile(
    spark, deliver, interrupted, store, odd_data, tmp_path
):
    late_path = str(tmp_path / "late")

    def start(trips, checkpoint):
        interrupted(
            lambda: streams.stream_final_dropoffs(trips, store, checkpoint, late_path)
        )

    deliver("taxi_trips", start)
    stored_df = store.read(DROPOFF.table)
    assert_matches_sql(stored_df, taxi_sql.TAXI_FEATURES_STREAM_CUTOFF, odd_data)
    trips = read_input(spark, odd_data, "taxi_trips")
    valid_count = trips.dropna(subset=["dropoff_zip", features.DROPOFF_TIME]).count()
    (on_time_count,) = stored_df.groupBy().sum(features.DROPOFF_COUNT).first()
    assert 0 < valid_count - on_time_count == spark.read.parquet(late_path).count()


def test_upsert_keeps_latest_report(deliver, interrupted, store, odd_data):
    def start(readings, checkpoint):
        interrupted(lambda: [reports.stream_reports(readings, store, checkpoint)])

    deliver("weather_readings", start)
    assert_matches_sql(
        store.read(reports.TABLE), weather_sql.WEATHER_STREAM_UPSERT, odd_data
    )


def test_merge_stream_supports_stateful_aggregation(
    deliver, interrupted, store, odd_data
):
    def start(trips, checkpoint):
        counts = features.dropoff_features(trips)
        if not store.exists(DROPOFF.table):
            DROPOFF.create(store, counts.schema)
        interrupted(lambda: [merge_stream(counts, store, DROPOFF.table, checkpoint)])

    deliver("taxi_trips", start)
    assert_matches_sql(
        store.read(DROPOFF.table), taxi_sql.TAXI_DROPOFF_FEATURES_STREAM, odd_data
    )


def test_replayed_batch_is_appended_exactly_once(
    spark, deliver, store, odd_data, tmp_path
):
    history = read_input(spark, odd_data, "taxi_trips")
    output = str(tmp_path / "enriched")
    PICKUP.create(store, PICKUP.compute(history))

    def start(trips, checkpoint):
        await_all(streams.stream_enriched_trips(trips, store, output, checkpoint))
        # Simulate a crash between writing the first batch and committing it to the checkpoint.
        for commit_file in Path(checkpoint, "commits").glob("*0*"):
            commit_file.unlink()

    deliver("taxi_trips", start)
    assert_rows(
        spark.read.parquet(output).drop("batch"), streams.enrich_trips(history, store)
    )


def test_streaming_lookup_sees_every_merge_and_prunes_partitions(
    spark, frame, store, tmp_path
):
    def make_trip(trip_id: int, month: int) -> DataFrame:
        timestamp = datetime(2016, month, 5, 10, 5)
        row = trip_id, timestamp, timestamp, 1.0, 2.0 * trip_id, 7, 7, timestamp
        return frame(SCHEMAS["taxi_trips"], [row])

    PICKUP.add(store, make_trip(0, 1).union(make_trip(0, 2)))
    assert all(
        "2016-02" in path
        for path in streams.enrich_trips(make_trip(0, 2), store).inputFiles()
    )
    input_dir, output, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "enriched", "progress")
    )
    Path(input_dir).mkdir()
    stream_df = stream_table(spark, input_dir, SCHEMAS["taxi_trips"])
    query = streams.stream_enriched_trips(
        stream_df, store, output, checkpoint, "100 milliseconds"
    )
    try:
        for trip_id in range(4):
            if trip_id:
                PICKUP.add(store, make_trip(trip_id, 2))
            make_trip(trip_id, 2).write.mode("append").parquet(input_dir)
            query.processAllAvailable()
    finally:
        query.stop()
    actual = spark.read.parquet(output).select(
        "trip_id", features.PICKUP_COUNT, features.MEAN_FARE
    )
    assert_rows(actual, [(0, 1, 0.0), (1, 2, 1.0), (2, 3, 2.0), (3, 4, 3.0)])
    with pytest.raises(StreamingQueryException, match="checkpoint was lost"):
        await_all(
            streams.stream_enriched_trips(stream_df, store, output, f"{checkpoint}_new")
        )


def test_lost_checkpoint_does_not_double_count_trips(
    spark, store, small_data, tmp_path
):
    trips = read_input_stream(spark, small_data, "taxi_trips")
    checkpoint = tmp_path / "progress"
    await_all(DROPOFF.add(store, trips, str(checkpoint)))
    checkpoint.rename(tmp_path / "elsewhere")
    with pytest.raises(StreamingQueryException, match="checkpoint was lost"):
        await_all(DROPOFF.add(store, trips, str(checkpoint)))
