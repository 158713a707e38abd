"""Streaming jobs that update the taxi feature tables and enrich trips with features.

Trips arrive up to weeks late, and some have timestamps that are decades off. A watermark would
drop the late trips, and one far-future timestamp would make it drop all subsequent trips. Instead,
each micro-batch's partial aggregates are added to the stored windows, which requires no watermark
or streaming state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.features.lookups import attach_features
from millrace.features.store import FeatureStore
from millrace.functions.times import MICROS_PER_MINUTE, epoch_micros, floor_time
from millrace.jobs.inputs import read_input, read_input_stream
from millrace.jobs.taxi import features
from millrace.jobs.taxi.fares import PICKUP_LOOKUP
from millrace.jobs.taxi.features import (
    DROPOFF,
    INITIAL_LOAD_PERIOD,
    KEYS,
    PICKUP,
    PICKUP_COUNT,
)
from millrace.jobs.taxi.trips import ROUNDED_PICKUP, with_lookup_times
from millrace.sources.ranges import Period, within
from millrace.streaming.sinks import append_batches, append_stream, await_all
from millrace.workspace import materialize, create_scratch_folder

GRACE_MINUTES = 60


def stream_final_dropoffs(
    trips: DataFrame,
    store: FeatureStore,
    checkpoint: str,
    late_path: str,
    grace_minutes: int = GRACE_MINUTES,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Count on-time trips per drop-off window and write late arrivals to ``late_path``.

    Lateness is based on each trip's ``received_at``, so replaying the stream is deterministic.
    """
    window_minutes = features.DROPOFF_WINDOW_MINUTES
    window_start = epoch_micros(floor_time(features.DROPOFF_TIME, window_minutes))
    deadline = window_start + (window_minutes + grace_minutes) * MICROS_PER_MINUTE
    is_late = epoch_micros("received_at") > deadline
    valid_trips = trips.dropna(subset=["dropoff_zip", features.DROPOFF_TIME])
    return (
        DROPOFF.add(
            store,
            valid_trips.where(~is_late),
            f"{checkpoint}/counted",
            trigger_interval,
        ),
        append_stream(
            valid_trips.where(is_late),
            late_path,
            f"{checkpoint}/late",
            trigger_interval,
        ),
    )


def enrich_trips(trips: DataFrame, store: FeatureStore) -> DataFrame:
    """Join trips to the current pickup features, reading only the matching month partitions."""
    lookup_keys = with_lookup_times(trips).select(
        "trip_id", "pickup_zip", ROUNDED_PICKUP
    )
    return attach_features(store, lookup_keys, [PICKUP_LOOKUP], prune=True)


def stream_enriched_trips(
    trips: DataFrame,
    store: FeatureStore,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Enrich each micro-batch with the features as of processing time and append it to a table."""
    return append_batches(
        trips, partial(enrich_trips, store=store), path, checkpoint, trigger_interval
    )


def taxi_pickup_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trips into the pickup feature table and return the table."""
    trips = read_input_stream(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    await_all(PICKUP.add(store, trips, create_scratch_folder(spark, "stream").path))
    return store.read(PICKUP.table)


def taxi_dropoff_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trips into the drop-off feature table and return the table."""
    trips = read_input_stream(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    await_all(DROPOFF.add(store, trips, create_scratch_folder(spark, "stream").path))
    return store.read(DROPOFF.table)


def taxi_features_stream_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and return drop-off counts, finalizing each window one hour after it ends."""
    trips = read_input_stream(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    folder = create_scratch_folder(spark, "stream")
    await_all(
        *stream_final_dropoffs(
            trips, store, folder / "checkpoint", folder / "late_trips"
        )
    )
    return store.read(DROPOFF.table)


def taxi_feature_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each streamed trip, with its stored pickup features, to a table exactly once."""
    store = FeatureStore.temporary(spark)
    folder = create_scratch_folder(spark, "stream")
    history = read_input(spark, data_dir, "taxi_trips")
    PICKUP.create(store, PICKUP.compute(history, features.JANUARY, features.FEBRUARY))
    trips = read_input_stream(spark, data_dir, "taxi_trips")
    await_all(
        stream_enriched_trips(trips, store, folder / "trips", folder / "checkpoint")
    )
    schema = enrich_trips(history.limit(0), store).schema
    return spark.read.schema(schema).parquet(folder / "trips").drop("batch")


def taxi_features_batch_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the pickup table from trips received before February, then stream in the rest.

    ``batch_count`` is each window's trip count before the stream started.
    """
    store = FeatureStore.temporary(spark)
    cutover_time = INITIAL_LOAD_PERIOD.end
    batch_trips = within(
        read_input(spark, data_dir, "taxi_trips"),
        "received_at",
        Period(end=cutover_time),
    )
    PICKUP.add(store, batch_trips)
    batch_counts = store.read(PICKUP.table).select(
        *KEYS, F.col(PICKUP_COUNT).alias("batch_count")
    )
    batch_snapshot = materialize(batch_counts, "batch_counts")
    trip_stream = within(
        read_input_stream(spark, data_dir, "taxi_trips"),
        "received_at",
        Period(cutover_time),
    )
    await_all(
        PICKUP.add(store, trip_stream, create_scratch_folder(spark, "stream").path)
    )
    return (
        store.read(PICKUP.table)
        .join(batch_snapshot, KEYS, "left")
        .fillna({"batch_count": 0})
    )
