"""Jobs that compute, create, update and backfill the pickup and drop-off feature tables."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.features.store import FeatureStore
from millrace.features.windows import sum_by_key, aggregate_windows, sliding_totals
from millrace.functions.numbers import finite
from millrace.functions.times import from_epoch_seconds, is_weekend, utc_literal
from millrace.jobs.inputs import read_input
from millrace.plans.concurrency import map_concurrently
from millrace.sources.ranges import ALL_TIME, Period, within
from millrace.sources.tables import create_local_df
from millrace.streaming.sinks import Step, merge_stream

CITY_TIMEZONE = "America/New_York"
PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_WINDOW_MINUTES = 60
PICKUP_SLIDE_MINUTES = 15
DROPOFF_WINDOW_MINUTES = 30

KEYS = ["zip", "ts"]
MONTH = "yyyy_mm"
MEAN_FARE = "mean_fare_window_1h_pickup_zip"
PICKUP_COUNT = "count_trips_window_1h_pickup_zip"
DROPOFF_COUNT = "count_trips_window_30m_dropoff_zip"
WEEKEND = "dropoff_is_weekend"
# The sum and count are stored alongside the mean so it can be updated incrementally.
FARE_TOTALS = ("fare_sum", "fares")
# Feature rows are partitioned by the UTC month of the window end.
MONTH_PARTITION_EXPR = (
    "date_format(date_from_unix_date(int(floor(ts / 86400))), 'yyyy-MM')"
)

JANUARY = Period(datetime(2016, 1, 1), datetime(2016, 1, 31))
FEBRUARY = Period(datetime(2016, 2, 1), datetime(2016, 2, 29))
FIRST_QUARTER = Period(datetime(2016, 1, 1), datetime(2016, 4, 1))
INITIAL_LOAD_PERIOD = Period(end=datetime(2016, 2, 1))
REPROCESSING_PERIOD = Period(datetime(2016, 1, 25), datetime(2016, 2, 8))


def _with_mean_fare(totals: DataFrame) -> DataFrame:
    return totals.select(
        *KEYS,
        F.expr(MONTH_PARTITION_EXPR).alias(MONTH),
        F.try_divide(*FARE_TOTALS).cast("float").alias(MEAN_FARE),
        F.col(PICKUP_COUNT).cast("int"),
        *FARE_TOTALS,
    )


def pickup_features(trips: DataFrame) -> DataFrame:
    """Count trips and average finite fares per pickup zip in 1-hour windows sliding by 15 minutes."""
    fare = finite("fare_amount")
    totals = sliding_totals(
        trips.withColumnRenamed("pickup_zip", "zip"),
        ["zip"],
        PICKUP_TIME,
        {PICKUP_COUNT: F.count("*"), "fare_sum": F.sum(fare), "fares": F.count(fare)},
        PICKUP_WINDOW_MINUTES,
        PICKUP_SLIDE_MINUTES,
    )
    return _with_mean_fare(totals)


def _sum_pickup_subtotals(rows: DataFrame) -> DataFrame:
    return _with_mean_fare(sum_by_key(rows, KEYS, [PICKUP_COUNT, *FARE_TOTALS]))


def dropoff_features(trips: DataFrame) -> DataFrame:
    """Count trips per drop-off zip and 30-minute window, flagging windows ending on a local weekend."""
    counts = aggregate_windows(
        trips.withColumnRenamed("dropoff_zip", "zip"),
        ["zip"],
        DROPOFF_TIME,
        {DROPOFF_COUNT: F.count("*").cast("int")},
        DROPOFF_WINDOW_MINUTES,
    )
    weekend_flag = is_weekend(from_epoch_seconds("ts"), CITY_TIMEZONE).alias(WEEKEND)
    return counts.select(
        *KEYS, F.expr(MONTH_PARTITION_EXPR).alias(MONTH), DROPOFF_COUNT, weekend_flag
    )


def _sum_dropoff_subtotals(rows: DataFrame) -> DataFrame:
    totals = sum_by_key(rows, [*KEYS, MONTH, WEEKEND], [DROPOFF_COUNT])
    return totals.withColumn(DROPOFF_COUNT, F.col(DROPOFF_COUNT).cast("int"))


class FeatureGroup(NamedTuple):
    """A feature table definition, with functions to compute rows and combine partial aggregates."""

    table: str
    description: str
    time_column: str
    from_trips: Step
    combine: Step
    hidden: tuple[str, ...] = ()

    def compute(self, trips: DataFrame, *periods: Period) -> DataFrame:
        """Compute feature rows from the trips in ``periods``, or from all trips by default."""
        return self.from_trips(
            within(trips, self.time_column, *(periods or [ALL_TIME]))
        )

    def create(self, store: FeatureStore, df_or_schema: DataFrame | StructType) -> None:
        """Create the table, keyed by zip and window end and partitioned by month."""
        store.create(
            self.table,
            KEYS,
            df_or_schema,
            MONTH,
            self.description,
            MONTH_PARTITION_EXPR,
            self.hidden,
        )

    def add(
        self,
        store: FeatureStore,
        trips: DataFrame,
        checkpoint: str | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery | None:
        """Incrementally aggregate unprocessed trips into the table, creating it if needed.

        Batch input is merged immediately. Streaming input needs a ``checkpoint`` and returns a query.
        """
        if trips.isStreaming and not checkpoint:
            raise ValueError("a stream needs a checkpoint folder")
        is_new_table = not store.exists(self.table)
        if trips.isStreaming:
            if is_new_table:
                empty_df = create_local_df(store.spark, [], trips.schema)
                self.create(store, self.from_trips(empty_df).schema)
            steps = self.from_trips, self.combine
            return merge_stream(
                trips, store, self.table, checkpoint, *steps, trigger_interval
            )
        if is_new_table:
            self.create(store, self.from_trips(trips))
        else:
            store.merge(self.table, self.from_trips(trips), self.combine)
        return None


PICKUP = FeatureGroup(
    "trip_pickup_features",
    "Pickups and mean fare per zip and hour",
    PICKUP_TIME,
    pickup_features,
    _sum_pickup_subtotals,
    FARE_TOTALS,
)
DROPOFF = FeatureGroup(
    "trip_dropoff_features",
    "Trips per drop-off zip and half hour",
    DROPOFF_TIME,
    dropoff_features,
    _sum_dropoff_subtotals,
)
GROUPS = (PICKUP, DROPOFF)


def create_features(store: FeatureStore, trips: DataFrame, *periods: Period) -> None:
    """Create both feature tables from the trips in ``periods``, or from all trips by default."""

    def create_table(group: FeatureGroup) -> None:
        group.create(store, group.compute(trips, *periods))

    map_concurrently(store.spark, create_table, GROUPS, len(GROUPS))


def update_features(store: FeatureStore, trips: DataFrame, period: Period) -> None:
    """Upsert one period's features into both tables, as in a scheduled update.

    Windows that span a period boundary only include trips within the period. For adjacent periods,
    see ``merge_pickup_period``.
    """

    def update_table(group: FeatureGroup) -> None:
        store.merge(group.table, group.compute(trips, period))

    map_concurrently(store.spark, update_table, GROUPS, len(GROUPS))


def _format_progress_key(period: Period) -> str:
    return f"period {period.start.isoformat()} to {period.end.isoformat()}"


def merge_pickup_period(store: FeatureStore, trips: DataFrame, period: Period) -> None:
    """Recompute and upsert every pickup window that overlaps a period, and mark the period done.

    Windows that span a period boundary include trips from both sides. Runs are therefore
    idempotent and order-independent, and boundary windows are never undercounted.
    """
    padded_period = period.widened(timedelta(minutes=PICKUP_WINDOW_MINUTES))
    window_end = from_epoch_seconds("ts")
    complete_windows = PICKUP.compute(trips, padded_period).where(
        (window_end > utc_literal(period.start))
        & (window_end < utc_literal(padded_period.end))
    )
    if not store.exists(PICKUP.table):
        PICKUP.create(store, complete_windows.schema)
    store.merge(
        PICKUP.table, complete_windows, progress={_format_progress_key(period): "done"}
    )


def backfill_pickup_features(
    store: FeatureStore, trips: DataFrame, period: Period
) -> None:
    """Backfill the pickup table month by month, skipping months already marked done."""
    progress = store.table(PICKUP.table).progress if store.exists(PICKUP.table) else {}
    for month in period.calendar_months():
        if _format_progress_key(month) not in progress:
            merge_pickup_period(store, within(trips, PICKUP_TIME, period), month)


def taxi_pickup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sliding-window pickup features of all trips, without storing them."""
    return PICKUP.compute(read_input(spark, data_dir, "taxi_trips")).drop(
        *PICKUP.hidden
    )


def taxi_dropoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-minute drop-off features of all trips, without storing them."""
    return DROPOFF.compute(read_input(spark, data_dir, "taxi_trips"))


def taxi_pickup_features_create(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = JANUARY.start,
    end: datetime | None = JANUARY.end,
) -> DataFrame:
    """Create the pickup feature table from January's trips and read it back."""
    trips = read_input(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    PICKUP.create(store, PICKUP.compute(trips, Period(start, end)))
    return store.read(PICKUP.table)


def taxi_dropoff_features_create(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = JANUARY.start,
    end: datetime | None = JANUARY.end,
) -> DataFrame:
    """Create the drop-off feature table from January's trips and read it back."""
    trips = read_input(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    DROPOFF.create(store, DROPOFF.compute(trips, Period(start, end)))
    return store.read(DROPOFF.table)


def taxi_features_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert February's features into January's tables and return the union of both tables."""
    trips = read_input(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    create_features(store, trips, JANUARY)
    update_features(store, trips, FEBRUARY)

    def read_features(
        group: FeatureGroup, table_label: str, **column_mapping: str
    ) -> DataFrame:
        aliased_columns = (
            F.col(source).alias(name) for name, source in column_mapping.items()
        )
        table_column = F.lit(table_label).alias("feature_table")
        return store.read(group.table).select(
            table_column, *KEYS, MONTH, *aliased_columns
        )

    pickups = read_features(
        PICKUP, "pickup", trip_count=PICKUP_COUNT, mean_fare=MEAN_FARE
    )
    dropoffs = read_features(
        DROPOFF, "dropoff", trip_count=DROPOFF_COUNT, is_weekend=WEEKEND
    )
    return pickups.unionByName(dropoffs, allowMissingColumns=True)


def taxi_features_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all partitions of January's pickup table with February's features."""
    trips = read_input(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    PICKUP.create(store, PICKUP.compute(trips, JANUARY))
    store.overwrite(PICKUP.table, PICKUP.compute(trips, FEBRUARY))
    return store.read(PICKUP.table)


def taxi_weekend_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored drop-off table with Spark SQL for weekend and weekday ride totals."""
    trips = read_input(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    DROPOFF.create(store, DROPOFF.compute(trips, JANUARY, FEBRUARY))
    return spark.sql(f"""
        SELECT {WEEKEND}, sum({DROPOFF_COUNT}) AS num_rides
        FROM {store.sql_name(DROPOFF.table)}
        GROUP BY {WEEKEND}
        """)


def taxi_features_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert two weeks of drop-off features to include late-arriving trips.

    ``revision`` is 1 for rows from the initial load and 2 for recomputed rows.
    """
    trips = read_input(spark, data_dir, "taxi_trips")
    store = FeatureStore.temporary(spark)
    initial_df = DROPOFF.compute(within(trips, "received_at", INITIAL_LOAD_PERIOD))
    DROPOFF.create(store, initial_df.withColumn("revision", F.lit(1)))
    recomputed_df = DROPOFF.compute(trips, REPROCESSING_PERIOD)
    store.merge(DROPOFF.table, recomputed_df.withColumn("revision", F.lit(2)))
    return store.read(DROPOFF.table)


def taxi_pickup_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pickup table for the first quarter in three monthly runs."""
    store = FeatureStore.temporary(spark)
    backfill_pickup_features(
        store, read_input(spark, data_dir, "taxi_trips"), FIRST_QUARTER
    )
    return store.read(PICKUP.table)
