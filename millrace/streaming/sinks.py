"""Streaming sinks with exactly-once table writes.

Without ``interval``, a query processes the available data and stops; restarting it with the same
checkpoint resumes from there. With a trigger ``interval``, such as '1 minute', it keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace import storage
from millrace.features.store import FeatureStore

QUERY_ID_PROPERTY = "sql.streaming.queryId"

Step = Callable[[DataFrame], DataFrame]


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_stream(
    stream: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append to a Parquet table exactly once; the commit log excludes files from failed batches."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", path), checkpoint, interval
    )


def append_batches(
    stream: DataFrame,
    transform: Step,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Transform each micro-batch and append it to a Parquet table partitioned by ``batch``.

    ``transform`` runs for every micro-batch, so it sees the current state of any tables it reads.
    Each partition is committed atomically by renaming a hidden staging directory, and replayed
    batches are skipped.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id_path = f"{path}/_writer.json"
        query_id = spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        if not storage.exists(spark, query_id_path):
            storage.write_json(spark, query_id_path, query_id)
        elif storage.read_json(spark, query_id_path) != query_id:
            raise RuntimeError(
                f"the checkpoint was lost; {path} has another stream's batches"
            )
        if not storage.exists(spark, f"{path}/batch={batch_id}"):
            staging_dir = storage.OwnedFolder(spark, path, "_draft_")
            transform(batch_df).write.parquet(staging_dir.path)
            staging_dir.publish_as(f"batch={batch_id}")

    storage.make_folder(stream.sparkSession, path)
    return _start_query(
        stream.writeStream.foreachBatch(append_batch), checkpoint, interval
    )


def merge_stream(
    stream: DataFrame,
    store: FeatureStore,
    table: str,
    checkpoint: str,
    prepare: Step | None = None,
    combine: Step | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of a stream, which may be an aggregation, into a feature table.

    ``prepare`` reduces a batch to one row per key, and ``combine`` merges the result with the
    existing rows as in ``FeatureStore.merge``. The table is then the stream's only state, so late
    data is never dropped and executors hold no state between batches.

    The batch ID is committed atomically with the rows, and replayed batches are skipped.
    """
    progress_key = f"stream {checkpoint}"

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            QUERY_ID_PROPERTY
        )
        last_query_id, last_batch_id = store.table(table).progress.get(
            progress_key, (query_id, -1)
        )
        if last_query_id != query_id:
            raise RuntimeError(
                f"the checkpoint was lost; {table} would get its rows again"
            )
        if batch_id <= last_batch_id:
            # A streaming aggregation commits its state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        updates_df = prepare(batch_df) if prepare else batch_df
        store.merge(table, updates_df, combine, {progress_key: (query_id, batch_id)})

    writer = stream.writeStream.outputMode("update").foreachBatch(merge_batch)
    return _start_query(writer, checkpoint, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
