"""Helpers for streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sources.scratch import scratch_scope

# Some streams keep state for every article, so use RocksDB to avoid being limited by heap size.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, label)`` per micro-batch. Replays reuse the same label.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs indefinitely. Without one, it stops after
    processing all available data. State is stored in RocksDB unless the session configures another provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is persisted in the checkpoint, so labels are stable across restarts and unique across streams.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the original config can be restored afterwards.
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONFIG[key])
        return writer.foreachBatch(process_batch).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
