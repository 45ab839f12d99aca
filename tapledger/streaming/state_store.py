"""Start streaming queries that keep their keyed state on disk in Spark's RocksDB state store."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapledger.session import temporary_settings, get_unset_defaults

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Avoid preallocating 4 MB of executor disk per partition, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Avoid an extra sort in each task when writing a batch to a few partition directories.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# A query copies the session config on start, so queries with different settings must not start concurrently.
_start_lock = threading.Lock()


def start_stateful_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    interval: str | None,
    state_partitions: int,
) -> StreamingQuery:
    """Start ``writer``, triggering every ``interval``; if None, process available data and stop."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _start_lock:
        defaults = get_unset_defaults(
            spark, {**_STATE_STORE_SETTINGS, **_CONCURRENT_WRITER_SETTINGS}
        )
        settings = {**defaults, "spark.sql.shuffle.partitions": str(state_partitions)}
        with temporary_settings(spark, settings):
            return writer.start()
