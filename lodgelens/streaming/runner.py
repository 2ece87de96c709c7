"""Start streaming queries with settings tuned for large state."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lodgelens.operators.sizing import task_count

STATE_SETTINGS = {
    # Late data is never dropped, so state only grows. RocksDB keeps it on disk, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the state that changed in each micro-batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark 4.1's extra checksums make saving state many times slower than computing it.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_start_lock = threading.Lock()


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with ``STATE_SETTINGS`` and a shuffle partition count as defaults.

    Existing session settings take precedence. A query copies its configuration on start, so the
    session's configuration is restored afterwards.
    """
    # Each partition has its own state store, and Spark never coalesces a stream's partitions.
    settings = {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    with _start_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            return writer.start()
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all currently available data."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
