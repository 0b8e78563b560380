"""Run a streaming query over everything available, then stop.

``availableNow`` processes all input present at start in one or more
micro-batches and stops; the checkpoint records progress, so a rerun with the
same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB with changelog checkpointing, unless the
    session already chose a provider: state larger than memory spills to local
    disk, and each batch uploads only its changes to the checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def run_available(
    writer: DataStreamWriter,
    checkpoint: str,
    timeout_s: float | None = None,
    final_empty_batch: bool = True,
) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint`` on the available input and wait until it stops.

    ``final_empty_batch=False`` skips the batch that only advances the watermark
    after the last input; jobs whose output never waits for the watermark
    (inner joins, maps) lose nothing by it.
    """
    spark = writer._df.sparkSession
    use_rocksdb_state(spark)
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = spark.conf.get(key, None)
    if not final_empty_batch:
        spark.conf.set(key, "false")
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if not final_empty_batch:
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q


def run_until_idle(writer: DataStreamWriter, checkpoint: str, idle_s: float, interval: str = "1 second") -> StreamingQuery:
    """Run a query with processing-time timers until none can be pending, then stop it.

    Such a query never ends by itself.  It is stopped once a batch has begun ``idle_s``, the longest
    time that a timer is set for, after the last batch with input.
    """
    use_rocksdb_state(writer._df.sparkSession)
    last = datetime.now(timezone.utc)
    q = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
    try:
        while q.isActive:
            for p in q.recentProgress:
                began = datetime.fromisoformat(p["timestamp"])
                if p["numInputRows"]:
                    last = max(last, began)
                elif began >= last + timedelta(seconds=idle_s):
                    return q
            time.sleep(0.2)
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q
