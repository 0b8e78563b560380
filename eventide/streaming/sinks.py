"""Sinks for batch and streaming DataFrames.

* ``keyed_messages`` / ``write_keyed_log``: messages with a computed key and
  value written to a partitioned output, equal keys to one partition.
* ``fan_out``: one input feeding several outputs, read once per batch.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def output_partition(key: Column, partitions: int, spread: Column) -> Column:
    """Output partition of a message: a hash of its key, or of ``spread`` when the
    key is null so keyless messages do not pile into one partition."""
    return F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(spread)), F.lit(partitions)).cast("int")


def keyed_messages(df: DataFrame, key: Column, value: Column, partitions: int, spread: Column) -> DataFrame:
    """Columns ``partition, msg_key, msg_value`` ready for a keyed log."""
    return df.select(
        output_partition(key, partitions, spread).alias("partition"),
        key.alias("msg_key"),
        value.alias("msg_value"),
    )


def write_keyed_log(messages: DataFrame, path: str, fmt: str = "parquet", topic: str | None = None,
                    options: Mapping[str, str] | None = None):
    """Write ``partition, msg_key, msg_value`` rows.

    For ``fmt="kafka"`` ``path`` is the bootstrap address and ``topic`` the output
    topic; the partition column picks the topic partition.  For files, each
    output partition becomes one folder holding one file.  Streaming inputs
    return the ``DataStreamWriter`` for the caller to start.
    """
    if fmt == "kafka":
        out = messages.select(
            F.col("partition"), F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        w = (out.writeStream if messages.isStreaming else out.write).format("kafka")
        return w.option("kafka.bootstrap.servers", path).option("topic", topic).options(**(options or {}))
    if messages.isStreaming:
        return messages.writeStream.format(fmt).option("path", path).partitionBy("partition").options(**(options or {}))
    messages.repartition("partition").write.mode("overwrite").partitionBy("partition").format(fmt).save(path)
    return None


def fan_out(outputs: Mapping[str, tuple[Column, Callable[[DataFrame], DataFrame], str]], fmt: str = "parquet"):
    """A ``foreachBatch`` function that routes each batch to several outputs.

    ``outputs`` maps a name to ``(predicate, projection, path)``.  The batch is
    persisted once, so the source is read once for all outputs; each output is
    written under ``path/batch=<id>`` so a replayed batch overwrites its own
    files instead of duplicating them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for _, (pred, project, path) in outputs.items():
                project(batch.where(pred)).write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write
