"""Proof that ingested logs are complete: gaps and redeliveries per partition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import configure, read_table

#: Offsets are checked in slots of two to this power, so that one long partition is spread over many tasks.
SLOT_BITS = 16


def completeness(messages: DataFrame) -> DataFrame:
    """Gaps and redeliveries of each log, for messages with ``source, log, partition, offset``.

    Gaps are found within slots of neighbouring offsets first, then between the slots, of which
    there are few.  Empty slots take no row, however wide a gap is.
    """
    log = ["source", "log", "partition"]

    def gap(before: Column, at: str) -> Column:
        return F.when(F.col(at) > before + 1, before + 1)

    offsets = messages.groupBy(*log, "offset").agg(F.count("*").alias("_rows")).withColumn("_slot", F.shiftright("offset", SLOT_BITS))
    inside = gap(F.lag("offset").over(Window.partitionBy(*log, "_slot").orderBy("offset")), "offset")
    slots = offsets.withColumn("_gap", inside).groupBy(*log, "_slot").agg(
        F.min("offset").alias("_first"), F.max("offset").alias("_last"), F.count("*").alias("_messages"),
        F.sum("_rows").alias("_rows"), F.min("_gap").alias("_gap"))
    between = gap(F.lag("_last").over(Window.partitionBy(*log).orderBy("_slot")), "_first")
    first, last, n = F.min("_first"), F.max("_last"), F.sum("_messages")
    return slots.withColumn("_gap", F.least("_gap", between)).groupBy(*log).agg(
        first.alias("first_offset"), last.alias("last_offset"), n.alias("messages"), (last - first + 1 - n).alias("missing"),
        F.min("_gap").alias("first_missing"), (F.sum("_rows") - n).alias("redelivered"))


def log_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost and redelivered messages of every partition of every ingested log."""
    configure(spark)
    logs = {
        "page_views": (F.lit("page_views"), "src_partition", "src_offset"),
        "raw_messages": (F.col("topic"), "partition", "offset"),
        "stream_records": (F.col("stream"), "partition", "offset"),
    }
    return completeness(reduce(DataFrame.unionByName, [
        read_table(spark, data_dir, source).select(
            F.lit(source).alias("source"), log.alias("log"), F.col(partition).alias("partition"), F.col(offset).alias("offset"))
        for source, (log, partition, offset) in logs.items()
    ]))


LOG_COMPLETENESS_REPORT_SQL = """
WITH m AS (
  SELECT 'page_views' AS source, 'page_views' AS log, src_partition AS part, src_offset AS pos FROM page_views
  UNION ALL SELECT 'raw_messages', topic, "partition", "offset" FROM raw_messages
  UNION ALL SELECT 'stream_records', stream, "partition", "offset" FROM stream_records),
d AS (SELECT source, log, part, pos, count(*) AS copies FROM m GROUP BY ALL),
g AS (SELECT *, lead(pos) OVER (PARTITION BY source, log, part ORDER BY pos) AS following FROM d)
SELECT source, log, part AS "partition", min(pos) AS first_offset, max(pos) AS last_offset, count(*) AS messages,
       max(pos) - min(pos) + 1 - count(*) AS missing, min(pos + 1) FILTER (WHERE following > pos + 1) AS first_missing,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered
FROM g GROUP BY source, log, part
"""
