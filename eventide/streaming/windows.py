"""Event time on streams: assigning it, closing windows by watermark, pane timing."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_event_time(df: DataFrame, time: Column, name: str = "event_time", max_delay: str | None = None) -> DataFrame:
    """Give each record an event time (a TIMESTAMP column); with ``max_delay`` the
    stream's watermark trails the greatest event time seen by that much."""
    out = df.withColumn(name, time.cast("timestamp"))
    return out.withWatermark(name, max_delay) if max_delay else out


def closed_window_counts_stream(
    df: DataFrame, event_time: str, size: str, delay: str | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Rows per tumbling window, emitted once in append mode when the watermark
    (greatest event time minus ``delay``) passes the window end; rows arriving
    for a window already closed are dropped by Spark.  Without ``delay``, ``df`` has a
    watermark already."""
    w = (df.withWatermark(event_time, delay) if delay else df).groupBy(F.window(event_time, size), *keys).agg(
        F.count(F.lit(1)).alias("n")
    )
    return w.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "n")


def panes_by_timing(panes: DataFrame, timing: str) -> DataFrame:
    """Panes of one timing: 'EARLY', 'ON_TIME' or 'LATE'."""
    return panes.where(F.col("timing") == timing)
