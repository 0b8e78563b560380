"""The event-time watermark each row meets, computed from a stored log.

A streaming engine's watermark at the moment a row arrives is the greatest
event time among rows that arrived strictly before it (optionally minus a
delay).  Replaying a log in arrival order gives the same values as a running
maximum, which would be one sequential scan over the whole table.  Here it is
computed in two levels:

* rows collapse to distinct arrival instants ("ticks") with a partial
  aggregate, so the scan never sees raw rows;
* ticks are grouped into arrival chunks; a running maximum runs inside each
  chunk in parallel, and a small scan over one summary row per chunk carries
  the maximum of all earlier chunks in.

The per-chunk window is bounded by the chunk width times the clock
resolution; the carry scan by the number of non-empty chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_US = 60_000_000


def arrival_ticks(df: DataFrame, event_ts: str, arrival_ts: str, chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """One row per distinct arrival instant: ``_a`` (arrival, micros) and ``_wm``,
    the greatest event time (micros) among rows with strictly earlier arrival,
    null when there is none.  Rows with a null event time do not advance it.
    """
    ticks = (
        df.where(F.col(event_ts).isNotNull())
        .groupBy(F.unix_micros(F.col(arrival_ts)).alias("_a"))
        .agg(F.max(F.unix_micros(F.col(event_ts))).alias("_m"))
        .withColumn("_c", F.floor(F.col("_a") / chunk_us))
    )
    chunk_max = ticks.groupBy("_c").agg(F.max("_m").alias("_cm"))
    # Global order over chunk summaries only: one row per non-empty arrival chunk.
    w_chunks = Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select("_c", F.max("_cm").over(w_chunks).alias("_carry"))
    w_in = Window.partitionBy("_c").orderBy("_a").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ticks.withColumn("_in", F.max("_m").over(w_in))
        .join(carry, "_c")
        .select("_a", F.greatest("_in", "_carry").alias("_wm"))
    )


def with_watermark_met(
    df: DataFrame,
    event_ts: str,
    arrival_ts: str,
    delay_us: int = 0,
    out: str = "watermark_us",
    chunk_us: int = DEFAULT_CHUNK_US,
) -> DataFrame:
    """Add ``out``: the watermark (micros, minus ``delay_us``) each row meets on arrival.

    Null means minus infinity (nothing arrived before).  Every input row is kept.
    """
    ticks = arrival_ticks(df, event_ts, arrival_ts, chunk_us)
    ticks = ticks.withColumnRenamed("_wm", "_tick_wm")
    return (
        df.withColumn("_a", F.unix_micros(F.col(arrival_ts)))
        .join(ticks, "_a", "left")
        .withColumn(out, F.col("_tick_wm") - F.lit(delay_us))
        .drop("_a", "_tick_wm")
    )
