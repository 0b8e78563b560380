"""Event-time range joins between two keyed streams.

``|l.ts - r.ts| <= within`` is turned into equality on (key, time bucket): with
buckets as wide as ``within`` a matching right row lies in the left row's bucket
or a neighbour, so each left row is replicated to three buckets and joined on
(key, bucket).  A hot key is thereby split by time instead of landing in one
task, and each matching pair is produced exactly once (the right row has one
bucket).  The same plan runs on streams with watermarks on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import duration_us


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    within: str | int,
) -> DataFrame:
    """All pairs with equal non-null ``key`` and ``|left_ts - right_ts| <= within`` (inclusive).

    Columns of ``right`` must not clash with ``left``'s except ``key``.
    """
    w = duration_us(within)
    lb = F.floor(F.unix_micros(F.col(left_ts)) / F.lit(w))
    rb = F.floor(F.unix_micros(F.col(right_ts)) / F.lit(w))
    l2 = left.where(F.col(key).isNotNull()).withColumn(
        "_lb", F.explode(F.array(lb - 1, lb, lb + 1))
    )
    r2 = right.where(F.col(key).isNotNull()).withColumnRenamed(key, "_rk").withColumn("_rb", rb)
    diff = F.unix_micros(F.col(left_ts)) - F.unix_micros(F.col(right_ts))
    cond = (F.col(key) == F.col("_rk")) & (F.col("_lb") == F.col("_rb")) & (F.abs(diff) <= F.lit(w))
    if left.isStreaming and right.isStreaming:
        # Spark derives state retention from the time-range condition.
        cond = cond & (F.col(left_ts) >= F.col(right_ts) - F.expr(f"INTERVAL {w} MICROSECONDS")) & (
            F.col(left_ts) <= F.col(right_ts) + F.expr(f"INTERVAL {w} MICROSECONDS")
        )
    return l2.join(r2, cond, "inner").drop("_lb", "_rb", "_rk")
