"""Skew-safe as-of lookups and ordered scans, split by key and time bucket.

A window over all rows of a key puts a hot key (say a crawler with a third of
the traffic) in one task.  These operators split every key's timeline into
buckets of ``bucket_us`` microseconds:

1. per (key, bucket), the last right-side row is found with a partial
   aggregate;
2. a small window over those per-bucket summaries carries the last row of
   earlier buckets forward (one row per non-empty bucket of a key, so it is
   bounded by the time span, not by the data volume);
3. rows of each (key, bucket) are scanned with that carried row in front.

Only step 3 touches raw rows, and its partitions are one bucket of one key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
DEFAULT_BUCKET_US = 60_000_000  # one minute of event time per scan partition
DEFAULT_ROWS_PER_SCAN = 2_000_000  # left rows per scan partition before a bucket is split


def _keys_ok(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    order: Sequence[str] = (),
    bucket_us: int = DEFAULT_BUCKET_US,
    out: str = "match",
    collapse_copies: bool = True,
    rows_per_scan: int = DEFAULT_ROWS_PER_SCAN,
) -> DataFrame:
    """Attach to each left row the right row with the greatest ``(right_time, *order)``
    among rows with equal ``keys`` and ``right_time <= left_time``.

    Times are LONG numbers in one unit.  Left rows are all kept; a null key, a
    null time or no earlier right row gives a null ``out`` struct holding
    ``right_cols``.  Equal times count as visible (inclusive bound).

    With ``collapse_copies`` identical left rows are first reduced to one row and
    a count (map-side partial aggregation), so a message delivered many times
    cannot pile into one scan partition; the copies are restored at the end.

    A (key, bucket) holding more than ``rows_per_scan`` left rows is scanned in
    several partitions: its left rows are spread by a hash, and its (few) right
    rows and carried row are copied to each of them.  Such buckets number at most
    (left rows / ``rows_per_scan``), which bounds the broadcast list of them.
    """
    if collapse_copies:
        counted = left.groupBy(*left.columns).agg(F.count(F.lit(1)).alias("_copies"))
        res = asof_backward(counted, right, keys, left_time, right_time, right_cols, order, bucket_us, out, False,
                            rows_per_scan)
        return res.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop(
            "_copy", "_copies"
        )
    keys = list(keys)
    lcols = left.columns
    ok = _keys_ok(keys) & F.col(left_time).isNotNull()
    # Rows that cannot match are spread over 1024 scan partitions instead of
    # piling into the partition of the null key.
    spread = F.when(ok, F.lit(0)).otherwise(1 + F.pmod(F.xxhash64(*[F.col(c) for c in lcols]), F.lit(1024)))
    lb = F.when(ok, F.floor(F.col(left_time) / bucket_us))

    lrows = left.select(
        *[F.col(k) for k in keys],
        lb.alias("_b"),
        spread.cast("int").alias("_p"),
        F.col(left_time).cast("long").alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"),
    )
    r = right.where(_keys_ok(keys) & F.col(right_time).isNotNull()).select(
        *[F.col(k) for k in keys],
        F.floor(F.col(right_time) / bucket_us).alias("_b"),
        F.col(right_time).cast("long").alias("_t"),
        F.struct(*[F.col(c) for c in order]).alias("_o"),
        F.struct(*[F.col(c) for c in right_cols]).alias("_r"),
    )
    # 1. last right row per (key, bucket)
    r_last = r.groupBy(*keys, "_b").agg(
        F.max_by(F.struct("_t", "_o", "_r"), F.struct("_t", "_o")).alias("_x")
    )
    # 2. carry the last row of earlier buckets to each bucket that has left rows;
    #    buckets with too many left rows get several scan partitions ("salts").
    counts = lrows.where(F.col("_p") == 0).groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    markers = counts.select(*keys, "_b")
    hot = F.broadcast(
        counts.where(F.col("_n") > rows_per_scan).select(
            *keys, "_b", F.ceil(F.col("_n") / F.lit(rows_per_scan)).cast("int").alias("_salts")
        )
    )
    lrows = lrows.join(hot, [*keys, "_b"], "left").withColumn(
        "_p",
        F.when(
            F.col("_p") == 0, F.pmod(F.xxhash64("_l"), F.coalesce(F.col("_salts"), F.lit(1))).cast("int")
        ).otherwise(F.col("_p") + F.lit(1 << 20)),
    ).drop("_salts")
    summary = markers.select(*keys, "_b", F.lit(0).alias("_s"), F.lit(None).cast(r_last.schema["_x"].dataType).alias("_x")).unionByName(
        r_last.select(*keys, "_b", F.lit(1).alias("_s"), "_x")
    )
    w_carry = Window.partitionBy(*keys).orderBy("_b", "_s").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        summary.withColumn("_c", F.last("_x", ignorenulls=True).over(w_carry))
        .where((F.col("_s") == 0) & F.col("_c").isNotNull())
        .select(*keys, "_b", F.lit(0).alias("_p"), F.lit(LONG_MIN).alias("_t"), F.lit(0).alias("_side"),
                F.col("_c._o").alias("_o"), F.col("_c._r").alias("_r"))
    )
    def per_salt(df: DataFrame) -> DataFrame:
        salts = F.coalesce(F.col("_salts"), F.lit(1))
        return (
            df.drop("_p").join(hot, [*keys, "_b"], "left")
            .withColumn("_p", F.explode(F.sequence(F.lit(0), salts - 1)))
            .drop("_salts")
        )

    carry = per_salt(carry)
    # 3. scan each (key, bucket, salt): carried row, right rows, then left rows at equal times
    rr = per_salt(r.select(*keys, "_b", F.lit(0).alias("_p"), "_t", F.lit(0).alias("_side"), "_o", "_r"))
    null_l = F.lit(None).cast(lrows.schema["_l"].dataType)
    null_o = F.lit(None).cast(r.schema["_o"].dataType)
    null_r = F.lit(None).cast(r.schema["_r"].dataType)
    both = (
        lrows.select(*keys, "_b", "_p", "_t", "_side", null_o.alias("_o"), null_r.alias("_r"), "_l")
        .unionByName(rr.withColumn("_l", null_l))
        .unionByName(carry.withColumn("_l", null_l))
    )
    w_scan = (
        Window.partitionBy(*keys, "_b", "_p")
        .orderBy("_t", "_side", "_o")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        both.withColumn(out, F.last("_r", ignorenulls=True).over(w_scan))
        .where(F.col("_side") == 1)
        .select(*[F.col("_l")[c].alias(c) for c in lcols], out)
    )


def asof_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    bucket_us: int = DEFAULT_BUCKET_US,
    out: str = "match",
) -> DataFrame:
    """Attach to each left row the right row with the smallest ``right_time >= left_time``."""
    lt, rt = f"_neg_{left_time}", f"_neg_{right_time}"
    l2 = left.withColumn(lt, -F.col(left_time))
    r2 = right.withColumn(rt, -F.col(right_time))
    res = asof_backward(l2, r2, keys, lt, rt, right_cols, (), bucket_us, out, collapse_copies=False)
    return res.drop(lt)


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    next_cols: Sequence[str],
    bucket_us: int = DEFAULT_BUCKET_US,
    out: str = "next",
) -> DataFrame:
    """Attach to each row the following row of its key in ``(time, *order)`` order.

    Rows are scanned per (key, bucket); the row following a bucket's last row is
    the first row of the key's next non-empty bucket, found from per-bucket
    minima.  Rows with a null key or time get a null ``out``.
    """
    keys = list(keys)
    cols = df.columns
    ok = _keys_ok(keys) & F.col(time).isNotNull()
    good = df.where(ok).withColumn("_b", F.floor(F.col(time) / bucket_us))
    sort_key = F.struct(F.col(time).alias("_t"), *[F.col(c) for c in order])
    nxt = F.struct(*[F.col(c) for c in next_cols])
    firsts = good.groupBy(*keys, "_b").agg(F.min_by(nxt, sort_key).alias("_first"))
    w_b = Window.partitionBy(*keys).orderBy("_b")
    carried = firsts.withColumn("_carry", F.lead("_first").over(w_b)).select(*keys, "_b", "_carry")
    w_in = Window.partitionBy(*keys, "_b").orderBy(F.col(time), *[F.col(c) for c in order])
    within = good.withColumn("_n", F.lead(nxt).over(w_in))
    joined = within.join(carried, on=[*keys, "_b"], how="left")
    res = joined.select(*cols, F.coalesce("_n", "_carry").alias(out))
    bad = df.where(~ok).withColumn(out, F.lit(None).cast(res.schema[out].dataType))
    return res.unionByName(bad)
