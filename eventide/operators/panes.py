"""Panes opened by a processing-time delay trigger, rebuilt from a stored log.

Trigger rule: a pane opens at the arrival time ``t0`` of the first row not yet
in a pane and fires at ``t0 + delay``; it holds the rows arriving in
``[t0, t0 + delay)``, and a row arriving exactly at the fire time opens the
next pane.  Pane starts therefore form a chain ``s' = first arrival >= s + delay``
per key (a key may be a member, a window, or nothing for a global window).

The chain is sequential by nature and, for dense arrivals, chains from nearby
starting points never merge, so it cannot be summarised per chunk.  It is
computed exactly and in parallel by pointer doubling:

1. rows collapse to distinct arrival ticks per key (partial aggregates);
2. ``next(t) = first tick >= t + delay`` for every tick, by a bucketed forward
   as-of lookup (hot keys are split by time);
3. ``next^(2^i)`` is built by ``log2(panes)`` self-joins, each written to the
   shared checkpoint folder so lineage stays short and lost executors only
   redo one round;
4. the chain from each key's first tick is expanded with the same jump tables
   (``S <- S + jump_i(S)``), touching only pane starts and written once;
5. every tick joins the at most two starts whose delay slot it shares and keeps
   the one with ``start <= t < start + delay``.

All joins are on (key, tick) or (key, slot), so no task ever holds a whole key.
"""

from __future__ import annotations

import math
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.asof import asof_forward
from eventide.session import materialize


def _window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def _scan_bucket(delay_us: int) -> int:
    return max(1_000_000, min(delay_us, 60_000_000))


def pane_starts(ticks: DataFrame, keys: Sequence[str], delay_us: int) -> DataFrame:
    """Pane start ticks per key.  ``ticks`` holds ``keys`` and a distinct LONG ``_t``."""
    keys = list(keys)
    ticks = ticks.select(*keys, "_t")
    queries = ticks.withColumn("_y", F.col("_t") + F.lit(delay_us))
    targets = ticks.withColumnRenamed("_t", "_u")
    nxt = asof_forward(queries, targets, keys, "_y", "_u", ["_u"], _scan_bucket(delay_us), out="_m")
    jump = materialize(nxt.select(*keys, "_t", F.col("_m._u").alias("_j")), "pane-jumps")

    # A chain has at most one start per delay slot and per tick.
    spans = ticks.groupBy(*keys).agg(
        F.least(F.floor((F.max("_t") - F.min("_t")) / F.lit(delay_us)) + 1, F.count(F.lit(1))).alias("_p")
    )
    bound = spans.agg(F.max("_p")).first()[0] or 1
    rounds = max(1, math.ceil(math.log2(bound + 1)))

    starts = ticks.groupBy(*keys).agg(F.min("_t").alias("_t"))
    for i in range(rounds):
        # S <- S + jump_i(S), written with a single reference to S so the plan
        # grows by one join per round instead of doubling.
        hop = F.filter(F.array(F.col("_t"), F.col("_j")), lambda x: x.isNotNull())
        starts = starts.join(jump, on=[*keys, "_t"], how="left").select(*keys, F.explode(hop).alias("_t"))
        if i + 1 < rounds:
            other = jump.select(
                *[F.col(k).alias(f"_o_{k}") for k in keys],
                F.col("_t").alias("_ot"),
                F.col("_j").alias("_oj"),
            )
            cond = [F.col(k) == F.col(f"_o_{k}") for k in keys] + [F.col("_j") == F.col("_ot")]
            jump = jump.join(other, on=cond, how="left").select(*keys, "_t", F.col("_oj").alias("_j"))
            if i % 2 == 1:
                # Every second level is written out; in between, the plan holds
                # one join whose shuffle Spark reuses for both references.
                jump = materialize(jump, "pane-jumps")
    return materialize(starts, "pane-starts").withColumnRenamed("_t", "_start")


def assign_panes(ticks: DataFrame, starts: DataFrame, keys: Sequence[str], delay_us: int) -> DataFrame:
    """Add ``_start`` (the pane holding each tick) to ``ticks``."""
    keys = list(keys)
    slot = F.floor(F.col("_start") / F.lit(delay_us))
    st = starts.select(*keys, "_start", F.explode(F.array(slot, slot + 1)).alias("_slot"))
    tk = ticks.withColumn("_slot", F.floor(F.col("_t") / F.lit(delay_us)))
    return (
        tk.join(st, on=[*keys, "_slot"])
        .where((F.col("_start") <= F.col("_t")) & (F.col("_t") < F.col("_start") + F.lit(delay_us)))
        .drop("_slot")
    )


def first_arrival_panes(
    df: DataFrame,
    keys: Sequence[str],
    arrival_ts: str,
    delay_us: int,
    measures: Mapping[str, Column],
    accumulate: bool,
) -> DataFrame:
    """Panes per key under the first-arrival-plus-delay trigger.

    ``measures`` maps output names to per-row columns that are summed.  Returns
    ``keys``, ``pane_index`` (0, 1, ... in firing order per key), ``pane_start``,
    ``fired_at`` and the measures: over the pane's own rows when discarding, over
    all rows arrived before ``fired_at`` when ``accumulate`` is true.
    """
    keys = list(keys)
    ticks = df.groupBy(*keys, F.unix_micros(F.col(arrival_ts)).alias("_t")).agg(
        *[F.sum(c).alias(n) for n, c in measures.items()]
    )
    return panes_from_ticks(ticks, keys, delay_us, list(measures), accumulate)


def panes_from_ticks(
    ticks: DataFrame, keys: Sequence[str], delay_us: int, measures: Sequence[str], accumulate: bool
) -> DataFrame:
    """``first_arrival_panes`` over rows already summed per key and arrival instant
    (``_t``, micros); ``measures`` name the summed columns."""
    keys = list(keys)
    # A null key is a group of its own, but equi-joins never match nulls: run the
    # chain on non-null stand-ins (value or default, plus a null flag).
    flags = {k: f"_null_{k}" for k in keys}
    for k in keys:
        dtype = ticks.schema[k].dataType.simpleString()
        default = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
        ticks = ticks.withColumn(flags[k], F.col(k).isNull()).withColumn(k, F.coalesce(F.col(k), default))
    outer_keys = keys
    keys = keys + list(flags.values())
    ticks = materialize(ticks, "pane-ticks")
    starts = pane_starts(ticks, keys, delay_us)
    panes = assign_panes(ticks, starts, keys, delay_us).groupBy(*keys, "_start").agg(
        *[F.sum(n).alias(n) for n in measures]
    )
    w = _window(keys).orderBy("_start")
    panes = panes.withColumn("pane_index", (F.row_number().over(w) - 1).cast("long"))
    if accumulate:
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for n in measures:
            panes = panes.withColumn(n, F.sum(n).over(running))
    return panes.select(
        *[F.when(~F.col(flags[k]), F.col(k)).alias(k) for k in outer_keys],
        "pane_index",
        F.timestamp_micros("_start").alias("pane_start"),
        F.timestamp_micros(F.col("_start") + F.lit(delay_us)).alias("fired_at"),
        *measures,
    )
