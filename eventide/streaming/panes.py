"""Delay-trigger panes on a live stream, kept in keyed state.

Per key, the state holds the open pane (its first arrival ``t0``), the index of
the next pane and the running totals.  Rows of a micro-batch are taken in
arrival order: a row arriving at or after ``t0 + delay`` fires the open pane
(its rows are exactly those that arrived in ``[t0, t0 + delay)``) and opens the
next one.  When no row arrives, a processing-time timeout of ``delay`` fires the
open pane, as the timer would.  The emitted panes therefore match
``eventide.operators.panes.first_arrival_panes`` on the same log, except that a
key's last pane is emitted by its timer rather than by data.
"""

from __future__ import annotations

from typing import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from eventide.functions.time import duration_us

#: Windows that share a state entry, and how often idle ones are looked at.
WINDOWS_TOGETHER = 60
CLEAN_MS = 60_000


def delay_trigger_panes_stream(
    df: DataFrame,
    keys: Sequence[str],
    arrival_ts: str,
    delay: str,
    measures: Mapping[str, Column],
    accumulate: bool,
    timers: bool = True,
) -> DataFrame:
    """Panes per key fired ``delay`` after each pane's first arrival (append mode).

    With ``timers=False`` panes fire only when a later row of the key arrives;
    use it to replay a bounded log with ``availableNow`` (a query with pending
    processing-time timers keeps scheduling batches and never stops by itself).
    """
    keys = list(keys)
    d_us = duration_us(delay)
    names = list(measures)
    rows = df.select(
        *keys, F.unix_micros(arrival_ts).alias("arrival_us"), *[c.cast("long").alias(n) for n, c in measures.items()]
    )
    key_fields = [rows.schema[k] for k in keys]
    out_schema = StructType(
        key_fields
        + [StructField("pane_index", LongType()), StructField("pane_start", TimestampType()),
           StructField("fired_at", TimestampType())]
        + [StructField(n, LongType()) for n in names]
    )
    state_schema = StructType(
        [StructField("t0", LongType()), StructField("next_index", LongType())]
        + [StructField(f"open_{n}", LongType()) for n in names]
        + [StructField(f"total_{n}", LongType()) for n in names]
    )

    def emit(key, t0, index, open_vals, totals) -> dict:
        rec = {k: v for k, v in zip(keys, key)}
        rec.update(pane_index=index, pane_start=pd.Timestamp(t0, unit="us"), fired_at=pd.Timestamp(t0 + d_us, unit="us"))
        for i, n in enumerate(names):
            rec[n] = totals[i] + open_vals[i] if accumulate else open_vals[i]
        return rec

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterable[pd.DataFrame]:
        if state.exists:
            t0, index, *rest = state.get
            open_vals, totals = list(rest[: len(names)]), list(rest[len(names):])
        else:
            t0, index, open_vals, totals = None, 0, [0] * len(names), [0] * len(names)
        fired = []
        if state.hasTimedOut:
            if t0 is not None:
                fired.append(emit(key, t0, index, open_vals, totals))
                totals = [a + b for a, b in zip(totals, open_vals)]
                t0, index, open_vals = None, index + 1, [0] * len(names)
        else:
            frames = [b for b in batches if len(b)]
            if not frames:
                return
            pdf = pd.concat(frames, ignore_index=True).sort_values("arrival_us", kind="stable")
            a = pdf["arrival_us"].to_numpy(dtype=np.int64)
            sums = [np.concatenate([[0], np.cumsum(pdf[n].fillna(0).to_numpy(dtype=np.int64))]) for n in names]
            i = 0
            while i < len(a):
                if t0 is None:
                    t0 = int(a[i])
                j = int(np.searchsorted(a, t0 + d_us, side="left"))
                open_vals = [ov + int(s[j] - s[i]) for ov, s in zip(open_vals, sums)]
                if j < len(a):
                    fired.append(emit(key, t0, index, open_vals, totals))
                    totals = [x + y for x, y in zip(totals, open_vals)]
                    t0, index, open_vals = None, index + 1, [0] * len(names)
                i = j
        if t0 is None and not fired and not state.exists:
            return
        state.update((t0, index, *open_vals, *totals))
        if t0 is not None and timers:
            state.setTimeoutDuration(d_us // 1000)
        if fired:
            yield pd.DataFrame(fired, columns=[f.name for f in out_schema.fields])

    return rows.groupBy(*keys).applyInPandasWithState(
        step, out_schema, state_schema, "append",
        GroupStateTimeout.ProcessingTimeTimeout if timers else GroupStateTimeout.NoTimeout,
    )


class _WindowPanes(StatefulProcessor):
    """Discarding panes of the windows in one stretch of time.

    For each window the state holds the next pane's index, the open pane's rows and when its first
    row was processed (0: no pane is open).
    """

    SCHEMA = "window long, pane_index int, n long, since long"

    def __init__(self, size_us: int, delay_ms: int, lateness_ms: int) -> None:
        self.size_us, self.delay_ms, self.lateness_ms = size_us, delay_ms, lateness_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getListState("windows", self.SCHEMA)

    def _load(self) -> dict[int, list[int]]:
        return {r[0]: list(r[1:]) for r in self.windows.get()} if self.windows.exists() else {}

    def _accepts(self, window: int, timerValues) -> bool:
        return timerValues.getCurrentWatermarkInMs() < (window + self.size_us) // 1000 + self.lateness_ms

    def _store(self, windows: dict[int, list[int]], timerValues) -> None:
        """Keep windows that have an open pane or may still get rows."""
        kept = [(w, *v) for w, v in windows.items() if v[1] or self._accepts(w, timerValues)]
        if kept:
            self.windows.put(kept)
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + (self.delay_ms if any(k[2] for k in kept) else CLEAN_MS))
        else:
            self.windows.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        windows, now = self._load(), timerValues.getCurrentProcessingTimeInMs()
        for frame in rows:
            for window, n in frame["window"].value_counts().items():
                if self._accepts(int(window), timerValues):
                    pane = windows.setdefault(int(window), [0, 0, 0])
                    pane[1:] = pane[1] + int(n), pane[2] or now
        self._store(windows, timerValues)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        windows, now = self._load(), timerValues.getCurrentProcessingTimeInMs()
        fired = []
        for window, pane in windows.items():
            if pane[1] and now >= pane[2] + self.delay_ms:
                fired.append((window, pane[0], pane[1]))
                pane[:] = pane[0] + 1, 0, 0
        self._store(windows, timerValues)
        if fired:
            yield pd.DataFrame(fired, columns=["window", "pane_index", "n"]).astype({"pane_index": "int32"})

    def close(self) -> None:
        pass


def live_window_panes(df: DataFrame, event_ts: str, size: str, delay: str, lateness: str) -> DataFrame:
    """``window_start, window_end, pane_index, n``: row counts of event-time windows in panes that fire
    ``delay`` by the clock after their first row was processed.

    Each pane counts the rows since the window's last one.  Rows are dropped once the watermark, the
    greatest event time of earlier batches, is ``lateness`` past their window's end; the window's
    state goes then too.  Run it with ``run_until_idle``, or let it run on.
    """
    size_us = duration_us(size)
    micros = F.unix_micros(event_ts)
    rows = df.withWatermark(event_ts, "0 seconds").select(event_ts, (micros - F.pmod(micros, F.lit(size_us))).alias("window"))
    rows = rows.withColumn("stretch", F.floor(F.col("window") / (size_us * WINDOWS_TOGETHER)))
    processor = _WindowPanes(size_us, duration_us(delay) // 1000, duration_us(lateness) // 1000)
    panes = rows.groupBy("stretch").transformWithStateInPandas(processor, "window long, pane_index int, n long", "append", "ProcessingTime")
    return panes.select(
        F.timestamp_micros("window").alias("window_start"), F.timestamp_micros(F.col("window") + F.lit(size_us)).alias("window_end"), "pane_index", "n")
