"""Keyed state over streams: a per-key table fed by changes and read by events.

``table_state_lookup`` unions a change stream and an event stream keyed the
same way.  Per key, the state holds the winning change so far (greatest
``(time, order)``); events read it.  Within a micro-batch rows are handled in
time order with changes before events at equal times, so when batches arrive
in time order the result equals the as-of lookup of each event; a change that
arrives in a later batch than an event it precedes is not seen by that event.
State lives in the streaming state store and is restored from the checkpoint.

Events with a null key never reach the keyed operator (they would all share one
group); they pass through with null values.
"""

from __future__ import annotations

from typing import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StructField, StructType


def table_state_lookup(
    events: DataFrame,
    changes: DataFrame,
    event_key: Column,
    event_time_us: Column,
    change_key: Column,
    change_time_us: Column,
    change_order: Column,
    values: Sequence[tuple[str, Column]],
    deleted: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Each event (columns ``keep``) with the ``values`` of its key's table row as of
    its time, null when the row is deleted or absent."""
    value_names = [n for n, _ in values]
    ev_fields = [events.schema[c] for c in keep]
    ch = changes.select(
        change_key.alias("k_"), change_time_us.cast("long").alias("t_"), F.lit(0).alias("kind_"),
        change_order.cast("long").alias("o_"), deleted.alias("del_"),
        *[c.alias(n) for n, c in values],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ev_fields],
    )
    value_types = {n: ch.schema[n].dataType for n in value_names}
    ev = events.select(
        event_key.alias("k_"), event_time_us.cast("long").alias("t_"), F.lit(1).alias("kind_"),
        F.lit(None).cast("long").alias("o_"), F.lit(None).cast("boolean").alias("del_"),
        *[F.lit(None).cast(value_types[n]).alias(n) for n in value_names],
        *[F.col(c) for c in keep],
    )
    both = ch.unionByName(ev)
    out_schema = StructType(ev_fields + [StructField(n, value_types[n]) for n in value_names])
    state_schema = StructType(
        [StructField("t", LongType()), StructField("o", LongType()), StructField("deleted", BooleanType())]
        + [StructField(n, value_types[n]) for n in value_names]
    )

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterable[pd.DataFrame]:
        rows = pd.concat([b for b in batches if len(b)], ignore_index=True)
        rows = rows.sort_values(["t_", "kind_", "o_"], kind="stable", na_position="first").reset_index(drop=True)
        cur = tuple(state.get) if state.exists else None
        is_change = (rows["kind_"] == 0).to_numpy()
        pos = np.arange(len(rows))
        # Sorted by (time, kind, order), the latest change so far is the greatest
        # change of this batch so far; the carried state wins if it is greater.
        last = np.maximum.accumulate(np.where(is_change, pos, -1))
        events = np.nonzero(~is_change)[0]
        lc = last[events]
        t_vals = rows["t_"].to_numpy()
        o_vals = rows["o_"].to_numpy()
        from_batch = lc >= 0
        at = np.where(from_batch, lc, 0)
        if cur is not None:
            t_at = t_vals[at].astype(np.int64)
            o_at = o_vals[at].astype(np.int64)
            from_batch = from_batch & ((t_at > cur[0]) | ((t_at == cur[0]) & (o_at > cur[1])))
        out = rows.loc[events, list(keep)].reset_index(drop=True)
        del_all = rows["del_"].to_numpy(dtype=object)
        deleted = np.array([bool(x) for x in del_all[at]], dtype=bool)
        for i, n in enumerate(value_names):
            picked = rows[n].to_numpy(dtype=object)[at]
            carried = None if cur is None or cur[2] else cur[3 + i]
            out[n] = np.where(from_batch, np.where(deleted, None, picked), carried)
        if is_change.any():
            j = int(np.nonzero(is_change)[0][-1])
            cand = (int(t_vals[j]), int(o_vals[j]), bool(del_all[j]), *[rows[n].iloc[j] for n in value_names])
            if cur is None or (cand[0], cand[1]) > (cur[0], cur[1]):
                cur = cand
        if cur is not None:
            state.update(cur)
        if len(out):
            yield out

    keyed = both.where(F.col("k_").isNotNull()).groupBy("k_").applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
    keyless = events.where(event_key.isNull()).select(
        *[F.col(c) for c in keep], *[F.lit(None).cast(value_types[n]).alias(n) for n in value_names]
    )
    return keyed.unionByName(keyless)
