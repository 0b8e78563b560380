"""Keyed tables built from change streams, and enrichment from tables.

* ``latest_value_table``: the winning change per key, deletes applied after
  the winner is picked (an older upsert cannot revive a deleted key).
* ``lookup``: left join against a keyed table.  No broadcast hint is given:
  Catalyst broadcasts the table only when its measured size is under
  ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks at runtime);
  beyond that a shuffle join is used, with AQE splitting skewed partitions
  of the event side.
* ``value_as_of``: each event gets the table row current at its own time.
* ``history_intervals`` / ``snapshots_at``: validity intervals of each change
  and point-in-time snapshots derived from them.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.process import map_frames
from eventide.operators.asof import DEFAULT_BUCKET_US, asof_backward, next_in_order
from eventide.operators.ordering import last_by


def latest_value_table(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    deleted: Column | None = None,
) -> DataFrame:
    """Per key, the change with the greatest ``order``; keys whose winner matches
    ``deleted`` are removed.  Null keys are ignored; repeated changes are harmless."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    winners = last_by(changes.where(cond), keys, order)
    return winners.where(~deleted) if deleted is not None else winners


def lookup(
    events: DataFrame,
    table: DataFrame,
    left_key: str,
    right_key: str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add ``columns`` of the ``table`` row whose ``right_key`` equals ``left_key``.

    ``table`` must hold one row per key, so each event yields exactly one row
    (``how="left"``) or at most one (``how="inner"``).  A null key never matches.
    """
    t = table.select(F.col(right_key).alias("_lookup_key"), *[F.col(c) for c in columns])
    return events.join(t, F.col(left_key) == F.col("_lookup_key"), how).drop("_lookup_key")


def value_as_of(
    events: DataFrame,
    changes: DataFrame,
    event_key: Column,
    event_time_us: Column,
    change_key: Column,
    change_time_us: Column,
    order: Sequence[str],
    columns: Sequence[str],
    out: str = "as_of",
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Attach to each event the change with the greatest ``(time, *order)`` among
    changes of its key made at or before the event's time (same instant visible).

    ``out`` is a struct of ``columns`` from that change, null when none exists or
    the event's key or time is null.  Times are microseconds.
    """
    ev = events.withColumn("_ek", event_key).withColumn("_et", event_time_us)
    ch = changes.select(
        change_key.alias("_ek"), change_time_us.alias("_ct"), *[F.col(c) for c in {*order, *columns}]
    )
    res = asof_backward(ev, ch, ["_ek"], "_et", "_ct", list(columns), list(order), bucket_us, out)
    return res.drop("_ek", "_et")


def history_intervals(
    changes: DataFrame,
    keys: Sequence[str],
    time_us: str,
    order: Sequence[str],
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Add ``valid_to_us``: the time of the key's next change in ``(time, *order)``
    order, null for the last change.  A change sharing its time with the next one
    gets an empty interval."""
    res = next_in_order(changes, keys, time_us, order, [time_us], bucket_us, out="_next")
    return res.withColumn("valid_to_us", F.col("_next")[time_us]).drop("_next")


def snapshots_at(
    intervals: DataFrame,
    time_us: str,
    cutoffs_us: Sequence[int],
    name: str = "cutoff_us",
) -> DataFrame:
    """Rows of ``intervals`` (with ``valid_to_us``) that are the latest change strictly
    before each cut-off, one output row per (change, cut-off it wins)."""
    cuts = F.array(*[F.lit(int(c)) for c in sorted(cutoffs_us)])
    t, nxt = F.col(time_us), F.col("valid_to_us")
    won = F.filter(cuts, lambda c: (c > t) & (nxt.isNull() | (c <= nxt)))
    return intervals.withColumn(name, F.explode(won))


class StoreClient:
    """A keyed store that can only be read by key (a remote database or service).

    Subclasses implement ``get_many``; ``open``/``close`` bracket a task's use of
    the client.  The client is made once per task, never shipped from the driver.
    """

    def open(self) -> None:  # pragma: no cover - default no-op
        pass

    def get_many(self, keys: list) -> dict:
        raise NotImplementedError

    def close(self) -> None:  # pragma: no cover - default no-op
        pass


def remote_lookup(
    events: DataFrame,
    key: str,
    make_client: Callable[[], StoreClient],
    value_schema: StructType,
) -> DataFrame:
    """Point-read enrichment: each Arrow batch asks the store once for its distinct keys.

    The output holds every input column plus the fields of ``value_schema``
    (nulls when the store has no value).  Each input row gives exactly one row.
    """
    out_schema = StructType(list(events.schema.fields) + list(value_schema.fields))
    value_names = [f.name for f in value_schema.fields]

    def enrich(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        client = make_client()
        client.open()
        try:
            for pdf in batches:
                keys = pdf[key]
                wanted = keys.dropna().unique().tolist()
                found = client.get_many(wanted) if wanted else {}
                for n in value_names:
                    values = {k: v.get(n) for k, v in found.items() if v is not None}
                    pdf[n] = pd.Series([None if k is pd.NA else values.get(k) for k in keys.tolist()], index=pdf.index, dtype=object)
                yield pdf
        finally:
            client.close()

    return map_frames(events, enrich, out_schema)
