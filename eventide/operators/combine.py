"""Aggregates with a combine function of the user's own.

A combine function keeps an accumulator: it creates one, adds values, merges two, and extracts
the answer.  Every task first combines its own rows per key, so a hot key sends one small summary
per task instead of its rows.  Those summaries are merged in two levels, the first spread over
several tasks per key.  Summaries are stored as bytes: they can be written to a table and merged
further later, such as hours into days.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from eventide.operators.process import map_frames

#: A task holds the accumulators of at most this many keys, then passes them on and starts anew.
KEYS_HELD = 20_000
#: Tasks that share the first merge of one key's summaries.
MERGE_TASKS = 32


class Combine(Protocol):
    """User code.  The order in which values are added and accumulators merged must not matter."""

    def create(self) -> Any: ...

    def add(self, accumulator: Any, values: np.ndarray) -> Any: ...

    def merge(self, left: Any, right: Any) -> Any: ...

    def extract(self, accumulator: Any) -> tuple: ...

    def dump(self, accumulator: Any) -> bytes: ...

    def load(self, data: bytes) -> Any: ...


def _key(values: Sequence) -> tuple:
    return tuple(None if pd.isna(v) else v for v in values)


def _frame(rows: list[tuple], schema: StructType) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=schema.names, dtype=object)


def summarize(df: DataFrame, keys: Sequence[str], value: str, combine: Combine) -> DataFrame:
    """One row per key with the ``summary`` of its non-null values; null is a key of its own."""
    rows = df.where(F.col(value).isNotNull()).select(*keys, value)
    schema = StructType([rows.schema[k] for k in keys] + [StructField("summary", BinaryType())])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, Any] = {}

        def flush() -> pd.DataFrame:
            out = _frame([(*k, combine.dump(a)) for k, a in held.items()], schema)
            held.clear()
            return out

        for batch in batches:
            for key, values in batch.groupby(list(keys), dropna=False, sort=False)[value]:
                key = _key(key)
                held[key] = combine.add(held[key] if key in held else combine.create(), values.to_numpy())
            if len(held) > KEYS_HELD:
                yield flush()
        yield flush()

    partials = map_frames(rows, partial, schema).withColumn("_part", F.spark_partition_id() % MERGE_TASKS)
    return merge_summaries(_merge(partials, [*keys, "_part"], combine), keys, combine)


def merge_summaries(summaries: DataFrame, keys: Sequence[str], combine: Combine) -> DataFrame:
    """Merge stored summaries into one per key."""
    return _merge(summaries.select(*keys, "summary"), keys, combine)


def _merge(summaries: DataFrame, keys: Sequence[str], combine: Combine) -> DataFrame:
    # Sorted rows keep a key's summaries together, so a task holds one accumulator at a time.
    schema = StructType([summaries.schema[k] for k in keys] + [StructField("summary", BinaryType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, None
        for batch in batches:
            done = []
            for *key, data in batch.itertuples(index=False, name=None):
                key, accumulator = _key(key), combine.load(data)
                if key == current:
                    held = combine.merge(held, accumulator)
                    continue
                if current is not None:
                    done.append((*current, combine.dump(held)))
                current, held = key, accumulator
            yield _frame(done, schema)
        if current is not None:
            yield _frame([(*current, combine.dump(held))], schema)

    return map_frames(summaries.select(*schema.names).repartition(*keys).sortWithinPartitions(*keys), run, schema)


def extract(summaries: DataFrame, combine: Combine, answer: str) -> DataFrame:
    """Replace each ``summary`` by its answer, whose columns ``answer`` declares."""
    kept = [f for f in summaries.schema.fields if f.name != "summary"]
    schema = StructType(kept + StructType.fromDDL(answer).fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _frame([(*_key(key), *combine.extract(combine.load(data)))
                          for *key, data in batch.itertuples(index=False, name=None)], schema)

    return map_frames(summaries.select(*[f.name for f in kept], "summary"), run, schema)


class Percentiles:
    """Number of values and their percentiles, each within ``error`` of the exact one's size.

    Values are counted in buckets whose bounds grow by a fixed factor, with one set for each sign and
    one bucket for 0.  Counts add up exactly, so merging in any order gives the same summary, and the
    bucket that holds a percentile's position is the one that holds the exact value.
    """

    def __init__(self, percents: Sequence[int], error: float = 0.01) -> None:
        self.percents = tuple(percents)
        self.growth = (1 + error) / (1 - error)
        # Buckets of values between 0 and 1 have negative numbers; the offset keeps signs apart.
        self.offset = 1 << 20

    def create(self) -> dict[int, int]:
        return {}

    def add(self, accumulator: dict[int, int], values: np.ndarray) -> dict[int, int]:
        v = values.astype(np.float64)
        size = np.ceil(np.log(np.where(v == 0, 1, np.abs(v))) / np.log(self.growth)).astype(np.int64)
        buckets, counts = np.unique(np.sign(v).astype(np.int64) * (size + self.offset), return_counts=True)
        return self.merge(accumulator, dict(zip(buckets.tolist(), counts.tolist())))

    def merge(self, left: dict[int, int], right: dict[int, int]) -> dict[int, int]:
        for bucket, count in right.items():
            left[bucket] = left.get(bucket, 0) + count
        return left

    def extract(self, accumulator: dict[int, int]) -> tuple:
        buckets = sorted(accumulator)
        reached = np.cumsum([accumulator[b] for b in buckets], dtype=np.int64)
        n = int(reached[-1])
        positions = [-(-p * n // 100) for p in self.percents]
        return (n, *(self._value(buckets[int(np.searchsorted(reached, max(at, 1)))]) for at in positions))

    def _value(self, bucket: int) -> float:
        if bucket == 0:
            return 0.0
        # This point lies equally far, in proportion, from both bounds of the bucket.
        size = 2 * self.growth ** (abs(bucket) - self.offset) / (self.growth + 1)
        return float(np.copysign(size, bucket))

    def dump(self, accumulator: dict[int, int]) -> bytes:
        return np.array(sorted(accumulator.items()), dtype="<i8").tobytes()

    def load(self, data: bytes) -> dict[int, int]:
        return dict(np.frombuffer(data, dtype="<i8").reshape(-1, 2).tolist())
