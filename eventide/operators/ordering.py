"""Pick one row per key by an ordering, with map-side partial aggregation.

``min_by``/``max_by`` over a struct are algebraic: each map task keeps one
candidate per key before the shuffle, so a key holding a third of the rows
still shuffles one row per task.  No window or sort over a whole key is needed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[Column | str]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Per ``keys``, the whole row with the smallest ``order`` tuple (ties: any of them)."""
    cols = df.columns
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Per ``keys``, the whole row with the greatest ``order`` tuple (ties: any of them)."""
    cols = df.columns
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def drop_redeliveries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys`` where rows sharing the keys are identical copies."""
    return df.dropDuplicates(list(keys))
