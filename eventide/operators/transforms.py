"""Record-level transforms: map, flat-map, filter, re-key and repartition.

All of them are plain projections or filters, so Catalyst fuses them into one
whole-stage-codegen span and pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """One output row per input row, replacing the columns with ``columns``."""
    return df.select(*[c.alias(name) for name, c in columns.items()])


def flat_map(df: DataFrame, array: Column, name: str, keep: Iterable[str] = ()) -> DataFrame:
    """Zero or more rows per input: one per element of ``array`` (null or empty gives none)."""
    return df.select(*keep, F.explode(array).alias(name))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def drop_keys(df: DataFrame, *keys: str) -> DataFrame:
    """The values of keyed rows, duplicates kept."""
    return df.drop(*keys)


def with_keys(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Derive a key column from each row's value."""
    return df.withColumn(name, key)


def partition_by(df: DataFrame, key: Column | str, partitions: int | None = None) -> DataFrame:
    """Move rows so equal keys share a partition; the rows themselves are unchanged."""
    k = F.col(key) if isinstance(key, str) else key
    return df.repartition(partitions, k) if partitions else df.repartition(k)
