"""Global and keyed aggregates.

Every aggregate here is algebraic (partial results merge), so Spark runs a
map-side partial aggregation before the shuffle: a hot key costs one partial
row per map task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import word_count


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def max_global(df: DataFrame, value: str, name: str | None = None) -> DataFrame:
    """One row: the greatest non-null ``value`` (null if there is none)."""
    return df.agg(F.max(value).alias(name or f"max_{value}"))


def mean_per_key(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Mean of non-null ``value`` per non-null ``key``, as a double."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(F.col(value).cast("double")).alias(name or f"mean_{value}"))
    )


def count_global(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_global(df: DataFrame, value: str, name: str | None = None, default=None) -> DataFrame:
    """One row: the sum of ``value`` as BIGINT; ``default`` replaces the null of empty input."""
    total = F.sum(F.col(value).cast("long"))
    if default is not None:
        total = F.coalesce(total, F.lit(default).cast("long"))
    return df.agg(total.alias(name or f"sum_{value}"))


def count_per_window(df: DataFrame, start: Column, end: Column, *keys: str, name: str = "n") -> DataFrame:
    """Rows per window (and keys); empty windows give no row."""
    return (
        df.groupBy(*keys, start.alias("window_start"), end.alias("window_end"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def word_total(lines: DataFrame, line: str = "line", name: str = "words") -> DataFrame:
    """Total number of words over all lines: one number, not a count per word.

    Tokens are counted per line with an array expression and summed, so no row
    is ever exploded per word.
    """
    return lines.agg(F.coalesce(F.sum(word_count(line)), F.lit(0)).cast("long").alias(name))
