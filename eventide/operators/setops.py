"""Set operations over keyed collections: tagged union, co-group, reconciliation."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tagged_union(inputs: Sequence[tuple[str, DataFrame]], tag: str = "tag") -> DataFrame:
    """UNION ALL of differently shaped inputs.  Each row gets the index of its input
    as ``tag`` and its record in the struct column named for that input; the other
    inputs' struct columns are null."""
    structs = {name: F.struct(*[F.col(c) for c in df.columns]) for name, df in inputs}
    types = {name: df.select(structs[name].alias("s")).schema["s"].dataType for name, df in inputs}
    parts = []
    for i, (name, df) in enumerate(inputs):
        cols = [F.lit(i).cast("int").alias(tag)]
        for other, _ in inputs:
            cols.append(
                (structs[other] if other == name else F.lit(None).cast(types[other])).alias(other)
            )
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cogroup(
    inputs: Sequence[tuple[str, DataFrame, Column, Column]],
    key: str = "key",
) -> DataFrame:
    """One row per key found in any input, with a list per input of its values.

    ``inputs`` holds ``(list_name, df, key_column, value_column)``.  Null keys are
    left out; repeated rows repeat in the lists; an input with no rows for a key
    gives an empty list.  Lists are built with partial aggregation (one partial
    list per map task and key before the shuffle).
    """
    names = [n for n, *_ in inputs]
    types = [df.select(v.alias("v")).schema["v"].dataType for _, df, _, v in inputs]
    parts = []
    for i, (name, df, k, v) in enumerate(inputs):
        cols = [k.alias(key)] + [
            (v if j == i else F.lit(None).cast(types[j])).alias(n) for j, n in enumerate(names)
        ]
        parts.append(df.select(*cols).where(F.col(key).isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(key).agg(*[F.collect_list(n).alias(n) for n in names])


def multiset_diff(expected: DataFrame, actual: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose multiplicities differ: ``side`` 'missing' (more in ``expected``) or
    'unexpected' (more in ``actual``) and ``n``, the surplus.  Nulls compare equal.

    One shuffle with map-side partial counts; no row-by-row pairing.
    """
    cols = list(columns)
    both = expected.select(*cols, F.lit(1).alias("_w")).unionByName(
        actual.select(*cols, F.lit(-1).alias("_w"))
    )
    diff = both.groupBy(*cols).agg(F.sum("_w").alias("_d")).where(F.col("_d") != 0)
    return diff.select(
        F.when(F.col("_d") > 0, "missing").otherwise("unexpected").alias("side"),
        *cols,
        F.abs("_d").cast("long").alias("n"),
    )


def not_contained(records: DataFrame, container: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct records (over ``columns``) that no row of ``container`` equals,
    nulls equal to nulls (EXCEPT DISTINCT)."""
    cols = list(columns)
    # Both sides are reduced to distinct rows first (partial aggregation), so
    # repeated rows on either side never meet in one task of the anti join.
    return records.select(*cols).distinct().subtract(container.select(*cols).distinct())
