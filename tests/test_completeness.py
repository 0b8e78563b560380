"""Gaps within, between and across slots of offsets."""

import pytest

from eventide.plans.completeness import SLOT_BITS, completeness

EDGE = 1 << SLOT_BITS


@pytest.mark.parametrize("offsets,missing,first_missing,redelivered", [
    ([5], 0, None, 0),
    ([EDGE - 1, EDGE, EDGE + 1, EDGE], 0, None, 1),
    ([EDGE - 2, EDGE], 1, EDGE - 1, 0),
    ([EDGE - 1, EDGE + 1], 1, EDGE, 0),
    ([0, 1, 3, 9_000_000_000, 3, 3], 9_000_000_001 - 4, 2, 2),
])
def test_gaps(spark, offsets, missing, first_missing, redelivered):
    df = spark.createDataFrame([("t", None, 0, o) for o in offsets], "source string, log string, partition int, offset long")
    rows = completeness(df).collect()
    assert [tuple(r) for r in rows] == [
        ("t", None, 0, min(offsets), max(offsets), len(set(offsets)), missing, first_missing, redelivered)]
    assert completeness(df.where("false")).count() == 0
