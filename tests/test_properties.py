"""Randomised checks: results must not depend on bucket width or partition count,
including when one key holds a third of all rows."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.asof import asof_backward, next_in_order
from eventide.operators.panes import first_arrival_panes
from tests import simulate as sim


def _data(seed: int, n: int = 600):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [rnd.choice(["a", "b", "c", "d", None]) for _ in range(n - n // 3)]
    rnd.shuffle(keys)
    left = [(k, rnd.randint(0, 10_000) if rnd.random() > 0.02 else None) for k in keys]
    right = [(rnd.choice(["hot", "a", "b", "x", None]), rnd.randint(0, 10_000), i, f"v{i}") for i in range(n // 4)]
    return left, right


def _brute_asof(left, right):
    out = []
    for k, t in left:
        best = None
        if k is not None and t is not None:
            for rk, rt, seq, v in right:
                if rk == k and rt is not None and rt <= t and (best is None or (rt, seq) > best[:2]):
                    best = (rt, seq, v)
        out.append((k, t, best[2] if best else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed,bucket,parts,per_scan", [
    (1, 7, 3, 2_000_000), (2, 100, 8, 5), (3, 5000, 1, 20), (4, 1, 5, 1), (11, 20_000, 4, 3)])
def test_asof_independent_of_buckets(spark, seed, bucket, parts, per_scan):
    left, right = _data(seed)
    ldf = spark.createDataFrame(left, "k STRING, t BIGINT").repartition(parts)
    rdf = spark.createDataFrame(right, "k STRING, rt BIGINT, seq BIGINT, v STRING").repartition(parts)
    res = asof_backward(ldf, rdf, ["k"], "t", "rt", ["v"], ["seq"], bucket_us=bucket, rows_per_scan=per_scan)
    got = sorted(((r.k, r.t, r.match.v if r.match else None) for r in res.collect()), key=repr)
    assert got == _brute_asof(left, right)


@pytest.mark.parametrize("seed,bucket", [(5, 3), (6, 250), (7, 100_000)])
def test_next_in_order_independent_of_buckets(spark, seed, bucket):
    _, right = _data(seed)
    df = spark.createDataFrame(right, "k STRING, rt BIGINT, seq BIGINT, v STRING")
    res = next_in_order(df, ["k"], "rt", ["seq"], ["seq"], bucket_us=bucket)
    got = sorted(((r.seq, r.next.seq if r.next else None) for r in res.collect()), key=repr)
    want = []
    for k, t, seq, _ in right:
        later = sorted((rt, s) for rk, rt, s, _ in right if k is not None and rk == k and (rt, s) > (t, seq))
        want.append((seq, later[0][1] if later else None))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("seed,delay", [(8, 50), (9, 700), (10, 3)])
def test_panes_with_hot_key(spark, seed, delay):
    rnd = random.Random(seed)
    rows = [("hot" if i % 3 == 0 else rnd.choice(["a", "b", None]), rnd.randint(0, 5_000)) for i in range(900)]
    df = spark.createDataFrame(rows, "k STRING, a BIGINT").withColumn("arrival_ts", F.timestamp_micros("a"))
    res = first_arrival_panes(df, ["k"], "arrival_ts", delay, {"n": F.lit(1).cast("long")}, True)
    got = sorted(((r.k, r.pane_index, sim.micros(r.fired_at), r.n) for r in res.collect()), key=repr)
    want = []
    for k in {k for k, _ in rows}:
        arr = sorted(a for kk, a in rows if kk == k)
        want += [(k, i, f, n) for i, f, n, _ in sim.accumulated(arr, [0] * len(arr), delay)]
    assert got == sorted(want, key=repr)
