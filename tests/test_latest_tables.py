"""Stored latest-value tables: a batch rewrites only the parts that hold its keys."""

from pathlib import Path

from pyspark.sql import functions as F

from eventide.streaming.latest import merge_latest, newest_version, read_latest_version


def content(spark, path, version=None):
    return {r.k: (r.o, r.x) for r in read_latest_version(spark, path, version).collect()}


def test_small_batches_leave_most_files(spark, tmp_path):
    path = f"{tmp_path}/t"
    assert newest_version(spark, path) is None
    merge = merge_latest(path, ["k"], ["o"], ["k", "o", "x"], parts=16)
    merge(spark.range(1000).select(F.col("id").alias("k"), F.lit(1).alias("o"), F.lit("a").alias("x")), 0)
    small = spark.createDataFrame([(3, 2, "b"), (3, 0, "old"), (2000, 1, None), (None, 9, "keyless")], "k long, o int, x string")
    for _ in range(2):  # the second time changes nothing
        merge(small, 1)
        want = {k: (1, "a") for k in range(1000)} | {3: (2, "b"), 2000: (1, None)}
        assert content(spark, path) == want
    rewritten = {p.name for p in Path(path, "data", "v=1").glob("_part=*")}
    assert 1 <= len(rewritten) <= 2 and len(list(Path(path, "data", "v=0").glob("_part=*"))) == 16
    merge(small.where("false"), 2)
    assert newest_version(spark, path) == 2 and content(spark, path) == want
    assert content(spark, path, 0)[3] == (1, "a")


def test_a_table_may_start_empty(spark, tmp_path):
    merge = merge_latest(f"{tmp_path}/t", ["k"], ["o"], ["k", "o", "x"])
    rows = spark.createDataFrame([(1, 1, "a")], "k long, o int, x string")
    merge(rows.where("false"), 0)
    assert content(spark, f"{tmp_path}/t") == {}
    merge(rows, 1)
    assert content(spark, f"{tmp_path}/t") == {1: (1, "a")}
