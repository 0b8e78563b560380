"""Operators on small hand-built inputs, including the edge cases of each rule."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from eventide.functions.hashing import hash_bucket, java_string_hash
from eventide.functions.text import prefixed, word_count, word_tokens
from eventide.functions.records import expr_column
from eventide.operators.aggregates import count_global, max_global, mean_per_key, sum_global, word_total
from eventide.operators.asof import asof_backward, next_in_order
from eventide.operators.joins import interval_join
from eventide.operators.panes import first_arrival_panes
from eventide.operators.setops import cogroup, multiset_diff, not_contained, tagged_union
from eventide.operators.tables import latest_value_table, lookup, value_as_of
from eventide.operators.transforms import drop_keys, filter_rows, flat_map, partition_by, with_keys
from eventide.operators.watermark import with_watermark_met
from tests import simulate as sim

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_keyed_integers(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 4), ("b", 1), ("b", 13)], "key STRING, value INT")
    assert max_global(df, "value").first()[0] == 13
    means = {r.key: r.mean_value for r in mean_per_key(df, "key", "value").collect()}
    assert means == {"a": 2.0, "b": 7.0}
    assert drop_keys(df, "key").count() == 5


def test_empty_aggregates(spark):
    df = spark.createDataFrame([], "value BIGINT")
    assert count_global(df).first()[0] == 0
    assert sum_global(df, "value").first()[0] is None
    assert sum_global(df, "value", default=0).first()[0] == 0
    assert max_global(df, "value").first()[0] is None


def test_word_tokens(spark):
    lines = spark.createDataFrame([(" it's a  café, 42x",), ("",), ("123 ...",), ("To be, to.",), (None,)], "line STRING")
    toks = [r[0] for r in lines.select(word_tokens("line")).collect()]
    assert toks[0] == ["it's", "a", "caf", "x"] and toks[1] == [] and toks[2] == [] and toks[3] == ["To", "be", "to"]
    assert word_total(lines).first()[0] == 7
    assert [r[0] for r in lines.select(word_count("line")).collect()] == [4, 0, 0, 3, 0]


def test_hash_buckets(spark):
    values = ["", "hello", "PageView1", "polygenelubricants", "\U0001F600"]
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    got = df.select(java_string_hash("value").alias("h"), hash_bucket("value").alias("b")).collect()
    assert [r.h for r in got] == [0, 99162322, -1415763779, -2147483648, 1772899]
    assert [r.b for r in got] == ["0", "2", "-9", "-8", "9"]
    assert [r.b for r in got] == [sim.bucket(v) for v in values]


def test_prefix_and_expression(spark):
    df = spark.createDataFrame([("1",), ("2",), ("4",), (None,)], "value STRING")
    assert [r[0] for r in df.select(prefixed("processed ", "value")).collect()] == [
        "processed 1", "processed 2", "processed 4", None]
    rec = spark.createDataFrame([({"a": 7},)], "tmp STRUCT<a: INT>")
    assert rec.select(expr_column("tmp.a", "a")).first().a == 7


def test_transforms(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "id INT, xs ARRAY<INT>")
    assert flat_map(df, F.col("xs"), "x", ["id"]).count() == 2
    assert filter_rows(df, F.col("id") > 1).count() == 2
    keyed = with_keys(df, F.col("id").cast("string"))
    assert partition_by(keyed, "key", 4).rdd.getNumPartitions() == 4


def test_store_lookup(spark):
    events = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key INT, value STRING")
    store = spark.createDataFrame([(1, "x")], "key INT, stored STRING")
    got = sorted(lookup(events, store, "key", "key", ["stored"]).collect(), key=lambda r: r.value)
    assert [(r.key, r.value, r.stored) for r in got] == [(1, "a", "x"), (1, "b", "x"), (2, "c", None), (None, "d", None)]


def test_latest_and_asof(spark):
    changes = spark.createDataFrame(
        [(1, "old", 1000, 1, "UPSERT"), (1, "new", 3000, 2, "UPSERT"), (2, "p", 2000, 3, "UPSERT"),
         (2, "q", 2000, 4, "UPSERT"), (2, "q", 2000, 4, "UPSERT"), (4, "gone", 10, 5, "UPSERT"),
         (4, None, 20, 6, "DELETE"), (4, "older", 5, 7, "UPSERT")],
        "member_id BIGINT, name STRING, last_modified BIGINT, seq BIGINT, op STRING",
    )
    latest = latest_value_table(changes, ["member_id"], ["last_modified", "seq"], F.col("op") == "DELETE")
    assert {(r.member_id, r.name) for r in latest.collect()} == {(1, "new"), (2, "q")}
    views = spark.createDataFrame([("1", 500), ("1", 2000), ("1", 3000), ("2", 2500), ("3", 2500), (None, 1)],
                                  "key STRING, ts_ms BIGINT")
    res = value_as_of(views, changes, F.col("key"), F.col("ts_ms") * 1000, F.col("member_id").cast("string"),
                      F.col("last_modified") * 1000, ["seq"], ["name"], bucket_us=1_000_000)
    got = sorted(((r.key, r.ts_ms, r.as_of.name if r.as_of else None) for r in res.collect()), key=repr)
    assert got == sorted([("1", 500, None), ("1", 2000, "old"), ("1", 3000, "new"), ("2", 2500, "q"),
                          ("3", 2500, None), (None, 1, None)], key=repr)


def test_asof_across_buckets_and_next(spark):
    right = spark.createDataFrame([("k", 5, "a"), ("k", 95, "b"), ("k", 100, "c")], "k STRING, t BIGINT, v STRING")
    left = spark.createDataFrame([("k", 4), ("k", 5), ("k", 50), ("k", 99), ("k", 100), ("k", 1000), ("z", 7)],
                                 "k STRING, lt BIGINT")
    res = asof_backward(left, right, ["k"], "lt", "t", ["v"], bucket_us=10)
    got = sorted((r.k, r.lt, r.match.v if r.match else None) for r in res.collect())
    assert got == [("k", 4, None), ("k", 5, "a"), ("k", 50, "a"), ("k", 99, "b"), ("k", 100, "c"),
                   ("k", 1000, "c"), ("z", 7, None)]
    nxt = next_in_order(right, ["k"], "t", [], ["t"], bucket_us=10)
    assert sorted((r.t, r.next.t if r.next else None) for r in nxt.collect()) == [(5, 95), (95, 100), (100, None)]


def test_tagged_union_and_cogroup(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1)], "k STRING, n INT")
    right = spark.createDataFrame([("a", "x"), ("b", "y")], "k STRING, s STRING")
    u = tagged_union([("left", left), ("right", right)]).collect()
    assert sorted(r.tag for r in u) == [0, 0, 1, 1]
    assert all((r.left is None) == (r.tag == 1) and (r.right is None) == (r.tag == 0) for r in u)
    g = cogroup([("ns", left, F.col("k"), F.col("n")), ("ss", right, F.col("k"), F.col("s"))], key="k")
    assert {r.k: (sorted(r.ns), sorted(r.ss)) for r in g.collect()} == {"a": ([1, 1], ["x"]), "b": ([], ["y"])}


def test_multiset_diff_and_containment(spark):
    exp = spark.createDataFrame([("1",), ("2",), ("2",), (None,)], "v STRING")
    act = spark.createDataFrame([("2",), ("3",), (None,), (None,)], "v STRING")
    d = {(r.side, r.v, r.n) for r in multiset_diff(exp, act, ["v"]).collect()}
    assert d == {("missing", "1", 1), ("missing", "2", 1), ("unexpected", "3", 1), ("unexpected", None, 1)}
    msgs = spark.createDataFrame([("1", "PageView1"), ("2", "PageView2")], "key STRING, value STRING")
    assert not_contained(msgs, msgs, ["key", "value"]).count() == 0
    assert not_contained(msgs, msgs.limit(0), ["key", "value"]).count() == 2


def test_interval_join_bounds(spark):
    a = spark.createDataFrame([("k", "a1", ts(0)), ("m", "a2", ts(0)), (None, "n", ts(0))], "key STRING, lv STRING, lt TIMESTAMP")
    b = spark.createDataFrame([("k", "b1", ts(10)), ("k", "b2", ts(11)), ("k", "b0", ts(-10)), (None, "n", ts(0))],
                              "key STRING, rv STRING, rt TIMESTAMP")
    got = sorted((r.lv, r.rv) for r in interval_join(a, b, "key", "lt", "rt", "10 seconds").collect())
    assert got == [("a1", "b0"), ("a1", "b1")]


def test_pane_anchoring(spark):
    # Five rows of value 1 arriving at 4, 6, 8, 9 and 13 minutes with a 5-minute delay.
    rows = [(1, ts(60 * m)) for m in (4, 6, 8, 9, 13)]
    df = spark.createDataFrame(rows, "value BIGINT, arrival_ts TIMESTAMP")
    acc = first_arrival_panes(df, [], "arrival_ts", 300_000_000, {"v": F.col("value")}, True)
    dis = first_arrival_panes(df, [], "arrival_ts", 300_000_000, {"v": F.col("value")}, False)
    assert [r.v for r in acc.orderBy("pane_index").collect()] == [3, 5]
    assert [r.v for r in dis.orderBy("pane_index").collect()] == [3, 2]


def test_early_firing_sum(spark):
    # Values 1, 2, 3 arriving at 0, 0 and 12 minutes: early panes 3 then 6.
    df = spark.createDataFrame([(1, ts(0)), (2, ts(0)), (3, ts(720))], "value BIGINT, arrival_ts TIMESTAMP")
    acc = first_arrival_panes(df, [], "arrival_ts", 300_000_000, {"v": F.col("value")}, True)
    assert [r.v for r in acc.orderBy("pane_index").collect()] == [3, 6]


def test_lateness_watermark(spark):
    rows = [(1, ts(4), ts(100)), (2, ts(1), ts(101)), (3, ts(5.5), ts(102)), (4, ts(2), ts(103)),
            (5, ts(6), ts(104)), (6, ts(3), ts(105))]
    df = spark.createDataFrame(rows, "seq INT, event_ts TIMESTAMP, arrival_ts TIMESTAMP")
    met = {r.seq: r.wm for r in with_watermark_met(df, "event_ts", "arrival_ts", out="wm").collect()}
    us = sim.micros
    assert met == {1: None, 2: us(ts(4)), 3: us(ts(4)), 4: us(ts(5.5)), 5: us(ts(5.5)), 6: us(ts(6))}


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "k STRING, arrival_ts TIMESTAMP, v BIGINT")
    panes = first_arrival_panes(empty, ["k"], "arrival_ts", 1_000_000, {"v": F.col("v")}, True)
    assert panes.count() == 0
    left = spark.createDataFrame([], "k STRING, t BIGINT")
    right = spark.createDataFrame([], "k STRING, rt BIGINT, v STRING")
    assert asof_backward(left, right, ["k"], "t", "rt", ["v"]).count() == 0
    some = spark.createDataFrame([("a", 5)], "k STRING, t BIGINT")
    assert asof_backward(some, right, ["k"], "t", "rt", ["v"]).first().match is None


def test_keyed_log_partitions(spark):
    import tempfile

    from eventide.streaming.sinks import keyed_messages, write_keyed_log

    rows = [(f"m{i % 7}" if i % 10 else None, i) for i in range(400)]
    df = spark.createDataFrame(rows, "k STRING, i INT")
    msgs = keyed_messages(df, F.encode("k", "UTF-8"), F.encode(F.col("i").cast("string"), "UTF-8"), 8, F.col("i"))
    out = tempfile.mkdtemp(prefix="eventide-log-")
    write_keyed_log(msgs, out)
    back = spark.read.parquet(out)
    assert back.count() == 400
    per_key = back.where(F.col("msg_key").isNotNull()).groupBy("msg_key").agg(F.countDistinct("partition").alias("p"))
    assert per_key.agg(F.max("p")).first()[0] == 1
    keyless = back.where(F.col("msg_key").isNull()).select("partition").distinct().count()
    assert keyless > 1


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    from eventide.llm import similarity

    folder = tempfile.mkdtemp(prefix="eventide-batches-")

    def noted(batches):
        for b in batches:
            with open(f"{folder}/sizes", "a") as f:
                f.write(f"{b.nbytes}\n")
            yield b

    monkeypatch.setattr(similarity, "_signer", lambda buckets, make=similarity._signer: lambda batches: make(buckets)(noted(batches)))
    texts = spark.range(0, 30, 1, 1).selectExpr("id AS doc_id", "repeat(concat(id, ' '), 300000) AS text")
    assert similarity.similar_groups(texts).count() == 30
    with open(f"{folder}/sizes") as f:
        assert max(map(int, f)) < 10_000_000
