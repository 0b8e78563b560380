"""Streaming jobs: batch-by-batch merges, restart from the checkpoint, replays."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.plans.ingest import CHANGE_SCHEMA, settings_upsert_writer
from eventide.plans.settings import latest_settings
from eventide.streaming.runner import run_available
from eventide.streaming.latest import read_latest_version


def _table(spark, path):
    t = read_latest_version(spark, path).where(F.col("op") != "DELETE")
    return sorted(tuple(r) for r in t.select("member_id", "name", "locale", "last_modified", "seq").collect())


def test_upsert_stream_is_order_free_and_idempotent(spark):
    from tests.conftest import data_root

    changes = pq.read_table(f"{data_root()}/odd/setting_changes.parquet")
    work = tempfile.mkdtemp(prefix="eventide-stream-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    # Newest changes first, so batches arrive out of time order.
    n = changes.num_rows
    parts = [changes.take(list(range(i, n, 3))) for i in (2, 1, 0)]
    for i, p in enumerate(parts[:2]):
        pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    run_available(settings_upsert_writer(stream, table), ckpt)
    # Restart from the checkpoint after more input lands, including a redelivered batch.
    pq.write_table(parts[2], os.path.join(src, "part-2.parquet"))
    pq.write_table(parts[0], os.path.join(src, "part-3.parquet"))
    run_available(settings_upsert_writer(stream, table), ckpt)
    want = latest_settings(spark.read.parquet(f"{data_root()}/odd/setting_changes.parquet"))
    want = sorted(tuple(r) for r in want.select("member_id", "name", "locale", "last_modified", "seq").collect())
    assert _table(spark, table) == want


def test_table_state_lookup_matches_asof(spark):
    from tests.conftest import data_root

    from eventide.plans.settings import settings_lookup_at_arrival
    from eventide.sources.logs import stream_table
    from eventide.streaming.stateful import table_state_lookup

    folder = f"{data_root()}/odd"
    views = stream_table(spark, folder, "page_views")
    changes = stream_table(spark, folder, "setting_changes")
    keep = ["view_id", "src_partition", "src_offset", "arrival_ts"]
    res = table_state_lookup(
        views, changes,
        event_key=F.col("member_key"), event_time_us=F.unix_micros("arrival_ts"),
        change_key=F.col("member_id").cast("string"), change_time_us=F.col("last_modified") * 1000,
        change_order=F.col("seq"), values=[("name", F.col("name"))], deleted=F.col("op") == "DELETE", keep=keep,
    )
    work = tempfile.mkdtemp(prefix="eventide-state-")
    run_available(res.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ckpt")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select(*keep, "name").collect())
    want = sorted(tuple(r) for r in settings_lookup_at_arrival(spark, folder).select(*keep, "name").collect())
    assert got == want


def test_closed_window_counts_stream(spark):
    from tests.conftest import data_root

    from eventide.sources.logs import stream_table
    from eventide.streaming.windows import closed_window_counts_stream

    folder = f"{data_root()}/odd"
    views = stream_table(spark, folder, "page_views").where(F.col("event_ts").isNotNull())
    counts = closed_window_counts_stream(views, "event_ts", "1 minute", "10 minutes")
    work = tempfile.mkdtemp(prefix="eventide-windows-")
    run_available(counts.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ckpt")
    got = {(r.window_start, r.n) for r in spark.read.parquet(f"{work}/out").collect()}
    # One input batch: nothing is late, and windows ending at or before the final
    # watermark are emitted with all their rows.
    batch = spark.read.parquet(f"{folder}/page_views.parquet").where(F.col("event_ts").isNotNull())
    final_wm = batch.agg(F.max("event_ts")).first()[0] - dt.timedelta(minutes=10)
    want = {
        (r.window_start, r.n)
        for r in batch.groupBy(F.window("event_ts", "1 minute").start.alias("window_start")).count()
        .withColumnRenamed("count", "n").collect()
        if r.window_start + dt.timedelta(minutes=1) <= final_wm
    }
    assert got == want


def test_delay_trigger_panes_stream_matches_replay(spark):
    from tests.conftest import data_root

    from eventide.plans.timing import member_pane_backfill
    from eventide.streaming.panes import delay_trigger_panes_stream

    views = pq.read_table(f"{data_root()}/odd/page_views.parquet").sort_by("arrival_ts")
    work = tempfile.mkdtemp(prefix="eventide-panes-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    n = views.num_rows
    for i, lo in enumerate(range(0, n, n // 3 + 1)):
        pq.write_table(views.slice(lo, n // 3 + 1), os.path.join(src, f"part-{i}.parquet"))
    stream = spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(src)
    stream = stream.where(F.col("member_key").isNotNull())
    panes = delay_trigger_panes_stream(
        stream, ["member_key"], "arrival_ts", "1 day",
        {"views": F.lit(1), "total_duration_ms": F.coalesce(F.col("duration_ms"), F.lit(0))}, True,
        timers=False,
    )
    run_available(panes.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ckpt")
    cols = ["member_key", "pane_index", "fired_at", "views", "total_duration_ms"]
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select(*cols).collect())
    replay = member_pane_backfill(spark, f"{data_root()}/odd")
    last = replay.groupBy("member_key").agg(F.max("pane_index").alias("last"))
    fired_by_data = replay.join(last, "member_key").where(F.col("pane_index") < F.col("last")).select(*cols)
    assert got == sorted(tuple(r) for r in fired_by_data.collect())


def _split_by(table, column, parts, folder, name):
    t = table.sort_by(column)
    size = t.num_rows // parts + 1
    for i in range(parts):
        pq.write_table(t.slice(i * size, size), os.path.join(folder, f"{name}-{i}.parquet"))


def test_two_joins_over_several_batches(spark):
    from tests.compare import assert_same
    from tests.conftest import data_root

    from eventide.plans.streams import THREE_INPUT_TWO_JOINS_SQL, two_joins

    folder = f"{data_root()}/sf0.01"
    work = tempfile.mkdtemp(prefix="eventide-joins-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split_by(pq.read_table(f"{folder}/stream_records.parquet"), "ingest_ts", 4, src, "records")
    records = spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(src)
    pairs = two_joins(records.withWatermark("ts", "10 minutes"))
    q = run_available(pairs.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ckpt")
    assert len(q.recentProgress) >= 4
    assert_same(spark.read.parquet(f"{work}/out"), folder, THREE_INPUT_TWO_JOINS_SQL)


def test_router_resumes_without_duplicates(spark):
    from tests.conftest import data_root

    from eventide.plans.topics import route
    from eventide.streaming.sinks import fan_out

    raw = pq.read_table(f"{data_root()}/odd/raw_messages.parquet")
    work = tempfile.mkdtemp(prefix="eventide-router-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    t = raw.sort_by("log_ts")
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(src, "a.parquet"))
    position = ["topic", "partition", "offset"]
    outputs = {
        name: (F.col("output") == name, lambda d: d.select(*position), f"{work}/{name}")
        for name in ("page_views", "text", "quarantine")
    }

    def run():
        stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(src)
        run_available(route(stream).writeStream.foreachBatch(fan_out(outputs)), f"{work}/ckpt")

    run()
    pq.write_table(t.slice(half), os.path.join(src, "b.parquet"))
    run()
    total = sum(spark.read.parquet(f"{work}/{n}").count() for n in outputs)
    assert total == raw.num_rows


def test_table_state_lookup_over_time_ordered_batches(spark):
    import pyarrow.compute as pc

    from tests.conftest import data_root

    from eventide.plans.settings import settings_lookup_at_arrival
    from eventide.streaming.stateful import table_state_lookup

    folder = f"{data_root()}/odd"
    views = pq.read_table(f"{folder}/page_views.parquet")
    changes = pq.read_table(f"{folder}/setting_changes.parquet")
    work = tempfile.mkdtemp(prefix="eventide-state-batches-")
    vdir, cdir = os.path.join(work, "views"), os.path.join(work, "changes")
    os.makedirs(vdir)
    os.makedirs(cdir)
    arrival_ms = pc.divide(pc.cast(views["arrival_ts"], "int64"), 1000)
    lo = min(pc.min(changes["last_modified"]).as_py(), pc.min(arrival_ms).as_py())
    hi = max(pc.max(changes["last_modified"]).as_py(), pc.max(arrival_ms).as_py()) + 1
    edges = [lo + (hi - lo) * i // 4 for i in range(5)]
    for i in range(4):
        # Part i of both streams covers the same time range, so batches arrive in time order.
        vm = pc.and_(pc.greater_equal(arrival_ms, edges[i]), pc.less(arrival_ms, edges[i + 1]))
        cm = pc.and_(pc.greater_equal(changes["last_modified"], edges[i]), pc.less(changes["last_modified"], edges[i + 1]))
        pq.write_table(views.filter(vm), os.path.join(vdir, f"part-{i}.parquet"))
        pq.write_table(changes.filter(cm), os.path.join(cdir, f"part-{i}.parquet"))
    vs = spark.readStream.schema(spark.read.parquet(vdir).schema).option("maxFilesPerTrigger", 1).parquet(vdir)
    cs = spark.readStream.schema(spark.read.parquet(cdir).schema).option("maxFilesPerTrigger", 1).parquet(cdir)
    keep = ["view_id", "src_partition", "src_offset", "arrival_ts"]
    res = table_state_lookup(
        vs, cs,
        event_key=F.col("member_key"), event_time_us=F.unix_micros("arrival_ts"),
        change_key=F.col("member_id").cast("string"), change_time_us=F.col("last_modified") * 1000,
        change_order=F.col("seq"), values=[("name", F.col("name"))], deleted=F.col("op") == "DELETE", keep=keep,
    )
    q = run_available(res.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ckpt")
    assert len(q.recentProgress) >= 4
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select(*keep, "name").collect())
    want = sorted(tuple(r) for r in settings_lookup_at_arrival(spark, folder).select(*keep, "name").collect())
    assert got == want
