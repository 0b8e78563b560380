"""Per-member state over streams: the same rows however the streams are cut, and after a restart."""

import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from eventide.plans import live
from eventide.plans.ingest import CHANGE_SCHEMA
from eventide.sources.logs import stream_table
from eventide.streaming.runner import run_available
from eventide.streaming.tables import END_MS, _pack, _Processor, end_marks, run_to_end
from tests.compare import assert_same


def cut(folder: str, data_dir: str, name: str, by: str, files: int) -> list[str]:
    """Write a table in time order as several files; rows at the same instant stay together."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(by)
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    times = pc.rank(table[by].combine_chunks(), tiebreaker="min").to_numpy() - 1
    part = times * files // len(table)
    paths = [f"{folder}/{name}.parquet/part-{i}.parquet" for i in range(files)]
    for i, path in enumerate(paths):
        pq.write_table(table.filter(pa.array(part == i)), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read from the oldest on
    return paths


def test_cut_streams_give_the_same_rows(spark, odd):
    folder = tempfile.mkdtemp(prefix="eventide-cut-")
    cut(folder, odd, "page_views", "arrival_ts", 3)
    cut(folder, odd, "setting_changes", "last_modified", 2)
    assert_same(live.settings_lookup_at_arrival_stream(spark, folder, files_per_batch=1), odd, live.SETTINGS_LOOKUP_AT_ARRIVAL_STREAM_SQL)


def test_restart_between_files(spark, odd):
    folder, root = (tempfile.mkdtemp(prefix="eventide-restart-") for _ in range(2))
    later = [cut(folder, odd, "page_views", "arrival_ts", 2)[1], cut(folder, odd, "setting_changes", "last_modified", 2)[1]]
    for path in later:
        shutil.move(path, f"{root}/{path.split('/')[-2]}-{os.path.basename(path)}")

    def writer():
        views, changes = stream_table(spark, folder, "page_views"), stream_table(spark, folder, "setting_changes", CHANGE_SCHEMA)
        found = live.first_seen_stream(views, changes, end_marks(spark, f"{root}/end"), "1 second")
        return found.writeStream.format("parquet").option("path", f"{root}/seen")

    run_available(writer(), f"{root}/_checkpoint")
    early = spark.read.parquet(f"{root}/seen").count()
    for path in later:
        shutil.move(f"{root}/{path.split('/')[-2]}-{os.path.basename(path)}", path)
    run_to_end(writer(), f"{root}/_checkpoint", f"{root}/end")
    found = spark.read.parquet(f"{root}/seen")
    assert 0 < early < assert_same(found, odd, live.SETTINGS_FIRST_SEEN_SQL)


def test_live_panes_fire_by_the_clock(spark, odd):
    folder, root = (tempfile.mkdtemp(prefix="eventide-panes-") for _ in range(2))
    cut(folder, odd, "page_views", "arrival_ts", 3)
    panes = live.windowed_count_panes_live(spark, folder, root, files_per_batch=1).toPandas()
    assert (panes["message"] == "Count in window is " + panes["n"].astype(str)).all() and (panes["n"] > 0).all()
    assert (panes["window_end"] - panes["window_start"] == pd.Timedelta("5s")).all()
    by_window = panes.groupby("window_start")["pane_index"]
    assert (by_window.max() == by_window.count() - 1).all() and by_window.nunique().eq(by_window.count()).all()

    views = pq.read_table(f"{odd}/page_views.parquet", columns=["event_ts", "arrival_ts"]).to_pandas().dropna(subset=["event_ts"])
    views["window"] = views["event_ts"].dt.floor("5s")
    latest = views.groupby("arrival_ts")["event_ts"].max().cummax()
    on_time = views[views["arrival_ts"].map(latest) < views["window"] + pd.Timedelta("6s")]
    counted, most, least = panes.groupby("window_start")["n"].sum(), views.groupby("window").size(), on_time.groupby("window").size()
    counted.index = counted.index.tz_localize(most.index.tz) if most.index.tz and not counted.index.tz else counted.index
    assert (counted <= most.reindex(counted.index)).all()
    assert (counted.reindex(least.index).fillna(0) >= least).all()
    # Called again, the stream goes on from its checkpoint, where nothing is left to do.
    assert live.windowed_count_panes_live(spark, folder, root, files_per_batch=1).count() == len(panes)


class CountingStore:
    """A state store in memory that counts the calls to it."""

    def __init__(self):
        self.calls, self.lists, self.maps = 0, [], {}

    def __getattr__(self, name):
        def call(*args):
            self.calls += 1
            return {
                "getListState": lambda *_: self, "getMapState": lambda *_: self, "registerTimer": lambda _: None, "exists": lambda: bool(self.maps),
                "appendValue": self.lists.append, "get": lambda: iter(list(self.lists)), "clear": self.lists.clear, "iterator": lambda: iter(list(self.maps.items())),
                "getValue": self.maps.get, "updateValue": self.maps.__setitem__, "removeKey": self.maps.pop}[name](*args)
        return call


class Clock:
    """A watermark and the expiry of a timer, in milliseconds."""

    def __init__(self, ms):
        self.getCurrentWatermarkInMs = self.getExpiryTimeInMs = lambda: ms


def group_of(keys: int, rows: int, finish=None):
    """A group of keys with waiting rows, each with its row number and a null."""
    def put_and_count(row, table):
        table.put((table.get() or (0,))[0] + 1)
        yield row["n"], row["none"], table.get()[0]

    store = CountingStore()
    processor = _Processor(["at_us", "n", "none"], "k long", StructType.fromDDL("count long"), ["n", "none", "count"], 2, put_and_count, finish)
    processor.init(store)
    n = keys * rows
    frame = pd.DataFrame({"group": 1, "nulls": 4, "at_us": range(n, 0, -1), "n": range(n), "none": 0, "key": [i % keys for i in range(n)]})
    list(processor.handleInputRows((1,), iter([frame]), Clock(0)))
    return store, processor


def test_state_is_not_called_for_each_row():
    store, processor = group_of(keys=5, rows=200)
    found = pd.concat(processor.handleExpiredTimer((1,), Clock(1), Clock(1)))
    assert len(found) == 1000 and found["none"].isna().all() and found["count"].max() == 200
    assert found["n"].tolist() == [n for k in (4, 3, 2, 1, 0) for n in range(995 + k, -1, -5)]
    assert store.calls < 5 + 15


def test_end_takes_all_keys_of_a_group_together():
    store, processor = group_of(keys=500, rows=2, finish=lambda key, table: [(key[0], None, table.get()[0])])
    list(processor.handleExpiredTimer((1,), Clock(1), Clock(1)))
    before = store.calls
    found = pd.concat(processor.handleExpiredTimer((1,), Clock(END_MS), Clock(END_MS)))
    assert sorted(found["n"]) == list(range(500)) and set(found["count"]) == {2}
    assert store.calls - before < 5


def test_keys_are_not_stored_when_the_streams_have_ended():
    store, processor = group_of(keys=500, rows=2, finish=lambda key, table: [(key[0], None, -table.get()[0])])
    before = store.calls
    found = pd.concat(processor.handleExpiredTimer((1,), Clock(END_MS), Clock(1)))
    assert sorted(found["n"][found["count"] == -2]) == list(range(500)) and len(found) == 1500
    assert store.calls - before < 5
    assert not list(processor.handleExpiredTimer((1,), Clock(END_MS), Clock(END_MS)))


def test_state_gets_one_value_for_all_rows_of_a_group():
    rows = {"group": pa.array([7, None, 3, 7] * 1000, pa.int32()), "nulls": pa.array([0] * 4000), "at_us": pa.array(range(4000, 0, -1)), "key": pa.array(["a"] * 4000)}
    packs = [p for batch in _pack(iter(pa.table(rows).to_batches(max_chunksize=100))) for p in batch.to_pylist()]
    assert [(p["group"], p["first_us"]) for p in packs] == [(3, 2), (7, 1)]
    held = pa.ipc.open_stream(packs[1]["packed"]).read_all()
    assert held["at_us"].to_pylist() == [t for t in range(4000, 0, -1) if t % 4 in (0, 1)]
