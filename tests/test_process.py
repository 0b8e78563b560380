"""User-code operators: async requests, per-task setup and close, point lookups."""

import os
import tempfile

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from eventide.operators.process import async_requests, process_rows
from eventide.operators.tables import StoreClient, remote_lookup


class FakeTransport:
    """Made up for the test: answers from the URL, fails for '/boom'."""

    def get(self, url, timeout):
        if url.endswith("/boom"):
            raise ConnectionError("refused")
        return (404 if url.endswith("/missing") else 200), url.encode()


def test_async_requests_capture_and_fail(spark):
    df = spark.createDataFrame([("http://x/a",), ("http://x/missing",), ("http://x/boom",)], "url STRING")
    res = {r.url: (r.status, r.error is None) for r in async_requests(df, "url", FakeTransport, on_error="capture").collect()}
    assert res == {"http://x/a": (200, True), "http://x/missing": (404, True), "http://x/boom": (None, False)}
    with pytest.raises(Exception):
        async_requests(df, "url", FakeTransport, on_error="fail").collect()


class MarkerTask:
    """Records setup and close in a folder so the test can see them."""

    def __init__(self, folder, fail):
        self.folder, self.fail = folder, fail

    def setup(self):
        open(os.path.join(self.folder, f"setup-{os.getpid()}-{id(self)}"), "w").close()

    def process(self, batch):
        if self.fail:
            raise RuntimeError("task failed")
        return batch

    def close(self):
        open(os.path.join(self.folder, f"close-{os.getpid()}-{id(self)}"), "w").close()


def test_task_closes_on_failure(spark):
    folder = tempfile.mkdtemp(prefix="eventide-task-")
    df = spark.createDataFrame([("1", "PageView1"), ("2", "PageView2")], "key STRING, value STRING").coalesce(1)
    assert process_rows(df, lambda: MarkerTask(folder, False), df.schema).count() == 2
    with pytest.raises(Exception):
        process_rows(df, lambda: MarkerTask(folder, True), df.schema).collect()
    names = os.listdir(folder)
    assert sum(n.startswith("setup") for n in names) == sum(n.startswith("close") for n in names) > 0


class FakeStore(StoreClient):
    """Made up for the test: an in-memory store readable only by key."""

    def get_many(self, keys):
        data = {1: {"stored": "x"}}
        return {k: data[k] for k in keys if k in data}


def test_remote_lookup(spark):
    events = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key INT, value STRING")
    res = remote_lookup(events, "key", FakeStore, StructType([StructField("stored", StringType())]))
    assert sorted((r.value, r.stored) for r in res.collect()) == [("a", "x"), ("b", "x"), ("c", None), ("d", None)]
