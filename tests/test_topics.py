"""Decoding, routing and hashing of raw messages against a plain-Python decoder."""

import collections

import pandas as pd
import pytest

from eventide.plans import topics
from tests import simulate as sim


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_hash_bucket_counts(spark, folder):
    raw = pd.read_parquet(f"{folder}/raw_messages.parquet")
    t = raw[(raw.topic == topics.TEXT_TOPIC) & raw.msg_value.notna()]
    want = collections.Counter(sim.bucket(bytes(v).decode("utf-8", "replace")) for v in t.msg_value)
    got = {r.bucket: r.n for r in topics.hash_bucket_counts(spark, folder).collect()}
    assert got == dict(want)


def test_decode_and_route(spark, folder):
    raw = pd.read_parquet(f"{folder}/raw_messages.parquet")
    decoded = topics.page_view_topic_decode(spark, folder).toPandas()
    pv = raw[raw.topic == topics.VIEW_TOPIC]
    want = sorted(
        (int(r.partition), int(r.offset), o["viewId"]) for r in pv.itertuples()
        if (o := sim.decode_page_view(None if r.msg_value is None else bytes(r.msg_value))) is not None
    )
    got = sorted((int(r.partition), int(r.offset), int(r.view_id)) for r in decoded.itertuples())
    assert got == want
    routed = topics.topic_router_fan_out(spark, folder).toPandas()
    assert len(routed) == len(raw)
    assert (routed.output == "page_views").sum() == len(want)


def test_processed_prefix(spark, folder):
    raw = pd.read_parquet(f"{folder}/raw_messages.parquet")
    t = raw[raw.topic == topics.TEXT_TOPIC]
    want = sorted(
        (int(r.partition), int(r.offset),
         None if r.msg_value is None else "processed " + bytes(r.msg_value).decode("utf-8", "replace"))
        for r in t.itertuples()
    )
    got = sorted((r.src_partition, r.src_offset, r.message) for r in topics.processed_prefix_map(spark, folder).collect())
    assert got == want
