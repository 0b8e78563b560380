"""Jobs whose result is checked against brute force, error bounds or round trips."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from eventide.plans import ingest, page_views, settings, topics
from tests import simulate as sim


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _hour(ts: pd.Series) -> pd.Series:
    return ts.dt.floor("h").dt.tz_localize(None) if ts.dt.tz is not None else ts.dt.floor("h")


def test_approx_distinct_within_five_percent(spark, folder):
    v = pd.read_parquet(f"{folder}/page_views.parquet")
    v = v[v.event_ts.notna() & v.member_id.notna()]
    exact = v.groupby(_hour(v.event_ts)).member_id.nunique()
    got = page_views.approx_distinct_members_per_hour(spark, folder).toPandas()
    got["hour_start"] = pd.to_datetime(got.hour_start)
    est = got.set_index("hour_start").members_est
    assert set(est.index) == set(exact.index)
    for h, n in exact.items():
        assert abs(est[h] - n) <= 0.05 * n


def test_lag_quantiles_rank_error(spark, folder):
    v = pd.read_parquet(f"{folder}/page_views.parquet")
    v = v[v.event_ts.notna()]
    lag = (v.arrival_ts - v.event_ts).dt.total_seconds()
    day = v.event_ts.dt.tz_convert("UTC").dt.date
    got = page_views.arrival_lag_quantiles(spark, folder).toPandas().set_index("day")
    for d, lags in lag.groupby(day):
        s = np.sort(lags.values)
        n = len(s)
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            value = got.loc[d, col]
            ranks = np.nonzero(np.isclose(s, value, rtol=0, atol=1e-6))[0] + 1
            target = math.ceil(q * n)
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_message_hash_relay(spark, folder):
    raw = pd.read_parquet(f"{folder}/raw_messages.parquet")
    t = raw[(raw.topic == topics.TEXT_TOPIC) & raw.msg_value.notna()]
    want = sorted(
        (int(r.partition), int(r.offset), sim.bucket(bytes(r.msg_value).decode("utf-8", "replace")),
         bytes(r.msg_value).decode("utf-8", "replace"))
        for r in t.itertuples()
    )
    got = sorted(tuple(r) for r in topics.message_hash_relay(spark, folder).collect())
    assert got == want


def test_topic_views_enriched(spark, folder):
    raw = pd.read_parquet(f"{folder}/raw_messages.parquet")
    changes = pd.read_parquet(f"{folder}/setting_changes.parquet").drop_duplicates()
    profiles = pd.read_parquet(f"{folder}/profiles.parquet").set_index("member_id").industry.to_dict()
    best = {}
    for r in raw[raw.topic == topics.VIEW_TOPIC].itertuples():
        o = sim.decode_page_view(None if r.msg_value is None else bytes(r.msg_value))
        if o is None:
            continue
        k = (sim.micros(r.log_ts), int(r.partition), int(r.offset))
        if o["viewId"] not in best or k < best[o["viewId"]][0]:
            best[o["viewId"]] = (k, o)
    by_member = {m: g.sort_values(["last_modified", "seq"]) for m, g in changes[changes.member_id.notna()].groupby("member_id")}
    want = []
    for vid, (_, o) in best.items():
        m, t = o.get("memberId"), o["time"]
        name = None
        if m is not None and m in by_member:
            g = by_member[m]
            g = g[g.last_modified <= t]
            if len(g) and g.iloc[-1].op != "DELETE":
                name = g.iloc[-1]["name"]
        want.append((vid, m, o.get("pageKey"), t * 1000, name, profiles.get(m) if m is not None else None))
    got = [
        (r.view_id, r.member_id, r.page_key, sim.micros(r.event_ts), r.name, r.industry)
        for r in topics.topic_views_enriched(spark, folder).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_keyed_log_sink_round_trip(spark, folder):
    v = pd.read_parquet(f"{folder}/page_views.parquet")
    want = [
        (None if pd.isna(r.member_key) else r.member_key, int(r.view_id),
         None if pd.isna(r.member_id) else int(r.member_id), None if pd.isna(r.page_key) else r.page_key,
         None if pd.isna(r.event_ts) else sim.micros(r.event_ts) // 1000,
         None if pd.isna(r.duration_ms) else int(r.duration_ms))
        for r in v.itertuples()
    ]
    got = []
    for r in ingest.keyed_log_sink(spark, folder).collect():
        o = json.loads(bytes(r.msg_value).decode("utf-8"))
        assert set(o) == {"viewId", "memberId", "pageKey", "eventTime", "durationMs"}
        key = None if r.msg_key is None else bytes(r.msg_key).decode("utf-8")
        got.append((key, o["viewId"], o["memberId"], o["pageKey"], o["eventTime"], o["durationMs"]))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_settings_enrichment_stream_sees_merged_table(spark, folder):
    got = sorted(tuple(r) for r in settings.settings_view_enrichment(spark, folder).collect())
    streamed = ingest.settings_enrichment_stream(spark, folder).select(
        "view_id", "src_partition", "src_offset", "member_key", "name")
    assert sorted(tuple(r) for r in streamed.collect()) == got
