"""Pane, watermark and lateness jobs against sequential simulations."""

import bisect

import pandas as pd
import pytest

from eventide.plans import timing
from tests import simulate as sim


def _rows(sdf, cols):
    p = sdf.toPandas()
    out = []
    for r in p[cols].itertuples(index=False):
        out.append(tuple(sim.micros(x) if isinstance(x, pd.Timestamp) else x for x in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def views(folder):
    return pd.read_parquet(f"{folder}/page_views.parquet")


def test_windowed_count_panes(spark, folder, views):
    wm = sim.watermarks(views)
    r = views[views.event_ts.notna()].copy()
    r["a"] = r.arrival_ts.map(sim.micros)
    r["e"] = r.event_ts.map(sim.micros)
    r["wm"] = r.index.map(wm)
    w = 5_000_000
    r["ws"] = r.e - r.e % w
    kept = r[r.wm.isna() | (r.wm < r.ws + w + 1_000_000)]
    want = []
    for ws, g in kept.groupby("ws"):
        arr = sorted(g.a)
        starts = sim.pane_starts(arr, 5_000_000)
        for i, s in enumerate(starts):
            n = sum(1 for a in arr if s <= a < s + 5_000_000)
            want.append((ws, i, n))
    got = _rows(timing.windowed_count_panes(spark, folder), ["window_start", "pane_index", "n"])
    assert got == sorted(want, key=repr)


def test_early_global_sum_panes(spark, folder, views):
    v = views.copy()
    v["a"] = v.arrival_ts.map(sim.micros)
    v = v.sort_values("a", kind="stable")
    want = [(i, f, s) for i, f, _, s in sim.accumulated(list(v.a), list(v.duration_ms.fillna(0).astype("int64")), 300_000_000)]
    got = _rows(timing.early_global_sum_panes(spark, folder), ["pane_index", "fired_at", "total"])
    assert got == sorted(want, key=repr)


def test_member_pane_backfill(spark, folder, views):
    v = views[views.member_key.notna()].copy()
    v["a"] = v.arrival_ts.map(sim.micros)
    want = []
    for k, g in v.groupby("member_key"):
        g = g.sort_values("a", kind="stable")
        for i, f, n, s in sim.accumulated(list(g.a), list(g.duration_ms.fillna(0).astype("int64")), 86_400_000_000):
            want.append((k, i, f, n, s))
    got = _rows(timing.member_pane_backfill(spark, folder), ["member_key", "pane_index", "fired_at", "views", "total_duration_ms"])
    assert got == sorted(want, key=repr)


def test_page_window_early_panes_shape(spark, folder):
    res = timing.page_window_early_panes(spark, folder).toPandas()
    assert set(res.timing) <= {"EARLY", "ON_TIME"}
    # One ON_TIME pane per (page, window); EARLY panes precede it and never exceed it.
    for _, g in res.groupby(["page_key", "window_start"], dropna=False):
        on = g[g.timing == "ON_TIME"]
        assert len(on) == 1
        early = g[g.timing == "EARLY"].sort_values("pane_index")
        assert list(early.pane_index) == list(range(len(early)))
        assert int(on.pane_index.iloc[0]) == len(early)
        assert (early.views.diff().dropna() >= 0).all()
        assert early.views.max() <= on.views.iloc[0] if len(early) else True


NULL_PAGE = "<no page key>"


def test_page_window_early_panes_simulated(spark, folder, views):
    wm = sim.watermarks(views)
    r = views[views.event_ts.notna()].copy()
    r["a"] = r.arrival_ts.map(sim.micros)
    r["e"] = r.event_ts.map(sim.micros)
    r["wm"] = r.index.map(wm)
    hour, early = 3_600_000_000, 600_000_000
    r["ws"] = r.e - r.e % hour
    marks = sorted((int(a), int(w)) for a, w in zip(r.a, r.wm) if w is not None and not pd.isna(w))
    mark_wm = [w for _, w in marks]  # non-decreasing: the watermark never falls

    def on_time(end):
        i = bisect.bisect_left(mark_wm, end)
        return marks[i][0] if i < len(marks) else None

    kept = r[r.wm.isna() | (r.wm < r.ws + hour)]
    want = []
    for (page, ws), g in kept.groupby([kept.page_key.fillna(NULL_PAGE), "ws"]):
        arr = sorted(g.a)
        t_on = on_time(ws + hour)
        panes = [(i, f, n) for i, f, n, _ in sim.accumulated(arr, [0] * len(arr), early)]
        panes = [p for p in panes if t_on is None or p[1] < t_on]
        page = None if page == NULL_PAGE else page
        want += [(page, int(ws), i, "EARLY", int(f), int(n)) for i, f, n in panes]
        want.append((page, int(ws), len(panes), "ON_TIME", t_on, len(arr)))
    got = _rows(timing.page_window_early_panes(spark, folder),
                ["page_key", "window_start", "pane_index", "timing", "fired_at", "views"])
    got = [tuple(None if (isinstance(x, float) and pd.isna(x)) or x is pd.NaT else x for x in g) for g in got]
    got = [(p, int(w), int(i), t, None if f is None else int(f), int(n)) for p, w, i, t, f, n in got]
    extra, missing = set(got) - set(want), set(want) - set(got)
    assert not extra and not missing, (sorted(extra, key=repr)[:5], sorted(missing, key=repr)[:5])
    assert len(got) == len(want)


def test_page_window_late_panes(spark, folder, views):
    wm = sim.watermarks(views)
    r = views[views.event_ts.notna()].copy()
    r["a"] = r.arrival_ts.map(sim.micros)
    r["e"] = r.event_ts.map(sim.micros)
    r["wm"] = r.index.map(wm)
    hour, lateness = 3_600_000_000, 1_800_000_000
    r["ws"] = r.e - r.e % hour
    late = r[r.wm.notna() & (r.wm >= r.ws + hour) & (r.wm < r.ws + hour + lateness)]
    on_time = r[r.wm.isna() | (r.wm < r.ws + hour)]
    res = timing.page_window_early_panes(spark, folder, lateness="30 minutes").toPandas()
    got = res[res.timing == "LATE"]
    # One LATE pane per distinct (page, window, arrival instant) of a late row.
    want_n = len(late.assign(pk=late.page_key.fillna(NULL_PAGE)).groupby(["pk", "ws", "a"]))
    assert len(got) == want_n
    # The last pane of each window counts every on-time and late row.
    final = res.sort_values("pane_index").groupby(
        [res.page_key.fillna(NULL_PAGE), res.window_start.map(sim.micros)]).views.last()
    both = pd.concat([on_time, late])
    want = both.groupby([both.page_key.fillna(NULL_PAGE), "ws"]).size()
    assert final.sort_index().tolist() == want.sort_index().tolist()
