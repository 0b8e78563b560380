"""Sequential, single-machine simulations of the timing rules, for checking."""

from __future__ import annotations

import bisect
import json

import pandas as pd


def micros(ts) -> int:
    return pd.Timestamp(ts).value // 1000


def watermarks(rows: pd.DataFrame) -> dict:
    """Per row index: greatest event time (micros) among rows with strictly earlier arrival."""
    r = rows[rows.event_ts.notna()].copy()
    r["a"] = r.arrival_ts.map(micros)
    r["e"] = r.event_ts.map(micros)
    r = r.sort_values("a", kind="stable")
    a, e, idx = r.a.values, r.e.values, r.index.values
    out, best, j = {}, None, 0
    while j < len(a):
        k = j
        while k < len(a) and a[k] == a[j]:
            k += 1
        for t in range(j, k):
            out[idx[t]] = best
        m = int(e[j:k].max())
        best = m if best is None else max(best, m)
        j = k
    return out


def pane_starts(arrivals: list[int], delay: int) -> list[int]:
    """Sorted arrivals -> pane start times under the first-arrival-plus-delay rule."""
    starts = []
    for a in arrivals:
        if not starts or a >= starts[-1] + delay:
            starts.append(a)
    return starts


def accumulated(arrivals: list[int], values: list[int], delay: int) -> list[tuple[int, int, int]]:
    """``(pane_index, fired_at, rows, sum)`` for accumulating panes over sorted arrivals."""
    cs = [0]
    for v in values:
        cs.append(cs[-1] + v)
    out = []
    for i, s in enumerate(pane_starts(arrivals, delay)):
        k = bisect.bisect_left(arrivals, s + delay)
        out.append((i, s + delay, k, cs[k]))
    return out


def java_hash(s: str) -> int:
    b = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(b), 2):
        h = (h * 31 + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(s: str) -> str:
    h = java_hash(s)
    return str(h - 10 * int(h / 10))


def decode_page_view(value: bytes | None):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None

    def is_int(x):
        return isinstance(x, int) and not isinstance(x, bool)

    if not is_int(obj.get("viewId")) or not is_int(obj.get("time")):
        return None
    if obj.get("memberId") is not None and not is_int(obj["memberId"]):
        return None
    if obj.get("pageKey") is not None and not isinstance(obj["pageKey"], str):
        return None
    if obj.get("durationMs") is not None and not is_int(obj["durationMs"]):
        return None
    return obj
