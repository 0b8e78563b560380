"""Runs of repeated words against plain search, over small made-up texts."""

import re
import time

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.runs import collapse_runs, find_runs, strongest_run


def plain(words):
    """Every maximal stretch with smallest period q and at least max(6, 4 q) words."""
    n, best = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q - i), q)
            i = j
    return sorted((s, n, q) for (s, n), q in best.items())


def looped(rng, alphabet):
    words = []
    for _ in range(rng.integers(1, 6)):
        words += [f"w{i}" for i in rng.integers(0, alphabet, rng.integers(0, 12))]
        cycle = [f"w{i}" for i in rng.integers(0, alphabet, rng.integers(1, 9))]
        words += (cycle * 9)[:rng.integers(1, 9 * len(cycle) + 1)]
    return words


def test_runs_match_plain_search(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(looped(rng, int(rng.integers(1, 9)))) for _ in range(400)] + [None, "", " \n", "a", "a " * 5, "a " * 6, "É é " * 4, "a b " * 3]
    texts += texts[:3]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in collapse_runs(df).withColumn("best", strongest_run(F.col("runs"))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs, text
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (got[i]["best"] and tuple(got[i]["best"])) == best


def test_long_texts_take_little_time():
    began = time.monotonic()
    for words in (np.zeros(300_000, np.int64), np.tile(np.arange(70_000), 5), np.arange(300_000) % 1000 * (np.arange(300_000) % 7 > 0)):
        found = find_runs(words, np.array([0, len(words)]))
        assert len(found[0])
    assert time.monotonic() - began < 60


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
