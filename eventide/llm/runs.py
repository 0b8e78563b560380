"""Find stretches of text that repeat a short cycle of words, and collapse them to one cycle.

A run repeats its cycle at least four times, so each of its words occurs four times within it.
Words that are rarer than that within a segment can't be in a run: they split the segment, which
makes more words rare.  This goes on until nothing changes; ordinary text is gone by then.

The surviving segments are scanned by lag.  A run whose cycle has Q to 2Q - 1 words holds two
equal stretches of Q words, one cycle apart, the first of which starts at a multiple of Q.  So a
scan looks only at those places, and a text costs the same for each doubling of Q.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shingles import Words, chunks

#: Fewest cycles and fewest words of a run.
CYCLES, SHORTEST = 4, 6
#: Pairs of places that are compared at a time.
PAIRS = 1 << 22
RUN = "struct<start:long,length:long,period:long>"


def dense(*columns: np.ndarray) -> np.ndarray:
    """A number for each distinct row of ``columns``."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), dtype=bool)
    for c in columns:
        new[1:] |= c[order[1:]] != c[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def surviving(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be in runs, and the segment of each."""
    at, segment = np.arange(len(words)), text
    while len(at):
        group = dense(words[at], segment)
        keep = np.bincount(group)[group] >= CYCLES
        apart = np.ones(len(at), dtype=bool)
        apart[1:] = (segment[1:] != segment[:-1]) | ~keep[1:] | ~keep[:-1]
        segment = np.cumsum(apart)
        keep &= np.bincount(segment)[segment] >= SHORTEST
        if keep.all():
            break
        at, segment = at[keep], segment[keep]
    return at, segment


class Stretches:
    """Equality of stretches of ``code``, through a number for each stretch of 1, 2, 4, ... words."""

    def __init__(self, code: np.ndarray, longest: int) -> None:
        self.names = [code]
        while 2 << len(self.names) <= longest:
            half, size = self.names[-1], 1 << len(self.names) - 1
            self.names.append(dense(half[:-size], half[size:]))

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from places ``a`` and ``b`` on; ``a`` is before ``b``."""
        return self._extend(a, b, 1)

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal just before places ``a`` and ``b``."""
        return self._extend(a, b, -1)

    def _extend(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        total = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        for level in range(len(self.names) - 1, -1, -1):
            size, names = 1 << level, self.names[level]
            top = level == len(self.names) - 1
            trying = active
            # The longest stretch may fit several times, each shorter one only once.
            while len(trying):
                x = a[trying] + way * total[trying] - (size if way < 0 else 0)
                y = b[trying] + way * total[trying] - (size if way < 0 else 0)
                inside = (x >= 0) & (y < len(names))
                trying, x, y = trying[inside], x[inside], y[inside]
                trying = trying[names[x] == names[y]]
                total[trying] += size
                if not top:
                    break
        return total


def lag_scan(code: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``code``, whose segments have at most ``longest`` words."""
    stretches = Stretches(code, longest)
    start = length = period = np.zeros(0, np.int64)
    for level, names in enumerate(stretches.names):
        q = 1 << level
        if q * CYCLES > longest:
            break
        # Ends of the runs found so far, by start: stretches inside them have no longer period.
        reach = np.zeros(len(code) + 1, np.int64)
        np.maximum.at(reach, start, start + length)
        reach = np.maximum.accumulate(reach)
        anchors = np.arange(0, len(names), q)
        for some in np.array_split(anchors, len(anchors) * q // PAIRS + 1):
            lag = np.arange(q, 2 * q)
            a, lag = np.repeat(some, q), np.tile(lag, len(some))
            fits = a + lag < len(names)
            a, lag = a[fits], lag[fits]
            same = (names[a] == names[a + lag]) & (reach[a] < a + lag + q)
            a, lag = a[same], lag[same]
            before = stretches.backward(a, a + lag)
            found = np.column_stack([a - before, before + stretches.forward(a, a + lag) + lag, lag])
            found = np.unique(found[found[:, 1] >= np.maximum(SHORTEST, CYCLES * lag)], axis=0)
            start, length, period = (np.concatenate([old, new]) for old, new in zip((start, length, period), found.T))
    # A stretch with several periods counts with the smallest.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[first], length[first], period[first]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of each run, in this order.

    ``words`` has a number for each word, and ``first`` the place of each text's first word.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at, segment = surviving(words, text)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    # A number of its own between segments keeps runs apart.
    shift = np.cumsum(np.concatenate([[0], segment[1:] != segment[:-1]]))
    code = -np.arange(1, len(at) + shift[-1] + 1)
    code[np.arange(len(at)) + shift] = dense(words[at])
    place = np.zeros(len(code), np.int64)
    place[np.arange(len(at)) + shift] = at
    start, length, period = lag_scan(code, int(np.bincount(segment).max()))
    start = place[start]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return text[start], start - first[text[start]], length, period


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs``.

    A run is a stretch of at least six words that repeats a cycle at least four times and can't be
    made longer; ``period`` is its smallest cycle.  ``runs`` has start, length and period of each,
    by start and period.  ``collapsed`` has the words that no run holds after its first cycle,
    joined by single spaces.  Null and empty texts have no runs and an empty ``collapsed``; every
    row is taken on its own, so repeated rows have equal results.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            w = Words(chunk.column(1))
            text, start, length, period = find_runs(w.hash, w.first)
            edges = np.zeros(len(w.hash) + 1, np.int64)
            np.add.at(edges, w.first[text] + start + period, 1)
            np.add.at(edges, w.first[text] + start + length, -1)
            kept = np.cumsum(edges)[:-1] == 0
            out = []
            for i, value in enumerate(chunk.column(1).to_pylist()):
                parts, keep = (value or "").encode().split(), kept[w.first[i]:w.first[i + 1]]
                out.append(b" ".join(parts if keep.all() else compress(parts, keep.tolist())))
            offsets = np.searchsorted(text, np.arange(len(chunk) + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([chunk.column(0), pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(collapse, f"doc_id long, runs array<{RUN}>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with most cycles, exactly compared; of equal ones the first.  Null without runs."""
    more = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    return F.reduce(runs, F.lit(None).cast(RUN), lambda best, x: F.when(best.isNull() | more(x, best), x).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the strongest one, and digests of all runs and of
    the collapsed text."""
    found = collapse_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda r: F.concat(line(r), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
