"""Remove passages that an earlier document already has.

A window of 13 words is sent to a shard by the smallest hash among its five-word grams, so
equal windows meet.  Neighbouring windows with the same smallest gram travel as one segment.
Each shard indexes its segments in a compressed full-text index and searches it backwards for
every window; the range of matches tells the earliest document that has it.

Windows that occur once needn't travel.  A bit map of fixed size, filled from the windows of all
documents, keeps most of them back.  It only ever lets too many through.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.fm_index import FMIndex
from eventide.llm.shingles import Words, chunks
from eventide.session import configure, materialize, read_table

WINDOW, GRAM = 13, 5
#: Windows that can share a smallest gram, and the words they span.
SHARED = WINDOW - GRAM + 1
SEGMENT = np.dtype([("doc", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("words", "<u4", WINDOW + SHARED - 1)])
#: Size of the bit map of repeated windows, which every task holds.
FILTER_BITS = 27
#: Windows that one index is to hold.
INDEX_WINDOWS = 50_000
NO_ID = -(1 << 63)
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


class Windows:
    """The windows of a batch: first word, text, own hash, and place and hash of the smallest gram."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words(texts)
        count = np.maximum(np.diff(self.words.first) - WINDOW + 1, 0)
        self.text = np.repeat(np.arange(len(count)), count)
        self.at = np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.words.first[:-1], count)
        self.hash = self.words.runs(WINDOW)[self.at]
        grams = self.words.runs(GRAM)
        self.gram, self.place = grams[self.at], self.at.copy()
        for k in range(1, SHARED):
            other = grams[self.at + k]
            less = other < self.gram
            self.gram[less] = other[less]
            self.place[less] = self.at[less] + k


def repeated_windows(docs: DataFrame, shards_log2: int) -> tuple[np.ndarray, int]:
    """The bit map of windows that two documents have, and about how many windows it lets through."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            w = Windows(chunk.column(1))
            order = np.argsort(w.hash, kind="stable")
            code, text = w.hash[order], w.text[order]
            # A window is sent once, and once more if another text of the chunk has it too.
            first = np.concatenate([[True], code[1:] != code[:-1]])[:len(code)]
            second = ~first & (text != np.concatenate([text[:1], text[:-1]]))
            code = code[first | second]
            # The shard stands for the first bits of a code, so 32 more are enough.
            shard, codes = split((code << np.uint64(shards_log2) >> np.uint64(32)).astype(np.uint32), code >> np.uint64(64 - shards_log2), 1 << shards_log2)
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(codes, pa.binary())], ["shard", "codes"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """This shard's part of the bit map."""
        code, n = np.unique(np.frombuffer(b"".join(rows["codes"]), np.uint32), return_counts=True)
        bits = np.zeros(1 << (FILTER_BITS - shards_log2), dtype=bool)
        bits[code[n > 1] >> np.uint32(32 + shards_log2 - FILTER_BITS)] = True
        passed = int(n[n > 1].sum() + (n == 1).sum() * bits.mean())
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()], "passed": [passed]})

    out = np.zeros((1 << shards_log2, (1 << (FILTER_BITS - shards_log2)) // 8), np.uint8)
    total = 0
    for r in docs.mapInArrow(post, "shard int, codes binary").groupBy("shard").applyInPandas(count, "shard int, bits binary, passed long").toLocalIterator():
        out[r["shard"]] = np.frombuffer(r["bits"], np.uint8)
        total += r["passed"]
    return out.ravel(), total


def split(values: np.ndarray, shard: np.ndarray, shards: int) -> tuple[list[int], list[bytes]]:
    """``values`` as bytes for each shard that has some."""
    order = np.argsort(shard, kind="stable")
    ends = np.cumsum(np.bincount(shard.astype(np.int64), minlength=shards))[:-1]
    parts = [(i, p.tobytes()) for i, p in enumerate(np.split(values[order], ends)) if len(p)]
    return [i for i, _ in parts], [p for _, p in parts]


def segments(w: Windows, ids: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments of the windows that are in the bit map, and the smallest gram of each."""
    bit = w.hash >> np.uint64(64 - FILTER_BITS)
    keep = (repeated[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
    at, place, text, gram = w.at[keep], w.place[keep], w.text[keep], w.gram[keep]
    start = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)])[:len(at)])
    out = np.zeros(len(start), SEGMENT)
    out["doc"], out["start"] = ids[text[start]], at[start] - w.words.first[text[start]]
    out["windows"] = np.diff(start, append=len(at))
    codes = np.append((w.words.hash >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.zeros(WINDOW + SHARED, np.uint32))
    words = codes[at[start][:, None] + np.arange(WINDOW + SHARED - 1)]
    words[np.arange(WINDOW + SHARED - 1) >= out["windows"][:, None] + WINDOW - 1] = 0
    out["words"] = words
    return out, gram[start]


def earliest(content: np.ndarray, windows: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each window of each distinct segment, the smallest document in which it starts.

    ``content`` has the words of each segment, padded with 0, and ``doc`` its smallest document.
    """
    used = np.pad(content, ((0, 0), (0, 1)))
    inside = np.arange(used.shape[1]) <= (windows + WINDOW - 1)[:, None]
    _, text = np.unique(np.append(used[inside], 0), return_inverse=True)
    text = text[:-1]
    owner = np.repeat(np.arange(len(content)), inside.sum(axis=1))
    index = FMIndex(text)
    start = np.cumsum(inside.sum(axis=1)) - inside.sum(axis=1)
    segment = np.repeat(np.arange(len(content)), windows)
    nth = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    low, high = index.search(text[(start[segment] + nth)[:, None] + np.arange(WINDOW)])
    # Ranges of different windows don't overlap.
    ranges, inverse = np.unique(low, return_inverse=True)
    ends = np.zeros(len(ranges), np.int64)
    ends[inverse] = high
    docs = np.append(doc[owner[index.suffixes]], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(docs, np.column_stack([ranges, ends]).ravel())[::2]
    out = np.full((len(content), SHARED), np.iinfo(np.int64).max)
    out[segment, nth] = least[inverse]
    return out


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """First words of a shard's windows that start in an earlier document too, by document."""
    found = np.frombuffer(b"".join(rows["segments"]), SEGMENT)
    _, first, which = np.unique(np.ascontiguousarray(found["words"]).view(f"V{4 * (WINDOW + SHARED - 1)}").ravel(), return_index=True, return_inverse=True)
    doc = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(doc, which, found["doc"])
    late = earliest(found["words"][first], found["windows"][first], doc)[which] < found["doc"][:, None]
    late &= np.arange(SHARED) < found["windows"][:, None]
    row, nth = np.nonzero(late)
    ids, starts = found["doc"][row], (found["start"][row] + nth).astype("<i4")
    order = np.argsort(ids, kind="stable")
    ids, starts = ids[order], starts[order]
    edge = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[:len(ids)])
    return pd.DataFrame({"order": ids[edge], "starts": [p.tobytes() for p in np.split(starts, edge[1:])] if len(edge) else []})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        n_words, n_removed, kept = [], [], []
        for text, parts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = (text or "").encode().split()
            n_words.append(len(words))
            if parts:
                edges = np.zeros(len(words) + WINDOW + 1, np.int64)
                starts = np.frombuffer(b"".join(parts), "<i4")
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + WINDOW, -1)
                words = list(compress(words, (np.cumsum(edges)[:len(words)] == 0).tolist()))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each row of ``docs``.

    A word goes if a window of 13 words that covers it also starts in a document with a smaller
    id.  The kept words are joined by single spaces.  Null texts have no words.  Rows with equal
    ids are one document in this; rows without an id come before all others.
    """
    shards_log2 = max(4, (2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    shards_log2 = min(shards_log2, FILTER_BITS - 3)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).withColumn("order", F.coalesce("doc_id", F.lit(NO_ID)))
    repeated, passed = repeated_windows(docs, shards_log2)
    # Small indexes fit a processor's cache; their number follows the data.
    indexes = 1 << max(4, (passed // INDEX_WINDOWS).bit_length())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found, gram = segments(Windows(chunk.column(1)), np.array(chunk.column(2)), repeated)
            shard, parts = split(found, gram % np.uint64(indexes), indexes)
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(parts, pa.binary())], ["shard", "segments"])

    late = docs.mapInArrow(cut, "shard int, segments binary").groupBy("shard").applyInPandas(_search, "order long, starts binary")
    late = materialize(late.groupBy("order").agg(F.collect_list("starts").alias("starts")), "repeated_windows")
    return docs.join(late, "order", "left").select("doc_id", "text", "starts").mapInArrow(_remove, RESULT)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    configure(spark)
    return without_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
