"""Fingerprints of documents that can be subtracted from each other.

A fingerprint is an invertible Bloom lookup sketch of the digests of a text's short
paragraphs: each digest is added to one cell in each of three tables.  Cells of two versions
subtract, which leaves only the paragraphs that differ; cells that hold a single one give it
back, and removing it frees others.  If that stops early, sketches with more cells are tried.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import configure, read_table

#: A paragraph is a line, and long lines are cut at the first white space after 24 characters.
PARAGRAPH = re.compile(r"[^\n]{24}[^\s]*\s?|[^\n]+\n?|\n")
TABLES = 3
#: Cells in each table of a stored fingerprint, and how many times more each retry takes.
CELLS, GROWTH = 6, 4
CHUNK_CHARS = 3_000_000
RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct paragraph digests of each text, one after another, and the text of each."""
    split = [PARAGRAPH.findall(t) for t in texts]
    keys = np.fromiter((xxhash.xxh3_64_intdigest(p) for ps in split for p in ps), np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(ps) for ps in split])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new]


def _cells(keys: np.ndarray, owner: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each key in each table."""
    seeds = np.arange(1, TABLES + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    place = (_mix(keys[None, :] + seeds) % np.uint64(cells)).astype(np.int64)
    return (owner[None, :] * TABLES + np.arange(TABLES)[:, None]) * cells + place


def sketch(keys: np.ndarray, owner: np.ndarray, n: int, cells: int) -> np.ndarray:
    """Sketches of ``n`` texts: for each cell the count, the sum of keys and of their checks."""
    out = np.zeros((3, n * TABLES * cells), np.uint64)
    at = _cells(keys, owner, cells)
    for row in at:
        out[0] += np.bincount(row, minlength=out.shape[1]).astype(np.uint64)
        np.add.at(out[1], row, keys)
        np.add.at(out[2], row, _mix(~keys))
    return out.reshape(3, n, TABLES * cells)


def peel(difference: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What subtracted sketches hold: keys, the pair of each, its sign (1: only in the first
    text), and for each pair whether everything was recovered."""
    _, n, width = difference.shape
    flat, cells, found = difference.reshape(3, -1).copy(), width // TABLES, []
    at = np.arange(flat.shape[1])
    one, minus = np.uint64(1), np.uint64(2 ** 64 - 1)
    while len(at):
        count = flat[0, at]
        at = at[(count == one) | (count == minus)]
        sign = flat[0, at]
        keys = flat[1, at] * sign
        pure = flat[2, at] == _mix(~keys) * sign
        keys, sign, owner = keys[pure], sign[pure], at[pure] // width
        # A key can be alone in several of its cells.
        _, first = np.unique(_mix(keys) ^ _mix(owner.astype(np.uint64)), return_index=True)
        keys, sign, owner = keys[first], sign[first], owner[first]
        found.append((keys, owner, sign == one))
        touched = _cells(keys, owner, cells)
        for row in touched:
            np.subtract.at(flat[0], row, sign)
            np.subtract.at(flat[1], row, keys * sign)
            np.subtract.at(flat[2], row, _mix(~keys) * sign)
        at = touched.ravel()
    keys, owner, sign = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool))
    return keys, owner, np.where(sign, 1, -1), ~flat.reshape(3, n, width).any(axis=(0, 2))


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The paragraph digests in which the texts of ``n`` pairs differ: keys, pair and sign.

    ``a`` and ``b`` are the digests of the first and second texts.  Pairs that can't be
    recovered are sketched again with ``GROWTH`` times the cells.
    """
    keys, owner, sign, done = peel(sketch(*a, n, cells) - sketch(*b, n, cells))
    if done.all():
        return keys, owner, sign
    again = np.flatnonzero(~done)
    renumber = np.full(n, -1)
    renumber[again] = np.arange(len(again))
    rest = [(k[renumber[o] >= 0], renumber[o][renumber[o] >= 0]) for k, o in (a, b)]
    more_keys, more_owner, more_sign = differences(*rest, len(again), cells * GROWTH)
    kept = done[owner]
    return np.concatenate([keys[kept], more_keys]), np.concatenate([owner[kept], again[more_owner]]), np.concatenate([sign[kept], more_sign])


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """The share of paragraphs that each pair has in common, from 0 to 1; 1 for two empty texts."""
    _, owner, _ = differences(a, b, n)
    both = np.bincount(a[1], minlength=n) + np.bincount(b[1], minlength=n)
    return 1 - np.bincount(owner, minlength=n) / np.maximum(both, 1)


def written(sketches: np.ndarray) -> list[str]:
    """Sketches as text: 16-bit counts, 64-bit sums and 32-bit checks of their cells, in base 64."""
    counts, sums, checks = sketches[0].astype("<u2"), sketches[1].astype("<u8"), sketches[2].astype("<u4")
    return [base64.b64encode(c.tobytes() + s.tobytes() + k.tobytes()).decode() for c, s, k in zip(counts, sums, checks)]


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Results for all rows but the last, which only follows."""
    texts, n = rows["text"].tolist(), len(rows) - 1
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    keys, owner = digests(texts)
    own, after = (keys[owner < n], owner[owner < n]), (keys[owner > 0], owner[owner > 0] - 1)
    new = digests(changed)
    return pd.DataFrame({
        "doc_id": rows["doc_id"].iloc[:n], "n_chars": [len(t) for t in texts[:n]], "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
        "fingerprint": written(sketch(*own, n, CELLS)), "edited_fingerprint": written(sketch(*new, n, CELLS)),
        "near_edited": likeness(own, new, n), "near_next": likeness(own, after, n),
    })


def compare_with_edits(docs: DataFrame, ranges: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document and of its edited text, and how alike documents are.

    A document is compared with its text as ``edited`` by the next document in order of the
    id, and with that next document; the first follows the last.  Null texts are empty; null
    ids come first; rows with equal ids are ordered by their text.  Documents are dealt to
    ``ranges`` ranges of ids (by default two for each shuffle partition), and the first
    document of each range is also sent to the range before it.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    first, cuts = docs.agg(F.min(order), F.percentile_approx(order, shares, 20 * ranges)).first()
    cuts = sorted(set(cuts or []) - {first})
    numbers = np.array(cuts, dtype=np.int64)

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        """Each id's range, then minus one minus each range in which it only follows."""
        at = np.searchsorted(numbers, ids.to_numpy(np.int64), side="right")
        starts = np.isin(ids, numbers)
        return pd.Series([[r] + [-r] * s + [-len(numbers) - 1] * (i == first) for r, s, i in zip(at.tolist(), starts.tolist(), ids.tolist())])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            chars = frame["text"].str.len().cumsum() // CHUNK_CHARS
            for _, part in frame.groupby(chars):
                rows = pd.concat([*held, part], ignore_index=True)
                # A following row ends its range; others with the same id are spare.
                rows = rows[~(rows["follows"] & rows["follows"].shift(fill_value=False))]
                held = [rows.iloc[-1:]]
                if len(rows) > 1:
                    yield _compare(rows)[~rows["follows"].iloc[:-1].to_numpy()]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), order.alias("order"))
    rows = rows.withColumn("place", F.explode(places("order"))).select(
        "doc_id", "text", "order", (F.col("place") < 0).alias("follows"), F.when(F.col("place") < 0, -F.col("place") - 1).otherwise(F.col("place")).alias("range"))
    return rows.repartition("range").sortWithinPartitions("range", "follows", "order", F.xxhash64("text")).mapInPandas(compare, RESULT)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    configure(spark)
    return compare_with_edits(read_table(spark, data_dir, "documents"))
