"""Mine the phrases of each language whose words belong together.

Phrases of two and three words grow from their prefixes.  A phrase is never more frequent than
its prefix, so a pair ``x y`` bounds the score of every phrase ``x y z`` by f(x y) / f(x).  The
search counts three-word phrases for the pairs with the best bounds first, and goes on until no
pair left could still change a language's best phrases.  Most of them are never counted.

Two bit maps of fixed size tell the tasks which pairs are frequent and which are open.  They only
ever let too many phrases through, which the exact counts then remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shingles import LOWER, Words, chunks, scatter
from eventide.session import configure, materialize, read_table

#: Size of a bit map, which every task holds.
MAP_BITS = 27
#: Bytes that end a piece of text; no phrase crosses them.
BREAK = np.zeros(256, dtype=bool)
BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
LINE_FEED = np.where(BREAK, 0x0A, np.arange(256)).astype(np.uint8)
SCALE = 1_000_000


class Pieces:
    """The words of a batch of texts with a key for each word of a language, and its piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array) -> None:
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[int(offsets[0]):int(offsets[-1])]
        plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(LINE_FEED[data])])
        self.words = Words(plain, lower=True)
        names = langs.dictionary_encode()
        self.langs = names.dictionary
        text = np.repeat(np.arange(len(texts)), np.diff(self.words.first))
        self.lang = np.array(names.indices, dtype=np.int64)[text]
        salt = Words(pa.array([f"lang:{n.encode().hex()}" for n in self.langs.to_pylist()], pa.string())).hash
        self.key = scatter(self.words.hash ^ salt[self.lang]) if len(text) else self.words.hash
        self.piece = np.cumsum(BREAK[data])[self.words.start] + text

    def text_at(self, at: np.ndarray) -> pa.Array:
        """The words at these places, with A to Z in lower case."""
        length = self.words.end[at] - self.words.start[at]
        ends = np.cumsum(length)
        byte = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.words.start[at] - ends + length, length)
        data = LOWER[self.words.data[byte]].astype(np.uint8)
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def pair_place(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Place of a pair of words in a bit map."""
    return (first ^ (second << np.uint64(1))) >> np.uint64(64 - MAP_BITS)


def is_set(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bit_map(hashed: DataFrame) -> np.ndarray:
    """A map of 2 to the ``MAP_BITS`` bits with the places that the numbers in ``hashed`` start with."""
    place = hashed.select(F.shiftrightunsigned(hashed.columns[0], 64 - MAP_BITS).alias("place"))
    cells = place.groupBy(F.shiftright("place", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS INT)))").alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    out[np.array(cells["cell"], dtype=np.int64)] = np.array(cells["bits"], dtype=np.int64).view(np.uint64)
    return out


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, key, n`` for every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            p = Pieces(chunk.column(1), chunk.column(0))
            key, at, n = np.unique(p.key, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([p.langs.take(pa.array(p.lang[at])), p.text_at(at), pa.array(key.view(np.int64)), pa.array(n, pa.int64())], ["lang", "word", "key", "n"])

    counts = texts.mapInArrow(count, "lang string, word string, key long, n long")
    return counts.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def count_runs(texts: DataFrame, size: int, wanted) -> DataFrame:
    """``k0, k1, ..., n`` for the runs of ``size`` words within pieces.

    ``wanted`` takes the keys of a batch's words and the first word of each run, and tells which
    runs to count.
    """
    names = [f"k{i}" for i in range(size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            p = Pieces(chunk.column(1), chunk.column(0))
            at = np.flatnonzero(p.piece[size - 1:] == p.piece[:max(0, len(p.piece) - size + 1)])
            at = at[wanted(p.key, at)]
            mixed = p.key[at]
            for i in range(1, size):
                mixed = scatter(mixed) ^ p.key[at + i]
            _, first, n = np.unique(mixed, return_index=True, return_counts=True)
            columns = [pa.array(p.key[at[first] + i].view(np.int64)) for i in range(size)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64())], [*names, "n"])

    counts = texts.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"]))
    return counts.groupBy(*names).agg(F.sum("n").alias("n"))


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts below 10 to the 15."""
    return F.expr(f"({SCALE} * cast({a} AS DECIMAL(15)) * cast({a} AS DECIMAL(15))) div (cast({left} AS DECIMAL(18)) * cast({right} AS DECIMAL(18)))")


def first_rows(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each language, with their ``rank``.

    Each task keeps its own first rows, so only those meet.
    """
    return df.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= n)


def mine_phrases(docs: DataFrame, top: int = 2000, min_count: int = 10, cover: int = 50, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of each language.

    A phrase has two or three words and occurs ``a`` times, at least ``min_count``.  Of its cuts
    in two, the one with the lowest score counts: ``l`` and ``r`` are the counts of its parts, and
    the score is floor(1000000 a a / (l r)).  A pair goes if a frequent phrase of three words that
    holds it has ``cover`` percent of its occurrences.  ``n`` is the number of the language's words.

    A to Z count as lower case.  Null texts have no words, and a null language is ``und``.  Repeated
    rows count as often as they come.  Equal scores are ordered by ``a``, then by the phrase.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words = materialize(count_words(texts), "phrase_words")
    size = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= min_count)

    word_map = bit_map(frequent.select("key"))
    shift = np.uint64(64 - MAP_BITS)
    pairs = count_runs(texts, 2, lambda key, at: is_set(word_map, key[at] >> shift) & is_set(word_map, key[at + 1] >> shift))
    left = frequent.select("lang", F.col("key").alias("k0"), F.col("n").alias("l"))
    right = frequent.select(F.col("key").alias("k1"), F.col("n").alias("r"))
    pairs = pairs.where(F.col("n") >= min_count).withColumnRenamed("n", "a").join(left, "k0").join(right, "k1")
    pairs = pairs.withColumn("score", cut_score("a", "l", "r")).withColumn("bound", F.expr(f"({SCALE} * cast(a AS DECIMAL(18))) div l"))
    pairs = materialize(pairs, "phrase_pairs")
    pair_hash = F.col("k0").bitwiseXOR(F.shiftleft("k1", 1))
    pair_map = bit_map(pairs.select(pair_hash))

    depth = top
    while True:
        # Everything that scores at least ``floor`` is settled in this round.
        depth *= 2
        floor = first_rows(pairs, depth, F.desc("score")).groupBy("lang").agg(F.when(F.max("rank") == depth, F.min("score")).otherwise(0).alias("floor"))
        floor = materialize(floor, "phrase_floor")
        reached = pairs.join(floor, "lang")
        open_map = bit_map(reached.where(F.col("bound") >= F.col("floor")).select(pair_hash))
        found = materialize(_settled(texts, reached, pair_map, open_map, min_count, cover), "phrase_found")
        short = floor.where("floor > 0").join(found.groupBy("lang").count(), "lang", "left").where(F.coalesce("count", F.lit(0)) < top)
        if short.isEmpty():
            break

    name = lambda i: frequent.select(F.col("key").alias(f"k{i}"), F.col("word").alias(f"w{i}"))
    # Ties at the last rank are decided by the phrase, so all of them get their words.
    last = first_rows(found, top, F.desc("score"), F.desc("a")).groupBy("lang").agg(F.min(F.struct("score", "a")).alias("last"))
    best = found.join(last, "lang").where(F.struct("score", "a") >= F.col("last"))
    best = best.join(name(0), "k0").join(name(1), "k1").join(name(2), "k2", "left").withColumn("phrase", F.concat_ws(" ", "w0", "w1", "w2"))
    best = first_rows(best, top, F.desc("score"), F.desc("a"), F.asc("phrase")).join(size, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _settled(texts: DataFrame, pairs: DataFrame, pair_map: np.ndarray, open_map: np.ndarray, min_count: int, cover: int) -> DataFrame:
    """The phrases that score at least their language's ``floor``, without covered pairs.

    Three-word phrases are counted if their first pair is open, or if their last pair is: it may be
    covered by them.
    """

    def wanted(key: np.ndarray, at: np.ndarray) -> np.ndarray:
        first, last = pair_place(key[at], key[at + 1]), pair_place(key[at + 1], key[at + 2])
        return is_set(pair_map, first) & is_set(pair_map, last) & (is_set(open_map, first) | is_set(open_map, last))

    triples = count_runs(texts, 3, wanted).where(F.col("n") >= min_count).withColumnRenamed("n", "a")
    head = pairs.select("lang", "floor", "k0", "k1", F.col("l").alias("x"), F.col("a").alias("xy"))
    tail = pairs.select(F.col("k0").alias("k1"), F.col("k1").alias("k2"), F.col("a").alias("yz"), F.col("r").alias("z"))
    triples = triples.join(head, ["k0", "k1"]).join(tail, ["k1", "k2"])
    cuts = [F.struct(cut_score("a", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")) for k, (l, r) in enumerate([("x", "yz"), ("xy", "z")])]
    triples = materialize(triples.withColumn("cut", F.least(*cuts)), "phrase_triples")
    inside = triples.select("k0", "k1", "a").union(triples.select("k1", "k2", "a")).groupBy("k0", "k1").agg(F.max("a").alias("longest"))
    kept = pairs.where("score >= floor").join(inside, ["k0", "k1"], "left").where(F.coalesce(F.col("longest") * 100 < F.col("a") * cover, F.lit(True)))
    return kept.select("lang", "k0", "k1", F.lit(None).cast("long").alias("k2"), "a", "l", "r", "score").union(
        triples.where("cut.score >= floor").select("lang", "k0", "k1", "k2", "a", "cut.l", "cut.r", "cut.score"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    configure(spark)
    return mine_phrases(read_table(spark, data_dir, "documents"))
