"""Find benchmark text in training documents by winnowing.

Every run of ``WINDOW`` words has ``WINDOW - GRAM + 1`` word grams; its fingerprint is
the smallest of their hashes.  Equal runs have equal fingerprints at equal places, so a
join of fingerprints finds every shared run, and only those places are compared word by
word.  Everything runs as Spark column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import configure, materialize, read_table

WINDOW = 10
GRAM = 5
#: A fingerprint is a hash with the place of its gram in the low bits; no text has more words.
PLACE_BITS = 30
#: Separators between words, once A-Z are lower case.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once although inner functions read it often."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def span(first: Column | int, last: Column) -> Column:
    """Whole numbers from ``first`` to ``last``; none if ``last`` is smaller."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, NOT_WORD), "")


def folded_words(text: Column) -> Column:
    """As ``words``, but with all letters in lower case, which is faster.  Texts with equal
    words have equal folded words, so this serves to find candidates."""
    # The lower case of a capital sigma depends on its neighbours; a small one stays as it is.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("Σ"), F.lit("σ")))
    return F.array_remove(F.split(lower, NOT_WORD), "")


def _gram(w: Column, i: Column, size: int) -> Column:
    """Hash of ``size`` words from place ``i``, with the place in the low bits."""
    code = F.xxhash64(F.lit(size), *[F.get(w, i + k) for k in range(size)])
    return code.bitwiseAND(-(1 << PLACE_BITS)).bitwiseOR(i.cast("long"))


def fingerprints(w: Column, short: list[int]) -> Column:
    """Fingerprints of all windows of the words ``w``, and of all runs of each length in ``short``."""
    per_window = WINDOW - GRAM + 1

    def smallest(grams: Column) -> Column:
        return F.array_distinct(F.transform(span(0, F.size(grams) - per_window), lambda i: F.least(*[F.get(grams, i + k) for k in range(per_window)])))

    return F.concat(bind(_runs(w, GRAM), smallest), *[_runs(w, n) for n in short])


def _runs(w: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words."""
    return F.transform(span(0, F.size(w) - size), lambda i: _gram(w, i, size))


def _placed(df: DataFrame, key: str, text: Column, short: list[int], place: str) -> DataFrame:
    """A row for each fingerprint: ``key``, its hash, and its place."""
    code = F.explode(bind(folded_words(text), lambda w: fingerprints(w, short))).alias("code")
    return df.select(F.col(key), code).select(key, F.shiftright("code", PLACE_BITS).alias("hash"),
                                              F.col("code").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias(place))


def _item_fingerprints(items: DataFrame, short: list[int]) -> DataFrame:
    """As ``_placed``, but an item shorter than a window has only the run of all its words."""
    out = _placed(items.where(F.size("words") >= WINDOW), "key", F.col("item_text"), [], "item_place")
    for n in short:
        code = bind(folded_words(F.col("item_text")), lambda w: _gram(w, F.lit(0), n))
        out = out.union(items.where(F.size("words") == n).select("key", F.shiftright(code, PLACE_BITS), F.lit(0)))
    return out


def _starts(w: Column, hit: Column) -> Column:
    """Places in the document where a whole window of the item stands, along one alignment."""
    item, shift = hit["words"], hit["shift"]
    size = F.least(F.lit(WINDOW), F.size(item))
    inside = span(F.greatest(F.lit(0), shift), F.least(F.size(item) + shift, F.size(w)) - size)
    return F.filter(inside, lambda i: F.slice(w, i + 1, size) == F.slice(item, i - shift + 1, size))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (ascending places of words that lie in a window of
    some benchmark item) and ``items`` (ids of those items, as sorted strings).

    An item of fewer words than a window is one window; null or empty items match nothing, and
    null or empty documents have no words.  Repeated rows are each reported.
    """
    items = materialize(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("item_text"))
                        .withColumn("words", words(F.col("item_text"))).where(F.size("words") > 0).distinct(), "benchmark_items")
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    wanted = items.withColumn("key", F.struct("item", "words"))
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    wanted = materialize(_item_fingerprints(wanted, short), "benchmark_fingerprints")
    found = _placed(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")), "key", F.col("text"), short, "place")
    hits = found.withColumnRenamed("key", "doc_key").join(wanted, "hash").groupBy("doc_key").agg(F.collect_set(F.struct(
        F.col("key.item").alias("item"), F.col("key.words").alias("words"), (F.col("place") - F.col("item_place")).alias("shift"))).alias("_hits"))

    def extended(w: Column) -> Column:
        return F.filter(F.transform("_hits", lambda h: F.struct(h["item"].alias("item"), _starts(w, h).alias("starts"), F.least(F.lit(WINDOW), F.size(h["words"])).alias("size"))),
                        lambda h: F.size(h["starts"]) > 0)

    none = F.array().cast("array<struct<item:string,starts:array<int>,size:int>>")
    runs = F.when(F.col("_hits").isNull(), none).otherwise(bind(words(F.col(text_col)), extended))
    places = F.flatten(F.transform("_runs", lambda r: F.flatten(F.transform(r["starts"], lambda s: F.sequence(s, s + r["size"] - 1)))))
    return docs.join(hits, docs[id_col].eqNullSafe(hits["doc_key"]), "left").withColumn("_runs", runs).withColumns({
        "n_words": F.size(folded_words(F.col(text_col))).cast("long"),
        "hit_words": F.array_sort(F.array_distinct(places)),
        "items": F.array_sort(F.array_distinct(F.transform("_runs", lambda r: r["item"]))),
    }).drop("doc_key", "_hits", "_runs")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, and which of them repeat benchmark items."""
    configure(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_hit = F.size("hit_words").cast("long")
    return contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
