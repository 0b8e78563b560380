"""Put documents into shards of nearly equal bytes.

A size-weighted sample of keys gives quantile boundaries, which cut the key space
into many more ranges than shards.  Ranges that turn out overfull are subdivided.
The exact bytes of each range then decide which shard takes it, largest first.

Keys start with a hash of the text, and boundaries lie between texts, so equal texts share
a shard.  Only a text that overfills a range alone is cut: its keys end with a hash of the id.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import configure, materialize, read_table

ROW_BYTES = 16
#: Low bits of a key, which come from the id.
ID_BITS = 24


@dataclass
class Ranges:
    """Ascending inner boundaries, and for each range its shard and first slot there.

    Holds ``shards x ranges_per_shard`` entries and those from subdividing, whatever
    the number of documents.
    """

    bounds: list[int]
    shard: list[int]
    first_slot: list[int]


def size_of(text: Column) -> Column:
    """Bytes a document takes in a shard; a null text takes only the row's own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def key_of(doc_id: Column, text: Column) -> Column:
    """The 64-bit range key of a document."""
    high = F.shiftleft(F.shiftright(F.xxhash64(text), ID_BITS), ID_BITS)
    return high.bitwiseOR(F.xxhash64(doc_id, F.lit(1)).bitwiseAND((1 << ID_BITS) - 1))


def range_of(key: Column, bounds: list[int]) -> Column:
    """Number of the range that holds ``key``."""
    cuts = np.array(bounds, dtype=np.int64)

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(np.int64), side="right").astype(np.int32))

    return find(key)


def sampled_bounds(rows: DataFrame, total: int, n_ranges: int, sample: int) -> list[int]:
    """Quantiles of the keys by size, from about ``sample`` rows drawn in proportion to size."""
    step = max(1.0, total / sample)
    draw = F.pmod(F.xxhash64("key", "size", F.lit(2)), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(draw < F.col("size") / step).select("key", F.greatest("size", F.lit(step)).alias("weight")).toPandas()
    drawn = drawn.sort_values("key")
    share = drawn["weight"].cumsum().to_numpy() / max(1.0, drawn["weight"].sum())
    at = np.searchsorted(share, np.arange(1, n_ranges) / n_ranges)
    keys = before_text(drawn["key"].to_numpy(np.int64))
    return sorted({int(keys[i]) for i in at if i < len(keys)})


def before_text(key):
    """The smallest key of the same text."""
    return key >> ID_BITS << ID_BITS


def text_cuts(rows: DataFrame, most: float) -> list[int]:
    """Boundaries around each text of over ``most`` bytes, and at even distances within it.

    The sizes of all texts leave room for total / ``most`` of them at most.
    """
    text = F.shiftright("key", ID_BITS)
    large = rows.groupBy(text.alias("text")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).where((F.col("size") > most) & (F.col("n") > 1)).collect()
    cuts = set()
    for r in large:
        parts = int(r["size"] // most) + 1
        cuts.update((r["text"] << ID_BITS) + (i << ID_BITS) // parts for i in range(parts + 1))
    return sorted(c for c in cuts if c < 1 << 63)


def subdivided(bounds: list[int], size: dict[int, int], most: float) -> list[int]:
    """``bounds`` with further cuts, at even distances between texts, in each range of over ``most`` bytes."""
    edges, out = [-(1 << 63), *bounds, 1 << 63], set(bounds)
    for r, n in size.items():
        if n > most:
            parts = min(int(n // most) + 1, edges[r + 1] - edges[r])
            cuts = {before_text(edges[r] + (edges[r + 1] - edges[r]) * i // parts) for i in range(1, parts)}
            out.update(c for c in cuts if c > edges[r])
    return sorted(out)


def plan_ranges(rows: DataFrame, shards: int, ranges_per_shard: int = 32, sample: int = 20_000, rounds: int = 4) -> Ranges:
    """Ranges over ``rows`` (``key``, ``size``) and the shard of each.

    ``sample`` only places the first boundaries; the sizes that decide cover every row.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    most = 1.5 * total / (shards * ranges_per_shard)
    bounds = sorted({*sampled_bounds(rows, total, shards * ranges_per_shard, sample), *text_cuts(rows, most)})
    for i in range(rounds + 1):
        held = {r.range: r for r in rows.groupBy(range_of(F.col("key"), bounds).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
        # A range of one row can't be cut.
        more = subdivided(bounds, {r: x["size"] for r, x in held.items() if x["n"] > 1}, most)
        if more == bounds or i == rounds:
            break
        bounds = more
    shard, first = [0] * (len(bounds) + 1), [0] * (len(bounds) + 1)
    loads = [(0, 0, s) for s in range(shards)]
    for r, x in sorted(held.items(), key=lambda kv: (-kv[1]["size"], kv[0])):
        load, n, s = heapq.heappop(loads)
        shard[r], first[r] = s, n
        heapq.heappush(loads, (load + x["size"], n + x["n"], s))
    return Ranges(bounds, shard, first)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", **plan: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    Slots number each shard's rows without gaps.  Null texts count as no bytes; null ids and
    repeated rows get slots of their own.  Sizes are as equal as the largest row allows.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), size_of(F.col(text_col)).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"), key_of(F.col(id_col), F.col(text_col)).alias("key"),
    ), "shard_keys")
    ranges = plan_ranges(rows, shards, **plan)
    places = docs.sparkSession.createDataFrame(pd.DataFrame({"range": range(len(ranges.shard)), "shard": ranges.shard, "first_slot": ranges.first_slot}),
                                               "range int, shard int, first_slot long")
    in_range = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    return rows.withColumn("range", range_of(F.col("key"), ranges.bounds)).withColumn("nth", in_range) \
        .join(F.broadcast(places), "range") \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int, id_col: str = "doc_id", text_col: str = "text", **plan: int) -> None:
    """Write ``docs`` as Parquet, one ``shard=`` folder for each shard, a file for each range."""
    key = key_of(F.col(id_col), F.col(text_col))
    ranges = plan_ranges(docs.select(key.alias("key"), size_of(F.col(text_col)).alias("size")), shards, **plan)
    shard = F.element_at(F.array(*map(F.lit, ranges.shard)), range_of(key, ranges.bounds) + 1)
    docs.withColumn("shard", shard).repartition("shard", range_of(key, ranges.bounds)).write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    configure(spark)
    placed = assign_shards(read_table(spark, data_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
