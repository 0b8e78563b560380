"""Groups of texts whose word shingles have a Jaccard similarity of at least 0.75.

The Jaccard distance is a metric, so a pivot's distances bound those between other texts.
The join is exact and works in steps that each leave less to compare:

1.  Each text's rarest quarter of shingles is posted.  Texts that link share some of these.
    Texts that share enough of them, or a shingle posted by very many, fall into one region.
2.  A region too large for a task is cut into Voronoi cells around pivots.  A text near a
    border goes to each cell that could hold a partner by the triangle inequality.  Cells
    that are still too large are cut again.
3.  Within a region, texts are compared with one pivot after another, until the distances
    leave no unlinked pair in question.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.shingles import Words, chunks
from eventide.session import configure, materialize, read_table, small_batches

SHINGLE = 5
#: Texts link when NUMERATOR / DENOMINATOR of their union is common.
NUMERATOR, DENOMINATOR = 3, 4
REACH = 1 - NUMERATOR / DENOMINATOR
#: A shingle that more distinct texts post is frequent: it is posted last, and joins all that post it.
FREQUENT = 48
#: The most frequent shingles that every task knows, 16 bytes each.  Others keep their place in
#: the order, which costs time and changes no result.
KNOWN_FREQUENT = 1_000_000
#: Shingles with a hash below this share of the range are counted in all texts; they are posted
#: first.  The others are counted only in texts that have too few rare ones among these.
COUNTED = np.uint64(int(0.4 * 2 ** 64))
#: Low bits of a node that hold the size of its set; larger sets count as this large.
SIZE_BITS = 20
LARGEST = (1 << SIZE_BITS) - 1
#: Shingles that one task takes for a region.
REGION_SHINGLES = 8_000_000
#: Size of the bit map of texts in regions, which every executor holds for a while.
FILTER_BITS = 25


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; one of all words if there are fewer than five."""
    words = Words(texts, lower=True)
    runs = words.runs(SHINGLE)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE:
            s = np.sort(runs[a:b - SHINGLE + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        else:
            # Told apart from longer runs by the number of words.
            out.append(np.array([hash((b - a, *words.hash[a:b].tolist())) & (2 ** 64 - 1)], dtype=np.uint64) if b > a else np.empty(0, np.uint64))
    return out


def nodes_of(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A node for each set, which holds its size in the low bits, and a second digest of it."""
    size = np.array([min(len(s), LARGEST) for s in sets], dtype=np.uint64)
    total = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
    check = np.array([np.bitwise_xor.reduce(s * (s >> np.uint64(7) | np.uint64(1))) if len(s) else 0 for s in sets], dtype=np.uint64)
    return ((total * np.uint64(0x9E3779B97F4A7C15)) & ~np.uint64(LARGEST) | size).view(np.int64), check.view(np.int64)


def _dealt(values: np.ndarray, by: np.ndarray, buckets: int) -> tuple[list[int], list[bytes]]:
    """``values`` as bytes for each bucket of the hashes ``by``."""
    bucket = by % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))[:-1]
    parts = [(i, p.tobytes()) for i, p in enumerate(np.split(values[order], ends)) if len(p)]
    return [i for i, _ in parts], [p for _, p in parts]


def _n_posted(s: np.ndarray) -> int:
    """How many shingles of a set a text which links to it can't all lack."""
    return len(s) - -(-len(s) * NUMERATOR // DENOMINATOR) + 1


def _known(s: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles of a set are among the sorted ``frequent`` ones, and their places there."""
    if not len(frequent):
        return np.zeros(len(s), bool), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
    known = frequent[at] == s
    return known, at[known]


def _posted(s: np.ndarray, frequent: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The shingles that a set posts: frequent ones come last, those in the most ``texts`` at the end."""
    known, at = _known(s, frequent)
    return np.concatenate([s[~known], s[known][np.argsort(texts[at], kind="stable")]])[:_n_posted(s)]


def _least_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Posted shingles that linked sets of sizes ``a`` and ``b`` share at least."""
    common = -(-(a + b) * NUMERATOR // (NUMERATOR + DENOMINATOR))
    return np.where(np.maximum(a, b) >= LARGEST, 1, common - -(-np.maximum(a, b) * NUMERATOR // DENOMINATOR) + 1)


def meetings(tokens: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of nodes that post the same shingle and how often; 0 if a frequent one joins them."""
    order = np.lexsort((nodes, tokens))
    tokens, nodes = tokens[order], nodes[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])
    tokens, nodes = tokens[new], nodes[new]
    start = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.empty(0, np.int64)
    length = np.diff(start, append=len(tokens))
    a, b, joined = [], [], []
    for n in np.unique(length[length > 1]):
        rows = nodes[start[length == n][:, None] + np.arange(n)]
        i, j = np.triu_indices(n, 1) if n <= FREQUENT else (np.zeros(n - 1, np.int64), np.arange(1, n))
        a.append(rows[:, i].ravel())
        b.append(rows[:, j].ravel())
        joined.append(np.full(len(a[-1]), n > FREQUENT))
    if not a:
        return nodes[:0], nodes[:0], nodes[:0]
    pairs = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b), "joined": np.concatenate(joined)})
    sizes = pairs["a"] & LARGEST, pairs["b"] & LARGEST
    pairs = pairs[pairs["joined"] | (np.minimum(*sizes) * DENOMINATOR >= np.maximum(*sizes) * NUMERATOR)]
    counts = pairs.groupby(["a", "b"])["joined"].agg(["size", "max"]).reset_index()
    return counts["a"].to_numpy(), counts["b"].to_numpy(), np.where(counts["max"], 0, counts["size"])


def similarity(s: np.ndarray, tokens: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Common and joint shingles of ``s`` and each set, given as ``tokens`` with their ``owner``."""
    at = np.minimum(np.searchsorted(s, tokens), len(s) - 1)
    common = np.bincount(owner[s[at] == tokens], minlength=len(sizes))
    return np.stack([common, len(s) + sizes - common])


def link_region(sets: list[np.ndarray]) -> np.ndarray:
    """The component of each set of a region, named by one of its members."""
    group, gained = np.arange(len(sets)), True
    active = np.arange(len(sets))
    while len(active) > 1 and len(np.unique(group[active])) > 1:
        # A pivot of the largest group gathers many texts at once.  When that brings nothing more,
        # pivots of the smallest group settle the texts that stand apart.
        names, inverse, count = np.unique(group[active], return_inverse=True, return_counts=True)
        at = int(np.flatnonzero(inverse == (count.argmax() if gained else count.argmin()))[0])
        pivot, active = active[at], np.delete(active, at)
        sizes = np.array([len(sets[i]) for i in active])
        common, joint = similarity(sets[pivot], np.concatenate([sets[i] for i in active]), np.repeat(np.arange(len(active)), sizes), sizes)
        linked = common * DENOMINATOR >= joint * NUMERATOR
        reached = np.setdiff1d(group[active[linked]], group[pivot])
        gained = len(reached) > 0
        group[np.isin(group, reached)] = group[pivot]
        distance = 1 - common / joint
        outside = distance[~linked]
        # A linked text stays only if it could reach one that isn't.
        active = active[~linked | (distance >= outside.min(initial=2) - REACH - 1e-9)]
    return group


def _regions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole regions from frames sorted by region."""
    held = pd.DataFrame()
    for frame in frames:
        held = pd.concat([held, frame], ignore_index=True)
        last = held["region"] == held["region"].iloc[-1]
        yield from (rows for _, rows in held[~last].groupby("region"))
        held = held[last]
    if len(held):
        yield held


def _link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _regions(frames):
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        nodes = rows["node"].to_numpy()
        yield pd.DataFrame({"a": nodes, "b": nodes[link_region(sets)]})


def _cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of each Voronoi cell that a text belongs to or could reach into."""
    for frame in frames:
        at, cell = [], []
        for i, (s, pivots) in enumerate(zip(frame["shingles"], frame["pivots"])):
            s = np.frombuffer(s, np.uint64)
            near = [1 - (c := len(np.intersect1d(s, p := np.frombuffer(x, np.uint64), assume_unique=True))) / (len(s) + len(p) - c) for x in pivots]
            home = min(near)
            cells = [k for k, d in enumerate(near) if d < 1 and d <= home + 2 * REACH + 1e-9]
            # Texts that share nothing with any pivot, and those that could reach such a text.
            cells += [len(near)] * (home >= 1 - 2 * REACH - 1e-9)
            at += [i] * len(cells)
            cell += cells
        out = frame.iloc[at].drop(columns="pivots")
        yield out.assign(region=pd.util.hash_array(out["region"].to_numpy().astype(np.int64)).view(np.int64) * 31 + np.array(cell, dtype=np.int64))


def divide(members: DataFrame, sizes: DataFrame, most: int, pivots: int = 16) -> DataFrame:
    """``members`` (``node, region, n_shingles, shingles``) with every region of more than ``most``
    shingles cut into Voronoi cells, again and again.

    ``sizes`` has the ``total`` shingles and number of ``members`` of each region.  A region that
    pivots don't make smaller is compared in pairs of blocks.
    """
    done = []
    while True:
        large = materialize(sizes.where((F.col("total") > most) & (F.col("members") > 2)), "large_regions")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, members)
        done.append(members.join(large, "region", "left_anti").select(*members.columns))
        inside = materialize(members.join(large, "region"), "large_region_sets")
        chosen = inside.where(F.pmod(F.xxhash64("node", "region"), F.col("members")) < pivots) \
            .groupBy("region").agg(F.slice(F.collect_list("shingles"), 1, 2 * pivots).alias("pivots"))
        before = large.agg(F.max("total")).first()[0]
        members = materialize(inside.join(chosen, "region").select(*members.columns, "pivots").mapInPandas(_cells, members.schema), "region_cells")
        sizes = region_sizes(members)
        after = sizes.agg(F.max("total")).first()[0]
        if after is None or after > 0.9 * before or not large.join(chosen, "region", "left_anti").isEmpty():
            return reduce(DataFrame.unionByName, done, _block_pairs(inside, most).select(*members.columns))


def region_sizes(members: DataFrame) -> DataFrame:
    """The number of texts and of their shingles in each region."""
    return members.groupBy("region").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("members"))


def _block_pairs(inside: DataFrame, most: int) -> DataFrame:
    """Regions for each pair of blocks of half the permitted size."""
    blocks = F.ceil(F.col("total") * 3 / most).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(5)), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, F.col("own")).alias("i"), F.greatest(k, F.col("own")).alias("j")))
    return inside.withColumns({"blocks": blocks, "own": own}).withColumn("pair", F.explode(pairs)).withColumn("region", F.xxhash64("region", "pair"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links.  Null, empty and blank texts have no
    shingles and stand alone.  Equal texts link, repeated rows included.  Rows without an id link
    like others, but name a component only with null, if no row in it has an id.
    """
    # All texts are read here; what is returned only joins what was found.
    with small_batches(docs.sparkSession):
        return _groups(docs, id_col, text_col, region_shingles)


def _groups(docs: DataFrame, id_col: str, text_col: str, region_shingles: int) -> DataFrame:
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("row", F.coalesce("doc_id", F.xxhash64("text")))
    signed = materialize(docs.mapInArrow(_signer(buckets), "doc_id long, row long, n_shingles long, node long, check long, bucket int, tokens binary"), "shingle_sets")
    frequent, n_texts = _frequent(signed.where("bucket IS NOT NULL").select("bucket", "tokens"))
    # Texts of mostly frequent shingles would otherwise post, and be joined by, ones never counted.
    more = _frequent(docs.mapInArrow(_uncounted(buckets, frequent), "bucket int, tokens binary"))
    frequent, n_texts = np.concatenate([frequent, more[0]]), np.concatenate([n_texts, more[1]])

    least_shared = F.pandas_udf(lambda a, b: pd.Series(_least_shared(a.to_numpy() & LARGEST, b.to_numpy() & LARGEST)), "long")
    met = docs.mapInArrow(_poster(buckets, frequent, n_texts), "bucket int, postings binary").groupBy("bucket").applyInPandas(_meet, "a long, b long, n long") \
        .groupBy("a", "b").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    regions = connected_components(met.where((F.col("least") == 0) | (F.col("n") >= least_shared("a", "b"))).select("a", "b"))

    texts = signed.where("bucket IS NULL").withColumn("set", F.when(F.col("n_shingles") > 0, F.xxhash64("node", "check")))
    sets = texts.where("set IS NOT NULL").groupBy("node", "set").agg(F.min("row").alias("row"), F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"))
    members = materialize(sets.join(regions.withColumnRenamed("root", "region"), "node"), "region_members")
    # Most texts are in no region; a bit map of fixed size keeps them from being shuffled.
    inside = mark_in_bit_map(docs, "row", bit_map(members, "row"), "marked").where("marked").select("row", "text").join(members.select("row", "set", "region"), "row").select("set", "text", "region") \
        .mapInArrow(_attach, "node long, region long, n_shingles long, shingles binary")
    inside = divide(inside, region_sizes(members), region_shingles)
    links = inside.repartition("region").sortWithinPartitions("region", "node").mapInPandas(_link, "a long, b long")
    roots = connected_components(links.where("a != b"))

    named = roots.join(members.select(F.col("set").alias("node"), "least_id"), "node")
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = roots.join(names, "root").select(F.col("node").alias("set"), "component_id", F.lit(True).alias("linked"))
    alone = sets.select("set", "least_id")
    ids = alone.join(linked, "set", "left").select("set", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("least_id")).alias("component_id"))
    return texts.join(ids, "set", "left").select("doc_id", "n_shingles", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _bit(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS)) + 1


def bit_map(rows: DataFrame, column: str) -> DataFrame:
    """A bit map of ``FILTER_BITS`` bits, in parts of 4 KB, with those of all values of ``column`` set."""
    parts = rows.select(_bit(F.col(column)).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits"))
    return materialize(parts, "bit_map")


def mark_in_bit_map(rows: DataFrame, column: str, bits: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a column that says whether the value's bit is set: always for those put in, and
    rarely for others."""
    at = F.bitmap_bit_position(_bit(F.col(column))).cast("int")
    byte = F.conv(F.hex(F.substr("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_part", F.bitmap_bucket_number(_bit(F.col(column)))).join(F.broadcast(bits), "_part", "left")
    return marked.select(*rows.columns, F.coalesce(F.getbit(byte, at.bitwiseAND(7)) == 1, F.lit(False)).alias(mark))


def _signer(buckets: int):
    """Rows for each text, and for each bucket the shingles to count."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 5 + [pa.int32(), pa.binary()]
        for chunk in chunks(batches):
            sets = shingle_sets(chunk.column(1))
            node, check = nodes_of(sets)
            _, first = np.unique(node, return_index=True)
            counted = np.concatenate([s[:np.searchsorted(s, COUNTED)] for s in (sets[i] for i in first)])
            bucket, tokens = _dealt(counted, counted, buckets)
            n, m = len(chunk), len(bucket)
            of_text = [chunk.column(0).to_pylist(), chunk.column(2).to_pylist(), [len(s) for s in sets], node.tolist(), check.tolist()]
            columns = [c + [None] * m for c in of_text] + [[None] * n + bucket, [None] * n + tokens]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "row", "n_shingles", "node", "check", "bucket", "tokens"])

    return sign


def _frequent(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The frequent shingles of all buckets, sorted, and how many texts have each."""
    counts = tokens.groupBy("bucket").applyInPandas(_count, "token long, n long")
    most = counts.orderBy(F.desc("n"), "token").limit(KNOWN_FREQUENT).toArrow()
    token, n = most["token"].to_numpy().view(np.uint64), most["n"].to_numpy()
    order = np.argsort(token)
    return token[order], n[order]


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """The frequent shingles of a bucket."""
    token, n = np.unique(np.frombuffer(b"".join(rows["tokens"]), np.uint64), return_counts=True)
    return pd.DataFrame({"token": token[n > FREQUENT].view(np.int64), "n": n[n > FREQUENT]})


def _uncounted(buckets: int, frequent: np.ndarray):
    """For each bucket, the shingles not counted yet of texts that have to post some of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = shingle_sets(chunk.column(1))
            _, first = np.unique(nodes_of(sets)[0], return_index=True)
            rest = [np.empty(0, np.uint64)]
            for s in (sets[i] for i in first if len(sets[i])):
                n = np.searchsorted(s, COUNTED)
                if n - _known(s[:n], frequent)[0].sum() < _n_posted(s):
                    rest.append(s[n:])
            tokens = np.concatenate(rest)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(_dealt(tokens, tokens, buckets), (pa.int32(), pa.binary()))], ["bucket", "tokens"])

    return count


def _poster(buckets: int, frequent: np.ndarray, n_texts: np.ndarray):
    """The posted shingles of distinct sets, with their nodes, for each bucket."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = shingle_sets(chunk.column(1))
            node, _ = nodes_of(sets)
            _, first = np.unique(node, return_index=True)
            posted = [_posted(sets[i], frequent, n_texts) if len(sets[i]) else sets[i] for i in first]
            tokens = np.concatenate(posted)
            pairs = np.column_stack([tokens, np.repeat(node[first].view(np.uint64), [len(p) for p in posted])])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(_dealt(pairs, tokens, buckets), (pa.int32(), pa.binary()))], ["bucket", "postings"])

    return post


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """The meetings of a bucket."""
    pairs = np.frombuffer(b"".join(rows["postings"]), np.uint64).reshape(-1, 2)
    return pd.DataFrame(dict(zip("abn", meetings(pairs[:, 0], pairs[:, 1].view(np.int64)))))


def _attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text."""
    for chunk in chunks(batches):
        sets = shingle_sets(chunk.column(1))
        columns = [chunk.column(0), chunk.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["node", "region", "n_shingles", "shingles"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    configure(spark)
    return similar_groups(read_table(spark, data_dir, "documents"))
