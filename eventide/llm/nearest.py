"""Find the nearest vectors through randomly rotated one-bit codes.

A vector's direction from the centre is rotated at random and only the signs are kept.  With one
correction scalar, these bits give an unbiased estimate of its inner product with a query, and a
bound on the estimate's error.  Only vectors whose distance could be small enough by that bound are
measured on the original vectors.

The index is cut into regions of bounded size by a hash of the id.  Each region reads the queries
as a stream, so neither vectors nor queries ever meet whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import configure, materialize, read_table

BITS_PER_COMPONENT = 4
#: Vectors from which the centre is taken.
CENTRE_SAMPLE = 10_000
#: Bytes of vectors in a region, which one task holds.
REGION_BYTES = 1 << 26
#: Standard deviations of the estimate's error that a measured vector may lie off.
ERROR_WIDTH = 3.0
#: Queries and vectors compared at a time.
QUERY_ROWS, VECTOR_ROWS = 256, 8192
ENCODED = "id long, components int, code binary, radius double, fit double, vector binary"


@lru_cache(maxsize=4)
def rotation(components: int) -> np.ndarray:
    """A random matrix with orthonormal columns; its rows give the bits of a code."""
    bits = 64 * -(-BITS_PER_COMPONENT * components // 64)
    return np.linalg.qr(np.random.default_rng(components).standard_normal((bits, components)))[0].astype(np.float32)


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column and their vectors as a matrix, for each length.

    Null and zero vectors and those with null or non-finite components are left out.
    """
    length = np.array(pa.compute.fill_null(pa.compute.list_value_length(column), 0))
    flat = pa.compute.list_flatten(column)
    values = np.array(flat.fill_null(float("nan"))) if len(flat) else np.zeros(0, np.float32)
    start = np.cumsum(length) - length
    for n in np.unique(length[length > 0]):
        rows = np.flatnonzero(length == n)
        matrix = values[start[rows][:, None] + np.arange(n)]
        good = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        yield rows[good], matrix[good]


def directions(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance from the centre, and the rotated direction."""
    moved = vectors.astype(np.float64) - centre
    radius = np.sqrt((moved * moved).sum(axis=1))
    return radius, (moved / np.maximum(radius, 1e-300)[:, None]).astype(np.float32) @ rotation(vectors.shape[1]).T


def encode(vectors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """``id, components, code, radius, fit, vector`` of each vector that can be searched.

    ``fit`` is the inner product of the direction with its own code.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in by_length(batch.column(1)):
                radius, turned = directions(matrix, centres.get(matrix.shape[1], np.zeros(matrix.shape[1])))
                bits = np.packbits(turned > 0, axis=1)
                fit = np.abs(turned).sum(axis=1, dtype=np.float64) / np.sqrt(turned.shape[1])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), pa.array(np.full(len(rows), matrix.shape[1], np.int32)), pa.array([b.tobytes() for b in bits], pa.binary()),
                    pa.array(radius), pa.array(fit), pa.array([v.tobytes() for v in matrix], pa.binary()),
                ], ["id", "components", "code", "radius", "fit", "vector"])

    return vectors.mapInArrow(code, ENCODED)


class Region:
    """Vectors of one length that can be searched, with their codes."""

    def __init__(self, rows: pa.Table, dtype: np.dtype, centre: np.ndarray, k: int) -> None:
        ids, vectors = np.array(rows["id"]), _matrix(rows["vector"], dtype)
        # Of equal vectors, only the first few ids can be among the nearest.
        equal = np.unique(vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True)[1]
        order = np.lexsort((ids, equal))
        start = np.flatnonzero(np.diff(equal[order], prepend=-1))
        keep = np.sort(order[np.arange(len(ids)) - np.repeat(start, np.diff(start, append=len(ids))) <= k])
        self.ids, self.vectors, self.centre, self.k = ids[keep], vectors[keep], centre, k
        self.codes = _matrix(rows["code"], np.uint8)[keep]
        self.radius, self.fit = np.array(rows["radius"])[keep], np.maximum(np.array(rows["fit"])[keep], 1e-9)
        self.error = ERROR_WIDTH * np.sqrt(np.maximum(1 / self.fit**2 - 1, 0) / (8 * self.codes.shape[1] - 1))

    def measure(self, queries: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Squared distances of row pairs."""
        away = self.vectors[at].astype(np.float64) - queries
        return (away * away).sum(axis=-1)

    def nearest(self, asked: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, id and squared distance of the ``k`` nearest of each query, its own id aside."""
        queries = queries.astype(np.float64)
        radius, turned = directions(queries, self.centre)
        limit = np.full(len(asked), np.inf)
        row, ids, far = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for low in range(0, len(self.ids), VECTOR_ROWS):
            part = slice(low, low + VECTOR_ROWS)
            signs = (np.unpackbits(self.codes[part], axis=1).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(turned.shape[1]))
            cosine = (turned @ signs.T) / self.fit[part] + self.error[part]
            size = self.radius[part]**2 + (radius**2)[:, None]
            least = size * (1 - 1e-5) - 2 * radius[:, None] * self.radius[part] * np.minimum(cosine, 1)
            if low == 0 and least.shape[1] > self.k + 1:
                # The most promising vectors give a first limit.
                first = np.argpartition(least, self.k, axis=1)[:, :self.k + 1]
                d = self.measure(queries[:, None], first)
                d[self.ids[first] == asked[:, None]] = np.inf
                limit = np.partition(d, self.k - 1, axis=1)[:, self.k - 1]
            i, j = np.nonzero(least <= limit[:, None])
            j += low
            other = self.ids[j] != asked[i]
            i, j = i[other], j[other]
            d = np.concatenate([self.measure(queries[i[s:s + 65536]], j[s:s + 65536]) for s in range(0, len(i), 65536)] or [far[:0]])
            row, ids, far = np.append(row, i), np.append(ids, self.ids[j]), np.append(far, d)
            order = np.lexsort((ids, far, row))
            row, ids, far = row[order], ids[order], far[order]
            nth = np.arange(len(row)) - np.searchsorted(row, row)
            limit[row[nth == self.k - 1]] = far[nth == self.k - 1]
            row, ids, far = (x[nth < self.k] for x in (row, ids, far))
        return row, ids, far


def _matrix(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Equally long binary values as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` nearest of ``vectors``.

    ``score`` is the Euclidean distance of the original vectors in double precision; ties go to the
    smaller id.  Rows with the query's id are not among its results.  Vectors of another length than
    the query's are not compared with it.  Null and zero vectors, those with null or non-finite
    components, and rows without an id take no part, on either side.  A query without candidates has
    no rows.

    Estimates may miss a neighbour: a vector within the limit is left out with a chance of about one
    in a thousand.
    """
    columns = lambda df: df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    vectors, queries = columns(vectors), columns(queries)
    dtype = np.dtype(np.float32 if vectors.schema["vector"].dataType.elementType.typeName() == "float" else np.float64)
    if dtype == np.float64:
        vectors, queries = (df.withColumn("vector", F.col("vector").cast("array<double>")) for df in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(CENTRE_SAMPLE).toArrow().combine_chunks()
    centres = {m.shape[1]: m.mean(axis=0, dtype=np.float64) for c in sample["vector"].chunks for _, m in by_length(c) if len(m)}

    index = materialize(encode(vectors, centres), "vector_index")
    size = index.agg(F.sum(F.length("vector") + F.length("code"))).first()[0] or 0
    regions = max(-(-size // REGION_BYTES), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    stored = index.withColumn("region", F.pmod(F.xxhash64("id"), F.lit(regions)).cast("int")).withColumn("asked", F.lit(False))
    asked = encode(queries, centres).withColumn("code", F.lit(None).cast("binary")).withColumn("region", F.explode(F.sequence(F.lit(0), F.lit(int(regions) - 1)))).withColumn("asked", F.lit(True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, region, at = [], None, None
        for batch in batches:
            place = np.column_stack([np.array(batch.column(c)) for c in ("region", "components", "asked")])
            edges = np.flatnonzero(np.any(place[1:] != place[:-1], axis=1)) + 1
            for low, high in zip([0, *edges], [*edges, len(place)]):
                rows, (r, components, is_query) = batch.slice(low, high - low), place[low] if len(place) else (None,) * 3
                if (r, components) != at:
                    held, region, at = [], None, (r, components)
                if not is_query:
                    held.append(rows)
                    continue
                if region is None and held:
                    region, held = Region(pa.Table.from_batches(held), dtype, centres.get(int(components), np.zeros(int(components))), k), []
                for s in range(0, len(rows) if region else 0, QUERY_ROWS):
                    some = pa.Table.from_batches([rows.slice(s, QUERY_ROWS)])
                    ids = np.array(some["id"])
                    row, found, far = region.nearest(ids, _matrix(some["vector"], dtype))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(found), pa.array(np.sqrt(far))], ["query_id", "vec_id", "score"])

    both = stored.unionByName(asked).repartition(int(regions), "region").sortWithinPartitions("region", "components", "asked")
    found = both.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    configure(spark)
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
