"""Vector search against brute force, over small made-up vectors."""

import numpy as np

from eventide.llm.nearest import nearest_vectors


def brute(rows, queries, k):
    good = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = set()
    for q in queries:
        if q in good:
            near = sorted((float(np.sqrt(((good[q] - v) ** 2).sum())), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out |= {(q, rank, i, round(d, 9)) for rank, (d, i) in enumerate(near[:k], 1)}
    return out


def test_search_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(48) + 3).astype(np.float32).tolist()) for i in range(1500)]
    same = rows[7][1]
    rows += [(2000 + i, same) for i in range(300)]  # many copies of one vector
    rows += [(3000, None), (3001, []), (3002, [0.0] * 48), (3003, [1.0, None] * 24), (3004, [float("nan")] * 48), (3005, [float("inf")] * 48),
             (3006, [1.0, 2.0]), (3007, [1.0, 3.0]), (3008, [5.0]), (None, same)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    queries = [i for i, _ in rows if i is not None and (i % 40 == 0 or i in (7, 2000, 2299) or i >= 3000)]
    got = {(r[0], r[1], r[2], round(r[3], 9)) for r in nearest_vectors(df, df.where(df.vec_id.isin(queries))).collect()}
    want = brute(rows, queries, 10)
    assert len(got) == len(want)
    assert len({g[::2] for g in got} & {w[::2] for w in want}) >= 0.97 * len(want)
    hot = {w for w in want if w[0] in (7, 2000, 2299) or w[0] >= 3000}
    assert hot <= got


def test_no_vectors_and_doubles(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_vectors(empty, empty).collect() == []
    two = spark.createDataFrame([(1, [1.0, 1e200]), (2, [4.0, 1e200])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(two, two).orderBy("query_id").collect()] == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
