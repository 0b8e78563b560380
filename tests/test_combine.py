"""User combine functions, against plain computation over all values."""

import math
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.combine import Percentiles, extract, merge_summaries, summarize
from eventide.plans.dwell import page_dwell_percentiles
from eventide.session import read_table


def close_to_exact(rows, values_of, names, percents):
    assert {k for k, _ in rows} == set(values_of)
    for key, row in rows:
        values = sorted(values_of[key])
        assert row["views"] == len(values)
        for name, p in zip(names, percents):
            exact = values[-(-p * len(values) // 100) - 1]
            assert abs(row[name] - exact) <= 0.02 * abs(exact), (key, name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_percentiles_are_near_the_exact_ones(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {}
    views = read_table(spark, data_dir, "page_views").where("event_ts IS NOT NULL AND duration_ms IS NOT NULL")
    for r in views.select("page_key", F.to_date("event_ts").alias("day"), "duration_ms").collect():
        exact.setdefault((r.page_key, r.day), []).append(r.duration_ms)
    rows = [((r.page_key, r.day), r) for r in page_dwell_percentiles(spark, data_dir).collect()]
    assert len(rows) == len(exact)
    close_to_exact(rows, exact, ["p50_ms", "p90_ms", "p99_ms"], [50, 90, 99])


def test_signs_zeros_and_null_keys(spark):
    random.seed(5)
    data = [(random.choice(["a", "b", None]), random.choice([0, 1, -1, 7, -2**31, 2**31 - 1, random.randint(-9999, 9999)])) for _ in range(3000)]
    data += [("a", None), ("only nulls", None)]
    exact = {}
    for key, v in data:
        if v is not None:
            exact.setdefault(key, []).append(v)
    combine = Percentiles([0, 1, 50, 100])
    df = spark.createDataFrame(data, "k string, v int").repartition(6)
    got = extract(summarize(df, ["k"], "v", combine), combine, "views long, p0 double, p1 double, p50 double, p100 double")
    close_to_exact([(r.k, r) for r in got.collect()], exact, ["p1", "p50", "p100"], [1, 50, 100])
    assert summarize(df.where("false"), ["k"], "v", combine).count() == 0


class Product:
    """Made up for the test: the product of all values, kept as a logarithm."""

    def create(self):
        return 0.0

    def add(self, accumulator, values):
        return accumulator + sum(math.log(v) for v in values)

    def merge(self, left, right):
        return left + right

    def extract(self, accumulator):
        return (math.exp(accumulator),)

    def dump(self, accumulator):
        return repr(accumulator).encode()

    def load(self, data):
        return float(data)


def test_own_function_over_a_hot_key(spark):
    # One key holds nearly all rows; each task sends one summary of it.
    df = spark.range(1, 20001, numPartitions=40).select(F.when(F.col("id") % 1000 == 0, "rare").otherwise("hot").alias("k"), F.lit(1.001).alias("v"))
    summaries = summarize(df, ["k"], "v", Product())
    got = {r.k: r.product for r in extract(summaries, Product(), "product double").collect()}
    assert got == pytest.approx({"hot": 1.001 ** 19980, "rare": 1.001 ** 20})
    total = merge_summaries(summaries.withColumn("k", F.lit("all")), ["k"], Product())
    assert extract(total, Product(), "product double").first().product == pytest.approx(1.001 ** 20000)
