"""Property tests with generated inputs, one Spark job per example."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.hashing import hash_bucket, java_string_hash
from eventide.operators.tables import latest_value_table
from tests import simulate as sim

texts = st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_string_hash_matches_polynomial(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    got = [(r.h, r.b) for r in df.select(java_string_hash("value").alias("h"), hash_bucket("value").alias("b")).collect()]
    assert got == [(sim.java_hash(v), sim.bucket(v)) for v in values]


changes = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 5)),        # member
        st.integers(0, 20),                             # last_modified (ties likely)
        st.sampled_from(["UPSERT", "UPSERT", "DELETE"]),
        st.text(max_size=3),
    ),
    min_size=1, max_size=80,
)


@settings(max_examples=6, deadline=None)
@given(changes)
def test_latest_value_table_rule(spark, rows):
    numbered = [(m, t, seq, op, name) for seq, (m, t, op, name) in enumerate(rows)]
    copies = numbered + numbered[: len(numbered) // 3]  # redeliveries
    df = spark.createDataFrame(copies, "member_id INT, last_modified INT, seq INT, op STRING, name STRING")
    got = {(r.member_id, r.seq) for r in latest_value_table(
        df, ["member_id"], ["last_modified", "seq"], F.col("op") == "DELETE").collect()}
    best = {}
    for m, t, seq, op, name in numbered:
        if m is not None and (m not in best or (t, seq) > best[m][:2]):
            best[m] = (t, seq, op)
    assert got == {(m, b[1]) for m, b in best.items() if b[2] != "DELETE"}
