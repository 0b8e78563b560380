"""Prepare the documents table for language-model training.

Five stages run one after another; each works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, packing, pii, similarity, toxicity
from eventide.session import configure, materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below their language's toxicity threshold."""
    labels = toxicity.training_labels(read_table(spark, sf_dir, "labels"))
    model, thresholds = toxicity.fit(docs, labels)
    score = toxicity.toxicity_score(F.col("text"), model)
    return docs.withColumn("_score", score).where(~toxicity.is_toxic(F.col("_score"), F.col("lang"), thresholds)).drop("_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.

    Of repeated rows, one stays.  A row without an id stays unless its group has an id.
    """
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = similarity.similar_groups(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows"), F.max(first).alias("_kept"))
    # Most ids have one row, which stays; a bit map of fixed size keeps their texts from being shuffled.
    doubtful = materialize(ids.where("NOT _kept OR _rows > 1"), "doubtful_ids")
    marked = similarity.mark_in_bit_map(docs, "doc_id", similarity.bit_map(doubtful, "_id"), "_in_doubt")
    looked_up = marked.where("_in_doubt").join(doubtful, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    single = looked_up.where("_rows IS NULL").select(*docs.columns)
    repeated = looked_up.where("_kept AND _rows > 1").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return marked.where("NOT _in_doubt").select(*docs.columns).union(single).union(repeated)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return docs.withColumn("text", pii.redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark text", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read back."""
    configure(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
