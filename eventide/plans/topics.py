"""Jobs over raw topic messages: audits, decoding, routing, relaying, counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from eventide.functions.hashing import hash_bucket
from eventide.functions.text import prefixed
from eventide.operators.ordering import last_by
from eventide.operators.tables import lookup
from eventide.plans.settings import name_as_of
from eventide.session import configure, read_table, run_folder
from eventide.sources.codecs import is_utf8, json_record, record_ok, utf8_text
from eventide.sources.logs import stream_table
from eventide.streaming.latest import merge_latest, read_latest_version
from eventide.streaming.runner import run_available
from eventide.streaming.sinks import fan_out

TEXT_TOPIC = "load-test-strings"
VIEW_TOPIC = "page-view-events"

# Declared layout of a page-view message value.
PAGE_VIEW_MESSAGE = StructType([
    StructField("viewId", LongType()),
    StructField("memberId", LongType()),
    StructField("pageKey", StringType()),
    StructField("time", LongType()),
    StructField("durationMs", IntegerType()),
])


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "raw_messages")


# --- audits ----------------------------------------------------------------------

def replayed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions (topic, partition, offset) delivered two or more times."""
    return (
        raw_messages(spark, data_dir)
        .groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


REPLAYED_OFFSETS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM raw_messages
GROUP BY ALL HAVING count(*) >= 2
"""


def text_messages(msgs: DataFrame) -> DataFrame:
    """Text-topic messages with ``value`` decoded from UTF-8 (invalid bytes as U+FFFD)."""
    return msgs.where(F.col("topic") == TEXT_TOPIC).withColumn("value", utf8_text("msg_value"))


def hash_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text messages per string-hash bucket of their value (19 buckets, -9..9)."""
    t = text_messages(raw_messages(spark, data_dir)).where(F.col("msg_value").isNotNull())
    return t.groupBy(hash_bucket("value").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def processed_prefix_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text message mapped to 'processed ' followed by its value."""
    t = text_messages(raw_messages(spark, data_dir))
    return t.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        prefixed("processed ", "value").alias("message"),
    )


# --- decoding ----------------------------------------------------------------------

#: The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253_402_300_799_999


def is_page_view(rec: Column) -> Column:
    """Whether a record parsed cleanly and has an id and a time that a timestamp can hold."""
    in_range = F.abs(rec["time"].cast("decimal(20,0)")) <= MAX_EPOCH_MILLIS
    return record_ok(rec, ["viewId", "time"]) & F.coalesce(in_range, F.lit(False))


def decode_page_views(msgs: DataFrame) -> DataFrame:
    """Page-view messages with the decoded record ``rec`` and flag ``decoded``.

    A message decodes when its value is valid UTF-8 holding one JSON object with
    integer ``viewId`` and ``time``, ``memberId`` integer or null, ``pageKey``
    string or null and ``durationMs`` integer or null.
    """
    rec = json_record(F.col("msg_value").cast("string"), PAGE_VIEW_MESSAGE)
    ok = F.coalesce(is_utf8("msg_value"), F.lit(False)) & is_page_view(rec)
    return msgs.where(F.col("topic") == VIEW_TOPIC).select("*", rec.alias("rec"), ok.alias("decoded"))


def page_view_rows(decoded: DataFrame) -> DataFrame:
    """Typed page-view rows from decoded messages."""
    return decoded.where("decoded").select(
        "partition",
        "offset",
        utf8_text("msg_key").alias("member_key"),
        F.col("rec.viewId").alias("view_id"),
        F.col("rec.memberId").alias("member_id"),
        F.col("rec.pageKey").alias("page_key"),
        F.timestamp_millis(F.col("rec.time")).alias("event_ts"),
        F.col("rec.durationMs").alias("duration_ms"),
    )


def page_view_topic_decode(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stream the page-view topic from the oldest offset, land decoded rows in a
    table and undecodable messages (topic, partition, offset) in a quarantine."""
    root = location or run_folder(spark, "page_view_topic_decode")
    msgs = stream_table(spark, data_dir, "raw_messages").where(F.col("topic") == VIEW_TOPIC)
    outputs = {
        "rows": (F.col("decoded"), page_view_rows, f"{root}/page_views"),
        "quarantine": (~F.col("decoded"), lambda d: d.select("topic", "partition", "offset"), f"{root}/quarantine"),
    }
    run_available(decode_page_views(msgs).writeStream.foreachBatch(fan_out(outputs)), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/page_views").drop("batch")


def route(msgs: DataFrame) -> DataFrame:
    """Tag every message with its output: 'page_views', 'text' or 'quarantine'."""
    rec = json_record(F.col("msg_value").cast("string"), PAGE_VIEW_MESSAGE)
    utf8 = F.coalesce(is_utf8("msg_value"), F.lit(False))
    view_ok = (F.col("topic") == VIEW_TOPIC) & utf8 & is_page_view(rec)
    text_ok = (F.col("topic") == TEXT_TOPIC) & F.col("msg_value").isNotNull() & utf8
    output = F.when(view_ok, "page_views").when(text_ok, "text").otherwise("quarantine")
    return msgs.select("*", rec.alias("rec"), output.alias("output"), view_ok.alias("decoded"))


def topic_router_fan_out(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Read every raw message once per batch and write each to exactly one output
    table: decoded page views, decoded text messages or the quarantine."""
    root = location or run_folder(spark, "topic_router_fan_out")
    msgs = stream_table(spark, data_dir, "raw_messages")
    position = ["topic", "partition", "offset"]
    outputs = {
        "page_views": (F.col("output") == "page_views",
                       lambda d: page_view_rows(d).withColumn("topic", F.lit(VIEW_TOPIC)),
                       f"{root}/page_views"),
        "text": (F.col("output") == "text",
                 lambda d: d.select(*position, utf8_text("msg_value").alias("value")), f"{root}/text"),
        "quarantine": (F.col("output") == "quarantine",
                       lambda d: d.select(*position, "msg_key", "msg_value"), f"{root}/quarantine"),
    }
    run_available(route(msgs).writeStream.foreachBatch(fan_out(outputs)), f"{root}/_checkpoint")
    parts = [
        spark.read.parquet(f"{root}/{name}").select(F.lit(name).alias("output"), *position) for name in outputs
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def topic_running_counts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Running message count per topic, emitted after every batch; the final
    counts are the last emitted value per topic."""
    root = location or run_folder(spark, "topic_running_counts")
    counts = stream_table(spark, data_dir, "raw_messages").groupBy("topic").agg(F.count(F.lit(1)).alias("n"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    run_available(counts.writeStream.outputMode("update").foreachBatch(emit), f"{root}/_checkpoint")
    updates = spark.read.parquet(f"{root}/updates")
    return last_by(updates.select("topic", "n", "batch_id"), ["topic"], ["batch_id"]).select("topic", "n")


TOPIC_RUNNING_COUNTS_SQL = "SELECT topic, count(*) AS n FROM raw_messages GROUP BY topic"


# --- relay ----------------------------------------------------------------------------

def message_hash_relay(spark: SparkSession, data_dir: str, partitions: int = 16, location: str | None = None) -> DataFrame:
    """Relay text messages from the oldest offset to an output stream,
    repartitioned by the string-hash bucket of their value."""
    root = location or run_folder(spark, "message_hash_relay")
    msgs = stream_table(spark, data_dir, "raw_messages")
    relayed = (
        text_messages(msgs)
        .where(F.col("msg_value").isNotNull())
        .select(
            F.col("partition").alias("src_partition"),
            F.col("offset").alias("src_offset"),
            hash_bucket("value").alias("bucket"),
            "value",
        )
        .repartition(partitions, "bucket")
    )
    writer = relayed.writeStream.format("parquet").option("path", f"{root}/output").partitionBy("bucket")
    run_available(writer, f"{root}/_checkpoint")
    back = spark.read.schema(relayed.schema).parquet(f"{root}/output")
    return back.select("src_partition", "src_offset", F.col("bucket").cast("string").alias("bucket"), "value")


# --- end to end: decode, keep once, enrich --------------------------------------------------

def topic_views_enriched(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Decode the page-view topic from the oldest offset, keep each view's earliest
    message, and enrich it with the settings name at event time and the profile
    industry; undecodable messages go to a quarantine table."""
    root = location or run_folder(spark, "topic_views_enriched")
    changes = read_table(spark, data_dir, "setting_changes")
    profiles = read_table(spark, data_dir, "profiles").select("member_id", "industry")
    msgs = stream_table(spark, data_dir, "raw_messages").where(F.col("topic") == VIEW_TOPIC)
    kept_cols = ["view_id", "member_id", "page_key", "event_ts", "log_ts", "partition", "offset"]

    def keep_first(batch: DataFrame) -> DataFrame:
        return batch.where("decoded").select(
            F.col("rec.viewId").alias("view_id"),
            F.col("rec.memberId").alias("member_id"),
            F.col("rec.pageKey").alias("page_key"),
            F.timestamp_millis(F.col("rec.time")).alias("event_ts"),
            "log_ts", "partition", "offset",
        )

    earliest = (-F.unix_micros("log_ts"), -F.col("partition"), -F.col("offset"))
    merge = merge_latest(f"{root}/views", ["view_id"], earliest, kept_cols, prepare=keep_first)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(~F.col("decoded")).select("topic", "partition", "offset").write.mode("overwrite").parquet(
                f"{root}/quarantine/batch={batch_id}"
            )
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    run_available(decode_page_views(msgs).writeStream.foreachBatch(process), f"{root}/_checkpoint")
    views = read_latest_version(spark, f"{root}/views")
    named = name_as_of(
        views, changes, F.col("member_id").cast("string"), F.unix_micros("event_ts")
    )
    enriched = lookup(named, profiles, "member_id", "member_id", ["industry"])
    out = enriched.select("view_id", "member_id", "page_key", "event_ts", "name", "industry")
    out.write.mode("overwrite").parquet(f"{root}/enriched")
    return spark.read.parquet(f"{root}/enriched")
