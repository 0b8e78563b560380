"""Streaming ingestion jobs: landing logs, keyed sinks and stored latest-value tables.

Each job reads its input as a stream from the oldest data, keeps progress in a
checkpoint under the run folder (so a rerun with the same folder resumes
after the last committed batch) and returns the table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.tables import lookup
from eventide.plans.page_views import last_seen_order
from eventide.plans.settings import CHANGE_ORDER
from eventide.session import configure, read_table, run_folder, write_parquet
from eventide.sources.codecs import json_text, utf8_bytes
from eventide.sources.logs import stream_table
from eventide.streaming.latest import merge_latest, read_latest_version
from eventide.streaming.runner import run_available
from eventide.streaming.sinks import fan_out, keyed_messages

# Declared schema of the settings change stream.
CHANGE_SCHEMA = "seq BIGINT, member_id BIGINT, name STRING, locale STRING, op STRING, last_modified BIGINT"


def changelog_ingest(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Land the settings change stream keyed by member, each change stamped with
    its event time; changes without a member id go to a quarantine table."""
    root = location or run_folder(spark, "changelog_ingest")
    changes = stream_table(spark, data_dir, "setting_changes", schema=CHANGE_SCHEMA).select(
        "seq",
        F.col("member_id").cast("string").alias("member_key"),
        "member_id", "name", "locale", "op",
        F.timestamp_millis("last_modified").alias("change_ts"),
    )
    outputs = {
        "changes": (F.col("member_id").isNotNull(), lambda d: d, f"{root}/changes"),
        "quarantine": (F.col("member_id").isNull(), lambda d: d, f"{root}/quarantine"),
    }
    run_available(changes.writeStream.foreachBatch(fan_out(outputs)), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/changes").drop("batch")


CHANGELOG_INGEST_SQL = """
SELECT seq, CAST(member_id AS VARCHAR) AS member_key, member_id, name, locale, op,
       make_timestamp(last_modified * 1000) AS change_ts
FROM setting_changes WHERE member_id IS NOT NULL
"""

SETTINGS_TABLE_COLUMNS = ["member_id", "name", "locale", "op", "last_modified", "seq"]


def settings_upsert_writer(changes: DataFrame, table_path: str):
    """Stream writer merging each batch of changes into the stored settings table."""
    merge = merge_latest(table_path, ["member_id"], CHANGE_ORDER, SETTINGS_TABLE_COLUMNS)
    return changes.writeStream.foreachBatch(merge)


def latest_settings_upsert_stream(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merge the change stream into a stored latest-value table batch by batch;
    returns the table's final content without deleted members."""
    root = location or run_folder(spark, "latest_settings_upsert_stream")
    changes = stream_table(spark, data_dir, "setting_changes", schema=CHANGE_SCHEMA)
    run_available(settings_upsert_writer(changes, f"{root}/table"), f"{root}/_checkpoint")
    table = read_latest_version(spark, f"{root}/table")
    return table.where(F.col("op") != "DELETE").select("member_id", "name", "locale", "last_modified", "seq")


LATEST_SETTINGS_UPSERT_STREAM_SQL = """
SELECT member_id, name, locale, last_modified, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY last_modified DESC, seq DESC) AS rn
  FROM setting_changes WHERE member_id IS NOT NULL) WHERE rn = 1 AND op <> 'DELETE'
"""

LAST_SEEN_COLUMNS = ["member_id", "view_id", "page_key", "event_ts", "arrival_ts", "src_partition", "src_offset"]


def member_last_seen(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Keep each member's most recent page view in a stored table, merged batch by
    batch from the view stream; the result does not depend on arrival order."""
    root = location or run_folder(spark, "member_last_seen")
    views = stream_table(spark, data_dir, "page_views")
    merge = merge_latest(
        f"{root}/table", ["member_id"], last_seen_order(), LAST_SEEN_COLUMNS,
        prepare=lambda b: b.where(F.col("member_id").isNotNull() & F.col("event_ts").isNotNull()),
    )
    run_available(views.writeStream.foreachBatch(merge), f"{root}/_checkpoint")
    return read_latest_version(spark, f"{root}/table").select("member_id", "view_id", "page_key", "event_ts")


def keyed_log_sink(spark: SparkSession, data_dir: str, partitions: int = 16, location: str | None = None) -> DataFrame:
    """Write page views to a partitioned output log keyed by member, with a JSON
    value; equal keys land in the same partition."""
    root = location or run_folder(spark, "keyed_log_sink")
    views = stream_table(spark, data_dir, "page_views")
    value = json_text(
        F.col("view_id").alias("viewId"),
        F.col("member_id").alias("memberId"),
        F.col("page_key").alias("pageKey"),
        F.unix_millis("event_ts").alias("eventTime"),
        F.col("duration_ms").alias("durationMs"),
    )
    msgs = keyed_messages(
        views, utf8_bytes("member_key"), utf8_bytes(value), partitions,
        spread=F.struct("src_partition", "src_offset"),
    )
    writer = msgs.writeStream.format("parquet").option("path", f"{root}/log").partitionBy("partition")
    run_available(writer, f"{root}/_checkpoint")
    return spark.read.schema(msgs.schema).parquet(f"{root}/log").select("msg_key", "msg_value")


def views_landed_by_day(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Land the page-view log in a folder partitioned by UTC event date; a rerun
    replaces each date's files atomically (dynamic partition overwrite)."""
    configure(spark)
    root = location or run_folder(spark, "views_landed_by_day")
    views = read_table(spark, data_dir, "page_views").withColumn("event_date", F.to_date("event_ts"))
    write_parquet(views, root, partition_by=["event_date"])
    back = spark.read.schema(views.schema).parquet(root)
    return back.select(
        "view_id", "member_key", "event_ts", "arrival_ts", "src_partition", "src_offset",
        F.col("event_date").cast("date").alias("event_date"),
    )


VIEWS_LANDED_BY_DAY_SQL = """
SELECT view_id, member_key, event_ts, arrival_ts, src_partition, src_offset, CAST(event_ts AS DATE) AS event_date
FROM page_views
"""


def settings_enrichment_stream(
    spark: SparkSession, data_dir: str, location: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Join page views to the settings table as it stands when they are processed, while changes keep arriving.

    One query reads both streams.  Each batch first merges its changes into the stored table, then
    looks its views up in the version just written, so later changes never reach them.  A batch that
    is run again writes the same version and the same views.
    """
    root = location or run_folder(spark, "settings_enrichment_stream")
    changes = stream_table(spark, data_dir, "setting_changes", CHANGE_SCHEMA, files_per_batch)
    views = stream_table(spark, data_dir, "page_views", max_files_per_trigger=files_per_batch)
    both = changes.select(F.struct(*SETTINGS_TABLE_COLUMNS).alias("change")).unionByName(
        views.select(F.struct("view_id", "src_partition", "src_offset", "member_key").alias("view")), allowMissingColumns=True)
    merge = merge_latest(f"{root}/table", ["member_id"], CHANGE_ORDER, SETTINGS_TABLE_COLUMNS,
                         prepare=lambda b: b.where("change IS NOT NULL").select("change.*"))

    def enrich(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        table = read_latest_version(batch.sparkSession, f"{root}/table", batch_id).where(F.col("op") != "DELETE").select(
            F.col("member_id").cast("string").alias("member_key"), "name")
        found = lookup(batch.where("view IS NOT NULL").select("view.*"), table, "member_key", "member_key", ["name"])
        found.write.mode("overwrite").parquet(f"{root}/enriched/batch={batch_id}")

    run_available(both.writeStream.foreachBatch(enrich), f"{root}/_checkpoint", final_empty_batch=False)
    return spark.read.parquet(f"{root}/enriched").drop("batch")
