"""Jobs over live streams that keep their own state for each member or window."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import prefixed
from eventide.plans.ingest import CHANGE_SCHEMA
from eventide.plans.settings import SETTINGS_LOOKUP_AT_ARRIVAL_SQL
from eventide.session import run_folder
from eventide.sources.logs import stream_table
from eventide.streaming.panes import live_window_panes
from eventide.streaming.runner import run_until_idle
from eventide.streaming.tables import TableRow, end_marks, process_with_table, run_to_end, timed

CHANGE, VIEW = 0, 1


def first_seen(row: Row, table: TableRow) -> Iterator[tuple]:
    """Keep the change in force in the table until a view has seen it or another change ends it."""
    change = table.get()
    if row["kind"] == VIEW:
        if change:
            yield *change, row["view_id"], row["at_us"]
            table.delete()
    elif not change or change[0] != row["position"]:
        yield from unseen(None, table)
        table.put(row["position"], row["member_id"], row["op"], row["last_modified"])


def unseen(key: tuple | None, table: TableRow) -> Iterator[tuple]:
    """The change in force, which no view has seen."""
    if table.get():
        yield *table.get(), None, None


def first_seen_stream(views: DataFrame, changes: DataFrame, ends: DataFrame, max_delay: str) -> DataFrame:
    """For each change, the member's first view that arrived while it was in force."""
    none = lambda t: F.lit(None).cast(t)
    views = views.select(
        F.col("member_id").alias("key"), F.lit(VIEW).alias("kind"), F.col("src_partition").cast("long").alias("position"), F.col("src_offset").alias("offset"),
        "member_id", none("string").alias("op"), none("long").alias("last_modified"), "view_id", "arrival_ts")
    changes = changes.select(
        F.col("member_id").alias("key"), F.lit(CHANGE).alias("kind"), F.col("seq").alias("position"), F.lit(0).cast("long").alias("offset"),
        "member_id", "op", "last_modified", none("long").alias("view_id"), F.timestamp_millis("last_modified").alias("arrival_ts"))
    streams = [timed(s, F.col("arrival_ts"), max_delay, ends).drop("arrival_ts") for s in (views, changes)]
    found = process_with_table(
        streams, "key", ["kind", "position", "offset"], first_seen, finish=unseen,
        table="seq long, member_id long, op string, last_modified long",
        output="seq long, member_id long, op string, last_modified long, view_id long, seen_us long")
    return found.withColumn("first_seen_at", F.timestamp_micros("seen_us")).drop("seen_us")


def settings_first_seen(spark: SparkSession, data_dir: str, location: str | None = None, max_delay: str = "1 second", files_per_batch: int | None = None) -> DataFrame:
    """For each settings change, the member's first page view that arrived while it was in force.

    A change is in force from its own time until the member's next change.  One that no view saw has
    nulls.  Both tables are read as streams, each at most ``max_delay`` out of order between batches.
    """
    root = location or run_folder(spark, "settings_first_seen")
    views = stream_table(spark, data_dir, "page_views", max_files_per_trigger=files_per_batch)
    changes = stream_table(spark, data_dir, "setting_changes", CHANGE_SCHEMA, files_per_batch)
    found = first_seen_stream(views, changes, end_marks(spark, f"{root}/end"), max_delay)
    run_to_end(found.writeStream.format("parquet").option("path", f"{root}/seen"), f"{root}/_checkpoint", f"{root}/end", files_per_batch is not None)
    return spark.read.schema(found.schema).parquet(f"{root}/seen")


SETTINGS_FIRST_SEEN_SQL = """
WITH c AS (
  SELECT *, lead(last_modified) OVER (PARTITION BY member_id ORDER BY last_modified, seq) AS until
  FROM (SELECT DISTINCT seq, member_id, op, last_modified FROM setting_changes WHERE member_id IS NOT NULL)),
v AS (
  SELECT c.seq, v.view_id, v.arrival_ts,
         row_number() OVER (PARTITION BY c.seq ORDER BY v.arrival_ts, v.src_partition, v.src_offset) AS rn
  FROM c JOIN page_views v ON v.member_id = c.member_id AND epoch_us(v.arrival_ts) >= c.last_modified * 1000
   AND (c.until IS NULL OR epoch_us(v.arrival_ts) < c.until * 1000))
SELECT c.seq, c.member_id, c.op, c.last_modified, v.view_id, v.arrival_ts AS first_seen_at
FROM c LEFT JOIN v ON v.seq = c.seq AND v.rn = 1
"""


def name_at_arrival(row: Row, table: TableRow) -> Iterator[tuple]:
    """Keep the member's latest name in the table, and give it to each view."""
    if row["kind"] == CHANGE:
        table.put(None if row["op"] == "DELETE" else row["name"])
    else:
        yield row["view_id"], row["src_partition"], row["position"], row["at_us"], (table.get() or (None,))[0]


def settings_lookup_at_arrival_stream(spark: SparkSession, data_dir: str, location: str | None = None, max_delay: str = "1 second", files_per_batch: int | None = None) -> DataFrame:
    """Each page view with the member's settings name as it stood when the view arrived.

    Views and changes stream in together, each at most ``max_delay`` out of order between batches;
    the member's latest change is kept in state.
    """
    root = location or run_folder(spark, "settings_lookup_at_arrival_stream")
    views = stream_table(spark, data_dir, "page_views", max_files_per_trigger=files_per_batch)
    changes = stream_table(spark, data_dir, "setting_changes", CHANGE_SCHEMA, files_per_batch)
    none, ends = lambda t: F.lit(None).cast(t), end_marks(spark, f"{root}/end")
    keyed = views.select(
        F.col("member_key").alias("key"), F.lit(VIEW).alias("kind"), F.col("src_offset").alias("position"),
        "view_id", "src_partition", none("string").alias("op"), none("string").alias("name"), "arrival_ts")
    changes = changes.select(
        F.col("member_id").cast("string").alias("key"), F.lit(CHANGE).alias("kind"), F.col("seq").alias("position"),
        none("long").alias("view_id"), none("int").alias("src_partition"), "op", "name", F.timestamp_millis("last_modified").alias("arrival_ts"))
    streams = [timed(s, F.col("arrival_ts"), max_delay, ends).drop("arrival_ts") for s in (keyed, changes)]
    found = process_with_table(
        streams, "key", ["kind", "position"], name_at_arrival, table="name string",
        output="view_id long, src_partition int, src_offset long, arrival_us long, name string")
    found = found.select("view_id", "src_partition", "src_offset", F.timestamp_micros("arrival_us").alias("arrival_ts"), "name")
    keyless = views.where(F.col("member_key").isNull()).select("view_id", "src_partition", "src_offset", "arrival_ts", none("string").alias("name"))
    run_to_end(found.union(keyless).writeStream.format("parquet").option("path", f"{root}/views"), f"{root}/_checkpoint", f"{root}/end", files_per_batch is not None)
    return spark.read.schema(found.schema).parquet(f"{root}/views")


SETTINGS_LOOKUP_AT_ARRIVAL_STREAM_SQL = SETTINGS_LOOKUP_AT_ARRIVAL_SQL


def windowed_count_panes_live(spark: SparkSession, data_dir: str, location: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Page views per 5-second event-time window, in panes fired 5 s by the clock after their first row.

    Rows more than 1 s late for their window are dropped.  The stream stops after its last pane.
    """
    root = location or run_folder(spark, "windowed_count_panes_live")
    views = stream_table(spark, data_dir, "page_views", max_files_per_trigger=files_per_batch).where(F.col("event_ts").isNotNull())
    panes = live_window_panes(views, "event_ts", "5 seconds", "5 seconds", "1 second").withColumn("message", prefixed("Count in window is ", "n"))
    run_until_idle(panes.writeStream.format("parquet").option("path", f"{root}/panes"), f"{root}/_checkpoint", idle_s=5)
    return spark.read.schema(panes.schema).parquet(f"{root}/panes")
