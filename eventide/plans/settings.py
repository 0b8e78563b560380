"""Jobs over the member settings change stream: latest-value table, history,
daily snapshots and enrichment of page views from the table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.asof import next_in_order
from eventide.operators.ordering import drop_redeliveries
from eventide.operators.setops import cogroup, tagged_union
from eventide.operators.tables import history_intervals, latest_value_table, lookup, snapshots_at, value_as_of
from eventide.session import configure, read_table, run_folder, write_parquet

CHANGE_ORDER = ("last_modified", "seq")


def is_delete():
    """True for a change that deletes the member's settings row."""
    return F.col("op") == "DELETE"


def setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "setting_changes")


def dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change sequence number (redeliveries are identical copies)."""
    return drop_redeliveries(setting_changes(spark, data_dir), ["seq"])


DEDUP_CHANGES_SQL = "SELECT DISTINCT * FROM setting_changes"


def latest_settings(changes: DataFrame) -> DataFrame:
    """Latest settings row per member: greatest (last_modified, seq), deletes applied."""
    return latest_value_table(changes, ["member_id"], CHANGE_ORDER, is_delete()).select(
        "member_id",
        F.col("member_id").cast("string").alias("member_key"),
        "name",
        "locale",
        "last_modified",
        "seq",
    )


def latest_settings_table(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Build the latest-value settings table and write it as a keyed snapshot."""
    out = location or run_folder(spark, "latest_settings_table")
    table = latest_settings(setting_changes(spark, data_dir))
    write_parquet(table.repartition("member_id").sortWithinPartitions("member_id"), out)
    return spark.read.parquet(out)


LATEST_SETTINGS_TABLE_SQL = """
SELECT member_id, CAST(member_id AS VARCHAR) AS member_key, name, locale, last_modified, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY last_modified DESC, seq DESC) AS rn
  FROM setting_changes WHERE member_id IS NOT NULL) WHERE rn = 1 AND op <> 'DELETE'
"""


def change_history(changes: DataFrame) -> DataFrame:
    """Each change with the interval during which it held, per member."""
    c = drop_redeliveries(changes.where(F.col("member_id").isNotNull()), ["seq"])
    c = c.withColumn("_from_us", F.col("last_modified") * 1000)
    h = history_intervals(c, ["member_id"], "_from_us", ["seq"])
    return h.select(
        "member_id", "seq", "op", "name", "locale", "last_modified",
        F.timestamp_micros("_from_us").alias("valid_from"),
        F.timestamp_micros("valid_to_us").alias("valid_to"),
        F.col("_from_us"), F.col("valid_to_us"),
    )


def settings_history_intervals(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the settings history table: validity interval of every change."""
    out = location or run_folder(spark, "settings_history_intervals")
    h = change_history(setting_changes(spark, data_dir))
    write_parquet(h.select("member_id", "seq", "op", "name", "valid_from", "valid_to"), out)
    return spark.read.parquet(out)


SETTINGS_HISTORY_INTERVALS_SQL = """
WITH c AS (SELECT DISTINCT * FROM setting_changes WHERE member_id IS NOT NULL)
SELECT member_id, seq, op, name, make_timestamp(last_modified * 1000) AS valid_from,
       make_timestamp(lead(last_modified) OVER (PARTITION BY member_id ORDER BY last_modified, seq) * 1000) AS valid_to
FROM c
"""

SNAPSHOT_FIRST_DAY = dt.date(2026, 3, 2)
SNAPSHOT_DAYS = 7


def daily_snapshots(changes: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Every member's settings row as it stood at 00:00 UTC of each day."""
    epoch = dt.date(1970, 1, 1)
    cutoffs = [((first_day - epoch).days + i) * 86_400_000_000 for i in range(days)]
    snaps = snapshots_at(change_history(changes), "_from_us", cutoffs)
    return snaps.where(~is_delete()).select(
        F.to_date(F.timestamp_micros("cutoff_us")).alias("snapshot_date"),
        "member_id", "name", "locale", "seq",
    )


def settings_daily_snapshot(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish one snapshot per day (2026-03-02 .. 2026-03-08); a rerun replaces a
    date's snapshot atomically through dynamic partition overwrite."""
    out = location or run_folder(spark, "settings_daily_snapshot")
    snaps = daily_snapshots(setting_changes(spark, data_dir), SNAPSHOT_FIRST_DAY, SNAPSHOT_DAYS)
    write_parquet(snaps, out, partition_by=["snapshot_date"])
    back = spark.read.schema(snaps.schema).parquet(out)
    return back.select(
        F.col("snapshot_date").cast("date").alias("snapshot_date"), "member_id", "name", "locale", "seq"
    )


SETTINGS_DAILY_SNAPSHOT_SQL = """
WITH c AS (SELECT DISTINCT * FROM setting_changes WHERE member_id IS NOT NULL),
d AS (SELECT (DATE '2026-03-02' + INTERVAL (i) DAY)::DATE AS snapshot_date FROM range(7) t(i)),
w AS (
  SELECT d.snapshot_date, c.*, row_number() OVER (PARTITION BY d.snapshot_date, c.member_id
         ORDER BY c.last_modified DESC, c.seq DESC) AS rn
  FROM d JOIN c ON c.last_modified < epoch_ms(d.snapshot_date::TIMESTAMP))
SELECT snapshot_date, member_id, name, locale, seq FROM w WHERE rn = 1 AND op <> 'DELETE'
"""


# --- enrichment of page views ------------------------------------------------------

def settings_view_enrichment(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Attach to each page view the name from the latest settings table, matched on
    the message key exactly; the table is written as a stored table first."""
    configure(spark)
    table_path = location or run_folder(spark, "settings_view_enrichment")
    write_parquet(latest_settings(setting_changes(spark, data_dir)), table_path)
    table = spark.read.parquet(table_path)
    views = read_table(spark, data_dir, "page_views").select("view_id", "src_partition", "src_offset", "member_key")
    return lookup(views, table, "member_key", "member_key", ["name"])


SETTINGS_VIEW_ENRICHMENT_SQL = """
WITH t AS (
  SELECT CAST(member_id AS VARCHAR) AS k, name FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY last_modified DESC, seq DESC) AS rn
    FROM setting_changes WHERE member_id IS NOT NULL) WHERE rn = 1 AND op <> 'DELETE')
SELECT v.view_id, v.src_partition, v.src_offset, v.member_key, t.name
FROM page_views v LEFT JOIN t ON v.member_key = t.k
"""


def name_as_of(views: DataFrame, changes: DataFrame, key, time_us) -> DataFrame:
    """Add ``name``: the member's settings name as it stood at ``time_us`` (null after a delete)."""
    ch = changes.where(F.col("member_id").isNotNull())
    res = value_as_of(
        views, ch,
        event_key=key, event_time_us=time_us,
        change_key=F.col("member_id").cast("string"), change_time_us=F.col("last_modified") * 1000,
        order=["seq"], columns=["name", "op"], out="_s",
    )
    return res.withColumn("name", F.when(F.col("_s.op") != "DELETE", F.col("_s.name"))).drop("_s")


def settings_asof_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each page view with the member's settings name at its event time."""
    views = read_table(spark, data_dir, "page_views").select(
        "view_id", "src_partition", "src_offset", "event_ts", "member_key"
    )
    res = name_as_of(views, setting_changes(spark, data_dir), F.col("member_key"), F.unix_micros("event_ts"))
    return res.select("view_id", "src_partition", "src_offset", "event_ts", "name")


SETTINGS_ASOF_ENRICHMENT_SQL = """
WITH c AS (SELECT DISTINCT CAST(member_id AS VARCHAR) AS k, last_modified, seq, name, op
           FROM setting_changes WHERE member_id IS NOT NULL),
v AS (SELECT *, row_number() OVER () AS rid FROM page_views),
m AS (
  SELECT v.view_id, v.src_partition, v.src_offset, v.event_ts, c.name, c.op,
         row_number() OVER (PARTITION BY v.rid
                            ORDER BY c.last_modified DESC NULLS LAST, c.seq DESC NULLS LAST) AS rn
  FROM v LEFT JOIN c ON c.k = v.member_key AND c.last_modified * 1000 <= epoch_us(v.event_ts))
SELECT view_id, src_partition, src_offset, event_ts, CASE WHEN op = 'DELETE' THEN NULL ELSE name END AS name
FROM m WHERE rn = 1
"""


def settings_lookup_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view with the member's settings name as the table stood when the
    view arrived (changes made at or before its arrival time)."""
    views = read_table(spark, data_dir, "page_views").select(
        "view_id", "src_partition", "src_offset", "arrival_ts", "member_key"
    )
    res = name_as_of(views, setting_changes(spark, data_dir), F.col("member_key"), F.unix_micros("arrival_ts"))
    return res.select("view_id", "src_partition", "src_offset", "arrival_ts", "name")


SETTINGS_LOOKUP_AT_ARRIVAL_SQL = """
WITH c AS (SELECT DISTINCT CAST(member_id AS VARCHAR) AS k, last_modified, seq, name, op
           FROM setting_changes WHERE member_id IS NOT NULL),
v AS (SELECT *, row_number() OVER () AS rid FROM page_views),
m AS (
  SELECT v.view_id, v.src_partition, v.src_offset, v.arrival_ts, c.name, c.op,
         row_number() OVER (PARTITION BY v.rid
                            ORDER BY c.last_modified DESC NULLS LAST, c.seq DESC NULLS LAST) AS rn
  FROM v LEFT JOIN c ON c.k = v.member_key AND c.last_modified * 1000 <= epoch_us(v.arrival_ts))
SELECT view_id, src_partition, src_offset, arrival_ts, CASE WHEN op = 'DELETE' THEN NULL ELSE name END AS name
FROM m WHERE rn = 1
"""


# --- unions of views and changes ------------------------------------------------------

def tagged_union_views_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views (tag 0) and settings changes (tag 1) in one collection."""
    views = read_table(spark, data_dir, "page_views").select("view_id", "member_key", "event_ts")
    changes = setting_changes(spark, data_dir).select("seq", "member_id", "name", "last_modified")
    return tagged_union([("view", views), ("change", changes)])


TAGGED_UNION_VIEWS_CHANGES_SQL = """
SELECT 0 AS tag, {'view_id': view_id, 'member_key': member_key, 'event_ts': event_ts} AS view, NULL AS change
FROM page_views
UNION ALL
SELECT 1, NULL, {'seq': seq, 'member_id': member_id, 'name': name, 'last_modified': last_modified}
FROM setting_changes
"""


def cogroup_views_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member key: the view ids and the change sequence numbers of that member."""
    views = read_table(spark, data_dir, "page_views")
    changes = setting_changes(spark, data_dir)
    return cogroup(
        [
            ("view_ids", views, F.col("member_key"), F.col("view_id")),
            ("change_seqs", changes, F.col("member_id").cast("string"), F.col("seq")),
        ],
        key="member_key",
    )


COGROUP_VIEWS_CHANGES_SQL = """
WITH k AS (SELECT member_key FROM page_views WHERE member_key IS NOT NULL
           UNION SELECT CAST(member_id AS VARCHAR) FROM setting_changes WHERE member_id IS NOT NULL)
SELECT k.member_key,
       coalesce((SELECT list(view_id) FROM page_views v WHERE v.member_key = k.member_key), []) AS view_ids,
       coalesce((SELECT list(seq) FROM setting_changes c WHERE CAST(c.member_id AS VARCHAR) = k.member_key), []) AS change_seqs
FROM k
"""


def settings_change_audit(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """What each settings change did, with the values before and after, written as an audit trail.

    A delete leaves no values, also if it carries some.  Deleting nothing counts as unchanged.
    """
    out = location or run_folder(spark, "settings_change_audit")
    changes = dedup_changes(spark, data_dir).where(F.col("member_id").isNotNull())
    # Counted backwards, the next change of a member is the one before.
    back = changes.withColumn("_t", -F.col("last_modified") * 1000).withColumn("_s", -F.col("seq"))
    back = next_in_order(back, ["member_id"], "_t", ["_s"], ["op", "name", "locale"], out="old")
    had, has = F.coalesce(F.col("old.op") != "DELETE", F.lit(False)), ~is_delete()
    same = F.col("old.name").eqNullSafe(F.col("name")) & F.col("old.locale").eqNullSafe(F.col("locale"))
    action = F.when(has & ~had, "created").when(had & ~has, "deleted").when(had & has & ~same, "updated").otherwise("unchanged")
    audit = back.select(
        "seq", "member_id", F.timestamp_millis("last_modified").alias("changed_at"), action.alias("action"),
        F.when(had, F.col("old.name")).alias("old_name"), F.when(has, F.col("name")).alias("new_name"),
        F.when(had, F.col("old.locale")).alias("old_locale"), F.when(has, F.col("locale")).alias("new_locale"),
    )
    write_parquet(audit, out)
    return spark.read.schema(audit.schema).parquet(out)


SETTINGS_CHANGE_AUDIT_SQL = """
WITH changes AS (
  SELECT *, op <> 'DELETE' AS has, lag(op <> 'DELETE', 1, false) OVER w AS had, lag(name) OVER w AS was_name, lag(locale) OVER w AS was_locale
  FROM (SELECT DISTINCT * FROM setting_changes WHERE member_id IS NOT NULL)
  WINDOW w AS (PARTITION BY member_id ORDER BY last_modified, seq))
SELECT seq, member_id, make_timestamp(last_modified * 1000) AS changed_at,
       CASE WHEN has AND NOT had THEN 'created' WHEN had AND NOT has THEN 'deleted'
            WHEN had AND has AND (was_name IS DISTINCT FROM name OR was_locale IS DISTINCT FROM locale) THEN 'updated' ELSE 'unchanged' END AS action,
       CASE WHEN had THEN was_name END AS old_name, CASE WHEN has THEN name END AS new_name,
       CASE WHEN had THEN was_locale END AS old_locale, CASE WHEN has THEN locale END AS new_locale
FROM changes
"""
