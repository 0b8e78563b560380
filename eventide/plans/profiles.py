"""Jobs over the member profile store: snapshot, lookup, enriched counts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import bucket_start
from eventide.operators.tables import lookup, remote_lookup
from eventide.plans.page_views import first_deliveries
from eventide.session import configure, materialize, read_table, run_folder, table_path, write_parquet
from eventide.sources.keyed_store import ParquetStore
from eventide.sources.remote import ParquetTable, RemoteTable, read_filtered, read_remote_table
from eventide.streaming.latest import merge_latest, newest_version


def remote_profile_snapshot(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Copy the read-only profile table into a local snapshot table.  The read is
    split by the source's own parallelism (file splits here, range queries on a
    numeric column for JDBC)."""
    configure(spark)
    remote = read_remote_table(spark, "parquet", {"path": table_path(data_dir, "profiles")})
    out = location or run_folder(spark, "remote_profile_snapshot")
    write_parquet(remote, out)
    return spark.read.parquet(out)


REMOTE_PROFILE_SNAPSHOT_SQL = "SELECT * FROM profiles"


def profile_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view with the profile fields of its member, read from the store by key."""
    configure(spark)
    views = read_table(spark, data_dir, "page_views").select("view_id", "src_partition", "src_offset", "member_id")
    store = read_table(spark, data_dir, "profiles")
    return lookup(views, store, "member_id", "member_id", ["display_name", "industry", "country"])


PROFILE_STORE_LOOKUP_SQL = """
SELECT v.view_id, v.src_partition, v.src_offset, v.member_id, p.display_name, p.industry, p.country
FROM page_views v LEFT JOIN profiles p ON p.member_id = v.member_id
"""


def profile_enriched_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct page views per member industry and event hour."""
    configure(spark)
    views = first_deliveries(read_table(spark, data_dir, "page_views")).where(F.col("event_ts").isNotNull())
    store = read_table(spark, data_dir, "profiles")
    enriched = lookup(views.select("view_id", "member_id", "event_ts"), store, "member_id", "member_id", ["industry"])
    return enriched.groupBy("industry", bucket_start("event_ts", "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("views")
    )


PROFILE_ENRICHED_HOURLY_COUNTS_SQL = """
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY arrival_ts, src_partition, src_offset) AS rn
    FROM page_views) WHERE rn = 1 AND event_ts IS NOT NULL)
SELECT p.industry, make_timestamp(epoch_us(f.event_ts) // 3600000000 * 3600000000) AS hour_start, count(*) AS views
FROM first f LEFT JOIN profiles p ON p.member_id = f.member_id GROUP BY 1, 2
"""


def changed_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored profile of each member whose settings changed, fetched by key; ``found`` is false
    for members that the store lacks.

    Members are sorted over the tasks, so each asks for one range of keys with one client.
    """
    configure(spark)
    path, columns = table_path(data_dir, "profiles"), ["display_name", "headline", "industry", "country", "updated_at"]
    members = read_table(spark, data_dir, "setting_changes").select(F.col("member_id").alias("asked")).where("asked IS NOT NULL").distinct()
    members = members.repartitionByRange("asked").sortWithinPartitions("asked")
    schema = read_table(spark, data_dir, "profiles").select("member_id", *columns).schema
    found = remote_lookup(members, "asked", lambda: ParquetStore(path, "member_id", columns), schema)
    return found.select(F.col("asked").alias("member_id"), F.col("member_id").isNotNull().alias("found"), *columns)


CHANGED_MEMBER_PROFILES_SQL = """
SELECT c.member_id, p.member_id IS NOT NULL AS found, p.display_name, p.headline, p.industry, p.country, p.updated_at
FROM (SELECT DISTINCT member_id FROM setting_changes WHERE member_id IS NOT NULL) c
LEFT JOIN profiles p ON p.member_id = c.member_id
"""


#: When the local copy of the profiles was last made.
LAST_COPY = datetime(2026, 3, 2, tzinfo=timezone.utc)


def changed_since(spark: SparkSession, remote: RemoteTable, since: datetime) -> DataFrame:
    """The profiles created or updated at or after ``since``; the remote table sends no others.

    A table takes only conditions that all hold, so "created or updated" is asked as three
    questions that no row answers twice.
    """
    created = ("created_at", ">=", since)
    updated = read_filtered(spark, remote, [("updated_at", ">=", since)])
    only_created = read_filtered(spark, remote, [created, ("updated_at", "<", since)])
    return updated.unionAll(only_created).unionAll(read_filtered(spark, remote, [created, ("updated_at", "is null", None)]))


def profile_copy_refresh(spark: SparkSession, data_dir: str, since: datetime = LAST_COPY, location: str | None = None) -> DataFrame:
    """Fetch the profiles that changed since the last copy and merge them into the local copy.

    The copy is a latest-value table under ``location``, begun by the first call.  Returns the fetched rows.
    """
    configure(spark)
    schema = read_table(spark, data_dir, "profiles").schema
    fetched = materialize(changed_since(spark, ParquetTable(table_path(data_dir, "profiles"), schema), since), "profile_copy_refresh")
    copy = f"{location or run_folder(spark, 'profile_copy')}/table"
    last = newest_version(spark, copy)
    changed = F.greatest("created_at", "updated_at")
    merge_latest(copy, ["member_id"], [changed], schema.names)(fetched, 0 if last is None else last + 1)
    return fetched


PROFILE_COPY_REFRESH_SQL = """
SELECT * FROM profiles WHERE greatest(created_at, coalesce(updated_at, created_at)) >= TIMESTAMP '2026-03-02 00:00:00'
"""
