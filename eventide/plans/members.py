"""What is stored about a member: exported on request, and erased when the member leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_us
from eventide.operators.ordering import last_by
from eventide.plans.page_views import DELIVERY_ORDER, first_deliveries, page_views
from eventide.plans.settings import CHANGE_ORDER, dedup_changes, is_delete, setting_changes
from eventide.session import read_table, run_folder, write_parquet


def _known(rows: DataFrame, key: Column, members: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column that says whether ``key`` is among ``members``, which holds no id twice."""
    ids = members.select(F.col("member").alias(f"{name}_id"), F.lit(True).alias(name))
    return rows.join(ids, key == F.col(f"{name}_id"), "left").drop(f"{name}_id")


def erase_members(rows: DataFrame, members: DataFrame, erase: list[str], key: str | None = None) -> DataFrame:
    """``rows`` with the columns ``erase`` set to null wherever they belong to one of ``members``.

    Rows belong to a member by ``member_id``, or by the text column ``key``, in which spaces around
    the id and leading zeros don't count.  No row is added or lost.
    """
    columns = rows.columns
    ids = members.select(F.col("member_id").cast("string").alias("member"))
    found = _known(rows, F.col("member_id").cast("string"), ids, "_by_id")
    hit = F.col("_by_id").isNotNull()
    if key:
        found = _known(found, F.regexp_replace(F.trim(key), "^0+(?=[0-9])", ""), ids, "_by_key")
        hit |= F.col("_by_key").isNotNull()
    return found.select(*[F.when(~hit, F.col(c)).alias(c) if c in erase else F.col(c) for c in columns])


def erase_deleted_members(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Take members whose last settings change is a delete out of the page views and their mirror copy.

    Their views stay, without member, key and header.  Both tables are written under ``location``;
    returns the page views.
    """
    root = location or run_folder(spark, "erase_deleted_members")
    changes = setting_changes(spark, data_dir).select("member_id", "op", *CHANGE_ORDER).where(F.col("member_id").isNotNull())
    deleted = last_by(changes, ["member_id"], CHANGE_ORDER).where(is_delete())
    views = page_views(spark, data_dir)
    write_parquet(erase_members(views, deleted, ["member_id", "member_key", "header"], "member_key"), f"{root}/page_views")
    write_parquet(erase_members(read_table(spark, data_dir, "mirror_views"), deleted, ["member_id"]), f"{root}/mirror_views")
    return spark.read.schema(views.schema).parquet(f"{root}/page_views")


ERASE_DELETED_MEMBERS_SQL = """
WITH deleted AS (
  SELECT member_id FROM (
    SELECT member_id, arg_max(op, (last_modified, seq)) AS op FROM setting_changes WHERE member_id IS NOT NULL GROUP BY member_id)
  WHERE op = 'DELETE'),
marked AS (
  SELECT *, coalesce(member_id IN (FROM deleted), false)
    OR coalesce(TRY_CAST(trim(member_key, ' ') AS BIGINT) IN (FROM deleted), false) AS gone FROM page_views)
SELECT view_id, CASE WHEN NOT gone THEN member_id END AS member_id, CASE WHEN NOT gone THEN member_key END AS member_key,
       page_key, event_ts, arrival_ts, duration_ms, CASE WHEN NOT gone THEN header END AS header, src_partition, src_offset
FROM marked
"""


def numbered(rows: DataFrame, key: str, at: str, order: list[str], slot: str = "1 hour") -> DataFrame:
    """``rows`` with ``position``, counted from 0 for each key by ``at`` (nulls last) and ``order``, and the key's ``total``.

    Rows are ordered within slots of time, and only the slots' sizes are added up over a key, so one
    key may have a large part of all rows.
    """
    slots = rows.withColumn("_slot", F.coalesce(F.floor(F.unix_micros(at) / duration_us(slot)), F.lit(2**62)))
    before = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = slots.groupBy(key, "_slot").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(key)).alias("total"))
    inside = F.row_number().over(Window.partitionBy(key, "_slot").orderBy(F.asc_nulls_last(at), *order))
    return slots.withColumn("_in", inside).join(sizes, [key, "_slot"]).withColumn("position", F.col("_before") + F.col("_in") - 1).drop("_slot", "_in", "_before")


def member_activity_export(spark: SparkSession, data_dir: str, page_size: int = 100, location: str | None = None) -> DataFrame:
    """Each member's page views and settings changes in time order, written in pages of ``page_size`` entries.

    At the same time changes come before views, then smaller ids first; entries without a time are last.
    """
    out = location or run_folder(spark, "member_activity_export")
    views = first_deliveries(page_views(spark, data_dir).select("view_id", "member_id", "event_ts", "page_key", *DELIVERY_ORDER)).select(
        "member_id", F.lit("view").alias("kind"), F.col("event_ts").alias("at"), F.col("view_id").alias("id"), F.col("page_key").alias("detail"))
    changes = dedup_changes(spark, data_dir).select(
        "member_id", F.lit("change").alias("kind"), F.timestamp_millis("last_modified").alias("at"), F.col("seq").alias("id"), F.col("name").alias("detail"))
    entries = numbered(views.unionByName(changes).where(F.col("member_id").isNotNull()), "member_id", "at", ["kind", "id"])
    size = F.lit(page_size)
    fields = ["kind", "at", "id", "detail"]
    pages = entries.groupBy("member_id", (F.floor(F.col("position") / size) + 1).alias("page_no"), F.ceil(F.col("total") / size).alias("pages")).agg(
        F.array_sort(F.collect_list(F.struct("position", *fields))).alias("entries"))
    pages = pages.withColumn("entries", F.transform("entries", lambda e: F.struct(*[e[f].alias(f) for f in fields])))
    write_parquet(pages, out)
    return spark.read.schema(pages.schema).parquet(out)


MEMBER_ACTIVITY_EXPORT_SQL = """
WITH first AS (
  SELECT * FROM page_views QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY arrival_ts, src_partition, src_offset) = 1),
entries AS (
  SELECT member_id, 'view' AS kind, event_ts AS "at", view_id AS id, page_key AS detail FROM first
  UNION ALL
  SELECT member_id, 'change', make_timestamptz(last_modified * 1000), seq, name FROM (SELECT DISTINCT * FROM setting_changes)),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY "at" NULLS LAST, kind, id) AS place, count(*) OVER (PARTITION BY member_id) AS total
  FROM entries WHERE member_id IS NOT NULL)
SELECT member_id, (place - 1) // 100 + 1 AS page_no, (total + 99) // 100 AS pages,
       list({'kind': kind, 'at': "at", 'id': id, 'detail': detail} ORDER BY place) AS entries
FROM placed GROUP BY ALL
"""
