"""How visitors move between pages, and which pages draw them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.asof import next_in_order
from eventide.plans.page_views import DELIVERY_ORDER, first_deliveries, page_views
from eventide.session import materialize


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from page to page within a browser session, with their share of all moves from that page.

    The last view of a session moves to null.  Views without a time, page or session are left out.
    Sessions are ordered in slots of time, so an endless one isn't the work of one task.
    """
    views = page_views(spark, data_dir).select("view_id", "event_ts", "page_key", F.col("header.session_id").alias("session_id"), *DELIVERY_ORDER)
    views = first_deliveries(views).dropna(subset=["event_ts", "page_key", "session_id"])
    views = views.select("session_id", "view_id", "page_key", F.unix_micros("event_ts").alias("at_us"))
    moves = next_in_order(views, ["session_id"], "at_us", ["view_id"], ["page_key"])
    counts = moves.groupBy(F.col("page_key").alias("from_page"), F.col("next.page_key").alias("to_page")).agg(F.count(F.lit(1)).alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


PAGE_TRANSITION_COUNTS_SQL = """
WITH first AS (
  SELECT view_id, event_ts, page_key, header.session_id AS session_id FROM page_views
  QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY arrival_ts, src_partition, src_offset) = 1),
moves AS (
  SELECT page_key AS from_page, lead(page_key) OVER (PARTITION BY session_id ORDER BY event_ts, view_id) AS to_page
  FROM first WHERE event_ts IS NOT NULL AND page_key IS NOT NULL AND session_id IS NOT NULL)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
"""


def trending_pages_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each day's ``top`` pages by distinct members, with their rank among all pages of the day before.

    Only the best pages of a day are ever sorted.  A page's earlier rank is one more than the number
    of pages ahead of it that day, so no day's pages meet in one task.
    """
    views = page_views(spark, data_dir).select(F.to_date("event_ts").alias("day"), "page_key", "member_id").dropna()
    audience = materialize(views.groupBy("day", "page_key").agg(F.countDistinct("member_id").alias("members")), "trending_pages_daily")
    best = Window.partitionBy("day").orderBy(F.desc("members"), "page_key")
    ranked = audience.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    before = audience.select(F.date_add("day", 1).alias("day"), F.col("page_key").alias("other"), F.col("members").alias("had"))
    then = ranked.select("day", "page_key").join(before.withColumnRenamed("other", "page_key"), ["day", "page_key"])
    ahead = (F.col("b.had") > F.col("t.had")) | ((F.col("b.had") == F.col("t.had")) & (F.col("other") <= F.col("page_key")))
    # A page counts itself, so its rank is the count.
    earlier = before.alias("b").join(then.alias("t"), (F.col("b.day") == F.col("t.day")) & ahead).groupBy("t.day", "page_key").agg(
        F.count(F.lit(1)).cast("int").alias("previous_rank"))
    return ranked.join(earlier, ["day", "page_key"], "left").select("day", "rank", "page_key", "members", "previous_rank")


TRENDING_PAGES_DAILY_SQL = """
WITH audience AS (
  SELECT CAST(event_ts AS DATE) AS day, page_key, count(DISTINCT member_id) AS members FROM page_views
  WHERE event_ts IS NOT NULL AND page_key IS NOT NULL AND member_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY members DESC, page_key) AS rank FROM audience)
SELECT r.day, r.rank, r.page_key, r.members, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.page_key = r.page_key AND p.day = r.day - 1 WHERE r.rank <= 10
"""
