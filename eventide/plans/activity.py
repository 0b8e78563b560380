"""Member sessions and concurrent page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_us
from eventide.plans.page_views import DELIVERY_ORDER, first_deliveries, page_views
from eventide.session import read_table, run_folder, write_parquet


def _views(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The first delivery of each view, with only the named columns read."""
    return first_deliveries(page_views(spark, data_dir).select("view_id", *columns, *DELIVERY_ORDER))


# --- sessions --------------------------------------------------------------------------

def sessions(views: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """One row per session: a member's views with less than ``gap`` between neighbours.

    Views of one member in one slot of length ``gap`` always share a session, so rows
    are first summed per (member, slot) and only those sums are ordered.  A member with
    a large part of all views thus costs one row per slot, not one task for all views.
    """
    gap_us = duration_us(gap)
    t = F.unix_micros("event_ts")
    place = F.struct("event_ts", "view_id")
    page = F.struct("page_key")
    slots = (
        views.where(F.col("member_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("member_id", F.floor(t / F.lit(gap_us)).alias("_slot"))
        .agg(
            F.min("event_ts").alias("_from"), F.max("event_ts").alias("_to"), F.count(F.lit(1)).alias("_n"),
            F.min_by(page, place).alias("_entry"), F.max_by(page, place).alias("_exit"),
            F.sum(F.col("duration_ms").cast("long")).alias("_ms"),
        )
    )
    in_order = Window.partitionBy("member_id").orderBy("_slot")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_order))
    return (
        slots.withColumn("_opens", F.when(pause < gap_us, 0).otherwise(1))
        .withColumn("_session", F.sum("_opens").over(in_order))
        .groupBy("member_id", "_session")
        .agg(
            F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_n").alias("views"),
            F.min_by("_entry", "_slot")["page_key"].alias("entry_page"),
            F.max_by("_exit", "_slot")["page_key"].alias("exit_page"),
            F.sum("_ms").alias("total_duration_ms"),
        )
        .drop("_session")
    )


def member_session_report(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Sessions of each member with the member's industry, written as a table and read back."""
    views = _views(spark, data_dir, "member_id", "event_ts", "page_key", "duration_ms")
    industries = read_table(spark, data_dir, "profiles").select("member_id", "industry")
    report = sessions(views).join(industries, "member_id", "left")
    out = location or run_folder(spark, "member_session_report")
    write_parquet(report, out)
    return spark.read.schema(report.schema).parquet(out)


MEMBER_SESSION_REPORT_SQL = """
WITH first AS (
  SELECT * FROM page_views
  QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY arrival_ts, src_partition, src_offset) = 1),
v AS (SELECT *, epoch_us(event_ts) AS t FROM first WHERE member_id IS NOT NULL AND event_ts IS NOT NULL),
o AS (SELECT *, CASE WHEN t - lag(t) OVER w < 1800000000 THEN 0 ELSE 1 END AS opens
      FROM v WINDOW w AS (PARTITION BY member_id ORDER BY event_ts, view_id)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY member_id ORDER BY event_ts, view_id) AS session FROM o),
r AS (SELECT member_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS views,
             (array_agg(page_key ORDER BY event_ts, view_id))[1] AS entry_page,
             (array_agg(page_key ORDER BY event_ts, view_id))[-1] AS exit_page,
             sum(duration_ms)::BIGINT AS total_duration_ms
      FROM s GROUP BY member_id, session)
SELECT r.*, p.industry FROM r LEFT JOIN profiles p USING (member_id)
"""


# --- concurrent views ----------------------------------------------------------------------

def peak_concurrent(views: DataFrame) -> DataFrame:
    """Per hour, the most views open at one instant; a view is open for ``duration_ms``
    from ``event_ts`` on, its end excluded.

    Openings and closings are summed per instant.  The running total is taken within each
    minute and starts from the total of the hour's earlier minutes, so no task orders more
    than one minute's instants.
    """
    hour, minute = duration_us("1 hour"), duration_us("1 minute")
    opened = F.unix_micros("event_ts")
    spans = views.where(F.col("event_ts").isNotNull() & (F.col("duration_ms") > 0)).select(
        opened.alias("_from"), (opened + F.col("duration_ms").cast("long") * 1000).alias("_to")
    )
    first_hour, last_hour = F.floor(F.col("_from") / hour), F.floor((F.col("_to") - 1) / hour)
    steps = (
        spans.withColumn("_h", F.explode(F.sequence(first_hour, last_hour)))
        .select("_h", F.inline(F.array(
            F.struct(F.greatest("_from", F.col("_h") * hour).alias("_t"), F.lit(1).alias("_step")),
            F.struct(F.col("_to").alias("_t"), F.lit(-1).alias("_step")),
        )))
        .where(F.col("_t") < (F.col("_h") + 1) * hour)
        .groupBy("_h", "_t").agg(F.sum("_step").alias("_step"))
        .withColumn("_m", F.floor(F.col("_t") / minute))
    )
    within = Window.partitionBy("_h", "_m").orderBy("_t")
    minutes = (
        steps.withColumn("_open", F.sum("_step").over(within))
        .groupBy("_h", "_m").agg(F.max("_open").alias("_peak"), F.sum("_step").alias("_net"))
    )
    earlier = Window.partitionBy("_h").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    return (
        minutes.withColumn("_peak", F.col("_peak") + F.coalesce(F.sum("_net").over(earlier), F.lit(0)))
        .groupBy("_h").agg(F.max("_peak").alias("peak_views"))
        .select(F.timestamp_micros(F.col("_h") * hour).alias("hour_start"), "peak_views")
    )


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the largest number of page views open at the same moment."""
    return peak_concurrent(_views(spark, data_dir, "event_ts", "duration_ms"))


PEAK_CONCURRENT_VIEWS_SQL = """
WITH first AS (
  SELECT * FROM page_views
  QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY arrival_ts, src_partition, src_offset) = 1),
v AS (SELECT epoch_us(event_ts) AS a, epoch_us(event_ts) + duration_ms::BIGINT * 1000 AS b
      FROM first WHERE event_ts IS NOT NULL AND duration_ms > 0),
h AS (SELECT a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM v),
e AS (SELECT h, greatest(a, h * 3600000000) AS t, 1 AS step FROM h
      UNION ALL SELECT h, b, -1 FROM h WHERE b < (h + 1) * 3600000000),
r AS (SELECT h, sum(step) OVER (PARTITION BY h ORDER BY t RANGE UNBOUNDED PRECEDING) AS open FROM e)
SELECT make_timestamp(h * 3600000000) AS hour_start, max(open)::BIGINT AS peak_views FROM r GROUP BY h
"""
