"""Jobs over the page-view log: windows, per-member aggregates, lag, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import prefixed
from eventide.functions.time import bucket_start, micros_between, window_bounds
from eventide.functions.records import expr_column
from eventide.operators.aggregates import count_per_window, max_global, mean_per_key
from eventide.operators.ordering import first_by, last_by
from eventide.session import configure, read_table, run_folder, write_parquet

DELIVERY_ORDER = ("arrival_ts", "src_partition", "src_offset")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "page_views")


# --- windows --------------------------------------------------------------

def count_views_per_window(views: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Rows per epoch-aligned event-time window, with the count formatted as a message."""
    start, end = window_bounds("event_ts", size)
    counts = count_per_window(views.where(F.col("event_ts").isNotNull()), start, end)
    return counts.withColumn("message", prefixed("Count in window is ", "n"))


def views_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per 5-second event-time window, with a formatted message."""
    return count_views_per_window(page_views(spark, data_dir)).select(
        "window_start", "window_end", "n", "message"
    )


VIEWS_PER_WINDOW_SQL = """
SELECT make_timestamp(epoch_us(event_ts) // 5000000 * 5000000) AS window_start,
       make_timestamp(epoch_us(event_ts) // 5000000 * 5000000 + 5000000) AS window_end,
       count(*) AS n,
       'Count in window is ' || count(*) AS message
FROM page_views WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""


def member_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per message key and 1-minute event-time window."""
    v = page_views(spark, data_dir).where(F.col("member_key").isNotNull() & F.col("event_ts").isNotNull())
    start, _ = window_bounds("event_ts", "1 minute")
    return v.groupBy("member_key", start.alias("window_start")).agg(F.count(F.lit(1)).alias("n"))


MEMBER_WINDOW_COUNTS_SQL = """
SELECT member_key, make_timestamp(epoch_us(event_ts) // 60000000 * 60000000) AS window_start, count(*) AS n
FROM page_views WHERE member_key IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2
"""


# --- per-member aggregates -------------------------------------------------

def member_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: views, total time on page, first and last event time."""
    v = page_views(spark, data_dir).where(F.col("member_id").isNotNull())
    return v.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.col("duration_ms").cast("long")).alias("total_duration_ms"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


MEMBER_VIEW_TOTALS_SQL = """
SELECT member_id, count(*) AS views, sum(duration_ms)::BIGINT AS total_duration_ms,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM page_views WHERE member_id IS NOT NULL GROUP BY member_id
"""


def mean_duration_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time on page per message key (keys compared exactly), as a double."""
    return mean_per_key(page_views(spark, data_dir), "member_key", "duration_ms", "mean_duration_ms")


MEAN_DURATION_PER_MEMBER_SQL = """
SELECT member_key, avg(duration_ms)::DOUBLE AS mean_duration_ms
FROM page_views WHERE member_key IS NOT NULL GROUP BY member_key
"""


def max_duration_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest time on page over the whole log."""
    return max_global(page_views(spark, data_dir), "duration_ms", "max_duration_ms")


MAX_DURATION_GLOBAL_SQL = "SELECT max(duration_ms) AS max_duration_ms FROM page_views"


# --- arrival lag --------------------------------------------------------------

def arrival_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: views, views arriving over 60 s late, largest and smallest lag."""
    v = page_views(spark, data_dir).where(F.col("event_ts").isNotNull())
    lag = micros_between("arrival_ts", "event_ts")
    return v.groupBy(bucket_start("event_ts", "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count(F.when(lag > 60_000_000, True)).alias("late_views"),
        F.max(lag).alias("max_lag_us"),
        F.min(lag).alias("min_lag_us"),
    )


ARRIVAL_LAG_BY_HOUR_SQL = """
SELECT make_timestamp(epoch_us(event_ts) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS views,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(event_ts) > 60000000) AS late_views,
       max(epoch_us(arrival_ts) - epoch_us(event_ts)) AS max_lag_us,
       min(epoch_us(arrival_ts) - epoch_us(event_ts)) AS min_lag_us
FROM page_views WHERE event_ts IS NOT NULL GROUP BY 1
"""


def arrival_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of arrival lag (seconds) per event day, one pass.

    ``percentile_approx`` keeps a mergeable quantile sketch per day; with
    ``accuracy`` A the rank error is at most N / A.
    """
    v = page_views(spark, data_dir).where(F.col("event_ts").isNotNull())
    lag_s = micros_between("arrival_ts", "event_ts").cast("double") / 1_000_000
    q = F.percentile_approx(lag_s, [0.5, 0.95, 0.99], accuracy)
    return (
        v.groupBy(F.to_date("event_ts").alias("day"))
        .agg(q.alias("_q"))
        .select("day", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s"))
    )


# --- distinct members -----------------------------------------------------------

def distinct_members_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewing members per event hour."""
    v = page_views(spark, data_dir).where(F.col("event_ts").isNotNull() & F.col("member_id").isNotNull())
    return v.groupBy(bucket_start("event_ts", "1 hour").alias("hour_start")).agg(
        F.count_distinct("member_id").alias("members")
    )


DISTINCT_MEMBERS_PER_HOUR_SQL = """
SELECT make_timestamp(epoch_us(event_ts) // 3600000000 * 3600000000) AS hour_start,
       count(DISTINCT member_id) AS members
FROM page_views WHERE event_ts IS NOT NULL AND member_id IS NOT NULL GROUP BY 1
"""


def approx_distinct_members_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct viewing members per event hour estimated by HyperLogLog++ in one pass.

    ``rsd`` is the relative standard deviation; 0.01 keeps the estimate within
    5 % of the exact count with overwhelming probability.
    """
    v = page_views(spark, data_dir).where(F.col("event_ts").isNotNull() & F.col("member_id").isNotNull())
    return v.groupBy(bucket_start("event_ts", "1 hour").alias("hour_start")).agg(
        F.approx_count_distinct("member_id", rsd).cast("long").alias("members_est")
    )


# --- deduplicated views -----------------------------------------------------------

def first_deliveries(views: DataFrame) -> DataFrame:
    """One row per view id: the earliest delivery by (arrival, partition, offset)."""
    return first_by(views, ["view_id"], DELIVERY_ORDER)


def dedup_redelivered_views(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Drop replays and producer retries, keeping each view's first delivery; the
    result is written as a table and read back."""
    out = location or run_folder(spark, "dedup_redelivered_views")
    views = first_deliveries(page_views(spark, data_dir))
    write_parquet(views, out)
    return spark.read.schema(views.schema).parquet(out)


DEDUP_REDELIVERED_VIEWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY arrival_ts, src_partition, src_offset) AS rn
  FROM page_views) WHERE rn = 1
"""


def page_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and event hour: distinct views, distinct members, total time on page."""
    needed = page_views(spark, data_dir).select("view_id", "page_key", "event_ts", "member_id", "duration_ms", *DELIVERY_ORDER)
    v = first_deliveries(needed).where(F.col("event_ts").isNotNull())
    return v.groupBy("page_key", bucket_start("event_ts", "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("member_id").alias("members"),
        F.sum(F.col("duration_ms").cast("long")).alias("total_duration_ms"),
    )


PAGE_HOURLY_STATS_SQL = """
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY arrival_ts, src_partition, src_offset) AS rn
    FROM page_views) WHERE rn = 1 AND event_ts IS NOT NULL)
SELECT page_key, make_timestamp(epoch_us(event_ts) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS views, count(DISTINCT member_id) AS members, sum(duration_ms)::BIGINT AS total_duration_ms
FROM first GROUP BY 1, 2
"""


# --- validation and expressions -------------------------------------------------------

def validation_flags(views: DataFrame) -> DataFrame:
    """Add the three quarantine flags to each view."""
    key_mismatch = F.col("member_id").isNotNull() & (
        F.col("member_key").isNull() | (F.col("member_key") != F.col("member_id").cast("string"))
    )
    return views.select(
        "*",
        key_mismatch.alias("key_mismatch"),
        F.col("event_ts").isNull().alias("missing_event_time"),
        F.coalesce(F.col("arrival_ts") < F.col("event_ts"), F.lit(False)).alias("clock_ahead"),
    )


def split_valid(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, flagged)``: clean rows unchanged, flagged rows with their reasons."""
    flagged = validation_flags(views)
    any_flag = F.col("key_mismatch") | F.col("missing_event_time") | F.col("clock_ahead")
    clean = flagged.where(~any_flag).select(*views.columns)
    return clean, flagged.where(any_flag)


def page_view_validation(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write flagged page views to a quarantine table with their reasons and pass
    the others on; returns the quarantine table."""
    clean, flagged = split_valid(page_views(spark, data_dir))
    root = location or run_folder(spark, "page_view_validation")
    cols = ["view_id", "src_partition", "src_offset", "key_mismatch", "missing_event_time", "clock_ahead"]
    write_parquet(flagged.select(*cols), f"{root}/quarantine")
    write_parquet(clean, f"{root}/valid")
    return spark.read.parquet(f"{root}/quarantine")


PAGE_VIEW_VALIDATION_SQL = """
SELECT view_id, src_partition, src_offset,
       (member_id IS NOT NULL AND (member_key IS NULL OR member_key <> CAST(member_id AS VARCHAR))) AS key_mismatch,
       event_ts IS NULL AS missing_event_time,
       coalesce(arrival_ts < event_ts, false) AS clock_ahead
FROM page_views
WHERE (member_id IS NOT NULL AND (member_key IS NULL OR member_key <> CAST(member_id AS VARCHAR)))
   OR event_ts IS NULL OR coalesce(arrival_ts < event_ts, false)
"""


def record_expression_select(spark: SparkSession, data_dir: str, expression: str = "header.locale") -> DataFrame:
    """Evaluate a SQL expression string per page view (here a nested header field)."""
    v = page_views(spark, data_dir)
    return v.select("view_id", "src_partition", "src_offset", expr_column(expression, "locale"))


RECORD_EXPRESSION_SELECT_SQL = "SELECT view_id, src_partition, src_offset, header.locale AS locale FROM page_views"


# --- latest view per member -------------------------------------------------------------

def last_seen_order():
    """Later event first, then higher view id; among copies the earliest delivery."""
    return (
        F.col("event_ts"),
        F.col("view_id"),
        -F.unix_micros("arrival_ts"),
        -F.col("src_partition"),
        -F.col("src_offset"),
    )


def last_seen(views: DataFrame) -> DataFrame:
    """Latest view per member by (event time, view id); earlier delivery wins ties."""
    v = views.where(F.col("member_id").isNotNull() & F.col("event_ts").isNotNull())
    return last_by(v, ["member_id"], last_seen_order())


MEMBER_LAST_SEEN_SQL = """
SELECT member_id, view_id, page_key, event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id
           ORDER BY event_ts DESC, view_id DESC, arrival_ts, src_partition, src_offset) AS rn
  FROM page_views WHERE member_id IS NOT NULL AND event_ts IS NOT NULL) WHERE rn = 1
"""
