"""Event-time jobs replayed from the stored log: watermarks, lateness and panes.

The watermark a row meets is the greatest event time among rows that arrived
strictly before it (see ``eventide.operators.watermark``); pane timing follows
the first-arrival-plus-delay trigger (see ``eventide.operators.panes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import prefixed
from eventide.functions.time import duration_us
from eventide.operators.asof import asof_forward
from eventide.operators.panes import first_arrival_panes, panes_from_ticks
from eventide.operators.watermark import arrival_ticks, with_watermark_met
from eventide.session import configure, read_table, run_folder, write_parquet
from eventide.streaming.tables import end_marks, run_to_end, timed
from eventide.streaming.windows import closed_window_counts_stream


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "page_views")


def _window_us(size: str):
    us = duration_us(size)
    t = F.unix_micros("event_ts")
    start = t - F.pmod(t, F.lit(us))
    return start, start + F.lit(us)


# --- closed windows ------------------------------------------------------------------

def arrived_in_time(views: DataFrame, size: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Event times of the rows that arrived while their window was open."""
    v = views.where(F.col("event_ts").isNotNull()).select("event_ts", "arrival_ts")
    met = with_watermark_met(v, "event_ts", "arrival_ts", duration_us(delay), out="_wm")
    return met.where(F.col("_wm").isNull() | (F.col("_wm") < _window_us(size)[1])).select("event_ts")


def closed_window_counts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """1-minute view counts emitted once the 10-minute-delayed watermark passes
    the window end; rows arriving after their window closed are left out.

    A stream's watermark only moves between batches, so rows that came too late are taken out
    first, by the watermark that each met.  The stream then emits every window once.
    """
    root = location or run_folder(spark, "closed_window_counts")
    arrived_in_time(_views(spark, data_dir)).write.mode("ignore").parquet(f"{root}/views")
    views = spark.readStream.schema("event_ts timestamp").parquet(f"{root}/views")
    counts = closed_window_counts_stream(timed(views, F.col("event_ts"), "10 minutes", end_marks(spark, f"{root}/end")), "at", "1 minute")
    run_to_end(counts.writeStream.format("parquet").option("path", f"{root}/counts"), f"{root}/_checkpoint", f"{root}/end", batches=False)
    return spark.read.schema(counts.schema).parquet(f"{root}/counts")


WATERMARK_CTE = """
r AS (SELECT *, epoch_us(event_ts) AS e, epoch_us(arrival_ts) AS a FROM page_views WHERE event_ts IS NOT NULL),
w AS (SELECT *, max(e) OVER (ORDER BY a RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM r)
"""

CLOSED_WINDOW_COUNTS_SQL = "WITH " + WATERMARK_CTE + """
SELECT make_timestamp(e // 60000000 * 60000000) AS window_start,
       make_timestamp(e // 60000000 * 60000000 + 60000000) AS window_end, count(*) AS n
FROM w WHERE wm IS NULL OR wm - 600000000 < e // 60000000 * 60000000 + 60000000
GROUP BY 1, 2
"""


# --- late rows ----------------------------------------------------------------------------

def late_row_status(views: DataFrame, size: str = "1 hour", lateness: str = "90 minutes") -> DataFrame:
    """Label each row 'on_time', 'late' or 'dropped' by the watermark it met and
    its window's end (the test is on the window end, not the row's time)."""
    v = views.where(F.col("event_ts").isNotNull())
    start, end = _window_us(size)
    met = with_watermark_met(v, "event_ts", "arrival_ts", out="_wm")
    status = (
        F.when(F.col("_wm").isNull() | (F.col("_wm") < end), "on_time")
        .when(F.col("_wm") < end + F.lit(duration_us(lateness)), "late")
        .otherwise("dropped")
    )
    return met.select(
        "view_id", "src_partition", "src_offset", F.timestamp_micros(start).alias("window_start"), status.alias("status")
    )


def late_row_audit(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Audit of 1-hour windows with 90 minutes of allowed lateness; kept and
    dropped rows are written to separate outputs."""
    labelled = late_row_status(_views(spark, data_dir))
    root = location or run_folder(spark, "late_row_audit")
    outputs = labelled.withColumn("output", F.when(F.col("status") == "dropped", "dropped").otherwise("kept"))
    write_parquet(outputs, root, partition_by=["output"])
    return spark.read.schema(outputs.schema).parquet(root).select("view_id", "src_partition", "src_offset", "window_start", "status")


LATE_ROW_AUDIT_SQL = "WITH " + WATERMARK_CTE + """
SELECT view_id, src_partition, src_offset, make_timestamp(e // 3600000000 * 3600000000) AS window_start,
  CASE WHEN wm IS NULL OR wm < e // 3600000000 * 3600000000 + 3600000000 THEN 'on_time'
       WHEN wm < e // 3600000000 * 3600000000 + 3600000000 + 5400000000 THEN 'late'
       ELSE 'dropped' END AS status
FROM w
"""


# --- panes ---------------------------------------------------------------------------------

def windowed_count_panes_of(
    views: DataFrame, size: str = "5 seconds", delay: str = "5 seconds", lateness: str = "1 second"
) -> DataFrame:
    """Discarding panes per event-time window: each pane fires ``delay`` after its
    first arrival; rows beyond the allowed lateness are dropped first.

    Rows collapse to (window, arrival instant) counts before the watermark is
    attached; the pane chain runs on those ticks.
    """
    v = views.where(F.col("event_ts").isNotNull())
    start, end = _window_us(size)
    per_tick = v.groupBy(start.alias("_ws"), end.alias("_we"), F.unix_micros("arrival_ts").alias("_t")).agg(
        F.count(F.lit(1)).alias("n")
    )
    marks = arrival_ticks(v, "event_ts", "arrival_ts").withColumnRenamed("_a", "_t")
    kept = per_tick.join(marks, "_t", "left").where(
        F.col("_wm").isNull() | (F.col("_wm") < F.col("_we") + F.lit(duration_us(lateness)))
    ).select("_ws", "_t", "n")
    panes = panes_from_ticks(kept, ["_ws"], duration_us(delay), ["n"], False)
    return panes.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(duration_us(size))).alias("window_end"),
        F.col("pane_index").cast("int").alias("pane_index"),
        "n",
        prefixed("Count in window is ", "n").alias("message"),
    )


def windowed_count_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second window counts in discarding panes fired 5 s after each pane's first
    arrival, with 1 s of allowed lateness."""
    return windowed_count_panes_of(_views(spark, data_dir))


def early_global_sum_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early accumulating panes of the global duration sum, each fired 5 minutes
    after its first arrival."""
    v = _views(spark, data_dir).select("arrival_ts", F.coalesce(F.col("duration_ms").cast("long"), F.lit(0)).alias("d"))
    panes = first_arrival_panes(v, [], "arrival_ts", duration_us("5 minutes"), {"total": F.col("d")}, True)
    return panes.select("pane_index", "fired_at", F.col("total").cast("long").alias("total"))


def member_pane_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulating panes a per-member global window with a 1-day processing-time
    early trigger would have emitted."""
    v = _views(spark, data_dir).where(F.col("member_key").isNotNull())
    panes = first_arrival_panes(
        v, ["member_key"], "arrival_ts", duration_us("1 day"),
        {"views": F.lit(1).cast("long"), "total_duration_ms": F.coalesce(F.col("duration_ms").cast("long"), F.lit(0))},
        True,
    )
    return panes.select("member_key", "pane_index", "fired_at", "views", "total_duration_ms")


def page_window_early_panes(
    spark: SparkSession, data_dir: str, size: str = "1 hour", early: str = "10 minutes", lateness: str = "0 seconds"
) -> DataFrame:
    """Hourly view counts per page: EARLY accumulating panes fired 10 minutes after
    each pane's first arrival, then one ON_TIME pane when the watermark passes
    the window end; a window the watermark never passes gets its ON_TIME pane at
    end of input (``fired_at`` null).  Rows arriving while the watermark is less
    than ``lateness`` past the window end each fire a LATE pane at their arrival
    (accumulating); later rows are dropped.  The default allows no lateness."""
    v = _views(spark, data_dir).where(F.col("event_ts").isNotNull()).select("page_key", "event_ts", "arrival_ts")
    start, end = _window_us(size)
    per_tick = v.groupBy("page_key", start.alias("_ws"), end.alias("_we"), F.unix_micros("arrival_ts").alias("_t")).agg(
        F.count(F.lit(1)).alias("views")
    )
    marks = arrival_ticks(v, "event_ts", "arrival_ts")
    kept = per_tick.join(marks.withColumnRenamed("_a", "_t"), "_t", "left").where(
        F.col("_wm").isNull() | (F.col("_wm") < F.col("_we"))
    ).select("page_key", "_ws", "_we", "_t", "views")
    # When the watermark first reaches each window end: the earliest arrival
    # whose watermark is at or past it (the watermark never decreases).
    by_wm = marks.where(F.col("_wm").isNotNull()).groupBy("_wm").agg(F.min("_a").alias("_a"))
    ends = per_tick.select("_we").distinct()
    on_time = asof_forward(ends, by_wm, [], "_we", "_wm", ["_a"], out="_t").select(
        "_we", F.col("_t._a").alias("_on_time")
    )
    panes = panes_from_ticks(kept, ["page_key", "_ws", "_we"], duration_us(early), ["views"], True).join(
        on_time, "_we", "left"
    )
    early_panes = panes.where(
        F.col("_on_time").isNull() | (F.unix_micros("fired_at") < F.col("_on_time"))
    ).select("page_key", "_ws", "_we", "pane_index", "fired_at", F.lit("EARLY").alias("timing"), "views")
    totals = kept.groupBy("page_key", "_ws", "_we").agg(F.sum("views").alias("views"))
    n_early = early_panes.groupBy(F.col("page_key").alias("_pk"), F.col("_ws").alias("_pws")).agg(
        F.count(F.lit(1)).alias("_k")
    )
    same_window = F.col("page_key").eqNullSafe(F.col("_pk")) & (F.col("_ws") == F.col("_pws"))
    on_time_panes = (
        totals.join(on_time, "_we", "left")
        .join(n_early, same_window, "left")
        .select(
            "page_key", "_ws", "_we",
            F.coalesce("_k", F.lit(0)).cast("long").alias("pane_index"),
            F.timestamp_micros("_on_time").alias("fired_at"),
            F.lit("ON_TIME").alias("timing"),
            "views",
        )
    )
    late_us = duration_us(lateness)
    if late_us > 0:
        late_ticks = per_tick.join(marks.withColumnRenamed("_a", "_t"), "_t").where(
            (F.col("_wm") >= F.col("_we")) & (F.col("_wm") < F.col("_we") + F.lit(late_us))
        )
        base = on_time_panes.select(
            F.col("page_key").alias("_pk"), F.col("_ws").alias("_pws"),
            (F.col("pane_index") + 1).alias("_next"), F.col("views").alias("_base"),
        )
        w = Window.partitionBy("page_key", "_ws").orderBy("_t")
        late_panes = (
            late_ticks.join(base, F.col("page_key").eqNullSafe(F.col("_pk")) & (F.col("_ws") == F.col("_pws")), "left")
            .select(
                "page_key", "_ws", "_we",
                (F.coalesce("_next", F.lit(0)) + F.row_number().over(w) - 1).cast("long").alias("pane_index"),
                F.timestamp_micros("_t").alias("fired_at"),
                F.lit("LATE").alias("timing"),
                (F.coalesce("_base", F.lit(0)) + F.sum("views").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .cast("long").alias("views"),
            )
        )
        on_time_panes = on_time_panes.unionByName(late_panes)
    return early_panes.unionByName(on_time_panes).select(
        "page_key",
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros("_we").alias("window_end"),
        "pane_index", "timing", "fired_at", "views",
    )


def late_panes(views: DataFrame, size: str = "1 hour", lateness: str = "30 minutes") -> DataFrame:
    """Per page and window, the ON_TIME pane that fires when the watermark closes the window
    and one accumulating LATE pane for each later arrival instant within ``lateness``.

    An arrival moves the watermark to its event time at once.  The instant at which the
    watermark reached each window end is a minimum over one row per slot of event time.
    ``lateness`` must divide ``size``.
    """
    step, late_us, size_us = duration_us(lateness), duration_us(lateness), duration_us(size)
    v = views.where(F.col("event_ts").isNotNull())
    start, end = _window_us(size)
    per_tick = v.groupBy("page_key", start.alias("_ws"), end.alias("_we"), F.unix_micros("arrival_ts").alias("_t")).agg(
        F.count(F.lit(1)).alias("n")
    )
    t = F.unix_micros("event_ts")
    seen = v.groupBy((t - F.pmod(t, F.lit(step))).alias("_e")).agg(F.min(F.unix_micros("arrival_ts")).alias("_a"))
    # Window ends and expiries at which no event lies get a row of their own.
    bounds = seen.select((F.col("_e") - F.pmod("_e", F.lit(size_us)) + size_us).alias("_we")).distinct()
    marks = bounds.select(F.explode(F.array(F.col("_we"), F.col("_we") + late_us)).alias("_e"), F.lit(None).cast("long").alias("_a"))
    from_here_on = Window.partitionBy(F.lit(0)).orderBy(F.desc("_e")).rowsBetween(Window.unboundedPreceding, 0)
    reached = seen.unionByName(marks).groupBy("_e").agg(F.min("_a").alias("_a")).select("_e", F.min("_a").over(from_here_on).alias("_a"))
    closed = reached.select(F.col("_e").alias("_we"), F.col("_a").alias("_closed"))
    expired = reached.select((F.col("_e") - late_us).alias("_we"), F.col("_a").alias("_expired"))
    fires = (
        per_tick.join(closed, "_we").join(expired, "_we")
        .where(F.col("_expired").isNull() | (F.col("_t") <= F.col("_expired")))
        .groupBy("page_key", "_ws", F.when(F.col("_closed").isNotNull(), F.greatest("_t", "_closed")).alias("_fired"))
        .agg(F.sum("n").alias("n"))
    )
    in_order = Window.partitionBy("page_key", "_ws").orderBy("_fired")
    index = F.row_number().over(in_order) - 1
    return fires.select(
        "page_key",
        F.timestamp_micros("_ws").alias("window_start"),
        index.alias("pane_index"),
        F.when(index == 0, "ON_TIME").otherwise("LATE").alias("timing"),
        F.timestamp_micros("_fired").alias("fired_at"),
        F.sum("n").over(in_order).alias("n"),
    )


def page_window_late_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly view counts per page: an on-time pane, then late panes for 30 minutes."""
    return late_panes(_views(spark, data_dir).select("page_key", "event_ts", "arrival_ts"))


PAGE_WINDOW_LATE_PANES_SQL = """
WITH v AS (SELECT page_key, epoch_us(event_ts) AS e, epoch_us(arrival_ts) AS a,
                  epoch_us(event_ts) // 3600000000 * 3600000000 AS ws FROM page_views WHERE event_ts IS NOT NULL),
b AS (SELECT w.ws, min(v.a) FILTER (WHERE v.e >= w.ws + 3600000000) AS closed,
             min(v.a) FILTER (WHERE v.e >= w.ws + 5400000000) AS expired
      FROM (SELECT DISTINCT ws FROM v) w, v GROUP BY w.ws),
f AS (SELECT page_key, ws, CASE WHEN closed IS NOT NULL THEN greatest(a, closed) END AS fired, count(*) AS n
      FROM v JOIN b USING (ws) WHERE expired IS NULL OR a <= expired GROUP BY ALL),
p AS (SELECT *, (row_number() OVER o - 1)::INT AS i, sum(n) OVER o AS total
      FROM f WINDOW o AS (PARTITION BY page_key, ws ORDER BY fired))
SELECT page_key, make_timestamp(ws) AS window_start, i AS pane_index, CASE i WHEN 0 THEN 'ON_TIME' ELSE 'LATE' END AS timing,
       make_timestamp(fired) AS fired_at, total::BIGINT AS n
FROM p
"""
