"""Time on page, from hourly summaries that are merged into days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.combine import Percentiles, extract, merge_summaries, summarize
from eventide.session import configure, read_table, run_folder, write_parquet

DWELL = Percentiles([50, 90, 99])


def page_dwell_percentiles(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Views and percentiles of time on page, per page and UTC day.

    One summary per page and hour is written to a table; the days come from that table alone.
    Percentiles are within 1% of the exact value, counts are exact.  Views without an event time
    or a duration don't count; a null page is a page of its own.
    """
    configure(spark)
    root = location or run_folder(spark, "page_dwell_percentiles")
    views = read_table(spark, data_dir, "page_views").where(F.col("event_ts").isNotNull())
    hourly = summarize(views.select("page_key", F.date_trunc("hour", "event_ts").alias("hour"), "duration_ms"),
                       ["page_key", "hour"], "duration_ms", DWELL)
    write_parquet(hourly, root)
    stored = spark.read.schema(hourly.schema).parquet(root).withColumn("day", F.to_date("hour"))
    daily = merge_summaries(stored, ["page_key", "day"], DWELL)
    return extract(daily, DWELL, "views long, p50_ms double, p90_ms double, p99_ms double")
