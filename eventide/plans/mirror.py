"""Reconciliation of the mirrored page-view copy against the page-view log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import first_by
from eventide.operators.setops import multiset_diff, not_contained
from eventide.plans.page_views import DELIVERY_ORDER
from eventide.session import configure, read_table

RECORD = ("view_id", "member_id", "page_key", "event_ts", "duration_ms")


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "mirror_views")


def mirror_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows on each side when the log (each offset once) and the mirror
    are compared as multisets."""
    views, mirror = _tables(spark, data_dir)
    source = views.dropDuplicates(["src_partition", "src_offset"])
    return multiset_diff(source, mirror, RECORD)


MIRROR_RECONCILE_SQL = """
WITH s AS (SELECT view_id, member_id, page_key, event_ts, duration_ms FROM (
             SELECT *, row_number() OVER (PARTITION BY src_partition, src_offset) AS rn FROM page_views) WHERE rn = 1),
d AS (SELECT view_id, member_id, page_key, event_ts, duration_ms, sum(w) AS d FROM (
        SELECT *, 1 AS w FROM s UNION ALL
        SELECT view_id, member_id, page_key, event_ts, duration_ms, -1 FROM mirror_views)
      GROUP BY ALL)
SELECT CASE WHEN d > 0 THEN 'missing' ELSE 'unexpected' END AS side,
       view_id, member_id, page_key, event_ts, duration_ms, abs(d)::BIGINT AS n
FROM d WHERE d <> 0
"""


def mirror_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct page-view records the mirror lacks entirely (nulls equal to nulls)."""
    views, mirror = _tables(spark, data_dir)
    return not_contained(views, mirror, RECORD)


MIRROR_CONTAINMENT_SQL = """
SELECT view_id, member_id, page_key, event_ts, duration_ms FROM page_views
EXCEPT
SELECT view_id, member_id, page_key, event_ts, duration_ms FROM mirror_views
"""


def mirror_view_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view id: 'missing', 'extra', 'same' or 'changed' in the mirror."""
    views, mirror = _tables(spark, data_dir)
    src = first_by(views.select(*RECORD, *DELIVERY_ORDER), ["view_id"], DELIVERY_ORDER).select(*RECORD)
    fields = RECORD[1:]
    # Copies in the mirror do not change a status; collapsing them first keeps a
    # heavily repeated view from landing in one task of the full outer join.
    m = mirror.select(*RECORD).distinct().withColumn("_present", F.lit(True))
    j = src.alias("s").join(
        m.alias("m"),
        [F.col("s.view_id") == F.col("m.view_id")] + [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in fields],
        "full",
    )
    # Rows of the full join: a source record with an equal mirror row (same), a
    # source record alone, or a mirror row alone.  Decide per view id.
    per_view = j.select(
        F.coalesce("s.view_id", "m.view_id").alias("view_id"),
        F.col("s.view_id").isNotNull().alias("_in_src"),
        F.col("m._present").isNotNull().alias("_in_mirror"),
    ).groupBy("view_id").agg(
        F.max(F.col("_in_src") & F.col("_in_mirror")).alias("_same"),
        F.max("_in_src").alias("_src"),
        F.max("_in_mirror").alias("_mir"),
    )
    status = (
        F.when(F.col("_same"), "same")
        .when(~F.col("_mir"), "missing")
        .when(~F.col("_src"), "extra")
        .otherwise("changed")
    )
    return per_view.select("view_id", status.alias("status"))


MIRROR_VIEW_STATUS_SQL = """
WITH s AS (SELECT view_id, member_id, page_key, event_ts, duration_ms FROM (
             SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY arrival_ts, src_partition, src_offset) AS rn
             FROM page_views) WHERE rn = 1),
ids AS (SELECT view_id FROM s UNION SELECT view_id FROM mirror_views)
SELECT ids.view_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM mirror_views m WHERE m.view_id = ids.view_id) THEN 'missing'
       WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.view_id = ids.view_id) THEN 'extra'
       WHEN EXISTS (SELECT 1 FROM s JOIN mirror_views m ON m.view_id = s.view_id
                      AND m.member_id IS NOT DISTINCT FROM s.member_id AND m.page_key IS NOT DISTINCT FROM s.page_key
                      AND m.event_ts IS NOT DISTINCT FROM s.event_ts AND m.duration_ms IS NOT DISTINCT FROM s.duration_ms
                    WHERE s.view_id = ids.view_id) THEN 'same'
       ELSE 'changed' END AS status
FROM ids
"""
