"""Views joined to a settings table that changes while they arrive."""

import datetime as dt

from eventide.plans.ingest import CHANGE_SCHEMA, settings_enrichment_stream

VIEW_SCHEMA = "view_id long, src_partition int, src_offset long, member_key string, event_ts timestamp"


def land(spark, folder, n, change, view):
    """One file of each stream, made up for the test."""
    spark.createDataFrame([change], CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/setting_changes.parquet")
    spark.createDataFrame([(n, 0, n, view, dt.datetime(2026, 3, 1))], VIEW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/page_views.parquet")


def test_a_view_between_two_changes_sees_only_the_first(spark, tmp_path):
    data, root = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, data, 1, (1, 7, "first", "en", "UPSERT", 10), "7")
    land(spark, data, 2, (2, 7, "second", "en", "UPSERT", 20), "7")
    land(spark, data, 3, (3, 7, None, None, "DELETE", 30), "7")
    run = lambda: {r.view_id: r.name for r in settings_enrichment_stream(spark, data, root, files_per_batch=1).collect()}
    assert run() == {1: "first", 2: "second", 3: None}
    land(spark, data, 4, (4, 7, "late and old", "en", "UPSERT", 5), "7")
    land(spark, data, 5, (5, 7, "fourth", "en", "UPSERT", 40), None)
    land(spark, data, 6, (6, 8, "other", "en", "UPSERT", 1), "7")
    assert run() == {1: "first", 2: "second", 3: None, 4: None, 5: None, 6: "fourth"}
