"""Plan checks: expression-only jobs stay in the JVM and scans read only the
columns they need, with filters pushed into the Parquet reader."""

import contextlib
import io

import pytest

from eventide.plans import mirror, page_views, settings, text, topics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.01"


@pytest.mark.parametrize("job", [
    page_views.views_per_window, page_views.member_view_totals, page_views.arrival_lag_by_hour,
    page_views.page_hourly_stats, page_views.record_expression_select, page_views.mean_duration_per_member,
    settings.settings_asof_enrichment, settings.cogroup_views_changes, settings.tagged_union_views_changes,
    mirror.mirror_reconcile, mirror.mirror_view_status, topics.hash_bucket_counts, topics.processed_prefix_map,
    topics.replayed_offsets, text.text_word_total,
])
def test_no_python_in_expression_jobs(spark, folder, job):
    plan = plan_text(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_text(page_views.views_per_window(spark, folder))
    assert "ReadSchema: struct<event_ts:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(event_ts)]" in plan


def test_word_total_reads_one_column(spark, folder):
    plan = plan_text(text.text_word_total(spark, folder))
    assert "ReadSchema: struct<line:string>" in plan
    assert "Generate" not in plan  # words are counted per line, never exploded


def test_topic_filter_is_pushed_down(spark, folder):
    plan = plan_text(topics.hash_bucket_counts(spark, folder))
    assert "EqualTo(topic,load-test-strings)" in plan
