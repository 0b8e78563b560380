"""Jobs that write tables and read them back return no rows for empty tables."""

import pytest

from eventide.plans import completeness, dwell, ingest, members, navigation, profiles, settings, streams, tasks, topics
from eventide.session import read_table


@pytest.fixture(scope="module")
def empty(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("page_views", "raw_messages", "stream_records", "setting_changes", "mirror_views", "profiles"):
        read_table(spark, sf001, name).where("false").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    topics.message_hash_relay, ingest.keyed_log_sink, ingest.views_landed_by_day, ingest.settings_enrichment_stream,
    streams.three_input_two_joins, tasks.typed_action_log, dwell.page_dwell_percentiles, completeness.log_completeness_report,
    ingest.latest_settings_upsert_stream, topics.topic_views_enriched, profiles.profile_copy_refresh, settings.settings_change_audit,
    navigation.page_transition_counts, navigation.trending_pages_daily, members.erase_deleted_members, members.member_activity_export,
])
def test_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
