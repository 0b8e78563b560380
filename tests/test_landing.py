"""Jobs read tables of any number of files, resume where they stopped, and decode strictly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators.process import PassThroughTask, process_rows
from eventide.plans import ingest, streams, topics
from eventide.streaming.latest import merge_latest


def bag(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, table", [(topics.topic_running_counts, "raw_messages"), (ingest.changelog_ingest, "setting_changes"),
                                        (ingest.keyed_log_sink, "page_views"), (streams.three_input_two_joins, "stream_records")])
def test_folder_tables_give_the_same_rows(spark, sf001, tmp_path, job, table):
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert bag(job(spark, str(tmp_path))) == bag(job(spark, sf001))


def test_a_stopped_job_resumes(spark, sf001, tmp_path):
    views = spark.read.parquet(f"{sf001}/page_views.parquet")
    first = F.col("src_offset") % 2 == 0
    views.where(first).write.parquet(f"{tmp_path}/page_views.parquet")
    ingest.keyed_log_sink(spark, str(tmp_path), location=f"{tmp_path}/out")
    views.where(~first).write.mode("append").parquet(f"{tmp_path}/page_views.parquet")
    assert bag(ingest.keyed_log_sink(spark, str(tmp_path), location=f"{tmp_path}/out")) == bag(ingest.keyed_log_sink(spark, sf001))


def test_a_missing_version_fails(spark, tmp_path):
    batch = spark.createDataFrame([(1, 2)], "k int, o int")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        merge_latest(f"{tmp_path}/t", ["k"], ["o"], ["k", "o"])(batch, 5)


def test_strict_decoding(spark):
    good = '{"viewId": 1, "memberId": null, "pageKey": "a", "time": 5, "durationMs": 1}'
    texts = [good, good.replace('"a"', "null"), good.replace('"a"', "7"), good.replace('"a"', "{}"), good + " x", good + good, good.replace('"', "'"),
             good.replace("5", "9000000000000000000"), "[1]", "7", ""]
    rows = [(topics.VIEW_TOPIC, i, bytearray(t.encode())) for i, t in enumerate(texts)]
    out = topics.decode_page_views(spark.createDataFrame(rows, "topic string, offset long, msg_value binary"))
    assert {r.offset for r in out.collect() if r.decoded} == {0, 1}


def test_large_integers_survive_nulls(spark):
    rows = [(9007199254740993, "a", dt.datetime(2026, 1, 1)), (None, None, None)]
    df = spark.createDataFrame(rows, "n long, s string, t timestamp").coalesce(1)
    assert bag(process_rows(df, PassThroughTask, df.schema)) == bag(df)
