"""Per-message tasks over raw topic messages."""

from __future__ import annotations

import re
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.messages import Collector, process_messages, read_output, write_outputs
from eventide.operators.process import HttpTransport, PassThroughTask, Transport, async_requests, process_rows
from eventide.operators.setops import not_contained
from eventide.session import configure, read_table, run_folder
from eventide.sources.logs import stream_table
from eventide.streaming.runner import run_available

MESSAGE_COLUMNS = ["topic", "partition", "offset", "msg_key", "msg_value"]


def passthrough_task_containment(spark: SparkSession, data_dir: str, stream_name: str = "copied", location: str | None = None) -> DataFrame:
    """Copy every message to a named output stream through a per-message task
    (set up once per task, always closed), then check that the output holds
    every input key-value pair; missing pairs are written to a report."""
    root = location or run_folder(spark, "passthrough_task_containment")
    msgs = stream_table(spark, data_dir, "raw_messages").select(*MESSAGE_COLUMNS)
    copied = process_rows(msgs, PassThroughTask, msgs.schema)
    writer = copied.writeStream.format("parquet").option("path", f"{root}/streams/{stream_name}")
    run_available(writer, f"{root}/_checkpoint")
    output = spark.read.parquet(f"{root}/streams/{stream_name}")
    missing = not_contained(read_table(spark, data_dir, "raw_messages"), output, ["msg_key", "msg_value"])
    missing.write.mode("overwrite").parquet(f"{root}/missing")
    return output.select(*MESSAGE_COLUMNS)


PASSTHROUGH_TASK_CONTAINMENT_SQL = 'SELECT topic, "partition", "offset", msg_key, msg_value FROM raw_messages'


def async_rest_per_message(
    spark: SparkSession,
    data_dir: str,
    base_url: str = "http://localhost:8080/messages",
    make_transport: Callable[[], Transport] = HttpTransport,
    on_error: str = "capture",
) -> DataFrame:
    """One non-blocking HTTP GET per raw message; each message completes with the
    response status and body or fails with the error."""
    configure(spark)
    msgs = read_table(spark, data_dir, "raw_messages").select("topic", "partition", "offset")
    url = F.concat_ws("/", F.lit(base_url), "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    res = async_requests(msgs.withColumn("url", url), "url", make_transport, on_error=on_error)
    return res.withColumn("completed", F.col("error").isNull())


ACTION = re.compile("([a-z]+):0*([0-9]+)")
MESSAGE_FIELDS = "stream string, partition int, offset long, key string, ts timestamp"
ACTION_LOG_OUTPUTS = {
    "actions": f"{MESSAGE_FIELDS}, verb string, number long",
    "rejects": f"{MESSAGE_FIELDS}, reason string",
}


class ActionParser:
    """Sends messages such as ``click:12`` to ``actions`` and all others, with the reason, to ``rejects``."""

    def setup(self) -> None:
        pass

    def process(self, source: str, message: dict, collector: Collector) -> None:
        value = message.pop("value")
        found = ACTION.fullmatch(value or "")
        # Longer numbers than this don't fit a long, and needn't be read.
        number = int(found[2]) if found and len(found[2]) <= 19 else None
        if number is not None and number < 1 << 63:
            collector.send("actions", {"stream": source, **message, "verb": found[1], "number": number})
        else:
            reason = "empty" if not value else "skip" if value == "skip" else "malformed"
            collector.send("rejects", {"stream": source, **message, "reason": reason})

    def close(self) -> None:
        pass


def typed_action_log(spark: SparkSession, data_dir: str, location: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Bring three input streams into one log of typed actions, and set aside what is no action.

    Copies of a message count once, however late they come: the positions seen are kept in state.
    Called again with the same ``location``, it goes on after the last finished batch.
    """
    root = location or run_folder(spark, "typed_action_log")
    inputs = {
        name: stream_table(spark, data_dir, "stream_records", max_files_per_trigger=files_per_batch)
        .where(F.col("stream") == name).dropDuplicates(["partition", "offset"])
        .select("partition", "offset", "key", "ts", "value")
        for name in ("input1", "input2", "input3")
    }
    records = process_messages(inputs, ActionParser, ACTION_LOG_OUTPUTS)
    run_available(records.writeStream.foreachBatch(write_outputs(f"{root}/log")), f"{root}/_checkpoint", final_empty_batch=False)
    actions, rejects = (read_output(spark, f"{root}/log", name, fields).withColumn("output", F.lit(name))
                        for name, fields in ACTION_LOG_OUTPUTS.items())
    return actions.unionByName(rejects, allowMissingColumns=True).select(
        "output", "stream", "partition", "offset", "key", "ts", "verb", "number", "reason")


TYPED_ACTION_LOG_SQL = """
WITH m AS (SELECT DISTINCT ON (stream, "partition", "offset") * FROM stream_records
           WHERE stream IN ('input1', 'input2', 'input3')),
p AS (SELECT *, CASE WHEN regexp_full_match(value, '[a-z]+:[0-9]+')
                     THEN TRY_CAST(split_part(value, ':', 2) AS BIGINT) END AS number FROM m)
SELECT CASE WHEN number IS NULL THEN 'rejects' ELSE 'actions' END AS output, stream, "partition", "offset", key, ts,
       CASE WHEN number IS NOT NULL THEN split_part(value, ':', 1) END AS verb, number,
       CASE WHEN number IS NOT NULL THEN NULL WHEN coalesce(value, '') = '' THEN 'empty'
            WHEN value = 'skip' THEN 'skip' ELSE 'malformed' END AS reason
FROM p
"""
