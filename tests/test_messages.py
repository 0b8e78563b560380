"""Message tasks with named inputs and outputs."""

import datetime as dt

import pytest

from eventide.operators.messages import process_messages, read_output, write_outputs
from eventide.plans import tasks

NOW = dt.datetime(2026, 3, 1)
SCHEMA = "stream string, partition int, offset long, key string, value string, ts timestamp, ingest_ts timestamp"


def land(spark, folder, *rows):
    """Add one file of records, made up for the test, to the input table."""
    data = [(s, 0, o, None, v, NOW, NOW) for s, o, v in rows]
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/stream_records.parquet")


def found(df):
    return sorted((r.stream, r.offset, r.output, r.verb, r.number, r.reason) for r in df.collect())


def test_each_message_reaches_one_output_once_and_a_rerun_resumes(spark, tmp_path, monkeypatch):
    data, root = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, data, ("input1", 1, "click:007"), ("input2", 1, "skip"), ("input3", 1, None), ("other", 1, "a:1"))
    land(spark, data, ("input1", 1, "click:007"), ("input1", 2, "a:9223372036854775808"), ("input2", 2, "a:1\n"))
    first = [
        ("input1", 1, "actions", "click", 7, None), ("input1", 2, "rejects", None, None, "malformed"),
        ("input2", 1, "rejects", None, None, "skip"), ("input2", 2, "rejects", None, None, "malformed"),
        ("input3", 1, "rejects", None, None, "empty"),
    ]
    assert found(tasks.typed_action_log(spark, data, root, files_per_batch=1)) == first
    land(spark, data, ("input1", 1, "click:007"), ("input3", 2, "view:" + "0" * 5000 + "5"))

    def fail_after_writing(path):
        write = write_outputs(path)

        def run(batch, batch_id):
            write(batch, batch_id)
            raise RuntimeError("lost before the commit")
        return run

    with monkeypatch.context() as m:
        m.setattr(tasks, "write_outputs", fail_after_writing)
        with pytest.raises(Exception, match="lost before the commit"):
            tasks.typed_action_log(spark, data, root, files_per_batch=1)
    assert found(tasks.typed_action_log(spark, data, root, files_per_batch=1)) == first + [("input3", 2, "actions", "view", 5, None)]


class Router:
    """Inputs and outputs with columns of their own."""

    def setup(self):
        self.open = True

    def process(self, source, message, collector):
        assert self.open
        if source == "names":
            collector.send("greetings", {"text": f"hello {message['name']}"})
        else:
            for i in range(message["n"]):
                collector.send("numbers", {"i": i})

    def close(self):
        self.open = False


def test_columns_differ_by_input_and_output(spark, tmp_path):
    inputs = {"names": spark.createDataFrame([("Ann",)], "name string"), "counts": spark.createDataFrame([(3,), (0,)], "n int")}
    outputs = {"greetings": "text string", "numbers": "i int"}
    write_outputs(str(tmp_path))(process_messages(inputs, Router, outputs), 0)
    assert [r.text for r in read_output(spark, str(tmp_path), "greetings", outputs["greetings"]).collect()] == ["hello Ann"]
    assert sorted(r.i for r in read_output(spark, str(tmp_path), "numbers", outputs["numbers"]).collect()) == [0, 1, 2]
    with pytest.raises(Exception, match="no output named"):
        process_messages(inputs, Router, {"greetings": "text string"}).collect()
