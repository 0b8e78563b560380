"""Message tasks with named inputs and named outputs.

A task takes messages one by one, is told which input each came from, and sends any number of
records to any of its outputs.  Every input and output has its own columns.  The result is one
DataFrame: ``output`` names where a record goes, and the struct column of that name holds it.
``write_outputs`` writes all outputs of a batch in one job, so they are committed together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType


class Collector:
    """Takes the records that a task sends."""

    def __init__(self, outputs: Iterable[str]) -> None:
        self.outputs = frozenset(outputs)
        self.records: list[dict] = []

    def send(self, output: str, record: dict) -> None:
        """Send ``record``, a value per column, to ``output``; columns left out are null."""
        if output not in self.outputs:
            raise KeyError(f"no output named {output!r}")
        self.records.append({"output": output, output: record})


class MessageTask(Protocol):
    """User code: ``setup`` once per Spark task, ``process`` per message, ``close`` always."""

    def setup(self) -> None: ...

    def process(self, source: str, message: dict, collector: Collector) -> None: ...

    def close(self) -> None: ...


def process_messages(
    inputs: Mapping[str, DataFrame], make_task: Callable[[], MessageTask], outputs: Mapping[str, StructType | str],
) -> DataFrame:
    """Run a message task over all ``inputs``, batch or streaming; ``outputs`` gives each output's columns."""
    if "output" in outputs:
        raise ValueError("an output can't be named 'output'")
    tagged = [df.select(F.lit(name).alias("source"), F.struct(*df.columns).alias(name)) for name, df in inputs.items()]
    messages = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    schema = StructType([StructField("output", StringType())] + [
        StructField(name, StructType.fromDDL(s) if isinstance(s, str) else s) for name, s in outputs.items()
    ])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = make_task()
        try:
            task.setup()
            for batch in batches:
                collector = Collector(outputs)
                for row in batch.to_pylist():
                    task.process(row["source"], row[row["source"]], collector)
                yield pa.RecordBatch.from_pylist(collector.records, schema=arrow)
        finally:
            task.close()

    return messages.mapInArrow(run, schema)


def write_outputs(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the result of ``process_messages`` under ``path``.

    One job writes all outputs of a batch to the batch's own folder.  A batch that failed half way
    is run again and replaces that folder, so no output loses or repeats a record.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("output").parquet(f"{path}/batch={batch_id}")

    return write


def read_output(spark: SparkSession, path: str, name: str, schema: StructType | str) -> DataFrame:
    """The records written to the output ``name``; only its own files are read."""
    record = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = StructType([StructField(name, record), StructField("output", StringType())])
    return spark.read.schema(stored).parquet(path).where(F.col("output") == name).select(f"{name}.*")
