"""User code over rows: per-task setup and teardown, message tasks, async calls.

Python runs here only because the work is user code or I/O; rows arrive in
Arrow batches (``mapInPandas``), and every resource is created inside the task
and closed in ``finally``, so nothing unpicklable is shipped from the driver
and a failing task still releases its clients.
"""

from __future__ import annotations

import concurrent.futures as cf
import urllib.request
from typing import Callable, Iterable, Iterator, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType


class RowTask(Protocol):
    """Per-task user code: ``setup`` once, ``process`` per Arrow batch, ``close`` always."""

    def setup(self) -> None: ...

    def process(self, batch: pd.DataFrame) -> pd.DataFrame: ...

    def close(self) -> None: ...


INTEGERS = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}


def map_frames(df: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]], schema: StructType | str) -> DataFrame:
    """``mapInPandas``, but integers stay integers in columns that hold nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for out in run(b.to_pandas(types_mapper=INTEGERS.get) for b in batches):
            yield pa.RecordBatch.from_pandas(out, schema=arrow, preserve_index=False)

    return df.mapInArrow(convert, schema)


def process_rows(df: DataFrame, make_task: Callable[[], RowTask], schema: StructType | str) -> DataFrame:
    """Run a task over every partition: zero or more output rows per input batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        task = make_task()
        task.setup()
        try:
            for batch in batches:
                out = task.process(batch)
                if out is not None and len(out):
                    yield out
        finally:
            task.close()

    return map_frames(df, run, schema)


class PassThroughTask:
    """A message task that copies each message to its output unchanged."""

    def setup(self) -> None:
        self.seen = 0

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.seen += len(batch)
        return batch

    def close(self) -> None:
        self.seen = 0


class Transport(Protocol):
    """Sends one request and returns ``(status, body)``; raises on failure."""

    def get(self, url: str, timeout: float) -> tuple[int, bytes]: ...


class HttpTransport:
    """Plain HTTP GET through the standard library."""

    def get(self, url: str, timeout: float) -> tuple[int, bytes]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:  # any response counts as completed
            return err.code, err.read() or b""


ASYNC_RESULT_FIELDS = [
    StructField("status", IntegerType()),
    StructField("body", BinaryType()),
    StructField("error", StringType()),
]


def async_requests(
    df: DataFrame,
    url_column: str,
    make_transport: Callable[[], Transport] = HttpTransport,
    concurrency: int = 16,
    timeout_s: float = 10.0,
    on_error: str = "fail",
) -> DataFrame:
    """One non-blocking request per row, at most ``concurrency`` in flight per task.

    Each row completes with the response (``status``, ``body``) whatever its
    status code, or fails with ``error``.  ``on_error="fail"`` fails the task on
    the first error (Spark retries it, so requests must be idempotent);
    ``"capture"`` keeps the error in the row instead.
    """
    if on_error not in ("fail", "capture"):
        raise ValueError("on_error must be 'fail' or 'capture'")
    out_schema = StructType(list(df.schema.fields) + ASYNC_RESULT_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        transport = make_transport()
        pool = cf.ThreadPoolExecutor(max_workers=concurrency)
        try:
            for batch in batches:
                futures = [pool.submit(transport.get, u, timeout_s) if u is not None else None
                           for u in batch[url_column]]
                status, body, error = [], [], []
                for fut in futures:
                    if fut is None:
                        status.append(None), body.append(None), error.append("no url")
                        continue
                    try:
                        st, bd = fut.result()
                        status.append(st), body.append(bd), error.append(None)
                    except Exception as err:
                        if on_error == "fail":
                            raise
                        status.append(None), body.append(None), error.append(f"{type(err).__name__}: {err}")
                batch = batch.copy()
                batch["status"] = pd.array(status, dtype="Int32")
                batch["body"] = body
                batch["error"] = error
                yield batch
        finally:
            pool.shutdown(wait=True, cancel_futures=True)
            close = getattr(transport, "close", None)
            if close:
                close()

    return map_frames(df, run, out_schema)


def composite(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Package several steps as one reusable transform for ``DataFrame.transform``."""

    def apply(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return apply
