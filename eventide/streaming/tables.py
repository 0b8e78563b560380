"""User functions over a keyed table that lives in streaming state.

Several streams are read as one, in the order of their own clock.  Rows wait in keyed state
until the watermark passes their time: the slowest stream's latest time, less the delay allowed.
A timer then releases them, and the user function takes them one by one in order, together with a
handle that reads, writes and clears its key's table row.  The outcome is therefore the same
wherever the streams are cut into batches, and after a restart.

The watermark stays behind the last rows.  ``run_to_end`` adds an end mark to every stream, which
releases them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues
from pyspark.sql.types import BooleanType, IntegralType, StructField, StructType

from eventide.streaming.runner import run_available

#: When every stream has ended: no row has a later time, and end marks come a year after.
END_MS = 253_000_000_000_000
MARK = "timestamp_millis(253031536000000)"
#: Groups that keys are dealt to by their hash.  A checkpoint holds state by group, so this never changes.
GROUPS = 1 << 12
#: Rows that are taken from waiting ones, or written, at a time.
ROWS_TAKEN = 10_000
#: Rows that a task holds, in bytes, before it packs those of each group.
HELD_BYTES = 64 << 20


class TableRow:
    """The table row of the key that a user function works on."""

    def __init__(self, value: tuple | None) -> None:
        self.value = value

    def get(self) -> tuple | None:
        """The stored fields, or None if there is no row."""
        return self.value

    def put(self, *fields) -> None:
        """Store these fields, in place of any row."""
        self.value = fields

    def delete(self) -> None:
        self.value = None


def _tuples(rows: pa.Table) -> list[tuple]:
    """The rows of a table, with None where the bits of its first column say so."""
    frame = rows.to_pandas()
    nulls, columns = frame.iloc[:, 0].to_numpy(), []
    for i in range(len(frame.columns) - 1):
        values, is_null = frame.iloc[:, 1 + i], nulls >> i & 1 == 1
        columns.append((values.astype(object).mask(is_null, None) if is_null.any() else values).tolist())
    return list(zip(*columns))


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _packs(rows: pa.Table) -> pa.RecordBatch:
    """For each group in the first column, the time of its earliest row and all its rows as one value."""
    rows = rows.filter(pc.is_valid(rows[0]))  # end marks have no group
    group = rows[0].to_numpy()
    order = np.argsort(group, kind="stable")
    group, rows = group[order], rows.remove_column(0).take(order).combine_chunks()
    start = np.flatnonzero(np.diff(group, prepend=-1))
    first = np.minimum.reduceat(rows[1].to_numpy(), start) if len(start) else start
    packed = [_packed(rows.slice(a, b - a)) for a, b in zip(start, [*start[1:], len(group)])]
    return pa.RecordBatch.from_arrays([pa.array(group[start], pa.int32()), pa.array(first, pa.int64()), pa.array(packed, pa.binary())], ["group", "first_us", "packed"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows packed by group, so that state takes many at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= HELD_BYTES:
            yield _packs(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield _packs(pa.Table.from_batches(held))


class _Processor(StatefulProcessor):
    """Waiting rows and table rows of a group of keys.

    Each call to the state store takes as long as handling several rows, so rows are stored and
    released for a whole group at a time.  They stay packed in columns until the user function takes
    them: one key may have a large share of all rows.  The table has one entry for each key.
    """

    def __init__(self, columns, key_schema, table_schema, output, n_order, process, finish) -> None:
        self.columns, self.key_schema, self.output = columns, key_schema, output
        self.table_schema = StructType([StructField("is_row", BooleanType()), *table_schema])
        self.n_order, self.process, self.finish = n_order, process, finish

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "rows binary")
        self.table = handle.getMapState("table", self.key_schema, self.table_schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        first = []
        for frame in rows:
            if "packed" not in frame:
                frame = _packs(pa.Table.from_pandas(frame, preserve_index=False)).to_pandas()
            for part in frame["packed"]:
                self.waiting.appendValue((part,))
            first.append(int(frame["first_us"].min()))
        self._wake(min(first))
        if self.finish:
            self.handle.registerTimer(END_MS)
        return iter(())

    def _wake(self, at_us: int) -> None:
        """Set a timer for the earliest waiting row."""
        self.handle.registerTimer(-(-at_us // 1000))

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        found = self._release(timerValues.getCurrentWatermarkInMs() * 1000)
        if expiredTimerInfo.getExpiryTimeInMs() == END_MS:
            found = chain(found, self._end())
        while part := list(islice(found, ROWS_TAKEN)):
            yield pd.DataFrame(part, columns=self.output, dtype=object)

    def _end(self) -> Iterator[tuple]:
        for (k,), stored in list(self.table.iterator()):
            row = self._row(stored)
            yield from self.finish((k,), row)
            self._store(k, stored, row)

    def _release(self, passed: int) -> Iterator[tuple]:
        """Process the waiting rows up to the time ``passed``, key by key."""
        parts = [pa.ipc.open_stream(part).read_all() for (part,) in self.waiting.get()]
        if not parts:
            return
        rows = pa.concat_tables(parts)
        is_later = rows[1].to_numpy() > passed
        if is_later.all():
            return
        self.waiting.clear()
        if is_later.any():
            later, rows = rows.filter(pa.array(is_later)), rows.filter(pa.array(~is_later))
            self.waiting.appendValue((_packed(later),))
            self._wake(pc.min(later[1]).as_py())
        record, is_new, has_ended = Row(*self.columns), not self.table.exists(), self.finish and passed >= END_MS * 1000
        for k, own in groupby(self._in_order(rows), itemgetter(-1)):
            stored = None if is_new else self.table.getValue((k,))
            row = self._row(stored)
            for r in own:
                yield from self.process(record(*r[:-1]), row)
            if not has_ended:
                self._store(k, stored, row)
                continue
            # Nothing more can come, so the key needn't be stored to be finished later.
            yield from self.finish((k,), row)
            if stored is not None:
                self.table.removeKey((k,))

    def _in_order(self, rows: pa.Table) -> Iterator[tuple]:
        """Rows key by key, each key's in time order; the key with the earliest row comes first."""
        order = np.lexsort([rows[1 + i].to_numpy() for i in reversed(range(self.n_order))])
        keys = pd.factorize(rows[-1].to_pandas())[0]
        order = order[np.argsort(pd.factorize(keys[order])[0], kind="stable")]
        rows = rows.combine_chunks()
        for i in range(0, len(order), ROWS_TAKEN):
            yield from _tuples(rows.take(order[i:i + ROWS_TAKEN]))

    def _row(self, stored: tuple | None) -> TableRow:
        return TableRow(tuple(stored)[1:] if stored and stored[0] else None)

    def _store(self, key, stored: tuple | None, row: TableRow) -> None:
        """Write a key's table row if it changed.  Keys without one are remembered for ``finish``."""
        if row.value is not None:
            new = (True, *row.value)
        else:
            new = (False, *[None] * (len(self.table_schema) - 1)) if self.finish else None
        if new is None and stored is not None:
            self.table.removeKey((key,))
        elif new is not None and (stored is None or new != tuple(stored)):
            self.table.updateValue((key,), new)

    def close(self) -> None:
        pass


def end_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of end marks in ``folder``, which is made if it isn't there."""
    spark.range(0).select(F.expr(MARK).alias("at")).write.mode("ignore").parquet(folder)
    return spark.readStream.schema("at timestamp").parquet(folder)


def timed(df: DataFrame, time: Column, max_delay: str, ends: DataFrame) -> DataFrame:
    """A stream on its own clock, the column ``at``, with rows at most ``max_delay`` out of order."""
    return df.withColumn("at", time).unionByName(ends, allowMissingColumns=True).withWatermark("at", max_delay)


def process_with_table(
    streams: Sequence[DataFrame],
    key: str,
    order: Sequence[str],
    process: Callable[[Row, TableRow], Iterable[tuple]],
    table: str,
    output: str,
    finish: Callable[[tuple, TableRow], Iterable[tuple]] | None = None,
) -> DataFrame:
    """The rows that ``process`` gives for every row of ``streams``, in time order for each key.

    The streams come from ``timed`` and have the same columns.  Rows at the same time are taken by
    the whole numbers in ``order``, which may not be null.  ``process(row, table_row)`` yields tuples
    of ``output``; ``table`` declares the table's fields.  ``finish(key, table_row)`` is called when
    all streams have ended.  Rows without a key are left out.  The waiting rows of a group of keys are
    held in memory while it is processed, so limit the files of a batch when reading a long backlog.
    """
    columns = ["at_us", *order, *[c for c in streams[0].columns if c not in (key, "at", *order)]]
    group = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int")).alias("_group")
    parts = [s.withColumn("at_us", F.unix_micros("at")).where(F.col(key).isNotNull() | (F.col("at") == F.expr(MARK))).select(group, *columns, F.col(key).alias("_key")) for s in streams]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # Pandas would turn whole numbers beside nulls into floats.
    fields = [rows.schema[c] for c in (*columns, "_key")]
    nulls = reduce(Column.bitwiseOR, (F.when(F.col(f.name).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, f in enumerate(fields)))
    filled = [F.coalesce(f.name, F.lit(0).cast(f.dataType)).alias(f.name) if isinstance(f.dataType, IntegralType) else F.col(f.name) for f in fields]
    out = StructType.fromDDL(output)
    processor = _Processor(columns, StructType([rows.schema["_key"]]), StructType.fromDDL(table), out.names, 1 + len(order), process, finish)
    packed = rows.select("_group", nulls.alias("_nulls"), *filled).mapInArrow(_pack, "group int, first_us long, packed binary")
    return packed.groupBy("group").transformWithStateInPandas(processor, out, "append", "EventTime")


def run_to_end(writer: DataStreamWriter, checkpoint: str, marks: str, batches: bool = True) -> None:
    """Run over all available input, then end the streams, so that the last rows are released too.

    With ``batches=False`` all input fits one batch, and the end marks come with it.  Nothing can be
    added to streams that have ended: use ``run_available`` while more is to come.
    """
    if batches:
        run_available(writer, checkpoint)
    writer._df.sparkSession.range(1).select(F.expr(MARK).alias("at")).write.mode("append").parquet(marks)
    run_available(writer, checkpoint)
