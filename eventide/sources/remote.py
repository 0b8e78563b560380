"""Read-only tables held by a remote database, read in parallel."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COMPARISONS = {"=": operator.eq, ">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def read_remote_table(
    spark: SparkSession,
    fmt: str,
    options: dict,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a whole remote table.

    For ``fmt="jdbc"`` a numeric ``partition_column`` with ``bounds`` and
    ``partitions`` splits the read into that many parallel range queries.  Any
    other format (``parquet``, ``orc``, a catalog connector) is read with its
    own file or split parallelism; ``options`` must then hold ``path``.
    """
    r = spark.read.format(fmt).options(**options)
    if fmt == "jdbc" and partition_column:
        lo, hi = bounds
        r = (
            r.option("partitionColumn", partition_column)
            .option("lowerBound", lo)
            .option("upperBound", hi)
            .option("numPartitions", partitions or spark.sparkContext.defaultParallelism)
        )
    return r.load()


class RemoteTable(ABC):
    """A table held elsewhere that filters its own rows.  Tasks get copies, so it must pickle.

    Conditions are ``(column, comparison, value)``, all of which must hold; comparisons are those
    of ``COMPARISONS`` and ``is null`` and ``is not null``, whose value is None.
    """

    schema: StructType

    @abstractmethod
    def parts(self, conditions: list[tuple]) -> list:
        """What to fetch separately, leaving out parts that can't hold matching rows."""

    @abstractmethod
    def fetch(self, part, conditions: list[tuple]) -> Iterator[pa.RecordBatch]:
        """The matching rows of one part."""


class ParquetTable(RemoteTable):
    """A table in Parquet files that is read by row group."""

    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.schema = path, schema

    def _filter(self, conditions: list[tuple]) -> ds.Expression | None:
        found = None
        for column, comparison, value in conditions:
            field = ds.field(column)
            if comparison in COMPARISONS:
                one = COMPARISONS[comparison](field, value)
            else:
                one = field.is_null() if comparison == "is null" else field.is_valid()
            found = one if found is None else found & one
        return found

    def _dataset(self) -> ds.Dataset:
        system, path = fs.FileSystem.from_uri(self.path)
        kind = ds.ParquetFileFormat(read_options=ds.ParquetReadOptions(coerce_int96_timestamp_unit="us"))
        return ds.dataset(path, schema=to_arrow_schema(self.schema), filesystem=system, format=kind)

    def parts(self, conditions: list[tuple]) -> list[tuple[str, int]]:
        wanted = self._filter(conditions)
        return [(f.path, g.id) for f in self._dataset().get_fragments() for piece in f.split_by_row_group(wanted) for g in piece.row_groups]

    def fetch(self, part: tuple[str, int], conditions: list[tuple]) -> Iterator[pa.RecordBatch]:
        path, group = part
        data = self._dataset()
        piece = data.format.make_fragment(path, data.filesystem, row_groups=[group])
        for batch in piece.to_batches(schema=data.schema, filter=self._filter(conditions)):
            if batch.num_rows:
                yield batch


class _Part(InputPartition):
    """One part of a remote table."""


class _Reader(DataSourceReader):
    def __init__(self, table: RemoteTable, conditions: list[tuple]) -> None:
        self.table, self.conditions = table, conditions

    def partitions(self) -> list[InputPartition]:
        # Without any part Spark would still read one, so that one is marked as nothing.
        return [_Part(p) for p in self.table.parts(self.conditions)] or [_Part(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.table.fetch(partition.value, self.conditions) if partition.value is not None else iter(())


def read_filtered(spark: SparkSession, table: RemoteTable, conditions: Sequence[tuple] = ()) -> DataFrame:
    """The rows of a remote table that meet all ``conditions``; no others are sent.

    Conditions are given here rather than taken from later ``where`` calls, which Spark applies
    itself: Spark 4.1 keeps what one query pushed to a Python source for the next query on the same
    DataFrame, which would then lack rows.
    """

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return "filtered_remote_table"

        def schema(self) -> StructType:
            return table.schema

        def reader(self, schema: StructType) -> DataSourceReader:
            return _Reader(table, list(conditions))

    spark.dataSource.register(Source)
    return spark.read.format(Source.name()).load()
