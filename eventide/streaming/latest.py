"""Stored latest-value tables that are merged batch by batch, split by key.

A key's hash decides its part of the table.  A batch writes new files only for the parts that hold
its keys; each version has a small file that says which files make it up, written last.  A large
table thus costs a small batch only a few parts, and readers see whole versions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.ordering import last_by

PART = "_part"


def _contents(spark: SparkSession, table_path: str, version: int) -> dict:
    """The schema of a version, the number of parts, and the version that wrote each part's files."""
    return json.loads(spark.read.text(f"{table_path}/versions/v={version}").first()[0])


def _files(spark: SparkSession, table_path: str, table: dict, parts: Sequence[str]) -> DataFrame:
    schema = StructType.fromJson(table["schema"])
    paths = [f"{table_path}/data/v={table['written'][p]}/{PART}={p}" for p in parts if p in table["written"]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_latest(
    table_path: str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    parts: int | None = None,
):
    """A ``foreachBatch`` function that merges each batch into the latest-value table at ``table_path``.

    The table keeps every key's row with the greatest ``order``, deletes included, so that a late
    older change can't revive a deleted key; readers leave them out.  Rows with a null key are
    ignored.  Version ``n`` is made from version ``n - 1`` and batch ``n``, so a batch that is run
    again gives the same table.  A new table gets ``parts`` parts, or else as many as the session
    shuffles into; choose them so that a task can hold one.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (prepare(batch) if prepare else batch).select(*columns)
        for key in keys:
            rows = rows.where(F.col(key).isNotNull())
        if batch_id > 0:
            # After the first batch the previous version must exist; without it the merge fails.
            table = _contents(spark, table_path, batch_id - 1)
        else:
            table = {"schema": rows.schema.jsonValue(), "parts": parts or int(spark.conf.get("spark.sql.shuffle.partitions")), "written": {}}
        part = F.pmod(F.xxhash64(*keys), F.lit(table["parts"])).cast("int")
        target = f"{table_path}/data/v={batch_id}"

        def write(df: DataFrame, path: str) -> None:
            df.write.partitionBy(PART).mode("overwrite").parquet(path)

        incoming = f"{table_path}/incoming/v={batch_id}" if table["written"] else target
        write(last_by(rows, keys, order).withColumn(PART, part).repartition(PART), incoming)
        new = spark.read.schema(rows.withColumn(PART, part).schema).parquet(incoming)
        touched = [str(r[0]) for r in new.select(PART).distinct().collect()]  # at most one row a part
        if incoming != target and touched:
            both = _files(spark, table_path, table, touched).withColumn(PART, part).unionByName(new)
            # Rows meet by part, which the grouping and the files both need: one shuffle.
            write(last_by(both.repartition(PART), [PART, *keys], order), target)
        table["written"] |= dict.fromkeys(touched, batch_id)
        spark.range(1).select(F.lit(json.dumps(table))).coalesce(1).write.mode("overwrite").text(f"{table_path}/versions/v={batch_id}")

    return merge


def newest_version(spark: SparkSession, table_path: str) -> int | None:
    """The last finished version of a table, or None if there is no table."""
    try:
        return spark.read.text(f"{table_path}/versions").agg(F.max("v")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_latest_version(spark: SparkSession, table_path: str, version: int | None = None) -> DataFrame:
    """The table as ``version`` left it, by default the newest one."""
    table = _contents(spark, table_path, newest_version(spark, table_path) if version is None else version)
    return _files(spark, table_path, table, sorted(table["written"]))
