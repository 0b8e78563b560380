"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or intermediate results place them under
the folder named by ``spark.checkpoint.dir``.  On a cluster this must be a
shared file system (HDFS, object store); the library never picks a
machine-local folder by itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    # Event times are instants; every bucket boundary is computed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC clock, adaptive execution)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def small_batches(spark: SparkSession, size: int = 8 << 20) -> Iterator[None]:
    """Jobs run inside send rows to Python in batches of about ``size`` bytes, however long texts are.

    By default only the number of rows is limited, so that memory grows with the length of texts.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root.

    Each call returns a new path, so reruns never overwrite each other's output
    unless a caller passes an explicit location instead.  A streaming job that is
    called again with the same location resumes after its last finished batch.
    """
    return f"{checkpoint_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_parquet(df, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; with ``partition_by`` only the partitions present in
    ``df`` are replaced (dynamic overwrite), each swapped in at job commit."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)


def materialize(df, job: str):
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage of iterative plans (each round reads the previous
    round's files) and survives lost executors, in one job per round.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
