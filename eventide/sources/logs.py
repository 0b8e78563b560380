"""Keyed logs and change streams as Spark sources (bounded or streaming).

A keyed log is read with the columns ``topic, partition, offset, msg_key,
msg_value, log_ts``.  With ``format="kafka"`` the Kafka source is used from the
earliest offset (its jar must be on the classpath); any file format reads a
folder of landed messages with the same columns, one file group per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from eventide.session import configure, table_path

KEYED_LOG_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("msg_key", BinaryType()),
    StructField("msg_value", BinaryType()),
    StructField("log_ts", TimestampType()),
])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet table ``name`` in ``data_dir`` as a stream of its files.

    The schema is declared (given, or taken from the table's footer), never
    inferred per batch.  New files landing later are picked up by later batches.
    """
    configure(spark)
    if schema is None:
        schema = spark.read.parquet(table_path(data_dir, name)).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return r.parquet(table_path(data_dir, name))
    # A stream reads folders; the filter picks the table's single file from its folder.
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_keyed_log(
    spark: SparkSession,
    source: str,
    topics: list[str] | None = None,
    fmt: str = "parquet",
    stream: bool = True,
    options: dict | None = None,
) -> DataFrame:
    """Messages of ``topics`` from the oldest offset, metadata reduced to position and time."""
    configure(spark)
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", source)
        reader = reader.option("subscribe", ",".join(topics or [])).option("startingOffsets", "earliest")
        df = reader.options(**options).load().select(
            "topic", "partition", "offset",
            F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), F.col("timestamp").alias("log_ts"),
        )
    else:
        reader = (spark.readStream if stream else spark.read).schema(KEYED_LOG_SCHEMA).options(**options)
        df = reader.format(fmt).load(source)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df


def read_changelog(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    time_column: str,
    fmt: str = "parquet",
    stream: bool = True,
    options: dict | None = None,
) -> DataFrame:
    """A change stream read with a declared schema, each change stamped with
    ``change_ts`` from its epoch-millisecond ``time_column``."""
    configure(spark)
    reader = (spark.readStream if stream else spark.read).schema(schema).options(**(options or {}))
    df = reader.format(fmt).load(source)
    return df.withColumn("change_ts", F.timestamp_millis(F.col(time_column)))
