"""A job with three input streams and two windowed joins sharing one input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_us
from eventide.operators.joins import interval_join
from eventide.session import configure, read_table, run_folder, write_parquet
from eventide.sources.logs import stream_table
from eventide.streaming.runner import run_available

JOIN_WITHIN = "10 seconds"


def two_joins(records: DataFrame, within: str = JOIN_WITHIN) -> DataFrame:
    """output1 = input1 x filtered input2, output2 = filtered input3 x filtered input2:
    pairs of equal key within ``within``, in one result with an ``output`` column.

    Both joins share the filtered input2, so they run as one time-bounded join of
    (input1 tagged output1) + (filtered input3 tagged output2) against input2:
    the same pairs, with input2 read and, on streams, held in state only once.
    """

    def side(name: str) -> DataFrame:
        return records.where(F.col("stream") == name)

    def not_skip(df: DataFrame) -> DataFrame:
        return df.where(~F.coalesce(F.col("value") == "skip", F.lit(False)))

    left = side("input1").withColumn("output", F.lit("output1")).unionByName(
        not_skip(side("input3")).withColumn("output", F.lit("output2"))
    ).select("output", "key", F.col("value").alias("left_value"), F.col("ts").alias("left_ts"))
    right = not_skip(side("input2")).select("key", F.col("value").alias("right_value"), F.col("ts").alias("right_ts"))
    j = interval_join(left, right, "key", "left_ts", "right_ts", within)
    return j.select("output", "key", "left_value", "left_ts", "right_value", "right_ts")


def three_input_two_joins(spark: SparkSession, data_dir: str, partitions: int = 8, location: str | None = None) -> DataFrame:
    """Read the three partitioned streams once, join input1 and input3 with the
    filtered input2 within 10 s, and write output1 and output2 as separate
    partitioned outputs."""
    configure(spark)
    root = location or run_folder(spark, "three_input_two_joins")
    # No watermark: replays arrive long after their event time and still count.  The state
    # holds every record, on local disk beyond memory.
    records = stream_table(spark, data_dir, "stream_records")
    pairs = two_joins(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        # One write per batch; each output gets its own folder (output=output1,
        # output=output2), split into partitions by key.
        (batch.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)))
         .repartition("output", "partition")
         .write.mode("overwrite").partitionBy("output", "partition")
         .parquet(f"{root}/outputs/batch={batch_id}"))

    run_available(pairs.writeStream.foreachBatch(write), f"{root}/_checkpoint", final_empty_batch=False)
    out = spark.read.schema(pairs.schema).parquet(f"{root}/outputs")
    return out.select("output", "key", "left_value", "left_ts", "right_value", "right_ts")


THREE_INPUT_TWO_JOINS_SQL = """
WITH a AS (SELECT * FROM stream_records WHERE stream = 'input1'),
b AS (SELECT * FROM stream_records WHERE stream = 'input2' AND value IS DISTINCT FROM 'skip'),
c AS (SELECT * FROM stream_records WHERE stream = 'input3' AND value IS DISTINCT FROM 'skip')
SELECT 'output1' AS output, a.key, a.value AS left_value, a.ts AS left_ts, b.value AS right_value, b.ts AS right_ts
FROM a JOIN b ON a.key = b.key AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 10000000
UNION ALL
SELECT 'output2', c.key, c.value, c.ts, b.value, b.ts
FROM c JOIN b ON c.key = b.key AND abs(epoch_us(c.ts) - epoch_us(b.ts)) <= 10000000
"""


def unjoined(inputs: Mapping[str, DataFrame], within: str = JOIN_WITHIN) -> DataFrame:
    """Records of ``input1``, ``input2`` and ``input3`` that neither join puts out, with the reason.

    No pairs are built.  Per key and time slot of length ``within``, the earliest and latest
    record of each side is enough: a record matches anything of its own slot, the latest of
    the slot before and the earliest of the slot after, if near enough.
    """
    width = duration_us(within)
    t = F.unix_micros("ts")
    records = None
    for name, df in inputs.items():
        skipped = F.coalesce(F.col("value") == "skip", F.lit(False)) if name != "input1" else F.lit(False)
        part = df.dropDuplicates(["partition", "offset"]).select(
            F.lit(name).alias("stream"), "partition", "offset", "key", "ts", skipped.alias("_skipped"),
            F.lit(name == "input2").alias("_shared"), t.alias("_t"), F.floor(t / width).alias("_slot"),
        )
        records = part if records is None else records.unionByName(part)
    joinable = ~F.col("_skipped") & F.col("key").isNotNull()
    ends = records.where(joinable).groupBy("key", "_slot", "_shared").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))

    def seen_from(shift: int) -> Column:
        """What a slot's record means to the slot ``shift`` later."""
        return F.struct(
            (F.col("_slot") + shift).alias("_slot"),
            (F.col("_last") if shift == 1 else F.lit(None).cast("long")).alias("_before"),
            F.lit(shift == 0).alias("_same"),
            (F.col("_first") if shift == -1 else F.lit(None).cast("long")).alias("_after"),
        )

    near = (
        ends.select("key", (~F.col("_shared")).alias("_shared"), F.inline(F.array(seen_from(1), seen_from(0), seen_from(-1))))
        .groupBy("key", "_slot", "_shared")
        .agg(F.max("_before").alias("_before"), F.max("_same").alias("_same"), F.min("_after").alias("_after"))
    )
    matched = F.col("_same") | (F.col("_t") - F.col("_before") <= width) | (F.col("_after") - F.col("_t") <= width)
    lost = records.where(joinable).join(near, ["key", "_slot", "_shared"], "left").where(~F.coalesce(matched, F.lit(False)))
    columns = ["stream", "partition", "offset", "key", "ts"]
    left_out = records.where(~joinable).select(*columns, F.when(F.col("_skipped"), "filtered").otherwise("no_key").alias("reason"))
    return left_out.unionByName(lost.select(*columns, F.lit("no_match").alias("reason")))


def unjoined_stream_records(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Audit of the three-input job: every record without output, in one folder per input stream."""
    configure(spark)
    records = read_table(spark, data_dir, "stream_records")
    inputs = {name: records.where(F.col("stream") == name) for name in ("input1", "input2", "input3")}
    lost = unjoined(inputs)
    root = location or run_folder(spark, "unjoined_stream_records")
    write_parquet(lost, root, partition_by=["stream"])
    return spark.read.schema(lost.schema).parquet(root).select(*lost.columns)


UNJOINED_STREAM_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (stream, partition, "offset") *, epoch_us(ts) AS t,
                  stream <> 'input1' AND value IS NOT DISTINCT FROM 'skip' AS skipped FROM stream_records),
k AS (SELECT * FROM r WHERE NOT skipped)
SELECT stream, partition, "offset", key, ts,
       CASE WHEN skipped THEN 'filtered' WHEN key IS NULL THEN 'no_key' ELSE 'no_match' END AS reason
FROM r WHERE skipped OR key IS NULL OR NOT EXISTS (
  SELECT 1 FROM k WHERE k.key = r.key AND (k.stream = 'input2') <> (r.stream = 'input2') AND abs(k.t - r.t) <= 10000000)
"""
