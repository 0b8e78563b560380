"""Remote tables filter their own rows and are fetched in parallel parts."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from eventide.plans.profiles import profile_copy_refresh
from eventide.sources.remote import ParquetTable, read_filtered
from eventide.streaming.latest import read_latest_version


class Counted(ParquetTable):
    """Notes how many rows each part sends."""

    def __init__(self, path, schema, notes):
        super().__init__(path, schema)
        self.notes = str(notes)

    def fetch(self, part, conditions):
        sent = 0
        for batch in super().fetch(part, conditions):
            sent += batch.num_rows
            yield batch
        Path(self.notes, f"{Path(part[0]).stem}-{part[1]}").write_text(str(sent))


def test_only_asked_rows_are_sent(spark, tmp_path):
    path, notes = f"{tmp_path}/t", tmp_path / "notes"
    notes.mkdir()
    rows = spark.range(0, 1000, 1, 10).select("id", F.when(F.col("id") % 2 == 0, F.timestamp_seconds("id")).alias("at"))
    rows.write.parquet(path)
    remote = Counted(path, rows.schema, notes)
    early = dt.datetime(1970, 1, 1, 0, 10, tzinfo=dt.timezone.utc)
    asked = read_filtered(spark, remote, [("id", ">=", 450), ("id", "<", 620), ("at", "is not null", None), ("at", "<", early)])
    assert asked.rdd.getNumPartitions() == 3  # parts whose ids are outside aren't planned
    assert sorted(r.id for r in asked.where("id % 10 = 0").collect()) == list(range(450, 600, 10))
    # Ids from 450 to 599 with a time are sent; the rest of the filter is Spark's.
    assert sorted(int(p.read_text()) for p in notes.iterdir()) == [0, 25, 50]
    assert asked.count() == 75 and read_filtered(spark, remote).count() == 1000
    assert read_filtered(spark, remote, [("id", ">", 5000)]).collect() == []


def test_refreshed_copy_equals_the_remote_table(spark, odd, tmp_path):
    now = spark.read.parquet(f"{odd}/profiles.parquet")
    changed = F.greatest("created_at", "updated_at") >= F.lit("2026-03-02").cast("timestamp")
    # The remote table as it was: rows made later are missing, rows updated later had another headline.
    before = now.where(F.col("created_at") < "2026-03-02").withColumn("headline", F.when(changed, "old").otherwise(F.col("headline")))
    before = before.withColumn("updated_at", F.when(~changed, F.col("updated_at")))
    before.write.parquet(f"{tmp_path}/before/profiles.parquet")
    profile_copy_refresh(spark, f"{tmp_path}/before", dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc), f"{tmp_path}/copy")
    fetched = profile_copy_refresh(spark, odd, location=f"{tmp_path}/copy")
    assert fetched.count() == now.where(changed).count() > 0
    copy = read_latest_version(spark, f"{tmp_path}/copy/table")
    assert sorted(map(str, copy.collect())) == sorted(map(str, now.collect()))
