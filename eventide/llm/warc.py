"""Content-addressed web archive.

An archive is a folder with two Parquet tables.  ``payloads`` holds the bytes of
each distinct payload once, under its SHA-256 digest.  ``records`` holds the exact
WARC header of each captured page and the digest of its payload.  Reading joins the
two, after the stored bytes have been checked against their digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import configure, read_table, run_folder

CRLF = "\r\n"
PAYLOAD_SCHEMA = "digest string, payload binary, response_id long"
RECORD_SCHEMA = "record_id long, header string, digest string"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in bare upper-case base32, as WARC payload digests are written."""
    digest = F.sha1(payload)
    # 10 hexadecimal digits are 40 bits, which are 8 digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(kind: Column) -> Column:
    """The WARC header block of a record, ending in an empty line."""
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", "")
    urn = lambda c: F.concat(F.lit("<urn:capture:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), urn(F.col("record_id"))),
        F.concat(F.lit("WARC-Target-URI: "), uri), F.concat(F.lit("WARC-Date: "), F.col("captured_at")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(kind == "revisit", F.concat(F.lit("WARC-Refers-To: "), urn(F.col("response_id")))),
        F.when(kind == "revisit", F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(kind == "revisit", F.lit("0")).otherwise(F.col("n_bytes").cast("string"))),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  captured_at: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Archive ``pages`` under ``folder``, which must not hold an archive yet.

    Of the records with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is the response and the others revisit it; shorter payloads are all
    responses.  A null page has an empty payload.  Of repeated rows with the largest id,
    each is a response.  Null ids are archived too and never win over another id.
    """
    captures = pages.select(
        F.col(id_col).cast("long").alias("record_id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    # Copies collapse in each map task, so a payload that a third of the pages share is no hot key.
    captures.groupBy("digest").agg(F.any_value("payload").alias("payload"), F.max("record_id").alias("response_id")) \
        .write.parquet(f"{folder}/payloads")
    stored = captures.sparkSession.read.schema(PAYLOAD_SCHEMA).parquet(f"{folder}/payloads")
    known = stored.select("digest", "response_id", base32_sha1(F.col("payload")).alias("sha1"), F.length("payload").alias("n_bytes"))
    is_revisit = (F.col("n_bytes") >= min_revisit_bytes) & ~F.col("record_id").eqNullSafe(F.col("response_id"))
    kind = F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))
    captures.select("record_id", "url", "digest").join(known, "digest").withColumn("captured_at", F.lit(captured_at)) \
        .select("record_id", _header(kind).alias("header"), "digest").write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records of an archive: ``record_id, header, payload`` and the fields
    ``payload_bytes, payload_digest, record_type, refers_to``.

    Revisits get the payload of their response back.  Stored bytes that don't match their
    digest, and headers that name another payload, fail the read.
    """
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{folder}/payloads").select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("digest"),
        "payload", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("sha1"),
    )
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/records")
    field = lambda pattern: F.regexp_extract("header", pattern, 1)
    said = field(r"\r\nWARC-Payload-Digest: sha1:([A-Z2-7]+)")
    return records.join(payloads, "digest").select(
        "record_id", "header", "payload", "payload_bytes",
        F.when(said == F.col("sha1"), said).otherwise(F.raise_error(F.lit("header names another payload"))).alias("payload_digest"),
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        F.expr(r"try_cast(regexp_extract(header, '\r\nWARC-Refers-To: <urn:capture:(-?[0-9]+)>', 1) AS BIGINT)").alias("refers_to"),
    )


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and list its records."""
    configure(spark)
    folder = run_folder(spark, "page_archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
