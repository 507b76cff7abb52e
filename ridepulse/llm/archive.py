"""A content-addressed archive of web captures.

Each payload is stored once under its SHA-256 digest; the exact WARC header block of every record is
kept in a table of its own.  Joining the two by digest gives the original records back, and every
payload is checked against its digest when it is read.

Null payloads are empty and a null URL has no target header.  Of captures with equal payloads of at
least `least_bytes`, the one with the smallest id is the response and the others revisit it; rows that
repeat that id are responses too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD_URI = "urn:capture:"


def warc_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                 captured: str = "1970-01-01T00:00:00Z", least_bytes: int = 100) -> DataFrame:
    """One record per page: page_id, digest, header (a WARC 1.1 header block) and payload (binary)."""
    payload = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = rows.filter(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    joined = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD_URI}"), F.col("page_id"), F.lit(">"))), line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD_URI}"), F.col("first_id"), F.lit(">")))),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.length("payload"))))
    return joined.select("page_id", "digest", header.alias("header"), "payload")


def write_archive(records: DataFrame, folder: str) -> None:
    """Write folder/headers and folder/payloads, a table with each digest once."""
    records.select("page_id", "digest", "header").write.parquet(f"{folder}/headers")
    records.select("digest", "payload").groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: page_id, digest, header, payload; a payload that differs from its digest is an error."""
    found = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn(
        "payload", F.when(found == F.col("digest"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest", "left").select("page_id", "digest", "header", "payload")


def record_summary(records: DataFrame) -> DataFrame:
    """What each record says: payload size and digest, its type, and the capture that it refers to."""
    refers = F.regexp_extract("header", rf"\r\nWARC-Refers-To: <{_RECORD_URI}(-?\d+)>\r\n", 1)
    return records.select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"))
