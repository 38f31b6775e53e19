"""A content-addressed web archive: each payload once, each record's header exactly.

The archive is two tables. `payloads` holds every distinct payload under its SHA-256 digest;
`records` holds the exact WARC header block of every capture with the digest of its payload. A
join of the two gives back the original records byte for byte. A digest that two different
payloads share would be found while storing, by their lengths and a second hash, and stops the
job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.tables import corpus_table
from matchframe.storage import run_folder

_BASE32_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, the usual form of WARC payload digests."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0")
             for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), _BASE32_HEX, _BASE32)


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                  body: str = "html", least_bytes: int = 0,
                  captured: str = "1970-01-01T00:00:00Z") -> None:
    """Store one WARC record per row below `folder`, every distinct payload once.

    Of rows with equal payloads of at least `least_bytes` bytes, the one with the smallest key
    becomes a response and the others revisit it; rows with smaller payloads are all responses.
    A null body is an empty payload, a null url an empty target; line breaks in a url are
    percent-encoded. Rows repeated under the smallest key are all responses. An empty table gives
    an empty archive; other columns are ignored.
    """
    captures = pages.select(
        F.col(key).alias("key"),
        F.replace(F.replace(F.coalesce(F.col(url), F.lit("")), F.lit("\r"), F.lit("%0D")),
                  F.lit("\n"), F.lit("%0A")).alias("url"),
        F.coalesce(F.col(body).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("address", F.sha2("payload", 256))
    second = F.xxhash64("payload")
    distinct = captures.groupBy("address").agg(
        F.min("key").alias("first_key"), F.any_value("payload").alias("payload"),
        F.max(F.length("payload")).alias("length"), F.min(F.length("payload")).alias("shortest"),
        F.min(second).alias("low"), F.max(second).alias("high"))
    same = (F.col("low") == F.col("high")) & (F.col("length") == F.col("shortest"))
    (distinct.select(
        F.when(same, F.col("address")).otherwise(
            F.raise_error(F.lit("two different payloads share a SHA-256 digest"))).alias("address"),
        "first_key", F.col("length").cast("long").alias("length"),
        sha1_base32(F.col("payload")).alias("digest"), "payload")
     .write.parquet(f"{folder}/payloads"))
    known = pages.sparkSession.read.parquet(f"{folder}/payloads").drop("payload")
    joined = captures.select("key", "url", "address").join(known, "address")
    revisits = (F.col("length") >= least_bytes) & ~F.col("key").eqNullSafe(F.col("first_key"))
    name = lambda column: F.concat(F.lit("<urn:capture:"),
                                   F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "),
        F.when(revisits, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{CRLF}WARC-Record-ID: "), name("key"),
        F.lit(f"{CRLF}WARC-Target-URI: "), F.col("url"),
        F.lit(f"{CRLF}WARC-Date: {captured}{CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisits, F.concat(
            F.lit(f"{CRLF}WARC-Refers-To: "), name("first_key"),
            F.lit(f"{CRLF}WARC-Profile: "
                  "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
        .otherwise(F.lit("")),
        F.lit(f"{CRLF}Content-Length: "),
        F.when(revisits, F.lit("0")).otherwise(F.col("length").cast("string")),
        F.lit(f"{CRLF}{CRLF}"))
    joined.select("key", "address", header.alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the archived records: key, header, payload and the record's exact bytes.

    `payload` is always the full payload of the capture; the bytes of a revisit record hold none.
    """
    records = spark.read.parquet(f"{folder}/records")
    payloads = spark.read.parquet(f"{folder}/payloads").select("address", "payload")
    revisit = F.col("header").contains(f"{CRLF}WARC-Type: revisit{CRLF}")
    return records.join(payloads, "address").select(
        "key", "header", "payload",
        F.concat(F.col("header").cast("binary"),
                 F.when(revisit, F.lit(b"")).otherwise(F.col("payload")),
                 F.lit(b"\r\n\r\n")).alias("record"))


def header_field(name: str) -> Column:
    """The value of one named field of a record header; null if the header has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def page_archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every crawled page, read the archive back and report each record."""
    folder = run_folder(spark, "warc_archive")
    pages = corpus_table(spark, base_dir, "pages")
    write_archive(pages, folder)
    kind = pages.schema["page_id"].dataType
    capture = F.regexp_extract(header_field("WARC-Refers-To"), r"capture:(.*)>", 1)
    return read_archive(spark, folder).select(
        F.col("key").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), capture.cast(kind).alias("refers_to"))
