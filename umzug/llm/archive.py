"""A web archive that stores every payload once.

The archive has two tables.  ``payloads`` holds the bytes of each distinct
payload under its SHA-256 digest; ``headers`` holds the exact WARC header of
every record and the digest of its payload.  Joining them on the digest gives
back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.llm.stored import new_folder
from umzug.sources.tables import read_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE_END = "\r\n"
CAPTURED = "2025-01-01T00:00:00Z"


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1, the customary payload digest of web archives."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are twenty bits, hence four digits of base 32.
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(captured: str) -> Column:
    """The header of a record, up to and with the empty line before its block."""
    revisit = F.col("response_id").isNotNull()
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    return F.concat_ws(
        LINE_END, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), page, F.lit(">")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "response_id", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit(""), F.lit(""))


def write_archive(pages: DataFrame, folder: str, revisit_from: int = 0, captured: str = CAPTURED) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to a new folder.

    Among equal payloads of at least ``revisit_from`` bytes, the record with
    the largest page_id is the response and the others revisit it; repeated
    rows of that page_id, and payloads whose ids are all NULL, are responses.
    A NULL html is an empty payload; a NULL url leaves out its header line.
    """
    content = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captures = pages.select("page_id", "url", content.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    records = captures.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"),
                              base32_sha1(F.col("payload")).alias("sha1"))
    # Two digests and the length must agree before payloads count as equal.
    same = ["digest", "sha1", "bytes"]
    latest = records.groupBy(*same).agg(F.max("page_id").alias("latest_id"))
    revisits = (F.col("bytes") >= revisit_from) & ~F.coalesce(F.col("page_id") == F.col("latest_id"), F.isnull("latest_id"))
    (records.join(latest, same)
     .withColumn("response_id", F.when(revisits, F.col("latest_id")))
     .select("digest", F.encode(_header(captured), "UTF-8").alias("header"))
     .write.option("compression", "zstd").parquet(f"{folder}/headers"))
    # Each task keeps one copy of a payload before anything is shuffled.
    (captures.groupBy("digest").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, payload); bytes that no longer have the digest they are stored under stop the job."""
    sound = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    return spark.read.parquet(f"{folder}/payloads").select("digest", F.when(sound, F.col("payload")).otherwise(damaged).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records as written: ``header``, ``payload`` of responses and revisits alike, and ``record``, the whole for a WARC file."""
    records = spark.read.parquet(f"{folder}/headers").join(read_payloads(spark, folder), "digest").drop("digest")
    return records.withColumn("record", record_bytes(F.col("header"), F.col("payload")))


def record_bytes(header: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file; revisits have an empty block."""
    revisit = F.decode(header, "UTF-8").contains(f"{LINE_END}WARC-Type: revisit{LINE_END}")
    return F.concat(header, F.when(revisit, F.lit(b"")).otherwise(payload), F.lit(b"\r\n\r\n"))


def record_index(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Read an archive back: one row per record with its type and its payload's size and digest.

    Size and digest are taken from the stored bytes, once for each payload,
    not from the headers.
    """
    payloads = read_payloads(spark, folder).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    text = F.decode("header", "UTF-8")

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, f"\r\n{pattern}\r\n", 1), F.lit(""))

    return (spark.read.parquet(f"{folder}/headers")
            .select("digest", field("WARC-Record-ID: <urn:page:(.*?)>").cast(id_type).alias("page_id"),
                    field("WARC-Type: (.*?)").alias("record_type"),
                    field("WARC-Refers-To: <urn:page:(.*?)>").cast(id_type).alias("refers_to"))
            .join(payloads, "digest")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and read the archive back.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    pages = read_table(spark, folder, "pages")
    archive = new_folder(spark, "archive")
    write_archive(pages, archive)
    return record_index(spark, archive, pages.schema["page_id"].dataType.simpleString())
