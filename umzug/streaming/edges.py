"""Streaming ingest of documents and workbook rows.

Files arriving in a folder are read with Structured Streaming.  Each
micro-batch writes a partial result keyed by its batch id (overwriting that
batch's folder, so a replayed batch after a restart neither loses nor
doubles rows).  Partial results combine with associative aggregates --
first-wins as ``min_by`` on the source order, last non-NULL as ``max`` of
(order, value), counts as sums -- so the merged tables do not depend on the
order in which files arrive or on how they are split into batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from umzug.functions.times import utc_hour_start
from umzug.operators.merge import first_row_per_key
from umzug.plans.documents import (LIKE_COLUMNS, MESSAGE_COLUMNS, document_likes, document_messages, first_likes,
                                   first_messages, like_rules, message_rules, resolve_endpoints, skipped_edges)
from umzug.plans.model import Migration
from umzug.plans.sheet import USER_ATTRIBUTES, assess_sheet_rows, hobby_entries, sheet_interest_pairs
from umzug.session import checkpoint_dir
from umzug.sources.sheets import scan_profile_sheets
from umzug.sources.tables import read_table


def _path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], state: str) -> None:
    """Process everything that has arrived, batch by batch, then stop.

    ``state`` is the folder of the stream's progress log; restarting with
    the same folder resumes after the last committed batch.
    """
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _write_part(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _read_parts(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    if not _path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).drop("batch_id")


def _state_folder(spark: SparkSession, name: str, source: str) -> str:
    """Named by the stream and its source folder alone, so that later files go on from the same state."""
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/umzug-streams/{name}/{key}"


# Most bytes of new files in one batch.  Every batch costs some jobs, so many small files share one.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A source table read as a stream of its Parquet files, ``BATCH_BYTES`` or else ``max_files`` of them at a time.

    A table stored as a folder streams that folder; a table stored as one
    file streams its parent folder, filtered to that file name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _doc_stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, folder, "user_docs", max_files)


# ---- hourly message counts -----------------------------------------------

HOURLY_PART = "window_start timestamp, sender_key string, messages bigint"


def stream_hourly_messages(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Messages and distinct senders per UTC hour of message time, from a document stream.

    Late messages (stamped before ones already seen) still count: partial
    counts per (hour, sender) are summed over all batches.
    """
    state = _state_folder(spark, "hourly_messages", folder)
    parts = f"{state}/parts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = document_messages(batch).where(F.col("ts").isNotNull())
        partial = msgs.groupBy(utc_hour_start("ts").alias("window_start"), "sender_key").agg(
            F.count(F.lit(1)).alias("messages"))
        _write_part(partial, parts, batch_id)

    run_available(_doc_stream(spark, folder, max_files), handle, state)
    per_sender = (_read_parts(spark, parts, HOURLY_PART).groupBy("window_start", "sender_key")
                  .agg(F.sum("messages").alias("messages")))
    return per_sender.groupBy("window_start").agg(F.sum("messages").cast("bigint").alias("messages"),
                                                  F.count("sender_key").alias("senders"))


# ---- likes and messages tables -------------------------------------------

def stream_document_edges(spark: SparkSession, folder: str, max_files: int | None = None,
                          return_table: str = "likes") -> DataFrame:
    """Keep the likes and messages tables current as documents stream in.

    Each batch stores its edges with the rules that they break, whether or not
    their people are known yet.  Reading resolves them against the users
    migrated by then, so people who come with a later sheet get their earlier
    edges.  The first row per key wins in (document id, position) order, so a
    document arriving late can still replace an earlier winner.
    ``return_table`` names the table to return: ``likes``, ``messages``,
    ``skipped_edges`` or ``quarantine``.
    """
    state = _state_folder(spark, "embedded_edges", folder)

    def edges(docs: DataFrame) -> dict[str, DataFrame]:
        return {"likes": like_rules(document_likes(docs)), "messages": message_rules(document_messages(docs))}

    def handle(batch: DataFrame, batch_id: int) -> None:
        for name, rows in edges(batch).items():
            _write_part(rows, f"{state}/{name}", batch_id)

    run_available(_doc_stream(spark, folder, max_files), handle, state)
    likes, messages = (_read_parts(spark, f"{state}/{name}", rows.schema)
                       for name, rows in edges(read_table(spark, folder, "user_docs")).items())
    if return_table == "quarantine":
        return (likes.select("doc_id", F.lit("like").alias("kind"), "pos", "rules")
                .unionByName(messages.select("doc_id", F.lit("message").alias("kind"), "pos", "rules")).where(F.size("rules") > 0))
    users = Migration.from_folder(spark, folder).materialized().user_keys
    if return_table == "skipped_edges":
        return skipped_edges(likes, messages, users)
    if return_table == "messages":
        clean = messages.where(F.size("rules") == 0).select(*MESSAGE_COLUMNS)
        return first_messages(resolve_endpoints(clean, users, "sender_key", "receiver_key"))
    clean = likes.where(F.size("rules") == 0).select(*LIKE_COLUMNS)
    return first_likes(resolve_endpoints(clean, users, "liker_key", "liked_key"))


# ---- workbook rows -------------------------------------------------------

def _latest_columns() -> list:
    order = F.struct(F.col("src_file"), F.col("row_num"))
    return [F.max(F.when(F.col(c).isNotNull(), F.struct(order.alias("o"), F.col(c).alias("v")))).alias(c)
            for c in USER_ATTRIBUTES]


def stream_sheet_upserts(spark: SparkSession, folder: str, max_files: int | None = None, return_table: str = "users") -> DataFrame:
    """Upsert users, interests and hobby ratings from workbook rows as files arrive.

    Per e-mail key and column the value with the latest source position
    wins, even when a row arrives after a later-ordered one: every batch
    keeps (position, value) of its latest non-NULL value per column and the
    batches merge with ``max``.  Interests merge as a set union and hobby
    ratings first-wins, the same way.  ``return_table`` names the table to
    return: ``users``, ``interests`` or ``preferences``.
    """
    state = _state_folder(spark, "sheet_upserts", folder)
    stream = stream_table(spark, folder, "profile_sheet", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        assessed = assess_sheet_rows(scan_profile_sheets(batch)).drop("hobbies", "interested_in", "raw_email").persist()
        _write_part(assessed.where(F.size("rules") > 0).select("src_file", "row_num", "rules"),
                    f"{state}/quarantine", batch_id)
        accepted = assessed.where(F.size("rules") == 0).drop("rules")
        _write_part(accepted.groupBy("email").agg(*_latest_columns()), f"{state}/users", batch_id)
        _write_part(sheet_interest_pairs(accepted), f"{state}/interests", batch_id)
        scores = hobby_entries(accepted, keep=("email",)).withColumn("ord", F.struct("src_file", "row_num", "pos"))
        _write_part(first_row_per_key(scores, ["email", "hobby"], ["ord", "score"], "ord"), f"{state}/preferences", batch_id)
        assessed.unpersist()

    run_available(stream, handle, state)
    if not _path_exists(spark, f"{state}/preferences"):
        # Nothing has arrived yet.  Empty parts give the tables their columns; the first batch replaces them.
        handle(read_table(spark, folder, "profile_sheet").limit(0), 0)
    parts = spark.read.parquet(f"{state}/{return_table}").drop("batch_id")
    if return_table == "interests":
        return parts.distinct()
    if return_table == "preferences":
        return first_row_per_key(parts, ["email", "hobby"], ["score"], "ord")
    merged = parts.groupBy("email").agg(*[F.max(c).alias(c) for c in USER_ATTRIBUTES])
    return merged.select("email", *[F.col(f"{c}.v").alias(c) for c in USER_ATTRIBUTES])
