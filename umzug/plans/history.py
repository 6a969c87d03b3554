"""What a migration did: every change of users' master data, and counts per delivered file."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from umzug.functions.text import strip_or_null
from umzug.plans.model import SHEET_RANK, XML_RANK, Migration
from umzug.plans.sheet import USER_ATTRIBUTES
from umzug.session import checkpoint_dir

#: Source rows that are sorted together at most for one e-mail.
CHUNK_ROWS = 10_000


def changes(sheet_people: DataFrame, xml_names: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every non-NULL value that differs from the one held before, in load order.

    One e-mail may hold a tenth of all rows, so the rows of an e-mail are
    compared within stretches of source rows, and the last value of each
    stretch is carried to the next one that has any.
    """
    def values(rows: DataFrame, rank: int, pos: str, columns: tuple[str, ...]) -> DataFrame:
        texts = rows.select("email", F.lit(rank).alias("rank"), "src_file", F.col(pos).cast("long").alias("pos"),
                            *[F.col(c).cast("string").alias(c) for c in columns])
        return texts.unpivot(["email", "rank", "src_file", "pos"], list(columns), "column_name", "new_value").where("new_value is not null")

    rows = values(sheet_people, SHEET_RANK, "row_num", USER_ATTRIBUTES).unionByName(
        values(xml_names.dropDuplicates(["src_file", "elem_pos"]), XML_RANK, "elem_pos", ("last_name", "first_name")))
    rows = rows.withColumn("chunk", F.struct("rank", "src_file", F.floor(F.col("pos") / chunk_rows).alias("part")))
    key = ["email", "column_name"]
    last = rows.groupBy(*key, "chunk").agg(F.max_by("new_value", "pos").alias("last"))
    carried = last.select(*key, "chunk", F.lag("last").over(Window.partitionBy(*key).orderBy("chunk")).alias("carried"))
    before = F.lag("new_value").over(Window.partitionBy(*key, "chunk").orderBy("pos"))
    return (rows.withColumn("before", before).join(carried, [*key, "chunk"])
            .withColumn("old_value", F.coalesce("before", "carried")).where(~F.col("new_value").eqNullSafe(F.col("old_value")))
            .select("email", "column_name", F.when(F.col("rank") == SHEET_RANK, "sheet").otherwise("xml").alias("source"),
                    "src_file", "pos", "old_value", "new_value"))


def user_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that the migration sets or replaces in users' master data, with the source row that did it."""
    m = Migration.from_folder(spark, folder).materialized()
    return changes(m.accepted_sheet, m.xml_people)


def load_counts(m: Migration) -> DataFrame:
    """Per source and delivery the rows read, accepted, quarantined and loaded."""
    def counts(rows: DataFrame, source: str, bad: Column, loaded: Column | DataFrame, by_file: bool = False) -> DataFrame:
        numbers = [F.count(F.lit(1)).alias("rows_read"), F.count_if(~bad).alias("accepted"), F.count_if(bad).alias("quarantined")]
        if by_file:
            found = rows.groupBy(F.col("src_file").alias("delivery")).agg(*numbers, loaded.alias("loaded"))
        else:
            found = rows.agg(F.lit("all").alias("delivery"), *numbers).crossJoin(loaded.agg(F.count(F.lit(1)).alias("loaded")))  # one row each
        return found.select(F.lit(source).alias("source"), "delivery", "rows_read", "accepted", "quarantined", "loaded")

    rejected, no_email = F.size("rules") > 0, F.col("email").isNull()
    parts = [
        counts(m.assessed_sheet, "sheets", rejected, F.count_distinct(F.when(~rejected, F.col("email"))), True),
        counts(m.xml_users, "xml", no_email, F.count_distinct("email"), True),
        counts(m.doc_likes, "likes", rejected, m.likes),
        counts(m.doc_messages, "messages", rejected, m.messages),
        counts(m.doc_friends, "friends", F.coalesce(F.col("friend_key") == F.col("owner_key"), F.lit(False)), m.friendships),
        counts(m.sources.photo_uploads, "pictures", F.col("content").isNull() & strip_or_null("link").isNull(), m.pictures)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def migration_load_counts(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Append this run's counts to the load log and return them.

    The log, by default a table under the checkpoint folder, keeps the counts
    of all runs under their ``run_id`` and ``run_time``.
    """
    log, run = log or f"{checkpoint_dir(spark)}/umzug-load-log", uuid.uuid4().hex
    found = load_counts(Migration.from_folder(spark, folder).materialized().write_all())
    found.select(F.lit(run).alias("run_id"), F.current_timestamp().alias("run_time"), "*").coalesce(1).write.mode("append").parquet(log)
    return spark.read.parquet(log).where(F.col("run_id") == run).drop("run_id", "run_time")
