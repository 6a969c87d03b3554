"""Integrity audits: each returns the rows that break one rule, empty when clean.

The rules are the target schema's constraints (keys, limits, ranges and
references) and the functional dependencies of the normal form, checked on
data with grouping and anti joins instead of at write time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.functions.text import email_key, strip_or_null
from umzug.plans.model import Migration
from umzug.plans.sheet import USER_ATTRIBUTES
from umzug.plans.sheet import hobby_entries


def _m(spark: SparkSession, folder: str) -> Migration:
    return Migration.from_folder(spark, folder).materialized()


# ---- generic rule checks over any table ----------------------------------

def audit_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where a required column is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def audit_unique(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row; rows with a NULL key part are exempt."""
    return (df.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def audit_foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    keys = parent.select(F.col(parent_col).alias("_ref")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == keys["_ref"], "left_anti")


def audit_lengths(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows with a text value longer than its column's limit (characters)."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.length(c) > n, F.lit(False))
    return df.where(cond)


def audit_dependency(df: DataFrame, lhs: list[str], rhs: list[str]) -> DataFrame:
    """Values of ``lhs`` that map to more than one value of ``rhs``."""
    return (df.dropna(subset=lhs + rhs).select(*lhs, F.struct(*rhs).alias("_rhs")).distinct()
            .groupBy(*lhs).agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1))


# ---- audits over the migration's sources ---------------------------------

def audit_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail keys shared by several accepted sheet rows, with their spellings."""
    return (_m(spark, folder).accepted_sheet.groupBy("email")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("raw_email").alias("spellings"))
            .where(F.col("rows") > 1))


def audit_conflicting_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """(user, column) pairs whose accepted sheet rows disagree on a non-NULL value."""
    rows = _m(spark, folder).accepted_sheet.select(
        "email", *[F.col(c).cast("string").alias(c) for c in USER_ATTRIBUTES])
    long = rows.unpivot("email", list(USER_ATTRIBUTES), "column_name", "value").where(F.col("value").isNotNull())
    return (long.distinct().groupBy("email", "column_name").agg(F.count(F.lit(1)).alias("values"))
            .where(F.col("values") >= 2))


def audit_postcode_city(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes that map to more than one city (postcode should determine city)."""
    rows = _m(spark, folder).accepted_sheet.where(F.col("postcode").isNotNull() & F.col("city").isNotNull())
    return (rows.groupBy("postcode")
            .agg(F.sort_array(F.collect_set("city")).alias("cities"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("cities") >= 2))


def audit_score_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rated-hobby entries with a score outside -100..100."""
    scores = hobby_entries(_m(spark, folder).assessed_sheet)
    return scores.where(~F.col("score").between(-100, 100))


def audit_self_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded likes of a user by themself."""
    return (_m(spark, folder).doc_likes.where(F.col("liked_key") == F.col("liker_key"))
            .select("doc_id", "pos", "liker_key"))


def audit_self_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Friend-list entries naming the document's own owner."""
    return (_m(spark, folder).doc_friends.where(F.col("friend_key") == F.col("owner_key"))
            .select("doc_id", "pos", "owner_key"))


def audit_message_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded messages sharing sender, receiver, conversation and time."""
    key = ["sender_key", "receiver_key", "conversation_id", "ts"]
    msgs = _m(spark, folder).doc_messages.dropna(subset=key)
    return (msgs.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.countDistinct("content") + F.max(F.col("content").isNull().cast("int"))).cast("bigint")
                 .alias("contents"))
            .where(F.col("copies") >= 2))


def audit_profile_pictures(spark: SparkSession, folder: str) -> DataFrame:
    """Owners with more than one profile upload."""
    uploads = _m(spark, folder).sources.photo_uploads.where(F.col("kind") == "profile")
    return (uploads.groupBy(email_key("owner_email").alias("owner_key"))
            .agg(F.count(F.lit(1)).alias("uploads"), F.sort_array(F.collect_list("upload_id")).alias("upload_ids"))
            .where(F.col("uploads") >= 2))


def audit_picture_content(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads with neither image bytes nor a usable link."""
    uploads = _m(spark, folder).sources.photo_uploads
    return (uploads.where(F.col("content").isNull() & strip_or_null("link").isNull())
            .select("upload_id", "owner_email", "kind"))


def audit_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads, requests and documents whose e-mail matches no migrated user."""
    m = _m(spark, folder)
    refs = (m.sources.photo_uploads.select(F.lit("photo_uploads").alias("source"),
                                           F.col("upload_id").cast("string").alias("ref"),
                                           F.col("owner_email").alias("raw_email"))
            .unionByName(m.sources.account_requests.select(F.lit("account_requests").alias("source"),
                                                           F.col("request_id").cast("string").alias("ref"),
                                                           F.col("email").alias("raw_email")))
            .unionByName(m.docs.select(F.lit("user_docs").alias("source"), F.col("_id").alias("ref"),
                                       F.col("_id").alias("raw_email"))))
    keyed = refs.withColumn("_key", email_key("raw_email"))
    users = m.users.select(F.col("email").alias("_user"))
    return keyed.join(users, keyed["_key"] == users["_user"], "left_anti").drop("_key")
