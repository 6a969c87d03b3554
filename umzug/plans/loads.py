"""Scan, cleanse and build jobs over a delivery folder.

Each job takes a session and the folder holding the raw source tables and
returns the DataFrame it computes; nothing runs until an action is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.plans.documents import LIKE_COLUMNS, MESSAGE_COLUMNS, quarantine_document_edges as _edge_gate
from umzug.plans.model import USER_COLUMNS, Migration
from umzug.plans.sheet import hobby_entries


def _m(spark: SparkSession, folder: str) -> Migration:
    """The model computed straight from the raw tables (for row-wise jobs)."""
    return Migration.from_folder(spark, folder)


def _built(spark: SparkSession, folder: str) -> Migration:
    """The model over the written target tables of this delivery."""
    return Migration.from_folder(spark, folder).materialized()


# ---- scans ---------------------------------------------------------------

def scan_profile_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows under the fixed text schema, blank cells as NULL."""
    return _m(spark, folder).sheet


def scan_xml_users(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed ``<user>`` elements: e-mail key, name and hobby texts."""
    return _m(spark, folder).xml_users


def scan_user_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One summary per user document: owner key, edge counts, lifecycle times."""
    return _m(spark, folder).doc_summary


# ---- cleansing and explodes ----------------------------------------------

def cleanse_profile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row as typed user attributes."""
    return _built(spark, folder).assessed_sheet.select(
        "src_file", "row_num", *USER_COLUMNS)


def quarantine_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows that break target rules, with the rule names."""
    return _built(spark, folder).assessed_sheet.where(F.size("rules") > 0).select("src_file", "row_num", "rules")


def sheet_hobby_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(position, hobby, score) entries of every rated-hobby cell."""
    return hobby_entries(_built(spark, folder).assessed_sheet)


def sheet_interest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user e-mail, gender label) interests of accepted rows."""
    return _built(spark, folder).interest_pairs


def xml_hobby_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The first five hobby slots of each XML element, non-blank ones kept."""
    return _m(spark, folder).xml_slots


def document_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded likes, one row per element."""
    return _m(spark, folder).doc_likes.select(*LIKE_COLUMNS)


def document_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded messages, one row per element."""
    return _m(spark, folder).doc_messages.select(*MESSAGE_COLUMNS)


def document_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Friend-list elements with owner and friend keys."""
    return _m(spark, folder).doc_friends


def quarantine_document_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded likes and messages that break target rules."""
    return _edge_gate(_m(spark, folder).docs)


# ---- target tables -------------------------------------------------------

def build_genders(spark: SparkSession, folder: str) -> DataFrame:
    """The gender dictionary."""
    return _built(spark, folder).genders


def build_hobbies(spark: SparkSession, folder: str) -> DataFrame:
    """The hobby dictionary over rated and own hobbies."""
    return _built(spark, folder).hobbies


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users merged from sheets and XML by e-mail key."""
    return _built(spark, folder).users


def build_user_interests(spark: SparkSession, folder: str) -> DataFrame:
    """The user-to-gender interest bridge with surrogate ids."""
    return _built(spark, folder).user_interests


def build_hobby_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Users' hobby ratings, the first score per user and hobby winning."""
    return _built(spark, folder).hobby_preferences


def build_user_hobbies(spark: SparkSession, folder: str) -> DataFrame:
    """The bridge of users' own hobbies."""
    return _built(spark, folder).user_hobbies


def build_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Likes between known users, first per directed pair."""
    return _built(spark, folder).likes


def build_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages between known users without key repeats."""
    return _built(spark, folder).messages


def skipped_edges_log(spark: SparkSession, folder: str) -> DataFrame:
    """Likes and messages skipped for an unknown endpoint."""
    return _built(spark, folder).skipped_edges


def build_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Undirected friendships between distinct known users."""
    return _built(spark, folder).friendships


def build_pictures(spark: SparkSession, folder: str) -> DataFrame:
    """Pictures of known users with one profile picture each."""
    return _built(spark, folder).pictures.drop("content")


# ---- importers -----------------------------------------------------------

def import_profile_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Users as the workbook import leaves them (sheets only)."""
    return _built(spark, folder).sheet_users


def import_hobby_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Own (user, hobby) pairs loaded from the XML elements."""
    return _built(spark, folder).user_hobbies


def import_user_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Attempted, inserted and skipped counts of the document import."""
    m = _built(spark, folder)
    attempted = (m.resolved_likes.select(F.lit("likes").alias("kind"))
                 .unionByName(m.resolved_messages.select(F.lit("messages").alias("kind")))
                 .groupBy("kind").agg(F.count(F.lit(1)).alias("attempted")))
    inserted = (m.likes.select(F.lit("likes").alias("kind"))
                .unionByName(m.messages.select(F.lit("messages").alias("kind")))
                .groupBy("kind").agg(F.count(F.lit(1)).alias("inserted")))
    skipped = m.skipped_edges.groupBy("kind").agg(F.count(F.lit(1)).alias("skipped"))
    kinds = spark.createDataFrame([("likes",), ("messages",)], "kind string")
    return (kinds.join(attempted, "kind", "left").join(inserted, "kind", "left").join(skipped, "kind", "left")
            .select("kind", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("attempted", "inserted", "skipped")]))
