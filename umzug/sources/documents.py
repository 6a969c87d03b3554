"""User documents: owner e-mail with embedded likes, messages and friends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umzug.functions.text import email_key
from umzug.functions.times import parse_iso_utc

USER_DOCUMENT_SCHEMA = (
    "_id string, name string, phone string, friends array<string>, "
    "likes array<struct<liked_email: string, status: string, timestamp: string>>, "
    "messages array<struct<conversation_id: int, receiver_email: string, message: string, timestamp: string>>, "
    "createdAt string, updatedAt string"
)


def read_user_documents_json(spark, path: str) -> DataFrame:
    """Read a JSON-lines export of the document collection under a fixed schema."""
    return spark.read.schema(USER_DOCUMENT_SCHEMA).json(path)


def scan_user_documents(docs: DataFrame) -> DataFrame:
    """One summary row per document: owner key, edge counts and lifecycle times."""
    def count(c):
        return F.when(F.col(c).isNull(), 0).otherwise(F.size(c))

    return docs.select(
        F.col("_id").alias("doc_id"),
        email_key("_id").alias("email_key"),
        count("likes").cast("int").alias("likes_count"),
        count("messages").cast("int").alias("messages_count"),
        count("friends").cast("int").alias("friends_count"),
        parse_iso_utc("createdAt").alias("created_at"),
        parse_iso_utc("updatedAt").alias("updated_at"),
    )
