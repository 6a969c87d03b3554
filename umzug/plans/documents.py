"""Document path: exploding embedded edges, the edge gate and resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umzug.functions.text import email_key
from umzug.functions.times import is_bad_time_text, parse_utc_timestamp
from umzug.operators.merge import first_row_per_key

MAX_STATUS = 100


def document_likes(docs: DataFrame) -> DataFrame:
    """One row per embedded like with keys and parsed time; pos is 1-based."""
    return docs.select(F.col("_id").alias("doc_id"), F.posexplode("likes").alias("p", "l")).select(
        "doc_id", (F.col("p") + 1).cast("int").alias("pos"),
        email_key("doc_id").alias("liker_key"),
        email_key("l.liked_email").alias("liked_key"),
        F.col("l.status").alias("status"),
        parse_utc_timestamp("l.timestamp").alias("ts"),
        F.col("l.liked_email").alias("raw_target"),
        F.col("l.timestamp").alias("raw_ts"))


def document_messages(docs: DataFrame) -> DataFrame:
    """One row per embedded message with sender and receiver keys; pos is 1-based."""
    return docs.select(F.col("_id").alias("doc_id"), F.posexplode("messages").alias("p", "m")).select(
        "doc_id", (F.col("p") + 1).cast("int").alias("pos"),
        email_key("doc_id").alias("sender_key"),
        email_key("m.receiver_email").alias("receiver_key"),
        F.col("m.conversation_id").alias("conversation_id"),
        F.col("m.message").alias("content"),
        parse_utc_timestamp("m.timestamp").alias("ts"),
        F.col("m.receiver_email").alias("raw_target"),
        F.col("m.timestamp").alias("raw_ts"))


def document_friend_lists(docs: DataFrame) -> DataFrame:
    """One row per friend-list element with owner and friend keys."""
    return docs.select(F.col("_id").alias("doc_id"), F.posexplode("friends").alias("p", "f")).select(
        "doc_id", (F.col("p") + 1).cast("int").alias("pos"),
        email_key("doc_id").alias("owner_key"), email_key("f").alias("friend_key"))


LIKE_COLUMNS = ["doc_id", "pos", "liker_key", "liked_key", "status", "ts"]
MESSAGE_COLUMNS = ["doc_id", "pos", "sender_key", "receiver_key", "conversation_id", "content", "ts"]


def like_rules(likes: DataFrame) -> DataFrame:
    """Likes with ``rules``: sorted names of broken target rules."""
    rules = F.array_compact(F.array(
        F.when(is_bad_time_text("raw_ts", "ts"), F.lit("bad_time")),
        F.when(F.col("liked_key") == F.col("liker_key"), F.lit("self_like")),
        F.when(F.length("status") > MAX_STATUS, F.lit("value_too_long"))))
    return likes.withColumn("rules", rules)


def message_rules(messages: DataFrame) -> DataFrame:
    """Messages with ``rules``; only unreadable times break a message."""
    rules = F.array_compact(F.array(F.when(is_bad_time_text("raw_ts", "ts"), F.lit("bad_time"))))
    return messages.withColumn("rules", rules)


def quarantine_document_edges(docs: DataFrame) -> DataFrame:
    """Every like and message element breaking a rule, known endpoints or not."""
    likes = like_rules(document_likes(docs)).select("doc_id", F.lit("like").alias("kind"), "pos", "rules")
    messages = message_rules(document_messages(docs)).select(
        "doc_id", F.lit("message").alias("kind"), "pos", "rules")
    return likes.unionByName(messages).where(F.size("rules") > 0)


def resolve_endpoints(edges: DataFrame, users: DataFrame, left: str, right: str) -> DataFrame:
    """Edges whose two endpoint keys are both user e-mails.

    Two semi joins against the user key column.  The join by ``left``, the
    owners of documents, comes last: later grouping then works on rows dealt
    out by owner, and no task gets all edges to a popular receiver.
    """
    keys = users.select(F.col("email").alias("_k"))
    known_right = edges.join(keys, edges[right] == keys["_k"], "left_semi")
    return known_right.join(keys, known_right[left] == keys["_k"], "left_semi")


def first_likes(resolved: DataFrame) -> DataFrame:
    """First like per directed pair by (document id bytes, position)."""
    ordered = resolved.withColumn("ord", F.struct("doc_id", "pos"))
    first = first_row_per_key(ordered, ["liker_key", "liked_key"], ["status", "ts"], "ord")
    return first.select(F.col("liker_key").alias("liker_email"), F.col("liked_key").alias("liked_email"), "status", "ts")


def first_messages(resolved: DataFrame) -> DataFrame:
    """Messages without repeats of a full key, of which the first stays; keys with a NULL part never repeat."""
    full_key = F.col("conversation_id").isNotNull() & F.col("ts").isNotNull()
    keyed = resolved.where(full_key).withColumn("ord", F.struct("doc_id", "pos"))
    firsts = first_row_per_key(keyed, ["sender_key", "receiver_key", "conversation_id", "ts"],
                               ["doc_id", "pos", "content"], "ord")
    cols = ["doc_id", "pos", F.col("sender_key").alias("sender_email"),
            F.col("receiver_key").alias("receiver_email"), "conversation_id", "content", "ts"]
    return firsts.select(*cols).unionByName(resolved.where(~full_key).select(*cols))


def skipped_edges(likes: DataFrame, messages: DataFrame, users: DataFrame) -> DataFrame:
    """Skip log of likes and messages with an unknown endpoint.

    An unknown owner gives one entry per document, at position 0; known
    owners give one per element whose target is unknown.
    """
    keys = users.select(F.col("email").alias("_k"))
    entries = None
    for edges, owner, target, kind, no_owner, no_target in (
            (likes, "liker_key", "liked_key", "likes", "liker fehlt", "liked fehlt"),
            (messages, "sender_key", "receiver_key", "messages", "sender fehlt", "empfänger fehlt")):
        documents = edges.select("doc_id", owner).distinct()
        unknown = documents.join(keys, documents[owner] == keys["_k"], "left_anti").select(
            F.lit(kind).alias("kind"), "doc_id", F.lit(0).alias("pos"), F.col("doc_id").alias("raw_email"), F.lit(no_owner).alias("reason"))
        known = edges.join(keys, edges[owner] == keys["_k"], "left_semi")
        missing = known.join(keys, known[target] == keys["_k"], "left_anti").select(
            F.lit(kind).alias("kind"), "doc_id", "pos", F.col("raw_target").alias("raw_email"), F.lit(no_target).alias("reason"))
        found = unknown.unionByName(missing)
        entries = found if entries is None else entries.unionByName(found)
    return entries
