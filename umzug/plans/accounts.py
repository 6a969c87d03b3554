"""Carrying out data-subject requests: exports, corrections and erasures in time order.

Requests only depend on each other through the person: a correction shows in
later exports, and a person's first erasure ends their line.  So the order is
replayed with joins on the person's e-mail key, not request by request.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.functions.text import email_key, strip
from umzug.plans.model import USER_COLUMNS, Migration
from umzug.plans.privacy import (RECTIFIABLE, anonymize_messages, changed_users, cleansed_request_value, latest_values,
                                 with_values, without_people)
from umzug.session import checkpoint_dir
from umzug.sources.tables import Sources
from umzug.sources.versions import TableVersions

KINDS = ("export", "rectify", "erase")


def judged_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every request with its ``outcome``: unknown kind, unknown user, invalid or done.

    Also returns the person's e-mail key, the cleansed field and value of a
    correction, and ``at``, by which requests are ordered.
    """
    field = F.lower(strip("field"))
    rows = requests.select(
        "request_id", F.lower(strip("kind")).alias("kind"), email_key("email").alias("email"),
        F.struct("requested_at", "request_id").alias("at"), field.alias("field_name"),
        F.when(field.isin(list(RECTIFIABLE)), cleansed_request_value(field, F.col("new_value"))).alias("value"))
    known = users.select("email", F.lit(True).alias("is_known"))
    ends = rows.where("kind = 'erase'").groupBy("email").agg(F.min("at").alias("ends"))
    outcome = (F.when(~F.coalesce(F.col("kind").isin(list(KINDS)), F.lit(False)), "unknown kind")
               .when(F.col("is_known").isNull() | F.coalesce(F.col("at") > F.col("ends"), F.lit(False)), "unknown user")
               .when((F.col("kind") == "rectify") & F.col("value").isNull(), "invalid").otherwise("done"))
    return rows.join(known, "email", "left").join(ends, "email", "left").withColumn("outcome", outcome).drop("is_known", "ends")


def exported_items(m: Migration, exports: DataFrame, corrections: DataFrame, erased: DataFrame) -> DataFrame:
    """All data of a person at the time of their export request: request_id, section, item.

    One row, a JSON object, per stored item, since one person may have
    millions of messages.  ``exports`` has request_id, email and ``at``;
    corrections and erasures (email, ``at``) count if they came earlier.
    """
    people = exports.select("request_id", F.col("email").alias("person"), "at")
    others = erased.select(F.col("email").alias("other"), F.col("at").alias("other_at"))

    def items(df: DataFrame, owner: str, section: str, columns: list[str], other: str | None = None) -> DataFrame:
        rows = df.join(people, df[owner] == F.col("person"))
        if other:
            gone = F.coalesce(F.col("other_at") < F.col("at"), F.lit(False))
            rows = rows.join(others, rows[other] == F.col("other"), "left")
            # Messages outlive the other person without the address; likes and friendships don't.
            rows = rows.withColumn(other, F.when(~gone, F.col(other))) if "content" in columns else rows.where(~gone)
        return rows.select("request_id", F.lit(section).alias("section"), F.to_json(F.struct(*columns)).alias("item"))

    earlier = (corrections.withColumnRenamed("at", "corrected_at").join(people, F.col("email") == F.col("person"))
               .where(F.col("corrected_at") < F.col("at")))
    profiles = with_values(m.users.join(people, F.col("email") == F.col("person")),
                           latest_values(earlier, "request_id", "corrected_at"), "request_id")
    friends = (m.friendships.select(F.col("email_1").alias("email"), F.col("email_2").alias("friend"), "mutual")
               .unionByName(m.friendships.select(F.col("email_2").alias("email"), F.col("email_1").alias("friend"), "mutual")))
    requests = m.sources.account_requests.select(
        email_key("email").alias("email"), F.struct("requested_at", "request_id").alias("request_at"), "kind", "field", "new_value")
    asked = (requests.join(people, F.col("email") == F.col("person")).where(F.col("request_at") <= F.col("at"))
             .select("request_id", F.lit("request").alias("section"),
                     F.to_json(F.struct("request_at.requested_at", "kind", "field", "new_value")).alias("item")))
    parts = [
        profiles.select("request_id", F.lit("profile").alias("section"), F.to_json(F.struct(*USER_COLUMNS)).alias("item")),
        items(m.user_interests, "email", "interest", ["gender"]),
        items(m.user_hobbies, "email", "hobby", ["hobby"]),
        items(m.hobby_preferences, "email", "hobby_rating", ["hobby", "score"]),
        items(m.pictures, "owner_email", "picture", ["upload_id", "is_profile", "link", "content"], None),
        items(m.likes, "liker_email", "like_given", ["liked_email", "status", "ts"], "liked_email"),
        items(m.likes, "liked_email", "like_received", ["liker_email", "status", "ts"], "liker_email"),
        items(friends, "email", "friend", ["friend", "mutual"], "friend"),
        items(m.messages, "sender_email", "message_sent", ["ts", "receiver_email", "conversation_id", "content"], "receiver_email"),
        items(m.messages, "receiver_email", "message_received", ["ts", "sender_email", "conversation_id", "content"], "sender_email"),
        asked]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def carry_out_requests(m: Migration, versions: TableVersions) -> str:
    """Publish all tables as the requests leave them, with the log; returns the folder of the exports.

    The exports are JSON lines for handing over, one per stored item.  They
    are no part of the kept tables, and whoever hands them over removes them.
    """
    versions.publish({"judged_requests": judged_requests(m.sources.account_requests, m.users)})
    judged = versions.read("judged_requests")
    done = judged.where("outcome = 'done'")
    erased = done.where("kind = 'erase'").select("email", "at")
    corrections = done.where("kind = 'rectify'").select("email", "field_name", "value", "at")
    exports = f"{versions.folder}/exports-{versions.version():08d}"
    exported_items(m, done.where("kind = 'export'"), corrections, erased).write.json(exports)

    users = changed_users(m.users_with_ids, with_values(m.users_with_ids, latest_values(corrections, "email", "at"), "email"), m.load_time())
    versions.publish({
        **without_people(m, erased.select("email"), users),
        "messages": anonymize_messages(m.messages, erased.select("email", F.col("at.requested_at").alias("erased_at"))),
        "genders": m.genders, "hobbies": m.hobbies,
        "request_log": judged.select("request_id", "kind", "outcome"),
        # The e-mails of erased people must not stay with the requests either.
        "judged_requests": judged.join(erased.select("email"), "email", "left_anti")})
    versions.remove_old()
    return exports


def process_account_requests(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Carry out all requests of a delivery and return the log: request_id, kind, outcome.

    The new tables go to ``output``, by default a folder under the checkpoint
    folder, as its latest version.  Nothing that this run wrote on the way and
    that still holds erased people's data stays.  A run that was stopped is
    simply started again.
    """
    base = f"{checkpoint_dir(spark)}/umzug-accounts"
    versions = TableVersions(spark, output or f"{base}/{Migration.from_folder(spark, folder).source_fingerprint()}")
    m = Migration(Sources(spark, folder), store=f"{base}/before-{uuid.uuid4().hex}")
    carry_out_requests(m, versions)
    m.remove_written()
    return versions.read("request_log")
