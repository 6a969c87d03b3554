"""Data-subject jobs: export, rectification, erasure, retention and encryption.

Parquet tables have no row-level DML, so every job joins and rewrites:
erasure is a set of anti joins (and left joins for messages, whose content
stays with erased endpoints cleared), rectification a keyed merge.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.functions.cleansing import parse_birthdate
from umzug.functions.text import digits_only, email_key, strip, strip_or_null
from umzug.plans.model import USER_COLUMNS, Migration
from umzug.session import checkpoint_dir
from umzug.sources.versions import TableVersions

# Retention of anonymised messages before they are deleted.
RETENTION_MONTHS = 12
# Items of a person's data in one part of an export record.
EXPORT_ITEMS = 10_000
# Columns a rectification request may change.
RECTIFIABLE = ("last_name", "first_name", "birthdate", "phone", "street", "house_number", "postcode", "city")


def _m(spark: SparkSession, folder: str) -> Migration:
    return Migration.from_folder(spark, folder).materialized()


def requests_of_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Requests whose kind, stripped and lower-cased, equals ``kind``, keyed by e-mail."""
    return (requests.where(F.lower(strip("kind")) == kind)
            .withColumn("email_key", email_key("email")))


# ---- erasure -------------------------------------------------------------

def erased_users(m: Migration) -> DataFrame:
    """(email, erased_at): users with an erase request, effective at the earliest one."""
    wanted = (requests_of_kind(m.sources.account_requests, "erase")
              .groupBy(F.col("email_key").alias("email")).agg(F.min("requested_at").alias("erased_at")))
    return wanted.join(m.user_keys, "email", "left_semi")


def anonymize_messages(messages: DataFrame, erased: DataFrame) -> DataFrame:
    """Messages with erased endpoints set to NULL and the time that took effect."""
    senders = erased.select(F.col("email").alias("_s"), F.col("erased_at").alias("_s_at"))
    receivers = erased.select(F.col("email").alias("_r"), F.col("erased_at").alias("_r_at"))
    joined = (messages.join(senders, messages["sender_email"] == senders["_s"], "left")
              .join(receivers, F.col("receiver_email") == receivers["_r"], "left"))
    return joined.select(
        *[c for c in messages.columns if c not in ("sender_email", "receiver_email")],
        F.when(F.col("_s").isNull(), F.col("sender_email")).alias("sender_email"),
        F.when(F.col("_r").isNull(), F.col("receiver_email")).alias("receiver_email"),
        F.greatest("_s_at", "_r_at").alias("anonymized_at"))


def without_people(m: Migration, gone: DataFrame, users: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables that lose rows when the people of ``gone`` (email) are deleted."""
    def without(df: DataFrame, *cols: str) -> DataFrame:
        for c in cols:
            df = df.join(gone.withColumnRenamed("email", c), c, "left_anti")
        return df

    return {
        "users": without(m.users_with_ids if users is None else users, "email"),
        "user_interests": without(m.user_interests, "email"),
        "hobby_preferences": without(m.hobby_preferences, "email"),
        "user_hobbies": without(m.user_hobbies, "email"),
        "likes": without(m.likes, "liker_email", "liked_email"),
        "friendships": without(m.friendships, "email_1", "email_2"),
        "pictures": without(m.pictures, "owner_email"),
    }


def erase(m: Migration) -> dict[str, DataFrame]:
    """Every affected table after erasing the requesting users.

    Users and their interests, ratings, own hobbies and pictures are
    deleted; likes and friendships with an erased user on either side too.
    Messages stay, with erased endpoints cleared and ``anonymized_at`` set.
    """
    erased = erased_users(m)
    return {**without_people(m, erased.select("email")), "messages": anonymize_messages(m.messages, erased)}


def versions_of(m: Migration, name: str) -> TableVersions:
    """Where a job keeps the tables that it changes, for each delivery."""
    return TableVersions(m.spark, f"{checkpoint_dir(m.spark)}/umzug-{name}/{m.source_fingerprint()}")


def erase_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Erase requesting users: publish all affected tables without them; return rows removed and messages anonymised per table."""
    m = _m(spark, folder)
    versions = versions_of(m, "erasure")
    after = erase(m)
    versions.publish(after)
    versions.remove_old()

    def counted(name: str, df: DataFrame, sign: int) -> DataFrame:
        anonymized = F.count("anonymized_at") if "anonymized_at" in df.columns else F.lit(0).cast("bigint")
        return df.agg(F.lit(name).alias("table_name"), (F.count(F.lit(1)) * sign).alias("removed"), anonymized.alias("anonymized"))

    # What was deleted is what the new tables lack, so nothing is joined again to count it.
    rows = None
    for name in after:
        before = m.users_with_ids if name == "users" else getattr(m, name)
        both = counted(name, before, 1).unionByName(counted(name, versions.read(name), -1))
        rows = both if rows is None else rows.unionByName(both)
    return rows.groupBy("table_name").agg(F.sum("removed").alias("removed"), F.sum("anonymized").alias("anonymized"))


def anonymized_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages after erasure, erased endpoints removed, with the effect time."""
    m = _m(spark, folder)
    return anonymize_messages(m.messages, erased_users(m)).select(
        "doc_id", "pos", "sender_email", "receiver_email", "content", "anonymized_at")


def purge_messages(messages: DataFrame, as_of: str) -> DataFrame:
    """Messages left after deleting anonymised ones older than the retention period."""
    cutoff = F.to_timestamp(F.lit(f"{as_of}+00:00")) - F.expr(f"INTERVAL {RETENTION_MONTHS} MONTHS")
    expired = F.col("anonymized_at").isNotNull() & (F.col("anonymized_at") <= cutoff)
    return messages.where(~expired)


def purge_anonymized_messages(spark: SparkSession, folder: str,
                              as_of: str = "2026-03-01 00:00:00") -> DataFrame:
    """Publish and return the messages that remain at ``as_of`` (UTC)."""
    versions = versions_of(_m(spark, folder), "purge")
    versions.publish({"messages": purge_messages(anonymized_messages(spark, folder), as_of)})
    return versions.read("messages")


# ---- rectification -------------------------------------------------------

def cleansed_request_value(field: Column, value: Column) -> Column:
    """A requested value cleansed the way its target column is, as text."""
    return (F.when(field == "birthdate", parse_birthdate(value).cast("string"))
            .when(field == "phone", digits_only(value))
            .when(field == "postcode", F.when(strip(value).rlike(r"^[0-9]{4,5}$"), strip(value)))
            .otherwise(strip_or_null(value)))


def rectification_requests(m: Migration) -> DataFrame:
    """Valid rectification requests with their cleansed values (NULL ones dropped)."""
    reqs = requests_of_kind(m.sources.account_requests, "rectify").withColumn("field_name", F.lower(strip("field")))
    valid = (reqs.where(F.col("field_name").isin(list(RECTIFIABLE)) & F.col("new_value").isNotNull())
             .join(m.users.select(F.col("email").alias("email_key")), "email_key", "left_semi"))
    return (valid.withColumn("value", cleansed_request_value(F.col("field_name"), F.col("new_value")))
            .where(F.col("value").isNotNull()))


def latest_values(requests: DataFrame, key: str, order: str) -> DataFrame:
    """Per ``key`` the latest requested value of each field, as ``new_<field>``."""
    mine = {f: F.col("field_name") == f for f in RECTIFIABLE}
    return requests.groupBy(key).agg(*[F.max_by(F.when(mine[f], F.col("value")), F.when(mine[f], F.col(order))).alias(f"new_{f}")
                                       for f in RECTIFIABLE])


def with_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """User rows with the values of ``latest_values`` in place of their own."""
    new = {f: F.coalesce(F.col(f"new_{f}").cast("date" if f == "birthdate" else "string"), F.col(f)).alias(f) for f in RECTIFIABLE}
    return rows.join(values, key, "left").select(*[new.get(c, F.col(c)) for c in rows.columns])


def rectify(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Users with the latest request per field applied (ties to the larger id)."""
    ordered = requests.select(F.col("email_key").alias("email"), "field_name", "value", F.struct("requested_at", "request_id").alias("at"))
    return with_values(users, latest_values(ordered, "email", "at"), "email")


def rectification_log(m: Migration) -> DataFrame:
    """Every rectification request with 'applied' or 'dropped' and the reason."""
    reqs = (requests_of_kind(m.sources.account_requests, "rectify")
            .withColumn("field_name", F.lower(strip("field")))
            .withColumn("value", cleansed_request_value(F.col("field_name"), F.col("new_value"))))
    known = m.users.select(F.col("email").alias("email_key"), F.lit(True).alias("_known"))
    winners = rectification_requests(m).groupBy("email_key", "field_name").agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    marked = (reqs.join(known, "email_key", "left")
              .join(winners.select("request_id", F.lit(True).alias("_won")), "request_id", "left"))
    reason = (F.when(~F.col("field_name").isin(list(RECTIFIABLE)) | F.col("field_name").isNull(), "unknown_field")
              .when(F.col("new_value").isNull(), "no_value")
              .when(F.col("_known").isNull(), "unknown_user")
              .when(F.col("value").isNull(), "invalid_value")
              .when(F.col("_won").isNull(), "superseded"))
    return marked.select("request_id", "email_key", "field_name", "value",
                         F.when(reason.isNull(), "applied").otherwise("dropped").alias("outcome"),
                         reason.alias("reason"))


def changed_users(before: DataFrame, after: DataFrame, stamp: Column) -> DataFrame:
    """Corrected users; ``updated_at`` moves to ``stamp`` where a value changed."""
    old = before.select("email", *[F.col(c).alias(f"old_{c}") for c in RECTIFIABLE])
    changed = F.lit(False)
    for c in RECTIFIABLE:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return (after.join(old, "email").withColumn("updated_at", F.when(changed, stamp).otherwise(F.col("updated_at")))
            .select(*after.columns))


def rectify_with_stamp(m: Migration, run_ts: str | None = None) -> DataFrame:
    """Users with ids after rectification; ``updated_at`` is ``run_ts``, by default now, where a value changed."""
    stamp = F.to_timestamp(F.lit(run_ts)) if run_ts else F.current_timestamp()
    return changed_users(m.users_with_ids, rectify(m.users_with_ids, rectification_requests(m)), stamp)


def rectify_users(spark: SparkSession, folder: str) -> DataFrame:
    """Apply correction requests: publish the users and a log of all requests; return the users."""
    m = _m(spark, folder)
    versions = versions_of(m, "rectification")
    versions.publish({"users": rectify_with_stamp(m), "rectification_log": rectification_log(m)})
    return versions.read("users").select(*USER_COLUMNS)


# ---- dictionary deletes --------------------------------------------------

def delete_gender_label(spark: SparkSession, folder: str, label: str = "divers") -> DataFrame:
    """Rows removed or cleared when one gender label is deleted."""
    m = _m(spark, folder)
    genders = m.genders.where(F.col("label") == label).agg(
        F.lit("genders").alias("table_name"), F.count(F.lit(1)).alias("removed"), F.lit(0).cast("bigint").alias("nulled"))
    interests = m.user_interests.where(F.col("gender") == label).agg(
        F.lit("user_interests").alias("table_name"), F.count(F.lit(1)).alias("removed"),
        F.lit(0).cast("bigint").alias("nulled"))
    users = m.users.where(F.col("gender") == label).agg(
        F.lit("users").alias("table_name"), F.lit(0).cast("bigint").alias("removed"), F.count(F.lit(1)).alias("nulled"))
    return genders.unionByName(interests).unionByName(users)


def without_gender_label(m: Migration, label: str) -> dict[str, DataFrame]:
    """Genders, interests and users after deleting ``label`` (users keep a NULL gender)."""
    return {
        "genders": m.genders.where(F.col("label") != label),
        "user_interests": m.user_interests.where(F.col("gender") != label),
        "users": m.users_with_ids.withColumn(
            "gender", F.when(F.col("gender") != label, F.col("gender"))),
    }


def without_hobby(m: Migration, name: str) -> dict[str, DataFrame]:
    """Hobbies, own hobbies and ratings after deleting one hobby name (exact text).

    Deleting a dictionary entry removes its bridge rows, as the target's
    cascading foreign keys do; users stay.
    """
    return {
        "hobbies": m.hobbies.where(F.col("name") != name),
        "user_hobbies": m.user_hobbies.where(F.col("hobby") != name),
        "hobby_preferences": m.hobby_preferences.where(F.col("hobby") != name),
    }


# ---- encryption ----------------------------------------------------------

def picture_key(spark: SparkSession, key: bytes | str | None = None) -> bytes:
    """The AES key for picture bytes: given, or from the setting ``umzug.pictures.key``."""
    if key is None:
        key = spark.conf.get("umzug.pictures.key", None)
    if key is None:
        raise ValueError("pictures are encrypted with a key; pass one or set umzug.pictures.key")
    return key.encode("utf-8") if isinstance(key, str) else key


def encrypt_column(c: Column | str, key: bytes) -> Column:
    """AES-GCM: a random nonce per value and an authentication tag."""
    return F.aes_encrypt(F.col(c) if isinstance(c, str) else c, F.lit(key), F.lit("GCM"))


def decrypt_column(c: Column | str, key: bytes) -> Column:
    """Inverse of :func:`encrypt_column`; a wrong key raises instead of giving bytes."""
    return F.aes_decrypt(F.col(c) if isinstance(c, str) else c, F.lit(key), F.lit("GCM"))


def encrypt_pictures(spark: SparkSession, folder: str, key: bytes | str | None = None) -> DataFrame:
    """Pictures with their bytes encrypted under the secret key."""
    k = picture_key(spark, key)
    return _m(spark, folder).pictures.select("upload_id", encrypt_column("content", k).alias("content"),
                                             "link", "is_profile")


# ---- export --------------------------------------------------------------

def export_subjects(m: Migration, part_items: int = EXPORT_ITEMS) -> DataFrame:
    """All stored data of the people who asked for an export, as JSON: request_id, email, requested_at, record_of, part, record.

    A person's requests share one record, which stands at the request
    ``record_of``; rows of the others have no ``record`` themselves.  A record
    of more than ``part_items`` items comes in parts of about that size, since
    one person may have millions of messages.  Every part is an object with
    the same sections.
    """
    reqs = (requests_of_kind(m.sources.account_requests, "export")
            .join(m.users.select(F.col("email").alias("email_key")), "email_key", "left_semi")
            .select("request_id", F.col("email_key").alias("email"), "requested_at"))
    people = reqs.groupBy("email").agg(F.min("request_id").alias("record_of"))

    def section(df: DataFrame, key: str, name: str, cols: list[str]) -> DataFrame:
        mine = df.join(people.select(F.col("email").alias(key)), key, "left_semi")
        return mine.select(F.col(key).alias("email"), F.xxhash64(*df.columns).alias("_hash"), F.struct(*cols).alias(name))

    friends = (m.friendships.select(F.col("email_1").alias("email"), F.col("email_2").alias("friend"), "mutual")
               .unionByName(m.friendships.select(F.col("email_2").alias("email"), F.col("email_1").alias("friend"), "mutual")))
    sections = [
        section(m.user_interests, "email", "interests", ["gender"]),
        section(m.user_hobbies, "email", "hobbies", ["hobby"]),
        section(m.hobby_preferences, "email", "hobby_ratings", ["hobby", "score"]),
        section(m.likes, "liker_email", "likes_given", ["liked_email", "status", "ts"]),
        section(m.likes, "liked_email", "likes_received", ["liker_email", "status", "ts"]),
        section(m.messages, "sender_email", "messages_sent",
                ["ts", "receiver_email", "conversation_id", "content"]),
        section(m.messages, "receiver_email", "messages_received",
                ["ts", "sender_email", "conversation_id", "content"]),
        section(friends, "email", "friends", ["friend", "mutual"]),
        section(m.pictures.drop("content"), "owner_email", "pictures", ["upload_id", "is_profile", "has_content", "link"]),
    ]
    items = section(m.users, "email", "profile", USER_COLUMNS)
    for s in sections:
        items = items.unionByName(s, allowMissingColumns=True)
    parts = items.groupBy("email").agg(F.ceil(F.count(F.lit(1)) / part_items).alias("_parts"))
    part = F.when(F.col("profile").isNotNull(), 0).otherwise(F.pmod("_hash", "_parts")).cast("int")
    names = [s.columns[-1] for s in sections]
    records = (items.join(parts, "email").groupBy("email", part.alias("part"))
               .agg(F.max("profile").alias("profile"), *[F.sort_array(F.collect_list(n)).alias(n) for n in names])
               .select("email", "part", F.to_json(F.struct(
                   "profile", *[F.when(F.size(n) > 0, F.col(n)).alias(n) for n in names])).alias("record")))
    records = people.join(records, "email").select(F.col("record_of").alias("request_id"), "email", "part", "record")
    return (reqs.join(people, "email").join(records, ["request_id", "email"], "left")
            .select("request_id", "email", "requested_at", "record_of", "part", "record"))


def export_subject_data(spark: SparkSession, folder: str) -> DataFrame:
    """Machine-readable export of each requesting person's stored data; see :func:`export_subjects`."""
    return export_subjects(_m(spark, folder))


def write_exports(exports: DataFrame, folder: str) -> None:
    """Write the rows of :func:`export_subjects` as JSON lines."""
    exports.write.mode("overwrite").json(folder)
