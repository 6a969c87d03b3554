"""Merging accounts that one person holds under several e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.operators.merge import first_row_per_key, last_non_null
from umzug.plans.model import Migration
from umzug.plans.sheet import USER_ATTRIBUTES
from umzug.plans.privacy import versions_of


def kept_accounts(users: DataFrame) -> DataFrame:
    """(dropped, kept): accounts with the same name, whatever its case, and birth date go into the one of the first e-mail."""
    person = [F.lower("last_name").alias("a"), F.lower("first_name").alias("b"), F.col("birthdate").alias("c")]
    rows = users.dropna(subset=["last_name", "first_name", "birthdate"]).select("email", *person)
    kept = rows.groupBy("a", "b", "c").agg(F.min("email").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(kept, ["a", "b", "c"]).where("email != kept").select(F.col("email").alias("dropped"), "kept")


def merged_tables(tables: dict[str, DataFrame], kept: DataFrame) -> dict[str, DataFrame]:
    """The eight tables that name accounts, with every dropped one replaced and all keys unique again.

    Of clashing rows that of the byte-wise smallest old e-mail stays, which is
    the kept account's own if it has one.
    """
    def renamed(name: str, *columns: str) -> DataFrame:
        df = tables[name].withColumn("was", F.struct(*columns))
        for c in columns:
            names = kept.select(F.col("dropped").alias(c), F.col("kept").alias("now"))
            df = df.join(names, c, "left").withColumn(c, F.coalesce("now", c)).drop("now")
        return df

    def one_per_key(df: DataFrame, name: str, *key: str) -> DataFrame:
        rest = [c for c in tables[name].columns if c not in key]
        return first_row_per_key(df, list(key), rest, "was").select(*tables[name].columns)

    users = renamed("users", "email")
    own = F.struct(F.col("was") == F.struct("email"), -F.col("id")).alias("own")  # the kept account's values win, then older ones
    users = (users.withColumn("own", own).groupBy("email")
             .agg(F.max_by("id", "own").alias("id"), F.max("updated_at").alias("updated_at"), F.min("created_at").alias("created_at"),
                  *[last_non_null(c, "own") for c in USER_ATTRIBUTES]).select(*tables["users"].columns))
    friends = (renamed("friendships", "email_1", "email_2").where("email_1 != email_2")
               .select(F.least("email_1", "email_2").alias("email_1"), F.greatest("email_1", "email_2").alias("email_2"), "mutual")
               .groupBy("email_1", "email_2").agg(F.max("mutual").alias("mutual")))
    messages = renamed("messages", "sender_email", "receiver_email").withColumn("was", F.struct("doc_id", "pos"))
    keyed = F.col("conversation_id").isNotNull() & F.col("ts").isNotNull()
    pictures = renamed("pictures", "owner_email").drop("was")
    profile = pictures.where("is_profile").groupBy("owner_email").agg(F.max("upload_id").alias("profile_id"))
    return {
        "users": users,
        "user_interests": one_per_key(renamed("user_interests", "email"), "user_interests", "email", "gender"),
        "user_hobbies": renamed("user_hobbies", "email").select("email", "hobby").distinct(),
        "hobby_preferences": one_per_key(renamed("hobby_preferences", "email"), "hobby_preferences", "email", "hobby"),
        "likes": one_per_key(renamed("likes", "liker_email", "liked_email").where("liker_email != liked_email"), "likes",
                             "liker_email", "liked_email"),
        "friendships": friends,
        "messages": one_per_key(messages.where(keyed), "messages", "sender_email", "receiver_email", "conversation_id", "ts")
        .unionByName(messages.where(~keyed).drop("was")),
        "pictures": pictures.join(profile, "owner_email", "left")
        .withColumn("is_profile", F.col("is_profile") & (F.col("upload_id") == F.col("profile_id"))).select(*tables["pictures"].columns),
    }


def merge_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge accounts of one person; return the rows of each table before and after.

    Publishes the eight tables and ``merged_accounts``, the map from dropped
    to kept e-mails.
    """
    m = Migration.from_folder(spark, folder).materialized()
    before = {"users": m.users_with_ids, "user_interests": m.user_interests.select("email", "gender", "gender_id"),
              **{name: getattr(m, name) for name in ("user_hobbies", "hobby_preferences", "likes", "friendships", "messages", "pictures")}}
    versions = versions_of(m, "merged")
    versions.publish({"merged_accounts": kept_accounts(m.users)})
    versions.publish(merged_tables(before, versions.read("merged_accounts")))
    versions.remove_old()
    out = None
    for name, df in before.items():
        rows = df.select(F.lit(1).alias("b"), F.lit(0).alias("a")).union(versions.read(name).select(F.lit(0), F.lit(1)))
        row = rows.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("b"), F.lit(0)).alias("rows_before"),
                       F.coalesce(F.sum("a"), F.lit(0)).alias("rows_after"))
        out = row if out is None else out.unionByName(row)
    return out
