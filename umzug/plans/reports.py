"""Report jobs over the migrated tables.

Aggregations use plain ``groupBy`` so Spark combines map-side; top-k
reports use ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from umzug.functions.text import WHITESPACE_CLASS, email_key, matches_pattern
from umzug.functions.times import utc_day, utc_month_start
from umzug.plans.model import Migration


def _m(spark: SparkSession, folder: str) -> Migration:
    return Migration.from_folder(spark, folder).materialized()


def _count(name: str = "n") -> F.Column:
    return F.count(F.lit(1)).alias(name)


# ---- counts and look-ups -------------------------------------------------

def count_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of users, hobbies, likes and messages in one row."""
    m = _m(spark, folder)
    tagged = (m.users.select(F.lit("users").alias("t"))
              .unionByName(m.hobbies.select(F.lit("hobbies").alias("t")))
              .unionByName(m.likes.select(F.lit("likes").alias("t")))
              .unionByName(m.messages.select(F.lit("messages").alias("t"))))
    return tagged.agg(*[F.count_if(F.col("t") == name).cast("bigint").alias(name)
                        for name in ("users", "hobbies", "likes", "messages")])


def find_users_by_email(spark: SparkSession, folder: str, pattern: str = "mia.%@%") -> DataFrame:
    """Users whose e-mail matches a case-insensitive LIKE pattern."""
    return _m(spark, folder).users.where(matches_pattern("email", pattern))


def users_per_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Users per own gender; users without one form the NULL group."""
    return _m(spark, folder).users.groupBy("gender").agg(_count("users"))


def users_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Users per city (exact text), NULL its own group."""
    return _m(spark, folder).users.groupBy("city").agg(_count("users"))


def age_by_gender(spark: SparkSession, folder: str, as_of: str = "2025-01-01") -> DataFrame:
    """Age profile (completed years at ``as_of``) of users with a birth date, per gender."""
    ref = F.to_date(F.lit(as_of))
    bd = F.col("birthdate")
    before_birthday = (F.month(ref) < F.month(bd)) | ((F.month(ref) == F.month(bd)) & (F.dayofmonth(ref) < F.dayofmonth(bd)))
    age = (F.year(ref) - F.year(bd) - F.when(before_birthday, 1).otherwise(0)).cast("int")
    return (_m(spark, folder).users.where(bd.isNotNull()).select("gender", age.alias("age"))
            .groupBy("gender").agg(_count("users"), F.avg("age").alias("avg_age"),
                                   F.min("age").alias("min_age"), F.max("age").alias("max_age")))


# ---- hobbies -------------------------------------------------------------

def hobbies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Own-hobby count per user, most first; users without hobbies are absent."""
    m = _m(spark, folder)
    owned = m.user_hobbies.join(m.users.select("email"), "email", "left_semi")
    return owned.groupBy("email").agg(_count("hobby_count")).orderBy(F.desc("hobby_count"), "email")


def user_hobby_scores(spark: SparkSession, folder: str, pattern: str = "mia.%@%") -> DataFrame:
    """Own hobbies of matching users beside their own rating of that hobby."""
    m = _m(spark, folder)
    owned = m.user_hobbies.where(matches_pattern("email", pattern))
    rated = m.hobby_preferences.where(matches_pattern("email", pattern))
    return owned.join(rated, ["email", "hobby"], "left").select("email", "hobby", "score")


def hobby_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per hobby: owners, raters and the mean rating."""
    m = _m(spark, folder)
    owners = m.user_hobbies.groupBy(F.col("hobby")).agg(_count("owners"))
    raters = m.hobby_preferences.groupBy("hobby").agg(_count("raters"), F.avg("score").alias("avg_score"))
    return (m.hobbies.select(F.col("name").alias("hobby"))
            .join(owners, "hobby", "left").join(raters, "hobby", "left")
            .select("hobby", F.coalesce("owners", F.lit(0)).alias("owners"),
                    F.coalesce("raters", F.lit(0)).alias("raters"), "avg_score"))


def hobby_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Hobby names that differ only in letter case."""
    return (_m(spark, folder).hobbies.groupBy(F.lower("name").alias("name_lower"))
            .agg(F.sort_array(F.collect_set("name")).alias("names"))
            .where(F.size("names") >= 2))


# ---- interests -----------------------------------------------------------

def list_interests(spark: SparkSession, folder: str) -> DataFrame:
    """The interest bridge decoded to (e-mail, gender label), by e-mail."""
    return _m(spark, folder).user_interests.select("email", "gender").orderBy("email", "gender")


def multi_interest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users interested in two or more genders with the sorted labels."""
    return (_m(spark, folder).user_interests.groupBy("email")
            .agg(F.countDistinct("gender").alias("interests"),
                 F.array_join(F.sort_array(F.collect_set("gender")), ", ").alias("labels"))
            .where(F.col("interests") >= 2)
            .orderBy(F.desc("interests"), "email"))


def interest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Three status texts on the interest bridge in one row."""
    m = _m(spark, folder)
    per_user = (m.user_interests.groupBy("email")
                .agg(F.countDistinct("gender").alias("k"), _count("rows"))
                .select("k", (F.col("rows") - F.col("k")).alias("dups"), F.lit(0).alias("uncovered")))
    uncovered = (m.users.select("email").join(m.user_interests.select("email"), "email", "left_anti")
                 .select(F.lit(0).alias("k"), F.lit(0).alias("dups"), F.lit(1).alias("uncovered")))
    row = per_user.unionByName(uncovered).agg(
        F.coalesce(F.max("k"), F.lit(0)).alias("max_k"), F.coalesce(F.max("dups"), F.lit(0)).alias("dups"),
        F.coalesce(F.max("uncovered"), F.lit(0)).alias("uncovered"))
    return row.select(
        F.when(F.col("max_k") >= 2, F.lit("OK: Mehrfach-Interessen vorhanden"))
         .otherwise(F.lit("WARN: Keine Person mit mehreren Interessen gefunden")).alias("multi_ok"),
        F.when(F.col("dups") > 0,
               F.lit("FEHLER: Duplikate in interessiert_an (gleiche Person/Geschlecht mehrfach)"))
         .otherwise(F.lit("OK")).alias("duplicates_ok"),
        F.when(F.col("uncovered") > 0, F.lit("WARN: Es gibt Nutzer ohne Eintrag in interessiert_an"))
         .otherwise(F.lit("OK")).alias("coverage_ok"))


# ---- likes and messages --------------------------------------------------

def likes_by_user(spark: SparkSession, folder: str, pattern: str = "mia.%@%") -> DataFrame:
    """Outgoing likes of users whose e-mail matches the pattern."""
    return (_m(spark, folder).likes.where(matches_pattern("liker_email", pattern))
            .select(F.col("liker_email").alias("liker"), F.col("liked_email").alias("liked"), "status", "ts"))


def messages_by_sender(spark: SparkSession, folder: str, pattern: str = "hallo.team%@%") -> DataFrame:
    """Messages sent by matching users to a receiver that still exists."""
    return (_m(spark, folder).messages
            .where(matches_pattern("sender_email", pattern) & F.col("receiver_email").isNotNull())
            .select("doc_id", "pos", F.col("sender_email").alias("sender"),
                    F.col("receiver_email").alias("receiver"), "content", "ts"))


def like_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Likes per UTC month of their time and stored status."""
    return (_m(spark, folder).likes.groupBy(utc_month_start("ts").alias("month"), "status")
            .agg(_count("likes")))


def daily_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct senders per UTC day (NULL day for no time)."""
    return (_m(spark, folder).messages.groupBy(utc_day("ts").alias("day"))
            .agg(_count("messages"), F.countDistinct("sender_email").alias("senders")))


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Participants, size and time span of every conversation."""
    msgs = _m(spark, folder).messages.where(F.col("conversation_id").isNotNull())
    return (msgs.groupBy("conversation_id")
            .agg(F.array_sort(F.array_union(F.collect_set("sender_email"), F.collect_set("receiver_email")))
                 .alias("participants"),
                 _count("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def mutual_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs who liked each other, with the status of each direction."""
    likes = _m(spark, folder).likes
    a = likes.where(F.col("liker_email") < F.col("liked_email")).select(
        F.col("liker_email").alias("email_1"), F.col("liked_email").alias("email_2"),
        F.col("status").alias("status_1_to_2"))
    b = likes.where(F.col("liker_email") > F.col("liked_email")).select(
        F.col("liked_email").alias("email_1"), F.col("liker_email").alias("email_2"),
        F.col("status").alias("status_2_to_1"))
    return a.join(b, ["email_1", "email_2"])


def top_liked_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k users with the most likes received, ties by e-mail."""
    received = (_m(spark, folder).likes.groupBy(F.col("liked_email").alias("email"))
                .agg(_count("likes_received")))
    top = received.orderBy(F.desc("likes_received"), "email").limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("likes_received"), "email")).cast("int")
    return top.select(rank.alias("rank"), "email", "likes_received")


def inactive_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who never liked anyone and never sent a message."""
    m = _m(spark, folder)
    return (m.users.select("email")
            .join(m.likes.select(F.col("liker_email").alias("email")).distinct(), "email", "left_anti")
            .join(m.messages.select(F.col("sender_email").alias("email")).distinct(), "email", "left_anti"))


def like_hobby_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    """Per like: hobbies the liked user owns and the liker rates, and their score sum."""
    m = _m(spark, folder)
    likes = m.likes.select("liker_email", "liked_email")
    owned = m.user_hobbies.select(F.col("email").alias("liked_email"), "hobby")
    rated = m.hobby_preferences.select(F.col("email").alias("liker_email"), "hobby", "score")
    matched = (likes.join(owned, "liked_email").join(rated, ["liker_email", "hobby"])
               .groupBy("liker_email", "liked_email")
               .agg(_count("shared"), F.sum("score").alias("compatibility")))
    return (likes.join(matched, ["liker_email", "liked_email"], "left")
            .select("liker_email", "liked_email", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
                    F.coalesce("compatibility", F.lit(0)).cast("bigint").alias("compatibility")))


# ---- people across sources -----------------------------------------------

def shared_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers given by several users."""
    return (_m(spark, folder).users.where(F.col("phone").isNotNull()).groupBy("phone")
            .agg(_count("users"), F.sort_array(F.collect_list("email")).alias("emails"))
            .where(F.col("users") >= 2))


def probable_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Same lower-cased name and birth date under several e-mails."""
    users = _m(spark, folder).users.where(
        F.col("last_name").isNotNull() & F.col("first_name").isNotNull() & F.col("birthdate").isNotNull())
    return (users.groupBy(F.lower("last_name").alias("last_name"), F.lower("first_name").alias("first_name"),
                          "birthdate")
            .agg(F.sort_array(F.collect_list("email")).alias("emails"))
            .where(F.size("emails") >= 2))


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """People counted by the combination of sources that mention them."""
    m = _m(spark, folder)
    keys = (m.accepted_sheet.select("email", F.lit(1).alias("s"), F.lit(0).alias("x"), F.lit(0).alias("d"))
            .unionByName(m.xml_people.select("email", F.lit(0).alias("s"), F.lit(1).alias("x"), F.lit(0).alias("d")))
            .unionByName(m.docs.select(email_key("_id").alias("email"), F.lit(0).alias("s"), F.lit(0).alias("x"),
                                       F.lit(1).alias("d")))
            .where(F.col("email").isNotNull()))
    per_person = keys.groupBy("email").agg(*[(F.max(c) == 1).alias(n) for c, n in
                                             (("s", "in_sheet"), ("x", "in_xml"), ("d", "in_docs"))])
    return per_person.groupBy("in_sheet", "in_xml", "in_docs").agg(_count("people"))


def name_conflicts_across_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose latest sheet name and latest XML name disagree."""
    m = _m(spark, folder)

    def latest(df, pos):
        order = F.struct(F.col("src_file"), F.col(pos))
        return df.groupBy("email").agg(
            *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in ("last_name", "first_name")])

    sheet = latest(m.accepted_sheet, "row_num").withColumnsRenamed({"last_name": "sheet_last", "first_name": "sheet_first"})
    xml = latest(m.xml_people, "elem_pos").withColumnsRenamed({"last_name": "xml_last", "first_name": "xml_first"})
    both = sheet.join(xml, "email")
    same = F.col("sheet_last").eqNullSafe(F.col("xml_last")) & F.col("sheet_first").eqNullSafe(F.col("xml_first"))
    return both.where(~same).select("email", "sheet_last", "sheet_first", "xml_last", "xml_first")


# Flag names of malformed e-mail keys, in byte order.
EMAIL_FLAGS = ("at_count", "double_dot", "inner_space", "non_ascii", "trailing_dot")


def email_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail keys from every source that look malformed, with their flags."""
    m = _m(spark, folder)
    keys = (m.sheet.select(email_key("email").alias("email"))
            .unionByName(m.xml_users.select("email"))
            .unionByName(m.docs.select(email_key("_id").alias("email")))
            .unionByName(m.doc_likes.select(F.col("liked_key").alias("email")))
            .unionByName(m.doc_messages.select(F.col("receiver_key").alias("email")))
            .where(F.col("email").isNotNull()).distinct())
    e = F.col("email")
    checks = {
        "at_count": (F.length(e) - F.length(F.regexp_replace(e, "@", ""))) != 1,
        "double_dot": e.contains(".."),
        "inner_space": e.rlike(WHITESPACE_CLASS),
        "non_ascii": e.rlike(r"[^\x{00}-\x{7F}]"),
        "trailing_dot": e.endswith("."),
    }
    issues = F.array_compact(F.array(*[F.when(checks[f], F.lit(f)) for f in EMAIL_FLAGS]))
    return keys.select("email", issues.alias("issues")).where(F.size("issues") > 0)

