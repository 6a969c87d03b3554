"""Model-based jobs: like acceptance, hobby taste clusters and fuzzy duplicates.

Features are built with DataFrame joins and aggregates; models are Spark ML
estimators, trained and applied on the cluster.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.functions.text import strip
from umzug.operators.graph import min_label_components
from umzug.plans.model import Migration
from umzug.session import checkpoint_dir

SEED = 7


def _m(spark: SparkSession, folder: str) -> Migration:
    return Migration.from_folder(spark, folder).materialized()


# ---- like acceptance -----------------------------------------------------

LIKE_FEATURES = ["shared", "compatibility", "liked_in_degree", "liker_out_degree", "reverse_like",
                 "gender_wanted", "age_gap", "age_known"]


def like_features(m: Migration) -> DataFrame:
    """Per like: hobby overlap, popularity, reciprocity, stated interest and age gap.

    ``age_known`` tells people of one age from those whose gap is unknown.
    What is known of a person is gathered first, so that likes are dealt out
    once by either side and are not multiplied by hobbies.
    """
    likes = m.likes.select("liker_email", "liked_email", "status")
    reverse = likes.select(F.col("liked_email").alias("liker_email"), F.col("liker_email").alias("liked_email"), F.lit(1.0).alias("reverse_like"))
    users = m.users.select("email", "gender", "birthdate")
    owned = m.user_hobbies.groupBy("email").agg(F.collect_list("hobby").alias("_owned"))
    rated = m.hobby_preferences.groupBy("email").agg(F.collect_list(F.struct("hobby", "score")).alias("_rated"))
    wanted = m.user_interests.groupBy("email").agg(F.collect_list("gender").alias("_wanted"))
    liked = (likes.groupBy(F.col("liked_email").alias("email")).agg(F.count(F.lit(1)).alias("liked_in_degree"))
             .join(users, "email", "left").join(owned, "email", "left")
             .select(F.col("email").alias("liked_email"), "liked_in_degree", F.col("gender").alias("_g"), F.col("birthdate").alias("_bd_liked"), "_owned"))
    liker = (likes.groupBy(F.col("liker_email").alias("email")).agg(F.count(F.lit(1)).alias("liker_out_degree"))
             .join(users, "email", "left").join(rated, "email", "left").join(wanted, "email", "left")
             .select(F.col("email").alias("liker_email"), "liker_out_degree", F.col("birthdate").alias("_bd_liker"), "_rated", "_wanted"))
    common = F.filter("_rated", lambda r: F.array_contains("_owned", r["hobby"]))
    df = (likes.join(reverse, ["liker_email", "liked_email"], "left").join(liked, "liked_email").join(liker, "liker_email")
          .withColumn("shared", F.array_size(common))
          .withColumn("compatibility", F.aggregate(common, F.lit(0).cast("bigint"), lambda total, r: total + F.coalesce(r["score"], F.lit(0))))
          .withColumn("gender_wanted", F.array_contains("_wanted", F.col("_g")))
          .withColumn("age_gap", F.abs(F.datediff("_bd_liked", "_bd_liker")) / F.lit(365.25))
          .withColumn("age_known", F.col("age_gap").isNotNull()))
    return df.select("liker_email", "liked_email", F.lower(strip("status")).alias("state"),
                     *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in LIKE_FEATURES])


def like_acceptance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each pending like is accepted, learned from answered likes."""
    # Written once: training and scoring both read them.
    written = f"{checkpoint_dir(spark)}/like-features-{uuid.uuid4().hex}"
    (like_features(_m(spark, folder)).where(F.col("state").isin("accepted", "rejected", "pending"))
     .write.option("compression", "zstd").parquet(written))
    feats = VectorAssembler(inputCols=LIKE_FEATURES, outputCol="features").transform(spark.read.parquet(written))
    answered = feats.where(F.col("state").isin("accepted", "rejected")).withColumn(
        "label", (F.col("state") == "accepted").cast("double"))
    pending = feats.where(F.col("state") == "pending")
    model = LogisticRegression(maxIter=50, regParam=0.01, standardization=True).fit(answered)
    scored = model.transform(pending)
    return scored.select("liker_email", "liked_email",
                         F.get(vector_to_array("probability"), 1).alias("p_accept"))


# ---- taste clusters ------------------------------------------------------

def hobby_taste_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Everyone who rates hobbies, grouped into k taste clusters by all of their scores."""
    return taste_clusters(_m(spark, folder).hobby_preferences.select("email", "hobby", "score"), k)


def taste_clusters(ratings: DataFrame, k: int = 8) -> DataFrame:
    """Cluster users by their ratings (email, hobby, score): email, cluster.

    A user's vector has 64 sums over all of their scores.  In each sum a
    hobby counts as plus or minus, by one bit of its name's hash.  Users who
    score hobbies alike thus get close vectors, however rare the hobbies are,
    and the width does not grow with the number of hobbies.
    """
    hashed = ratings.where(F.col("score").isNotNull()).withColumn("_bits", F.xxhash64("hobby"))
    columns = [f"s{bit}" for bit in range(64)]
    sums = hashed.groupBy("email").agg(*[
        F.sum(F.col("score") * (1 - 2 * F.shiftrightunsigned("_bits", bit).bitwiseAND(F.lit(1)))).cast("double").alias(name)
        for bit, name in enumerate(columns)])
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(sums)
    model = KMeans(k=k, seed=SEED, maxIter=30).fit(vectors)
    return model.transform(vectors).select("email", F.col("prediction").cast("int").alias("cluster"))


# ---- fuzzy duplicates ----------------------------------------------------

def _letters(c: str) -> F.Column:
    """Lower-cased letters of any script; NULL counts as none."""
    return F.regexp_replace(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^\p{L}]", "")


def _without_one(c: str) -> F.Column:
    """The text itself and every form of it that lacks one character."""
    return F.expr(f"array_distinct(transform(sequence(0, length({c})), "
                  f"i -> concat(substring({c}, 1, i - 1), substring({c}, i + 1))))")


def misspelt_people(users: DataFrame) -> DataFrame:
    """Group users who are one person entered under different spellings.

    Two users belong together if

    - their e-mails are equal without spaces and surplus dots, or
    - they share the birth date, and their full names of eight letters or
      more differ by one letter missing, added, wrong or moved, or
    - they share birth date and address, and their full names of five letters
      or more differ so, or
    - they share name and address, and their birth dates differ by one digit at most.

    Texts that differ by one character agree in a form that lacks one, so
    equal keys find such users and no pairs are compared.  A shared address or
    birth date alone links nobody.  Returns (email, cluster, size) for groups
    of two or more, cluster being the smallest e-mail.
    """
    mail = F.regexp_replace(F.regexp_replace(F.lower("email"), r"\s+", ""), r"\.+", ".")
    rows = users.where(F.col("email").isNotNull()).select(
        "email", F.regexp_replace(F.regexp_replace(mail, r"\.(@|$)", "$1"), r"(^|@)\.", "$1").alias("mail"),
        F.concat(_letters("first_name"), F.lit(" "), _letters("last_name")).alias("name"),
        F.date_format("birthdate", "yyyyMMdd").alias("born"),
        F.concat_ws(" ", F.lower("street"), F.lower("house_number")).alias("home"),
        (F.col("street").isNotNull() & F.col("house_number").isNotNull()).alias("has_home"))
    long_name = F.col("born").isNotNull() & (F.length("name") > 8)
    # With the address, shorter names do too.  Eight letters are among them, as a letter may be missing.
    short_name = F.col("born").isNotNull() & F.col("has_home") & F.length("name").between(6, 9)
    full_name = F.col("born").isNotNull() & F.col("name").rlike(r"^\S+ \S+$")
    none = F.array().cast("array<string>")
    keys = F.concat(
        F.array(F.concat(F.lit("mail|"), "mail")),
        F.when(long_name, F.transform(_without_one("name"), lambda n: F.concat_ws("|", F.lit("name"), "born", n))).otherwise(none),
        F.when(short_name, F.transform(
            _without_one("name"), lambda n: F.concat_ws("|", F.lit("home"), "born", "home", n))).otherwise(none),
        F.when((long_name | full_name) & F.col("has_home"), F.transform(
            _without_one("born"), lambda b: F.concat_ws("|", F.lit("born"), "name", "home", b))).otherwise(none))
    # A user has dozens of keys.  Each is shortened to 96 bits of hash and moved once, for both steps below.
    keyed = (rows.select("email", F.explode(keys).alias("text"))
             .select("email", F.xxhash64("text").alias("key"), F.hash("text").alias("key2")).repartition("key", "key2"))
    # Everyone with a key is linked to the first of them: one link a user instead of one a pair.
    first = keyed.groupBy("key", "key2").agg(F.min("email").alias("first"), F.max("email").alias("last")).where("first != last")
    links = (keyed.join(first, ["key", "key2"]).where(F.col("email") != F.col("first"))
             .select(F.col("email").alias("src"), F.col("first").alias("dst")).distinct())
    checkpoint_dir(users.sparkSession)
    links = links.checkpoint()  # the search reads them many times
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct().withColumn("label", F.col("id"))
    members = min_label_components(nodes, links)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select(F.col("id").alias("email"), F.col("component").alias("cluster"), "size")


def fuzzy_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """People entered more than once under misspelt names, birth dates or e-mails: email, cluster, size."""
    return misspelt_people(_m(spark, folder).users)
