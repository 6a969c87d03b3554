"""Graph, sketch and similarity analytics over the migrated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.functions.text import WHITESPACE_CLASS, email_key
from umzug.functions.times import utc_day
from umzug.operators.graph import bfs_hops, min_label_components, pagerank, undirected
from umzug.operators.similarity import jaccard_self_join
from umzug.plans.model import Migration

# Precision of the distinct-count sketch: 2^14 buckets, about 0.8% standard
# error, and exact counting while few values have been seen.
SKETCH_LG_K = 14
# Rank accuracy of the quantile sketch: error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def _m(spark: SparkSession, folder: str) -> Migration:
    return Migration.from_folder(spark, folder).materialized()


# ---- friendship graph ----------------------------------------------------

def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected friend circles, named by their smallest e-mail, with sizes."""
    f = _m(spark, folder).friendships
    nodes = (f.select(F.col("email_1").alias("id")).unionByName(f.select(F.col("email_2").alias("id")))
             .distinct().withColumn("label", F.col("id")))
    comps = min_label_components(nodes, f.select(F.col("email_1").alias("src"), F.col("email_2").alias("dst")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("id").alias("email"), "component", "size")


def friend_distance(spark: SparkSession, folder: str,
                    source: str = "hallo.team@treffpunkt.example") -> DataFrame:
    """Friendship hops from ``source`` to every user reachable from it."""
    m = _m(spark, folder)
    f = m.friendships
    adj = undirected(f.select(F.col("email_1").alias("src"), F.col("email_2").alias("dst")))
    start = (m.users.select(F.col("email").alias("id"))
             .where(F.col("id") == email_key(F.lit(source))))
    hops = bfs_hops(adj, start)
    return hops.select(F.col("id").alias("email"), F.col("hops").cast("int").alias("hops"))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked transitively by a shared phone or same name and birth date.

    Each shared attribute value becomes a node joined to the users holding
    it, so a value shared by many users adds one edge per user rather than
    one per pair.
    """
    users = _m(spark, folder).users
    phone_links = users.where(F.col("phone").isNotNull()).select(
        F.col("email").alias("src"), F.concat(F.lit("phone:"), "phone").alias("dst"))
    person = F.to_json(F.array(F.lower("last_name"), F.lower("first_name"), F.col("birthdate").cast("string")))
    name_links = users.where(F.col("last_name").isNotNull() & F.col("first_name").isNotNull()
                             & F.col("birthdate").isNotNull()).select(
        F.col("email").alias("src"), F.concat(F.lit("person:"), person).alias("dst"))
    links = phone_links.unionByName(name_links)
    nodes = (users.select(F.col("email").alias("id"), F.col("email").alias("label"))
             .unionByName(links.select(F.col("dst").alias("id"), F.lit(None).cast("string").alias("label")))
             .distinct())
    comps = min_label_components(nodes, links)
    members = comps.join(users.select(F.col("email").alias("id")), "id", "left_semi")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (members.join(sizes, "component").where(F.col("size") >= 2)
            .select(F.col("id").alias("email"), F.col("component").alias("cluster"), "size"))


# ---- like graph ----------------------------------------------------------

def like_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every user in the directed like graph."""
    m = _m(spark, folder)
    ranks = pagerank(m.users.select(F.col("email").alias("id")),
                     m.likes.select(F.col("liker_email").alias("src"), F.col("liked_email").alias("dst")))
    return ranks.select(F.col("id").alias("email"), "rank")


# ---- sketches ------------------------------------------------------------

def approx_daily_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per UTC day from mergeable HLL sketches."""
    msgs = _m(spark, folder).messages.where(F.col("ts").isNotNull() & F.col("sender_email").isNotNull())
    return (msgs.groupBy(utc_day("ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sender_email", SKETCH_LG_K)).alias("senders")))


def approx_message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and upper quantiles of message length (code points) from a sketch."""
    lengths = _m(spark, folder).messages.where(F.col("content").isNotNull()).select(
        F.length("content").alias("len"))
    qs = F.percentile_approx("len", list(QUANTILES), QUANTILE_ACCURACY)
    arr = lengths.agg(qs.alias("v"))
    return arr.select(F.posexplode("v").alias("i", "length")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("length").cast("int").alias("length"))


# ---- text similarity -----------------------------------------------------

def word_set(text: F.Column) -> F.Column:
    """Distinct lower-cased words of a text, split on white space."""
    words = F.split(F.lower(text), WHITESPACE_CLASS + "+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def near_duplicate_messages(spark: SparkSession, folder: str, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs of distinct message texts with word-set Jaccard index >= num/den."""
    texts = (_m(spark, folder).messages.where(F.col("content").isNotNull())
             .select(F.col("content").alias("id")).distinct()
             .select("id", word_set(F.col("id")).alias("tokens")).where(F.size("tokens") > 0))
    pairs = jaccard_self_join(texts, num, den)
    return pairs.select(F.col("id_1").alias("text_1"), F.col("id_2").alias("text_2"), "similarity")
