"""Figures about all users that name or reveal nobody, and how profile columns depend on each other."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.plans.model import Migration

#: Users that a group must have at least to be shown.
SMALLEST_GROUP = 10
#: Profile columns whose dependencies are measured.
PROFILE_COLUMNS = ("email", "last_name", "first_name", "birthdate", "phone", "street", "house_number", "postcode", "city", "gender")


def group_statistics(people: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """Users, likes and messages of groups of at least ``k`` users, as finely as that allows.

    ``people`` has gender, birth_year, postcode, likes and messages.  Groups by
    gender, birth year and postcode that are too small are put together by
    wider areas and decades, then by gender alone.  Each level only adds up the
    small groups of the one before, so users are shuffled once.  What is
    left forms one group, whose activity is hidden if it is too small itself.
    """
    def grouped(rows: DataFrame, users: Column, year: Column, area: Column) -> DataFrame:
        return rows.groupBy("gender", year.cast("int").alias("birth_year"), area.cast("string").alias("area")).agg(
            users.alias("users"), F.sum("likes").alias("likes"), F.sum("messages").alias("messages"))

    year, area, nothing = F.col("birth_year"), F.col("area"), F.lit(None)
    level = grouped(people, F.count(F.lit(1)), year, F.col("postcode")).checkpoint()
    out = level.where(F.col("users") >= k).select(F.lit(1).alias("level"), "*")
    wider = [(year, F.substring(area, 1, 2)), (F.floor(year / 10) * 10, F.substring(area, 1, 1)), (nothing, nothing)]
    for number, (years, areas) in enumerate(wider, start=2):
        level = grouped(level.where(F.col("users") < k), F.sum("users"), years, areas)
        out = out.unionByName(level.where(F.col("users") >= k).select(F.lit(number).alias("level"), "*"))
    rest = level.where(F.col("users") < k).agg(*[F.sum(c).alias(c) for c in ("users", "likes", "messages")]).where("users > 0")
    shown = F.col("users") >= k
    return out.unionByName(rest.select(
        F.lit(5).alias("level"), nothing.cast("string").alias("gender"), nothing.cast("int").alias("birth_year"),
        nothing.cast("string").alias("area"), "users", F.when(shown, F.col("likes")).alias("likes"),
        F.when(shown, F.col("messages")).alias("messages")))


def anonymous_user_statistics(spark: SparkSession, folder: str, k: int = SMALLEST_GROUP) -> DataFrame:
    """User numbers and activity by gender, age and region, for reports that must not let anyone be recognised."""
    m = Migration.from_folder(spark, folder).materialized()
    likes = m.likes.groupBy(F.col("liker_email").alias("email")).agg(F.count(F.lit(1)).alias("likes"))
    messages = m.messages.groupBy(F.col("sender_email").alias("email")).agg(F.count(F.lit(1)).alias("messages"))
    people = m.users.join(likes, "email", "left").join(messages, "email", "left").select(
        "gender", F.year("birthdate").alias("birth_year"), "postcode",
        F.coalesce("likes", F.lit(0)).alias("likes"), F.coalesce("messages", F.lit(0)).alias("messages"))
    return group_statistics(people, k)


def column_dependencies(rows: DataFrame, columns: tuple[str, ...] = PROFILE_COLUMNS) -> DataFrame:
    """For each ordered pair of columns, how nearly the first determines the second.

    ``error`` is the smallest share of rows that would have to go for every
    value of ``determinant`` to have one value of ``dependent``.  Rows where
    either is NULL don't count.  Pairs of values are counted before they
    are shuffled, and both directions of a pair of columns share these counts.
    """
    text = {c: F.col(c).cast("string") for c in columns}
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), text[a].alias("x"), text[b].alias("y"))
                                for a, b in combinations(columns, 2)])).alias("p")
    counted = (rows.select(pairs).select("p.*").where("x is not null and y is not null")
               .groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    both = F.explode(F.array(F.struct(F.col("a").alias("determinant"), F.col("b").alias("dependent"), F.col("x").alias("value")),
                             F.struct(F.col("b").alias("determinant"), F.col("a").alias("dependent"), F.col("y").alias("value")))).alias("d")
    values = (counted.select(both, "n").groupBy("d.determinant", "d.dependent", "d.value")
              .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.count(F.lit(1)).alias("variants")))
    found = values.groupBy("determinant", "dependent").agg(
        F.sum("n").alias("compared"), F.count(F.lit(1)).alias("determinant_values"),
        F.count_if(F.col("variants") > 1).alias("violations"), F.sum("most").alias("consistent"))
    # Pairs without any common row are reported too.
    every = rows.sparkSession.createDataFrame([(a, b) for a in columns for b in columns if a != b], "determinant string, dependent string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("compared", "determinant_values", "violations")]
    return every.join(found, ["determinant", "dependent"], "left").select(
        "determinant", "dependent", *counts, ((F.col("compared") - F.col("consistent")) / F.col("compared")).alias("error"))


def find_column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """How nearly each profile column determines each other one, to find what belongs into tables of its own."""
    return column_dependencies(Migration.from_folder(spark, folder).materialized().accepted_sheet)
