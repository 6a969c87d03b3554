"""What users do over time: bursts of contacts, chats after likes, and staying active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from umzug.functions.text import strip
from umzug.functions.times import utc_month_start
from umzug.plans.model import Migration

DAY = 86_400_000_000  # microseconds


def contact_peaks(messages: DataFrame, span: int = DAY) -> DataFrame:
    """Per sender the window of ``span`` microseconds with most different receivers.

    A message to a receiver counts in every window that begins within the
    ``span`` before it.  These stretches of beginnings are cut where an
    earlier message to the same receiver already counts, so each receiver
    counts once; sums over the ends of all stretches then give the counts for
    any beginning.  All sorting is done by sender and day, as one sender may
    have a large share of all messages; days are joined by their sums.
    """
    day = F.floor(F.col("at") / span)
    sent = (messages.where("ts is not null").select("sender_email", "receiver_email", F.unix_micros("ts").alias("at"))
            .groupBy("sender_email", "receiver_email", "at").agg(F.count(F.lit(1)).alias("n")))
    # An earlier message that matters lies on the same or the previous day, so each also stands on the next.
    placed = sent.withColumn("day", F.explode(F.array(day, day + 1)))
    by_receiver = Window.partitionBy("sender_email", "receiver_email", "day").orderBy("at")
    sent = placed.withColumn("before", F.lag("at").over(by_receiver)).where(F.col("day") == day)

    def event(at, receivers, messages, begins):
        return F.struct(at.alias("at"), receivers.alias("receivers"), messages.alias("messages"), F.lit(begins).alias("begins"))

    one, none = F.lit(1), F.lit(0).cast("long")
    begin = F.col("at") - span
    events = F.array(
        event(F.greatest(begin, F.coalesce("before", begin)), one.cast("long"), none, False), event(F.col("at"), -one.cast("long"), none, False),
        event(begin, none, F.col("n"), False), event(F.col("at"), none, -F.col("n"), False), event(F.col("at"), none, none, True))
    events = (sent.select("sender_email", F.explode(events).alias("e")).select("sender_email", "e.*")
              .groupBy("sender_email", "at", "begins").agg(F.sum("receivers").alias("receivers"), F.sum("messages").alias("messages"))
              .withColumn("day", day))
    days = events.groupBy("sender_email", "day").agg(F.sum("receivers").alias("r"), F.sum("messages").alias("m"))
    earlier = Window.partitionBy("sender_email").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("sender_email", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("r", "m")])
    # What changes at a moment holds after it: a window's own beginning comes first.
    in_day = (Window.partitionBy("sender_email", "day").orderBy("at", F.desc("begins"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (events.withColumn("receivers", F.sum("receivers").over(in_day)).withColumn("messages", F.sum("messages").over(in_day))
               .where("begins").join(days, ["sender_email", "day"])
               .select("sender_email", "at", (F.col("receivers") + F.col("r")).alias("receivers"), (F.col("messages") + F.col("m")).alias("messages")))
    best = F.max(F.struct("receivers", (-F.col("at")).alias("earliest"), "messages")).alias("best")
    return counted.groupBy("sender_email").agg(best).select(
        "sender_email", F.timestamp_micros(-F.col("best.earliest")).alias("peak_start"), "best.receivers", "best.messages")


def sender_contact_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 hours in which each sender wrote to most different people, a sign of abuse."""
    return contact_peaks(Migration.from_folder(spark, folder).materialized().messages)


def chat_funnel(likes: DataFrame, messages: DataFrame) -> DataFrame:
    """Per month of the like: likes, accepted ones, ones followed by a message, and by messages both ways.

    A later message exists exactly if the latest one is late enough, so one
    time per direction of a pair stands for all its messages.
    """
    latest = messages.where("ts is not null").groupBy("sender_email", "receiver_email").agg(F.max("ts").alias("latest"))
    there = latest.select(F.col("sender_email").alias("liker_email"), F.col("receiver_email").alias("liked_email"), F.col("latest").alias("to_liked"))
    back = latest.select(F.col("receiver_email").alias("liker_email"), F.col("sender_email").alias("liked_email"), F.col("latest").alias("to_liker"))
    pair = ["liker_email", "liked_email"]
    wrote, replied = (F.coalesce(F.col(c) >= F.col("ts"), F.lit(False)) for c in ("to_liked", "to_liker"))
    return (likes.where("ts is not null").join(there, pair, "left").join(back, pair, "left")
            .groupBy(utc_month_start("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("likes"), F.count_if(F.lower(strip("status")) == "accepted").alias("accepted"),
                 F.count_if(wrote | replied).alias("chats"), F.count_if(wrote & replied).alias("answered")))


def like_to_chat_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many likes of each month were accepted, led to a message and led to an exchange of messages."""
    m = Migration.from_folder(spark, folder).materialized()
    return chat_funnel(m.likes, m.messages)


def retention(likes: DataFrame, messages: DataFrame) -> DataFrame:
    """Per month of first activity, how many users are active so many months later.

    Only counts per pair of months are filled up with the months in which
    nobody of a cohort was active.
    """
    acts = likes.select(F.col("liker_email").alias("email"), "ts").union(messages.select("sender_email", "ts")).where("ts is not null")
    months = acts.select("email", utc_month_start("ts").alias("month")).distinct()
    first = months.groupBy("email").agg(F.min("month").alias("cohort"))
    since = F.round(F.months_between("month", "cohort")).cast("int")
    counts = months.join(first, "email").groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    last = F.max(F.expr("add_months(cohort, months_since)")).over(Window.partitionBy())
    grid = (counts.withColumn("last", last).where("months_since = 0")
            .select("cohort", F.col("active").alias("cohort_size"),
                    F.explode(F.sequence(F.lit(0), F.round(F.months_between("last", "cohort")).cast("int"))).alias("months_since")))
    return (grid.join(counts, ["cohort", "months_since"], "left")
            .select("cohort", "months_since", "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active")))


def activity_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's newly active users are still active in the months after."""
    m = Migration.from_folder(spark, folder).materialized()
    return retention(m.likes, m.messages)
