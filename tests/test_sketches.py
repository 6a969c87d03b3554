"""Sketch-based queries stay within their stated error bounds against exact counts."""

from pyspark.sql import functions as F

from umzug.functions.times import utc_day
from umzug.plans import analytics, loads


def test_daily_senders_within_bounds(spark, medium_dir):
    msgs = loads.build_messages(spark, medium_dir).where(F.col("ts").isNotNull() & F.col("sender_email").isNotNull())
    exact = {r["day"]: r["n"] for r in msgs.groupBy(utc_day("ts").alias("day"))
             .agg(F.countDistinct("sender_email").alias("n")).collect()}
    approx = {r["day"]: r["senders"] for r in analytics.approx_daily_active_senders(spark, medium_dir).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_length_quantiles_within_rank_error(spark, medium_dir):
    lengths = sorted(r[0] for r in loads.build_messages(spark, medium_dir).where(F.col("content").isNotNull())
                     .select(F.length("content")).collect())
    n = len(lengths)
    got = {r["q"]: r["length"] for r in analytics.approx_message_length_quantiles(spark, medium_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        below = sum(1 for x in lengths if x < v)
        at_or_below = sum(1 for x in lengths if x <= v)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n
