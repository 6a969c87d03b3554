"""Exact set-similarity self-join by prefix filtering.

Two sets with Jaccard index at least t must share a token among their
first ``|x| - ceil(t |x|) + 1`` tokens when every set lists its tokens in
one global order (Chaudhuri et al., 2006; Vernica et al., 2010).  Ordering
tokens from rarest to most frequent keeps the candidate groups small: a
frequent word rarely sits in a prefix.  Candidates also pass a length
and a position filter, then every pair is verified with its exact similarity, so the
result has no false positives and misses no qualifying pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umzug.operators.ids import assign_dense_ids
from umzug.session import checkpoint_dir

# Parts in which the sets of one token are compared with all others of it.
SHARES = 8


def candidate_pairs(ranked: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs (set_1 < set_2) of ``ranked`` (set, ranks: its tokens' sorted numbers) that pass all filters."""
    size = F.size("ranks")
    # ceil(num/den * L) in integer arithmetic.
    needed = F.floor((F.lit(num) * size + F.lit(den - 1)) / F.lit(den))
    keys = ranked.select("set", size.alias("n"), F.posexplode(F.slice("ranks", 1, (size - needed + 1).cast("int"))).alias("pos", "rank"))
    # Few bytes make many pairs here, so the sets of a token are dealt out by number, not by size.
    share = F.pmod(F.xxhash64("set"), F.lit(SHARES)).cast("int")
    tasks = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a = keys.select(F.col("set").alias("set_1"), F.col("n").alias("n_1"), F.col("pos").alias("pos_1"), "rank", share.alias("share"))
    b = keys.select(F.col("set").alias("set_2"), F.col("n").alias("n_2"), F.col("pos").alias("pos_2"), "rank",
                    F.explode(F.array(*[F.lit(i) for i in range(SHARES)])).alias("share"))
    small, large = F.least("n_1", "n_2"), F.greatest("n_1", "n_2")
    # At the first token that two sets share, what follows in the shorter rest bounds all that they share.
    most = F.least(F.col("n_1") - F.col("pos_1"), F.col("n_2") - F.col("pos_2"))
    return (a.repartition(tasks, "rank", "share").join(b.repartition(tasks, "rank", "share"), ["rank", "share"])
            .where((F.col("set_1") < F.col("set_2")) & (small * den >= large * num)
                   & (most * (num + den) >= (F.col("n_1") + F.col("n_2")) * num))
            .select("set_1", "set_2").distinct())


def jaccard_self_join(sets: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs (id_1 < id_2) whose token sets have Jaccard index >= num/den.

    ``sets`` has a unique ``id`` and ``tokens`` (array of distinct strings,
    non-empty).  Returns (id_1, id_2, similarity).
    """
    checkpoint_dir(sets.sparkSession)
    # Sets are compared under short numbers; written once, as the numbers depend on the partitions.
    sets = sets.withColumn("set", F.monotonically_increasing_id()).checkpoint()
    exploded = sets.select("set", F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    order = assign_dense_ids(freq, ["freq", "token"], id_col="rank").select("token", "rank")
    ranked = (exploded.join(order, "token").groupBy("set")
              .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))).checkpoint()
    candidates = candidate_pairs(ranked, num, den)
    left = ranked.select(F.col("set").alias("set_1"), F.col("ranks").alias("r1"))
    right = ranked.select(F.col("set").alias("set_2"), F.col("ranks").alias("r2"))
    shared = F.size(F.array_intersect("r1", "r2"))
    scored = (candidates.join(left, "set_1").join(right, "set_2")
              .select("set_1", "set_2", shared.alias("inter"), (F.size("r1") + F.size("r2") - shared).alias("union"))
              .where(F.col("inter") * den >= F.col("union") * num))
    one, other = (sets.select(F.col("set").alias(f"set_{i}"), F.col("id").alias(f"_{i}")) for i in (1, 2))
    return scored.join(one, "set_1").join(other, "set_2").select(
        F.least("_1", "_2").alias("id_1"), F.greatest("_1", "_2").alias("id_2"), (F.col("inter") / F.col("union")).alias("similarity"))
