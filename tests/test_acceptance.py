"""Features and scores of likes that wait for an answer."""

from umzug.plans import learning
from umzug.plans.model import Migration


def test_unknown_ages_are_told_apart_from_equal_ones(spark, small_dir):
    m = Migration.from_folder(spark, small_dir).materialized()
    born = {u["email"]: u["birthdate"] for u in m.users.collect()}
    likes = learning.like_features(m).collect()
    assert len(likes) == m.likes.count() and {r["age_known"] for r in likes} == {0.0, 1.0}
    for r in likes:
        one, other = born[r["liker_email"]], born[r["liked_email"]]
        known = one is not None and other is not None
        assert r["age_known"] == known and r["age_gap"] == (abs((one - other).days) / 365.25 if known else 0)


def test_every_pending_like_gets_a_chance(spark, small_dir):
    pending = {(r["liker_email"], r["liked_email"]) for r in Migration.from_folder(spark, small_dir).materialized().likes.collect()
               if (r["status"] or "").strip().lower() == "pending"}
    scored = learning.like_acceptance_model(spark, small_dir).collect()
    assert pending and len(scored) == len(pending) and {(r["liker_email"], r["liked_email"]) for r in scored} == pending
    assert all(0 < r["p_accept"] < 1 for r in scored)


def test_features_equal_a_loop_over_likes_and_likes_are_not_multiplied(spark, small_dir):
    m = Migration.from_folder(spark, small_dir).materialized()
    likes = {(r["liker_email"], r["liked_email"]) for r in m.likes.collect()}
    owned, rated = {tuple(r) for r in m.user_hobbies.select("email", "hobby").collect()}, m.hobby_preferences.collect()
    gender = {r["email"]: r["gender"] for r in m.users.collect()}
    wanted = {(r["email"], r["gender"]) for r in m.user_interests.collect()}
    for r in learning.like_features(m).collect():
        one, other = r["liker_email"], r["liked_email"]
        common = [p["score"] or 0 for p in rated if p["email"] == one and (other, p["hobby"]) in owned]
        assert (r["shared"], r["compatibility"]) == (len(common), sum(common))
        assert r["reverse_like"] == ((other, one) in likes) and r["gender_wanted"] == ((one, gender[other]) in wanted)
        assert r["liked_in_degree"] == sum(b == other for _, b in likes) and r["liker_out_degree"] == sum(a == one for a, _ in likes)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = learning.like_features(m)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin") <= 8
