"""Taste clusters over ratings made up for the test."""

from umzug.plans.learning import taste_clusters


def test_groups_that_rate_only_rare_hobbies_are_told_apart(spark):
    ratings = [(f"{side}{n}", f"{side} hobby {h}", 90 - 10 * (n % 3)) for side in ("north", "south")
               for n in range(20) for h in range(6)]
    found = taste_clusters(spark.createDataFrame(ratings, "email string, hobby string, score int"), k=2).collect()
    assert len(found) == 40
    clusters = {side: {r["cluster"] for r in found if r["email"].startswith(side)} for side in ("north", "south")}
    assert len(clusters["north"]) == len(clusters["south"]) == 1 and clusters["north"] != clusters["south"]
