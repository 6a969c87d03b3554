"""Anonymous statistics and column dependencies against plain loops."""

import random
from collections import Counter, defaultdict

import pytest

from umzug.plans import statistics
from umzug.plans.model import Migration


def plain_groups(people, k):
    """Level by level, grouping only people not placed yet."""
    cut = lambda text, n: None if text is None else text[:n]
    keys = [lambda p: (p[0], p[1], p[2]), lambda p: (p[0], p[1], cut(p[2], 2)),
            lambda p: (p[0], None if p[1] is None else p[1] // 10 * 10, cut(p[2], 1)), lambda p: (p[0], None, None)]
    out, left = set(), list(people)
    for level, key in enumerate(keys, start=1):
        groups, later = defaultdict(list), []
        for p in left:
            groups[key(p)].append(p)
        for name, members in groups.items():
            if len(members) >= k:
                out.add((level, *name, len(members), sum(p[3] for p in members), sum(p[4] for p in members)))
            else:
                later += members
        left = later
    if left:
        shown = len(left) >= k
        out.add((5, None, None, None, len(left), sum(p[3] for p in left) if shown else None, sum(p[4] for p in left) if shown else None))
    return out


@pytest.mark.parametrize("k", [1, 4, 10, 500])
def test_small_groups_are_put_together(spark, k):
    rng = random.Random(k)
    # People made up for the test, some without gender, birth year or postcode.
    people = [(rng.choice(["w", "m", "m", None, f"rare{i % 9}"]), rng.choice([1980, 1987, 1990, None]),
               rng.choice(["10115", "10117", "12043", "80331", "", "9", None]), rng.randrange(5), rng.randrange(3)) for i in range(400)]
    df = spark.createDataFrame(people, "gender string, birth_year int, postcode string, likes long, messages long")
    found = [tuple(r) for r in statistics.group_statistics(df, k).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_groups(people, k)
    assert statistics.group_statistics(df.limit(0), k).isEmpty()


def test_statistics_place_every_user(spark, odd_dir):
    m = Migration.from_folder(spark, odd_dir).materialized()
    likes, messages = Counter(r[0] for r in m.likes.collect()), Counter(r["sender_email"] for r in m.messages.collect())
    people = [(u["gender"], u["birthdate"] and u["birthdate"].year, u["postcode"], likes[u["email"]], messages[u["email"]])
              for u in m.users.collect()]
    assert {tuple(r) for r in statistics.anonymous_user_statistics(spark, odd_dir, 3).collect()} == plain_groups(people, 3)


def test_dependencies_equal_plain_counts(spark, odd_dir):
    rows = Migration.from_folder(spark, odd_dir).materialized().accepted_sheet.select(*statistics.PROFILE_COLUMNS).collect()
    found = {(r["determinant"], r["dependent"]): tuple(r)[2:] for r in statistics.find_column_dependencies(spark, odd_dir).collect()}
    assert len(found) == 90
    for (a, b), numbers in found.items():
        values = defaultdict(Counter)
        for r in rows:
            if r[a] is not None and r[b] is not None:
                values[r[a]][r[b]] += 1
        compared = sum(sum(v.values()) for v in values.values())
        kept = sum(max(v.values()) for v in values.values())
        assert numbers[:3] == (compared, len(values), sum(len(v) > 1 for v in values.values()))
        assert numbers[3] == (pytest.approx((compared - kept) / compared) if compared else None)


def test_dependencies_of_columns_without_common_rows(spark):
    rows = spark.createDataFrame([("x", None), (None, "y")], "a string, b string")
    assert {tuple(r) for r in statistics.column_dependencies(rows, ("a", "b")).collect()} == {("a", "b", 0, 0, 0, None), ("b", "a", 0, 0, 0, None)}
