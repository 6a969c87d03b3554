"""Order-sensitive merges and the target tables on hand-built inputs."""


from umzug.operators.ids import assign_dense_ids
from umzug.operators.merge import first_row_per_key, merge_last_non_null


def test_last_non_null_per_column(spark):
    # One e-mail twice: (phone 1, city X), then (NULL, Y) gives (1, Y).
    df = spark.createDataFrame([("a", 1, "1", "X"), ("a", 2, None, "Y"), ("b", 1, None, None)],
                               "k string, o int, phone string, city string")
    got = {r["k"]: (r["phone"], r["city"]) for r in merge_last_non_null(df, ["k"], ["phone", "city"], "o").collect()}
    assert got == {"a": ("1", "Y"), "b": (None, None)}


def test_first_row_wins_whole(spark):
    # A NULL status in the first row still wins over a later 'pending'.
    df = spark.createDataFrame([("p", 2, "pending", 5), ("p", 1, None, 9), ("q", 3, "x", None)],
                               "k string, o int, status string, ts int")
    got = {r["k"]: (r["status"], r["ts"]) for r in first_row_per_key(df, ["k"], ["status", "ts"], "o").collect()}
    assert got == {"p": (None, 9), "q": ("x", None)}


def test_dense_ids_follow_order_across_partitions(spark):
    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 as k").repartition(13)
    got = assign_dense_ids(df, ["k"], start=10).orderBy("k").collect()
    assert [r["id"] for r in got] == list(range(10, 5010))
    assert [r["k"] for r in got] == sorted(r["k"] for r in got)


def test_dense_ids_keep_every_row_under_concurrent_jobs(spark):
    from concurrent.futures import ThreadPoolExecutor
    base = spark.range(0, 20000).selectExpr("cast(id * 7919 % 100003 as string) as k").repartition(7, "k")

    def run(_):
        return assign_dense_ids(base.groupBy("k").count(), ["k"]).select("id").distinct().count()
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert list(pool.map(run, range(4))) == [20000] * 4


def test_insert_if_absent_keeps_old_rows_and_appends_open_keys(spark):
    from umzug.operators.merge import insert_if_absent
    old = spark.createDataFrame([("a", 1, "old"), ("b", None, "open")], "k string, t int, v string")
    new = spark.createDataFrame([("a", 1, "new"), ("c", 2, "c"), ("b", None, "open")], "k string, t int, v string")
    got = sorted(map(tuple, insert_if_absent(old, new, ["k", "t"]).collect()), key=repr)
    assert got == sorted([("a", 1, "old"), ("b", None, "open"), ("c", 2, "c"), ("b", None, "open")], key=repr)


def test_resolved_edges_are_grouped_without_moving_them_again(spark):
    from umzug.plans.documents import resolve_endpoints
    edges = spark.createDataFrame([("a", "b"), ("a", "x"), ("x", "b"), ("b", "a")], "owner string, target string").hint("merge")
    users = spark.createDataFrame([("a",), ("b",)], "email string").hint("merge")

    def moves(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    resolved = resolve_endpoints(edges, users, "owner", "target")
    grouped = resolved.groupBy("owner", "target").count()
    assert {tuple(r) for r in grouped.collect()} == {("a", "b", 1), ("b", "a", 1)}
    assert moves(resolved) == moves(resolved.groupBy("owner").count()) > 0
