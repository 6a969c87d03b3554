"""Account requests against a replay, one request after the other; versions of tables."""

import json

import pytest
from pyspark.sql import functions as F

from umzug.plans import privacy
from umzug.plans.accounts import process_account_requests
from umzug.plans.model import Migration
from umzug.sources.versions import TableVersions


def plain_replay(m: Migration) -> tuple[dict, dict, dict]:
    """Outcomes by request, the users left, and each export's profile."""
    cleansed = m.sources.account_requests.select(
        "*", F.lower(privacy.strip("kind")).alias("k"), privacy.email_key("email").alias("e"), F.lower(privacy.strip("field")).alias("f"))
    cleansed = cleansed.withColumn("v", privacy.cleansed_request_value(F.col("f"), F.col("new_value")))
    users = {r["email"]: {c: r[c] if c != "birthdate" else r[c] and str(r[c]) for c in m.users.columns} for r in m.users.collect()}
    outcomes, exports = {}, {}
    for r in sorted(cleansed.collect(), key=lambda r: (r["requested_at"], r["request_id"])):
        if r["k"] not in ("export", "rectify", "erase"):
            outcome = "unknown kind"
        elif r["e"] not in users:
            outcome = "unknown user"
        elif r["k"] == "rectify" and (r["f"] not in privacy.RECTIFIABLE or r["v"] is None):
            outcome = "invalid"
        else:
            outcome = "done"
            if r["k"] == "export":
                exports[r["request_id"]] = dict(users[r["e"]])
            elif r["k"] == "rectify":
                users[r["e"]][r["f"]] = r["v"]
            else:
                del users[r["e"]]
        outcomes[r["request_id"]] = (r["k"], outcome)
    return outcomes, users, exports


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_requests_equal_a_replay(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    m = privacy._m(spark, folder)
    outcomes, users, exports = plain_replay(m)
    log = process_account_requests(spark, folder, str(tmp_path)).collect()
    assert {r["request_id"]: (r["kind"], r["outcome"]) for r in log} == outcomes and len(log) == len(outcomes)

    versions = TableVersions(spark, str(tmp_path))
    left = {r["email"]: r for r in versions.read("users").collect()}
    assert left.keys() == users.keys()
    for email, user in users.items():
        assert {c: left[email][c] if c != "birthdate" else left[email][c] and str(left[email][c]) for c in user} == user

    erased = {r["email"] for r in m.users.select("email").collect()} - users.keys()
    assert erased
    for name, path in versions.paths().items():  # no table names an erased person in any column that holds addresses
        table = spark.read.parquet(path)
        for c in (c for c in table.columns if "email" in c):
            assert not {r[0] for r in table.select(c).collect()} & erased, (name, c)
    kept = {p.name for p in (tmp_path / "tables").iterdir()}
    assert kept == {p.rsplit("/", 1)[-1] for p in versions.paths().values()}

    items = spark.read.json(str(next(tmp_path.glob("exports-*")))).collect()
    profiles = {r["request_id"]: json.loads(r["item"]) for r in items if r["section"] == "profile"}
    assert profiles == {k: {c: v for c, v in p.items() if v is not None} for k, p in exports.items()}


def test_a_stopped_run_changes_nothing_for_readers(spark, tmp_path):
    versions = TableVersions(spark, str(tmp_path))
    versions.publish({"a": spark.range(3), "b": spark.range(5)})
    broken = spark.range(4).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception):
        versions.publish({"a": spark.range(1), "b": broken})
    assert versions.version() == 1 and versions.read("a").count() == 3
    versions.publish({"a": versions.read("a").where("id > 0")})
    assert versions.version() == 2 and versions.read("a").count() == 2 and versions.read("b").count() == 5
    later = TableVersions(spark, str(tmp_path))
    later.publish({"b": spark.range(1)})
    assert len(later.remove_old()) == 2  # what another run wrote stays and is named
    assert versions.read("a").count() == 2


def test_erased_rows_are_counted_without_joining_tables_again(spark, small_dir):
    result = privacy.erase_accounts(spark, small_dir)
    assert "SortMergeJoin" not in (plan := result._jdf.queryExecution().sparkPlan().toString()) and "HashJoin" not in plan
    m = Migration.from_folder(spark, small_dir).materialized()
    gone = {r["email"] for r in privacy.erased_users(m).collect()}
    found = {r["table_name"]: (r["removed"], r["anonymized"]) for r in result.collect()}
    assert gone and found["users"] == (len(gone), 0)
    assert found["likes"] == (sum(bool(gone & {r[0], r[1]}) for r in m.likes.select("liker_email", "liked_email").collect()), 0)
    assert found["messages"] == (0, sum(bool(gone & {r[0], r[1]}) for r in m.messages.select("sender_email", "receiver_email").collect()))
