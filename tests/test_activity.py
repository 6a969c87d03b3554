"""Contacts, chats, retention, change log, load counts and merged accounts against plain loops."""

import datetime as dt
from collections import defaultdict

import pytest

from umzug.plans import activity, audits, duplicates, history, loads, reports
from umzug.plans.model import Migration
from umzug.plans.sheet import USER_ATTRIBUTES


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def m(spark, request, odd_dir):
    return Migration.from_folder(spark, odd_dir.removesuffix("odd") + request.param).materialized()


def made_up_messages(spark):
    """Bursts with ties, gaps of exactly a day and several messages to one person."""
    start, rows = dt.datetime(2024, 3, 1, 20), []
    for sender in range(4):
        for i in range(120):
            hours = (i * 7 * (sender + 1)) % 96 if sender else 24 * (i % 5)
            rows.append((f"s{sender}", f"r{i * i % (5 + 9 * sender)}", start + dt.timedelta(hours=hours, microseconds=i % 2)))
    return spark.createDataFrame([*rows, ("s9", "r", None)], "sender_email string, receiver_email string, ts timestamp")


def plain_peaks(rows) -> dict:
    sent, day = defaultdict(list), dt.timedelta(days=1)
    for r in rows:
        if r["ts"]:
            sent[r["sender_email"]].append((r["ts"], r["receiver_email"]))
    out = {}
    for sender, mine in sent.items():
        windows = [(t, [x for u, x in mine if t <= u < t + day]) for t in {t for t, _ in mine}]
        t, inside = min(windows, key=lambda w: (-len(set(w[1])), w[0]))
        out[sender] = (t, len(set(inside)), len(inside))
    return out


def test_contact_peaks(spark, m):
    for messages in (made_up_messages(spark), m.messages):
        found = {r["sender_email"]: tuple(r)[1:] for r in activity.contact_peaks(messages).collect()}
        assert found == plain_peaks(messages.collect())


def test_chat_funnel(spark, m):
    times = defaultdict(list)
    for r in m.messages.where("ts is not null").collect():
        times[r["sender_email"], r["receiver_email"]].append(r["ts"])
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in m.likes.where("ts is not null").collect():
        a, b = r["liker_email"], r["liked_email"]
        ways = [any(t >= r["ts"] for t in times[pair]) for pair in ((a, b), (b, a))]
        for i, yes in enumerate((True, (r["status"] or "").strip().lower() == "accepted", any(ways), all(ways))):
            expected[r["ts"].date().replace(day=1)][i] += yes
    assert {r["month"]: list(r)[1:] for r in activity.chat_funnel(m.likes, m.messages).collect()} == expected


def test_retention(m):
    months = defaultdict(set)
    for r in m.likes.select("liker_email", "ts").union(m.messages.select("sender_email", "ts")).where("ts is not null").collect():
        months[r[0]].add(r["ts"].year * 12 + r["ts"].month - 1)
    last = max(max(v) for v in months.values())
    expected = {}
    for cohort in {min(v) for v in months.values()}:
        mine = [v for v in months.values() if min(v) == cohort]
        for k in range(last - cohort + 1):
            expected[dt.date(cohort // 12, cohort % 12 + 1, 1), k] = (len(mine), sum(cohort + k in v for v in mine))
    assert {(r[0], r[1]): (r[2], r[3]) for r in activity.retention(m.likes, m.messages).collect()} == expected


@pytest.mark.parametrize("chunk_rows", [history.CHUNK_ROWS, 3])
def test_change_log_equals_a_replay_and_gives_the_users(m, chunk_rows):
    held, expected = defaultdict(dict), set()
    sheet = m.accepted_sheet.orderBy("src_file", "row_num").collect()
    xml = m.xml_people.distinct().orderBy("src_file", "elem_pos").collect()
    for source, pos, columns, rows in (("sheet", "row_num", USER_ATTRIBUTES, sheet), ("xml", "elem_pos", ("last_name", "first_name"), xml)):
        for r in rows:
            for c in columns:
                value, old = r[c] if c != "birthdate" or r[c] is None else str(r[c]), held[r["email"]].get(c)
                if value is not None and value != old:
                    expected.add((r["email"], c, source, r["src_file"], r[pos], old, value))
                    held[r["email"]][c] = value
    found = [tuple(r) for r in history.changes(m.accepted_sheet, m.xml_people, chunk_rows).collect()]
    assert set(found) == expected and len(found) == len(expected)
    for user in m.users.collect():
        assert {c: str(user[c]) for c in USER_ATTRIBUTES if user[c] is not None} == held[user["email"]]


def test_load_counts_match_the_other_jobs_and_are_kept(spark, m, tmp_path):
    folder, log = m.sources.folder, str(tmp_path / "log")
    found = {(r["source"], r["delivery"]): r for r in history.migration_load_counts(spark, folder, log).collect()}
    bad = loads.quarantine_sheet_rows(spark, folder).count()
    assert sum(r["quarantined"] for k, r in found.items() if k[0] == "sheets") == bad
    assert sum(r["rows_read"] for k, r in found.items() if k[0] == "xml") == loads.scan_xml_users(spark, folder).count()
    assert found["friends", "all"]["quarantined"] == audits.audit_self_friendships(spark, folder).count()
    assert found["pictures", "all"]["quarantined"] == audits.audit_picture_content(spark, folder).count()
    assert found["likes", "all"]["loaded"] == m.likes.count() and found["messages", "all"]["loaded"] == m.messages.count()
    assert all(r["accepted"] == r["rows_read"] - r["quarantined"] >= r["loaded"] for r in found.values())
    history.migration_load_counts(spark, folder, log)
    runs = spark.read.parquet(log).groupBy("run_id").count().collect()
    assert [r["count"] for r in runs] == [len(found)] * 2


def test_merged_accounts_keep_every_rule(spark, m):
    out = {r["table_name"]: r for r in duplicates.merge_duplicate_accounts(spark, m.sources.folder).collect()}
    versions = duplicates.versions_of(m, "merged")
    t = {name: versions.read(name) for name in versions.paths()}
    moved = {r["dropped"]: r["kept"] for r in t["merged_accounts"].collect()}
    people = reports.probable_duplicate_people(spark, m.sources.folder).collect()
    assert moved == {e: r["emails"][0] for r in people for e in r["emails"][1:]}
    now = lambda e: moved.get(e, e)
    for name, key in (("users", ["email"]), ("user_interests", ["email", "gender"]), ("user_hobbies", ["email", "hobby"]),
                      ("hobby_preferences", ["email", "hobby"]), ("likes", ["liker_email", "liked_email"]), ("friendships", ["email_1", "email_2"])):
        before = {tuple(now(v) for v in r) for r in getattr(m, name).select(*key).collect()}
        if name == "friendships":
            before = {tuple(sorted(p)) for p in before}
        if name in ("likes", "friendships"):
            before = {p for p in before if p[0] != p[1]}
        rows = [tuple(r) for r in t[name].select(*key).collect()]
        assert set(rows) == before and len(rows) == len(before) == out[name]["rows_after"], name
    key = ["sender_email", "receiver_email", "conversation_id", "ts"]
    before = [tuple(now(v) for v in r) for r in m.messages.select(*key).collect()]
    whole = {k for k in before if k[2] is not None and k[3] is not None}
    assert out["messages"]["rows_after"] == len(whole) + sum(k[2] is None or k[3] is None for k in before)
    assert out["pictures"]["rows_after"] == out["pictures"]["rows_before"]
    assert t["pictures"].where("is_profile").groupBy("owner_email").count().where("count > 1").count() == 0
    again = duplicates.merged_tables({name: t[name] for name in out}, duplicates.kept_accounts(t["users"]))
    assert duplicates.kept_accounts(t["users"]).count() == 0 and again["users"].exceptAll(t["users"]).count() == 0
