"""Every job runs over the odd delivery (nulls, repeated rows and keys) and keeps its promises."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from umzug.functions.times import is_bad_time_text, parse_utc_timestamp
from umzug.plans import analytics, audits, learning, loads, privacy, reports
from umzug.plans.model import Migration
from umzug.streaming import edges as streams

JOBS = [getattr(mod, name) for mod, names in [
    (loads, ["scan_profile_sheets", "scan_xml_users", "scan_user_documents", "cleanse_profile_rows",
             "quarantine_sheet_rows", "sheet_hobby_scores", "sheet_interest_pairs", "xml_hobby_slots",
             "document_likes", "document_messages", "document_friend_lists", "quarantine_document_edges",
             "build_genders", "build_hobbies", "build_users", "build_user_interests", "build_hobby_preferences",
             "build_user_hobbies", "build_likes", "build_messages", "skipped_edges_log", "build_friendships",
             "build_pictures", "import_profile_sheets", "import_hobby_xml", "import_user_documents"]),
    (reports, ["count_overview", "find_users_by_email", "users_per_gender", "users_per_city", "age_by_gender",
               "hobbies_per_user", "user_hobby_scores", "hobby_popularity", "hobby_name_variants",
               "list_interests", "multi_interest_users", "interest_health", "likes_by_user", "messages_by_sender",
               "like_status_by_month", "daily_message_volume", "conversation_summary", "mutual_likes",
               "top_liked_users", "inactive_users", "like_hobby_compatibility", "shared_phone_numbers",
               "probable_duplicate_people", "source_coverage", "name_conflicts_across_sources",
               "email_quality_report"]),
    (audits, ["audit_duplicate_emails", "audit_conflicting_attributes", "audit_postcode_city",
              "audit_score_range", "audit_self_likes", "audit_self_friendships", "audit_message_key_duplicates",
              "audit_profile_pictures", "audit_picture_content", "audit_orphan_references"]),
    (privacy, ["erase_accounts", "anonymized_messages", "purge_anonymized_messages", "rectify_users",
               "delete_gender_label", "encrypt_pictures", "export_subject_data"]),
    (analytics, ["friend_components", "friend_distance", "identity_clusters", "approx_daily_active_senders",
                 "approx_message_length_quantiles", "near_duplicate_messages"]),
] for name in names]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_odd_rows(spark, odd_dir, job):
    df = job(spark, odd_dir)
    df.collect()


def test_key_columns_are_unique(spark, odd_dir):
    for job, key in [(loads.build_users, ["email"]), (loads.build_likes, ["liker_email", "liked_email"]),
                     (loads.build_messages, ["doc_id", "pos"]), (loads.build_hobby_preferences, ["email", "hobby"]),
                     (loads.build_genders, ["label"]), (loads.build_hobbies, ["name"])]:
        df = job(spark, odd_dir)
        assert df.count() == df.select(*key).distinct().count(), job.__name__


def test_no_self_likes_and_scores_in_range(spark, odd_dir):
    assert loads.build_likes(spark, odd_dir).where(F.col("liker_email") == F.col("liked_email")).count() == 0
    assert loads.build_hobby_preferences(spark, odd_dir).where(~F.col("score").between(0, 100)).count() == 0


def test_erasure_leaves_no_erased_user_behind(spark, odd_dir):
    m = privacy._m(spark, odd_dir)
    erased = {r["email"] for r in privacy.erased_users(m).collect()}
    tables = privacy.erase(m)
    for name, cols in [("users", ["email"]), ("likes", ["liker_email", "liked_email"]),
                       ("friendships", ["email_1", "email_2"]), ("pictures", ["owner_email"]),
                       ("messages", ["sender_email", "receiver_email"])]:
        for c in cols:
            assert not ({r[0] for r in tables[name].select(c).collect()} & erased), (name, c)


def test_encrypted_pictures_decrypt_only_with_the_key(spark, odd_dir):
    key = b"0123456789abcdef0123456789abcdef"
    enc = privacy.encrypt_pictures(spark, odd_dir, key).where(F.col("content").isNotNull()).limit(5)
    plain = loads.build_pictures(spark, odd_dir)
    back = enc.select("upload_id", privacy.decrypt_column("content", key).alias("bytes"))
    original = privacy._m(spark, odd_dir).pictures.select("upload_id", F.col("content").alias("bytes"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.join(back.select("upload_id"),
                                                                                  "upload_id").collect()))
    assert plain.count() == privacy._m(spark, odd_dir).pictures.count()
    with pytest.raises(Exception):
        enc.select(privacy.decrypt_column("content", key[::-1])).collect()


def test_streams_equal_batch_results(spark, odd_dir):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)
    assert rows(streams.stream_document_edges(spark, odd_dir)) == rows(loads.build_likes(spark, odd_dir))
    assert rows(streams.stream_document_edges(spark, odd_dir, return_table="messages")) == rows(
        loads.build_messages(spark, odd_dir))
    assert rows(streams.stream_sheet_upserts(spark, odd_dir)) == rows(loads.import_profile_sheets(spark, odd_dir))
    hourly = {r["window_start"]: (r["messages"], r["senders"]) for r in
              streams.stream_hourly_messages(spark, odd_dir).collect()}
    assert sum(v[0] for v in hourly.values()) == loads.document_messages(spark, odd_dir).where("ts is not null").count()


def test_models_score_every_pending_like(spark, odd_dir):
    scored = learning.like_acceptance_model(spark, odd_dir)
    assert scored.where(~F.col("p_accept").between(0, 1)).count() == 0


def test_written_tables_equal_their_plans(spark, medium_dir):
    planned = Migration.from_folder(spark, medium_dir)
    written = Migration.from_folder(spark, medium_dir).materialized()
    assert written.users.count() == planned.merged_people.count()
    for name in ("genders", "hobbies", "likes", "messages", "hobby_preferences", "user_hobbies"):
        assert getattr(written, name).count() == getattr(planned, name).count(), name
    assert written.users_with_ids.select("id").distinct().count() == written.users.count()


def test_deleting_dictionary_entries_removes_their_bridges(spark, odd_dir):
    m = privacy._m(spark, odd_dir)
    name = m.user_hobbies.first()["hobby"]
    after = privacy.without_hobby(m, name)
    assert all(t.where(F.col(c) == name).count() == 0 for t, c in
               ((after["hobbies"], "name"), (after["user_hobbies"], "hobby"), (after["hobby_preferences"], "hobby")))
    label = m.genders.first()["label"]
    gone = privacy.without_gender_label(m, label)
    assert gone["users"].where(F.col("gender") == label).count() == 0
    assert gone["users"].count() == m.users.count()


def test_concurrent_requests_share_one_build(spark, small_dir):
    from concurrent.futures import ThreadPoolExecutor

    def users(_):
        return Migration.from_folder(spark, small_dir).materialized().users.count()
    with ThreadPoolExecutor(max_workers=3) as pool:
        counts = list(pool.map(users, range(3)))
    assert len(set(counts)) == 1
    assert counts[0] == Migration.from_folder(spark, small_dir).merged_people.count()


def test_references_hold_after_erasure(spark, odd_dir):
    privacy.erase_accounts(spark, odd_dir)
    versions = privacy.versions_of(privacy._m(spark, odd_dir), "erasure")
    t = {name: versions.read(name) for name in versions.paths()}
    users = t["users"].select("email")
    for name, cols in [("user_interests", ["email"]), ("hobby_preferences", ["email"]), ("user_hobbies", ["email"]),
                       ("likes", ["liker_email", "liked_email"]), ("friendships", ["email_1", "email_2"]),
                       ("pictures", ["owner_email"]), ("messages", ["sender_email", "receiver_email"])]:
        for c in cols:
            dangling = t[name].where(F.col(c).isNotNull()).join(users.withColumnRenamed("email", c), c, "left_anti")
            assert dangling.count() == 0, (name, c)
    erased = t["messages"].where(F.col("anonymized_at").isNotNull())
    assert erased.where(F.col("sender_email").isNotNull() & F.col("receiver_email").isNotNull()).count() == 0


def test_rectification_log_and_stamp(spark, odd_dir):
    m = privacy._m(spark, odd_dir)
    log = privacy.rectification_log(m)
    applied = log.where("outcome = 'applied'").count()
    assert applied == privacy.rectification_requests(m).groupBy("email_key", "field_name").count().count()
    assert log.where("outcome = 'dropped' AND reason IS NULL").count() == 0
    stamped = privacy.rectify_with_stamp(m, "2025-07-01 00:00:00")
    assert stamped.count() == m.users.count()
    touched = stamped.where("updated_at = timestamp'2025-07-01 00:00:00'").count()
    assert touched <= applied


def test_edges_need_no_merged_people(spark, odd_dir, tmp_path):
    m = Migration.from_folder(spark, odd_dir).materialized(str(tmp_path))
    likes = {tuple(r) for r in m.likes.collect()}
    assert not list(tmp_path.glob("*/users_with_ids"))
    keys = [r["email"] for r in m.user_keys.collect()]
    assert sorted(keys) == sorted(r["email"] for r in m.users.collect())
    assert likes == {tuple(r) for r in Migration.from_folder(spark, odd_dir).likes.collect()}


def test_bad_times_are_known_by_their_parsed_value(spark):
    texts = spark.createDataFrame([("2024-02-30 10:00:00",), (" 2024-02-29T10:00:00 ",), (" ",), (None,), ("soon",)], "t string")
    bad = texts.select(is_bad_time_text("t", parse_utc_timestamp("t")).alias("bad"))
    assert [r["bad"] for r in bad.collect()] == [True, False, False, False, True]


def test_streamed_edges_need_no_merged_people(spark, small_dir, tmp_path):
    folder = str(tmp_path / "delivery")
    shutil.copytree(small_dir, folder)
    assert streams.stream_document_edges(spark, folder).count() > 0
    store = Migration.from_folder(spark, folder).materialized().store.removeprefix("file:")
    assert os.path.isdir(f"{store}/known_emails") and not os.path.exists(f"{store}/users_with_ids")
