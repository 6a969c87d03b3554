"""Sheet, XML and merge jobs agree with independent SQL over the raw tables."""

import pytest

from umzug.plans import audits, loads, loads_sql, privacy, reports
from tests.oracle import assert_matches_sql

CASES = [
    (loads.cleanse_profile_rows, loads_sql.CLEANSED_PROFILE_ROWS_SQL),
    (loads.quarantine_sheet_rows, loads_sql.QUARANTINED_SHEET_ROWS_SQL),
    (loads.import_profile_sheets, loads_sql.SHEET_USERS_SQL),
    (loads.sheet_interest_pairs, loads_sql.SHEET_INTEREST_PAIRS_SQL),
    (loads.build_hobby_preferences, loads_sql.HOBBY_PREFERENCES_SQL),
    (loads.xml_hobby_slots, loads_sql.XML_HOBBY_SLOTS_SQL),
    (loads.build_users, loads_sql.USERS_SQL),
    (loads.build_user_hobbies, loads_sql.USER_HOBBIES_SQL),
    (reports.users_per_gender, loads_sql.USERS_PER_GENDER_SQL),
    (reports.users_per_city, loads_sql.USERS_PER_CITY_SQL),
    (reports.hobbies_per_user, loads_sql.HOBBIES_PER_USER_SQL),
    (reports.shared_phone_numbers, loads_sql.SHARED_PHONE_NUMBERS_SQL),
    (reports.multi_interest_users, loads_sql.MULTI_INTEREST_USERS_SQL),
    (audits.audit_duplicate_emails, loads_sql.DUPLICATE_EMAILS_SQL),
    (loads.document_likes, loads_sql.DOCUMENT_LIKES_SQL),
    (loads.build_likes, loads_sql.LIKES_SQL),
    (loads.build_messages, loads_sql.MESSAGES_SQL),
    (reports.like_status_by_month, loads_sql.LIKE_STATUS_BY_MONTH_SQL),
    (reports.daily_message_volume, loads_sql.DAILY_MESSAGE_VOLUME_SQL),
    (reports.conversation_summary, loads_sql.CONVERSATION_SUMMARY_SQL),
    (reports.top_liked_users, loads_sql.TOP_LIKED_USERS_SQL),
    (reports.inactive_users, loads_sql.INACTIVE_USERS_SQL),
    (reports.mutual_likes, loads_sql.MUTUAL_LIKES_SQL),
    (reports.like_hobby_compatibility, loads_sql.LIKE_HOBBY_COMPATIBILITY_SQL),
    (reports.count_overview, loads_sql.COUNT_OVERVIEW_SQL),
    (reports.age_by_gender, loads_sql.AGE_BY_GENDER_SQL),
    (reports.hobby_popularity, loads_sql.HOBBY_POPULARITY_SQL),
    (audits.audit_self_likes, loads_sql.SELF_LIKES_SQL),
    (audits.audit_message_key_duplicates, loads_sql.MESSAGE_KEY_DUPLICATES_SQL),
    (reports.messages_by_sender, loads_sql.MESSAGES_BY_SENDER_SQL),
    (reports.likes_by_user, loads_sql.LIKES_BY_USER_SQL),
    (audits.audit_score_range, loads_sql.SCORE_RANGE_SQL),
    (audits.audit_postcode_city, loads_sql.POSTCODE_CITY_SQL),
    (audits.audit_conflicting_attributes, loads_sql.CONFLICTING_ATTRIBUTES_SQL),
    (audits.audit_profile_pictures, loads_sql.PROFILE_PICTURES_SQL),
    (audits.audit_picture_content, loads_sql.PICTURE_CONTENT_SQL),
    (audits.audit_orphan_references, loads_sql.ORPHAN_REFERENCES_SQL),
    (reports.source_coverage, loads_sql.SOURCE_COVERAGE_SQL),
    (reports.probable_duplicate_people, loads_sql.PROBABLE_DUPLICATE_PEOPLE_SQL),
    (reports.hobby_name_variants, loads_sql.HOBBY_NAME_VARIANTS_SQL),
    (reports.user_hobby_scores, loads_sql.USER_HOBBY_SCORES_SQL),
    (reports.find_users_by_email, loads_sql.FIND_USERS_SQL),
    (loads.document_messages, loads_sql.DOCUMENT_MESSAGES_SQL),
    (loads.document_friend_lists, loads_sql.FRIEND_LISTS_SQL),
    (loads.skipped_edges_log, loads_sql.SKIPPED_EDGES_SQL),
    (loads.build_friendships, loads_sql.FRIENDSHIPS_SQL),
    (loads.build_pictures, loads_sql.PICTURES_SQL),
    (loads.scan_user_documents, loads_sql.DOCUMENT_SUMMARY_SQL),
    (reports.email_quality_report, loads_sql.EMAIL_QUALITY_SQL),
    (reports.name_conflicts_across_sources, loads_sql.NAME_CONFLICTS_SQL),
    (reports.list_interests, loads_sql.LIST_INTERESTS_SQL),
    (privacy.anonymized_messages, loads_sql.ANONYMIZED_MESSAGES_SQL),
    (privacy.purge_anonymized_messages, loads_sql.PURGED_MESSAGES_SQL),
    (privacy.erase_accounts, loads_sql.ERASE_ACCOUNTS_SQL),
    (privacy.delete_gender_label, loads_sql.DELETE_GENDER_LABEL_SQL),
    (privacy.rectify_users, loads_sql.RECTIFIED_USERS_SQL),
    (loads.scan_profile_sheets, loads_sql.SCANNED_SHEET_SQL),
    (loads.sheet_hobby_scores, loads_sql.SHEET_HOBBY_SCORES_SQL),
    (loads.scan_xml_users, loads_sql.XML_USERS_SQL),
    (loads.quarantine_document_edges, loads_sql.QUARANTINED_EDGES_SQL),
    (reports.interest_health, loads_sql.INTEREST_HEALTH_SQL),
    (loads.import_user_documents, loads_sql.IMPORT_DOCUMENT_COUNTS_SQL),
    (lambda spark, folder: loads.quarantine_document_edges(spark, folder).where("kind = 'like'"),
     loads_sql.QUARANTINED_LIKES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ if c[0].__name__ != "<lambda>" else "quarantined_likes" for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)
