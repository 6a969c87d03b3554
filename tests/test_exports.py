"""Exports of people's stored data in records of several parts."""

import json

from umzug.plans.privacy import _m, export_subjects, requests_of_kind


def test_large_records_come_in_parts(spark, medium_dir):
    m = _m(spark, medium_dir)
    whole, parts = (export_subjects(m, n).collect() for n in (10**9, 3))
    assert {r["part"] for r in whole} <= {0, None} and max(r["part"] or 0 for r in parts) > 1

    def data(rows):
        found = {}
        for r in rows:
            assert (r["record"] is None) == (r["request_id"] != r["record_of"])
            for name, value in json.loads(r["record"] or "{}").items():
                found.setdefault((r["record_of"], name), []).extend(value if isinstance(value, list) else [value])
        return {k: sorted(map(json.dumps, v)) for k, v in found.items()}

    assert data(whole) == data(parts)
    people = m.users.withColumnRenamed("email", "email_key")
    asked = requests_of_kind(m.sources.account_requests, "export").join(people, "email_key", "left_semi")
    assert {r["request_id"] for r in parts} == {r["request_id"] for r in asked.collect()}
    received = sum(len(v) for (_, name), v in data(parts).items() if name == "messages_received")
    assert received == m.messages.join(asked.selectExpr("email_key as receiver_email"), "receiver_email", "left_semi").count()
