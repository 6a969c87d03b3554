"""Cell-level cleansing rules on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from umzug.functions.cleansing import (hobby_parts, interest_labels, parse_birthdate, recode_gender,
                                       split_address, split_name)
from umzug.functions.text import blank_to_null, digits_only, email_key, matches_pattern, strip
from umzug.functions.times import parse_utc_timestamp, utc_day
from umzug.plans.sheet import sheet_hobby_scores


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_white_space(spark):
    assert one_col(spark, ["\t a b ", " x　", None], strip) == ["a b", "x", None]


def test_blank_cells_become_null_and_others_stay(spark):
    assert one_col(spark, ["", " \t", " a "], blank_to_null) == [None, None, " a "]


def test_email_key(spark):
    assert one_col(spark, ["  Mia@Example.TEST ", "ÖZ@x.de", " "], email_key) == ["mia@example.test", "öz@x.de", None]


def test_birthdates(spark):
    got = one_col(spark, ["1.5.1983", "31.02.1990", "04.02.1990", "1990-01-01", "unbekannt", " 7.8.1989 "],
                  parse_birthdate)
    assert got == [dt.date(1983, 5, 1), None, dt.date(1990, 2, 4), None, None, dt.date(1989, 8, 7)]


def test_phones(spark):
    assert one_col(spark, ["+49 (30) 12", "030 1, 040 2", "keine"], digits_only) == ["493012", "03010402", None]


def test_names(spark):
    df = spark.createDataFrame([("Adler , Mia, Dr.",), ("Adler",), (", Mia",), (" , ",)], "v string")
    last, first = split_name("v")
    assert [tuple(r) for r in df.select(last, first).collect()] == [
        ("Adler", "Mia"), ("Adler", None), (None, "Mia"), (None, None)]


def test_addresses(spark):
    df = spark.createDataFrame([("Am Hang 7, 01067, Dresden",), ("Ring 12 a, 123, Ulm",),
                                ("Ring, 01067 Dresden",), ("Am  Markt   9, D-03912, X, extra",)], "v string")
    cols = split_address("v")
    assert [tuple(r) for r in df.select(*cols).collect()] == [
        ("Am Hang", "7", "01067", "Dresden"), ("Ring 12", "a", None, "Ulm"),
        ("Ring", None, None, None), ("Am  Markt", "9", None, "X")]


def test_genders(spark):
    got = one_col(spark, ["M", "Weibl.", "none", "Divers", " nb ", "nicht binär", None], recode_gender)
    assert got == ["männlich", "weiblich", None, "divers", "nonbinary", "nicht binär", None]


def test_interests(spark):
    got = one_col(spark, ["MW", "wm", "männlich weiblich", "w, m", "none", None], interest_labels)
    assert got == [["männlich", "weiblich"], ["wm"], ["männlich", "weiblich"], ["w, m"], [], []]


def test_hobby_scores_keep_positions_of_malformed_parts(spark):
    sheet = spark.createDataFrame([("f", 2, "A %5%; B %-5%; C; D%007%; ; E  %120%;")],
                                  "src_file string, row_num bigint, hobbies string")
    got = [tuple(r) for r in sheet_hobby_scores(sheet).select("pos", "hobby", "score").collect()]
    assert got == [(1, "A", 5), (4, "D", 7), (5, "E", 120)]
    assert one_col(spark, ["a; ;b;"], hobby_parts) == [["a", "b"]]


def test_like_pattern_is_case_insensitive_and_literal(spark):
    df = spark.createDataFrame([("Öa.b@x",), ("öa_b@x",), ("x\\y@z",)], "v string")
    assert [r[0] for r in df.where(matches_pattern("v", "öa.%@%")).collect()] == ["Öa.b@x"]
    assert [r[0] for r in df.where(matches_pattern("v", "x\\y@_")).collect()] == ["x\\y@z"]


def test_edge_times_are_utc_and_strict(spark):
    got = one_col(spark, ["2024-01-02 03:04:05", "2024-01-02T03:04:05", "2024-02-30 01:00:00", "", "gestern"],
                  parse_utc_timestamp)
    assert got[0] == got[1] and got[0] is not None
    assert got[2:] == [None, None, None]
    df = spark.createDataFrame([("2024-01-01 23:30:00",)], "v string")
    assert df.select(utc_day(parse_utc_timestamp("v"))).first()[0] == dt.date(2024, 1, 1)


def test_edge_times_of_any_valid_day(spark):
    from umzug.functions.times import parse_utc_timestamp
    times = {"0000-01-01 00:00:00": True, "2024-02-29T23:59:59": True, " 9999-12-31 00:00:00 ": True, "2023-02-29 00:00:00": False,
             "2024-01-01 24:00:00": False, "2024-01-01 23:59:60": False, "2024-1-01 00:00:00": False, "": False}
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    assert {r["t"]: r["ok"] for r in rows.select("t", parse_utc_timestamp("t").isNotNull().alias("ok")).collect()} == times
