"""Profile sheet path: cleansing, rule gate, rated hobbies and interests.

Everything here is row-wise (no shuffle) except the final distinct of
interest pairs; rules are evaluated per row with array functions, so the
gate costs one pass over the sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umzug.functions.cleansing import (SCORE_REGEX, hobby_name_of, hobby_parts, hobby_score_of, interest_labels,
                                       parse_birthdate, recode_gender, split_address, split_name)
from umzug.functions.text import digits_only, email_key, strip

USER_ATTRIBUTES = ("last_name", "first_name", "birthdate", "phone", "street",
                   "house_number", "postcode", "city", "gender")

# Target column limits the gate enforces (characters).
MAX_EMAIL = 320
MAX_PHONE = 30
MAX_TEXT = 100

# Rule names, listed in byte order so a row's rule list comes out sorted.
SHEET_RULES = ("email_too_long", "missing_email", "phone_too_long", "score_range", "value_too_long")


def cleanse_columns(sheet: DataFrame) -> list[Column]:
    """Typed user attributes of a scanned sheet row, as select expressions."""
    last, first = split_name("name")
    street, number, postcode, city = split_address("address")
    return [
        email_key("email").alias("email"),
        last.alias("last_name"),
        first.alias("first_name"),
        parse_birthdate("birthdate").alias("birthdate"),
        digits_only("phone").alias("phone"),
        street.alias("street"),
        number.alias("house_number"),
        postcode.alias("postcode"),
        city.alias("city"),
        recode_gender("gender").alias("gender"),
    ]


def cleanse_profile_rows(sheet: DataFrame) -> DataFrame:
    """One cleansed row per scanned sheet row, keyed by (src_file, row_num)."""
    return sheet.select("src_file", "row_num", *cleanse_columns(sheet))


def _parsed_parts(cell: Column | str) -> Column:
    """(pos, name, digits, score) of every rated-hobby part of a cell; name NULL when malformed.

    Each part is matched once: a match has digits, and what stands before
    them and their two percent signs is the name.
    """
    matched = F.transform(hobby_parts(cell), lambda part, index: F.struct(
        (index + 1).cast("int").alias("pos"), part.alias("part"), F.regexp_extract(part, SCORE_REGEX, 1).alias("digits")))
    return F.transform(matched, lambda p: F.struct(
        p["pos"].alias("pos"),
        F.when(p["digits"] != "", strip(F.left(p["part"], F.length(p["part"]) - F.length(p["digits"]) - 2))).alias("name"),
        p["digits"].alias("digits"), p["digits"].try_cast("int").alias("score")))


def _score_over_100(parsed: Column) -> Column:
    # A named part has digits; those beyond the integer range give no score.
    return parsed["name"].isNotNull() & (parsed["score"].isNull() | (parsed["score"] > 100))


def assess_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Cleansed rows plus ``rules``: the sorted names of every broken rule.

    The raw ``hobbies``, ``interested_in`` and ``raw_email`` cells ride along,
    as do the parsed cells: ``hobby_entries`` (pos, hobby, score of every
    well-formed rated-hobby part) and ``interests`` (gender labels), so that
    later steps explode them without parsing again.
    """
    cleansed = sheet.select(
        "src_file", "row_num", "hobbies", "interested_in",
        F.col("email").alias("raw_email"),
        F.coalesce(_parsed_parts("hobbies"),
                   F.array().cast("array<struct<pos:int,name:string,digits:string,score:int>>")).alias("_parts"),
        interest_labels("interested_in").alias("interests"),
        *cleanse_columns(sheet))
    too_long = F.lit(False)
    for c in ("last_name", "first_name", "street", "house_number", "city", "gender"):
        too_long = too_long | F.coalesce(F.length(c) > MAX_TEXT, F.lit(False))
    too_long = (too_long
                | F.exists("interests", lambda label: F.length(label) > MAX_TEXT)
                | F.exists("_parts", lambda p: F.coalesce(F.length(p["name"]) > MAX_TEXT, F.lit(False))))
    checks = {
        "email_too_long": F.length("email") > MAX_EMAIL,
        "missing_email": F.col("raw_email").isNull(),
        "phone_too_long": F.length("phone") > MAX_PHONE,
        "score_range": F.exists("_parts", lambda p: F.coalesce(_score_over_100(p), F.lit(False))),
        "value_too_long": too_long,
    }
    broken = F.concat_ws(" ", *[F.when(checks[name], F.lit(name)) for name in SHEET_RULES])
    rules = F.array_remove(F.split(broken, " "), "")
    entries = F.transform(F.filter("_parts", lambda p: p["name"].isNotNull()),
                          lambda p: F.struct(p["pos"].alias("pos"), p["name"].alias("hobby"), p["score"].alias("score")))
    return cleansed.withColumn("rules", rules).withColumn("hobby_entries", entries).drop("_parts")


def quarantine_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Sheet rows breaking at least one target rule, with the rule names."""
    return assess_sheet_rows(sheet).where(F.size("rules") > 0).select("src_file", "row_num", "rules")


def accepted_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Assessed sheet rows that pass the gate: cleansed values plus raw cells."""
    return assess_sheet_rows(sheet).where(F.size("rules") == 0).drop("rules")


def sheet_hobby_scores(sheet: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(position, hobby, score) of every well-formed part of rated-hobby cells.

    Parts are split on ';', stripped and numbered from 1 after dropping empty
    ones; malformed parts (negative scores included) keep their number but
    give no row.  Scores over 100 are kept here and caught by the gate.
    ``keep`` names row columns to carry along (such as the e-mail key).
    """
    parts = sheet.where(F.col("hobbies").isNotNull()).select(
        "src_file", "row_num", *keep, F.posexplode(hobby_parts("hobbies")).alias("pos0", "part"))
    return (parts.select("src_file", "row_num", *keep, (F.col("pos0") + 1).cast("int").alias("pos"),
                         hobby_name_of(F.col("part")).alias("hobby"),
                         hobby_score_of(F.col("part")).alias("score"))
            .where(F.col("hobby").isNotNull()))


def hobby_entries(assessed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The parsed rated-hobby entries of assessed rows, one row each."""
    return (assessed.select("src_file", "row_num", *keep, F.explode("hobby_entries").alias("e"))
            .select("src_file", "row_num", *keep, "e.pos", "e.hobby", "e.score"))


def sheet_interest_pairs(accepted: DataFrame) -> DataFrame:
    """Distinct (e-mail key, gender label) pairs of accepted rows' interest cells.

    ``accepted`` is the output of :func:`accepted_sheet_rows`.
    """
    return (accepted.select("email", F.explode("interests").alias("gender"))
            .where(F.col("gender").isNotNull())
            .distinct())


def gate(assessed: DataFrame, mode: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split assessed rows into (clean, rejected) before anything is written.

    ``mode="strict"`` instead fails the whole batch when any row breaks a
    rule, as an all-or-nothing load does; the check is one count.
    """
    rejected = assessed.where(F.size("rules") > 0)
    clean = assessed.where(F.size("rules") == 0).drop("rules")
    if mode == "strict":
        bad = rejected.limit(1).count()
        if bad:
            raise ValueError("batch rejected: at least one row breaks a target rule")
    elif mode != "quarantine":
        raise ValueError(f"unknown gate mode {mode!r}")
    return clean, rejected
