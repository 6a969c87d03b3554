"""Hobby XML files: one ``<user>`` element per row, parsed on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umzug.functions.text import email_key, strip_or_null

# Every child is read as a list so that the first occurrence wins and
# surrounding white space survives; entities are decoded by the parser.
USER_ELEMENT_SCHEMA = "email array<string>, name array<string>, hobbies array<struct<hobby: array<string>>>"
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def scan_xml_users(raw: DataFrame) -> DataFrame:
    """Parse ``<user>`` fragments into e-mail key, name and hobby texts.

    Identical repeated rows count once.  ``email`` is the first email child
    as a key (lower-cased, stripped, NULL if blank); ``name`` the first name
    child stripped; ``hobbies`` the texts of the first ``<hobbies>`` wrapper's
    children in order, unstripped, with an empty element giving ''.
    """
    distinct = raw.select("src_file", "elem_pos", "fragment").dropDuplicates(["src_file", "elem_pos"])
    parsed = distinct.select(
        "src_file", "elem_pos",
        F.from_xml(F.col("fragment"), USER_ELEMENT_SCHEMA, XML_OPTIONS).alias("u"))
    return parsed.select(
        "src_file",
        F.col("elem_pos").cast("bigint").alias("elem_pos"),
        email_key(F.get(F.col("u.email"), 0)).alias("email"),
        strip_or_null(F.get(F.col("u.name"), 0)).alias("name"),
        F.coalesce(F.get(F.col("u.hobbies"), 0).getField("hobby"),
                   F.array().cast("array<string>")).alias("hobbies"),
    )
