"""Hobby XML path: capped hobby slots and names of XML users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umzug.functions.cleansing import split_name
from umzug.functions.text import strip_or_null

# Own hobbies per <user> element: the first five entries by position count.
HOBBY_SLOTS = 5


def xml_hobby_slots(xml_users: DataFrame, slots: int = HOBBY_SLOTS) -> DataFrame:
    """Non-blank hobbies among each element's first ``slots`` entries.

    Blank entries use up their slot and give no row; names are stripped with
    case kept; repeats within one element give one row each.
    """
    exploded = xml_users.select(
        "src_file", "elem_pos", "email",
        F.posexplode(F.slice("hobbies", 1, slots)).alias("slot0", "entry"))
    return (exploded.select("src_file", "elem_pos", (F.col("slot0") + 1).cast("int").alias("slot"),
                            "email", strip_or_null("entry").alias("hobby"))
            .where(F.col("hobby").isNotNull()))


def xml_people(xml_users: DataFrame) -> DataFrame:
    """XML elements with an e-mail, their names split like sheet names."""
    last, first = split_name("name")
    return (xml_users.where(F.col("email").isNotNull())
            .select("src_file", "elem_pos", "email", last.alias("last_name"), first.alias("first_name")))


def quarantine_xml_elements(xml_users: DataFrame) -> DataFrame:
    """XML elements that cannot load: no e-mail."""
    return (xml_users.where(F.col("email").isNull())
            .select("src_file", "elem_pos", F.array(F.lit("missing_email")).alias("rules")))
