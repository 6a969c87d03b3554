"""Column expressions that turn typed-in profile cells into target values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from umzug.functions.text import WHITESPACE_CLASS, col_of, strip, strip_or_null

_NOT_WS = "[^" + WHITESPACE_CLASS[1:]

# Gender spellings and the label each one is recoded to (after strip and
# lower-casing).  Text outside these lists is kept as typed.
GENDER_SYNONYMS = {
    "männlich": ["m", "männl.", "männlich", "mannlich"],
    "weiblich": ["w", "weibl.", "weiblich"],
    "nonbinary": ["nb", "nonbinary", "non-binary"],
}
# Spellings that mean "no answer".
NO_ANSWER = ["", "none", "null"]
# Interest spellings that name both binary genders at once.
BOTH_BINARY_GENDERS = ["mw", "männlich/weiblich", "männlich weiblich"]

# A rated-hobby part: a name, optional white space and a score in percent
# signs, e.g. "Rudern %80%".  The name is the shortest text that lets the
# rest match.
HOBBY_SCORE_REGEX = r"^([^\n]+?)" + WHITESPACE_CLASS + r"*%([0-9]+)%$"
# Matches the same parts, faster, and gives their score alone.
SCORE_REGEX = r"^[^\n]+" + WHITESPACE_CLASS + r"*%([0-9]+)%$"


def split_name(c: Column | str) -> tuple[Column, Column]:
    """(last_name, first_name) from "Last, First[, extra...]".

    Parts are split on commas and stripped; without a comma the whole
    stripped text is the last name.  Empty parts become NULL.
    """
    c = col_of(c)
    parts = F.split(c, ",")
    has_comma = F.size(parts) >= 2
    last = F.when(has_comma, strip_or_null(F.get(parts, 0))).otherwise(strip_or_null(c))
    first = F.when(has_comma, strip_or_null(F.get(parts, 1)))
    return last, first


def split_address(c: Column | str) -> tuple[Column, Column, Column, Column]:
    """(street, house_number, postcode, city) from "Street No, Postcode, City".

    The last white-space separated token of part 1 is the house number when
    part 1 has more than one token.  Part 2 is the postcode only if it is
    exactly four or five digits.  Parts after the third are ignored.
    """
    parts = F.split(col_of(c), ",")
    street_part = strip(F.get(parts, 0))
    two_tokens = f"^[^\\n]*{_NOT_WS}{WHITESPACE_CLASS}+({_NOT_WS}+)$"
    # Matched once: without the number, which a match never leaves empty, the street remains.
    number = F.regexp_extract(street_part, two_tokens, 1)
    street = strip(F.left(street_part, F.length(street_part) - F.length(number)))
    postcode_part = strip(F.get(parts, 1))
    postcode = F.when(postcode_part.rlike(r"^[0-9]{4,5}$"), postcode_part)
    city = strip(F.get(parts, 2))
    return (F.nullif(street, F.lit("")), F.nullif(number, F.lit("")),
            postcode, F.nullif(city, F.lit("")))


def parse_birthdate(c: Column | str) -> Column:
    """Date from day.month.year text (1-2 digit day and month, 4-digit year).

    Impossible dates such as 31.02. and any other text give NULL.
    """
    s = strip(col_of(c))
    return F.when(s.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"),
                  F.try_to_date(s, "d.M.yyyy"))


def _recode(normalised: Column) -> Column:
    expr = None
    for label, spellings in GENDER_SYNONYMS.items():
        cond = normalised.isin(spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(normalised.isin(NO_ANSWER), F.lit(None)).otherwise(normalised)


def recode_gender(c: Column | str) -> Column:
    """Canonical gender label of a typed cell; NULL for no answer."""
    return _recode(F.lower(strip(col_of(c))))


def interest_labels(c: Column | str) -> Column:
    """Array of gender labels a person is interested in (possibly empty)."""
    normalised = F.lower(strip(col_of(c)))
    return (F.when(normalised.isNull() | normalised.isin(NO_ANSWER), F.array().cast("array<string>"))
            .when(normalised.isin(BOTH_BINARY_GENDERS), F.array(F.lit("männlich"), F.lit("weiblich")))
            .otherwise(F.array(_recode(normalised))))


def hobby_parts(c: Column | str) -> Column:
    """Non-empty stripped parts of a rated-hobby cell, in order."""
    parts = F.transform(F.split(col_of(c), ";"), lambda p: strip(p))
    return F.filter(parts, lambda p: p != "")


def hobby_name_of(part: Column) -> Column:
    """Hobby name of a well-formed part, NULL for a malformed one."""
    return F.when(part.rlike(HOBBY_SCORE_REGEX),
                  strip(F.regexp_extract(part, HOBBY_SCORE_REGEX, 1)))


def hobby_score_of(part: Column) -> Column:
    """Score of a well-formed part as an integer (leading zeros allowed)."""
    return F.when(part.rlike(HOBBY_SCORE_REGEX),
                  F.regexp_extract(part, HOBBY_SCORE_REGEX, 2).try_cast("int"))
