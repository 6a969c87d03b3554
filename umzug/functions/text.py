"""Column expressions for cleansing text cells.

All functions take and return ``Column`` objects built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping a cell: ASCII tab to
# carriage return, the file/group/record/unit separators, space, next line,
# no-break space and the Unicode space separators.  The class is written
# with explicit code points so it means the same in every regex engine.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as one text.
_WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space at both ends (more characters than ``trim`` removes by default)."""
    return F.btrim(col_of(c), F.lit(_WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or white-space-only text; other text stays untouched."""
    c = col_of(c)
    return F.when(strip(c) != "", c)


def strip_or_null(c: Column | str) -> Column:
    """Stripped text, NULL when nothing is left."""
    return F.nullif(strip(c), F.lit(""))


def email_key(c: Column | str) -> Column:
    """The join key of a person: e-mail lower-cased and stripped, NULL if blank."""
    return F.nullif(F.lower(strip(c)), F.lit(""))


def digits_only(c: Column | str) -> Column:
    """All digits of a cell in order; NULL when there are none."""
    return F.nullif(F.regexp_replace(col_of(c), r"\D", ""), F.lit(""))


def matches_pattern(c: Column | str, pattern: str) -> Column:
    """Case-insensitive whole-value match of a LIKE pattern.

    ``%`` matches any run of characters and ``_`` exactly one; every other
    character, backslash included, stands for itself.  Upper and lower case
    letters match each other, umlauts included.
    """
    unused_escape = "\u0001"
    return F.ilike(col_of(c), F.lit(pattern), F.lit(unused_escape))
