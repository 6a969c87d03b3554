"""Fingerprints from the words that follow very common ones.

Function words such as "the" or "und" are spread over all running text, but
rare in menus, tables and other trimmings.  Each of them, the
beginning of a text and a few other words anchor a signature: the anchor with the next content words after it.
The set of signatures is the text's fingerprint, and two texts are as alike as
their sets.  An edit changes only the signatures next to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
ANCHORS = (
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was "
    "we were which with you "
    "als am auch auf aus bei das dass dem den der des die ein eine einen einer es für hat ich im ist mit nach nicht sich sie sind "
    "und von war werden wie wird zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous ou par pas plus pour que qui sa "
    "se ses son sont sur un une vous "
    "al como con del el ella era eso esta este fue las lo los más no para pero por su sus también una y "
    "che da di gli i nel non per sono della "
    "ao com da do dos em mais na no nos os pela pelo "
    "aan dat door een het met niet ook op te van voor wordt zijn").split()
#: One in so many other words, chosen by hash, is an anchor too: tables, lists and code have few function words.
SPARE_ANCHORS = 8
#: Content words in a signature.
CHAIN_WORDS = 2
#: Anchors that a signature may pass over between its words.
PASSED_ANCHORS = 8
#: Sets of fingerprints fall into classes of length; each class begins at so many times the length of the one before.
CLASS_STEP = 4
#: Stands before an anchor in a text of marked words.
MARK = "\x01"


def signatures(text: Column, anchors: tuple[str, ...] | list[str] = ANCHORS, chain: int = CHAIN_WORDS) -> Column:
    """The signatures of a text as a sorted array of 32-bit hashes; empty without any word.

    Words are runs of letters and digits, whatever their case.  Where a text
    ends before a signature is complete, the signature is shorter.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    marked = F.array_join(F.transform(words, lambda w: F.when(
        w.isin(list(anchors)) | (F.pmod(F.hash(w), F.lit(SPARE_ANCHORS)) == 0), F.concat(F.lit(MARK), w)).otherwise(w)), " ")
    passed, content = f"(?: {MARK}[^ ]++){{0,{PASSED_ANCHORS}}}+", f" [^ {MARK}][^ ]*+"
    # The text begins with a mark of its own, which no word follows.
    found = F.regexp_extract_all(F.concat(F.lit(f"{MARK} "), marked), F.lit(f"(?=({MARK}[^ ]*+(?:{passed}{content}){{0,{chain}}}))"), F.lit(1))
    chains = F.transform(F.array_remove(found, MARK), lambda s: F.hash(F.regexp_replace(s, f" {MARK}[^ ]+", "")))
    return F.coalesce(F.sort_array(F.array_distinct(chains)), F.array().cast("array<int>"))


def with_signatures(docs: DataFrame, text: str = "text", into: str = "signatures") -> DataFrame:
    """Add the signatures of the column ``text`` as ``into``; all other columns stay, an earlier one of that name is replaced.

    NULL, empty and wordless texts have none.  Equal texts have equal
    signatures, in every row and every run.
    """
    return docs.withColumn(into, signatures(F.col(text)))


def fingerprint(prints: Column) -> Column:
    """Signatures as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(prints, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def length_class(prints: Column) -> Column:
    """Number of the class of lengths that a set falls into."""
    return F.floor(F.log(float(CLASS_STEP), F.greatest(F.size(prints), F.lit(1)).cast("double")) + F.lit(1e-9))


def likeness(a: Column, b: Column) -> Column:
    """Share of common signatures among all of two sets; 1 for two empty sets.

    Sets of classes that don't touch are too different in length to be alike:
    their likeness, below one in ``CLASS_STEP``, counts as 0 and is not worked out.
    """
    common = F.size(F.array_intersect(a, b))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
            .when(F.abs(length_class(a) - length_class(b)) > 1, F.lit(0.0))
            .otherwise(common / (F.size(a) + F.size(b) - common)))
