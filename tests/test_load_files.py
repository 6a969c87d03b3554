"""Load files read back by the target's own rules."""

import datetime as dt
import re

from umzug.plans import load_files


def plain_text(value):
    """A text field as the target reads it."""
    return None if value == "\\N" else re.sub(r"\\(.)", lambda m: {"t": "\t", "n": "\n", "r": "\r"}.get(m[1], m[1]), value)


def test_fields_are_escaped(spark):
    # Texts made up for the test.
    rows = [("tab\there\\n", bytearray(b"\x00\xff"), True, dt.date(1987, 2, 3), dt.datetime(2024, 5, 6, 7, 8, 9), -5),
            ("a\r\nb\0c", None, False, None, None, None), (None, bytearray(), None, None, None, 0), ("\\N", None, None, None, None, 1)]
    df = spark.createDataFrame(rows, "t string, b binary, f boolean, d date, at timestamp, n int")
    lines = [r["line"].split("\t") for r in load_files.load_lines(df).collect()]
    assert lines[0] == ["tab\\there\\\\n", "\\\\x00ff", "t", "1987-02-03", "2024-05-06 07:08:09+00", "-5"]
    assert lines[1] == ["a\\r\\nbc", "\\N", "f", "\\N", "\\N", "\\N"]
    assert lines[2] == ["\\N", "\\\\x", "\\N", "\\N", "\\N", "0"]
    assert lines[3][0] == "\\\\N" and plain_text(lines[3][0]) == "\\N"
