"""Time parsing and UTC bucketing that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from umzug.functions.text import col_of, strip

# Accepted layouts of edge times in user documents: a space or a 'T'
# between date and time, seconds required.
EDGE_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def parse_utc_timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' text as UTC.

    The text is stripped first.  NULL, empty, impossible (Feb 30) or other
    text gives NULL.  The UTC offset is appended so the instant does not
    depend on the session time zone.
    """
    s = strip(col_of(c))
    return F.when(s.rlike(EDGE_TIME_REGEX), F.concat(s, F.lit("+00:00")).try_cast("timestamp"))


def is_bad_time_text(c: Column | str, parsed: Column | str) -> Column:
    """True for text that is non-empty after stripping though ``parsed``, its edge time, is NULL."""
    return F.coalesce((strip(col_of(c)) != "") & col_of(parsed).isNull(), F.lit(False))


def parse_iso_utc(c: Column | str) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss' text as UTC; anything else gives NULL."""
    s = strip(col_of(c))
    return F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(F.concat(F.regexp_replace(s, "T", " "), F.lit("+00:00")),
                           F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / 3600) * 3600)


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month holding an instant."""
    return F.trunc(utc_day(ts), "month")
