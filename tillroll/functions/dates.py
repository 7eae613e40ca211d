"""Date and time parsing for the text formats found in source extracts.

Every parser is null-safe: text that does not fit its shape, or names an impossible
date, yields null instead of failing the job (ANSI mode raises on bad casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order, used to read 'dd-MON-yy' dates.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_MONTH_NAME_STAMP = r"^([A-Za-z]{3}) (\d{1,2}) (\d{4}) (\d{1,2}):(\d{2}):(\d{2}):(\d{3})([AaPp][Mm])$"


def month_name_timestamp(c: Column) -> Column:
    """Parse 'Mon d yyyy h:mm:ss:SSSAM' (blank runs allowed) into a timestamp read as UTC.

    Month names and AM/PM are read in any case; 12:xx AM is 00:xx and 12:xx PM is
    12:xx.  Any other shape, or an impossible date or hour, gives null.
    """
    s = F.regexp_replace(F.trim(c), r"\s+", " ")
    return F.when(s.rlike(_MONTH_NAME_STAMP),
                  F.try_to_timestamp(s, F.lit("MMM d yyyy h:mm:ss:SSSa")))


def month_number(abbrev: Column) -> Column:
    """1-12 for an English month abbreviation in any case, else null."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    pos = F.array_position(names, F.upper(abbrev))
    return F.when(pos > 0, pos.cast("int"))


_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_DMY2 = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"


def mixed_hire_date(c: Column, pivot: int = 50) -> Column:
    """Parse 'yyyy-MM-dd' or 'dd-MON-yy' text (surrounding blanks ignored) into a date.

    Two-digit years below ``pivot`` are 20yy, the others 19yy.  Anything else is null.
    """
    s = F.trim(c)
    iso = F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
    yy = F.regexp_extract(s, _DMY2, 3).cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    month = month_number(F.regexp_extract(s, _DMY2, 2))
    day = F.regexp_extract(s, _DMY2, 1).cast("int")
    dmy = F.when(s.rlike(_DMY2) & month.isNotNull(), F.try_to_date(
        F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"))
    return F.coalesce(iso, dmy)


_POST_STAMP = r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})$"


def post_timestamp(c: Column) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss +0000 yyyy' into a timestamp; null when it does not fit.

    The weekday name is checked for shape only; the instant comes from the rest.
    """
    rest = F.regexp_extract(c, _POST_STAMP, 1)
    return F.when(c.rlike(_POST_STAMP), F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy")))


def minute_boundaries_crossed(earlier: Column, later: Column) -> Column:
    """Number of minute boundaries between two timestamps (both truncated to the minute)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", earlier), F.date_trunc("minute", later))
