"""String helpers built from Spark's native functions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def strip_chars(c: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def strip_chars_all(df: DataFrame, chars: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`strip_chars` to every string column (or the given ones), keeping nulls."""
    names = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({n: strip_chars(F.col(n), chars) for n in names})


def slice_after(c: Column, marker: str, length: int | None = None, offset: int = 0) -> Column:
    """Text starting ``offset`` characters after the first ``marker``; null when absent.

    With ``length`` the slice is that many characters long, else it runs to the end.
    """
    pos = F.instr(c, marker)
    start = pos + F.lit(len(marker) + offset)
    body = F.substring(c, start, F.lit(length)) if length is not None else F.substring(
        c, start, F.length(c))
    return F.when(pos > 0, body)


def slice_from(c: Column, marker: str, length: int) -> Column:
    """``length`` characters starting at the first ``marker`` (inclusive); null when absent."""
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substring(c, pos, F.lit(length)))


def between_markers(c: Column, left: str, right: str) -> Column:
    """Text between the first ``left`` and the next ``right``; null when ``left`` is absent."""
    return F.substring_index(slice_after(c, left), right, 1)


def whitespace_tokens(c: Column) -> Column:
    """Whitespace-separated tokens, empty pieces removed."""
    return F.filter(F.split(c, r"\s+"), lambda t: t != F.lit(""))


def hashtags(c: Column) -> Column:
    """Tokens starting with '#', without that one character, in text order.

    Case, duplicates and trailing punctuation stay; a lone '#' gives ''.
    """
    tags = F.filter(whitespace_tokens(c), lambda t: t.startswith("#"))
    return F.transform(tags, lambda t: F.substring(t, 2, F.length(t)))
