"""Text decoding and Java-compatible splitting of message values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_text(col: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def valid_utf8(col: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlongs, surrogates or cut sequences)."""
    return F.is_valid_utf8(col.cast("string"))


def java_split(text: Column, sep: str) -> Column:
    """Split like Java's ``String.split(sep)`` with a one-character separator.

    Leading and inner empty tokens are kept, trailing empty tokens are
    dropped, an empty string gives one empty token and a string made only of
    separators gives none.  Spark's own ``split`` keeps trailing empties, so
    the trailing separators are stripped first.  A null text stays null and
    therefore explodes to no rows.
    """
    if len(sep) != 1:
        raise ValueError("java_split takes a one-character separator")
    stripped = F.rtrim(text, F.lit(sep))
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(sep), -1)))
