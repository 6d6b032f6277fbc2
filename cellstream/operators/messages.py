"""Per-message projections: decoding, lines, words, constant keys, first rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstream.functions.text import decode_text, java_split

# Prefix that the echo job puts before every message.
ECHO_PREFIX = "spark streaming producer: "
# Marker written before and after each message by the group consumer: 41 '<'.
GROUP_MARKER = "<" * 41


def message_values(log: DataFrame, keep_key: bool = False, decoder=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode record values (and optionally keys) as text, next to the record identity.

    ``decoder`` is an optional Column -> Column function applied to the value
    bytes instead of UTF-8 decoding; ``carry`` names extra columns to keep,
    such as ``batch_id``.
    """
    decode = decoder or decode_text
    cols = [F.col("topic"), F.col("partition"), F.col("offset")]
    if keep_key:
        cols.append(decode(F.col("key")).alias("key"))
    return log.select(*cols, decode(F.col("value")).alias("text"), *carry)


def split_lines(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per newline-separated line, with its 0-based ``line_no`` (Java split rules)."""
    return (df.select(*[c for c in df.columns if c != text],
                      F.posexplode(java_split(F.col(text), "\n")).alias("line_no", "line")))


def split_words(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per single-space-separated word (Java split rules); case and punctuation kept."""
    return (df.select(*[c for c in df.columns if c != text],
                      F.explode(java_split(F.col(text), " ")).alias("word")))


def tag_constant_key(df: DataFrame, text: str = "text", key: int = 1) -> DataFrame:
    """Replace every record's key by a constant.  Never repartition on this key."""
    return df.select(F.lit(key).alias("key"), F.col(text).alias("value"))


def prefixed(text: Column, prefix: str, suffix: str = "") -> Column:
    """``prefix + text + suffix``, with a null text written as ``null``."""
    return F.concat(F.lit(prefix), F.coalesce(text, F.lit("null")), F.lit(suffix))


def word_counts(words: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of each word, optionally within groups such as ``batch_id``.

    A partial aggregate runs before the shuffle, so a very common word costs
    one row per task on the wire.
    """
    keys = (by or []) + ["word"]
    return words.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def first_n(df: DataFrame, n: int, by: str | list[str] | None = None, order: list | None = None) -> DataFrame:
    """The first ``n`` rows overall or of every group, in a repeatable order.

    Per group this plans as a window group limit on both sides of the shuffle.
    """
    order_cols = order or [F.col(c) for c in df.columns]
    if by is None:
        return df.orderBy(*order_cols).limit(n)
    keys = [by] if isinstance(by, str) else by
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
