"""Typed views of cell tables for SQL: bandwidth readings and member profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstream.functions.keys import DEFAULT_ZONE, key_port, key_time
from cellstream.functions.numbers import parse_digits_int, parse_digits_long, parse_double_text, parse_iso_date
from cellstream.operators.cells import pivot_cells

BANDWIDTH_CELLS = {"bd_in": ("bd", "in"), "bd_out": ("bd", "out")}
MEMBER_CELLS = {
    "id": ("id", ""),
    "country": ("address", "country"),
    "city": ("address", "city"),
    "age": ("info", "age"),
    "birthday": ("info", "birthday"),
    "segment": ("info", "segment"),
}


def bandwidth_rows(newest: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One typed row per row key with a visible put in family ``bd``.

    ``ts`` is the key's local second as an instant, ``port`` the rest of the
    key, and the readings are parsed strictly from their trimmed text.
    """
    bd = newest.where(F.col("family") == "bd")
    wide = pivot_cells(bd, BANDWIDTH_CELLS)
    return wide.select("row_key", key_time(F.col("row_key"), zone).alias("ts"),
                       key_port(F.col("row_key")).alias("port"),
                       parse_double_text(F.col("bd_in")).alias("bd_in"),
                       parse_double_text(F.col("bd_out")).alias("bd_out"))


def member_rows(newest: DataFrame) -> DataFrame:
    """One typed profile per member row key with a visible put in id, address or info."""
    fams = newest.where(F.col("family").isin("id", "address", "info"))
    wide = pivot_cells(fams, MEMBER_CELLS)
    return wide.select("row_key", parse_digits_long(F.col("id")).alias("id"), "country", "city",
                       parse_digits_int(F.col("age")).alias("age"),
                       parse_iso_date(F.col("birthday")).alias("birthday"), "segment")


def fetch(newest: DataFrame, keys: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Named cells of each requested key as stored text; missing keys and cells are null."""
    wide = pivot_cells(newest, columns)
    return keys.select("row_key").distinct().join(wide, "row_key", "left")
