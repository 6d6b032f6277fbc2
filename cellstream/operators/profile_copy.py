"""A typed copy of a cell table's rows, kept up to date from the changes written since its last refresh.

The copy is a folder with two tables.  ``rows`` holds every row as it was
after a refresh (column ``as_of``, the last seq then), with ``gone`` for
deleted ones.  ``refreshes`` lists the refreshes that were completed, so rows
of one that was cut short do not count until it is done again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.sources.tables import read_if_exists, written

# Typed rows by row_key, resolved from some of a table's changes.
Resolve = Callable[[DataFrame], DataFrame]


def last_seq(spark: SparkSession, copy: str) -> int | None:
    """The last seq that is in the copy; None before the first refresh."""
    done = read_if_exists(spark, f"{copy}/refreshes")
    return None if done is None else done.agg(F.max("as_of")).head()[0]


def copied_rows(spark: SparkSession, copy: str) -> DataFrame:
    """The typed rows as of the last completed refresh."""
    rows = spark.read.parquet(f"{copy}/rows").where(F.col("as_of") <= last_seq(spark, copy))
    columns = [c for c in rows.columns if c not in ("row_key", "as_of", "gone")]
    newest = rows.groupBy("row_key").agg(F.max_by(F.struct("gone", *columns), "as_of").alias("row"))
    return newest.where("not row.gone").select("row_key", *[f"row.{c}" for c in columns])


def refresh(changes: DataFrame, resolve: Resolve, copy: str) -> DataFrame:
    """Bring the copy up to date with ``changes`` and return the rows that differ.

    Only row keys written since the last refresh are resolved, from all of
    their changes; the first refresh takes the whole table.  Adds to the typed
    columns ``change``: insert, update or delete (typed columns then null).
    Without newer changes nothing is written.
    """
    spark = changes.sparkSession
    since, until = last_seq(spark, copy), changes.agg(F.max("seq")).head()[0]
    touched = changes if since is None else changes.where(F.col("seq") > since)
    keys = touched.select("row_key").distinct()
    new = resolve(changes if since is None else changes.join(keys, "row_key", "left_semi"))
    columns = [c for c in new.columns if c != "row_key"]
    old = new.limit(0) if since is None else copied_rows(spark, copy).join(keys, "row_key", "left_semi")
    both = (old.select("row_key", F.struct(*columns).alias("old"))
            .join(new.select("row_key", F.struct(*columns).alias("new")), "row_key", "full")
            .where(~F.col("old").eqNullSafe(F.col("new"))))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    found = written(both.select("row_key", change.alias("change"), *[F.col("new")[c].alias(c) for c in columns]), "profile-changes")
    if until is not None and (since is None or until > since):
        (found.withColumns({"gone": F.col("change") == "delete", "as_of": F.lit(until).cast("long")}).drop("change")
         .write.mode("append").parquet(f"{copy}/rows"))
        spark.range(1).select(F.lit(until).cast("long").alias("as_of")).coalesce(1).write.mode("append").parquet(f"{copy}/refreshes")
    return found
