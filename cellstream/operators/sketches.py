"""Bounded-memory sketches: distinct counts and frequent items."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstream.functions.text import decode_text

# The per-task summary functions below are shipped to executors by value,
# so executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_texts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct decoded texts per topic; null values ignored.

    Copies of a record carry the same text, so no de-duplication is needed.
    """
    return (log.where(F.col("value").isNotNull())
            .groupBy("topic")
            .agg(F.approx_count_distinct(decode_text(F.col("value")), rsd).cast("double")
                 .alias("approx_distinct")))


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _summaries(item: str, k: int):
    def summarize(batches):
        acc = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            counts = pdf[item].value_counts(dropna=True)
            total += int(counts.sum())
            acc = acc.add(counts, fill_value=0).astype("int64")
            acc = _reduce(acc, k)
        out = pd.DataFrame({"item": acc.index.astype(object), "n": acc.values.astype("int64"),
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"item": [None], "n": [total], "is_total": [True]})],
                        ignore_index=True)
    return summarize


def heavy_hitters(df: DataFrame, item: str, support: float, error: float) -> DataFrame:
    """Items occurring in at least ``support`` of all rows, with estimated counts.

    Each task keeps a Misra-Gries summary of ``1/error`` counters over its
    rows; summaries are merged by summing, which underestimates any count by
    at most ``error * N``.  Items whose estimate reaches ``(support - error) * N``
    are returned, so every item at ``support`` is kept.
    """
    k = int(round(1.0 / error))
    summaries = df.select(F.col(item).alias("item")).mapInPandas(
        _summaries("item", k), "item string, n long, is_total boolean")
    merged = summaries.groupBy("is_total", "item").agg(F.sum("n").alias("n"))
    total = (merged.where(F.col("is_total")).agg(F.sum("n").alias("total"))
             .withColumn("_one", F.lit(1)))
    items = merged.where(~F.col("is_total")).withColumn("_one", F.lit(1))
    # ``total`` is a global aggregate: exactly one row.
    return (items.join(F.broadcast(total), "_one")
            .where(F.col("n") >= F.lit(support - error) * F.col("total"))
            .select(F.col("item").alias(item), F.col("n").cast("double").alias("n_est")))
