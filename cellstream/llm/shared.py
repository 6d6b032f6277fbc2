"""Helpers that several operators use."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstream.session import new_work_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


class WordCache(dict):
    """A bounded cache of what a task knows about words; subclasses compute missing entries and ``keep`` them.

    Long words are not kept, so entries are small.  A worker process holds one
    filled cache at a time: ``in_use`` empties those of earlier jobs.
    """

    filled: list["WordCache"] = []

    def __init__(self, most: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.most, self.longest = most, longest

    def in_use(self) -> "WordCache":
        for other in self.filled:
            if other is not self:
                other.clear()
        self.filled[:] = [self]
        return self

    def keep(self, word: str, value):
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps read the files, so a lost executor costs only its running
    tasks, and values such as generated row ids are fixed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name) + "/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a long, b long): one row per id with the smallest id that it reaches.

    Every round takes the smallest label among an id's neighbours and then the
    label of that label, so chains shorten geometrically.  Labels are written
    to the shared folder between rounds.  Groups are joined and aggregated,
    never gathered, so an id with very many links stays cheap.  Returns
    columns id and component; no links give no rows.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("was"),
                                               F.least("component", "near").alias("c"))
        hop = labels.select(F.col("id").alias("c"), F.col("component").alias("next"))
        step = saved(lower.join(hop, "c").select("id", "was", F.least("c", "next").alias("component")), "labels")
        labels = step.select("id", "component")
        if step.where("component != was").isEmpty():
            return labels


def chosen(rows: pa.StructArray, names: list[str]) -> pa.StructArray:
    """Some fields of an Arrow struct column, as a struct."""
    return pa.StructArray.from_arrays([rows.field(n) for n in names], names)


def in_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal ``keys`` next to each other in one partition, for ``groups`` in a Python task."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Key and rows of every group in a partition prepared by ``in_groups``; the first ``n_keys`` columns are the key."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, found in groupby(rows, key=lambda row: row[:n_keys]):
        yield key, list(found)
