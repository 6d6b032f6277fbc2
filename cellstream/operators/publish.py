"""Assigning records to the partitions and offsets of a target topic.

Equal keys go to one partition by a hash of the key bytes; null keys are
spread by a hash of their source identity.  Offsets are dense per target
partition, continuing after its current end, in source order.  They are
numbered in two passes -- counts per target partition and source range, then a
running sum of those counts -- so a hot key's partition is numbered by many
tasks, and by more of them as the source grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Where a published record comes from.
SOURCE = ["source_topic", "source_partition", "source_offset"]
# A source range is this power of two of offsets.
RANGE_BITS = 16


def assign_partitions(df: DataFrame, partitions: int, order: list[str]) -> DataFrame:
    """Add ``partition``: pmod of the key hash, or of the source identity for null keys."""
    by_key = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(partitions))
    return df.withColumn("partition", F.when(F.col("key").isNotNull(), by_key).otherwise(spread).cast("int"))


def dense_offsets(df: DataFrame, order: list[str], ends: DataFrame | None = None) -> DataFrame:
    """Add ``offset``, dense from each partition's end (0 for a new topic), in ``order``.

    The last column of ``order`` is the source offset.  ``ends`` has
    (partition, end_offset) of the target's existing records.
    """
    span = [*order[:-1], "_range"]
    b = df.withColumn("_range", F.shiftright(order[-1], RANGE_BITS))
    b = b.withColumn("_idx", F.row_number().over(Window.partitionBy("partition", *span).orderBy(order[-1])) - 1)
    counts = b.groupBy("partition", *span).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("partition").orderBy(*span).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if ends is not None:
        bases = (bases.join(ends.select("partition", "end_offset"), "partition", "left")
                 .withColumn("_base", F.col("_base") + F.coalesce("end_offset", F.lit(0))).drop("end_offset"))
    out = b.join(bases, ["partition", *span])
    return out.withColumn("offset", (F.col("_base") + F.col("_idx")).cast("bigint")).drop("_range", "_idx", "_base")


def repartition_records(recs: DataFrame, topic: str, partitions: int,
                        existing: DataFrame | None = None) -> DataFrame:
    """Records to append to ``topic``, which has ``partitions`` partitions, with dense offsets.

    ``existing`` holds the topic's records with the columns of ``SOURCE``.
    Records that it already has, by source identity, are left out, and the
    others continue after its ends.  Source order (topic, partition, offset)
    is kept within each target partition.
    """
    src = recs.select(*[F.col(c.removeprefix("source_")).alias(c) for c in SOURCE], "key", "value")
    ends = None
    if existing is not None:
        src = src.join(existing.select(*SOURCE), SOURCE, "left_anti")
        ends = existing.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    placed = dense_offsets(assign_partitions(src, partitions, SOURCE), SOURCE, ends)
    return placed.select(F.lit(topic).alias("topic"), "partition", "offset", "key", "value", *SOURCE)
