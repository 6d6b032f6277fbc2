"""Capped batches over a backlog: batch ids, offset ranges and batch profiles.

A per-partition rate cap of C messages per batch, applied to a backlog that
is read from a start offset s, puts offset o in batch (o - s) div C.  That is
exact and needs only each partition's start, a small table joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PARTITION = ["topic", "partition"]


def partition_bounds(recs: DataFrame) -> DataFrame:
    """Per (topic, partition): smallest and largest offset and the record count."""
    return recs.groupBy(*PARTITION).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"))


def starts_from_log(recs: DataFrame) -> DataFrame:
    """Start every partition at its smallest retained offset."""
    return recs.groupBy(*PARTITION).agg(F.min("offset").alias("start_offset"))


def starts_from_positions(recs: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Start each partition at a stored position, raised to its smallest offset if lower.

    ``positions`` has (topic, partition, next_offset); partitions without a
    stored position start at their smallest offset.
    """
    bounds = starts_from_log(recs)
    if positions is None:
        return bounds
    pos = positions.select(*PARTITION, "next_offset")
    return (bounds.join(pos, PARTITION, "left")
            .select(*PARTITION, F.greatest(F.col("start_offset"),
                                           F.coalesce(F.col("next_offset"), F.col("start_offset")))
                    .alias("start_offset")))


def assign_batches(recs: DataFrame, cap: int, starts: DataFrame | None = None) -> DataFrame:
    """Add ``batch_id = (offset - start) div cap`` and drop records before their start."""
    if cap <= 0:
        raise ValueError("cap must be positive")
    starts = starts if starts is not None else starts_from_log(recs)
    joined = recs.join(starts, PARTITION, "inner")
    return (joined.where(F.col("offset") >= F.col("start_offset"))
            .withColumn("batch_id", F.floor((F.col("offset") - F.col("start_offset")) / F.lit(cap)))
            .drop("start_offset"))


def numbered(df: DataFrame, count: Column, name: str, block: int = 1_000_000) -> DataFrame:
    """Every row of ``df`` once per number from 0 to ``count`` - 1, in column ``name``.

    Long ranges are cut into blocks and dealt over tasks first, so neither a
    row nor a task holds all numbers of a partition.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (df.withColumn("_last", count.cast("bigint") - 1).where("_last >= 0")
              .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), "_last", F.lit(block).cast("bigint"))))
              .repartition(tasks, *PARTITION, "_from"))
    upto = F.least(F.col("_last"), F.col("_from") + block - 1)
    return blocks.withColumn(name, F.explode(F.sequence(F.col("_from"), upto))).drop("_last", "_from")


def batch_offset_ranges(recs: DataFrame, cap: int) -> DataFrame:
    """Offset range ``[from, until)`` and record count of every batch in every partition.

    Ranges tile each partition's ``[first, last + 1)``; ranges that fall in an
    offset gap appear with zero records.  Generated ranges and counted records
    are unioned and summed in one aggregate instead of joined.
    """
    bounds = partition_bounds(recs).select(*PARTITION, "first_offset", "last_offset")
    n_ranges = F.floor((F.col("last_offset") - F.col("first_offset")) / F.lit(cap)) + 1
    ranges = numbered(bounds, n_ranges, "batch_id").withColumn("one", F.lit(0).cast("bigint"))
    counted = (recs.select(*PARTITION, "offset").join(bounds, PARTITION)
               .select(*PARTITION, "first_offset", "last_offset",
                       F.floor((F.col("offset") - F.col("first_offset")) / F.lit(cap)).alias("batch_id"),
                       F.lit(1).cast("bigint").alias("one")))
    summed = (ranges.unionByName(counted)
              .groupBy("batch_id", *PARTITION, "first_offset", "last_offset")
              .agg(F.sum("one").alias("records")))
    return summed.select(
        "batch_id", *PARTITION,
        (F.col("first_offset") + F.col("batch_id") * F.lit(cap)).alias("from_offset"),
        F.least(F.col("first_offset") + (F.col("batch_id") + 1) * F.lit(cap),
                F.col("last_offset") + 1).alias("until_offset"),
        "records")


def batch_load_profile(batched: DataFrame) -> DataFrame:
    """Per (topic, batch): records, partitions with records, value bytes, largest partition count."""
    per_partition = batched.groupBy("topic", "batch_id", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes"))
    return per_partition.groupBy("topic", "batch_id").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("partitions"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.max("records").cast("bigint").alias("max_partition_records"))
