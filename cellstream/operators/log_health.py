"""Reports on the health of a message log: load, hot keys, ordering, retries, lateness, decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellstream.functions.text import valid_utf8

PARTITION = ["topic", "partition"]
# Offsets per block when a running maximum is computed block by block.
PREFIX_BLOCK = 1 << 16


def partition_load(recs: DataFrame) -> DataFrame:
    """Records, first and last offset, value bytes and share of the topic per partition."""
    per = recs.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"))
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per.withColumn("share", F.col("records") / topic_total)


def top_keys(recs: DataFrame, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` non-null keys with most records; ties by key bytes ascending."""
    counts = (recs.where(F.col("key").isNotNull())
              .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records")))
    w = Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("topic", "rank", "key", "records"))


def key_partition_spread(recs: DataFrame) -> DataFrame:
    """Non-null keys found in two or more partitions of a topic, with record counts."""
    per = (recs.where(F.col("key").isNotNull())
           .groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n")))
    return (per.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("partitions"),
                                            F.sum("n").cast("bigint").alias("records"))
            .where(F.col("partitions") >= 2))


def retry_duplicates(recs: DataFrame) -> DataFrame:
    """Records whose key (null equals null) and value repeat an earlier offset of their partition.

    The first offset of each (partition, key, value) is an aggregate, joined
    back to the records; a message repeated very often is a skewed join key
    that adaptive execution splits, where a window would put it in one task.
    """
    valued = recs.where(F.col("value").isNotNull()).select(*PARTITION, "offset", "key", "value")
    firsts = valued.groupBy(*PARTITION, "key", "value").agg(F.min("offset").alias("first_offset"))
    a, b = valued.alias("a"), firsts.alias("b")
    cond = ((F.col("a.topic") == F.col("b.topic")) & (F.col("a.partition") == F.col("b.partition"))
            & F.col("a.key").eqNullSafe(F.col("b.key")) & (F.col("a.value") == F.col("b.value")))
    return (a.join(b, cond, "inner").where(F.col("a.offset") > F.col("b.first_offset"))
            .select("a.topic", "a.partition", "a.offset", "b.first_offset"))


def prior_max(recs: DataFrame, value: str, block: int = PREFIX_BLOCK) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` at smaller offsets of the same partition.

    The running maximum is computed per block of offsets and combined with the
    maximum of all earlier blocks, so a hot partition is spread over many
    tasks instead of being sorted in one.
    """
    blk = recs.withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
    block_max = blk.groupBy(*PARTITION, "_blk").agg(F.max(value).alias("_blk_max"))
    earlier = Window.partitionBy(*PARTITION).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_max = block_max.select(*PARTITION, "_blk", F.max("_blk_max").over(earlier).alias("_before"))
    within = Window.partitionBy(*PARTITION, "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    blk = blk.withColumn("_within", F.max(value).over(within))
    joined = blk.join(block_max, [*PARTITION, "_blk"], "left")
    return (joined.withColumn("prior_max", F.greatest("_within", "_before"))
            .drop("_blk", "_within", "_before"))


def late_records(recs: DataFrame, lag_ms: int = 60000) -> DataFrame:
    """Records whose timestamp is more than ``lag_ms`` behind the partition's earlier maximum."""
    with_prior = prior_max(recs.select(*PARTITION, "offset", "timestamp"), "timestamp")
    lag = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return (with_prior.where(lag > F.lit(lag_ms * 1000))
            .select(*PARTITION, "offset", "timestamp",
                    F.floor(lag / F.lit(1000)).cast("bigint").alias("lag_ms")))


def undecodable(recs: DataFrame) -> DataFrame:
    """Records whose non-null key or value is not valid UTF-8, with flags saying which."""
    bad_key = F.coalesce(~valid_utf8(F.col("key")), F.lit(False))
    bad_value = F.coalesce(~valid_utf8(F.col("value")), F.lit(False))
    return (recs.select("*", bad_key.alias("bad_key"), bad_value.alias("bad_value"))
            .where(F.col("bad_key") | F.col("bad_value")))
