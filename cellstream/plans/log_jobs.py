"""Jobs over the message log: capped batches, word counts, echoes and log health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.text import decode_text
from cellstream.operators import batches, log_health, messages, sketches
from cellstream.session import new_work_dir, table_path
from cellstream.sources.log import read_log, records
from cellstream.sources.tables import written

ALL_TOPICS = ("verse-feed", "port-stats", "rack-report")
# Cap of the direct-stream jobs: 10 messages per second per partition, 5 s batches.
DEFAULT_CAP = 50


def log_records(spark: SparkSession, base: str, topics=None, columns=None) -> DataFrame:
    """De-duplicated records of the log table, limited to topics and columns."""
    log = read_log(spark, table_path(base, "log_records"), topics)
    if columns:
        log = log.select(*dict.fromkeys(["topic", "partition", "offset", *columns]))
    return records(log)


def direct_word_count(spark: SparkSession, base: str, topics=("verse-feed",), cap: int = DEFAULT_CAP,
                      show: int = 10) -> DataFrame:
    """Word counts within each capped batch of a text backlog (counts never carry over).

    Batch ``(offset - s) div cap`` per partition, text decoded as UTF-8 with
    replacement, words split on single spaces by Java rules.  With ``show``
    the first rows of every batch (by word) are printed, as the streaming job
    prints each batch.
    """
    recs = log_records(spark, base, topics, ["value"])
    batched = batches.assign_batches(recs, cap)
    words = messages.split_words(batched.select("batch_id", decode_text(F.col("value")).alias("text")))
    counts = messages.word_counts(words, ["batch_id"])
    return show_batches(counts, show) if show else counts


def show_batches(counts: DataFrame, n: int) -> DataFrame:
    """Print up to ``n`` rows of every batch and return the counts.

    The counts are computed once and written under the checkpoint root; the
    printed rows and the returned result both read that copy instead of
    counting the log twice.  Only the printed rows reach the driver.
    """
    done = written(counts, "batch_word_counts")
    print_batches(done, n)
    return done


def print_batches(counts: DataFrame, n: int) -> None:
    """Print up to ``n`` rows of every batch, by word; the driver holds one partition of those rows at a time."""
    for row in messages.first_n(counts, n, "batch_id", [F.col("word")]).orderBy("batch_id", "word").toLocalIterator():
        print(*row, sep="\t")


def batch_offset_ranges(spark: SparkSession, base: str, topics=ALL_TOPICS, cap: int = DEFAULT_CAP) -> DataFrame:
    """Offset range and record count of every capped batch in every partition."""
    return batches.batch_offset_ranges(log_records(spark, base, topics), cap)


def batch_load_profile(spark: SparkSession, base: str, topics=ALL_TOPICS, cap: int = DEFAULT_CAP) -> DataFrame:
    """Records, partitions, bytes and the largest partition share of each capped batch per topic."""
    recs = log_records(spark, base, topics, ["value"])
    return batches.batch_load_profile(batches.assign_batches(recs, cap))


def message_echo(spark: SparkSession, base: str, topics=("port-stats",)) -> DataFrame:
    """Every message of the topics with the echo job's fixed prefix, one row per record."""
    recs = log_records(spark, base, topics, ["value"])
    return recs.select("topic", "partition", "offset",
                       messages.prefixed(decode_text(F.col("value")), messages.ECHO_PREFIX).alias("line"))


def partition_load(spark: SparkSession, base: str) -> DataFrame:
    """Records, offsets, bytes and share of the topic for every topic partition."""
    return log_health.partition_load(log_records(spark, base, None, ["value"]))


def top_keys_per_topic(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most records in each topic."""
    return log_health.top_keys(log_records(spark, base, None, ["key"]), k)


def key_partition_spread(spark: SparkSession, base: str) -> DataFrame:
    """Keys found in more than one partition of a topic."""
    return log_health.key_partition_spread(log_records(spark, base, None, ["key"]))


def retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Records repeating an earlier record of their partition (same key and value bytes)."""
    return log_health.retry_duplicates(log_records(spark, base, None, ["key", "value"]))


def late_records(spark: SparkSession, base: str, lag_ms: int = 60000) -> DataFrame:
    """Records whose timestamp lags the running maximum of their partition by more than ``lag_ms``."""
    return log_health.late_records(log_records(spark, base, None, ["timestamp"]), lag_ms)


def undecodable_messages(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Records whose key or value is not valid UTF-8, flagged before any decoding.

    The flagged records are also copied unchanged to ``quarantine`` (a new
    folder under the checkpoint root when omitted).
    """
    flagged = log_health.undecodable(log_records(spark, base, None, ["key", "value", "timestamp"]))
    quarantine = quarantine or new_work_dir(spark, "undecodable_quarantine")
    if quarantine:
        flagged.select("topic", "partition", "offset", "key", "value", "timestamp").write.mode("append").parquet(quarantine)
    return flagged.select("topic", "partition", "offset", "bad_key", "bad_value")


def distinct_messages_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct message texts per topic."""
    return sketches.approx_distinct_texts(read_log(spark, table_path(base, "log_records")), rsd)


def heavy_hitter_words(spark: SparkSession, base: str, topics=("verse-feed",), support: float = 0.005,
                       error: float = 0.0005) -> DataFrame:
    """Frequent words of a text topic from mergeable bounded-memory summaries."""
    recs = log_records(spark, base, topics, ["value"])
    words = messages.split_words(recs.select(decode_text(F.col("value")).alias("text")))
    return sketches.heavy_hitters(words, "word", support, error)


def topic_minute_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Records, value bytes and active partitions per topic and minute of producer time.

    The per-minute peak over all minutes sizes the rate cap and batch
    interval; minutes are whole-minute buckets of the record timestamp.
    """
    recs = log_records(spark, base, None, ["value", "timestamp"])
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / F.lit(60)) * F.lit(60))
    return recs.groupBy("topic", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
        F.countDistinct("partition").alias("partitions"))
