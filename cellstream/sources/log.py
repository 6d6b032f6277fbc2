"""Reading and landing a partitioned message log.

The log has two transports with one schema (``schemas.LOG``): Kafka for
deployment and a folder of Parquet segments, which is how landed broker data
is kept and how the jobs run without a broker.  Every operator downstream
works on either.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.schemas import LOG, RECORD_ID

LOG_COLUMNS = [f.name for f in LOG.fields]


def _topic_list(topics: str | Iterable[str] | None) -> list[str] | None:
    if topics is None:
        return None
    if isinstance(topics, str):
        return [t.strip() for t in topics.split(",") if t.strip()]
    return list(topics)


def subscribe(log: DataFrame, topics: str | Iterable[str] | None) -> DataFrame:
    """Keep the records of the given topics (a comma-separated string or a list).

    On Parquet the predicate reaches the scan as a pushed filter.
    """
    wanted = _topic_list(topics)
    if wanted is None:
        return log
    return log.where(F.col("topic").isin(wanted))


def read_log(spark: SparkSession, path: str, topics: str | Iterable[str] | None = None) -> DataFrame:
    """Bounded read of a landed log with its declared schema."""
    log = spark.read.schema(LOG).parquet(path).select(*LOG_COLUMNS)
    return subscribe(log, topics)


def read_log_stream(spark: SparkSession, folder: str, topics: str | Iterable[str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder of log segments, oldest files first."""
    reader = spark.readStream.schema(LOG).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return subscribe(reader.parquet(folder).select(*LOG_COLUMNS), topics)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str | Iterable[str],
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                      **options: str) -> DataFrame:
    """Streaming read of Kafka topics, projected to the LOG schema.

    ``starting_offsets`` is ``earliest``, ``latest`` or Kafka's per-partition
    JSON; it only seeds a new checkpoint.  ``max_offsets_per_trigger`` is a
    total per batch shared among partitions in proportion to their backlog,
    so it meets a per-partition cap only approximately.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(_topic_list(topics) or []))
              .option("startingOffsets", starting_offsets)
              .option("enable.auto.commit", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*LOG_COLUMNS)


def records(log: DataFrame) -> DataFrame:
    """One row per record: rows sharing (topic, partition, offset) are copies of one.

    A connector re-delivery lands exact copies (same key, value and
    timestamp), so keeping distinct rows of the projected columns keeps one
    per identity.  That is a hash aggregate keyed by the whole row -- binary
    payloads included, which ``dropDuplicates`` would carry through a sort
    aggregate -- and it spreads over tasks by record identity.
    """
    if not set(RECORD_ID) <= set(log.columns):
        raise ValueError("records needs topic, partition and offset")
    return log.distinct()


def land_segments(log: DataFrame, folder: str, compression: str = "snappy") -> None:
    """Append records to a landing folder as one Parquet segment per topic partition.

    Segments are laid out as ``topic=<t>/partition=<p>/`` folders; readers with
    the LOG schema take both columns from the path.  Rows are written in
    offset order within each segment.
    """
    (log.select(*LOG_COLUMNS).repartition("topic", "partition")
     .sortWithinPartitions("topic", "partition", "offset")
     .write.mode("append").option("compression", compression)
     .partitionBy("topic", "partition").parquet(folder))


def publish(records_df: DataFrame, folder: str | None = None, bootstrap_servers: str | None = None,
            topic: str | None = None) -> None:
    """Append keyed records to a topic, acknowledged by all in-sync replicas.

    With Kafka, the producer uses ``acks=all`` and the record's assigned
    ``partition`` column, when present, is passed to the sink; on the file
    transport the append is one Parquet write job, committed by Spark's output
    committer, which is the file-system form of an all-replica acknowledgement.
    """
    if bootstrap_servers:
        cols = ["key", "value"] + [c for c in ("topic", "partition") if c in records_df.columns
                                   and not (c == "topic" and topic)]
        writer = (records_df.select(*cols).write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers).option("kafka.acks", "all"))
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    if folder is None:
        raise ValueError("publish needs a folder or Kafka servers")
    records_df.write.mode("append").parquet(folder)
