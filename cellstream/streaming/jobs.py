"""Streaming jobs over a log stream (``schemas.LOG`` rows from Kafka or landed segments).

Each job takes the source stream, its output folders and its own checkpoint
folder, runs with ``runner.run`` and writes every micro-batch with an
idempotent sink.  Record copies (same topic, partition and offset) are
dropped by the ranges of offsets seen (``copies.first_copies``), which live in
the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from cellstream.functions.text import decode_text
from cellstream.operators import messages, rack_reports, telemetry
from cellstream.schemas import CHANGES, RECORD_ID
from cellstream.sources.cell_store import CellStore
from cellstream.sources.tables import read_if_exists
from cellstream.streaming import sinks
from cellstream.streaming.copies import first_copies
from cellstream.streaming.runner import Hook, call, run, start

# Called as writer(records, call_id); yields the record batches that it has written.
PartitionWriter = Callable[[Iterator[pa.RecordBatch], str], Iterator[pa.RecordBatch]]


def echo(source: DataFrame, sink: str, checkpoint: str, prefix: str = messages.ECHO_PREFIX,
         trigger: str | None = None, hook: Hook = None, show: int = 0):
    """Every message with a fixed prefix, delivered batch by batch."""
    lines = first_copies(source, "value").select(*RECORD_ID, messages.prefixed(decode_text(F.col("value")), prefix).alias("line"))

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        sinks.write_batch(df, sink, batch_id)
        if show:
            sinks.print_first(df.select("line"), show)
        call(hook, "end", batch_id)

    return run(lines, checkpoint, batch, trigger)


def line_echo(source: DataFrame, sink: str, checkpoint: str, trigger: str | None = None, hook: Hook = None):
    """Every line of every message (LF split, Java rules) with its record identity and line number."""
    texts = first_copies(source, "value").select(*RECORD_ID, decode_text(F.col("value")).alias("text"))
    lines = messages.split_lines(texts)

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        sinks.write_batch(df, sink, batch_id)
        call(hook, "end", batch_id)

    return run(lines, checkpoint, batch, trigger)


def copy_records(source: DataFrame, sink: str, checkpoint: str, summary: str | None = None,
                 trigger: str | None = None, hook: Hook = None, keyed: bool = False):
    """Copy records to a sink, exactly once across stops and restarts.

    Two outputs per batch -- the records and, optionally, a per-partition
    summary -- both keyed by batch id; the checkpoint commit follows them.
    With ``keyed`` the records are inserted by record identity instead
    (``sinks.unseen_records``), which stays exactly-once even when the
    checkpoint is lost and the stream starts over, and needs no streaming state.
    """
    recs = source if keyed else first_copies(source, "key", "value", "timestamp")

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        df = df.dropDuplicates(RECORD_ID).persist() if keyed else df.persist()
        if keyed:
            sinks.append_records(sinks.unseen_records(df, sink), sink)
        else:
            sinks.write_batch(df, sink, batch_id)
        call(hook, "output", batch_id)
        if summary:
            per = df.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"),
                                                      F.min("offset").alias("from_offset"),
                                                      (F.max("offset") + 1).alias("until_offset"))
            sinks.write_batch(per, summary, batch_id)
        df.unpersist()
        call(hook, "end", batch_id)

    return run(recs, checkpoint, batch, trigger)


def unique_texts(source: DataFrame, target: str, checkpoint: str, trigger: str | None = None,
                 hook: Hook = None):
    """Insert each distinct message text into a target keyed by the text; replays add nothing."""
    texts = source.where(F.col("value").isNotNull()).select(decode_text(F.col("value")).alias("msg"))

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        sinks.insert_absent(df, target, ["msg"])
        call(hook, "end", batch_id)

    return run(texts, checkpoint, batch, trigger)


def batch_word_count(source: DataFrame, sink: str, checkpoint: str, trigger: str | None = None,
                     hook: Hook = None, show: int = 10):
    """Word counts within each micro-batch; counts never carry over to the next batch.

    Up to ``show`` rows of every batch are printed, the only rows that reach
    the driver.
    """
    texts = first_copies(source, "value").select(decode_text(F.col("value")).alias("text"))
    words = messages.split_words(texts)

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        counts = sinks.with_batch(messages.word_counts(df), batch_id)
        if show:
            # Printed rows come from the same counts as the written ones, computed once.
            counts = counts.persist()
        sinks.write_batch(counts.drop("batch_id"), sink, batch_id)
        if show:
            sinks.print_first(counts.orderBy("word"), show, f"batch {batch_id}")
            counts.unpersist()
        call(hook, "end", batch_id)

    return run(words, checkpoint, batch, trigger)


def running_word_count(source: DataFrame, sink: str, checkpoint: str, trigger: str | None = None,
                       hook: Hook = None, fold: int = 100):
    """Word counts accumulated across batches in checkpointed state.

    Each batch writes the words whose totals changed; ``latest_totals`` reads
    the current totals back.  Every ``fold`` batches the current totals are
    saved, so that reading them takes the later batches only.  Record copies
    are dropped by Spark's own de-duplication, which alone can come before an
    aggregate in update mode.
    """
    texts = source.dropDuplicates(RECORD_ID).select(decode_text(F.col("value")).alias("text"))
    counts = messages.word_counts(messages.split_words(texts))

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        sinks.write_batch(df, sink, batch_id)
        sinks.fold_batches(df.sparkSession, sink, ["word"], batch_id, fold)
        call(hook, "end", batch_id)

    return run(counts, checkpoint, batch, trigger, output_mode="update")


def latest_totals(spark: SparkSession, sink: str, key: list[str], value: str = "n") -> DataFrame:
    """Current value per key from update-mode batches: the one written by the latest batch."""
    return sinks.current_rows(spark, sink, key).select(*key, value)


def windowed_word_count(source: DataFrame, sink: str, checkpoint: str, window: str = "1 minute",
                        watermark: str = "10 minutes", trigger: str | None = None, hook: Hook = None):
    """Word counts per event-time window of producer time; records later than the watermark are dropped.

    Windows are emitted once, when the watermark passes their end.
    """
    timed = source.withWatermark("timestamp", watermark).dropDuplicates([*RECORD_ID, "timestamp"])
    words = messages.split_words(timed.select("timestamp", decode_text(F.col("value")).alias("text")))
    counts = (words.groupBy(F.window("timestamp", window).alias("window"), "word")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "word", "n"))

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        sinks.write_batch(df, sink, batch_id)
        call(hook, "end", batch_id)

    return run(counts, checkpoint, batch, trigger, output_mode="append")


def latest_reading_per_port(source: DataFrame, sink: str, checkpoint: str, trigger: str | None = None,
                            hook: Hook = None, fold: int = 100):
    """Keep the latest reading of every (cnum, portid) as state; each batch writes changed keys.

    Every ``fold`` batches the current readings are saved for ``current_readings``.
    """
    reads = telemetry.readings(source.where(F.col("topic") == telemetry.TOPIC))
    best = reads.groupBy("cnum", "portid").agg(F.max(F.struct("ts", "partition", "offset", "data")).alias("b"))

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        sinks.write_batch(df, sink, batch_id)
        sinks.fold_batches(df.sparkSession, sink, ["cnum", "portid"], batch_id, fold)
        call(hook, "end", batch_id)

    return run(best, checkpoint, batch, trigger, output_mode="update")


def current_readings(spark: SparkSession, sink: str) -> DataFrame:
    """The table kept by ``latest_reading_per_port``: newest state per port."""
    best = sinks.current_rows(spark, sink, ["cnum", "portid"])
    return best.select("cnum", "portid", F.col("b.data").alias("data"), F.col("b.ts").alias("ts"),
                       F.col("b.partition").alias("partition"), F.col("b.offset").alias("offset"))


def _cells_from(source: DataFrame, topic: str, puts: Callable[[DataFrame], DataFrame], rejects: Callable[[DataFrame], DataFrame],
                store: CellStore, table: str, quarantine: str, checkpoint: str, trigger: str | None, hook: Hook,
                rows: tuple[Callable[[DataFrame], DataFrame], str] | None = None,
                prepare: Callable[[DataFrame], DataFrame] = lambda df: df):
    recs = first_copies(source.where(F.col("topic") == topic), "value", "timestamp")

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        # Messages are parsed once for the checks and the writes that follow.
        df = prepare(df).persist()
        changes = puts(df).select(*[f.name for f in CHANGES.fields]).persist()
        store.append_once(table, changes, topic, checkpoint, batch_id)
        changes.unpersist()
        call(hook, "output", batch_id)
        if rows:
            sinks.write_batch(rows[0](df), rows[1], batch_id)
        sinks.write_batch(rejects(df), quarantine, batch_id)
        df.unpersist()
        call(hook, "end", batch_id)

    return run(recs, checkpoint, batch, trigger)


def telemetry_cells(source: DataFrame, store: CellStore, table: str, quarantine: str, checkpoint: str,
                    trigger: str | None = None, hook: Hook = None):
    """Append readings to a cell table as bd:in puts under time-and-port keys, once each; other records are quarantined.

    A reading is added once even when the stream is run again without its checkpoint.
    """
    return _cells_from(source, telemetry.TOPIC, lambda df: telemetry.reading_puts(telemetry.checked_readings(df)),
                       telemetry.checked_rejects, store, table, quarantine, checkpoint, trigger, hook, prepare=telemetry.checked)


def rack_report_cells(source: DataFrame, store: CellStore, table: str, readings: str, quarantine: str, checkpoint: str,
                      trigger: str | None = None, hook: Hook = None):
    """Append the readings of rack reports to a cell table as bd:in and bd:out, once each.

    Typed readings, one per port element, are written under ``readings``, and records that are no reports under ``quarantine``.
    """
    return _cells_from(source, rack_reports.TOPIC, lambda df: rack_reports.report_puts(rack_reports.port_readings(df)),
                       rack_reports.rejects, store, table, quarantine, checkpoint, trigger, hook, (rack_reports.port_readings, readings))


def partition_writes(source: DataFrame, writer: PartitionWriter, receipts: str, checkpoint: str,
                     interval: str = "10 seconds", hook: Hook = None) -> StreamingQuery:
    """Start a stream that hands every batch to ``writer``, called once per partition on the executors.

    The writer gets the partition's records as Arrow batches (topic,
    partition, offset, msg) and an id of the call; a retried call has the same
    id.  It yields a batch for every batch of records that it has written, and
    these receipts are stored with ``batch_id`` and ``call_id`` under
    ``receipts``.  Records with a receipt are not handed out again, whether
    they come as copies or in a replayed batch; so no streaming state is kept.
    A batch starts at each ``interval`` until the returned query is stopped.
    """
    texts = source.select(*RECORD_ID, decode_text(F.col("value")).alias("msg"))
    schema = StructType([*texts.schema.fields, StructField("call_id", StringType())])

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        fresh = sinks.unseen_records(df.dropDuplicates(RECORD_ID), receipts)

        def write(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            call_id = f"{batch_id}-{TaskContext.get().partitionId()}"
            for done in writer(records, call_id):
                yield done.append_column("call_id", pa.array([call_id] * done.num_rows, pa.string()))

        sinks.append_records(sinks.with_batch(fresh.mapInArrow(write, schema), batch_id), receipts)
        call(hook, "end", batch_id)

    return start(texts, checkpoint, batch, interval)


def batch_sizes(source: DataFrame, sink: str, checkpoint: str, trigger: str | None = None, hook: Hook = None,
                until_read: bool = False):
    """Records per micro-batch of a capped live stream."""
    recs = first_copies(source)

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        sinks.write_batch(df.agg(F.count(F.lit(1)).alias("records")), sink, batch_id)
        call(hook, "end", batch_id)

    return run(recs, checkpoint, batch, trigger, until_read=until_read)


def from_positions(source: DataFrame, positions: DataFrame) -> DataFrame:
    """Resume each partition at a stored position, inclusive; unknown partitions from their start.

    ``positions`` (topic, partition, next_offset) has one row per partition;
    adaptive execution broadcasts it where it is small.
    """
    return (source.join(positions.select("topic", "partition", "next_offset"), ["topic", "partition"], "left")
            .where(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0)))
            .drop("next_offset"))


def first_start_positions(spark: SparkSession, existing: DataFrame, store: str, mode: str = "latest") -> DataFrame:
    """Positions a new reader starts from, recorded once at its first start.

    ``latest`` starts each partition at its current end, ``earliest`` at its
    beginning.  Later starts read the recorded positions, so a restart does
    not skip records appended in between.
    """
    recorded = read_if_exists(spark, store)
    if recorded is not None:
        return recorded
    if mode == "latest":
        pos = existing.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    elif mode == "earliest":
        pos = existing.groupBy("topic", "partition").agg(F.lit(0).cast("bigint").alias("next_offset")).limit(0)
    else:
        raise ValueError("mode is 'latest' or 'earliest'")
    pos.write.mode("errorifexists").parquet(store)
    return spark.read.parquet(store)


def next_commit_id(spark: SparkSession, offsets_table: str) -> int:
    """One more than the largest commit id in the offsets table; 0 for a new table."""
    table = read_if_exists(spark, offsets_table)
    last = None if table is None else table.agg(F.max("commit_id")).first()[0]
    return 0 if last is None else last + 1


def commit_positions(df: DataFrame, group_id: str, offsets_table: str) -> None:
    """Append each partition's next offset after ``df`` to the offsets table.

    Commit ids continue from the table's maximum, so a new checkpoint never
    reuses them; partitions without rows keep their earlier position.
    """
    commit_id = next_commit_id(df.sparkSession, offsets_table)
    (df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
     .select(F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset",
             F.lit(commit_id).cast("bigint").alias("commit_id"))
     .write.mode("append").parquet(offsets_table))


def group_consume(source: DataFrame, group_id: str, sink: str, offsets_table: str, checkpoint: str,
                  marker: str = messages.GROUP_MARKER, trigger: str | None = "1 second", hook: Hook = None,
                  timeout_s: float | None = None, until_read: bool = False):
    """Consume as a named group: emit each message between markers, commit the position every batch.

    Start the source with ``from_positions`` over the group's current
    positions so a later run begins after the last committed record.
    """
    recs = first_copies(source, "value")

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        df.persist()
        lines = df.select("topic", "partition", "offset",
                          messages.prefixed(decode_text(F.col("value")), marker, marker).alias("line"))
        sinks.write_batch(lines, sink, batch_id)
        call(hook, "output", batch_id)
        commit_positions(df, group_id, offsets_table)
        df.unpersist()
        call(hook, "end", batch_id)

    return run(recs, checkpoint, batch, trigger, timeout_s=timeout_s, until_read=until_read)


def managed_ingest(source: DataFrame, group_id: str, lines_sink: str, tagged_sink: str, offsets_table: str,
                   checkpoint: str, trigger: str | None = None, hook: Hook = None):
    """Per batch: lines, constant-keyed values, then each partition's next offset committed.

    Commits go to the append-only offsets table after both outputs; commit
    ids continue from the table's maximum, so a new checkpoint does not
    reuse them.
    """
    recs = first_copies(source, "value")

    def batch(df: DataFrame, batch_id: int) -> None:
        call(hook, "start", batch_id)
        df.persist()
        texts = df.select("topic", "partition", "offset", decode_text(F.col("value")).alias("text"))
        sinks.write_batch(messages.split_lines(texts), lines_sink, batch_id)
        sinks.write_batch(messages.tag_constant_key(texts), tagged_sink, batch_id)
        call(hook, "output", batch_id)
        commit_positions(df, group_id, offsets_table)
        df.unpersist()
        call(hook, "end", batch_id)

    return run(recs, checkpoint, batch, trigger)
