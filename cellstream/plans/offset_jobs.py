"""Jobs over stored consumer positions: loading, rendering, history, lag, commits and resumed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.text import decode_text
from cellstream.operators import batches, messages, offsets
from cellstream.plans.log_jobs import ALL_TOPICS, DEFAULT_CAP, log_records, print_batches
from cellstream.schemas import RECORD_ID, SNAPSHOTS
from cellstream.session import new_work_dir, table_path
from cellstream.sources.log import _topic_list
from cellstream.sources.tables import append_new, read_if_exists, written
from cellstream.streaming.jobs import commit_positions, next_commit_id


def snapshots(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(SNAPSHOTS).parquet(table_path(base, "offset_snapshots"))


def offsets_load(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Each group's stored position per topic and partition from the offset snapshots.

    Malformed items are written with their snapshot to ``quarantine`` (a new
    folder under the checkpoint root when omitted).
    """
    snaps = snapshots(spark, base)
    quarantine = quarantine or new_work_dir(spark, "offsets_quarantine")
    offsets.malformed_items(snaps).write.mode("append").parquet(quarantine)
    return offsets.load_positions(snaps)


def offsets_snapshot_text(spark: SparkSession, base: str) -> DataFrame:
    """Stored positions rendered back as ``partition:offset`` text per group and topic."""
    return offsets.positions_text(offsets.load_positions(snapshots(spark, base)))


def offset_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Saves whose position moved backwards, which replays records already processed."""
    return offsets.regressions(snapshots(spark, base))


def offsets_history_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Move the text store into an append-only offsets table; reloading adds nothing.

    The table is written at ``target`` (a new folder under the checkpoint root
    when omitted) and the full table is returned.
    """
    target = target or new_work_dir(spark, "offsets_table")
    rows = offsets.history_table(snapshots(spark, base))
    append_new(spark, rows, target, ["group_id", "topic", "partition", "commit_id"])
    return spark.read.parquet(target)


def group_starts(spark: SparkSession, base: str, recs: DataFrame, group_id: str, topics,
                 positions_table: str | None = None) -> DataFrame:
    """Where a group's next run starts in every partition: by the offsets table, else by the snapshots."""
    stored = offsets.load_positions(snapshots(spark, base)).where(F.col("group_id") == group_id)
    table = read_if_exists(spark, positions_table) if positions_table else None
    if table is not None:
        # Partitions that the table doesn't have yet start from the snapshots.
        committed = (offsets.current_positions(table).where(F.col("group_id") == group_id)
                     .select("topic", "partition", F.col("next_offset").alias("committed")))
        stored = (stored.join(committed, ["topic", "partition"], "full")
                  .select("topic", "partition", F.coalesce("committed", "next_offset").alias("next_offset")))
    wanted = _topic_list(topics)
    if wanted is not None:
        stored = stored.where(F.col("topic").isin(wanted))
    return batches.starts_from_positions(recs, stored)


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each group is behind the end of every partition of the topics it reads."""
    snaps = snapshots(spark, base)
    recs = log_records(spark, base)
    return offsets.consumer_lag(recs, offsets.load_positions(snaps), snaps.select("group_id", "topic"))


def offsets_commit(spark: SparkSession, base: str, group_id: str = "ingest-main", topics=ALL_TOPICS,
                   cap: int = DEFAULT_CAP, positions_table: str | None = None) -> DataFrame:
    """Commits of draining the backlog from the group's position in capped batches.

    They are appended to the offsets table at ``positions_table`` (a new one
    under the checkpoint root when omitted), one commit id per batch, so a
    later run starts after them.
    """
    positions_table = positions_table or new_work_dir(spark, f"positions_{group_id}")
    recs = log_records(spark, base, topics)
    starts = group_starts(spark, base, recs, group_id, topics, positions_table)
    commits = written(offsets.drain_commits(starts, batches.partition_bounds(recs), cap, group_id), "commits")
    _commit_batches(spark, commits, positions_table)
    return commits


def _commit_batches(spark: SparkSession, commits: DataFrame, positions_table: str) -> None:
    """Append every batch's positions to the offsets table, numbered on from its last commit id."""
    (commits.select("group_id", "topic", "partition", "next_offset",
                    (F.col("batch_id") + next_commit_id(spark, positions_table)).alias("commit_id"))
     .write.mode("append").parquet(positions_table))


def group_word_count(spark: SparkSession, base: str, group_id: str = "wc-direct", topics=("verse-feed",),
                     cap: int = DEFAULT_CAP, positions_table: str | None = None, show: int = 10) -> DataFrame:
    """Per-batch word counts over only the records the group has not read yet.

    The group's position is read from the offsets table at ``positions_table``
    when it has one (else from the snapshots), and the position after the run
    is appended there, so a later run reads only newer records; without a
    table a new one is made under the checkpoint root.  The first ``show``
    rows of every batch are printed.
    """
    positions_table = positions_table or new_work_dir(spark, f"positions_{group_id}")
    # Record identities only: starts and new positions need offsets, not payloads.
    ids = log_records(spark, base, topics, ["offset"])
    # Fixed before this run's positions are appended, so tasks recomputed after
    # an executor loss still start where this run started.
    starts = written(group_starts(spark, base, ids, group_id, topics, positions_table), f"starts_{group_id}")
    batched = batches.assign_batches(log_records(spark, base, topics, ["value"]), cap, starts)
    words = messages.split_words(batched.select("batch_id", decode_text(F.col("value")).alias("text")))
    # Counted and written before the new positions are stored: a run that
    # fails before its commit is read again in full by the next one.
    counts = written(messages.word_counts(words, ["batch_id"]), f"word_counts_{group_id}")
    commit_positions(batches.assign_batches(ids, cap, starts), group_id, positions_table)
    if show:
        print_batches(counts, show)
    return counts


def managed_offset_ingest(spark: SparkSession, base: str, group_id: str = "ingest-main", topics=ALL_TOPICS,
                          cap: int = DEFAULT_CAP, positions_table: str | None = None,
                          tagged: str | None = None) -> DataFrame:
    """Lines of every record read from the group's stored positions, in capped batches.

    The texts under a constant key are appended at ``tagged``.  After both
    outputs the new positions are appended to the offsets table at
    ``positions_table``, so a later run reads only newer records and a failed
    one is read again.  Both are new folders under the checkpoint root when omitted.
    """
    lines, texts = _managed_ingest(spark, base, group_id, topics, cap, positions_table, tagged)
    return lines


def managed_offset_ingest_side_output(spark: SparkSession, base: str, group_id: str = "ingest-main",
                                      topics=ALL_TOPICS, cap: int = DEFAULT_CAP, positions_table: str | None = None,
                                      tagged: str | None = None) -> DataFrame:
    """The side output of ``managed_offset_ingest``: every record read, with the constant key 1 and its whole text.

    Holds all that was ever appended at ``tagged``, once each: a run that
    failed before its commit is read again, and its records are the same.
    """
    lines, texts = _managed_ingest(spark, base, group_id, topics, cap, positions_table, tagged)
    return texts.dropDuplicates(RECORD_ID)


def _managed_ingest(spark: SparkSession, base: str, group_id: str, topics, cap: int, positions_table: str | None,
                    tagged: str | None) -> tuple[DataFrame, DataFrame]:
    """Write lines and constant-keyed texts, then commit; returns both as written."""
    tagged = tagged or new_work_dir(spark, f"tagged_{group_id}")
    positions_table = positions_table or new_work_dir(spark, f"positions_{group_id}")
    ids = log_records(spark, base, topics, ["offset"])
    starts = written(group_starts(spark, base, ids, group_id, topics, positions_table), f"starts_{group_id}")
    batched = batches.assign_batches(log_records(spark, base, topics, ["value"]), cap, starts)
    texts = batched.select("topic", "partition", "offset", "batch_id", decode_text(F.col("value")).alias("text"))
    lines = written(messages.split_lines(texts).select("topic", "partition", "offset", "batch_id", "line_no", "line"),
                    f"lines_{group_id}")
    (texts.select("topic", "partition", "offset", "batch_id", F.lit(1).alias("key"), "text")
     .write.mode("append").parquet(tagged))
    _commit_batches(spark, offsets.drain_commits(starts, batches.partition_bounds(ids), cap, group_id), positions_table)
    return lines, spark.read.parquet(tagged)


def standalone_group_consume(spark: SparkSession, base: str, group_id: str = "line-echo",
                             topic: str = "verse-feed", positions_table: str | None = None) -> DataFrame:
    """Every new message of the topic for the group, between fixed markers.

    With ``positions_table`` the lines are written first and the group's
    position is committed there after them, so a failed run is read again.
    """
    ids = log_records(spark, base, [topic], ["offset"])
    starts = group_starts(spark, base, ids, group_id, [topic], positions_table)
    if positions_table:
        starts = written(starts, f"starts_{group_id}")
    fresh = batches.assign_batches(log_records(spark, base, [topic], ["value"]), 1 << 62, starts)
    marker = messages.GROUP_MARKER
    lines = fresh.select("partition", "offset",
                         messages.prefixed(decode_text(F.col("value")), marker, marker).alias("line"))
    if positions_table:
        lines = written(lines, f"lines_{group_id}")
        commit_positions(batches.assign_batches(ids, 1 << 62, starts), group_id, positions_table)
    return lines


def resume_from_offsets_table(spark: SparkSession, base: str, positions_table: str, group_id: str = "ingest-main", topics=ALL_TOPICS,
                              cap: int = DEFAULT_CAP, most_batches: int | None = None) -> DataFrame:
    """Read a group's next records in capped batches, planned from the offsets table at ``positions_table`` alone.

    No checkpoint is needed.  Every partition goes on from the position with
    the group's highest commit id, and a topic's batches are numbered on from
    its own highest one.  Positions are those of the plan, not of the records
    found, so neither gaps in the offsets nor the number of runs shift a batch.
    Records are written before the positions are appended; a run that fails in
    between is planned again in the same way.  At most ``most_batches`` batches
    per topic are read.  Returns topic, partition, offset and commit_id.
    """
    recs = log_records(spark, base, topics, ["offset"])
    stored = spark.read.parquet(positions_table).where(F.col("group_id") == group_id)
    starts = written(batches.starts_from_positions(recs, offsets.current_positions(stored)), f"starts_{group_id}")
    last = written(stored.groupBy("topic").agg(F.max("commit_id").alias("last_id")), f"commits_{group_id}")
    some = F.lit(True) if most_batches is None else F.col("batch_id") < most_batches

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.where(some).join(last, "topic", "left").withColumn(
            "commit_id", F.coalesce(F.col("last_id"), F.lit(-1)) + 1 + F.col("batch_id"))

    found = written(numbered(batches.assign_batches(recs, cap, starts)).select(*RECORD_ID, "commit_id"), f"resumed_{group_id}")
    commits = numbered(offsets.drain_commits(starts, batches.partition_bounds(recs), cap, group_id))
    (commits.select("group_id", "topic", "partition", "next_offset", "commit_id", F.current_timestamp().alias("saved_at"))
     .write.mode("append").parquet(positions_table))
    return found


def offsets_table_resume(spark: SparkSession, base: str, group_id: str = "ingest-main", topics=ALL_TOPICS,
                         cap: int = DEFAULT_CAP, first_batches: int = 1) -> DataFrame:
    """Read a group's backlog in two runs that share nothing but the offsets table: which commit and run read each record.

    The first run stops after ``first_batches`` batches per topic.
    """
    table = new_work_dir(spark, "offsets_table")
    offsets_history_table(spark, base, table)
    first = resume_from_offsets_table(spark, base, table, group_id, topics, cap, first_batches)
    second = resume_from_offsets_table(spark, base, table, group_id, topics, cap)
    return first.withColumn("run", F.lit(1)).unionByName(second.withColumn("run", F.lit(2)))


def group_rewind_to_time(spark: SparkSession, base: str, group_id: str = "ingest-main", time: str = "2026-03-08 00:00:00+00:00",
                         positions_table: str | None = None) -> DataFrame:
    """Move a group's positions to the first record from ``time`` on, and report what is reread or skipped.

    The new positions are appended to the offsets table at ``positions_table``
    under the next commit id; earlier commits stay.  A new table, when it is
    omitted, first takes the history of the snapshots.
    """
    snaps = snapshots(spark, base).where(F.col("group_id") == group_id)
    if positions_table is None:
        positions_table, stored = new_work_dir(spark, "offsets_table"), offsets.load_positions(snaps)
        offsets_history_table(spark, base, positions_table)
    else:
        stored = offsets.current_positions(spark.read.parquet(positions_table)).where(F.col("group_id") == group_id)
    recs = log_records(spark, base, None, ["timestamp"])
    lag = offsets.consumer_lag(recs, stored, snaps.select("group_id", "topic"))
    old = lag.select("topic", "partition", F.col("position").alias("old_offset"))
    moved = written(offsets.rewind(recs, old, time), f"rewound_{group_id}")
    commit_id = next_commit_id(spark, positions_table)
    (moved.select(F.lit(group_id).alias("group_id"), "topic", "partition", F.col("new_offset").alias("next_offset"),
                  F.lit(commit_id).cast("bigint").alias("commit_id"), F.current_timestamp().alias("saved_at"))
     .write.mode("append").parquet(positions_table))
    return moved
