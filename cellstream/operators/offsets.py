"""Consumer positions: the text offset store, the offsets table, lag and commits.

The text store keeps one snapshot per save: ``partition:offset`` items joined
by commas.  A stored offset is where reading resumes, inclusive.  The offsets
table is append-only, keyed by group, topic and partition, and the highest
``commit_id`` of a key is its current position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellstream.operators.batches import numbered


SNAPSHOT = ["group_id", "topic", "offsets", "saved_at"]
ITEM = r"^([0-9]+):([0-9]+)$"


def snapshot_items(snapshots: DataFrame) -> DataFrame:
    """One row per comma-separated item of each distinct snapshot.

    Items are trimmed; ``well_formed`` items are digits, ':', digits that fit
    an int partition and a bigint offset.  ``pos`` is the item's place in its
    snapshot, so the last item for a partition can win.
    """
    distinct = snapshots.select(*SNAPSHOT).dropDuplicates(SNAPSHOT)
    items = distinct.select(*SNAPSHOT, F.posexplode(F.split(F.col("offsets"), ",", -1)).alias("pos", "raw"))
    item = F.trim(F.col("raw"))
    partition = F.regexp_extract(item, ITEM, 1).try_cast("int")
    offset = F.regexp_extract(item, ITEM, 2).try_cast("bigint")
    return (items.withColumn("item", item)
            .withColumn("partition", F.when(item.rlike(ITEM), partition))
            .withColumn("next_offset", F.when(item.rlike(ITEM), offset))
            .withColumn("well_formed", F.col("partition").isNotNull() & F.col("next_offset").isNotNull()))


def snapshot_positions(snapshots: DataFrame) -> DataFrame:
    """Per distinct snapshot and partition it lists: the offset of its last item for the partition."""
    items = snapshot_items(snapshots).where(F.col("well_formed"))
    return (items.groupBy(*SNAPSHOT, "partition")
            .agg(F.max_by("next_offset", "pos").alias("next_offset")))


def malformed_items(snapshots: DataFrame) -> DataFrame:
    """Items that are not ``partition:offset``, with their snapshot, for quarantine."""
    return (snapshot_items(snapshots).where(~F.col("well_formed") & F.col("offsets").isNotNull()
                                            & (F.trim(F.col("offsets")) != ""))
            .select(*SNAPSHOT, "pos", F.col("raw").alias("item"),
                    F.lit("not partition:offset").alias("reason")))


def load_positions(snapshots: DataFrame) -> DataFrame:
    """Stored position per (group, topic, partition) from the newest snapshot listing it.

    Between snapshots tied in ``saved_at`` the larger offset wins.
    """
    per = snapshot_positions(snapshots)
    best = per.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("saved_at", "next_offset")).alias("b"))
    return best.select("group_id", "topic", "partition",
                       F.col("b.next_offset").alias("next_offset"), F.col("b.saved_at").alias("saved_at"))


def positions_text(positions: DataFrame) -> DataFrame:
    """Render positions as the store's text: ``p:o`` items by partition, comma-joined.

    One text per (group, topic) holds every partition of the topic, so the
    group is as large as the topic's partition count.
    """
    grouped = positions.groupBy("group_id", "topic").agg(
        F.sort_array(F.collect_list(F.struct("partition", "next_offset"))).alias("items"))
    text = F.array_join(F.transform("items", lambda x: F.concat(x["partition"].cast("string"), F.lit(":"),
                                                                 x["next_offset"].cast("string"))), ",")
    return grouped.select("group_id", "topic", text.alias("offsets"))


def parse_positions_text(df: DataFrame, text: str = "offsets") -> DataFrame:
    """Read ``p:o`` text back into (partition, next_offset) rows."""
    pairs = F.explode(F.str_to_map(F.col(text), F.lit(","), F.lit(":")))
    return (df.select(*[c for c in df.columns if c != text], pairs.alias("p", "o"))
            .select(*[c for c in df.columns if c != text], F.col("p").cast("int").alias("partition"),
                    F.col("o").cast("bigint").alias("next_offset")))


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], value: str, bucket, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row just before in ``order`` within ``keys`` (null for the first).

    Rows are ordered within coarse buckets (``bucket`` is non-decreasing in
    the order); the first row of a bucket takes the last value of the nearest
    earlier bucket, so no task has to order a whole key.
    """
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn(name, F.lag(value).over(within))
    last = b.groupBy(*keys, "_bucket").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(earlier).alias("_carry"))
    out = b.join(carry, [*keys, "_bucket"], "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_bucket", "_carry")


def regressions(snapshots: DataFrame) -> DataFrame:
    """Positions lower than the previous save of the same (group, topic, partition)."""
    per = snapshot_positions(snapshots)
    keys = ["group_id", "topic", "partition"]
    with_prev = previous_in_order(per, keys, ["saved_at", "next_offset"], "next_offset",
                                  F.date_trunc("hour", F.col("saved_at")), "previous_offset")
    return (with_prev.where(F.col("next_offset") < F.col("previous_offset"))
            .select("group_id", "topic", "partition", "saved_at", "previous_offset", "next_offset"))


def history_table(snapshots: DataFrame) -> DataFrame:
    """The text store as append-only offsets rows with ordered commit ids.

    Distinct snapshots of a (group, topic), empty ones included, are numbered
    from 0 by ``saved_at`` then by text (null first).
    """
    distinct = snapshots.select(*SNAPSHOT).dropDuplicates(SNAPSHOT)
    numbered = ordered_ids(distinct, ["group_id", "topic"], [F.col("saved_at"), F.col("offsets").asc_nulls_first()],
                           F.date_trunc("minute", F.col("saved_at")), "commit_id")
    per = snapshot_positions(snapshots)
    return (per.join(numbered, SNAPSHOT, "inner")
            .select("group_id", "topic", "partition", "next_offset", "commit_id", "saved_at"))


def ordered_ids(df: DataFrame, keys: list[str], order: list, bucket, name: str) -> DataFrame:
    """Number rows from 0 within ``keys`` in ``order``, without one task per key.

    ``bucket`` must be a coarse, non-decreasing function of the order (such
    as the minute of a timestamp).  Rows are ranked within each bucket, and
    each bucket is offset by the row count of all earlier buckets of its key.
    """
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_rank", F.row_number().over(within) - 1)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = b.join(bases, [*keys, "_bucket"])
    return out.withColumn(name, (F.col("_base") + F.col("_rank")).cast("bigint")).drop("_bucket", "_rank", "_base")


def current_positions(offsets_table: DataFrame) -> DataFrame:
    """Position per (group, topic, partition): the row with the highest commit id."""
    return (offsets_table.groupBy("group_id", "topic", "partition")
            .agg(F.max_by("next_offset", "commit_id").alias("next_offset"),
                 F.max("commit_id").alias("commit_id")))


def consumer_lag(recs: DataFrame, positions: DataFrame, groups: DataFrame) -> DataFrame:
    """End offset, clamped position, lag and unread records per group and partition.

    ``groups`` lists the (group_id, topic) pairs to report.  The per-group
    positions are small and joined to the records by size-checked broadcast.
    """
    bounds = recs.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"),
                                                     (F.max("offset") + 1).alias("end_offset"))
    pairs = groups.select("group_id", "topic").distinct().join(bounds, "topic", "inner")
    stored = positions.select("group_id", "topic", "partition", "next_offset")
    pos = (pairs.join(stored, ["group_id", "topic", "partition"], "left")
           .withColumn("position", F.least(F.greatest(F.coalesce("next_offset", "first_offset"),
                                                      F.col("first_offset")), F.col("end_offset")))
           .select("group_id", "topic", "partition", "end_offset", "position"))
    unread = (recs.select("topic", "partition", "offset").join(pos, ["topic", "partition"])
              .where(F.col("offset") >= F.col("position"))
              .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("unread")))
    return (pos.join(unread, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "end_offset", "position",
                    (F.col("end_offset") - F.col("position")).alias("lag"),
                    F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread")))


def drain_commits(starts: DataFrame, bounds: DataFrame, cap: int, group_id: str) -> DataFrame:
    """Commits of draining a backlog in capped batches, one row per (topic, batch, partition).

    Partition p with start s and last offset e has next offset
    ``min(s + (b + 1) * cap, e + 1)`` after batch b, and s if that is lower; a
    topic runs as many batches as its slowest partition needs, idle partitions
    keeping their position, even beyond the log's end.
    """
    per = (starts.join(bounds.select("topic", "partition", "last_offset"), ["topic", "partition"])
           .withColumn("need", F.ceil((F.col("last_offset") + 1 - F.col("start_offset")) / F.lit(cap))))
    runs = per.groupBy("topic").agg(F.max("need").alias("n")).where(F.col("n") > 0)
    grid = numbered(per.join(runs, "topic").select("topic", "partition", "start_offset", "last_offset", "n"),
                    F.col("n"), "batch_id")
    return grid.select(
        F.lit(group_id).alias("group_id"), "topic", "batch_id", "partition",
        F.greatest("start_offset", F.least(F.col("start_offset") + (F.col("batch_id") + 1) * F.lit(cap),
                                           F.col("last_offset") + 1)).alias("next_offset"))


def rewind(recs: DataFrame, positions: DataFrame, time: str) -> DataFrame:
    """Move positions to the first record from ``time`` on in every partition.

    ``positions`` has topic, partition and old_offset, a row per partition;
    ``recs`` has topic, partition, offset and timestamp.  Records are not in
    order of time, so older ones may follow the new position.  Returns topic,
    partition, old_offset, new_offset, and how many records are reread or
    skipped.
    """
    at = F.lit(time).cast("timestamp")
    new = recs.groupBy("topic", "partition").agg(F.coalesce(F.min(F.when(F.col("timestamp") >= at, F.col("offset"))),
                                                            F.max("offset") + 1).alias("new_offset"))
    moved = positions.join(new, ["topic", "partition"])
    number = lambda low, high: F.count(F.when((F.col("offset") >= F.col(low)) & (F.col("offset") < F.col(high)), 1))
    return (recs.select("topic", "partition", "offset").join(moved, ["topic", "partition"])
            .groupBy("topic", "partition", "old_offset", "new_offset")
            .agg(number("new_offset", "old_offset").alias("reread"), number("old_offset", "new_offset").alias("skipped")))
