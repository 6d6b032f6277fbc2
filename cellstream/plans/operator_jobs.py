"""Single-operator jobs: each runs one library operator over the whole tables.

They show every operator on its own, for users who compose their own
pipelines: subscribing, resuming, decoding, splitting, tagging, first rows,
encoding, row keys, and the cell-table writes and reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.keys import time_key_prefix
from cellstream.functions.text import decode_text, java_split
from cellstream.operators import batches, cells, messages, offsets, telemetry
from cellstream.plans.cell_jobs import cells_range_scan, changes, family_changes
from cellstream.plans.log_jobs import DEFAULT_CAP, direct_word_count, log_records
from cellstream.plans.offset_jobs import snapshots
from cellstream.plans.table_jobs import SYSTEM_TABLES
from cellstream.schemas import LOG, RECORD_ID
from cellstream.session import new_work_dir, table_path
from cellstream.sources.cell_store import CellStore, register_tables
from cellstream.sources.log import read_log
from cellstream.sources.tables import table_list as list_tables


def log_subscribe(spark: SparkSession, base: str, topics: str = "verse-feed,rack-report") -> DataFrame:
    """Every row of the topics named in a comma-separated list, read as one log."""
    return read_log(spark, table_path(base, "log_records"), topics)


def log_resume_offsets(spark: SparkSession, base: str, group_id: str = "ingest-main") -> DataFrame:
    """Records from each partition's stored position of the group (inclusive), others from their start."""
    recs = log_records(spark, base, None, ["key", "value", "timestamp"])
    stored = offsets.load_positions(snapshots(spark, base)).where(F.col("group_id") == group_id)
    starts = batches.starts_from_positions(recs, stored)
    return (batches.assign_batches(recs, 1 << 62, starts).drop("batch_id")
            .select(*[f.name for f in LOG.fields]))


def table_list(spark: SparkSession, base: str) -> DataFrame:
    """Register the system's tables in a fresh catalog database and list them."""
    database = f"tables_{uuid.uuid4().hex[:10]}"
    register_tables(spark, database, {t: table_path(base, t) for t in SYSTEM_TABLES})
    return list_tables(spark, database)


def message_values(spark: SparkSession, base: str) -> DataFrame:
    """Every record's key and value decoded as text, next to its identity."""
    return messages.message_values(log_records(spark, base, None, ["key", "value"]), keep_key=True)


def split_lines(spark: SparkSession, base: str, topics=("rack-report",)) -> DataFrame:
    """One row per line of every record (LF split, Java rules), with its line number."""
    recs = log_records(spark, base, topics, ["value"])
    return messages.split_lines(recs.select(*RECORD_ID, decode_text(F.col("value")).alias("text")))


def split_words(spark: SparkSession, base: str, topics=("verse-feed",)) -> DataFrame:
    """One row per word of every record (single-space split, Java rules), with its position."""
    recs = log_records(spark, base, topics, ["value"])
    texts = recs.select(*RECORD_ID, decode_text(F.col("value")).alias("text"))
    return texts.select(*RECORD_ID, F.posexplode(java_split(F.col("text"), " ")).alias("position", "word"))


def tag_constant_key(spark: SparkSession, base: str) -> DataFrame:
    """Every record's text under the constant key 1."""
    recs = log_records(spark, base, None, ["value"])
    return messages.tag_constant_key(recs.select(decode_text(F.col("value")).alias("text")))


def first_n(spark: SparkSession, base: str, n: int = 10, cap: int = DEFAULT_CAP) -> DataFrame:
    """The first ``n`` word counts of every capped batch, in word order."""
    counts = direct_word_count(spark, base, cap=cap)
    return messages.first_n(counts, n, "batch_id", [F.col("word")])


def record_encode(spark: SparkSession, base: str, topic: str = "port-readings") -> DataFrame:
    """Telemetry readings encoded as keyed JSON messages (key cNum, value with cNum, portid, data)."""
    recs = log_records(spark, base, [telemetry.TOPIC], ["value", "timestamp"])
    return telemetry.encode_reading(telemetry.readings(recs), topic).select("topic", "key", "value")


def time_row_key(spark: SparkSession, base: str) -> DataFrame:
    """Row key of every reading: its local second in UTC+8 followed by the port id."""
    reads = telemetry.readings(log_records(spark, base, [telemetry.TOPIC], ["value", "timestamp"]))
    return reads.select(*RECORD_ID, "ts", "portid",
                        F.concat(time_key_prefix(F.col("ts")), F.col("portid")).alias("row_key"))


def store_with(spark: SparkSession, base: str, table: str, store: CellStore | None = None) -> CellStore:
    """A store, new if none is given, in which ``table`` is created anew with its declared families and stored changes."""
    if store is None:
        database = f"cells_{uuid.uuid4().hex[:10]}"
        store = CellStore(spark, database, new_work_dir(spark, database))
    fams = cells.declared_for(family_changes(spark, base), table).collect()
    store.create_or_replace(table, [(r["family"], r["max_versions"], r["compression"]) for r in fams])
    store.put(table, changes(spark, base, table), undeclared="return")
    return store


def cells_create_or_replace(spark: SparkSession, base: str, table: str = "member_cells") -> DataFrame:
    """Create a cell table, replace it by one with its declared families and stored changes, and read that.

    The first table has another family and other cells; nothing of it remains.
    """
    database = f"cells_{uuid.uuid4().hex[:10]}"
    store = CellStore(spark, database, new_work_dir(spark, database))
    stale = changes(spark, base, table).where("op = 'put'").withColumns({"family": F.lit("stale"), "row_key": F.concat(F.lit("old-"), "row_key")})
    store.create_or_replace(table, [("stale", 1, "none")], stale)
    store_with(spark, base, table, store)
    return store.newest(table).select("row_key", "family", "qualifier", "version", "value")


def cells_add_family(spark: SparkSession, base: str, table: str = "member_cells", family: str = "ext") -> DataFrame:
    """Add a family to an existing cell table; old rows read as before and have no cells in it."""
    store = store_with(spark, base, table)
    store.add_family(table, family, 1, "none")
    return store.families(table).select(F.lit(table).alias("table_name"), "family", "max_versions", "compression")


def cells_retain_versions(spark: SparkSession, base: str, table: str = "member_cells", limit: int = 3) -> DataFrame:
    """Visible versions of the member table up to ``limit`` per cell, within each family's limit."""
    ch = cells.keep_declared(changes(spark, base, table), cells.declared_for(family_changes(spark, base), table))
    return (cells.visible_versions(ch, limit)
            .select("row_key", "family", "qualifier", "version", "value", F.col("rank").cast("int")))


def cells_put(spark: SparkSession, base: str, table: str = "member_cells") -> DataFrame:
    """Put the member change log through the store (undeclared families rejected), then read newest cells."""
    store = store_with(spark, base, table)
    return store.newest(table).select("row_key", "family", "qualifier", "version", "value")


def cells_delete_rows(spark: SparkSession, base: str, table: str = "member_cells") -> DataFrame:
    """Delete every member row that has no visible id, in all its families, then read what remains.

    The deletes are appended at a version above every stored one; the rows
    disappear from reads while their puts stay in the log.
    """
    store = store_with(spark, base, table)
    fresh = store.newest(table)
    with_id = fresh.where((F.col("family") == "id") & (F.col("qualifier") == "")).select("row_key")
    doomed = fresh.select("row_key").distinct().join(with_id, "row_key", "left_anti")
    top = store.changes(table).agg(F.max("version").alias("v"), F.max("seq").alias("s")).first()
    # Family names are table metadata; one delete marker per row and family.
    names = [r["family"] for r in store.families(table).collect()]
    deletes = doomed.select("row_key", F.explode(F.array(*[F.lit(n) for n in names])).alias("family"))
    deletes = deletes.select("row_key", "family", F.lit(None).cast("string").alias("qualifier"),
                             F.lit(int(top["v"]) + 1).cast("bigint").alias("version"),
                             F.lit(None).cast("string").alias("value"), F.lit("delete").alias("op"),
                             (F.lit(int(top["s"]) + 1) + F.monotonically_increasing_id()).alias("seq"))
    store.put(table, deletes)
    return store.newest(table).select("row_key", "family", "qualifier", "version", "value")


def cells_select_columns(spark: SparkSession, base: str) -> DataFrame:
    """Newest visible bd:out cells over all keys; rows without the column are left out."""
    return cells_range_scan(spark, base, None, None, (("bd", "out"),))
