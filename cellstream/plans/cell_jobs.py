"""Jobs over the wide-column change logs: typed views, reads, compaction and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.keys import DEFAULT_ZONE, key_port, local_time_bound
from cellstream.functions.numbers import double_to_text
from cellstream.operators import cell_views, cells, profile_copy
from cellstream.schemas import CHANGES, FAMILY_CHANGES
from cellstream.session import new_work_dir, table_path
from cellstream.sources.cell_store import CODECS
from cellstream.sources.tables import append_new

CELL_TABLES = ("bandwidth_cells", "member_cells")
# Version of the bulk writes: 2026-03-20 00:00 UTC in epoch milliseconds.
DEFAULT_WRITE_VERSION = 1773964800000
# The as-of read's default time: 2026-03-08 00:00 UTC in epoch milliseconds.
DEFAULT_AS_OF = 1772928000000


def changes(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(table_path(base, table))


def family_changes(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(FAMILY_CHANGES).parquet(table_path(base, "family_changes"))


def declared(spark: SparkSession, base: str, table: str) -> DataFrame:
    return cells.declared_for(family_changes(spark, base), table)


def resolved_changes(spark: SparkSession, base: str, table: str, where=None) -> DataFrame:
    """Changes of declared families only, optionally pre-filtered (row keys, families, versions)."""
    ch = changes(spark, base, table)
    if where is not None:
        ch = ch.where(where)
    return cells.keep_declared(ch, declared(spark, base, table))


def newest(spark: SparkSession, base: str, table: str, where=None) -> DataFrame:
    return cells.newest_cells(resolved_changes(spark, base, table, where))


def cells_to_table(spark: SparkSession, base: str, view: str = "bandwidth_typed") -> DataFrame:
    """Newest bandwidth cells as typed rows, registered as a SQL view."""
    rows = cell_views.bandwidth_rows(newest(spark, base, "bandwidth_cells", F.col("family") == "bd"))
    rows.createOrReplaceTempView(view)
    return rows


def member_profile_table(spark: SparkSession, base: str, view: str = "member_profile") -> DataFrame:
    """Newest member cells as typed profiles, registered as a SQL view."""
    rows = cell_views.member_rows(newest(spark, base, "member_cells",
                                         F.col("family").isin("id", "address", "info")))
    rows.createOrReplaceTempView(view)
    return rows


def cells_as_of_time(spark: SparkSession, base: str, table: str = "bandwidth_cells",
                     as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The table as it stood at ``as_of``: only changes with version <= as_of count."""
    return (newest(spark, base, table, F.col("version") <= F.lit(as_of))
            .select("row_key", "family", "qualifier", "version", "value"))


def cells_visible_versions(spark: SparkSession, base: str, table: str = "bandwidth_cells",
                           limit: int = 1) -> DataFrame:
    """Visible versions of every cell, newest first, up to min(limit, family limit)."""
    return (cells.visible_versions(resolved_changes(spark, base, table), limit)
            .select("row_key", "family", "qualifier", "version", "value", F.col("rank").cast("int")))


def cells_compact(spark: SparkSession, base: str, table: str = "bandwidth_cells",
                  target: str | None = None) -> DataFrame:
    """Rewrite a change log into the smallest log that reads the same, at a new location.

    Each family is stored in its own partition, gzip-compressed where its
    definition says ``gz``.  Families sharing a codec are compacted and
    written together; the family filter reaches the scan, so every pass reads
    only its own families and nothing is read or computed twice.  Returns the
    rewritten log read back.
    """
    target = target or new_work_dir(spark, f"{table}_compacted")
    # Family definitions are table metadata (one row per family); their limits
    # become literals of the plan and their codecs pick the write of each family.
    defs = declared(spark, base, table).select("family", "max_versions", "compression").collect()
    limits = sorted({1 if r["max_versions"] is None else r["max_versions"] for r in defs})
    codec_of = {r["family"]: CODECS.get(r["compression"], CODECS["none"]) for r in defs}
    for codec in sorted(set(codec_of.values())):
        names = sorted(family for family, own in codec_of.items() if own == codec)
        part = cells.compact(resolved_changes(spark, base, table, F.col("family").isin(names)), limits)
        part.write.mode("append").option("compression", codec).partitionBy("family").parquet(target)
    return spark.read.schema(CHANGES).parquet(target).select(*[f.name for f in CHANGES.fields])


def cells_reject_undeclared(spark: SparkSession, base: str) -> DataFrame:
    """Writes of both cell tables to families not declared for their table, one per seq."""
    fc = family_changes(spark, base)
    out = None
    for table in CELL_TABLES:
        bad = (cells.undeclared(changes(spark, base, table), cells.existing_families(fc, table))
               .dropDuplicates(["seq"])
               .select(F.lit(table).alias("table_name"), "seq", "row_key", "family", "qualifier", "version", "op"))
        out = bad if out is None else out.unionByName(bad)
    return out


def cells_deleted_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows with puts in declared families that row deletes now hide completely."""
    out = None
    for table in CELL_TABLES:
        ch = resolved_changes(spark, base, table)
        written = ch.where(F.col("op") == "put").select("row_key").distinct()
        alive = cells.newest_cells(ch).select("row_key").distinct()
        gone = written.join(alive, "row_key", "left_anti").select(F.lit(table).alias("table_name"), "row_key")
        out = gone if out is None else out.unionByName(gone)
    return out


def cells_get(spark: SparkSession, base: str, keys: DataFrame | None = None) -> DataFrame:
    """bd:in and bd:out text for each requested key; missing keys and cells are null.

    Changes are first semi-joined to the keys so only requested rows are resolved.
    """
    if keys is None:
        keys = spark.read.parquet(table_path(base, "port_bandwidth")).select("row_key").distinct()
    ch = changes(spark, base, "bandwidth_cells").where(F.col("family") == "bd")
    ch = ch.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    fresh = cells.newest_cells(cells.keep_declared(ch, declared(spark, base, "bandwidth_cells")))
    return cell_views.fetch(fresh, keys, cell_views.BANDWIDTH_CELLS)


def _key_range(start: str | None, stop: str | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cond


def _scan_filters(start: str | None, stop: str | None, columns) -> tuple[Column, Column]:
    """The changes that a scan must read, row deletes included, and the cells that it returns."""
    wanted = F.lit(False)
    for family, qualifier in columns:
        wanted = wanted | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    families = sorted({family for family, _ in columns})
    return _key_range(start, stop) & F.col("family").isin(families) & (F.col("qualifier").isNull() | wanted), wanted


def cells_range_scan(spark: SparkSession, base: str, start: str | None = "20260305",
                     stop: str | None = "20260307", columns=(("bd", "in"),)) -> DataFrame:
    """Visible cells of the chosen columns for keys in [start, stop), in key order.

    Key bounds and families reach the Parquet scan; row deletes of those
    families are kept until the deletes are applied, then the column filter runs.
    """
    needed, wanted = _scan_filters(start, stop, columns)
    fresh = newest(spark, base, "bandwidth_cells", needed).where(wanted)
    return (fresh.select("row_key", "family", "qualifier", "version", "value")
            .orderBy("row_key", "family", "qualifier"))


def cells_scan_versions(spark: SparkSession, base: str, start: str | None = "20260305",
                        stop: str | None = "20260307", columns=(("bd", "in"),), limit: int = 3) -> DataFrame:
    """Up to ``limit`` visible versions of each chosen cell for keys in [start, stop), in key order, newest first.

    A family's own version limit holds too.  The scan is filtered as in ``cells_range_scan``.
    """
    needed, wanted = _scan_filters(start, stop, columns)
    shown = cells.visible_versions(resolved_changes(spark, base, "bandwidth_cells", needed), limit).where(wanted)
    return (shown.select("row_key", "family", "qualifier", "version", "value", F.col("rank").cast("int"))
            .orderBy("row_key", "family", "qualifier", "rank"))


def bandwidth_time_range_query(spark: SparkSession, base: str, start_local: str = "2026-03-05 00:00:00",
                               stop_local: str = "2026-03-07 00:00:00", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Typed readings for a local-time window, read through row-key bounds built from it."""
    cond = _key_range(local_time_bound(start_local), local_time_bound(stop_local)) & (F.col("family") == "bd")
    return cell_views.bandwidth_rows(newest(spark, base, "bandwidth_cells", cond), zone)


def port_history(spark: SparkSession, base: str, port: str = "xe0/0/1") -> DataFrame:
    """Every typed reading of one port; keys lead with time, so the port is matched on the key suffix."""
    cond = (F.col("family") == "bd") & (key_port(F.col("row_key")) == F.lit(port))
    return cell_views.bandwidth_rows(newest(spark, base, "bandwidth_cells", cond))


def bandwidth_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Key-by-key comparison of the typed bandwidth table with the typed view of the cells."""
    view = cell_views.bandwidth_rows(newest(spark, base, "bandwidth_cells", F.col("family") == "bd"))
    table = spark.read.parquet(table_path(base, "port_bandwidth")).select("row_key", "bd_in", "bd_out").distinct()
    v = view.select("row_key", F.col("bd_in").alias("v_in"), F.col("bd_out").alias("v_out"), F.lit(True).alias("in_view"))
    joined = table.withColumn("in_table", F.lit(True)).join(v, "row_key", "full")
    same = F.col("bd_in").eqNullSafe(F.col("v_in")) & F.col("bd_out").eqNullSafe(F.col("v_out"))
    per_key = joined.groupBy("row_key").agg(
        F.max(F.coalesce("in_table", F.lit(False))).alias("in_table"),
        F.max(F.coalesce("in_view", F.lit(False))).alias("in_view"),
        F.min(F.coalesce(same, F.lit(False))).alias("all_same"))
    status = (F.when(~F.col("in_view"), F.lit("only_table"))
              .when(~F.col("in_table"), F.lit("only_cells"))
              .when(F.col("all_same"), F.lit("match")).otherwise(F.lit("differ")))
    return per_key.select("row_key", status.alias("status"))


def _series_puts(readings: DataFrame, version: int) -> DataFrame:
    """Puts of typed readings: bd:in and bd:out as exact double text at one version."""
    cells_ = readings.select("row_key", F.explode(F.array(
        F.struct(F.lit("in").alias("qualifier"), F.col("bd_in").alias("reading")),
        F.struct(F.lit("out").alias("qualifier"), F.col("bd_out").alias("reading")))).alias("c"))
    return (cells_.where(F.col("c.reading").isNotNull())
            .select("row_key", F.lit("bd").alias("family"), F.col("c.qualifier").alias("qualifier"),
                    F.lit(version).cast("bigint").alias("version"),
                    double_to_text(F.col("c.reading")).alias("value"), F.lit("put").alias("op"))
            .dropDuplicates(["row_key", "family", "qualifier", "value"]))


def _append_puts(spark: SparkSession, puts: DataFrame, table_dir: str, base_seq: int) -> DataFrame:
    """Append puts to a cell table with fresh seq numbers above ``base_seq``; re-runs add nothing."""
    keyed = puts.withColumn("seq", F.lit(base_seq + 1) + F.monotonically_increasing_id())
    return append_new(spark, keyed.select(*[f.name for f in CHANGES.fields]), table_dir,
                      ["row_key", "family", "qualifier", "version", "value"])


def working_copy(spark: SparkSession, base: str, table: str, target: str | None = None) -> str:
    """A writable copy of a cell table's change log, stored sorted by key for range pruning."""
    target = target or new_work_dir(spark, f"{table}_store")
    (changes(spark, base, table).repartitionByRange("row_key").sortWithinPartitions("row_key")
     .write.mode("append").parquet(target))
    return target


def bandwidth_series_write(spark: SparkSession, base: str, version: int = DEFAULT_WRITE_VERSION,
                           table_dir: str | None = None) -> DataFrame:
    """Write typed readings as bd cells under their row keys, values as exact text, appended to the cell table.

    ``table_dir`` is the bandwidth cell table's change log; when omitted, a
    working copy of the stored table is made first.  Returns the cells written.
    """
    readings = spark.read.parquet(table_path(base, "port_bandwidth"))
    puts = _series_puts(readings, version)
    table_dir = table_dir or working_copy(spark, base, "bandwidth_cells")
    top_seq = spark.read.schema(CHANGES).parquet(table_dir).agg(F.max("seq")).first()[0] or 0
    _append_puts(spark, puts, table_dir, int(top_seq))
    return (spark.read.schema(CHANGES).parquet(table_dir)
            .where(F.col("version") == F.lit(version))
            .select("row_key", "family", "qualifier", "version", "value", "op"))


def bandwidth_merge_upsert(spark: SparkSession, base: str, version: int = DEFAULT_WRITE_VERSION,
                           table_dir: str | None = None) -> DataFrame:
    """Upsert typed readings into the bandwidth cell table, then present the merged typed table."""
    table_dir = table_dir or working_copy(spark, base, "bandwidth_cells")
    stored = spark.read.schema(CHANGES).parquet(table_dir)
    top_seq = stored.agg(F.max("seq")).first()[0] or 0
    readings = spark.read.parquet(table_path(base, "port_bandwidth"))
    _append_puts(spark, _series_puts(readings, version), table_dir, int(top_seq))
    merged = spark.read.schema(CHANGES).parquet(table_dir).where(F.col("family") == "bd")
    fresh = cells.newest_cells(cells.keep_declared(merged, declared(spark, base, "bandwidth_cells")))
    return cell_views.bandwidth_rows(fresh)


def member_put_delete_get(spark: SparkSession, base: str, keys: DataFrame | None = None) -> DataFrame:
    """Named member cells of each key as stored text after puts and row deletes; absent cells null."""
    if keys is None:
        keys = changes(spark, base, "member_cells").select("row_key").distinct()
    fresh = newest(spark, base, "member_cells")
    return cell_views.fetch(fresh, keys, cell_views.MEMBER_CELLS)


def member_profile_refresh(spark: SparkSession, base: str, copy: str | None = None, last_seq: int | None = None) -> DataFrame:
    """Bring the typed copy of the member profiles at ``copy`` up to date, and list the rows that changed.

    Without ``copy`` a new one is made first, of the changes up to ``last_seq``
    (by default the middle between the smallest and the largest).
    """
    log = changes(spark, base, "member_cells").where(F.col("family").isin("id", "address", "info"))
    families = declared(spark, base, "member_cells")

    def resolve(some: DataFrame) -> DataFrame:
        return cell_views.member_rows(cells.newest_cells(cells.keep_declared(some, families)))

    if copy is None:
        copy = new_work_dir(spark, "member_profiles")
        if last_seq is None:
            low, high = changes(spark, base, "member_cells").agg(F.min("seq"), F.max("seq")).head()
            last_seq = (low + high) // 2 if low is not None else 0
        profile_copy.refresh(log.where(F.col("seq") <= last_seq), resolve, copy)
    return profile_copy.refresh(log, resolve, copy)


def port_hourly_bandwidth(spark: SparkSession, base: str) -> DataFrame:
    """Per port and hour: readings and mean and peak inbound and outbound bandwidth.

    Built on the typed view; hours are whole-hour buckets of the reading
    instant (the key offset is a whole number of hours, so local and UTC hour
    boundaries coincide).  Null and NaN readings are left out of each measure.
    """
    rows = cell_views.bandwidth_rows(newest(spark, base, "bandwidth_cells", F.col("family") == "bd"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.lit(3600)) * F.lit(3600))

    def clean(c):
        return F.when(~F.isnan(F.col(c)), F.col(c))
    return (rows.where(F.col("ts").isNotNull()).groupBy("port", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(clean("bd_in")).alias("avg_in"), F.max(clean("bd_in")).alias("max_in"),
                 F.avg(clean("bd_out")).alias("avg_out"), F.max(clean("bd_out")).alias("max_out")))
