"""Reading versioned wide-column tables kept as append-only change logs.

A cell table is a log of changes ``(row_key, family, qualifier, version,
value, op, seq)``.  Reads resolve it:

* changes sharing ``seq`` are copies of one write;
* only families currently declared for the table count;
* a delete with a null qualifier hides the puts of its row and family whose
  version is not above its own; a delete naming a qualifier does the same for
  that cell only;
* among visible puts of one cell and version the highest ``seq`` wins, and
  higher versions are newer;
* a version limit keeps the newest visible versions of each cell.

Hiding is a version threshold, so the newest put of a cell is visible
exactly when its version is above the cell's largest covering delete; if
it is hidden, every older put is too.  The newest visible value is
therefore one partial aggregate per cell plus a join with per-row deletes,
never a sort of a whole row or cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstream.schemas import ALL_VERSIONS, CELL

ROW_FAMILY = ["row_key", "family"]


def declared_families(family_changes: DataFrame) -> DataFrame:
    """Current definition of every declared family: (table_name, family, max_versions, compression).

    The history is replayed in ``changed_at`` order: the create rows of a
    table at one time make a new table with only those families; add
    declares a family on an existing table; alter changes the limit and
    compression; drop removes the family.  An add to a table that was never
    created declares nothing.
    """
    created = (family_changes.where(F.col("action") == "create")
               .groupBy("table_name").agg(F.max("changed_at").alias("created_at")))
    latest = family_changes.groupBy("table_name", "family").agg(
        F.max_by(F.struct("action", "max_versions", "compression", "changed_at"), "changed_at").alias("c"))
    return (latest.join(created, "table_name", "inner")
            .where((F.col("c.action") != "drop") & (F.col("c.changed_at") >= F.col("created_at")))
            .select("table_name", "family", F.col("c.max_versions").alias("max_versions"),
                    F.col("c.compression").alias("compression")))


def existing_families(family_changes: DataFrame, table_name: str) -> DataFrame:
    """Families of a table whose latest change is not a drop, whether or not the table's creation is on record."""
    return (family_changes.where(F.col("table_name") == table_name).groupBy("family")
            .agg(F.max_by("action", "changed_at").alias("action")).where("action != 'drop'").select("family"))


def declared_for(family_changes: DataFrame, table_name: str) -> DataFrame:
    return (declared_families(family_changes).where(F.col("table_name") == table_name)
            .select("family", "max_versions", "compression"))


def keep_declared(changes: DataFrame, declared: DataFrame) -> DataFrame:
    """Changes in declared families, with each family's ``max_versions`` attached; a family without a limit keeps one."""
    limits = declared.select("family", F.coalesce("max_versions", F.lit(1)).alias("max_versions"))
    return changes.join(limits, "family", "inner")


def undeclared(changes: DataFrame, declared: DataFrame) -> DataFrame:
    """Changes whose family is not declared for their table."""
    return changes.join(declared.select("family"), "family", "left_anti")


def _row_deletes(changes: DataFrame) -> DataFrame:
    return (changes.where((F.col("op") == "delete") & F.col("qualifier").isNull())
            .groupBy(*ROW_FAMILY).agg(F.max("version").alias("row_del")))


def _visible(version: Column) -> Column:
    hide = F.greatest(F.col("cell_del"), F.col("row_del"))
    return hide.isNull() | (version > hide)


def newest_cells(changes: DataFrame) -> DataFrame:
    """Newest visible put of every cell: row_key, family, qualifier, version, seq, value.

    ``changes`` must already be limited to declared families.
    """
    # A put may have a null qualifier; a delete without one is the row's, not a cell's.
    per_cell = (changes.where((F.col("op") == "put") | F.col("qualifier").isNotNull())
                .groupBy(*CELL).agg(
                    F.max(F.when(F.col("op") == "put", F.struct("version", "seq", "value"))).alias("top"),
                    F.max(F.when(F.col("op") == "delete", F.col("version"))).alias("cell_del"))
                .where(F.col("top").isNotNull()))
    joined = per_cell.join(_row_deletes(changes), ROW_FAMILY, "left")
    return (joined.where(_visible(F.col("top.version")))
            .select(*CELL, F.col("top.version").alias("version"), F.col("top.seq").alias("seq"),
                    F.col("top.value").alias("value")))


def _visible_per_version(changes: DataFrame) -> DataFrame:
    """Visible puts, one per (cell, version) -- the highest seq -- with ``top`` = (seq, value)."""
    puts = changes.where(F.col("op") == "put")
    per_version = puts.groupBy(*CELL, "version").agg(
        F.max(F.struct("seq", "value")).alias("top"), F.first("max_versions").alias("max_versions"))
    cell_del = (changes.where((F.col("op") == "delete") & F.col("qualifier").isNotNull())
                .groupBy(*CELL).agg(F.max("version").alias("cell_del")))
    joined = per_version.join(_row_deletes(changes), ROW_FAMILY, "left").join(cell_del, CELL, "left")
    return joined.where(_visible(F.col("version")))


def visible_versions(changes: DataFrame, limit: int | None = None) -> DataFrame:
    """Visible versions of every cell ranked newest first, up to ``min(limit, max_versions)``.

    ``changes`` must carry ``max_versions`` (see ``keep_declared``).  Rows are
    row_key, family, qualifier, version, seq, value, rank.  With a literal
    limit the rank filter plans as a window group limit before the shuffle.
    """
    return _ranked(_visible_per_version(changes), limit)


def _ranked(shown: DataFrame, limit: int | None) -> DataFrame:
    w = Window.partitionBy(*CELL).orderBy(F.desc("version"))
    ranked = shown.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(limit))
    keep = F.col("max_versions") if limit is None else F.least(F.col("max_versions"), F.lit(limit))
    return (ranked.where(F.col("rank") <= keep)
            .select(*CELL, "version", F.col("top.seq").alias("seq"), F.col("top.value").alias("value"),
                    "rank"))


def compact(changes: DataFrame, limits: list[int] | None = None) -> DataFrame:
    """Smallest change log that reads the same: visible puts within each family's version limit.

    ``limits`` lists the distinct ``max_versions`` of the declared families;
    when given, each limit is applied as a literal so the ranking plans as a
    window group limit and a cell with very many versions is cut before the
    shuffle.  Families keeping all versions are not ranked at all.
    """
    # Visibility is resolved once for all families; the version limit is a
    # family attribute, so families are split by limit only for the ranking.
    shown = _visible_per_version(changes)
    kept = (shown.where(F.col("max_versions") >= ALL_VERSIONS)
            .select(*CELL, "version", F.col("top.seq").alias("seq"), F.col("top.value").alias("value")))
    if limits is None:
        parts = [_ranked(shown.where(F.col("max_versions") < ALL_VERSIONS), None)]
    else:
        parts = [_ranked(shown.where(F.col("max_versions") == F.lit(n)), n)
                 for n in sorted(set(limits)) if n < ALL_VERSIONS]
    for part in parts:
        kept = kept.unionByName(part.drop("rank"))
    return kept.select(*CELL, "version", "value", F.lit("put").alias("op"), "seq")


def pivot_cells(newest: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row key with the named cells as columns (null where absent).

    ``columns`` maps an output name to its (family, qualifier).  ``newest`` has
    one row per cell, so each output column takes at most one value.
    """
    aggs = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
            for name, (fam, qual) in columns.items()]
    return newest.groupBy("row_key").agg(*aggs)
