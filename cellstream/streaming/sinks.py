"""Sinks for micro-batches that stay correct when a batch is replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellstream.schemas import RECORD_ID

TARGET_BLOCK = 1 << 20  # offsets in one folder of a record target


def path_exists(spark, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_batch(df: DataFrame, folder: str, batch_id: int, compression: str = "snappy") -> None:
    """Write one batch's rows under ``folder/batch_id=<id>``, idempotently per batch id.

    The write runs in the executors' tasks.  A replayed batch whose earlier
    attempt completed (its ``_SUCCESS`` marker exists) is not written again;
    it is still run to a no-op sink, so the stateful operators of the stream
    commit their state for the batch.  An attempt that did not complete is
    replaced by the replay.
    """
    target = f"{folder.rstrip('/')}/batch_id={batch_id}"
    if path_exists(df.sparkSession, f"{target}/_SUCCESS"):
        df.write.format("noop").mode("overwrite").save()
        return
    df.write.mode("overwrite").option("compression", compression).parquet(target)


def read_batches(spark, folder: str, schema=None) -> DataFrame:
    """All batches written by ``write_batch``, with their ``batch_id`` column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", folder).parquet(folder)


def _saved_totals(folder: str) -> str:
    return f"{folder.rstrip('/')}/_current"


def _written(spark, folder: str) -> list[int]:
    """Ids of the batches that ``write_batch`` has started to write under ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path_exists(spark, folder):
        return []
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = [f.getPath().getName() for f in found]
    return sorted(int(name.split("=")[1]) for name in names if name.startswith("batch_id="))


def current_rows(spark, folder: str, key: list[str]) -> DataFrame:
    """The newest row of each ``key`` in a stream of updates, with the ``batch_id`` that wrote it.

    Reads the rows last saved by ``fold_batches`` and the batches after them.
    """
    saved = _saved_totals(folder)
    last = next((i for i in reversed(_written(spark, saved)) if path_exists(spark, f"{saved}/batch_id={i}/_SUCCESS")), -1)
    later = [f"{folder.rstrip('/')}/batch_id={i}" for i in _written(spark, folder) if i > last]
    rows = spark.read.option("basePath", folder).parquet(*later) if later else None
    if last >= 0:
        before = spark.read.parquet(f"{saved}/batch_id={last}").withColumnRenamed("updated_by", "batch_id")
        rows = before if rows is None else rows.unionByName(before)
    others = [c for c in rows.columns if c not in key]
    newest = F.max_by(F.struct(*others), "batch_id").alias("newest")
    return rows.groupBy(*key).agg(newest).select(*key, "newest.*")


def fold_batches(spark, folder: str, key: list[str], batch_id: int, every: int) -> None:
    """After every ``every`` batches save the current rows, so that readers need not go back further."""
    if (batch_id + 1) % every == 0:
        write_batch(current_rows(spark, folder, key).withColumnRenamed("batch_id", "updated_by"), _saved_totals(folder), batch_id)


def _parts(spark, target: str, names: list[str], touched: list[Row], schema) -> DataFrame | None:
    """The rows of ``target`` in those partitions that ``touched`` names; other folders are not even listed."""
    folders = ["/".join([target.rstrip("/"), *(f"{n}={row[n]}" for n in names)]) for row in touched]
    there = [f for f in folders if path_exists(spark, f)]
    return spark.read.schema(schema).option("basePath", target).parquet(*there) if there else None


def insert_absent(df: DataFrame, target: str, keys: list[str], parts: int = 64) -> None:
    """Append rows whose key is not in ``target`` yet: an insert keyed by ``keys``.

    ``target`` is partitioned by a hash of the key into ``parts`` folders, and
    a batch is compared with those that its keys fall into.  Rows are
    de-duplicated within the batch and anti-joined, null-safely, so a
    replayed or re-delivered batch adds nothing.
    """
    placed = df.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    existing = _parts(df.sparkSession, target, ["part"], placed.select("part").distinct().collect(), placed.schema)
    fresh = placed.dropDuplicates(keys)
    if existing is not None:
        cond = [fresh[k].eqNullSafe(existing[k]) for k in ["part", *keys]]
        fresh = fresh.join(existing.select("part", *keys), cond, "left_anti")
    fresh.repartition("part").write.mode("append").partitionBy("part").parquet(target)


def unseen_records(batch: DataFrame, target: str) -> DataFrame:
    """Records of ``batch`` whose (topic, partition, offset) is not yet in ``target``.

    ``target`` is partitioned by topic, partition and block of offsets
    (``append_records``).  Only the blocks that the batch touches are read, so
    a batch costs the same however long the log has become.  Topic names are
    Kafka's: letters, digits, full stops, underscores and hyphens.
    """
    blocks = batch.groupBy("topic", "partition", _block()).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    id_schema = StructType([f for f in batch.schema if f.name in RECORD_ID] + [StructField("block", LongType())])
    existing = _parts(batch.sparkSession, target, ["topic", "partition", "block"], blocks, id_schema)
    if existing is None:
        return batch
    low, high = min(b.lo for b in blocks), max(b.hi for b in blocks)
    return batch.join(existing.where(F.col("offset").between(low, high)).select(*RECORD_ID), RECORD_ID, "left_anti")


def _block():
    return F.floor(F.col("offset") / TARGET_BLOCK).alias("block")


def append_records(df: DataFrame, target: str) -> None:
    """Append records to a target partitioned by topic, partition and block of offsets, one file per folder."""
    folders = ["topic", "partition", "block"]
    df.select("*", _block()).repartition(*folders).write.mode("append").partitionBy(*folders).parquet(target)


def print_first(df: DataFrame, n: int = 10, banner: str | None = None) -> None:
    """Show up to ``n`` rows of a batch (only those rows reach the driver)."""
    if banner:
        print(banner)
    df.show(n, truncate=False)


def with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
