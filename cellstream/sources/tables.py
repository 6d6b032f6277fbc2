"""Tables in the catalog, in folders and over JDBC."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.session import new_work_dir


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new Parquet folder under the checkpoint root and read it back.

    Cuts the lineage in a single pass: later reads (and tasks rerun after an
    executor loss) take the written rows instead of recomputing the plan.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the files now
        return df
    except AnalysisException:
        return None


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Re-running with the same rows adds nothing.  Returns the rows appended.
    """
    existing = read_if_exists(spark, path)
    fresh = df.dropDuplicates(keys)
    if existing is not None:
        fresh = fresh.join(existing.select(*keys).distinct(), keys, "left_anti")
    fresh.write.mode("append").parquet(path)
    return fresh


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table."""
    return spark.table(name)


def table_list(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Names of the tables in a database of the catalog (the current one by default).

    Session temporary views, which SHOW TABLES lists in every database, are left out.
    """
    sql = f"SHOW TABLES IN `{database}`" if database else "SHOW TABLES"
    return spark.sql(sql).where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))


def jdbc_scan(spark: SparkSession, url: str, table: str, types: list[tuple[str, str]],
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 1, **properties: str) -> DataFrame:
    """Read a remote table over JDBC in parallel key ranges, typing columns by position.

    ``types`` names and types the columns in order, e.g.
    ``[("row_key", "string"), ("bd_in", "double"), ("bd_out", "double")]``; a
    SQL null stays null.  With ``partition_column`` and bounds the read is
    split into ``num_partitions`` range queries run by separate tasks.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in properties.items():
        reader = reader.option(key, value)
    raw = reader.load()
    cols = raw.columns
    return raw.select(*[F.col(cols[i]).cast(t).alias(n) for i, (n, t) in enumerate(types)])
