"""Jobs over telemetry readings carried on the port-stats topic, and topic republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cellstream.operators import publish as pub
from cellstream.operators import telemetry
from cellstream.plans.log_jobs import log_records
from cellstream.schemas import LOG
from cellstream.session import new_work_dir
from cellstream.sources.log import publish
from cellstream.sources.tables import read_if_exists


def telemetry_parse_validate(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Typed readings of the port-stats topic; every other record is quarantined with a reason."""
    recs = log_records(spark, base, [telemetry.TOPIC], ["key", "value", "timestamp"])
    quarantine = quarantine or new_work_dir(spark, "telemetry_quarantine")
    telemetry.rejects(recs).write.mode("append").parquet(quarantine)
    return telemetry.readings(recs)


def telemetry_latest_per_port(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading of every cabinet and port over the whole topic (the table a stream keeps)."""
    recs = log_records(spark, base, [telemetry.TOPIC], ["value", "timestamp"])
    return telemetry.latest_per_port(telemetry.readings(recs))


def _publish(spark: SparkSession, recs: DataFrame, topic: str, partitions: int, target: str | None) -> DataFrame:
    """Append the records that the topic at ``target`` does not have yet, and read the topic."""
    target = target or new_work_dir(spark, "published_" + topic)
    schema = StructType([*LOG.fields, *[StructField(c, LOG[c.removeprefix("source_")].dataType) for c in pub.SOURCE]])
    existing = read_if_exists(spark, target, schema)
    if existing is not None:
        existing = existing.where(F.col("topic") == topic)
    placed = pub.repartition_records(recs, topic, partitions, existing)
    publish(placed.withColumn("timestamp", F.current_timestamp()), folder=target)
    return spark.read.schema(LOG).parquet(target).select("topic", "partition", "offset", "key", "value")


def telemetry_publish(spark: SparkSession, base: str, partitions: int = 6, topic: str = "port-readings",
                      target: str | None = None) -> DataFrame:
    """Readings encoded as keyed JSON messages and appended to a topic; equal keys share a partition.

    Publishing again to the same ``target`` adds only readings that are new.
    """
    recs = log_records(spark, base, [telemetry.TOPIC], ["value", "timestamp"])
    msgs = telemetry.encode_reading(telemetry.readings(recs), telemetry.TOPIC)
    return _publish(spark, msgs, topic, partitions, target)


def topic_repartition_publish(spark: SparkSession, base: str, source: str = "verse-feed",
                              topic: str = "verse-feed-by-key", partitions: int = 12,
                              target: str | None = None) -> DataFrame:
    """Republish a topic's records to a topic with another partition count, equal keys together.

    Publishing again to the same ``target`` adds only records that are new.
    """
    return _publish(spark, log_records(spark, base, [source], ["key", "value"]), topic, partitions, target)
