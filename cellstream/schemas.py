"""Schemas shared by the operators.

LOG is a subset of Spark's Kafka source schema, so every log operator works on
records read from Kafka or from landed Parquet segments alike.
"""

from pyspark.sql import types as T

LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_ID = ["topic", "partition", "offset"]

RANGES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
])

OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("commit_id", T.LongType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("offsets", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
])

CHANGES = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("seq", T.LongType()),
])

CELL = ["row_key", "family", "qualifier"]

FAMILY_CHANGES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("max_versions", T.IntegerType()),
    T.StructField("compression", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

# max_versions value that means "keep every version".
ALL_VERSIONS = 2147483647
