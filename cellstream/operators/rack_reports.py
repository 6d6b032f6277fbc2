"""Rack reports: XML documents with the bandwidth of every port of a cabinet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstream.functions.keys import DEFAULT_ZONE, time_row_key
from cellstream.functions.numbers import double_to_text, parse_digits_long, parse_double_text
from cellstream.functions.text import valid_utf8
from cellstream.schemas import RECORD_ID

TOPIC = "rack-report"
REPORT = "_cab string, _at string, port array<struct<_id string, _in string, _out string>>, _bad string"
OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad", "ignoreSurroundingSpaces": "false"}
# Where a report starts, and that its root element ends with the text.  The parser itself reads the first element only.
OPENS = r"(?s)^\s*(<\?xml[^>]*\?>\s*)?(<!--.*?-->\s*)*<report[\s/>]"
CLOSES = r"(?s)(</report\s*>|^[^<]*(<\?xml[^>]*\?>\s*)?<report[^<]*/>)\s*(<!--((?!-->).)*-->\s*)*$"
# Writes of reports come after all other writes of the cell table, in order of their records.
FIRST_SEQ = 3 << 61


def _parsed(recs: DataFrame) -> DataFrame:
    text = F.when(valid_utf8(F.col("value")), F.col("value").cast("string"))
    return recs.withColumn("_text", text).withColumn("_report", F.from_xml("_text", REPORT, OPTIONS))


def _reason() -> Column:
    """Why a record is no report; null for reports."""
    text, report = F.col("_text"), F.col("_report")
    return (F.when(F.col("value").isNull(), "no value").when(text.isNull(), "not UTF-8")
            .when(F.trim(F.translate(text, "\r\n\t", "   ")) == "", "empty")
            .when(~text.rlike(OPENS), "not a report")
            .when(report.isNull() | report["_bad"].isNotNull() | ~text.rlike(CLOSES) | (F.regexp_count(text, F.lit(r"</report\s*>")) > 1),
                  "not one whole document")
            .when(report["_cab"].isNull(), "no cab")
            .when(parse_digits_long(report["_at"], trim=False).isNull(), "no time"))


def port_readings(recs: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per port element of every report: record identity, port_no, cab, ts, port, bd_in, bd_out and row_key."""
    ts = F.timestamp_millis(parse_digits_long(F.col("_report._at"), trim=False))
    ports = (_parsed(recs).where(_reason().isNull())
             .select(*RECORD_ID, F.col("_report._cab").alias("cab"), ts.alias("ts"), F.posexplode("_report.port").alias("port_no", "p")))
    return ports.select(*RECORD_ID, "port_no", "cab", "ts", F.col("p._id").alias("port"), parse_double_text(F.col("p._in")).alias("bd_in"),
                        parse_double_text(F.col("p._out")).alias("bd_out"), time_row_key(F.col("ts"), F.col("p._id"), zone).alias("row_key"))


def rejects(recs: DataFrame) -> DataFrame:
    """Records that are no reports, unchanged, with the reason."""
    return _parsed(recs).withColumn("reason", _reason()).where("reason is not null").drop("_text", "_report")


def report_puts(readings: DataFrame) -> DataFrame:
    """Puts of bd:in and bd:out for every reading that has them; of a port listed twice in a report the last counts."""
    last = (readings.where("row_key is not null").groupBy(*RECORD_ID, "row_key", "ts")
            .agg(F.max_by("bd_in", F.when(F.col("bd_in").isNotNull(), F.col("port_no"))).alias("in"),
                 F.max_by("bd_out", F.when(F.col("bd_out").isNotNull(), F.col("port_no"))).alias("out")))
    cells = last.unpivot([*RECORD_ID, "row_key", "ts"], ["in", "out"], "qualifier", "reading").where("reading is not null")
    return cells.select("row_key", F.lit("bd").alias("family"), "qualifier", F.unix_millis("ts").alias("version"),
                        double_to_text(F.col("reading")).alias("value"), F.lit("put").alias("op"),
                        (F.lit(FIRST_SEQ) + F.shiftleft(F.col("partition").cast("long"), 44) + F.col("offset")).alias("seq"))
