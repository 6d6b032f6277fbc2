"""Readings streamed into a catalog cell table, and reports parsed from XML."""

import uuid
from datetime import datetime, timezone
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from cellstream.operators import rack_reports
from cellstream.plans.log_jobs import log_records
from cellstream.schemas import LOG


def landed(spark, records, folder, parts=4):
    records.repartition(parts).write.parquet(folder)
    return lambda files: spark.readStream.schema(LOG).option("maxFilesPerTrigger", files).parquet(folder)


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def test_reports_equal_those_of_a_plain_parser(spark, sf001):
    recs = log_records(spark, sf001, [rack_reports.TOPIC], ["value", "timestamp", "key"])
    known, bad = [], 0
    for r in recs.collect():
        try:
            root = ElementTree.fromstring(bytes(r["value"] or b"").decode())
        except (ElementTree.ParseError, UnicodeDecodeError):
            bad += 1
            continue
        at = datetime.fromtimestamp(int(root.get("at")) / 1000, timezone.utc)
        key = datetime.fromtimestamp(int(root.get("at")) // 1000 + 8 * 3600, timezone.utc).strftime("%Y%m%d%H%M%S")
        known += [(r["partition"], r["offset"], i, root.get("cab"), int(at.timestamp() * 1000 + 0.5), p.get("id"), number(p.get("in")),
                   number(p.get("out")), key + p.get("id")) for i, p in enumerate(root)]
    found = rack_reports.port_readings(recs).withColumn("ts", F.unix_millis("ts")).drop("topic")
    assert sorted(map(tuple, found.collect())) == sorted(known)
    assert rack_reports.rejects(recs).count() == bad > 0


@pytest.mark.parametrize("text, reason", [
    # Reports made up for this test.
    ('<report cab="a" at="12"><port id=" x" in="1e3"/></report>\r\n', None), ('<report cab="a" at="12"/>', None),
    ("", "empty"), (None, "no value"), ('<report cab="a" at="12"><port id="x"/>', "not one whole document"),
    ('<report cab="a" at="12"></report> more', "not one whole document"), ('<other cab="a" at="12"/>', "not a report"),
    ('<report cab="a" at="12"></report><report cab="b" at="12"></report>', "not one whole document"),
    ('<report cab="a" at="soon"></report>', "no time"), ('<report at="12"></report>', "no cab")])
def test_quarantined_reports_have_a_reason(spark, text, reason):
    recs = spark.createDataFrame([("rack-report", 0, 1, None, None if text is None else text.encode(), None)], LOG)
    assert [r["reason"] for r in rack_reports.rejects(recs).collect()] == ([reason] if reason else [])
