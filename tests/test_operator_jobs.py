"""Single-operator jobs checked against plain Python over whole tables."""

import datetime as dt
import json

from cellstream.plans import operator_jobs
from tests import brute


def test_split_words_and_lines(spark, sf001):
    verse = brute.records(sf001, ["verse-feed"])
    want = {(r.topic, r.partition, r.offset, i, w) for r in verse.itertuples() if r.value is not None
            for i, w in enumerate(brute.java_split(brute.text(r.value), " "))}
    assert {tuple(r) for r in operator_jobs.split_words(spark, sf001).collect()} == want
    rack = brute.records(sf001, ["rack-report"])
    want_lines = {(r.topic, r.partition, r.offset, i, line) for r in rack.itertuples() if r.value is not None
                  for i, line in enumerate(brute.java_split(brute.text(r.value), "\n"))}
    assert {tuple(r) for r in operator_jobs.split_lines(spark, sf001).collect()} == want_lines


def test_message_values_and_constant_key(spark, sf001):
    recs = brute.records(sf001)
    want = {(r.topic, r.partition, r.offset, brute.text(r.key), brute.text(r.value)) for r in recs.itertuples()}
    assert {tuple(r) for r in operator_jobs.message_values(spark, sf001).collect()} == want
    tagged = operator_jobs.tag_constant_key(spark, sf001).collect()
    assert len(tagged) == len(recs) and {r.key for r in tagged} == {1}


def test_first_n_per_batch(spark, sf001):
    recs = brute.records(sf001, ["verse-feed"])
    counts = brute.word_counts(recs, 50, brute.starts(recs))
    per_batch = {}
    for (b, w), n in counts.items():
        per_batch.setdefault(b, []).append((w, n))
    want = {(b, w, n) for b, items in per_batch.items() for w, n in sorted(items)[:10]}
    assert {tuple(r) for r in operator_jobs.first_n(spark, sf001).collect()} == want


def test_time_row_key_and_record_encode(spark, sf001):
    recs = brute.records(sf001, ["port-stats"])
    zone = dt.timezone(dt.timedelta(hours=8))
    want = set()
    for r in recs.itertuples():
        got = brute.reading(r.value)
        if got is not None:
            local = r.timestamp.to_pydatetime().astimezone(zone)
            want.add((r.offset, r.partition, local.strftime("%Y%m%d%H%M%S") + got[1]))
    rows = operator_jobs.time_row_key(spark, sf001).collect()
    assert {(r.offset, r.partition, r.row_key) for r in rows} == want
    encoded = operator_jobs.record_encode(spark, sf001).collect()
    assert len(encoded) == len(rows)
    for r in encoded[:200]:
        obj = json.loads(bytes(r.value))
        assert bytes(r.key).decode() == obj["cNum"] and set(obj) == {"cNum", "portid", "data"}


def test_delete_rows_without_id(spark, sf001):
    out = operator_jobs.cells_delete_rows(spark, sf001)
    rows = {r.row_key for r in out.collect()}
    with_id = {r.row_key for r in out.where("family = 'id' AND qualifier = ''").collect()}
    assert rows == with_id


def test_add_family_declares_it(spark, sf001):
    fams = {r.family: (r.max_versions, r.compression) for r in operator_jobs.cells_add_family(spark, sf001).collect()}
    assert fams["ext"] == (1, "none") and {"id", "address", "info"} <= set(fams)
