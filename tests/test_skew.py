"""Jobs stay exact when one key, one partition and one group of copies each hold a third of the rows."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellstream.operators import batches, log_health, publish
from cellstream.schemas import LOG
from cellstream.sources.log import records

N = 9000


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up records: partition 0 and key "hot" each carry a third of the log, and
    # one record of partition 1 is re-delivered as a third of all rows.
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, next_offset = [], {p: 1000 for p in range(6)}
    for i in range(2 * N // 3):
        p = 0 if i % 2 == 0 else rnd.randrange(1, 6)
        o = next_offset[p]
        next_offset[p] += 1 + (1 if rnd.random() < 0.01 else 0)
        key = b"hot" if rnd.random() < 0.5 else (None if rnd.random() < 0.1 else f"k{rnd.randrange(50)}".encode())
        value = rnd.choice([b"a", b"b", b"", None, f"v{rnd.randrange(30)}".encode()])
        lag = rnd.choice([0, 0, 0, 120, 5000])
        rows.append(("t", p, o, key, value, base + dt.timedelta(seconds=o - lag)))
    copy = next(r for r in rows if r[1] == 1)
    rows += [copy] * (N // 3)
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, LOG).repartition(12), rows


def unique(rows):
    return list({(r[0], r[1], r[2]): r for r in rows}.values())


def test_partition_load_and_top_keys(spark, skewed):
    df, rows = skewed
    recs = records(df)
    got = {r.partition: r.records for r in log_health.partition_load(recs).collect()}
    assert got == dict(Counter(r[1] for r in unique(rows)))
    top = [(r.rank, bytes(r.key), r.records) for r in log_health.top_keys(recs, 3).collect()]
    counts = Counter(r[3] for r in unique(rows) if r[3] is not None)
    assert top == [(i + 1, k, n) for i, (k, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:3])]


def test_retry_duplicates_with_hot_group(spark, skewed):
    df, rows = skewed
    want = {}
    first = {}
    for r in sorted(unique(rows), key=lambda r: (r[1], r[2])):
        if r[4] is None:
            continue
        k = (r[1], r[3], r[4])
        if k in first:
            want[(r[1], r[2])] = first[k]
        else:
            first[k] = r[2]
    got = {(r.partition, r.offset): r.first_offset for r in log_health.retry_duplicates(records(df)).collect()}
    assert got == want


def test_late_records_over_hot_partition(spark, skewed):
    df, rows = skewed
    want = set()
    best = {}
    for r in sorted(unique(rows), key=lambda r: (r[1], r[2])):
        prior = best.get(r[1])
        if prior is not None and r[5] < prior - dt.timedelta(milliseconds=60000):
            want.add((r[1], r[2]))
        best[r[1]] = r[5] if prior is None else max(prior, r[5])
    got = {(r.partition, r.offset) for r in log_health.prior_max(records(df), "timestamp", block=64)
           .where(F.col("timestamp") < F.col("prior_max") - F.expr("INTERVAL 60 SECONDS")).collect()}
    assert got == want


def test_batches_and_dense_offsets_with_hot_key(spark, skewed):
    df, rows = skewed
    recs = records(df)
    ranges = batches.batch_offset_ranges(recs, 50).collect()
    assert sum(r.records for r in ranges) == len(unique(rows))
    placed = publish.repartition_records(recs, "out", 4).collect()
    offs = {}
    for r in placed:
        offs.setdefault(r.partition, []).append(r.offset)
    assert all(sorted(v) == list(range(len(v))) for v in offs.values())
    hot = {r.partition for r in placed if r.key is not None and bytes(r.key) == b"hot"}
    assert len(hot) == 1
