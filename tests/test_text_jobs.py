"""Log jobs checked against plain-Python versions over whole tables."""

import json
import math
from collections import Counter

from pyspark.sql import functions as F

from cellstream.plans import cell_jobs, log_jobs, offset_jobs, telemetry_jobs
from tests import brute


def test_direct_word_count(spark, sf001):
    recs = brute.records(sf001, ["verse-feed"])
    want = brute.word_counts(recs, 50, brute.starts(recs))
    got = {(r.batch_id, r.word): r.n for r in log_jobs.direct_word_count(spark, sf001).collect()}
    assert got == dict(want)


def test_group_word_count_counts_only_unread(spark, sf001):
    recs = brute.records(sf001, ["verse-feed"])
    pos = brute.group_positions(sf001, "wc-direct")
    want = brute.word_counts(recs, 50, brute.starts(recs, pos))
    got = Counter()
    for r in offset_jobs.group_word_count(spark, sf001).collect():
        got[r.word] += r.n
    total = Counter()
    for (b, w), n in want.items():
        total[w] += n
    assert got == total


def test_managed_offset_ingest_lines(spark, sf001):
    recs = brute.records(sf001)
    st = brute.starts(recs, brute.group_positions(sf001, "ingest-main"))
    want = set()
    for r in recs.itertuples():
        s = st[(r.topic, r.partition)]
        if r.offset >= s and r.value is not None:
            for i, line in enumerate(brute.java_split(brute.text(r.value), "\n")):
                want.add((r.topic, r.partition, r.offset, (r.offset - s) // 50, i, line))
    got = {tuple(r) for r in offset_jobs.managed_offset_ingest(spark, sf001).collect()}
    assert got == want


def shown(value):
    t = brute.text(value)
    return "null" if t is None else t


def test_message_echo_and_group_consume(spark, sf001):
    recs = brute.records(sf001, ["port-stats"])
    want = {(r.topic, r.partition, r.offset, "spark streaming producer: " + shown(r.value))
            for r in recs.itertuples()}
    assert {tuple(r) for r in log_jobs.message_echo(spark, sf001).collect()} == want
    verse = brute.records(sf001, ["verse-feed"])
    st = brute.starts(verse, brute.group_positions(sf001, "line-echo"))
    marker = "<" * 41
    want2 = {(r.partition, r.offset, marker + shown(r.value) + marker)
             for r in verse.itertuples() if r.offset >= st[(r.topic, r.partition)]}
    assert {tuple(r) for r in offset_jobs.standalone_group_consume(spark, sf001).collect()} == want2


def test_heavy_hitters_bounds(spark, sf001):
    recs = brute.records(sf001, ["verse-feed"])
    counts = Counter(w for v in recs.value if v is not None for w in brute.java_split(brute.text(v), " "))
    n = sum(counts.values())
    got = {r.word: r.n_est for r in log_jobs.heavy_hitter_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.005 * n:
            assert w in got
        if c < 0.004 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.001 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    recs = brute.records(sf001)
    exact = recs[recs.value.notna()].groupby("topic").value.apply(lambda s: len({brute.text(v) for v in s}))
    for r in log_jobs.distinct_messages_approx(spark, sf001).collect():
        assert abs(r.approx_distinct - exact[r.topic]) <= 0.05 * exact[r.topic]


def test_undecodable_flags(spark, sf001):
    recs = brute.records(sf001)

    def bad(v):
        if v is None:
            return False
        try:
            bytes(v).decode("utf-8")
            return False
        except UnicodeDecodeError:
            return True
    want = {(r.topic, r.partition, r.offset, bad(r.key), bad(r.value)) for r in recs.itertuples()
            if bad(r.key) or bad(r.value)}
    assert {tuple(r) for r in log_jobs.undecodable_messages(spark, sf001).collect()} == want


def test_telemetry_publish_laws(spark, sf001):
    recs = brute.records(sf001, ["port-stats"])
    want = Counter(brute.reading(v) for v in recs.value if brute.reading(v) is not None)
    out = telemetry_jobs.telemetry_publish(spark, sf001).collect()
    got = Counter()
    key_parts = {}
    per_part = {}
    for r in out:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == {"cNum", "portid", "data"}
        assert bytes(r.key).decode("utf-8") == obj["cNum"]
        got[(obj["cNum"], obj["portid"], float(obj["data"]))] += 1
        key_parts.setdefault(bytes(r.key), set()).add(r.partition)
        per_part.setdefault(r.partition, []).append(r.offset)
        assert 0 <= r.partition < 6 and r.topic == "port-readings"
    assert got == want
    assert all(len(p) == 1 for p in key_parts.values())
    assert all(sorted(v) == list(range(len(v))) for v in per_part.values())


def test_topic_repartition_laws(spark, sf001):
    recs = brute.records(sf001, ["verse-feed"])
    out = telemetry_jobs.topic_repartition_publish(spark, sf001).collect()
    assert Counter((bytes(r.key) if r.key is not None else None, bytes(r.value) if r.value is not None else None)
                   for r in out) == Counter((k, v) for k, v in zip(recs.key, recs.value))
    parts = {}
    offs = {}
    for r in out:
        if r.key is not None:
            parts.setdefault(bytes(r.key), set()).add(r.partition)
        offs.setdefault(r.partition, []).append(r.offset)
    assert all(len(p) == 1 for p in parts.values())
    assert all(sorted(v) == list(range(len(v))) for v in offs.values())


def test_series_write_values_read_back(spark, sf001):
    pb = spark.read.parquet(f"{sf001}/port_bandwidth.parquet").collect()
    want = set()
    for r in pb:
        for q, v in (("in", r.bd_in), ("out", r.bd_out)):
            if v is not None:
                want.add((r.row_key, q, "nan" if math.isnan(v) else v))
    got = set()
    for r in cell_jobs.bandwidth_series_write(spark, sf001).collect():
        assert r.family == "bd" and r.op == "put" and r.version == 1773964800000
        v = float(r.value)
        got.add((r.row_key, r.qualifier, "nan" if math.isnan(v) else v))
    assert got == want


def test_merge_upsert_is_idempotent_and_newest(spark, sf001, tmp_path):
    target = str(tmp_path / "bw")
    cell_jobs.working_copy(spark, sf001, "bandwidth_cells", target)
    first = cell_jobs.bandwidth_merge_upsert(spark, sf001, table_dir=target)
    rows_once = spark.read.parquet(target).count()
    cell_jobs.bandwidth_merge_upsert(spark, sf001, table_dir=target)
    assert spark.read.parquet(target).count() == rows_once
    pb = spark.read.parquet(f"{sf001}/port_bandwidth.parquet").groupBy("row_key").agg(
        F.countDistinct("bd_in", "bd_out").alias("variants"), F.first("bd_in").alias("bd_in"))
    single = {r.row_key: r.bd_in for r in pb.where("variants = 1").collect()}
    got = {r.row_key: r.bd_in for r in first.collect()}
    for key, v in single.items():
        if v is not None and not math.isnan(v):
            assert got[key] == v


def test_group_consumer_resumes_after_committed_position(spark, sf001, tmp_path):
    table = str(tmp_path / "positions")
    first = offset_jobs.group_word_count(spark, sf001, positions_table=table)
    assert first.count() > 0
    again = offset_jobs.group_word_count(spark, sf001, positions_table=table)
    assert again.count() == 0
    lines = offset_jobs.standalone_group_consume(spark, sf001, group_id="wc-direct", positions_table=table)
    assert lines.count() == 0


def test_compacted_gz_families_are_gzip(spark, sf001, tmp_path):
    import glob

    import pyarrow.parquet as pq
    target = str(tmp_path / "compacted")
    cell_jobs.cells_compact(spark, sf001, target=target)
    for path in glob.glob(f"{target}/family=bd/*.parquet"):
        assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "GZIP"
    for path in glob.glob(f"{target}/family=meta/*.parquet"):
        assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression != "GZIP"


def test_history_reload_adds_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "offsets")
    first = offset_jobs.offsets_history_table(spark, sf001, target).count()
    assert offset_jobs.offsets_history_table(spark, sf001, target).count() == first
