"""Capped batches and commits on the hand-worked backlog: 120 messages in partition 0, 30 in 1, cap 50."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellstream.operators import batches, offsets


def backlog(spark):
    rows = [("t", 0, o) for o in range(120)] + [("t", 1, o) for o in range(30)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long")


def test_offset_ranges(spark):
    got = sorted(tuple(r) for r in batches.batch_offset_ranges(backlog(spark), 50).collect())
    assert got == [(0, "t", 0, 0, 50, 50), (0, "t", 1, 0, 30, 30), (1, "t", 0, 50, 100, 50),
                   (2, "t", 0, 100, 120, 20)]


def test_ranges_tile_with_gaps(spark):
    rows = [("t", 0, o) for o in list(range(10, 40)) + list(range(95, 130))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in batches.batch_offset_ranges(df, 25).collect())
    assert [(r[3], r[4]) for r in got] == [(10, 35), (35, 60), (60, 85), (85, 110), (110, 130)]
    assert sum(r[5] for r in got) == len(rows)
    assert got[2][5] == 0


def test_drain_commits(spark):
    recs = backlog(spark)
    starts = batches.starts_from_log(recs)
    commits = offsets.drain_commits(starts, batches.partition_bounds(recs), 50, "g")
    got = sorted((r.batch_id, r.partition, r.next_offset) for r in commits.collect())
    assert got == [(0, 0, 50), (0, 1, 30), (1, 0, 100), (1, 1, 30), (2, 0, 120), (2, 1, 30)]


def test_positions_text_round_trip(spark):
    pos = spark.createDataFrame([("g", "t", 5, 288), ("g", "t", 0, 0), ("g", "t", 4, 575), ("g", "t", 10, 7)],
                                "group_id string, topic string, partition int, next_offset long")
    text = offsets.positions_text(pos).first().offsets
    assert text == "0:0,4:575,5:288,10:7"
    back = offsets.parse_positions_text(offsets.positions_text(pos))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in pos.collect())


def test_snapshot_parsing_rules(spark):
    import datetime as dt
    t1 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    snaps = spark.createDataFrame([
        ("g", "t", " 0:5 ,1:7,1:9,4:,x:12,:7,3:-1", t1),
        ("g", "t", " 0:5 ,1:7,1:9,4:,x:12,:7,3:-1", t1),
        ("g", "t", "0:3", t2), ("g", "t", "0:4", t2),
        ("g", "t", None, t2), ("g", "t", "", t2),
    ], "group_id string, topic string, offsets string, saved_at timestamp")
    got = sorted((r.partition, r.next_offset) for r in offsets.load_positions(snaps).collect())
    assert got == [(0, 4), (1, 9)]
    bad = sorted(r.item for r in offsets.malformed_items(snaps).collect())
    assert bad == ["3:-1", "4:", ":7", "x:12"]


def test_assign_batches_from_positions(spark):
    recs = backlog(spark)
    pos = spark.createDataFrame([("t", 0, 100)], "topic string, partition int, next_offset long")
    got = batches.assign_batches(recs, 50, batches.starts_from_positions(recs, pos))
    per = {r.partition: r.n for r in got.groupBy("partition").agg(F.count("*").alias("n")).collect()}
    assert per == {0: 20, 1: 30}


def test_previous_in_order_crosses_buckets(spark):
    # Positions saved over three hours, with an hour that has no saves for partition 1.
    rows = [("g", "t", 0, 1, 10), ("g", "t", 0, 1, 20), ("g", "t", 0, 2, 15), ("g", "t", 0, 4, 30),
            ("g", "t", 1, 1, 5), ("g", "t", 1, 4, 3)]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, hour int, next_offset long")
    out = offsets.previous_in_order(df, ["group_id", "topic", "partition"], ["hour", "next_offset"],
                                    "next_offset", F.col("hour"), "prev")
    got = sorted((r.partition, r.hour, r.next_offset, r.prev) for r in out.collect())
    assert got == [(0, 1, 10, None), (0, 1, 20, 10), (0, 2, 15, 20), (0, 4, 30, 15),
                   (1, 1, 5, None), (1, 4, 3, 5)]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300)), min_size=1, max_size=80),
       st.integers(1, 40))
def test_ranges_tile_every_partition(spark, offsets_list, cap):
    rows = [("t", p, o) for p, o in offsets_list]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = batches.batch_offset_ranges(df, cap).collect()
    distinct = {(p, o) for p, o in offsets_list}
    for p in {p for p, _ in distinct}:
        mine = sorted((r.from_offset, r.until_offset, r.records) for r in got if r.partition == p)
        offs = sorted(o for q, o in distinct if q == p)
        assert mine[0][0] == offs[0] and mine[-1][1] == offs[-1] + 1
        assert all(a[1] == b[0] for a, b in zip(mine, mine[1:]))
        assert all(u - f <= cap for f, u, _ in mine)
        assert sum(n for _, _, n in mine) == len([(q, o) for q, o in offsets_list if q == p])
