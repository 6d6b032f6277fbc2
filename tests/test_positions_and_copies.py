"""Runs planned from the offsets table, rewound positions, and incrementally refreshed copies."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellstream.operators import cell_views, cells, profile_copy
from cellstream.plans import cell_jobs, offset_jobs
from cellstream.schemas import CHANGES
from tests import brute
from tests.compare import rows_of_spark


def stored(spark, base, group):
    table = offset_jobs.offsets_history_table(spark, base).where(F.col("group_id") == group).toPandas()
    newest = table.sort_values("commit_id").groupby(["topic", "partition"]).next_offset.last().to_dict()
    return newest, table.groupby("topic").commit_id.max().to_dict()


@pytest.mark.parametrize("cap, first", [(50, 1), (7, 3)])
def test_two_runs_number_commits_as_one(spark, sf001, cap, first):
    found = offset_jobs.offsets_table_resume(spark, sf001, cap=cap, first_batches=first)
    newest, last = stored(spark, sf001, "ingest-main")
    recs = brute.records(sf001)
    start = brute.starts(recs, newest)
    known = []
    for topic, partition, offset in recs[["topic", "partition", "offset"]].itertuples(index=False):
        batch = (offset - start[topic, partition]) // cap
        if batch >= 0:
            known.append((topic, partition, offset, last.get(topic, -1) + 1 + batch, 1 if batch < first else 2))
    assert sorted(map(tuple, found.collect())) == sorted(known)


def test_positions_go_back_to_a_time(spark, sf001, tmp_path):
    table = str(tmp_path / "positions")
    offset_jobs.offsets_history_table(spark, sf001, table)
    before = spark.read.parquet(table).count()
    found = {(r["topic"], r["partition"]): r for r in offset_jobs.group_rewind_to_time(spark, sf001, positions_table=table).collect()}
    recs = brute.records(sf001)
    old = {(r["topic"], r["partition"]): r["position"] for r in offset_jobs.consumer_lag(spark, sf001).where("group_id = 'ingest-main'").collect()}
    assert set(found) == set(old)
    for key, own in recs.groupby(["topic", "partition"]):
        if key in old:
            late = own[pd.to_datetime(own.timestamp, utc=True) >= pd.Timestamp("2026-03-08", tz="UTC")]
            new = late.offset.min() if len(late) else own.offset.max() + 1
            between = lambda low, high: int(((own.offset >= low) & (own.offset < high)).sum())
            assert tuple(found[key]) == (*key, old[key], new, between(new, old[key]), between(old[key], new))
    after = spark.read.parquet(table)
    assert after.count() == before + len(found) and after.where("commit_id is null").count() == 0
    starts = offset_jobs.group_starts(spark, sf001, offset_jobs.log_records(spark, sf001, None, ["offset"]), "ingest-main", None, table)
    assert all(r["start_offset"] == found[r["topic"], r["partition"]]["new_offset"] for r in starts.collect() if (r["topic"], r["partition"]) in found)


def applied(old, changed):
    return {k: v for k, v in old.items() if k not in changed} | {k: v[1:] for k, v in changed.items() if v[0] != "delete"}


def rows_by_key(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_refreshed_copy_equals_a_new_one(spark, tmp_path):
    # Random writes to few members: rewrites, late versions, deletes and invalid values.
    rng, copy, log, steps = np.random.default_rng(6), str(tmp_path / "copy"), [], 5
    names = [("id", ""), ("address", "city"), ("info", "age"), ("info", "segment")]
    families = spark.createDataFrame([(f, 1) for f in ("id", "address", "info")], "family string, max_versions int")
    resolve = lambda some: cell_views.member_rows(cells.newest_cells(cells.keep_declared(some, families)))
    for step in range(steps):
        for seq in range(len(log), len(log) + 40):
            family, name = names[rng.integers(4)]
            key, version, delete = f"u{rng.integers(25)}", int(rng.integers(50)), rng.random() < 0.2
            log.append((key, family, None if delete else name, version, None if delete else str(rng.integers(3)), "delete" if delete else "put", seq))
        changes = spark.createDataFrame(log, CHANGES)
        old = rows_by_key(profile_copy.copied_rows(spark, copy)) if step else {}
        changed = rows_by_key(profile_copy.refresh(changes, resolve, copy))
        new = rows_by_key(resolve(changes))
        assert applied(old, changed) == new == rows_by_key(profile_copy.copied_rows(spark, copy))
        assert set(changed) == {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
        assert profile_copy.refresh(changes, resolve, copy).count() == 0
    # A refresh that was cut short before it was listed is done again.
    half = profile_copy.copied_rows(spark, copy)
    half.withColumns({"gone": F.lit(True), "as_of": F.lit(10_000).cast("long")}).write.mode("append").parquet(f"{copy}/rows")
    assert rows_by_key(profile_copy.copied_rows(spark, copy)) == new


def test_member_changes_lead_from_the_old_table_to_the_new(spark, sf001):
    changed = rows_by_key(cell_jobs.member_profile_refresh(spark, sf001))
    low, high = cell_jobs.changes(spark, sf001, "member_cells").agg(F.min("seq"), F.max("seq")).head()
    old = cell_views.member_rows(cell_jobs.newest(spark, sf001, "member_cells", F.col("seq") <= (low + high) // 2))
    assert changed and applied(rows_by_key(old), changed) == rows_by_key(cell_jobs.member_profile_table(spark, sf001))


def test_replaced_table_holds_nothing_old(spark, sf001):
    from cellstream.plans.operator_jobs import cells_create_or_replace
    columns = ["row_key", "family", "qualifier", "version", "value"]
    assert rows_of_spark(cells_create_or_replace(spark, sf001)) == rows_of_spark(cell_jobs.newest(spark, sf001, "member_cells").select(*columns))
