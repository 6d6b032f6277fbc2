"""Jobs run again after their log has grown: nothing is lost, repeated or reordered."""

import pytest
from pyspark.sql import functions as F

from cellstream.operators import cells, messages
from cellstream.plans import cell_jobs, offset_jobs, telemetry_jobs
from cellstream.schemas import LOG, SNAPSHOTS
from cellstream.streaming import jobs, sinks
from tests.compare import rows_of_spark


def grow(spark, folder, first, last, topic="verse-feed"):
    """Append made-up records of one topic in two partitions, with three keys and some without."""
    rows = [(topic, k % 2, k, [b"a", b"b", b"c", None][k % 4], b"text %d" % k, None) for k in range(first, last)]
    spark.createDataFrame(rows, LOG).write.mode("append").parquet(f"{folder}/log_records.parquet")


def test_publishing_a_grown_source_appends_only_new_records_in_order(spark, tmp_path):
    target = str(tmp_path / "topic")
    for n in (100, 250):
        grow(spark, tmp_path, 0 if n == 100 else 100, n)
        rows = telemetry_jobs.topic_repartition_publish(spark, str(tmp_path), partitions=3, target=target).collect()
        assert sorted(bytes(r.value) for r in rows) == sorted(b"text %d" % k for k in range(n))
        by_partition = {}
        for r in sorted(rows, key=lambda r: r.offset):
            by_partition.setdefault(r.partition, []).append(r)
        for own in by_partition.values():
            assert [r.offset for r in own] == list(range(len(own)))
            for key in (b"a", b"b", b"c"):
                sources = [int(bytes(r.value)[5:]) for r in own if r.key is not None and bytes(r.key) == key]
                assert sources == sorted(sources)


def test_managed_ingest_reads_every_record_once(spark, tmp_path):
    table, base = str(tmp_path / "positions"), str(tmp_path)
    spark.createDataFrame([("ingest-main", "verse-feed", "0:10", None)], SNAPSHOTS).write.parquet(
        f"{base}/offset_snapshots.parquet")
    seen = []
    for first, last in ((0, 60), (60, 100), (100, 130)):
        grow(spark, base, first, last)
        seen += [r.offset for r in offset_jobs.managed_offset_ingest(spark, base, positions_table=table).collect()]
    assert sorted(seen) == [k for k in range(130) if k % 2 or k >= 10]
    ids = [r[0] for r in spark.read.parquet(table).select("commit_id").distinct().orderBy("commit_id").collect()]
    assert ids == [0, 1, 2, 3]  # one for each batch of 50 offsets: the first run has two


def test_commits_are_stored_and_numbered_on(spark, tmp_path):
    table, base = str(tmp_path / "positions"), str(tmp_path)
    spark.createDataFrame([("ingest-main", "verse-feed", "1:500", None)], SNAPSHOTS).write.parquet(
        f"{base}/offset_snapshots.parquet")
    grow(spark, base, 0, 100)
    first = offset_jobs.offsets_commit(spark, base, cap=40, positions_table=table).collect()
    assert {(r.batch_id, r.partition, r.next_offset) for r in first} == {
        (0, 0, 40), (1, 0, 80), (2, 0, 99), (0, 1, 500), (1, 1, 500), (2, 1, 500)}
    grow(spark, base, 100, 130)
    again = offset_jobs.offsets_commit(spark, base, cap=40, positions_table=table).collect()
    assert {(r.batch_id, r.partition, r.next_offset) for r in again} == {(0, 0, 129), (0, 1, 500)}
    assert spark.read.parquet(table).agg(F.max("commit_id")).head()[0] == 3


def test_side_output_holds_every_record_read_once(spark, sf001, tmp_path):
    table, tagged = str(tmp_path / "positions"), str(tmp_path / "tagged")
    texts = offset_jobs.managed_offset_ingest_side_output(spark, sf001, positions_table=table, tagged=tagged)
    assert [r[0] for r in texts.select("key").distinct().collect()] == [1]
    names = ["topic", "partition", "offset", "batch_id", "line_no", "line"]
    lines = messages.split_lines(texts.drop("key")).select(*names)
    whole = offset_jobs.managed_offset_ingest(spark, sf001).select(*names)
    assert rows_of_spark(lines) == rows_of_spark(whole)
    again = offset_jobs.managed_offset_ingest_side_output(spark, sf001, positions_table=table, tagged=tagged)
    assert again.count() == texts.count() > 0


def test_writer_gets_every_record_once_per_partition(spark, tmp_path):
    grow(spark, str(tmp_path), 0, 60)
    log, receipts = f"{tmp_path}/log_records.parquet", str(tmp_path / "receipts")

    def run(checkpoint, writer, hook=None):
        source = spark.readStream.schema(LOG).parquet(log)
        query = jobs.partition_writes(source, writer, receipts, str(tmp_path / checkpoint), "1 second", hook)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def stop(stage, batch_id):
        if stage == "end":
            raise RuntimeError("stopped before the batch was committed")

    with pytest.raises(Exception, match="stopped before"):
        run("first", lambda records, call_id: records, stop)
    run("first", lambda records, call_id: records)
    grow(spark, str(tmp_path), 40, 90)  # 20 copies and 30 new records
    run("first", lambda records, call_id: records)
    run("lost", lambda records, call_id: records)  # a new checkpoint reads everything again
    rows = spark.read.parquet(receipts).collect()
    assert sorted(r.offset for r in rows) == list(range(90))
    assert len({r.call_id for r in rows}) == len({(r.call_id, r.batch_id) for r in rows})
