"""Streams whose state and reads stay small however long they run."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from cellstream.schemas import LOG
from cellstream.streaming import jobs, sinks
from cellstream.streaming.runner import run


def land(spark, folder, offsets, partition=0, topic="feed"):
    """Append made-up records as one file, so that a batch reads one call's records."""
    rows = [(topic, partition, k, None if k % 3 else b"k", b"text %d" % (k % 5), None) for k in offsets]
    (spark.createDataFrame(rows, LOG).withColumn("timestamp", F.timestamp_micros(F.col("offset") * 1_000_003 + 1))
     .coalesce(1).write.mode("append").parquet(folder))


def stream(spark, folder):
    return spark.readStream.schema(LOG).option("maxFilesPerTrigger", "1").parquet(folder)


def test_a_batch_reads_only_the_blocks_it_touches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "TARGET_BLOCK", 100)
    target = str(tmp_path / "target")
    rows = lambda low, high: spark.range(low, high).select(F.lit("feed").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    for low in range(0, 1000, 100):
        sinks.append_records(sinks.unseen_records(rows(low, low + 100), target), target)
    again = sinks.unseen_records(rows(850, 1020), target)
    folders = {f.split("block=")[1].split("/")[0] for f in again.inputFiles()}
    assert folders == {"8", "9"}
    assert sorted(r.offset for r in again.collect()) == list(range(1000, 1020))


def test_a_batch_adds_one_file_per_folder(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).selectExpr("'feed' topic", "cast(id % 4 as int) partition", "id offset")
    sinks.append_records(rows, str(tmp_path / "target"))
    assert len(spark.read.parquet(str(tmp_path / "target")).inputFiles()) == 4


def test_keyed_insert_reads_only_the_parts_of_its_keys(spark, tmp_path):
    target = str(tmp_path / "texts")
    texts = lambda *found: spark.createDataFrame([(t,) for t in found], "msg string")
    sinks.insert_absent(texts(*map(str, range(200)), None, "", ""), target, ["msg"], parts=8)
    read = sinks._parts(spark, target, ["part"], [Row(part=3), Row(part=99)], "msg string, part int")
    assert {f.split("part=")[1].split("/")[0] for f in read.inputFiles()} == {"3"}
    sinks.insert_absent(texts("7", None, "", "new"), target, ["msg"], parts=8)
    got = [r.msg for r in spark.read.parquet(target).collect()]
    assert len(got) == 203 and set(got) == {*map(str, range(200)), None, "", "new"}


def test_current_totals_read_saved_rows_and_later_batches(spark, tmp_path):
    log, sink, checkpoint = (str(tmp_path / n) for n in ("log", "sink", "checkpoint"))
    for k in range(5):
        land(spark, log, range(10 * k, 10 * k + 10))
    jobs.running_word_count(stream(spark, log), sink, checkpoint, fold=2)
    totals = jobs.latest_totals(spark, sink, ["word"])
    assert {r.word: r.n for r in totals.collect()} == {"text": 50, **{str(k): 10 for k in range(5)}}
    read = {f.split(sink)[1].rsplit("/", 1)[0] for f in totals.inputFiles()}
    assert read == {"/_current/batch_id=3", "/batch_id=4"}
