"""Physical plans have the shape the jobs rely on at scale."""

from pyspark.sql import functions as F

from cellstream.plans import cell_jobs, log_jobs, offset_jobs, telemetry_jobs
from cellstream.streaming.jobs import commit_positions


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_pushes_key_bounds_and_family(spark, sf001):
    text = plan(cell_jobs.cells_range_scan(spark, sf001))
    assert "GreaterThanOrEqual(row_key,20260305)" in text
    assert "LessThan(row_key,20260307)" in text
    assert "EqualTo(family,bd)" in text


def test_time_range_query_pushes_key_bounds(spark, sf001):
    text = plan(cell_jobs.bandwidth_time_range_query(spark, sf001))
    assert "GreaterThanOrEqual(row_key,20260305000000)" in text
    assert "LessThan(row_key,20260307000000)" in text


def counted_words(spark, base):
    # With rows printed the job returns its checkpointed counts; the plan that counts them is the one without.
    return log_jobs.direct_word_count(spark, base, show=0)


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(counted_words(spark, sf001))
    assert "EqualTo(topic,verse-feed)" in text
    assert "key:binary" not in text and "timestamp:timestamp" not in text


def test_no_python_in_column_jobs(spark, sf001):
    jobs = [counted_words, log_jobs.batch_offset_ranges, log_jobs.late_records,
            offset_jobs.consumer_lag, offset_jobs.managed_offset_ingest, cell_jobs.cells_to_table,
            cell_jobs.cells_visible_versions, telemetry_jobs.telemetry_latest_per_port]
    for job in jobs:
        text = plan(job(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text, job.__name__


def test_top_k_limits_before_shuffle(spark, sf001):
    text = plan(log_jobs.top_keys_per_topic(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_version_limit_cut_before_shuffle(spark, sf001):
    text = plan(cell_jobs.cells_visible_versions(spark, sf001, limit=2))
    assert "WindowGroupLimit" in text


def test_aggregates_are_partial_before_shuffle(spark, sf001):
    text = plan(counted_words(spark, sf001))
    assert "partial_count" in text


def test_results_follow_a_table_that_grows_and_commit_ids_rise(spark, tmp_path):
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    path, positions = str(tmp_path / "log_records.parquet"), str(tmp_path / "positions")
    for start in (100, 200, 300):
        rows = [("t", 0, start + k, None, b"x", None) for k in range(100)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        found = log_jobs.batch_offset_ranges(spark, str(tmp_path), ["t"]).agg(F.sum("records"), F.count("*")).head()
        assert tuple(found) == (start, start // 50)
        commit_positions(spark.read.parquet(path), "g", positions)
    commits = spark.read.parquet(positions).orderBy("commit_id").collect()
    assert [(r["commit_id"], r["next_offset"]) for r in commits] == [(0, 200), (1, 300), (2, 400)]
    assert not spark.sparkContext._jsc.getPersistentRDDs()
