"""Idempotent writes: rerunning or resuming a batch never duplicates or loses rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from logscope.plans.ingest import ingest_access_log, structured_requests, upsert_access_log
from logscope.sources.sinks import merge_new_rows, repeated_keys, without_repeats, write_table
from logscope.sources.tables import access_log


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_idempotent_and_resumable(spark):
    path = tempfile.mkdtemp(prefix="logscope-merge-") + "/t"
    schema = "k long, day string, v string"
    first = spark.createDataFrame([(1, "d1", "a"), (2, "d1", "b"), (3, "d2", "c")], schema)
    second = spark.createDataFrame([(2, "d1", "b"), (4, "d2", "d"), (5, "d3", "e")], schema)
    merge_new_rows(spark, first, path, ["k"], "day", "batch", 0)
    new = merge_new_rows(spark, second, path, ["k"], "day", "batch", 1)
    assert sorted(r.k for r in new.collect()) == [4, 5]
    once = _rows(spark.read.parquet(path).select("k", "day", "v"))

    # The same batch again, as after a crash before the stream committed it.
    merge_new_rows(spark, second, path, ["k"], "day", "batch", 1)
    assert _rows(spark.read.parquet(path).select("k", "day", "v")) == once

    # A batch that failed midway left only one of its partitions behind.
    partial = second.where("day = 'd3'").withColumn("batch", F.lit(2))
    write_table(partial.withColumn("k", F.col("k") + 100), path, ["day", "batch"])
    third = second.withColumn("k", F.col("k") + 100)
    merge_new_rows(spark, third, path, ["k"], "day", "batch", 2)
    got = _rows(spark.read.parquet(path).select("k", "day", "v"))
    assert got == sorted(once + [(102, "d1", "b"), (104, "d2", "d"), (105, "d3", "e")])


def test_ingest_rerun_leaves_table_unchanged(spark, small_dir):
    path = tempfile.mkdtemp(prefix="logscope-ingest-") + "/requests"
    first = _rows(ingest_access_log(spark, small_dir, path))
    again = _rows(ingest_access_log(spark, small_dir, path))
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids)) == access_log(spark, small_dir).select("request_id").distinct().count()


def test_upsert_equals_one_pass_ingest(spark, odd_dir):
    records = access_log(spark, odd_dir)
    upserted = upsert_access_log(spark, odd_dir, tempfile.mkdtemp(prefix="logscope-upsert-") + "/t")
    assert _rows(upserted) == _rows(structured_requests(records))


def test_merge_writes_few_files(spark):
    path = tempfile.mkdtemp(prefix="logscope-merge-") + "/t"
    rows = spark.range(400).select(F.col("id").alias("k"), F.concat(F.lit("d"), F.col("id") % 20).alias("day"))
    for batch in range(2):
        merge_new_rows(spark, rows.withColumn("k", F.col("k") + 300 * batch), path, ["k"], "day", "batch", batch)
    files = spark.read.parquet(path).select("day", "batch", F.col("_metadata.file_path").alias("file")).distinct()
    assert files.count() == files.select("day", "batch").distinct().count() == 40
    assert spark.read.parquet(path).count() == 700


def test_merge_by_keys_first_stores_the_same_rows(spark):
    schema = "k long, day string, v string"
    batches = [[(k % 40 or None, f"d{k % 4}", "v") for k in range(n, n + 70)] for n in (0, 25, 60)]
    stored = []
    for reread in (False, True):
        path = tempfile.mkdtemp(prefix="logscope-merge-") + "/t"
        for number in (0, 1, 1, 2):  # one batch comes again
            merge_new_rows(spark, spark.createDataFrame(batches[number], schema), path, ["k"], "day", "batch", number, reread=reread)
        stored.append(sorted(map(tuple, spark.read.parquet(path).select("k", "day", "v", "batch").collect()), key=repr))
    assert stored[0] == stored[1] and len(stored[0]) > 40


def test_rows_with_new_keys_are_not_sorted(spark, small_dir):
    log = access_log(spark, small_dir)
    repeated = repeated_keys(log, ["request_id"], log.where("request_id % 50 = 0")).persist()
    assert 0 < repeated.count() < log.count()
    plan = without_repeats(log, ["request_id"], repeated)._jdf.queryExecution().executedPlan().toString()
    repeated.unpersist()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
