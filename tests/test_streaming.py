"""Streaming jobs, stopped and restarted from their checkpoint, end with the batch answer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventstar.plans import logs, queries, reports
from eventstar.plans.incremental import IncrementalStar
from eventstar.sources.kafka import RECORD_ID, flat_feed_events
from eventstar.streaming import feed
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def feed_parts(spark):
    """The sf0.01 feed split into four files by broker time, oldest first."""
    work = tempfile.mkdtemp(prefix="run-")
    records = spark.read.parquet(os.path.join(data_dir("sf0.01"), "kafka_feed.parquet"))
    split = os.path.join(work, "split")
    records.repartitionByRange(4, "timestamp").write.parquet(split)
    files = sorted(f for f in os.listdir(split) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.utime(os.path.join(split, f), (1_000_000 + i, 1_000_000 + i))
    return records, split, files


def stream_twice(spark, split, files, start):
    """Run a query over the first half of the files, stop, add the rest, restart."""
    inbox = tempfile.mkdtemp(prefix="run-")
    ckpt = tempfile.mkdtemp(prefix="run-")
    for f in files[:2]:
        os.link(os.path.join(split, f), os.path.join(inbox, f))
    start(feed.read_feed_stream(spark, inbox, max_files_per_trigger=1), ckpt).awaitTermination()
    for f in files[2:]:
        os.link(os.path.join(split, f), os.path.join(inbox, f))
    start(feed.read_feed_stream(spark, inbox, max_files_per_trigger=1), ckpt).awaitTermination()


def distinct_flat(records):
    return flat_feed_events(records.dropDuplicates(RECORD_ID))


def test_windowed_counts(spark, feed_parts):
    records, split, files = feed_parts
    out = tempfile.mkdtemp(prefix="run-") + "/w"
    stream_twice(spark, split, files, lambda s, c: feed.start_windowed_counts(s, out, c))
    hosts = records.dropDuplicates(RECORD_ID).select(
        F.window("timestamp", "10 minutes").getField("start").alias("window_start"),
        F.from_json(F.col("key").cast("string"), "host string").getField("host").alias("host"),
    )
    expected = hosts.groupBy("window_start", "host").agg(F.count(F.lit(1)).alias("events"))
    assert_same_rows(rows_of_spark(feed.windowed_counts(spark, out).rows().select(*expected.columns)), rows_of_spark(expected))


def test_current_leases(spark, feed_parts):
    records, split, files = feed_parts
    out = tempfile.mkdtemp(prefix="run-") + "/l"
    stream_twice(spark, split, files, lambda s, c: feed.start_current_leases(s, out, c))
    expected = reports.current_lease_by_ip(logs.clean_events(distinct_flat(records)))
    got = feed.current_leases(spark, out).rows().select(*expected.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_quarantine(spark, feed_parts):
    records, split, files = feed_parts
    out = tempfile.mkdtemp(prefix="run-") + "/q"
    stream_twice(spark, split, files, lambda s, c: feed.start_quarantine(s, out, c))
    flat = distinct_flat(records)
    kept = logs.clean_events(flat).select(*RECORD_ID)
    dropped = flat.select(*RECORD_ID).join(kept, RECORD_ID, "left_anti")
    got = feed.quarantine(spark, out).rows().select(*RECORD_ID)
    assert_same_rows(rows_of_spark(got), rows_of_spark(dropped.select(F.col("topic"), F.col("partition").cast("int"), "offset")))


def test_ingest_keeps_staging_dims_and_fact_consistent(spark, feed_parts):
    records, split, files = feed_parts
    root = tempfile.mkdtemp(prefix="run-")
    tag = os.path.basename(root).replace("-", "_")
    star = IncrementalStar(spark, root, raw_db=f"rs_{tag}", dw_db=f"ds_{tag}")
    stream_twice(spark, split, files, lambda s, c: feed.start_ingest(s, star, c))
    expected = logs.clean_events(distinct_flat(records))
    staged = star.staging().drop("load_batch")
    assert_same_rows(rows_of_spark(staged), rows_of_spark(expected))
    fact = star.fact()
    assert fact.count() == expected.count()
    hosts = spark.table(star.wh.dw("dim_host"))
    assert hosts.groupBy("host").count().where("count > 1").count() == 0
    orphans = fact.join(hosts, "host_id", "left_anti").count()
    assert orphans == 0


@pytest.mark.parametrize("name", ["streaming_current_leases", "streaming_ingest", "streaming_windowed_counts", "streaming_quarantine"])
def test_feed_table_may_be_a_folder_of_files(spark, name):
    work, job = tempfile.mkdtemp(prefix="run-"), getattr(queries, f"{name}_job")
    records = spark.read.parquet(os.path.join(data_dir("sf0.001"), "kafka_feed.parquet"))
    records.repartition(3).write.parquet(os.path.join(work, "kafka_feed.parquet"))
    got = rows_of_spark(job(spark, work))
    assert got
    assert_same_rows(got, rows_of_spark(job(spark, data_dir("sf0.001"))))
