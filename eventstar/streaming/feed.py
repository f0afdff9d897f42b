"""Live-feed jobs: staging ingest, current leases, quarantine and windowed counts.

The input is a streaming DataFrame with the Kafka source columns (key, value, topic,
partition, offset, timestamp, timestampType), from ``readStream.format("kafka")`` or any
other streaming source with that schema. Records may be delivered more than once and out of
order; each (topic, partition, offset) counts once. Sinks are written with ``foreachBatch``
in ways that are safe to replay, and every query keeps a checkpoint for restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventstar.functions.text import TEST_MESSAGE_MARKER
from eventstar.operators.keyed_log import KeyedLog
from eventstar.plans import logs, reports
from eventstar.plans.incremental import IncrementalStar
from eventstar.sources.kafka import KAFKA_SCHEMA, RECORD_ID, flat_feed_events, value_is_object


def read_feed_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files in the Kafka layout from ``folder`` with the stated schema."""
    reader = spark.readStream.schema(KAFKA_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_records(records: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop repeated deliveries of a record that arrive within ``delay`` of event time."""
    return records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_ID)


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a stream's checkpoint: new for a new checkpoint, kept on restart."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def _batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    return f"stream-{_stream_id(spark, checkpoint)}-{batch_id:012d}"


def start_ingest(
    records: DataFrame, star: IncrementalStar, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep staging, dimensions and fact of ``star`` current with the feed.

    Each micro-batch is one load batch named after the stream and its batch id: records already staged by
    another batch are skipped, and a replayed batch overwrites its own partitions. No
    watermark is needed, so records that arrive late are still staged. A repeated delivery has the
    record's broker timestamp, so a batch is compared only with staged records of the time it spans.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(star.spark, checkpoint, batch_id)
        clean = logs.clean_events(flat_feed_events(batch.dropDuplicates(RECORD_ID)))
        staging = star.wh.raw("raw_data")
        if star.wh.exists(staging):
            earlier = star.spark.table(staging).where((F.col("load_batch") != name) & _in_time_of(batch)).select(*RECORD_ID)
            clean = clean.join(earlier, RECORD_ID, "left_anti")
        star.load_batch(clean, name)

    return _run(records.writeStream.foreachBatch(ingest), checkpoint, available_now)


def _in_time_of(batch: DataFrame) -> Column:
    """True for staged records from between the first and the last timestamp of a batch, and for those without one."""
    at = F.unix_millis("timestamp")
    first, last = batch.select(F.min(at), F.max(at)).first()
    created = F.col("CreateTime")
    return created.isNull() if first is None else created.isNull() | created.between(first, last)


def start_current_leases(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the latest lease per leased address in the folder ``path``.

    The latest lease is a max over (CreateTime, offset, topic, partition), so repeated and
    late records do not change the result.
    """

    log = current_leases(records.sparkSession, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.add(_lease_candidates(logs.clean_events(flat_feed_events(batch))), _batch_name(batch.sparkSession, checkpoint, batch_id))

    return _run(records.writeStream.foreachBatch(apply), checkpoint, available_now)


def current_leases(spark: SparkSession, path: str) -> KeyedLog:
    """What :func:`start_current_leases` keeps: the latest lease of each address."""
    return KeyedLog(spark, path, ["ip"], ["leased_at", "offset", "topic", "partition"])


def _lease_candidates(clean: DataFrame) -> DataFrame:
    return reports.lease_events(clean).select(
        "ip", "mac", "client_name", "opt82", F.col("CreateTime").alias("leased_at"), "offset", "topic", "partition"
    )


def start_quarantine(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Divert records that cleaning drops, with the reason, into the folder ``path``."""
    log = quarantine(records.sparkSession, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        flat = flat_feed_events(batch, keep=["value"])
        reason = (
            F.when(~value_is_object("value"), "broken_value")
            .when(F.col("message").isNull(), "null_message")
            .when(F.col("message").contains(TEST_MESSAGE_MARKER), "test_message")
        )
        rejected = (
            flat.select(*RECORD_ID, reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(RECORD_ID)
        )
        log.add(rejected, _batch_name(batch.sparkSession, checkpoint, batch_id))

    return _run(records.writeStream.foreachBatch(apply), checkpoint, available_now)


def quarantine(spark: SparkSession, path: str) -> KeyedLog:
    """What :func:`start_quarantine` keeps: one row per record."""
    return KeyedLog(spark, path, RECORD_ID, [])


def start_windowed_counts(
    records: DataFrame, path: str, checkpoint: str, window: str = "10 minutes", delay: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct records per host in tumbling broker-time windows, kept in ``path``.

    A watermark of ``delay`` bounds the state: records up to that far behind the latest seen
    timestamp still count; repeated deliveries within it are dropped.
    """
    hosts = records.select(
        "topic", "partition", "offset", "timestamp",
        F.from_json(F.col("key").cast("string"), "host string").getField("host").alias("host"),
    )
    counts = (
        distinct_records(hosts, delay)
        .groupBy(F.window("timestamp", window).getField("start").alias("window_start"), "host")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    log = windowed_counts(records.sparkSession, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.add(batch, _batch_name(batch.sparkSession, checkpoint, batch_id))

    return _run(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)


def windowed_counts(spark: SparkSession, path: str) -> KeyedLog:
    """What :func:`start_windowed_counts` keeps. A window's count only grows, so the greatest is the latest."""
    return KeyedLog(spark, path, ["window_start", "host"], ["events"])
