"""Compare two copies of the same records: the CSV export and the live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstar.functions.text import is_present
from eventstar.plans.queries import flat_events, table
from eventstar.sources.kafka import RECORD_ID, flat_feed_events


def row_hash(df: DataFrame, seed: str) -> Column:
    """A hash of all columns that tells NULL from every value, and does not let values change places."""
    return F.xxhash64(F.lit(seed), *[x for c in df.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])


def reconcile(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Records that one side lost, or of which no export version equals the feed's: ``topic, partition, offset, day, status``.

    Both are flat events with the same columns. Compared are the UTC days on which both sides have records. A
    record's day is that of its feed version, or else of its latest export version. Versions that are equal fall
    together before records are looked at as a whole, so a record may have any number of them.
    """
    day = F.date_from_unix_date(F.floor(F.col("CreateTime") / 86_400_000).cast("int"))

    def versions(events: DataFrame, side: str) -> DataFrame:
        known = is_present("topic") & F.col("partition").isNotNull() & F.col("offset").isNotNull()
        return events.where(known).select(
            *RECORD_ID, row_hash(events, "a").alias("h1"), row_hash(events, "b").alias("h2"), day.alias("day"), F.lit(side == "feed").alias("in_feed"))

    both = versions(export, "export").unionByName(versions(feed.select(*export.columns), "feed"))
    days = both.where("day IS NOT NULL").groupBy("day").agg(F.count_distinct("in_feed").alias("sides")).where("sides = 2").select("day")
    per_version = both.groupBy(*RECORD_ID, "h1", "h2").agg(
        F.max(F.when(F.col("in_feed"), F.col("day"))).alias("feed_day"), F.max(F.when(~F.col("in_feed"), F.col("day"))).alias("export_day"),
        F.bool_or("in_feed").alias("in_feed"), F.bool_or(~F.col("in_feed")).alias("in_export"))
    records = per_version.groupBy(*RECORD_ID).agg(
        F.coalesce(F.max("feed_day"), F.max("export_day")).alias("day"), F.bool_or("in_feed").alias("in_feed"),
        F.bool_or("in_export").alias("in_export"), F.bool_or(F.col("in_feed") & F.col("in_export")).alias("equal"))
    status = F.when(~F.col("in_feed"), "only_export").when(~F.col("in_export"), "only_feed").otherwise("differs")
    # One row per day.
    return records.where("NOT equal").join(F.broadcast(days), "day").select(*RECORD_ID, "day", status.alias("status"))


def reconcile_export_with_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the export and the feed that do not match, on the days that both cover."""
    return reconcile(flat_events(spark, data_dir), flat_feed_events(table(spark, data_dir, "kafka_feed")))
