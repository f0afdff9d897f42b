"""Incremental loads: add batches (export files or stream micro-batches) to a loaded star.

Every batch has a name. Staging and fact rows are stored partitioned by that name, and each
batch overwrites only its own partition, so re-running a batch never duplicates rows. New
dimension members are found by an anti-join against the current members and numbered after
the current maximum key, in the dimension's own order; re-running finds nothing new. A batch
is listed in the ``loaded_batches`` table only after all its writes, and readers see only
listed batches, so a batch stopped halfway is invisible until it is re-run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstar.functions.text import is_present
from eventstar.operators.dimensions import Dimension, missing_members
from eventstar.plans import logs
from eventstar.session import scratch_path
from eventstar.sources.files import path_exists
from eventstar.sources.kafka import RECORD_ID
from eventstar.sources.warehouse import Warehouse, append_by_name

BATCH = "load_batch"
LOADED = "loaded_batches"
BAND = "offset_band"
BAND_OFFSETS = 10_000_000


class IncrementalStar:
    """The log star under ``root``, loaded batch by batch."""

    def __init__(self, spark: SparkSession, root: str, raw_db: str, dw_db: str, dims=logs.LOG_DIMENSIONS):
        self.spark = spark
        self.wh = Warehouse(spark, root, raw_db, dw_db)
        self.dims = dims
        self.wh.create_namespaces()
        logs.create_dimension_tables(self.wh, dims)
        if not self.wh.exists(self.wh.raw(LOADED)):
            self.wh.create_table(self.wh.raw(LOADED), _loaded_schema())

    def loaded(self) -> set[str]:
        return {r[0] for r in self.spark.table(self.wh.raw(LOADED)).select(BATCH).distinct().collect()}

    def add_members(self, events: DataFrame, dim: Dimension, first: str | None = None) -> None:
        """Append members of ``events`` that the dimension lacks, keyed after its maximum, by ``first`` if given."""
        name = self.wh.dw(dim.name)
        append_by_name(missing_members(events, self.spark.table(name), dim, first), name)

    def _overwrite_partition(self, df: DataFrame, table: str) -> None:
        if not self.wh.exists(table):
            # Stored as a table option, so later overwrites replace only their own batch.
            (
                df.write.format("parquet")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .saveAsTable(table)
            )
            return
        ordered = df.select(*self.spark.table(table).columns)
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)

    def load_batch(self, clean: DataFrame, batch: str, stop: Callable[[str], None] | None = None) -> bool:
        """Load one batch of clean events; False if it was already loaded.

        ``stop`` is called with the name of each finished step (a test hook to interrupt).
        """
        return bool(self.load_batches(clean.withColumn(BATCH, F.lit(batch)), [batch], stop))

    def load_batches(self, clean: DataFrame, batches: Sequence[str], stop: Callable[[str], None] | None = None) -> list[str]:
        """Load several batches in one pass; returns those that were not loaded before.

        ``load_batch`` names the batch of each clean event. Every batch has its own partitions and entry
        in ``loaded_batches``, and members get the keys that loading one batch after the other, in the
        order of ``batches``, gives them. The number of jobs does not grow with the number of batches.
        """
        listed = self.spark.table(self.wh.raw(LOADED)).where(F.col(BATCH).isin(*batches)).distinct()
        done = {r[0] for r in listed.collect()}
        new = [b for b in dict.fromkeys(batches) if b not in done]
        if not new:
            return []
        step = stop or (lambda _: None)
        wanted = F.col(BATCH).isin(*new)
        self._overwrite_partition(clean.where(wanted), self.wh.raw("raw_data"))
        step("staging")
        staged = self.spark.table(self.wh.raw("raw_data")).where(wanted)
        events, first = staged, None
        if len(new) > 1:
            first = "_batch_order"
            order = self.spark.range(1).select(F.posexplode(F.lit(new)).alias(first, BATCH))
            events = staged.join(F.broadcast(order), BATCH)
        for dim in self.dims:
            self.add_members(events, dim, first)
            step(f"dimension {dim.name}")
        dims = {d.name: self.spark.table(self.wh.dw(d.name)) for d in self.dims}
        fact = logs.build_fact(staged, dims, columns=[*logs.FACT_COLUMNS, (BATCH, "string")])
        if len(new) > 1:  # few files for each batch; Spark splits large ones
            fact = fact.hint("rebalance", BATCH)
        self._overwrite_partition(fact, self.wh.dw(logs.FACT_TABLE))
        step("fact")
        append_by_name(self.spark.range(1).select(F.explode(F.lit(new)).alias(BATCH)), self.wh.raw(LOADED))
        return new

    def visible(self, table: str) -> DataFrame:
        """Rows of a batch-partitioned table that belong to fully loaded batches."""
        done = self.spark.table(self.wh.raw(LOADED)).select(BATCH).distinct()
        return self.spark.table(table).join(done, BATCH, "left_semi")

    def fact(self) -> DataFrame:
        return self.visible(self.wh.dw(logs.FACT_TABLE)).select(*[n for n, _ in logs.FACT_COLUMNS])

    def staging(self) -> DataFrame:
        return self.visible(self.wh.raw("raw_data"))


def _loaded_schema():
    from pyspark.sql import types as T

    return T.StructType([T.StructField(BATCH, T.StringType())])


def file_order(manifest: DataFrame, arrived: DataFrame) -> list[str]:
    """Arrived export files in manifest ``window_start`` order, then by name.

    Files without a manifest row come last. The list has one entry per file, so collecting
    it is bounded by the number of files.
    """
    ordered = (
        arrived.select("export_file").distinct()
        .join(manifest.select("export_file", "window_start"), "export_file", "left")
        .orderBy(F.col("window_start").asc_nulls_last(), "export_file")
    )
    return [r[0] for r in ordered.collect()]


def _latest(rows: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """One row per Kafka record: the greatest by the columns ``first``, then by the others. Rows without a record id go.

    An aggregate, so the versions of a much repeated record are combined before they are shuffled.
    """
    known = F.col("partition").isNotNull() & F.col("offset").isNotNull() & is_present("topic")
    rest = [c for c in rows.columns if c not in RECORD_ID and c not in first]
    best = rows.where(known).groupBy(*RECORD_ID).agg(F.max(F.struct(*first, *rest)).alias("_best"))
    return best.select(*[F.col(c) if c in RECORD_ID else F.col(f"_best.{c}").alias(c) for c in rows.columns if c not in first])


def _in_bands(rows: DataFrame) -> DataFrame:
    """Rows with their band of offsets, ordered so that each task writes few bands and none gets a whole large one."""
    return rows.withColumn(BAND, F.expr(f"offset div {BAND_OFFSETS}")).repartitionByRange(BAND, "offset", "partition", "topic")


def stage_export_records(wh: Warehouse, export_clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """Replace staging by one row per Kafka record of the export, ready for :func:`merge_feed_into_staging`.

    The version in the file exported last is kept, then that in the greater file name. Files
    that the manifest lacks rank lowest.
    """
    exported = manifest.groupBy("export_file").agg(F.max("exported_at").alias("exported_at"))
    versions = export_clean.join(exported, "export_file", "left")
    return wh.save(_in_bands(_latest(versions, ["exported_at", "export_file"])), wh.raw("raw_data"), "overwrite", [BAND])


def merge_feed_into_staging(wh: Warehouse, feed_clean: DataFrame, work: str | None = None) -> DataFrame:
    """Upsert feed records into staging by topic, partition and offset; the feed's version of a record wins.

    Staging is partitioned by bands of offsets. Only bands that the feed has records of are read and
    rewritten, and merging the same records again changes nothing. The new bands are first written to the
    folder ``work``. If a run stops while it replaces bands, run it again with the same folder: it goes on
    from there. The folder is left behind; choose one that the retention rules of your storage cover.
    """
    spark, name = wh.spark, wh.raw("raw_data")
    work = work or scratch_path(spark, "merge")
    if not path_exists(spark, f"{work}/bands/_SUCCESS"):
        _in_bands(_latest(feed_clean)).write.mode("overwrite").parquet(f"{work}/feed")
        feed = spark.read.parquet(f"{work}/feed")
        touched = spark.table(name).join(feed.select(BAND).distinct(), BAND, "left_semi")
        others = touched.join(feed.select(*RECORD_ID), RECORD_ID, "left_anti")
        _in_bands(others.unionByName(feed)).write.mode("overwrite").parquet(f"{work}/bands")
    # Written by path: an insert by table name ignores the option, and would replace all bands.
    bands = spark.read.parquet(f"{work}/bands").select(*spark.table(name).columns)
    bands.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BAND).parquet(wh.path_of(name))
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
