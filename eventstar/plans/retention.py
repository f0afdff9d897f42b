"""Delete old logs from a loaded warehouse, with the dimension members that nothing refers to any more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.plans import logs
from eventstar.session import scratch_path, without_sorts
from eventstar.sources.files import path_exists
from eventstar.sources.warehouse import Warehouse

TOTALS = "table_name string, rows_deleted bigint, rows_left bigint"


def purge_expired(wh: Warehouse, cutoff_ms: int, work: str | None = None) -> DataFrame:
    """Delete staged events and facts from before ``cutoff_ms``, then members that no fact row left refers to.

    Rows without a CreateTime and default members stay, and no id changes. Tables that lose rows are rewritten,
    so that their files don't hold any deleted row. Returns the rows deleted and left of each table.

    What stays is first written to the folder ``work``, then the tables are overwritten from there. If a run stops
    between the two, run it again with the same folder: the copies are complete, and it goes on from them. The
    folder is left behind; choose one that the retention rules of your storage cover.
    """
    spark = wh.spark
    work = work or scratch_path(spark, "purge")
    names = {"raw_data": wh.raw("raw_data"), logs.FACT_TABLE: wh.dw(logs.FACT_TABLE), **{d.name: wh.dw(d.name) for d in logs.LOG_DIMENSIONS}}

    if not path_exists(spark, f"{work}/totals"):
        fresh = F.col("CreateTime").isNull() | (F.col("CreateTime") >= cutoff_ms)
        kept = {}
        for name in ("raw_data", logs.FACT_TABLE):
            kept[name] = _copy(spark.table(names[name]).where(fresh), f"{work}/{name}")
        for dim in logs.LOG_DIMENSIONS:
            # Distinct keys per referring column: a hot member is one row before anything is joined.
            used = [kept[logs.FACT_TABLE].select(F.col(x.output).alias(dim.key)).distinct() for name, x in logs.FACT_LOOKUPS if name == dim.name]
            members = spark.table(names[dim.name])
            referred = members.where(F.col(dim.key) != -1).join(reduce(DataFrame.union, used), dim.key, "left_semi")
            with without_sorts(spark):
                kept[dim.name] = _copy(members.where(F.col(dim.key) == -1).unionByName(referred), f"{work}/{dim.name}")
        totals = [(n, spark.table(names[n]).count() - (left := kept[n].count()), left) for n in names]
        _copy(spark.createDataFrame(totals, TOTALS).coalesce(1), f"{work}/totals")

    totals = spark.read.parquet(f"{work}/totals")
    for row in totals.where("rows_deleted > 0").collect():
        name = names[row["table_name"]]
        spark.catalog.refreshTable(name)
        spark.read.parquet(f"{work}/{row['table_name']}").select(*spark.table(name).columns).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").insertInto(name)
    return totals


def _copy(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
