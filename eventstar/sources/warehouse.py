"""Warehouse namespaces, typed tables and sinks in the session catalog.

A :class:`Warehouse` owns two namespaces under one root URI: a staging namespace (``raw``)
and a warehouse namespace (``dw``). Tables are Parquet, stored under the namespace folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventstar.session import qualify
from eventstar.sources.files import has_data_files, path_exists

MODES = ("error", "overwrite")


class TableExistsError(RuntimeError):
    """A table to be written already exists and the mode is ``error``."""


class NotPreparedError(RuntimeError):
    """A part of the warehouse that a load was told not to create is missing."""


class Warehouse:
    """Namespaces ``raw_db`` and ``dw_db`` located at ``root/raw`` and ``root/dw``."""

    def __init__(self, spark: SparkSession, root: str, raw_db: str = "raw", dw_db: str = "dw"):
        self.spark = spark
        self.root = qualify(spark, root)
        self.raw_db = raw_db
        self.dw_db = dw_db

    # -- namespaces -------------------------------------------------------------------
    def location_of(self, namespace: str) -> str | None:
        if not self.spark.catalog.databaseExists(namespace):
            return None
        rows = self.spark.sql(f"DESCRIBE NAMESPACE `{namespace}`").collect()
        info = {r[0].lower(): r[1] for r in rows}
        return info.get("location")

    def create_namespaces(self) -> None:
        """Create both namespaces; an existing one must already be at the same location."""
        for namespace, folder in ((self.raw_db, "raw"), (self.dw_db, "dw")):
            wanted = f"{self.root}/{folder}"
            found = self.location_of(namespace)
            if found is None:
                self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{wanted}'")
            elif qualify(self.spark, found) != qualify(self.spark, wanted):
                raise RuntimeError(
                    f"namespace {namespace} exists at {found}, not at {wanted}"
                )

    def check_namespaces(self) -> None:
        """Raise unless both namespaces are there; those that an earlier session made are registered."""
        folders = {self.raw_db: f"{self.root}/raw", self.dw_db: f"{self.root}/dw"}
        missing = [n for n, f in folders.items() if self.location_of(n) is None and not path_exists(self.spark, f)]
        if missing:
            raise NotPreparedError(f"namespaces that should have been set up are missing: {', '.join(missing)}")
        self.create_namespaces()

    def namespaces(self) -> DataFrame:
        """One row per namespace: name, fully qualified location and number of tables."""
        rows = []
        for namespace in (self.raw_db, self.dw_db):
            location = self.location_of(namespace)
            n = len(self.spark.catalog.listTables(namespace)) if location else 0
            rows.append((namespace, location, n))
        return self.spark.createDataFrame(
            rows, "namespace string, location string, n_tables bigint"
        )

    # -- tables -----------------------------------------------------------------------
    def raw(self, table: str) -> str:
        return f"{self.raw_db}.{table}"

    def dw(self, table: str) -> str:
        return f"{self.dw_db}.{table}"

    def path_of(self, name: str) -> str:
        """Folder of a table of this warehouse, given as ``namespace.table``."""
        namespace, _, table = name.partition(".")
        return f"{self.root}/{'raw' if namespace == self.raw_db else 'dw'}/{table.lower()}"

    def exists(self, name: str) -> bool:
        """Whether there is such a table. One that another session left under the root is registered."""
        if self.spark.catalog.tableExists(name):
            return True
        if not has_data_files(self.spark, self.path_of(name)):
            return False
        self.spark.catalog.createTable(name, path=self.path_of(name), source="parquet")
        if any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            self.spark.catalog.recoverPartitions(name)
        return True

    def create_table(self, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty Parquet table; an existing table must have the same schema."""
        if self.exists(name):
            found = self.spark.table(name).schema
            if [(f.name, f.dataType) for f in found.fields] != [
                (f.name, f.dataType) for f in schema.fields
            ]:
                raise RuntimeError(f"table {name} exists with another schema: {found.simpleString()}")
            return self.spark.table(name)
        self.spark.catalog.createTable(name, path=self.path_of(name), source="parquet", schema=schema)
        return self.spark.table(name)

    def check_absent(self, names: Sequence[str]) -> None:
        """Raise before any write if one of the tables exists."""
        present = [n for n in names if self.exists(n)]
        if present:
            raise TableExistsError(f"tables already exist: {', '.join(present)}")

    def check_present(self, names: Sequence[str]) -> None:
        """Raise before any write if one of the tables is missing."""
        missing = [n for n in names if not self.exists(n)]
        if missing:
            raise NotPreparedError(f"tables that should have been set up are missing: {', '.join(missing)}")

    def save(
        self,
        df: DataFrame,
        name: str,
        mode: str = "error",
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the Parquet table ``name``; ``mode`` is ``error`` or ``overwrite``."""
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        if self.exists(name) and mode == "error":
            raise TableExistsError(f"table {name} already exists")
        writer = df.write.format("parquet").mode("overwrite" if mode == "overwrite" else "errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("path", self.path_of(name)).saveAsTable(name)
        return self.spark.table(name)

    def table(self, name: str, n: int | None = None) -> DataFrame:
        """Read a table back, whole or as a preview of any ``n`` rows."""
        return table_scan(self.spark, name, n)


def table_scan(spark: SparkSession, name: str, n: int | None = None) -> DataFrame:
    """A catalog table by name; with ``n``, any ``n`` of its rows (no order implied)."""
    df = spark.table(name)
    return df if n is None else df.limit(n)


def append_by_name(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to table ``name``, binding columns by name.

    The column sets must be equal (a missing or extra column is an error). Values are
    converted by Spark's table-insertion rules, which reject values that do not fit the
    column type, so a failed append adds no rows.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    wanted = [f.name for f in target.fields]
    given = df.columns
    missing = [c for c in wanted if c not in given]
    extra = [c for c in given if c not in wanted]
    if missing or extra:
        raise ValueError(f"append to {name}: missing columns {missing}, extra columns {extra}")
    df.select(*[F.col(f"`{c}`") for c in wanted]).write.insertInto(name)
    return spark.table(name)
