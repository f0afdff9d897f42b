"""A table of keyed rows that batches are added to, and whose readers take the latest row of each key.

A batch writes a folder of its own and touches no other, so that a stop in mid-write loses nothing: the batch is
written anew when it is repeated. When many batches have come together, the latest rows are written once more as the
start of a new generation. Readers go over to it when it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstar.sources.files import folder_names


class KeyedLog:
    """The log in folder ``path``: one row per ``keys``, the greatest by ``order`` if there are several.

    NULL is a key value like others. Rows that tie in ``order`` are compared by their other columns. There may be one
    writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], compact_after: int = 200):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.order, self.compact_after = list(keys), list(order), compact_after

    def _generation(self) -> int:
        """The last generation that is complete; the first one starts empty."""
        return max((int(n.removeprefix("complete-")) for n in folder_names(self.spark, self.path) if n.startswith("complete-")), default=0)

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation}"

    def latest(self, rows: DataFrame) -> DataFrame:
        """One row per key."""
        rest = [c for c in rows.columns if c not in (*self.keys, *self.order)]
        best = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.order, *rest)).alias("_best"))
        return best.select(*[c if c in self.keys else F.col("_best").getField(c).alias(c) for c in rows.columns])

    def add(self, batch: DataFrame, name: str) -> None:
        """Add a batch. A name that was used before replaces that batch, so a repeated batch counts once."""
        generation = self._generation()
        if len(folder_names(self.spark, self._folder(generation))) >= self.compact_after:
            generation = self.compact()
        self.latest(batch).write.mode("overwrite").parquet(f"{self._folder(generation)}/{name}")

    def compact(self) -> int:
        """Write the latest rows as the start of a new generation, and return its number."""
        generation = self._generation() + 1
        self.rows().write.mode("overwrite").parquet(f"{self._folder(generation)}/start")
        # Seen only now: a stop before this line leaves readers with the generation before.
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.path}/complete-{generation}")
        return generation

    def rows(self) -> DataFrame:
        """The latest row of each key."""
        folder = self._folder(self._generation())
        return self.latest(self.spark.read.parquet(*[f"{folder}/{n}" for n in folder_names(self.spark, folder)]))

    def superseded(self) -> list[str]:
        """Folders of earlier generations. They can be deleted once no reader is on them any more."""
        last = self._generation()
        return [self._folder(g) for g in range(last) if folder_names(self.spark, self._folder(g))]
