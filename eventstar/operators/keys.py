"""Surrogate keys: dense ordered numbering at any size, and stable hash keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstar.session import scratch_path

_POS = "_es_pos"
_PID = "_es_pid"
_LOW_BITS = (1 << 33) - 1


def _cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(f"`{c}`") for c in order_by]


def dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start .. start+N-1`` without gaps in ascending ``order_by`` (NULL first).

    The rows are range-partitioned on the full ordering and sorted within partitions, so no
    single task receives all rows. Each row is tagged with its partition and position, and the
    tagged rows are written once to the shared checkpoint folder: range boundaries come from
    sampling, and materialising them makes the numbering independent of recomputation. A row's
    key is ``start`` + rows in earlier partitions + its position. The per-partition counts are
    one row per partition and are broadcast.

    ``order_by`` must be a total order over the rows (ties get distinct but arbitrary keys).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_by)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    path = scratch_path(spark, "keys")
    tagged.write.parquet(path)
    staged = spark.read.parquet(path)
    pid = F.shiftright(F.col(_POS), 33)
    counts = staged.groupBy(pid.alias(_PID)).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: cumulative row counts of the partitions before each one.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    keyed = staged.join(F.broadcast(offsets), pid == F.col(_PID))
    key = F.lit(start) + F.col("_before") + F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))
    return keyed.select(key.cast("bigint").alias(name), *[F.col(f"`{c}`") for c in df.columns])


def row_number_keys(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Numbering with one global window: simple, but every row passes through one task.

    Kept for comparison with :func:`dense_keys` on small inputs.
    """
    w = Window.orderBy(*_cols(order_by))
    return df.select(F.row_number().over(w).cast("bigint").alias(name), *df.columns)


class HashCollisionError(RuntimeError):
    """Two distinct natural keys hash to the same surrogate key."""


def hash_keys(df: DataFrame, columns: Sequence[str], name: str, check: bool = True) -> DataFrame:
    """Add a 64-bit key computed from the natural key text alone (xxHash64, fixed seed).

    The same natural key gets the same key in every run and data set, and the key is never
    -1 (the default member's key). With ``check``, one distributed aggregation verifies that
    distinct natural keys got distinct keys, and raises naming a colliding pair.
    """
    h = F.xxhash64(*[F.col(f"`{c}`") for c in columns])
    key = F.when(h == F.lit(-1), F.lit(-2)).otherwise(h)
    keyed = df.withColumn(name, key)
    if check:
        natural = F.struct(*[F.col(f"`{c}`") for c in columns])
        clash = (
            keyed.groupBy(name)
            .agg(F.countDistinct(natural).alias("_n"), F.min(natural).alias("_a"), F.max(natural).alias("_b"))
            .where(F.col("_n") > 1)
            .first()
        )
        if clash is not None:
            raise HashCollisionError(
                f"natural keys {tuple(clash['_a'])} and {tuple(clash['_b'])} share key {clash[name]}"
            )
    return keyed
