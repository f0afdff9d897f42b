"""As-of join: each row with the latest row of another table that is not after it.

Both tables become one sequence, ordered by key and time and cut into even ranges, however many rows a key
has. The last right-hand row is carried forward within each range; one row per range tells the next ranges
what was carried when it ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstar.session import scratch_path


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    time: tuple[str, str],
    columns: Sequence[str],
    ties: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Every ``left`` row once, with ``columns`` of the matching ``right`` row, or NULLs.

    ``on`` and ``time`` name the key and the time in ``left`` and ``right``. The match has an equal key and
    the greatest time that is not after the left row's; of several, the one that is greatest by the
    ``ties`` columns in order, NULL lowest. Rows with a NULL key or time match nothing.
    """
    spark = left.sparkSession
    (left_key, right_key), (left_time, right_time) = on, time
    events = left.select(
        F.col(left_key).alias("_key"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
        F.struct(*left.columns).alias("_left"), F.xxhash64(*left.columns).alias("_spread"),
    )
    known = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("_key"), F.col(right_time).alias("_time"), F.lit(0).alias("_side"),
        F.struct(F.lit(0), *ties).alias("_ties"), F.struct(F.col(right_key).alias("_key"), F.struct(*columns).alias("_row")).alias("_right"),
    )
    # The hash only keeps equal keys and times from having to share a range.
    order = ["_key", "_time", "_side", "_ties", "_spread"]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "as-of")
    (
        known.unionByName(events, allowMissingColumns=True)
        .repartitionByRange(n, *order).sortWithinPartitions(*order)
        .select("_key", "_time", "_left", "_right", F.monotonically_increasing_id().alias("_place"))
        .write.parquet(path)
    )
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))

    ends = rows.groupBy("_range").agg(F.max_by("_right", F.when(F.col("_right").isNotNull(), F.col("_place"))).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ends = ends.select("_range", F.last("_end", ignorenulls=True).over(earlier).alias("_end"))
    so_far = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.withColumn("_last", F.last("_right", ignorenulls=True).over(so_far)).where(F.col("_left").isNotNull())
    found = F.coalesce("_last", "_end")
    same = (found.getField("_key") == F.col("_key")) & F.col("_time").isNotNull()

    def value(column: str) -> Column:
        return F.when(same, found.getField("_row").getField(column)).alias(column)

    return carried.join(F.broadcast(ends), "_range").select("_left.*", *map(value, columns))
