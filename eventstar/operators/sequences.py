"""Order-dependent steps (previous row, runs, gaps) that stay balanced under skew.

Instead of a window partitioned by a group key, which sends a hot group to one task, rows
are numbered in the global order with :func:`dense_keys` and neighbours are found by an
equi-join on the unique position, which spreads evenly whatever the group sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.operators.keys import dense_keys

SEQ = "_seq"


def with_previous(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add the previous row's ``columns`` (in the total order ``order_by``) as ``prefix+col``.

    Also keeps the global position ``_seq`` (0-based). The first row gets NULLs.
    """
    numbered = dense_keys(df, order_by, SEQ, start=0)
    prev = numbered.select((F.col(SEQ) + 1).alias(SEQ), *[F.col(c).alias(prefix + c) for c in columns])
    return numbered.join(prev, SEQ, "left")


def runs(
    df: DataFrame, group: str, order_by: Sequence[str], value: str, time: str
) -> DataFrame:
    """Maximal runs of equal ``value`` within each ``group``, in the order ``order_by``.

    ``order_by`` must start with ``group`` and be a total order. One row per run: the group,
    the value, ``valid_from`` (``time`` of its first row), ``valid_to`` (``time`` of the next
    run's first row in the same group, NULL for the last run) and ``rows`` in the run.
    """
    with_prev = with_previous(df, order_by, [group, value])
    is_start = (
        F.col("prev_" + group).isNull()
        | (F.col("prev_" + group) != F.col(group))
        | ~F.col("prev_" + value).eqNullSafe(F.col(value))
    )
    starts = with_prev.where(is_start).select(SEQ, group, value, time)
    total = df.count()
    numbered = dense_keys(starts, [SEQ], "_run", start=0)
    following = numbered.select(
        (F.col("_run") - 1).alias("_run"),
        F.col(SEQ).alias("_next_seq"),
        F.col(group).alias("_next_group"),
        F.col(time).alias("_next_time"),
    )
    joined = numbered.join(following, "_run", "left")
    return joined.select(
        F.col(group),
        F.col(time).alias("valid_from"),
        F.col(value),
        F.when(F.col("_next_group") == F.col(group), F.col("_next_time")).alias("valid_to"),
        (F.coalesce(F.col("_next_seq"), F.lit(total)) - F.col(SEQ)).cast("bigint").alias("rows"),
    )


def integer_gaps(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Runs of integers missing between consecutive distinct values of ``value`` per group.

    One row per gap: the group columns, ``gap_start``, ``gap_end`` and ``missing``.
    """
    distinct = df.select(*groups, value).where(F.col(value).isNotNull()).distinct()
    with_prev = with_previous(distinct, [*groups, value], [*groups, value])
    same = F.lit(True)
    for g in groups:
        same = same & F.col("prev_" + g).eqNullSafe(F.col(g))
    gaps = with_prev.where(
        F.col("prev_" + value).isNotNull() & same & (F.col(value) - F.col("prev_" + value) > 1)
    )
    return gaps.select(
        *groups,
        (F.col("prev_" + value) + 1).alias("gap_start"),
        (F.col(value) - 1).alias("gap_end"),
        (F.col(value) - F.col("prev_" + value) - 1).alias("missing"),
    )
