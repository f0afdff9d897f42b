"""Column drops, regex fields, row filters and column profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.functions.text import first_group, is_present, lacks


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the listed columns by exact, case-sensitive name; absent names are ignored."""
    drop = set(names)
    keep = [i for i, c in enumerate(df.columns) if c not in drop]
    # Select by position, so names that differ only in case stay distinct.
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[f"_c{i}" for i in keep]).toDF(*[df.columns[i] for i in keep])


def regex_extract_fields(df: DataFrame, column: str, patterns: Mapping[str, str]) -> DataFrame:
    """Add one string column per pattern: group 1 of the first match, '' on no match."""
    return df.withColumns({name: first_group(column, p) for name, p in patterns.items()})


def exclude_substring(df: DataFrame, column: str, marker: str, keep_null: bool = False) -> DataFrame:
    """Keep rows whose text lacks ``marker`` (literal, case-sensitive).

    NULL text is dropped too, unless ``keep_null``.
    """
    cond = lacks(column, marker)
    if keep_null:
        cond = F.col(column).isNull() | cond
    return df.where(cond)


def filter_complete_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose key columns are all non-NULL, and non-empty for strings (no trimming)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_present(c, types[c])
    return df.where(cond)


def find_null_columns(df: DataFrame) -> DataFrame:
    """Per column: number of non-NULL values and whether the column is entirely NULL.

    One aggregate pass with partial aggregation; the result has one row per column.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    stacked = counts.unpivot([], df.columns, "column_name", "non_null")
    return stacked.select(
        "column_name", F.col("non_null").cast("bigint").alias("non_null"),
        (F.col("non_null") == 0).alias("all_null"),
    )
