"""Dimension builders: members from events, dense keys and a default member."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.functions.text import is_present
from eventstar.operators.keys import dense_keys


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column; NULL and '' each count as a value."""
    return df.select(F.col(f"`{column}`")).distinct()


def distinct_tuples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the columns; NULL equals NULL here."""
    return df.select(*[F.col(f"`{c}`") for c in columns]).distinct()


def union_distinct_columns(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Pool several columns into one duplicate-free column, in a single scan."""
    return df.select(F.explode(F.array(*[F.col(f"`{c}`") for c in columns])).alias(name)).distinct()


@dataclass(frozen=True)
class Dimension:
    """How to build one dimension from events.

    ``sources`` maps dimension columns to event columns; several mappings pool their values
    into one member set (a role-playing dimension such as addresses). ``derived`` adds columns
    computed from the natural key. ``valid`` filters candidate members (default: every natural
    key column present). ``order_by`` numbers members (default: the natural key). ``default``
    holds the default member's values, keyed ``-1``. ``types`` casts the stored columns.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    sources: tuple[Mapping[str, str], ...]
    types: Mapping[str, str]
    default: Mapping[str, object]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    valid: Callable[[], Column] | None = None
    order_by: tuple[str, ...] | None = None

    @property
    def output_columns(self) -> list[str]:
        return [self.key, *self.columns, *self.derived.keys()]


def candidates(events: DataFrame, dim: Dimension, first: str | None = None) -> DataFrame:
    """Distinct candidate members: natural key values from every source mapping, with their least value of ``first``."""
    also = [first] if first else []
    if len(dim.sources) == 1:
        mapping = dim.sources[0]
        picked = events.select(*[F.col(f"`{mapping[c]}`").alias(c) for c in dim.columns], *also)
    else:
        structs = [
            F.struct(*[F.col(f"`{m[c]}`").alias(c) for c in dim.columns]) for m in dim.sources
        ]
        picked = events.select(F.explode(F.array(*structs)).alias("_m"), *also).select(
            *[F.col("_m").getField(c).alias(c) for c in dim.columns], *also
        )
    return picked.groupBy(*dim.columns).agg(F.min(first).alias(first)) if first else picked.distinct()


def members(events: DataFrame, dim: Dimension, first: str | None = None) -> DataFrame:
    """Valid distinct members with derived columns, before numbering."""
    rows = candidates(events, dim, first)
    if dim.derived:
        # As the row of a generator, they are computed for distinct values: a filter on plain columns would move to the events.
        rows = rows.select("*", F.inline_outer(F.array(F.struct(*[build().alias(n) for n, build in dim.derived.items()]))))
    if dim.valid is not None:
        rows = rows.where(dim.valid())
    else:
        types = {f.name: f.dataType for f in rows.schema.fields}
        cond = F.lit(True)
        for c in dim.columns:
            cond = cond & is_present(c, types[c])
        rows = rows.where(cond)
    return rows


def default_row(events: DataFrame, dim: Dimension) -> DataFrame:
    """The one default member, keyed -1."""
    spark = events.sparkSession
    values = [F.lit(-1).cast("bigint").alias(dim.key)] + [
        F.lit(dim.default[c]).cast(dim.types[c]).alias(c) for c in [*dim.columns, *dim.derived.keys()]
    ]
    return spark.range(1).select(*values)


def build_dimension(events: DataFrame, dim: Dimension, with_default: bool = True) -> DataFrame:
    """Members numbered 1..N in the dimension's order, plus the default member.

    Duplicates are removed with a hash aggregate (partial aggregation first, so a hot value
    collapses on the map side); numbering uses :func:`dense_keys`.
    """
    typed = number_members(members(events, dim), dim)
    if with_default:
        typed = typed.unionByName(default_row(events, dim))
    return typed


def number_members(rows: DataFrame, dim: Dimension, start: int = 1, first: str | None = None) -> DataFrame:
    """Rows of the dimension table for new members, keyed from ``start`` by ``first``, then in the dimension's order."""
    numbered = dense_keys(rows, [*([first] if first else []), *(dim.order_by or dim.columns)], dim.key, start=start)
    return numbered.select(
        F.col(dim.key).cast("bigint").alias(dim.key),
        *[F.col(c).cast(dim.types[c]).alias(c) for c in [*dim.columns, *dim.derived.keys()]],
    )


def _natural_hash(dim: Dimension) -> list[Column]:
    """128 bits of a natural key. Spark's hash passes over NULLs, so where they are is hashed too."""
    parts = [x for c in dim.columns for x in (F.col(c).isNull(), F.col(c).cast(dim.types[c]))]
    return [F.xxhash64(*parts).alias("_h1"), F.xxhash64(F.lit(dim.name), *parts).alias("_h2")]


def missing_members(events: DataFrame, current: DataFrame, dim: Dimension, first: str | None = None) -> DataFrame:
    """Members of ``events`` that the dimension table lacks, numbered after its greatest key.

    With a column ``first`` of events, members are numbered by its least value before the dimension's order.
    Compared by hashes, so that no text of the table's members is shuffled.
    """
    known = current.where(F.col(dim.key) != -1).select(*_natural_hash(dim))
    new = members(events, dim, first).select("*", *_natural_hash(dim)).join(known, ["_h1", "_h2"], "left_anti").drop("_h1", "_h2")
    top = current.agg(F.max(dim.key)).first()[0]
    return number_members(new, dim, start=max(int(top or 0), 0) + 1, first=first)


def number_within(rows: DataFrame, group: str, order_by: str, name: str) -> DataFrame:
    """Number rows 1..N within each group in the order of a column, for all groups in one pass.

    One numbering runs over all groups, and each group's least number is taken off. There is one row per group in
    what is broadcast, so ``group`` must have few values; how many rows a group has does not matter.
    """
    numbered = dense_keys(rows, [group, order_by], name)
    least = numbered.groupBy(group).agg((F.min(name) - 1).alias("_before"))
    return numbered.join(F.broadcast(least), group).withColumn(name, F.col(name) - F.col("_before")).drop("_before")
