"""Resolve event values to dimension keys (left outer equi-joins) and assemble facts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.functions.text import is_present
from eventstar.operators.keys import HashCollisionError

# Second seed text for the 128-bit join key of large dimensions.
_SALT = "eventstar-lookup"


@dataclass(frozen=True)
class Lookup:
    """Resolve ``mapping`` (dimension column -> event column) to the dimension key ``key``.

    ``output`` names the new event column. With ``default=-1`` the join sees real members
    only and unresolved values (NULL, '' or unmatched) get -1, one row per event. With
    ``default=None`` the join sees every dimension row, default row included: an event gets
    one row per matching dimension row and NULL when none matches (SQL equality, so NULL
    never matches). ``dim_filter`` restricts the dimension rows that take part.

    ``strategy`` is ``auto`` (Spark picks from table statistics), ``broadcast`` (the
    dimension is known to be small) or ``hash`` (a large dimension: both sides are keyed by a
    128-bit hash of the natural key so only fixed-width keys are shuffled, with a collision
    check on the dimension). Events whose key can match nothing are spread over all partitions,
    whatever the strategy.
    """

    key: str
    mapping: Mapping[str, str]
    output: str
    default: int | None = -1
    strategy: str = "auto"
    dim_filter: Callable[[], Column] | None = None


def _hash128(cols: Sequence[Column]) -> tuple[Column, Column]:
    return F.xxhash64(*cols), F.xxhash64(F.lit(_SALT), *cols)


def repeated_hashes(dim: DataFrame, columns: Sequence[str]) -> DataFrame | None:
    """Rows whose 128-bit hash (``_h1``, ``_h2``) of ``columns`` occurs more than once; None if there are none.

    Only hashes are shuffled to find that out, so that the texts of a large dimension stay where they are.
    """
    h1, h2 = _hash128([F.col(f"`{c}`") for c in columns])
    hashed = dim.select(h1.alias("_h1"), h2.alias("_h2"), *[F.col(f"`{c}`") for c in columns])
    repeated = hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return None if repeated.isEmpty() else hashed.join(repeated, ["_h1", "_h2"], "left_semi")


def check_unique_hash(dim: DataFrame, columns: Sequence[str]) -> None:
    """Raise if two distinct dimension members share a 128-bit lookup hash."""
    repeated = repeated_hashes(dim, columns)
    if repeated is None:
        return
    natural = F.struct(*[F.col(f"`{c}`") for c in columns])
    clash = repeated.groupBy("_h1", "_h2").agg(F.countDistinct(natural).alias("_n")).where(F.col("_n") > 1).first()
    if clash is not None:
        raise HashCollisionError(f"lookup hash collision on {list(columns)}")


def lookup(events: DataFrame, dim: DataFrame, spec: Lookup, check: bool = True) -> DataFrame:
    """Add ``spec.output`` to every event; see :class:`Lookup` for the semantics."""
    dim_cols = list(spec.mapping.keys())
    ev_cols = [spec.mapping[c] for c in dim_cols]
    side = dim if spec.dim_filter is None else dim.where(spec.dim_filter())
    if spec.default is not None:
        side = side.where(F.col(spec.key) != F.lit(-1))
    types = {f.name: f.dataType for f in events.schema.fields}
    # Blank text is a member's value only where the default row takes part.
    can_match = [is_present(c, types[c]) if spec.default is not None else F.col(f"`{c}`").isNotNull() for c in ev_cols]
    complete = reduce(Column.__and__, can_match)
    scattered = F.xxhash64(*[F.col(f"`{c}`") for c in events.columns])

    if spec.strategy == "hash":
        if spec.default is None:
            raise ValueError("hash lookups resolve to real members only")
        if check:
            check_unique_hash(side, dim_cols)
        d1, d2 = _hash128([F.col(f"`{c}`") for c in dim_cols])
        right = side.select(d1.alias("_lk1"), d2.alias("_lk2"), F.col(spec.key).alias(spec.output))
        e1, e2 = _hash128([F.col(f"`{c}`") for c in ev_cols])
        # Unresolvable events keep a NULL first key (never equal) and a content hash as the
        # second, so they spread over all partitions instead of piling up on one.
        left = events.withColumns(
            {"_ek1": F.when(complete, e1), "_ek2": F.when(complete, e2).otherwise(scattered)}
        )
        joined = left.join(
            right, (F.col("_ek1") == F.col("_lk1")) & (F.col("_ek2") == F.col("_lk2")), "left"
        )
        return joined.select(
            *[F.col(f"`{c}`") for c in events.columns],
            F.coalesce(F.col(spec.output), F.lit(spec.default)).cast("bigint").alias(spec.output),
        )

    tmp = {c: f"_lk_{i}" for i, c in enumerate(dim_cols)}
    # Members have 0 in a further key column, and so do events that can match; the others have a
    # hash. It is computed from the key because Spark would move a constant out of the join keys.
    zero = F.pmod(F.col(spec.key), F.lit(1)).cast("bigint")
    right = side.select(
        F.col(spec.key).alias(spec.output), zero.alias("_lk_zero"), *[F.col(f"`{c}`").alias(tmp[c]) for c in dim_cols]
    )
    if spec.strategy == "broadcast":
        right = F.broadcast(right)
    left = events.withColumn("_ek_spread", F.when(complete, F.lit(0).cast("bigint")).otherwise(scattered))
    cond = F.col("_ek_spread") == F.col("_lk_zero")
    for dc, ec in zip(dim_cols, ev_cols):
        cond = cond & (F.col(f"`{ec}`") == F.col(tmp[dc]))
    joined = left.join(right, cond, "left")
    value = F.col(spec.output)
    if spec.default is not None:
        value = F.coalesce(value, F.lit(spec.default))
    return joined.select(
        *[F.col(f"`{c}`") for c in events.columns], value.cast("bigint").alias(spec.output)
    )


def lookup_all(
    events: DataFrame, dims: Mapping[str, DataFrame], specs: Sequence[tuple[str, Lookup]]
) -> DataFrame:
    """Apply lookups in order; ``specs`` pairs a dimension name with its :class:`Lookup`.

    Broadcast lookups come first and drop nothing, so the one shuffled (hash) lookup at the
    end carries only narrow columns when the caller projects before it.
    """
    out = events
    for name, spec in specs:
        out = lookup(out, dims[name], spec)
    return out
