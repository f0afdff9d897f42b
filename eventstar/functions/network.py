"""IPv4 address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET_COLUMNS = ["byte1", "byte2", "byte3", "byte4"]

# Exactly four non-empty groups of ASCII digits separated by single dots.
STRICT_IPV4_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def octet(column: str | Column, n: int) -> Column:
    """Part ``n`` (1-based) of the dot-split text as INT; NULL if missing or not a number.

    ``try_cast`` accepts an optional sign and surrounding spaces and never raises, so IPv6
    text, ports and empty strings give NULL instead of failing the job.
    """
    col = column if isinstance(column, Column) else F.col(column)
    return F.split_part(col, F.lit("."), F.lit(n)).try_cast("int")


def octets(column: str | Column) -> list[Column]:
    """The four octet expressions, aliased byte1..byte4."""
    return [octet(column, i + 1).alias(name) for i, name in enumerate(OCTET_COLUMNS)]


def octets_valid(prefix: str = "") -> Column:
    """All four octets present and within 0..255."""
    cond = F.lit(True)
    for name in OCTET_COLUMNS:
        c = F.col(prefix + name)
        cond = cond & c.isNotNull() & c.between(0, 255)
    return cond


def strict_ipv4(column: str | Column) -> Column:
    """True only for exactly four dot-separated groups of ASCII digits."""
    col = column if isinstance(column, Column) else F.col(column)
    return F.coalesce(col.rlike(STRICT_IPV4_PATTERN), F.lit(False))
