"""Patterns and string predicates for syslog messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four DHCP lease fields and their patterns; group 1 of the first match is the value.
# Case-sensitive and unanchored; '.' does not cross a line break.
LEASE_PATTERNS = {
    "dhcp_lease_ip_addr": r'DHCP_LEASE": ([0-9.]*) to.*',
    "dhcp_lease_mac_addr": r'DHCP_LEASE": [0-9.]* to ([0-9a-f:]*) .*',
    "dhcp_lease_client_name": r"client name: (.*),",
    "dhcp_lease_opt82": r"opt82: ([0-9a-f:]*)",
}

# Marker of messages sent by a test system; literal and case-sensitive.
TEST_MESSAGE_MARKER = "test message"


def first_group(column: str | Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``; '' on no match, NULL for NULL input."""
    return F.regexp_extract(column if isinstance(column, Column) else F.col(column), pattern, 1)


def lacks(column: str | Column, marker: str) -> Column:
    """True when the text does not contain ``marker``; NULL (so filtered out) for NULL text."""
    col = column if isinstance(column, Column) else F.col(column)
    return ~col.contains(F.lit(marker))


def is_present(column: str | Column, data_type=None) -> Column:
    """Non-NULL, and for strings also non-empty. Spaces count as present."""
    from pyspark.sql import types as T

    col = column if isinstance(column, Column) else F.col(column)
    if data_type is None or isinstance(data_type, T.StringType):
        return col.isNotNull() & (col != F.lit(""))
    return col.isNotNull()
