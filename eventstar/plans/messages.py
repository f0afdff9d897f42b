"""Split log events by message type and extract each type's own fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.functions.text import TEST_MESSAGE_MARKER

# Message types in match order: (type, pattern that identifies it).
MESSAGE_TYPES = [
    ("dhcp_lease", r'"DHCP_LEASE":'),
    ("dhcp_release", r'"DHCP_RELEASE":'),
    ("dhcp_nak", r'"DHCP_NAK":'),
    ("link", r"interface \S+ changed state to "),
    ("auth", r"sshd\[\d+\]: (Accepted|Failed) "),
    ("firewall", r"fwd: \w+ in="),
    ("thermal", r"thermal zone \d+ reads "),
    ("clock", r"clock step -?[0-9.]+ s"),
]

# Fields per type: (column, type it belongs to, pattern, group, cast).
TYPE_FIELDS = [
    ("dhcp_ip", "dhcp_lease", r'"DHCP_LEASE": ([0-9.]+) to', 1, None),
    ("dhcp_ip", "dhcp_release", r'"DHCP_RELEASE": ([0-9.]+)', 1, None),
    ("dhcp_ip", "dhcp_nak", r'requested ([0-9.]+)', 1, None),
    ("dhcp_mac", "dhcp_lease", r" to ([0-9A-Fa-f:]{17})", 1, None),
    ("dhcp_mac", "dhcp_release", r" from ([0-9A-Fa-f:]{17})", 1, None),
    ("dhcp_mac", "dhcp_nak", r" by ([0-9A-Fa-f:]{17})", 1, None),
    ("ttl_s", "dhcp_lease", r"ttl=(\d+)s", 1, "bigint"),
    ("interface", "link", r"interface (\S+) changed", 1, None),
    ("link_state", "link", r"changed state to (\w+)", 1, None),
    ("auth_result", "auth", r"sshd\[\d+\]: (Accepted|Failed) ", 1, None),
    ("auth_method", "auth", r"sshd\[\d+\]: \w+ (\w+) for", 1, None),
    ("user", "auth", r" for (?:invalid user )?(\S+) from", 1, None),
    ("client_ip", "auth", r" from (\S+) port", 1, None),
    ("fw_action", "firewall", r"fwd: (\w+) in=", 1, None),
    ("src_ip", "firewall", r" src=(\S+)", 1, None),
    ("dst_ip", "firewall", r" dst=(\S+)", 1, None),
    ("proto", "firewall", r" proto=(\S+)", 1, None),
    ("src_port", "firewall", r" spt=(\d+)", 1, "int"),
    ("dst_port", "firewall", r" dpt=(\d+)", 1, "int"),
    ("zone", "thermal", r"thermal zone (\d+)", 1, "int"),
    ("temperature_c", "thermal", r"reads (-?\d+) C", 1, "int"),
    ("clock_step_s", "clock", r"clock step (-?[0-9.]+) s", 1, "double"),
]


def message_type():
    """Name of the first message type whose pattern occurs in ``message``, else 'other'."""
    expr = None
    for name, pattern in MESSAGE_TYPES:
        cond = F.col("message").rlike(pattern)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("other")


def classify_message_types(flat: DataFrame) -> DataFrame:
    """Clean-filtered events with ``message_type`` and the fields of their type (NULL otherwise).

    One projection of built-in regex functions; no rows are added or lost beyond the usual
    drop of NULL and test messages.
    """
    kept = flat.where(F.col("message").isNotNull() & ~F.col("message").contains(TEST_MESSAGE_MARKER))
    typed = kept.withColumn("message_type", message_type())
    fields = {}
    for column, kind, pattern, group, cast in TYPE_FIELDS:
        value = F.when(F.col("message_type") == kind, F.regexp_extract("message", pattern, group))
        value = F.when(value != "", value)
        if cast:
            value = value.try_cast(cast)
        fields[column] = value if column not in fields else F.coalesce(fields[column], value)
    return typed.select(
        "topic", "partition", "offset", "CreateTime", "host", "message_type",
        *[v.alias(k) for k, v in fields.items()], "message",
    )


def split_by_type(classified: DataFrame) -> dict[str, DataFrame]:
    """One DataFrame per message type, holding only that type's own field columns."""
    own = {}
    for column, kind, *_ in TYPE_FIELDS:
        own.setdefault(kind, [])
        if column not in own[kind]:
            own[kind].append(column)
    base = ["topic", "partition", "offset", "CreateTime", "host"]
    out = {
        kind: classified.where(F.col("message_type") == kind).select(*base, *cols)
        for kind, cols in own.items()
    }
    out["other"] = classified.where(F.col("message_type") == "other").select(*base, "message")
    return out
