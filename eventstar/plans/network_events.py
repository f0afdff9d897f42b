"""What log messages say about the network: dropped packets, failed logins, message kinds and address pools.

Each report takes clean events with their message (:func:`eventstar.plans.logs.clean_messages`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstar.functions.network import OCTET_COLUMNS, octets, octets_valid
from eventstar.functions.text import is_present
from eventstar.operators.asof import as_of_join
from eventstar.plans import logs
from eventstar.plans.queries import flat_events

DROP_PATTERN = r"fwd: DROP .*src=([0-9.]+) dst=([0-9.]+) "
FAILED_LOGIN_PATTERN = r"sshd\[[0-9]+\]: Failed [^ ]+ for (?:invalid user )?(.*) from ([^ ]+) port "
#: A word of a message that has a digit in it; white space and some signs part words.
WORD_WITH_DIGIT = r'[^ \t\n\r\[\](),;="/0-9]*[0-9][^ \t\n\r\[\](),;="/]*'
#: Literal texts that tell message types apart, in the order they are looked for.
TYPE_MARKS = {
    "dhcp_lease": 'DHCP_LEASE"',
    "dhcp_release": 'DHCP_RELEASE"',
    "dhcp_nak": 'DHCP_NAK"',
    "link": " changed state to ",
    "auth": "sshd[",
    "firewall": "fwd: ",
}
RECORD = ["topic", "partition", "offset", "CreateTime"]


def _distinct_records() -> Column:
    """Counts a record that was exported twice once; NULLs count as values."""
    return F.count_distinct(F.struct(*RECORD))


def attribute_drops_to_clients(messages: DataFrame) -> DataFrame:
    """Each dropped packet with the DHCP client that last leased its target address at that moment.

    Lease ends are not looked at. ``mac, client_name, leased_at`` are NULL if the address was never leased before
    or the drop has no time. Equal rows appear once.
    """
    drops = messages.where(F.col("message").rlike(DROP_PATTERN)).select(
        "topic", "partition", "offset", F.col("CreateTime").alias("dropped_at"),
        F.regexp_extract("message", DROP_PATTERN, 1).alias("src"), F.regexp_extract("message", DROP_PATTERN, 2).alias("dst"))
    leases = messages.where(is_present("dhcp_lease_ip_addr") & is_present(logs.MAC)).select(
        F.col("dhcp_lease_ip_addr").alias("ip"), F.col("CreateTime").alias("leased_at"), "offset", "topic", "partition",
        F.col(logs.MAC).alias("mac"), F.col(logs.CLIENT).alias("client_name"))
    return as_of_join(
        drops.distinct(), leases, on=("dst", "ip"), time=("dropped_at", "leased_at"), columns=["mac", "client_name", "leased_at"],
        ties=["offset", "topic", "partition", "mac", "client_name"])


def message_templates(messages: DataFrame) -> DataFrame:
    """Kinds of messages: texts that differ only in words that hold digits are one kind.

    Per template: events, distinct hosts, and the first and last time it was seen. Events and hosts are counted per
    hash of the template first, so that long texts are shuffled once for each kind and task, not for each event.
    """
    texts = messages.select("host", "CreateTime", F.regexp_replace("message", WORD_WITH_DIGIT, "#").alias("template"))
    keys = [F.xxhash64("template").alias("_h1"), F.xxhash64(F.lit("template"), "template").alias("_h2")]
    per_host = texts.groupBy(*keys, F.when(is_present("host"), F.col("host")).alias("host")).agg(
        F.count(F.lit(1)).alias("events"), F.min("CreateTime").alias("first_seen"), F.max("CreateTime").alias("last_seen"),
        F.any_value("template").alias("template"))
    return per_host.groupBy("_h1", "_h2").agg(
        F.any_value("template").alias("template"), F.sum("events").alias("events"), F.count("host").alias("hosts"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("_h1", "_h2")


def auth_failures_by_source(messages: DataFrame) -> DataFrame:
    """Failed ssh logins per client address, user name and UTC hour."""
    failed = messages.where(F.col("message").rlike(FAILED_LOGIN_PATTERN))
    hour = F.timestamp_millis(F.col("CreateTime") - F.pmod("CreateTime", F.lit(3_600_000)))
    return failed.groupBy(
        F.regexp_extract("message", FAILED_LOGIN_PATTERN, 2).alias("source"),
        F.regexp_extract("message", FAILED_LOGIN_PATTERN, 1).alias("user_name"), hour.alias("hour"),
    ).agg(_distinct_records().alias("failures"))


def host_message_mix(messages: DataFrame) -> DataFrame:
    """Events per host, UTC day and message type."""
    kind = F.lit("other")
    for name, mark in reversed(TYPE_MARKS.items()):
        kind = F.when(F.col("message").contains(mark), name).otherwise(kind)
    day = F.date_from_unix_date(F.floor(F.col("CreateTime") / 86_400_000).cast("int"))
    known = messages.where(is_present("host") & F.col("CreateTime").isNotNull())
    return known.groupBy("host", day.alias("day"), kind.alias("message_type")).agg(_distinct_records().alias("events"))


def subnet_lease_counts(messages: DataFrame) -> DataFrame:
    """Leases and distinct client MACs per /24 subnet of the leased address."""
    leased = messages.select("*", *octets("dhcp_lease_ip_addr")).where(octets_valid())
    mac = F.when(is_present(logs.MAC), F.col(logs.MAC))
    return leased.groupBy(F.concat_ws(".", *OCTET_COLUMNS[:3]).alias("subnet")).agg(
        _distinct_records().alias("leases"), F.count_distinct(mac).alias("macs"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.clean_messages(flat_events(spark, data_dir))


def attribute_drops_to_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped packets and the clients they were sent to."""
    return attribute_drops_to_clients(_messages(spark, data_dir))


def message_templates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kinds of messages in the export."""
    return message_templates(_messages(spark, data_dir))


def auth_failures_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins by where they came from."""
    return auth_failures_by_source(_messages(spark, data_dir))


def host_message_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What kinds of messages each host sent each day."""
    return host_message_mix(_messages(spark, data_dir))


def subnet_lease_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy the address pools are."""
    return subnet_lease_counts(_messages(spark, data_dir))
