"""Log stars with more dimensions than the usual five, each keyed by values taken from the events.

All added dimensions come from one scan: every event says which member of each dimension it belongs to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstar.functions.json_schema import EMPTY_PAYLOAD_FIELDS
from eventstar.functions.text import is_present
from eventstar.operators.dimensions import number_within
from eventstar.operators.lookups import Lookup
from eventstar.plans import logs
from eventstar.plans.queries import flat_events, fresh_warehouse
from eventstar.session import scratch_path
from eventstar.sources.warehouse import Warehouse

#: A dimension per message type: its key in the fact, the pattern whose groups are its natural key, and their names.
MESSAGE_DIMENSIONS = {
    "dim_link": ("link_id", r"interface ([^ ]+) changed state to ([^ ]+)", ("interface", "state")),
    "dim_login": ("login_id", r"sshd\[[0-9]+\]: ([^ ]+) [^ ]+ for (?:invalid user )?(.*) from [^ ]+ port ", ("outcome", "user_name")),
    "dim_drop": ("drop_id", r"fwd: DROP in=([^ ]+) .*proto=([^ ]+) .*dpt=([0-9]+)", ("interface", "protocol", "port")),
}


def load_with_dimensions(
    events: DataFrame, wh: Warehouse, natural_keys: Mapping[str, Column], fact_keys: Mapping[str, str],
    columns: Mapping[str, Sequence[str]], mode: str = "error",
) -> DataFrame:
    """Load the log star with one more dimension for each entry of ``natural_keys`` that has members.

    ``natural_keys`` gives an array of strings per dimension, NULL for events that have no member; ``fact_keys`` names
    its key in the fact, and ``columns`` the parts of the natural key in its table. Members are numbered 1..N
    by natural key in byte order, and -1 is the default. Writes ``raw_data``, all dimensions and the
    fact. Returns ``dimension, member_id, natural_key, events`` for every member, default ones included.
    """
    spark = events.sparkSession
    wh.create_namespaces()
    places = {name: f"_{key}" for name, key in fact_keys.items()}
    staged = wh.save(events.withColumns({places[n]: key for n, key in natural_keys.items()}), wh.raw("raw_data"), mode)

    each = F.explode(F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(places[n]).alias("natural_key")) for n in natural_keys]))
    found = staged.select(each.alias("m")).select("m.*").where(F.col("natural_key").isNotNull()).distinct()
    path = scratch_path(spark, "members")
    number_within(found, "dimension", "natural_key", "member_id").write.parquet(path)
    members = spark.read.parquet(path)

    dims = {d.name: wh.save(table, wh.dw(d.name), mode) for d, table in zip(logs.LOG_DIMENSIONS, logs.build_dimensions(staged).values(), strict=True)}
    lookups, fact_columns = list(logs.FACT_LOOKUPS), list(logs.FACT_COLUMNS)
    present = {r[0] for r in members.select("dimension").distinct().collect()}
    for name in (n for n in natural_keys if n in present):
        key = fact_keys[name]
        own = members.where(F.col("dimension") == name)
        parts = [F.col("natural_key")[i].alias(c) for i, c in enumerate(columns[name])]
        default = spark.range(1).select(F.lit(-1).cast("long").alias(key), *[F.lit("").alias(c) for c in columns[name]])
        wh.save(own.select(F.col("member_id").alias(key), *parts).unionByName(default), wh.dw(name), mode)
        dims[name] = own.select("natural_key", F.col("member_id").alias(key))
        lookups.insert(0, (name, Lookup(key, {"natural_key": places[name]}, key)))
        fact_columns.append((key, "bigint"))
    fact = wh.save(logs.build_fact(staged, dims, lookups, fact_columns), wh.dw(logs.FACT_TABLE), mode)

    if not present:
        return members.select("dimension", "member_id", "natural_key", F.lit(0).cast("long").alias("events"))
    used = F.explode(F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(fact_keys[n]).alias("member_id")) for n in sorted(present)]))
    counts = fact.select(used.alias("u")).groupBy("u.dimension", "u.member_id").agg(F.count(F.lit(1)).alias("events"))
    nothing = F.array().cast("array<string>")
    defaults = members.select("dimension").distinct().select("dimension", F.lit(-1).cast("long").alias("member_id"), nothing.alias("natural_key"))
    return members.select("dimension", "member_id", "natural_key").unionByName(defaults).join(counts, ["dimension", "member_id"], "left").select(
        "dimension", "member_id", "natural_key", F.coalesce("events", F.lit(0)).alias("events"))


def star_by_message_type(messages: DataFrame, wh: Warehouse, mode: str = "error") -> DataFrame:
    """Links, logins and dropped packets as dimensions of their own; ``messages`` are clean events with their message."""

    def groups(pattern: str, n: int) -> Column:
        return F.when(F.col("message").rlike(pattern), F.array(*[F.regexp_extract("message", pattern, i + 1) for i in range(n)]))

    return load_with_dimensions(
        messages, wh, {n: groups(p, len(c)) for n, (_, p, c) in MESSAGE_DIMENSIONS.items()},
        {n: key for n, (key, _, _) in MESSAGE_DIMENSIONS.items()}, {n: c for n, (_, _, c) in MESSAGE_DIMENSIONS.items()}, mode)


def dimensions_from_sparse_fields(events: DataFrame, wh: Warehouse, fields: Sequence[str] = tuple(EMPTY_PAYLOAD_FIELDS), mode: str = "error") -> DataFrame:
    """A dimension for each of ``fields`` that turns out to hold data: ``field_name, member_id, value, events``.

    NULL and '' are no data. Values are told apart exactly as they are written.
    """
    names = {f"dim_{f}": f for f in fields}
    found = load_with_dimensions(
        events, wh, {d: F.when(is_present(f), F.array(F.col(f))) for d, f in names.items()},
        {d: f"{f}_id" for d, f in names.items()}, {d: ("value",) for d in names}, mode)
    return found.select(
        F.substring("dimension", F.lit(5), F.length("dimension")).alias("field_name"), "member_id",
        F.coalesce(F.get("natural_key", F.lit(0)), F.lit("")).alias("value"), "events")


def star_by_message_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and events of the link, login and drop dimensions, loaded into a warehouse of their own."""
    return star_by_message_type(logs.clean_messages(flat_events(spark, data_dir)), fresh_warehouse(spark, "types"))


def dimensions_from_sparse_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and events of the dimensions of payload fields that are normally empty."""
    return dimensions_from_sparse_fields(logs.parse_lease_message(flat_events(spark, data_dir)), fresh_warehouse(spark, "sparse"))
