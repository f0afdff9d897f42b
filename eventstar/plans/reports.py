"""Reports over clean events and the loaded star: leases, lag, volumes, export health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstar.functions.epoch import broker_lag_ms, utc_date, utc_hour
from eventstar.functions.text import TEST_MESSAGE_MARKER, is_present
from eventstar.operators.graph import connected_components
from eventstar.operators.lookups import repeated_hashes
from eventstar.operators.nested import is_json_object
from eventstar.operators.sequences import integer_gaps, runs
from eventstar.plans.logs import CLIENT, MAC, OPT82

RECORD_ID = ["topic", "partition", "offset"]


# -- star reports -----------------------------------------------------------------------
def host_lease_summary(fact: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Per host: lease rows (repeats counted) and distinct leased address keys."""
    leases = (
        fact.where((F.col("host_id") != -1) & (F.col("dhcp_lease_ip_address_id") != -1))
        .groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("leases"),
            F.countDistinct("dhcp_lease_ip_address_id").alias("distinct_addresses"),
        )
    )
    hosts = dim_host.where(F.col("host_id") != -1).select("host_id", "host")
    return leases.join(hosts, "host_id").select("host", "leases", "distinct_addresses")


def subnet_event_counts(fact: DataFrame, dim_ip: DataFrame) -> DataFrame:
    """Per /24 subnet of the resolved sending address: events and distinct known hosts."""
    ips = dim_ip.where(F.col("ip_id") != -1).select(
        F.col("ip_id").alias("remote_ip_address_id"),
        F.concat_ws(".", "byte1", "byte2", "byte3").alias("subnet"),
    )
    rows = fact.where(F.col("remote_ip_address_id") != -1).join(ips, "remote_ip_address_id")
    return rows.groupBy("subnet").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.when(F.col("host_id") != -1, F.col("host_id"))).alias("hosts"),
    )


def fact_integrity_check(fact: DataFrame, staged: DataFrame, dims: dict, keys: dict) -> DataFrame:
    """Failure counts of warehouse checks; every value is 0 on a correct load.

    ``dims`` maps dimension name to its table, ``keys`` maps each fact key column to
    ``(dimension name, dimension key column)``. Also needs each dimension's natural key,
    taken as its non-key columns that are not derived octets.
    """
    spark = fact.sparkSession
    fact_rows = fact.count()
    staged_rows = staged.count()
    rows = [("fact_rows_vs_clean", abs(fact_rows - staged_rows))]
    results = [spark.createDataFrame(rows, "check_name string, failures bigint")]
    for fact_key, (dim_name, dim_key) in keys.items():
        ids = dims[dim_name].select(F.col(dim_key).alias("_id")).distinct()
        used = fact.groupBy(F.col(fact_key).alias("_id")).agg(F.count(F.lit(1)).alias("n"))
        orphans = used.join(ids, "_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
        results.append(orphans.select(F.lit(f"orphan_{fact_key}").alias("check_name"), "failures"))
    dense_parts, dup_parts, default_parts = [], [], []
    for dim_name, dim in dims.items():
        key = [k for (d, k) in keys.values() if d == dim_name][0]
        natural = [c for c in dim.columns if c != key and not c.startswith("byte")]
        n_members = dim.where(F.col(key) != -1).count()
        stats = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        dense_parts.append(
            stats.where(
                (F.col("n") > 1)
                | ~((F.col(key) == -1) | F.col(key).between(1, n_members))
            ).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
        )
        repeated = repeated_hashes(dim.where(F.col(key) != -1), natural)
        dup_parts.append(
            spark.range(1).select(F.lit(0).cast("bigint").alias("failures")) if repeated is None
            else repeated.groupBy(*natural)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
        )
        default_parts.append(
            dim.where(F.col(key) == -1)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.when(F.col("n") == 1, 0).otherwise(1).alias("failures"))
        )

    def total(parts, name):
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        return df.agg(F.sum("failures").cast("bigint").alias("failures")).select(
            F.lit(name).alias("check_name"), "failures"
        )

    results += [
        total(dense_parts, "ids_not_dense"),
        total(dup_parts, "duplicate_natural_key"),
        total(default_parts, "default_rows"),
    ]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r.select("check_name", F.col("failures").cast("bigint")))
    return out


def partition_fact_by_day(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact under ``path`` partitioned by ``event_date`` (UTC date of CreateTime).

    Rewriting replaces only the dates present in ``fact``; rows with NULL CreateTime go to
    the null partition. Returns the folder read back, one row per date with its row count.
    """
    dated = fact.withColumn("event_date", utc_date("CreateTime"))
    (
        dated.hint("rebalance", F.col("event_date"))  # splits large days over several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
    back = fact.sparkSession.read.parquet(path)
    return back.groupBy("event_date").agg(F.count(F.lit(1)).alias("fact_rows"))


# -- event reports ----------------------------------------------------------------------
def hourly_event_counts(clean: DataFrame) -> DataFrame:
    """Clean events per topic, UTC broker hour and level."""
    return clean.groupBy("topic", utc_hour("CreateTime").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("events")
    )


def late_arrival_report(clean: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per host: events with a known lag, those later than ``late_ms``, and lag extremes."""
    lagged = clean.where(is_present("host")).select("host", broker_lag_ms().alias("lag")).where(
        F.col("lag").isNotNull()
    )
    return lagged.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag") > late_ms, 1)).alias("late_events"),
        F.max("lag").alias("max_lag_ms"),
        F.min("lag").alias("min_lag_ms"),
    )


def top_hosts_per_day(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest hosts of each UTC broker day, ties by host name."""
    daily = (
        clean.where(is_present("host") & F.col("CreateTime").isNotNull())
        .groupBy(utc_date("CreateTime").alias("day"), "host")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("host").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "host", "events")


def lease_events(clean: DataFrame) -> DataFrame:
    """Lease grants with a time, once per (topic, partition, offset, CreateTime)."""
    rows = clean.where(
        (F.col("dhcp_lease_ip_addr") != "") & (F.col(MAC) != "") & F.col("CreateTime").isNotNull()
    )
    ident = ["topic", "partition", "offset", "CreateTime"]
    fields = F.struct(
        F.col("dhcp_lease_ip_addr").alias("ip"), F.col(MAC).alias("mac"),
        F.col(CLIENT).alias("client_name"), F.col(OPT82).alias("opt82"),
    )
    return rows.groupBy(*ident).agg(F.min(fields).alias("_f")).select(*ident, "_f.*")


def current_lease_by_ip(clean: DataFrame) -> DataFrame:
    """Each leased address with its latest lease (ties: greater offset, topic, partition)."""
    latest = lease_events(clean).groupBy("ip").agg(
        F.max(
            F.struct("CreateTime", "offset", "topic", "partition", "mac", "client_name", "opt82")
        ).alias("_l")
    )
    return latest.select(
        "ip", "_l.mac", "_l.client_name", "_l.opt82", F.col("_l.CreateTime").alias("leased_at")
    )


def ip_shared_by_macs(clean: DataFrame) -> DataFrame:
    """Leased addresses granted to two or more MACs, with first and last lease time."""
    per_ip = lease_events(clean).groupBy("ip").agg(
        F.countDistinct("mac").alias("macs"),
        F.min("CreateTime").alias("first_lease"),
        F.max("CreateTime").alias("last_lease"),
    )
    return per_ip.where(F.col("macs") >= 2)


def lease_history(clean: DataFrame) -> DataFrame:
    """Validity intervals of the MAC holding each leased address."""
    ev = lease_events(clean)
    history = runs(ev, "ip", ["ip", "CreateTime", "offset", "topic", "partition"], "mac", "CreateTime")
    return history.select("ip", "valid_from", "mac", "valid_to", F.col("rows").alias("leases"))


def approx_distinct_clients_per_host(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client MACs per host (relative s.d. ``rsd``)."""
    rows = clean.where(is_present("host") & (F.col(MAC) != ""))
    return rows.groupBy("host").agg(
        F.approx_count_distinct(MAC, rsd).cast("double").alias("clients_estimate")
    )


def approx_lag_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: rows with a known lag and approximate p50, p95, p99 of the lag.

    The rank error of ``percentile_approx`` is about ``1/accuracy`` of the row count.
    """
    lagged = clean.where(F.col("topic").isNotNull()).select("topic", broker_lag_ms().alias("lag")).where(
        F.col("lag").isNotNull()
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return lagged.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "topic", "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def client_identity_groups(clean: DataFrame) -> DataFrame:
    """Group MACs linked through shared client names (connected components).

    Each client name links its MACs to the least of them (a star, never all pairs), and the
    components of those links are the groups. ``group_id`` is the least MAC of the group.
    """
    pairs = clean.where((F.col(MAC) != "") & (F.col(CLIENT) != "")).select(
        F.col(MAC).alias("mac"), F.col(CLIENT).alias("name")
    ).distinct()
    hubs = pairs.groupBy("name").agg(F.min("mac").alias("hub"))
    edges = pairs.join(hubs, "name").select(F.col("mac").alias("src"), F.col("hub").alias("dst"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("mac"), F.col("component").alias("group_id"), "group_size"
    )


def drop_unparsed_messages(clean: DataFrame) -> DataFrame:
    """Clean events whose message yielded a leased address."""
    return clean.where(F.col("dhcp_lease_ip_addr") != "")


# -- export health ----------------------------------------------------------------------
def dedup_kafka_records(flat: DataFrame, manifest: DataFrame) -> DataFrame:
    """Records (topic, partition, offset) seen in two or more export rows, and the file kept.

    The kept copy comes from the file exported last (then the greatest file name); files
    missing from the manifest rank lowest.
    """
    rows = flat.where(
        F.col("topic").isNotNull() & (F.col("topic") != "") & F.col("partition").isNotNull()
        & F.col("offset").isNotNull()
    ).select(*RECORD_ID, "export_file")
    files = manifest.select("export_file", "exported_at")
    ranked = rows.join(files, "export_file", "left")
    grouped = ranked.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("exported_at", "export_file")).alias("_k"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        *RECORD_ID, "copies", F.col("_k.export_file").alias("kept_file")
    )


def offset_gap_report(flat: DataFrame) -> DataFrame:
    """Runs of offsets missing between the least and greatest offset of each topic partition."""
    rows = flat.where(F.col("topic").isNotNull() & (F.col("topic") != "") & F.col("partition").isNotNull())
    return integer_gaps(rows, ["topic", "partition"], "offset")


def validate_export_manifest(export_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare arrived files with the manifest: missing, unannounced, unknown, short, long, ok."""
    found = export_rows.groupBy("export_file").agg(F.count(F.lit(1)).alias("rows_found"))
    declared = manifest.select("export_file", "rows_declared", F.lit(True).alias("_announced"))
    both = declared.join(found, "export_file", "full_outer")
    rows_found = F.coalesce(F.col("rows_found"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_announced") & F.col("rows_found").isNull(), "missing")
        .when(F.col("_announced").isNull(), "unannounced")
        .when(F.col("rows_declared").isNull(), "unknown")
        .when(rows_found < F.col("rows_declared"), "short")
        .when(rows_found > F.col("rows_declared"), "long")
        .otherwise("ok")
    )
    return both.select("export_file", "rows_declared", rows_found.alias("rows_found"), status.alias("status"))


def quarantine_reasons(cells: DataFrame, flat_message: str = "message") -> DataFrame:
    """Export rows that cleaning drops, with the reason; ``cells`` must carry ``message``."""
    reason = (
        F.when(~is_json_object("payload"), "broken_payload")
        .when(F.col(flat_message).isNull(), "null_message")
        .when(F.col(flat_message).contains(TEST_MESSAGE_MARKER), "test_message")
    )
    return cells.withColumn("reason", reason).where(F.col("reason").isNotNull())
