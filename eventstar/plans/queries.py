"""Named jobs over a folder of input tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds the inputs as Parquet files named after their tables (``log_export``,
``kafka_feed``, ``export_files``, ``orders``). Export rows are parsed straight from the
``log_export`` cells, which equal what the CSV reader returns for the exported files.

Jobs that write a warehouse use one root per Spark application under the shared checkpoint
folder, with namespaces ``raw`` and ``dw`` in overwrite mode, so they can be re-run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventstar.functions.json_schema import EMPTY_PAYLOAD_FIELDS, EXPORT_CELL_SCHEMAS
from eventstar.functions.network import octets, octets_valid
from eventstar.operators.cleaning import (
    drop_columns,
    exclude_substring,
    filter_complete_keys,
    find_null_columns,
    regex_extract_fields,
)
from eventstar.operators.dimensions import (
    build_dimension,
    distinct_tuples,
    distinct_values,
    members,
    union_distinct_columns,
)
from eventstar.operators.keys import dense_keys, hash_keys
from eventstar.operators.lookups import lookup
from eventstar.operators.nested import (
    flatten_structs,
    infer_json_schema,
    leaf_occurrences,
    parse_json_columns,
    schema_rows,
    with_json,
)
from eventstar.functions.text import LEASE_PATTERNS, TEST_MESSAGE_MARKER
from eventstar.plans import logs, reports
from eventstar.session import scratch_path
from eventstar.sources.warehouse import Warehouse, append_by_name, table_scan

_LOADED: dict[str, str] = {}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows."""
    return table(spark, data_dir, "log_export")


def staged_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events written once to the shared checkpoint folder, for jobs that scan them often."""
    path = scratch_path(spark, "clean")
    clean(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def flat_events(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return logs.extract_events(export_cells(spark, data_dir), keep=keep)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.clean_events(flat_events(spark, data_dir))


def session_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse these jobs share within one Spark application."""
    app = spark.sparkContext.applicationId
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        root = scratch_path(spark, "warehouse").rsplit("/", 1)[0]
    return Warehouse(spark, f"{root.rstrip('/')}/eventstar-warehouse-{app}")


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse of its own, for jobs that must not touch the shared one."""
    root = scratch_path(spark, name)
    tag = root.rsplit("-", 1)[-1]
    return Warehouse(spark, root, raw_db=f"raw_{tag}", dw_db=f"dw_{tag}")


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The shared warehouse, loaded from ``data_dir`` once per application."""
    wh = session_warehouse(spark)
    app = spark.sparkContext.applicationId
    tables = logs.warehouse_tables(wh)
    if _LOADED.get(app) != data_dir or not all(wh.exists(t) for t in tables):
        logs.load_warehouse(clean(spark, data_dir), wh.root, mode="overwrite")
        _LOADED[app] = data_dir
    return wh


# -- extract and clean ------------------------------------------------------------------
def flatten_structs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed cells flattened one level: metadata fields, then payload fields."""
    parsed = parse_json_columns(export_cells(spark, data_dir), EXPORT_CELL_SCHEMAS)
    return flatten_structs(parsed)


def promote_nested_field_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened cells with key.host lifted to host."""
    return flat_events(spark, data_dir)


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat events without the normally-null payload fields (an absent name is ignored)."""
    return drop_columns(flat_events(spark, data_dir), [*EMPTY_PAYLOAD_FIELDS, "nosuchfield"])


def regex_extract_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lease fields extracted from every message, nothing filtered."""
    return regex_extract_fields(drop_columns_job(spark, data_dir), "message", LEASE_PATTERNS)


def exclude_substring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose message is present and lacks the test marker."""
    return exclude_substring(drop_columns_job(spark, data_dir), "message", TEST_MESSAGE_MARKER)


def parse_lease_message_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lease fields parsed from flat events that keep every other column."""
    return logs.parse_lease_message(flat_events(spark, data_dir))


def clean_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events."""
    return clean(spark, data_dir)


def clean_events_keep_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events that keep rows with a NULL message."""
    return logs.clean_events(flat_events(spark, data_dir), keep_null=True)


def drop_unparsed_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with a leased address."""
    return reports.drop_unparsed_messages(clean(spark, data_dir))


def filter_complete_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with a complete DHCP client triple."""
    return filter_complete_keys(clean(spark, data_dir), [logs.MAC, logs.CLIENT, logs.OPT82])


def find_null_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL counts of every flat event column."""
    return find_null_columns(flat_events(spark, data_dir))


def infer_json_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf fields of each export cell's schema, inferred from its first JSON object."""
    cells = export_cells(spark, data_dir).select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_at"))
    schemas = {c: infer_json_schema(cells, c, "first", order="_at") for c in ("metadata", "payload")}
    return spark.createDataFrame(schema_rows(schemas), "column_name string, field_path string, data_type string")


def infer_json_schema_merged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf fields of each export cell's schema, merged over every cell."""
    cells = export_cells(spark, data_dir)
    schemas = {c: infer_json_schema(cells, c, "merge") for c in ("metadata", "payload")}
    return spark.createDataFrame(schema_rows(schemas), "column_name string, field_path string, data_type string")


def json_field_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each JSON leaf field occurs and is filled, and the first file filling it."""
    cells = export_cells(spark, data_dir)
    parts = []
    for c in ("metadata", "payload"):
        occ = leaf_occurrences(cells, c, keep=("export_file",))
        parts.append(occ.withColumn("column_name", F.lit(c)))
    occ = parts[0].unionByName(parts[1])
    prof = occ.groupBy("column_name", "field_path").agg(
        F.count(F.lit(1)).alias("cells_present"),
        F.count(F.when(F.col("filled"), 1)).alias("cells_filled"),
        F.min(F.when(F.col("filled"), F.col("export_file"))).alias("first_file"),
        F.max(F.col("is_object").cast("int")).alias("_obj"),
    )
    return prof.where(F.col("_obj") == 0).drop("_obj")


# -- values, keys and dimensions --------------------------------------------------------
def distinct_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts of clean events."""
    return distinct_values(clean(spark, data_dir), "host")


def distinct_tuples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (partition, topic) pairs of clean events."""
    return distinct_tuples(clean(spark, data_dir), ["partition", "topic"])


def union_distinct_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of both address columns, pooled."""
    return union_distinct_columns(clean(spark, data_dir), ["remoteAddress", "dhcp_lease_ip_addr"], "ip")


def ipv4_octets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Octets of each distinct sending address."""
    ips = clean(spark, data_dir).select(F.col("remoteAddress").alias("ip")).where(F.col("ip").isNotNull()).distinct()
    return ips.select("ip", *octets("ip"))


def ipv4_valid_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sending addresses with four octets in 0..255."""
    return ipv4_octets_job(spark, data_dir).where(octets_valid())


def surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys over the distinct raw messages, NULL first."""
    values = distinct_values(clean(spark, data_dir), "rawMessage")
    return dense_keys(values, ["rawMessage"], "row_id").select("rawMessage", "row_id")


def _dimension(spark, data_dir, dim):
    return build_dimension(clean(spark, data_dir), dim)


def dim_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host dimension."""
    return _dimension(spark, data_dir, logs.DIM_HOST)


def dim_ip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared address dimension."""
    return _dimension(spark, data_dir, logs.DIM_IP)


def dim_ip_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address dimension with strict dotted-quad validation."""
    return _dimension(spark, data_dir, logs.DIM_IP_STRICT)


def dim_kafka_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic-partition dimension."""
    return _dimension(spark, data_dir, logs.DIM_KAFKA)


def dim_raw_msg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message dimension."""
    return _dimension(spark, data_dir, logs.DIM_RAW_MSG)


def dim_dhcp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DHCP client dimension."""
    return _dimension(spark, data_dir, logs.DIM_DHCP)


def hash_surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host members keyed by a stable 64-bit hash, with a collision check."""
    hosts = members(clean(spark, data_dir), logs.DIM_HOST)
    return hash_keys(hosts, ["host"], "host_key").select("host", "host_key")


# -- lookups and fact -------------------------------------------------------------------
def _lookup_job(spark, data_dir, names, carried):
    events = staged_clean(spark, data_dir)
    dims = {}
    out = events
    for dim_name, spec in logs.FACT_LOOKUPS:
        if spec.output not in names:
            continue
        if dim_name not in dims:
            dim = {d.name: d for d in logs.LOG_DIMENSIONS}[dim_name]
            dims[dim_name] = build_dimension(events, dim)
        out = lookup(out, dims[dim_name], spec)
    return out.select(*carried, *names)


def lookup_single_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event's host resolved to host_id."""
    return _lookup_job(spark, data_dir, ["host_id"], ["topic", "partition", "offset", "host"])


def lookup_role_playing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both address columns resolved against the one address dimension."""
    return _lookup_job(
        spark, data_dir, ["remote_ip_address_id", "dhcp_lease_ip_address_id"],
        ["topic", "partition", "offset", "remoteAddress", "dhcp_lease_ip_addr"],
    )


def lookup_composite_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(partition, topic) and (rawMessage, type) resolved to their keys."""
    return _lookup_job(
        spark, data_dir, ["kafka_id", "raw_msg_id"], ["topic", "partition", "offset", "rawMessage", "type"]
    )


def lookup_dhcp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DHCP client triple resolved to dhcp_id."""
    return _lookup_job(
        spark, data_dir, ["dhcp_id"], ["topic", "partition", "offset", logs.MAC, logs.CLIENT, logs.OPT82]
    )


def fact_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table as loaded into the warehouse."""
    wh = loaded_warehouse(spark, data_dir)
    return spark.table(wh.dw(logs.FACT_TABLE))


def fact_logs_as_written_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact built with literal joins: default rows join, unmatched keys are NULL, DHCP ignores the MAC."""
    events = staged_clean(spark, data_dir)
    dims = logs.build_dimensions(events, logs.AS_WRITTEN_DIMENSIONS)
    return logs.build_fact(events, dims, logs.AS_WRITTEN_LOOKUPS)


FACT_KEYS = {
    "host_id": ("dim_host", "host_id"),
    "remote_ip_address_id": ("dim_ip", "ip_id"),
    "dhcp_lease_ip_address_id": ("dim_ip", "ip_id"),
    "dhcp_id": ("dim_dhcp", "dhcp_id"),
    "kafka_id": ("dim_kafka", "kafka_id"),
    "raw_msg_id": ("dim_raw_msg", "raw_msg_id"),
}


def fact_integrity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the loaded warehouse; all failures are 0 on a correct load."""
    wh = loaded_warehouse(spark, data_dir)
    dims = {d.name: spark.table(wh.dw(d.name)) for d in logs.LOG_DIMENSIONS}
    return reports.fact_integrity_check(
        spark.table(wh.dw(logs.FACT_TABLE)), spark.table(wh.raw("raw_data")), dims, FACT_KEYS
    )


def fact_partitioned_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact written partitioned by broker day, counted back per day."""
    fact = fact_logs_job(spark, data_dir)
    return reports.partition_fact_by_day(fact, scratch_path(spark, "fact-by-day"))


def host_lease_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leases and distinct leased addresses per host, from the loaded star."""
    wh = loaded_warehouse(spark, data_dir)
    return reports.host_lease_summary(spark.table(wh.dw(logs.FACT_TABLE)), spark.table(wh.dw("dim_host")))


def subnet_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and hosts per /24 subnet of the sending address, from the loaded star."""
    wh = loaded_warehouse(spark, data_dir)
    return reports.subnet_event_counts(spark.table(wh.dw(logs.FACT_TABLE)), spark.table(wh.dw("dim_ip")))


# -- warehouse jobs ---------------------------------------------------------------------
def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, load the dimensions and the fact (overwrite), and return the fact."""
    wh = session_warehouse(spark)
    fact = logs.load_warehouse(clean(spark, data_dir), wh.root, mode="overwrite")
    _LOADED[spark.sparkContext.applicationId] = data_dir
    return fact


def load_prepared_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespaces and dimension tables set up first, then a load that creates neither; the fact read back."""
    wh = fresh_warehouse(spark, "prepared")
    wh.create_namespaces()
    logs.create_dimension_tables(wh)
    return logs.load_warehouse(
        clean(spark, data_dir), wh.root, raw_db=wh.raw_db, dw_db=wh.dw_db, create_namespaces=False, create_dimensions=False)


def purge_expired_logs_job(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-16T00:00:00+00:00") -> DataFrame:
    """A warehouse of its own, loaded and rid of logs from before ``cutoff``: rows deleted and left per table."""
    from eventstar.plans.retention import purge_expired

    wh = fresh_warehouse(spark, "purge")
    logs.load_warehouse(clean(spark, data_dir), wh.root, raw_db=wh.raw_db, dw_db=wh.dw_db)
    return purge_expired(wh, int(datetime.fromisoformat(cutoff).timestamp() * 1000))


def warehouse_namespaces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create raw and dw under the warehouse root and save log_export through raw."""
    wh = session_warehouse(spark)
    wh.create_namespaces()
    wh.save(export_cells(spark, data_dir), wh.raw("log_export"), mode="overwrite")
    return wh.namespaces()


def stage_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events saved as raw.raw_data and read back."""
    wh = session_warehouse(spark)
    wh.create_namespaces()
    _LOADED.pop(spark.sparkContext.applicationId, None)  # the dimensions and the fact are of another load now
    return wh.save(clean(spark, data_dir), wh.raw("raw_data"), mode="overwrite")


def typed_table_schemas() -> dict:
    """Declared schemas of the five dimension tables and the fact, by table name."""
    out = {d.name: logs.dimension_schema(d) for d in logs.LOG_DIMENSIONS}
    out[logs.FACT_TABLE] = logs.FACT_SCHEMA
    return out


def create_typed_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables empty (keeping existing ones) and list their columns."""
    export_cells(spark, data_dir).schema
    wh = session_warehouse(spark)
    wh.create_namespaces()
    rows = []
    for name, schema in typed_table_schemas().items():
        created = wh.create_table(wh.dw(name), schema)
        for i, f in enumerate(created.schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def seed_default_member_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of default (-1) rows in each loaded dimension."""
    wh = loaded_warehouse(spark, data_dir)
    parts = [
        spark.table(wh.dw(d.name)).where(F.col(d.key) == -1).agg(F.count(F.lit(1)).alias("default_rows"))
        .select(F.lit(d.name).alias("dimension"), "default_rows")
        for d in logs.LOG_DIMENSIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows appended by name, in reverse column order, to a fresh empty fact table."""
    wh = fresh_warehouse(spark, "append")
    wh.create_namespaces()
    target = wh.dw(logs.FACT_TABLE)
    wh.create_table(target, logs.FACT_SCHEMA)
    fact = fact_logs_job(spark, data_dir)
    reordered = fact.select(
        *[
            (F.col(c).cast("bigint") if c in ("facility", "level") else F.col(c)).alias(c)
            for c in reversed(fact.columns)
        ]
    )
    return append_by_name(reordered, target)


def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded fact table read back whole."""
    wh = loaded_warehouse(spark, data_dir)
    return table_scan(spark, wh.dw(logs.FACT_TABLE))


def quarantine_rejected_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that cleaning drops, with the reason, saved beside staging."""
    cells = export_cells(spark, data_dir)
    message = T.StructType([T.StructField("message", T.StringType())])
    parsed = with_json(cells, {"parsed": ("payload", message)}, keep=cells.columns).select(*cells.columns, "parsed.message")
    rejected = reports.quarantine_reasons(parsed).select("export_file", "metadata", "payload", "reason")
    wh = session_warehouse(spark)
    wh.create_namespaces()
    return wh.save(rejected, wh.raw("quarantine"), mode="overwrite")


# -- reports ----------------------------------------------------------------------------
def hourly_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per topic, broker hour and level."""
    return reports.hourly_event_counts(clean(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker lag per host."""
    return reports.late_arrival_report(clean(spark, data_dir))


def top_hosts_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest hosts of each broker day."""
    return reports.top_hosts_per_day(clean(spark, data_dir))


def current_lease_by_ip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest lease of each leased address."""
    return reports.current_lease_by_ip(clean(spark, data_dir))


def lease_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which MAC held each leased address, as validity intervals."""
    return reports.lease_history(clean(spark, data_dir))


def ip_shared_by_macs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leased addresses granted to more than one MAC."""
    return reports.ip_shared_by_macs(clean(spark, data_dir))


def approx_distinct_clients_per_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct DHCP clients per host."""
    return reports.approx_distinct_clients_per_host(clean(spark, data_dir))


def approx_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate broker-lag quantiles per topic."""
    return reports.approx_lag_quantiles(clean(spark, data_dir))


def client_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACs grouped into devices through shared client names."""
    return reports.client_identity_groups(clean(spark, data_dir))


def dedup_kafka_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kafka records exported more than once, and the file whose copy is kept."""
    flat = flat_events(spark, data_dir, keep=("export_file",))
    return reports.dedup_kafka_records(flat, table(spark, data_dir, "export_files"))


def offset_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset runs per topic partition."""
    return reports.offset_gap_report(flat_events(spark, data_dir))


def validate_export_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived export files checked against the exporter's manifest."""
    return reports.validate_export_manifest(export_cells(spark, data_dir), table(spark, data_dir, "export_files"))


# -- messages and orders ----------------------------------------------------------------
def classify_message_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-filtered events with their message type and that type's fields."""
    from eventstar.plans.messages import classify_message_types

    return classify_message_types(flat_events(spark, data_dir))


def orders_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact keyed by status and priority dimensions, written to the shared warehouse."""
    from eventstar.plans.orders import orders_star

    return orders_star(table(spark, data_dir, "orders"), session_warehouse(spark), mode="overwrite")


# -- incremental and merged loads -------------------------------------------------------
def _fresh_star(spark, name):
    from eventstar.plans.incremental import IncrementalStar

    wh = fresh_warehouse(spark, name)
    return IncrementalStar(spark, wh.root, wh.raw_db, wh.dw_db)


def incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files before 2026-03-14 loaded first, the rest added as a second batch."""
    manifest = table(spark, data_dir, "export_files")
    cells = export_cells(spark, data_dir)
    early = manifest.where(F.col("window_start") < F.lit("2026-03-14 00:00:00Z").cast("timestamp")).select("export_file")
    first = cells.join(early, "export_file", "left_semi")
    second = cells.join(early, "export_file", "left_anti")
    star = _fresh_star(spark, "incremental")
    star.load_batch(logs.clean_events(logs.extract_events(first)), "batch-1")
    star.load_batch(logs.clean_events(logs.extract_events(second)), "batch-2")
    star.load_batch(logs.clean_events(logs.extract_events(second)), "batch-2")
    return star.fact()


def feed_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events of the live feed table, read as a batch."""
    from eventstar.sources.kafka import flat_feed_events

    return logs.clean_events(flat_feed_events(table(spark, data_dir, "kafka_feed")))


def merge_feed_into_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export staged as raw.raw_data, then the live feed merged into it: one row per Kafka record."""
    from eventstar.plans import incremental

    wh = session_warehouse(spark)
    wh.create_namespaces()
    _LOADED.pop(spark.sparkContext.applicationId, None)  # the dimensions and the fact are of another load now
    export_clean = logs.clean_events(flat_events(spark, data_dir, keep=("export_file",)))
    incremental.stage_export_records(wh, export_clean, table(spark, data_dir, "export_files"))
    return incremental.merge_feed_into_staging(wh, feed_clean_events(spark, data_dir)).drop(incremental.BAND)


# -- streaming --------------------------------------------------------------------------
def _feed_stream(spark, data_dir):
    from eventstar.streaming.feed import read_feed_stream

    # A pattern, since a stream takes a plain path for a folder, and the table may be a file or a folder of files.
    return read_feed_stream(spark, f"{data_dir.rstrip('/')}/kafka_feed[.]parquet")


def streaming_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed streamed into staging (with dimensions and fact kept current)."""
    from eventstar.streaming.feed import start_ingest

    star = _fresh_star(spark, "stream-ingest")
    start_ingest(_feed_stream(spark, data_dir), star, scratch_path(spark, "ckpt")).awaitTermination()
    return star.staging().drop("load_batch")


def streaming_current_leases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current holder of each leased address, maintained from the live feed."""
    from eventstar.streaming.feed import current_leases, start_current_leases

    path = scratch_path(spark, "current-leases")
    start_current_leases(_feed_stream(spark, data_dir), path, scratch_path(spark, "ckpt")).awaitTermination()
    return current_leases(spark, path).rows().select("ip", "mac", "client_name", "opt82", "leased_at")


def streaming_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live records dropped by cleaning, with the reason."""
    from eventstar.streaming.feed import quarantine, start_quarantine

    path = scratch_path(spark, "quarantine")
    start_quarantine(_feed_stream(spark, data_dir), path, scratch_path(spark, "ckpt")).awaitTermination()
    return quarantine(spark, path).rows().select("topic", F.col("partition").cast("bigint"), "offset", "reason")


def streaming_windowed_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct live records per host in ten-minute broker-time windows."""
    from eventstar.streaming.feed import windowed_counts, start_windowed_counts

    path = scratch_path(spark, "windowed")
    start_windowed_counts(_feed_stream(spark, data_dir), path, scratch_path(spark, "ckpt")).awaitTermination()
    return windowed_counts(spark, path).rows().select("window_start", "host", "events")


def parse_json_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with both JSON cells parsed into structs by the stated schemas."""
    return parse_json_columns(export_cells(spark, data_dir), EXPORT_CELL_SCHEMAS, keep=("export_file",))
