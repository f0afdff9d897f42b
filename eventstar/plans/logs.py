"""The syslog preset: extract export cells, clean events, build the star and load it.

Clean events have one row per export row that carries a real message, with four DHCP lease
fields pulled out of the message text. The star has five dimensions (host, address,
topic-partition, raw message, DHCP client) and one fact row per clean event.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventstar.functions.json_schema import EMPTY_PAYLOAD_FIELDS, EXPORT_CELL_SCHEMAS
from eventstar.functions.network import OCTET_COLUMNS, octet, octets_valid, strict_ipv4
from eventstar.functions.text import LEASE_PATTERNS, TEST_MESSAGE_MARKER
from eventstar.operators.cleaning import drop_columns, exclude_substring, regex_extract_fields
from eventstar.operators.dimensions import Dimension, build_dimension, default_row, missing_members
from eventstar.operators.lookups import Lookup, lookup_all
from eventstar.operators.nested import flatten_structs, parse_json_columns, promote_nested_field
from eventstar.session import in_small_tasks, without_sorts
from eventstar.sources.csv_export import read_export_csv
from eventstar.sources.warehouse import Warehouse, append_by_name

LEASE_COLUMNS = list(LEASE_PATTERNS.keys())
MAC, CLIENT, OPT82 = "dhcp_lease_mac_addr", "dhcp_lease_client_name", "dhcp_lease_opt82"


# -- extract and clean ------------------------------------------------------------------
def extract_events(cells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Export cells (``metadata``, ``payload`` JSON text) to one flat event per row.

    Parsing uses the stated cell schemas, so no inference job runs and unknown fields such as
    drift fields are not kept. ``key.host`` becomes ``host``. ``keep`` columns (for example
    ``export_file``) come first.
    """
    parsed = parse_json_columns(cells, EXPORT_CELL_SCHEMAS, keep=keep)
    flat = flatten_structs(parsed, columns=list(EXPORT_CELL_SCHEMAS))
    return promote_nested_field(flat, "key.host", "host", after="topic")


def parse_lease_message(df: DataFrame, column: str = "message", keep_null: bool = False) -> DataFrame:
    """Drop NULL and test messages, add the four lease fields, then drop the message."""
    kept = exclude_substring(df, column, TEST_MESSAGE_MARKER, keep_null=keep_null)
    return regex_extract_fields(kept, column, LEASE_PATTERNS).drop(column)


def clean_events(flat: DataFrame, keep_null: bool = False) -> DataFrame:
    """Flat events to clean events: drop the normally-null payload fields, parse the message."""
    return parse_lease_message(drop_columns(flat, EMPTY_PAYLOAD_FIELDS), keep_null=keep_null)


def clean_messages(flat: DataFrame) -> DataFrame:
    """Clean events that still have their message, for jobs that read more out of it."""
    kept = exclude_substring(drop_columns(flat, EMPTY_PAYLOAD_FIELDS), "message", TEST_MESSAGE_MARKER)
    return regex_extract_fields(kept, "message", LEASE_PATTERNS)


def read_clean_events(spark: SparkSession, csv_path: str) -> DataFrame:
    """CSV export files under ``csv_path`` to clean events."""
    return clean_events(extract_events(read_export_csv(spark, csv_path)))


# -- dimensions -------------------------------------------------------------------------
def _octet_builders() -> dict:
    return {name: (lambda i=i: octet("ip", i + 1)) for i, name in enumerate(OCTET_COLUMNS)}


DIM_HOST = Dimension(
    name="dim_host",
    key="host_id",
    columns=("host",),
    sources=({"host": "host"},),
    types={"host": "string"},
    default={"host": ""},
)

DIM_IP = Dimension(
    name="dim_ip",
    key="ip_id",
    columns=("ip",),
    sources=({"ip": "remoteAddress"}, {"ip": "dhcp_lease_ip_addr"}),
    types={"ip": "string", **{c: "int" for c in OCTET_COLUMNS}},
    default={"ip": "0.0.0.0", **{c: 0 for c in OCTET_COLUMNS}},
    derived=_octet_builders(),
    valid=octets_valid,
    order_by=(*OCTET_COLUMNS, "ip"),
)

DIM_IP_STRICT = Dimension(
    name="dim_ip",
    key="ip_id",
    columns=DIM_IP.columns,
    sources=DIM_IP.sources,
    types=DIM_IP.types,
    default=DIM_IP.default,
    derived=DIM_IP.derived,
    valid=lambda: strict_ipv4("ip") & octets_valid(),
    order_by=DIM_IP.order_by,
)

DIM_KAFKA = Dimension(
    name="dim_kafka",
    key="kafka_id",
    columns=("partition", "topic"),
    sources=({"partition": "partition", "topic": "topic"},),
    types={"partition": "int", "topic": "string"},
    default={"partition": 0, "topic": ""},
)

DIM_RAW_MSG = Dimension(
    name="dim_raw_msg",
    key="raw_msg_id",
    columns=("raw_msg", "type"),
    sources=({"raw_msg": "rawMessage", "type": "type"},),
    types={"raw_msg": "string", "type": "string"},
    default={"raw_msg": "", "type": ""},
)

DIM_DHCP = Dimension(
    name="dim_dhcp",
    key="dhcp_id",
    columns=(MAC, CLIENT, OPT82),
    sources=({MAC: MAC, CLIENT: CLIENT, OPT82: OPT82},),
    types={MAC: "string", CLIENT: "string", OPT82: "string"},
    default={MAC: "", CLIENT: "", OPT82: ""},
)

LOG_DIMENSIONS = (DIM_HOST, DIM_IP, DIM_DHCP, DIM_KAFKA, DIM_RAW_MSG)

# Literal-join variant, kept for comparison: hosts keep NULL and '' members.
DIM_HOST_AS_WRITTEN = Dimension(
    name="dim_host",
    key="host_id",
    columns=("host",),
    sources=({"host": "host"},),
    types={"host": "string"},
    default={"host": ""},
    valid=lambda: F.lit(True),
)
AS_WRITTEN_DIMENSIONS = (DIM_HOST_AS_WRITTEN, DIM_IP, DIM_DHCP, DIM_KAFKA, DIM_RAW_MSG)


def dimension_schema(dim: Dimension) -> T.StructType:
    """Declared schema of a dimension table: key BIGINT, then its typed columns."""
    fields = [T.StructField(dim.key, T.LongType())]
    for c in [*dim.columns, *dim.derived.keys()]:
        fields.append(T.StructField(c, T.IntegerType() if dim.types[c] == "int" else T.StringType()))
    return T.StructType(fields)


# -- fact -------------------------------------------------------------------------------
FACT_TABLE = "fact_kafka_logs"

# Fact columns and their stored types, in table order.
FACT_COLUMNS = [
    ("CreateTime", "bigint"),
    ("offset", "bigint"),
    ("kafka_id", "bigint"),
    ("facility", "int"),
    ("host_id", "bigint"),
    ("level", "int"),
    ("raw_msg_id", "bigint"),
    ("remote_ip_address_id", "bigint"),
    ("timestamp", "bigint"),
    ("dhcp_lease_ip_address_id", "bigint"),
    ("dhcp_id", "bigint"),
]

FACT_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType() if t == "bigint" else T.IntegerType()) for n, t in FACT_COLUMNS]
)

# Lookups of the fact, small dimensions first and the large message dimension last.
FACT_LOOKUPS = (
    ("dim_host", Lookup("host_id", {"host": "host"}, "host_id")),
    ("dim_ip", Lookup("ip_id", {"ip": "remoteAddress"}, "remote_ip_address_id")),
    ("dim_ip", Lookup("ip_id", {"ip": "dhcp_lease_ip_addr"}, "dhcp_lease_ip_address_id")),
    ("dim_dhcp", Lookup("dhcp_id", {MAC: MAC, CLIENT: CLIENT, OPT82: OPT82}, "dhcp_id")),
    ("dim_kafka", Lookup("kafka_id", {"partition": "partition", "topic": "topic"}, "kafka_id")),
    (
        "dim_raw_msg",
        Lookup("raw_msg_id", {"raw_msg": "rawMessage", "type": "type"}, "raw_msg_id", strategy="hash"),
    ),
)

# Literal-join variant, kept for comparison: default rows match, unmatched keys stay NULL, and
# the DHCP join ignores the MAC.
AS_WRITTEN_LOOKUPS = (
    ("dim_host", Lookup("host_id", {"host": "host"}, "host_id", default=None)),
    ("dim_ip", Lookup("ip_id", {"ip": "remoteAddress"}, "remote_ip_address_id", default=None)),
    ("dim_ip", Lookup("ip_id", {"ip": "dhcp_lease_ip_addr"}, "dhcp_lease_ip_address_id", default=None)),
    (
        "dim_dhcp",
        Lookup(
            "dhcp_id",
            {CLIENT: CLIENT, OPT82: OPT82},
            "dhcp_id",
            default=None,
            dim_filter=lambda: F.col(MAC).isNotNull(),
        ),
    ),
    ("dim_kafka", Lookup("kafka_id", {"partition": "partition", "topic": "topic"}, "kafka_id", default=None)),
    ("dim_raw_msg", Lookup("raw_msg_id", {"raw_msg": "rawMessage", "type": "type"}, "raw_msg_id", default=None)),
)


def build_dimensions(staged: DataFrame, dims=LOG_DIMENSIONS) -> dict[str, DataFrame]:
    """Every dimension of the star, each with its default member."""
    return {d.name: build_dimension(staged, d) for d in dims}


def build_fact(
    staged: DataFrame, dims: Mapping[str, DataFrame], lookups=FACT_LOOKUPS, columns: Sequence[tuple[str, str]] = FACT_COLUMNS
) -> DataFrame:
    """One fact row per staged event (per matching combination for as-written lookups)."""
    needed = {n for n, _ in columns}
    for _, spec in lookups:
        needed.update(spec.mapping.values())
    narrow = staged.select(*[c for c in staged.columns if c in needed])
    resolved = lookup_all(narrow, dims, lookups)
    return resolved.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in columns])


# -- warehouse --------------------------------------------------------------------------
def warehouse_tables(wh: Warehouse, dims=LOG_DIMENSIONS) -> list[str]:
    return [wh.raw("raw_data"), *[wh.dw(d.name) for d in dims], wh.dw(FACT_TABLE)]


def create_dimension_tables(wh: Warehouse, dims: Sequence[Dimension] = LOG_DIMENSIONS) -> None:
    """Make sure that every dimension table exists and has its default row once."""
    for dim in dims:
        table = wh.create_table(wh.dw(dim.name), dimension_schema(dim))
        if table.where(F.col(dim.key) == -1).isEmpty():
            append_by_name(default_row(table, dim), wh.dw(dim.name))


def load_warehouse(
    clean: DataFrame,
    root: str,
    mode: str = "error",
    raw_db: str = "raw",
    dw_db: str = "dw",
    create_namespaces: bool = True,
    create_dimensions: bool = True,
) -> DataFrame:
    """Stage clean events, then load the five dimensions, then the fact; return the fact.

    Namespaces ``raw_db`` and ``dw_db`` are created at ``root/raw`` and ``root/dw`` (any file
    system or object-store URI). ``mode="error"`` fails before writing anything if one of the
    tables exists; ``mode="overwrite"`` replaces them all. Dimensions and fact read the staged
    table, so the source is read once.

    With ``create_namespaces`` or ``create_dimensions`` off, these must have been set up before, in this session
    or an earlier one, and are kept: members are added to what the dimension tables hold. If one is missing, the
    load fails and names it before it writes anything.
    """
    spark = clean.sparkSession
    wh = Warehouse(spark, root, raw_db, dw_db)
    if not create_namespaces:
        wh.check_namespaces()
    if not create_dimensions:
        wh.check_present([wh.dw(d.name) for d in LOG_DIMENSIONS])
    if create_namespaces:
        wh.create_namespaces()
    if mode == "error":
        prepared = () if create_dimensions else [wh.dw(d.name) for d in LOG_DIMENSIONS]
        wh.check_absent([t for t in warehouse_tables(wh) if t not in prepared])
    with in_small_tasks(spark):
        staged = wh.save(clean, wh.raw("raw_data"), mode)
    dims = {}
    if not create_dimensions:
        create_dimension_tables(wh)  # adds default rows that are missing
    for dim in LOG_DIMENSIONS:
        name = wh.dw(dim.name)
        if create_dimensions:
            dims[dim.name] = wh.save(build_dimension(staged, dim), name, mode)
        else:
            dims[dim.name] = append_by_name(missing_members(staged, spark.table(name), dim), name)
    fact = build_fact(staged, dims)
    with without_sorts(spark):
        return wh.save(fact, wh.dw(FACT_TABLE), mode)


def etl_end_to_end(
    spark: SparkSession, csv_path: str, root: str, mode: str = "error", raw_db: str = "raw", dw_db: str = "dw"
) -> DataFrame:
    """CSV export files to a loaded star schema in the caller's session; returns the fact."""
    return load_warehouse(read_clean_events(spark, csv_path), root, mode, raw_db, dw_db)
