"""DuckDB SQL stating what each named job returns, used to check the Spark jobs.

Each constant is one SELECT over the input tables registered as views under their names
(``log_export``, ``export_files``). The shared common table expressions restate the cell
parsing, cleaning, dimensions and fact in plain SQL.
"""

from __future__ import annotations

from eventstar.functions.json_schema import EMPTY_PAYLOAD_FIELDS, METADATA_SCHEMA, PAYLOAD_SCHEMA


def _bigint(doc: str, field: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '$.\"{field}\"') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({doc}, '$.\"{field}\"') AS BIGINT) END"
    )


def _string(doc: str, field: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '$.\"{field}\"') = 'VARCHAR' "
        f"THEN json_extract_string({doc}, '$.\"{field}\"') END"
    )


def _field(doc: str, name: str, spark_type: str) -> str:
    expr = _bigint(doc, name) if spark_type == "bigint" else _string(doc, name)
    return f'{expr} AS "{name}"'


_META_FIELDS = [f for f in METADATA_SCHEMA.fields if f.name != "key"]
_HOST = (
    "CASE WHEN json_type(m, '$.key') = 'OBJECT' AND json_type(m, '$.key.host') = 'VARCHAR' "
    "THEN json_extract_string(m, '$.key.host') END AS host"
)
_FLAT_COLUMNS = (
    [_field("m", f.name, f.dataType.simpleString()) for f in _META_FIELDS[:4]]
    + [_HOST]
    + [_field("p", f.name, f.dataType.simpleString()) for f in PAYLOAD_SCHEMA.fields]
)

DOCS = """docs AS (
  SELECT export_file, metadata, payload,
    CASE WHEN json_valid(metadata) AND json_type(metadata::JSON) = 'OBJECT' THEN metadata::JSON END AS m,
    CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS p
  FROM log_export
)"""

FLAT = "flat AS (\n  SELECT export_file, " + ",\n    ".join(_FLAT_COLUMNS) + "\n  FROM docs\n)"

FLAT_NAMES = ["CreateTime", "offset", "partition", "topic", "host"] + [f.name for f in PAYLOAD_SCHEMA.fields]
DROPPED_NAMES = [c for c in FLAT_NAMES if c not in EMPTY_PAYLOAD_FIELDS]


def _q(names):
    return ", ".join(f'"{n}"' for n in names)


LEASE_SQL = {
    "dhcp_lease_ip_addr": r"""regexp_extract(message, 'DHCP_LEASE": ([0-9.]*) to.*', 1)""",
    "dhcp_lease_mac_addr": r"""regexp_extract(message, 'DHCP_LEASE": [0-9.]* to ([0-9a-f:]*) .*', 1)""",
    "dhcp_lease_client_name": r"""regexp_extract(message, 'client name: (.*),', 1)""",
    "dhcp_lease_opt82": r"""regexp_extract(message, 'opt82: ([0-9a-f:]*)', 1)""",
}
_LEASES = ", ".join(f"{expr} AS {name}" for name, expr in LEASE_SQL.items())
CLEAN_NAMES = [c for c in DROPPED_NAMES if c != "message"] + list(LEASE_SQL)

CLEAN = f"""clean AS (
  SELECT {_q([c for c in DROPPED_NAMES if c != 'message'])}, {_LEASES}
  FROM flat WHERE message IS NOT NULL AND NOT contains(message, 'test message')
)"""

BASE = f"WITH {DOCS},\n{FLAT},\n{CLEAN}"


def _octet(col: str, n: int) -> str:
    part = f"split_part({col}, '.', {n})"
    return f"CASE WHEN regexp_full_match({part}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({part}) AS INTEGER) END"


_OCTETS = ", ".join(f"{_octet('ip', i)} AS byte{i}" for i in range(1, 5))
_VALID = " AND ".join(f"byte{i} BETWEEN 0 AND 255" for i in range(1, 5))

DIMS = f"""
dim_host AS (
  SELECT row_number() OVER (ORDER BY host) AS host_id, host
  FROM (SELECT DISTINCT host FROM clean WHERE host IS NOT NULL AND host <> '')
  UNION ALL SELECT -1, ''
),
ip_candidates AS (
  SELECT ip, {_OCTETS} FROM (
    SELECT remoteAddress AS ip FROM clean UNION SELECT dhcp_lease_ip_addr FROM clean)
),
dim_ip AS (
  SELECT row_number() OVER (ORDER BY byte1, byte2, byte3, byte4, ip) AS ip_id, ip, byte1, byte2, byte3, byte4
  FROM ip_candidates WHERE {_VALID}
  UNION ALL SELECT -1, '0.0.0.0', 0, 0, 0, 0
),
dim_kafka AS (
  SELECT row_number() OVER (ORDER BY "partition", topic) AS kafka_id, CAST("partition" AS INTEGER) AS "partition", topic
  FROM (SELECT DISTINCT "partition", topic FROM clean WHERE "partition" IS NOT NULL AND topic IS NOT NULL AND topic <> '')
  UNION ALL SELECT -1, 0, ''
),
dim_raw_msg AS (
  SELECT row_number() OVER (ORDER BY raw_msg, type) AS raw_msg_id, raw_msg, type
  FROM (SELECT DISTINCT rawMessage AS raw_msg, type FROM clean
        WHERE rawMessage IS NOT NULL AND rawMessage <> '' AND type IS NOT NULL AND type <> '')
  UNION ALL SELECT -1, '', ''
),
dim_dhcp AS (
  SELECT row_number() OVER (ORDER BY dhcp_lease_mac_addr, dhcp_lease_client_name, dhcp_lease_opt82) AS dhcp_id,
    dhcp_lease_mac_addr, dhcp_lease_client_name, dhcp_lease_opt82
  FROM (SELECT DISTINCT dhcp_lease_mac_addr, dhcp_lease_client_name, dhcp_lease_opt82 FROM clean
        WHERE dhcp_lease_mac_addr <> '' AND dhcp_lease_client_name <> '' AND dhcp_lease_opt82 <> '')
  UNION ALL SELECT -1, '', '', ''
)"""

FACT = """
fact AS (
  SELECT c.CreateTime, c."offset", coalesce(k.kafka_id, -1) AS kafka_id, CAST(c.facility AS INTEGER) AS facility,
    coalesce(h.host_id, -1) AS host_id, CAST(c.level AS INTEGER) AS level, coalesce(r.raw_msg_id, -1) AS raw_msg_id,
    coalesce(i1.ip_id, -1) AS remote_ip_address_id, c."timestamp",
    coalesce(i2.ip_id, -1) AS dhcp_lease_ip_address_id, coalesce(d.dhcp_id, -1) AS dhcp_id,
    c.topic, c."partition", c.host, c.remoteAddress, c.dhcp_lease_ip_addr, c.rawMessage, c.type,
    c.dhcp_lease_mac_addr, c.dhcp_lease_client_name, c.dhcp_lease_opt82
  FROM clean c
  LEFT JOIN (SELECT * FROM dim_host WHERE host_id <> -1) h ON h.host = c.host
  LEFT JOIN (SELECT * FROM dim_ip WHERE ip_id <> -1) i1 ON i1.ip = c.remoteAddress
  LEFT JOIN (SELECT * FROM dim_ip WHERE ip_id <> -1) i2 ON i2.ip = c.dhcp_lease_ip_addr
  LEFT JOIN (SELECT * FROM dim_dhcp WHERE dhcp_id <> -1) d ON d.dhcp_lease_mac_addr = c.dhcp_lease_mac_addr
    AND d.dhcp_lease_client_name = c.dhcp_lease_client_name AND d.dhcp_lease_opt82 = c.dhcp_lease_opt82
  LEFT JOIN (SELECT * FROM dim_kafka WHERE kafka_id <> -1) k ON k."partition" = c."partition" AND k.topic = c.topic
  LEFT JOIN (SELECT * FROM dim_raw_msg WHERE raw_msg_id <> -1) r ON r.raw_msg = c.rawMessage AND r.type = c.type
)"""

STAR = f"{BASE},{DIMS},{FACT}"

FACT_NAMES = [
    "CreateTime", "offset", "kafka_id", "facility", "host_id", "level", "raw_msg_id",
    "remote_ip_address_id", "timestamp", "dhcp_lease_ip_address_id", "dhcp_id",
]

LEASE_EVENTS = """
lease_events AS (
  SELECT topic, "partition", "offset", CreateTime,
    min((dhcp_lease_ip_addr, dhcp_lease_mac_addr, dhcp_lease_client_name, dhcp_lease_opt82)) AS f
  FROM clean WHERE dhcp_lease_ip_addr <> '' AND dhcp_lease_mac_addr <> '' AND CreateTime IS NOT NULL
  GROUP BY ALL
),
leases AS (
  SELECT topic, "partition", "offset", CreateTime, f[1] AS ip, f[2] AS mac, f[3] AS client_name, f[4] AS opt82
  FROM lease_events
)"""

LAG = "CreateTime - CASE WHEN \"timestamp\" < 100000000000 THEN \"timestamp\" * 1000 ELSE \"timestamp\" END"

CSV_MULTILINE_SCAN = "SELECT export_file, metadata, payload FROM log_export"
EXTRACT_EVENTS = f"WITH {DOCS},\n{FLAT}\nSELECT {_q(FLAT_NAMES)} FROM flat"
DROP_COLUMNS = f"WITH {DOCS},\n{FLAT}\nSELECT {_q(DROPPED_NAMES)} FROM flat"
REGEX_EXTRACT_FIELDS = f"WITH {DOCS},\n{FLAT}\nSELECT {_q(DROPPED_NAMES)}, {_LEASES} FROM flat"
EXCLUDE_SUBSTRING = (
    f"WITH {DOCS},\n{FLAT}\nSELECT {_q(DROPPED_NAMES)} FROM flat "
    "WHERE message IS NOT NULL AND NOT contains(message, 'test message')"
)
PARSE_LEASE_MESSAGE = (
    f"WITH {DOCS},\n{FLAT}\nSELECT {_q([c for c in FLAT_NAMES if c != 'message'])}, {_LEASES} FROM flat "
    "WHERE message IS NOT NULL AND NOT contains(message, 'test message')"
)
CLEAN_EVENTS = f"{BASE}\nSELECT * FROM clean"
CLEAN_EVENTS_KEEP_NULL = (
    f"WITH {DOCS},\n{FLAT}\nSELECT {_q([c for c in DROPPED_NAMES if c != 'message'])}, {_LEASES} FROM flat "
    "WHERE message IS NULL OR NOT contains(message, 'test message')"
)
DROP_UNPARSED_MESSAGES = f"{BASE}\nSELECT * FROM clean WHERE dhcp_lease_ip_addr <> ''"
FILTER_COMPLETE_KEYS = (
    f"{BASE}\nSELECT * FROM clean WHERE dhcp_lease_mac_addr <> '' AND dhcp_lease_client_name <> '' "
    "AND dhcp_lease_opt82 <> ''"
)
FIND_NULL_COLUMNS = (
    f"WITH {DOCS},\n{FLAT}\nSELECT column_name, non_null, non_null = 0 AS all_null FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(\"{c}\") AS non_null FROM flat" for c in FLAT_NAMES)
    + ")"
)
DISTINCT_VALUES = f"{BASE}\nSELECT DISTINCT host FROM clean"
DISTINCT_TUPLES = f'{BASE}\nSELECT DISTINCT "partition", topic FROM clean'
UNION_DISTINCT_COLUMNS = f"{BASE}\nSELECT remoteAddress AS ip FROM clean UNION SELECT dhcp_lease_ip_addr FROM clean"
IPV4_OCTETS = f"{BASE}\nSELECT ip, {_OCTETS} FROM (SELECT DISTINCT remoteAddress AS ip FROM clean WHERE remoteAddress IS NOT NULL)"
IPV4_VALID_FILTER = f"{IPV4_OCTETS.replace('SELECT ip, ', 'SELECT * FROM (SELECT ip, ', 1)}) WHERE {_VALID}"
SURROGATE_KEYS = (
    f"{BASE}\nSELECT rawMessage, row_number() OVER (ORDER BY rawMessage NULLS FIRST) AS row_id "
    "FROM (SELECT DISTINCT rawMessage FROM clean)"
)
DIM_HOST = f"{STAR}\nSELECT * FROM dim_host"
DIM_IP = f"{STAR}\nSELECT * FROM dim_ip"
DIM_IP_STRICT = (
    f"{STAR}\nSELECT row_number() OVER (ORDER BY byte1, byte2, byte3, byte4, ip) AS ip_id, ip, byte1, byte2, byte3, byte4 "
    f"FROM ip_candidates WHERE {_VALID} AND regexp_full_match(ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') "
    "UNION ALL SELECT -1, '0.0.0.0', 0, 0, 0, 0"
)
DIM_KAFKA = f"{STAR}\nSELECT * FROM dim_kafka"
DIM_RAW_MSG = f"{STAR}\nSELECT * FROM dim_raw_msg"
DIM_DHCP = f"{STAR}\nSELECT * FROM dim_dhcp"
LOOKUP_SINGLE_KEY = f'{STAR}\nSELECT topic, "partition", "offset", host, host_id FROM fact'
LOOKUP_ROLE_PLAYING = (
    f'{STAR}\nSELECT topic, "partition", "offset", remoteAddress, dhcp_lease_ip_addr, '
    "remote_ip_address_id, dhcp_lease_ip_address_id FROM fact"
)
LOOKUP_COMPOSITE_KEY = f'{STAR}\nSELECT topic, "partition", "offset", rawMessage, type, kafka_id, raw_msg_id FROM fact'
LOOKUP_DHCP = (
    f'{STAR}\nSELECT topic, "partition", "offset", dhcp_lease_mac_addr, dhcp_lease_client_name, '
    "dhcp_lease_opt82, dhcp_id FROM fact"
)
FACT_LOGS = f"{STAR}\nSELECT {_q(FACT_NAMES)} FROM fact"
HOST_LEASE_SUMMARY = (
    f"{STAR}\nSELECT h.host, count(*) AS leases, count(DISTINCT f.dhcp_lease_ip_address_id) AS distinct_addresses "
    "FROM fact f JOIN dim_host h ON h.host_id = f.host_id "
    "WHERE f.host_id <> -1 AND f.dhcp_lease_ip_address_id <> -1 GROUP BY h.host"
)
SUBNET_EVENT_COUNTS = (
    f"{STAR}\nSELECT concat_ws('.', i.byte1, i.byte2, i.byte3) AS subnet, count(*) AS events, "
    "count(DISTINCT CASE WHEN f.host_id <> -1 THEN f.host_id END) AS hosts "
    "FROM fact f JOIN dim_ip i ON i.ip_id = f.remote_ip_address_id WHERE f.remote_ip_address_id <> -1 GROUP BY 1"
)
FACT_PARTITIONED_WRITE = (
    f"{STAR}\nSELECT CAST(make_timestamp(CreateTime * 1000) AS DATE) AS event_date, count(*) AS fact_rows "
    "FROM fact GROUP BY 1"
)
SEED_DEFAULT_MEMBER = (
    "SELECT * FROM (VALUES ('dim_host', 1), ('dim_ip', 1), ('dim_kafka', 1), ('dim_raw_msg', 1), "
    "('dim_dhcp', 1)) AS t(dimension, default_rows)"
)
FACT_INTEGRITY_CHECK = (
    "SELECT * FROM (VALUES ('fact_rows_vs_clean', 0), ('orphan_host_id', 0), ('orphan_remote_ip_address_id', 0), "
    "('orphan_dhcp_lease_ip_address_id', 0), ('orphan_dhcp_id', 0), ('orphan_kafka_id', 0), "
    "('orphan_raw_msg_id', 0), ('ids_not_dense', 0), ('duplicate_natural_key', 0), ('default_rows', 0)) "
    "AS t(check_name, failures)"
)
HOURLY_EVENT_COUNTS = (
    f"{BASE}\nSELECT topic, make_timestamp((CreateTime // 3600000) * 3600000 * 1000) AS hour, level, "
    "count(*) AS events FROM clean GROUP BY ALL"
)
LATE_ARRIVAL_REPORT = (
    f"{BASE}\nSELECT host, count(*) AS events, count(*) FILTER (WHERE lag > 60000) AS late_events, "
    f"max(lag) AS max_lag_ms, min(lag) AS min_lag_ms FROM (SELECT host, {LAG} AS lag FROM clean "
    "WHERE host IS NOT NULL AND host <> '') WHERE lag IS NOT NULL GROUP BY host"
)
TOP_HOSTS_PER_DAY = (
    f"{BASE}\nSELECT day, rank, host, events FROM ("
    "SELECT day, host, events, row_number() OVER (PARTITION BY day ORDER BY events DESC, host) AS rank FROM ("
    "SELECT CAST(make_timestamp(CreateTime * 1000) AS DATE) AS day, host, count(*) AS events FROM clean "
    "WHERE host IS NOT NULL AND host <> '' AND CreateTime IS NOT NULL GROUP BY ALL)) WHERE rank <= 5"
)
CURRENT_LEASE_BY_IP = (
    f"{BASE},{LEASE_EVENTS}\nSELECT ip, l[5] AS mac, l[6] AS client_name, l[7] AS opt82, l[1] AS leased_at FROM ("
    "SELECT ip, max((CreateTime, \"offset\", topic, \"partition\", mac, client_name, opt82)) AS l FROM leases GROUP BY ip)"
)
IP_SHARED_BY_MACS = (
    f"{BASE},{LEASE_EVENTS}\nSELECT ip, count(DISTINCT mac) AS macs, min(CreateTime) AS first_lease, "
    "max(CreateTime) AS last_lease FROM leases GROUP BY ip HAVING count(DISTINCT mac) >= 2"
)
LEASE_HISTORY = f"""{BASE},{LEASE_EVENTS},
ordered AS (
  SELECT ip, mac, CreateTime,
    lag(mac) OVER (PARTITION BY ip ORDER BY CreateTime, "offset", topic NULLS FIRST, "partition" NULLS FIRST) AS prev_mac,
    row_number() OVER (PARTITION BY ip ORDER BY CreateTime, "offset", topic NULLS FIRST, "partition" NULLS FIRST) AS rn
  FROM leases
),
starts AS (
  SELECT *, sum(CASE WHEN prev_mac IS NULL OR prev_mac <> mac THEN 1 ELSE 0 END)
    OVER (PARTITION BY ip ORDER BY rn) AS run FROM ordered
),
grouped AS (
  SELECT ip, run, min(mac) AS mac, arg_min(CreateTime, rn) AS valid_from, count(*) AS leases FROM starts GROUP BY ip, run
)
SELECT ip, valid_from, mac, lead(valid_from) OVER (PARTITION BY ip ORDER BY run) AS valid_to, leases FROM grouped"""
DEDUP_KAFKA_RECORDS = f"""WITH {DOCS},
{FLAT}
SELECT topic, "partition", "offset", count(*) AS copies,
  max((m.exported_at, f.export_file))[2] AS kept_file
FROM flat f LEFT JOIN export_files m USING (export_file)
WHERE topic IS NOT NULL AND topic <> '' AND "partition" IS NOT NULL AND "offset" IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""
OFFSET_GAP_REPORT = f"""WITH {DOCS},
{FLAT}
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing FROM (
  SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM flat
        WHERE topic IS NOT NULL AND topic <> '' AND "partition" IS NOT NULL AND "offset" IS NOT NULL))
WHERE "offset" - prev > 1"""
VALIDATE_EXPORT_MANIFEST = """SELECT coalesce(m.export_file, f.export_file) AS export_file, m.rows_declared,
  coalesce(f.n, 0) AS rows_found,
  CASE WHEN m.export_file IS NOT NULL AND f.n IS NULL THEN 'missing'
       WHEN m.export_file IS NULL THEN 'unannounced'
       WHEN m.rows_declared IS NULL THEN 'unknown'
       WHEN f.n < m.rows_declared THEN 'short'
       WHEN f.n > m.rows_declared THEN 'long' ELSE 'ok' END AS status
FROM export_files m FULL OUTER JOIN (SELECT export_file, count(*) AS n FROM log_export GROUP BY 1) f
  ON f.export_file = m.export_file"""
QUARANTINE_REJECTED_ROWS = f"""WITH {DOCS}
SELECT export_file, metadata, payload,
  CASE WHEN p IS NULL THEN 'broken_payload'
       WHEN json_type(p, '$.message') IS DISTINCT FROM 'VARCHAR' THEN 'null_message'
       ELSE 'test_message' END AS reason
FROM docs
WHERE p IS NULL OR json_type(p, '$.message') IS DISTINCT FROM 'VARCHAR'
  OR contains(json_extract_string(p, '$.message'), 'test message')"""

MESSAGES = f"""{BASE},
messages AS (
  SELECT {_q(DROPPED_NAMES)}, {_LEASES} FROM flat WHERE message IS NOT NULL AND NOT contains(message, 'test message')
)"""
RECORDS = 'count(DISTINCT (topic, "partition", "offset", CreateTime))'

ATTRIBUTE_DROPS_TO_CLIENTS = f"""{MESSAGES},
drops AS (
  SELECT DISTINCT topic, "partition", "offset", CreateTime AS dropped_at,
    regexp_extract(message, 'fwd: DROP .*src=([0-9.]+) dst=([0-9.]+) ', 1) AS src,
    regexp_extract(message, 'fwd: DROP .*src=([0-9.]+) dst=([0-9.]+) ', 2) AS dst
  FROM messages WHERE regexp_matches(message, 'fwd: DROP .*src=([0-9.]+) dst=([0-9.]+) ')
),
granted AS (
  SELECT * FROM messages WHERE dhcp_lease_ip_addr <> '' AND dhcp_lease_mac_addr <> '' AND CreateTime IS NOT NULL
),
matched AS (
  SELECT d.*, g.dhcp_lease_mac_addr AS mac, g.dhcp_lease_client_name AS client_name, g.CreateTime AS leased_at,
    row_number() OVER (PARTITION BY d.topic, d."partition", d."offset", d.dropped_at, d.src, d.dst
      ORDER BY g.CreateTime DESC NULLS LAST, g."offset" DESC NULLS LAST, g.topic DESC NULLS LAST, g."partition" DESC NULLS LAST,
        g.dhcp_lease_mac_addr DESC, g.dhcp_lease_client_name DESC NULLS LAST) AS place
  FROM drops d LEFT JOIN granted g ON g.dhcp_lease_ip_addr = d.dst AND g.CreateTime <= d.dropped_at
)
SELECT topic, "partition", "offset", dropped_at, src, dst, mac, client_name, leased_at FROM matched WHERE place = 1"""
MESSAGE_TEMPLATES = f"""{MESSAGES}
SELECT regexp_replace(message, '[^ \\t\\n\\r\\[\\](),;="/]*[0-9][^ \\t\\n\\r\\[\\](),;="/]*', '#', 'g') AS template,
  count(*), count(DISTINCT nullif(host, '')), min(CreateTime), max(CreateTime)
FROM messages GROUP BY 1"""
_FAILED = r"sshd\[[0-9]+\]: Failed [^ ]+ for (?:invalid user )?(.*) from ([^ ]+) port "
AUTH_FAILURES_BY_SOURCE = f"""{MESSAGES}
SELECT regexp_extract(message, '{_FAILED}', 2), regexp_extract(message, '{_FAILED}', 1),
  date_trunc('hour', make_timestamp(CreateTime * 1000)), {RECORDS}
FROM messages WHERE regexp_matches(message, '{_FAILED}') GROUP BY 1, 2, 3"""
HOST_MESSAGE_MIX = f"""{MESSAGES}
SELECT host, CAST(make_timestamp(CreateTime * 1000) AS DATE),
  CASE WHEN contains(message, 'DHCP_LEASE"') THEN 'dhcp_lease' WHEN contains(message, 'DHCP_RELEASE"') THEN 'dhcp_release'
    WHEN contains(message, 'DHCP_NAK"') THEN 'dhcp_nak' WHEN contains(message, ' changed state to ') THEN 'link'
    WHEN contains(message, 'sshd[') THEN 'auth' WHEN contains(message, 'fwd: ') THEN 'firewall' ELSE 'other' END,
  {RECORDS}
FROM messages WHERE host <> '' AND CreateTime IS NOT NULL GROUP BY 1, 2, 3"""
SUBNET_LEASE_COUNTS = f"""{MESSAGES},
leased AS (SELECT *, dhcp_lease_ip_addr AS ip FROM messages), parts AS (SELECT *, {_OCTETS} FROM leased)
SELECT concat_ws('.', byte1, byte2, byte3), {RECORDS}, count(DISTINCT nullif(dhcp_lease_mac_addr, ''))
FROM parts WHERE {_VALID} GROUP BY 1"""

_CUTOFF = "epoch_ms(TIMESTAMP '2026-03-16 00:00:00')"
_PURGED = {
    "dim_host": ("host_id", ["host_id"]),
    "dim_ip": ("ip_id", ["remote_ip_address_id", "dhcp_lease_ip_address_id"]),
    "dim_kafka": ("kafka_id", ["kafka_id"]),
    "dim_raw_msg": ("raw_msg_id", ["raw_msg_id"]),
    "dim_dhcp": ("dhcp_id", ["dhcp_id"]),
}
PURGE_EXPIRED_LOGS = f"{STAR},\nkept AS (SELECT * FROM fact WHERE CreateTime IS NULL OR CreateTime >= {_CUTOFF})\n" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM fact) - count(*), count(*) FROM kept" for t in ("raw_data", "fact_kafka_logs")]
    + [
        f"SELECT '{t}', count(*) FILTER (NOT used), count(*) FILTER (used) FROM (SELECT {key} = -1 OR "
        + " OR ".join(f"{key} IN (SELECT {c} FROM kept)" for c in refs) + f" AS used FROM {t})"
        for t, (key, refs) in _PURGED.items()
    ]
)
_EACH_MESSAGE = f"""{MESSAGES},
found AS (
  SELECT unnest([
    {{'dimension': 'dim_link', 'k': CASE WHEN regexp_matches(message, 'interface ([^ ]+) changed state to ([^ ]+)')
      THEN [regexp_extract(message, 'interface ([^ ]+) changed state to ([^ ]+)', 1),
            regexp_extract(message, 'interface ([^ ]+) changed state to ([^ ]+)', 2)] ELSE [] END}},
    {{'dimension': 'dim_login', 'k': CASE WHEN regexp_matches(message, 'sshd\\[[0-9]+\\]: ([^ ]+) [^ ]+ for (?:invalid user )?(.*) from [^ ]+ port ')
      THEN [regexp_extract(message, 'sshd\\[[0-9]+\\]: ([^ ]+) [^ ]+ for (?:invalid user )?(.*) from [^ ]+ port ', 1),
            regexp_extract(message, 'sshd\\[[0-9]+\\]: ([^ ]+) [^ ]+ for (?:invalid user )?(.*) from [^ ]+ port ', 2)] ELSE [] END}},
    {{'dimension': 'dim_drop', 'k': CASE WHEN regexp_matches(message, 'fwd: DROP in=([^ ]+) .*proto=([^ ]+) .*dpt=([0-9]+)')
      THEN [regexp_extract(message, 'fwd: DROP in=([^ ]+) .*proto=([^ ]+) .*dpt=([0-9]+)', 1),
            regexp_extract(message, 'fwd: DROP in=([^ ]+) .*proto=([^ ]+) .*dpt=([0-9]+)', 2),
            regexp_extract(message, 'fwd: DROP in=([^ ]+) .*proto=([^ ]+) .*dpt=([0-9]+)', 3)] ELSE [] END}}
  ], recursive := false) AS m FROM messages
),
counted AS (SELECT m.dimension AS dimension, m.k AS k, count(*) AS events FROM found GROUP BY 1, 2)"""
STAR_BY_MESSAGE_TYPE = f"""{_EACH_MESSAGE}
SELECT dimension, CASE WHEN len(k) = 0 THEN -1 ELSE row_number() OVER (PARTITION BY dimension, len(k) = 0 ORDER BY k) END, k, events FROM counted"""
DIMENSIONS_FROM_SPARSE_FIELDS = f"""WITH {DOCS},
{FLAT},
kept AS (SELECT * FROM flat WHERE message IS NOT NULL AND NOT contains(message, 'test message')),
found AS (""" + " UNION ALL ".join(
    f"""SELECT '{f}' AS field_name, coalesce("{f}", '') AS value, count(*) AS events FROM kept GROUP BY 1, 2""" for f in EMPTY_PAYLOAD_FIELDS
) + """),
held AS (SELECT field_name FROM found WHERE value <> '' GROUP BY 1)
SELECT field_name, CASE WHEN value = '' THEN -1 ELSE row_number() OVER (PARTITION BY field_name, value = '' ORDER BY value) END, value, events
FROM found WHERE field_name IN (FROM held)"""

_FEED_DOCS = """feed_docs AS (
  SELECT topic, "partition", "offset", "timestamp" AS stamp,
    CASE WHEN json_valid(decode(key)) AND json_type(decode(key)::JSON) = 'OBJECT' THEN decode(key)::JSON END AS k,
    CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT' THEN decode(value)::JSON END AS p
  FROM kafka_feed
)"""
_FEED_FLAT = (
    "feed_flat AS (SELECT DISTINCT epoch_ms(stamp) AS CreateTime, \"offset\", CAST(\"partition\" AS BIGINT) AS \"partition\", topic,\n"
    "  CASE WHEN json_type(k, '$.host') = 'VARCHAR' THEN json_extract_string(k, '$.host') END AS host,\n  "
    + ", ".join(_field("p", f.name, f.dataType.simpleString()) for f in PAYLOAD_SCHEMA.fields) + "\nFROM feed_docs)"
)
RECONCILE_EXPORT_WITH_FEED = f"""WITH {DOCS},
{FLAT},
{_FEED_DOCS},
{_FEED_FLAT},
exported AS (SELECT DISTINCT {_q(FLAT_NAMES)}, CAST(make_timestamp(CreateTime * 1000) AS DATE) AS day FROM flat
  WHERE topic <> '' AND "partition" IS NOT NULL AND "offset" IS NOT NULL),
fed AS (SELECT {_q(FLAT_NAMES)}, CAST(make_timestamp(CreateTime * 1000) AS DATE) AS day FROM feed_flat WHERE topic <> ''),
days AS (SELECT day FROM exported WHERE day IS NOT NULL INTERSECT SELECT day FROM fed),
equal AS (SELECT topic, "partition", "offset" FROM (SELECT * FROM exported INTERSECT SELECT * FROM fed)),
e AS (SELECT topic, "partition", "offset", max(day) AS day FROM exported GROUP BY ALL),
f AS (SELECT topic, "partition", "offset", max(day) AS day FROM fed GROUP BY ALL),
records AS (
  SELECT topic, "partition", "offset", coalesce(f.day, e.day) AS day,
    CASE WHEN f.topic IS NULL THEN 'only_export' WHEN e.topic IS NULL THEN 'only_feed' ELSE 'differs' END AS status
  FROM e FULL JOIN f USING (topic, "partition", "offset")
)
SELECT * FROM records r WHERE day IN (FROM days) AND NOT EXISTS (
  SELECT 1 FROM equal q WHERE q.topic = r.topic AND q."partition" = r."partition" AND q."offset" = r."offset")"""

MERGE_FEED_INTO_STAGING = f"""WITH {DOCS},
{FLAT},
{_FEED_DOCS},
{_FEED_FLAT},
versions AS (
  SELECT {_q(DROPPED_NAMES)}, 0 AS live, exported_at, export_file FROM flat LEFT JOIN export_files USING (export_file)
  UNION ALL SELECT {_q(DROPPED_NAMES)}, 1, NULL, NULL FROM feed_flat)
SELECT {_q([c for c in DROPPED_NAMES if c != 'message'])}, {_LEASES} FROM versions
WHERE message IS NOT NULL AND NOT contains(message, 'test message') AND topic <> '' AND "partition" IS NOT NULL AND "offset" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY live DESC, exported_at DESC NULLS LAST, export_file DESC NULLS LAST) = 1"""

# Oracle SQL by job name.
ORACLE_SQL = {
    "csv_multiline_scan": CSV_MULTILINE_SCAN,
    "extract_events": EXTRACT_EVENTS,
    "promote_nested_field": EXTRACT_EVENTS,
    "drop_columns": DROP_COLUMNS,
    "regex_extract_fields": REGEX_EXTRACT_FIELDS,
    "exclude_substring": EXCLUDE_SUBSTRING,
    "parse_lease_message": PARSE_LEASE_MESSAGE,
    "clean_events": CLEAN_EVENTS,
    "stage_table": CLEAN_EVENTS,
    "clean_events_keep_null": CLEAN_EVENTS_KEEP_NULL,
    "drop_unparsed_messages": DROP_UNPARSED_MESSAGES,
    "filter_complete_keys": FILTER_COMPLETE_KEYS,
    "find_null_columns": FIND_NULL_COLUMNS,
    "distinct_values": DISTINCT_VALUES,
    "distinct_tuples": DISTINCT_TUPLES,
    "union_distinct_columns": UNION_DISTINCT_COLUMNS,
    "ipv4_octets": IPV4_OCTETS,
    "ipv4_valid_filter": IPV4_VALID_FILTER,
    "surrogate_keys": SURROGATE_KEYS,
    "dim_host": DIM_HOST,
    "dim_ip": DIM_IP,
    "dim_ip_strict": DIM_IP_STRICT,
    "dim_kafka": DIM_KAFKA,
    "dim_raw_msg": DIM_RAW_MSG,
    "dim_dhcp": DIM_DHCP,
    "lookup_single_key": LOOKUP_SINGLE_KEY,
    "lookup_role_playing": LOOKUP_ROLE_PLAYING,
    "lookup_composite_key": LOOKUP_COMPOSITE_KEY,
    "lookup_dhcp": LOOKUP_DHCP,
    "fact_logs": FACT_LOGS,
    "load_warehouse": FACT_LOGS,
    "etl_end_to_end": FACT_LOGS,
    "table_scan": FACT_LOGS,
    "append_to_table": FACT_LOGS,
    "fact_partitioned_write": FACT_PARTITIONED_WRITE,
    "fact_integrity_check": FACT_INTEGRITY_CHECK,
    "seed_default_member": SEED_DEFAULT_MEMBER,
    "host_lease_summary": HOST_LEASE_SUMMARY,
    "subnet_event_counts": SUBNET_EVENT_COUNTS,
    "hourly_event_counts": HOURLY_EVENT_COUNTS,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "top_hosts_per_day": TOP_HOSTS_PER_DAY,
    "current_lease_by_ip": CURRENT_LEASE_BY_IP,
    "ip_shared_by_macs": IP_SHARED_BY_MACS,
    "lease_history": LEASE_HISTORY,
    "dedup_kafka_records": DEDUP_KAFKA_RECORDS,
    "offset_gap_report": OFFSET_GAP_REPORT,
    "validate_export_manifest": VALIDATE_EXPORT_MANIFEST,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS,
    "attribute_drops_to_clients": ATTRIBUTE_DROPS_TO_CLIENTS,
    "message_templates": MESSAGE_TEMPLATES,
    "auth_failures_by_source": AUTH_FAILURES_BY_SOURCE,
    "host_message_mix": HOST_MESSAGE_MIX,
    "subnet_lease_counts": SUBNET_LEASE_COUNTS,
    "load_prepared_warehouse": FACT_LOGS,
    "purge_expired_logs": PURGE_EXPIRED_LOGS,
    "star_by_message_type": STAR_BY_MESSAGE_TYPE,
    "dimensions_from_sparse_fields": DIMENSIONS_FROM_SPARSE_FIELDS,
    "reconcile_export_with_feed": RECONCILE_EXPORT_WITH_FEED,
    "merge_feed_into_staging": MERGE_FEED_INTO_STAGING,
}
