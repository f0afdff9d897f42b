"""Edge cases of each step on small rows built here, checked by hand or by brute force."""

import csv
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventstar.functions.json_schema import EXPORT_CELL_SCHEMAS
from eventstar.operators.cleaning import drop_columns, exclude_substring
from eventstar.operators.dimensions import build_dimension, members
from eventstar.operators.graph import connected_components
from eventstar.operators.keyed_log import KeyedLog
from eventstar.operators.keys import dense_keys, hash_keys, row_number_keys
from eventstar.operators.lookups import Lookup, check_unique_hash, lookup, repeated_hashes
from eventstar.operators.nested import NoSampleError, flatten_structs, infer_json_schema, parse_json_columns
from eventstar.operators.sequences import integer_gaps, runs
from eventstar.plans import logs, queries
from eventstar.sources.csv_export import read_export_csv
from eventstar.sources.warehouse import TableExistsError, append_by_name


def write_csv(folder, name, rows):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_ALL)
        w.writerow(["metadata", "payload"])
        w.writerows(rows)
    return path


def test_csv_cells_read_back_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    tricky = 'line one\nline, "two"\\n  '
    write_csv(folder, "a/x.csv", [[tricky, ""], ["  spaced  ", "ünïcode"]])
    write_csv(folder, "b.csv", [["{}", "{}"]])
    rows = read_export_csv(spark, folder).collect()
    got = sorted((r.export_file, r.metadata, r.payload) for r in rows)
    assert got == [("a/x.csv", "  spaced  ", "ünïcode"), ("a/x.csv", tricky, ""), ("b.csv", "{}", "{}")]


def cells(spark, pairs):
    return spark.createDataFrame(pairs, "metadata string, payload string")


def test_broken_and_mistyped_cells_keep_the_row(spark):
    df = cells(spark, [
        ('{"CreateTime": 1, "offset": "7", "key": {"host": "h"}}', '{"level": 3, "message": "m"'),
        ("", '{"facility": 2}'),
    ])
    flat = logs.extract_events(df).collect()
    assert len(flat) == 2
    first = [r for r in flat if r.CreateTime == 1][0]
    assert first.offset is None and first.host == "h" and first.message is None
    second = [r for r in flat if r.CreateTime is None][0]
    assert second.host is None and second.facility == 2


def test_first_row_inference_loses_later_fields_merge_keeps_them(spark):
    df = cells(spark, [('{"a": 1}', "{}"), ('{"a": 2, "b": "x"}', "{}")]).coalesce(1)
    first = infer_json_schema(df, "metadata", "first")
    merged = infer_json_schema(df, "metadata", "merge")
    assert first.fieldNames() == ["a"]
    assert merged.fieldNames() == ["a", "b"]
    assert merged["a"].dataType == T.LongType()


def test_no_sample_is_a_clear_error(spark):
    empty = spark.createDataFrame([], "metadata string, payload string")
    with pytest.raises(NoSampleError, match="metadata"):
        infer_json_schema(empty, "metadata", "first")
    with pytest.raises(NoSampleError):
        parse_json_columns(empty, {"metadata": "first"})
    assert parse_json_columns(empty, EXPORT_CELL_SCHEMAS).count() == 0


def test_flatten_collision_fails_unless_prefixed(spark):
    df = spark.createDataFrame([Row(a=Row(x=1), b=Row(x=2))])
    with pytest.raises(ValueError, match="x"):
        flatten_structs(df)
    assert flatten_structs(df, prefix=True).columns == ["a_x", "b_x"]


def test_drop_columns_exact_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "name int, Name int, keep int")
    assert drop_columns(df, ["name", "nosuchfield"]).columns == ["Name", "keep"]


def test_test_messages_and_nulls(spark):
    df = spark.createDataFrame([("a test message",), ("Test Message",), ("",), (None,)], "message string")
    assert sorted(r.message for r in exclude_substring(df, "message", "test message").collect()) == ["", "Test Message"]
    kept = exclude_substring(df, "message", "test message", keep_null=True).collect()
    assert len(kept) == 3


def test_lease_rules(spark):
    msgs = [
        'event "DHCP_LEASE": 10.0.0.5 to 02:00:00:00:00:aa (client name: a, vlan: 3, opt82: 01:AB)',
        'event "DHCP_LEASE": 10.0.0.6 to 02:00:00:00:00:AA (client name: b, opt82: 01:02)',
        'event "DHCP_LEASE": 10.0.0.7 to 02:00:00:00:00:bb',
    ]
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    out = {r.dhcp_lease_ip_addr: r for r in logs.parse_lease_message(df).collect()}
    assert out["10.0.0.5"].dhcp_lease_client_name == "a, vlan: 3"
    assert out["10.0.0.5"].dhcp_lease_opt82 == "01:"
    assert out["10.0.0.5"].dhcp_lease_mac_addr == "02:00:00:00:00:aa"
    assert out["10.0.0.6"].dhcp_lease_mac_addr == ""
    assert out["10.0.0.7"].dhcp_lease_mac_addr == ""
    assert out["10.0.0.7"].dhcp_lease_client_name == ""


def events(spark, rows):
    schema = "remoteAddress string, dhcp_lease_ip_addr string"
    return spark.createDataFrame(rows, schema)


def test_address_members(spark):
    bad = ["", None, "1.2.3", "1.2.3.256", "fe80::1", "1.2.3.4:80"]
    good = ["1.2.3.4", "01.2.3.4", "1.2.3.4.5", "10.0.0.9", "10.0.0.10", "0.0.0.0"]
    dim = build_dimension(events(spark, [(a, "") for a in bad + good]), logs.DIM_IP).collect()
    members = {r.ip: r.ip_id for r in dim if r.ip_id != -1}
    assert set(members) == set(good)
    assert members["10.0.0.9"] < members["10.0.0.10"]
    assert members["01.2.3.4"] < members["1.2.3.4"]
    assert sorted(members.values()) == list(range(1, len(good) + 1))
    strict = build_dimension(events(spark, [(a, "") for a in bad + good]), logs.DIM_IP_STRICT).collect()
    assert {r.ip for r in strict if r.ip_id != -1} == set(good) - {"1.2.3.4.5"}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_keys_match_row_number(spark, parts):
    rnd = random.Random(parts)
    values = [(rnd.choice([None, "", "a", "b", "ab", "é", "Z"]) , rnd.randint(0, 50)) for _ in range(300)]
    df = spark.createDataFrame(values, "s string, n int").distinct()
    dense = {(r.s, r.n): r.k for r in dense_keys(df, ["s", "n"], "k", partitions=parts).collect()}
    plain = {(r.s, r.n): r.k for r in row_number_keys(df, ["s", "n"], "k").collect()}
    assert dense == plain


def test_hash_keys_are_stable_and_never_minus_one(spark):
    df = spark.createDataFrame([("gw-1",), ("gw-2",), ("",)], "host string")
    a = {r.host: r.host_key for r in hash_keys(df, ["host"], "host_key").collect()}
    b = {r.host: r.host_key for r in hash_keys(df.orderBy(F.desc("host")), ["host"], "host_key").collect()}
    assert a == b and -1 not in a.values() and len(set(a.values())) == 3


def clean_rows(spark, rows):
    cols = [
        "CreateTime", "offset", "partition", "topic", "host", "facility", "level", "rawMessage",
        "remoteAddress", "timestamp", "type", "dhcp_lease_ip_addr", "dhcp_lease_mac_addr",
        "dhcp_lease_client_name", "dhcp_lease_opt82",
    ]
    schema = ", ".join(
        f"{c} {'bigint' if c in ('CreateTime', 'offset', 'partition', 'facility', 'level', 'timestamp') else 'string'}"
        for c in cols
    )
    full = [dict(zip(cols, [1, 1, 0, "t", "h", 1, 1, "<1>m", "10.0.0.1", 1, "RFC3164", "", "", "", ""])) | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)


def test_fact_keys_for_blank_hosts_real_zero_address_and_shared_clients(spark):
    rows = [
        {"host": ""}, {"host": None}, {"remoteAddress": "0.0.0.0"}, {"offset": 3_000_000_000},
        {"dhcp_lease_mac_addr": "02:aa", "dhcp_lease_client_name": "c", "dhcp_lease_opt82": "01:01"},
        {"dhcp_lease_mac_addr": "02:bb", "dhcp_lease_client_name": "c", "dhcp_lease_opt82": "01:01"},
    ]
    clean = clean_rows(spark, rows)
    dims = logs.build_dimensions(clean)
    fact = logs.build_fact(clean, dims).collect()
    assert len(fact) == len(rows)
    host_ids = sorted(r.host_id for r in fact)
    assert host_ids.count(-1) == 2
    zero = [r for r in fact if r.remote_ip_address_id != -1]
    assert all(r.remote_ip_address_id > 0 for r in zero) and len(zero) == len(rows)
    assert 3_000_000_000 in {r.offset for r in fact}
    assert len({r.dhcp_id for r in fact if r.dhcp_id != -1}) == 2
    as_written = logs.build_fact(
        clean, logs.build_dimensions(clean, logs.AS_WRITTEN_DIMENSIONS), logs.AS_WRITTEN_LOOKUPS
    ).count()
    assert as_written > len(rows)


def test_kafka_keys_follow_partition_then_topic_under_any_partitioning(spark):
    clean = clean_rows(spark, [{"partition": 1, "topic": "b"}, {"partition": 1, "topic": "a"}, {"partition": 0, "topic": "z"}])
    for n in (1, 4):
        dim = build_dimension(clean.repartition(n), logs.DIM_KAFKA).collect()
        order = [(r.partition, r.topic) for r in sorted(dim, key=lambda r: r.kafka_id) if r.kafka_id != -1]
        assert order == [(0, "z"), (1, "a"), (1, "b")]


def test_load_twice_fails_then_overwrite_gives_same_tables(spark):
    root = tempfile.mkdtemp(prefix="run-")
    tag = os.path.basename(root).replace("-", "_")
    clean = clean_rows(spark, [{"host": "a"}, {"host": "b", "offset": 3_000_000_000}])
    first = sorted(logs.load_warehouse(clean, root, raw_db=f"r_{tag}", dw_db=f"d_{tag}").collect())
    with pytest.raises(TableExistsError):
        logs.load_warehouse(clean, root, raw_db=f"r_{tag}", dw_db=f"d_{tag}")
    again = sorted(logs.load_warehouse(clean, root, mode="overwrite", raw_db=f"r_{tag}", dw_db=f"d_{tag}").collect())
    assert first == again and len(first) == 2
    target = f"d_{tag}.fact_kafka_logs"
    before = spark.table(target).count()
    reordered = spark.table(target).select(*reversed(spark.table(target).columns))
    append_by_name(reordered.withColumn("level", F.col("level").cast("bigint")), target)
    assert spark.table(target).count() == 2 * before
    with pytest.raises(ValueError, match="missing"):
        append_by_name(reordered.drop("level"), target)


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 60):02d}", f"n{rnd.randint(0, 60):02d}") for _ in range(50)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_runs_and_gaps_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), t, rnd.choice(["m1", "m2"])) for t in range(200)]
    df = spark.createDataFrame(rows, "g string, t bigint, v string")
    got = sorted(tuple(r) for r in runs(df, "g", ["g", "t"], "v", "t").collect())
    expected = []
    for g in "abc":
        seq = sorted((t, v) for gg, t, v in rows if gg == g)
        starts = [i for i in range(len(seq)) if i == 0 or seq[i][1] != seq[i - 1][1]]
        for j, i in enumerate(starts):
            end = starts[j + 1] if j + 1 < len(starts) else len(seq)
            nxt = seq[starts[j + 1]][0] if j + 1 < len(starts) else None
            expected.append((g, seq[i][0], seq[i][1], nxt, end - i))
    assert got == sorted(expected)
    offsets = spark.createDataFrame([("t", 1), ("t", 2), ("t", 5), ("t", 5), ("t", 9), ("u", 3)], "g string, o bigint")
    gaps = sorted(tuple(r) for r in integer_gaps(offsets, ["g"], "o").collect())
    assert gaps == [("t", 3, 4, 2), ("t", 6, 8, 3)]


def test_keyed_log_keeps_the_latest_rows_through_stops(spark, tmp_path):
    """Batches are repeated, stopped before a compaction ends, and compared with a dictionary."""
    log = KeyedLog(spark, str(tmp_path / "log"), ["k"], ["at"], compact_after=3)
    rng, latest = random.Random(2), {}
    for n in range(8):
        rows = [(rng.choice([None, *range(20)]), 100 * n + i, f"v{n}-{i}") for i in range(6)]
        latest |= {k: (at, v) for k, at, v in rows}
        before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet") if f"generation-{log._generation() + 1}" not in str(p)}
        for _ in range(2 if n % 3 == 0 else 1):
            log.add(spark.createDataFrame(rows, "k int, at long, v string"), f"batch-{n}")
        kept = {p: p.stat().st_mtime_ns for p in before if p.exists()}
        assert kept == before, "a batch rewrote an older file"
        # What a stop during a compaction leaves behind: a generation that was not declared complete.
        log.rows().limit(1).write.mode("overwrite").parquet(log._folder(log._generation() + 1) + "/start")
        assert {r.k: (r.at, r.v) for r in log.rows().collect()} == latest
    assert log._generation() > 1 and log.superseded()

def test_kept_and_rejected_cells_add_up(spark, tmp_path):
    """Cells that are not strict JSON, or hold other types than text, are made up for the test."""
    payloads = [
        '{"message": "up"}', '{"message": 5}', '{"message": "5"}', '{"message": {"a": 1}}', "{'message': 'up'}", '{"message": "a", "message": "b"}',
        '{"message": "up"} more', '{"message": "up"}{"message": "up"}', ' {"message": "true"}\n', '["message"]', "", None, '{"message": "a test message"}',
    ]
    table = spark.createDataFrame([("f.csv", "{}", p) for p in payloads], "export_file string, metadata string, payload string")
    table.write.parquet(str(tmp_path / "log_export.parquet"))
    kept = queries.flat_events(spark, str(tmp_path)).where("message IS NOT NULL AND NOT contains(message, 'test message')")
    assert sorted(r.message for r in kept.collect()) == ["5", "true", "up"]
    rejected = queries.quarantine_rejected_rows_job(spark, str(tmp_path))
    reasons = {r.payload: r.reason for r in rejected.collect()}
    assert rejected.count() == len(payloads) - 3
    assert reasons['{"message": 5}'] == "null_message" and reasons["{'message': 'up'}"] == "broken_payload"


def test_first_cell_is_taken_in_table_order(spark, tmp_path):
    folder = tmp_path / "log_export.parquet"
    for n, rows in enumerate([["", '{"a": 1}'], ['{"b": 1}'] * 500]):  # larger files are read first
        cells = spark.createDataFrame([("f", c, c) for c in rows], "export_file string, metadata string, payload string")
        cells.coalesce(1).write.parquet(str(tmp_path / f"part{n}"))
        (part,) = (tmp_path / f"part{n}").glob("*.parquet")
        folder.mkdir(exist_ok=True)
        (folder / f"{n}.parquet").hardlink_to(part)
    assert {r.field_path for r in queries.infer_json_schema_job(spark, str(tmp_path)).collect()} == {"a"}


@pytest.mark.parametrize("default", [-1, None])
def test_events_without_a_key_are_spread_over_tasks(spark, default):
    members = spark.createDataFrame([(-1, ""), (1, "a"), (2, "b")], "host_id long, host string")
    events = spark.createDataFrame([(i, (None, None, None, "a", "c")[i % 5]) for i in range(1000)], "n long, host string")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = lookup(events, members, Lookup("host_id", {"host": "host"}, "found", default=default))
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert sorted((r.n, r.found) for r in rows) == [(i, 1 if i % 5 == 3 else default) for i in range(1000)]
    tasks = Counter(r.task for r in rows if r.host is None)
    assert len(tasks) == 8 and max(tasks.values()) < 200


def test_texts_of_unique_members_are_not_shuffled_to_find_repeated_ones(spark):
    dim = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, "b", "c"), (4, "b", "c"), (5, "d", "d")], "id int, x string, y string")
    assert repeated_hashes(dim.where("id in (1, 3, 5)"), ["x", "y"]) is None
    found = repeated_hashes(dim.where("id > 2"), ["x", "y"])
    assert [(r.x, r.y) for r in found.collect()] == [("b", "c")] * 2
    check_unique_hash(dim.where("id > 2"), ["x", "y"])


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cleaning_parses_each_cell_once(spark):
    cells = spark.createDataFrame([("{}", '{"message": "up"}')], "metadata string, payload string")
    plan = _optimized(logs.clean_events(logs.extract_events(cells)))
    assert plan.count("from_json(") == 2
    assert plan.count("parseJson(") == 2


def test_octets_are_read_from_distinct_addresses(spark):
    events = spark.range(3).selectExpr("concat('10.0.0.', id) AS remoteAddress", "'10.0.0.1' AS dhcp_lease_ip_addr")
    above, below = _optimized(members(events, logs.DIM_IP)).split("Aggregate", 1)
    assert "as int)" in above and "as int)" not in below
