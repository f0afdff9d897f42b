"""Warehouse set-up, loads into prepared warehouses, and retention, over small loads."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.plans import incremental, logs, queries, retention
from eventstar.plans.incremental import BATCH, IncrementalStar
from eventstar.plans.retention import purge_expired
from eventstar.session import in_small_tasks
from eventstar.sources.warehouse import NotPreparedError, Warehouse
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

CUTOFF = int(dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc).timestamp() * 1000)


@pytest.fixture()
def wh(spark):
    return queries.fresh_warehouse(spark, "test")


@pytest.fixture(scope="module")
def events(spark):
    return queries.clean(spark, data_dir("sf0.001"))


def load(events, wh, **switches):
    return logs.load_warehouse(events, wh.root, raw_db=wh.raw_db, dw_db=wh.dw_db, **switches)


def tables(wh):
    return {t.split(".")[1]: rows_of_spark(wh.spark.table(t)) for t in logs.warehouse_tables(wh)}


@pytest.fixture(scope="module")
def new_load(spark, events):
    wh = queries.fresh_warehouse(spark, "test")
    load(events, wh)
    return tables(wh)


def test_namespaces_are_made_once_and_stay_where_they_are(wh):
    wh.create_namespaces()
    wh.create_namespaces()
    rows = {r.namespace: r for r in wh.namespaces().collect()}
    assert rows[wh.raw_db].location.endswith("/raw") and rows[wh.dw_db].n_tables == 0
    with pytest.raises(RuntimeError, match="not at"):
        Warehouse(wh.spark, wh.root + "-other", wh.raw_db, wh.dw_db).create_namespaces()


def test_typed_tables_keep_their_declared_types(wh):
    wh.create_namespaces()
    for name, schema in queries.typed_table_schemas().items():
        assert wh.create_table(wh.dw(name), schema).schema == schema
        assert wh.create_table(wh.dw(name), schema).count() == 0
    with pytest.raises(RuntimeError, match="another schema"):
        wh.create_table(wh.dw("dim_host"), logs.FACT_SCHEMA)


@pytest.mark.parametrize("namespaces,dimensions", [(False, False), (True, False)])
def test_a_prepared_warehouse_is_loaded_like_a_new_one(wh, events, new_load, namespaces, dimensions):
    wh.create_namespaces()
    if not dimensions:
        logs.create_dimension_tables(wh)
    load(events, wh, create_namespaces=namespaces, create_dimensions=dimensions)
    assert tables(wh) == new_load


def test_a_missing_part_is_named_before_anything_is_written(wh, events):
    with pytest.raises(NotPreparedError, match=wh.raw_db):
        load(events, wh, create_namespaces=False)
    assert wh.location_of(wh.raw_db) is None
    wh.create_namespaces()
    logs.create_dimension_tables(wh, logs.LOG_DIMENSIONS[:-1])
    with pytest.raises(NotPreparedError, match=logs.LOG_DIMENSIONS[-1].name):
        load(events, wh, create_dimensions=False)
    assert not wh.exists(wh.raw("raw_data"))


def test_export_files_become_a_star(spark, wh, tmp_path):
    cell = '"{""CreateTime"": %d, ""key"": {""host"": ""h%d""}, ""offset"": %d, ""partition"": 0, ""topic"": ""t""}","{""message"": ""%s"",\n""rawMessage"": ""r"", ""type"": ""x""}"\n'
    (tmp_path / "day.csv").write_text("metadata,payload\n" + "".join(cell % (i, i % 2, i, "test message" if i == 3 else "up") for i in range(5)))
    fact = logs.etl_end_to_end(spark, str(tmp_path), wh.root, raw_db=wh.raw_db, dw_db=wh.dw_db)
    hosts = {r.host_id: r.host for r in spark.table(wh.dw("dim_host")).collect()}
    assert sorted((r.offset, hosts[r.host_id]) for r in fact.collect()) == [(0, "h0"), (1, "h1"), (2, "h0"), (4, "h0")]
    assert hosts[-1] == ""


def test_purging_leaves_no_expired_row_in_any_file(spark, wh, events):
    load(events, wh)
    before = tables(wh)
    totals = {r.table_name: r for r in purge_expired(wh, CUTOFF).collect()}
    assert all(r.rows_deleted > 0 for n, r in totals.items() if n in ("raw_data", "fact_kafka_logs", "dim_raw_msg"))
    for name in logs.warehouse_tables(wh):
        files = spark.read.parquet(wh.path_of(name))
        left = rows_of_spark(files)
        assert left <= before[name.split(".")[1]] and sum(left.values()) == totals[name.split(".")[1]].rows_left
        if "CreateTime" in files.columns:
            assert files.where(F.col("CreateTime") < CUTOFF).isEmpty()
    assert {r.rows_deleted for r in purge_expired(wh, CUTOFF).collect()} == {0}


def test_loads_hash_rows_to_join_them(spark, wh, events, monkeypatch):
    plans = []

    def noting(write):
        def run(*args):
            df = next(a for a in args if isinstance(a, DataFrame))
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
            return write(*args)
        return run

    monkeypatch.setattr(Warehouse, "save", noting(Warehouse.save))
    monkeypatch.setattr(retention, "_copy", noting(retention._copy))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")  # as if the tables were large
    try:
        load(events, wh)
        loaded = len(plans)
        purge_expired(wh, CUTOFF)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plans[loaded - 1] and any("ShuffledHashJoin" in p for p in plans[loaded:])
    assert not any("SortMergeJoin" in p for p in plans)


def test_long_work_on_files_is_dealt_out_in_small_splits(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes((b"x" * 999 + b"\n") * 40_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        with in_small_tasks(spark):
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() == 3
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_a_stopped_purge_is_finished_from_its_folder(spark, wh, events, monkeypatch, tmp_path):
    load(events, wh)
    work = str(tmp_path / "work")
    insert = type(events.write).insertInto
    done = []

    def stop(self, name, overwrite=None):
        if done:
            raise KeyboardInterrupt
        done.append(name)
        return insert(self, name, overwrite)

    monkeypatch.setattr(type(events.write), "insertInto", stop)
    with pytest.raises(KeyboardInterrupt):
        purge_expired(wh, CUTOFF, work)
    monkeypatch.undo()
    totals = {r.table_name: r.rows_left for r in purge_expired(wh, CUTOFF, work).collect()}
    assert {n: sum(rows.values()) for n, rows in tables(wh).items()} == totals
    assert os.path.isdir(work)


def test_staging_another_folder_does_not_pass_for_a_load(spark):
    queries.fact_logs_job(spark, data_dir("sf0.001")).count()
    queries.stage_table_job(spark, data_dir("odd"))
    checks = queries.fact_integrity_check_job(spark, data_dir("sf0.001"))
    assert_same_rows(rows_of_spark(checks.where("failures != 0")), rows_of_spark(checks.limit(0)))


def versions(spark, rows):
    """Clean events with the given offsets and hosts, as of the export file named with each."""
    schema = "CreateTime long, offset long, partition long, topic string, host string, export_file string"
    return spark.createDataFrame([(1, offset, 0, "t", host, file) for offset, host, file in rows], schema)


@pytest.fixture()
def staged(spark, wh):
    """Three records in two bands of offsets; the first was exported three times."""
    wh.create_namespaces()
    far = incremental.BAND_OFFSETS
    manifest = spark.createDataFrame([("b", dt.datetime(2026, 1, 1)), ("a", dt.datetime(2026, 1, 2))], "export_file string, exported_at timestamp")
    rows = [(1, "old", "b"), (1, "new", "a"), (1, "unlisted", "z"), (2, "two", "a"), (far, "far", "a"), (None, "no id", "a")]
    incremental.stage_export_records(wh, versions(spark, rows), manifest)
    return wh


def hosts(wh):
    return {r.offset: r.host for r in wh.spark.table(wh.raw("raw_data")).collect()}


def test_feed_versions_replace_staged_ones_and_other_bands_keep_their_files(spark, staged):
    far = incremental.BAND_OFFSETS
    assert hosts(staged) == {1: "new", 2: "two", far: "far"}
    folder = f"{staged.path_of(staged.raw('raw_data'))}/{incremental.BAND}=1".removeprefix("file:")
    files = sorted(os.listdir(folder))
    feed = versions(spark, [(2, "live", None), (3, "late", None), (3, "late", None), (None, "no id", None)]).drop("export_file")
    for _ in range(2):
        merged = incremental.merge_feed_into_staging(staged, feed)
        assert merged.count() == 4
        assert hosts(staged) == {1: "new", 2: "live", 3: "late", far: "far"}
    incremental.merge_feed_into_staging(staged, feed.limit(0))
    assert len(hosts(staged)) == 4 and sorted(os.listdir(folder)) == files


def test_a_stopped_merge_is_finished_from_its_folder(spark, staged, monkeypatch, tmp_path):
    feed = versions(spark, [(2, "live", None)]).drop("export_file")

    def lose_a_band(self, *columns):
        spark.sql(f"ALTER TABLE {staged.raw('raw_data')} DROP PARTITION ({incremental.BAND} = 0)")
        raise KeyboardInterrupt

    monkeypatch.setattr(type(feed.write), "partitionBy", lose_a_band)
    with pytest.raises(KeyboardInterrupt):
        incremental.merge_feed_into_staging(staged, feed, str(tmp_path / "work"))
    monkeypatch.undo()
    assert len(hosts(staged)) == 1
    incremental.merge_feed_into_staging(staged, feed, str(tmp_path / "work"))
    assert hosts(staged) == {1: "new", 2: "live", incremental.BAND_OFFSETS: "far"}


def test_batches_loaded_together_get_the_keys_of_single_loads(spark):
    clean = logs.clean_events(logs.extract_events(spark.read.parquet(os.path.join(data_dir("sf0.001"), "log_export.parquet")), keep=("export_file",)))
    clean = clean.withColumnRenamed("export_file", BATCH).persist()
    names = sorted((r[0] for r in clean.select(BATCH).distinct().collect()), reverse=True)[:3]
    stars = []
    for _ in range(2):
        root = tempfile.mkdtemp(prefix="run-")
        tag = os.path.basename(root).replace("-", "_")
        stars.append(IncrementalStar(spark, root, raw_db=f"rb_{tag}", dw_db=f"db_{tag}"))
    single, together = stars
    for name in names:
        assert single.load_batch(clean.where(F.col(BATCH) == name).drop(BATCH), name)
    assert together.load_batches(clean, names[:1]) == names[:1]
    assert together.load_batches(clean, names) == names[1:]
    for table in [logs.FACT_TABLE, *(d.name for d in logs.LOG_DIMENSIONS)]:
        columns = spark.table(single.wh.dw(table)).columns
        assert_same_rows(*(rows_of_spark(spark.table(s.wh.dw(table)).select(*columns)) for s in (together, single)))
