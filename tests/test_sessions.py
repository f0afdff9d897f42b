"""What must hold across sessions, streams and file systems."""

import os
import subprocess
import sys

import pytest

from eventstar.operators.graph import connected_components
from eventstar.session import qualify
from eventstar.sources.csv_export import read_by_header, read_export_csv
from tests.conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

LOAD = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).config("spark.sql.warehouse.dir", sys.argv[2] + "/wh").getOrCreate())
from eventstar.plans import logs
from eventstar.plans.incremental import IncrementalStar
cells = spark.read.parquet(sys.argv[1] + "/log_export.parquet")
files = sorted(r[0] for r in cells.select("export_file").distinct().collect())[:2]
star = IncrementalStar(spark, sys.argv[2] + "/star", "raw", "dw")
print("LOADED", len(star.loaded()))
for f in files[:int(sys.argv[3])]:
    star.load_batch(logs.clean_events(logs.extract_events(cells.where(cells.export_file == f))), f)
rows = star.fact().count()
hosts = spark.table("dw.dim_host")
print("ROWS", rows, hosts.count(), hosts.select("host_id").distinct().count())
star.wh.save(spark.range(3), "raw.other", mode="overwrite")
print("OTHER", spark.table("raw.other").count())
"""


def run(folder: str, n: int) -> str:
    done = subprocess.run(
        [sys.executable, "-c", LOAD, data_dir("sf0.001"), folder, str(n)], capture_output=True, text=True,
        env=os.environ | {"PYTHONPATH": REPO}, cwd=folder, timeout=300, check=False,
    )
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout


def test_a_second_process_goes_on_with_a_warehouse(tmp_path):
    first = run(str(tmp_path), 1)
    second = run(str(tmp_path), 2)
    assert "LOADED 0" in first and "LOADED 1" in second
    rows = [[int(x) for x in out.split("ROWS ")[1].split("\n")[0].split()] for out in (first, second)]
    assert rows[1][0] > rows[0][0]
    assert rows[1][1] == rows[1][2]
    assert "OTHER 3" in second


def test_paths_without_a_scheme_are_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shared.link./data", "file:///tmp")
    conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        assert qualify(spark, "/data/warehouse") == "viewfs://shared/data/warehouse"
        assert qualify(spark, "file:///x/y/") == "file:/x/y"
    finally:
        conf.set("fs.defaultFS", before)


def test_export_files_keep_their_names_and_need_their_header(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_text('metadata,payload\n"1","2"\n')
    assert read_export_csv(spark, str(tmp_path)).first().asDict() == {"export_file": "a b+c.csv", "metadata": "1", "payload": "2"}
    (tmp_path / "a b+c.csv").write_text('payload,metadata\n"1","2"\n')
    with pytest.raises(Exception, match="(?i)header"):
        read_export_csv(spark, str(tmp_path)).collect()


def test_columns_are_found_by_header_name(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "a.csv").write_text('metadata,payload\n"1","2"\n"","x,\ny ""z"""\n')
    (tmp_path / "day" / "b c.csv").write_text('payload,"exporter, version",metadata\n"4","k","3"\n')
    rows = sorted(map(tuple, read_by_header(spark, str(tmp_path)).collect()))
    assert rows == [("a.csv", "", 'x,\ny "z"'), ("a.csv", "1", "2"), ("day/b c.csv", "3", "4")]
    (tmp_path / "day" / "bad.csv").write_text("payload,meta\n1,2\n")
    with pytest.raises(ValueError, match="day/bad.csv.*metadata"):
        read_by_header(spark, str(tmp_path))


def test_long_chains_converge(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 900), (None, 5)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900}
