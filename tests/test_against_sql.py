"""Each job that has DuckDB SQL returns the same rows as that SQL, on two input folders."""

import pytest

from eventstar.plans import added_dimensions, duckdb_sql, network_events, queries, reconcile
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir

MODULES = (queries, network_events, added_dimensions, reconcile)
JOBS = {name: getattr(m, f"{name}_job") for m in MODULES for name in duckdb_sql.ORACLE_SQL if hasattr(m, f"{name}_job")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of_spark(JOBS[name](spark, folder)), rows_of_duckdb(duckdb_sql.ORACLE_SQL[name], folder))
