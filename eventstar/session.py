"""Session helpers: where to put reliable checkpoints and job scratch output."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system or object store, so it is read from the
    session. Only a local-mode session without the setting gets a fresh local folder, and the
    setting is then filled in for the rest of that session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder before running "
                "jobs that checkpoint"
            )
        configured = tempfile.mkdtemp(prefix="eventstar-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder for one run of a job."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/eventstar-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def without_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside leave no shuffle files behind. Else these stay until the driver collects its garbage."""
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def in_small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside read files in splits of 16 MB at most.

    For work that takes long for its bytes: with a few large splits, most cores would wait for the last ones.
    """
    name = "spark.sql.files.maxPartitionBytes"
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return _settings(spark, {name: min(spark.conf.get(name), "16m", key=in_bytes)})


def without_sorts(spark: SparkSession) -> AbstractContextManager[None]:
    """Shuffled joins that run inside hash one side's rows instead of sorting both sides, which spills in large tables.

    Spark still sorts if the side to be hashed is too large for that by its own limits.
    """
    return _settings(spark, {
        "spark.sql.join.preferSortMergeJoin": "false",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"),
    })


def qualify(spark: SparkSession, path: str) -> str:
    """The full URI of a path; without a scheme it is on the cluster's default file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(found).toString().rstrip("/")
