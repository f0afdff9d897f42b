"""Small file-system helpers over Hadoop paths (work on local and object-store URIs)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder. Only for folders that the caller itself has made in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and has something other than marker files in it."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return False
    return any(x.getPath().getName()[0] not in "._" for x in store.listStatus(folder))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete output folders in a folder, in order; none if there is no such folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    inner = [x.getPath() for x in store.listStatus(folder) if x.isDirectory() and x.getPath().getName()[0] not in "._"]
    return sorted(p.getName() for p in inner if has_data_files(spark, p.toString()))


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a UTF-8 text file, or None if it is empty. No more than a buffer of the file is read."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def file_paths(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Full paths of the files below a folder whose names end in ``suffix``, in order."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    out = []
    while found.hasNext():
        file = found.next().getPath()
        if file.getName().endswith(suffix):
            out.append(file.toString())
    return sorted(out)
