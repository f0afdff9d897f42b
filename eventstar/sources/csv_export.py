"""Read CSV export files whose quoted cells span lines and hold commas and doubled quotes."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventstar.session import qualify
from eventstar.sources.files import file_paths, first_line

# A NUL character never occurs in export text; using it as the null marker makes a quoted
# empty cell ("") read back as '' instead of NULL.
NULL_MARKER = "\u0000"

EXPORT_COLUMNS = ("metadata", "payload")


def read_export_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = EXPORT_COLUMNS,
    file_column: str | None = "export_file",
    glob: str = "*.csv",
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read every CSV file under ``path`` (a folder or object-store prefix, searched recursively).

    Each file has a header naming ``columns`` in that order, and other headers are an error. Every cell is read as a string exactly as
    written: line breaks, commas, quotes, backslashes and surrounding spaces are kept and a
    quoted empty cell is ''. ``file_column`` receives the file's path relative to ``path``.
    ``files`` restricts the read to those paths relative to ``path``.

    A multi-line CSV file cannot be split, so one file is read by one task: parallelism comes
    from having many files.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
    )
    if files is None:
        df = reader.option("recursiveFileLookup", True).option("pathGlobFilter", glob).csv(path)
    else:
        df = reader.csv([f"{path.rstrip('/')}/{f}" for f in files])
    if not file_column:
        return df
    root = qualify(spark, path) + "/"
    # The reader gives a URI: percent-encoded, and with any number of slashes after file:.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    file_path = F.regexp_replace(file_path, "^file:/+", "file:/")
    relative = F.when(file_path.startswith(F.lit(root)), F.substring(file_path, F.lit(len(root) + 1), F.length(file_path))).otherwise(file_path)
    return df.select(relative.alias(file_column), *columns)


def read_by_header(spark: SparkSession, path: str, columns: Sequence[str] = EXPORT_COLUMNS, suffix: str = ".csv", threads: int = 32) -> DataFrame:
    """Like :func:`read_export_csv` for files whose headers have ``columns`` in any order, and others besides.

    The first line of every file is looked at, then each layout is read once. A file that lacks one of the
    columns fails the job by name before anything is read. Header names may not have line breaks in them.
    """
    root = qualify(spark, path)
    names = [f[len(root) + 1 :] for f in file_paths(spark, root, suffix)]

    def header(name: str) -> tuple[str, ...]:
        line = first_line(spark, f"{root}/{name}")
        found = tuple(next(csv.reader([line.removeprefix("\ufeff")]))) if line else ()
        missing = [c for c in columns if c not in found]
        if missing:
            raise ValueError(f"{name}: its header lacks {', '.join(missing)}")
        return found

    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(threads) as pool:
        for name, found in zip(names, pool.map(header, names), strict=True):
            layouts.setdefault(found, []).append(name)
    if not layouts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ("export_file", *columns)))
    parts = [read_export_csv(spark, path, found, files=own).select("export_file", *columns) for found, own in layouts.items()]
    return reduce(DataFrame.unionByName, parts)
