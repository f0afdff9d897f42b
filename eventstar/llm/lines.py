"""Line deduplication: lines that many documents share stay in one of them.

Lines are told apart by 128-bit hashes. The distinct hashes of repeated lines are dealt to shards, and each
shard gets a minimal perfect hash, which leads to arrays of fingerprints, document counts and last holders.
Documents send the hashes of their lines to the arrays, never the lines. Very common lines are looked up on
the way, in a small index that every task has, so that no shard is asked for one line again and again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.llm import perfect_hash
from eventstar.llm.columns import free_name
from eventstar.session import scratch_path

_SPACE = b" \t\n\x0b\x0c\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bytes that continue a UTF-8 character.
_INNER = bytes(range(0x80, 0xC0))
#: Lines that a shard is asked for, on average.
SHARD_LINES = 1_000_000
#: A line is very common if it is more than one in so many. There can't be more of them than this.
COMMON = 20_000
#: A null id stands below all others.
_NO_ID = -(1 << 63)
_KEY = np.dtype([("a", "<u8"), ("b", "<u8")])


def line_keys(text: bytes | None, min_chars: int) -> list[bytes]:
    """16 hash bytes of each line, split at line feeds; none for lines of fewer characters.

    Case of A-Z and white space at both ends do not tell lines apart.
    """
    lines = [x.strip(_SPACE) for x in (text or b"").translate(_LOWER).split(b"\n")]
    return [
        xxhash.xxh3_128_digest(x) if len(x) >= min_chars and len(x.translate(None, _INNER)) >= min_chars else b""
        for x in lines
    ]


def _row(df: DataFrame, text: str, doc_id: str) -> Column:
    """Tells rows apart, also if their ids are null or repeated; equal rows are treated alike."""
    return F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))


def _hashed(docs: DataFrame, text: str, doc_id: str, min_chars: int) -> DataFrame:
    """``row, id, keys``: the distinct line hashes of each document that has any, end to end."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([b"".join(set(line_keys(t, min_chars))) for t in texts], dtype=object)

    ids = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(_NO_ID))
    keys = F.pandas_udf(run, "binary")(F.col(f"`{text}`").cast("binary"))
    return docs.select(_row(docs, text, doc_id).alias("row"), ids.alias("id"), keys.alias("keys")).where("octet_length(keys) > 0")


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a batch of :func:`_hashed`, and the number of the row that each came from."""
    keys = np.frombuffer(b"".join(rows["keys"]), _KEY)
    return keys, np.repeat(np.arange(len(rows)), rows["keys"].map(len).to_numpy(np.int64) // _KEY.itemsize)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        keys, at = _unpack(rows)
        ids = rows["id"].to_numpy(np.int64)[at]
        order = np.lexsort((ids, keys["b"], keys["a"]))
        keys, ids = keys[order], ids[order]
        ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) if len(keys) else np.empty(0, np.int64)
        yield pd.DataFrame({
            "a": keys["a"][ends].view(np.int64), "b": keys["b"][ends].view(np.int64),
            "n": np.diff(ends, prepend=-1), "last": ids[ends],
        })


class Arrays:
    """What is known of a shard's lines, by their places."""

    def __init__(self, sizes: list[int], bits: np.ndarray, prints: np.ndarray, counts: np.ndarray, last: np.ndarray):
        self.sizes, self.bits, self.prints, self.counts, self.last = sizes, bits, prints, counts, last

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, counts: np.ndarray, last: np.ndarray) -> Arrays:
        a, b = a.astype(np.int64).view(np.uint64), b.astype(np.int64).view(np.uint64)
        sizes, bits = perfect_hash.build(a, b)
        at = np.argsort(perfect_hash.places(a, b, sizes, bits))
        return cls(sizes, bits, (a ^ b)[at], counts.astype(np.int64)[at], last.astype(np.int64)[at])

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with each line and the last of them; 0 for lines that aren't here."""
        a, b = np.ascontiguousarray(keys["a"]), np.ascontiguousarray(keys["b"])
        if not len(self.prints):
            return np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        at = perfect_hash.places(a, b, self.sizes, self.bits)
        known = (at >= 0) & (self.prints[at] == (a ^ b))
        return np.where(known, self.counts[at], 0), np.where(known, self.last[at], 0)


_INDEX = "shard int, sizes array<long>, bits binary, prints binary, counts binary, last binary"


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    made = Arrays.of(*(rows[c].to_numpy() for c in ("a", "b", "n", "last")))
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1], "sizes": [made.sizes], "bits": [made.bits.tobytes()],
        "prints": [made.prints.tobytes()], "counts": [made.counts.tobytes()], "last": [made.last.tobytes()],
    })


def _answer(lines: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The lines of one shard that their documents lose."""
    lost = lines["lost"].to_numpy(bool)
    if len(index) and len(lines):
        one = index.iloc[0]
        arrays = Arrays(
            list(one["sizes"]), np.frombuffer(one["bits"], np.uint8), np.frombuffer(one["prints"], np.uint64),
            np.frombuffer(one["counts"], np.int64), np.frombuffer(one["last"], np.int64))
        counts, last = arrays.probe(np.frombuffer(b"".join(lines["key"]), _KEY))
        lost = lost | ((counts > 0) & (last != lines["id"].to_numpy()))
    return lines.loc[lost, ["row", "key"]]


def drop_repeated(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` with ``kept`` (the text without lines dropped), ``n_lines`` and ``n_dropped``.

    Lines of at least ``min_chars`` characters that ``min_docs`` rows have or more go from all of these but
    the one with the largest id, which keeps all its copies. A null text is one empty line. Rows with null
    ids rank below all others. Repeated rows count one by one; those that tie for the largest id all keep the
    line. An empty table gives none. Other columns stay as they are; if ``docs`` has columns of the new
    names, the new ones get a number after their name. Ids are whole numbers.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "lines")
    _hashed(docs, text, doc_id, min_chars).write.parquet(path)
    hashed = spark.read.parquet(path)

    counted = hashed.mapInPandas(_count, "a long, b long, n long, last long")
    total = hashed.agg(F.sum(F.octet_length("keys") / _KEY.itemsize)).first()[0] or 0
    shards = int(total // SHARD_LINES) + 1
    shard = F.pmod("a", F.lit(shards)).cast("int")
    repeated = counted.groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("last").alias("last")).where(F.col("n") >= min_docs)
    path = scratch_path(spark, "repeated-lines")
    repeated.select(shard.alias("shard"), "a", "b", "n", "last").write.parquet(path)
    repeated = spark.read.parquet(path)

    often = F.col("n") * COMMON > total
    common = repeated.where(often).toPandas()
    index = repeated.where(~often).groupBy("shard").applyInPandas(_index, _INDEX)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lines for the shards to look up. What the index of common ones has told goes to any shard."""
        arrays = Arrays.of(*(common[c].to_numpy() for c in ("a", "b", "n", "last")))
        for rows in batches:
            keys, at = _unpack(rows)
            ids = rows["id"].to_numpy(np.int64)[at]
            counts, last = arrays.probe(keys)
            stays = (counts > 0) & (last == ids)
            keys, at, ids, lost = keys[~stays], at[~stays], ids[~stays], counts[~stays] > 0
            row, data = rows["row"].to_numpy(np.int64)[at], keys.tobytes()
            yield pd.DataFrame({
                "shard": np.mod(np.where(lost, row, np.ascontiguousarray(keys["a"]).view(np.int64)), shards),
                "row": row, "id": ids, "lost": lost,
                "key": pd.Series([data[k : k + 16] for k in range(0, len(data), 16)], dtype=object),
            })

    asked = hashed.mapInPandas(ask, "shard int, row long, id long, lost boolean, key binary")
    answers = asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_answer, "row long, key binary")
    lost = answers.groupBy("row").agg(F.collect_set("key").alias("lost"))

    def rest(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        out = []
        for data, keys in zip(texts, lost, strict=True):
            if data is None:
                out.append((None, None))
                continue
            gone = {bytes(k) for k in keys}
            lines = [x for x, k in zip(data.split(b"\n"), line_keys(data, min_chars), strict=True) if k not in gone]
            out.append((b"\n".join(lines), data.count(b"\n") + 1 - len(lines)))
        return pd.DataFrame(out, columns=["kept", "dropped"])

    # Texts that lose nothing do not go to Python.
    row, gone, new = free_name(docs, "row"), free_name(docs, "lost"), free_name(docs, "rest")
    joined = docs.withColumn(row, _row(docs, text, doc_id)).join(lost.select(F.col("row").alias(row), F.col("lost").alias(gone)), row, "left")
    changed = F.when(F.col(gone).isNotNull(), F.col(f"`{text}`").cast("binary"))
    found = joined.withColumn(new, F.pandas_udf(rest, "kept binary, dropped long")(changed, gone))
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.col(new)["kept"].cast("string"), whole).alias(free_name(docs, "kept")),
        (F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + 1).cast("long").alias(free_name(docs, "n_lines")),
        F.coalesce(F.col(new)["dropped"], F.lit(0)).cast("long").alias(free_name(docs, "n_dropped")),
    )
