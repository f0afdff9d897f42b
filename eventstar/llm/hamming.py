"""Exact nearest neighbours among binary codes, by multi-index hashing with growing radii.

A code has 16-bit segments. Codes are dealt to blocks of bounded size, each indexed once and searched
for every query. In a block, the segments of a query are looked up with 0, then 1, then more bits
flipped. With ``m`` segments, of which ``s + 1`` were searched to radius ``r`` and the others to
``r - 1``, no code within ``m * r + s`` bits can have been missed: once the k-th verified distance is
in that range, the search ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstar.session import scratch_path

_ALL = np.arange(1 << 16, dtype=np.uint16)


@lru_cache(maxsize=1)
def _flips() -> list[np.ndarray]:
    bits = np.bitwise_count(_ALL)
    return [_ALL[bits == r] for r in range(17)]


def sign_codes(vectors: list) -> np.ndarray:
    """A row of 16-bit segments for each vector: bit 1 where a component is above 0."""
    width = max((len(v) for v in vectors), default=0)
    bits = np.zeros((len(vectors), -(-max(width, 1) // 16) * 16), bool)
    for row, v in zip(bits, vectors, strict=True):
        row[: len(v)] = np.nan_to_num(np.array(v, float)) > 0
    return np.packbits(bits, axis=1).view(">u2").astype(np.uint16)


class Block:
    """Codes with an index by the value of each segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.codes = ids[order], codes[order]
        self.rows = [np.argsort(c, kind="stable") for c in self.codes.T]
        self.starts = [np.r_[0, np.cumsum(np.bincount(c, minlength=1 << 16))] for c in self.codes.T]

    def nearest(self, own: int, code: np.ndarray, k: int) -> list[tuple[int, int]]:
        """``(distance, id)`` of the k nearest to a code but for rows of its own id; ties by id."""
        m = len(code)
        seen = self.ids == own
        distances, rows = np.empty(0, np.int64), np.empty(0, np.int64)
        for r in range(17):
            for s in range(m):
                values = _flips()[r] ^ code[s]
                first, last = self.starts[s][values], self.starts[s][values.astype(np.int64) + 1]
                sizes = last - first
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                new = self.rows[s][at]
                new = new[~seen[new]]
                seen[new] = True
                rows = np.r_[rows, new]
                distances = np.r_[distances, np.bitwise_count(self.codes[new] ^ code).sum(axis=1, dtype=np.int64)]
                if len(rows) >= k and np.partition(distances, k - 1)[k - 1] <= m * r + s:
                    break
            else:
                continue
            break
        best = np.lexsort((rows, distances))[:k]
        return [(int(distances[i]), int(self.ids[rows[i]])) for i in best]


def _packs(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """``pack, n, width, ids, codes``: ids and codes of up to ``rows`` vectors as bytes, staged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                codes = sign_codes(some["embedding"].to_pylist())
                ids = np.array(some["vec_id"].to_pylist(), np.int64)
                row = {"n": len(ids), "width": codes.shape[1], "ids": ids.tobytes(), "codes": codes.tobytes()}
                yield pa.RecordBatch.from_pylist([row])

    spark = vectors.sparkSession
    path = scratch_path(spark, name)
    known = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select("vec_id", "embedding")
    packs = known.mapInArrow(run, "n long, width long, ids binary, codes binary")
    packs.withColumn("pack", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 1 << 20, pack_rows: int = 1 << 9) -> DataFrame:
    """``query_id, rank, neighbour_id, distance``: the k rows of ``vectors`` nearest to each query.

    Both tables have ``vec_id`` and ``embedding``. The distance is the number of components whose
    signs differ; ties go to the smaller id. A query's own id is no neighbour of it. Rows without an
    id or an embedding take no part; missing components count as not above 0. Repeated rows count.

    Each block of about ``block_rows`` codes is moved and indexed once, and the queries pass by it
    in packs, so a task holds one block and one pack.
    """
    spark = vectors.sparkSession
    data, asked = _packs(vectors, pack_rows, "data"), _packs(queries, pack_rows, "asked")
    total, width = data.union(asked).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("width"), F.lit(1))).first()
    blocks = max(spark.sparkContext.defaultParallelism, -(-total // block_rows))

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(row["codes"], np.uint16).reshape(row["n"], row["width"])
        return np.frombuffer(row["ids"], np.int64), np.pad(codes, ((0, 0), (0, width - row["width"])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, block = None, [], None
        for row in (row for batch in batches for part in range(batch.num_rows) for row in batch.slice(part, 1).to_pylist()):
            if row["block"] != number:
                number, held, block = row["block"], [], None
            if not row["asked"]:
                held.append(unpack(row))
                continue
            if held:
                block, held = Block(*(np.concatenate(c) for c in zip(*held, strict=True))), []
            if block is None:
                continue
            found = [(own, i, d) for own, code in zip(*unpack(row), strict=True) for d, i in block.nearest(own, code, k)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["query_id", "neighbour_id", "distance"])

    columns = ["n", "width", "ids", "codes"]
    rows = data.select(F.pmod(F.xxhash64("pack"), F.lit(blocks)).alias("block"), F.lit(False).alias("asked"), *columns)
    rows = rows.union(asked.select(F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")), F.lit(True), *columns))
    sent = rows.repartition(blocks, "block").sortWithinPartitions("block", "asked")
    found = sent.mapInArrow(search, "query_id long, neighbour_id long, distance long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "neighbour_id", F.col("distance").cast("int").alias("distance"))
