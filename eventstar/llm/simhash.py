"""SimHash near-duplicates: fingerprints of whole texts, and groups of close fingerprints.

A fingerprint has 64 bits, or eight bytes by position. Fingerprints that differ in at most
``d`` bits differ in at most ``d`` bytes, so they share the other ``8 - d`` positional bytes:
the guaranteed number of matches. The inverted index posts every distinct fingerprint under
each choice of that many positions with their bytes. Two fingerprints therefore meet in a
posting list exactly when their count of shared positional bytes reaches the guarantee, and
pairs below it, which single-byte lists would make in numbers that grow with the square of
the corpus, never arise. What meets is verified by its differing bits.

A posting list is small however many documents there are: documents with one fingerprint
count as one entry, and only the ``d`` open bytes can vary (65,536 values for two).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.llm.shingles import shingle_hashes
from eventstar.operators.graph import connected_components
from eventstar.session import scratch_path

_CHUNK = 1 << 15


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one whole text as a signed 64-bit number; 0 if it has no word.

    Each bit is 1 if it is set in over half of the shingles' hashes, repeats included.
    """
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    hashes = shingle_hashes(words, shingle_words)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _CHUNK):
        octets = hashes[k : k + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint_of(text: str, shingle_words: int) -> Column:
    """SimHash of a text column as a bigint."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(run, "bigint")(F.col(text))


def _masks(distance: int) -> list[int]:
    """For each choice of the shared positions, the bits of their bytes (signed)."""
    masks = []
    for free in combinations(range(8), distance):
        bits = ~sum(0xFF << (8 * p) for p in free) & (1 << 64) - 1
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def link_close(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join what is connected by steps of at most ``distance`` bits in one posting list.

    Every fingerprint gets at most one link, to an earlier member of its group, so a list of n
    gives fewer than n links.
    """
    left = np.sort(prints).view(np.uint64)  # numpy counts the bits of a signed number's absolute value
    links = []
    while len(left):
        group, left = left[:1], left[1:]
        k = 0
        while k < len(group) and len(left):
            near = np.bitwise_count(left ^ group[k]) <= distance
            links += [(int(group[k].view(np.int64)), x) for x in left[near].view(np.int64).tolist()]
            group, left = np.concatenate([group, left[near]]), left[~near]
            k += 1
    return links


def fingerprint_groups(prints: DataFrame, distance: int) -> DataFrame:
    """``(node, component)`` for each distinct ``fingerprint`` that has a close neighbour."""
    postings = prints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _masks(distance)])).alias("positions", "octets"),
    )
    lists = postings.groupBy("positions", "octets").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)

    def run(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"src": a, "dst": b} for a, b in link_close(np.asarray(x, np.int64), distance)] for x in lists])

    links = lists.select(F.explode(F.pandas_udf(run, "array<struct<src: bigint, dst: bigint>>")("prints")).alias("e"))
    return connected_components(links.select("e.src", "e.dst"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a bigint. ``component_id`` is the smallest doc_id that can be reached over
    links between fingerprints that differ in at most ``distance`` bits (up to 3). Texts without a
    word, null ones too, have fingerprint 0 and are linked like any other. Rows with a null id are
    kept; they count as members but never name a group, unless all ids in it are null.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3")
    spark = docs.sparkSession
    path = scratch_path(spark, "simhash")
    docs.select("doc_id", fingerprint_of("text", shingle_words).alias("fingerprint")).write.parquet(path)
    prints = spark.read.parquet(path)
    path = scratch_path(spark, "simhash")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).write.parquet(path)
    classes = spark.read.parquet(path)
    groups = fingerprint_groups(classes.select("fingerprint"), distance)
    of = (
        classes.join(groups, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    )
    least = of.groupBy("component").agg(F.min("least").alias("component_id"))
    named = of.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group of near-duplicates.

    The document with the smallest id stays; of rows with that same id, one. Rows whose id is
    null have no identity to compare and stay.
    """
    found = near_duplicates(docs.where("doc_id IS NOT NULL"), shingle_words, distance)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    rest = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
