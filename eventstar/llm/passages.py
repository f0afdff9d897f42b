"""Fuzzy passages that documents share, found by chaining k-mer seeds.

1. Seeds: of every ``WINDOW`` neighbouring five-word k-mers the one with the least hash stands
   for them, so two texts that share ``WINDOW + 4`` words in a row share a seed, and a common
   passage of 50 words gives at least five.
2. Links: the documents that hold a seed are put in one fixed order, and each is matched with
   the one before it. That gives one match per occurrence, however common a passage is.
3. Chains: the matches of a pair of documents that are in order in both texts are chained at
   the least gap cost; a Fenwick tree holds the best chain that ends before each position.
4. Alignment: the words between and around the seeds of a chain are aligned, and the chain is
   split where they differ. What is long enough and similar enough is a passage. Further copies
   of it in the same text are found from the same k-mers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstar.llm.columns import free_name
from eventstar.llm.shingles import shingle_hashes
from eventstar.session import scratch_path, without_shuffles
from eventstar.sources.files import delete_folder

KMER = 5
WINDOW = 8
#: Texts whose seeds a task has in memory at once.
TEXTS = 500
GAP_COST = 0.05
MISMATCH = 2
DROP = 12
_ODD = np.uint64(0x9E3779B97F4A7C15)

PASSAGES = "array<struct<start: int, stop: int, other_start: int, other_stop: int, similarity: double>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def seeds(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Values and places of a whole text's seeds. None if it is too short to hold a passage.

    Where one k-mer fills a stretch, as in a word said over and over, every ``WINDOW``-th place
    stands for it. A seed's value also tells how often its k-mer was a seed before in the text,
    so values are unique, and equal repetitive stretches still have several in common.
    """
    words = words_of(text)
    if len(words) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    hashes = shingle_hashes(words, KMER)
    if len(hashes) > WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
        at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    else:
        at = np.array([hashes.argmin()])
    new = np.r_[True, (np.diff(at) != 1) | (hashes[at[1:]] != hashes[at[:-1]])]
    into = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    at = at[into % WINDOW == 0]
    order = np.argsort(hashes[at], kind="stable")
    values, first, counts = np.unique(hashes[at][order], return_index=True, return_counts=True)
    before = np.arange(len(at)) - np.repeat(first, counts)
    values = np.repeat(values, counts) + before.astype(np.uint64) * _ODD
    return values.view(np.int64), at[order].astype(np.int32)


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split matches into collinear chains, best first. Places are unique on either side.

    A chain is worth ``KMER`` for each match less ``GAP_COST`` for each word that it moves on in
    either text. With that cost added back at the place where a chain ends, the best chain to
    go on from is a maximum over all smaller places, which the Fenwick tree keeps.
    """
    matches = sorted(matches)
    rank = {b: k + 1 for k, b in enumerate(sorted(b for _, b in matches))}
    tree: list[tuple[float, int]] = [(-1.0, -1)] * (len(matches) + 1)
    worth, before = [], []
    for i, (a, b) in enumerate(matches):
        best, k = (-1.0, -1), rank[b] - 1
        while k:
            best, k = max(best, tree[k]), k & (k - 1)
        moved = GAP_COST * (a + b)
        gain, source = (best[0] - moved, best[1]) if best[0] > moved else (0.0, -1)
        worth.append(KMER + gain)
        before.append(source)
        k, entry = rank[b], (KMER + gain + moved, i)
        while k < len(tree):
            tree[k], k = max(tree[k], entry), k + (k & -k)
    used, found = [False] * len(matches), []
    for i in sorted(range(len(matches)), key=worth.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _same(x: list[bytes], y: list[bytes]) -> int:
    """Words that an alignment of two short stretches matches."""
    if x == y:
        return len(x)
    if len(x) == len(y):
        return sum(map(bytes.__eq__, x, y))
    return sum(m.size for m in SequenceMatcher(None, x, y, autojunk=False).get_matching_blocks())


def _extend(x: list[bytes], y: list[bytes], i: int, j: int, step: int) -> tuple[int, int]:
    """Go on from (i, j) while it pays: words gone and words matched up to the best point."""
    score = best = gone = matched = hits = n = 0
    while 0 <= i < len(x) and 0 <= j < len(y) and score > best - DROP:
        n += 1
        if x[i] == y[j]:
            score += 1
            hits += 1
            if score > best:
                best, gone, matched = score, n, hits
        else:
            score -= MISMATCH
        i, j = i + step, j + step
    return gone, matched


def _parts(x: list[bytes], y: list[bytes], chain: list[tuple[int, int]], min_words: int, similarity: float) -> list[dict]:
    """The passages of one chain, each long and similar enough by itself.

    A chain may run over several passages with other text between them, so it is split wherever
    the stretch between two seeds costs more than an extension may lose. Neighbours are put
    together again if one of them is no passage alone, both are worth more than what lies between
    costs, and the whole is a passage. What is long but not similar enough is split further.
    """
    steps = [(_same(x[p:r], y[q:s]), max(r - p, s - q)) for (p, q), (r, s) in zip(chain, chain[1:], strict=False)]
    worth = [m - MISMATCH * (n - m) for m, n in steps]
    matched, total = [0, *accumulate(m for m, _ in steps)], [0, *accumulate(worth)]

    def judge(i: int, j: int) -> tuple[dict, int, bool]:
        (a, b), (c, d) = chain[i], chain[j]
        left, hits = _extend(x, y, a - 1, b - 1, -1)
        right, more = _extend(x, y, c, d, 1)
        start, stop, other_start, other_stop = a - left, c + right, b - left, d + right
        alike = (matched[j] - matched[i] + hits + more) / max(stop - start, other_stop - other_start, 1)
        shorter = min(stop - start, other_stop - other_start)
        found = {"start": start, "stop": stop, "other_start": other_start, "other_stop": other_stop, "similarity": alike}
        return found, shorter, shorter >= min_words and alike >= similarity

    ends = [k for k, w in enumerate(worth) if w < -DROP] + [len(worth)]
    runs: list[tuple[int, int]] = []
    for i, j in zip([0, *(k + 1 for k in ends)], ends, strict=False):
        while runs:
            h, k = runs[-1]
            least = min(total[k] - total[h], total[j] - total[i]) + KMER
            if least <= -worth[k] or judge(h, k)[2] and judge(i, j)[2] or not judge(h, j)[2]:
                break
            i = runs.pop()[0]
        runs.append((i, j))
    found = []
    while runs:
        i, j = runs.pop()
        passage, length, good = judge(i, j)
        if good:
            found.append(passage)
        elif i < j and length >= min_words:
            k = min(range(i, j), key=worth.__getitem__)
            runs += [(i, k), (k + 1, j)]
    return found[::-1]


def _copies(x: list[bytes], matches: list[tuple[int, int]], found: list[dict]) -> list[tuple[int, int]]:
    """Matches of the k-mers that led to ``found`` at their other places in ``x``, outside of it.

    Where a k-mer fills a stretch, every ``WINDOW``-th place stands for it.
    """
    covered = bytearray(len(x))
    for f in found:
        covered[f["start"] : f["stop"]] = b"\1" * (f["stop"] - f["start"])
    known = {tuple(x[a : a + KMER]): b for a, b in matches if covered[a]}
    firsts, last, out = {k[0] for k in known}, {}, []
    for i, word in enumerate(x):
        if word in firsts and not covered[i]:
            kmer = tuple(x[i : i + KMER])
            if kmer in known and i - last.get(kmer, -WINDOW) >= WINDOW:
                last[kmer] = i
                out.append((i, known[kmer]))
    return out


def align(text: str | None, other: str | None, matches: list[tuple[int, int]], min_words: int, similarity: float) -> list[dict]:
    """Passages of ``text`` that ``other`` has too, from the places of their common seeds.

    Seeds pair the n-th places of a k-mer, so a passage that ``text`` has more often than ``other``
    is looked for again in the rest of ``text``.
    """
    x, y, found = words_of(text), words_of(other), []

    def search(matches: list[tuple[int, int]]) -> None:
        for chain in chains(matches):
            if any(f["start"] <= chain[0][0] and chain[-1][0] < f["stop"] for f in found):
                continue
            for part in _parts(x, y, chain, min_words, similarity):
                if not any(f["start"] <= part["start"] and part["stop"] <= f["stop"] for f in found):
                    found.append(part)

    search(matches)
    if found and (more := _copies(x, matches, found)):
        search(more)
    return found


def _unpacked(text: bytes | None) -> str | None:
    return None if text is None else zlib.decompress(text).decode()


def _document_key() -> Column:
    """Rows with one id and one text are one document; an id with two texts is two."""
    return F.xxhash64("doc_id", "text")


def _matches(places: DataFrame, buckets: int) -> DataFrame:
    """``key, pos, other, other_pos``: each occurrence of a seed with the one before it.

    Documents are in the order of their keys. A common seed is split into buckets of that order;
    the first document of a bucket follows the last one of the bucket before.
    """
    repeated = places.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    at = F.struct("key", "pos")
    hits = places.join(repeated, "seed").select("seed", F.expr(f"floor((key / 2 + 4611686018427387904) / 9223372036854775808 * {buckets})").alias("bucket"), at.alias("at"))
    inside = hits.select("at", F.lag("at").over(Window.partitionBy("seed", "bucket").orderBy("at")).alias("other"))
    ends = hits.groupBy("seed", "bucket").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    between = ends.select("at", F.lag("last").over(Window.partitionBy("seed").orderBy("bucket")).alias("other"))
    links = inside.unionByName(between).where("other IS NOT NULL AND other.key != at.key")
    return links.select("at.*", F.col("other.key").alias("other"), F.col("other.pos").alias("other_pos"))


def shared_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """One row for each passage that a document shares with an earlier one.

    Columns: ``doc_id, start_word, stop_word, other_doc_id, other_start_word, other_stop_word,
    similarity`` and ``key``, a hash of id and text. Places count words from 0; ``stop`` is the
    first word after the passage. "Earlier" is by ``key``, so every passage has one document that
    keeps it and is only named as the other. Null, empty and short texts share nothing; repeated
    equal rows count once. Passages that repeat within one document only are not reported.
    """
    spark = docs.sparkSession
    docs = docs.select(_document_key().alias("key"), "doc_id", "text")

    def seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                values, places = zip(*(seeds(t.as_py(), min_words) for t in some["text"]), strict=True)
                keys = np.repeat(some["key"].to_numpy(), [len(v) for v in values])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, np.concatenate(values), np.concatenate(places))], ["key", "seed", "pos"])

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([None if t is None else zlib.compress(t.encode(), 1) for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"], batch["doc_id"], packed], ["key", "doc_id", "text"])

    def align_rows(text: pd.Series, other: pd.Series, pos: pd.Series, other_pos: pd.Series) -> pd.Series:
        rows = zip(text.map(_unpacked), other.map(_unpacked), pos, other_pos, strict=True)
        return pd.Series([align(t, o, list(dict(zip(p.tolist(), q.tolist(), strict=True)).items()), min_words, similarity) for t, o, p, q in rows])

    seed_path = scratch_path(spark, "seeds")
    docs.select("key", "text").mapInArrow(seed_rows, "key long, seed long, pos int").write.parquet(seed_path, compression="zstd")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The seeds of one passage may have followed different documents, one match each. A passage of
    # 50 words has five seeds, so a lone match counts as one of three in a row and else as chance.
    along, pos = Window.partitionBy("key").orderBy("pos"), F.col("pos")
    spans = (pos - F.lag("pos", 2).over(along), F.lead("pos").over(along) - F.lag("pos").over(along), F.lead("pos", 2).over(along) - pos)
    close = F.coalesce(F.least(*spans) <= 2 * WINDOW, F.lit(False))
    pairs = (
        _matches(spark.read.parquet(seed_path), buckets).distinct().withColumn("close", close)
        .groupBy("key", "other").agg(F.collect_list(F.struct("pos", "other_pos")).alias("m"), F.max("close").alias("close"))
        .where(F.col("close") | (F.size("m") > 1)).drop("close")
    )
    path = scratch_path(spark, "pairs")
    with without_shuffles(spark):
        pairs.write.parquet(path)
    delete_folder(spark, seed_path)
    pairs = spark.read.parquet(path)
    used = pairs.select("key").union(pairs.select("other")).distinct()
    # Texts are moved twice, by key and again for each pair, and are most of what is moved: they go packed.
    packed = docs.mapInArrow(pack_rows, docs.withColumn("text", F.col("text").cast("binary")).schema)
    # Both joins below use the one exchange of texts by key.
    texts = packed.join(used, "key", "left_semi").dropDuplicates(["key"])
    others = texts.select(F.col("key").alias("other"), F.col("doc_id").alias("other_doc_id"), F.col("text").alias("other_text"))
    both = pairs.join(others, "other").join(texts, "key")
    aligned = both.select("key", "doc_id", "other_doc_id", F.explode(F.pandas_udf(align_rows, PASSAGES)("text", "other_text", "m.pos", "m.other_pos")).alias("p"))
    return aligned.select(
        "doc_id", F.col("p.start").alias("start_word"), F.col("p.stop").alias("stop_word"), "other_doc_id",
        F.col("p.other_start").alias("other_start_word"), F.col("p.other_stop").alias("other_stop_word"), "p.similarity", "key",
    )


def cut(text: str | None, spans: list | None) -> str | None:
    """``text`` without the words in ``spans`` and the white space after each."""
    if spans is None or text is None:
        return text
    data = text.encode()
    starts = [m.start() for m in re.finditer(rb"\S+", data)] + [len(data)]
    parts, at = [], 0
    for start, stop in sorted((s["start_word"], s["stop_word"]) for s in spans):
        if starts[start] > at:
            parts.append(data[at : starts[start]])
        at = max(at, starts[stop])
    return b"".join([*parts, data[at:]]).decode()


def without_repeats(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the one that keeps it.

    All rows and columns stay; ``n_chars``, if there is one, follows the new text.
    """
    key = free_name(docs, "key")
    spans = shared_passages(docs, min_words, similarity).groupBy(F.col("key").alias(key)).agg(
        F.collect_list(F.struct("start_word", "stop_word")).alias(f"{key}_spans")
    )

    def run(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    joined = docs.withColumn(key, _document_key()).join(spans, key, "left")
    text = F.when(F.col(f"{key}_spans").isNull(), F.col("text")).otherwise(F.pandas_udf(run, "string")("text", f"{key}_spans"))
    result = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*[F.col(f"`{c}`") for c in docs.columns])
