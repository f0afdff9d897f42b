"""Phrases of two and three words that occur together more often than their parts would by chance.

Counts come from suffix trees of words, cut at three words and built group by group. The texts' suffixes are
grouped by their first word; groups hold as many first words as fit a budget of memory. A first word that is
too common for one group is told apart by its second word too, and then by its third. Every group then sorts
its suffixes by itself: equal ones are a leaf, and a phrase occurs as often as the leaves below it in total.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstar.session import scratch_path

#: Lower case for A-Z, and one byte that UTF-8 never has for every sign that ends a piece of text.
_SIGNS = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_END = b"\xff"
#: Words of a stored run of text.
RUN = 500_000
#: Cells that first words fall in, for each group.
CELLS = 16


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.concatenate([c.view(np.uint64) for c in columns]).tobytes(), 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint64).reshape(columns, -1)


def _runs(lang: str, texts: Iterator[bytes | None]) -> Iterator[pd.DataFrame]:
    """Texts as hashes of words, 0 where a piece ends, and the words of each run with their counts."""
    seed = xxhash.xxh32_intdigest(lang.encode())
    seen: dict[bytes, int] = defaultdict(count(1).__next__, {_END: 0})
    parts: list[np.ndarray] = []

    def run() -> pd.DataFrame:
        ids = np.concatenate(parts)
        hashes = np.array([0, *(xxhash.xxh64_intdigest(w, seed) or 1 for w in list(seen)[1:])], np.uint64)
        words = pd.DataFrame({"h": hashes.view(np.int64), "word": list(seen), "n": np.bincount(ids, minlength=len(seen))})
        return pd.concat([
            pd.DataFrame({"h": [0], "word": [None], "n": [len(ids)], "run": [_pack(hashes[ids])]}), words[1:].assign(run=None),
        ]).assign(lang=lang)

    for text in texts:
        words = (text or b"").translate(_SIGNS).replace(_END, b" \xff ").split()
        parts.append(np.fromiter(map(seen.__getitem__, [*words, _END]), np.int64, len(words) + 1))
        if sum(map(len, parts)) >= RUN:
            yield run()
            seen = defaultdict(count(1).__next__, {_END: 0})
            parts = []
    if parts:
        yield run()


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for lang, texts in rows.groupby("lang")["text"]:
            yield from _runs(lang, iter(texts))


def leaves(a: np.ndarray, b: np.ndarray, c: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct suffixes in order, with their totals."""
    order = np.lexsort((c, b, a))
    a, b, c = a[order], b[order], c[order]
    first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (c[1:] != c[:-1]))[: len(a)])
    return a[first], b[first], c[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def _suffixes(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word that another one follows, that one, and the third or 0."""
    a, b, c = run[:-1], run[1:], np.append(run[2:], np.uint64(0))
    longer = (a != 0) & (b != 0)
    return a[longer], b[longer], c[longer]


def _mixed(*words: np.ndarray) -> np.ndarray:
    out = words[0]
    for w in words[1:]:
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + w
    return out ^ (out >> np.uint64(32))


class Groups:
    """Which group builds the subtree of a suffix, by the loads of cells of first words, and of first two words."""

    def __init__(self, budget: int, loads: np.ndarray):
        self.budget, self.cells = budget, len(loads)
        self.one, self.n = self._deal(loads, 0)
        self.two = np.empty(0, np.int64)

    def _deal(self, loads: np.ndarray, start: int) -> tuple[np.ndarray, int]:
        """Neighbouring cells share a group up to the budget; -1 for those above it."""
        fits = loads <= self.budget
        groups = start + np.cumsum(np.where(fits, loads, 0)) // self.budget
        return np.where(fits, groups, -1), int(groups[-1]) + 1

    def extend(self, loads: np.ndarray) -> None:
        self.two, self.n = self._deal(loads, self.n)
        self.rest = int(loads[self.two < 0].sum()) // self.budget + 1

    def cell(self, *words: np.ndarray) -> np.ndarray:
        return (_mixed(*words) % np.uint64(self.cells)).astype(np.int64)

    def split(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffixes that begin with these two words are in several groups."""
        out = self.one[self.cell(a)] < 0
        out[out] = self.two[self.cell(a[out], b[out])] < 0
        return out

    def of(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        out = self.one[self.cell(a)]
        left = np.flatnonzero(out < 0)
        if len(left):
            out[left] = self.two[self.cell(a[left], b[left])]
            left = left[out[left] < 0]
            out[left] = self.n + (_mixed(a[left], b[left], c[left]) % np.uint64(self.rest)).astype(np.int64)
        return out


def _loads(rows: DataFrame, cells: int) -> np.ndarray:
    out = np.zeros(cells, np.int64)
    for r in rows.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[r["cell"]] = r["n"]
    return out


def _group(runs: DataFrame, words: DataFrame, total: int, budget: int) -> Groups:
    """Deal first words to groups; then the first two words, where one word alone is too common."""
    cells = CELLS * (total // budget + 1)

    def by_word(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at = (_mixed(rows["h"].to_numpy(np.int64).view(np.uint64)) % np.uint64(cells)).astype(np.int64)
            yield pd.DataFrame({"cell": at, "n": rows["n"]}).groupby("cell", as_index=False).sum()

    groups = Groups(budget, _loads(words.select("h", "n").mapInPandas(by_word, "cell long, n long"), cells))

    def by_two(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for run in rows["run"]:
                a, b, _ = _suffixes(_unpack(run, 1)[0])
                common = groups.one[groups.cell(a)] < 0
                at, n = np.unique(groups.cell(a[common], b[common]), return_counts=True)
                yield pd.DataFrame({"cell": at, "n": n})

    if (groups.one < 0).any():
        groups.extend(_loads(runs.mapInPandas(by_two, "cell long, n long"), cells))
    return groups


def phrase_counts(runs: DataFrame, groups: Groups, least: int) -> DataFrame:
    """``a, b, c`` (hashes of words; ``c`` is 0 for two) and ``n`` of phrases that occur ``least`` times or more."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for run in rows["run"]:
                a, b, c = _suffixes(_unpack(run, 1)[0])
                a, b, c, n = leaves(a, b, c, np.ones(len(a), np.int64))
                to = groups.of(a, b, c)
                order = np.argsort(to, kind="stable")
                cuts = np.flatnonzero(np.diff(to[order])) + 1
                parts = [x for x in np.split(order, cuts) if len(x)]
                yield pd.DataFrame({
                    "to": [to[x[0]] for x in parts], "suffixes": pd.Series([_pack(a[x], b[x], c[x], n[x]) for x in parts], dtype=object),
                })

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        a, b, c, n = np.concatenate([_unpack(x, 4) for x in rows["suffixes"]], axis=1)
        a, b, c, n = leaves(a, b, c, n.view(np.int64))
        first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        twos = np.add.reduceat(n, first)
        # Other groups may have more of a phrase that is split among them.
        some = (twos >= least) | groups.split(a[first], b[first])
        threes = (n >= least) & (c != 0)
        first = first[some]
        return pd.DataFrame({
            "a": np.append(a[first], a[threes]).view(np.int64), "b": np.append(b[first], b[threes]).view(np.int64),
            "c": np.append(np.zeros(len(first), np.uint64), c[threes]).view(np.int64), "n": np.append(twos[some], n[threes]),
        })

    found = runs.mapInPandas(send, "to long, suffixes binary").groupBy("to").applyInPandas(grow, "a long, b long, c long, n long")
    return found.groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _score(a: str, left: str, right: str) -> Column:
    """Exact: the product has up to 38 digits."""
    wide = "CAST({} AS DECIMAL(15, 0))".format
    return F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * ({wide(a)} * {wide(a)})) DIV ({wide(left)} * {wide(right)})")


def collocations(
    docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000, budget: int = 2_000_000, text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two or three words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are in lower case (A-Z) and parted by spaces and tabs; phrases don't reach over ``.,;:!?`` or line
    ends. A phrase occurs ``a`` times, ``least`` or more. Cut in two, its parts occur ``l`` and ``r`` times by
    themselves; its score is a million times a * a / (l * r), rounded down, at the cut where that is lowest, the
    first one on a tie. ``n`` is the number of words in the language. A phrase inside a longer one that
    occurs at least ``covered`` % as often is left out. Equal scores go by ``a``, then by the phrase's bytes.

    Null texts count as empty, null languages as ``und``. Repeated rows count every time. Other columns are
    ignored. A table without words gives no rows. ``budget`` is the number of suffixes that a task sorts
    at once, at 32 bytes each.
    """
    spark = docs.sparkSession

    def staged(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").cast("binary").alias("text"))
    tokens = staged(texts.mapInPandas(_tokens, "lang string, h long, word binary, n long, run binary"), "tokens")
    runs = tokens.where("run IS NOT NULL").select("run")
    words = tokens.where("run IS NULL").groupBy("lang", "h", F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))
    words = staged(words, "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    found = staged(phrase_counts(runs, _group(runs, words, total, budget), least), "phrases")

    def word(n: int) -> DataFrame:
        return words.where(F.col("n") >= least).select(
            "lang", F.col("h").alias("ab"[n - 1]), F.col("word").alias(f"w{n}"), F.col("n").alias(f"n{n}"))

    twos = found.where("c = 0").drop("c").join(word(1), "a").join(word(2).drop("lang"), "b")
    twos = staged(twos.withColumn("score", _score("n", "n1", "n2")), "two-words")
    begins = twos.select("lang", "a", "b", "w1", "w2", "n1", F.col("n").alias("n12"))
    ends = twos.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("w2").alias("w3"), F.col("n2").alias("n3"), F.col("n").alias("n23"))
    threes = staged(found.where("c != 0").join(begins, ["a", "b"]).join(ends, ["b", "c"]), "three-words")

    def often(part: str) -> Column:
        return F.lit(100) * F.col("n") >= F.lit(covered) * F.col(part)

    inside = threes.where(often("n12")).select("a", "b").union(threes.where(often("n23")).select("b", "c")).distinct()
    cut = F.least(
        F.struct(_score("n", "n1", "n23").alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.col("n23").alias("r")),
        F.struct(_score("n", "n12", "n3").alias("score"), F.lit(2).alias("k"), F.col("n12").alias("l"), F.col("n3").alias("r")),
    )
    every = twos.join(inside, ["a", "b"], "left_anti").select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"), F.col("n2").alias("r"), "score",
    ).unionByName(threes.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("n").alias("a"), cut.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
