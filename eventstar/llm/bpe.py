"""Byte-pair encoding and decoding with a given vocabulary file.

Reads the JSON of the ``tokenizers`` library for BPE vocabularies with word ends: text is
brought to NFC and lower case, split into letters, single digits and other signs, and each piece
is merged by the ranks of its pairs. A segment tree over the pairs' ranks has the leftmost pair
of the lowest rank at its root; a merge updates the pairs beside it in logarithmic time.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NONE = 1 << 62
#: Words whose codes a task keeps at hand. Beyond it, it starts afresh.
CACHED_WORDS = 400_000
#: Texts whose new words are merged together, and the symbols from which a piece is merged alone.
BATCH = 1000
LONG_PIECE = 64


def byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merge(symbols: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbours, lowest rank first and leftmost first, until no pair has a rank.

    ``pairs`` gives the rank and the merged symbol of a pair.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 1).bit_length()
    symbols, after, before = list(symbols), [*range(1, n), -1], [-1, *range(n - 1)]

    def key(i: int) -> int:  # rank first, then place
        found = pairs.get((symbols[i], symbols[after[i]])) if after[i] >= 0 else None
        return found[0] << 32 | i if found else _NONE

    tree = [_NONE] * (2 * size)
    tree[size : size + n] = [key(i) for i in range(n)]
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def put(i: int, value: int) -> None:
        k = size + i
        tree[k] = value
        while k > 1:
            k >>= 1
            tree[k] = min(tree[2 * k], tree[2 * k + 1])

    while tree[1] != _NONE:
        i = tree[1] & 0xFFFFFFFF
        j = after[i]
        symbols[i] = pairs[symbols[i], symbols[j]][1]
        symbols[j], after[i] = -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        put(j, _NONE)
        put(i, key(i))
        if before[i] >= 0:
            put(before[i], key(before[i]))
    return [s for s in symbols if s >= 0]


def merge_many(words: np.ndarray, keys: np.ndarray, ranks: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """:func:`merge` for many short pieces at once, a row each, with a segment tree per row.

    ``words`` has symbols, then -1 to a width that is a power of two. ``keys`` are the sorted pairs
    (first symbol << 32 | second), with their ranks and merged symbols. What a merge used up is -1.
    """
    rows, width = words.shape
    words, all_rows = words.copy(), np.arange(rows)
    after = np.where(np.c_[words[:, 1:], np.full(rows, -1)] >= 0, np.arange(1, width + 1), -1)
    before = np.tile(np.arange(-1, width - 1), (rows, 1))

    def find(r: np.ndarray, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place among the keys, and the tree's entry, of the pairs that begin at (r, i)."""
        j = after[r, i]
        pair = np.where((j >= 0) & (i >= 0), words[r, i] << 32 | words[r, j], -1)
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return at, np.where(keys[at] == pair, ranks[at] << 32 | i, _NONE)

    tree = np.full((rows, 2 * width), _NONE)
    for i in range(width - 1):
        tree[:, width + i] = find(all_rows, np.full(rows, i))[1]
    for k in range(width - 1, 0, -1):
        tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])

    def put(r: np.ndarray, i: np.ndarray, value: np.ndarray | int) -> None:
        k = width + i
        tree[r, k] = value
        while k[0] > 1:  # all leaves are on one level
            k = k >> 1
            tree[r, k] = np.minimum(tree[r, 2 * k], tree[r, 2 * k + 1])

    r = all_rows[tree[:, 1] != _NONE]
    while len(r):
        i = tree[r, 1] & 0xFFFFFFFF
        j = after[r, i]
        words[r, i] = merged[find(r, i)[0]]
        words[r, j] = -1
        after[r, i] = next_ = after[r, j]
        more = next_ >= 0
        before[r[more], next_[more]] = i[more]
        put(r, j, _NONE)
        put(r, i, find(r, i)[1])
        left = before[r, i]
        some = left >= 0
        if some.any():
            put(r[some], left[some], find(r[some], left[some])[1])
        r = r[tree[r, 1] != _NONE]
    return words


class Vocabulary:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, text: str):
        file = json.loads(text)
        model = file["model"]
        suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.pairs = {
            (self.ids[a], self.ids[b]): (rank, self.ids[a + b])
            for rank, (a, b) in enumerate(model["merges"])
        }
        keys = sorted((a << 32 | b, rank, symbol) for (a, b), (rank, symbol) in self.pairs.items())
        self.table = np.array(keys, np.int64).T
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = np.full(max([*self.ids.values(), *special.values()]) + 1, None, object)
        for token, i in (self.ids | special).items():
            self.tokens[i] = token
        letters = byte_alphabet()
        self.inner = np.array([self.ids[c] for c in letters], np.int64)
        self.last = np.array([self.ids[c + suffix] for c in letters], np.int64)
        split = next(p["pattern"]["Regex"] for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # The class \s of the file is Unicode's White_Space; here \s has four more characters.
        self.pieces = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.special = {t.encode(): np.uint32(i).tobytes() for t, i in special.items()}
        self.specials = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if special else None
        self.known: dict[bytes, bytes] = {}

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece: short ones together by length, long ones one by one."""
        data = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        found = {
            pieces[k]: np.array(merge([*self.inner[[*data[k][:-1]]].tolist(), int(self.last[data[k][-1]])], self.pairs), "<u4").tobytes()
            for k in np.flatnonzero(sizes > LONG_PIECE).tolist()
        }
        low = 0
        for width in (2 << k for k in range(LONG_PIECE.bit_length() - 1)):
            group = np.flatnonzero((sizes > low) & (sizes <= width)).tolist()
            low = width
            if not group:
                continue
            signs = np.array([data[k] for k in group], f"S{width}").view(np.uint8).reshape(-1, width)
            ends = sizes[group][:, None] - 1
            places = np.arange(width)
            words = np.where(places < ends, self.inner[signs], np.where(places == ends, self.last[signs], -1))
            words = merge_many(words, *self.table)
            codes = words[words >= 0].astype("<u4").tobytes()
            stops = (4 * np.cumsum((words >= 0).sum(axis=1))).tolist()
            found |= {pieces[k]: codes[a:b] for k, a, b in zip(group, [0, *stops], stops, strict=False)}
        return found

    def _learn(self, words: set[bytes]) -> None:
        """Keep the ids of words that were not seen before."""
        split = {}
        for word in words:  # lower case of each character by itself: no final sigma
            text = unicodedata.normalize("NFC", word.decode()).replace("Σ", "σ").lower()
            split[word] = self.pieces.findall(text)
        codes = self._encode_pieces(list({p for pieces in split.values() for p in pieces}))
        self.known.update((w, b"".join([codes[p] for p in pieces])) for w, pieces in split.items())

    def _encode_plain(self, data: bytes) -> bytes:
        words = data.split()  # no piece has white space in it
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn({w for w in words if w not in self.known})
        return b"".join(map(self.known.__getitem__, words))

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """:meth:`encode` for a batch, whose new words are merged together."""
        texts = list(texts)
        out: list[bytes] = []
        for k in range(0, len(texts), BATCH):
            part = texts[k : k + BATCH]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            new: set[bytes] = set()
            for text in part:
                new.update((text or "").encode().split())
            self._learn({w for w in new if w not in self.known})
            out += map(self.encode, part)
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers; none for null."""
        data = (text or "").encode()
        if self.specials is None or not self.specials.search(data):
            return self._encode_plain(data)
        return b"".join(self.special.get(x) or self._encode_plain(x) for x in self.specials.split(data))

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces, as the file names no decoder."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Vocabulary(f.read())


def _share(df: DataFrame, path: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def tokenize(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (binary) and ``n_tokens`` of every row; null text counts as empty."""
    name = _share(docs, path)

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(_vocabulary(name).encode_all(texts), dtype=object)

    rows = docs.select("doc_id", F.pandas_udf(run, "binary")(F.col(f"`{text}`")).alias("ids"))
    return rows.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"))


def round_trip(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """What :func:`tokenize` gives, and ``decoded``, the text of the ids. One function encodes and decodes.

    Spark would run an encoder twice whose ids are both returned and decoded by a second function.
    """
    name = _share(docs, path)

    def run(texts: pd.Series) -> pd.DataFrame:
        known = _vocabulary(name)
        ids = known.encode_all(texts)
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(known.decode, ids), dtype=object)})

    both = F.pandas_udf(run, "ids binary, decoded string")(F.col(f"`{text}`"))
    rows = docs.select("doc_id", both.alias("both")).select("doc_id", "both.*")
    return rows.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "decoded")
