"""Toxicity by compression distance: which of two dictionaries shortens a window of text more.

Terms are whole words, or runs of letters where words are not spaced. Each is coded as eight hash
bytes, so that a match in a dictionary is a match of whole terms, in any language and alphabet.
Terms that set toxic or ordinary documents apart are marks; a mark can be the beginning that
several words share, and stands for all of them. One Zstandard dictionary is trained on the marks
of toxic documents, another on those of ordinary ones. A window's margin is the bytes by which the
toxic dictionary shortens it more than the ordinary one. A document counts by its largest margin;
what a margin means is calibrated on labelled documents that the dictionaries were not trained on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.session import scratch_path

WINDOW = 16
BEGINNING = 4
MIN_MATCH = 6
#: Words whose codes a worker keeps at hand, and documents whose terms it counts at once.
CACHED_WORDS = 50_000
COUNTED = 200
#: ASCII signs other than letters and digits separate words here.
_SEPARATE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Runs of letters: in scripts that write short words without spaces, longer words without spaces, and others.
_LETTERS = regex.compile(
    r"([\p{Han}\p{Hiragana}\p{Katakana}ー]+)|([\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+)"
    r"|(?:(?![\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])[\p{L}\p{M}\p{N}])+")


def terms(text: str | None) -> list[str]:
    """Words of a text in order. Where words are not spaced, runs of two or four letters instead."""
    out: list[str] = []
    for word in (text or "").lower().encode().translate(_SEPARATE).decode().split():
        if word.isascii():
            out.append(word)
            continue
        for m in _LETTERS.finditer(word):
            size = 2 if m[1] else 4 if m[2] else len(m[0])
            out += [m[0][k : k + size] for k in range(max(len(m[0]) - size, 0) + 1)]
    return out


def beginnings(term: str) -> list[str]:
    """What can stand for a term: its beginnings of four letters or more, and itself."""
    return [term[:n] for n in range(min(BEGINNING, len(term)), len(term) + 1)]


def marked(words: list[str], marks: frozenset[str]) -> list[str]:
    """Words with the shortest mark that each begins with in its place, if there is one."""
    short = {w: next((b for b in beginnings(w) if b in marks), w) for w in set(words)}
    return [short[w] for w in words]


def _code(term: str) -> bytes:
    return xxhash.xxh64_digest(term.encode())


def train(samples: list[bytes], size: int = 4096) -> bytes:
    """Content of a dictionary for such samples; too few to train on: the samples themselves."""
    samples = [s for s in samples if len(s) >= 8]
    try:
        content = zstandard.train_dictionary(size, samples, k=16, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        content = b""
    missing = dict.fromkeys(s[k : k + 8] for s in samples for k in range(0, len(s), 8))
    return b"".join(c for c in missing if c not in content) + content


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    reach = (len(content) + 16 + 8 * WINDOW).bit_length()
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=MIN_MATCH, window_log=max(15, reach), hash_log=14, chain_log=14, search_log=4,
        target_length=8, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    # The compressor does not look for matches in the last bytes of a dictionary.
    known = zstandard.ZstdCompressionDict(content + bytes(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=parameters)


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes
    marks: frozenset[str] = frozenset()


@lru_cache(maxsize=4)
def _compressors(known: Dictionaries) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    return _compressor(known.toxic), _compressor(known.ordinary)


@lru_cache(maxsize=4)
def _coder(known: Dictionaries) -> Callable[[str], tuple[bytes, bool]]:
    """Gives the code of a word, and whether the toxic dictionary has any of it."""
    content = known.toxic
    pieces = {content[k : k + MIN_MATCH] for k in range(len(content) - MIN_MATCH + 1)}

    @lru_cache(maxsize=CACHED_WORDS)
    def code(word: str) -> tuple[bytes, bool]:
        c = _code(marked([word], known.marks)[0])
        return c, any(c[k : k + MIN_MATCH] in pieces for k in range(len(c) - MIN_MATCH + 1))

    return code


def margin(text: str | None, known: Dictionaries) -> int:
    """The largest margin of all windows of a whole text; 0 for one without words.

    A window starts at every word, so it does not matter where in a text a stretch stands. The
    toxic dictionary can't shorten a window that has nothing of it, so such windows are passed over.
    """
    toxic, ordinary = _compressors(known)
    codes = list(map(_coder(known), terms(text)))
    best = begin = 0
    last = max(len(codes) - WINDOW, 0)
    for at in [k for k, (_, in_toxic) in enumerate(codes) if in_toxic]:
        begin = max(begin, at - WINDOW + 1)
        while begin <= min(at, last):
            window = b"".join([c for c, _ in codes[begin : begin + WINDOW]])
            best = max(best, len(ordinary.compress(window)) - len(toxic.compress(window)))
            begin += 1
    return best


def margin_of(text: str, known: Dictionaries) -> Column:
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([margin(t, known) for t in texts], dtype="int32")

    return F.pandas_udf(run, "int")(F.col(text))


def calibrate(margins: list[tuple[int, int, int]]) -> list[float]:
    """Chance of label 1 by margin, from ``(margin, documents, toxic ones)``. Never falls."""
    most = max((m for m, _, _ in margins), default=0)
    total = np.zeros((2, most + 1))
    for m, n, bad in margins:
        total[:, m] += n, bad
    pools: list[list[float]] = []  # documents, toxic ones, margins; pooled while they would fall
    share = (total[1].sum() + 1) / (total[0].sum() + 2)
    for n, bad in total.T:
        pools.append([n + 0.5, bad + 0.5 * share, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][0] >= pools[-1][1] / pools[-1][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return [bad / n for n, bad, width in pools for _ in range(int(width))]


@dataclass(frozen=True)
class Model:
    known: Dictionaries
    chances: tuple[float, ...]

    def score(self, text: str) -> Column:
        chances = F.array(*[F.lit(float(c)) for c in self.chances])
        return F.element_at(chances, F.least(margin_of(text, self.known), F.lit(len(self.chances) - 1)) + 1)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, least_share: float = 0.04, enough: int = 8, lift: float = 5.0) -> Model:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts of those documents.

    At most ``sample_rows`` labelled documents are used, those whose ids have the smallest hashes;
    two thirds train the dictionaries, the rest calibrate. A term sets a kind of document apart
    if it is in ``least_share`` or ``enough`` of them, and ``lift`` times as common there as in the
    others. The number ``enough`` lets languages that few documents are in have marks too.
    """
    spark = docs.sparkSession
    known = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    path = scratch_path(spark, "toxic")
    trains = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(3)) < 2
    docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic", trains.alias("trains")).write.parquet(path)
    rows = spark.read.parquet(path)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Documents of each kind that have a term or beginning, added up for a few documents at a time."""
        for rows in batches:
            for k in range(0, len(rows), COUNTED):
                seen: tuple[Counter[str], Counter[str]] = Counter(), Counter()
                for toxic, text in zip(rows["toxic"][k : k + COUNTED], rows["text"][k : k + COUNTED], strict=True):
                    seen[int(toxic)].update({b for w in set(terms(text)) for b in beginnings(w)})
                every = list(seen[0].keys() | seen[1].keys())
                yield pd.DataFrame({"term": every, "0": [seen[0][w] for w in every], "1": [seen[1][w] for w in every]})

    training = rows.where("trains").select("toxic", "text")
    n = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    counts = training.mapInPandas(count, "term string, `0` long, `1` long").groupBy("term").agg(F.sum("0").alias("0"), F.sum("1").alias("1"))

    def apart(kind: int) -> Column:
        own, others = n.get(kind, 0), n.get(1 - kind, 0)
        often = F.col(str(kind)) >= max(2, min(enough, least_share * own))
        return often & (F.col(str(kind)) / max(own, 1) > lift * (F.col(str(1 - kind)) + 1) / max(others, 1))

    found = counts.select("*", apart(0).alias("ordinary"), apart(1).alias("bad")).where("ordinary OR bad").collect()

    def closed(kind: str) -> frozenset[str]:
        """Without beginnings that are no more common than a longer one: they say nothing of other words."""
        seen = {r["term"]: (r["0"], r["1"]) for r in found if r[kind]}
        return frozenset(seen) - {b for w in seen for b in beginnings(w)[:-1] if seen.get(b) == seen[w]}

    marks = closed("ordinary"), closed("bad")
    every = marks[0] | marks[1]

    def coded(kinds: pd.Series, texts: pd.Series) -> pd.Series:
        lists = (dict.fromkeys(marked(terms(t), every)) for t in texts)
        return pd.Series([b"".join(_code(w) for w in x if w in marks[k]) for k, x in zip(kinds, lists, strict=True)], dtype=object)

    samples = training.select("toxic", F.pandas_udf(coded, "binary")("toxic", "text").alias("s")).where("octet_length(s) > 0").collect()
    samples = sorted((r["toxic"], bytes(r["s"])) for r in samples)
    both = Dictionaries(train([s for k, s in samples if k == 1]), train([s for k, s in samples if k == 0]), every)
    checked = rows.where("NOT trains").select("toxic", margin_of("text", both).alias("m"))
    seen = checked.groupBy("m").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")).collect()
    return Model(both, tuple(calibrate([(r["m"], r["n"], r["bad"]) for r in seen])))
