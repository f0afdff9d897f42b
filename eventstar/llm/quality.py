"""Quality rules: text statistics, and decision lists learned from labelled documents.

A decision list is an ordered list of rules. Each rule is a conjunction of thresholds on
readable measures of a text ("symbols_per_word >= 0.4 and n_words >= 60"), and a document that
meets any of them is rejected. The rules are learned by sequential covering: grow one rule on
two thirds of the labelled rows by adding the threshold with the largest information gain,
prune it on the remaining third, remove the rows it covers, and go on until a new rule would
no longer be precise. The finished list becomes one Spark ``CASE WHEN`` expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.llm.columns import free_name

SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\r\x0b\x0c"
WINDOW_WORDS = 3

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_upper_words long, n_exclamations long"
)

FIELDS = [x.split()[0] for x in STATISTICS.split(", ")]

#: What rules may test, as SQL over the statistics.
MEASURES = {
    "n_words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1L)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1L)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1L)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1L)",
    "upper_word_share": "n_upper_words / greatest(n_words, 1L)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1L)",
    "words_per_line": "n_words / greatest(n_lines, 1L)",
}


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words that lie in a ``width``-word window which the text holds twice or more."""
    if len(words) <= width:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    window = ids
    for k in range(1, width):  # number the windows of k + 1 words
        window = np.unique(window[:-1] * len(codes) + ids[k:], return_inverse=True)[1]
    again = np.bincount(window)[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of :data:`STATISTICS` for one whole text; all 0 for null."""
    text = text or ""
    words = text.encode().split()  # bytes.split() splits at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        text.count("!"),
    )


def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=FIELDS, dtype="int64")


def statistics_of(text: str) -> Column:
    """A struct with the fields of :data:`STATISTICS` for a text column."""
    return F.pandas_udf(_statistics, STATISTICS)(F.col(text))


def base_failed(stats: str) -> Column:
    """Too short (under 50 words), or over half of the words in repeated windows."""
    n = F.col(f"{stats}.n_words")
    return (n < 50) | (100 * F.col(f"{stats}.n_repeat_words") > 50 * n)


@dataclass(frozen=True)
class Condition:
    """``measure >= threshold`` (sign ``>=``) or ``measure <= threshold``."""

    measure: str
    sign: str
    threshold: float

    def mask(self, table: pd.DataFrame) -> np.ndarray:
        return _COMPARE[self.sign](table[self.measure].to_numpy(), self.threshold)

    def __str__(self) -> str:
        return f"{self.measure} {self.sign} {self.threshold!r}"


_COMPARE = {">=": operator.ge, "<=": operator.le}
Rule = tuple[Condition, ...]


def _covers(rule: Iterable[Condition], table: pd.DataFrame) -> np.ndarray:
    mask = np.ones(len(table), bool)
    for c in rule:
        mask &= c.mask(table)
    return mask


def _grow(table: pd.DataFrame, bad: np.ndarray, most: int, thresholds: int) -> Rule:
    """Add the condition with the largest gain until no good row is covered any more."""
    rule: list[Condition] = []
    inside = np.ones(len(table), bool)
    while len(rule) < most and (inside & ~bad).any():
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        base = np.log2(p0 / (p0 + n0))
        best, best_gain = None, 1e-9
        for name in MEASURES:
            values = table[name].to_numpy()
            for t in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, thresholds))):
                for sign, compare in _COMPARE.items():
                    hit = inside & compare(values, t)
                    p, n = (hit & bad).sum(), (hit & ~bad).sum()
                    if p and (gain := p * (np.log2(p / (p + n)) - base)) > best_gain:
                        best, best_gain = Condition(name, sign, float(t)), gain
        if best is None:
            break
        # Put the threshold halfway to the nearest row that it leaves out.
        values, hit = table[best.measure].to_numpy(), best.mask(table)
        if (out := values[inside & ~hit]).size:
            edge = out.max() if best.sign == ">=" else out.min()
            best = Condition(best.measure, best.sign, float(best.threshold + edge) / 2)
        rule.append(best)
        inside &= best.mask(table)
    return tuple(rule)


def _prune(rule: Rule, table: pd.DataFrame, bad: np.ndarray) -> Rule:
    """The beginning of the rule that does best on rows it was not grown on."""

    def worth(r: Rule) -> float:
        hit = _covers(r, table)
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)), default=())


def learn_rules(
    table: pd.DataFrame,
    bad: np.ndarray,
    precision: float = 0.9,
    max_rules: int = 24,
    max_conditions: int = 4,
    thresholds: int = 24,
    seed: int = 7,
) -> list[Rule]:
    """Sequential covering over a table of measures. ``bad``: which rows ought to be rejected.

    A rule joins the list only if at least ``precision`` of all rows that it covers are bad, so
    that good documents stay. No labelled row, or none of one kind: an empty list.
    """
    rules: list[Rule] = []
    left = np.ones(len(table), bool)
    rng = np.random.default_rng(seed)
    for _ in range(max_rules):
        if (left & bad).sum() < 3 or not (left & ~bad).any():
            break
        grows = rng.random(len(table)) < 2 / 3
        grow, check = left & grows, left & ~grows
        if not (grow & bad).any():
            break
        rule = _grow(table[grow], bad[grow], max_conditions, thresholds)
        rule = _prune(rule, table[check], bad[check])
        hit = left & _covers(rule, table)
        if not rule or not hit.any() or bad[hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rejected_by(rules: list[Rule], stats: str) -> Column:
    """Number (from 1) of the first rule that a row's statistics meet, or null.

    ``stats`` names a struct column with the fields of :data:`STATISTICS`.
    """
    def sql(c: Condition) -> Column:
        text = MEASURES[c.measure]
        for f in FIELDS:
            text = text.replace(f, f"`{stats}`.{f}")
        return _COMPARE[c.sign](F.expr(text), F.lit(c.threshold))

    verdict = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        condition = F.lit(True)
        for c in rules[k - 1]:
            condition &= sql(c)
        verdict = F.when(condition, F.lit(k)).otherwise(verdict)
    return verdict


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, **options) -> list[Rule]:
    """Learn a decision list from ``documents`` and their ``labels.quality`` (1 good, 0 bad).

    At most ``sample_rows`` labelled rows are used, those with the smallest hashes of their ids;
    this bounds what reaches the driver. Rows without an id or a label don't count.
    """
    known = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    stats = texts.select("quality", statistics_of("text").alias("s")).select("quality", "s.*")
    # A label stands for one document; repeated rows of an id can't push this past the bound.
    table = stats.selectExpr("quality", *[f"{sql} AS {name}" for name, sql in MEASURES.items() if name != "n_words"], "double(n_words) AS n_words")
    rows = table.limit(sample_rows).toPandas().sort_values(["quality", *MEASURES], ignore_index=True)
    return learn_rules(rows, rows["quality"].to_numpy() == 0, **options)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``rule`` and ``kept`` for every document.

    ``rule`` is the number of the rule that rejects the document (null: none). Null and empty
    texts have no words and fail the base rules. Other columns of ``docs`` are not read.
    """
    rows = docs.select("doc_id", statistics_of("text").alias("s"))
    rows = rows.select("doc_id", "s", base_failed("s").alias("base_failed"), rejected_by(rules, "s").alias("rule"))
    return rows.select("doc_id", "s.*", "base_failed", "rule", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that the base rules and the decision list keep, with all their columns."""
    s = free_name(docs, "statistics")
    judged = docs.withColumn(s, statistics_of("text"))
    return judged.where(~base_failed(s) & rejected_by(rules, s).isNull()).select(*[F.col(f"`{c}`") for c in docs.columns])
