"""Phrase counts and scores against a plain count over rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

from eventstar.llm import phrases


def expected(rows: list[tuple], least: int, covered: int, top: int) -> list[tuple]:
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, low = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            if len(p) == 2 and any(100 * b >= covered * a and p in (q[:2], q[1:]) for q, b in found.items() if len(q) == 3):
                continue
            cuts = [(1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def check(spark, rows: list[tuple], budget: int, top: int = 40) -> None:
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string")
    got = phrases.collocations(table, least=4, top=top, budget=budget)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 4, 50, top)


def texts(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(25)] + ["Été", "THE", "the", "\x01odd\x1c", "日本"]
    weights = [1 / (k + 1) for k in range(len(words))]
    signs = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r", "!? "]
    return [
        ("".join(w + rng.choice(signs) for w in rng.choices(words, weights, k=rng.randrange(60))), rng.choice(["en", "de", None, "und"]))
        for _ in range(n)
    ]


def test_phrases_match_a_plain_count(spark):
    rows = texts(1, 150)
    rows += [(None, "en"), ("", None), ("...", "fr"), ("alone", "es"), ("of the house " * 3000, "en"), rows[0], rows[0]]
    check(spark, rows, budget=2_000_000)


def test_common_words_are_split_among_groups(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RUN", 300)
    check(spark, texts(2, 200) + [("of the house of the rose " * 200, "en")], budget=60, top=1000)


def test_no_words(spark):
    check(spark, [], 100)
    check(spark, [(None, None), ("?", "en")], 100)
