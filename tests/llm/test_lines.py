"""Line deduplication against a plain version of the rule, and the perfect hash by itself."""

import random
from collections import defaultdict

import numpy as np

from eventstar.llm import lines, perfect_hash

SCHEMA = "doc_id long, text string, kept string, row int"


def test_perfect_hash_gives_each_key_its_own_place():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 50, 5000, dtype=np.uint64)  # many keys share one half
    b = np.arange(5000, dtype=np.uint64)
    sizes, bits = perfect_hash.build(a, b)
    assert sorted(perfect_hash.places(a, b, sizes, bits)) == list(range(5000))
    assert perfect_hash.build(a[:0], b[:0])[0] == []


def key(line: str, least: int) -> str | None:
    line = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    return line if len(line) >= least else None


def expected(rows: list[tuple], least: int, docs: int) -> list[tuple]:
    holders = defaultdict(list)
    for n, (i, text) in enumerate(rows):
        for k in {key(x, least) for x in (text or "").split("\n")} - {None}:
            holders[k].append((i is not None, i or 0, n))
    out = []
    for i, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if not (
            len(h := holders.get(key(x, least), [])) >= docs and max(h)[:2] != (i is not None, i or 0))]
        out.append((i, text, "\n".join(kept), len(every), len(every) - len(kept)))
    return sorted(out, key=repr)


def check(spark, rows: list[tuple], least: int = 12, docs: int = 3) -> None:
    table = spark.createDataFrame([(*r, "mine", 7) for r in rows], SCHEMA)
    found = lines.drop_repeated(table, least, docs)
    assert found.columns == ["doc_id", "text", "kept", "row", "kept_1", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.text, r.kept_1, r.n_lines, r.n_dropped) for r in found.collect()]
    assert sorted(got, key=repr) == expected(rows, least, docs)


def test_shared_lines_stay_in_the_last_document(spark):
    rng = random.Random(3)
    shared = [f"{'Ünïcode' if k % 3 else 'Plain'} line number {k}" for k in range(12)] + ["short", "", "ünïcödé 1234", "ünïcödé 123"]
    rows = []
    for i in range(120):
        own = [rng.choice(shared) for _ in range(rng.randrange(6))] + [f"only in document {i}"]
        own = [rng.choice(["", "  ", "\t"]) + rng.choice([x, x.upper() if x.isascii() else x]) + rng.choice(["", "\r"]) for x in own]
        rows.append((i, "\n".join(own)))
    rows += [(None, "plain line number 0"), (None, "plain line number 0"), (5, rows[5][1]), (7, "another text\nplain line number 3"), (200, None), (201, "")]
    rows += [(300 + k, "held by null ids at most " * 400 + "\n" + "x") for k in range(3)]
    check(spark, rows)


def test_lines_are_looked_up_in_shards(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 50)
    monkeypatch.setattr(lines, "COMMON", 4)
    rows = [(i, "\n".join(["a line that all have", f"a line that {i % 40} has", f"a line of document {i}"])) for i in range(200)]
    check(spark, rows)


def test_empty_table(spark):
    check(spark, [])
