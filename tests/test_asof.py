"""The as-of join against a plain search, with one key that has most rows."""

import random

from eventstar.operators.asof import as_of_join


def brute_force(left, right):
    out = []
    for row in left:
        n, key, time = row
        found = [r for r in right if None not in (key, time, r[0], r[1]) and r[0] == key and r[1] <= time]
        best = max(found, key=lambda r: (r[1], r[2] is not None, r[2] or 0, r[3]), default=(None,) * 4)
        out.append((*row, best[1], best[3]))
    return sorted(out, key=repr)


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(8)

    def key():
        return "hot" if rng.random() < 0.8 else rng.choice(["a", "b", "z", "", None])

    left = [(i, key(), rng.choice([None, *range(60)])) for i in range(400)] + [(500, "never", 5), (500, "hot", -1)]
    right = [(key(), rng.choice([None, *range(0, 60, 3)]), rng.choice([None, 1, 2]), f"v{i:03}") for i in range(150)]
    for rows, partitions in ((right, 7), (right, 40), (right[:0], 3)):
        got = as_of_join(
            spark.createDataFrame(left, "n int, key string, time long"), spark.createDataFrame(rows, "k string, at long, tie int, value string"),
            on=("key", "k"), time=("time", "at"), columns=["at", "value"], ties=["tie", "value"], partitions=partitions)
        assert got.columns == ["n", "key", "time", "at", "value"]
        assert sorted(map(tuple, got.collect()), key=repr) == brute_force(left, rows)
