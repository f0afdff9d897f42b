"""Conversation repair against a search over all edits, on turns made up for the test."""

import hashlib
import heapq
import random

import pytest

from eventstar.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, edit int, place string"


def faults(rows: list[tuple]) -> list[str | None]:
    out, seen = [], set()
    for role, text in rows:
        end = text.strip(repair.SPACE)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def search(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """Cheapest edits, least by letters, by trying them in order of cost."""
    wrong, heap, seen = faults(rows), [(0, "", 0, "", ())], set()
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    while heap:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(lines)
        for name in ("user", "assistant"):
            if name[0] in follows[last]:
                heapq.heappush(heap, (cost + 3, audit + "I", i, name[0], (*lines, f"{name}:")))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, lines))
            if wrong[i] in ("blank", "duplicate"):
                continue
            more = 3 if wrong[i] else 0
            if role[:1] and role[0] in follows[last]:
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
            for name in ("user", "assistant"):
                if name[0] in follows[last]:
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, name[0], (*lines, f"{name}:{text}")))
    raise AssertionError


def expected(rows: list[tuple]) -> dict:
    talks: dict = {}
    for i, turn, role, text in rows:
        talks.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for i, own in talks.items():
        own = sorted(own)
        turns = [t for known, t, _, _ in own if known]
        said = [r[2:] for r in own]
        cost, audit, lines = search(said)
        wrong = faults(said)
        out[i] = (
            max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[wrong.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:], strict=False)),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def turns(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(60):
        for turn in range(rng.randrange(1, 9)):
            text = rng.choice(["Yes.", "No!", "Why? ", "It was cut", "", " \n", f"Turn {turn}.", f"Turn {turn}"])
            rows.append((i, rng.choice([turn, turn, turn, None, turn + 2]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]), text))
    rows += [(None, 0, "user", "No id."), (None, 1, "assistant", None), (61, None, None, None)]
    return rows


@pytest.mark.parametrize("chunk", [50_000, 3])
def test_repairs_match_a_search(spark, chunk):
    """With chunks of three turns, most conversations are in several."""
    rows = turns(chunk)
    rows += [(70, k, rng_role, f"Long {k}." if k % 3 else "cut") for k, rng_role in enumerate(random.Random(5).choices(["user", "assistant", "tool", "tool"], k=60))]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in repair.digests(repair.repair(table, chunk)).collect()}
    assert got == expected(rows)


def test_long_text_and_no_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "word " * 200_000, 1, "x")], SCHEMA)
    assert [(r.edit, r.role, r.cost) for r in repair.repair(table).orderBy("step").collect()] == [("D", "user", 4)]
    assert repair.digests(repair.repair(table.limit(0))).count() == 0
