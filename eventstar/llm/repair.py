"""Repair of conversations whose turns are blank, repeated, cut off or out of order, at the least cost.

A repaired conversation is empty, or has turns by user and assistant in alternation, after a system turn if
there is one. Every turn is kept, given another role or deleted, and empty turns may be inserted. The
cheapest edits follow from the cost of repairing what comes after each turn, found from the last turn back.

All turns form one ordered sequence, cut into chunks that are worked on at the same time. A chunk whose last
conversation goes on in the next one starts from guessed costs. It is then run again with the costs that
the next chunk found, until these differ from the former ones by a constant at most, which changes no choice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstar.session import scratch_path

RETITLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
#: Turns that a task has in memory at once.
CHUNK = 50_000

#: What was written so far: nothing, a system turn, and a user's or an assistant's turn as the last one.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a new user's or assistant's turn leads to from each of them.
_NEXT = (USER, USER, ASSISTANT, USER)
#: Where a turn can be kept: its role's place among "sua", and the places it may follow.
_FOLLOWS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
_GONE = 8

Costs = tuple[int, int, int, int]


def _leveled(costs: list[int]) -> Costs:
    """Costs less their minimum: equal for vectors that differ only by a constant."""
    least = min(costs)
    return tuple(c - least for c in costs)


def _edits(after: Costs, code: int) -> list[tuple[int, str, int]]:
    """The best for a turn from each state: cost with what comes after it, edits, and the state they lead to.

    Edits before the turn are insertions. Of equally cheap ones the least by letters is taken.
    """
    cut = CUT_OFF if code & 4 else 0
    own: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        ways = [(DELETE + after[state], "D", state)]
        if code != _GONE:
            role = code & 3
            if role and state in _FOLLOWS[role]:
                ways.append((cut + after[role], "K", role))
            ways.append((RETITLE + cut + after[_NEXT[state]], "R", _NEXT[state]))
        own.append(ways)
    out = []
    for state in range(4):
        ways, at, before = list(own[state]), state, ""
        for n in (1, 2):  # a third insertion would lead where the first one did
            at, before = _NEXT[at], before + "I"
            ways += [(n * INSERT + cost, before + edit, to) for cost, edit, to in own[at]]
        out.append(min(ways))
    return out


#: Costs after the last turn, and the insertions that it takes.
_ENDS = ("", "II", "I", "")
END: Costs = tuple(INSERT * len(e) for e in _ENDS)


@lru_cache(maxsize=None)
def _step(after: Costs, code: int) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs before a turn, and its edits and next state from each state. Levelled costs are few."""
    found = _edits(after, code)
    return _leveled([c for c, _, _ in found]), tuple((edits, to) for _, edits, to in found)


def back(codes: list[int], after: Costs) -> tuple[Costs, list]:
    """Costs before the first of these turns, and the choices at each."""
    choices = []
    for code in reversed(codes):
        after, choice = _step(after, code)
        choices.append(choice)
    return after, choices[::-1]


def back_again(codes: list[int], guessed: Costs, after: Costs, before: Costs) -> Costs:
    """Costs before the first turn from new costs after the last, ``before`` being what the guess gave."""
    for code in reversed(codes):
        if guessed == after:
            return before
        guessed, after = _step(guessed, code)[0], _step(after, code)[0]
    return after


def trace(choices: list, state: int) -> tuple[list[str], int]:
    """Edits of each turn, and the state at the end."""
    out = []
    for choice in choices:
        edits, state = choice[state]
        out.append(edits)
    return out, state


def _parts(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """A chunk in order, and where its conversations begin."""
    rows = rows.sort_values("place", ignore_index=True)
    talk = rows["talk"].to_numpy()
    return rows, np.flatnonzero(np.append(True, talk[1:] != talk[:-1]))


def _run(codes: DataFrame, chunks: list[int] | None, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    some = codes if chunks is None else codes.where(F.col("chunk").isin(chunks))
    return some.groupBy("chunk").applyInPandas(work, schema)


def _rerun(new: dict[int, Costs], old: dict[int, Costs], costs: dict[int, Costs]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds the costs before a chunk from ``new`` ones after it; it had ``costs`` from ``old`` ones."""

    def again(rows: pd.DataFrame) -> pd.DataFrame:
        chunk = int(rows["chunk"].iloc[0])
        rows, _ = _parts(rows)
        found = back_again(rows["code"].tolist(), old[chunk], new[chunk], costs[chunk])
        return pd.DataFrame({"chunk": [chunk], "costs": [list(found)]})

    return again


class _Seams:
    """What the chunks need to know of each other: one entry for each chunk."""

    def __init__(self, codes: DataFrame):
        def first(rows: pd.DataFrame) -> pd.DataFrame:
            rows, begins = _parts(rows)
            stop = begins[1] if len(begins) > 1 else len(rows)
            costs, _ = back(rows["code"][:stop].tolist(), END)
            return pd.DataFrame({
                "chunk": rows["chunk"][:1], "first": rows["talk"][:1], "last": rows["talk"].iloc[-1], "one": len(begins) == 1,
                "role": rows["role"].iloc[-1], "costs": [list(costs)],
            })

        found = _run(codes, None, first, "chunk long, first long, last long, one boolean, role string, costs array<int>").collect()
        found = sorted(found, key=lambda r: r["chunk"])
        self.costs = {r["chunk"]: tuple(r["costs"]) for r in found}
        pairs = list(zip(found, found[1:], strict=False))
        #: Chunks whose last conversation goes on, with the next chunk.
        self.goes_on = {a["chunk"]: b["chunk"] for a, b in pairs if a["last"] == b["first"]}
        self.whole = {r["chunk"] for r in found if r["one"]}
        self.role_before = {b["chunk"]: a["role"] for a, b in pairs if a["last"] == b["first"]}
        self._settle(codes)
        self.after = {a: self.costs[b] for a, b in self.goes_on.items()}
        self.enters = self._states(codes)

    def _settle(self, codes: DataFrame) -> None:
        """Run chunks again whose costs after the last turn were not what they had been taken for."""
        taken = dict.fromkeys(self.goes_on.keys() & self.whole, END)
        while new := {c: self.costs[self.goes_on[c]] for c in taken if taken[c] != self.costs[self.goes_on[c]]}:
            again = _rerun(new, dict(taken), self.costs)
            found = _run(codes, list(new), again, "chunk long, costs array<int>").collect()
            taken.update(new)
            self.costs = self.costs | {r["chunk"]: tuple(r["costs"]) for r in found}

    def _states(self, codes: DataFrame) -> dict[int, int]:
        """The state in which each chunk is entered whose first conversation began earlier."""
        if not self.goes_on:
            return {}
        after = self.after

        def leave(rows: pd.DataFrame) -> pd.DataFrame:
            chunk = int(rows["chunk"].iloc[0])
            rows, begins = _parts(rows)
            _, choices = back(rows["code"][begins[-1] :].tolist(), after[chunk])
            return pd.DataFrame({"chunk": [chunk], "states": [[trace(choices, s)[1] for s in range(4)]]})

        leaves = {r["chunk"]: r["states"] for r in _run(codes, list(self.goes_on), leave, "chunk long, states array<int>").collect()}
        enters: dict[int, int] = {}
        for chunk, following in sorted(self.goes_on.items()):
            enters[following] = leaves[chunk][enters.get(chunk, START) if chunk in self.whole else START]
        return enters


def _plan(codes: DataFrame) -> DataFrame:
    """``place, edits, roles, illegal`` for every turn; roles are the initials of what is written."""
    seams = _Seams(codes)
    after, enters, role_before = seams.after, seams.enters, seams.role_before

    def edit(rows: pd.DataFrame) -> pd.DataFrame:
        chunk = int(rows["chunk"].iloc[0])
        rows, begins = _parts(rows)
        codes, edits, states = rows["code"].tolist(), [], []
        stops = [*begins[1:].tolist(), len(codes)]
        for a, b in zip(begins.tolist(), stops, strict=True):
            open_end = b == len(codes) and chunk in after
            _, choices = back(codes[a:b], after[chunk] if open_end else END)
            state = enters.get(chunk, START) if a == 0 else START
            for choice in choices:
                states.append(state)
                made, state = choice[state]
                edits.append(made)
            if not open_end:
                edits[-1] += _ENDS[state]
        roles = []
        for made, state, code in zip(edits, states, codes, strict=True):
            written = ""
            for e in made:
                if e != "D":
                    state = code & 3 if e == "K" else _NEXT[state]
                written += "-" if e == "D" else " sua"[state]
            roles.append(written)
        own = rows["role"].tolist()
        previous = [role_before.get(chunk), *own[:-1]]
        for k in begins[1:].tolist():
            previous[k] = None
        illegal = [p is not None and p + r not in ("su", "ua", "au") for p, r in zip(previous, own, strict=True)]
        return pd.DataFrame({"place": rows["place"], "edits": edits, "roles": roles, "illegal": illegal})

    return _run(codes, None, edit, "place long, edits string, roles string, illegal boolean")


def repair(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The cheapest edits that put each conversation of ``turns`` (``conv_id, turn, role, text``) in order.

    One row per edit, in order of ``place`` and ``step``: ``conv_id, turn, place, step, edit, role, text, fault,
    illegal, cost``. ``edit`` is K (kept), R (given the role user or assistant: 3), D (deleted: 4) or I (an empty
    turn inserted: 3; its ``turn`` is null). Rows other than D are the repaired conversation. ``fault`` is
    ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end);
    the first two must be deleted, the last costs 3 more unless it is deleted. ``illegal`` marks turns whose
    role can't follow the one before. Of equally cheap edits, those whose letters sort first are taken.

    Turns are taken by ``turn``, nulls first, then by role and text. Repeated rows are duplicates. Null roles
    and texts count as empty, null ids as one conversation. Other columns are ignored. An empty table gives
    no rows.
    """
    spark = turns.sparkSession

    def staged(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.xxhash64("text")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = staged(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")

    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated")
    talk = F.xxhash64("conv_id")
    marked = rows.select("place", talk.alias("talk"), F.left("role", F.lit(1)).alias("role"), fault.alias("fault"))
    same = [talk, F.xxhash64("role", "text"), F.xxhash64(F.lit("turn"), "text", "role")]
    # A turn is the first of its kind if its place is the least; places are unique, so this join is even.
    firsts = rows.groupBy(*[c.alias(f"k{i}") for i, c in enumerate(same)]).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    repeated = F.col("new").isNull() & F.coalesce(F.col("fault") != "blank", F.lit(True))
    marked = marked.join(firsts, "place", "left").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
    code = F.when(F.col("fault").isin("blank", "duplicate"), _GONE).otherwise(
        _role_code("role") + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    number = F.shiftright("place", 33) * F.lit(1 << 33) + F.floor(F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) / F.lit(chunk))
    marked = staged(marked.select("place", "talk", "role", "fault", code.cast("int").alias("code"), number.cast("long").alias("chunk")), "marked-turns")

    plan = _plan(marked.drop("fault")).join(marked.select("place", "fault"), "place").join(rows, "place")
    each = plan.select("*", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    inserted, kept = F.col("edit") == "I", F.col("edit").isin("K", "D")
    initial = F.substring("roles", F.col("step") + 1, F.lit(1))
    base = F.when(inserted, INSERT).when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", RETITLE).otherwise(0)
    cut = F.when(F.col("edit").isin("K", "R") & (F.col("fault") == "truncated"), CUT_OFF).otherwise(0)
    return each.select(
        "conv_id", F.when(~inserted, F.col("turn")).alias("turn"), "place", "step", "edit",
        F.when(kept, F.col("role")).when(initial == "u", "user").otherwise("assistant").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(~inserted, F.col("fault")).alias("fault"), (~inserted & F.col("illegal")).alias("illegal"), (base + cut).alias("cost"),
    )


def _role_code(role: str) -> Column:
    """Place of a role's initial among "sua", from 1; 0 for others."""
    return F.when(F.col(role) == "s", SYSTEM).when(F.col(role) == "u", USER).when(F.col(role) == "a", ASSISTANT).otherwise(0)


def digests(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair`: what was wrong, what it cost, and what came out.

    ``conv_id, gaps`` (turn numbers missing between the least and the greatest), ``blank, duplicate, truncated,
    illegal, cost, audit`` (the edits' letters in order) and ``repaired_sha256`` (of ``role:text``, a line each).
    A conversation's digest is of one long text, so that one task reads it, turn by turn.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        talk, place, audit, digest, lines = None, 0, [], hashlib.sha256(), 0

        def row() -> tuple[int, str, str]:
            return place, "".join(audit), digest.hexdigest()

        for rows in batches:
            done = []
            for t, p, edit, line in zip(rows["talk"], rows["place"], rows["edit"], rows["line"], strict=True):
                if t != talk:
                    if talk is not None:
                        done.append(row())
                    talk, place, audit, digest, lines = t, p, [], hashlib.sha256(), 0
                audit.append(edit)
                if edit != "D":
                    digest.update(("\n" if lines else "").encode() + line.encode())
                    lines += 1
            yield pd.DataFrame(done, columns=["place", "audit", "repaired_sha256"])
        if talk is not None:
            yield pd.DataFrame([row()], columns=["place", "audit", "repaired_sha256"])

    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    ordered = repaired.select(F.xxhash64("conv_id").alias("talk"), "place", "step", "edit", line.alias("line"))
    texts = ordered.repartition("talk").sortWithinPartitions("talk", "place", "step").mapInPandas(
        read, "place long, audit string, repaired_sha256 string")
    turn = F.col("turn")
    counts = repaired.groupBy("conv_id").agg(
        F.min("place").alias("place"),
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.sum("cost").cast("long").alias("cost"),
    )
    return counts.join(texts, "place").drop("place")
