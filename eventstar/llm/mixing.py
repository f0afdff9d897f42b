"""Mix sources to target weights, in blocks of words apportioned by the Sainte-Laguë method.

Documents are dealt to shards by a seeded hash of their ids, so a large source is spread over all
shards. Blocks of equal size go one by one to the source with the highest quotient
``target / (2 * blocks so far + 1)``, and each source's blocks to its shards in the same way, by the words
that it has there. A source then takes its blocks from its documents of the
shard in seeded order, beginning anew when they are used up.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstar.llm.columns import free_name, word_count
from eventstar.session import scratch_path

MOST_COPIES = 3
_SLOTS = 1 << 16


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: ``seats`` to parties by the highest quotients votes / 1, 3, 5, ...

    Ties go to the earlier party. Most seats come from a divisor a little too large, under which
    every party has a part of its seats; the rest follow one by one.
    """
    votes = np.asarray(votes, float)
    won = np.zeros(len(votes), np.int64)
    if seats <= 0 or votes.sum() <= 0:
        return won
    divisor = votes.sum() / max(seats - len(votes), 1)
    won = np.floor(votes / divisor + 0.5).astype(np.int64)
    while won.sum() > seats:
        divisor *= 1.1
        won = np.floor(votes / divisor + 0.5).astype(np.int64)
    heap = [(-v / (2 * w + 1), i) for i, (v, w) in enumerate(zip(votes.tolist(), won.tolist(), strict=True)) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(won.sum())):
        i = heap[0][1]
        won[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * won[i] + 1), i))
    return won


def spread(cells: np.ndarray, blocks: int, block_words: int) -> np.ndarray:
    """Words of a source's blocks that each shard gives, by how many the source has there.

    No shard gives more than three times what it has; what is above comes from the first shards with room.
    """
    most = MOST_COPIES * cells
    quota = np.minimum(apportion(cells, blocks) * block_words, most)
    room = most - quota
    return quota + np.clip(blocks * block_words - quota.sum() - (np.cumsum(room) - room), 0, room)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, have the weights in turn, and share the sum of all
    sizes by them. No target exceeds three times its source's size; what is above is shared out
    by weight again until none is. That ends at one common level of words per weight, which is
    found here by taking the sources in the order in which they reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    rows = rows.withColumn("most", MOST_COPIES * F.col("source_size"))
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    open_ = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / open_)
    rows = rows.withColumn("level", F.max("level").over(every))
    return rows.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def mix(docs: DataFrame, seed: int = 1, block_words: int = 32, shard_words: int = 4_000_000) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size, source_size, target, taken``.

    ``size`` counts words (null: 0), ``taken`` those that the mix takes from the row, repeats
    counted: whole copies, then a beginning. Never over three times its size. The result depends
    on the rows and the parameters alone. If ``docs`` has a column ``mix``, the new one is ``mix_1``.
    """
    spark = docs.sparkSession
    slot = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_SLOTS))
    path = scratch_path(spark, "slots")
    docs.groupBy("source", slot.alias("slot")).agg(F.sum(word_count("text")).alias("words")).write.parquet(path)
    slots = spark.read.parquet(path)
    total = slots.agg(F.sum("words")).first()[0] or 0
    shards = min(_SLOTS, 1 << max(0, math.ceil(math.log2(max(total, 1) / shard_words))))
    targets = source_targets(slots.groupBy("source").agg(F.sum("words").alias("source_size")))
    cells = slots.groupBy("source", F.pmod("slot", F.lit(shards)).alias("shard")).agg(F.sum("words").alias("cell"))

    def blocks(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last")
        return rows.assign(blocks=apportion(rows["target"].to_numpy(), round(rows["target"].sum() / block_words)))

    schema = "source string, source_size bigint, target double, blocks bigint"
    targets = targets.withColumn("source", F.col("source").cast("string")).groupBy().applyInPandas(blocks, schema)  # a row per source
    known = targets.withColumnRenamed("source", "of")
    cells = cells.join(known, F.col("source").cast("string").eqNullSafe(F.col("of"))).select("of", "shard", "cell", "source_size", "target", "blocks")

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        return rows.assign(quota=spread(rows["cell"].to_numpy(), int(rows["blocks"].iloc[0]), block_words))

    schema = "of string, shard bigint, cell bigint, source_size bigint, target double, blocks bigint, quota bigint"
    quotas = cells.groupBy("of").applyInPandas(share, schema)  # a row per shard
    quotas = quotas.select(F.struct(F.col("of").alias("source"), "shard").alias("in"), "cell", "quota", "source_size", "target")

    names = [free_name(docs, n) for n in ("_size", "_cell", "_turn")]
    size, cell, turn = names
    rows = docs.withColumn(size, word_count("text")).withColumn(cell, F.struct(F.col("source").cast("string").alias("source"), F.pmod(slot, F.lit(shards)).alias("shard")))
    # Equal rows are interchangeable, so their order does not matter.
    order = Window.partitionBy(cell).orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", size, F.xxhash64("text"))
    rows = rows.withColumn(turn, F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size))
    joined = rows.alias("d").join(quotas.alias("q"), F.col(f"d.{cell}") == F.col("q.in"), "left")
    whole = F.floor(F.col("q.quota") / F.greatest(F.col("q.cell"), F.lit(1)))
    rest = F.col("q.quota") - whole * F.col("q.cell")
    part = F.greatest(F.lit(0), F.least(F.col(f"d.{size}"), rest - F.col(f"d.{turn}")))
    result = F.struct(
        F.col(f"d.{size}").alias("size"), F.col("q.source_size").alias("source_size"), F.col("q.target").alias("target"),
        (whole * F.col(f"d.{size}") + part).cast("bigint").alias("taken"),
    )
    return joined.select(*[F.col(f"d.`{c}`") for c in docs.columns], result.alias(free_name(docs, "mix")))


def _first_words(text: str, n: int) -> str:
    data = text.encode()
    rest = data.split(None, n)[n:]
    return (data[: len(data) - len(rest[0])] if rest else data).decode()


def _first(text: str | Column, n: str | Column) -> Column:
    def run(texts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _first_words(t, k) for t, k in zip(texts, counts, strict=True)], dtype=object)

    return F.pandas_udf(run, "string")(text, n)


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row as often as it is taken whole, then once for the words left over.

    All columns stay; ``n_chars``, if there is one, follows the text. What has no word drops out.
    """
    new = free_name(docs, "mix")
    mixed = mix(docs, **options).where(f"{new}.taken > 0")
    count, words = free_name(mixed, "_copy"), free_name(mixed, "_words")
    copies = mixed.withColumn(count, F.explode(F.expr(f"sequence(1, ceil({new}.taken / {new}.size))")))
    copies = copies.withColumn(words, F.least(F.col(f"{new}.size"), F.col(f"{new}.taken") - (F.col(count) - 1) * F.col(f"{new}.size")).cast("int"))
    result = copies.withColumn("text", F.when(F.col(words) == F.col(f"{new}.size"), F.col("text")).otherwise(_first("text", words)))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*[F.col(f"`{c}`") for c in docs.columns])
