"""Chat formatting: one training example for each assistant turn, built with column expressions.

An example holds the formatted turns before an assistant turn as context, and that turn's reply
as the only part to train on. A turn reads ``<|role|>text<|end|>``. In a text ``\\`` becomes
``\\\\`` and ``<|`` becomes ``<\\|``, so no text can end its turn or begin another, and
:func:`unescape` gives it back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def examples(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, context, target, tail, position`` from ``conv_id, turn, role, text``.

    ``context`` ends with the opening mark of the reply; ``target`` is the escaped reply and its
    end mark, the part under the loss mask, so an example's text is the two together. Null texts
    are empty, null roles have an empty name. Turns that share a number are in order of role and
    text, and repeated rows stay. ``tail`` is what follows the last reply of a conversation, on that example only;
    conversations without a reply have one row with a null ``target`` and all turns in ``context``.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def opened(t: Column) -> Column:
        return F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>"))

    def closed(t: Column) -> Column:
        return F.concat(escape(t["text"]), F.lit(END))

    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == "assistant")
    marked = whole.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(opened(t), closed(t))).alias("marked"), replies.alias("replies"))
    each = marked.select("conv_id", "turns", "marked", F.element_at(F.when(F.size("replies") > 0, F.col("replies")).otherwise(F.array(F.lit(0))), -1).alias("last"), F.explode_outer("replies").alias("at"))
    reply = F.element_at("turns", F.col("at"))
    context = F.concat(F.array_join(F.slice("marked", F.lit(1), F.col("at") - 1), ""), opened(reply))
    return each.select(
        "conv_id", F.when(F.col("at").isNotNull(), reply["turn"]).alias("turn"),
        F.when(F.col("at").isNull(), F.array_join("marked", "")).otherwise(context).alias("context"),
        F.when(F.col("at").isNotNull(), closed(reply)).alias("target"),
        F.when(F.col("at") == F.col("last"), F.array_join(F.slice("marked", F.col("at") + 1, F.size("marked")), "")).alias("tail"),
        F.col("at").alias("position"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, taken from its examples.

    ``n_turns, turns_sha256`` (role, newline, text, newline for each turn), ``loss_chars,
    loss_sha256`` (all text under the loss mask, in order) and ``formatted_chars`` (characters of
    all examples).
    """
    longest = F.max(F.when(F.col("tail").isNotNull() | F.col("target").isNull(), F.concat("context", F.coalesce("target", F.lit("")), F.coalesce("tail", F.lit("")))))
    replies = F.array_sort(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("position", "target"))))
    parts = formatted.groupBy("conv_id").agg(
        longest.alias("whole"), replies.alias("replies"),
        F.sum(F.length("context") + F.coalesce(F.length("target"), F.lit(0))).alias("formatted_chars"),
    )
    turns = F.filter(F.split("whole", r"<\|end\|>"), lambda t: t != "")
    turn = F.transform(turns, lambda t: F.concat(
        unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>", 1)), F.lit("\n"), unescape(F.regexp_replace(t, r"(?s)^<\|.*?\|>", "")), F.lit("\n")))
    loss = F.array_join(F.transform("replies", lambda r: unescape(F.substring(r["target"], F.lit(1), F.length(r["target"]) - len(END)))), "")
    rows = parts.select("conv_id", turn.alias("turns"), loss.alias("loss"), "formatted_chars")
    return rows.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
