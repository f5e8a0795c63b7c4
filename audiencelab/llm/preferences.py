"""Preference pairs in the form that trainers read.

A pair holds two conversations, of which one was preferred. The turns that
both share from the start are rendered once, as the prompt; what follows is
rendered for each, with a mask of the parts that a model shall learn: the
replies of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The role whose turns are trained on.
TRAINED_ROLE = "assistant"


def conversations_as_rows(turns: DataFrame, id_col: str = "conv_id", out: str = "turns") -> DataFrame:
    """One row for each conversation with its turns in order, as an array of ``role`` and ``text``.

    ``turns`` has the columns ``turn``, ``role`` and ``text``. Rows that repeat
    in all of these count once; equal turn numbers are ordered by role and text.
    """
    rows = turns.select(id_col, "turn", "role", "text").distinct()
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(id_col).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(out))


def rendered(turn: Column) -> Column:
    """One turn between markers; a missing role is rendered as ``user``, a missing text as empty."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``n_shared``, ``prompt`` and, for both sides, completion and trained spans.

    ``chosen`` and ``rejected`` name arrays of turns (``role``, ``text``). Added
    columns: ``n_shared`` turns, ``prompt``, ``chosen_text``, ``chosen_trained``,
    ``rejected_text``, ``rejected_trained``; columns of these names are replaced.
    A trained span is ``start`` and ``end`` in code points of the completion and
    covers a reply with its closing line break. If one side goes on where the
    other ends, the shorter completion is empty; equal conversations leave both
    empty. NULL counts as a conversation without turns.
    """
    no_turns = F.expr(f"slice(coalesce(`{chosen}`, `{rejected}`), 1, 0)")
    left, right = F.coalesce(chosen, no_turns, F.array()), F.coalesce(rejected, no_turns, F.array())
    out = pairs.withColumns({"_left": left, "_right": right})
    same = F.zip_with("_left", "_right", lambda a, b: a.eqNullSafe(b) & a.isNotNull())
    shared = F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size("_left").cast("long"))
    out = out.withColumn("n_shared", shared)
    shared_turns = F.slice("_left", F.lit(1), F.col("n_shared").cast("int"))
    out = out.withColumn("prompt", F.array_join(F.transform(shared_turns, rendered), ""))
    for side, name in (("_left", "chosen"), ("_right", "rejected")):
        rest = F.slice(side, (F.col("n_shared") + 1).cast("int"), F.greatest(F.size(side) - F.col("n_shared").cast("int"), F.lit(0)))
        parts = F.transform(rest, lambda t: F.struct(rendered(t).alias("text"), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("trained"), F.coalesce(F.length(t["text"]), F.lit(0)).alias("n")))
        out = out.withColumn("_parts", parts)
        out = out.withColumn(f"{name}_text", F.array_join("_parts.text", "")).withColumn(f"{name}_trained", _trained_spans("_parts"))
    return out.drop("_left", "_right", "_parts")


def _trained_spans(parts: str) -> Column:
    """Where the trained texts lie in the joined parts."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part["text"])
        span = F.array(F.struct((end - part["n"] - 1).alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, nothing, add, lambda state: state["spans"])
