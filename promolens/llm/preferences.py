"""Preference pairs for chat models: one shared prompt and two masked completions.

The prompt is the longest common beginning of a chosen and a rejected conversation.
Turns have an order of their own, so the prompt is every turn before the first one that
only one side has.  That needs a minimum per conversation and no sorting, and works for
conversations of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN = ["missing", "turn", "role", "text"]


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.select(
        "conv_id", F.col("turn").isNull().alias("missing"), "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.lit(side == "chosen").alias("chosen"), F.lit(side == "rejected").alias("rejected"))


def render(role: Column, text: Column) -> Column:
    """A turn as text: its role on a line, its words, an end mark."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def preference_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rendered turns of every pair: (conv_id, part, turn, role, rendered, trained).

    Both inputs are (conv_id, turn, role, text); equal conv_ids form a pair.  ``part`` is
    ``prompt`` for the turns both begin with, which come once, else ``chosen`` or
    ``rejected``.  Only assistant turns of completions are ``trained``; all else is masked.

    A conversation's turns are ordered by turn, then role and text; a missing turn number
    comes last.  Repeated rows count once.  A missing role is ``unknown`` and a missing
    text is empty.  Rows without a conv_id belong to no pair and are left out, as are
    conversations that only one input has.
    """
    both = (_turns(chosen, "chosen").unionByName(_turns(rejected, "rejected")).where("conv_id is not null")
            .groupBy("conv_id", *TURN).agg(F.max("chosen").alias("chosen"), F.max("rejected").alias("rejected")))
    place = F.struct(*TURN)
    parting = both.groupBy("conv_id").agg(
        F.min(F.when(~(F.col("chosen") & F.col("rejected")), place)).alias("parting"),
        F.max("chosen").alias("a"), F.max("rejected").alias("b")).where("a and b").drop("a", "b")
    shared = F.col("parting").isNull() | (place < F.col("parting"))
    sides = F.when(shared, F.array(F.lit("prompt"))).otherwise(F.array_compact(F.array(
        F.when(F.col("chosen"), F.lit("chosen")), F.when(F.col("rejected"), F.lit("rejected")))))
    return both.join(parting, "conv_id").select("conv_id", F.explode(sides).alias("part"), "turn", "role", "text").select(
        "conv_id", "part", "turn", "role", render(F.col("role"), F.col("text")).alias("rendered"),
        ((F.col("part") != "prompt") & (F.col("role") == "assistant")).alias("trained"))


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair from ``preference_turns``: (conv_id, prompt, chosen, rejected).

    ``prompt`` is text; the completions are arrays of (rendered, trained) in turn order.
    An example is one row, so this is for conversations that fit into memory.
    """
    ordered = lambda part: F.transform(F.sort_array(F.collect_list(F.when(
        F.col("part") == part, F.struct(F.col("turn").isNull().alias("missing"), "turn", "role", "rendered", "trained")))),
        lambda t: F.struct(t["rendered"].alias("rendered"), t["trained"].alias("trained")))
    return (turns.groupBy("conv_id").agg(*(ordered(p).alias(p) for p in ("prompt", "chosen", "rejected")))
            .withColumn("prompt", F.array_join(F.transform("prompt", lambda t: t["rendered"]), "")))
