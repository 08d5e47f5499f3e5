"""Preference pairs of conversations as a shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chat_turn(role: Column, text: Column) -> Column:
    """A turn between markers of its role and its end."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame, pair: str = "pair_id", learned: str = "assistant", render=chat_turn) -> DataFrame:
    """One row for each pair: its id, prompt, prompt_turns, chosen and rejected.

    ``turns`` has the pair's id, ``chosen`` (true for the preferred conversation, false for the other), turn, role and text. The prompt is the
    longest run of turns that both conversations begin with, rendered once. Each completion is the list of the turns after it, as rendered text
    and ``learn``, which is true for turns of the role ``learned`` alone: training masks all others.

    Turns are compared one by one in groups of pair and turn, so a long conversation is gathered only for its own output row. Rows
    with the same turn are one turn of several messages, in order of role and text; repeated rows count once. Null turns come first, null roles and texts
    count as empty, and rows with a null ``chosen`` are ignored. If both conversations are equal, both completions are empty; if one is missing, the
    prompt is.
    """
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select(F.col(pair).alias("pair"), F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"), "chosen", message.alias("message"))
    side = lambda chosen: F.sort_array(F.collect_set(F.when(F.col("chosen") == chosen, F.col("message"))))
    aligned = rows.where("chosen is not null").groupBy("pair", "turn").agg(side(True).alias("chosen"), side(False).alias("rejected"))
    gathered = aligned.groupBy("pair").agg(
        F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("turn"))).alias("parting"), F.sort_array(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns")
    )
    shared = lambda t: F.col("parting").isNull() | (t["turn"] < F.col("parting"))

    def completion(name: str) -> Column:
        messages = F.flatten(F.transform(F.filter("turns", lambda t: ~shared(t)), lambda t: t[name]))
        return F.transform(messages, lambda m: F.struct(render(m["role"], m["text"]).alias("text"), (m["role"] == learned).alias("learn"))).alias(name)

    common = F.filter("turns", shared)
    prompt = F.array_join(F.transform(F.flatten(F.transform(common, lambda t: t["chosen"])), lambda m: render(m["role"], m["text"])), "")
    return gathered.select(F.col("pair").alias(pair), prompt.alias("prompt"), F.size(common).alias("prompt_turns"), completion("chosen"), completion("rejected"))
