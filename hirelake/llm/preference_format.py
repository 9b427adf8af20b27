"""Preference pairs as training text: one prompt, two completions.

A chosen and a rejected conversation usually share their first turns.  The longest
common prefix of turns is rendered once as the prompt, and what follows on either
side as a completion.  Within a completion only the assistant's words are to be
learned; their spans are given, everything else is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Before a turn's role, between role and text, and after the text.
OPEN, MIDDLE, CLOSE = "<|turn|>", "\n", "<|end|>\n"
LEARNED_ROLE = "assistant"

_SPANS = "array<struct<start:int,end:int>>"


def _turns(side: str) -> Column:
    """The side's turns in order, each once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"),
                    F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    return F.transform(F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == side, turn)))),
                       lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(MIDDLE), t["text"], F.lit(CLOSE))), "")


def _learned(turns: Column) -> Column:
    """Spans (code points, ends exclusive) of the learned role's texts with their closing marks."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done, t):
        begin = done["at"] + F.length(t["role"]) + len(OPEN) + len(MIDDLE)
        end = begin + F.length(t["text"]) + len(CLOSE)
        return F.struct(end.alias("at"), F.when(t["role"] == LEARNED_ROLE, F.concat(done["spans"], F.array(
            F.struct(begin.alias("start"), end.alias("end"))))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda d: d["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from rows (pair_id, side, turn, role, text); side is chosen or rejected.

    Returns pair_id, prompt_turns, prompt, chosen, chosen_learned, rejected and
    rejected_learned.  Turns equal in number, role and text count once.  A null role
    is the user's, a null text empty; turns without a number come first.  A missing
    side has no turns, so nothing is shared; equal sides leave both completions
    empty.  Marks of the format that occur in a text are broken up by a blank.
    """
    pairs = turns.groupBy("pair_id").agg(_turns("chosen").alias("chosen"), _turns("rejected").alias("rejected"))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.when(shorter > 0, F.transform(F.sequence(F.lit(1), F.greatest(shorter, F.lit(1))), lambda i: F.element_at("chosen", i) == F.element_at("rejected", i)))
    first_other = F.coalesce(F.array_position(same, F.lit(False)), F.lit(0))
    pairs = pairs.withColumn("shared", F.when(first_other > 0, first_other - 1).otherwise(shorter).cast("int"))
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0)))
    return pairs.select(
        "pair_id", F.col("shared").alias("prompt_turns"), _rendered(F.slice("chosen", F.lit(1), F.col("shared"))).alias("prompt"),
        _rendered(rest("chosen")).alias("chosen"), _learned(rest("chosen")).alias("chosen_learned"),
        _rendered(rest("rejected")).alias("rejected"), _learned(rest("rejected")).alias("rejected_learned"))
