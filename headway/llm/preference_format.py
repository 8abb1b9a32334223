"""Preference pairs as training texts.

A chosen and a rejected conversation usually start with the same turns.  The
longest common run of turns becomes the prompt, rendered once; what differs
becomes two completions.  Loss masks mark the characters to learn from: the text
and end mark of assistant turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is its head, its text and its end.
HEAD, END = "<|{role}|>\n", "<|end|>\n"


def _head(turn: Column) -> Column:
    before, after = HEAD.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("unknown")), F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), F.coalesce(t["text"], F.lit("")), F.lit(END))), "")


def _mask(turns: Column) -> Column:
    """Spans ``begin`` to ``end`` (characters, end excluded) of the rendered turns that assistants wrote."""
    head = lambda t: F.char_length(_head(t))
    body = lambda t: F.char_length(F.coalesce(t["text"], F.lit(""))) + len(END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def add(state, t):
        begin = state["at"] + head(t)
        end = begin + body(t)
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, id_column: str = "pair_id") -> DataFrame:
    """Render pairs of conversations ``chosen`` and ``rejected`` (arrays of ``role`` and ``text``).

    Returns per input row: the id, ``n_shared`` turns, ``prompt``, and for each
    side the completion and its mask.  ``usable`` is false where the completions
    are equal or one of them has nothing to learn from.  A null conversation is
    empty, a null text is an empty turn, a null role is ``unknown``; null turns
    are left out.  Repeated rows stay; other columns are ignored.
    """
    turns = lambda c: F.filter(F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)), lambda t: t.isNotNull())
    both = pairs.select(F.col(id_column), turns("chosen").alias("chosen"), turns("rejected").alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    both = both.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.greatest(F.size(c) - F.col("n_shared"), F.lit(0)))
    parts = both.select(id_column, "n_shared", F.slice("chosen", F.lit(1), F.col("n_shared")).alias("shared"),
                        rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return parts.select(
        id_column, "n_shared", _render(F.col("shared")).alias("prompt"),
        _render(F.col("chosen")).alias("chosen"), _mask(F.col("chosen")).alias("chosen_mask"),
        _render(F.col("rejected")).alias("rejected"), _mask(F.col("rejected")).alias("rejected_mask"),
    ).withColumn("usable", F.expr("size(chosen_mask) > 0 and size(rejected_mask) > 0 and chosen != rejected"))
