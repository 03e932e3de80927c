"""Training examples from pairs of a chosen and a rejected conversation.

Both conversations of a pair begin with the same turns.  The longest such prefix
is rendered once as the prompt; what follows on either side is its completion,
with the spans that the loss covers: the text of the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    """The turn's text, in which markers of turns are broken up so that they cannot end it."""
    return F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t), F.lit(TURN_END))), "")


def _spans(turns: Column, role: str) -> Column:
    """Start and end, in characters of the rendered turns, of each text by ``role`` with its end marker."""
    sizes = F.transform(turns, lambda t: F.struct(
        F.length(_header(t)).alias("header"), (F.length(_body(t)) + len(TURN_END)).alias("body"),
        F.coalesce(t["role"] == role, F.lit(False)).alias("counts")))
    kind = "struct<at:int,spans:array<struct<start:int,end:int>>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")).cast(kind)

    def add(done: Column, size: Column) -> Column:
        begin = done["at"] + size["header"]
        end = begin + size["body"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(size["counts"], F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans")).cast(kind)

    return F.aggregate(sizes, start, add)["spans"]


def format_preferences(pairs: DataFrame, pair_id: str = "pair_id", chosen: str = "chosen",
                       rejected: str = "rejected", learner: str = "assistant") -> DataFrame:
    """One example for each pair: (pair_id, shared_turns, prompt, chosen, rejected, chosen_mask, rejected_mask).

    ``chosen`` and ``rejected`` are arrays of struct<role, text>, in order.  Two
    turns are the same if role and text are, nulls included.  A mask lists the
    spans of its completion, in characters, that the loss covers.  If one
    conversation continues the other, the shorter one's completion is empty; a
    null conversation has no turns; pairs without any difference keep their row,
    with two empty completions.  Null roles and texts are rendered as empty.
    Each row is handled by itself, so nothing is shuffled.
    """
    kind = "array<struct<role:string,text:string>>"
    turns = lambda name: F.coalesce(F.transform(F.col(name), lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))), F.array().cast(kind)).cast(kind)
    rows = pairs.select(F.col(pair_id).alias("pair_id"), turns(chosen).alias("a"), turns(rejected).alias("b"))
    # zip pads the shorter one with nulls, which equal no turn: those are structs.
    differs = F.transform(F.arrays_zip("a", "b"), lambda t: ~t["a"].eqNullSafe(t["b"]))
    rows = rows.withColumn("differs", differs)
    shared = F.when(F.array_contains("differs", True), F.array_position("differs", True) - 1).otherwise(F.size("a"))
    rows = rows.withColumn("shared", shared.cast("int"))
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0)))
    rows = rows.select("pair_id", "shared", F.slice("a", F.lit(1), F.col("shared")).alias("prompt"),
                       rest("a").alias("a"), rest("b").alias("b"))
    return rows.select(
        "pair_id", F.col("shared").alias("shared_turns"), _render(F.col("prompt")).alias("prompt"),
        _render(F.col("a")).alias("chosen"), _render(F.col("b")).alias("rejected"),
        _spans(F.col("a"), learner).alias("chosen_mask"), _spans(F.col("b"), learner).alias("rejected_mask"))
