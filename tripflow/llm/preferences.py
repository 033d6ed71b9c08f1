"""Formatting preference data: one prompt and two completions from two conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _segments(turns: Column) -> Column:
    """The turns as pieces of text, each with whether a model learns to write it."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(TURN_START), role(t), F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(text(t), F.lit(TURN_END)).alias("text"), (role(t) == TRAINED_ROLE).alias("trained")))))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Replaces ``chosen`` and ``rejected`` by a common prompt and masked completions.

    Both are arrays of turns (role, text). The turns that both begin with are rendered once,
    as ``prompt``. The rest of each becomes ``chosen`` and ``rejected``: arrays of (text,
    trained) whose texts, joined, follow the prompt; the loss applies where trained is true,
    that is to what the assistant wrote and the mark that ends it. Other columns stay.

    Turns are equal if role and text are; null equals null and is rendered as empty. A null
    conversation has no turns. If one conversation begins with the whole other one, that one's
    completion is empty. Marks within a turn's text stay as they are, so encode texts with
    special tokens switched off.
    """
    chosen, rejected = (F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)) for c in ("chosen", "rejected"))
    shorter = F.least(F.size(chosen), F.size(rejected))
    same = F.zip_with(chosen, rejected, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    # Past the end of the shorter conversation nothing is common, whatever the other holds.
    first_other = F.array_position(F.slice(same, F.lit(1), shorter), F.lit(False))
    common = F.when(first_other > 0, first_other - 1).otherwise(shorter).cast("int")
    others = [c for c in pairs.columns if c not in ("chosen", "rejected", "prompt", "common_turns")]

    def rest(turns: Column) -> Column:
        return _segments(F.slice(turns, common + 1, F.size(turns)))

    return pairs.select(
        *others, common.alias("common_turns"),
        F.array_join(F.transform(_segments(F.slice(chosen, F.lit(1), common)), lambda s: s["text"]), "").alias("prompt"),
        rest(chosen).alias("chosen"), rest(rejected).alias("rejected"))
