"""Training text for preference pairs: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def render_turn(turn: Column) -> Column:
    """``<|role|>``, a line break, the text and a line break; null role or text is empty."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _same(a: Column, b: Column) -> Column:
    return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])


def format_preferences(pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render chosen and rejected conversations with their common start as the prompt.

    ``pairs`` has ``pair_id`` and the arrays ``chosen`` and ``rejected`` of ``struct<role, text>``, in turn
    order. Returns ``pair_id, n_common, prompt`` and, for each side, ``<side>_text`` and ``<side>_segments``:
    one ``struct<text, train>`` per turn after the common prefix, whose texts join to ``<side>_text``; the loss
    counts only where ``train`` is true, in turns of ``trained_role``. A null array is a conversation without
    turns; equal conversations give two empty completions; repeated rows stay; other columns are ignored.
    """
    turns = "array<struct<role:string,text:string>>"
    clean = pairs.select("pair_id", *[
        F.coalesce(F.transform(c, lambda t: F.struct(t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text"))),
                   F.array().cast(turns)).alias(c) for c in ("chosen", "rejected")])
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differs = F.array_position(F.zip_with(F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter), _same), F.lit(False))
    common = F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("n_common") + 1, F.size(side))
        return F.transform(rest, lambda t: F.struct(render_turn(t).alias("text"), t["role"].eqNullSafe(F.lit(trained_role)).alias("train")))

    split = clean.withColumn("n_common", common).select(
        "pair_id", "n_common",
        F.array_join(F.transform(F.slice("chosen", 1, F.col("n_common")), render_turn), "").alias("prompt"),
        completion("chosen").alias("chosen_segments"), completion("rejected").alias("rejected_segments"))
    return split.select(
        "pair_id", "n_common", "prompt",
        F.array_join("chosen_segments.text", "").alias("chosen_text"), "chosen_segments",
        F.array_join("rejected_segments.text", "").alias("rejected_text"), "rejected_segments")
