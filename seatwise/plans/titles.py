"""Course titles that differ by a character or two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.plans.rules import course_gap_rows

MAX_DISTANCE = 2


def similar_course_titles(sections: DataFrame) -> DataFrame:
    """``title_a, title_b, distance, lines_a, lines_b``: titles one or two characters apart, each pair once.

    Titles are those of the course season gap, in lower case and without spaces
    at their ends; empty ones are left out. ``distance`` counts inserted, deleted and replaced characters; ``lines_a`` and
    ``lines_b`` the rows with each title, ``title_a`` being first in byte order.
    """
    title = F.trim(F.lower("course"))
    titles = course_gap_rows(sections).select(title.alias("title")).filter(F.col("title") != "").groupBy("title").agg(F.count(F.lit(1)).alias("lines"))
    return near_texts(titles, "title", "lines")


def near_texts(texts: DataFrame, text: str, count: str) -> DataFrame:
    """Pairs of distinct texts within :data:`MAX_DISTANCE` characters of each other, with their counts.

    The shorter text of a pair is cut into three pieces. Two edits leave one of them whole, and it stands in the longer text at most two
    places away from its own. So each text is looked up by its pieces, and by
    every stretch of its own that may be the piece of a shorter text; only
    pairs with a piece in common are compared in full.
    """
    pieces = MAX_DISTANCE + 1
    sized = texts.select(F.col(text).alias("text"), F.col(count).alias("lines"), F.length(text).alias("size"))
    piece = F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece")

    def cut(size: str):
        start = F.floor(F.col("piece") * F.col(size) / pieces).cast("int")
        return start, F.floor((F.col("piece") + 1) * F.col(size) / pieces).cast("int") - start

    start, length = cut("size")
    indexed = sized.select("*", piece).select(
        F.col("text").alias("short"), F.col("lines").alias("short_lines"), "size", "piece", F.substring("text", start + 1, length).alias("part"))

    start, length = cut("short_size")
    moved = F.explode(F.sequence(F.lit(-MAX_DISTANCE), F.lit(MAX_DISTANCE))).alias("moved")
    stretches = (
        sized.select("*", F.explode(F.sequence(F.greatest(F.col("size") - MAX_DISTANCE, F.lit(1)), F.col("size"))).alias("short_size"))
        .select("*", piece).select("*", moved)
        .withColumns({"_start": start + F.col("moved"), "_length": length})
        .filter((F.col("_start") >= 0) & (F.col("_start") + F.col("_length") <= F.col("size")))
        .select(F.col("text").alias("long"), F.col("lines").alias("long_lines"), F.col("size").alias("long_size"), F.col("short_size").alias("size"), "piece",
                F.substring("text", F.col("_start") + 1, F.col("_length")).alias("part"))
        .distinct()
    )
    distance = F.levenshtein("short", "long", MAX_DISTANCE)
    once = (F.col("size") < F.col("long_size")) | (F.col("short") < F.col("long"))
    pairs = indexed.join(stretches, ["size", "piece", "part"]).filter(once).withColumn("distance", distance).filter(F.col("distance") >= 1)
    first = F.col("short") < F.col("long")

    def side(a: str, b: str, when_first: bool):
        return F.when(first if when_first else ~first, F.col(a)).otherwise(F.col(b))

    return pairs.select(
        side("short", "long", True).alias(f"{text}_a"), side("short", "long", False).alias(f"{text}_b"), "distance",
        side("short_lines", "long_lines", True).alias(f"{count}_a"), side("short_lines", "long_lines", False).alias(f"{count}_b"),
    ).distinct()
