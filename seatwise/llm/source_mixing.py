"""Mixing sources to target weights by entropy balancing.

Each source gets a word target. Documents of a source get the rates (expected
copies) that are closest in entropy to one copy each while their words sum to
the target: ``rate = max_copies / (1 + exp(-tilt * size))``, an exponential tilt
by document size bounded by ``max_copies``. The tilts solve a convex dual problem,
one dimension per source, by Newton iterations over a table of (source, size)
counts. Rates are then rounded to whole copies by systematic sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.expressions import document_key, word_count
from seatwise.llm.staging import broadcast_if_small, staged

_STRATUM_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """Word target of each source: ``source, docs, source_size, target``.

    Sources in code point order, null last, take the ``weights`` in turn and share ``share`` times all
    words. No target exceeds ``max_copies`` times its source; the excess is shared again by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    options = F.array(*[F.lit(float(w)) for w in weights])
    per_source = (
        sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(options, (F.row_number().over(ordered) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * float(max_copies))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    # Sources fill up in order of most / weight. The level is that at which the others share the rest.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = per_source.withColumn("level", level)
    stops = F.min(F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everyone)
    # Of sources that would fill up together, the first sees the level that all of them share.
    final = F.max(F.when(F.col("full_at") == F.col("stop"), F.col("level"))).over(everyone)
    return (
        levels.withColumn("stop", stops).withColumn("final", final)
        .select("source", "docs", "source_size",
                F.when(F.col("final").isNull(), F.col("most")).otherwise(F.least("most", F.col("final") * F.col("weight"))).alias("target"))
    )


def solve_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int = 2, max_rounds: int = 40, tolerance: float = 1e-7) -> DataFrame:
    """Tilt of each source: ``targets`` with ``mean_size`` and ``tilt``.

    The tilt is infinite where the target is the most that the source can give, and minus infinity where it
    is 0. Newton steps that leave the bracket known to hold the solution are replaced by halving it.
    """
    counts = staged(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mixing-size-counts")
    state = targets.withColumn("mean_size", F.greatest(F.col("source_size") / F.col("docs"), F.lit(1.0))).withColumn(
        "tilt",
        F.when(F.col("target") >= F.col("source_size") * (max_copies * (1 - 1e-12)), F.lit(float("inf")))
        .when(F.col("target") <= 0, F.lit(float("-inf"))).otherwise(F.lit(0.0)),
    ).select("*", F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"), F.lit(False).alias("done"))
    state = staged(state, "mixing-tilts")
    share = 1 / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean_size")))
    words = F.col("n") * F.col("size") * max_copies
    for _ in range(max_rounds):
        tilts = state.select(F.col("source").alias("s"), "tilt", "mean_size")
        sums = counts.join(tilts, F.col("source").eqNullSafe(F.col("s"))).groupBy("s").agg(
            F.sum(words * share).alias("value"),
            F.sum(words * share * (1 - share) * F.col("size") / F.col("mean_size")).alias("slope"),
        )
        gap = F.col("value") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        fixed = F.abs(F.col("tilt")) == float("inf")
        middle = F.when(low < -1e8, F.col("tilt") * 2 - 1).when(high > 1e8, F.col("tilt") * 2 + 1).otherwise((low + high) / 2)
        done = fixed | (F.abs(gap) <= tolerance * F.col("target")) | F.col("value").isNull()
        state = staged(
            state.join(sums, state["source"].eqNullSafe(sums["s"]), "left").select(
                "source", "docs", "source_size", "target", "mean_size",
                F.when(done, F.col("tilt")).when((step > low) & (step < high), step).otherwise(middle).alias("tilt"),
                low.alias("low"), high.alias("high"), done.alias("done")),
            "mixing-tilts")
        if state.where(~F.col("done")).isEmpty():
            break
    return state.drop("low", "high", "done")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often a mix takes each document.

    Returns ``id_col, size, source_size, target, taken, copies`` per row of ``docs``: ``size`` counts the
    words of the text (null: 0), ``taken = copies * size``, and ``copies`` is at most ``max_copies``. Equal
    inputs give equal results. A null source is a source of its own; documents without words get no copies;
    an empty table gives an empty result. Repeated rows count as separate documents.
    """
    sizes = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mixing-sizes")
    tilts = solve_tilts(sizes, source_targets(sizes, weights, share, max_copies), max_copies)
    tilts = tilts.withColumnRenamed("source", "s")
    rate = F.when(F.col("size") == 0, 0.0).otherwise(max_copies / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean_size"))))
    strata = F.greatest(F.ceil(F.col("docs") / _STRATUM_ROWS), F.lit(1))
    rated = sizes.join(tilts, F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "source", "size", "source_size", "target", rate.alias("rate"), F.pmod(F.xxhash64("id"), strata).alias("stratum"))
    # Systematic sampling in order of size: picks are spread evenly over sizes, so that the picked words stay close
    # to the expected ones. Strata keep a large source from being sorted in one task.
    by_size = Window.partitionBy("source", "stratum").orderBy("size", "id")
    part = F.col("rate") - F.floor("rate")
    upto = F.sum(part).over(by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offset = F.pmod(F.xxhash64("source", "stratum"), F.lit(1000)) / 1000
    rounded = staged(
        rated.withColumn("upto", upto)
        .withColumn("copies", (F.floor("rate") + F.floor(F.col("upto") + offset) - F.floor(F.col("upto") - part + offset)).cast("bigint"))
        .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(F.least(F.greatest("copies", F.lit(0)), F.lit(max_copies))).cast("bigint"))
        .drop("rate", "stratum", "upto"), "mixing-copies")
    # One document per source gains or loses a copy if that brings the source closer to its target.
    missing = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")).withColumnRenamed("source", "s")
    change = F.when(F.col("missing") > 0, F.when(F.col("copies") < max_copies, 1)).otherwise(F.when(F.col("copies") > 0, -1))
    left = F.abs(F.col("missing") - F.col("change") * F.col("size"))
    repair = (
        rounded.join(missing, F.col("source").eqNullSafe(F.col("s"))).withColumn("change", change)
        .where(F.col("change").isNotNull() & (F.col("size") > 0) & (left < F.abs("missing")))
        .groupBy("s").agg(F.min(F.struct(left.alias("left"), F.col("id"), F.col("change"))).alias("best"))
        .select(F.col("s").alias("repaired_source"), F.col("best.id").alias("repaired"), "best.change")
    )
    copies = F.least(F.greatest(F.col("copies") + F.coalesce("change", F.lit(0)), F.lit(0)), F.lit(max_copies))  # repeated ids all change
    return rounded.join(repair, (F.col("id") == F.col("repaired")) & F.col("source").eqNullSafe(F.col("repaired_source")), "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents that :func:`mix_sources` takes, with their number of ``copies``.

    Ids may be null or shared by different texts. Rows that share both id and text get the largest number among them.
    """
    keyed = docs.select(document_key(docs[id_col], docs[text_col]).alias("key"), docs[text_col].alias("text"), docs[source_col].alias("source"))
    taken = staged(mix_sources(keyed, id_col="key", **options), "mixing-taken").where("copies > 0").groupBy("key").agg(F.max("copies").alias("taken_copies"))
    own = docs.drop("copies")
    return own.join(broadcast_if_small(taken), document_key(own[id_col], own[text_col]) == taken["key"]).select(
        *[own[c] for c in own.columns], taken["taken_copies"].alias("copies"))
