"""Comparisons between totals: consecutive years, seasons of one year, arg-max.

These run on first-stage totals, whose size is bounded by the dimensions
(departments, courses, buildings, years), not by the number of extract lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_consecutive_years(df: DataFrame, keys: Iterable[str], value: str) -> DataFrame:
    """Both totals of each consecutive-year pair, side by side.

    ``df`` has one row per ``keys`` and ``year``. Returns ``keys..., year_from,
    year_to, total_from, total_to`` for every year ``y`` where ``y`` and
    ``y + 1`` both have a total; a missing year breaks the chain. Totals keep
    their type.

    Each total is fanned out into the two spans that contain it
    (:func:`expand_year_spans`) and the spans are aggregated: a span that
    receives a total from both of its years is a pair. This needs no self-join
    (which would scan the input twice) and no window over all years (which
    would run in one partition when there are no keys).
    """
    keys = list(keys)
    spans = expand_year_spans(df, keys, value).filter(
        F.col("year_from").isNotNull() & F.col("year_to").isNotNull()
    )
    earlier = F.col("year") == F.col("year_from")
    later = F.col("year") == F.col("year_to")
    return (
        spans.groupBy(*keys, "year_from", "year_to")
        .agg(
            F.count(F.when(earlier, F.lit(1))).alias("_n_from"),
            F.count(F.when(later, F.lit(1))).alias("_n_to"),
            F.max(F.when(earlier, F.col(value))).alias("total_from"),
            F.max(F.when(later, F.col(value))).alias("total_to"),
        )
        .filter((F.col("_n_from") > 0) & (F.col("_n_to") > 0))
        .select(*keys, "year_from", "year_to", "total_from", "total_to")
    )


def year_over_year_delta(df: DataFrame, keys: Iterable[str], value: str) -> DataFrame:
    """``keys..., year_from, year_to, delta``: later minus earlier total for consecutive years.

    Gaps are not bridged: a year without a total ends a pair. With keys this
    is a ``lag`` over each key's years (a handful of rows per key); without
    keys it is the span aggregation of :func:`pair_consecutive_years`, so the
    comparison never funnels through a single window partition.
    """
    keys = list(keys)
    if not keys:
        return pair_consecutive_years(df, keys, value).select(
            "year_from", "year_to", (F.col("total_to") - F.col("total_from")).alias("delta")
        )
    w = Window.partitionBy(*keys).orderBy("year")
    return (
        df.select(
            *keys,
            "year",
            F.col(value).alias("_value"),
            F.lag("year").over(w).alias("_prev_year"),
            F.lag(value).over(w).alias("_prev_value"),
        )
        .filter(F.col("_prev_year") == F.col("year") - F.lit(1))
        .select(
            *keys,
            F.col("_prev_year").alias("year_from"),
            F.col("year").alias("year_to"),
            (F.col("_value") - F.col("_prev_value")).alias("delta"),
        )
    )


def expand_year_spans(df: DataFrame, keys: Iterable[str], value: str) -> DataFrame:
    """Emit each yearly total into both two-year spans that contain it.

    ``keys..., year_from, year_to, year, value``: one row for ``(y-1, y)`` and
    one for ``(y, y+1)``, whether or not the other year has a total. A span
    end outside the INT range is ``NULL``.
    """
    keys = list(keys)
    y = F.col("year")
    spans = F.array(
        F.struct(F.try_subtract(y, F.lit(1)).alias("year_from"), y.alias("year_to")),
        F.struct(y.alias("year_from"), F.try_add(y, F.lit(1)).alias("year_to")),
    )
    return df.select(*keys, "year", F.col(value), F.explode(spans).alias("_span")).select(
        *keys, "_span.year_from", "_span.year_to", "year", value
    )


def season_difference(
    term_totals: DataFrame,
    keys: Iterable[str],
    value: str,
    left: str = "Spring",
    right: str = "Fall",
    min_seasons: int = 2,
) -> DataFrame:
    """``keys..., year, delta``: ``left`` season total minus ``right`` season total.

    ``term_totals`` has one row per entity, year and season as written.
    Seasons match ``left``/``right`` in any case (``Spring`` and ``spring``
    both count); a missing side is 0. Entity-years with fewer than
    ``min_seasons`` season rows are dropped, counting every season, so Summer
    plus Winter alone gives a delta of 0. Pivot, difference and the group
    filter are one aggregate, without a pivot's fixed column list.
    """
    keys = list(keys)
    s = F.lower(F.col("season"))
    v = F.col(value).cast("bigint")

    def side(name: str):
        return F.sum(F.when(s == F.lit(name.lower()), v).otherwise(F.lit(0).cast("bigint")))

    return (
        term_totals.groupBy(*keys, "year")
        .agg(F.count(F.lit(1)).alias("_seasons"), (side(left) - side(right)).alias("delta"))
        .filter(F.col("_seasons") >= F.lit(min_seasons))
        .select(*keys, "year", "delta")
    )


def top_per_group(df: DataFrame, keys: Iterable[str], value: str, label: str) -> DataFrame:
    """Exactly one row per group: the largest ``value`` (even if negative).

    Ties go to the ``label`` first in byte order. Spark plans the
    ``row_number() == 1`` filter as a per-partition group limit before the
    shuffle.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col(label).asc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == F.lit(1)).drop("_rank")


def year_runs(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Maximal runs of consecutive years per key: ``keys..., first_year, last_year, years``.

    Classic gaps-and-islands: within a key, ``year - row_number()`` is
    constant along an unbroken run. ``df`` may repeat years; they are made
    distinct first.
    """
    keys = list(keys)
    years = df.select(*keys, "year").distinct()
    w = Window.partitionBy(*keys).orderBy("year")
    return (
        years.withColumn("_run", F.col("year") - F.row_number().over(w))
        .groupBy(*keys, "_run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(F.lit(1)).cast("int").alias("years"),
        )
        .select(*keys, "first_year", "last_year", "years")
    )
