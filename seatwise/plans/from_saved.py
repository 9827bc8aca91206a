"""Second stages computed from saved stage totals alone.

An earlier run's ``key<TAB>value`` stage text is read back, summed per key
over runs, output files and repeated lines, split into typed dimensions, and
fed into the same comparison operators the full reports use. Lines or keys
that do not parse are skipped here; :func:`seatwise.sources.saved.saved_line_rejects`
lists the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.compare import season_difference, top_per_group, year_over_year_delta
from seatwise.sources.saved import STAGE_KEY_SHAPES, parse_saved_lines, stage_totals


def _saved_stage(saved_lines: DataFrame, stage: str) -> DataFrame:
    return stage_totals(saved_lines, stage, STAGE_KEY_SHAPES[stage])


def enrollment_change_from_saved(saved_lines: DataFrame) -> DataFrame:
    """``dept, year_from, year_to, delta`` from saved ``{year} {dept}`` totals."""
    totals = _saved_stage(saved_lines, "year_dept_enrollment")
    return year_over_year_delta(totals, ["dept"], "value")


def utilization_change_from_saved(saved_lines: DataFrame) -> DataFrame:
    """``year_from, year_to, delta`` from saved ``{year}`` utilization totals."""
    totals = _saved_stage(saved_lines, "year_utilization")
    return year_over_year_delta(totals, [], "value")


def worst_building_from_saved(saved_lines: DataFrame) -> DataFrame:
    """``year, building, unused_seats`` from saved ``{year}_{building}`` totals: each year's top building."""
    totals = _saved_stage(saved_lines, "year_building_unused").withColumnRenamed(
        "value", "unused_seats"
    )
    return top_per_group(totals, ["year"], "unused_seats", "building").select("year", "building", "unused_seats")


def department_season_gap_from_saved(saved_lines: DataFrame) -> DataFrame:
    """``dept, year, delta`` from saved ``{dept}_{season} {year}`` totals; names may hold ``_``."""
    totals = _saved_stage(saved_lines, "dept_term_unused")
    return season_difference(totals, ["dept"], "value")


def course_season_gap_from_saved(saved_lines: DataFrame) -> DataFrame:
    """``course, year, delta`` from saved ``{course}_{season} {year}`` totals; titles may hold ``_``."""
    totals = _saved_stage(saved_lines, "course_term_enrollment")
    return season_difference(totals, ["course"], "value")


def saved_rows(saved_lines: DataFrame) -> DataFrame:
    """Parsed saved lines with their location: ``run_id, stage, out_file, line_no, key, value``."""
    return parse_saved_lines(saved_lines).select(
        "run_id", "stage", "out_file", "line_no", "key", F.col("value").cast("bigint").alias("value")
    )


def saved_run_changes(saved_lines: DataFrame) -> DataFrame:
    """What changed in each stage's saved totals from one run to the stage's next run.

    ``stage, run_id, key, previous_run_id, previous_total, current_total`` for
    every key whose total appeared, vanished or took another value; an absent
    total is ``NULL``, which differs from 0. A stage's first run is compared
    with nothing, so all its keys appear. Applying the changes in run order
    rebuilds the totals of every run.

    Each total is sent to its own run as the current value and to the next run
    as the previous one, and one aggregate pairs them. The window only orders
    the runs of a stage, one row per run.
    """
    totals = (
        parse_saved_lines(saved_lines)
        .groupBy("stage", "run_id", "key")
        .agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("bigint").alias("total"))
    )
    in_order = Window.partitionBy("stage").orderBy("run_id")
    runs = totals.select("stage", "run_id").distinct().select(
        "stage", "run_id", F.lag("run_id").over(in_order).alias("before"), F.lead("run_id").over(in_order).alias("after")
    )
    none = F.lit(None).cast("bigint")
    as_current = F.struct(
        F.col("run_id").alias("run_id"), F.col("before").alias("previous_run_id"),
        none.alias("previous_total"), F.col("total").alias("current_total"),
    )
    as_previous = F.struct(
        F.col("after").alias("run_id"), F.col("run_id").alias("previous_run_id"),
        F.col("total").alias("previous_total"), none.alias("current_total"),
    )
    return (
        totals.join(runs, ["stage", "run_id"])
        .select("stage", "key", F.inline(F.array(as_current, as_previous)))
        .filter(F.col("run_id").isNotNull())
        .groupBy("stage", "run_id", "key", "previous_run_id")
        .agg(F.max("previous_total").alias("previous_total"), F.max("current_total").alias("current_total"))
        .filter(~F.col("previous_total").eqNullSafe(F.col("current_total")))
    )
