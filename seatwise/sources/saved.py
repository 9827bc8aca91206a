"""Saved stage totals: ``key<TAB>value`` text written by earlier report runs.

A saved line parses when it holds a tab and the text after its first tab is
an optional sign then ASCII digits within the 64-bit range. The key is the
text before the first tab, exactly as written (possibly empty). Lines that do
not parse are quarantined with their location rather than dropped silently.

Saved lines come either from a lines table with provenance (``run_id, stage,
out_file, line_no, line``) or from raw text folders (:func:`read_totals`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.fields import signed_long
from seatwise.functions.keys import report_key_parts

SAVED_LOCATION = ("run_id", "stage", "out_file", "line_no")

# Which key shape each kind of saved stage folder holds.
STAGE_KEY_SHAPES = {
    "year_dept_enrollment": "year_dept",
    "year_utilization": "year",
    "year_building_unused": "year_building",
    "dept_term_unused": "dept_term",
    "course_term_enrollment": "course_term",
}


def _parts(line: Column) -> Column:
    return F.split(line, "\t", 2)


def saved_key(line: Column | str = "line") -> Column:
    """Text before the first tab; ``NULL`` when the line has no tab."""
    line = F.col(line) if isinstance(line, str) else line
    parts = _parts(line)
    return F.when(F.size(parts) == 2, F.get(parts, 0))


def saved_value(line: Column | str = "line") -> Column:
    """Number after the first tab as BIGINT; ``NULL`` when the line does not parse."""
    line = F.col(line) if isinstance(line, str) else line
    return signed_long(F.get(_parts(line), 1))


def parse_saved_lines(saved: DataFrame) -> DataFrame:
    """Typed rows of the saved lines that parse, repeats kept.

    Keeps the provenance columns present in ``saved`` and adds ``key`` and
    ``value``.
    """
    location = [c for c in SAVED_LOCATION if c in saved.columns]
    return (
        saved.select(*location, saved_key().alias("key"), saved_value().alias("value"))
        .filter(F.col("value").isNotNull())
    )


def saved_line_rejects(saved: DataFrame) -> DataFrame:
    """Saved lines that cannot be read as ``key<TAB>integer``, with their location, as given."""
    location = [c for c in SAVED_LOCATION if c in saved.columns]
    return saved.filter(saved_value().isNull()).select(*location, "line")


def read_saved_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved stage lines table (Parquet)."""
    return spark.read.parquet(path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of saved ``key<TAB>value`` text into ``key, value`` rows; bad lines are skipped."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select(saved_key().alias("key"), saved_value().alias("value")).filter(
        F.col("value").isNotNull()
    )


def stage_totals(
    saved: DataFrame, stage: str | None, shape: str, group_order: list[str] | None = None
) -> DataFrame:
    """Sum saved values per key of one stage and split the keys into dimension columns.

    Values of one key add up over runs, output files and repeated lines.
    Keys that do not match ``shape`` are skipped. The result has the shape's
    dimension columns and ``value``. ``group_order`` orders the grouping
    columns, so a later join on the same keys can reuse the partitioning.

    Values are summed by the raw key text first, so only the few distinct keys
    are taken apart. Sums are exact beyond 64 bits; only the totals must fit.
    """
    rows = saved
    if stage is not None and "stage" in saved.columns:
        rows = rows.filter(F.col("stage") == F.lit(stage))
    if "key" not in rows.columns:
        # A generator's output is computed once, where a projected split would run again in every filter.
        parts = rows.select(F.explode(F.array(_parts(F.col("line")))).alias("parts")).filter(F.size("parts") == 2)
        rows = parts.select(F.get("parts", F.lit(0)).alias("key"), signed_long(F.get("parts", F.lit(1))).alias("value"))
    exact = F.sum(F.col("value").cast("decimal(38,0)"))
    rows = rows.filter(F.col("value").isNotNull()).groupBy("key").agg(exact.alias("value"))
    dims = report_key_parts("key", shape)
    present = F.lit(True)
    for column in dims.values():
        present = present & column.isNotNull()
    return (
        rows.filter(present)
        .select(*[c.alias(n) for n, c in dims.items()], "value")
        .groupBy(*(group_order or list(dims)))
        .agg(F.sum("value").cast("bigint").alias("value"))
    )
