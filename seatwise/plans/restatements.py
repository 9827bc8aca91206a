"""What changes in the published reports once files that were loaded again count once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.keys import report_key
from seatwise.plans.jobs import REPORT_JOBS, run_report

PUBLISHED = ("eng_enrollment_change", "seat_utilization_change", "worst_utilized_building", "dept_season_gap", "course_season_gap")


def _figures(sections: dict[str, DataFrame], column: str) -> DataFrame:
    """``report, key, delivered, restated`` of every published report, with its figures in ``column`` and null in the other."""
    parts = []
    for name in PUBLISHED:
        job = REPORT_JOBS[name]
        report = job.second_stage(job.first_stage(sections[job.layout]))
        parts.append(report.select(
            F.lit(name).alias("report"), report_key(job.report_shape).alias("key"),
            *[(F.col(job.report_value) if c == column else F.lit(None)).cast("bigint").alias(c) for c in ("delivered", "restated")]))
    return reduce(DataFrame.unionByName, parts)


def report_restatements(delivered: dict[str, DataFrame], current: dict[str, DataFrame]) -> DataFrame:
    """``report, key, delivered, restated``: figures that differ between two states of the extracts, null where one has none.

    Both arguments map the layouts ``wide`` and ``narrow`` to section tables. ``key`` is the report's text key. A building that is no longer the
    worst of its year and the one that replaces it give a row each.
    """
    figures = _figures(delivered, "delivered").unionByName(_figures(current, "restated"))
    both = figures.groupBy("report", "key").agg(F.max("delivered").alias("delivered"), F.max("restated").alias("restated"))
    return both.filter(~F.col("delivered").eqNullSafe(F.col("restated")))


def write_published_reports(spark: SparkSession, lines: dict[str, str], output_dir: str) -> None:
    """Write the five published reports as key-sorted text under ``output_dir``, from the lines tables of both layouts."""
    for name in PUBLISHED:
        run_report(spark, name, lines[REPORT_JOBS[name].layout], f"{output_dir}/{name}")
