"""File-to-file report jobs and their command line.

A report job reads an extract (a Parquet lines table, or raw text with
``--format text``), saves its first-stage totals as ``key<TAB>value`` text,
and writes the key-sorted report text. Both output folders are checked
before any work starts, and an existing one stops the job.

The first-stage totals are persisted while both outputs are written, so the
extract is scanned once; if an executor is lost, Spark recomputes the lost
blocks from the scan.

Usage::

    python -m seatwise.plans.jobs <job> <input> <output> [--totals FOLDER] [--format parquet|text] [--single-file]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from seatwise.operators.compare import season_difference, top_per_group, year_over_year_delta
from seatwise.plans import from_saved, reports
from seatwise.session import build_session
from seatwise.sources.extract import line_rejects, read_lines, read_narrow_schedule, read_text_lines, read_wide_schedule
from seatwise.sources.layouts import NARROW_LAYOUT, WIDE_LAYOUT
from seatwise.sources.saved import read_saved_lines
from seatwise.sources.sinks import ensure_absent, write_report, write_table, write_totals


@dataclass(frozen=True)
class ReportJob:
    """A two-stage report: totals from sections, then a comparison of the totals."""

    layout: str
    first_stage: Callable[[DataFrame], DataFrame]
    stage_shape: str | None
    stage_value: str | None
    second_stage: Callable[[DataFrame], DataFrame]
    report_shape: str | None
    report_value: str
    doc: str


REPORT_JOBS: dict[str, ReportJob] = {
    "eng_enrollment_change": ReportJob(
        "wide",
        lambda s: reports.department_enrollment_by_year(s, "ENG"),
        "year_dept", "enrolled",
        lambda t: year_over_year_delta(t, ["dept"], "enrolled"),
        "span_dept", "delta",
        "ENG enrollment change between consecutive years",
    ),
    "seat_utilization_change": ReportJob(
        "narrow",
        lambda s: reports.seat_utilization_by_year(s, "truncated"),
        "year", "utilization",
        lambda t: year_over_year_delta(t, [], "utilization"),
        "span", "delta",
        "change in summed truncated utilization between consecutive years",
    ),
    "seat_utilization_ratio_change": ReportJob(
        "narrow",
        lambda s: reports.seat_utilization_by_year(s, "ratio"),
        None, None,
        lambda t: year_over_year_delta(t, [], "utilization"),
        None, "delta",
        "change in the yearly fill ratio between consecutive years (Parquet output)",
    ),
    "worst_utilized_building": ReportJob(
        "narrow",
        lambda s: reports.building_unused_seats(s, "sum"),
        "year_building", "unused_seats",
        lambda t: top_per_group(t, ["year"], "unused_seats", "building"),
        "year_building", "unused_seats",
        "each year's building with the most unused seats",
    ),
    "worst_utilized_building_last": ReportJob(
        "narrow",
        lambda s: reports.building_unused_seats(s, "last"),
        "year_building", "unused_seats",
        lambda t: top_per_group(t, ["year"], "unused_seats", "building"),
        "year_building", "unused_seats",
        "each year's building whose last listed section leaves the most unused seats",
    ),
    "dept_season_gap": ReportJob(
        "wide",
        reports.department_term_totals,
        "dept_term", "unused_seats",
        lambda t: season_difference(t, ["dept"], "unused_seats"),
        "dept_gap", "delta",
        "Spring minus Fall unused seats per department and year",
    ),
    "course_season_gap": ReportJob(
        "narrow",
        reports.course_term_totals,
        "course_term", "enrolled",
        lambda t: season_difference(t, ["course"], "enrolled"),
        "course_gap", "delta",
        "Spring minus Fall enrollment per course title and year",
    ),
}

# Second stages over saved totals: (function of saved lines, report key shape, value column).
SAVED_JOBS: dict[str, tuple[Callable[[DataFrame], DataFrame], str, str]] = {
    "eng_change_from_saved": (from_saved.enrollment_change_from_saved, "span_dept", "delta"),
    "utilization_change_from_saved": (from_saved.utilization_change_from_saved, "span", "delta"),
    "worst_building_from_saved": (from_saved.worst_building_from_saved, "year_building", "unused_seats"),
    "dept_season_gap_from_saved": (from_saved.department_season_gap_from_saved, "dept_gap", "delta"),
    "course_season_gap_from_saved": (from_saved.course_season_gap_from_saved, "course_gap", "delta"),
}

LOAD_JOBS = {"load_wide_sections": "wide", "load_narrow_sections": "narrow"}
REJECT_JOBS = {"wide_line_rejects": WIDE_LAYOUT, "narrow_line_rejects": NARROW_LAYOUT}


def _sections(spark: SparkSession, layout: str, path: str, fmt: str) -> DataFrame:
    reader = read_wide_schedule if layout == "wide" else read_narrow_schedule
    return reader(spark, path, fmt)


def run_report(
    spark: SparkSession,
    name: str,
    input_path: str,
    output_path: str,
    totals_path: str | None = None,
    fmt: str = "parquet",
    single_file: bool = False,
) -> None:
    """Run report ``name``: save its totals to ``totals_path`` and its report to ``output_path``.

    ``totals_path`` defaults to ``<output_path>_totals``. Reports whose values
    are not integers are written as Parquet and save no totals text.
    """
    job = REPORT_JOBS[name]
    totals_path = totals_path or f"{output_path.rstrip('/')}_totals"
    text_totals = job.stage_shape is not None
    ensure_absent(spark, output_path, *([totals_path] if text_totals else []))
    totals = job.first_stage(_sections(spark, job.layout, input_path, fmt)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if text_totals:
            write_totals(totals, totals_path, job.stage_shape, job.stage_value, single_file)
        result = job.second_stage(totals)
        if job.report_shape is None:
            write_table(result, output_path)
        else:
            write_report(result, output_path, job.report_shape, job.report_value, single_file)
    finally:
        totals.unpersist()


def run_saved_report(
    spark: SparkSession, name: str, input_path: str, output_path: str, fmt: str = "text", single_file: bool = False
) -> None:
    """Run a second stage over saved totals: raw ``key<TAB>value`` text, or a stage lines table."""
    compute, shape, value = SAVED_JOBS[name]
    ensure_absent(spark, output_path)
    if fmt == "text":
        saved = read_text_lines(spark, input_path).select("line")
    else:
        saved = read_saved_lines(spark, input_path)
    write_report(compute(saved), output_path, shape, value, single_file)


def run_load(spark: SparkSession, name: str, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Parse an extract into the canonical section table (Parquet)."""
    ensure_absent(spark, output_path)
    write_table(_sections(spark, LOAD_JOBS[name], input_path, fmt), output_path)


def run_rejects(spark: SparkSession, name: str, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Write the lines of an extract that no report can use, apart from the report input."""
    ensure_absent(spark, output_path)
    lines = read_text_lines(spark, input_path) if fmt == "text" else read_lines(spark, input_path)
    write_table(line_rejects(lines, REJECT_JOBS[name]), output_path)


def job_names() -> list[str]:
    return sorted([*REPORT_JOBS, *SAVED_JOBS, *LOAD_JOBS, *REJECT_JOBS])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seatwise.plans.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("input", help="extract folder or file; for *_from_saved jobs, saved totals")
    parser.add_argument("output", help="output folder; must not exist")
    parser.add_argument("--totals", help="folder for saved first-stage totals (default <output>_totals)")
    parser.add_argument("--format", choices=["parquet", "text"], default=None,
                        help="input format (default parquet; text for *_from_saved jobs)")
    parser.add_argument("--single-file", action="store_true", help="write each text output as one file")
    args = parser.parse_args(argv)
    spark = build_session(f"seatwise-{args.job}")
    try:
        if args.job in REPORT_JOBS:
            run_report(spark, args.job, args.input, args.output, args.totals, args.format or "parquet", args.single_file)
        elif args.job in SAVED_JOBS:
            run_saved_report(spark, args.job, args.input, args.output, args.format or "text", args.single_file)
        elif args.job in LOAD_JOBS:
            run_load(spark, args.job, args.input, args.output, args.format or "parquet")
        else:
            run_rejects(spark, args.job, args.input, args.output, args.format or "parquet")
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
