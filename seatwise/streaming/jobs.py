"""Long-running and scheduled jobs: running totals, quarantine, batch-by-batch season gap.

Usage::

    python -m seatwise.streaming.jobs totals <kind> <source_folder> <work_folder> [--every "5 minutes"] [--max-files N]
    python -m seatwise.streaming.jobs compact <kind> <work_folder>
    python -m seatwise.streaming.jobs quarantine <source_folder> <work_folder> [--every "5 minutes"]
    python -m seatwise.streaming.jobs season-gap <lines_table> <state_folder> [--max-batches N]

``<source_folder>`` receives extract files (Parquet lines tables) over time.
Without ``--every`` a streaming job processes what has arrived and stops, so
it can be scheduled; with it, it keeps running. Restarting with the same
``<work_folder>`` resumes from the checkpoint. Kinds of running totals:
``eng_enrollment_by_year``, ``dept_term_unused``, ``building_year_unused``,
``course_term_enrollment`` and ``file_term_unused``, in which a file that is
delivered again replaces its older lines.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seatwise.plans import reports
from seatwise.session import build_session
from seatwise.sources.extract import department_lines, line_rejects, narrow_sections, read_lines, wide_sections
from seatwise.sources.layouts import WIDE_LAYOUT
from seatwise.streaming.deliveries import FILE_TOTALS, file_term_totals
from seatwise.streaming.incremental import apply_batches
from seatwise.streaming.running import (
    compact_running_totals,
    extract_stream,
    start_quarantine,
    start_running_totals,
)


@dataclass(frozen=True)
class RunningTotals:
    """A grouped total kept current over a stream of extract lines."""

    table: str
    totals: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    values: tuple[str, ...]
    schema: T.StructType


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}


def _schema(ddl: str) -> T.StructType:
    # "name type, name type" with the three types these totals use.
    pairs = [part.split() for part in ddl.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in pairs])


RUNNING_TOTALS: dict[str, RunningTotals] = {
    "eng_enrollment_by_year": RunningTotals(
        "wide_lines",
        lambda lines: reports.department_enrollment_by_year(wide_sections(department_lines(lines, "ENG")), "ENG"),
        ("dept", "year"), ("enrolled",),
        _schema("dept string, year int, enrolled bigint"),
    ),
    "dept_term_unused": RunningTotals(
        "wide_lines",
        lambda lines: reports.department_term_totals(wide_sections(lines)),
        ("dept", "year", "season"), ("unused_seats",),
        _schema("dept string, year int, season string, unused_seats bigint"),
    ),
    "building_year_unused": RunningTotals(
        "narrow_lines",
        lambda lines: reports.building_unused_seats(narrow_sections(lines), "sum"),
        ("year", "building"), ("unused_seats",),
        _schema("year int, building string, unused_seats bigint"),
    ),
    "course_term_enrollment": RunningTotals(
        "narrow_lines",
        lambda lines: reports.course_term_totals(narrow_sections(lines)),
        ("course", "year", "season"), ("enrolled",),
        _schema("course string, year int, season string, enrolled bigint"),
    ),
    "file_term_unused": RunningTotals(
        "wide_lines", file_term_totals, ("file_name", "dept", "year", "season"), ("unused_seats", "sections"), _schema(FILE_TOTALS)
    ),
}


def start_totals(
    spark: SparkSession, kind: str, source: str, work_dir: str, every: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start (or resume) the running totals ``kind`` over extract files arriving in ``source``."""
    spec = RUNNING_TOTALS[kind]
    totals = spec.totals(extract_stream(spark, source, max_files_per_trigger))
    return start_running_totals(totals, work_dir, available_now=every is None, processing_time=every)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seatwise.streaming.jobs", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    totals = sub.add_parser("totals", help="keep running totals current")
    totals.add_argument("kind", choices=sorted(RUNNING_TOTALS))
    totals.add_argument("source")
    totals.add_argument("work")
    totals.add_argument("--every", help="trigger interval, such as '5 minutes'; default: process what arrived, then stop")
    totals.add_argument("--max-files", type=int, help="at most this many new files per micro-batch")
    compact = sub.add_parser("compact", help="fold a totals changelog into a snapshot")
    compact.add_argument("kind", choices=sorted(RUNNING_TOTALS))
    compact.add_argument("work")
    quarantine = sub.add_parser("quarantine", help="append unusable wide lines to a quarantine sink")
    quarantine.add_argument("source")
    quarantine.add_argument("work")
    quarantine.add_argument("--every")
    gap = sub.add_parser("season-gap", help="apply pending load batches to the department season gap")
    gap.add_argument("lines")
    gap.add_argument("state")
    gap.add_argument("--max-batches", type=int)
    args = parser.parse_args(argv)

    spark = build_session(f"seatwise-{args.command}")
    try:
        if args.command == "totals":
            start_totals(spark, args.kind, args.source, args.work, args.every, args.max_files).awaitTermination()
        elif args.command == "compact":
            spec = RUNNING_TOTALS[args.kind]
            compact_running_totals(spark, args.work, spec.keys, spec.values, spec.schema)
        elif args.command == "quarantine":
            lines = extract_stream(spark, args.source)
            query = start_quarantine(
                line_rejects(lines, WIDE_LAYOUT), args.work, available_now=args.every is None, processing_time=args.every
            )
            query.awaitTermination()
        else:
            apply_batches(spark, read_lines(spark, args.lines), args.state, args.max_batches)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
