"""Named queries over a folder of extract tables.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir`` (``wide_lines``, ``narrow_lines``, ``stage_lines``) and
returns a lazy DataFrame with the documented columns. They are the catalog of
what the library computes; the underlying DataFrame-level functions in
:mod:`seatwise.plans.reports` and friends accept any section table, for
example one parsed from raw text files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans import conflicts, forecast, from_saved, history, linkage, occupancy, planning_groups, quality, reports, restatements, section_sizes, titles
from seatwise.session import fresh_folder
from seatwise.sources.sinks import report_lines, write_table
from seatwise.sources.extract import department_lines, line_rejects, narrow_sections, parse_sections, read_lines, wide_sections
from seatwise.sources.layouts import LAYOUTS, NARROW_LAYOUT, WIDE_LAYOUT
from seatwise.sources.saved import read_saved_lines, saved_line_rejects


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def wide_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "wide_lines"))


def narrow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "narrow_lines"))


def stage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_saved_lines(spark, table_path(tables_dir, "stage_lines"))


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_sections(wide_lines(spark, tables_dir))


def _wide_department(spark: SparkSession, tables_dir: str, dept: str) -> DataFrame:
    return wide_sections(department_lines(wide_lines(spark, tables_dir), dept))


def _narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return narrow_sections(narrow_lines(spark, tables_dir))


# Loading and quarantine ------------------------------------------------------------------


def load_wide_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide extract as canonical section rows, one per line, raw text kept."""
    return _wide(spark, tables_dir)


def load_narrow_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow extract as canonical section rows, one per line, raw text kept."""
    return _narrow(spark, tables_dir)


def wide_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide lines no report can use (no year, or no valid enrollment), as given."""
    return line_rejects(wide_lines(spark, tables_dir), WIDE_LAYOUT)


def narrow_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrow lines no report can use (no year, or no valid enrollment), as given."""
    return line_rejects(narrow_lines(spark, tables_dir), NARROW_LAYOUT)


def repeated_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines delivered more than once, with their number of copies, for both layouts."""
    return quality.repeated_rows(wide_lines(spark, tables_dir), narrow_lines(spark, tables_dir))


def write_current_lines(spark: SparkSession, tables_dir: str, output_dir: str, moment: dt.datetime | None = None) -> None:
    """Write both extracts' current lines under ``output_dir``, as tables that every report here can read.

    With a ``moment``, the lines are those that were current then, so reports can be run again as of any time.
    """
    for name, lines in (("wide_lines", wide_lines), ("narrow_lines", narrow_lines)):
        read = lines(spark, tables_dir)
        write_table(quality.current_lines(read) if moment is None else history.lines_as_of(read, moment), table_path(output_dir, name))


def current_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's newest delivery with every line once, for both layouts, written as report input and read back."""
    current = fresh_folder(spark, "current_extract_lines")
    write_current_lines(spark, tables_dir, current)
    columns = ["layout", "file_name", "line_no", "batch_id", "loaded_at", "line"]
    wide = wide_lines(spark, current).withColumn("layout", F.lit("wide"))
    narrow = narrow_lines(spark, current).withColumn("layout", F.lit("narrow"))
    return wide.select(*columns).unionByName(narrow.select(*columns))


def section_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each extract line over the deliveries of its file, for both layouts."""
    columns = ["layout", "file_name", "line_no", "batch_id", "valid_from", "valid_to", "line"]
    wide = history.line_versions(wide_lines(spark, tables_dir)).withColumn("layout", F.lit("wide"))
    narrow = history.line_versions(narrow_lines(spark, tables_dir)).withColumn("layout", F.lit("narrow"))
    return wide.select(*columns).unionByName(narrow.select(*columns))


def extract_layout_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections, enrollment and capacity of the wide and the narrow extract per year, season and building."""
    return quality.layout_comparison(_wide(spark, tables_dir), _narrow(spark, tables_dir))


def report_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: extract lines read, kept and dropped, and why they were dropped."""
    return quality.row_accounting(wide_lines(spark, tables_dir), narrow_lines(spark, tables_dir))


# First-stage totals ----------------------------------------------------------------------


def dept_enrollment_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment per department (as written) and calendar year, ENG-report rules."""
    return reports.department_enrollment_by_year(_wide(spark, tables_dir), None)


def eng_enrollment_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ENG enrollment per calendar year: the first stage of the ENG change report."""
    return reports.department_enrollment_by_year(_wide_department(spark, tables_dir, "ENG"), "ENG")


def utilization_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed truncated seat utilization per year."""
    return reports.seat_utilization_by_year(_narrow(spark, tables_dir), "truncated")


def utilization_ratio_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat fill ratio per year: 100 x total enrolled / total capacity."""
    return reports.seat_utilization_by_year(_narrow(spark, tables_dir), "ratio")


def unused_seats_by_building_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused seats per year and building, summed over sections."""
    return reports.building_unused_seats(_narrow(spark, tables_dir), "sum")


def last_unused_seats_by_building_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused seats of the last listed section per year and building."""
    return reports.building_unused_seats(_narrow(spark, tables_dir), "last")


def unused_seats_by_dept_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused seats per department, year and season (as written)."""
    return reports.department_term_totals(_wide(spark, tables_dir))


def enrollment_by_course_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment per course title, year and season (as written)."""
    return reports.course_term_totals(_narrow(spark, tables_dir))


# Reports ----------------------------------------------------------------------------------------


def eng_enrollment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ENG enrollment change between consecutive years."""
    return reports.department_enrollment_change(_wide_department(spark, tables_dir, "ENG"), "ENG")


def seat_utilization_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of summed truncated utilization between consecutive years."""
    return reports.seat_utilization_change(_narrow(spark, tables_dir), "truncated")


def seat_utilization_ratio_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the yearly seat fill ratio between consecutive years."""
    return reports.seat_utilization_change(_narrow(spark, tables_dir), "ratio")


def worst_utilized_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's building with the most unused seats summed over its sections."""
    return reports.worst_utilized_building(_narrow(spark, tables_dir), "sum")


def worst_utilized_building_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's building whose last listed section leaves the most unused seats."""
    return reports.worst_utilized_building(_narrow(spark, tables_dir), "last")


def dept_season_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring minus Fall unused seats per department and year."""
    return reports.department_season_gap(_wide(spark, tables_dir))


def course_season_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring minus Fall enrollment per course title and year."""
    return reports.course_season_gap(_narrow(spark, tables_dir))


# Variants and intermediate relations --------------------------------------------------------


def eng_consecutive_year_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ENG yearly totals of each consecutive-year pair, side by side."""
    return reports.consecutive_year_pairs(_wide_department(spark, tables_dir, "ENG"), "ENG")


def eng_year_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ENG yearly total in both two-year spans it belongs to."""
    return reports.year_spans(_wide_department(spark, tables_dir, "ENG"), "ENG")


def all_dept_enrollment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment change between consecutive years for every department."""
    return reports.department_enrollment_change(_wide(spark, tables_dir), None)


def dept_year_utilization_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat fill ratio per department and year, utilization-report rules."""
    return reports.department_fill_ratio(_wide(spark, tables_dir))


def dept_term_utilization_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat fill ratio per department, year and season, utilization-report rules."""
    return reports.department_term_fill_ratio(_wide(spark, tables_dir))


def building_year_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of consecutive years with usable sections, per building."""
    return reports.building_year_runs(_narrow(spark, tables_dir))


def late_loaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout and semester year: lines loaded in a later calendar year, and the largest lag."""
    return quality.late_loaded_lines(wide_lines(spark, tables_dir), narrow_lines(spark, tables_dir))


def dept_year_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of consecutive years with enrollment, per department."""
    return reports.department_year_runs(_wide(spark, tables_dir))


def dept_year_season_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused seats per department and year spread over the four seasons."""
    return reports.department_season_pivot(_wide(spark, tables_dir))


def dept_enrollment_season_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring minus Fall enrollment per department and year, season-gap rules."""
    return reports.department_season_gap(_wide(spark, tables_dir), "enrolled")


def building_year_utilization_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat fill ratio per building and year, worst-building rules."""
    return reports.building_fill_ratio(_narrow(spark, tables_dir))


def course_enrollment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment change per course title between consecutive years."""
    return reports.course_enrollment_change(_narrow(spark, tables_dir))


def building_term_unused(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused seats per building, year and season (as written), worst-building rules."""
    return reports.building_term_unused_seats(_narrow(spark, tables_dir))


def building_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most students in each building at one moment of the teaching week, per year and season."""
    lines = narrow_lines(spark, tables_dir)
    return occupancy.peak_occupancy(parse_sections(lines, NARROW_LAYOUT, more_fields=("days", "times")))


def _current_sections(spark: SparkSession, tables_dir: str, layout: str, more_fields: tuple[str, ...]) -> DataFrame:
    """Sections of one layout's current lines, with further fields as text."""
    read = {"wide": wide_lines, "narrow": narrow_lines}[layout]
    return parse_sections(quality.current_lines(read(spark, tables_dir)), LAYOUTS[layout], keep_line=True, more_fields=more_fields)


def instructor_time_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instructors with two overlapping meetings in different rooms of one term."""
    return conflicts.instructor_time_conflicts(
        _current_sections(spark, tables_dir, "wide", ("class_nbr", "days", "times", "instructor"))
    )


def _linkable_sections(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Both extracts' linkable sections."""
    fields = ("class_nbr", "days", "times", "instructor")
    return [linkage.linkable_sections(_current_sections(spark, tables_dir, layout, fields)) for layout in ("wide", "narrow")]


def layout_section_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections of the wide extract with their records in the narrow one, which numbers them differently."""
    return linkage.section_links(*_linkable_sections(spark, tables_dir))


def layout_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract: sections that can be linked, and how many of them have no record in the other."""
    wide, narrow = _linkable_sections(spark, tables_dir)
    return linkage.link_summary(wide, narrow, linkage.section_links(wide, narrow))


def departments_sharing_instructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of departments that share instructors in a term, directly or through others."""
    return planning_groups.departments_sharing_instructors(_current_sections(spark, tables_dir, "wide", ("instructor",)))


def section_size_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections whose enrollment is far from the usual size of their course."""
    return section_sizes.section_size_outliers(_current_sections(spark, tables_dir, "narrow", ("class_nbr",)))


def section_enrollment_forecast(spark: SparkSession, tables_dir: str, first_year: int = 2020) -> DataFrame:
    """Enrollment of each section from ``first_year`` on, forecast from earlier years; what was learned is saved first."""
    sections = _current_sections(spark, tables_dir, "narrow", ())
    learned = table_path(fresh_folder(spark, "section_enrollment_forecast"), "fill_shares")
    write_table(forecast.learn_fill_shares(sections, first_year), learned)
    return forecast.forecast_enrollment(sections, spark.read.parquet(learned), first_year)


def enrollment_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment by department, building and year with all subtotals."""
    return reports.enrollment_subtotals(_wide(spark, tables_dir))


def frequent_courses_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course titles that make up at least 1% of a year's sections."""
    return reports.frequent_courses_by_year(_narrow(spark, tables_dir))


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of the five published reports that change once files loaded again count once."""
    current = fresh_folder(spark, "restated_lines")
    write_current_lines(spark, tables_dir, current)
    delivered, restated = ({"wide": _wide(spark, folder), "narrow": _narrow(spark, folder)} for folder in (tables_dir, current))
    return restatements.report_restatements(delivered, restated)


def write_restated_reports(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Write the five published reports over the current extract lines, as key-sorted text."""
    current = fresh_folder(spark, "restated_lines")
    write_current_lines(spark, tables_dir, current)
    restatements.write_published_reports(spark, {layout: table_path(current, f"{layout}_lines") for layout in LAYOUTS}, output_dir)


def course_fill_ratio_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each course's seat fill ratio between consecutive years, utilization-report rules."""
    return reports.course_fill_ratio_change(_narrow(spark, tables_dir))


def median_section_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of sections and approximate median enrollment per department and year."""
    return reports.median_section_size(_wide(spark, tables_dir))


def similar_course_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of course titles that differ by one or two characters, with their numbers of lines."""
    return titles.similar_course_titles(_narrow(spark, tables_dir))


def course_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact course titles that differ only in letter case or surrounding spaces, with line counts."""
    return quality.course_title_variants(_narrow(spark, tables_dir))


def approx_distinct_courses_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct course titles per year."""
    return reports.distinct_courses_by_year(_narrow(spark, tables_dir))


def replay_dept_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved department season totals against the same totals recomputed from the extract."""
    return quality.replay_term_totals(stage_lines(spark, tables_dir), _wide(spark, tables_dir))


# Saved stage totals -----------------------------------------------------------------------


def parse_saved_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved stage lines that parse, as typed rows with their location."""
    return from_saved.saved_rows(stage_lines(spark, tables_dir))


def saved_totals_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved stage lines that do not parse, with their location."""
    return saved_line_rejects(stage_lines(spark, tables_dir))


def saved_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved totals that appeared, vanished or changed from one run of a stage to its next."""
    return from_saved.saved_run_changes(stage_lines(spark, tables_dir))


def eng_change_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment change per department from saved yearly totals."""
    return from_saved.enrollment_change_from_saved(stage_lines(spark, tables_dir))


def utilization_change_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utilization change from saved yearly totals."""
    return from_saved.utilization_change_from_saved(stage_lines(spark, tables_dir))


def worst_building_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's top building from saved per-building totals."""
    return from_saved.worst_building_from_saved(stage_lines(spark, tables_dir))


def dept_season_gap_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring minus Fall unused seats from saved department season totals."""
    return from_saved.department_season_gap_from_saved(stage_lines(spark, tables_dir))


def course_season_gap_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring minus Fall enrollment from saved course season totals."""
    return from_saved.course_season_gap_from_saved(stage_lines(spark, tables_dir))


# Rendered text ----------------------------------------------------------------------------


def eng_year_totals_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ENG yearly totals as ``{year} ENG<TAB>total`` lines in key order."""
    totals = reports.department_enrollment_by_year(_wide_department(spark, tables_dir, "ENG"), "ENG")
    return report_lines(totals, "year_dept", "enrolled")


def dept_term_totals_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department season totals as ``{dept}_{season} {year}<TAB>seats`` lines."""
    return report_lines(reports.department_term_totals(_wide(spark, tables_dir)), "dept_term", "unused_seats")


def course_term_totals_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course season totals as ``{course}_{season} {year}<TAB>total`` lines."""
    return report_lines(reports.course_term_totals(_narrow(spark, tables_dir)), "course_term", "enrolled")


def year_utilization_totals_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly summed utilization as ``{year}<TAB>total`` lines."""
    return report_lines(reports.seat_utilization_by_year(_narrow(spark, tables_dir)), "year", "utilization")


def building_year_totals_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-building yearly unused seats as ``{year}_{building}<TAB>seats`` lines."""
    totals = reports.building_unused_seats(_narrow(spark, tables_dir), "sum")
    return report_lines(totals, "year_building", "unused_seats")


def eng_change_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ENG change report as ``{y}-{y+1} ENG<TAB>delta`` lines."""
    return report_lines(eng_enrollment_change(spark, tables_dir), "span_dept", "delta")


def utilization_change_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The utilization change report as ``{y}-{y+1}<TAB>delta`` lines."""
    return report_lines(seat_utilization_change(spark, tables_dir), "span", "delta")


def worst_building_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The worst-building report as ``{year}_{building}<TAB>seats`` lines."""
    return report_lines(worst_utilized_building(spark, tables_dir), "year_building", "unused_seats")


def dept_season_gap_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department season-gap report as ``{dept}_{year}_Spring-Fall<TAB>delta`` lines."""
    return report_lines(dept_season_gap(spark, tables_dir), "dept_gap", "delta")


def course_season_gap_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The course season-gap report as ``{course}_{year}_Spring-Fall<TAB>delta`` lines."""
    return report_lines(course_season_gap(spark, tables_dir), "course_gap", "delta")

