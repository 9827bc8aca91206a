"""Sources and sinks: schedule extracts, saved stage totals, text reports and Parquet tables."""

from seatwise.sources.extract import (
    line_rejects,
    narrow_sections,
    parse_sections,
    read_lines,
    read_narrow_schedule,
    read_text_lines,
    read_wide_schedule,
    wide_sections,
)
from seatwise.sources.layouts import NARROW_LAYOUT, SECTION_SCHEMA, WIDE_LAYOUT
from seatwise.sources.saved import (
    parse_saved_lines,
    read_saved_lines,
    read_totals,
    saved_line_rejects,
    stage_totals,
)
from seatwise.sources.sinks import (
    OutputExistsError,
    ensure_absent,
    render_lines,
    report_lines,
    sort_report,
    write_report,
    write_table,
    write_totals,
)

__all__ = [
    "NARROW_LAYOUT",
    "OutputExistsError",
    "SECTION_SCHEMA",
    "WIDE_LAYOUT",
    "ensure_absent",
    "line_rejects",
    "narrow_sections",
    "parse_saved_lines",
    "parse_sections",
    "read_lines",
    "read_narrow_schedule",
    "read_saved_lines",
    "read_text_lines",
    "read_totals",
    "read_wide_schedule",
    "render_lines",
    "report_lines",
    "saved_line_rejects",
    "sort_report",
    "stage_totals",
    "wide_sections",
    "write_report",
    "write_table",
    "write_totals",
]
