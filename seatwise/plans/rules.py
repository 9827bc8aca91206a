"""Row rules of each report family, applied to the canonical section table.

The reports validate differently, and that changes their results, so no
cleaning step is shared between them:

=================  ================================================  ===============
rules              rows kept                                         counts
=================  ================================================  ===============
enrollment         semester not ``Unknown``, a year; optionally one  enrolled unsigned
                   department (exact)
utilization        semester not ``Unknown``, a year, capacity not 0  both unsigned
building           semester not ``Unknown``, whole location not      both unsigned
                   ``Unknown``/``Arr Arr``, a year
department_gap     a year, building not unknown/arr in any case      both signed
course_gap         a year, building not unknown/arr in any case,     enrolled signed
                   enrollment at least 0
=================  ================================================  ===============

Filters come first and cheapest first (an exact department match before any
parsing of counts), then the typed count columns are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwise.operators.columns import with_counts, with_unused_seats, with_utilization
from seatwise.operators.filters import (
    filter_department,
    filter_has_year,
    filter_known_building,
    filter_known_location,
    filter_known_semester,
    filter_nonnegative_enrollment,
    filter_nonzero_capacity,
    filter_signed_counts,
    filter_unsigned_counts,
)


def enrollment_rows(sections: DataFrame, dept: str | None = "ENG") -> DataFrame:
    """Rows behind the enrollment-change reports, with INT ``enrolled``.

    ``dept=None`` keeps every department, each exactly as written.
    """
    rows = sections if dept is None else filter_department(sections, dept)
    rows = filter_has_year(filter_unsigned_counts(filter_known_semester(rows), ["enrolled_raw"]))
    return with_counts(rows, "unsigned", ("enrolled",))


def utilization_rows(sections: DataFrame) -> DataFrame:
    """Rows behind the utilization reports, with ``enrolled``, ``capacity`` and ``utilization``."""
    rows = filter_known_semester(sections)
    rows = filter_has_year(filter_unsigned_counts(rows, ["enrolled_raw", "capacity_raw"]))
    rows = filter_nonzero_capacity(with_counts(rows, "unsigned"))
    return with_utilization(rows)


def building_rows(sections: DataFrame) -> DataFrame:
    """Rows behind the worst-building reports, with counts and ``unused_seats``."""
    rows = filter_known_location(filter_known_semester(sections))
    rows = filter_has_year(filter_unsigned_counts(rows, ["enrolled_raw", "capacity_raw"]))
    return with_unused_seats(with_counts(rows, "unsigned"))


def department_gap_rows(sections: DataFrame) -> DataFrame:
    """Rows behind the department season-gap reports, with signed counts and ``unused_seats``."""
    rows = filter_known_building(filter_has_year(sections))
    rows = filter_signed_counts(rows, ["enrolled_raw", "capacity_raw"])
    return with_unused_seats(with_counts(rows, "signed"))


def course_gap_rows(sections: DataFrame) -> DataFrame:
    """Rows behind the course season-gap reports, with a signed, non-negative ``enrolled``."""
    rows = filter_known_building(filter_has_year(sections))
    rows = with_counts(filter_signed_counts(rows, ["enrolled_raw"]), "signed", ("enrolled",))
    return filter_nonnegative_enrollment(rows)
