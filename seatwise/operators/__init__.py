"""DataFrame operators: filters, derived columns, grouped totals and comparisons."""

from seatwise.operators.aggregates import (
    approx_distinct_by,
    enrollment_by_course_term,
    enrollment_by_year,
    fill_ratio_by,
    last_value_per_key,
    season_pivot,
    total_by,
    unused_seats_by_building,
    unused_seats_by_department_term,
    utilization_by_year,
)
from seatwise.operators.columns import (
    split_report_key,
    with_building,
    with_counts,
    with_report_key,
    with_term,
    with_unused_seats,
    with_utilization,
    with_year_span,
)
from seatwise.operators.compare import (
    expand_year_spans,
    pair_consecutive_years,
    season_difference,
    top_per_group,
    year_over_year_delta,
    year_runs,
)
from seatwise.operators.filters import (
    filter_department,
    filter_has_year,
    filter_known_building,
    filter_known_location,
    filter_known_semester,
    filter_multi_term_groups,
    filter_nonempty_enrollment,
    filter_nonnegative_enrollment,
    filter_nonzero_capacity,
    filter_signed_counts,
    filter_unsigned_counts,
)

__all__ = [
    "approx_distinct_by",
    "enrollment_by_course_term",
    "enrollment_by_year",
    "expand_year_spans",
    "fill_ratio_by",
    "filter_department",
    "filter_has_year",
    "filter_known_building",
    "filter_known_location",
    "filter_known_semester",
    "filter_multi_term_groups",
    "filter_nonempty_enrollment",
    "filter_nonnegative_enrollment",
    "filter_nonzero_capacity",
    "filter_signed_counts",
    "filter_unsigned_counts",
    "last_value_per_key",
    "pair_consecutive_years",
    "season_difference",
    "season_pivot",
    "split_report_key",
    "top_per_group",
    "total_by",
    "unused_seats_by_building",
    "unused_seats_by_department_term",
    "utilization_by_year",
    "with_building",
    "with_counts",
    "with_report_key",
    "with_term",
    "with_unused_seats",
    "with_utilization",
    "with_year_span",
    "year_over_year_delta",
    "year_runs",
]
