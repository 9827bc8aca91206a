"""Scalar column expressions: field access, count validation, season, year, building, keys."""

from seatwise.functions.fields import (
    building_of,
    fill_ratio,
    integer_divide,
    season_of,
    signed_int,
    signed_long,
    truncated_utilization,
    unsigned_int,
    unused_seats,
    year_of,
)
from seatwise.functions.keys import report_key, report_key_parts

__all__ = [
    "building_of",
    "fill_ratio",
    "integer_divide",
    "report_key",
    "report_key_parts",
    "season_of",
    "signed_int",
    "signed_long",
    "truncated_utilization",
    "unsigned_int",
    "unused_seats",
    "year_of",
]
