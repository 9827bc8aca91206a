"""The two comma-separated schedule layouts and the canonical section table.

A layout is an explicit all-text schema: field ``i`` of a plain comma split
of a line is column ``i`` of the layout, always ``STRING``. Reports read only
six of those fields; the rest are named so the layout documents the file.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Wide layout: one line per class section, with the department code.
WIDE_LAYOUT = _text(
    "term_code", "class_nbr", "section", "semester", "dept", "location",
    "days", "times", "instructor", "enrolled_raw", "capacity_raw",
)

# Narrow layout: one line per class section, with the course title.
NARROW_LAYOUT = _text(
    "class_nbr", "semester", "location", "days", "times", "instructor",
    "course", "enrolled_raw", "capacity_raw",
)

LAYOUTS = {"wide": WIDE_LAYOUT, "narrow": NARROW_LAYOUT}

# Raw fields every section row carries; a layout without one leaves it NULL.
SECTION_FIELDS = ("semester", "dept", "location", "course", "enrolled_raw", "capacity_raw")

# Schema of a loaded extract: one row per line of one load of one file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The canonical section table both layouts parse into.
SECTION_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        *[T.StructField(n, T.StringType(), True) for n in SECTION_FIELDS],
        T.StructField("season", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("building", T.StringType(), True),
    ]
)


def field_positions(layout: T.StructType) -> dict[str, int]:
    """Zero-based position of every section field the layout carries."""
    names = layout.fieldNames()
    return {n: names.index(n) for n in SECTION_FIELDS if n in names}
