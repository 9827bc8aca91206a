"""Text keys of saved stage totals and final reports.

Saved totals and reports are ``key<TAB>value`` lines whose key packs several
dimensions into one string. Inside the engine the dimensions stay separate
typed columns; keys are rendered only at a sink (:func:`report_key`) and split
again only when saved text is read back (:func:`report_key_parts`).

Key shapes, by name:

============  ================================  =====================
shape         rendered key                      dimension columns
============  ================================  =====================
year_dept     ``{year} {dept}``                 dept, year
span_dept     ``{year_from}-{year_to} {dept}``  dept, year_from, year_to
year          ``{year}``                        year
span          ``{year_from}-{year_to}``         year_from, year_to
year_building ``{year}_{building}``             year, building
dept_term     ``{dept}_{season} {year}``        dept, season, year
dept_gap      ``{dept}_{year}_Spring-Fall``     dept, year
course_term   ``{course}_{season} {year}``      course, season, year
course_gap    ``{course}_{year}_Spring-Fall``   course, year
============  ================================  =====================

Names may themselves contain ``_`` or spaces, so splitting anchors on the
parts that cannot: the ASCII-digit year and the season, which holds neither
a space nor an underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.fields import unsigned_int

GAP_SUFFIX = "_Spring-Fall"


def _s(name: str) -> Column:
    return F.col(name).cast("string")


def report_key(shape: str) -> Column:
    """Render the dimension columns of ``shape`` as one key string.

    ``concat`` keeps ``NULL`` propagation: a missing dimension gives a
    ``NULL`` key rather than a silently shortened one.
    """
    parts = {
        "year_dept": [_s("year"), F.lit(" "), _s("dept")],
        "span_dept": [_s("year_from"), F.lit("-"), _s("year_to"), F.lit(" "), _s("dept")],
        "year": [_s("year")],
        "span": [_s("year_from"), F.lit("-"), _s("year_to")],
        "year_building": [_s("year"), F.lit("_"), _s("building")],
        "dept_term": [_s("dept"), F.lit("_"), _s("season"), F.lit(" "), _s("year")],
        "dept_gap": [_s("dept"), F.lit("_"), _s("year"), F.lit(GAP_SUFFIX)],
        "course_term": [_s("course"), F.lit("_"), _s("season"), F.lit(" "), _s("year")],
        "course_gap": [_s("course"), F.lit("_"), _s("year"), F.lit(GAP_SUFFIX)],
    }
    if shape not in parts:
        raise ValueError(f"unknown key shape {shape!r}; expected one of {sorted(parts)}")
    return F.concat(*parts[shape])


# Anchored patterns for reading keys back. ``(?s)`` lets names hold any character.
KEY_PATTERNS = {
    # year before the first space, the department after it
    "year_dept": (r"(?s)^([0-9]+) (.*)\z", ["year", "dept"]),
    "year": (r"^([0-9]+)\z", ["year"]),
    # year before the first underscore, the building after it
    "year_building": (r"(?s)^([0-9]+)_(.*)\z", ["year", "building"]),
    # name before the last underscore; then season, one space, year
    "dept_term": (r"(?s)^(.*)_([^_ ]+) ([0-9]+)\z", ["dept", "season", "year"]),
    "course_term": (r"(?s)^(.*)_([^_ ]+) ([0-9]+)\z", ["course", "season", "year"]),
}


def report_key_parts(key: Column | str, shape: str) -> dict[str, Column]:
    """Columns recovered from a saved key of ``shape``; all ``NULL`` when it does not match.

    ``year`` comes back as INT (``NULL`` beyond the INT range), the other parts
    as exact text.
    """
    if shape not in KEY_PATTERNS:
        raise ValueError(f"cannot split key shape {shape!r}; expected one of {sorted(KEY_PATTERNS)}")
    pattern, names = KEY_PATTERNS[shape]
    k = F.col(key) if isinstance(key, str) else key
    ok = k.rlike(pattern)
    out: dict[str, Column] = {}
    for i, name in enumerate(names, start=1):
        part = F.when(ok, F.regexp_extract(k, pattern, i))
        out[name] = unsigned_int(part) if name == "year" else part
    return out
