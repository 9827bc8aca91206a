"""Small building blocks for column expressions over texts and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of characters other than space and the control characters \\t to \\r.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def document_key(id_: Column, text: Column) -> Column:
    """What tells a document from others even where ids are null or shared: its id and a hash of its text. Keys can be joined with ``==``."""
    return F.struct(id_.alias("id"), F.xxhash64(text).alias("text"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
