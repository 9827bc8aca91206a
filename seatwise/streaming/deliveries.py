"""Department season totals in which a file that is delivered again replaces its older lines.

The plain running totals count every line that arrives. Here Spark's state store keeps, per file, its
newest delivery with that delivery's lines. Lines of a newer delivery end the old ones, wherever the
stream is cut into micro-batches, and lines of an older delivery that arrive late change nothing. What is emitted
are each file's own totals, so the department totals are a sum over the newest values of all files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seatwise.functions.fields import signed_int, unused_seats
from seatwise.operators.filters import UNKNOWN_BUILDINGS
from seatwise.sources.extract import parse_sections
from seatwise.sources.layouts import WIDE_LAYOUT

TERM = ["dept", "year", "season"]
FILE_TOTALS = "file_name string, dept string, year int, season string, unused_seats bigint, sections bigint"
_LINES = pa.schema([("line_no", pa.int64()), ("line", pa.string()), ("dept", pa.string()), ("year", pa.int64()),
                    ("season", pa.string()), ("unused_seats", pa.int64())])


def _measured(lines: DataFrame) -> DataFrame:
    """Every line with its term and unused seats; ``unused_seats`` is null for lines that the season-gap rules drop."""
    sections = parse_sections(lines, WIDE_LAYOUT, carry=("loaded_at", "line"))
    counts = F.col("year").isNotNull() & ~F.lower("building").isin(*UNKNOWN_BUILDINGS)
    return sections.select(
        "file_name", F.unix_micros("loaded_at").alias("loaded_at"), "batch_id", F.col("line_no").cast("bigint").alias("line_no"), "line",
        "dept", F.col("year").cast("bigint").alias("year"), "season",
        F.when(counts, unused_seats(signed_int("capacity_raw"), signed_int("enrolled_raw"))).alias("unused_seats"),
    )


def _packed(lines: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(lines, _LINES, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _LINES, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_all().to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)


def _totals(lines: pd.DataFrame) -> pd.DataFrame:
    counted = lines[lines["unused_seats"].notna()]
    return counted.groupby(TERM, dropna=False)["unused_seats"].agg(unused_seats="sum", sections="size")


def _replace_lines(key: tuple[str], arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring one file's state up to date and emit its totals that changed; a total without lines becomes 0."""
    rows = pd.concat(arrived, ignore_index=True)
    held, before = None, pd.DataFrame(columns=_LINES.names)
    if state.exists:
        *held, packed = state.get
        held, before = tuple(held), _unpacked(packed)
    newest = rows[["loaded_at", "batch_id"]].sort_values(["loaded_at", "batch_id"]).iloc[-1]
    newest = (int(newest["loaded_at"]), int(newest["batch_id"]))
    if held is not None and newest < held:
        return
    rows = rows[(rows["loaded_at"] == newest[0]) & (rows["batch_id"] == newest[1])][_LINES.names]
    rows = rows.astype({"line_no": "Int64", "year": "Int64", "unused_seats": "Int64"})
    lines = pd.concat([before, rows]) if newest == held else rows
    lines = lines.sort_values(["line_no", "line"]).drop_duplicates("line_no", keep="last")  # text order is byte order
    state.update((*newest, _packed(lines)))

    old, new = _totals(before), _totals(lines)
    both = new.reindex(new.index.union(old.index), fill_value=0)
    changed = both[(both != old.reindex(both.index, fill_value=-1)).any(axis=1)]
    if len(changed):
        yield changed.reset_index().assign(file_name=key[0])[["file_name", *TERM, "unused_seats", "sections"]]


def file_term_totals(lines: DataFrame) -> DataFrame:
    """Streaming ``file_name, dept, year, season, unused_seats, sections``: each file's totals over its newest delivery, when they change.

    ``lines`` are wide-layout lines with load batch and time. One task holds the lines of one file at a time.
    """
    return _measured(lines).groupBy("file_name").applyInPandasWithState(
        _replace_lines, FILE_TOTALS, "loaded_at bigint, batch_id bigint, lines binary", "update", GroupStateTimeout.NoTimeout
    )


def term_totals(file_totals: DataFrame) -> DataFrame:
    """``dept, year, season, unused_seats`` from the newest totals of every file."""
    return file_totals.filter(F.col("sections") > 0).groupBy(*TERM).agg(F.sum("unused_seats").alias("unused_seats"))
