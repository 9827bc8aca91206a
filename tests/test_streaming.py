"""Streaming totals, the quarantine stream and the incremental season gap survive stops.

Extract files arrive in stages into a source folder; each stage runs the
stream to completion and stops, the next one resumes from the checkpoint.
The end result must equal the batch report over all rows, with nothing lost
and nothing counted twice. The rows are the small hand-made fixture spread
over several load batches and files, odd lines included.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

import fixtures
from seatwise.plans import reports
from seatwise.sources.extract import wide_sections
from seatwise.streaming.running import current_totals as running_totals
from seatwise.streaming.running import (
    extract_stream,
    start_running_totals,
)

ARROW_LINES = pa.schema([
    ("batch_id", pa.int64()), ("file_name", pa.string()), ("line_no", pa.int32()),
    ("loaded_at", pa.timestamp("us", tz="UTC")), ("line", pa.string()),
])


def _extract_files():
    """Four extract files over three load batches; batch 2 arrives in two files, one file twice."""
    lines = [fixtures.wide_line(r) for r in fixtures.SECTIONS] + fixtures.ODD_WIDE
    chunks = [lines[0:7], lines[7:12], lines[12:18], lines[18:]]
    batches = [1, 2, 2, 3]
    files = []
    for k, (chunk, batch) in enumerate(zip(chunks, batches)):
        rows = {
            "batch_id": [batch] * len(chunk),
            "file_name": [f"wide/extract_{k}.csv"] * len(chunk),
            "line_no": list(range(1, len(chunk) + 1)),
            "loaded_at": [fixtures.LOADED] * len(chunk),
            "line": chunk,
        }
        files.append(pa.table(rows, schema=ARROW_LINES))
    files.append(files[0])  # the first file loaded again later: its rows count twice
    return files


def _batch_lines(spark, files):
    table = pa.concat_tables(files)
    return spark.createDataFrame(table.to_pandas())


def test_running_totals_resume_without_loss_or_double_count(spark):
    files = _extract_files()
    with tempfile.TemporaryDirectory(prefix="seatwise-stream-") as tmp:
        source, work = os.path.join(tmp, "source"), os.path.join(tmp, "work")
        os.makedirs(source)
        for stage in ([0, 1], [2], [3, 4]):
            for k in stage:
                pq.write_table(files[k], os.path.join(source, f"part-{k:03d}.parquet"))
            lines = extract_stream(spark, source, max_files_per_trigger=1)
            totals = reports.department_term_totals(wide_sections(lines))
            start_running_totals(totals, work).awaitTermination()
        got = running_totals(spark, work, ["dept", "year", "season"], ["unused_seats"], totals.schema)
        expected = reports.department_term_totals(wide_sections(_batch_lines(spark, files)))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_compaction_keeps_totals_and_later_changes(spark):
    from seatwise.streaming.running import compact_running_totals

    files = _extract_files()
    keys, values = ["dept", "year", "season"], ["unused_seats"]
    with tempfile.TemporaryDirectory(prefix="seatwise-stream-") as tmp:
        source, work = os.path.join(tmp, "source"), os.path.join(tmp, "work")
        os.makedirs(source)
        schema = None
        for stage in ([0, 1], [2, 3], [4]):
            for k in stage:
                pq.write_table(files[k], os.path.join(source, f"part-{k:03d}.parquet"))
            lines = extract_stream(spark, source, max_files_per_trigger=1)
            totals = reports.department_term_totals(wide_sections(lines))
            schema = totals.schema
            start_running_totals(totals, work).awaitTermination()
            # Compact after the first two stages; the last stage lands after the snapshot.
            if stage != [4]:
                assert compact_running_totals(spark, work, keys, values, schema) is not None
        got = running_totals(spark, work, keys, values, schema)
        expected = reports.department_term_totals(wide_sections(_batch_lines(spark, files)))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
