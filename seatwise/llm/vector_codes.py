"""Compressing vectors to short codes by learned codebooks (product quantisation), in exact integers.

Each vector is cut into parts, and each part is replaced by the number of the nearest entry in
the codebook of its position. Finding the nearest entries is most of the work, so the parts of a
position are first sorted along a Hilbert curve and cut into flat blocks of near points. A block
keeps its bounding box and its sums. In every round, the distances between box and entries leave
a short list of entries that can be nearest to a point of the block; only these are compared with
the points, and a block with one such entry is counted by its sums alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.staging import staged

_BLOCK = 32
_CHUNK_COMPONENTS = 1 << 20
#: Larger components are cut to this, so that squared distances fit in 64 bits.
MAX_COMPONENT = 1 << 24
#: A label held by a larger share of rows is joined by broadcast; there are at most 10,000 of these.
_COMMON_SHARE = 10_000


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Position of each row of ``points`` along a Hilbert curve through their bounding box (the first 15 columns count)."""
    axes = points[:, :15].astype(np.int64).T
    low = axes.min(axis=1, keepdims=True)
    extent = max(1, int((axes - low).max()))
    bits = min(10, 60 // len(axes))
    axes = (axes - low) * ((1 << bits) - 1) // extent
    for level in range(bits - 1, 0, -1):  # undo the rotations of each level of the curve
        below = (1 << level) - 1
        for axis in axes:
            swap = np.where(axis >> level & 1, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(axis >> level & 1, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flip
    key = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> level & 1
    return key


@dataclass
class PartBlocks:
    """The parts of one position: ``points`` in curve order, their row numbers ``order``, and ``low, high, sums`` of each block."""

    points: np.ndarray
    order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, parts: np.ndarray) -> PartBlocks:
        order = np.argsort(hilbert_keys(parts), kind="stable").astype(np.int32)
        points = parts[order]
        starts = np.arange(0, len(points), _BLOCK)
        bounds = np.stack([f.reduceat(points.astype(np.int64), starts) for f in (np.minimum, np.maximum, np.add)])
        return cls(points, order, bounds)

    def possible(self, entries: np.ndarray) -> np.ndarray:
        """For each block and entry, whether the entry can be nearest to a point in the block's box.

        The entry with the least distance to the far side of the box is compared with each other entry at the corner that favours the other most.
        """
        low, high = self.bounds[0][:, None], self.bounds[1][:, None]
        farthest = (np.maximum(entries - low, high - entries) ** 2).sum(axis=2)
        safe = entries[farthest.argmin(axis=1)][:, None]
        corner = np.where(entries > safe, high, low)
        return ((corner - entries) ** 2).sum(axis=2) <= ((corner - safe) ** 2).sum(axis=2)

    def assign(self, entries: np.ndarray, possible: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(places, codes, squared distances)`` of the points in ``blocks``; places are those in curve order."""
        n_possible = possible[blocks].sum(axis=1)
        lengths = 1 << np.ceil(np.log2(n_possible)).astype(int)
        for length in np.unique(lengths):
            chosen = blocks[lengths == length]
            length = min(int(length), len(entries))
            listed = np.sort(np.argsort(~possible[chosen], axis=1, kind="stable")[:, :length], axis=1)
            places = np.minimum(chosen[:, None] * _BLOCK + np.arange(_BLOCK), len(self.points) - 1)
            distance = np.zeros((len(chosen), _BLOCK, length), np.int64)
            for k in range(entries.shape[1]):
                distance += (self.points[:, k].astype(np.int64)[places][:, :, None] - entries[:, k][listed][:, None]) ** 2
            best = distance.argmin(axis=2)
            inside = chosen[:, None] * _BLOCK + np.arange(_BLOCK) < len(self.points)
            codes = np.take_along_axis(listed, best, axis=1)
            yield places[inside], codes[inside], distance.min(axis=2)[inside]

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry, the number and the component sums of the points nearest to it."""
        possible = self.possible(entries)
        single = possible.sum(axis=1) == 1
        out = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        sizes = np.full(len(single), _BLOCK)
        sizes[-1] = len(self.points) - _BLOCK * (len(single) - 1)
        np.add.at(out, possible[single].argmax(axis=1), np.column_stack([sizes, self.bounds[2]])[single])
        for places, codes, _ in self.assign(entries, possible, np.flatnonzero(~single)):
            np.add.at(out, codes, np.column_stack([np.ones(len(places), np.int64), self.points[places]]))
        return out

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code and squared distance of every row, in the order of the rows."""
        codes, errors = np.empty(len(self.points), np.int64), np.empty(len(self.points), np.int64)
        for places, found, distance in self.assign(entries, self.possible(entries), np.arange(self.bounds.shape[1])):
            codes[self.order[places]], errors[self.order[places]] = found, distance
        return codes, errors


def _integers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * x)``, with zeros after the end of shorter vectors."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    ends = vectors.offsets.to_numpy()
    values = np.clip(np.floor(vectors.flatten().to_numpy() * scale), -MAX_COMPONENT, MAX_COMPONENT).astype(np.int32)
    out = np.zeros((len(vectors), width), np.int32)
    out[np.arange(width) < np.diff(ends)[:, None]] = values
    return out


def _blocks_of(row: dict, n_parts: int) -> list[PartBlocks]:
    n = row["n"]
    points = np.frombuffer(row["points"], np.int32).reshape(n_parts, n, -1)
    order = np.frombuffer(row["row_order"], np.int32).reshape(n_parts, n)
    bounds = np.frombuffer(row["bounds"], np.int64).reshape(n_parts, 3, -1, points.shape[2])
    return [PartBlocks(*part) for part in zip(points, order, bounds)]


def _packed(kept: DataFrame, width: int, n_parts: int, scale: int) -> DataFrame:
    """Rows of up to about a million components with the block layout of each part position."""
    id_type, label_type = (kept.schema[c].dataType.simpleString() for c in ("id", "label"))
    chunk = max(_BLOCK, _CHUNK_COMPONENTS // width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            ids, labels, vectors = (table.column(i).combine_chunks() for i in range(3))
            rows = np.concatenate([_integers(vectors.slice(i, 4096), width, scale) for i in range(0, len(vectors), 4096)])
            built = [PartBlocks.build(part) for part in np.split(rows, n_parts, axis=1)]
            ends = pa.array([0, len(ids)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([len(ids)], pa.int32()), pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, labels),
                 *[pa.array([b"".join(getattr(b, f).tobytes() for b in built)], pa.binary()) for f in ("points", "order", "bounds")]],
                names=["n", "ids", "labels", "points", "row_order", "bounds"])

        waiting, n = [], 0
        for batch in batches:
            while n + batch.num_rows >= chunk:
                yield packed([*waiting, batch.slice(0, chunk - n)])
                batch, waiting, n = batch.slice(chunk - n), [], 0
            if batch.num_rows:
                waiting.append(batch)
                n += batch.num_rows
        if waiting:
            yield packed(waiting)

    return kept.mapInArrow(pack, f"n int, ids array<{id_type}>, labels array<{label_type}>, points binary, row_order binary, bounds binary")


def _improved(packed: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; entries without parts stay."""
    n_parts, n_entries, part_width = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, 1 + part_width), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                for part, blocks in enumerate(_blocks_of(batch.slice(i, 1).to_pylist()[0], n_parts)):
                    sums[part] += blocks.totals(books[part])
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "sums"])

    partial = packed.select("n", "points", "row_order", "bounds").mapInArrow(total, "part int, entry int, sums array<bigint>")
    columns = [F.sum(F.col("sums")[k]) for k in range(1 + part_width)]
    improved = books.copy()
    for part, entry, count, *sums in partial.groupBy("part", "entry").agg(*columns).collect():  # one row per codebook entry
        improved[part, entry] = [s // count for s in sums]
    return improved


def _coded(packed: DataFrame, books: np.ndarray, id_type: str, label_type: str) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                found = [blocks.nearest(book) for blocks, book in zip(_blocks_of(row.select(["n", "points", "row_order", "bounds"]).to_pylist()[0], len(books)), books)]
                digits = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                size = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [row.column("ids").flatten(), row.column("labels").flatten(), pa.array([digits[k:k + size] for k in range(0, len(digits), size)], pa.string()),
                     pa.array(sum(errors for _, errors in found), pa.int64())],
                    names=["id", "label", "code", "error"])

    return packed.mapInArrow(code, f"id {id_type}, label {label_type}, code string, error bigint")


def _with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with the summed error of each row's label.

    Totals of labels that many rows share are joined by broadcast, so such a label does not gather in one task.
    """
    error = F.sum(F.col("error").cast("decimal(38,0)")).try_cast("bigint")
    totals = staged(coded.groupBy("label").agg(F.count(F.lit(1)).alias("rows"), error.alias("label_error")).withColumnRenamed("label", "of"), "label-errors")
    limit = totals.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0] / _COMMON_SHARE
    common, rare = F.broadcast(totals.where(F.col("rows") > limit)), totals.where(F.col("rows") <= limit)
    same = F.col("label").eqNullSafe(F.col("of"))
    of_common = coded.join(common, same)
    of_rare = coded.join(common, same, "left_anti").join(rare, same)
    return of_common.union(of_rare).drop("of", "rows")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     n_parts: int = 16, n_entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """A short code for every vector, with its error.

    Components become the integers ``floor(scale * x)``. The codebook of each of the ``n_parts`` part positions starts as that part of the
    ``n_entries`` (at most 256) vectors with the smallest ids, and ``rounds`` times each entry moves to the rounded-down mean of its parts. Ties go to
    the lower entry.

    Returns ``id_col``, ``code`` (two hex digits per part), ``error`` (squared distances summed over parts), ``label_error`` (``error`` summed over rows
    with an equal label, nulls together; null beyond 64 bits) and ``codebooks_sha256`` (of the entries' components, joined by commas). Vectors that are null or
    hold null or non-finite components are left out. Repeated rows each give a row; null ids come last. If lengths differ, shorter vectors end in zeros, as
    do vectors that don't divide into equal parts. Components beyond ``MAX_COMPONENT`` count as that. Other columns are ignored.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    source = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    kept = source.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // n_parts) * n_parts
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector", "label").limit(n_entries).select("vector").toArrow().column(0).combine_chunks()
    books = np.stack(np.split(_integers(first, width, scale).astype(np.int64), n_parts, axis=1))

    packed = staged(_packed(kept, width, n_parts, scale), "vector-blocks")
    for _ in range(rounds):
        books = _improved(packed, books)
    coded = staged(_coded(packed, books, *(kept.schema[c].dataType.simpleString() for c in ("id", "label"))), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return _with_label_error(coded).select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
