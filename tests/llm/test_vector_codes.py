"""Vector compression against a plain Python statement of its rounds."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from seatwise.llm.vector_codes import MAX_COMPONENT, PartBlocks, compress_vectors, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, code string, rows int"


def plain_codes(rows, n_parts, n_entries, rounds, scale=256):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted(((i, v, g) for i, v, g in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-max((len(v) for _, v, _ in kept), default=1) // n_parts)
    cut = []
    for _, v, _ in kept:
        whole = [max(-MAX_COMPONENT, min(MAX_COMPONENT, math.floor(scale * x))) for x in v] + [0] * (width * n_parts - len(v))
        cut.append([whole[k * width:(k + 1) * width] for k in range(n_parts)])
    books = [[parts[k] for parts in cut[:n_entries]] for k in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            members = {}
            for parts in cut:
                members.setdefault(nearest(parts[k], book)[1], []).append(parts[k])
            for i, near in members.items():
                book[i] = [sum(xs) // len(near) for xs in zip(*near)]
    out = []
    for (i, _, g), parts in zip(kept, cut):
        found = [nearest(part, book) for part, book in zip(parts, books)]
        out.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), g))
    errors = {}
    for *_, error, g in out:
        errors[g] = errors.get(g, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(((i, code, error, errors[g], digest) for i, code, error, g in out), key=str)


def random_vectors(rng, n, size):
    centres = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(5)]
    rows = []
    for i in range(n):
        vector = [float(np.float32(x + rng.gauss(0, 0.05))) for x in rng.choice(centres)]
        rows.append((i * 3, rows[i // 2][1] if rows and i % 4 == 0 else vector, rng.choice([None, 1, 2, 3])))
    return rows


ODD = [(1, None, 1), (2, [0.5, None, 1.0], 2), (4, [float("nan")] * 3, 2), (5, [float("inf")], None), (7, [], 9), (8, [1.0, -2.0], 9), (8, [1.0, -2.0], 9), (None, [3e30] * 6, 4)]


@pytest.mark.parametrize("n,size,n_parts,n_entries", [(700, 8, 2, 16), (300, 64, 16, 64), (40, 6, 4, 64), (0, 4, 2, 4)])
def test_codes_equal_plain_search(spark, n, size, n_parts, n_entries):
    rows = random_vectors(random.Random(n), n, size) + (ODD if n == 40 else [])
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = compress_vectors(vectors, n_parts=n_parts, n_entries=n_entries)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_codes(rows, n_parts, n_entries, 2)


def test_blocks_hold_near_points():
    grid = np.array([(x, y) for x in range(32) for y in range(32)])
    order = np.argsort(hilbert_keys(grid * 7))
    steps = np.abs(np.diff(grid[order], axis=0)).sum(axis=1)
    assert steps.max() == 1, "neighbours on the curve are neighbours on the grid"
    points = np.random.default_rng(1).normal(0, 60, (16_000, 4)).astype(np.int32)
    possible = PartBlocks.build(points).possible(points[:64].astype(np.int64))
    assert possible.sum(axis=1).mean() < 24, "most of the 64 entries drop out"
