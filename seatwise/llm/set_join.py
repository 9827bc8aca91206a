"""Which documents share most of their word n-grams: an exact Jaccard join by pigeonhole.

Two sets whose Jaccard similarity reaches the threshold differ in a bounded number of
elements. The hash universe is cut into segments, with more segments for larger sets. With
more segments than allowed differences, at least one segment holds the same elements in both
sets, so equal segment contents find every pair. A segment may instead be indexed with its
one-deletion neighbourhood, its content less each one element, and then stands for two
differences; :func:`allocate` picks the cheapest mix for each size band. Candidates are
verified on the full sets.

Documents with the same set are one node throughout. Nodes that share a segment are first
compared with a hub, the node that shares most segments with others; further pairs are compared
only where they could still join two components, and only if a parity sketch of both sets
allows the similarity. So large groups of near copies do not give all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.llm.expressions import document_key
from seatwise.llm.staging import broadcast_if_small, looked_up, staged
from seatwise.llm.word_hashes import mix, ngram_hashes, text_slices, word_hashes

_BAND_GROWTH = 1.5
_BLOCK_NODES = 2048
_SEED = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Threshold:
    """Jaccard similarity of at least ``percent`` / 100, in whole numbers."""

    percent: int

    def differences(self, total: int) -> int:
        """Most elements that two linked sets of ``total`` elements together can differ in."""
        return total * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent


@dataclass(frozen=True)
class Band:
    """Sets of up to ``upper`` elements, cut into ``segments``; the first ``deletions`` are indexed with one-deletion neighbourhoods."""

    upper: int
    segments: int
    deletions: int


def _below(mean: float, k: int) -> float:
    """Probability that a Poisson variable is less than ``k``."""
    return math.exp(-mean) * sum(mean**i / math.factorial(i) for i in range(k))


def allocate(upper: int, threshold: Threshold) -> Band:
    """The segments and deletion neighbourhoods with the lowest expected cost for sets of ``upper`` elements.

    Cost counts index entries, and 1000 for a set with so many nearly empty segments that those must be indexed too,
    since such entries are shared by unrelated sets.
    """
    needed = threshold.differences(2 * upper) + 1
    best = None
    for deletions in {0, 1, 2, 3, (needed + 1) // 2}:
        for spare in sorted({int(needed * share) + extra for share in (0, 0.03, 0.06, 0.1, 0.15, 0.25) for extra in range(4)}):
            segments = max(needed + spare - deletions, deletions, 1)
            if segments + deletions < needed:
                continue
            mean = upper / segments
            light, light_deletion = _below(mean, 2), _below(mean, 3)
            exact = segments - deletions
            weight = exact * (1 - light) + 2 * deletions * (1 - light_deletion)
            spread = math.sqrt(exact * light * (1 - light) + 4 * deletions * light_deletion * (1 - light_deletion)) or 1e-9
            thin = 0.5 * math.erfc((weight - needed + 0.5) / spread / math.sqrt(2))
            cost = exact + deletions * (1 + mean) + 1000 * thin
            if best is None or cost < best[0]:
                best = (cost, Band(upper, segments, deletions))
    return best[1]


@lru_cache(maxsize=None)
def bands_up_to(size: int, threshold: Threshold) -> tuple[Band, ...]:
    """Bands for sets that can link to a different set, up to one that holds ``size``."""
    upper = 1
    while threshold.differences(2 * upper + 1) == 0:
        upper += 1
    out = []
    while not out or out[-1].upper < size:
        upper = max(upper + 1, int(upper * _BAND_GROWTH))
        out.append(allocate(upper, threshold))
    return tuple(out)


@lru_cache(maxsize=None)
def _cuts(band: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the segments of a band begin in the hash universe, and a key for each."""
    cuts = np.array([(j << 64) // segments for j in range(1, segments)], dtype=np.uint64)
    return cuts, mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32) + _SEED)


def signatures(elements: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Index entries of a sorted set, for the bands of its possible partners that are at least as large.

    Segments with fewer than two elements are left out while enough others remain. If two sets are within reach and one of
    them has enough, they share an entry of those; if neither has, both index all their segments.
    """
    n, most = len(elements), threshold.largest_partner(len(elements))
    bands = bands_up_to(most, threshold)
    scrambled = mix(elements ^ _SEED)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled)])
    out = []
    for number, band in enumerate(bands):
        if band.upper < n:
            continue
        if number and bands[number - 1].upper >= most:
            break
        cuts, keys = _cuts(number, band.segments)
        bounds = np.concatenate([[0], np.searchsorted(elements, cuts), [n]])
        counts, totals = np.diff(bounds), sums[bounds[1:]] - sums[bounds[:-1]]
        weights = (counts >= 2).astype(np.int64)
        weights[:band.deletions] = 2 * (counts[:band.deletions] >= 3)
        enough = weights.sum() > threshold.differences(n + min(most, band.upper))
        used = counts >= 2 if enough else np.ones(band.segments, bool)
        out.append(mix(totals[used] + keys[used]))
        if band.deletions:
            of = np.repeat(np.arange(band.deletions), counts[:band.deletions])
            of_used = used[of]
            out.append(mix((totals[of] - scrambled[:len(of)] + keys[of])[of_used]))
    return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def set_node(elements: np.ndarray) -> np.int64:
    """A 64-bit identifier of the set's content."""
    return mix(np.array([np.add.reduce(mix(elements ^ _SEED)) + np.uint64(len(elements))], np.uint64)).view(np.int64)[0]


def parity_sketch(elements: np.ndarray) -> bytes:
    """One bit per hash bucket: whether it holds an odd number of elements. Sketches of sets that differ in d elements differ in at most d bits."""
    width = max(64, 1 << (4 * len(elements) - 1).bit_length())
    return np.packbits(np.bincount((mix(elements) & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).tobytes()


def _sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of each text."""
    for first, count, data, offsets in text_slices(column):
        grams, bounds = ngram_hashes(*word_hashes(data, offsets), n)
        for i in range(count):
            yield first + i, np.unique(grams[bounds[i]:bounds[i + 1]])


def _nodes(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, elements in _sets(batch.column(2), n):
                sizes[row], nodes[row] = len(elements), set_node(elements)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), pa.array(nodes)], names=["id", "text_key", "size", "node"])
    return run


def _index(n: int, threshold: Threshold):
    """Index entries of each different set of the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            entries, nodes, held = [], [], 0
            for _, elements in _sets(batch.column(0), n):
                node = set_node(elements)
                if not len(elements) or int(node) in seen:
                    continue
                if len(seen) > 200_000:
                    seen.clear()
                seen.add(int(node))
                entries.append(signatures(elements, threshold).view(np.int64))
                nodes.append(np.full(len(entries[-1]), node))
                held += len(entries[-1])
                if held > 500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries)), pa.array(np.concatenate(nodes))], names=["entry", "node"])
                    entries, nodes, held = [], [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries)), pa.array(np.concatenate(nodes))], names=["entry", "node"])
    return run


def _shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by entry and node, those whose entry has two nodes or more, each once."""
    entry = node = None
    alone = False  # whether the last row so far is the only one of its entry and still held back
    for batch in batches:
        entries, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        fresh = np.ones(len(entries), bool)
        fresh[1:] = (entries[1:] != entries[:-1]) | (nodes[1:] != nodes[:-1])
        if len(entries) and entry is not None:
            fresh[0] = entries[0] != entry or nodes[0] != node
        entries, nodes = entries[fresh], nodes[fresh]
        if not len(entries):
            continue
        same = np.zeros(len(entries) + 1, bool)  # whether a row has the entry of the row before
        same[1:-1] = entries[1:] == entries[:-1]
        same[0] = entry is not None and entries[0] == entry
        used = same[:-1] | same[1:]
        if same[0] and alone:
            yield pa.RecordBatch.from_arrays([pa.array([entry]), pa.array([node])], names=["entry", "node"])
        yield pa.RecordBatch.from_arrays([pa.array(entries[used]), pa.array(nodes[used])], names=["entry", "node"])
        entry, node, alone = entries[-1], nodes[-1], not used[-1]


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))
    return run


def _cross_pairs(threshold: Threshold, best_only: bool):
    """Pairs of different components within each group of rows (same entry and blocks) whose sketches allow a link.

    With ``best_only``, each node gets only its most similar partner. Then a row with an ``entry`` and no pair names each
    entry that has further pairs.
    """
    def pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
        nodes, components, sizes, blocks = (rows.column(c).to_numpy() for c in ("node", "component", "size", "block"))
        sketches = [np.frombuffer(s, np.uint64) for s in rows.column("sketch").to_pylist()]
        width = min(map(len, sketches))
        folded = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches])
        across = blocks.min() != blocks.max()
        out_a, out_b, more = [], [], False
        for i in range(len(nodes)):
            other = np.flatnonzero((components != components[i]) & ((blocks > blocks[i]) if across else (np.arange(len(nodes)) > i) | best_only))
            other = other[np.minimum(sizes[other], sizes[i]) * 100 >= np.maximum(sizes[other], sizes[i]) * threshold.percent]
            total = sizes[other] + sizes[i]
            apart = np.bitwise_count(folded[other] ^ folded[i]).sum(axis=1, dtype=np.int64)
            near = apart <= total * (100 - threshold.percent) // (100 + threshold.percent)
            other, apart = other[near], apart[near]
            if best_only and len(other) > 1:
                more = True
                other = other[[np.lexsort((nodes[other], apart))[0]]]
            out_a.append(np.full(len(other), nodes[i]))
            out_b.append(nodes[other])
        return np.concatenate(out_a), np.concatenate(out_b), more

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for rows in _groups(batches, ("entry", "low", "high")):
            if len(rows) < 2:
                continue
            a, b, more = pairs(rows)
            fresh = [p for p in zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist()) if p not in seen]
            if len(seen) > 1_000_000:
                seen.clear()
            seen.update(fresh)
            found = [(*p, None) for p in dict.fromkeys(fresh)] + [(None, None, rows.column("entry")[0].as_py())] * more
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b", "entry"])
    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches."""
    held: list[pa.RecordBatch] = []
    now = None
    for batch in batches:
        columns = [batch.column(k).to_numpy() for k in keys]
        changes = np.zeros(batch.num_rows, bool)
        for c in columns:
            changes[1:] |= c[1:] != c[:-1]
        bounds = [0, *np.flatnonzero(changes).tolist(), batch.num_rows]
        for begin, end in zip(bounds, bounds[1:]):
            if begin == end:
                continue
            key = tuple(int(c[begin]) for c in columns)
            if key != now and held:
                yield pa.Table.from_batches(held)
                held = []
            now = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def distinct_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of :func:`similar_documents`, the one with the smallest id.

    Ids may be null (these documents stay only where no other of the group has an id) or shared by different texts. Rows that repeat both
    id and text stay once. Other documents without words are in no group and all stay.
    """
    groups = staged(_grouped(docs, n, percent, id_col, text_col), "document-groups")
    key = F.struct("id", F.col("text_key").alias("text"))
    others = groups.where(key != F.struct(F.col("first_id").alias("id"), F.col("first_key").alias("text"))).select(key.alias("key")).distinct()
    kept = docs.join(broadcast_if_small(others), document_key(docs[id_col].cast("bigint"), docs[text_col]) == others["key"], "left_anti")
    # Texts are shuffled only if some row really occurs twice.
    return kept if groups.groupBy("id", "text_key").count().where("count > 1").isEmpty() else kept.dropDuplicates([id_col, text_col])


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100 of their ``n``-word shingle sets.

    Returns ``id_col`` (an integer), ``n_shingles`` and ``component_id``, the smallest id reachable by links, per row of ``docs``. Words
    are split at white space and A-Z count as a-z. A text of fewer than ``n`` words has its whole sequence as its only shingle; one without
    words, or null, has none and links to nothing. Repeated rows link to each other. Ids may be shared or null; a group has a null
    ``component_id`` only if all its ids are null. Results are exact up to collisions of 64-bit hashes.
    """
    return _grouped(docs, n, percent, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("first_id").alias("component_id"))


def _first_document() -> list[Column]:
    """The document with the smallest id, of those in a group; null ids count only if there are no others."""
    return [F.min("id").alias("id"), F.coalesce(F.min_by("text_key", "id"), F.min("text_key")).alias("text_key")]


def _one_entry_each(shared: DataFrame) -> DataFrame:
    """Of entries that the same nodes share, only one: ``entry, node, n, entries`` with the number of its nodes and of such entries.

    Near copies have most of their entries in common, and any one of these leads to the same comparisons.
    """
    sharers = shared.groupBy("entry").agg(F.bit_xor(F.xxhash64("node")).alias("nodes"), F.count("*").alias("n"))
    kept = sharers.groupBy("nodes", "n").agg(F.min("entry").alias("entry"), F.count("*").alias("entries")).drop("nodes")
    return shared.join(kept, "entry")


def _grouped(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``id, text_key, size`` of each document, and ``first_id, first_key`` of the first one of its group."""
    threshold = Threshold(percent)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    nodes = staged(texts.mapInArrow(_nodes(n), "id bigint, text_key bigint, size bigint, node bigint"), "join-nodes")
    entries = texts.select("text").mapInArrow(_index(n, threshold), "entry bigint, node bigint")
    shared = staged(entries.repartition("entry").sortWithinPartitions("entry", "node")
                    .mapInArrow(_shared_entries, "entry bigint, node bigint"), "join-entries")
    shared = staged(_one_entry_each(shared), "join-groups")

    one_each = staged(nodes.where("size > 0").groupBy("node").agg(*_first_document(), F.first("size").alias("size"), F.count("*").alias("copies")), "join-sets-once")
    involved = staged(one_each.join(shared.select("node").distinct(), "node"), "join-involved")

    def of_texts(wanted: DataFrame, column: str, make) -> DataFrame:
        """``node`` and ``make`` of its set, computed from the text of one document of the node."""
        ids = broadcast_if_small(wanted.select(F.col("id").alias("wanted_id"), F.col("text_key").alias("wanted_key"), "node"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, 500):
                    part = batch.slice(first, 500)
                    made = [make(elements) for _, elements in _sets(part.column(1), n)]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(made, pa.binary())], names=["node", column])

        found = F.col("id").eqNullSafe(F.col("wanted_id")) & (F.col("text_key") == F.col("wanted_key"))
        return texts.join(ids, found).dropDuplicates(["node"]).select("node", "text").mapInArrow(run, f"node bigint, {column} binary")

    def linked(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        sets = staged(of_texts(involved.join(wanted, "node"), "elements", lambda e: e.tobytes()), "join-sets")
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b")
        return staged(both.select("a", "b", "x", "y").mapInArrow(_verify(percent), "a bigint, b bigint"), "join-links")

    # The hub of a group of near copies, usually their original, shares most entries with the others.
    hubs = shared.groupBy("node").agg(F.sum(F.col("n") * F.col("entries")).alias("score"))
    scored = staged(shared.join(hubs, "node"), "join-scores")
    hub = F.max(F.struct("score", "node"))
    closest = scored.join(scored.groupBy("entry").agg(hub.alias("hub")), "entry").where("node <> hub.node").groupBy(
        "node", F.col("hub.node").alias("hub")).agg(F.sum("entries").alias("count")).groupBy("node").agg(
        F.max(F.struct("count", "hub")).alias("best")).select(F.col("best.hub").alias("a"), F.col("node").alias("b"))
    links = linked(staged(closest, "join-pairs"))
    sketches = staged(of_texts(involved, "sketch", parity_sketch), "join-sketches")
    groups = shared
    for best_only in (True, False):  # first merge what merges easily, then compare all that is left
        labels = connected_components(links)
        members = groups.select("entry", "node").join(labels, "node", "left").select("entry", "node", F.coalesce("component", "node").alias("component"))
        open_entries = members.groupBy("entry").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"), F.count("*").alias("n")).where(
            "lowest <> highest").select("entry", F.ceil(F.col("n") / _BLOCK_NODES).alias("blocks"))
        block = F.pmod(F.xxhash64("node"), F.col("blocks"))
        rows = (
            members.join(open_entries, "entry").join(sketches, "node").join(involved.select("node", "size"), "node")
            .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .select("entry", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component", "size", "block", "sketch")
        )
        compared = staged(rows.repartition("entry", "low", "high").sortWithinPartitions("entry", "low", "high").mapInArrow(
            _cross_pairs(threshold, best_only), "a bigint, b bigint, entry bigint").distinct(), "join-pairs")
        links = links.union(linked(compared.where("entry is null").select("a", "b")))
        groups = shared.join(compared.where("entry is not null"), "entry", "left_semi")
    labels = connected_components(links)
    linked_sets = staged(one_each.join(labels, "node"), "join-linked-sets")
    firsts = linked_sets.groupBy("component").agg(*_first_document()).select("component", F.col("id").alias("first_id"), F.col("text_key").alias("first_key"))
    copied = one_each.where("copies > 1").join(labels, "node", "left_anti").select("node", F.col("id").alias("first_id"), F.col("text_key").alias("first_key"))
    named = staged(looked_up(linked_sets, firsts, "component").select("node", "first_id", "first_key").union(copied), "join-first-documents")
    alone = F.col("first_key").isNull()
    return looked_up(nodes, named, "node").select(
        "id", "text_key", "size", F.when(alone, F.col("id")).otherwise(F.col("first_id")).alias("first_id"), F.coalesce("first_key", "text_key").alias("first_key"))
