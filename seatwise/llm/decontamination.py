"""Finding benchmark passages in documents by SimHash windows.

A SimHash fingerprint has one bit per dimension: the sign of the sum of +-1 over the words of a
window, so that windows with mostly equal words have fingerprints with few different bits. Single
words serve here because one edit changes one of them, but ``n`` of the n-grams. Documents are cut into windows that
are nearly as long as an item, starting every few words; items are fingerprinted at each of the
offsets that such a grid can have, so one grid window lies at the same place as one item window
wherever the passage starts. Fingerprints within ``RADIUS`` bits are found by their four 16-bit blocks:
one of them differs in at most a quarter of the bits. Long items also have short windows at both ends, since an edit in
one place leaves one end as it was. Candidates are then compared exactly, as multisets of word
n-grams of the whole item and of an equally long stretch of the document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.expressions import document_key
from seatwise.llm.staging import broadcast_if_small, staged
from seatwise.llm.word_hashes import ngram_hashes, text_slices, word_hashes

RADIUS = 11
_BLOCKS = 4
_ITEMS_PER_PASS = 5000
_SHIFT = 3
_SIGNS = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int8) * 2 - 1).reshape(-1).view(np.uint64)
#: What a block can differ by: up to ``RADIUS // _BLOCKS`` bits.
_NEAR = np.array([x for x in range(1 << 16) if x.bit_count() <= RADIUS // _BLOCKS], dtype=np.uint16)
_SHORTEST_END = 24


def _signs(words: np.ndarray) -> np.ndarray:
    """+1 or -1 in 64 dimensions for each word."""
    return _SIGNS[words.view(np.uint8)].view(np.int8).reshape(-1, 64)


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits((sums > 0).reshape(-1)).view(np.uint64)


def window_plan(words: int) -> tuple[int, int]:
    """Window length and grid step for an item of so many words: the window covers at least 3/4 of it, or half of a tiny one."""
    step = 4 if words >= 16 else 2 if words >= 3 else 1
    return max((words - step + 1) // step * step, step), step


def end_windows(words: int, step: int) -> tuple[int, list[int]]:
    """Length and offsets of the short windows at both ends of an item; none for items too short for them.

    At a similarity of 0.8, a ninth of the n-grams can be missing. If they stand together, at least 4/9 of the item are
    unedited at one end, and a grid window lies in there.
    """
    room = words * 4 // 9 - step + 1
    if room < _SHORTEST_END:
        return 0, []
    length = _SHORTEST_END << (room // _SHORTEST_END).bit_length() - 1
    return length, [*range(step), *range(words - length - step + 1, words - length + 1)]


class ItemIndex:
    """Fingerprints of benchmark items by window length, with lookup tables for their blocks."""

    def __init__(self, items: list[tuple], n: int):
        self.n = n
        self.items: list[tuple] = []
        #: Items of fewer than ``n`` words: their number of words, then the hash of the whole sequence.
        self.short: dict[int, dict[int, list]] = {}
        by_plan: dict[tuple[int, int], list[tuple[int, int, np.ndarray]]] = {}
        for item_id, text in items:
            _, _, data, offsets = next(text_slices(pa.array([text], pa.string())))
            words, bounds = word_hashes(data, offsets)
            if len(words) < n:
                if len(words):
                    whole = ngram_hashes(words, bounds, len(words))[0]
                    self.short.setdefault(len(words), {}).setdefault(int(whole[0]), []).append(item_id)
                continue
            grams, _ = ngram_hashes(words, bounds, n)
            number = len(self.items)
            self.items.append((item_id, grams, Counter(grams.tolist())))
            length, step = window_plan(len(words))
            signs = _signs(words).astype(np.int32)
            for size, offsets in ((length, range(len(words) - length + 1)), end_windows(len(words), step)):
                for offset in offsets:
                    by_plan.setdefault((step, size), []).append((number, offset, signs[offset:offset + size].sum(axis=0)))
        self.sum_type = np.int8 if max((length for _, length in by_plan), default=0) < 127 else np.int32
        self.classes = []
        for (step, length), entries in sorted(by_plan.items()):
            prints = _fingerprints(np.stack([e[2] for e in entries]))
            near = np.zeros((_BLOCKS, 1 << 16), dtype=bool)
            for block, values in enumerate(prints.view(np.uint16).reshape(-1, _BLOCKS).T):
                near[block][(values[:, None] ^ _NEAR).reshape(-1)] = True
            self.classes.append((step, length, prints, near, np.array([(e[0], e[1]) for e in entries])))

    def short_items(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, object, int, int]]:
        """``(text, item id, first word, words)`` for the first place of each short item in each text."""
        for length, items in self.short.items():
            grams, gram_bounds = ngram_hashes(words, bounds, length)
            places = np.flatnonzero(np.isin(grams, np.array(list(items), np.uint64)))
            texts = np.searchsorted(gram_bounds, places, side="right") - 1
            first: dict[tuple[int, int], int] = {}
            for text, gram, place in zip(texts.tolist(), grams[places].tolist(), (places - gram_bounds[texts]).tolist()):
                first.setdefault((text, gram), place)
            for (text, gram), place in first.items():
                for item_id in items[gram]:
                    yield text, item_id, place, length

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(places, items)``: where in ``words`` an item may start."""
        step = 0
        for wanted, length, prints, near, entries in self.classes:
            if wanted != step:  # sums over one grid cell each; windows are runs of cells
                step, covered = wanted, 1
                cells = _signs(words[:len(words) // step * step]).reshape(-1, step, 64).sum(axis=1, dtype=self.sum_type)
                sums = cells.copy()
            while covered * step < length and len(sums):
                sums = sums[:-1]
                sums += cells[covered:covered + len(sums)]
                covered += 1
            if not len(sums):
                continue
            seen = _fingerprints(sums)
            blocks = seen.view(np.uint16).reshape(-1, _BLOCKS)
            maybe = near[0][blocks[:, 0]] | near[1][blocks[:, 1]] | near[2][blocks[:, 2]] | near[3][blocks[:, 3]]
            maybe = np.flatnonzero(maybe)
            for first in range(0, len(maybe), 1 << 14):
                part = maybe[first:first + (1 << 14)]
                place, entry = np.nonzero(np.bitwise_count(seen[part][:, None] ^ prints[None, :]) <= RADIUS)
                if len(place):
                    yield part[place] * step - entries[entry, 1], entries[entry, 0]

    def best_stretch(self, number: int, grams: np.ndarray, place: int, low: int, high: int, threshold: float) -> tuple[float, int, int] | None:
        """``(similarity, begin, end)`` of the stretch of ``grams`` most like an item, among those that start near ``place``:
        within ``_SHIFT``, or an eighth of a long item, whose edits can move its end by as much.

        The similarity is weighted Jaccard, and None below ``threshold``. Stretches end at the text's bounds ``low`` and ``high``.
        """
        item = self.items[number][2]
        size = item.total()
        shift = max(_SHIFT, size // 8)
        first = max(place - shift, low)
        near = grams[first:max(min(place + size + shift, high), first)].tolist()
        if sum(g in item for g in near) < threshold * size:
            return None
        best, held, shared, left, right = None, Counter(), 0, first, first
        for start in range(place - shift, place + shift + 1):
            begin, end = max(start, low), min(start + size, high)
            if end <= begin:
                continue
            for gram in near[right - first:end - first]:
                held[gram] += 1
                shared += held[gram] <= item[gram]
            for gram in near[left - first:begin - first]:
                shared -= held[gram] <= item[gram]
                held[gram] -= 1
            left, right = begin, end
            score = shared / (size + end - begin - shared)
            if score >= threshold and (best is None or score > best[0]):
                best = score, begin, end
        return best


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, n: int = 5, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Benchmark items that occur in a document with a similarity of at least ``threshold``.

    Returns ``id_col, item_col, similarity, first_word, n_words``, one row per row of ``docs`` and item, for the best place
    (the first of equals). Similarity is that of the multisets of ``n``-word shingles, whatever the letters' case. Lightly edited passages are found as far
    as their fingerprints stay within the radius, which nearly all do; unedited ones always. An item of fewer than ``n`` words is found where all its words
    stand in a row. Null and empty texts match nothing. Repeated rows of the benchmark repeat their results. The benchmark is fetched in passes of ``_ITEMS_PER_PASS`` items, each over all documents.
    """
    source = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.lower(text_col).alias("text")).where(F.col("text").isNotNull())
    id_type, item_type = source.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, similarity double, first_word bigint, n_words bigint"
    passes = max(-(-items.count() // _ITEMS_PER_PASS), 1)
    found = None
    for number in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        index = ItemIndex([tuple(r) for r in part.collect()], n)
        hits = source.mapInArrow(_searcher(index, threshold), schema)
        found = hits if found is None else found.unionByName(hits)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity", "first_word", "n_words")


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents in which :func:`find_contamination` finds a benchmark item. Ids may be null or shared by different texts."""
    keyed = docs.select(document_key(docs[id_col], docs[text_col]).alias("key"), docs[text_col].alias("text"))
    found = staged(find_contamination(keyed, benchmark, id_col="key", **options), "contamination").select("key").distinct()
    return docs.join(broadcast_if_small(found), document_key(docs[id_col], docs[text_col]) == found["key"], "left_anti")


def _searcher(index: ItemIndex, threshold: float):
    n = index.n

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"id": [], "item": [], "similarity": [], "first_word": [], "n_words": []}
            for first, count, data, offsets in text_slices(batch.column(1)):
                words, word_bounds = word_hashes(data, offsets)
                word_bounds = word_bounds.astype(np.int64)
                for text, item_id, place, length in index.short_items(words, word_bounds):
                    for column, value in zip(rows.values(), (batch.column(0)[first + text].as_py(), item_id, 1.0, place, length)):
                        column.append(value)
                if len(words) < n:
                    continue
                grams, _ = ngram_hashes(words, np.array([0, len(words)]), n)
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for places, numbers in index.candidates(words):
                    for place, number in set(zip(places.tolist(), numbers.tolist())):
                        size = len(index.items[number][1])
                        middle = min(max(place + size // 2, 0), len(words) - 1)
                        text = int(np.searchsorted(word_bounds, middle, side="right")) - 1
                        found = index.best_stretch(number, grams, place, int(word_bounds[text]), int(word_bounds[text + 1]) - n + 1, threshold)
                        held = best.get((text, number))
                        if found and (held is None or (-found[0], found[1]) < (-held[0], held[1])):
                            best[text, number] = found
                for (text, number), (score, begin, end) in sorted(best.items()):
                    rows["id"].append(batch.column(0)[first + text].as_py())
                    rows["item"].append(index.items[number][0])
                    rows["similarity"].append(score)
                    rows["first_word"].append(begin - int(word_bounds[text]))
                    rows["n_words"].append(end - begin + n - 1)
            if rows["id"]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["id"], batch.schema.field(0).type), pa.array(rows["item"]), pa.array(rows["similarity"], pa.float64()),
                     pa.array(rows["first_word"], pa.int64()), pa.array(rows["n_words"], pa.int64())], names=list(rows))

    return search
