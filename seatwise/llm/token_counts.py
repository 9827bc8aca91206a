"""Exact token counts of long texts from overlapping chunks.

A tokenizer slows down and needs more memory the longer its input is. Long
texts are therefore encoded in overlapping chunks, and neighbouring encodings
are spliced at a position in the overlap where both start a token and where the
vocabulary proves that nothing can span the cut: a space after a character that
is no space, given that no vocabulary piece holds a space after another
character. When an overlap has no such position it is widened, at last to the
rest of the text, so the count is always that of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE_PIECE = "▁"


class ChunkedTokenCounter:
    """Counts tokens of UTF-8 texts with a SentencePiece model, in chunks of ``chunk_bytes``."""

    def __init__(self, model_file: str, chunk_bytes: int = 2048, overlap_bytes: int = 96):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk_bytes, overlap_bytes
        n = self.processor.vocab_size()
        pieces = [self.processor.id_to_piece(i) for i in range(n)]
        self.piece_bytes = np.array(
            [1 if self.processor.is_byte(i) else len(p.replace(_SPACE_PIECE, " ").encode()) for i, p in enumerate(pieces)],
            dtype=np.int64,
        )
        self.splits_at_spaces = not any(re.search(f"[^{_SPACE_PIECE}]{_SPACE_PIECE}", p) for p in pieces)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        return self.processor.encode(texts, num_threads=1, return_type="numpy", add_bos=False, add_eos=False)

    def token_ends(self, ids: np.ndarray, size: int) -> np.ndarray | None:
        """Byte offset at which each token ends, or None if the model rewrote the text."""
        ends = np.cumsum(self.piece_bytes[ids])
        return ends - 1 if len(ends) and ends[-1] == size + 1 else None  # the model puts one space in front

    def counts(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each text."""
        chunks: list[bytes] = []
        plans: list[list[tuple[int, int]]] = []
        for text in texts:
            plan = self._plan(text)
            plans.append(plan)
            chunks += [text[a:b] for a, b in plan]
        encoded = self.encode(chunks) if chunks else []
        out, at = [], 0
        for text, plan in zip(texts, plans):
            out.append(len(encoded[at]) if len(plan) == 1 else self._splice(text, plan, encoded[at:at + len(plan)]))
            at += len(plan)
        return out

    def _plan(self, text: bytes) -> list[tuple[int, int]]:
        """Chunk bounds; each chunk reaches ``overlap`` bytes into the next."""
        if len(text) <= 2 * self.chunk or not self.splits_at_spaces:
            return [(0, len(text))]
        starts = [0]
        while len(text) - starts[-1] > 2 * self.chunk:
            starts.append(_character_start(text, starts[-1] + self.chunk))
        ends = [_character_start(text, min(s + self.overlap, len(text))) for s in starts[1:]] + [len(text)]
        return list(zip(starts, ends))

    def _splice(self, text: bytes, plan: list[tuple[int, int]], encoded: list[np.ndarray]) -> int:
        """Total tokens, joining each chunk to the next at a common boundary."""
        total, skipped, known = 0, 0, plan[0][1] - plan[0][0]
        left, ids = plan[0], encoded[0]
        ends = self.token_ends(ids, known)
        for right, right_ids in zip(plan[1:], encoded[1:]):
            right_ends = self.token_ends(right_ids, right[1] - right[0])
            found = None if ends is None or right_ends is None else _common_boundary(text, left, ends, right, right_ends)
            if found is not None:
                total += found[0] - skipped
                left, ids, ends, skipped = right, right_ids, right_ends, found[1]
                known = right[1] - right[0]
                continue
            left = (left[0], right[1])  # widen; encode again each time the chunk has doubled
            ends = None
            if right is plan[-1] or left[1] - left[0] >= 2 * known:
                known = left[1] - left[0]
                ids = self.encode([text[left[0]:left[1]]])[0]
                ends = self.token_ends(ids, known)
        return total + len(ids) - skipped


def _character_start(text: bytes, at: int) -> int:
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += 1
    return at


def _common_boundary(text: bytes, left: tuple[int, int], left_ends: np.ndarray,
                     right: tuple[int, int], right_ends: np.ndarray) -> tuple[int, int] | None:
    """Tokens of the left and of the right chunk before a stable boundary in their overlap."""
    at = text.find(b" ", right[0] + 1, left[1])
    while at > 0:
        if text[at - 1] != 32:
            i = int(np.searchsorted(left_ends, at - left[0]))
            j = int(np.searchsorted(right_ends, at - right[0]))
            if left_ends[i] == at - left[0] and right_ends[j] == at - right[0]:
                return i + 1, j + 1
        at = text.find(b" ", at + 1, left[1])
    return None


@lru_cache(maxsize=4)
def _counter(model_file: str, chunk_bytes: int, overlap_bytes: int) -> ChunkedTokenCounter:
    return ChunkedTokenCounter(model_file, chunk_bytes, overlap_bytes)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text",
                 chunk_bytes: int = 2048, overlap_bytes: int = 96) -> DataFrame:
    """UTF-8 length and token count of every whole text.

    Returns ``id_col, n_bytes, n_tokens, over_limit``. A null text counts as empty (0 tokens);
    repeated rows each give a row; other columns are ignored. ``model_file`` is read on the executors.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file, chunk_bytes, overlap_bytes)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = part.column(1).cast(pa.large_binary()).fill_null(b"").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(counter.counts(texts), pa.int64())],
                    names=["id", "n_bytes", "n_tokens"],
                )

    counted = source.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def default_model_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
