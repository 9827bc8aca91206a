"""Finding credentials and random keys in texts.

Patterns find named assignments, access keys and long hexadecimal strings. Keys
of unknown form are found by how badly a byte-pair vocabulary compresses them:
words and names take several characters a token, random strings fewer than two.
Strings that look random but are harmless (digests, UUIDs, times, numbers and
embedded files) are left out of that test first.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the texts of the default vocabulary are split before byte pairs are merged.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

_HARMLESS = re.compile(
    r"""(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})  # MD5 and SHA digests
    |sha(?:256|384|512)-.*                                                                # digests of linked files
    |(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})                    # UUIDs
    |[0-9TZ/_+-]+=*                                                                       # numbers and times""",
    re.VERBOSE,
)
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])|(?=.*[a-z].*[A-Z])")
_PIECE = 256


@lru_cache(maxsize=4)
def _token_counter(ranks_file: str, word_split: str) -> Callable[[str], int]:
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(os.path.basename(ranks_file), pat_str=word_split, mergeable_ranks=ranks, special_tokens={})
    # Long strings are measured in pieces, which keeps the time linear.
    return lambda text: sum(len(encoding.encode_ordinary(text[i:i + _PIECE])) for i in range(0, len(text), _PIECE))


@dataclass(frozen=True)
class SecretFinder:
    """Finds the spans ``(start, kind, end, chars_per_token)`` of a text; ``kind`` is a position in :data:`KINDS`."""

    ranks_file: str
    word_split: str = WORD_SPLIT
    max_chars_per_token: float = 1.9

    def spans(self, text: str) -> list[tuple[int, int, int, float | None]]:
        found = [(m.start(), 0, m.end(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end(), None) for m in _ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end(), None) for m in _HEX.finditer(text)]
        found.sort()
        return sorted(found + self._random(text, found))

    def _random(self, text: str, known: list[tuple]) -> list[tuple[int, int, int, float]]:
        """Random strings that no ``known`` span (in order of start) covers."""
        count = _token_counter(self.ranks_file, self.word_split)
        out, at, reach = [], 0, 0
        for m in _CANDIDATE.finditer(text):
            while at < len(known) and known[at][0] <= m.start():
                reach = max(reach, known[at][2])
                at += 1
            if reach >= m.end() or not _MIXED.match(m[0]) or _HARMLESS.fullmatch(m[0]) or text.endswith("base64,", 0, m.start()):
                continue
            ratio = len(m[0]) / count(m[0])
            if ratio < self.max_chars_per_token:
                out.append((m.start(), 3, m.end(), ratio))
        return out


def default_ranks_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def find_secrets(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", max_chars_per_token: float = 1.9) -> DataFrame:
    """Credentials and random keys in every whole text.

    Returns one row per row of ``docs``: ``id_col``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the list
    ``kind:start:end,...`` of these three kinds), ``spans`` (that list with the random strings too) and ``found`` (the spans as
    structs; ``chars_per_token`` is set for random strings). Places count code points; ends are exclusive. A null text is empty,
    without spans; other columns are ignored. ``ranks_file`` is read on the executors.
    """
    finder = SecretFinder(ranks_file, max_chars_per_token=max_chars_per_token)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("chars_per_token", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                found = [finder.spans(text.as_py() or "") for text in part.column(1)]
                base = [[s for s in spans if s[1] < 3] for spans in found]
                counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *counts,
                     pa.array([hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base]),
                     pa.array([_listed(spans) for spans in found]),
                     pa.array([[(KINDS[kind], start, end, ratio) for start, kind, end, ratio in spans] for spans in found], pa.list_(span))],
                    names=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "found"],
                )

    scanned = source.mapInArrow(scan, f"id {id_type}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
                                      "found array<struct<kind:string,start:int,end:int,chars_per_token:double>>")
    return scanned.withColumnRenamed("id", id_col)
