"""Grouping spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent word.

Such words have letter multisets that differ in at most two letters. Letters are dealt into parts;
two multisets that differ in two letters agree outside two of the parts, and those that differ in one letter outside one
part. Each choice of left-out parts gives a signature, the sorted letters of the other parts, and words
with equal signatures are compared. Half of the word must be equal as well, since one edit
changes one half only; this keeps anagrams of common letters from meeting all at once.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.expressions import bind
from seatwise.llm.staging import staged

#: Letters from frequent to rare in texts of western European languages, dealt into parts in turn.
_BY_FREQUENCY = "enaitrsoldhcumgpbfvwkzjyxq"
_PARTS = 4


def _part_patterns() -> list[str]:
    """A pattern for the letters of each part; the last also holds every letter without a place."""
    parts = [_BY_FREQUENCY[i::_PARTS] for i in range(_PARTS)]
    return [f"[{p}]" for p in parts[:-1]] + [f"[^{''.join(parts[:-1])}]"]


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, word`` for every run of letters (A to Z with accented Latin letters) in every whole text, A to Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run")).select(
        "id", F.translate("run", capitals, capitals.lower()).alias("word"))


def _signatures(word: Column) -> tuple[Column, Column]:
    """Keys of a word as left and as right side of the comparison, as arrays of hashes.

    Words of one length, or a left word and a right one with a letter more, that are one edit apart share a key.
    """
    patterns = _part_patterns()
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    length = F.length(word)

    def keys(sorted_letters: Column) -> tuple[Column, Column]:
        def key(left_out: tuple[int, ...], shorter: Column) -> list[Column]:
            rest = F.regexp_replace(sorted_letters, "|".join(patterns[i] for i in left_out), "")
            label = F.lit("-".join(map(str, left_out)))
            half = F.floor(shorter / 2).cast("int")
            return [F.xxhash64(label, shorter, F.lit("start"), F.left(word, half), rest),
                    F.xxhash64(label, shorter, F.lit("end"), F.right(word, shorter - half), rest)]

        replaced = [k for pair in combinations(range(_PARTS), 2) for k in key(pair, length)]
        longer_next = [k for i in range(_PARTS) for k in key((i,), length)]
        longer = [k for i in range(_PARTS) for k in key((i,), length - 1)]
        return F.array(*replaced, *longer_next), F.array(*replaced, *longer)

    both = bind(letters, lambda s: F.struct(*[k.alias(n) for k, n in zip(keys(s), ("left", "right"))]))
    return both["left"], both["right"]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a, n_a, b, n_b`` of distinct words that differ by exactly one inserted, deleted or replaced code point, each pair once.

    ``words`` has distinct ``word`` with ``n``.
    """
    left_keys, right_keys = _signatures(F.col("word"))
    left = words.select(F.explode(left_keys).alias("key"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = words.select(F.explode(right_keys).alias("key"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    # There are 20 keys per word, which the size of the word table does not show; so no broadcast.
    pairs = left.join(right.hint("merge"), "key").where(once & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms. Each round doubles the steps taken."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        after = staged(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")),
                       "spelling-roots")
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Each word's more frequent spelling, from one row per occurrence of a word.

    Words have at least ``min_length`` code points and ``min_count`` occurrences; others, and nulls, are left out. Returns ``word``, ``form`` (the most frequent
    word one edit away, if at least twice as frequent; the first in code-point order of equally frequent ones), ``root`` (the end of the chain
    of forms; the word itself without a form), ``n`` (its occurrences), ``n_near`` (words one edit away) and ``form_n``. Other columns are ignored.
    """
    counts = words.where(F.length(word_col) >= min_length).groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    vocabulary = staged(counts.where(F.col("n") >= min_count), "spelling-words")
    sides = [F.struct(F.col(x).alias("word"), F.col(f"n_{x}").alias("n"), F.struct((-F.col(f"n_{y}")).alias("less"), F.col(y).alias("form")).alias("near")) for x, y in ("ab", "ba")]
    near = near_words(vocabulary).select(F.inline(F.array(*sides))).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    near = staged(near, "spelling-near")
    forms = near.where(-F.col("best.less") >= 2 * F.col("n")).select("word", "best.form", (-F.col("best.less")).alias("form_n"))
    # These tables grow with the vocabulary and take far more memory than their compressed files; so no broadcast.
    found = [near.select("word", "n_near"), forms, _roots(forms)]
    return (
        reduce(lambda words, more: words.join(more.hint("merge"), "word", "left"), found, vocabulary)
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
    )
