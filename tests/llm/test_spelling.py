"""Spelling groups against comparing all pairs of words. All words are made up."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from seatwise.llm.spelling_variants import group_variants, near_words, words_of
from seatwise.llm.staging import staged


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def random_words(rng, n):
    syllables = ["ta", "at", "re", "er", "no", "on", "é", "ÿ", "À", "à", "𝄞"]
    words = set()
    while len(words) < n:
        word = "".join(rng.choice(syllables) for _ in range(rng.randint(3, 5)))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + word[at + 1:], word[:at] + rng.choice("aetzé") + word[at + rng.randint(0, 1):]}
    return sorted(words)


def test_groups_equal_plain_comparison(spark):
    rng = random.Random(5)
    counts = {w: rng.choice([1, 2, 3, 4, 8, 9, 20, 50]) for w in random_words(rng, 700)}
    rows = [(w, "x", 1) for w, n in counts.items() for _ in range(n)] + [(None, "x", 1), ("", "x", 1)]
    rng.shuffle(rows)
    words = spark.createDataFrame(rows, "word string, form string, n int")
    expected = plain_groups({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
    assert sum(r[1] is not None for r in expected) > 100 and any(r[1] != r[2] for r in expected if r[1])
    assert sorted(map(tuple, group_variants(words).collect())) == expected


def test_edits_at_every_place_are_near(spark):
    word = "abcdefghijé"
    edited = [word[:i] + "x" * new + word[i + old:] for i in range(len(word) + 1) for old, new in ((0, 1), (1, 0), (1, 1)) if i + old <= len(word)]
    words = spark.createDataFrame([(w, 1) for w in {word, *edited}], "word string, n bigint")
    found = {r.b if r.a == word else r.a for r in near_words(words).where(F.lit(word).isin(F.col("a"), F.col("b"))).collect()}
    assert found == set(edited)


def test_tables_that_grow_with_the_vocabulary_are_not_broadcast(spark):
    words = staged(spark.range(3000).selectExpr("concat('word', id % 1000) AS word"), "few-words")
    grouped = group_variants(words)
    vocabulary = staged(words.groupBy("word").agg(F.count("*").alias("n")), "few-words")
    for df in (near_words(vocabulary), grouped):
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_words_are_runs_of_letters(spark):
    texts = ["Ä-Über ÀÉ x×y 12ab_CD\nŁódź", None, "", "A" * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")
    found = collections.Counter(map(tuple, words_of(docs).collect()))
    assert found == {(i, w): 2 for i, w in [(0, "Ä"), (0, "Über"), (0, "ÀÉ"), (0, "x×y"), (0, "ab"), (0, "cd"), (0, "ód"), (3, "a" * 30_000)]}
    assert group_variants(words_of(docs.limit(0))).collect() == []
