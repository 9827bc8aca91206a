"""The document operations against plain Python statements of their rules, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatwise.llm import set_join
from seatwise.llm.decontamination import ItemIndex, _searcher, find_contamination, without_benchmarks
from seatwise.llm.licence_scan import RULES, scan_licences
from seatwise.llm.personal_data import find_personal_data, mask_personal_data
from seatwise.llm.quality_rules import apply_quality_rules, clean_documents
from seatwise.llm.set_join import Threshold, distinct_documents, signatures, similar_documents
from seatwise.llm.source_mixing import mix_sources, mixed_documents, source_targets
from seatwise.llm.staging import looked_up
from seatwise.llm.token_counts import ChunkedTokenCounter, default_model_file, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, id string"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti") for b in ("", "n", "r", "lo", "ma", "ts", "é")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + (".\n" if rng.random() < 0.05 else "") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, edited copies, and odd ones. All texts are made up."""
    rng = random.Random(3)
    out = [prose(rng, rng.choice([3, 8, 20, 60, 150, 400])) for _ in range(60)]
    for base in out[:20]:
        out.append(base)
        words = base.split(" ")
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            out.append(" ".join(copy))
    return out + [None, "", " \n\t", "a", "A", "a b", "x " * 3000, "é" * 5000, "\n" * 50]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups(texts, n, percent):
    sets = [shingles(t, n) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [(i, len(s), root(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_documents_equal_brute_force(docs, texts, n, percent):
    assert sorted(map(tuple, similar_documents(docs, n, percent).collect())) == groups(texts, n, percent)


def test_linked_sets_share_an_index_entry():
    rng = np.random.default_rng(5)
    for size in (5, 6, 9, 14, 25, 60, 200, 900):
        for percent in (80, 85):
            threshold = Threshold(percent)
            for _ in range(20):
                a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
                changes = threshold.differences(2 * size) // 2
                if changes:
                    b = np.unique(np.concatenate([a[changes:], rng.integers(0, 2**64, changes, dtype=np.uint64)]))
                    assert len(np.intersect1d(signatures(a, threshold), signatures(b, threshold)))


def test_entries_of_the_same_documents_are_compared_once(spark):
    entries = {1: (7, 8), 2: (7, 8), 3: (7, 8, 9), 4: (8, 9), 5: (-7, 8), 6: (7, 8)}
    shared = spark.createDataFrame([(e, n) for e, nodes in entries.items() for n in nodes], "entry long, node long")
    kept = sorted(map(tuple, set_join._one_entry_each(shared).select("entry", "node", "n", "entries").collect()))
    assert kept == [(1, 7, 2, 3), (1, 8, 2, 3), (3, 7, 3, 1), (3, 8, 3, 1), (3, 9, 3, 1), (4, 8, 2, 1), (4, 9, 2, 1), (5, -7, 2, 1), (5, 8, 2, 1)]


def test_only_entries_with_further_pairs_are_named():
    """Two equal sets have one pair; of three, each gets one partner and a pair may be left."""
    sketch = set_join.parity_sketch(np.arange(50, dtype=np.uint64))
    rows = [(entry, 0, 0, node, node, 50, 0, sketch) for entry, nodes in ((1, (10, 11)), (2, (20, 21, 22))) for node in nodes]
    batch = pa.RecordBatch.from_pylist([dict(zip(("entry", "low", "high", "node", "component", "size", "block", "sketch"), r)) for r in rows])
    found = [tuple(r.values()) for b in set_join._cross_pairs(Threshold(85), True)([batch]) for r in b.to_pylist()]
    assert found == [(10, 11, None), (20, 21, None), (20, 22, None), (None, None, 2)]


def test_groups_with_many_edited_copies_equal_brute_force(spark, monkeypatch):
    """Copies with more and more edits, compared in blocks of 4; all texts are made up."""
    monkeypatch.setattr(set_join, "_BLOCK_NODES", 4)
    rng = random.Random(23)
    texts = []
    for _ in range(3):
        words = prose(rng, 90).split(" ")
        for i in range(16):
            copy = list(words)
            for k in rng.sample(range(len(copy)), i % 5):
                copy[k] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs, 4, 85).collect())) == groups(texts, 4, 85)


def test_distinct_documents_keep_the_smallest_id(docs, texts):
    kept = distinct_documents(docs, 5, 80)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in groups(texts, 5, 80) if i == c]


def test_repeated_rows_and_clashing_columns(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 70), "a", "x", "y") for i in range(12)]
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    for name in ("other", "found", "taken_id", "copies", "count", "component_id", "node"):
        docs = docs.withColumn(name, F.lit("own"))
    assert sorted(r.doc_id for r in distinct_documents(docs).collect()) == list(range(12))
    bench = spark.createDataFrame([(1, rows[3][1])], "item_id long, text string")
    assert without_benchmarks(docs, bench).count() == 15
    mixed = mixed_documents(docs)
    assert mixed.columns == [c for c in docs.columns if c != "copies"] + ["copies"]
    assert mixed.where("copies not in (1, 2) or other <> 'own'").isEmpty() and 0 < mixed.count() <= 17


def test_null_and_shared_ids_lose_no_document(spark):
    """Made-up documents: two without an id, two that share one, and a near copy of one that has none."""
    rng = random.Random(18)
    a, b, c, d, e = (prose(rng, 70) for _ in range(5))
    near = a + " " + WORDS[0]
    docs = spark.createDataFrame([(i, t, "s", "", "") for i, t in ((None, a), (None, b), (7, c), (7, d), (8, e), (9, near), (None, None))], SCHEMA)

    def found(df):
        return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)

    groups = {(r.doc_id, r.component_id) for r in similar_documents(docs, 5, 80).collect()}
    assert groups == {(None, 9), (None, None), (7, 7), (8, 8), (9, 9)}
    assert found(distinct_documents(docs)) == sorted([(None, b), (7, c), (7, d), (8, e), (9, near), (None, None)], key=str)
    bench = spark.createDataFrame([(1, d), (2, b)], "item_id long, text string")
    assert found(without_benchmarks(docs, bench)) == sorted([(None, a), (7, c), (8, e), (9, near), (None, None)], key=str)
    mixed = mixed_documents(docs, share=2.0)  # all are taken twice
    assert found(mixed) == sorted([(None, a), (None, b), (7, c), (7, d), (8, e), (9, near)], key=str)
    assert {r.copies for r in mixed.collect()} == {2}


def test_equal_texts_without_ids_stay_once(spark):
    text = prose(random.Random(19), 60)
    docs = spark.createDataFrame([(None, text, "s", "", ""), (None, text, "s", "", ""), (None, text.replace("k", "K"), "s", "", "")], SCHEMA)
    assert distinct_documents(docs).count() == 1


@pytest.mark.parametrize("max_rows, frequent", [(100, 5), (3, 5), (3, 1000)])
def test_lookups_are_equal_whatever_is_broadcast(spark, max_rows, frequent):
    rows = spark.createDataFrame([(i, k) for i, k in enumerate([1] * 20 + [2] * 20 + [3, 4, 5, 99, None])], "i long, k long")
    table = spark.createDataFrame([(k, k * 10) for k in (1, 3, 4, 5, 6)], "k long, v long")
    found = {r.i: r.v for r in looked_up(rows, table, "k", max_rows, frequent).collect()}
    assert found == {**dict.fromkeys(range(20), 10), **dict.fromkeys(range(20, 40)), 40: 30, 41: 40, 42: 50, 43: None, 44: None}


def test_token_counts_equal_whole_text_encoding(docs, texts):
    counter = ChunkedTokenCounter(default_model_file())
    whole = [len(x) for x in counter.processor.encode([t or "" for t in texts])]
    rows = sorted(map(tuple, token_counts(docs, default_model_file(), limit=100, chunk_bytes=64, overlap_bytes=12).collect()))
    assert rows == [(i, len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(texts, whole))]


def features(text):
    text = text or ""
    words = WORD.findall(text)
    seen = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(docs, texts):
    for row in apply_quality_rules(docs).collect():
        expected = features(texts[row.doc_id])
        assert tuple(row[1:6]) == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (row.kept and row.base_failed)


def test_lines_that_a_host_repeats_are_removed(spark):
    rng = random.Random(1)
    rows = [(i, f"Home | Login\n{prose(rng, 80)}".replace("\n", " ").replace("Login ", "Login\n"), "a", "x", "y") for i in range(12)]
    menu = "\n".join(["home   | LOGIN"] * 9)
    rows += [(20, menu + "\n" + " ".join(WORDS[:40]), "a", "x", "y"), (21, menu + "\n" + " ".join(WORDS[:40]), "b", "x", "y")]
    rows += [(30 + i, "Same line in copies\n" + " ".join(WORDS), "c", "x", "y") for i in range(15)]
    docs = spark.createDataFrame(rows, SCHEMA)
    removed = {r.doc_id: r.n_removed_words for r in apply_quality_rules(docs, min_docs=10).collect()}
    assert all(removed[i] == 3 for i in range(12)) and removed[20] == 27 and removed[21] == 0
    assert all(removed[30 + i] == 0 for i in range(15)), "copies of one text are one text"
    clean = clean_documents(docs, min_docs=10)
    assert clean.columns == docs.columns
    assert not any("Login" in r.text for r in clean.where("source = 'a'").collect())


def test_repeated_lines_are_removed_whatever_their_length_and_the_size_of_the_host(spark):
    rng = random.Random(12)
    notices = [" ".join(rng.choice(WORDS) + str(k) for _ in range(60)) for k in range(9)]
    texts = [f"{prose(rng, 90)}".replace("\n", " ") + (f"\n{notices[i % 9]}" if i < 99 else "") for i in range(1500)]
    docs = spark.createDataFrame([(i, t, "a", "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.n_removed_words for r in apply_quality_rules(docs).collect()} == {i: 60 * (i < 99) for i in range(1500)}


@pytest.mark.parametrize("n_copies", [12, 300])
def test_one_of_many_near_copies_stays(spark, n_copies):
    rng = random.Random(21)
    story = [prose(rng, 12).replace("\n", " ") for _ in range(20)]
    rows = [(i, "\n".join(f"edit {i} here" if k == i % 20 else line for k, line in enumerate(story)), "a", "x", "y") for i in range(n_copies)]
    rows += [(1000 + i, "Home | Login | Search this site\n" + prose(rng, 80).replace("\n", " "), "a", "x", "y") for i in range(30)]
    clean = clean_documents(spark.createDataFrame(rows, SCHEMA))
    left = {r.doc_id: r.text for r in distinct_documents(clean).collect()}
    copies = [i for i in left if i < 1000]
    assert len(copies) == 1 and left[copies[0]] == rows[copies[0]][1]
    assert len(left) == 31 and not any("Login" in text for text in left.values())


# Made-up personal data and near misses.
PERSONAL = [
    "write a@b.com_x@y.co or .@c.d", "hosts 1.2.3.4.5.6.7.8 and 256.1.1.1 and 000.0.0.1", "card 4111 1111 1111 1111, not 4111-1111-1111-1112",
    "call +1 (988) 555-2485 or +12", "𝄞𝄞 q@r.st", "7" * 3000 + ".1.1.1", "a" * 20000 + "@", "account GB82 WEST 1234 5698 7654 32",
    "ssn 123-45-6789 but part 123-45-6789", None, "", "ssn 123-45-6789, 234-56-7891" + " and" * 20 + " 345-67-8912",
]


def test_personal_data_spans(spark):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
    ]
    docs = spark.createDataFrame([(i, t, "a", "x", "y") for i, t in enumerate(PERSONAL)], SCHEMA)
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in enumerate(PERSONAL):
        if i == 6:
            continue  # the plain pattern takes quadratic time there
        found = [[f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if ok(m[0])] for k, p, ok in rules]
        assert list(rows[i][1:5]) == [len(f) for f in found]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(sum(found, [])).encode()).hexdigest()
    assert rows[6].n_email == 0
    assert rows[7].spans == "iban:8:35" and rows[8].spans == "id_number:4:15"
    assert rows[11].spans == "id_number:4:15,id_number:17:28", "context reaches past earlier matches, but not without end"
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[4] == "𝄞𝄞 <email>" and masked[9] is None and masked[7] == "account <iban>"


def test_benchmark_items_are_found_wherever_they_start(spark):
    rng = random.Random(9)
    items = [(i, " ".join(rng.choice(WORDS) for _ in range(n))) for i, n in enumerate([5, 6, 9, 14, 20, 33, 60, 140])] + [(90, "too short"), (91, None), (92, "")]
    rows, expected = [], set()
    for i in range(80):
        item, text = items[i % 8]
        rows.append((i, f"{prose(rng, i % 9)} {text.upper() if i % 2 else text} {prose(rng, 30)}", "a", "x", "y"))
        expected.add((i, item))
    rows += [(100 + i, prose(rng, 200), "a", "x", "y") for i in range(20)] + [(200, None, "a", "x", "y"), (201, "", "a", "x", "y")]
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert all(r.similarity >= 0.8 for r in found)
    assert sorted(r.doc_id for r in without_benchmarks(docs, bench).collect()) == sorted(r[0] for r in rows if r[0] >= 100)


def test_short_benchmark_items_are_found_as_a_whole(spark):
    docs = spark.createDataFrame([(1, "so Who wrote it then, who wrote it"), (2, "who wrote this"), (3, "wrote it"), (4, None), (5, "x " * 9 + "yes")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "who wrote it"), (2, "Yes"), (3, ""), (4, "wrote it who wrote")], "item_id long, text string")
    assert sorted(map(tuple, find_contamination(docs, items).collect())) == [(1, 1, 1.0, 1, 3), (5, 2, 1.0, 9, 1)]


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(rng.randint(15, 90)))) for i in range(30)]
    rows, expected = [], set()
    for i in range(300):
        item, text = items[i % 30]
        words = text.split(" ")
        place = rng.choice([0, 1, len(words) - 1, len(words) // 2])
        words[place:place + rng.randint(0, 1)] = rng.choice([[], ["changed"], ["two", "words"]])
        whole, edited = collections.Counter(zip(*[text.split(" ")[k:] for k in range(5)])), collections.Counter(zip(*[words[k:] for k in range(5)]))
        # The search compares stretches as long as the item, so one n-gram more or less may differ from this count.
        if (whole & edited).total() - 2 >= 0.8 * ((whole | edited).total() + 2):
            expected.add((i, item))
        rows.append((i, f"{prose(rng, i % 50)} {' '.join(words)} {prose(rng, 40)}", "a", "x", "y"))
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect()}
    assert len(expected) > 100 and expected <= found and all(d % 30 == i for d, i in found)


def test_licences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions "
           "are met:\nRedistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
           "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.")
    texts = [bsd, "Intro\nReleased under the MIT License.\nMore", "The licence of a driver.", None, "", "Licensed under CC BY 4.0. Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame([(i, t, "a", "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.licences for r in scan_licences(docs).collect()} == {
        0: ["BSD-2-Clause"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: ["Apache-2.0", "CC-BY-4.0"]}


def test_long_items_with_a_replaced_or_missing_part_are_found():
    rng = random.Random(14)
    items = [(i, [f"w{rng.randrange(5000)}" for _ in range(rng.choice([100, 120, 300]))]) for i in range(40)]
    search = _searcher(ItemIndex([(i, " ".join(words)) for i, words in items], 5), 0.8)
    texts, expected = [], []
    for k in range(200):
        item, words = items[k % 40]
        edited = len(words) // 9 - 5
        place = rng.choice([0, len(words) - edited, rng.randrange(len(words) - edited)])
        new = [f"new{rng.randrange(5000)}" for _ in range(edited)]
        around = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (k % 50, 40)]
        texts.append(" ".join(around[0] + words[:place] + new + words[place + edited:] + around[1]))
        expected.append((k, item))
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array(texts)], names=["id", "text"])
    found = [pair for b in search(iter([batch])) for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
    assert sorted(found) == expected


GPL = """tool - does things
This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to
deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License\n\nCopyright (c) the authors"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", GPL.format(":", ",", 3)),
    ("GPL-2.0-or-later", GPL.format(";", ";", 2)),
    ("GPL-2.0-or-later", "\n".join("# " + line for line in GPL.format(";", ",", 2).split("\n"))),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("BSD-3-Clause", BSD + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
   without specific prior written permission."""),
    ("BSD-2-Clause", BSD),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]


def test_every_licence_is_found_in_its_standard_notice(spark):
    docs = spark.createDataFrame([(i, f"Some text. {t}\nMore text" if i % 2 else t, "a", "x", "y") for i, (_, t) in enumerate(NOTICES)], SCHEMA)
    assert {r.doc_id: r.licences for r in scan_licences(docs).collect()} == {i: [name] for i, (name, _) in enumerate(NOTICES)}
    assert {name for name, _ in RULES} == {name for name, _ in NOTICES}


def targets(sizes, weights, share, most):
    """Word targets by repeated sharing of what full sources cannot take."""
    left, open_, out = share * sum(sizes), set(range(len(sizes))), {}
    while True:
        unit = left / sum(weights[i] for i in open_) if open_ else 0
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        if not full:
            return [out.get(i, unit * weights[i]) for i in range(len(sizes))]
        for i in full:
            out[i] = most * sizes[i]
            left -= out[i]
        open_ -= full


def test_mix_meets_source_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(0, 80)), rng.choice(["a", "a", "a", "b", "c", "d", None]), "x", "y") for i in range(600)] + [(999, None, "e", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows) and sorted(mixed) == sorted(mix_sources(docs.repartition(5)).collect())
    source = {r[0]: r[2] for r in rows}
    by = collections.defaultdict(list)
    for r in mixed:
        by[source[r.doc_id]].append(r)
        assert r.taken in (0, r.size, 2 * r.size)
    names = sorted([s for s in by if s], key=str) + [None]
    expected = targets([sum(r.size for r in by[s]) for s in names], [[3, 1, 2][i % 3] for i in range(len(names))], 1.5, 2)
    for name, target in zip(names, expected):
        assert by[name][0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in by[name]) - target) <= 40
    assert {r.doc_id: r.copies for r in mixed_documents(docs).collect()} == {r.doc_id: r.copies for r in mixed if r.copies}


def test_targets_of_sources_that_fill_up_together(spark):
    rng = random.Random(7)
    for sizes in [[100] * 6, *[[rng.choice([1, 2, 3, 6]) * 30 for _ in range(rng.randint(1, 9))] for _ in range(12)]]:
        rows = [(f"s{i}", size) for i, size in enumerate(sizes)]
        found = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
        assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(targets(sizes, [[3, 1, 2][i % 3] for i in range(len(sizes))], 1.5, 2))


@pytest.mark.parametrize("apply", [
    lambda d: token_counts(d, default_model_file()), similar_documents, distinct_documents, apply_quality_rules, clean_documents, find_personal_data,
    mask_personal_data, scan_licences, mix_sources, mixed_documents, lambda d: find_contamination(d, d.select(F.col("doc_id").alias("item_id"), "text")),
])
def test_empty_tables_give_empty_results(empty, apply):
    assert apply(empty).collect() == []
