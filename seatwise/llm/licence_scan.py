"""Recognising licences from the order of their known sentences.

Texts are normalised, with marks where sentences may begin or end. Sentences of ``SENTENCES``
between two marks become identifiers, and a licence is reported where the identifiers of a text contain those
of one of its rules in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.expressions import bind

#: Normalised licence sentences by identifier: lower case, other signs than letters and digits as one space.
SENTENCES = {
    "apache2-notice": "licensed under the apache license version 2 0",
    "apache2-may-not": "you may not use this file except in compliance with the license",
    "apache2-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-notice": "released under the mit license",
    "mit-name": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-redistribute": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-redistribute": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-no-warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "cc-by-nc-4-notice": "licensed under cc by nc 4 0",
    "cc-by-4-notice": "licensed under cc by 4 0",
    "cc-by-sa-4-notice": "licensed under cc by sa 4 0",
    "cc-by-4-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-name": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl2-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

#: Rules in order of preference: a licence and the sentence identifiers that must follow each other, gaps allowed.
RULES = (
    ("Apache-2.0", ("apache2-notice",)),
    ("Apache-2.0", ("apache2-may-not", "apache2-as-is")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-name",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-redistribute", "gpl-no-warranty")),
    ("GPL-2.0-or-later", ("gpl2-redistribute", "gpl-no-warranty")),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl2-notice",)),
)

_HINT = r"(?i)licen[cs]e|permission|redistribut|copyright"
# A sentence's words may stand on both sides of a line end or of a sign that can end a sentence, as in "free software: you can".
_KNOWN = r"(?<![^\n])(?:" + "|".join(s.replace(" ", r"[ \n]") for s in SENTENCES.values()) + r")(?![^\n])"


def _cut(text: Column) -> Column:
    """The normalised text with a line feed wherever a sentence may begin or end: at line ends and after ``.!?:;`` before white space."""
    text = F.regexp_replace(F.lower(text), r"[.!?:;](?=\s)", "\n")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.trim(F.regexp_replace(text, r" ?\n[ \n]*", "\n"))


def _sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    Sentences may be wrapped over lines, and a heading or a line without a full stop may stand before them.
    """
    names = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])
    return F.transform(F.regexp_extract_all(_cut(text), F.lit(_KNOWN), F.lit(0)), lambda s: F.element_at(names, F.translate(s, "\n", " ")))


def _follows(ids: Column, rule: tuple[str, ...]) -> Column:
    """Whether the comma-framed list ``ids`` holds the rule's identifiers in order."""
    return ids.rlike("," + ",(?:[^,]+,)*".join(rule) + ",")


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences stated in every whole text.

    Returns one row per row of ``docs``: ``id_col``, ``licences`` (distinct names in the order of ``RULES``; empty if
    none), ``n_sentences`` (known sentences) and ``sentence_ids``. A null text is empty, without licences. A BSD text with
    the clause on names is reported as BSD-3-Clause only.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<string>")
    found = docs.select(F.col(id_col).alias("id"), F.when(text.rlike(_HINT), _sentence_ids(text)).otherwise(none).alias("sentence_ids"))

    def match(ids: Column) -> Column:
        hits = F.array(*[F.when(_follows(ids, rule), F.lit(name)) for name, rule in RULES])
        names = F.array_distinct(F.filter(hits, lambda n: n.isNotNull()))
        return F.when(F.array_contains(names, "BSD-3-Clause"), F.array_remove(names, "BSD-2-Clause")).otherwise(names)

    framed = F.concat(F.lit(","), F.array_join("sentence_ids", ","), F.lit(","))
    return found.select(F.col("id").alias(id_col), F.when(F.size("sentence_ids") > 0, bind(framed, match)).otherwise(none).alias("licences"),
                        F.size("sentence_ids").cast("bigint").alias("n_sentences"), "sentence_ids")
