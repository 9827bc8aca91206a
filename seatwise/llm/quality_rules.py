"""Quality rules for documents: shape of the text, and lines that a host repeats.

Menus, notices and slogans recur on many documents of one host. Lines are
normalised and hashed, the distinct texts that hold each line are counted per host,
and lines above the limit are removed. A document that loses most of its words
this way, or whose text is too short or too repetitive, is rejected. Near copies of one
text make each other's lines frequent too, so of documents that lose most of their words to
the same lines, one stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.expressions import GAP, WORD, bind
from seatwise.llm.staging import staged

SYMBOLS = r"[#*$%&|<>]+"


def _removed_length(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the text.

    Windows are sorted by a hash that carries the window's position in its low bits, so that equal ones
    become neighbours; neighbours count as equal only if their words are.
    """
    def count(args: Column) -> Column:
        w, bits = args["w"], args["bits"]
        last = F.size(w) - F.lit(window)

        def key(i: Column) -> Column:
            return F.call_function("shiftleft", F.xxhash64(*[F.get(w, i + j) for j in range(window)]), bits).bitwiseOR(i.cast("bigint"))

        def covered(state: Column) -> Column:
            keys, low = state["keys"], state["low"]

            def equal(a: Column, b: Column) -> Column:
                i, j = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
                same = F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)
                for k in range(window):
                    same = same & (F.get(w, i + k) == F.get(w, j + k))
                return F.coalesce(same, F.lit(False))

            hits = F.filter(keys, lambda k, i: equal(k, F.get(keys, i - 1)) | equal(k, F.get(keys, i + 1)))
            places = F.sort_array(F.transform(hits, lambda k: k.bitwiseAND(low)))
            return bind(places, lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(window).cast("bigint"), F.coalesce(F.get(p, i + 1) - x, F.lit(window).cast("bigint")))),
                F.lit(0).cast("bigint"), lambda a, b: a + b))

        keys = F.sort_array(F.transform(F.sequence(F.lit(0), last), key))
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - F.lit(1).cast("bigint")
        return F.when(last < 1, F.lit(0).cast("bigint")).otherwise(bind(F.struct(keys.alias("keys"), low.alias("low")), covered))

    return bind(words, lambda w: bind(F.struct(w.alias("w"), F.length(F.bin(F.size(w).cast("bigint"))).alias("bits")), count))


def text_features(text: Column) -> dict[str, Column]:
    """Counts that describe the shape of a (non-null) text."""
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(WORD))
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("bigint"),
        "word_chars": F.length(F.regexp_replace(text, GAP, "")).cast("bigint"),
        "n_symbols": _removed_length(text, SYMBOLS).cast("bigint"),
        "n_dup_lines": bind(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("bigint"),
        "n_repeat_words": repeated_words(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))),
    }


def _normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), GAP, " "))


def frequent_lines(docs: DataFrame, text_col: str = "text", host_col: str = "source", min_docs: int = 10) -> DataFrame:
    """Hashes of the lines that a host repeats: ``host, lines`` (a sorted array per host).

    A line of any length is frequent in more than ``min_docs`` texts of the host, however many texts the host has. It
    counts once per distinct text, so copies of a document do not make its lines frequent.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), _normalised), lambda l: l != "")
    texts = docs.select(F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    held = texts.select("host", F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(F.transform(lines, lambda l: F.xxhash64(l)))).alias("line"))
    counts = held.distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > min_docs)
    return counts.groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def _in_sorted(values: Column, value: Column) -> Column:
    """Whether a sorted array holds ``value``, by binary search, since a large host repeats many lines."""
    def further(at: Column, step: Column) -> Column:
        return F.when(F.get(values, at + step - 1) <= value, at + step).otherwise(at)

    steps = F.transform(F.sequence(F.length(F.bin(F.size(values).cast("bigint"))) - 1, F.lit(0), F.lit(-1)), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return bind(F.aggregate(steps, F.lit(0), further), lambda at: F.coalesce(F.get(values, at - 1) == value, F.lit(False)))


def _is_frequent(line: Column) -> Column:
    return bind(F.xxhash64(_normalised(line)), lambda h: _in_sorted(F.col("lines"), h))


def _base_failed(n_words: Column, n_repeat_words: Column, min_words: int, max_repeated: float) -> Column:
    return (n_words < min_words) | (n_repeat_words > max_repeated * n_words)


def _representatives(texts: DataFrame, frequent: DataFrame, min_words: int, max_repeated: float, max_removed: float) -> DataFrame:
    """``host, chosen``: hashes of one text for each group that would lose most of its words to the same lines, as a sorted array per host.

    Texts form a group if the smallest hash of their frequent lines is the same. So near copies are in one group, or in a few where that
    line was edited, and finding duplicates later leaves one of them.
    """
    # Spark computes the output of a generator once, and tests nothing on it before: so the repeated words are counted for few texts only.
    held = F.filter(F.split("text", "\n"), _is_frequent).alias("held")
    marked = texts.join(frequent, "host").select("host", F.explode(F.array(F.struct("text", held))).alias("t")).select("host", "t.text", "t.held")
    words = F.regexp_count("text", F.lit(WORD))
    lost = marked.where(F.size("held") > 0).where(F.regexp_count(F.array_join("held", "\n"), F.lit(WORD)) > max_removed * words)
    repeated = repeated_words(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    sound = lost.where(~_base_failed(words, repeated, min_words, max_repeated))
    first_line = F.array_min(F.transform("held", lambda l: F.xxhash64(_normalised(l))))
    groups = sound.groupBy("host", first_line.alias("line")).agg(F.min(F.xxhash64("text")).alias("text_hash"))
    return groups.groupBy("host").agg(F.sort_array(F.collect_set("text_hash")).alias("chosen"))


def _judged(docs: DataFrame, text_col: str, host_col: str, min_words: int, max_repeated: float, max_removed: float, line_limits: dict) -> DataFrame:
    """``row`` (the document's own columns), the counts, the verdicts and ``clean_text``."""
    frequent = staged(frequent_lines(docs, text_col, host_col, **line_limits), "frequent-lines")
    texts = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs[host_col].cast("string"), F.lit("")).alias("host"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    chosen = _representatives(texts.select("host", "text"), frequent, min_words, max_repeated, max_removed)
    frequent = staged(frequent.join(chosen, "host", "left"), "frequent-lines")
    whole = F.col("lines").isNull() | F.coalesce(_in_sorted(F.col("chosen"), F.xxhash64("text")), F.lit(False))
    clean = F.when(whole, F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), lambda l: ~_is_frequent(l)), "\n"))
    counted = texts.join(frequent, "host", "left").select("row", clean.alias("clean_text"), *[c.alias(n) for n, c in text_features(F.col("text")).items()])
    removed = F.col("n_words") - F.regexp_count("clean_text", F.lit(WORD))
    failed = _base_failed(F.col("n_words"), F.col("n_repeat_words"), min_words, max_repeated)
    return counted.withColumns({"base_failed": failed, "n_removed_words": removed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_removed_words") <= max_removed * F.col("n_words")))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        min_words: int = 50, max_repeated: float = 0.5, max_removed: float = 0.5, **line_limits) -> DataFrame:
    """Judge every document by its shape and by the lines that its host repeats.

    Returns one row per row of ``docs``: ``id_col``, the counts of :func:`text_features`, ``base_failed``,
    ``kept`` and ``n_removed_words``. The base check fails below ``min_words`` words or with more than ``max_repeated`` of
    the words in repeated 3-word windows; ``kept`` also needs that at most ``max_removed`` of the words stood in frequent
    lines (see :func:`frequent_lines` for ``line_limits``), or that no other text of its group is kept. A null text is empty and fails; null hosts form one host.
    """
    return _judged(docs, text_col, host_col, min_words, max_repeated, max_removed, line_limits).select(
        F.col("row")[id_col].alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words")


def clean_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", min_words: int = 50, max_repeated: float = 0.5,
                    max_removed: float = 0.5, **line_limits) -> DataFrame:
    """The documents that :func:`apply_quality_rules` keeps, without their hosts' frequent lines."""
    judged = _judged(docs, text_col, host_col, min_words, max_repeated, max_removed, line_limits).where("kept")
    return judged.select(*[F.col("clean_text" if c == text_col else "row." + f"`{c}`").alias(c) for c in docs.columns])
