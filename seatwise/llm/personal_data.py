"""Finding and masking personal data in texts.

Regular expressions propose spans, checks such as Luhn and mod-97 confirm them,
and words shortly before a span raise or lower its score. E-mail and IP addresses,
card and phone numbers that pass their check always count; account numbers and
identity numbers need a score of at least ``MIN_SCORE``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.expressions import bind

MIN_SCORE = 0.5
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` is that of a confirmed span without context words."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    against: str = ""


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _mod97(text: Column) -> Column:
    """Whether an account number (IBAN) has the checksum 1: country and check digits go last, letters count from 10."""
    plain = F.regexp_replace(text, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).when(
        c.between("0", "9"), (a * 10 + (F.ascii(c) - 48)) % 97).otherwise((a * 100 + (F.ascii(c) - 55)) % 97))
    return value == 1


# The patterns start only where no longer match could have begun, so that long runs of
# letters or digits take linear time. \G allows a match right after the previous one.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)|0++(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda m: bind(_digits(m), lambda d: F.length(d).between(16, 19) & F.call_function("luhn_check", d))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15)),
)
EXTRA_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _mod97, 0.6,
         r"(?i)\b(iban|account|konto|cuenta|compte|bank)\b", r"(?i)\b(part|serial|model|order)\b"),
    Kind("id_number", r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])", lambda m: ~m.rlike(r"^(000|666|9..)|-00-|-0000$"), 0.3,
         r"(?i)\b(ssn|social security|passport|tax id|identity)\b", r"(?i)\b(part|serial|model|order)\b"),
)


def find_spans(text: Column, kind: Kind) -> Column:
    """Spans ``struct<kind, start, end, score>`` of one kind in a non-null text, leftmost first and not overlapping.

    ``start`` and ``end`` count code points; ``end`` is exclusive.
    """
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def walk(found: Column) -> Column:
        gaps, matches = found["gaps"], found["matches"]

        def step(state: Column, i: Column) -> Column:
            gap, match = F.get(gaps, i), F.get(matches, i)
            start = state["at"] + F.length(gap)
            end = start + F.length(match)
            before = F.right(F.concat(state["before"], gap), F.lit(_CONTEXT_CHARS)) if kind.context else F.lit("")
            score = F.lit(kind.score)
            if kind.context:
                score = score + F.when(before.rlike(kind.context), 0.4).otherwise(0.0)
            if kind.against:
                score = score - F.when(before.rlike(kind.against), 0.4).otherwise(0.0)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.cast("double").alias("score"))
            keep = kind.confirmed(match) & (score >= MIN_SCORE)
            after = F.right(F.concat(before, match), F.lit(_CONTEXT_CHARS)) if kind.context else F.lit("")
            return F.struct(end.alias("at"), after.alias("before"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), empty.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), start, step, lambda s: s["spans"])

    found = F.struct(F.split(text, kind.pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"))
    return F.when(text.rlike(kind.pattern), bind(found, walk)).otherwise(empty)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns one row per row of ``docs``: ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``
    (of the list ``kind:start:end,...`` of these four kinds), ``spans`` (that list for all kinds) and ``found`` (the spans as
    structs with scores). A null text is empty, without spans.
    """
    kinds = BASE_KINDS + EXTRA_KINDS
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.select("id", *[find_spans(F.col("text"), k).alias(k.name) for k in kinds])
    return found.select(
        F.col("id").alias(id_col), *[F.size(k.name).cast("bigint").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(_listed(F.concat(*[k.name for k in BASE_KINDS])), 256).alias("base_sha256"),
        _listed(F.concat(*[k.name for k in kinds])).alias("spans"), F.concat(*[k.name for k in kinds]).alias("found"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text_col`` replaced by its kind, such as ``<email>``.

    Where spans overlap, the one that starts first is replaced, then the next that starts after its end. Null texts stay null.
    """
    text = F.col(text_col)
    spans = F.array_sort(F.transform(F.concat(*[find_spans(text, k) for k in BASE_KINDS + EXTRA_KINDS]),
                                     lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["start"] < state["at"], state).otherwise(
            F.struct((-s["back"]).alias("at"), F.concat(state["parts"], F.array(piece)).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = bind(spans, lambda found: F.when(F.size(found) == 0, text).otherwise(F.aggregate(
        found, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))))
    return docs.withColumn(text_col, F.when(text.isNotNull(), masked))
