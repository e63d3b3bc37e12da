"""Personal data in text: patterns propose spans, checks and context decide.

Everything is built from Spark SQL functions. Four base kinds are found by
pattern and a plain check of the match: e-mail addresses, IPv4 addresses,
payment cards (Luhn) and international phone numbers. Three more kinds are
proposed loosely and scored: account numbers (mod-97), national phone numbers
and credentials; words just before the span raise the score.

Positions count code points from 0, the end is exclusive. Matches of one kind
never overlap; matches of different kinds may.

Defined results: a NULL or empty text has no spans. Rows are kept as they are,
repeated ones too, and other columns are passed through by ``redact``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import free_name

CONTEXT_CHARS = 40
BLOCK = 256  # spans
TEXT_BLOCK = 4096  # characters
COVER_TYPE = "array<struct<start:int,end:int,kind:string>>"
SPANS_TYPE = "array<struct<start:int,end:int,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: value.substr(i, F.lit(1)))


def luhn(value: Column) -> Column:
    """True where the digits of ``value`` pass the Luhn checksum."""
    doubled = F.transform(_characters(F.reverse(_digits(value))),
                          lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod_97(value: Column) -> Column:
    """True where an international account number passes its checksum."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 4))
    rest = F.aggregate(_characters(moved), F.lit(0),
                       lambda a, c: F.when(c.rlike("[0-9]"), (a * 10 + c.try_cast("int")) % 97)
                       .otherwise((a * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def _count_between(value: Column, least: int, most: int) -> Column:
    return F.length(_digits(value)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """How one kind is found. ``hint`` is a cheap test that every text with a
    match passes; ``score`` counts without context, ``context`` adds 0.4."""

    name: str
    pattern: str
    hint: str
    check: Callable[[Column], Column]
    score: float = 1.0
    context: str | None = None


# Possessive runs and the look-behind keep matching linear in the text; they find the same spans.
BASE = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"@[A-Za-z0-9-]+\.", lambda v: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
         lambda v: v.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){15}", lambda v: _count_between(v, 16, 19) & luhn(v)),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9][ ().0-9-]", lambda v: _count_between(v, 8, 15)),
)
SCORED = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", r"\b[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
         mod_97, 0.8, r"(?i)iban|account|konto|compte|cuenta"),
    Kind("local_phone", r"(?<![+0-9.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
         r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", lambda v: F.lit(True), 0.3, r"(?i)phone|\btel|call|mobil|\bfax"),
    Kind("secret", r"(?<=[=:] ?)[A-Za-z0-9_/+-]{8,}", r"(?i)(?:password|passwd|secret|token|api.?key)\s?[=:]",
         lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]"), 0.2,
         r"(?i)(?:password|passwd|secret|token|api.?key)\s?[=:] ?$"),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _fold(items: Column, start: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through ``items`` with a state. ``step(state, item)`` gives the next state and
    a list to add to the result: struct(state, out). Results are gathered in blocks,
    since adding to one long array copies it each time."""
    def block(state: Column, own: Column) -> Column:
        def one(now: Column, item: Column) -> Column:
            after, out = step(now["state"], item)
            return F.struct(after.alias("state"), F.concat(now["out"], out).alias("out"))

        return F.aggregate(own, F.struct(state.alias("state"), F.array().cast(kind).alias("out")), one)

    def every(own: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.size(own) / BLOCK).cast("int")),
            F.struct(start.alias("state"), F.array().cast(f"array<{kind}>").alias("out")),
            lambda now, i: _let(block(now["state"], F.slice(own, i * BLOCK + 1, BLOCK)), lambda r: F.struct(
                r["state"].alias("state"), F.concat(now["out"], F.array(r["out"])).alias("out"))),
            lambda now: F.struct(now["state"].alias("state"), F.flatten(now["out"]).alias("out")))

    return _let(items, every)


def spans(text: Column, kind: Kind, least_score: float = 0.5) -> Column:
    """All spans of one kind, in order, with their scores."""
    # The pieces between matches and the matches themselves give every position.
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value"))

    def step(state: Column, part: Column) -> tuple[Column, Column]:
        begin = state["at"] + F.length(part["gap"])
        value = F.coalesce(part["value"], F.lit(""))
        score = F.lit(kind.score)
        before = F.lit("")
        if kind.context:
            before = F.right(F.concat(state["before"], part["gap"]), F.lit(CONTEXT_CHARS))
            score = score + F.when(before.rlike(kind.context), 0.4).otherwise(0.0)
            before = F.right(F.concat(before, value), F.lit(CONTEXT_CHARS))
        found = F.when(part["value"].isNotNull() & kind.check(value), F.array(F.struct(
            begin.alias("start"), (begin + F.length(value)).alias("end"), score.alias("score"))))
        return (F.struct((begin + F.length(value)).alias("at"), before.alias("before")),
                F.coalesce(found, F.array().cast(SPANS_TYPE)))

    found = _fold(parts, F.struct(F.lit(0).alias("at"), F.lit("").alias("before")), SPANS_TYPE, step)["out"]
    return F.when(text.rlike(kind.hint), F.filter(found, lambda s: s["score"] >= least_score)).otherwise(
        F.array().cast(SPANS_TYPE))


def _listed(kinds: tuple[Kind, ...]) -> Column:
    """``kind:start:end`` of all spans, by kind and then by start."""
    def named(kind: Kind) -> Column:
        return F.transform(kind.name, lambda s: F.concat_ws(
            ":", F.lit(kind.name), s["start"].cast("string"), s["end"].cast("string")))

    return F.concat(*map(named, kinds))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the number of spans of each base kind, a digest of the base
    spans, and all spans as text."""
    found = (docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
             .select("doc_id", *[spans(F.coalesce("text", F.lit("")), k).alias(k.name) for k in BASE + SCORED]))
    return found.select(
        "doc_id", *[F.size(k.name).cast("bigint").alias(f"n_{k.name}") for k in BASE],
        F.sha2(F.array_join(_listed(BASE), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(_listed(BASE + SCORED), ",").alias("spans"))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows with every span replaced by its kind in angle brackets.
    Of overlapping spans, the one that starts first, then the longest, names the
    replacement, which covers them all. NULL stays NULL."""
    kinds = BASE + SCORED
    text = F.col(text_column)
    own = [free_name(docs, f"_spans_{k.name}") for k in kinds]

    def named(column: str, kind: Kind) -> Column:
        return F.transform(column, lambda s: F.struct(
            s["start"].alias("start"), (-s["end"]).alias("until"), F.lit(kind.name).alias("kind")))

    every = F.concat(*map(named, own, kinds))

    def merge(last: Column, s: Column) -> tuple[Column, Column]:
        """``last`` is the span that may still grow; it is done when another starts behind it."""
        new = F.struct(s["start"].alias("start"), (-s["until"]).alias("end"), s["kind"].alias("kind"))
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], -s["until"]).alias("end"), last["kind"].alias("kind"))
        apart = last.isNull() | (s["start"] >= last["end"])
        return F.when(apart, new).otherwise(grown), F.when(last.isNotNull() & apart, F.array(last)).otherwise(F.array().cast(COVER_TYPE))

    nothing = F.lit(None).cast(COVER_TYPE[len("array<"):-1])
    cover = _let(_fold(F.array_sort(every), nothing, COVER_TYPE, merge), lambda r: F.concat(r["out"], F.array(r["state"])))

    def mask(own: Column) -> Column:
        blocks, cover = own["blocks"], own["cover"]

        def piece(begin: Column, end: Column) -> Column:
            first, last = (F.floor(at / TEXT_BLOCK).cast("int") for at in (begin, end))
            return F.array_join(F.slice(blocks, first + 1, last - first + 1), "").substr(begin % TEXT_BLOCK + 1, end - begin)

        head = F.transform(cover, lambda s, i: F.concat(
            piece(F.when(i == 0, 0).otherwise(F.get(cover, i - 1)["end"]), s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.concat(F.array_join(head, ""), piece(F.element_at(cover, -1)["end"], own["length"]))

    # Cut into blocks, since finding a position in a long text reads it from its start.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))
    parts = F.struct(blocks.alias("blocks"), cover.alias("cover"), F.length(text).alias("length"))
    masked = F.when(F.size(every) > 0, _let(parts, mask)).otherwise(text)
    return docs.withColumns({c: spans(text, k) for c, k in zip(own, kinds)}).withColumn(text_column, masked).select(*docs.columns)
