"""Personal data: regular expressions propose spans, checksums confirm them, context words adjust the score.

Everything is a column expression; no Python runs on the executors. A pattern's matches come from
``regexp_extract_all`` and the text between them from ``split``; the running sum of both lengths
gives each match's place. Patterns use possessive repeats and start only where a run of their
characters starts or a match has ended, so their time is linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SPANS = "array<struct<start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def _valid_iban(value: Column) -> Column:
    """Country code and check digits moved to the end, letters read as 10 to 35, the number is 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 30), F.substring(plain, 1, 4))
    step = lambda rest, c: F.when(F.ascii(c) >= 65, rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97
    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``hint`` is cheap to look for and in every text that has a match."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = True


KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True), 0.8, "mail|contact|write"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", lambda v: v.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"), 0.5, "ip|host|server|address|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", _valid_card, 0.7, "card|visa|pay|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: F.length(_digits(v)).between(8, 15), 0.6, "phone|call|tel|mobil|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "", _valid_iban, 0.4, "iban|bank|account|konto|cuenta|compte", certain=False),
)
#: A span of a kind that isn't certain counts from this score on; what a context word adds.
ENOUGH, CONTEXT, NEARBY = 0.4, 0.2, 40


def _matches(text: Column, kind: Kind) -> Column:
    """(start, end, value) of each valid match; code points, the end not included."""
    found, between = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def place(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        own = F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(pair["valid"], F.concat(so_far["spans"], own)).otherwise(so_far["spans"]).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, b: F.struct(v.alias("value"), b.alias("before"), kind.valid(v).alias("valid")))
    placed = F.aggregate(pairs, begin, place, lambda x: x["spans"])
    possible = text.contains(kind.hint) if kind.hint else text.rlike("[0-9][^A-Za-z]?[0-9]")
    return F.when(possible & text.rlike(kind.pattern), placed).otherwise(F.array().cast(_SPANS))


def _scored(text: Column, spans: Column, kind: Kind) -> Column:
    """The spans with their kind and a score, higher if a context word stands just before."""

    def score(s: Column) -> Column:
        first = F.greatest(s["start"] - NEARBY, F.lit(0))
        before = F.lower(F.substring(text, first + 1, s["start"] - first))
        return F.round(F.lit(kind.score) + F.when(before.rlike(rf"\b(?:{kind.context})"), F.lit(CONTEXT)).otherwise(F.lit(0.0)), 2)

    out = F.transform(spans, lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score(s).alias("score")))
    return out if kind.certain else F.filter(out, lambda s: s["score"] >= ENOUGH)


def with_personal_data(docs: DataFrame, text: str = "text", column: str = "personal_data") -> DataFrame:
    """``docs`` with an array of (kind, start, end, score), by kind as in ``KINDS``, then by start.

    Null texts count as empty and give an empty array. A column of that name is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != column]
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    found = docs.select(*kept, F.struct(*[_matches(whole, k).alias(k.name) for k in KINDS]).alias(column))
    return found.withColumn(column, F.concat(*[_scored(whole, F.col(column)[k.name], k) for k in KINDS]))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets; null texts stay null.

    Of overlapping spans the first to start counts, and reaches to the end of the last.
    """
    spans = "personal data"
    merged = "array<struct<kind:string,start:int,end:int>>"

    def join(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        own = F.array(F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        longer = F.array(F.struct(last["kind"].alias("kind"), last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end")))
        return F.when(F.size(done) == 0, own).when(s["start"] < last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), longer)).otherwise(F.concat(done, own))

    by_start = F.array_sort(F.transform(F.col(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = with_personal_data(docs, text, spans).withColumn(spans, F.aggregate(by_start, F.array().cast(merged), join))
    source, s = F.col(f"`{text}`"), F.col(spans)
    ends = F.concat(F.array(F.lit(0)), F.transform(s, lambda x: x["end"]))
    parts = F.zip_with(s, F.slice(ends, 1, F.size(s)), lambda x, end: F.concat(F.substring(source, end + 1, x["start"] - end), F.lit("<"), F.upper(x["kind"]), F.lit(">")))
    tail = F.substring(source, F.element_at(ends, -1) + 1, F.length(source))
    return found.withColumn(text, F.when(F.size(s) > 0, F.concat(F.array_join(parts, ""), tail)).otherwise(source)).select(*[F.col(f"`{c}`") for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, payment cards, phone numbers and bank accounts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found, spans = with_personal_data(docs), F.col("personal_data")
    certain = [k.name for k in KINDS if k.certain]
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in certain]
    base = F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(certain))), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), _listed(spans).alias("spans"), F.transform(spans, lambda s: s["score"]).alias("scores"))
