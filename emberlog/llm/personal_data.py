"""Find personal data in texts: patterns propose, checks confirm, context adjusts.

Each kind has a regular expression that proposes spans, a check of the digits
or letters found (Luhn for cards, mod 97 for IBANs, ranges for addresses) and
a confidence that nearby words raise.  A span is reported when its confidence
reaches a threshold.  Everything runs as Spark SQL functions.

Spark returns the matches of a pattern but not where they are.  Splitting the
text at the same pattern gives what lies between them, and the lengths of both
add up to the positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers and look-behinds keep the patterns linear on long runs of letters or digits.
_LOCAL = "[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class Kind:
    """What to look for: ``hint`` is text that every match holds, a cheap first test."""

    name: str
    pattern: str
    confidence: float
    hint: str = ""
    context: str = ""


KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 1.0, hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 1.0, hint="."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", 1.0),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 1.0, hint="+"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+\b", 0.9, context=r"(?i)iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, hint="-", context=r"(?i)\bssn\b|social security"),
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn's checksum: from the right, every second digit doubled, digit sums add up to a multiple of ten."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    worth = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d)))
    return F.aggregate(worth, F.lit(0), lambda a, d: a + d) % 10 == 0


def passes_mod97(text: Column) -> Column:
    """The IBAN check: first four characters moved to the end, letters as 10 to 35, remainder 1 by 97."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.between("A", "Z"), F.ascii(c) - 55).otherwise(F.coalesce(c.try_cast("int"), F.lit(0)))
    step = lambda a, c: (a * F.when(c.between("A", "Z"), 100).when(c == "", 1).otherwise(10) + value(c)) % 97
    return F.aggregate(turned, F.lit(0), step) == 1


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(_digits(found)).between(14, 19), passes_luhn(_digits(found))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    if kind == "iban":
        return passes_mod97(found)
    if kind == "ssn":
        return ~found.rlike("^(000|666|9)|-00-|-0000$")
    return F.lit(True)


def _spans(text: Column, kind: Kind, nearby: int, boost: float, threshold: float) -> Column:
    """Array of (start, end, kind, confidence) in code points, end exclusive."""
    between = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    sized = F.zip_with(found, between, lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap"), F.length(m).alias("n")))
    start = F.lit(0)
    placed = F.aggregate(
        F.filter(sized, lambda x: x["m"].isNotNull()),
        F.struct(start.alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int,m:string>>)").alias("out")),
        lambda a, x: F.struct(
            (a["at"] + x["gap"] + x["n"]).alias("at"),
            F.when(_confirmed(kind.name, x["m"]), F.concat(a["out"], F.array(F.struct(
                (a["at"] + x["gap"]).alias("start"), (a["at"] + x["gap"] + x["n"]).alias("end"), x["m"].alias("m")
            )))).otherwise(a["out"]).alias("out"),
        ),
        lambda a: a["out"],
    )

    def rated(x: Column) -> Column:
        confidence = F.lit(kind.confidence)
        if kind.context:
            before = F.greatest(x["start"] - nearby, F.lit(0))
            around = F.substr(text, before + 1, x["end"] - before + nearby)
            confidence = F.least(F.lit(1.0), confidence + F.when(around.rlike(kind.context), boost).otherwise(0.0))
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind.name).alias("kind"), confidence.alias("confidence"))

    spans = F.filter(F.transform(placed, rated), lambda x: x["confidence"] >= threshold)
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,kind:string,confidence:double>>)")
    return F.when(F.contains(text, F.lit(kind.hint)) if kind.hint else text.rlike("[0-9]"), spans).otherwise(none)


def find_personal_data(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    nearby: int = 40,
    boost: float = 0.4,
    threshold: float = 0.5,
) -> DataFrame:
    """The spans of personal data in every text.

    Returns the key and one column of spans for each kind, in text order, each
    with ``start``, ``end`` (code points, end exclusive), ``kind`` and
    ``confidence``.  Context words within ``nearby`` characters add ``boost``;
    spans below ``threshold`` are left out.  A null text is an empty one.
    Spans of different kinds may overlap.  Every row is searched by itself.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), *[_spans(text, kind, nearby, boost, threshold).alias(kind.name) for kind in KINDS])
