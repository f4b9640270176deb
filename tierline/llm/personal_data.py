"""Finding personal data in texts.

Regular expressions propose spans. Those with a checksum have to pass it: Luhn for payment
cards, mod 97 for bank accounts (IBAN). Each kind has a score of its own, and words nearby
that name the kind raise it; spans under ``min_score`` are dropped. E-mail and network
addresses, cards and international phone numbers pass by their form alone, local phone and
social security numbers only with such a word.

Spans count code points from 0, ends excluded. Matches of a kind don't overlap and are
found from the left; a match that fails its test isn't tried again from a later start. Null
and empty texts have no spans. Repeated rows each get their own.

The patterns never give back what they have taken and start only where a run of their
characters starts, so the time for a text is in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL_PART = "[A-Za-z0-9._%+-]"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    def fits(part: Column) -> Column:
        bare = F.ltrim(part, F.lit("0"))
        return (F.length(bare) <= 3) & (F.coalesce(bare.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(match, "[.]"), fits)


def _is_card(match: Column) -> Column:
    return F.when(F.length(_digits(match)).between(13, 19), F.call_function("luhn_check", _digits(match))).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    """The account number read as one integer, letters as 10 to 35, leaves 1 when divided by 97."""
    bare = F.translate(match, " ", "")
    turned = F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(step(rest, char))) == 1


#: Countries by the length of their account numbers. It tells where a number written in groups ends.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN_GROUPED = "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{n - 4}}}" for n, c in _IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``needs`` is text without which there is no match."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    needs: str


_always = lambda match: F.lit(True)

KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL_PART})|\G){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.8, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, 0.6, "ip|address|host|server", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9]++(?:[\x20-][0-9]++)*+", _is_card, 0.7, "card|visa|credit|payment", "[0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 0.7, "phone|call|tel|fax|mobile", r"\+[0-9]"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN_GROUPED}|[A-Z0-9]{{15,34}})(?![A-Za-z0-9])", _is_iban, 0.8, "iban|account|bank", "[A-Z]{2}[0-9]{2}"),
    Kind("local_phone", r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", _always, 0.3, "phone|call|tel|fax|mobile", "[0-9]{4}"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _always, 0.3, "ssn|social security", "[0-9]-[0-9]"),
)

SPAN = "struct<kind:string,start:int,end:int,score:double>"


#: Characters of a piece of text, in which context words are looked for.
PIECE = 1024


def running_totals(sizes: Column) -> Column:
    """The sums of an array's numbers up to each one.

    Arrays can't grow in place, so adding elements one by one would take quadratic time. The
    totals are found for some blocks, then within each block. ``sizes`` has to be a plain column.
    """
    width = F.ceil(F.sqrt(F.size(sizes))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), width - 1), lambda k: F.slice(sizes, k * width + 1, width))
    blocks = F.filter(blocks, lambda block: F.size(block) > 0)
    add = lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size))
    # Each block comes with the total before it.
    before = F.struct(F.lit(0).alias("total"), F.array().cast("array<struct<total:int,block:array<int>>>").alias("found"))
    sums = lambda done, block: F.struct(
        F.aggregate(block, done["total"], lambda total, size: total + size).alias("total"),
        F.concat(done["found"], F.array(F.struct(done["total"].alias("total"), block.alias("block")))).alias("found"),
    )
    each = F.aggregate(blocks, before, sums, lambda done: done["found"])
    totals = F.flatten(F.transform(each, lambda part: F.slice(F.aggregate(part["block"], F.array(part["total"]), add), 2, width)))
    return F.when(F.size(sizes) > 0, totals).otherwise(F.array().cast("array<int>"))


def _around(start: Column, end: Column) -> Column:
    """The lower-cased text between two places that are at most ``PIECE`` characters apart."""
    piece = F.floor(start / PIECE).cast("int")
    both = F.concat(F.coalesce(F.get("_pieces", piece), F.lit("")), F.coalesce(F.get("_pieces", piece + 1), F.lit("")))
    return F.lower(F.substring(both, start - piece * PIECE + 1, end - start))


def _spans(kind: Kind, reach: int) -> Column:
    """The kind's valid matches, with their places and scores."""

    def span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        word = rf"\b(?:{kind.context})"
        near = _around(F.greatest(start - reach, F.lit(0)), start).rlike(word) | _around(end, end + reach).rlike(word)
        score = F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)
        return F.when(kind.valid(match), F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score")))

    return F.filter(F.zip_with(f"_{kind.name}", f"_{kind.name}_ends", span), lambda found: found.isNotNull())


def find_spans(docs: DataFrame, text: str = "text", min_score: float = 0.5, reach: int = 40, into: str = "spans") -> DataFrame:
    """``docs`` with an array of (kind, start, end, score) in ``into``, ordered by kind as listed in ``KINDS``, then start.

    A word that raises a score may stand up to ``reach`` characters (``PIECE`` at most) before
    or after the span.
    """
    docs = docs.drop(into)
    source = F.col(f"`{text}`")
    others = [F.col(f"`{c}`") for c in docs.columns]
    matched = docs.select(*others, *[
        F.when(source.rlike(k.needs), F.regexp_extract_all(source, F.lit(k.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")).alias(f"_{k.name}")
        for k in KINDS
    ])
    # Texts between matches and the matches themselves add up to the matches' places.
    length = lambda gap, match: F.when(match.isNotNull(), F.length(gap) + F.length(match))
    sizes = lambda k: F.filter(F.zip_with(F.split(source, k.pattern), f"_{k.name}", length), lambda size: size.isNotNull())
    sized = matched.select("*", *[F.when(F.size(f"_{k.name}") > 0, sizes(k)).otherwise(F.array().cast("array<int>")).alias(f"_{k.name}_sizes") for k in KINDS])
    some = reduce(lambda a, b: a | b, [F.size(f"_{k.name}") > 0 for k in KINDS])
    pieces = F.when(some, F.regexp_extract_all(source, F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("_pieces")
    placed = sized.select("*", pieces, *[running_totals(F.col(f"_{k.name}_sizes")).alias(f"_{k.name}_ends") for k in KINDS])
    found = F.filter(reduce(F.concat, [_spans(k, reach) for k in KINDS]), lambda span: span["score"] >= min_score)
    return placed.select(*others, found.alias(into))
