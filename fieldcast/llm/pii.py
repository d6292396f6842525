"""Finding and hiding personal data with patterns, checksums and the words nearby.

Patterns propose spans, checks confirm them (the Luhn sum of card numbers, the remainder modulo 97 of bank
accounts, ranges and digit counts of the others). Words near a span raise its score; words between it and the
match before it lower the score, as those belong to this span alone.
Everything runs as Spark expressions within the row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm import tables
from fieldcast.llm.spans import bound, chunks, matches, part, running

NEAR, ENOUGH = 60, 0.5  # code points on each side of a span that count as near; the least score of a span

# Characters of a bank account, without spaces, and the countries whose accounts have that many.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def account_pattern() -> str:
    """Accounts in groups of four, with or without spaces: of the country's length, so that a word after one isn't taken
    for its last group, or else of any length."""

    def groups(length: int) -> str:
        whole, rest = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{whole}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")

    known = "|".join(f"(?:{countries})[0-9]{{2}}{groups(length)}" for length, countries in ACCOUNT_LENGTHS.items())
    other = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    """``sign``: a text without it has no match. ``score``: without helpful words; ``certain`` kinds need none."""

    name: str
    sign: str
    pattern: str
    score: float
    certain: bool
    helps: str
    harms: str


# In the order in which spans of one start are listed. A match starts where its run of characters starts, or where the
# match before it ended: any later start in the run would match or fail alike. Possessive repeats never go back.
KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, True, "mail|contact|write", "example|sample"),
    Kind("ip", ".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7, True, "ip|address|host|server|client", "version|release|section"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9]){11,}+", 0.8, True, "card|visa|master|credit|pay", "order|invoice|isbn"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.8, True, "phone|tel|call|mobile|fax", "score|degrees"),
    Kind("iban", "", account_pattern(), 0.9, False, "iban|account|bank", "sample"),
    Kind("ssn", "-", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3, False, "ssn|social security|tax id", "part|order"),
]


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second counts double, less nine above nine."""
    reversed_digits = F.filter(F.split(F.reverse(number), ""), lambda d: d != "")

    def value(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (i % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(reversed_digits, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def account_check(found: Column) -> Column:
    """Whether a bank account leaves 1 modulo 97, its first four characters moved to the end and letters as 10 to 35."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    signs = F.filter(F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), ""), lambda s: s != "")

    def add(rest: Column, sign: Column) -> Column:
        letter = sign >= "A"
        value = F.when(letter, F.ascii(sign) - 55).otherwise(F.ascii(sign) - 48)
        return (rest * F.when(letter, 100).otherwise(10) + value) % 97

    return F.aggregate(signs, F.lit(0), add) == 1


def confirmed(kind: Kind, found: Column) -> Column:
    if kind.name == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?+"
        return found.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind.name == "card":
        return F.length(digits(found)).between(12, 19) & luhn(digits(found))
    if kind.name == "phone":
        return F.length(digits(found)).between(9, 15)
    if kind.name == "iban":
        return account_check(found)
    return F.lit(True)


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def spans_of(kind: Kind, rank: int, text: Column, pieces: Column) -> Column:
    """The confirmed spans of one kind; ``pieces`` are the text's chunks."""

    def span(m: Column) -> Column:
        before, after = part(pieces, F.greatest(m["start"] - NEAR, F.lit(0)), m["start"]), part(pieces, m["end"], m["end"] + NEAR)
        helped = F.lower(F.concat_ws("\n", before, after)).rlike(kind.helps)
        harmed = F.lower(F.right(m["before"], F.lit(NEAR))).rlike(kind.harms)
        score = kind.score + F.when(helped, 0.3).otherwise(0.0) - F.when(harmed, 0.3).otherwise(0.0)
        return F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
            F.round(F.least(F.lit(1.0), score), 2).alias("score"),
        )

    found = F.transform(F.filter(matches(text, kind.pattern), lambda m: confirmed(kind, m["found"])), span)
    if not kind.certain:
        found = F.filter(found, lambda s: s["score"] >= ENOUGH)
    return F.when(F.contains(text, F.lit(kind.sign)) & text.rlike(kind.pattern), found.cast(SPANS))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``spans``: array of (start, rank, end, kind, score) by start, then in the order of kinds.

    Places count code points from 0, the end is exclusive. Matches of a kind are taken from the left without
    overlaps; spans of different kinds may overlap. Emails, addresses, cards and phones that pass their check
    always stay; other kinds need a score of 0.5. A null text has no spans. Other columns stay; ``spans`` is replaced.
    """
    empty = F.lit([]).cast(SPANS)
    every = lambda pieces: F.concat(*[F.coalesce(spans_of(kind, i, F.col(text), pieces), empty) for i, kind in enumerate(KINDS)])
    return docs.withColumn("spans", F.array_sort(F.coalesce(bound(chunks(F.col(text)), every), empty)))


def hide_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one, named after the first.

    ``spans`` are in the order of their starts.
    """

    def written(pieces: Column) -> Column:
        ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b), F.lit(0))
        reached = F.concat(F.array(F.lit(0)), ends)  # where the text before each span is done, and before the rest

        def name(s: Column, end: Column) -> Column:
            free = s["start"] >= end
            return F.when(free, F.concat(part(pieces, end, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

        def joined(reached: Column) -> Column:
            hidden = F.zip_with(spans, F.slice(reached, F.lit(1), F.size(spans)), name)
            rest = part(pieces, F.element_at(reached, -1), F.length(text))
            return F.concat(F.array_join(hidden, ""), rest)

        return bound(reached, joined)

    return F.when(F.size(spans) > 0, bound(chunks(text), written)).otherwise(text)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the four common kinds, a digest of their places, and all spans."""
    docs = find_personal_data(tables.documents(spark, folder).select("doc_id", "text"))
    common = [k.name for k in KINDS[:4]]
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select(
        "doc_id",
        *[count(name) for name in common],
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < len(common))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
