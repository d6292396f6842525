"""Finding licences in texts with ordered signature rules.

A rule is a regular expression with a label, words without which it can't match, and its place in the
order. A text is searched only with the rules whose words it holds all, wherever they stand. Where detections overlap, one that lies within another of an earlier rule is dropped, so
"licensed under the Apache License, Version 2.0" is one grant and not also a mention of its name.
Everything runs as Spark expressions within the row; no text is sent anywhere.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm import tables
from fieldcast.llm.spans import bound, matches, running

LETTER = r"0-9A-Za-z\x{80}-\x{10FFFF}"  # characters of words
GAP = f"[^{LETTER}]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

SINCE = r",?\s*(?:\(?version\s+|ver\.?\s*|v\.?\s*)?"  # between a name and its version
GNU = r"(?:gnu\s+)?"
GPL = rf"(?<!(?:affero|lesser|library)\s{{1,9}}){GNU}general\s+public\s+licen[sc]e(?:\s*\(gpl\))?"
CC = r"(?:cc|creative\s+commons)[\s-]+"
ATTRIBUTION = r"creative\s+commons[\s-]+attribution"
CC_VERSION = r"(?:\s+[1-4]\.[05])?"

# Licences: label, words that every match of the name holds, the name as a pattern, and the address of the text or an empty string.
LICENCES = [
    ("apache-2.0", "apache", r"apache\s+(?:software\s+)?licen[sc]e(?:,?\s+version)?\s+2(?:\.0)?", "apache.org/licenses/license-2.0"),
    ("apache-1.1", "apache", r"apache\s+(?:software\s+)?licen[sc]e,?\s+(?:version\s+)?1\.1", "apache.org/licenses/license-1.1"),
    ("apache", "apache", r"apache\s+(?:software\s+)?licen[sc]e", "apache.org/licenses"),
    ("mit", "", r"(?:mit|expat)\s+licen[sc]e", "opensource.org/licenses/mit"),
    ("bsd-2-clause", "bsd", r"(?:(?:2-clause|two-clause|simplified|freebsd)\s+bsd|bsd[\s-]+(?:2|two)-clause)\s+licen[sc]e", "opensource.org/licenses/bsd-2-clause"),
    ("bsd-3-clause", "bsd", r"(?:(?:3-clause|three-clause|new|modified|revised)\s+bsd|bsd[\s-]+(?:3|three)-clause)\s+licen[sc]e", "opensource.org/licenses/bsd-3-clause"),
    ("bsd-4-clause", "bsd", r"(?:(?:4-clause|original)\s+bsd|bsd[\s-]+4-clause)\s+licen[sc]e", ""),
    ("bsd", "bsd", r"bsd(?:-style)?\s+licen[sc]e", "opensource.org/licenses/bsd"),
    ("agpl-3.0", "affero", rf"{GNU}affero\s+general\s+public\s+licen[sc]e(?:{SINCE}3(?:\.0)?)?", "gnu.org/licenses/agpl"),
    ("lgpl-2.1", "lesser", rf"{GNU}lesser\s+general\s+public\s+licen[sc]e{SINCE}2\.1", "gnu.org/licenses/lgpl-2.1"),
    ("lgpl-3.0", "lesser", rf"{GNU}lesser\s+general\s+public\s+licen[sc]e{SINCE}3(?:\.0)?", "gnu.org/licenses/lgpl-3.0"),
    ("lgpl-2.0", "library", rf"{GNU}library\s+general\s+public\s+licen[sc]e{SINCE}2(?:\.0)?", "gnu.org/licenses/old-licenses/lgpl-2.0"),
    ("lgpl", "general public", rf"{GNU}(?:lesser|library)\s+general\s+public\s+licen[sc]e", "gnu.org/licenses/lgpl"),
    ("gpl-2.0", "general public 2", rf"{GPL}{SINCE}2(?:\.0)?", "gnu.org/licenses/gpl-2.0"),
    ("gpl-3.0", "general public 3", rf"{GPL}{SINCE}3(?:\.0)?", "gnu.org/licenses/gpl-3.0"),
    ("gpl", "general public gnu", r"gnu\s+general\s+public\s+licen[sc]e", "gnu.org/licenses/gpl"),
    ("gpl-2.0", "gpl 2", rf"{GNU}gpl{SINCE}2(?:\.0)?", ""),
    ("gpl-3.0", "gpl 3", rf"{GNU}gpl{SINCE}3(?:\.0)?", ""),
    ("gpl", "gpl gnu", r"gnu\s+gpl", ""),
    ("gfdl", "free documentation", r"(?:gnu\s+)?free\s+documentation\s+licen[sc]e", "gnu.org/licenses/fdl"),
    ("mpl-2.0", "mozilla", rf"mozilla\s+public\s+licen[sc]e{SINCE}2(?:\.0)?", "mozilla.org/mpl/2.0"),
    ("mpl-1.1", "mozilla", rf"mozilla\s+public\s+licen[sc]e{SINCE}1\.1", "mozilla.org/mpl/1.1"),
    ("epl-2.0", "eclipse", rf"eclipse\s+public\s+licen[sc]e{SINCE}2(?:\.0)?", "eclipse.org/legal/epl-2.0"),
    ("epl-1.0", "eclipse", r"eclipse\s+public\s+licen[sc]e", "eclipse.org/legal/epl"),
    ("cddl-1.0", "common development", r"common\s+development\s+and\s+distribution\s+licen[sc]e", "opensource.org/licenses/cddl"),
    ("eupl-1.2", "european union public", r"european\s+union\s+public\s+licen[sc]e", "eupl.eu"),
    ("isc", "isc", r"isc\s+licen[sc]e", "opensource.org/licenses/isc"),
    ("zlib", "zlib", r"zlib(?:/libpng)?\s+licen[sc]e", "opensource.org/licenses/zlib"),
    ("artistic-2.0", "artistic", r"artistic\s+licen[sc]e", "opensource.org/licenses/artistic"),
    ("bsl-1.0", "boost", r"boost\s+software\s+licen[sc]e", "boost.org/license_1_0"),
    ("python-2.0", "python", r"python\s+software\s+foundation\s+licen[sc]e", "docs.python.org/license"),
    ("postgresql", "postgresql", r"postgresql\s+licen[sc]e", "postgresql.org/about/licence"),
    ("unlicense", "licen unlicense", r"the\s+unlicense", "unlicense.org"),
    ("wtfpl", "what the fuck", r"do\s+what\s+the\s+fuck\s+you\s+want\s+to\s+public\s+licen[sc]e", "wtfpl.net"),
    ("ofl-1.1", "open font", r"(?:sil\s+)?open\s+font\s+licen[sc]e", "scripts.sil.org/ofl"),
    ("odbl-1.0", "open database", r"open\s+database\s+licen[sc]e", "opendatacommons.org/licenses/odbl"),
    ("ms-pl", "microsoft public", r"microsoft\s+public\s+licen[sc]e", "opensource.org/licenses/ms-pl"),
    ("cc0-1.0", "cc0", r"(?:creative\s+commons\s+)?cc0(?:\s+1\.0)?(?:\s+universal)?", "creativecommons.org/publicdomain/zero"),
    ("cc-by-nc-nd", "by-nc-nd", rf"{CC}by-nc-nd{CC_VERSION}", "creativecommons.org/licenses/by-nc-nd"),
    ("cc-by-nc-sa", "by-nc-sa", rf"{CC}by-nc-sa{CC_VERSION}", "creativecommons.org/licenses/by-nc-sa"),
    ("cc-by-nc", "by-nc", rf"{CC}by-nc{CC_VERSION}(?!-)", "creativecommons.org/licenses/by-nc/"),
    ("cc-by-nd", "by-nd", rf"{CC}by-nd{CC_VERSION}", "creativecommons.org/licenses/by-nd"),
    ("cc-by-sa", "by-sa", rf"{CC}by-sa{CC_VERSION}", "creativecommons.org/licenses/by-sa"),
    ("cc-by", "cc by", rf"cc[\s-]+by{CC_VERSION}(?!-)", "creativecommons.org/licenses/by/"),
    ("cc-by", "creative commons by", rf"creative\s+commons[\s-]+by{CC_VERSION}(?!-)", ""),
    ("cc-by-nc-nd", "attribution noncommercial", rf"{ATTRIBUTION}[\s-]+noncommercial[\s-]+no(?:derivs|derivatives){CC_VERSION}", ""),
    ("cc-by-nc-sa", "attribution noncommercial", rf"{ATTRIBUTION}[\s-]+noncommercial[\s-]+share\s?alike{CC_VERSION}", ""),
    ("cc-by-nc", "attribution noncommercial", rf"{ATTRIBUTION}[\s-]+noncommercial{CC_VERSION}", ""),
    ("cc-by-nd", "attribution creative", rf"{ATTRIBUTION}[\s-]+no(?:derivs|derivatives){CC_VERSION}", ""),
    ("cc-by-sa", "attribution creative", rf"{ATTRIBUTION}[\s-]+share\s?alike{CC_VERSION}", ""),
    ("cc-by", "attribution creative", rf"{ATTRIBUTION}{CC_VERSION}", ""),
]

# Sentences that only one family of licences has: label, words that every match holds, pattern.
SENTENCES = [
    ("mit", "permission is hereby granted", r"permission\s+is\s+hereby\s+granted,?\s+free\s+of\s+charge,?\s+to\s+any\s+person\s+obtaining\s+a\s+copy"),
    ("isc", "permission use, copy, modify, distribute software purpose", r"permission\s+to\s+use,\s+copy,\s+modify,\s+and(?:/or)?\s+distribute\s+this\s+software\s+for\s+any\s+purpose"),
    ("postgresql", "permission documentation without written agreement", r"permission\s+to\s+use,\s+copy,\s+modify,\s+and\s+distribute\s+this\s+software\s+and\s+its\s+documentation\s+for\s+any\s+purpose,\s+without\s+fee,\s+and\s+without\s+a\s+written\s+agreement"),
    ("apache-2.0", "compliance licen except", r"may\s+not\s+use\s+this\s+file\s+except\s+in\s+compliance\s+with\s+the\s+licen[sc]e"),
    ("apache-1.1", "apache product developed", r"this\s+product\s+includes\s+software\s+developed\s+by\s+the\s+apache\s+software\s+foundation"),
    ("bsd", "redistribution and use", r"redistribution\s+and\s+use\s+in\s+source\s+and\s+binary\s+forms"),
    ("bsd-3-clause", "endorse promote products neither", r"neither\s+the\s+name\s+of\s+.{1,200}?\s+may\s+be\s+used\s+to\s+endorse\s+or\s+promote\s+products"),
    ("bsd-4-clause", "advertising materials mentioning", r"all\s+advertising\s+materials\s+mentioning\s+features\s+or\s+use\s+of\s+this\s+software"),
    ("openssl", "openssl project product", r"this\s+product\s+includes\s+software\s+developed\s+by\s+the\s+openssl\s+project"),
    ("agpl-3.0", "affero published foundation", r"under\s+the\s+terms\s+of\s+the\s+gnu\s+affero\s+general\s+public\s+licen[sc]e\s+as\s+published\s+by\s+the\s+free\s+software\s+foundation"),
    ("lgpl", "general published foundation", r"under\s+the\s+terms\s+of\s+the\s+gnu\s+(?:lesser|library)\s+general\s+public\s+licen[sc]e\s+as\s+published\s+by\s+the\s+free\s+software\s+foundation"),
    ("gpl", "licen gnu general public free software foundation", r"under\s+the\s+terms\s+of\s+the\s+gnu\s+general\s+public\s+licen[sc]e\s+as\s+published\s+by\s+the\s+free\s+software\s+foundation"),
    ("gfdl", "documentation granted document distribute", r"permission\s+is\s+granted\s+to\s+copy,\s+distribute\s+and/or\s+modify\s+this\s+document\s+under\s+the\s+terms\s+of\s+the\s+gnu\s+free\s+documentation\s+licen[sc]e"),
    ("mpl-2.0", "source code form mozilla", r"this\s+source\s+code\s+form\s+is\s+subject\s+to\s+the\s+terms\s+of\s+the\s+mozilla\s+public\s+licen[sc]e,?\s+v\.?\s*2\.0"),
    ("epl-1.0", "accompanying materials eclipse", r"accompanying\s+materials\s+are\s+made\s+available\s+under\s+the\s+terms\s+of\s+the\s+eclipse\s+public\s+licen[sc]e"),
    ("zlib", "'as-is', warranty", r"this\s+software\s+is\s+provided\s+'as-is',\s+without\s+any\s+express\s+or\s+implied\s+warranty"),
    ("bsl-1.0", "permission is hereby granted", r"permission\s+is\s+hereby\s+granted,\s+free\s+of\s+charge,\s+to\s+any\s+person\s+or\s+organization"),
    ("json", "good evil shall", r"the\s+software\s+shall\s+be\s+used\s+for\s+good,\s+not\s+evil"),
    ("perl", "perl itself terms", r"under\s+the\s+same\s+terms\s+as\s+perl(?:\s+5)?\s+itself"),
    ("ofl-1.1", "font licen sil", r"this\s+font\s+software\s+is\s+licensed\s+under\s+the\s+sil\s+open\s+font\s+licen[sc]e"),
    ("cc0-1.0", "waived copyright extent possible", r"to\s+the\s+extent\s+possible\s+under\s+law,?\s+.{1,200}?\s+waived\s+all\s+copyright"),
    ("wtfpl", "verbatim document changing", r"permitted\s+to\s+copy\s+and\s+distribute\s+verbatim\s+or\s+modified\s+copies\s+of\s+this\s+licen[sc]e\s+document,\s+and\s+changing\s+it\s+is\s+allowed"),
    ("unlicense", "domain public unencumbered", r"free\s+and\s+unencumbered\s+software\s+released\s+into\s+the\s+public\s+domain"),
    ("public-domain", "domain public", r"(?:is|are|released|placed|dedicated)\s+(?:in|into|to)\s+the\s+public\s+domain"),
    ("proprietary", "confidential proprietary", r"proprietary\s+and\s+confidential|confidential\s+and\s+proprietary"),
    ("proprietary", "written without may not be", r"may\s+not\s+be\s+(?:reproduced|copied|distributed).{0,200}?without\s+(?:the\s+)?(?:express\s+|prior\s+)*written\s+(?:permission|consent)"),
    ("copyright", "copyright", r"copyright\s+(?:\(c\)|©)?\s*(?:19|20)[0-9]{2}"),
]

# Ways to state a licence, surest first: its certainty, words that every match holds, and the pattern with the name or address in it.
STATED = [
    (1.0, "licen spdx {label}", r"spdx-license-identifier:\s*{label}(?:-only|-or-later)?"),
    (0.95, "{words} under", r"(?:licen[sc]ed|released|distributed|available|published|provided|covered)\s+under\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+|an?\s+)?{name}"),
    (0.9, "{words}", r"(?:see|read|subject\s+to|terms\s+of|according\s+to|governed\s+by)\s+(?:the\s+)?{name}"),
    (0.85, "http {address}", r"https?://(?:www\.)?{address}"),
    (0.8, "{words} copy", r"copy\s+of\s+(?:the\s+)?{name}"),
    (0.6, "{words}", "{name}"),
]


def signature_rules() -> list[dict]:
    """All rules in their order: every way to state a licence for every licence, and the sentences."""
    quoted = lambda s: s.replace(".", r"\.")
    rules = [{"label": label, "words": words.split(), "pattern": pattern, "certainty": 0.9} for label, words, pattern in SENTENCES]
    for certainty, held, way in STATED:
        for label, words, name, address in LICENCES:
            if "{address}" in way and not address:
                continue
            pattern = way.format(label=quoted(label), name=name, address=quoted(address))
            words = f"licen {words}" if "licen[sc]e" in name else words
            held_words = held.format(label=label, words=words, address=address).split()
            rules.append({"label": label, "words": held_words, "pattern": pattern, "certainty": certainty})
    return [r | {"place": i, "pattern": f"(?is)(?<![{LETTER}]){r['pattern']}(?![{LETTER}])"} for i, r in enumerate(rules)]


RULE = "array<struct<label:string,words:array<string>,pattern:string,certainty:double,place:int>>"


def likely_rules(text: Column) -> Column:
    """The rules whose words ``text`` holds all; no other rule can match."""
    rules = signature_rules()
    every = F.array(*[F.lit(word) for word in sorted({word for r in rules for word in r["words"]})])
    listed = F.from_json(F.lit(json.dumps(rules)), RULE)
    # Arrays of one element, so that the lower-case text and its words are made once and not for every rule.
    held = F.transform(F.array(F.lower(text)), lambda lower: F.filter(every, lambda word: F.contains(lower, word)))
    return F.flatten(F.transform(held, lambda held: F.filter(listed, lambda r: F.forall(r["words"], lambda word: F.array_contains(held, word)))))


def detections(text: Column) -> Column:
    """Licences stated in ``text``: array of (label, start, end, certainty, place), by start; places count code points."""

    def found(r: Column) -> Column:
        return F.transform(
            matches(text, r["pattern"]),
            lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), r["place"].alias("place"), r["label"].alias("label"), r["certainty"].alias("certainty")),
        )

    return F.array_sort(F.flatten(F.transform(likely_rules(text), found)))


def outermost(found: Column) -> Column:
    """Drops detections that lie within one of an earlier rule, or within a longer one of the same rule.

    ``found`` is in the order of starts. A detection is compared only with those that overlap it, directly or through others.
    """

    def covers(other: Column, one: Column) -> Column:
        inside = (other["start"] <= one["start"]) & (other["end"] >= one["end"])
        longer = other["end"] - other["start"] > one["end"] - one["start"]
        return inside & ((other["place"] < one["place"]) | (other["place"] == one["place"]) & longer)

    def marked(found: Column, reached: Column) -> Column:
        apart = F.transform(found, lambda one, i: F.when((i == 0) | (one["start"] >= F.try_element_at(reached, i)), i).otherwise(0))
        return bound(running(apart, lambda a, b: F.greatest(a, b), F.lit(0)), lambda first: bound(found, lambda found: kept(found, first)))

    def kept(found: Column, first: Column) -> Column:
        last = F.zip_with(first, F.slice(first, F.lit(2), F.size(first)), lambda a, b: F.coalesce(b != a, F.lit(True)))
        ends = F.reverse(running(F.reverse(F.transform(last, lambda end, i: F.when(end, i))), lambda a, b: F.coalesce(b, a), F.lit(None).cast("int")))
        group = F.zip_with(first, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last")))
        pairs = F.zip_with(found, group, lambda one, g: F.struct(one.alias("one"), g.alias("g")))
        near = lambda g: F.slice(found, g["first"] + 1, g["last"] - g["first"] + 1)
        outer = F.filter(pairs, lambda p: (p["g"]["first"] == p["g"]["last"]) | ~F.exists(near(p["g"]), lambda other: covers(other, p["one"])))
        return F.transform(outer, lambda p: p["one"])

    ends = lambda found: running(F.transform(found, lambda one: one["end"]), lambda a, b: F.greatest(a, b), F.lit(0))
    return bound(found, lambda found: F.when(F.size(found) > 1, bound(ends(found), lambda reached: marked(found, reached))).otherwise(found))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``licences``: the detections that remain, with label, start, end and certainty.

    A null or empty text has none. Other columns stay; one called ``licences`` is replaced.
    """
    lower, likely = tables.unused(docs, "lower", "likely")
    some = F.lit(False)
    for word in sorted({r["words"][0] for r in signature_rules()}):  # without any rule's first word, no rule can match
        some = some | F.contains(lower, F.lit(word))
    staged = docs.withColumn(lower, F.lower(text)).withColumn(likely, some).drop(lower)
    staged = staged.withColumn("licences", F.when(F.col(likely), detections(F.col(text)))).drop(likely)
    return staged.withColumn("licences", F.coalesce(outermost(F.col("licences")), F.array().cast(staged.schema["licences"].dataType)))


def phrase_pattern(phrase: str) -> str:
    return f"(?i)(?<![{LETTER}]){GAP.join(phrase.split())}(?![{LETTER}])"


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where its plain licence phrases stand.

    ``n_words`` counts the words of the text, ``n_base`` the places of the phrases, ``first_word`` and
    ``last_word`` are the first and last word such a phrase starts with (from 0). ``score`` is the
    certainty of the surest statement, half for a phrase alone.
    """
    docs = tables.documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = lambda text: F.regexp_count(text, F.lit(f"[{LETTER}]+")).cast("long")
    phrase = f"(?:{'|'.join(phrase_pattern(p) for p in PHRASES)})"
    labels = [F.when(F.col("places").isNotNull() & F.col("text").rlike(phrase_pattern(p)), F.lit(label)) for p, label in PHRASES.items()]
    likely = F.lit(False)  # a text without all words of some phrase can't hold one
    for p in PHRASES:
        likely = likely | reduce(and_, [F.contains("_lower", F.lit(word)) for word in p.split()])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    placed = (
        scan_licences(docs)
        .withColumn("_lower", F.lower("text"))
        .withColumn("_likely", likely)
        .withColumn("places", F.when(F.col("_likely") & F.col("text").rlike(phrase), matches(F.col("text"), phrase)))
        .withColumn("base", F.when(F.col("places").isNotNull(), F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")))
        .withColumn("n_words", words(F.col("text")))
    )
    return placed.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        words(F.try_element_at("places", F.lit(1))["before"]).alias("first_word"),
        (F.col("n_words") - words(F.expr("substring(text, try_element_at(places, -1).start + 1)"))).alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.col("licences")["label"])).alias("labels"),
        F.coalesce(F.array_max(F.col("licences")["certainty"]), F.when(F.size("base") > 0, 0.5), F.lit(0.0)).alias("score"),
    )
