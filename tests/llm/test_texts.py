"""Operators on texts against plain Python versions of the same rules. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from fieldcast.llm import license_scan, pii, quality_rules, sentencepiece_bpe

PIECES = ["cc by", "CC-BY 4.0", "General  public\nLicense", "all rights reserved", "éall rights reserved", "apache license 2.0",
          "licensed under the MIT License", "x", "é", "\n", ".", "4111 1111 1111 1111", "a@b.co_x@y.zz", "+49 (30) 1234-5678",
          "1.2.3.4.5", "300.1.1.1", "a b a b\n", "#", "\t", "  ", "🙂", "執", "▁", "\r"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts() -> list[str | None]:
    rng = random.Random(5)
    joined = [rng.choice(["", " ", "\n"]).join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(400)]
    return [*joined, *joined[:20], None, "", " ", "a@b" + ".c" * 20_000, "1" * 40_000, "x" * 40_000, "1." * 20_000, "+1" + " " * 30_000, "a b " * 8_000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts())], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_encoding_equals_the_library(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_bpe.MODEL))
    for row in sentencepiece_bpe.encoded_documents(spark, folder).collect():
        ids = model.encode(texts()[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(model.decode(ids).encode()))


def test_encoding_keeps_other_columns(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_bpe.MODEL)
    docs = spark.createDataFrame([("old", None, 7)], "ids string, text string, other int")
    assert [r.asDict() for r in sentencepiece_bpe.encode_texts(docs, model).collect()] == [
        {"text": None, "other": 7, "ids": bytearray(b"\1\0\0\0\2\0\0\0"), "decoded": ""}
    ]


def phrases(text: str) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_licence_phrases(spark, folder):
    rows = license_scan.scanned_documents(spark, folder).collect()
    assert len(rows) == len(texts())
    for row in rows:
        assert tuple(row[1:6]) == phrases(texts()[row.doc_id] or "")
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"]),
    ("See https://www.gnu.org/licenses/gpl-3.0 and the MIT License", ["gpl-3.0", "mit"]),
    ("This is permitted by the committee", []),
    ("Proprietary and confidential", ["proprietary"]),
    ("Creative Commons Attribution 4.0", ["cc-by"]),
    ("CC0 1.0", ["cc0-1.0"]),
    ("https://mozilla.org/MPL/2.0/", ["mpl-2.0"]),
    ("This software is provided 'as-is', without any express or implied warranty.", ["zlib"]),
    ("GNU General\nPublic License version 2", ["gpl-2.0"]),
    ("Permission is hereby\ngranted, free of charge, to any person obtaining a copy", ["mit"]),
    ("It may not be copied without written permission", ["proprietary"]),
    ("GNU Library General Public License", ["lgpl"]),
    ("Expat License", ["mit"]),
    ("GNU Affero General Public License version 3", ["agpl-3.0"]),
    ("GNU Lesser General Public License v3", ["lgpl-3.0"]),
    ("GNU Library General Public License version 2", ["lgpl-2.0"]),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", ["cc-by-nc-sa"]),
    ("Creative Commons Attribution-NoDerivatives 4.0", ["cc-by-nd"]),
    ("BSD 3-Clause License", ["bsd-3-clause"]),
    ("GPLv3", ["gpl-3.0"]),
    ("GNU GPL version 2", ["gpl-2.0"]),
    ("under the GNU General Public License", ["gpl"]),
    ("You may not use this file except in compliance with the License.", ["apache-2.0"]),
    ("The Software shall be used for Good, not Evil.", ["json"]),
])
def test_outer_detection_wins(spark, text, labels):
    row = license_scan.scan_licences(spark.createDataFrame([(text,)], "text string")).first()
    assert [d.label for d in row.licences] == labels


def test_outer_detections_equal_all_pairs(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(120):
        found = [(at := rng.randrange(60), at + rng.randint(1, 12), rng.randrange(5), "x", 1.0) for _ in range(rng.randrange(25))]
        rows.append((sorted(set(found)),))
    table = spark.createDataFrame(rows, "found array<struct<start:int,end:int,place:int,label:string,certainty:double>>")
    inside = lambda a, b: b[0] <= a[0] and b[1] >= a[1] and (b[2] < a[2] or b[2] == a[2] and b[1] - b[0] > a[1] - a[0])
    for (found,), kept in zip(rows, table.select(license_scan.outermost(table.found).alias("kept")).collect()):
        assert [tuple(k) for k in kept.kept] == [a for a in found if not any(inside(a, b) for b in found)]


def test_texts_with_very_many_matches(spark):
    # Made-up texts; each must take seconds, not hours.
    many = 30_000
    docs = spark.createDataFrame([(" ".join(f"é{i}@b.co" for i in range(many)),)], "text string")
    found = pii.find_personal_data(docs)
    row = found.select(pii.F.size("spans").alias("n"), pii.hide_spans(found.text, found.spans).alias("t")).first()
    assert row.n == many and row.t.count("[EMAIL]") == many and "@" not in row.t
    docs = spark.createDataFrame([("MIT License, " * many,)], "text string")
    assert license_scan.scan_licences(docs).select(pii.F.size("licences")).first()[0] == many


@pytest.mark.parametrize("columns", [["lower", "likely", "_lower"]])
def test_scan_keeps_columns_of_any_name(spark, columns):
    docs = spark.createDataFrame([("MIT License", 1, 2, 3)], ["text", *columns])
    row = license_scan.scan_licences(docs).first()
    assert [row[c] for c in columns] == [1, 2, 3] and row.licences[0].label == "mit"


def personal(text: str) -> str:
    digits = lambda s: re.sub("[^0-9]", "", s)
    double = lambda i, c: int(c) * (1 + i % 2) - 9 * (int(c) * (1 + i % 2) > 9)
    luhn = lambda d: sum(double(i, c) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p, check) in enumerate(rules) for m in re.finditer(p, text) if check(m[0])]
    return ",".join(s for _, _, s in sorted(spans))


def test_personal_data(spark, folder):
    long = {i for i, t in enumerate(texts()) if t and set(t) <= set("x1")}  # the plain version takes too long on these
    for row in pii.personal_data(spark, folder).where(~pii.F.col("doc_id").isin(long)).collect():
        assert row.base_sha256 == sha(personal(texts()[row.doc_id] or "").encode())


def test_accounts_need_their_check_sum_and_other_numbers_their_words(spark):
    texts = ["to DE89 3704 0044 0532 0130 00 now", "to DE88 3704 0044 0532 0130 00 now", "SSN: 123-45-6789", "part 123-45-6789"]
    rows = pii.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[s.kind for s in r.spans] for r in rows] == [["iban"], [], ["ssn"], []]


@pytest.mark.parametrize("text, found", [
    ("SSNs: 123-45-6789, 234-56-7890, 345-67-8901", 3),
    ("123-45-6789 (SSN)", 1),
    ("SSN 123-45-6789 is part of the order", 1),
    ("parts 123-45-6789, 234-56-7890", 0),
    ("123-45-6789" + " " * 60 + "SSN", 0),
])
def test_words_on_both_sides_of_a_number_count(spark, text, found):
    # The numbers are made up for the test.
    row = pii.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [s.kind for s in row.spans] == ["ssn"] * found


@pytest.mark.parametrize("text, hidden", [
    ("BE68 5390 0754 7034 BIC GKCCBEBB", "[IBAN] BIC GKCCBEBB"),
    ("ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "[IBAN] BIC CAIXESBB"),
    ("AT61 1904 3002 3457 3201 EUR 50", "[IBAN] EUR 50"),
    ("BE68539007547034 IBAN DE89 3704 0044 0532 0130 00", "[IBAN] IBAN [IBAN]"),
    ("BE68 5390 0754 7034 AT61 1904 3002 3457 3201", "[IBAN] [IBAN]"),
])
def test_accounts_end_before_the_next_word(spark, text, hidden):
    # Sample accounts from public documentation, put into sentences made up for the test.
    docs = pii.find_personal_data(spark.createDataFrame([(text,)], "text string"))
    spans = pii.F.filter("spans", lambda s: s["kind"] == "iban")
    assert docs.select(pii.hide_spans(docs.text, spans)).first()[0] == hidden


def test_hidden_text_holds_no_data(spark):
    docs = pii.find_personal_data(spark.createDataFrame([("é a@b.co, +49 (30) 1234-5678!",), (None,)], "text string"))
    hidden = docs.select(pii.hide_spans(docs.text, docs.spans).alias("t")).collect()
    assert [r.t for r in hidden] == ["é [EMAIL], [PHONE]!", None]


def counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark, folder):
    for row in quality_rules.judged_documents(spark, folder).collect():
        assert tuple(row[1:6]) == counts(texts()[row.doc_id] or "")
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.kept == (not row.base_failed)  # no labels, no rules


def test_rules_find_planted_thresholds():
    rng = random.Random(2)
    rows = [{"a": rng.random(), "b": rng.random(), "c": rng.random()} for _ in range(900)]
    for r in rows:
        r["rejected"] = int(r["a"] > 0.7 and r["b"] <= 0.5 or r["c"] > 0.9)
    rules = quality_rules.learn_rules(rows, ["a", "b", "c"])
    found = Counter((any(quality_rules.covers(rule, r) for rule in rules), r["rejected"]) for r in rows)
    assert found[True, 0] + found[False, 1] < 20 and rules


@pytest.mark.parametrize("query", [
    sentencepiece_bpe.encoded_documents, license_scan.scanned_documents, pii.personal_data, quality_rules.judged_documents,
])
def test_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []
