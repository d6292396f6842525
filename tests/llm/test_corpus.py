"""Operators that learn from or compare documents, on small made-up corpora."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from fieldcast.llm import language_id, near_duplicates, quality_classifier, quality_rules, source_mixing, toxicity
from fieldcast.llm.components import connected_components
from fieldcast.llm.words import U64, mix

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "nu"], "bb": ["sch", "ung", "ei", "ber", "ö"]}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def prose(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Prose in two invented languages; every fifth document is junk, others hold an invented insult or are near copies."""
    rng, rows, labels = random.Random(4), [], []
    for i in range(400):
        lang = rng.choice(["aa", "bb"])
        words = prose(rng, lang, rng.randint(40, 120))
        junk, toxic = i % 5 == 0, i % 5 == 1
        if junk:
            words = [f"{w.upper()}$$$" for w in words]
        if toxic:
            words[rng.randrange(len(words))] = "zzgrob" + rng.choice(SYLLABLES[lang])
        text = " ".join(words)
        rows.append((i, text, lang, f"s{i % 4}", len(text)))
        labels.append((i, int(not junk), int(toxic)))
    for i in range(400, 460):
        words = rows[rng.choice([2, 3, 4, rng.randrange(400)])][1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), "aa", "s0", None))
    rows += [(460, rows[7][1], None, None, None), (461, None, None, None, None), (462, "", "aa", "s1", 0), (463, "1 2 3", "aa", "s1", 5), rows[9]]
    return rows, labels[:300] + [(None, 1, 1), (1, None, None)]


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus[0], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(corpus[1], LABELS).write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{path}/labels.parquet")
    return path


def bag(text: str | None) -> Counter:
    words = re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_classes_equal_all_pairs(spark, folder, corpus):
    texts = {i: text for i, text, *_ in corpus[0]}
    bags = {i: bag(t) for i, t in texts.items()}
    top = {i: i for i in texts}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and ((texts[a] or "") == (texts[b] or "") or (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() > 0):
                low, high = sorted((find(a), find(b)))
                top[high] = low
    rows = near_duplicates.near_duplicates(spark, folder).collect()
    assert len(rows) == len(corpus[0])
    assert {r.doc_id: r.class_id for r in rows} == {i: find(i) for i in texts}
    assert all(r.first == (r.doc_id == r.class_id) for r in rows)


def test_one_document_of_each_class_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = near_duplicates.one_of_each_class(docs)
    classes = {r.class_id for r in near_duplicates.near_duplicates(spark, folder).collect()}
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(classes)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    a, b = rng.integers(1, 9, 200), rng.integers(1, 9, 200)
    doc = np.repeat([0, 1], 200)
    equal = []
    for k in range(100):
        items = mix(np.arange(200).astype(U64) + U64(1000 * k + 1))
        first, second = near_duplicates.bag_minhash(doc, np.tile(items, 2), np.concatenate([a, b]), 2, 100)
        equal.append((first == second).mean())
    assert abs(np.mean(equal) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(5, 5), (7, 6), (7, 6)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(40)}


def test_toxic_documents_are_found(spark, folder):
    rows = {r.doc_id: r for r in toxicity.toxic_documents(spark, folder).collect()}
    truth = {i: i % 5 == 1 for i in range(400)}
    assert np.mean([rows[i].toxic == t for i, t in truth.items() if i >= 300]) > 0.95  # these have no labels
    assert not rows[461].toxic and not rows[462].toxic


def test_languages_of_held_out_documents(spark, folder, corpus):
    rows = {r.doc_id: r for r in language_id.document_languages(spark, folder).collect()}
    assert all(rows[i].lang_pred == lang for i, _, lang, *_ in corpus[0] if i < 400 and rows[i].held_out)
    assert {(rows[i].lang_pred, rows[i].score) for i in (461, 462, 463)} == {("und", 0.0)}


def test_languages_with_the_same_characters_in_another_order(spark):
    # Two made-up languages; the characters differ in their last byte only.
    rng, rows = random.Random(6), []
    for i in range(80):
        lang, signs = [("aa", "一丁七"), ("bb", "一七丁")][i % 2]
        words = [(signs * 3)[at : at + rng.randint(3, 6)] for at in rng.choices(range(3), k=60)]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.learn_profiles(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)


def test_quality_of_unlabelled_documents(spark, folder):
    rows = {r.doc_id: r for r in quality_classifier.document_quality(spark, folder).collect()}
    assert np.mean([rows[i].kept == (i % 5 != 0) for i in range(300, 400)]) > 0.95


def test_rare_pages_of_a_large_table_take_part(spark):
    # Made-up pages: of 12,000 without a label, only three are surely junk.
    rng = random.Random(8)
    good, junk = " ".join(prose(rng, "aa", 30)), " ".join(f"{w.upper()}$$$" for w in prose(rng, "aa", 30))
    rows = [(i, junk if i in (77, 5005, 11_011) or i >= 12_000 and i % 2 else good, "aa", "s", 1) for i in range(12_200)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(12_000, 12_200)], "doc_id long, quality int")
    pages = quality_classifier.pages_with_figures(spark.createDataFrame(rows, SCHEMA), labels)
    scale = quality_classifier.spread(pages)
    known = quality_classifier.as_batch(pages.where("quality is not null"))
    x = (quality_classifier.both_views(known)[0] - scale[0][0]) / scale[0][1]
    weights = quality_classifier.fit_logistic(x, np.array(known.column("quality").to_pylist(), float))
    found = quality_classifier.surest(pages.where("quality is null"), 0, 0, scale[0], weights, [])
    assert found.column("doc_id").to_pylist() == [77, 5005, 11_011]


def test_sources_with_the_same_end_of_name_differ():
    assert len({quality_classifier.bucket(name) for name in ("news_en_2023", "spam_en_2023", None)}) == 3
    batch = pa.RecordBatch.from_pydict({"n_chars": [5, 5], "source": ["news_en_2023", "spam_en_2023"], "lang": ["en", "en"]})
    first, second = quality_classifier.metadata_view(batch)
    assert (first != second).any()


def test_mix_meets_targets_and_repeats(spark, folder):
    mixed = source_mixing.mixed_documents(spark, folder)
    rows = mixed.collect()
    assert Counter(rows) == Counter(source_mixing.mixed_documents(spark, folder).collect())
    taken = defaultdict(int)
    for r in rows:
        taken[r.source_size, r.target] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(words - target) <= max(r.size for r in rows) for (_, target), words in taken.items())


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 50)], "source string, size long")
    found = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    # 240 words by weights 3, 1, 2 are 120, 40 and 80; b takes 20 at most, and the others share the rest 3 to 2.
    assert found == pytest.approx({"a": 132.0, "b": 20.0, None: 88.0})


@pytest.mark.parametrize("query", [
    near_duplicates.near_duplicates, toxicity.toxic_documents, language_id.document_languages,
    quality_classifier.document_quality, source_mixing.mixed_documents,
])
def test_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_links_that_no_hub_shows(spark):
    # Invented variants of one text: few are close to the same one, many to some other.
    rng = random.Random(11)
    texts = [prose(rng, "aa", 120)]
    for _ in range(250):
        words = list(rng.choice(texts[-40:]))
        for at in rng.sample(range(len(words)), rng.choice([2, 3, 4, 5])):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(words)
    bags = [bag(" ".join(t)) for t in texts]
    top = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((top[a], top[b]))
                top = [low if t == high else t for t in top]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert 5 < len(set(top)) < 200
    assert found == dict(enumerate(top))


def plain_ngrams(text: str) -> Counter:
    """N-grams as the module names them: their length and 24 bits of a hash."""
    signs = [ord(c) if c >= "\x80" or "a" <= c <= "z" else 0 for c in text.lower()]
    found = Counter()
    for n in (1, 2, 3):
        for i in range(len(signs) - n + 1):
            part = signs[i : i + n]
            if {1: part[0], 2: max(part), 3: part[n // 2]}[n]:
                run = np.array([sum(c << 21 * k for k, c in enumerate(part))], U64)
                found[int(mix(run)[0] >> U64(40)) | n << 24] += 1
    return found


def test_languages_equal_a_plain_version(spark, corpus):
    texts = [(i, t, lang) for i, t, lang, *_ in corpus[0][:120]]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, language_id.learn_profiles(docs)).collect()}
    ranked = lambda counts: {g: rank for rank, (_, g) in enumerate(sorted((-n, g) for g, n in counts.items())[:300])}
    profiles = {lang: ranked(sum((plain_ngrams(t) for _, t, own in texts if own == lang), Counter())) for lang in ("aa", "bb")}
    for i, text, _ in texts:
        own = ranked(plain_ngrams(text))
        away = {lang: sum(min(abs(p.get(g, 10**6) - rank), 300) for g, rank in own.items()) / (300 * len(own)) for lang, p in profiles.items()}
        nearest = sorted(away.values())
        assert found[i].lang_pred == min(away, key=away.get) and found[i].score == pytest.approx(1 - nearest[0] / nearest[1])


def test_copies_of_one_text_keep_their_language(spark):
    # Made-up rows: one language has a single text, over and over; once even with a single id.
    rows = [(i, "das ist ein satz", "de") for i in range(6000)] + [(7, "un seul texte", "fr")] * 5000 + [(1, "one text", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(language_id.learn_profiles(docs, 100)) == ["de", "en", "fr"]


def test_toxicity_follows_the_category_before_it(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    chain = toxicity.fit_toxicity(docs, labels)
    assert chain.names == ("low_quality", "toxic", "severe")
    unlinked = chain.weights[1].copy()
    link, unlinked[-2] = unlinked[-2], 0.0  # the weight of the first category's probability
    cut = chain._replace(weights=[chain.weights[0], unlinked, chain.weights[2]])
    with_link, without = ({r.doc_id: r.toxic for r in toxicity.predict_toxicity(docs, c).collect()} for c in (chain, cut))
    assert link < 0  # junk isn't toxic here
    assert all(without[i] > with_link[i] for i in range(0, 400, 5))


def test_columns_of_any_name_stay(spark):
    names = ["target", "place", "key", "times", "source_size", "rounds", "below", "mix", "copy", "digest", "own", "words", "windows", "_words", "class_id"]
    docs = spark.createDataFrame([(i, f"text number {i}", "s", *range(len(names))) for i in range(4)], ["doc_id", "text", "source", *names])
    for result in (source_mixing.mix_sources(docs), near_duplicates.one_of_each_class(docs), quality_rules.with_statistics(docs)):
        rows = result.collect()
        assert rows and all([r[n] for n in names] == list(range(len(names))) for r in rows)


def test_mixed_rows_are_whole(spark, folder, corpus):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    times = Counter(r.doc_id for r in source_mixing.mix_sources(docs).collect())
    taken = {r.doc_id: r.taken // r.size for r in source_mixing.mixed_documents(spark, folder).collect() if r.size}
    again = Counter(i for i, *_ in corpus[0])
    assert all(times[i] == n * again[i] for i, n in taken.items())


# ---- the pipeline -------------------------------------------------------------------------


def test_pipeline_keeps_clean_documents(spark, folder, corpus):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert all(r.intact and r.n_tokens == len(r.ids) // 4 for r in rows.values())
    junk = [i for i in range(400) if i % 5 == 0]
    assert sum(i in rows for i in junk) < 0.1 * len(junk)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, folder).collect()}
    assert len({classes[i] for i in rows}) == len(rows)  # one of each group


def test_pipeline_takes_odd_and_empty_tables(spark, tmp_path, empty):
    # Made-up rows: no text, no source, copies, and an address to hide.
    text = "write to someone at a.b@c.org about the words of this text and the others after it"
    rows = [(1, text, "en", "s", 80), (1, text, "en", "s", 80), (2, None, None, None, None), (3, "", "en", None, 0), (4, "another text altogether " * 9, None, "s", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    for result in (corpus_pipeline.run(spark, str(tmp_path)), corpus_pipeline.run(spark, empty)):
        assert result.columns == ["doc_id", "lang", "source", "n_tokens", "ids", "intact"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= {1, 2, 3, 4}
    hidden = corpus_pipeline.hide_personal_data(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).collect()
    assert {r.text for r in hidden if r.doc_id == 1} == {text.replace("a.b@c.org", "[EMAIL]")}
