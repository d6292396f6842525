"""Language identification by rank-order profiles of n-grams.

A language's profile lists its most frequent n-grams in their order. A document's own list is compared with
each: the distance sums how far every n-gram is out of place, and the nearest language wins. N-grams are one
to three characters of lower-case text, with word edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.llm import tables
from fieldcast.llm.words import U64, mix, slices, text_bytes

LONGEST, LISTED = 3, 300
SAMPLE = 2000  # documents of a language that its profile is learned from, on average
UNKNOWN = "und"

LETTERS = np.zeros(128, np.uint32)  # of ASCII; every other character counts as a letter
LETTERS[97:123] = np.arange(97, 123)


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: text, n-gram (its length and a hash, 26 bits) and count, sorted by text and n-gram.

    Whatever isn't a letter is an edge, which only the ends of an n-gram may hold.
    """
    data, starts = text_bytes(pc.utf8_lower(texts.fill_null("")))
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))[data & 0xC0 != 0x80]  # one for each character, not byte
    data = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    data = np.where(data < 128, LETTERS[np.minimum(data, 127)], data).astype(U64)
    keys = []
    for n in range(1, LONGEST + 1):
        parts = [data[k : len(data) - n + 1 + k] for k in range(n)]
        inner = parts[1:-1] if n > 2 else parts[:1] if n == 1 else []
        fits = doc[: len(parts[0])] == doc[n - 1 :]
        for part in inner:
            fits &= part > 0
        if n == 2:
            fits &= (parts[0] > 0) | (parts[1] > 0)
        run = sum((part << U64(21 * k) for k, part in enumerate(parts)), U64(0))
        gram = (mix(run) >> U64(40)).astype(np.int64) | n << 24
        keys.append((doc[: len(parts[0])] << 26 | gram)[fits])
    keys = np.concatenate(keys)
    keys.sort()
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(at, len(keys)))
    return keys[at] >> 26, keys[at] & (1 << 26) - 1, counts


def summed_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        doc, gram, count = ngram_counts(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        keys, where = np.unique(langs.indices.to_numpy()[doc].astype(np.int64) << 26 | gram, return_inverse=True)
        sums = np.bincount(where, weights=count, minlength=len(keys)).astype(np.int64)
        names = langs.dictionary.take(pa.array(keys >> 26))
        yield pa.RecordBatch.from_arrays([names, pa.array((keys & (1 << 26) - 1).astype(np.int32)), pa.array(sums)], ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language, the first first, from ``text`` and ``lang``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Of a language with more than ``sample`` documents, about so many are
    read, chosen by a hash of id and text, so that copies of one text don't decide together; one at least always is.
    Texts are read where they lie: only one row for each language moves. Null languages and texts are left out.
    """
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    known = docs.where("lang is not null and text is not null").select("lang", "text", chance.alias("chance"))
    limits = known.groupBy("lang").agg(F.greatest(F.lit(sample) / F.count("*") * (1 << 40), F.min("chance") + 1).alias("limit"))
    chosen = known.join(tables.stored(limits, "language_limits"), "lang").where("chance < limit").select("lang", "text")
    sums = chosen.mapInArrow(summed_ngrams, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LISTED)
    profiles: dict[str, list[int]] = {}
    for row in best.orderBy("lang", "rank").collect():  # a short list for each language
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def out_of_place(texts: pa.Array, profiles: list[np.ndarray]) -> np.ndarray:
    """Mean distance of each text's most frequent n-grams from their places in each profile, from 0 to 1."""
    doc, gram, count = ngram_counts(texts)
    order = np.sort(doc << 50 | ((1 << 24) - 1 - np.minimum(count, (1 << 24) - 1)) << 26 | gram)
    doc, gram = order >> 50, order & (1 << 26) - 1
    rank = np.arange(len(doc)) - np.searchsorted(doc, np.arange(len(texts)))[doc]
    doc, gram, rank = (x[rank < LISTED] for x in (doc, gram, rank))
    listed = np.maximum(np.bincount(doc, minlength=len(texts)), 1)
    distances = np.ones((len(texts), len(profiles)))
    for k, profile in enumerate(profiles):
        by_gram = np.argsort(profile)
        at = by_gram[np.minimum(np.searchsorted(profile, gram, sorter=by_gram), len(profile) - 1)]
        away = np.where(profile[at] == gram, np.abs(at - rank), LISTED)
        distances[:, k] = np.bincount(doc, weights=np.minimum(away, LISTED), minlength=len(texts)) / (listed * LISTED)
    return distances


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``: the nearest language, and how much nearer it is than the next, from 0 to 1.

    A null text, or one without any letter, is ``und`` with score 0, and so is every text if no profile is known.
    Equal distances go to the language that comes first by name.
    """
    names = sorted(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").fill_null("")
            known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(names)
            pred, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if names:
                away = out_of_place(texts, [profiles[n] for n in names])
                best = away.argmin(axis=1)
                nearest = np.sort(np.hstack([away, np.ones((len(texts), 1))]), axis=1)
                pred = np.where(known, np.array(names, object)[best], UNKNOWN)
                score = np.where(known, 1 - nearest[:, 0] / np.maximum(nearest[:, 1], 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pred, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those that aren't held out."""
    docs = tables.documents(spark, folder)
    found = identify_languages(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
