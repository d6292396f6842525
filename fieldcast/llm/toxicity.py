"""Toxicity categories predicted by a chain of linear models.

Each category has a logistic regression over the words and word beginnings of a text. The models stand in a
chain: each also takes the probabilities of the categories before it. For training, those come from
models fitted without the document's own fold, so that later models learn from errors like those they will meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm import tables
from fieldcast.llm.linear import fit_logistic, logits, sigmoid
from fieldcast.llm.words import U64, find_words, mix, slices, text_bytes

SAMPLE = 2500  # labelled documents of each class that models are fitted on
BEGINNINGS = (None, 6, 5, 4)  # whole words, and their first bytes
SLOTS, FEATURES, FOLDS, FEWEST, PENALTY = 1 << 20, 400, 5, 3, 0.1
CATEGORIES = ("low_quality", "toxic", "severe")


class Chain(NamedTuple):
    """``slots``: where the features' hashes fall. ``weights``: per category, for features, earlier categories, intercept."""

    names: tuple[str, ...]
    slots: np.ndarray
    weights: list[np.ndarray]


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the slot of each word and word beginning, in lower case."""
    data, starts = text_bytes(pc.utf8_lower(texts.fill_null("")))
    words = find_words(data, starts)
    slots = [(mix(words.hashes(n) + U64(n or 0)) % U64(SLOTS)).astype(np.int32) for n in BEGINNINGS]
    return np.tile(words.doc, len(slots)), np.concatenate(slots)


def distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        doc, slot = word_features(batch.column("text"))
        keys = np.unique(doc * SLOTS + slot)
        offsets = np.searchsorted(keys, np.arange(batch.num_rows + 1) * SLOTS).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array((keys % SLOTS).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), batch.column("quality"), lists], ["doc_id", "toxic", "quality", "slots"])


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``doc_id``, ``toxic``, ``quality`` and ``slots`` of up to ``sample`` toxic and as many other labelled documents."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    by_hash = lambda part: part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = by_hash(known.where("toxic = 1")).union(by_hash(known.where("toxic = 0")))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "toxic", "quality", "text").mapInArrow(
        distinct_features, "doc_id long, toxic int, quality int, slots array<int>"
    )


def telling_slots(doc: np.ndarray, slot: np.ndarray, label: np.ndarray, most: int = FEATURES) -> np.ndarray:
    """The slots that speak most clearly for documents labelled 1, by how much more often they occur there than in those labelled 0."""
    among = np.bincount(slot[label[doc] == 1], minlength=SLOTS)
    others = np.bincount(slot[label[doc] == 0], minlength=SLOTS)
    n, m = max((label == 1).sum(), 1), max((label == 0).sum(), 1)
    clear = np.log((among + 0.5) / n) - np.log((others + 0.5) / m)
    score = np.where((among >= FEWEST) & (clear > 1.5), among * clear, 0.0)
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(best[score[best] > 0])


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
    """Weights for each column of ``labels``, in the order of the chain. NaN stands for an unknown label."""
    weights = []
    for k in range(labels.shape[1]):
        y = labels[:, k]
        known = ~np.isnan(y)
        weights.append(fit_logistic(x[known], y[known], PENALTY))
        held_out = np.zeros(len(y))
        for f in range(FOLDS):
            own = fold == f
            held_out[own] = sigmoid(logits(x[own], fit_logistic(x[~own & known], y[~own & known], PENALTY)))
        x = np.hstack([x, held_out[:, None]])
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain:
    """Learns the chain from labelled documents, at most ``sample`` toxic and as many others.

    The labels know two categories, ``low_quality`` and ``toxic``, and the second model learns what the first one's
    probability says about toxic documents. A toxic document counts as ``severe`` if it holds more kinds of
    telling words than half of the toxic ones do. Without toxic labels nothing is ever found toxic.
    """
    rows = labelled_sample(docs, labels, sample).toArrow().sort_by("doc_id").combine_chunks()
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    lists = rows.column("slots").combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
    slot = lists.flatten().to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(toxic)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    low = 1 - rows.column("quality").cast(pa.float64()).to_numpy(zero_copy_only=False)  # NaN where unknown
    of_toxic = telling_slots(doc, slot, toxic)
    telling = np.union1d(of_toxic, telling_slots(doc, slot, low, FEATURES // 4))
    at = np.searchsorted(telling, slot)
    known = np.append(telling, -1)[at] == slot
    x = np.zeros((len(toxic), len(telling)))
    x[doc[known], at[known]] = 1.0
    kinds = x[:, np.isin(telling, of_toxic)].sum(axis=1)
    severe = (toxic == 1) & (kinds > (np.median(kinds[toxic == 1]) if toxic.any() else 0))
    fold = (mix(np.arange(len(toxic)).astype(U64)) % U64(FOLDS)).astype(int)
    return Chain(CATEGORIES, telling, fit_chain(x, np.column_stack([low, toxic, severe]).astype(float), fold))


def predict_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and the probability of each category. A text without words is judged by the intercepts alone; null is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature = np.full(SLOTS, -1, np.int32)
        feature[chain.slots] = np.arange(len(chain.slots))
        n = len(chain.slots)
        for batch in slices(batches):
            doc, slot = word_features(batch.column("text"))
            found = feature[slot]
            keys = np.unique(doc[found >= 0] * (n + 1) + found[found >= 0])
            doc, found = keys // (n + 1), keys % (n + 1)
            earlier: list[np.ndarray] = []
            for w in chain.weights:
                total = np.bincount(doc, weights=w[:n][found], minlength=batch.num_rows) + w[-1]
                earlier.append(sigmoid(total + sum(a * p for a, p in zip(w[n:-1], earlier))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, earlier)], ["doc_id", *chain.names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {', '.join(f'{n} double' for n in chain.names)}")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with whether it is toxic, and the probabilities of being toxic, severely so, and of low quality."""
    docs = tables.documents(spark, folder)
    scored = predict_toxicity(docs, fit_toxicity(docs, tables.labels(spark, folder)))
    return scored.select(
        "doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("score"),
        F.col("severe").alias("severe_score"), F.col("low_quality").alias("low_quality_score"),
    )
