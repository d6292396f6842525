"""Document quality by co-training: one classifier reads the text, another the page's metadata.

Both start from the labelled documents. In each round, each classifier scores all unlabelled documents and labels
those that it is surest about, and the other one learns from them. At the end each is calibrated on labelled documents that
neither has learned from, and a last small model weighs the two calibrated views.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldcast.llm import tables
from fieldcast.llm.linear import fit_logistic, logits, sigmoid
from fieldcast.llm.words import find_words, shingles, slices, text_bytes

LABELLED = 4000  # labelled documents that the classifiers learn from
ROUNDS, GIVEN, SURE = 4, 200, 0.98  # pseudo-labels of each class handed over in a round, at this certainty or above
BUCKETS = 32  # for each of source and language

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+<=>@^_`{|}~/\\[]", np.uint8))
MARKS = np.isin(np.arange(256), np.frombuffer(b"!?;:,.\"'()-", np.uint8))
CAPITALS, DIGITS = (np.isin(np.arange(256), np.arange(a, b)) for a, b in ((65, 91), (48, 58)))


def text_view(texts: pa.Array) -> np.ndarray:
    """Figures about the content of each text, one row for each: rates of characters, words and repeats."""
    data, starts = text_bytes(texts)
    n = len(texts)
    share = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[starts]) / size
    size = np.maximum(np.diff(starts), 1)
    words = find_words(data, starts)
    count = np.bincount(words.doc, minlength=n)
    many = np.maximum(count, 1)
    hashes = words.hashes()
    same = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    doc, _, times = shingles(words, n)
    repeated = np.bincount(doc, weights=times * (times > 1), minlength=n) / np.maximum(np.bincount(doc, weights=times, minlength=n), 1)
    lines = share(np.arange(256) == 10) * size
    length = np.bincount(words.doc, weights=words.end - words.start, minlength=n) / many
    rates = [share(CAPITALS), share(DIGITS), share(SYMBOLS), share(MARKS), np.bincount(words.doc[1:][same], minlength=n) / many, repeated, lines / many]
    return np.column_stack([np.log1p(count), length, *rates, *map(np.sqrt, rates)])


def bucket(name: str | None) -> int:
    """The bucket of a source or language, by a hash of its whole name; null isn't the empty name."""
    return int.from_bytes(blake2b(b"" if name is None else b"=" + name.encode(), digest_size=8).digest(), "little") % BUCKETS


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Source, language and length of each page, without its text; nulls are values of their own."""
    chars = batch.column("n_chars").to_numpy(zero_copy_only=False).astype(float)
    known = ~np.isnan(chars)
    log = np.log1p(np.maximum(np.where(known, chars, 0.0), 0.0))
    kinds = []
    for name in ("source", "lang"):
        values = batch.column(name).dictionary_encode(null_encoding="encode")
        seen = [bucket(v) for v in values.dictionary.to_pylist()]
        kinds.append(np.eye(BUCKETS)[np.array(seen, int)[values.indices.to_numpy()]])
    return np.column_stack([log, log**2 / 10, known, *kinds])


class Model(NamedTuple):
    """Standardisation and weights of each view, their calibrations, and the weights of the final combination."""

    scale: list[tuple[np.ndarray, np.ndarray]]
    views: list[np.ndarray]
    calibration: list[np.ndarray]
    final: np.ndarray

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """The probability that each document is good."""
        return sigmoid(logits(self.calibrated(views), self.final))

    def calibrated(self, views: list[np.ndarray]) -> np.ndarray:
        raw = [np.clip(logits((x - m) / s, w), -15, 15)[:, None] for x, (m, s), w in zip(views, self.scale, self.views)]
        return np.column_stack([logits(r, c) for r, c in zip(raw, self.calibration)])


N_CONTENT = text_view(pa.array([""])).shape[1]
METADATA = ["doc_id", "lang", "source", "n_chars"]


def both_views(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Both views of pages that have the figures of their text in ``content``."""
    return [batch.column("content").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_CONTENT), metadata_view(batch)]


def pages_with_figures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with the figures of its text instead of the text, a number of its own, and its label or null."""

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            content = pa.array(list(text_view(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in METADATA), content], [*METADATA, "content"])

    pages = docs.select("text", *METADATA).mapInArrow(figures, "doc_id long, lang string, source string, n_chars long, content array<double>")
    return tables.stored(pages.join(labels, "doc_id", "left").withColumn("row", F.monotonically_increasing_id()), "quality_figures")


def spread(pages: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Mean and standard deviation of each view's figures over all pages."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            x = np.hstack([np.ones((batch.num_rows, 1)), *both_views(batch)])
            total = total + np.concatenate([x.sum(axis=0), (x**2).sum(axis=0)])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    parts = [r.sums for r in pages.mapInArrow(sums, "sums array<double>").collect()]  # a short row for each task
    n_figures = N_CONTENT + 3 + 2 * BUCKETS
    total, squares = np.sum(parts or np.zeros((1, 2 * n_figures + 2)), axis=0).reshape(2, -1)
    mean = total[1:] / max(total[0], 1)
    deviation = np.sqrt(np.maximum(squares[1:] / max(total[0], 1) - mean**2, 0)) + 1e-6
    deviation[N_CONTENT:] = np.maximum(deviation[N_CONTENT:], 0.01)  # else a rare source would outweigh all others
    mean, deviation = mean.round(9), deviation.round(9)  # the same however the pages are split
    return [(mean[:N_CONTENT], deviation[:N_CONTENT]), (mean[N_CONTENT:], deviation[N_CONTENT:])]


def surest(pages: DataFrame, view: int, label: int, scale: tuple[np.ndarray, np.ndarray], weights: np.ndarray, taught: list[int]) -> pa.RecordBatch:
    """The unlabelled pages, of all that aren't ``taught`` yet, that a view is surest to have this label."""

    def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            certainty = logits((both_views(batch)[view] - scale[0]) / scale[1], weights).round(6) * (1 if label else -1)
            free = (sigmoid(certainty) >= SURE) & ~np.isin(batch.column("row").to_numpy(), taught)
            if free.sum() > GIVEN:
                free &= certainty >= np.partition(certainty[free], -GIVEN)[-GIVEN]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(certainty)], [*batch.schema.names, "certainty"]).filter(pa.array(free))

    schema = StructType([*pages.schema, StructField("certainty", DoubleType())])
    best = pages.mapInArrow(sure, schema).orderBy(F.desc("certainty"), "doc_id", "row").limit(GIVEN).drop("certainty")
    return as_batch(best)


def as_batch(few: DataFrame) -> pa.RecordBatch:
    """A bounded number of pages in this process."""
    kinds = {"content": pa.list_(pa.float64()), "lang": pa.string(), "source": pa.string(), "quality": pa.int32()}
    schema = pa.schema([(name, kinds.get(name, pa.int64())) for name in few.columns])
    return pa.RecordBatch.from_pylist([r.asDict() for r in few.collect()], schema)


def co_train(pages: DataFrame, chosen: pa.RecordBatch) -> Model:
    """Fits both views on the ``chosen`` labelled pages, of which every fourth calibrates, and on what they teach each other."""
    scale = spread(pages)
    standard = lambda batch: [(x - m) / s for x, (m, s) in zip(both_views(batch), scale)]
    x, y = standard(chosen), chosen.column("quality").to_numpy(zero_copy_only=False).astype(float)
    aside = np.arange(len(y)) % 4 == 0
    unlabelled = pages.where("quality is null")
    learned = [(v[~aside], y[~aside]) for v in x]  # figures and labels for each view's learner
    taught: list[list[int]] = [[], []]
    weights = [fit_logistic(*known) for known in learned]
    for _ in range(ROUNDS):
        for view, other in ((0, 1), (1, 0)):
            for label in (1, 0):
                given = surest(unlabelled, view, label, scale[view], weights[view], taught[other])
                taught[other] += given.column("row").to_pylist()
                figures, labels = learned[other]
                learned[other] = np.vstack([figures, standard(given)[other]]), np.append(labels, np.full(given.num_rows, float(label)))
        weights = [fit_logistic(*known) for known in learned]
    raw = [np.clip(logits(v, w), -15, 15)[:, None] for v, w in zip(x, weights)]
    calibration = [fit_logistic(r[aside], y[aside], 0.1) for r in raw]
    both = np.column_stack([logits(r, c) for r, c in zip(raw, calibration)])
    return Model(scale, weights, calibration, fit_logistic(both, y, 0.1))


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Model:
    """Learns from at most ``labelled`` labelled documents and the surest of all others, the same on every run.

    Only figures of these reach this process, never texts. Without labels, every document scores 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    pages = pages_with_figures(docs, known)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled).select("doc_id")
    return co_train(pages, as_batch(pages.join(chosen, "doc_id", "left_semi").orderBy("doc_id", "row")))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``quality_score``, the probability that a document is good. Null texts count as empty; other columns stay."""
    keep = docs.drop("quality_score")
    names = keep.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = model.score([text_view(batch.column("text")), metadata_view(batch)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*names, "quality_score"])

    return keep.mapInArrow(run, StructType([*keep.schema, StructField("quality_score", DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = tables.documents(spark, folder)
    scored = score_quality(docs, fit_quality(docs, tables.labels(spark, folder)))
    return scored.select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("kept"))
