"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before it kept. Between stages the documents are written to the shared
storage, so a lost executor never costs more than the stage that it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm import near_duplicates, pii, quality_classifier, sentencepiece_bpe, source_mixing, tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality_classifier.fit_quality(docs, tables.labels(spark, sf_dir))
    return quality_classifier.score_quality(docs, model).where("quality_score >= 0.5").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of personal data in its place, and the new length into ``n_chars``."""
    hidden = pii.hide_spans(F.col("text"), F.col("spans"))
    found = pii.find_personal_data(docs).withColumn("text", hidden)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents of each source towards its target weight; some are left out, some repeated."""
    return source_mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_bpe.MODEL)
    done = sentencepiece_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), model)
    intact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return done.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the ``documents`` table of a folder."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
