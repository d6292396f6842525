"""Reading the corpus tables of a folder, and results kept in the shared folder between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcast.sources.tables import fresh_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{folder.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(f"{folder.rstrip('/')}/labels.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS).parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet into a new folder of the shared storage and read back.

    Later steps see the same rows however often they run, and a lost executor costs only its
    own tasks, as nothing before the written table is computed again.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def unused(df: DataFrame, *stems: str) -> list[str]:
    """Names like ``stems`` that no column of ``df`` has, for helper columns that mustn't replace one."""
    taken = {c.lower() for c in df.columns}
    longer = lambda name: longer(f"{name}_") if name.lower() in taken else name
    return [longer(stem) for stem in stems]
