"""CSV exports read with declared types, without losing a row or a good cell.

Every cell is first read as text, so that one that doesn't fit its column's type can't spoil its row. The typed
tables have null there, and the cell's text goes to a quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Quotes are doubled within quotes; an empty cell is null and "" is empty text, which needs a null mark that no cell holds.
FORMAT = {
    "header": True, "escape": '"', "multiLine": True, "lineSep": "\n", "nullValue": "\x00",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
QUARANTINED = "source string, column_name string, text string"


def read_texts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The cells of an export as they are written; ``schema`` gives the columns."""
    return spark.read.schema(StructType([StructField(f.name, StringType()) for f in schema])).options(**FORMAT).csv(path)


def typed(texts: DataFrame, schema: StructType) -> DataFrame:
    """The table with its declared types; a cell that doesn't fit is null."""
    return texts.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def bad_cells(texts: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Every cell that doesn't fit its type: source, column_name and text."""
    others = [f for f in schema if f.dataType != StringType()]
    if not others:
        return texts.sparkSession.createDataFrame([], QUARANTINED)
    cells = F.array(*[
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("text")))
        for f in others
    ])
    return texts.select(F.lit(source).alias("source"), F.explode(F.array_compact(cells)).alias("cell")).select("source", "cell.*")


def column_report(texts: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Per column: rows, filled cells, bad cells, and the characters of text columns. One pass over the export."""
    facts = []
    for f in schema:
        cell = F.col(f.name)
        good = cell.try_cast(f.dataType)
        length = F.coalesce(F.sum(F.length(cell)), F.lit(0)) if f.dataType == StringType() else F.lit(None).cast("long")
        facts.append(F.struct(
            F.lit(source).alias("source"), F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(good).alias("filled"),
            (F.count(cell) - F.count(good)).alias("bad_cells"), length.alias("characters"),
        ))
    return texts.agg(F.array(*facts).alias("facts")).select(F.inline("facts"))


def load_exports(spark: SparkSession, folder: str, schemas: dict[str, StructType], out: str) -> DataFrame:
    """Load ``<folder>/<name>.csv`` of every schema into typed tables under ``out``, beside their quarantine; returns the column report."""
    texts = {name: read_texts(spark, f"{folder}/{name}.csv", schema) for name, schema in schemas.items()}
    for name, cells in texts.items():
        typed(cells, schemas[name]).write.parquet(f"{out}/{name}.parquet")
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    union([bad_cells(cells, schemas[name], name) for name, cells in texts.items()]).write.parquet(f"{out}/quarantine")
    return union([column_report(cells, schemas[name], name) for name, cells in texts.items()])
