"""Reading the field-sales sources with declared schemas, and where stored outputs live."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.sources.csv_exports import read_texts, typed
from fieldcast.sources.schemas import SOURCES


@dataclass
class Sources:
    """The field-sales tables of one folder, read lazily with their declared schemas.

    ``fmt`` is ``parquet`` (one ``<name>.parquet`` per table) or ``csv`` (one headered
    ``<name>.csv`` per table, JSON cells quoted with ``"``). CSV cells that don't fit their type are null.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = SOURCES[name]
            if self.fmt == "csv":
                self._cache[name] = typed(read_texts(self.spark, self.path(name), schema), schema)
            else:
                self._cache[name] = self.spark.read.schema(schema).parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return self.table(name)
        raise AttributeError(name)


def tables_version(spark: SparkSession, folder: str) -> str:
    """Differs whenever a file under ``folder`` was added, removed or written anew. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.coalesce(1).agg(F.sum(each)).first()[0])


def storage_root(spark: SparkSession) -> str:
    """The shared folder that stored outputs and checkpoints go to.

    It is the cluster's ``spark.checkpoint.dir``. When the session has none, a ``fieldcast``
    folder under the SQL warehouse (also shared storage on a cluster) is used and made the
    checkpoint folder, so that ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{warehouse}/fieldcast"
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name() -> str:
    """A new folder name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the storage root for one run of a job.

    Jobs only ever write into folders they made in the same run, so nothing earlier is replaced.
    """
    return f"{storage_root(spark)}/{purpose}/{unique_name()}"


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows twice (positions, model inputs),
    and so that a lost executor does not recompute a long plan.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
