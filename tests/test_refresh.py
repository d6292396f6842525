"""Merging late rows into stored features, and results that follow changed tables."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace

import pytest
from compare import data_dir, rows
from pyspark.sql import functions as F

from fieldcast import jobs
from fieldcast.config import DEFAULTS
from fieldcast.operators import sales as sales_ops
from fieldcast.plans import features
from fieldcast.plans.features import build_features, write_weeks
from fieldcast.sources.tables import Sources

SUNDAYS = [dt.date(2025, 10, 5) + dt.timedelta(weeks=w) for w in range(12)]


def full_build(inventory, pos, src, visits, settings=DEFAULTS):
    return sales_ops.with_copies(build_features(inventory, pos, src.retailers, src.reps, visits, src.growers, settings)).toPandas()


def test_copies_of_one_row_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(features, "MOST_COPIES", 1000)
    src = Sources(spark, data_dir("sf0.001"))
    built = build_features(src.inventory.limit(2), src.pos, src.retailers, src.reps, src.visits, src.growers)
    again = built.withColumn("copies", F.when(F.col("sku_id") == built.first().sku_id, 20_500).otherwise(3).cast("long"))
    write_weeks(again, str(tmp_path / "weeks"))
    rows = features.read_features(spark, str(tmp_path / "weeks")).withColumn("file", F.input_file_name())
    files = rows.groupBy("sku_id", "file").count().collect()
    expected = again.groupBy("sku_id").agg(F.sum("copies").alias("n")).collect()
    assert {r.sku_id: sum(f["count"] for f in files if f.sku_id == r.sku_id) for r in expected} == {r.sku_id: r.n for r in expected}
    assert len(files) > 4 and max(f["count"] for f in files) < 10_000


def test_results_follow_changed_tables(spark, tmp_path):
    folder = str(tmp_path)
    known = Sources(spark, data_dir("sf0.001"))
    for name in ("pos", "inventory", "retailers", "reps", "visits", "growers", "catalogue"):
        known.table(name).write.parquet(f"{folder}/{name}.parquet")
    first = jobs.feature_table(spark, folder)
    assert jobs.stored_features(spark, folder) == jobs.stored_features(spark, folder)
    n = first.count()
    known.inventory.limit(7).write.mode("append").parquet(f"{folder}/inventory.parquet")
    assert jobs.feature_table(spark, folder).count() == n + 7 and first.count() == n
    # The dimension lies beside the features of the same build.
    stored, dimension = jobs.stored_features(spark, folder)
    assert stored.rsplit("/", 1)[0] == dimension.rsplit("/", 1)[0]
    assert jobs.retailer_dimension(spark, folder).inputFiles()[0].rsplit("/", 1)[0].endswith(dimension)


def shuffles(df) -> list[list[str]]:
    """The columns by which each shuffle in a plan deals rows out."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_snapshots_and_sales_move_once_by_retailer(spark):
    src = Sources(spark, data_dir("sf0.001"))
    built = build_features(src.inventory, src.pos, src.retailers, src.reps, src.visits, src.growers)
    by = shuffles(built)
    assert by.count(["retailer_id"]) == 2 and ["retailer_id", "sku_id"] not in by
