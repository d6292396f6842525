"""CSV exports and exact quantiles, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fieldcast.operators.ordering import exact_quantile
from fieldcast.sources.csv_exports import bad_cells, column_report, load_exports, read_texts, typed
from fieldcast.sources.schemas import RETAILERS, VISITS


def test_every_text_comes_back(spark, tmp_path):
    texts = ['{"a": "b,\\"c"}', "back\\slash", 'quo"te', "two\nlines", "odd\r\nbreak", " outer ", "", None, "हिन्दी 🙂", '""', "\\", "x,y", "'", "NULL"]
    rows = [(f"R{i}", t, "s", "d", "t") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, RETAILERS)
    table.write.options(header=True, escape='"', lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/retailers.csv")
    load_exports(spark, str(tmp_path), {"retailers": RETAILERS}, f"{tmp_path}/out")
    assert sorted(spark.read.parquet(f"{tmp_path}/out/retailers.parquet").collect()) == sorted(table.collect())


def test_bad_cells_keep_their_row(spark, tmp_path):
    (tmp_path / "visits.csv").write_text(
        "rep_id,visit_date,territory_id,visit_tehsil,visit_type,product_recommended\n"
        'P1,unknown,T,"a, b",,""\nP2,2026-01-05,T,,x,y\nP3,,T,,x,y\nP4,2026-02-30,T,,x,y\n'
    )
    cells = read_texts(spark, str(tmp_path / "visits.csv"), VISITS)
    rows = {r.rep_id: r for r in typed(cells, VISITS).collect()}
    assert len(rows) == 4 and rows["P1"].visit_tehsil == "a, b" and rows["P1"].product_recommended == "" and rows["P1"].visit_type is None
    assert [rows[p].visit_date is None for p in ("P1", "P2", "P3", "P4")] == [True, False, True, True]
    assert sorted(r.text for r in bad_cells(cells, VISITS, "visits").collect()) == ["2026-02-30", "unknown"]
    report = {r.column_name: tuple(r[2:]) for r in column_report(cells, VISITS, "visits").collect()}
    assert report["visit_date"] == (4, 1, 2, None) and report["visit_tehsil"] == (4, 1, 0, 4)


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0] * 50, [0.1, 0.1, 0.1 + 1e-17, 7e9, -3.0, None]])
def test_quantiles_equal_percentiles(spark, values):
    rng = random.Random(1)
    for some in (values, [rng.random() ** 9 for _ in range(3000)] + values):
        df = spark.createDataFrame([(v,) for v in some], "v double")
        for share in (0.0, 0.37, 0.95, 1.0):
            assert exact_quantile(df, "v", share) == pytest.approx(df.agg(F.percentile("v", share)).first()[0], rel=1e-12)
    assert exact_quantile(df.where("false"), "v", 0.5) is None
