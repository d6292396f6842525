"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from fieldcast.sources.schemas import SOURCES


def data_dir(scale: str) -> str:
    """A table folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every field-sales table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    """A comparable form: numbers as floats to 6 places, midnight datetimes as dates, lists as tuples."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool) or isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        x = float(v)
        return None if math.isnan(x) else round(x, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    return v


def rows(df: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None))


def assert_same(spark_df, sql: str, folder: str) -> None:
    expected = duck(folder).execute(sql).df()
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = rows(got), rows(expected)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ\nspark only: {only_spark}\nsql only: {only_sql}")
