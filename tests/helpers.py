"""Row comparison helpers for tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import math
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def _cell(v, digits: int):
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, digits)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def canonical_rows(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = [tuple(_cell(v, digits) for v in row) for row in frame.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    assert list(spark_rows.columns) == list(expected.columns)
    assert len(spark_rows) == len(expected)
    got, want = canonical_rows(spark_rows, digits), canonical_rows(expected, digits)
    diff = [(a, b) for a, b in zip(got, want, strict=True) if a != b]
    assert not diff, f"{len(diff)} rows differ, e.g. {diff[:3]}"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    for name in ("subscribers", "usage_events", "dq_checks", "narrative_replies"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


@contextlib.contextmanager
def shared_working_folder(spark: SparkSession, folder: str) -> Iterator[None]:
    """Let a local session look like one of a cluster that keeps its warehouse in a shared working folder."""
    get = spark.conf.get
    warehouse = f"file:{folder}/spark-warehouse"
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(folder)
        patch.setattr(spark.sparkContext, "master", "spark://head:7077")
        patch.setattr(spark.conf, "get", lambda key, *default: warehouse if key == "spark.sql.warehouse.dir" else get(key, *default))
        yield
