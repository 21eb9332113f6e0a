"""Shared fixtures: one local Spark session, data folders, and a frame comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from quarry.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = local_session("quarry-tests", extra={
        "spark.quarry.workspace": f"{scratch}/workspace",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    con.execute("SET TimeZone='UTC'")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (1, round(value, 6))
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return (1, value)


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> str | None:
    """Compare two frames as multisets of rows; return a message on mismatch, else None."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(tuple(_norm(v) for v in row) for row in got.astype(object).itertuples(index=False))
    w = sorted(tuple(_norm(v) for v in row) for row in want.astype(object).itertuples(index=False))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if x == y:
                continue
            if x[0] == 1 and y[0] == 1 and isinstance(x[1], (int, float)) and isinstance(y[1], (int, float)):
                if math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-6):
                    continue
            return f"first differing row: {a} vs {b}"
    return None


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
