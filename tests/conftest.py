"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="postlens-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("postlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _cell(v):
    """A comparable form of one value: dates as ISO text, numbers as floats, the rest as text."""
    import datetime as dt
    import decimal
    import math

    import pandas as pd

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.strftime("%Y-%m-%d")
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, decimal.Decimal)) or (hasattr(v, "dtype") and v.dtype.kind in "iu"):
        if v == int(v):
            return int(v)
    if isinstance(v, (int, float, decimal.Decimal)) or hasattr(v, "dtype"):
        f = float(v)
        return int(f) if f.is_integer() and abs(f) < 2**53 else Number(f)
    return str(v)


class Number(float):
    """A float equal to another within a relative 1e-9 (sums and interpolations may differ in the last bits)."""

    def __eq__(self, other):
        import math

        return isinstance(other, (int, float)) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __ne__(self, other):
        return not self.__eq__(other)

    __hash__ = float.__hash__


def _sort_key(row):
    def key(x):
        if x is None:
            return (0, 0)
        if isinstance(x, Number):
            return (1, float(f"{x:.6g}"))
        if isinstance(x, int):
            return (1, x)
        return (2, x)

    return tuple(key(x) for x in row)


def rows_of(pdf) -> list[tuple]:
    """All rows of a pandas frame as sorted tuples of comparable cells."""
    rows = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=_sort_key)


@pytest.fixture(scope="session")
def duckdb_views():
    """A function giving a DuckDB connection with every table of a folder as a view."""
    import duckdb

    cache: dict[str, object] = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for name in sorted(os.listdir(folder)):
                if name.endswith(".parquet"):
                    path = os.path.join(folder, name)
                    con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
            cache[folder] = con
        return cache[folder]

    return connect
