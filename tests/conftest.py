"""Shared fixtures: one local Spark session and the folders of the test tables.

The tables live below the folder named by the ``TEST_DATA_DIR`` environment
variable, which holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = (
    "buyers", "purchase_orders", "order_payments", "order_lines", "state_population", "products", "category_names",
)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="marketlens-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def dataset_dirs() -> list:
    """sf0.01 and, when present beside it, the small table copy with odd rows."""
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.01")]
    for odd in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        if os.path.isdir(odd):
            dirs.append(odd)
            break
    return dirs


def duckdb_over(folder: str, tables=RAW_TABLES):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-insensitive comparison."""
    items = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(items, key=lambda r: tuple((v is None, str(v)) for v in r))


def scratch_dir(prefix: str = "run-") -> str:
    return tempfile.mkdtemp(prefix=f"marketlens-{prefix}")
