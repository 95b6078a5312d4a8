"""Shared fixtures: one local Spark session, the test tables, and a DuckDB reference."""

from __future__ import annotations

import math
import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("archive_files", "incoming_files", "archives", "stop_words")


def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("topictree-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=os.environ.get("TEST_SCALES", "sf0.001,odd").split(","))
def small_dir(request) -> str:
    """The smallest tables, and a copy of them with nulls, repeated rows and repeated keys."""
    return str(data_root() / request.param)


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    yield con
    con.close()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def normalised(rows) -> list[tuple]:
    """Rows as sorted tuples, with floats rounded to six places."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result, column for column."""
    got = normalised(df.collect())
    want = normalised(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
