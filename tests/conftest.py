"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="regimekit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("regimekit-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.regimekit.asOf", "2026-12-15")
        .config("spark.regimekit.runTs", "2026-12-15T06:00:00Z")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.regimekit.warehouse", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_tables():
    """A DuckDB connection factory with the raw tables of a scale as views."""
    import duckdb

    def connect(scale: str):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        folder = data_dir(scale)
        for name in (
            "seed_indicators",
            "seed_tickers",
            "fred_indicators",
            "landed_observations",
            "market_prices",
        ):
            path = os.path.join(folder, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con

    return connect
