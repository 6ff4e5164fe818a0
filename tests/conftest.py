"""Shared fixtures: a local Spark session, the test table folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("atm_rows", "upi_rows", "other_rows", "file_events", "ingest_messages", "txn_events",
          "customer_snapshots", "account_snapshots", "customer_dim", "account_dim", "customer_activity", "branches",
          "account_balances")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="kosha-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]").appName("kosha-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(duck_rows)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    mismatches = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
