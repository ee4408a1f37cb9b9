"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from patchwell.session import build_session

TABLES = ("facility", "person_attribute_type", "person", "patient_identifier", "person_attribute",
          "person_address", "upload_files", "upload_lines", "manual_updates")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app="patchwell-tests", master="local[4]", shuffle_partitions=4,
        conf={"spark.patchwell.workDir": tempfile.mkdtemp(prefix="patchwell-tests-"),
              "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="patchwell-ckpt-"))
    yield session
    session.stop()


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples, floats rounded, order ignored."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_rows, sql_rows):
    a, b = normalized(spark_rows), normalized(sql_rows)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    assert a == b
